"""Exact, near and passage deduplication against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelspark.llm import exact_dedup, near_dedup, repeats
from funnelspark.llm.components import components
from funnelspark.llm.suffixes import common_prefixes, suffix_array

r = random.Random(11)
WORDS = ["".join(r.choice("abcdefghijklmnoprstu") for _ in range(r.randint(2, 8))) for _ in range(3000)]


def _text(n: int) -> str:
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda t: (F.crc32(t) % 2).cast("string")],
                         ids=["sha256", "colliding digest"])
def test_equal_texts_keep_the_largest_id(spark, documents, digest):
    texts = {1: "Abc", 2: "aBC", 3: None, 4: "", 5: "é", 6: "É", 7: "x" * 50_000, 8: "x" * 50_000, 9: "abc", 10: " abc"}
    rows = exact_dedup.duplicates(spark, documents([*texts.items(), (None, "abc")]), digest).collect()
    found = {x.doc_id: (x.keep_id, x.group_size, x.kept) for x in rows}
    assert found == {1: (9, 4, False), 2: (9, 4, False), 9: (9, 4, True), None: (9, 4, False), 3: (4, 2, False),
                     4: (4, 2, True), 5: (5, 1, True), 6: (6, 1, True), 7: (8, 2, False), 8: (8, 2, True), 10: (10, 1, True)}


def test_one_row_of_repeated_rows_stays(spark, documents):
    docs = documents([(1, "a"), (1, "a"), (1, "b"), (2, "c")])
    kept = exact_dedup.without_duplicates(spark, docs)
    assert sorted((x.doc_id, x.text) for x in kept.collect()) == [(1, "a"), (1, "b"), (2, "c")]
    assert kept.columns == docs.columns
    assert exact_dedup.duplicates(spark, documents([])).count() == 0


def test_state_goes_on_with_later_documents(spark, documents):
    seen = exact_dedup.SeenDocuments(spark)
    for rows in ([(1, "a"), (2, "b")], [(3, "a")]):
        docs = documents(rows)
        seen.add(docs.select(F.col("text").alias("digest"), "doc_id", exact_dedup.place(docs).alias("place")))
    assert {(x.digest, x.group_size, x.stays.doc_id) for x in seen.entries().collect()} == {("a", 2, 3), ("b", 1, 2)}


def test_aligned_similarity_is_that_of_the_longest_common_subsequence():
    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = row
            row = [0]
            for j, y in enumerate(b):
                row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
        return row[-1]

    for _ in range(400):
        a = [r.randint(0, 30) for _ in range(r.randint(0, 40))]
        b = [x for x in a if r.random() > 0.08]
        for _ in range(r.randint(0, 3)):
            b.insert(r.randint(0, len(b)), r.randint(0, 30))
        n = common(a, b)
        exact = n / (len(a) + len(b) - n) if a or b else 0
        found = near_dedup.aligned_similarity(np.array(a, np.uint32), np.array(b, np.uint32))
        assert found == pytest.approx(exact if exact >= 0.8 - 1e-12 else 0)


def test_near_duplicates_are_found_and_others_left_alone(spark, documents):
    texts, groups = {}, {}
    for g in range(25):
        base = _text(200).split()
        for copy in range(4):
            words = list(base)
            if copy:
                words[r.randrange(200)] = "changed"
            texts[len(texts)] = " ".join(words)
            groups[len(texts) - 1] = 4 * g
    half = _text(200).split()
    texts |= {100: " ".join(half), 101: " ".join(half[:100]) + " " + _text(100), 102: None, 103: " ", 104: "too short",
              105: "too  SHORT", 106: "short too", 107: "la " * 5000}
    groups |= {100: 100, 101: 101, 102: 102, 103: 102, 104: 104, 105: 104, 106: 106, 107: 107}
    docs = documents([*texts.items(), (None, "too short"), (3, texts[3])])
    rows = near_dedup.near_duplicates(spark, docs).collect()
    assert len(rows) == len(texts) + 2
    assert {x.doc_id: x.class_id for x in rows} == groups | {None: 104}
    assert near_dedup.near_duplicates(spark, documents([])).count() == 0


def test_copies_with_some_changed_words_are_found(spark, documents):
    texts, groups = [], []
    for g in range(60):
        words = _text(r.randrange(60, 500)).split()
        texts.append(" ".join(words))
        for share in (0.02, 0.05, 0.08):
            copy = list(words)
            for i in r.sample(range(len(copy)), int(share * len(copy))):  # changed, left out or doubled
                copy[i] = r.choice([r.choice(WORDS), "", f"{copy[i]} {copy[i]}"])
            texts.append(" ".join(copy))
        groups += [4 * g] * 4
    rows = near_dedup.near_duplicates(spark, documents(list(enumerate(texts)))).collect()
    found = {x.doc_id: x.class_id for x in rows}
    assert sum(found[i] == group for i, group in enumerate(groups)) >= 0.98 * len(groups)
    assert all(groups[i] == groups[c] for i, c in found.items())


def test_classes_equal_a_comparison_of_all_pairs(spark, documents):
    texts = [_text(80) for _ in range(12)]
    for _ in range(100):  # copies of copies drift away from the first
        words = r.choice(texts).split()
        for i in r.sample(range(len(words)), r.choice([1, 3, 6, 30])):
            words[i] = r.choice(WORDS)
        texts.append(" ".join(words))
    hashes = [near_dedup.word_hashes(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.aligned_similarity(hashes[i], hashes[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    found = {x.doc_id: x.class_id for x in near_dedup.near_duplicates(spark, documents(list(enumerate(texts)))).collect()}
    assert sum(found[i] == c for i, c in enumerate(root)) >= 0.97 * len(root)
    assert all(root[c] == root[i] for i, c in found.items())


def test_near_copies_are_found_whatever_their_ids(spark, documents):
    words = [_text(200).split() for _ in range(3)]
    a, b, c = (" ".join(w) for w in words)
    a_copy, b_copy, c_copy = (" ".join([*w[:90], "changed", *w[91:]]) for w in words)
    # Two texts share the id 5, and those of c have none.
    docs = documents([(1, a), (5, a_copy), (5, b), (7, b_copy), (None, c), (None, c_copy), (None, a_copy + " end")])
    found = near_dedup.near_duplicates(spark, docs).collect()
    assert sorted((x.doc_id or 0, x.class_id or 0) for x in found) == [(0, 0), (0, 0), (0, 1), (1, 1), (5, 1), (5, 5), (7, 5)]
    kept = [x.text for x in near_dedup.without_near_duplicates(spark, docs).collect()]
    assert len(kept) == 3 and {a, b} < set(kept) and set(kept) & {c, c_copy}


def test_plans_stay_small(spark, documents, monkeypatch):
    joins, verified = [], near_dedup._verified

    def counted(pairs, *rest):
        joins.append(pairs._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return verified(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_verified", counted)
    words = _text(200)
    assert near_dedup.near_duplicates(spark, documents([(1, words), (2, words + " more")])).distinct().count() == 2
    assert joins == [2]


def test_documents_linked_only_through_others_share_a_class(spark, documents):
    words = _text(300).split()
    chain = [" ".join(words)]
    for i in range(12):  # each differs little from the last, the ends a lot
        words[i * 20:i * 20 + 3] = ["new", str(i), "words"]
        chain.append(" ".join(words))
    rows = near_dedup.near_duplicates(spark, documents(list(enumerate(chain)))).collect()
    assert {x.class_id for x in rows} == {0}


def test_components_name_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(7, 3), (3, 9), (9, 7), (200, 5), (50, 50)]
    found = {x.node: x.root for x in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 131)} | {3: 3, 7: 3, 9: 3, 200: 5, 5: 5}
    assert components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_only_suffixes_that_equal_others_are_sorted_again(monkeypatch):
    text = np.random.default_rng(3).integers(97, 123, 50_000).astype(np.uint8)
    text[40_000:42_000] = text[1_000:3_000]
    sizes, sort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, **how: sizes.append(len(a) if a.dtype == np.int64 else 0) or sort(a, **how))
    order = suffix_array(text)
    monkeypatch.undo()
    data = text.tobytes()
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:i + 2_100])
    assert sum(sizes) < len(text)


def test_suffix_array_and_common_prefixes():
    for _ in range(400):
        letters = r.choice([b"a", b"ab", b"abcd", bytes(range(256))])
        s = bytes(r.choice(letters) for _ in range(r.randint(0, 50))) * r.randint(1, 4)
        order = sorted(range(len(s)), key=lambda i: s[i:])
        text = np.frombuffer(s, np.uint8)
        assert suffix_array(text).tolist() == order
        if len(s) > 1:
            shared = common_prefixes(text, np.array(order, np.int32))
            for a, b in zip(order, order[1:]):
                n = next((k for k in range(len(s) - max(a, b)) if s[a + k] != s[b + k]), len(s) - max(a, b))
                assert shared[b] == n


def _without_repeats(texts: list[str | None]) -> list[tuple]:
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            part = data[i:i + 100]
            if part in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_go(spark, documents, monkeypatch):
    passage, line = _text(60), "é" * 30 + " the same line again and again and over again, to the letter. "
    texts = [_text(80), passage, _text(30) + passage + _text(30), None, "", passage[:99], passage[:100], line * 9, line * 2,
             "a" * 5000, "a" * 120, _text(20) + passage[:150] + _text(5) + passage[40:260], passage, "ab" * 300, passage + passage]
    rows = repeats.repeated_passages(spark, documents(list(enumerate(texts))), digests_only=True).collect()
    assert [tuple(x)[1:] for x in sorted(rows)] == _without_repeats(texts)
    assert repeats.repeated_passages(spark, documents([])).count() == 0


def test_repeated_rows_and_missing_ids_have_an_order(spark, documents):
    text = _text(60)
    rows = repeats.repeated_passages(spark, documents([(4, text), (4, text), (None, text), (2, "b")])).collect()
    assert sorted((x.doc_id or 0, x.n_removed > 0) for x in rows) == [(0, False), (2, False), (4, True), (4, True)]


def test_a_line_among_different_texts_fills_no_shard(spark, documents, monkeypatch):
    line, sizes = " this line stands in every document, whatever is around it ", []
    texts = [f"{r.getrandbits(300):x}{line}{r.getrandbits(300):x}" for _ in range(15_000)]
    texts += [t[20:] for t in texts[::50]]
    rows = repeats.repeated_passages(spark, documents(list(enumerate(texts))), digests_only=True).collect()
    assert [tuple(x)[1:] for x in sorted(rows)] == _without_repeats(texts)

    sort = repeats.suffix_array
    monkeypatch.setattr(repeats, "suffix_array", lambda text: sizes.append(len(text)) or sort(text))
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    slices = [t.encode()[:180] for t in texts[:1000]]
    places = range(len(slices))
    batch = pa.RecordBatch.from_arrays(
        [pa.array([i // 990 for i in places]), pa.array(places), pa.array(places), pa.array([0] * len(slices), pa.int32()),
         pa.array(slices)], ["part", "doc_id", "row", "begin", "slice"])
    handed_on = sum(b.num_rows - b["crowded"].null_count for b in repeats._repeats_by_shard(iter([batch])))
    assert handed_on == 990 and 0 < max(sizes) <= 2 * 20_000


def test_rows_without_ids_are_told_apart(spark, documents):
    docs = documents([(None, "")] * 300_000)
    assert docs.select(repeats.row_key(docs).alias("row")).distinct().count() == 300_000
