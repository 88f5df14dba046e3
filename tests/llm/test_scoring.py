"""Secret scan, URL filter, quality network and vector search on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from funnelspark.llm import near_dedup, quality, secrets, top_k, url_filter

r = random.Random(3)
HEX = "0123456789abcdef"
BASE62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
FORMS = [("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                               re.I | re.A), 6),
         ("access", re.compile("(AKIA[A-Z0-9]+)"), 20), ("hex", re.compile("([0-9a-f]+)"), 24)]


def _drawn(letters: str, n: int) -> str:
    return "".join(r.choice(letters) for _ in range(n))


def _known(text: str) -> list[tuple]:
    found = [(m.start(), order, m.end(), kind) for order, (kind, form, least) in enumerate(FORMS)
             for m in form.finditer(text) if len(m.group(1)) >= least]
    return sorted(found)


def test_known_secrets_have_exact_places(spark, documents):
    # All credentials here are made up.
    texts = ["", None, 'token="token=abcdef', "token:abc token:abcdef", "PassWord = 'a.b-c/d'", "é𝄞 api_key: " + "x" * 6,
             "AKIA" + "Q" * 15, "AKIA" + "Q" * 16, "f" * 23, "f" * 24 + "g" + "0" * 40, "secret==abcdef password\t=abcdefg",
             'token=token"=abcdefgh', "word " * 20_000 + "token=abcdef " * 50, "apikey='" + "0a" * 20 + "'"]
    texts += [_drawn("aktoen=:\"' AKI0f", 80) + r.choice(["token", "secret"]) + _drawn("=: \"'ab", 12) for _ in range(200)]
    rows = secrets.with_secrets(documents(list(enumerate(texts)))).select("doc_id", "secrets").collect()
    for x in rows:
        found = [tuple(s) for s in x.secrets if s.kind != secrets.RANDOM]
        assert found == _known(texts[x.doc_id] or ""), texts[x.doc_id][:90]


def test_random_tokens_are_secrets_and_names_are_not(spark, documents):
    drawn = [_drawn(BASE62, 40) for _ in range(60)] + [_drawn(HEX, 40) for _ in range(60)]
    named = ["myVariableNameForTheUser1", "TheQuickBrownFoxJumps2OverTheLazyDog", "aaaaaaaaaaaaaaaa11111111AAAA",
             "/usr/local/share/Documents/Letters2024/", "0123456789abcdef0123456789abcdef", "internationalisation"]
    texts = dict(enumerate(drawn + named))
    rows = secrets.with_secrets(documents([(i, f"see {t} here") for i, t in texts.items()])).collect()
    random_ones = {x.doc_id for x in rows if any(s.kind == secrets.RANDOM for s in x.secrets)}
    assert len(random_ones & set(range(len(drawn)))) >= 0.95 * len(drawn)
    assert not random_ones & set(range(len(drawn), len(texts)))


def test_random_tokens_may_lack_a_class_of_characters(spark, documents):
    # All credentials here are made up.
    lower = "abcdefghijklmnopqrstuvwxyz"
    drawn = [_drawn(lower + "234567", 52) for _ in range(40)] + [_drawn(lower + "0123456789", 40) for _ in range(40)]
    drawn += [_drawn(BASE62[:52], 20) for _ in range(40)]
    words = ["uncharacteristically", "counterrevolutionaries", "electroencephalography", "some-long-name-with-hyphens",
             "TheQuickBrownFoxJumpsOverTheLazyDog", "INTERNATIONALISATION", "path/to/the/other/folder"]
    rows = secrets.with_secrets(documents([(i, f"see {t} here") for i, t in enumerate(drawn + words)])).collect()
    found = {x.doc_id for x in rows if any(s.kind == secrets.RANDOM for s in x.secrets)}
    assert len(found & set(range(len(drawn)))) >= 0.9 * len(drawn)
    assert not found & set(range(len(drawn), len(drawn) + len(words))), found


def test_secrets_are_replaced_and_the_rest_stays(spark, documents):
    docs = documents([(1, "é my token=abcdefgh, and AKIA" + "Z" * 16 + "."), (2, "nothing here"), (3, None), (4, "")])
    found = {x.doc_id: x.text for x in secrets.without_secrets(docs).collect()}
    assert found == {1: "é my [secret], and [secret].", 2: "nothing here", 3: None, 4: ""}
    assert secrets.without_secrets(documents([])).count() == 0


def test_longest_rule_decides(spark):
    urls = {"http://A.net/x": ("a.net", "/x", "net/", "block"), "https://www.example.net/en/1?q": (
        "www.example.net", "/en/1", "example.net/en/", "allow"), "http://notexample.net/en/": (
        "notexample.net", "/en/", "net/", "block"), "ftp://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "http://org/fr/": ("org", "/fr/", "org/fr/", "allow"), "http://a.net": ("a.net", "", None, None),
        "a.net/x": ("", "", None, None), None: ("", "", None, None), "x://y://z/": ("y:", "//z/", None, None),
        "http://a.org?x=/fr/": ("a.org", "", None, None)}
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule_note string")
    rows = url_filter.judged(pages).orderBy("page_id").collect()
    for x, (host, path, rule, verdict) in zip(rows, urls.values(), strict=True):
        assert (x.host, x.path, x.rule, x.rule_note) == (host, path, rule, "kept")
        assert x.verdict == verdict if verdict else x.verdict in ("allow", "block")


def test_models_tell_spellings_apart(spark):
    good = [f"http://news{i}.example.org/fr/story-of-the-day-{i}" for i in range(150)]
    poor = [f"http://xq{i}.net/zzkx-casino-win-{i}xx" for i in range(150)]
    open_ = [f"http://paper.io/story-of-the-week-{i}" for i in range(20)], [f"http://qx.io/casino-zzkx-{i}xx" for i in range(20)]
    rows = url_filter.judged(spark.createDataFrame([(u,) for u in good + poor + open_[0] + open_[1]], "url string")).collect()
    found = {x.url: x.verdict for x in rows}
    assert {found[u] for u in open_[0]} == {"allow"} and {found[u] for u in open_[1]} == {"block"}
    only_good = url_filter.judged(spark.createDataFrame([(u,) for u in good + open_[1]], "url string"))
    assert {x.verdict for x in only_good.collect()} == {"allow"}
    assert url_filter.judged(spark.createDataFrame([], "url string")).count() == 0


def test_models_read_the_whole_url(spark):
    good = [f"http://news{i}.example.org/fr/story-of-the-day-{i}" for i in range(150)]
    poor = [f"http://xq{i}.net/zzkx-casino-win-{i}xx" for i in range(150)]
    told = {"paper.io/story-of-the-week": "allow", "qx.io/casino-zzkx-win-xx": "block",
            "http://a.io/?story-of-the-day-story-of-the-day": "allow", "http://a.io/?zzkx-casino-win-zzkx-casino-win": "block"}
    rows = url_filter.judged(spark.createDataFrame([(u,) for u in [*good, *poor, *told]], "url string")).collect()
    assert {x.url: x.verdict for x in rows if x.url in told} == told


def test_repetition_is_measured_to_the_end():
    plain = bytes(range(128))
    assert quality.repetition(plain).max() == 0 and quality.repetition(b"").max() == 0
    assert quality.repetition(plain[:100] + b"\xf0\xf1\xf2" * 20)[1] == 57 / 64
    assert quality.repetition(b"abc" * 10)[1] == 27 / 64


def test_network_slopes_are_those_of_the_loss():
    network = quality.Network.fresh(1)
    network.values = {k: v.astype(np.float64) for k, v in network.values.items()}
    texts, labels = [b"some text that is long enough", b"", b"other \xc3\xa9 words " * 20], np.array([1.0, 0, 1])
    repeated, weights = np.stack([quality.repetition(t) for t in texts]).astype(np.float64), np.ones(3)

    def loss() -> float:
        p = network._scores(texts)
        return float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean())

    slopes = network.slopes(texts, repeated, labels, weights)
    for name, at in (("filters", (5, 3)), ("bytes", (ord("o"), 2)), ("hidden", (4, 1)), ("last", (2,)), ("offsets", (3,))):
        start = network.values[name][at]
        network.values[name][at] = start + 1e-5
        high = loss()
        network.values[name][at] = start - 1e-5
        measured = (high - loss()) / 2e-5
        network.values[name][at] = start
        assert slopes[name][at] == pytest.approx(measured, abs=1e-5)


def _labelled(spark, n: int):
    words = ["the", "house", "green", "river", "walks", "under", "bridge", "slowly", "morning", "letter"]
    rows, labels = [], []
    for i in range(n):
        text = [r.choice(words) for _ in range(r.randint(20, 200))]
        poor = i % 4 == 0
        rows.append((i, " ".join(w + "$%&" for w in text) if poor else " ".join(text)))
        labels.append((i, 0 if poor else 1, 0))
    return rows, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents_are_judged_rightly(spark, documents):
    rows, labels = _labelled(spark, 300)
    docs = documents([*rows, (1000, None), (1001, ""), (None, "the river")])
    scored = quality.scored(spark, docs, quality.learned(spark, docs, labels))
    found = {x.doc_id: x.score for x in scored.where(quality.held_out(F.col("doc_id"))).collect() if x.doc_id < 300}
    assert len(found) > 60 and np.mean([(s >= 0.5) == (i % 4 != 0) for i, s in found.items()]) > 0.97
    assert scored.count() == 303 and scored.where("score is null or score not between 0 and 1").count() == 0


def test_without_labels_every_document_is_good(spark, documents):
    docs = documents([(1, "a"), (2, "b")])
    network = quality.learned(spark, docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.scored(spark, docs, network).where("score > 0.5").count() == 2
    assert quality.scored(spark, documents([]), network).count() == 0


@pytest.mark.parametrize("tree_vectors", [8_192, 60])  # one tree, and crowded regions of several trees
def test_largest_products_match_brute_force(spark, monkeypatch, tree_vectors):
    monkeypatch.setattr(top_k, "TREE_VECTORS", tree_vectors)
    state = np.random.default_rng(4)
    vectors = state.normal(size=(700, 8))
    vectors[100:400] = vectors[100]  # one common vector
    odd = [(900, None), (910, [1.0, None]), (920, [float("nan")] * 8), (930, [float("inf")] * 8), (940, [0.5] * 3), (None, [1.0] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(20, vectors[20].tolist())]
    found = top_k.largest_products(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                   F.col("vec_id") % 10 == 0).collect()
    x = np.zeros((701, 8))
    x[:700] = np.floor(256 * vectors)
    x[700, :3] = 128
    ids = np.r_[np.arange(700), 940]
    want = []
    for q in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want += [(ids[q], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_k.largest_products(spark, none, F.col("vec_id") % 10 == 0).count() == 0


def test_pages_give_the_same_as_a_full_scan():
    state = np.random.default_rng(5)
    x = np.round(state.normal(size=(2000, 6)) * 50)
    x[:1000] += 200
    tree = top_k.MTree(np.arange(2000), x, page_vectors=32)
    for q in range(0, 2000, 97):
        scores = x @ x[q]
        want = [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(2000), -scores)) if i != q][:7]
        assert tree.largest(q, x[q], 7) == want


def test_pipeline_keeps_clean_documents(spark, documents, tmp_path):
    rows, labels = _labelled(spark, 200)
    clean = {i for i, _ in rows if i % 4}
    rows += [(500 + i, text) for i, text in rows[1:60:4]]  # exact copies of good documents
    rows.append((900, rows[1][1] + " my token=abcdefgh"))
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {x.doc_id for x in packed}
    texts = dict(rows)
    assert not {i for i in kept if i < 200 and i % 4 == 0}
    assert {texts[i] for i in clean} <= {texts[i] for i in kept} | {rows[1][1]}
    assert len({texts[i] for i in kept}) == len(kept)
    assert near_dedup.SIMILARITY == 0.8


def test_every_stage_takes_odd_rows_and_clashing_columns(spark, documents, tmp_path):
    rows, labels = _labelled(spark, 120)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(500, None), (501, ""), (502, None), (None, rows[1][1]), rows[1], rows[1], (503, "token=abcdefgh " + rows[2][1])]
    plain = documents([*rows, *odd])
    names = ("score", "secrets", "runs", "content", "node", "digest", "place", "row", "kept", "length", "_bytes", "_copy")
    docs = plain.select("*", *(F.lit(n).alias(n) for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name.replace(' ', '-')}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        assert all(x[n] == n for x in kept.distinct().collect() for n in names), name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    assert docs.where("text is null or text = ''").count() <= 1
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).select("doc_id").distinct().count() == docs.count()
    empty = documents([])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0, name
