"""Every corpus job over stored tables, against plain versions that follow its definition row by row."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from funnelspark.llm import jobs, near_dedup
from funnelspark.llm.tokens import VOCABULARY_FILE


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, list[int]]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return dict(zip(texts, (e.ids for e in library.encode_batch(list(texts.values()), add_special_tokens=False))))


def _bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _remainder(doc_id: int, of: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % of


def test_packed_documents(spark, folder, ids):
    pieces, ends = defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    assert {d: sorted(p) for d, p in pieces.items()} == {
        d: [(i, at, len(x := [*own, 0][at:at + 2048]), zlib.crc32(_bytes(x))) for i, at in enumerate(range(0, len(own) + 1, 2048))]
        for d, own in ids.items()}
    for spans in ends.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 2048 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_token_file_documents(spark, folder, ids):
    want, at = [], 0
    for d in sorted(ids):
        own = [*ids[d], 2]
        want.append((d, at, len(own), zlib.crc32(_bytes(own))))
        at += len(own)
    assert sorted(tuple(r)[:4] for r in jobs.token_file_documents(spark, folder).collect()) == want


def test_encoded_documents(spark, folder, ids):
    found = {r.doc_id: (r.n_tokens, r.ids_sha256) for r in jobs.encoded_documents(spark, folder).collect()}
    assert found == {d: (len(own), _sha256(_bytes(own))) for d, own in ids.items()}


def test_exact_duplicates(spark, folder, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups = defaultdict(list)
    for d, text in texts.items():
        groups[text.translate(lower)].append(d)
    want = sorted((d, max(g), len(g), d == max(g), _sha256(text)) for text, g in groups.items() for d in g)
    found = jobs.exact_duplicates(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, found)) == want


def test_near_duplicates(spark, folder, texts):
    words = {d: near_dedup.word_hashes(t) for d, t in texts.items()}
    root = {d: d for d in texts}

    def top(d: int) -> int:
        while root[d] != d:
            d = root[d]
        return d

    order = sorted(texts, key=lambda d: len(words[d]))
    sets = {d: set(words[d].tolist()) for d in texts}
    links = 0
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if len(words[a]) < 0.8 * len(words[b]):
                break
            if len(sets[a] & sets[b]) >= 0.6 * len(sets[b]) and (
                    np.array_equal(words[a], words[b]) or near_dedup.aligned_similarity(words[a], words[b])):
                links += 1
                root[max(top(a), top(b))] = min(top(a), top(b))
    found = {r.doc_id: r.class_id for r in jobs.near_duplicates(spark, folder).collect()}
    assert links and set(found) == set(texts)
    assert sum(found[d] == top(d) for d in texts) >= 0.98 * len(texts)
    assert all(top(c) == top(d) for d, c in found.items())


def test_document_secrets(spark, folder, texts):
    forms = (("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?(?P<s>[A-Za-z0-9+/_.=-]+)""", 6),
             ("access", "(?P<s>AKIA[A-Z0-9]+)", 20), ("hex", "(?P<s>[0-9a-f]+)", 24))
    found = {r.doc_id: r for r in jobs.document_secrets(spark, folder).collect()}
    assert set(found) == set(texts)
    for d, text in texts.items():
        spans = sorted((m.start(), i, m.end(), kind) for i, (kind, form, least) in enumerate(forms)
                       for m in re.finditer(form, text, re.A) if len(m["s"]) >= least)
        assert [found[d][f"n_{kind}"] for kind, *_ in forms] == [sum(s[3] == kind for s in spans) for kind, *_ in forms]
        base = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert found[d].base_sha256 == _sha256(",".join(base)) and set(base) <= set(found[d].spans.split(","))


def test_judged_urls(spark, folder):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = {r.page_id: r for r in jobs.judged_urls(spark, folder).collect()}
    assert set(found) == set(urls)
    for page, url in urls.items():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [h + p for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule = max(fits, key=len, default=None)
        assert (found[page].host, found[page].path, found[page].rule) == (host, path, rule)
        verdict = next((v for (h, p), v in rules.items() if h + p == rule), None)
        assert found[page].verdict == verdict if verdict else found[page].verdict in ("allow", "block")


def test_documents_without_repeats(spark, folder, texts):
    seen, want = set(), {}
    for d in sorted(texts):
        text = texts[d].encode()
        covered = np.zeros(len(text) + 1, int)
        for i in range(len(text) - 99):
            part = hashlib.blake2b(text[i:i + 100], digest_size=12).digest()
            if part in seen:
                covered[i] += 1
                covered[i + 100] -= 1
            seen.add(part)
        gone = covered.cumsum()[:-1] > 0
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        want[d] = (len(text), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()), _sha256(kept))
    found = jobs.documents_without_repeats(spark, folder).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want


def _vectors(spark, folder) -> tuple[np.ndarray, np.ndarray]:
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)}
    kept = np.array(sorted(rows))
    return kept, np.floor(256 * np.array([rows[i] for i in kept], np.float64)).astype(np.int64)


def test_largest_products(spark, folder):
    kept, x = _vectors(spark, folder)
    want = []
    for q in np.flatnonzero(kept % 50 == 0):
        scores = x @ x[q]
        best = [i for i in np.lexsort((kept, -scores)) if i != q][:5]
        want += [(kept[q], rank, kept[i], scores[i]) for rank, i in enumerate(best, 1)]
    found = jobs.largest_products(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_scores_of_documents_that_taught_nothing(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.quality_scores(spark, folder).collect()}
    assert set(found) == set(texts)
    assert all(r.held_out == (_remainder(d, 3) == 1) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for d, r in found.items())
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    right = [found[d].predicted == q for d, q in labels.items() if d in found and found[d].held_out and q is not None]
    assert np.mean(right) >= 0.8


def test_languages_of_documents_that_taught_nothing(spark, folder, texts):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert set(found) == set(texts) and all(r.held_out == (_remainder(d, 4) == 2) for d, r in found.items())
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[d])) for d, r in found.items())
    right = [found[d].lang_pred == lang for d, lang in langs.items() if found[d].held_out and lang and texts[d]]
    assert np.mean(right) >= 0.8
