"""The language network on invented languages: its slopes, its accuracy and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np

from funnelspark.llm import jobs, language

r = random.Random(4)
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "en", "ung", "ber"], "cc": ["é", "oux", "ette", "qui"]}


def _prose(lang: str, words: int) -> str:
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randrange(1, 4))) for _ in range(words))


def test_slopes_equal_measured_changes():
    network = language.Network.fresh(["aa", "bb", "cc"])
    network.values = {k: v.astype(np.float64) for k, v in network.values.items()}
    x, _ = language.stretches([_prose("aa", 30).encode(), b"short", _prose("cc", 12).encode()])
    labels = np.arange(len(x)) % 3

    def loss() -> float:
        p, inside = language._probabilities(network._read(x)), x.T != language.PAD
        return -(np.log(p[:, labels, np.arange(len(x))]) * inside).sum() / inside.sum()

    for name, slopes in network.slopes(x, labels).items():
        values, at = network.values[name], np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        old, losses = values[at], []
        for change in (0.01, -0.01):
            values[at] = old + change
            losses.append(loss())
        values[at] = old
        assert abs((losses[0] - losses[1]) / 0.02 - slopes[at]) < 1e-2 * abs(slopes[at]) + 1e-5, name


def test_held_out_documents_get_their_language(spark, tmp_path):
    rows = [(i, _prose(lang, r.randrange(3, 200)), lang) for i, lang in enumerate(r.choices(sorted(SYLLABLES), [8, 1, 1], k=600))]
    odd = [(600, None, "aa"), (601, "", "aa"), (602, "12 345 ?!", "bb"), (603, _prose("bb", 100_000), None)]
    # A wrong language on every held-out document shows that none of them is learnt from.
    held_out = {i for i, *_ in rows + odd if zlib.crc32(str(i).encode()) % 4 == 2}
    stored = [(i, t, "zz" if i in held_out else lang, 0.5) for i, t, lang in rows + odd]
    spark.createDataFrame(stored, "doc_id long, text string, lang string, score double").write.parquet(str(tmp_path / "documents.parquet"))
    found = {x.doc_id: x for x in jobs.document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == len(stored) and {i for i, x in found.items() if x.held_out} == held_out
    right = [found[i].lang_pred == lang for i, _, lang in rows if i in held_out]
    assert sum(right) >= 0.97 * len(right)
    assert [found[i].lang_pred for i in (600, 601, 602, 603)] == ["und", "und", "und", "bb"]
    assert all(0 <= x.score <= 1 for x in found.values())


def test_nothing_to_learn_from(spark, documents):
    docs = documents([(1, "some text"), (2, None), (None, "x")])
    network = language.learned(docs)
    assert {x.lang_pred for x in language.predicted(spark, docs, network).collect()} == {"und"}
    assert language.predicted(spark, documents([]), network).count() == 0
