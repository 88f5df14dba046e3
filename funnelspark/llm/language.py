"""Tells the language of documents by a bidirectional gated recurrent network over bytes.

A text's UTF-8 bytes are cut into stretches of 64 that cover all of it. One network
reads each stretch from its start and one from its end. What both know at a byte gives
that byte's probability for every language, and the mean over all bytes is the
document's. The network learns by backpropagation through time, in numpy alone.

Gates use x / (1 + |x|) instead of the exponential curves: it has the same shape, needs
a few cheap steps for each of the many values of every byte, and its slope follows from
its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STRETCH, STATE = 64, 12
PAD, BYTE_VALUES = 256, 257
# The network learns from pieces of at most so many documents of each language and of all.
PER_LANGUAGE, MOST_EXAMPLES, PIECE_CHARACTERS = 500, 8_000, 384
STEPS, BATCH, RATE = 350, 128, 0.02
# Stretches read side by side: their states stay in a core's cache.
READ_TOGETHER = 512
UNKNOWN = "und"


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into padded stretches, and the number of the text each belongs to."""
    counts = np.array([-(-len(t) // STRETCH) for t in texts], np.int64)
    flat = np.full(int(counts.sum()) * STRETCH, PAD, np.int16)
    at = 0
    for t, n in zip(texts, counts.tolist()):
        flat[at:at + len(t)] = np.frombuffer(t, np.uint8)
        at += n * STRETCH
    return flat.reshape(-1, STRETCH), np.repeat(np.arange(len(texts)), counts)


def _bent(x: np.ndarray, spare: np.ndarray) -> None:
    """Turns x into x / (1 + |x|) in place."""
    np.abs(x, out=spare)
    spare += 1
    x /= spare


def _probabilities(answers: np.ndarray) -> np.ndarray:
    """Turns the answers, with the languages on the second axis, into probabilities in place."""
    answers -= answers.max(axis=1, keepdims=True)
    np.exp(answers, out=answers)
    answers /= answers.sum(axis=1, keepdims=True)
    return answers


@dataclass
class Network:
    """The languages told apart and the learned values; the first axis is the reading direction."""

    languages: list[str]
    values: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 11) -> Network:
        r = np.random.default_rng(seed)
        shapes = {"bytes": (2, BYTE_VALUES, 3 * STATE), "states": (2, 3 * STATE, STATE),
                  "answers": (2, len(languages), STATE), "offsets": (len(languages), 1)}
        scale = {"bytes": 0.3, "states": STATE ** -0.5, "answers": STATE ** -0.5}
        return cls(languages, {k: (r.standard_normal(s) * scale.get(k, 0)).astype(np.float32) for k, s in shapes.items()})

    def _read(self, x: np.ndarray, kept: list | None = None) -> np.ndarray:
        """The answer for each (byte, language, stretch); ``kept`` collects what learning needs."""
        v, n = self.values, len(x)
        from_start, from_end = x.T.astype(np.intp), x.T[::-1].astype(np.intp)
        out = np.empty((2, STRETCH, len(self.languages), n), np.float32)
        h, taken = np.zeros((2, STATE, n), np.float32), np.empty((n, 3 * STATE), np.float32)

        def room() -> list[np.ndarray]:
            return [np.empty((2, k * STATE, n), np.float32) for k in (3, 2, 1, 1)]

        (seen, spare_gates, spare, step), (before, gates, new, _) = room(), room()
        for t in range(STRETCH):
            for direction, places in enumerate((from_start[t], from_end[t])):
                seen[direction] = np.take(v["bytes"][direction], places, axis=0, out=taken, mode="clip").T
            np.matmul(v["states"], h, out=before)
            np.add(seen[:, :2 * STATE], before[:, :2 * STATE], out=gates)
            _bent(gates, spare_gates)
            gates *= 0.5
            gates += 0.5
            np.multiply(gates[:, STATE:], before[:, 2 * STATE:], out=new)
            new += seen[:, 2 * STATE:]
            _bent(new, spare)
            np.subtract(new, h, out=step)
            step *= gates[:, :STATE]
            if kept is None:
                h += step
            else:
                kept.append((h, gates, new, before[:, 2 * STATE:]))
                h, (before, gates, new, _) = h + step, room()
            np.matmul(v["answers"], h, out=out[:, t])
        out[0] += out[1, ::-1]
        out[0] += v["offsets"]
        return out[0]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row per text: the mean of its bytes' probabilities, zeros for an empty text."""
        total = np.zeros((len(texts), len(self.languages)))
        x, owner = stretches(texts if self.languages else [])
        for i in range(0, len(x), READ_TOGETHER):
            some = x[i:i + READ_TOGETHER]
            found = _probabilities(self._read(some))
            found *= (some.T != PAD)[:, None]
            np.add.at(total, owner[i:i + READ_TOGETHER], found.sum(axis=0).T)
        return total / np.maximum([len(t) for t in texts], 1)[:, None]

    def slopes(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss over all bytes changes with each value."""
        v, kept = self.values, []
        error = _probabilities(self._read(x, kept))
        error[:, labels, np.arange(len(x))] -= 1
        inside = (x.T != PAD)[:, None]
        error *= inside / np.float32(max(1, inside.sum()))
        both = np.stack([error, error[::-1]])
        out = {k: np.zeros_like(a) for k, a in v.items()}
        out["offsets"] = error.sum(axis=(0, 2))[:, None]
        to_bytes = np.empty((2, STRETCH, len(x), 3 * STATE), np.float32)
        to_h = np.zeros((2, STATE, len(x)), np.float32)
        for t in reversed(range(STRETCH)):
            h, gates, new, recalled = kept[t]
            update, reset = gates[:, :STATE], gates[:, STATE:]
            out["answers"] += both[:, t] @ (h + update * (new - h)).transpose(0, 2, 1)
            to_h += v["answers"].transpose(0, 2, 1) @ both[:, t]
            to_new = to_h * update * (1 - np.abs(new)) ** 2
            to_gates = np.concatenate([to_h * (new - h), to_new * recalled], axis=1)
            to_gates *= 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
            to_before = np.concatenate([to_gates, to_new * reset], axis=1)
            to_bytes[:, t] = np.concatenate([to_gates, to_new], axis=1).transpose(0, 2, 1)
            out["states"] += to_before @ h.transpose(0, 2, 1)
            to_h = to_h * (1 - update) + v["states"].transpose(0, 2, 1) @ to_before
        for direction, seen in enumerate((x.T, x.T[::-1])):
            order = np.argsort(seen, axis=None, kind="stable")
            ranked = seen.ravel()[order]
            starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
            out["bytes"][direction, ranked[starts]] = np.add.reduceat(
                to_bytes[direction].reshape(-1, 3 * STATE)[order], starts)
        return out


def trained(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 11) -> Network:
    """Learns by Adam's steps; every language is drawn equally often."""
    network = Network.fresh(sorted(set(labels)), seed)
    x, owner = stretches(texts)
    if not len(x):
        return network
    wanted = np.searchsorted(network.languages, np.array(labels))[owner]
    of = [np.flatnonzero(wanted == k) for k in range(len(network.languages))]
    of = [places for places in of if len(places)]
    r = np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(a) for k, a in network.values.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = np.array([r.choice(of[k]) for k in r.integers(len(of), size=BATCH)])
        slopes = network.slopes(x[some], wanted[some])
        size = np.sqrt(sum(float((g * g).sum()) for g in slopes.values()))
        rate = RATE * (1 - (step - 1) / steps)
        for k, g in slopes.items():
            g = g / max(1.0, size)
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            network.values[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                                  / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return network


def learned(docs: DataFrame, per_language: int = PER_LANGUAGE, most: int = MOST_EXAMPLES) -> Network:
    """A network for the values of ``lang`` in ``docs`` (``doc_id``, ``text``, ``lang``).

    It learns on the driver from pieces of 384 characters, one from each of at most
    ``per_language`` documents of a language and ``most`` in all, chosen by a hash of
    their id. Rows without an id, a language or any text teach nothing.
    """
    order = F.xxhash64("doc_id")
    usable = docs.where("doc_id is not null and lang is not null").select("doc_id", "lang", F.pmod(order, F.lit(64)).alias("part"))
    # Two steps, as one language may have most of the rows.
    for keys in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order, "doc_id"))
        usable = usable.withColumn("rank", rank).where(F.col("rank") <= per_language)
    chosen = usable.orderBy("rank", "lang").limit(most).select("doc_id").distinct()
    start = F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.greatest(F.length("text") - PIECE_CHARACTERS, F.lit(0)) + 1)
    piece = F.substring("text", start.cast("int") + 1, F.lit(PIECE_CHARACTERS))
    # At most ``most`` ids go to every task.
    found = (docs.where("text is not null and lang is not null").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", F.col("lang").cast("string").alias("lang"), piece.cast("binary").alias("piece"))
             .orderBy("doc_id", "lang", "piece").limit(most).select("lang", "piece").toArrow())
    return trained(found["piece"].to_pylist(), found["lang"].to_pylist())


def predicted(spark: SparkSession, docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its probability, from every row's whole ``text``.

    A text that is null or has no letter gets ``und`` and a score of 0, as do all texts
    if the network knows no language. Equally likely languages go by their
    alphabetical order. Other columns of ``docs`` are not read.
    """
    shared = spark.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*shared.value.languages, UNKNOWN])
        for b in batches:
            found = shared.value.probabilities([t or b"" for t in b["text"].to_pylist()])
            found = np.column_stack([found, np.zeros(len(found))])
            best = found.argmax(axis=1)
            best[found.max(axis=1) == 0] = len(languages) - 1
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(languages[best].tolist(), pa.string()),
                 pa.array(np.minimum(found[np.arange(len(best)), best], 1.0), pa.float64())], ["doc_id", "lang_pred", "score"])

    text = F.col("text").cast("string")
    return (docs.select("doc_id", F.when(text.rlike(r"\p{L}"), text).cast("binary").alias("text"))
            .mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"))
