"""A byte-level convolutional network that tells good documents from poor ones.

A text's UTF-8 bytes are read in chunks of 16 that overlap by half and cover it to
the end. Each byte becomes a short learned vector, and each chunk goes through the
same learned filters. Beside them, fixed filters measure how much of a longer
chunk repeats what stood 2 to 24 bytes before, which shows stuttering text. The
highest answer of every filter over all chunks is all that counts, and a small
layer turns these into one probability. Only numpy is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from funnelspark.llm.batches import in_parts

CHUNK, STRIDE = 16, 8
BYTE_VALUES, BYTE_SIZE, FILTERS, HIDDEN = 257, 6, 32, 16
PAD = 256
LAGS = np.arange(2, 25)
LAG_CHUNK = 64
# The network learns from at most this many labelled documents.
MOST_EXAMPLES = 4_000
STEPS, BATCH, RATE = 600, 32, 0.01
BYTES_AT_ONCE = 400_000


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte values of all chunks of all texts, and where each text's chunks begin."""
    padded, counts = [], []
    for t in texts:
        n = max(1, -(-(len(t) - CHUNK) // STRIDE) + 1)
        x = np.full(STRIDE * (n + 1), PAD, np.int16)
        x[:len(t)] = np.frombuffer(t, np.uint8)
        padded.append(np.concatenate([x[:-STRIDE].reshape(n, STRIDE), x[STRIDE:].reshape(n, STRIDE)], axis=1))
        counts.append(n)
    return np.concatenate(padded), np.cumsum([0, *counts[:-1]])


def repetition(text: bytes) -> np.ndarray:
    """For every lag the largest share of a chunk's bytes that equal the byte so far before.

    The last chunk ends with the text and may overlap the one before. What a
    shorter text lacks of a chunk counts as not repeated.
    """
    x = np.frombuffer(text, np.uint8)
    out = np.zeros(len(LAGS), np.float32)
    for i, lag in enumerate(LAGS.tolist()):
        same = x[lag:] == x[:-lag]
        whole = len(same) // LAG_CHUNK * LAG_CHUNK
        most = same[:whole].reshape(-1, LAG_CHUNK).sum(axis=1).max(initial=0)
        out[i] = max(most, same[-LAG_CHUNK:].sum()) / LAG_CHUNK
    return out


@dataclass
class Network:
    """The learned values, by name."""

    values: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        r = np.random.default_rng(seed)
        pooled = FILTERS + len(LAGS)
        shapes = {"bytes": (BYTE_VALUES, BYTE_SIZE), "filters": (CHUNK * BYTE_SIZE, FILTERS), "offsets": (FILTERS,),
                  "hidden": (pooled, HIDDEN), "hidden_offsets": (HIDDEN,), "last": (HIDDEN,), "last_offset": (1,)}
        scale = {"bytes": 0.5, "filters": (CHUNK * BYTE_SIZE) ** -0.5, "hidden": pooled ** -0.5, "last": HIDDEN ** -0.5}
        return cls({k: (r.standard_normal(s) * scale.get(k, 0)).astype(np.float32) for k, s in shapes.items()})

    def pooled(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Highest filter answers per text, the chunks they came from, and the chunks."""
        v = self.values
        x, starts = chunks(texts)
        answers = v["bytes"][x].reshape(len(x), -1) @ v["filters"]
        ends = np.r_[starts[1:], len(x)]
        at = np.stack([answers[a:b].argmax(axis=0) + a for a, b in zip(starts, ends)])
        return np.maximum(answers[at, np.arange(FILTERS)] + v["offsets"], 0), at, x

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """The probability of each text to be good."""
        out, held, size = [], [], 0
        for t in texts:
            if held and size + len(t) > BYTES_AT_ONCE:
                out.append(self._scores(held))
                held, size = [], 0
            held.append(t)
            size += len(t)
        return np.concatenate([*out, self._scores(held)]) if held else np.zeros(0)

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        v = self.values
        features = np.hstack([self.pooled(texts)[0], np.stack([repetition(t) for t in texts])])
        return _sigmoid(np.maximum(features @ v["hidden"] + v["hidden_offsets"], 0) @ v["last"] + v["last_offset"])

    def slopes(self, texts: list[bytes], repeated: np.ndarray, labels: np.ndarray,
               weights: np.ndarray) -> dict[str, np.ndarray]:
        """How the weighted log loss changes with each value."""
        v = self.values
        pooled, at, x = self.pooled(texts)
        features = np.hstack([pooled, repeated])
        hidden = np.maximum(features @ v["hidden"] + v["hidden_offsets"], 0)
        error = ((_sigmoid(hidden @ v["last"] + v["last_offset"]) - labels) * weights / len(texts)).astype(np.float32)
        to_hidden = error[:, None] * v["last"] * (hidden > 0)
        to_pooled = (to_hidden @ v["hidden"].T)[:, :FILTERS] * (pooled > 0)
        seen = v["bytes"][x[at]].reshape(*at.shape, -1)
        to_bytes = np.zeros_like(v["bytes"])
        np.add.at(to_bytes, x[at], (to_pooled[:, :, None] * v["filters"].T).reshape(*at.shape, CHUNK, BYTE_SIZE))
        return {"bytes": to_bytes, "filters": np.einsum("df,dfk->kf", to_pooled, seen), "offsets": to_pooled.sum(axis=0),
                "hidden": features.T @ to_hidden, "hidden_offsets": to_hidden.sum(axis=0), "last": hidden.T @ error,
                "last_offset": error.sum(keepdims=True)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(np.float64), -30, 30)))


def trained(texts: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> Network:
    """Learns by about so many of Adam's steps; both labels weigh the same in total."""
    network = Network.fresh(seed)
    labels = np.asarray(labels, np.float64)
    share = labels.mean() if len(labels) else 1.0
    if share in (0.0, 1.0):  # nothing to tell apart: everything has the one label
        network.values["last"][:] = 0
        network.values["last_offset"][:] = 5.0 if share else -5.0
        return network
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    repeated = np.stack([repetition(t) for t in texts])
    r, step, epochs = np.random.default_rng(seed), 0, -(-steps * BATCH // len(texts))
    mean = {k: np.zeros_like(x) for k, x in network.values.items()}
    square = {k: np.zeros_like(x) for k, x in network.values.items()}
    for epoch in range(epochs):
        order = r.permutation(len(texts))
        rate = RATE * (1 - epoch / epochs)
        for i in range(0, len(order), BATCH):
            some, step = order[i:i + BATCH], step + 1
            for k, g in network.slopes([texts[j] for j in some], repeated[some], labels[some], weights[some]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                network.values[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                                      / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return network


def held_out(doc_id: Column) -> Column:
    """Documents that are never learnt from, a third of all."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned(spark: SparkSession, docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> Network:
    """A network for ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents that aren't held out.

    It learns on the driver from at most ``most`` documents, taken in the order of
    a hash of their id. Labels that are null or contradict each other are left
    out. Without labels every document counts as good.
    """
    usable = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # At most ``most`` ids and labels go to every task.
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
             .join(F.broadcast(usable.select("doc_id", "quality")), "doc_id").orderBy("doc_id").limit(most))
    examples = found.select("text", "quality").toArrow()
    return trained(examples["text"].to_pylist(), examples["quality"].to_numpy())


def scored(spark: SparkSession, docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``score``, the probability of each whole ``text`` to be good.

    A null text counts as empty, and an empty one gets a score as any other.
    Columns are kept, but for one named ``score``, which is replaced.
    """
    shared = spark.sparkContext.broadcast(network)
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("score", pa.array(shared.value.scores(_bytes(b)), pa.float64()))

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def without_poor(spark: SparkSession, docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is good with a probability of ``least`` or more.

    All columns are kept as they are, also one named ``score``. A null text counts as empty.
    """
    shared = spark.sparkContext.broadcast(network)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(shared.value.scores(_bytes(b)) >= least, pa.bool_()))

    return docs.mapInArrow(good, docs.schema)


def _bytes(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts one by one, as all of them at once would take several times the batch's memory."""
    return (t.encode() if t else b"" for part in in_parts([batch]) for t in part["text"].to_pylist())
