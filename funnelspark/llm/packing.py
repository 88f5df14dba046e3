"""Best-two-fit packing of tokenised documents into training sequences.

How many pieces there are of each length fully determines a packing, and
there are at most ``capacity`` lengths. So the bins are planned on those counts
alone: each plan line is one filling (a multiset of lengths) with the number of
times it is used. The pieces then take their places in parallel, each by its
rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from funnelspark.llm.tokens import encode_texts, vocabulary_json
from funnelspark.session import new_work_path

CAPACITY = 2048
END_ID = 0
# Rows of one length that a single task ranks at most, on average.
RANKED_TOGETHER = 50_000


@dataclass(frozen=True)
class Filling:
    """Lengths that share a sequence, and how many sequences are filled so."""

    lengths: tuple[int, ...]
    copies: int


def plan_fillings(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Fillings that use up ``counts[length]`` pieces of every length.

    Each sequence is filled greedily with the longest piece that fits. When
    nothing more fits, its shortest piece gives way to the two unpacked pieces
    that fill the widened gap best, if they fill it better. A filling is used as
    often as the counts allow, which at least halves the count of one of its
    lengths, so there are at most ``capacity * log2(pieces)`` fillings.
    """
    left = counts.astype(np.int64).copy()
    left[0] = 0
    lengths = np.arange(capacity + 1)
    plan = []
    while left.any():
        free, chosen, gap = left.copy(), [], capacity
        while gap and (fitting := np.flatnonzero(free[:gap + 1])).size:
            chosen.append(int(fitting[-1]))
            free[chosen[-1]] -= 1
            gap -= chosen[-1]
        if gap and len(chosen) > 1:
            room = gap + chosen[-1]
            longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = np.flatnonzero(free[:room] > 0)
            second = longest[room - first]
            # A length left once cannot be taken twice: take the next shorter one.
            twice = (second == first) & (free[first] < 2)
            second = np.where(twice, longest[np.maximum(first - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if total.size and total.max() > chosen[-1]:
                best = int(total.argmax())
                chosen[-1:] = sorted((int(first[best]), int(second[best])), reverse=True)
        used = np.bincount(chosen, minlength=capacity + 1)
        copies = int((left[used > 0] // used[used > 0]).min())
        left -= copies * used
        plan.append(Filling(tuple(chosen), copies))
    return plan


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go, by runs of equal ranks, sorted by ``key``."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    RANKS = 1 << 48

    @classmethod
    def of(cls, plan: list[Filling], capacity: int) -> Places:
        taken = np.zeros(capacity + 1, np.int64)
        runs, sequence = [], 0
        for filling in plan:
            offset = 0
            for length in filling.lengths:
                runs.append((length * cls.RANKS + taken[length], sequence, offset))
                taken[length] += filling.copies
                offset += length
            sequence += filling.copies
        table = np.array(sorted(runs), np.int64).reshape(-1, 3)
        return cls(*table.T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length * self.RANKS + rank
        run = np.searchsorted(self.key, key, "right") - 1
        return self.sequence[run] + key - self.key[run], self.offset[run]


def cut_into_pieces(spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
                    vocabulary_path: str | None = None) -> DataFrame:
    """Token ids of every document and its end id, cut where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit). A null or empty
    text is a piece with the end id alone. Repeated rows give repeated pieces;
    other columns of ``docs`` are not read.
    """
    shared = spark.sparkContext.broadcast(vocabulary_json(vocabulary_path))
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [ids + end for ids in encode_texts(shared.value, b["text"].to_pylist())]
            cuts = [(row, i) for row, ids in enumerate(texts) for i in range(0, len(ids), step)]
            row, start = np.array(cuts, np.int64).reshape(-1, 2).T
            ids = [texts[r][i:i + step] for r, i in cuts]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(row)), pa.array(start // step, pa.int32()), pa.array(start // 4),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` is read twice and must give the same rows each time, as a stored
    table does. It needs ``doc_id``, ``piece`` and ``length``; its other columns
    are kept. Sequences are filled from offset 0 without gaps. Only the counts
    per length, at most ``capacity`` rows, reach the driver.
    """
    counted = pieces.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in counted:
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"a piece has {length} tokens; 1 to {capacity} are allowed")
        counts[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(Places.of(plan_fillings(counts, capacity), capacity))

    # A length may be that of a large share of all pieces, so its pieces are
    # ranked in groups, and each group starts where those before it end.
    groups = max(256, int(counts.sum()) // RANKED_TOGETHER)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy("length", "_group").count()
              .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (grouped.withColumn("_rank", F.row_number().over(order).cast("long") - 1)
              .join(starts, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = places.value.find(b["length"].to_numpy(), b["_rank"].to_numpy())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *map(pa.array, found)],
                                             [*b.schema.names[:-1], "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
                   vocabulary_path: str | None = None) -> DataFrame:
    """Packs every document of ``docs`` into sequences of at most ``capacity`` tokens.

    Returns the pieces of :func:`cut_into_pieces` with their ids and places. The
    pieces are first stored in the shared work folder, so that texts are encoded
    once. An empty table gives an empty result.
    """
    return pack(stored_pieces(spark, docs, capacity, end_id, vocabulary_path), capacity)


def stored_pieces(spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
                  vocabulary_path: str | None = None) -> DataFrame:
    """The pieces of :func:`cut_into_pieces`, written to the shared work folder and read back."""
    path = new_work_path(spark, "pieces")
    cut_into_pieces(spark, docs, capacity, end_id, vocabulary_path).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, its token ``ids`` and the ``doc_ids`` of its pieces in order."""
    placed = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(placed.alias("placed"))
            .select("sequence_id",
                    F.aggregate("placed", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
                    F.col("placed.doc_id").alias("doc_ids")))
