"""Compresses vectors to one small number per part, with codebooks learnt in whole numbers.

Every vector is cut into equal parts, and each part becomes the index of the nearest
entry in that position's codebook. Distances are compared after an integer
Walsh-Hadamard transform, which only adds and subtracts: it multiplies all squared
distances by its size and gathers most of a smooth part's energy in the values of low
sequency. Summed in that order, most entries soon exceed the full distance of a promising
one and are dropped. All sums are whole numbers, so results don't depend on how the rows
are dealt out.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS = 16, 64, 2
LARGEST = 2**63 - 1
# Vectors whose distances to all entries are held at once.
COMPARED_TOGETHER = 2_048


@lru_cache
def _by_sequency(size: int) -> np.ndarray:
    """The places of the transform's values by how often their rows change sign."""
    rows = np.ones((1, 1), np.int8)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1), kind="stable")


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """The transform of the last axis, filled up with zeros to a power of two, in sequency order."""
    size = 1 << max(0, x.shape[-1] - 1).bit_length()
    out = np.zeros((*x.shape[:-1], size), x.dtype)
    out[..., :x.shape[-1]] = x
    half = 1
    while half < size:
        pairs = out.reshape(*x.shape[:-1], -1, 2, half)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(out.shape)
        half *= 2
    return out[..., _by_sequency(size)]


def _exact_type(largest: int, size: int) -> type:
    """The smallest kind of number that holds the transform's squared distances; Python's own have no bound."""
    most = (2 * largest * size) ** 2 * size
    return np.int32 if most < 2**31 else np.int64 if most < 2**63 else object


def _largest(x: np.ndarray) -> int:
    return max(int(x.max(initial=0)), -int(x.min(initial=0)))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest ``entries`` to each of ``parts``, and its squared distance."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    kind = _exact_type(max(_largest(parts), _largest(entries)), size)
    x, y = (walsh_hadamard(a.astype(kind)) for a in (parts, entries))
    codes, errors = np.empty(len(x), np.int64), np.empty(len(x), object if kind is object else np.int64)
    for i in range(0, len(x), COMPARED_TOGETHER):
        some = x[i:i + COMPARED_TOGETHER]
        sums = (some[:, :1] - y[:, 0]) ** 2
        promising = sums.argmin(axis=1)
        most = ((some - y[promising]) ** 2).sum(axis=1)
        row, entry = np.nonzero(sums <= most[:, None])
        left = sums[row, entry]
        for k in range(1, size):
            left = left + (some[row, k] - y[entry, k]) ** 2
            near = left <= most[row]
            row, entry, left = row[near], entry[near], left[near]
        first = np.searchsorted(row, np.arange(len(some)))
        least = np.minimum.reduceat(left, first)
        at = np.flatnonzero(left == least[row])
        at = at[np.searchsorted(row[at], np.arange(len(some)))]
        codes[i:i + len(some)], errors[i:i + len(some)] = entry[at], least // size
    return codes, errors


def whole_parts(vectors: pa.ListArray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and theirs as floor(256 x), cut into ``parts``.

    Each vector is cut into parts of one length, the last ones filled up with zeros,
    as are the parts of shorter vectors. Values beyond a long count as its bounds.
    """
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 256)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(owner[~np.isfinite(values)], minlength=len(sizes)) == 0)
    width = -(-sizes // parts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept, new = usable[owner], np.cumsum(usable) - 1
    values, owner, place = values[kept], owner[kept], place[kept]
    out = np.zeros((int(usable.sum()), parts, int(width[usable].max(initial=0))), np.int64)
    within = np.abs(values) < 2.0**63
    whole = np.where(within, values, 0).astype(np.int64)
    whole[~within] = np.where(values[~within] > 0, LARGEST, -LARGEST)
    out[new[owner], place // width[owner], place % width[owner]] = whole
    return usable, out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[-1], b.shape[-1], 1)
    return tuple(np.pad(x, [(0, 0)] * (x.ndim - 1) + [(0, width - x.shape[-1])]) for x in (a, b))


def _vectors(embeddings: DataFrame, *others: str) -> DataFrame:
    return embeddings.select(*others, F.col("embedding").cast("array<double>").alias("embedding"))


def first_codebooks(embeddings: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the usable vectors with the smallest ids; those without an id come last."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(whole_parts(b["embedding"], 1)[0]))

    some = _vectors(embeddings, "vec_id")
    first = (some.mapInArrow(usable, some.schema).orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries)
             .select("embedding").toArrow()["embedding"].combine_chunks())
    return whole_parts(first, parts)[1].transpose(1, 0, 2)


def _moved(spark: SparkSession, embeddings: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    shared = spark.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, object)
        for b in batches:
            vectors, wider = _same_width(whole_parts(b["embedding"], len(books))[1], books)
            if wider.shape[-1] > sums.shape[-1]:
                sums = np.pad(sums, [(0, 0), (0, 0), (0, wider.shape[-1] - sums.shape[-1])])
            kind = np.int64 if _largest(vectors) * max(1, len(vectors)) < 2**63 else object
            for part, entries in enumerate(wider):
                codes, _ = nearest(vectors[:, part], entries)
                added = np.zeros((len(entries), vectors.shape[-1]), kind)
                np.add.at(added, codes, vectors[:, part].astype(kind))
                sums[part, :, :vectors.shape[-1]] += added
                counts[part] += np.bincount(codes, minlength=len(entries))
        part, entry, place = (a.ravel() for a in np.indices(sums.shape))
        used = counts[part, entry] > 0
        total = [decimal.Decimal(int(s)) for s in sums.ravel()[used]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[used]), pa.array(entry[used]), pa.array(place[used]), pa.array(counts[part, entry][used]),
             pa.array(total, pa.decimal128(38, 0))], ["part", "entry", "place", "n", "total"])

    # One row per number in the codebooks reaches the driver.
    found = (_vectors(embeddings).mapInArrow(add_up, "part long, entry long, place long, n long, total decimal(38,0)")
             .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))).collect()
    width = max([books.shape[-1], *(row.place + 1 for row in found)])
    moved = np.pad(books, [(0, 0), (0, 0), (0, width - books.shape[-1])])
    members = {}
    for row in found:
        members[row.part, row.entry] = max(row.n, members.get((row.part, row.entry), 0))
    for row in found:
        # Shorter vectors count as zeros at places that only longer ones have.
        moved[row.part, row.entry, row.place] = int(row.total) // members[row.part, row.entry]
    return moved


def learned_codebooks(spark: SparkSession, embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                      rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as (part, entry, component), from the first vectors by ``rounds`` of assigning and averaging.

    There are fewer entries if there are fewer usable vectors. Entries without
    members stay as they are.
    """
    books = first_codebooks(embeddings, parts, entries)
    for _ in range(rounds if books.size else 0):
        books = _moved(spark, embeddings, books)
    return books


def compressed(spark: SparkSession, embeddings: DataFrame, books: np.ndarray) -> DataFrame:
    """The columns of ``embeddings`` but the vector, with ``code`` and ``error`` for every usable row.

    ``code`` has one byte per part, the index of its nearest entry, the first of equally
    near ones. ``error`` is the sum of the squared distances, at most the largest
    long. Rows whose vector is null or holds a null or non-finite component are
    left out. Columns named ``code`` or ``error`` are replaced.
    """
    shared = spark.sparkContext.broadcast(books)
    others = [c for c in embeddings.columns if c not in ("embedding", "code", "error")]
    rows = _vectors(embeddings, *(F.col(f"`{c}`") for c in others))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            usable, vectors = whole_parts(b["embedding"], shared.value.shape[0] or 1)
            vectors, books = _same_width(vectors, shared.value)
            codes, errors = np.zeros(vectors.shape[:2], np.uint8), np.zeros(len(vectors), object)
            for part, entries in enumerate(books if len(vectors) else ()):
                codes[:, part], error = nearest(vectors[:, part], entries)
                errors += error
            kept = b.drop_columns(["embedding"]).filter(pa.array(usable))
            kept = kept.append_column("code", pa.array([c.tobytes() for c in codes], pa.binary()))
            yield kept.append_column("error", pa.array(np.minimum(errors, LARGEST).tolist(), pa.int64()))

    schema = rows.drop("embedding").schema.add("code", "binary").add("error", "long")
    return rows.mapInArrow(compress, schema)
