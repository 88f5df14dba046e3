"""Removes every passage of 100 bytes or more that occurs earlier in the corpus.

A string of 100 bytes repeats only where all its parts do, so strings are dealt
out by content: each goes by the smallest hash among its 16-byte parts. Equal
strings share it, and strings that start side by side mostly share it too, which
makes them one slice of text. Slices whose smallest part occurs nowhere else
need no further look. The others are brought together by that part and joined
to shards of bounded size. Each shard is sorted as a suffix array; equal strings
are neighbours there, told by their common prefixes, and all but the first of
them are repeats.

A short line that stands in many documents, with other text around it each time,
gives one part more slices than a shard can hold. The strings of such a part are
dealt out once more, each by its whole content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.llm.suffixes import common_prefixes, suffix_array
from funnelspark.session import new_work_path

LENGTH = 100
PART = 16
# Bytes of text hashed, or sorted, at once.
HASHED_TOGETHER = 1_000_000
SHARD_BYTES = 2_000_000
# Longer slices, as of a text that repeats one letter, are taken in parts of so many strings.
STRINGS_TOGETHER = 1_000
# Stands for a missing doc_id, before all others.
NO_ID = -2**63
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _extreme(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = of(values[:-reach], values[reach:])
        reach *= 2
    return of(values[:len(values) - width + reach], values[width - reach:]) if width > reach else values


def slices(text: bytes, ends: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Runs of strings that share their smallest part, for documents that end at ``ends`` in ``text``.

    Columns: the part's hash, the first string's place in ``text``, how many
    strings follow each other, and how often the part occurs in them.
    """
    if len(text) < length:
        return np.zeros((0, 4), np.int64)
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    parts = (words[:-8] * FACTORS[0]) ^ ((words[8:] ^ (words[:-8] >> np.uint64(31))) * FACTORS[1])
    parts ^= parts >> np.uint64(32)
    parts *= FACTORS[0]
    inside = length - PART + 1
    smallest = _extreme(parts, inside, np.minimum)
    # A string must end in the document it starts in.
    starts = np.r_[0, ends[:-1]]
    within = np.zeros(len(smallest) + 1, np.int64)
    long = ends - starts >= length
    np.add.at(within, starts[long], 1)
    np.add.at(within, ends[long] - length + 1, -1)
    valid = np.cumsum(within[:-1]) > 0
    begins = valid & np.r_[True, (smallest[1:] != smallest[:-1]) | ~valid[:-1]]
    begins[starts[long]] = True
    first = np.flatnonzero(begins)
    stops = np.flatnonzero(np.r_[begins[1:] | ~valid[1:], True] & valid)
    # Places of parts that are the smallest of some string around them.
    padded = np.r_[np.zeros(inside - 1, np.uint64), smallest, np.zeros(inside - 1, np.uint64)]
    chosen = np.flatnonzero(parts == _extreme(padded, inside, np.maximum))
    low, high = np.searchsorted(chosen, first), np.searchsorted(chosen, stops + inside)
    times = high - low
    # Where several stand in a run's text, count those with the run's own hash.
    many = np.flatnonzero(times > 1)
    run = np.repeat(many, times[many])
    at = np.arange(len(run)) - np.repeat(np.cumsum(times[many]) - times[many], times[many]) + low[run]
    own = parts[chosen[at]] == smallest[first[run]]
    times[many] = np.bincount(run[own], minlength=len(first))[many]
    return np.stack([smallest[first].view(np.int64), first, stops - first + 1, times], axis=1)


def _found_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per slice; ``strings`` is negative where the slice holds its part more than once."""
    for b in batches:
        texts = [t or b"" for t in b["text"].to_pylist()]
        at = 0
        while at < len(texts):
            held = [texts[at]]
            size = len(texts[at])
            while at + len(held) < len(texts) and size + len(texts[at + len(held)]) <= HASHED_TOGETHER:
                held.append(texts[at + len(held)])
                size += len(held[-1])
            ends = np.cumsum([len(t) for t in held])
            found = slices(b"".join(held), ends)
            document = np.searchsorted(ends, found[:, 1], "right")
            row = pa.array(document + at)
            begin = found[:, 1] - np.r_[0, ends][document]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 0]), b["doc_id"].take(row), b["row"].take(row), pa.array(begin, pa.int32()),
                 pa.array(np.where(found[:, 3] > 1, -found[:, 2], found[:, 2]), pa.int32())],
                ["part", "doc_id", "row", "begin", "strings"])
            at += len(held)


def _cut_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each document's slices, one row per slice."""
    for b in batches:
        found = b["slices"].flatten()
        row = np.repeat(np.arange(b.num_rows), np.diff(b["slices"].offsets.to_numpy()))
        begin, strings = found.field("begin").to_numpy(), found.field("strings").to_numpy()
        texts = b["text"].to_pylist()
        for i in range(0, len(row), 20_000):
            some = slice(i, i + 20_000)
            cut = [texts[r][s:s + n + LENGTH - 1] for r, s, n in zip(row[some], begin[some], strings[some])]
            rows = pa.array(row[some])
            yield pa.RecordBatch.from_arrays(
                [found.field("part")[some], b["doc_id"].take(rows), b["row"].take(rows), found.field("begin")[some],
                 pa.array(cut, pa.binary())], ["part", "doc_id", "row", "begin", "slice"])


@dataclass
class Shard:
    """Slices in the order of their part and document, the text of equal ones held once."""

    texts: list[bytes] = field(default_factory=list)
    owners: list[tuple] = field(default_factory=list)
    size: int = 0

    def add(self, text: bytes, owner: tuple) -> None:
        self.texts.append(text)
        self.owners.append(owner)
        self.size += len(text)

    def take_last(self, n: int) -> list[tuple]:
        """Removes the last ``n`` slices and returns each one's owner and text."""
        at = len(self.texts) - n
        taken = list(zip(self.owners[at:], self.texts[at:]))
        del self.texts[at:], self.owners[at:]
        self.size -= sum(len(text) for _, text in taken)
        return taken

    def repeats(self) -> Iterator[tuple]:
        """``doc_id``, ``row``, ``begin`` and ``end`` of passages made of strings that occur earlier."""
        if not self.texts:
            return
        text = np.frombuffer(b"".join(self.texts), np.uint8)
        ends = np.cumsum([len(t) for t in self.texts])
        order = suffix_array(text)
        shared = common_prefixes(text, order)
        is_start = np.zeros(len(text) + 1, np.int64)
        np.add.at(is_start, np.r_[0, ends[:-1]], 1)
        np.add.at(is_start, ends - LENGTH + 1, -1)
        is_start = np.cumsum(is_start[:-1]) > 0
        # Neighbours with a common prefix of the full length hold the same string.
        same = np.cumsum(shared[order] < LENGTH)
        kept = is_start[order]
        order, same = order[kept], same[kept]
        groups = np.flatnonzero(np.r_[True, same[1:] != same[:-1]])
        first = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.r_[groups, len(order)]))
        repeated = np.sort(order[order != first])
        if not len(repeated):
            return
        owner = np.searchsorted(ends, repeated, "right")
        new = np.flatnonzero(np.r_[True, (np.diff(repeated) != 1) | (np.diff(owner) != 0)])
        last = np.r_[new[1:] - 1, len(repeated) - 1]
        starts = np.r_[0, ends]
        for i, a, b in zip(owner[new].tolist(), repeated[new].tolist(), repeated[last].tolist()):
            doc_id, row, begin = self.owners[i]
            yield doc_id, row, begin + a - int(starts[i]), begin + b - int(starts[i]) + LENGTH


def _repeats_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes slices sorted by part, document and place; a shard ends between two parts.

    Returns repeated passages, and with their text (``crowded``) the slices of
    parts that no shard can hold, whose strings are still to be compared.
    """
    def pieces() -> Iterator[tuple]:
        for b in batches:
            for key, doc_id, row, begin, text in zip(*(c.to_pylist() for c in b.columns)):
                for i in range(0, len(text) - LENGTH + 1, STRINGS_TOGETHER):
                    yield key, (doc_id, row, begin + i), text[i:i + STRINGS_TOGETHER + LENGTH - 1]

    def rows() -> Iterator[tuple]:
        shard, part, seen, size = Shard(), None, set(), 0
        for key, owner, text in pieces():
            if key != part:
                part, seen, size = key, set(), 0
                if shard.size >= SHARD_BYTES:
                    yield from ((*found, None) for found in shard.repeats())
                    shard = Shard()
            if text in seen:  # an equal slice came earlier, so all of this one repeats
                yield *owner, owner[2] + len(text), None
                continue
            if size <= SHARD_BYTES < size + len(text):
                for earlier, its_text in shard.take_last(len(seen)):
                    yield *earlier, earlier[2] + len(its_text), its_text
            size += len(text)
            if size > SHARD_BYTES:
                yield *owner, owner[2] + len(text), text
                continue
            seen.add(text)
            shard.add(text, owner)
        yield from ((*found, None) for found in shard.repeats())

    names, held = ["doc_id", "row", "begin", "end", "crowded"], []
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    for found in rows():
        held.append(found)
        if len(held) == 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _repeats_by_string(crowded: DataFrame) -> DataFrame:
    """Of the strings in ``crowded`` slices all but the first of equal ones."""
    at = F.explode(F.sequence(F.lit(0), F.length("crowded") - LENGTH)).alias("at")
    strings = (crowded.select("doc_id", "row", "begin", "crowded", at)
               .select("doc_id", "row", (F.col("begin") + F.col("at")).alias("begin"),
                       F.substring("crowded", F.col("at") + 1, F.lit(LENGTH)).alias("string")))
    earlier = F.row_number().over(Window.partitionBy("string").orderBy("doc_id", "row", "begin")) - 1
    return (strings.withColumn("earlier", earlier).where("earlier > 0")
            .select("doc_id", "row", "begin", (F.col("begin") + LENGTH).alias("end")))


def joined(passages: list[dict]) -> list[tuple[int, int]]:
    """Overlapping or touching passages as one, in text order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((p["begin"], p["end"]) for p in passages):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def row_key(docs: DataFrame) -> Column:
    """A number for every row of a table read from Parquet files.

    Rows of one file always differ, and those of two files unless the 64-bit
    hashes of their paths agree in all but the bits that count rows.
    """
    source = docs.metadataColumn("_metadata")
    return F.xxhash64(source["file_path"]).bitwiseXOR(source["row_index"])


def repeated_passages(spark: SparkSession, docs: DataFrame, digests_only: bool = False) -> DataFrame:
    """What stays of every document once repeated passages are removed.

    A byte goes if some string of 100 bytes covers it that also starts earlier:
    in a smaller ``doc_id``, or before in the same document. Strings are judged on
    the texts as given, in UTF-8, and never reach over a document's end. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``
    (bytes), or with ``digests_only`` its ``kept_sha256``. Null and empty texts
    lose nothing. Rows that share a ``doc_id`` are ordered by their :func:`row_key`,
    so ``docs`` must be read from Parquet files. Rows without one come first.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        row_key(docs).alias("row"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(_found_slices, "part long, doc_id long, row long, begin int, strings int")
    shared = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("part"))).where("n > 1 or strings < 0")
    found_slice = F.struct("part", "begin", F.abs("strings").alias("strings"))
    by_document = shared.groupBy("doc_id", "row").agg(F.collect_list(found_slice).alias("slices"))
    path = new_work_path(spark, "repeats")
    (texts.join(by_document, ["doc_id", "row"]).select("doc_id", "row", "text", "slices")
     .mapInArrow(_cut_slices, "part long, doc_id long, row long, begin int, slice binary")
     .repartition("part").sortWithinPartitions("part", "doc_id", "row", "begin")
     .mapInArrow(_repeats_by_shard, "doc_id long, row long, begin int, end int, crowded binary")
     .write.parquet(f"{path}/found"))
    found = spark.read.parquet(f"{path}/found")
    repeats = found.where("crowded is null").drop("crowded").unionByName(
        _repeats_by_string(found.where("crowded is not null")))
    passages = repeats.groupBy("doc_id", "row").agg(F.collect_list(F.struct("begin", "end")).alias("passages"))
    kept = "kept_sha256 string" if digests_only else "kept binary"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, removed, spans, rest = [], [], [], []
            for text, found in zip(b["text"].to_pylist(), b["passages"].to_pylist()):
                gone = joined(found or [])
                edges = [0, *(e for span in gone for e in span), len(text)]
                left = b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))
                sizes.append(len(text))
                removed.append(len(text) - len(left))
                spans.append(len(gone))
                rest.append(hashlib.sha256(left).hexdigest() if digests_only else left)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
                 pa.array(rest, pa.string() if digests_only else pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", kept.split()[0]])

    return (texts.join(passages, ["doc_id", "row"], "left")
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", "passages")
            .mapInArrow(remove, f"doc_id long, n_bytes long, n_removed long, n_spans long, {kept}"))
