"""Token files: ids in blocks, split into byte planes and compressed plane by plane.

A file holds the documents of one range of ``doc_id`` in order. Ids lie in
blocks of :data:`BLOCK_IDS`. A block is transposed, so that the lowest bytes of
all its ids come first, then the second bytes and so on; each plane is then
compressed with zstandard. Upper planes are nearly constant and almost vanish.
At the file's end stand the chunk index (each plane's position and size) and the
documents' ids and lengths, so that a reader opens one document without reading
the rest.

    file    = planes ... | index | index size (8 bytes) | ids (8 bytes) | MAGIC

Which files make up a written corpus is stated in its manifest, a table that
Spark commits after the files. Files of failed or repeated tasks are not in it.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.llm.tokens import encode_texts, vocabulary_json
from funnelspark.session import new_work_path

BLOCK_IDS = 1 << 16
WIDTH = 4
END_ID = 2
MAGIC = b"PLANES01"
MANIFEST = "manifest"
ROWS_AT_ONCE = 5_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file that all executors share."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def split_planes(ids: bytes) -> list[bytes]:
    """The byte planes of little-endian ids, each compressed."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, WIDTH).T
    return [zstandard.compress(np.ascontiguousarray(p).tobytes(), 3) for p in planes]


def join_planes(planes: Iterable[bytes]) -> bytes:
    return np.stack([np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes], axis=1).tobytes()


class TokenFileWriter:
    """Writes documents one after another; holds one block and the documents' lengths."""

    def __init__(self, out: io.RawIOBase, block_ids: int = BLOCK_IDS):
        self.out, self.block = out, block_ids * WIDTH
        self.rest, self.sizes = bytearray(), []
        self.doc_ids, self.lengths = [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // WIDTH)
        self.rest += ids
        while len(self.rest) >= self.block:
            self._write(bytes(self.rest[:self.block]))
            del self.rest[:self.block]

    def _write(self, ids: bytes) -> None:
        planes = split_planes(ids)
        for p in planes:
            self.out.write(p)
        self.sizes.append([len(p) for p in planes])

    def close(self) -> None:
        if self.rest:
            self._write(bytes(self.rest))
        index = pa.BufferOutputStream()
        parts = {"sizes": pa.array([x for s in self.sizes for x in s], pa.int64()),
                 "doc_ids": pa.array(self.doc_ids, pa.int64()), "lengths": pa.array(self.lengths, pa.int64())}
        schema = pa.schema([(k, pa.list_(pa.int64())) for k in parts],
                           metadata={"block_ids": str(self.block // WIDTH)})
        with pa.ipc.new_stream(index, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as w:
            w.write_batch(pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(v)], v) for v in parts.values()], schema=schema))
        data = index.getvalue().to_pybytes()
        self.out.write(data + len(data).to_bytes(8, "little") + sum(self.lengths).to_bytes(8, "little") + MAGIC)


class TokenFile:
    """Reads a token file by its index; keeps the block read last."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        file.seek(size - 24)
        tail = file.read(24)
        if tail[16:] != MAGIC:
            raise ValueError("not a token file, or one that was cut short")
        length = int.from_bytes(tail[:8], "little")
        self.n_ids = int.from_bytes(tail[8:16], "little")
        file.seek(size - 24 - length)
        table = pa.ipc.open_stream(file.read(length)).read_all()
        self.block_ids = int(table.schema.metadata[b"block_ids"])
        self.sizes = table["sizes"][0].values.to_numpy().reshape(-1, WIDTH)
        self.doc_ids = table["doc_ids"][0].values
        self.lengths = table["lengths"][0].values.to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        ends = np.cumsum(self.sizes.sum(axis=1)) if len(self.sizes) else np.zeros(0, np.int64)
        self.at = ends - self.sizes.sum(axis=1)
        self.kept = (-1, b"")

    def block(self, k: int) -> bytes:
        if self.kept[0] != k:
            self.file.seek(int(self.at[k]))
            self.kept = (k, join_planes(self.file.read(int(n)) for n in self.sizes[k]))
        return self.kept[1]

    def chunks(self, document: int) -> Iterator[bytes]:
        """The ids of the document at this place in the file, block by block."""
        at, end = int(self.starts[document]), int(self.starts[document] + self.lengths[document])
        while at < end:
            k, within = divmod(at, self.block_ids)
            n = min(end - at, self.block_ids - within)
            yield self.block(k)[within * WIDTH:(within + n) * WIDTH]
            at += n

    def ids(self, document: int) -> np.ndarray:
        return np.frombuffer(b"".join(self.chunks(document)), np.uint32)


def write_token_files(spark: SparkSession, docs: DataFrame, path: str | None = None, end_id: int = END_ID,
                      vocabulary_path: str | None = None) -> str:
    """Writes the ids of all ``docs`` in ascending ``doc_id`` order and returns the folder.

    Every document is its whole text's ids and ``end_id``; a null or empty text
    is the end id alone. Rows without a ``doc_id`` come first, rows that share
    one stand side by side. Each task sorts a range of ids and writes one file.
    The folder must be on storage that all executors share; by default it is a
    new one in the session's shared work folder.
    """
    folder = path or new_work_path(spark, "token-files")
    shared = spark.sparkContext.broadcast(vocabulary_json(vocabulary_path))
    end = end_id.to_bytes(WIDTH, "little")
    files, root = _open(folder)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{task.partitionId():07d}-{task.taskAttemptId()}.tokens"
        first = next(batches, None)
        if first is None:
            return
        files, root = _open(folder)
        with files.open_output_stream(f"{root}/{name}") as out:
            writer = TokenFileWriter(out)
            for b in _and_rest(first, batches):
                for doc_id, ids in zip(b["doc_id"].to_pylist(), encode_texts(shared.value, b["text"].to_pylist())):
                    writer.add(doc_id, ids + end)
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([task.partitionId()], pa.int32()), "file": [name],
                                          "n_documents": [len(writer.lengths)], "n_ids": [sum(writer.lengths)]})

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "part int, file string, n_documents long, n_ids long")
     .write.parquet(f"{folder}/{MANIFEST}"))
    return folder


def _and_rest(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of each document.

    Every file is read block by block, as many at once as there are cores. The
    manifest, one row per file, gives the number of ids before each file.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    files = (manifest.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, base in zip(b["file"].to_pylist(), b["base"].to_pylist()):
                files, root = _open(folder)
                with files.open_input_file(f"{root}/{name}") as f:
                    file = TokenFile(f)
                    for i in range(0, len(file.lengths), ROWS_AT_ONCE):
                        rows = slice(i, i + ROWS_AT_ONCE)
                        sums = []
                        for _, document in zip(file.lengths[rows], count(i)):
                            crc = 0
                            for chunk in file.chunks(document):
                                crc = zlib.crc32(chunk, crc)
                            sums.append(crc)
                        yield pa.RecordBatch.from_arrays(
                            [file.doc_ids[rows], pa.array(file.starts[rows] + base), pa.array(file.lengths[rows]),
                             pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A set number of partitions, as files of any size have rows of one size.
    return (files.repartition(max(1, manifest.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
