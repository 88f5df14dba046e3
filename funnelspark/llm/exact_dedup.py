"""Exact deduplication by a stream with keyed state.

Documents enter a stream as the digest of their text, their stable id and the
place of their content (file and row). The state, kept on disk in RocksDB and
never expired, has one entry per digest: how many rows had it, and the id and
place of the row that stays. Documents that arrive later under the same folder
go on from that state. Equal digests are only hits: the full texts of each hit
are compared, and should they differ, their rows are grouped by text instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.session import new_work_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# State lies on disk, and tasks close it when done, as no further batch comes soon.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised(text: Column) -> Column:
    """The text by which documents are equal: A to Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def place(docs: DataFrame) -> Column:
    """Where a row's content lies: its file and its position there."""
    source = docs.metadataColumn("_metadata")
    return F.struct(source["file_path"].alias("file"), source["row_index"].alias("row"))


class SeenDocuments:
    """The keyed state of all documents given so far, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_work_path(spark, "seen-documents")

    def add(self, keyed: DataFrame) -> None:
        """Takes in rows of ``digest``, ``doc_id`` and ``place`` and updates the state."""
        keyed.write.mode("append").parquet(f"{self.folder}/arrivals")
        had = {k: self.spark.conf.get(k) for k in STATE_SETTINGS}
        for k, v in STATE_SETTINGS.items():
            self.spark.conf.set(k, v)
        try:
            (self.spark.readStream.schema(keyed.schema).parquet(f"{self.folder}/arrivals")
             .groupBy("digest")
             .agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct("doc_id", "place")).alias("stays"))
             .writeStream.outputMode("update").format("noop")
             .option("checkpointLocation", f"{self.folder}/state")
             .trigger(availableNow=True).start().awaitTermination())
        finally:
            for k, v in had.items():
                self.spark.conf.set(k, v)

    def arrivals(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/arrivals")

    def entries(self) -> DataFrame:
        """``digest``, ``group_size`` and ``stays`` (id and place) of every digest seen."""
        state = self.spark.read.format("statestore").load(f"{self.folder}/state")
        return state.select("key.digest", F.col("value.count").alias("group_size"), F.col("value.max").alias("stays"))


def duplicates(spark: SparkSession, docs: DataFrame,
               digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of ``docs`` the row that stays of those with an equal text.

    ``docs`` is a table read from Parquet files with ``doc_id`` and ``text``.
    Returns ``doc_id``, ``place``, ``keep_id``, ``group_size``, ``kept`` and
    ``digest``. Of equal texts the largest ``doc_id`` stays, a null one last; of
    rows that also share it, the last place. Null and empty texts are equal.
    """
    text = normalised(docs["text"])
    whole = docs.select(digest(text).alias("digest"), docs["doc_id"].cast("long").alias("doc_id"),
                        place(docs).alias("place"), text.alias("text"))
    seen = SeenDocuments(spark)
    seen.add(whole.drop("text"))

    # Each task first drops the texts it has met, so a large group of copies
    # leaves it as one row.
    differing = (whole.groupBy("digest").agg(F.collect_set("text").alias("texts"))
                 .where(F.size("texts") > 1).select("digest"))
    path = new_work_path(spark, "colliding-digests")
    differing.write.parquet(path)
    colliding = spark.read.parquet(path)

    def result(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", "place", F.col("stays.doc_id").alias("keep_id"), "group_size",
                           (F.col("place") == F.col("stays.place")).alias("kept"), "digest")

    found = seen.arrivals().join(seen.entries(), "digest")
    if colliding.isEmpty():
        return result(found)
    same = Window.partitionBy("digest", "text")
    apart = (whole.join(colliding, "digest", "left_semi")
             .withColumn("group_size", F.count(F.lit(1)).over(same))
             .withColumn("stays", F.max(F.struct("doc_id", "place")).over(same)))
    return result(found.join(colliding, "digest", "left_anti")).unionByName(result(apart))


def without_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see :func:`duplicates`."""
    copies = duplicates(spark, docs).where(~F.col("kept")).select(F.col("place").alias("_copy"))
    return docs.join(copies, place(docs) == copies["_copy"], "left_anti")
