"""File sinks: CSV export and a lookup-friendly Parquet layout.

Every writer is one distributed write: each task writes its own files, and
nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.functions.arms import wall_clock
from funnelspark.operators.staging import STAGED_COLUMNS

STAGED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("variant_user", T.StringType()),
    T.StructField("variant_session", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category_code", T.StringType()),
])

# Parquet writes a Bloom filter of session ids per row group, as large as their number needs.
SESSION_FILTER = {"parquet.bloom.filter.enabled#user_session": "true", "parquet.bloom.filter.adaptive.enabled": "true"}

# CSV options that make a write and a read of the same folder lossless:
# RFC 4180 quoting, microsecond times, NULL as an empty field (while '' is
# written and read back as "" by default), and no trimming of spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, min_files: int = 2, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as a folder of CSV files of at most ``rows_per_file`` rows, each with a header line.

    Text may hold line breaks, so Spark reads a file in one task; the cap keeps that task small.

    The input's own partitioning decides the files, so a large export needs
    no shuffle; only an input with fewer than ``min_files`` partitions is
    spread out.
    """
    out = df.repartition(min_files) if df.rdd.getNumPartitions() < min_files else df
    out.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).options(**CSV_OPTIONS).csv(path)


# On read, the parser hands an unquoted empty field over as ``nullValue`` and a
# quoted one ("") as ``emptyValue``; Spark then turns values equal to
# ``nullValue`` into NULL. A control character that written data never holds
# unquoted keeps '' and NULL apart.
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType = STAGED_SCHEMA) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with an explicit schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", _READ_NULL)
            .option("emptyValue", "").option("mode", "FAILFAST")
            .option("enforceSchema", "false").csv(path))


def export_csv(staged: DataFrame, path: str, min_files: int = 2) -> DataFrame:
    """Write staged events to a CSV folder and return the rows read back."""
    write_csv(staged.select(*STAGED_COLUMNS), path, min_files)
    return read_csv(staged.sparkSession, path)


def clustered_write(staged: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write staged events partitioned by event type, sorted for lookups; read them back.

    Rows are range-partitioned on (event_type, event_time, user_session,
    row id), so each task writes a few contiguous, time-sorted files per
    type; a hot type, and even a group of identical rows, is spread over
    many tasks because the row id breaks ties. Files are sorted by event
    type, time and session, so Parquet statistics skip row groups on
    lookups by time. Bloom filters of session ids do the same for lookups by session.
    """
    spark = staged.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (staged.select(*STAGED_COLUMNS, F.monotonically_increasing_id().alias("_row"))
     .repartitionByRange(n, "event_type", "event_time", "user_session", "_row")
     .drop("_row")
     .sortWithinPartitions("event_type", "event_time", "user_session")
     .write.mode("errorifexists").options(**SESSION_FILTER).partitionBy("event_type").parquet(path))
    return read_clustered(spark, path)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """Read a clustered folder back in staged column order (event type stays text)."""
    return spark.read.schema(STAGED_SCHEMA).parquet(path).select(*STAGED_COLUMNS)


def lookup_session(spark: SparkSession, path: str, user_session: str) -> DataFrame:
    """All rows of one session, read from row groups whose filter may hold it."""
    return read_clustered(spark, path).filter(F.col("user_session") == user_session)


def lookup_events(spark: SparkSession, path: str, event_type: str,
                  start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of one event type in [start, end): a partition pick plus a pushed time range."""
    return (read_clustered(spark, path)
            .filter((F.col("event_type") == event_type)
                    & (F.col("event_time") >= wall_clock(start)) & (F.col("event_time") < wall_clock(end))))
