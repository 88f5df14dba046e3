"""Ingesting export lines as they land, quarantining bad lines.

Parsing is stateless, so each micro-batch is parsed and split in two: good
rows go to ``good/epoch=N`` and bad lines, with file, line number, reason
and text, to ``rejects/epoch=N``. Overwriting the epoch's folders makes a
replayed epoch after a restart land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from funnelspark.sources.exports import EXPORT_COLUMNS, EXPORT_EVENT_SCHEMA, classify_lines
from funnelspark.sources.tables import EXPORT_LINES_SCHEMA
from funnelspark.streaming.events import BATCH_BYTES

GOOD_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                            T.StructField("line_no", T.LongType())] + list(EXPORT_EVENT_SCHEMA.fields))
REJECT_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                              T.StructField("line_no", T.LongType()),
                              T.StructField("reason", T.StringType()),
                              T.StructField("line", T.StringType())])


def read_line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                     pattern: str | None = None) -> DataFrame:
    """Export line files landing in ``folder`` (optionally only names matching
    ``pattern``), read with a fixed schema, ``files_per_trigger`` or else :data:`BATCH_BYTES` at a time."""
    reader = spark.readStream.schema(EXPORT_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def start_export_ingest(lines: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Parse each micro-batch and write good rows and quarantined lines per epoch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        parsed = classify_lines(batch).filter(F.col("kind") == "data").persist()
        try:
            (parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *EXPORT_COLUMNS)
             .write.mode("overwrite").parquet(f"{sink}/good/epoch={epoch_id}"))
            (parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
             .write.mode("overwrite").parquet(f"{sink}/rejects/epoch={epoch_id}"))
        finally:
            parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_rows(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(GOOD_SCHEMA).parquet(f"{sink}/good").select(*GOOD_SCHEMA.fieldNames())


def quarantined_lines(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{sink}/rejects").select(*REJECT_SCHEMA.fieldNames())
