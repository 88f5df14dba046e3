"""File sources: raw event CSV files and Parquet chunk files.

CSV files are read by Spark's CSV reader with an explicit schema, so no
inference pass runs and each file splits across tasks. Rows the reader
cannot parse are kept in a corrupt-record column instead of failing the job,
so they can be quarantined; lines repeating the header are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.sources.exports import BYTE_ORDER_MARK, EXPORT_EVENT_SCHEMA, EXPORT_HEADER

CORRUPT_COL = "_corrupt_record"
FILE_COL = "source_file"
# How export times are written: wall-clock UTC with a literal zone suffix.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"


def read_event_csv(spark: SparkSession, paths: str | Sequence[str],
                   schema: T.StructType = EXPORT_EVENT_SCHEMA,
                   time_format: str = EXPORT_TIME_FORMAT) -> DataFrame:
    """CSV files with a header, parsed with ``schema``; unparsable rows kept aside.

    Returns the schema's columns plus ``source_file`` and
    ``_corrupt_record`` (the raw text of a row that did not parse, else NULL).
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COL, T.StringType())])
    df = (spark.read.schema(with_corrupt)
          .option("header", "true").option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT_COL)
          .option("timestampNTZFormat", time_format)
          .option("enforceSchema", "true")
          .csv(list(paths) if not isinstance(paths, str) else paths))
    header = F.regexp_replace(F.col(CORRUPT_COL), f"^{BYTE_ORDER_MARK}", "")
    repeated_header = F.coalesce(F.regexp_replace(header, "\r$", "") == EXPORT_HEADER, F.lit(False))
    return (df.withColumn(FILE_COL, F.input_file_name())
            .filter(~repeated_header)
            .select(*schema.fieldNames(), FILE_COL, CORRUPT_COL))


def parsed_rows(rows: DataFrame) -> DataFrame:
    """The rows of :func:`read_event_csv` that parsed."""
    return rows.filter(F.col(CORRUPT_COL).isNull()).drop(CORRUPT_COL)


def quarantined_rows(rows: DataFrame) -> DataFrame:
    """The raw text and file of every row of :func:`read_event_csv` that did not parse."""
    return rows.filter(F.col(CORRUPT_COL).isNotNull()).select(FILE_COL, F.col(CORRUPT_COL).alias("line"))


def read_parquet_chunks(spark: SparkSession, paths: str | Sequence[str],
                        schema: T.StructType | None = None) -> DataFrame:
    """Parquet chunk files as one table, matched by column name."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*([paths] if isinstance(paths, str) else list(paths)))
