"""Readers of the input tables, with their explicit schemas.

Each table is one Parquet dataset under a folder given by the caller. An
explicit schema means no inference pass over the data and a stable plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("chunk_no", T.IntegerType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DAILY_FLAGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("variant_user", T.StringType()),
    T.StructField("variant_session", T.StringType()),
    T.StructField("viewed", T.IntegerType()),
    T.StructField("added_to_cart", T.IntegerType()),
    T.StructField("purchased", T.IntegerType()),
    T.StructField("total_events", T.LongType()),
])

ARM_COUNTS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("level", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("conversions", T.LongType()),
])

DEVICE_RULES_SCHEMA = T.StructType([
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("label", T.StringType()),
])

EXPERIMENTS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("goal", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
])

ASSIGNMENTS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("variant", T.StringType()),
    T.StructField("assigned_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "experiments": EXPERIMENTS_SCHEMA,
    "assignments": ASSIGNMENTS_SCHEMA,
    "store_events": STORE_EVENTS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "daily_flags": DAILY_FLAGS_SCHEMA,
    "arm_counts": ARM_COUNTS_SCHEMA,
    "device_rules": DEVICE_RULES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def store_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_events")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def daily_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_flags")


def arm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arm_counts")


def device_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_rules")
