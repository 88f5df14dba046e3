"""Parsing raw monthly CSV export lines with a fixed schema, and quarantining bad lines.

Lines arrive as (file_name, line_no, line) rows. Each line is classified,
split on commas outside double quotes and validated with built-in
expressions only (regular expressions, ``try_cast``,
``try_make_timestamp_ntz``), so parsing runs in the JVM at scan speed and
partitions like any other projection. A bad line is never loaded: it is
kept with its file, line number and the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.functions.stages import evaluated_once

# Header line of every export file, and its columns in order.
EXPORT_HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
EXPORT_COLUMNS = tuple(EXPORT_HEADER.split(","))
BYTE_ORDER_MARK = "\ufeff"

EXPORT_EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

# A comma that is followed by an even number of double quotes lies outside quotes.
_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) UTC$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Reasons a line is rejected, in the order rules are applied.
REJECT_REASONS = ("field_count", "event_time", "number")


def _unquote(field: Column) -> Column:
    """Strip enclosing double quotes and undouble inner ones; empty becomes NULL."""
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    quoted = field.rlike(r'^".*"$')
    text = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def parse_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss UTC' as a wall-clock timestamp; NULL when invalid."""
    part = [F.regexp_extract(text, _TIME, i).cast("int") for i in range(1, 7)]
    valid = text.rlike(_TIME) & (part[5] <= 59)
    ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4],
                                  part[5].cast("decimal(8,6)"))
    return F.when(valid, ts)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('blank', 'header' or 'data'), the number of fields ``_n`` and each field as text.

    The text of a field is in ``_f_<column>``; an empty one is NULL.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    bare = F.regexp_replace(F.col("_text"), f"^{BYTE_ORDER_MARK}", "")
    kind = (F.when(F.col("_text") == "", F.lit("blank"))
            .when(bare == EXPORT_HEADER, F.lit("header"))
            .otherwise(F.lit("data")))
    split = evaluated_once(lines.select("file_name", "line_no", "line", text.alias("_text")))
    split = evaluated_once(split.select("file_name", "line_no", "line", kind.alias("kind"),
                                F.split(F.col("_text"), _SPLIT_OUTSIDE_QUOTES, -1).alias("_raw")))
    fields = {name: _unquote(F.try_element_at(F.col("_raw"), F.lit(i + 1)))
              for i, name in enumerate(EXPORT_COLUMNS)}
    return evaluated_once(split.select("file_name", "line_no", "line", "kind", F.size("_raw").alias("_n"),
                                       *[c.alias(f"_f_{n}") for n, c in fields.items()]))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('blank', 'header' or 'data'), the parsed fields and ``reason``.

    ``reason`` is NULL for a good data line and the first failing rule of a
    bad one. Parsed columns are only meaningful for good lines.
    """
    parsed = split_lines(lines)

    def whole(name: str, pattern: str, cast: str) -> Column:
        f = F.col(f"_f_{name}")
        return F.when(f.rlike(pattern), F.expr(f"try_cast(`_f_{name}` as {cast})"))

    typed = evaluated_once(parsed.select(
        "file_name", "line_no", "line", "kind", "_n",
        parse_time(F.col("_f_event_time")).alias("event_time"),
        F.col("_f_event_type").alias("event_type"),
        F.col("_f_product_id"), whole("product_id", _INTEGER, "bigint").alias("product_id"),
        F.col("_f_category_id"), whole("category_id", _INTEGER, "bigint").alias("category_id"),
        F.col("_f_category_code").alias("category_code"),
        F.col("_f_brand").alias("brand"),
        F.col("_f_price"), whole("price", _DECIMAL, "double").alias("price"),
        F.col("_f_user_id"), whole("user_id", _INTEGER, "bigint").alias("user_id"),
        F.col("_f_user_session").alias("user_session")))

    def number_ok(name: str) -> Column:
        return F.col(f"_f_{name}").isNull() | F.col(name).isNotNull()

    numbers_ok = number_ok("product_id") & number_ok("category_id") & number_ok("user_id") & number_ok("price")
    reason = (F.when(F.col("kind") != "data", F.lit(None).cast("string"))
              .when(F.col("_n") != len(EXPORT_COLUMNS), F.lit("field_count"))
              .when(F.col("event_time").isNull(), F.lit("event_time"))
              .when(~numbers_ok, F.lit("number")))
    return typed.select("file_name", "line_no", "line", "kind", reason.alias("reason"), *EXPORT_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every bad data line with its file, line number, first failing rule and text."""
    c = classify_lines(lines)
    return (c.filter((F.col("kind") == "data") & F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def good_rows(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Typed rows of the good data lines, columns in header order."""
    c = classify_lines(lines).filter((F.col("kind") == "data") & F.col("reason").isNull())
    lead = ["file_name", "line_no"] if keep_position else []
    return c.select(*lead, *EXPORT_COLUMNS)


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: data lines (neither blank nor header) and rejected lines."""
    c = classify_lines(lines)
    return c.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "data").cast("long").alias("data_lines"),
        F.count_if((F.col("kind") == "data") & F.col("reason").isNotNull()).cast("long").alias("rejected"))
