"""CSV exports cut into numbered Parquet chunks, each typed by its own values.

Monthly exports drift: an id column that held numbers may hold text from some line on.
A chunk keeps the narrowest type that all its values fit, and the report names the
columns of every chunk whose type departs from that of the first one.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.sources.exports import EXPORT_COLUMNS, parse_time, split_lines

CHUNK_LINES = 1000
# Lines are ranked in stretches of so many line numbers, each in a task of its own.
STRETCH = 100_000
_WHOLE, _POINT = r"^-?[0-9]+\z", r"^-?[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class FieldType:
    """A type and how a field's text is read as one; text that doesn't fit gives NULL."""

    name: str

    def read(self, text: Column) -> Column:
        if self.name == "bigint":
            return F.when(text.rlike(_WHOLE), text.try_cast("bigint"))
        if self.name == "double":
            return F.when(text.rlike(_POINT), text.try_cast("double"))
        return parse_time(text) if self.name == "timestamp" else text


# In the order in which they are tried.
TYPES = tuple(map(FieldType, ("bigint", "double", "timestamp", "string")))


def numbered_chunks(rows: DataFrame, chunk_lines: int = CHUNK_LINES, stretch: int = STRETCH) -> DataFrame:
    """``rows`` with ``chunk_no``: per ``file_name`` from 0, ``chunk_lines`` rows each in the order of ``line_no``.

    One file may hold most of the rows, so they are ranked within stretches of line
    numbers, and each stretch starts where those before it end.
    """
    placed = rows.withColumn("_stretch", F.floor(F.col("line_no") / stretch))
    earlier = Window.partitionBy("file_name").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("file_name", "_stretch").count()
              .select("file_name", "_stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    rank = F.row_number().over(Window.partitionBy("file_name", "_stretch").orderBy("line_no")) - 1
    return (placed.withColumn("_rank", rank).join(starts, ["file_name", "_stretch"])
            .withColumn("chunk_no", F.floor((F.col("_rank") + F.col("_before")) / chunk_lines).cast("int"))
            .drop("_stretch", "_rank", "_before"))


def inferred_types(chunks: DataFrame, columns: tuple[str, ...] = EXPORT_COLUMNS) -> DataFrame:
    """Per chunk and column: lines, empty values, the type that all values fit, and whether it drifted.

    ``drifted`` compares the type with that of the same column in chunk 0 of the first
    file by name. Where all values are empty there is no type, and nothing to compare.
    """
    names = [t.name for t in TYPES]
    counts = [F.count(F.lit(1)).alias("lines")]
    for c in columns:
        text = F.col(c)
        counts.append(F.struct(F.count_if(text.isNull()).alias("empty"), *(
            F.count_if(text.isNotNull() & t.read(text).isNull()).alias(t.name) for t in TYPES)).alias(c))
    found = F.array(*(F.struct(F.lit(i).alias("place"), F.lit(c).alias("column"), F.col(c).alias("n"))
                      for i, c in enumerate(columns)))
    per_column = (chunks.groupBy("file_name", "chunk_no").agg(*counts)
                  .select("file_name", "chunk_no", "lines", F.inline(found)))
    first_fit = F.coalesce(*(F.when(F.col(f"n.{name}") == 0, F.lit(name)) for name in names))
    typed = per_column.select("file_name", "chunk_no", "place", "column", "lines", F.col("n.empty").alias("empty"),
                              F.when(F.col("n.empty") < F.col("lines"), first_fit).alias("inferred_type"))
    first = typed.groupBy("column").agg(F.min_by("inferred_type", F.struct("file_name", "chunk_no")).alias("first_type"))
    return (typed.join(F.broadcast(first), "column")  # one row per column
            .select("file_name", "chunk_no", "column", "lines", "empty", "inferred_type",
                    (F.col("inferred_type") != F.col("first_type")).alias("drifted")))


def write_typed_chunks(spark: SparkSession, lines: DataFrame, path: str, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Writes export ``lines`` (``file_name``, ``line_no``, ``line``) as typed chunks and returns their report.

    Under ``path``: ``chunks/file_name=<name>/chunk_no=<n>`` holds one Parquet file per
    chunk, ``rejects`` the lines with a wrong number of fields, with file name and line
    number, and ``report`` the result of :func:`inferred_types`. Blank lines and header
    lines belong to neither. A column without values is written as text.

    Chunks whose columns have the same types are written by one job. There are as many
    such jobs as there are combinations of types, which the report's distinct rows show.
    """
    split = split_lines(lines).where("kind = 'data'")
    right = F.col("_n") == len(EXPORT_COLUMNS)
    split.where(~right).select("file_name", "line_no", "line").write.parquet(f"{path}/rejects")
    good = split.where(right).select("file_name", "line_no", *(F.col(f"_f_{c}").alias(c) for c in EXPORT_COLUMNS))
    numbered_chunks(good, chunk_lines).write.parquet(f"{path}/numbered")
    chunks = spark.read.parquet(f"{path}/numbered")
    inferred_types(chunks).write.parquet(f"{path}/report")
    report = spark.read.parquet(f"{path}/report")

    types = report.groupBy("file_name", "chunk_no").agg(F.map_from_entries(F.collect_list(
        F.struct("column", F.coalesce("inferred_type", F.lit("string"))))).alias("types"))
    types = types.select("file_name", "chunk_no", F.struct(*(F.col("types")[c].alias(c) for c in EXPORT_COLUMNS)).alias("types"))
    for row in types.select("types").distinct().collect():
        wanted = row["types"].asDict()
        alike = types.where(functools.reduce(operator.and_, (F.col(f"types.{c}") == t for c, t in wanted.items())))
        typed = chunks.join(alike.select("file_name", "chunk_no"), ["file_name", "chunk_no"], "left_semi").select(
            "file_name", "chunk_no", "line_no", *(FieldType(t).read(F.col(c)).alias(c) for c, t in wanted.items()))
        # All of a chunk meets in one task, in the order of its lines.
        (typed.repartition("file_name", "chunk_no").sortWithinPartitions("file_name", "chunk_no", "line_no").drop("line_no")
         .write.mode("append").partitionBy("file_name", "chunk_no").parquet(f"{path}/chunks"))
    return report


def written_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Per chunk file under ``path`` its export, number and rows, as read back."""
    # No column but those of the folder names is read, as their types differ.
    return (spark.read.parquet(f"{path}/chunks").groupBy("file_name", "chunk_no", F.input_file_name().alias("file"))
            .agg(F.count(F.lit(1)).alias("rows")))


# -- reference SQL: the report, stated over the export lines -----------------------
# DuckDB has no CSV reader for single lines, so fields are cut by the same quoting rule.
_FIELD = r"""(?:^|,)("(?:[^"]|"")*"|[^",]*)"""


def _typed_chunks_sql() -> str:
    columns = "\nUNION ALL\n".join(
        f"SELECT file_name, chunk_no, '{c}' AS col, f[{i + 1}] AS v FROM c" for i, c in enumerate(EXPORT_COLUMNS))
    return rf"""
WITH t AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS s FROM export_lines),
r AS (SELECT file_name, line_no, regexp_extract_all(s, '{_FIELD}', 1) AS f FROM t
  WHERE s <> '' AND ltrim(s, chr(65279)) <> '{",".join(EXPORT_COLUMNS)}'),
c AS (SELECT file_name, (ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY line_no) - 1) // {CHUNK_LINES} AS chunk_no,
    list_transform(f, lambda x: NULLIF(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM r WHERE len(f) = {len(EXPORT_COLUMNS)}),
v AS ({columns}),
a AS (SELECT file_name, chunk_no, col, COUNT(*) AS lines, COUNT(*) - COUNT(v) AS empty,
    CASE WHEN COUNT(v) = 0 THEN NULL
      WHEN bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'bigint'
      WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
      WHEN bool_and(regexp_full_match(v, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
        AND TRY_CAST(v[:19] AS TIMESTAMP) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'timestamp'
      ELSE 'string' END AS kind
  FROM v GROUP BY ALL),
b AS (SELECT col, kind AS first FROM a WHERE chunk_no = 0 AND file_name = (SELECT MIN(file_name) FROM a))
SELECT file_name, chunk_no::INT AS chunk_no, a.col AS "column", lines::BIGINT AS lines, empty::BIGINT AS empty,
  kind AS inferred_type, kind <> first AS drifted
FROM a JOIN b ON a.col = b.col"""


TYPED_CSV_CHUNKS_SQL = _typed_chunks_sql()
