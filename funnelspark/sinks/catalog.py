"""Tables with names in Spark's catalog that outlive the session that wrote them.

A database has a folder of its own, and every table a sub-folder. A later session
opens a table by name. Where its catalog keeps no names from run to run, opening
the table enters it again, with whatever its folder holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_MODE = "spark.sql.sources.partitionOverwriteMode"


class Database:
    """The tables of one catalog database, stored under ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark, self.name, self.folder = spark, name, folder.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.folder}'")

    def full_name(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def open(self, table: str, schema: T.StructType, partitioned_by: Sequence[str] = ()) -> str:
        """Makes ``table`` known to the catalog, with the rows its folder has, if any; returns its full name."""
        name = self.full_name(table)
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
            return name
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)})" if partitioned_by else ""
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{self.folder}/{table}'")
        if partitioned_by:
            # The folder must exist to be searched; appending no rows makes it.
            (self.spark.createDataFrame([], schema).write.mode("append").partitionBy(*partitioned_by)
             .parquet(f"{self.folder}/{table}"))
            self.spark.catalog.recoverPartitions(name)
        return name

    def define_view(self, view: str, query: str) -> None:
        """Makes ``query`` readable as ``view``; the same name may be defined again."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.full_name(table))

    def replace_partitions(self, table: str, rows: DataFrame) -> None:
        """Writes ``rows`` in place of the partitions they belong to; all others stay as they are."""
        name = self.full_name(table)
        # The session that made ``rows`` also writes them.
        with _setting(rows.sparkSession, PARTITION_MODE, "dynamic"):
            rows.select(*self.spark.table(name).columns).write.insertInto(name, overwrite=True)

    def replace_partition(self, table: str, column: str, value: int, rows: DataFrame) -> None:
        """Writes ``rows``, which don't come from ``table``, as the one partition where ``column`` is ``value``.

        Rows are written in the order they come, as none has to be sorted by its partition.
        """
        names = [c for c in self.spark.table(self.full_name(table)).columns if c != column]
        rows.sparkSession.sql(f"INSERT OVERWRITE {self.full_name(table)} PARTITION (`{column}` = {value}) SELECT * FROM {{rows}}",
                              rows=rows.select(*names))

    def append(self, table: str, rows: DataFrame) -> None:
        name = self.full_name(table)
        rows.select(*self.spark.table(name).columns).write.insertInto(name)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def on_days(column: str | Column, days: Sequence) -> Column:
    """True for rows on one of ``days``, where None stands for rows without a day."""
    known = [d for d in days if d is not None]
    day = F.col(column) if isinstance(column, str) else column
    found = day.isin(known) if known else F.lit(False)
    return F.coalesce(found, F.lit(False)) | day.isNull() if None in days else found
