"""Running sums over many distinct values without one task that sorts them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, value: str, sums: Sequence[str], by: Sequence[str] = (), width: float = 1.0) -> DataFrame:
    """``rows`` with each of ``sums`` replaced by its sum over the rows up to their own in the order of ``value``.

    ``rows`` has one row per value and ``by``. Values are added up within stretches of
    ``width``, and each stretch starts where those below it end.
    """
    placed = rows.withColumn("_stretch", F.floor(F.col(value) / width))
    below = Window.partitionBy(*by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*by, "_stretch").agg(*(F.sum(c).alias(f"_in_{c}") for c in sums))
    starts = totals.select(*by, "_stretch", *(F.coalesce(F.sum(f"_in_{c}").over(below), F.lit(0)).alias(f"_below_{c}") for c in sums))
    upto = Window.partitionBy(*by, "_stretch").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    others = [c for c in rows.columns if c not in sums]
    return (placed.join(starts, [*by, "_stretch"])
            .select(*others, *((F.sum(c).over(upto) + F.col(f"_below_{c}")).alias(c) for c in sums)))
