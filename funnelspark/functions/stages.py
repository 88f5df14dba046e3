"""Control over where Spark computes intermediate columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluated_once(df: DataFrame) -> DataFrame:
    """Materialise the columns computed so far once per row.

    Catalyst inlines a projected expression into every later reference and
    into filters pushed below it, which would repeat the split and the
    regular expressions many times per line and grow the generated code
    past the compiler's limits. A one-element ``inline`` is a generator
    node: later projections do not collapse into it and filters on its
    output are not pushed below it, so each stage is evaluated once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
