from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark, tmp_path) -> Callable[..., DataFrame]:
    """Makes a stored table of documents from (doc_id, text) pairs."""
    made = iter(range(100))

    def make(rows: list[tuple], parts: int = 3) -> DataFrame:
        path = str(tmp_path / f"documents-{next(made)}")
        full = [(i, t, None, "web", None if t is None else len(t)) for i, t in rows]
        spark.createDataFrame(full, DOCUMENT).repartition(parts).write.parquet(path)
        return spark.read.parquet(path)

    return make
