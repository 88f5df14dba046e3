"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.session import new_work_path


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For every ``node`` with a link the smallest node of its component, as ``root``.

    ``links`` has the long columns ``a`` and ``b``. Each round ties every node's
    larger neighbours, then its smaller ones, to the smallest that it knows, until
    each component is a star around its root (Kiveris et al., "Connected components
    in MapReduce and beyond"). Every round is stored in the shared work folder.
    """
    path = new_work_path(spark, "components")

    def stored(edges: DataFrame, name: str) -> DataFrame:
        edges.distinct().write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    known, turn = None, 0
    while (state := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != known:
        known, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(smallest, "a")
        edges = stored(tied.select("a", F.col("m").alias("b"))
                       .unionByName(tied.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))), str(turn))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
