"""Exact search for the largest inner products by M-trees.

The vectors are dealt out to trees by the nearest of a few pivots, each tree with a
bounded number of them. A tree's pages hold vectors around a centre, with the
page's covering radius and every vector's distance from the centre; the pages'
centres in turn have their distances from the tree's centre. For a query q and a
centre c, no vector within radius r of c has an inner product above

    q . c + |q| r

and as q . c itself is at most q . p + |q| d(c, p) for the parent's centre p, many
pages are passed over without touching their centre. Pages are searched in the
order of their bounds until none can add to the best found.

The pivots are the upper level of all trees: a region is passed over if its pivot and
the radius around it show that none of its vectors can be among a query's best.

Queries are a stated part of the rows. Each first searches its own tree. The worst
score it finds there is the bar for all other trees, and only those that may pass it
are sent the query. The vectors stay where they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.session import new_work_path

PAGE_VECTORS = 256
TREE_VECTORS = 8_192
MOST_PIVOTS = 256
# Integers up to here are exact as floating-point numbers.
EXACT = 2.0**53


def quantised(embedding: Column) -> Column:
    """Components as floor(256 x); null for vectors that are null or hold a null or non-finite one."""
    x = F.transform(embedding, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce((v > float("-inf")) & (v < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * 256)))


def _same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(m.shape[1] for m in matrices)
    return [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in matrices]


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


class MTree:
    """Pages of vectors with covering radii and stored distances."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_vectors: int = PAGE_VECTORS):
        self.root = vectors.mean(axis=0)
        order, self.pages = np.arange(len(ids)), []
        for part in _halved(vectors, order, page_vectors):
            centre = vectors[part].mean(axis=0)
            far = np.linalg.norm(vectors[part] - centre, axis=1)
            part, far = part[np.argsort(-far)], np.sort(far)[::-1]
            self.pages.append((ids[part], vectors[part], far))
        self.centres = np.stack([v.mean(axis=0) for _, v, _ in self.pages])
        self.radii = np.array([far[0] for *_, far in self.pages])
        self.from_root = np.linalg.norm(self.centres - self.root, axis=1)
        self.longest = float(np.linalg.norm(vectors, axis=1).max())

    def largest(self, query_id: int, query: np.ndarray, k: int, least: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` highest products as (score, id), ties to the smaller id, without the query itself.

        Products below ``least`` aren't wanted, and some may be missing.
        """
        length = float(np.linalg.norm(query))
        slack = 1e-9 * (1 + length * self.longest)  # for rounding in the bounds
        exact = length * self.longest < EXACT
        best: list[tuple[int, int]] = []  # (score, -id), the worst first
        bar = float("-inf") if least is None else least
        at_most = float(query @ self.root) + length * (self.from_root + self.radii) + slack
        waiting = [(-b, page, False) for page, b in enumerate(at_most.tolist())]
        heapq.heapify(waiting)
        while waiting:
            bound, page, met = heapq.heappop(waiting)
            if -bound < bar:
                break
            to_centre = float(query @ self.centres[page])
            if not met:
                closer = to_centre + length * self.radii[page] + slack
                if waiting and closer < -waiting[0][0]:
                    heapq.heappush(waiting, (-closer, page, True))
                    continue
            ids, vectors, far = self.pages[page]
            n = len(ids)
            if bar > float("-inf"):  # vectors near the centre may be out of reach
                lacking = bar - to_centre - slack
                n = int(np.searchsorted(-far, -lacking if length == 0 else -lacking / length, "right"))
            if exact:
                scores = vectors[:n] @ query
            else:
                scores = np.array([sum(int(a) * int(b) for a, b in zip(v, query)) for v in vectors[:n]], object)
            for i in np.flatnonzero(scores >= bar).tolist():
                found = (int(scores[i]), -int(ids[i]))
                if -found[1] == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                bar = max(bar, best[0][0])
        return [(score, -vec_id) for score, vec_id in sorted(best, reverse=True)]


def _halved(vectors: np.ndarray, rows: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Groups of at most ``most`` rows, halved again and again between two distant vectors."""
    if len(rows) <= most:
        yield rows
        return
    x = vectors[rows]
    one = x[np.linalg.norm(x - x.mean(axis=0), axis=1).argmax()]
    other = x[np.linalg.norm(x - one, axis=1).argmax()]
    order = np.argsort(x @ (other - one), kind="stable")
    yield from _halved(vectors, rows[order[:len(rows) // 2]], most)
    yield from _halved(vectors, rows[order[len(rows) // 2:]], most)


def _with_region(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the number of the nearest pivot as ``region``, and the distance from it as ``far``."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, p = _same_width(_matrix(b["vector"]), shared.value)
            region = ((p * p).sum(axis=1) - 2 * x @ p.T).argmin(axis=1)
            far = np.linalg.norm(x - p[region], axis=1)
            yield b.append_column("region", pa.array(region, pa.int64())).append_column("far", pa.array(far, pa.float64()))

    return vectors.mapInArrow(nearest, "vec_id long, vector array<long>, region long, far double")


@dataclass(frozen=True)
class Regions:
    """The upper level of the trees: at most ``MOST_PIVOTS`` pivots with the radius and the number of trees around each."""

    pivots: np.ndarray
    radii: np.ndarray
    trees: np.ndarray

    def in_reach(self, queries: np.ndarray, bars: list[int | None]) -> np.ndarray:
        """Per query and region whether a vector there may have a product of ``bars`` or more."""
        q, p = _same_width(queries, self.pivots)
        lengths = np.linalg.norm(q, axis=1)[:, None]
        most = q @ p.T + lengths * self.radii
        slack = 1e-9 * (1 + lengths * (np.linalg.norm(p, axis=1) + self.radii))
        return (most + slack >= np.array([-np.inf if b is None else float(b) for b in bars])[:, None]) & (self.trees > 0)


def _sent(queries: DataFrame, regions: Regions) -> DataFrame:
    """A row for each of ``queries`` and each tree that may add to its best, but for its own tree."""
    shared = queries.sparkSession.sparkContext.broadcast(regions)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            reach = shared.value.in_reach(_matrix(b["vector"]), b["bar"].to_pylist())
            wanted = [np.flatnonzero(r) for r in reach]
            yield b.append_column("wanted", pa.array(wanted, pa.list_(pa.int64())))

    own = queries.select("vec_id", "vector", "bar", F.col("region").alias("own_region"), F.col("tree").alias("own_tree"))
    trees = F.array(*(F.lit(int(n)) for n in regions.trees))
    reached = (own.mapInArrow(send, "vec_id long, vector array<long>, bar long, own_region long, own_tree long, wanted array<long>")
               .withColumn("region", F.explode("wanted"))
               .withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), trees[F.col("region").cast("int")].cast("long") - 1))))
    return (reached.where("region != own_region or tree != own_tree").select("region", "tree", "vec_id", "vector", "bar"))


def _searched(vectors: DataFrame, queries: DataFrame, k: int, tasks: int) -> DataFrame:
    """What each of ``queries`` finds in its ``tree``: ``query_id``, ``vec_id`` and ``score``.

    A tree's vectors reach its task before its queries. The tree is built once and
    then answers them as they come, so neither all queries nor other trees are held.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tree, held = None, None, []
        for b in batches:
            places = np.column_stack([b[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("region", "tree", "asks")])
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(places)]):
                if start == end:
                    continue
                region, number, asks = places[start].tolist()
                if (region, number) != now:
                    now, tree, held = (region, number), None, []
                some = b.slice(start, end - start)
                ids, x = some["vec_id"].to_numpy(), _matrix(some["vector"])
                if not asks:
                    held.append((ids, x))
                    continue
                if tree is None:
                    tree, held = MTree(np.concatenate([i for i, _ in held]), np.concatenate(_same_width(*(v for _, v in held)))), []
                width = len(tree.root)
                x = np.pad(x[:, :width], ((0, 0), (0, max(0, width - x.shape[1]))))  # zeros add nothing to a product
                found = [(q, v, s) for q, y, bar in zip(ids.tolist(), x, some["bar"].to_pylist()) for s, v in tree.largest(q, y, k, bar)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else
                                                 [pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])

    columns = ["region", "tree", "vec_id", "vector"]
    rows = (vectors.select(*columns, F.lit(None).cast("long").alias("bar"), F.lit(0).alias("asks"))
            .unionByName(queries.select(*columns, "bar", F.lit(1).alias("asks"))))
    return (rows.repartition(tasks, "region", "tree").sortWithinPartitions("region", "tree", "asks")
            .mapInArrow(search, "query_id long, vec_id long, score long"))


def largest_products(spark: SparkSession, embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For every row that ``is_query`` the ``k`` other rows with the highest inner product.

    ``embeddings`` has ``vec_id`` and ``embedding``; components count as floor(256 x).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``. Vectors that are null or hold a null or non-finite component,
    and rows without a ``vec_id``, take no part. Rows that share a ``vec_id`` count
    once, by their smallest vector. Shorter vectors are filled up with zeros.
    """
    path = new_work_path(spark, "top-k")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    vectors = stored(embeddings.select(F.col("vec_id").cast("long"), quantised(F.col("embedding")).alias("vector"))
                     .where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    trees_wanted = -(-vectors.count() // TREE_VECTORS)
    pivots = (vectors.orderBy(F.xxhash64("vec_id")).limit(max(1, min(MOST_PIVOTS, trees_wanted)))
              .select("vector").toArrow()["vector"].combine_chunks())
    if not len(pivots):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    placed = stored(_with_region(vectors, _matrix(pivots)), "regions")

    # A crowded region is cut into several trees. There are at most MOST_PIVOTS regions.
    sizes = {r["region"]: r for r in placed.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far")).collect()}
    trees = np.array([-(-sizes[i]["n"] // TREE_VECTORS) if i in sizes else 0 for i in range(len(pivots))])
    radii = np.array([sizes[i]["far"] if i in sizes else 0.0 for i in range(len(pivots))])
    of_region = F.array(*(F.lit(max(1, int(n))) for n in trees))[F.col("region").cast("int")]
    in_trees = placed.withColumn("tree", F.pmod(F.xxhash64("vec_id"), of_region).cast("long"))

    queries = in_trees.where(is_query)
    tasks = max(int(trees.sum()), 1)
    at_home = stored(_searched(in_trees, queries.withColumn("bar", F.lit(None).cast("long")), k, tasks), "at-home")
    bars = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("bar"))
    regions = Regions(_matrix(pivots), radii, trees)
    abroad = _searched(in_trees, _sent(queries.join(bars, "vec_id", "left"), regions), k, tasks)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (at_home.unionByName(abroad).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
