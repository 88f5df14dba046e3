"""Near-duplicate documents by Order MinHash and banded alignment.

Candidates are found by five-word shingles. Each of a document's sketches takes the
three shingles with the smallest hashes, repeated shingles told apart by their
occurrence, and keeps them in text order. Two documents share a sketch only if
the same shingles stand in the same order, so sketches follow edit similarity
rather than mere overlap (Marcais et al., "Locality-sensitive hashing for the edit
distance"). Documents that share a sketch are candidates, and a candidate pair is
a link if an alignment of both texts, word by word, shows a similarity of 0.8 or
more. Shingles alone can't judge that: one changed word breaks five of them, so a copy
with one word in twenty changed shares only 0.6 of its shingles with the original.

Candidates aren't compared each with each. Equal texts count once. The documents
of a sketch are first compared with the one among them that shares most sketches
with others: the original of a group of altered copies is like all of them, even
where they differ more from each other. Documents unlike the centre can still be
like others of the sketch, but only if they differ from the centre in much the same
way. Only such pairs are compared, and no link between candidates is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.llm.batches import in_parts
from funnelspark.llm.components import components
from funnelspark.llm.repeats import row_key
from funnelspark.session import new_work_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Copies with one word in twenty changed share a sketch of three shingles with
# probability 0.25, and none of 32 with 0.0001; with one in ten, 0.07 and 0.1.
SKETCHES, SKETCH_SHINGLES = 32, 3
HASHED_TOGETHER = 2_000_000

_random = np.random.default_rng(20)
FLIPS = _random.integers(0, 2**64, SKETCHES, np.uint64)[:, None]
FACTORS = _random.integers(0, 2**63, SKETCHES, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(0, 2**63, max(SHINGLE_WORDS, SKETCH_SHINGLES), np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles in order; a shorter text is one shingle, a blank one none."""
    if len(words) < SHINGLE_WORDS:
        return _mixed((words * PLACES[:len(words)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(words)))[:len(words)]
    n = len(words) - SHINGLE_WORDS + 1
    return _mixed(sum(words[i:i + n] * PLACES[i] for i in range(SHINGLE_WORDS)))


def labelled(hashes: np.ndarray) -> np.ndarray:
    """The hashes with repeated ones made distinct by how often they came before."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    n = np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]], n, 0))
    if (first == n).all():
        return hashes
    out = hashes.copy()
    out[order] = np.where(first == n, ranked, _mixed(ranked + (n - first).astype(np.uint64)))
    return out


def sketches(hashes: np.ndarray) -> np.ndarray:
    """One key per sketch; texts share a key if their smallest shingles are the same in the same order."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    names, taken = labelled(hashes), min(SKETCH_SHINGLES, len(hashes))
    step, keys = max(1, HASHED_TOGETHER // len(names)), []
    for i in range(0, SKETCHES, step):
        values = (names ^ FLIPS[i:i + step]) * FACTORS[i:i + step]
        values ^= values >> np.uint64(32)
        row, at = np.arange(len(values)), np.empty((taken, len(values)), np.int64)
        for k in range(taken):
            at[k] = values.argmin(axis=1)
            values[row, at[k]] = np.iinfo(np.uint64).max
        at.sort(axis=0)
        keys.append((names[at] * PLACES[:taken, None]).sum(axis=0, dtype=np.uint64))
    return _mixed(np.concatenate(keys) + np.arange(SKETCHES, dtype=np.uint64)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words that match in order, as a share of all words of both; 0 when below ``least``.

    At the least similarity only so many words can lack a partner, so matches
    lie within that distance of the diagonal. The longest common subsequence of
    this band is found for a whole row at once, with one bit per word.
    """
    together = len(a) + len(b)
    needed = int(np.ceil(least * together / (1 + least) - 1e-9))
    band = together - 2 * needed
    if not together or min(len(a), len(b)) < needed:
        return 0.0
    if sum((Counter(a.tolist()) & Counter(b.tolist())).values()) < needed:
        return 0.0
    # Equal ends always match.
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    head = int(differs[0]) if differs.size else n
    differs = np.flatnonzero(a[::-1][:n - head] != b[::-1][:n - head])
    tail = int(differs[0]) if differs.size else n - head
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, within = full, (1 << (2 * band + 1)) - 1
    for j, x in enumerate(b.tolist()):
        if hits := places.get(x, 0) & (within << (j - band) if j >= band else within >> (band - j)):
            row = (row + (row & hits) | row & ~hits) & full
    same = head + tail + len(a) - row.bit_count()
    return same / (together - same) if same >= needed else 0.0


def _sketched(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_parts(batches):
            texts = [shingles(word_hashes(t or "")) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["row"], pa.array([xxhash.xxh3_128_digest(h.tobytes()) for h in texts], pa.binary()),
                 pa.array([sketches(h) for h in texts], pa.list_(pa.int64()))],
                ["doc_id", "row", "content", "keys"])

    return (docs.select(F.col("doc_id").cast("long"), row_key(docs).alias("row"), F.col("text").cast("string"))
            .mapInArrow(sketch, "doc_id long, row long, content binary, keys array<long>"))


def _in_words(docs: DataFrame) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_parts(batches):
            hashes = [word_hashes(t or "").astype(np.uint32).tobytes() for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["node"], pa.array(hashes, pa.binary())], ["node", "words"])

    return docs.mapInArrow(hashed, "node long, words binary")


def differences(own: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Words that only one of two documents has, repeated ones told apart by their occurrence."""
    return np.setxor1d(labelled(own.astype(np.uint64)), labelled(centre.astype(np.uint64)), assume_unique=True)


def _compared(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Documents ``a`` against centres ``b``: whether they are linked, and the :func:`differences`."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            linked, sizes, changes = [], [], []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                own, centre = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                linked.append(aligned_similarity(own, centre, least) > 0)
                sizes.append(len(own))
                changes.append(differences(own, centre).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()),
                 pa.array(changes, pa.list_(pa.int64()))], ["a", "b", "linked", "size", "changes"])

    return _with_texts(pairs, texts).mapInArrow(
        compare, "a long, b long, linked boolean, size long, changes array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Of the pairs ``a`` and ``b`` those whose texts are similar."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            similar = [aligned_similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), least) > 0
                       for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return _with_texts(pairs, texts).mapInArrow(verify, "a long, b long")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    of = {side: texts.select(F.col("node").alias(side), F.col("words").alias(name))
          for side, name in (("a", "x"), ("b", "y"))}
    return pairs.join(of["a"], "a").join(of["b"], "b").select("a", "b", "x", "y")


def _still_possible(compared: DataFrame, groups: DataFrame, least: float,
                    stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs compared with the same centre that may be similar and aren't in one group yet.

    Similar documents x and y differ in few words. What they differ in is what
    only one of their lists of changes from the centre has, so the lists of n_x and
    n_y changes share at least (n_x + n_y - differences allowed) / 2. If all changes
    are put in order, rarest first, the first one shared stands early in both lists.
    Tables that several joins need are ``stored`` under a name, or each join would plan and run them anew.
    """
    def root_of(side: str) -> DataFrame:
        return groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))

    def allowed(size_x: Column, size_y: Column) -> Column:
        return (size_x + size_y) * ((1 - least) / (1 + least)) + 1e-9

    grouped = (compared.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
               .select("b", "a", "size", "changes", F.size("changes").alias("n"), F.coalesce("root_a", "a").alias("root"),
                       (F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).alias("apart")))
    grouped = stored(grouped.join(grouped.where("apart").select("b").distinct(), "b", "left_semi"), "unlike-their-centre")
    certain = F.greatest(F.col("n") - allowed(F.col("size"), F.col("size") / least), F.lit(1))
    ranked = (grouped.withColumn("change", F.explode("changes")).drop("changes")
              .withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("b", "change")))
              .withColumn("rank", F.row_number().over(Window.partitionBy("b", "a").orderBy("times", "change")))
              .where((F.col("times") > 1) & (F.col("rank") <= F.col("n") - certain + 1)))
    ranked = stored(ranked, "ranked-changes")

    def side(table: DataFrame, name: str, *keys: str) -> DataFrame:
        return table.select(*keys, *(F.col(c).alias(f"{c}_{name}") for c in table.columns if c not in (*keys, "changes")))

    shared = (F.col("n_x") + F.col("n_y") - allowed(F.col("size_x"), F.col("size_y"))) / 2
    fits = F.least("size_x", "size_y") >= least * F.greatest("size_x", "size_y")
    early = fits & (F.col("rank_x") <= F.col("n_x") - shared + 1) & (F.col("rank_y") <= F.col("n_y") - shared + 1)
    other_group = F.col("root_x") != F.col("root_y")
    alike = (side(ranked.where("apart"), "x", "b", "change").join(side(ranked, "y", "b", "change"), ["b", "change"])
             .where(other_group & early))
    # Words in another order can keep a document apart that hardly differs otherwise.
    reordered = grouped.where(F.col("apart") & (F.col("n") <= allowed(F.col("size"), F.col("size") / least)))
    moved = side(reordered, "x", "b").join(side(grouped, "y", "b"), "b").where(other_group & (shared <= 0))
    pairs = [p.select(F.least("a_x", "a_y").alias("a"), F.greatest("a_x", "a_y").alias("b")) for p in (alike, moved)]
    return pairs[0].unionByName(pairs[1]).distinct()


def _classes(spark: SparkSession, docs: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``content`` of every row, and for each ``content`` the row ``kept`` of its class.

    ``kept`` has the class's smallest ``doc_id`` and the :func:`row_key` of that row.
    """
    path = new_work_path(spark, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sketched = stored(_sketched(docs), "sketches")
    # Equal texts have equal sketches, and the row of one of them stands for all.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    distinct = stored(sketched.groupBy("content").agg(F.min("row").alias("node"), F.any_value("keys").alias("keys"), first),
                      "distinct")
    members = distinct.select("node", F.explode("keys").alias("key"))
    counted = stored(members.join(members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key"), "counted")
    common = counted.join(counted.groupBy("node").agg(F.sum("n").alias("company")), "node")
    centre = F.max_by("node", F.struct("company", "node"))
    shared = stored(counted.select("key", "node").join(common.groupBy("key").agg(centre.alias("centre")), "key"), "shared")
    texts = stored(_in_words(docs.select(row_key(docs).alias("node"), F.col("text").cast("string"))
                             .join(shared.select("node").distinct(), "node", "left_semi")), "words")

    to_centre = shared.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    compared = stored(_compared(to_centre, texts, least), "compared")
    links = compared.where("linked").select("a", "b")
    groups = stored(components(spark, links), "groups")
    more = stored(_verified(_still_possible(compared, groups, least, stored), texts, least), "more-links")
    named = stored(distinct.join(components(spark, links.unionByName(more)), "node", "left")
                   .select("content", "first", F.coalesce("root", "node").alias("root")), "roots")
    kept = named.groupBy("root").agg(F.min("first").alias("kept"))
    return sketched.select("doc_id", "content"), named.join(kept, "root").select("content", "kept")


def near_duplicates(spark: SparkSession, docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest ``doc_id`` linked to it, at last its own.

    Texts that differ only in letter case or white space are equal; null and
    blank texts are equal to each other alone. Rows are told apart by their place
    in the Parquet files that ``docs`` must be read from, so a ``doc_id`` may be
    missing or stand for several texts. A class without any has a null
    ``class_id``. Repeated rows are returned as often as they occur.
    """
    rows, classes = _classes(spark, docs, least)
    return rows.join(classes, "content").select("doc_id", F.col("kept.doc_id").alias("class_id"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row of each class of ``docs``, with all its columns: that with the smallest ``doc_id``.

    A row without a ``doc_id`` stays only where its whole class has none.
    """
    kept = _classes(spark, docs, least)[1].select(F.col("kept.row").alias("_kept")).distinct()
    return docs.join(kept, row_key(docs) == kept["_kept"], "left_semi").select(*docs.columns)
