"""Vector codes against a plain version in Python's own whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from funnelspark.llm import jobs, vector_codes

r = random.Random(5)


def _plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """(code, error) by vec_id and the codebooks."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(kept)[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            for k, some in members.items():
                books[p][k] = [sum(c) // len(some) for c in zip(*some)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}, books


def _rows(n: int, size: int) -> list[tuple]:
    rows = [(i, [r.choice([r.gauss(0, 1), float(round(r.gauss(0, 1))), 0.5]) for _ in range(size)]) for i in range(n)]
    rows[3], rows[5], rows[9] = (3, None), (5, [None] + [0.0] * (size - 1)), (9, [math.inf] + [0.0] * (size - 1))
    rows[11] = (11, [math.nan] * size)
    return [rows[0]] + [(i, rows[20][1]) if i % 7 == 0 else (i, v) for i, v in rows[1:]]


@pytest.mark.parametrize("parts,size", [(4, 12), (16, 64), (2, 2)])
def test_codes_equal_the_plain_version(spark, parts, size):
    rows = _rows(300, size)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    books = vector_codes.learned_codebooks(spark, table, parts, 8, 2)
    got = {x.vec_id: (bytes(x.code), x.error) for x in vector_codes.compressed(spark, table, books).collect()}
    want, want_books = _plain(rows, parts, 8, 2)
    assert got == want and books.tolist() == want_books


def test_transform_multiplies_squared_distances_by_its_size():
    x = np.array([[r.randrange(-999, 999) for _ in range(5)] for _ in range(20)])
    y = vector_codes.walsh_hadamard(x)
    assert y.shape == (20, 8)
    assert (((y[0] - y) ** 2).sum(axis=1) == 8 * ((x[0] - x) ** 2).sum(axis=1)).all()
    assert y[:, 0].tolist() == x.sum(axis=1).tolist()


def test_huge_values_stay_exact():
    parts = np.array([[2**40, 1], [2**40, 3], [-2**62, 0]])
    codes, errors = vector_codes.nearest(parts, np.array([[2**40, 0], [2**40, 4], [0, 0]]))
    assert codes.tolist() == [0, 1, 2] and errors.tolist() == [1, 1, 2**124]


def test_empty_tables_shorter_vectors_and_clashing_columns(spark):
    schema = "vec_id long, embedding array<float>, label int, error string"
    none = spark.createDataFrame([(1, None, 1, "x")], schema)
    assert vector_codes.compressed(spark, none, vector_codes.learned_codebooks(spark, none)).count() == 0
    rows = [(1, [1.0] * 8, 1, "x"), (2, [1.0] * 4, None, "y"), (None, [1.0] * 4, None, "z"), (4, [], 1, None)]
    some = spark.createDataFrame(rows, schema)
    books = vector_codes.learned_codebooks(spark, some, parts=4, entries=3)
    found = vector_codes.compressed(spark, some, books)
    assert found.columns == ["vec_id", "label", "code", "error"]
    # The first entry is as wide as the widest vector's parts, whichever those are.
    assert sorted((x.vec_id or 0, x.error) for x in found.collect()) == [(0, 0), (1, 0), (2, 0), (4, 0)]


def test_job_adds_errors_up_by_label(spark, tmp_path):
    rows = [(i, v, None if i % 3 == 0 else i % 3) for i, v in _rows(200, 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    stored = spark.read.parquet(str(tmp_path / "embeddings.parquet")).collect()
    want, books = _plain([(x.vec_id, x.embedding) for x in stored], 16, 64, 2)
    label = {x.vec_id: x.label for x in stored}
    totals = {}
    for i, (_, error) in want.items():
        totals[label[i]] = totals.get(label[i], 0) + error
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    got = {tuple(x) for x in jobs.compressed_vectors(spark, str(tmp_path)).collect()}
    assert got == {(i, code.hex(), error, totals[label[i]], digest) for i, (code, error) in want.items()}
