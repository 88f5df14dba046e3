"""Typed chunks of CSV exports, on small made-up lines."""

from __future__ import annotations

import glob

from funnelspark.sinks.chunks import numbered_chunks, write_typed_chunks
from funnelspark.sources.exports import EXPORT_HEADER
from funnelspark.sources.tables import EXPORT_LINES_SCHEMA

LINE = "2025-10-0{day} 00:00:00 UTC,view,{product},2,a.b,\"x, \"\"y\"\"\",{price},{user},s{user}"


def _lines(spark):
    first = ["﻿" + EXPORT_HEADER, *(LINE.format(day=i + 1, product=i, price=i, user=i) for i in range(4)), "",
             LINE.format(day=5, product="A-7", price="1.5", user=9) + "\r", "cut,short", EXPORT_HEADER + "\r"]
    second = [EXPORT_HEADER, LINE.format(day=1, product=10**19, price="", user=-3), LINE.format(day=1, product=5, price="", user="")]
    rows = [(name, i + 1, line) for name, lines in (("a.csv", first), ("b.csv", second)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA).repartition(3)


def test_each_chunk_is_a_file_of_its_own_types(spark, tmp_path):
    report = write_typed_chunks(spark, _lines(spark), str(tmp_path), chunk_lines=2)
    found = {(r.file_name, r.chunk_no, r.column): (r.lines, r.empty, r.inferred_type, r.drifted) for r in report.collect()}
    assert {(f, n) for f, n, _ in found} == {("a.csv", 0), ("a.csv", 1), ("a.csv", 2), ("b.csv", 0)}
    assert found["a.csv", 0, "event_time"] == (2, 0, "timestamp", False)
    assert found["a.csv", 2, "product_id"] == (1, 0, "string", True) and found["a.csv", 2, "price"] == (1, 0, "double", True)
    assert found["b.csv", 0, "product_id"] == (2, 0, "double", True)  # beyond 64 bits
    assert found["b.csv", 0, "price"] == (2, 2, None, None) and found["b.csv", 0, "user_id"] == (2, 1, "bigint", False)

    for name, number, types in (("a.csv", 0, "bigint"), ("a.csv", 2, "string"), ("b.csv", 0, "double")):
        folder = f"{tmp_path}/chunks/file_name={name}/chunk_no={number}"
        assert len(glob.glob(f"{folder}/*.parquet")) == 1
        assert dict(spark.read.parquet(folder).dtypes)["product_id"] == types
    rows = spark.read.parquet(f"{tmp_path}/chunks/file_name=a.csv/chunk_no=1").collect()
    assert [(r.product_id, r.brand, r.user_session) for r in rows] == [(2, 'x, "y"', "s2"), (3, 'x, "y"', "s3")]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == [("a.csv", 8, "cut,short")]


def test_no_lines_give_an_empty_report(spark, tmp_path):
    lines = spark.createDataFrame([("a.csv", 1, EXPORT_HEADER)], EXPORT_LINES_SCHEMA)
    assert write_typed_chunks(spark, lines, str(tmp_path)).isEmpty()


def test_chunks_are_counted_across_stretches(spark):
    rows = spark.range(0, 3000, 3).selectExpr("'a' AS file_name", "id AS line_no")
    found = numbered_chunks(rows, 70, stretch=100).orderBy("line_no").collect()
    assert [r.chunk_no for r in found] == [i // 70 for i in range(1000)]
