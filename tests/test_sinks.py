"""Sinks: lossless CSV round trips, clustered lookups and the serving table."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from compare import mismatch
from events import events, t
from funnelspark.operators.staging import stage_events
from funnelspark.session import new_work_path
from funnelspark.sinks import files


def _odd_text_events(spark):
    # Made-up brands that stress CSV quoting: commas, quotes, spaces, non-ASCII, empty text.
    brands = ["acme, ltd", 'say "hi"', " padded ", "nørdvik", "", None, "multi\nline"]
    return events(spark, [(t(1, 1, 2, 3) + dt.timedelta(microseconds=123456), "view", i, f"s{i}", b)
                          for i, b in enumerate(brands)])


def test_csv_round_trip_is_lossless(spark):
    staged = stage_events(_odd_text_events(spark))
    path = new_work_path(spark, f"test-csv-{uuid.uuid4().hex[:6]}")
    back = files.export_csv(staged, path)
    assert mismatch([tuple(r) for r in back.collect()], [tuple(r) for r in staged.collect()]) is None
    local = path.replace("file:", "")
    parts = [f for f in os.listdir(local) if f.endswith(".csv")]
    assert len(parts) >= 2
    for f in parts:
        with open(os.path.join(local, f), encoding="utf-8") as fh:
            assert fh.readline().startswith("user_id,user_session")


def test_clustered_layout_and_lookup(spark, small_dir):
    from funnelspark.sources.tables import store_events
    staged = stage_events(store_events(spark, small_dir))
    path = new_work_path(spark, f"test-clustered-{uuid.uuid4().hex[:6]}")
    back = files.clustered_write(staged, path)
    assert mismatch([tuple(r) for r in back.collect()], [tuple(r) for r in staged.collect()]) is None
    assert any(d.startswith("event_type=") for d in os.listdir(path.replace("file:", "")))
    lo, hi = dt.datetime(2025, 10, 5), dt.datetime(2025, 10, 12)
    got = files.lookup_events(spark, path, "view", lo, hi)
    want = staged.filter((F.col("event_type") == "view") & (F.col("event_time") >= lo) & (F.col("event_time") < hi))
    assert mismatch([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "event_type" in plan
