"""Streams stopped and restarted between chunks end with the batch answer."""

from __future__ import annotations

import uuid

import pytest

from compare import mismatch
from events import events, t
from funnelspark import jobs
from funnelspark.operators import metrics
from funnelspark.sources.tables import STORE_EVENTS_SCHEMA


def _chunks(spark):
    rows = []
    for c in range(3):
        for j in range(6):
            rows.append((t(1 + j % 3, j), ["view", "cart", "purchase"][j % 3], j % 4, f"s{j % 5}", None, None, c))
        rows.append((t(1 + c), "view", 1, "s1", None, None, c))
    rows.append((t(1), "view", 1, "s1", None, None, 2))  # late copy of an earlier event
    return events(spark, rows)


@pytest.mark.parametrize("name", ["stream_daily_events", "stream_funnel_session"])
def test_small_files_of_a_table_make_one_batch(spark, tmp_path, name):
    _chunks(spark).repartition(5).write.parquet(f"{tmp_path}/store_events.parquet")
    written = getattr(jobs, name)(spark, str(tmp_path)).inputFiles()
    assert len({path.split("epoch=")[1].split("/")[0] for path in written}) == 1


def test_streamed_export_ingestion_matches_batch_parse(spark, odd_dir):
    from funnelspark.sources import exports, tables
    got = jobs.stream_ingest_exports(spark, odd_dir)
    want = exports.good_rows(tables.export_lines(spark, odd_dir), keep_position=True)
    assert mismatch([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
