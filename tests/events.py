"""Builders of small made-up event tables for tests."""

from __future__ import annotations

import datetime as dt
import uuid

from funnelspark.sources.tables import STORE_EVENTS_SCHEMA


def t(day: int, hour: int = 12, minute: int = 0, second: int = 0, month: int = 10) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, minute, second)


def events(spark, rows):
    """Rows of (event_time, event_type, user_id, user_session[, brand[, category_code[, chunk_no[,
    product_id[, user_agent]]]]])."""
    full = []
    for r in rows:
        r = list(r) + [None] * (9 - len(r))
        time, etype, uid, sess, brand, cat, chunk, product, agent = r
        full.append((time, etype, product, None, cat, brand, None, uid, sess, agent,
                     0 if chunk is None else chunk))
    return spark.createDataFrame(full, STORE_EVENTS_SCHEMA)


def jobs_of(spark, work):
    """How many Spark jobs a piece of work starts."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "count the jobs of a load")
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
