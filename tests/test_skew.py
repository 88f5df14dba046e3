"""A hot key: one user and session holding a third of all rows.

The rows are made up for the test. Results must equal a direct count, and
the joins that meet the hot user must spread it over salted buckets.
"""

from __future__ import annotations

import datetime as dt

from events import events
from test_edge_cases import _ordered_steps
from funnelspark import jobs
from funnelspark.operators import engagement, funnel
from funnelspark.sources.tables import STORE_EVENTS_SCHEMA

KINDS = ("view", "cart", "purchase", "view", "remove_from_cart")


def _rows():
    start = dt.datetime(2025, 10, 1)
    rows = []
    for i in range(1200):
        user = 7 if i % 3 == 0 else 100 + i % 40
        session = "hot-1" if user == 7 else f"s{user}-{i % 3}"
        # The hot user re-sends a copy of many events in a later chunk.
        chunk = (i // 300) if user != 7 or i % 2 else min(3, i // 300 + 1)
        rows.append((start + dt.timedelta(minutes=i % 500), KINDS[i % 5], user, session, None, None, chunk))
    return rows


def test_hot_user_after_purchase_counts(spark):
    rows = _rows()
    got = {r["user_id"]: r["events_after_purchase"]
           for r in engagement.events_after_purchase(events(spark, rows)).collect()}
    want = {}
    for u in {r[2] for r in rows if r[1] == "purchase"}:
        first = min(r[0] for r in rows if r[2] == u and r[1] == "purchase")
        want[u] = sum(1 for r in rows if r[2] == u and r[0] > first)
    assert got == want and want[7] > 0


def test_hot_session_ordered_funnel(spark):
    rows = _rows()
    got = {(r["level"], r["step_no"]): r["units"] for r in funnel.sequential_funnel(events(spark, rows)).collect()}
    for level, unit in (("users", 2), ("sessions", 3)):
        assert [got[(level, i)] for i in range(1, 5)] == _ordered_steps(rows, unit)


def test_after_purchase_join_is_salted(spark, small_dir):
    plan = jobs.events_after_purchase(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan.split("Join")[1][:300]
