"""Retention of buyers, balance of the arms and the adjusted uplift, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from events import events, t
from funnelspark.operators.balance import covariate_balance
from funnelspark.operators.engagement import buyer_retention
from funnelspark.operators.exposure import adjusted_uplift, exposure_ab_test, judged_assignments
from funnelspark.operators.segments import derived_segment
from funnelspark.sources.tables import ASSIGNMENTS_SCHEMA, DEVICE_RULES_SCHEMA, EXPERIMENTS_SCHEMA


def test_weeks_run_from_the_first_purchase(spark):
    # 2025-10-06 is a Monday. User 2 buys at noon and comes back at the very end of week 1.
    rows = [(t(6), "purchase", 2, "s0"), (t(6), "view", 2, "s0"), (t(13), "view", 2, "s0"),
            (t(13, 12, 0, 1), "purchase", 2, "s0"),  # a second later: week 2
            (t(5), "purchase", 4, "s0"), (t(12, 13), None, 4, "s0"),  # Sunday: the week before; a row without type is no return
            (t(20), "purchase", 6, "s0"), (t(21), "view", 6, "s0"),  # its first week isn't over
            (None, "purchase", 8, "s0"), (t(6), "purchase", None, "s0"), (t(20, 13), "view", 3, "s1")]
    found = {(r.cohort_week.day, r.week_no): (r.buyers, r.returned, r.bought_again) for r in buyer_retention(events(spark, rows)).collect()}
    assert found == {(6, 1): (1, 1, 0), (6, 2): (1, 1, 1), (29, 1): (1, 0, 0), (29, 2): (1, 0, 0)}
    assert buyer_retention(events(spark, [])).isEmpty()


def _balance(spark, rows, rules=()):
    ev = events(spark, [(t(1), "view", user, "s0", None, category, None, None, agent) for user, category, agent in rows])
    prices = {r[0]: float(r[0] or 0) for r in rows}
    ev = ev.drop("price").join(spark.createDataFrame(list(prices.items()), "user_id long, price double"), "user_id")
    found = covariate_balance(ev, spark.createDataFrame(list(rules), DEVICE_RULES_SCHEMA)).collect()
    return {r.attribute: (r.pairs_A, r.pairs_B, r.distance) for r in found}


def test_distances_of_alike_and_of_disjoint_arms(spark):
    rules = [(2, "phone", "mobile"), (1, "IPHONE", "apple")]
    alike = _balance(spark, [(2, "a", "iPhone"), (2, "a", "iPhone"), (2, "b", None), (3, "a", "my iphone 3"), (3, "b", "x")], rules)
    assert alike["product_mix"] == (2, 2, 0) and alike["device"] == (2, 2, 0)
    apart = _balance(spark, [(2, "a", "phone"), (4, "a", "Phone"), (5, "b", "iphone"), (7, None, "iphone")], rules)
    assert apart == {"product_mix": (2, 1, 1), "device": (2, 2, 1), "price": (2, 2, 1)}
    one_arm = _balance(spark, [(2, "a", None), (4, None, None)])
    assert one_arm == {"product_mix": (1, 0, None), "device": (2, 0, None), "price": (2, 0, None)}


def test_many_device_rules_work(spark):
    rules = spark.createDataFrame([(i, f"model-{i}-", f"label {i}") for i in range(3000)], DEVICE_RULES_SCHEMA)
    ev = events(spark, [(t(1), "view", 1, "s0", None, None, None, None, a) for a in ("xMODEL-2999-", "none", None)])
    assert {r.user_agent: r.device for r in derived_segment(ev, rules).collect()} == {
        "xMODEL-2999-": "label 2999", "none": "desktop", None: "desktop"}


def _experiment(spark, users, goal="purchase"):
    """users: (id, variant, days active before, converts)."""
    start = dt.datetime(2025, 10, 20)
    rows = [(t(day + 1), "view", u, "s0") for u, _, days, _ in users for day in range(days)]
    rows += [(t(21), "purchase", u, "s0") for u, _, _, buys in users if buys]
    experiments = spark.createDataFrame([(1, goal, start, None)] * 2 + [(2, "cart", start, start)], EXPERIMENTS_SCHEMA)
    log = [(1, u, v, start) for u, v, _, _ in users] + [(1, 99, "A", None), (1, None, "A", start), (1, 98, "A", start), (1, 98, "B", start)]
    return judged_assignments(spark.createDataFrame(log, ASSIGNMENTS_SCHEMA), experiments), experiments, events(spark, rows)


def test_adjusted_uplift_by_hand(spark):
    users = [(1, "A", 0, 0), (2, "A", 4, 1), (3, "A", 1, 0), (4, "B", 2, 1), (5, "B", 3, 1), (6, "B", 0, 0), (7, "B", 1, 1)]
    found = {r.experiment_id: r for r in adjusted_uplift(*_experiment(spark, users)).collect()}
    x, y = [u[2] for u in users], [u[3] for u in users]
    mx, my = sum(x) / 7, sum(y) / 7
    theta = sum((a - mx) * (b - my) for a, b in zip(x, y)) / sum((a - mx) ** 2 for a in x)
    v = {arm: [u[3] - theta * u[2] for u in users if u[1] == arm] for arm in "AB"}
    mean = {arm: sum(w) / len(w) for arm, w in v.items()}
    error = sum(sum((w - mean[arm]) ** 2 for w in v[arm]) / (len(v[arm]) - 1) / len(v[arm]) for arm in "AB") ** 0.5
    assert (found[1].population_A, found[1].population_B) == (3, 4)
    assert found[1].theta == pytest.approx(theta) and found[1].raw_uplift == pytest.approx(3 / 4 - 1 / 3)
    assert found[1].adjusted_uplift == pytest.approx(mean["B"] - mean["A"]) and found[1].adjusted_error == pytest.approx(error)
    assert found[1].z_stat == pytest.approx((mean["A"] - mean["B"]) / error) and found[1].adjusted_error < found[1].raw_error
    assert tuple(found[2])[1:] == (0, 0, 0.0, None, None, None, None, None, None)


def test_activity_that_never_varies_changes_nothing(spark):
    judged, experiments, rows = _experiment(spark, [(1, "A", 2, 0), (2, "A", 2, 1), (4, "B", 2, 1), (5, "B", 2, 0)])
    found = next(r for r in adjusted_uplift(judged, experiments, rows).collect() if r.experiment_id == 1)
    assert (found.theta, found.adjusted_uplift, found.adjusted_error) == (0, found.raw_uplift, found.raw_error)
    # The log's user without a time of assignment is in no arm, and repeated experiments give one row.
    tested = exposure_ab_test(judged, experiments, rows).collect()
    assert sorted((r.experiment_id, r.population_A, r.mixed_users) for r in tested) == [(1, 2, 1), (2, 0, 0)]
