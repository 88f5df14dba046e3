"""Edge cases of arm assignment, counting, windows and ties, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from events import events, t
from funnelspark.config import SESSIONS, USERS
from funnelspark.functions.arms import session_variant, user_variant
from funnelspark.operators import engagement, experiment, funnel, metrics, segments
from funnelspark.operators.staging import stage_events


def test_user_arms(spark):
    df = spark.createDataFrame([(2,), (3,), (-3,), (None,)], "user_id long")
    got = [r[0] for r in df.select(user_variant(F.col("user_id"))).collect()]
    assert got == ["A", "B", "B", "B"]


def test_session_arms(spark):
    df = spark.createDataFrame([("x-a",), ("x-F",), (None,), ("x-0",)], "s string")
    got = [r[0] for r in df.select(session_variant(F.col("s"))).collect()]
    assert got == ["A", "B", "B", "A"]


def test_non_hex_session_fails_staging(spark):
    ev = events(spark, [(t(1), "view", 1, "abc-z")])
    with pytest.raises(PySparkException):
        stage_events(ev).collect()


def test_event_names_pass_through(spark):
    ev = events(spark, [(t(1), "remove_from_cart", 1, "s0"), (t(1), "VIEW", 1, "s0"), (t(1), None, 1, "s0"),
                        (t(1), "cart", 1, "s0")])
    got = {r["event_type"]: r["event_name"] for r in stage_events(ev).collect()}
    assert got == {"remove_from_cart": "remove_from_cart", "VIEW": "VIEW", None: None, "cart": "add_to_cart"}
    flags = funnel.funnel_user(ev).first()
    assert (flags["viewed"], flags["added_to_cart"], flags["purchased"], flags["total_events"]) == (0, 1, 0, 4)


def _both_arms(extra):
    # A user and session of each arm so that the test has exactly two arms.
    return [(t(1), "view", 10, "s0"), (t(1), "view", 11, "s1")] + extra


def test_rows_and_units_counting(spark):
    # User 2 buys in two sessions; session s2 buys before and after midnight.
    ev = events(spark, _both_arms([
        (t(2, 10), "purchase", 2, "a2"), (t(3, 10), "purchase", 2, "c2"),
        (t(4, 23, 59), "purchase", 4, "e2"), (t(5, 0, 1), "purchase", 4, "e2"),
    ]))
    rows = {r["level"]: r for r in experiment.ab_test(ev).collect()}
    units = {r["level"]: r for r in experiment.ab_test(ev, counting="units").collect()}
    assert rows["users"]["conversions_A"] == 4 and units["users"]["conversions_A"] == 2
    assert rows["sessions"]["conversions_A"] == 4 and units["sessions"]["conversions_A"] == 3


def test_segment_counting_per_tuple(spark):
    # One session views brand X in two categories and buys brand Y.
    ev = events(spark, [(t(1), "view", 2, "s0", "X", "c1"), (t(1), "view", 2, "s0", "X", "c2"),
                        (t(1), "purchase", 2, "s0", "Y", "c1")])
    by_rows = {r["segment"]: r for r in segments.segment_conversion(ev, SESSIONS, "brand").collect()}
    by_units = {r["segment"]: r for r in segments.segment_conversion(ev, SESSIONS, "brand", "units").collect()}
    assert by_rows["X"]["conversions"] == 2 and by_units["X"]["conversions"] == 1
    assert by_rows["Y"]["conversions"] == 1


def test_single_date_bound_is_rejected_before_any_job(spark):
    ev = events(spark, _both_arms([]))
    with pytest.raises(ValueError):
        experiment.ab_test(ev, date_from="2025-10-01")


def test_window_bounds_are_inclusive(spark):
    ev = events(spark, _both_arms([(t(1, 0), "purchase", 2, "a0"), (t(3, 23, 59, 59), "purchase", 4, "a2"),
                                   (t(4, 0), "purchase", 6, "a4")]))
    r = {x["level"]: x for x in experiment.ab_test(ev, date_from="2025-10-01", date_to="2025-10-03").collect()}
    assert r["users"]["conversions_A"] == 2
    assert str(r["users"]["date_from"]) == "2025-10-01"


def test_one_arm_is_an_error(spark):
    ev = events(spark, [(t(1), "view", 2, "s0")])
    with pytest.raises(PySparkException):
        experiment.ab_test(ev).collect()


def test_third_arm_is_an_error(spark):
    import datetime as dt
    from funnelspark.sources.tables import DAILY_FLAGS_SCHEMA
    day = dt.date(2025, 10, 1)
    flags = spark.createDataFrame([(1, "s1", day, "A", "A", 1, 0, 0, 1), (2, "s2", day, "B", "B", 1, 0, 1, 1),
                                   (3, "s3", day, "C", "A", 1, 0, 1, 1)], DAILY_FLAGS_SCHEMA)
    with pytest.raises(PySparkException):
        experiment.ab_test_groups(flags).collect()


def test_empty_window_is_an_error(spark):
    ev = events(spark, _both_arms([]))
    with pytest.raises(PySparkException):
        experiment.ab_test(ev, date_from="2024-01-01", date_to="2024-01-02").collect()


def test_no_conversions_gives_null_statistics(spark):
    r = experiment.ab_test(events(spark, _both_arms([]))).first()
    assert r["z_stat"] is None and r["p_value"] is None and r["relative_uplift"] is None


def test_day_without_views_has_null_ratio(spark):
    ev = events(spark, [(t(1), "purchase", 2, "s0"), (t(2), "view", 2, "s0")])
    got = {r["day"].day: r["conversion_rate"] for r in metrics.daily_event_conversion(ev).collect()}
    assert got == {1: None, 2: 0.0}


def test_event_at_first_purchase_time_is_not_later(spark):
    ev = events(spark, [(t(1), "purchase", 2, "s0"), (t(1), "view", 2, "s1"), (t(1), None, 2, "s1"),
                        (t(2), None, 2, "s1")])
    assert engagement.events_after_purchase(ev).first()["events_after_purchase"] == 0
    r = engagement.reengagement(ev).first()
    assert (r["converters"], r["returned"]) == (1, 0)


def test_ties_at_rank_k_keep_smaller_name(spark):
    ev = events(spark, [(t(1), "view", 2, "s0", b) for b in ["b", "a", "c", "d", "f", "e"]])
    assert [r["brand"] for r in metrics.top_brands(ev, n=5).collect()] == ["a", "b", "c", "d", "e"]


def test_funnel_counts_sum_to_input(spark, small_dir):
    from funnelspark.sources.tables import store_events
    ev = store_events(spark, small_dir)
    total = ev.count()
    for level in (USERS, SESSIONS):
        assert funnel.funnel_unit(ev, level).agg(F.sum("total_events")).first()[0] == total
    assert funnel.funnel_daily(ev).agg(F.sum("total_events")).first()[0] == total


def test_partitioning_changes_no_result(spark, small_dir):
    from funnelspark.sources.tables import store_events
    ev = store_events(spark, small_dir)
    a = experiment.ab_test(ev).collect()
    b = experiment.ab_test(ev.repartition(13, "product_id")).collect()
    assert a == b


def _holm(p_values):
    """Holm's step-down adjustment, computed directly from its definition."""
    order = sorted(range(len(p_values)), key=lambda i: p_values[i])
    m, running, out = len(p_values), 0.0, [0.0] * len(p_values)
    for j, i in enumerate(order):
        running = max(running, (m - j) * p_values[i])
        out[i] = min(1.0, running)
    return out


def test_segmented_test_counts_units_and_adjusts_like_holm(spark):
    # Users 2, 4 (arm A) and 3, 5, 7 (arm B) over four brands; user 4 buys
    # twice, a NULL brand and a NULL user carry rows, brand "z" has only arm B.
    rows = [(t(1), "view", 2, "s2", "x"), (t(1), "purchase", 2, "s2", None), (t(2), "view", 4, "s4", "x"),
            (t(2), "purchase", 4, "s4", "y"), (t(3), "purchase", 4, "s4", "y"), (t(1), "view", 3, "s3", "x"),
            (t(1), "view", 5, "s5", "y"), (t(1), "purchase", 5, "s5", "w"), (t(1), "view", 7, "s7", "z"),
            (t(1), "view", 7, "s7", "w"), (t(1), "purchase", None, "s9", "x"), (t(1), "view", 2, "s2", "w")]
    got = segments.ab_test_segmented(events(spark, rows), "brand").collect()
    users = {r["segment"]: r for r in got if r["level"] == "users"}
    brands = {r[4] for r in rows if r[4] is not None}
    buyers = {r[2] for r in rows if r[1] == "purchase" and r[2] is not None}
    for b in brands:
        touched = {r[2] for r in rows if r[4] == b and r[2] is not None}
        arm_a, arm_b = {u for u in touched if u % 2 == 0}, {u for u in touched if u % 2}
        assert (users[b]["population_A"], users[b]["population_B"]) == (len(arm_a), len(arm_b))
        assert (users[b]["conversions_A"], users[b]["conversions_B"]) == (len(arm_a & buyers), len(arm_b & buyers))
    for level in ("users", "sessions"):
        part = sorted((r for r in got if r["level"] == level and r["p_value"] is not None),
                      key=lambda r: r["segment"])
        assert len(part) >= 2
        want = _holm([r["p_value"] for r in part])
        assert [r["p_holm"] for r in part] == pytest.approx(want, rel=1e-12)
        assert [r["p_bonferroni"] for r in part] == pytest.approx(
            [min(1.0, r["p_value"] * len(part)) for r in part], rel=1e-12)
        assert all(r["p_holm"] is None for r in got if r["level"] == level and r["p_value"] is None)


def _ordered_steps(rows, unit):
    """Units reaching each step in order, by scanning each unit's rows directly."""
    by_unit = {}
    for r in rows:
        by_unit.setdefault(r[unit], []).append(r)
    reached = [0, 0, 0, 0]
    for unit_rows in by_unit.values():
        timed = [r for r in unit_rows if r[0] is not None]
        views = [r[0] for r in timed if r[1] == "view"]
        carts = [r[0] for r in timed if r[1] == "cart" and views and r[0] >= min(views)]
        buys = [r[0] for r in timed if r[1] == "purchase" and carts and r[0] >= min(carts)]
        flags = [True, any(r[1] == "view" for r in unit_rows), bool(carts), bool(buys)]
        reached = [n + int(f) for n, f in zip(reached, flags)]
    return reached


def test_sequential_funnel_counts_steps_only_in_order(spark):
    # Cart before view, purchase before cart, steps in one second, NULL times
    # and a NULL user, over made-up rows.
    rows = [(t(1, 10), "cart", 1, "s1"), (t(1, 11), "view", 1, "s1"), (t(1, 12), "purchase", 1, "s1"),
            (t(1, 10), "view", 2, "s2"), (t(1, 10), "cart", 2, "s2"), (t(1, 10), "purchase", 2, "s2"),
            (t(1, 10), "view", 3, "s3"), (t(1, 12), "purchase", 3, "s3"), (t(1, 13), "cart", 3, "s3"),
            (None, "view", 4, "s4"), (t(1, 9), "cart", 4, "s4"), (t(1, 10), "purchase", 4, "s4"),
            (t(1, 8), "view", 5, "s5a"), (None, "cart", 5, "s5a"), (t(1, 9), "cart", 5, "s5b"),
            (t(1, 10), "purchase", 5, "s5b"), (t(1, 7), "view", None, "s6"), (t(1, 8), "cart", None, "s6"),
            (t(2, 8), "purchase", None, "s7"), (t(2, 9), "view", 8, None), (t(2, 9), "cart", 8, None)]
    got = {(r["level"], r["step_no"]): r for r in funnel.sequential_funnel(events(spark, rows)).collect()}
    for level, unit in (("users", 2), ("sessions", 3)):
        want = _ordered_steps(rows, unit)
        assert [got[(level, i + 1)]["units"] for i in range(4)] == want
        assert got[(level, 3)]["step_rate"] == pytest.approx(want[2] / want[1])
    assert [got[("users", i)]["units_any_order"] for i in range(1, 5)] == [7, 7, 7, 6]


def test_time_to_purchase_uses_nearest_rank_quantiles(spark):
    # Made-up users: even ids are arm A, odd ids arm B. User 6 has an untimed
    # purchase, user 8 never buys and the NULL user is never timed.
    rows = [(t(1, 10), "view", 2, "s2"), (t(1, 10, 0, 30), "purchase", 2, "s2"),
            (t(1, 10), "view", 4, "s4"), (t(1, 10, 1), "purchase", 4, "s4"), (t(1, 10, 2), "purchase", 4, "s4"),
            (t(1, 10), "cart", 10, "s10"), (t(1, 10, 1), "purchase", 10, "s10"),
            (t(1, 10), "view", 12, "s12"), (t(1, 12), "purchase", 12, "s12"),
            (t(1, 10), "view", 6, "s6"), (None, "purchase", 6, "s6"), (t(1, 10), "view", 8, "s8"),
            (t(1, 10), "purchase", 3, "s3"), (t(1, 9), "view", None, "s9"), (t(1, 10), "purchase", None, "s9")]
    got = {(r["level"], r["variant"]): r for r in engagement.time_to_purchase(events(spark, rows)).collect()}
    a = got[("users", "A")]
    seconds = sorted([30, 60, 60, 7200])
    assert a["units"] == 4 and a["mean_seconds"] == pytest.approx(sum(seconds) / 4)
    assert (a["p50_seconds"], a["p90_seconds"]) == (seconds[1], seconds[3])
    assert (got[("users", "B")]["units"], got[("users", "B")]["p50_seconds"]) == (1, 0)


def test_sequential_funnel_by_arm_splits_the_ordered_counts(spark):
    # Made-up rows; even user ids are arm A, odd and NULL ids arm B.
    rows = [(t(1, 10), "view", 2, "s2"), (t(1, 11), "cart", 2, "s2"), (t(1, 12), "purchase", 2, "s2"),
            (t(1, 10), "cart", 4, "s4"), (t(1, 11), "view", 4, "s4"), (t(1, 12), "purchase", 4, "s4"),
            (t(1, 10), "view", 3, "s3"), (t(1, 10), "cart", 3, "s3"), (t(1, 9), "purchase", 3, "s3"),
            (t(1, 10), "view", None, "s7"), (t(1, 11), "cart", None, "s7"), (t(1, 12), "purchase", None, "s7"),
            (t(1, 10), "view", 6, "s6")]
    got = {r["step_no"]: r for r in funnel.sequential_funnel_by_arm(events(spark, rows)).collect()
           if r["level"] == "users"}
    arm_a = [r for r in rows if r[2] is not None and r[2] % 2 == 0]
    arm_b = [r for r in rows if r[2] is None or r[2] % 2 == 1]
    want_a, want_b = _ordered_steps(arm_a, 2), _ordered_steps(arm_b, 2)
    assert [got[i]["units_A"] for i in range(1, 5)] == want_a == [3, 3, 1, 1]
    assert [got[i]["units_B"] for i in range(1, 5)] == want_b == [2, 2, 2, 1]
    assert got[4]["share_A"] == pytest.approx(1 / 3) and got[4]["share_B"] == pytest.approx(1 / 2)


def test_sequential_funnel_daily_orders_each_day_on_its_own(spark):
    # Made-up rows: user 2 views on day 1 and carts and buys on day 2, user 4
    # does all three on day 1, and an untimed row has no day.
    rows = [(t(1, 10), "view", 2, "s2"), (t(2, 10), "cart", 2, "s2"), (t(2, 11), "purchase", 2, "s2"),
            (t(1, 9), "view", 4, "s4"), (t(1, 10), "cart", 4, "s4"), (t(1, 11), "purchase", 4, "s4"),
            (None, "view", 6, "s6"), (t(2, 9), "cart", 3, "s3"), (t(2, 9), "view", 3, "s3")]
    got = {(r["event_date"].day, r["variant"]): r
           for r in funnel.sequential_funnel_daily(events(spark, rows)).collect() if r["level"] == "users"}
    for (day, arm), r in got.items():
        day_rows = [x for x in rows if x[0] is not None and x[0].day == day
                    and ("A" if x[2] % 2 == 0 else "B") == arm]
        assert [r["units"], r["viewed"], r["carted_in_order"], r["purchased_in_order"]] == \
            _ordered_steps(day_rows, 2)
    assert (got[(1, "A")]["purchased_in_order"], got[(2, "A")]["purchased_in_order"]) == (1, 0)
    assert got[(2, "B")]["carted_in_order"] == 1
