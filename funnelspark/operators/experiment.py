"""The A/B test and the reports built on it.

The test is one lazy plan per level: scan, daily groups, one row per unit,
one row per arm, then a global aggregate that puts both arms side by side
and the statistics of :mod:`funnelspark.functions.stats`. Only the result
rows ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.config import DEFAULT_CONFIG, ABConfig, Level
from funnelspark.functions.arms import SESSION_VARIANT_SQL, USER_VARIANT_SQL
from funnelspark.functions.stages import evaluated_once
from funnelspark.functions.stats import (
    ab_result_sql, cohens_h, normal_quantile, normal_upper_tail, pooled_z, power_at, rate, rates_valid,
    srm_p_value, TestSettings, two_arm_test_sql, two_proportion_test, two_sided_p, two_sided_p_sql,
    upper_tail_sql,
)
from funnelspark.operators.funnel import arm_totals, funnel_daily, funnel_unit
from funnelspark.operators.staging import check_date_window

# Output columns of the A/B test, in order.
AB_TEST_COLUMNS = (
    "level", "population_A", "population_B", "conversions_A", "conversions_B", "cr_A", "cr_B",
    "absolute_uplift", "relative_uplift", "ci_low", "ci_high", "mde", "underpowered",
    "z_stat", "p_value", "significant", "alpha", "srm_detected", "srm_p_value",
    "date_from", "date_to",
)


def arm_pair(per_arm: DataFrame, level_name: str) -> DataFrame:
    """One row holding the A and B populations and conversions of a level.

    Fails when the job runs unless the arms are exactly A and B. The check
    wraps the count columns themselves, so the optimizer cannot prune it, and
    the global aggregate yields a row (and so the error) even for empty input.
    """
    v = F.col("variant")
    ok = (F.count_if(v == "A") == 1) & (F.count_if(v == "B") == 1) & (F.count(F.lit(1)) == 2)
    err = F.raise_error(F.lit(f"the A/B test at level '{level_name}' needs exactly the arms A and B"))

    def guarded(arm: str, c: str) -> Column:
        return F.when(ok, F.max(F.when(v == arm, F.col(c)))).otherwise(err).cast("long")

    return per_arm.agg(
        guarded("A", "population").alias("population_A"),
        guarded("B", "population").alias("population_B"),
        guarded("A", "conversions").alias("conversions_A"),
        guarded("B", "conversions").alias("conversions_B"),
    ).select(F.lit(level_name).alias("level"), "*")


def unit_pair(groups: DataFrame, level: Level, conversion_col: str = "purchased",
              counting: str = "rows") -> DataFrame:
    """The arm pair of one level straight from per-unit rows, in one global aggregate.

    Same counts and guard as :func:`arm_pair` over :func:`arm_totals`, one
    shuffle fewer: each unit is reduced once, then conditional counts put the
    arms side by side.
    """
    if counting not in ("rows", "units"):
        raise ValueError(f"counting must be 'rows' or 'units', not {counting!r}")
    combine = F.sum if counting == "rows" else F.max
    units = groups.groupBy(F.col(level.variant_col).alias("variant"), level.id_col).agg(
        combine(conversion_col).alias("_x"))
    v, uid = F.col("variant"), F.col(level.id_col)
    ok = ((F.count_if(v == "A") > 0) & (F.count_if(v == "B") > 0)
          & (F.count_if(v.isNull() | ~v.isin("A", "B")) == 0))
    err = F.raise_error(F.lit(f"the A/B test at level '{level.name}' needs exactly the arms A and B"))

    def guarded(c: Column) -> Column:
        return F.when(ok, c).otherwise(err).cast("long")

    return units.agg(
        guarded(F.count_if((v == "A") & uid.isNotNull())).alias("population_A"),
        guarded(F.count_if((v == "B") & uid.isNotNull())).alias("population_B"),
        guarded(F.coalesce(F.sum(F.when(v == "A", F.col("_x"))), F.lit(0))).alias("conversions_A"),
        guarded(F.coalesce(F.sum(F.when(v == "B", F.col("_x"))), F.lit(0))).alias("conversions_B"),
    ).select(F.lit(level.name).alias("level"), "*")


def _with_statistics(pairs: DataFrame, settings: TestSettings, keys: list[str]) -> DataFrame:
    stats = two_proportion_test(F.col("population_A"), F.col("conversions_A"),
                                F.col("population_B"), F.col("conversions_B"), settings)
    return pairs.select(*keys, "population_A", "population_B", "conversions_A", "conversions_B",
                        *[c.alias(name) for name, c in stats.items()])


def ab_test_groups(groups: DataFrame, settings: TestSettings = TestSettings(),
                   date_from: dt.date | str | None = None, date_to: dt.date | str | None = None,
                   counting: str = "rows", config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """A/B test at user and session level over daily funnel flag rows.

    ``groups`` has one row per user, session and date with both arms and the
    flags, such as :func:`funnel_daily` output or flags delivered upstream.
    """
    lo, hi = check_date_window(date_from, date_to)
    if lo is not None:
        groups = groups.filter(F.col("event_date").between(F.lit(lo), F.lit(hi)))
    parts = [unit_pair(groups, level, config.conversion_col, counting) for level in config.levels]
    pairs = parts[0].unionByName(parts[1])
    out = _with_statistics(pairs, settings, ["level"])
    return out.select(*AB_TEST_COLUMNS[:-2],
                      F.lit(lo).cast("date").alias("date_from"),
                      F.lit(hi).cast("date").alias("date_to"))


def ab_test(events: DataFrame, settings: TestSettings = TestSettings(),
            date_from: dt.date | str | None = None, date_to: dt.date | str | None = None,
            counting: str = "rows", config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Does arm B convert better than arm A? Two rows, users and sessions.

    Conversions follow ``config.conversion_col`` over daily groups. With the
    default ``counting='rows'`` a unit converting on two days or in two
    sessions counts twice; ``counting='units'`` counts it once, the sound
    choice for real experiments. A date window is inclusive and validated
    before any job runs.
    """
    check_date_window(date_from, date_to)
    return ab_test_groups(funnel_daily(events, config), settings, date_from, date_to,
                          counting, config)


def unit_grain_test(events: DataFrame, alpha: float = 0.01,
                    config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Z-test on the unit-level funnels, where each unit converts at most once."""
    settings = TestSettings(alpha=alpha)
    parts = [unit_pair(funnel_unit(events, level, config), level, config.conversion_col, "rows")
             for level in config.levels]
    out = _with_statistics(parts[0].unionByName(parts[1]), settings, ["level"])
    return out.select("level", "population_A", "population_B", "conversions_A", "conversions_B",
                      "cr_A", "cr_B", "absolute_uplift", "relative_uplift", "z_stat", "p_value",
                      "significant")


# Display labels of the arms.
ARM_LABELS = {"A": "A (Control)", "B": "B (Treatment)"}


def ab_summary(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """A labelled row per arm and level with the rate as percentage text.

    The uplift (B over A, minus 1) is repeated on both rows of a level. The
    window below spans the arms of one level, a handful of rows.
    """
    parts = []
    for level in config.levels:
        per_arm = arm_totals(funnel_unit(events, level, config), level, config.conversion_col, "rows")
        parts.append(per_arm.select(F.lit(level.name).alias("level"), "*"))
    arms = parts[0].unionByName(parts[1]).withColumn(
        "_rate", rate(F.col("conversions"), F.col("population")))
    per_level = Window.partitionBy("level")
    rate_a = F.max(F.when(F.col("variant") == "A", F.col("_rate"))).over(per_level)
    rate_b = F.max(F.when(F.col("variant") == "B", F.col("_rate"))).over(per_level)
    label = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in ARM_LABELS.items() for x in kv]),
                                    F.col("variant")), F.col("variant"))
    return arms.select(
        "level",
        label.alias("variant_label"),
        F.col("population").alias("units"),
        "conversions",
        F.when(F.col("_rate").isNotNull(),
               F.format_string("%.3f%%", F.col("_rate") * 100)).alias("conversion_rate"),
        (F.try_divide(rate_b, F.when(rate_a != 0, rate_a)) - F.lit(1.0)).alias("uplift"),
    )


def _reported_pairs(arm_counts: DataFrame) -> DataFrame:
    """One row per experiment and level with both arms, and whether they are valid."""
    v = F.col("variant")
    rows = arm_counts.select("experiment_id", "level", "variant", "population", "conversions").distinct()
    return rows.groupBy("experiment_id", "level").agg(
        ((F.count_if(v == "A") == 1) & (F.count_if(v == "B") == 1)
         & (F.count(F.lit(1)) == 2)).alias("valid"),
        F.max(F.when(v == "A", F.col("population"))).alias("population_A"),
        F.max(F.when(v == "B", F.col("population"))).alias("population_B"),
        F.max(F.when(v == "A", F.col("conversions"))).alias("conversions_A"),
        F.max(F.when(v == "B", F.col("conversions"))).alias("conversions_B"),
    )


def experiment_stats(arm_counts: DataFrame, settings: TestSettings = TestSettings()) -> DataFrame:
    """The two-arm test for every experiment and level of reported arm counts.

    Exact repeated rows count once. A key whose remaining rows are not
    exactly one A and one B row is reported with ``valid`` false and NULL
    statistics.
    """
    pairs = _reported_pairs(arm_counts)
    arms = [F.col(c) for c in ("population_A", "conversions_A", "population_B", "conversions_B")]
    rates_ok = rates_valid(rate(arms[1], arms[0]), rate(arms[3], arms[2]))
    # Each stage is computed once, so that the generated code stays within the compiler's limits.
    pairs = evaluated_once(pairs.withColumn("_z", F.when(rates_ok, pooled_z(*arms))))
    pairs = evaluated_once(pairs.withColumns({"_p": two_sided_p(F.col("_z")), "_srm_p": srm_p_value(arms[0], arms[2])}))
    stats = two_proportion_test(*arms, settings, F.col("_p"), F.col("_srm_p"))
    stats.pop("alpha")
    valid = F.col("valid")
    cols = ["population_A", "population_B", "conversions_A", "conversions_B"]
    return pairs.select("experiment_id", "level", "valid",
                        *[F.when(valid, F.col(c)).alias(c) for c in cols],
                        *[F.when(valid, c).alias(name) for name, c in stats.items()])


def power_analysis(arm_counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Post-hoc power of each experiment and level to detect its observed effect."""
    pairs = _reported_pairs(arm_counts)
    cr_a = rate(F.col("conversions_A"), F.col("population_A"))
    cr_b = rate(F.col("conversions_B"), F.col("population_B"))
    ok = F.col("valid") & rates_valid(cr_a, cr_b)
    h = F.when(ok, cohens_h(cr_a, cr_b))
    return pairs.select("experiment_id", "level", h.alias("cohens_h"),
                        power_at(h, F.col("population_A"), F.col("population_B"), alpha).alias("power"))


def _critical_effect(alpha: float, power: float) -> float:
    """The k at which Q(za - k) + Q(za + k) reaches ``power``, found by bisection."""
    za = normal_quantile(1 - alpha / 2)
    nd = NormalDist()

    def reach(k: float) -> float:
        return (1 - nd.cdf(za - k)) + (1 - nd.cdf(za + k))

    lo, hi = 0.0, za + normal_quantile(power) + 1.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if reach(mid) >= power:
            hi = mid
        else:
            lo = mid
    return hi


def required_sample_size(arm_counts: DataFrame, relative_lift: float = 0.10,
                         alpha: float = 0.05, power: float = 0.80) -> DataFrame:
    """Units per arm needed to detect a relative lift over the control rate.

    Power depends on n only through k = |h| sqrt(n / 2), and grows with k,
    so the smallest n solves k >= k*, with k* a constant of alpha and power
    found once on the driver. The candidate is then checked against the
    power formula itself at n - 1 and n, so rounding cannot shift it.
    """
    k_star = _critical_effect(alpha, power)
    za = normal_quantile(1 - alpha / 2)
    pairs = _reported_pairs(arm_counts)
    p = F.when(F.col("valid"), rate(F.col("conversions_A"), F.col("population_A")))
    t = p * F.lit(1.0 + relative_lift)
    solvable = (p > 0) & (p <= 1) & (t <= 1)
    h = F.abs(cohens_h(p, t))

    def reached(n: Column) -> Column:
        k = h * F.sqrt(n.cast("double") / 2)
        return (normal_upper_tail(F.lit(za) - k) + normal_upper_tail(F.lit(za) + k)) >= F.lit(power)

    guess = F.greatest(F.lit(1), F.ceil(F.lit(2 * k_star * k_star) / (h * h)).cast("long"))
    n = (F.when(~solvable, F.lit(None).cast("long"))
         .when((guess > 1) & reached(guess - 1), guess - 1)
         .when(reached(guess), guess)
         .otherwise(guess + 1))
    out = pairs.select("experiment_id", "level", p.alias("control_rate"),
                       n.alias("units_per_arm"), "population_A", "population_B")
    enough = F.when(F.col("units_per_arm").isNotNull(),
                    (F.col("population_A") >= F.col("units_per_arm"))
                    & (F.col("population_B") >= F.col("units_per_arm")))
    return out.select("experiment_id", "level", "control_rate", "units_per_arm",
                      enough.alias("enough"))


def grouped_two_arm_test(counts: DataFrame, keys: list[str], settings: TestSettings,
                         level: Level | None = None) -> DataFrame:
    """Side-by-side arms and the z-test per key; an absent arm has zero counts.

    ``counts`` has ``keys``, ``variant``, ``population`` and ``conversions``.
    """
    v = F.col("variant")

    def arm(name: str, c: str) -> Column:
        return F.coalesce(F.sum(F.when(v == name, F.col(c))), F.lit(0)).cast("long")

    pairs = counts.groupBy(*keys).agg(
        arm("A", "population").alias("population_A"), arm("B", "population").alias("population_B"),
        arm("A", "conversions").alias("conversions_A"), arm("B", "conversions").alias("conversions_B"))
    return _with_statistics(pairs, settings, keys)


# -- reference SQL: what each test returns, stated over the raw tables --------
def _daily_groups_sql(conversion_type: str = "purchase", where: str = "") -> str:
    return f"""
SELECT user_id, user_session, CAST(event_time AS DATE) AS event_date,
  {USER_VARIANT_SQL} AS variant_user, {SESSION_VARIANT_SQL} AS variant_session,
  MAX(CASE WHEN event_type = '{conversion_type}' THEN 1 ELSE 0 END) AS conv
FROM store_events {where} GROUP BY 1, 2, 3, 4, 5"""


def _pairs_from_groups_sql(groups: str) -> str:
    return f"""
WITH g AS ({groups}),
arms AS (
  SELECT 'users' AS level, variant_user AS variant, COUNT(DISTINCT user_id) AS n, SUM(conv) AS x
  FROM g GROUP BY variant_user
  UNION ALL
  SELECT 'sessions', variant_session, COUNT(DISTINCT user_session), SUM(conv)
  FROM g GROUP BY variant_session)
SELECT level, MAX(n) FILTER (WHERE variant = 'A') AS nA, MAX(n) FILTER (WHERE variant = 'B') AS nB,
  MAX(x) FILTER (WHERE variant = 'A') AS xA, MAX(x) FILTER (WHERE variant = 'B') AS xB
FROM arms GROUP BY level"""


AB_TEST_SQL = ab_result_sql(two_arm_test_sql(f"({_pairs_from_groups_sql(_daily_groups_sql())})", "level"))

_WINDOW = "WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-10-15' AND DATE '2025-11-14'"
AB_TEST_DATE_WINDOW_SQL = ab_result_sql(
    two_arm_test_sql(f"({_pairs_from_groups_sql(_daily_groups_sql(where=_WINDOW))})", "level"),
    "DATE '2025-10-15'", "DATE '2025-11-14'")

AB_TEST_CONFIGURED_SQL = ab_result_sql(
    two_arm_test_sql(f"({_pairs_from_groups_sql(_daily_groups_sql('cart'))})", "level", alpha=0.01))

AB_TEST_FROM_FLAGS_SQL = ab_result_sql(two_arm_test_sql(f"""(
WITH arms AS (
  SELECT 'users' AS level, variant_user AS variant, COUNT(DISTINCT user_id) AS n, SUM(purchased) AS x
  FROM daily_flags GROUP BY variant_user
  UNION ALL
  SELECT 'sessions', variant_session, COUNT(DISTINCT user_session), SUM(purchased)
  FROM daily_flags GROUP BY variant_session)
SELECT level, MAX(n) FILTER (WHERE variant = 'A') AS nA, MAX(n) FILTER (WHERE variant = 'B') AS nB,
  MAX(x) FILTER (WHERE variant = 'A') AS xA, MAX(x) FILTER (WHERE variant = 'B') AS xB
FROM arms GROUP BY level)""", "level"))

_UNIT_PAIRS_SQL = f"""(
WITH e AS (SELECT user_id, user_session, {USER_VARIANT_SQL} AS vu, {SESSION_VARIANT_SQL} AS vs,
                  event_type = 'purchase' AS bought FROM store_events),
arms AS (
  SELECT 'users' AS level, vu AS variant, COUNT(DISTINCT user_id) AS n,
    COUNT(DISTINCT user_id) FILTER (WHERE bought)
      + MAX(CASE WHEN user_id IS NULL AND bought THEN 1 ELSE 0 END) AS x
  FROM e GROUP BY vu
  UNION ALL
  SELECT 'sessions', vs, COUNT(DISTINCT user_session),
    COUNT(DISTINCT user_session) FILTER (WHERE bought)
      + MAX(CASE WHEN user_session IS NULL AND bought THEN 1 ELSE 0 END)
  FROM e GROUP BY vs)
SELECT level, MAX(n) FILTER (WHERE variant = 'A') AS nA, MAX(n) FILTER (WHERE variant = 'B') AS nB,
  MAX(x) FILTER (WHERE variant = 'A') AS xA, MAX(x) FILTER (WHERE variant = 'B') AS xB
FROM arms GROUP BY level)"""

AB_TEST_UNITS_SQL = ab_result_sql(two_arm_test_sql(_UNIT_PAIRS_SQL, "level"))

AB_TEST_UNIT_GRAIN_SQL = f"""
SELECT level, population_A, population_B, conversions_A, conversions_B, cr_A, cr_B,
  absolute_uplift, relative_uplift, z_stat, p_value, significant
FROM ({ab_result_sql(two_arm_test_sql(_UNIT_PAIRS_SQL, "level", alpha=0.01))}) r"""

AB_SUMMARY_SQL = f"""
WITH p AS {_UNIT_PAIRS_SQL},
r AS (SELECT level, nA, nB, xA, xB, xA::DOUBLE / NULLIF(nA, 0) AS rA, xB::DOUBLE / NULLIF(nB, 0) AS rB FROM p)
SELECT level, 'A (Control)' AS variant_label, nA::BIGINT AS units, xA::BIGINT AS conversions,
  printf('%.3f%%', rA * 100) AS conversion_rate, rB / NULLIF(rA, 0) - 1 AS uplift FROM r
UNION ALL
SELECT level, 'B (Treatment)', nB::BIGINT, xB::BIGINT, printf('%.3f%%', rB * 100), rB / NULLIF(rA, 0) - 1 FROM r"""

_REPORTED_PAIRS_SQL = """(
SELECT experiment_id, level,
  COUNT(*) FILTER (WHERE variant = 'A') = 1 AND COUNT(*) FILTER (WHERE variant = 'B') = 1
    AND COUNT(*) = 2 AS valid,
  MAX(population) FILTER (WHERE variant = 'A') AS nA, MAX(population) FILTER (WHERE variant = 'B') AS nB,
  MAX(conversions) FILTER (WHERE variant = 'A') AS xA, MAX(conversions) FILTER (WHERE variant = 'B') AS xB
FROM (SELECT DISTINCT experiment_id, level, variant, population, conversions FROM arm_counts) d
GROUP BY experiment_id, level)"""

_EXPERIMENT_P = two_sided_p_sql("z")
_EXPERIMENT_SRM = two_sided_p_sql("srm_stat")
EXPERIMENT_STATS_SQL = f"""
SELECT v.experiment_id, v.level, v.valid,
  CASE WHEN v.valid THEN nA END AS population_A, CASE WHEN v.valid THEN nB END AS population_B,
  CASE WHEN v.valid THEN xA END AS conversions_A, CASE WHEN v.valid THEN xB END AS conversions_B,
  CASE WHEN v.valid THEN crA END AS cr_A, CASE WHEN v.valid THEN crB END AS cr_B,
  CASE WHEN v.valid THEN d END AS absolute_uplift, CASE WHEN v.valid THEN rel END AS relative_uplift,
  CASE WHEN v.valid THEN ci_low END AS ci_low, CASE WHEN v.valid THEN ci_high END AS ci_high,
  CASE WHEN v.valid THEN mde END AS mde, CASE WHEN v.valid THEN abs(d) < mde END AS underpowered,
  CASE WHEN v.valid THEN z END AS z_stat, CASE WHEN v.valid THEN {_EXPERIMENT_P} END AS p_value,
  CASE WHEN v.valid THEN {_EXPERIMENT_P} < alpha END AS significant,
  CASE WHEN v.valid THEN {_EXPERIMENT_SRM} < srm_threshold END AS srm_detected,
  CASE WHEN v.valid THEN {_EXPERIMENT_SRM} END AS srm_p_value
FROM ({two_arm_test_sql(_REPORTED_PAIRS_SQL, "experiment_id, level, valid")}) v"""

_ZA = normal_quantile(0.975)
POWER_ANALYSIS_SQL = f"""
WITH r AS (
  SELECT experiment_id, level, valid, nA, nB, xA::DOUBLE / NULLIF(nA, 0) AS crA, xB::DOUBLE / NULLIF(nB, 0) AS crB
  FROM {_REPORTED_PAIRS_SQL} p),
h AS (
  SELECT experiment_id, level, nA, nB,
    CASE WHEN valid AND crA BETWEEN 0 AND 1 AND crB BETWEEN 0 AND 1
         THEN 2 * asin(sqrt(crB)) - 2 * asin(sqrt(crA)) END AS cohens_h
  FROM r),
k AS (SELECT experiment_id, level, cohens_h, abs(cohens_h) * sqrt(nA * nB / NULLIF(nA + nB, 0)) AS k FROM h),
t AS (SELECT experiment_id, level, cohens_h, {_ZA!r} - k AS lo, {_ZA!r} + k AS hi FROM k)
SELECT experiment_id, level, cohens_h,
  (CASE WHEN lo >= 0 THEN {upper_tail_sql('lo')} ELSE 1 - {upper_tail_sql('(-lo)')} END)
  + {upper_tail_sql('hi')} AS power
FROM t"""
