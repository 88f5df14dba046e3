"""Whether an arm earns more per user and per session, not only converts more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.arms import SESSION_VARIANT_SQL, USER_VARIANT_SQL, session_variant, user_variant
from funnelspark.functions.stages import evaluated_once
from funnelspark.functions.stats import normal_quantile, two_sided_p, two_sided_p_sql


def revenue_ab_test(events: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch's test of mean revenue per unit between arms, a row for users and one for sessions.

    Purchases that differ only in their delivery chunk count once. Units without
    a purchase earn 0. Both rows are there even without any unit.

    One scan serves both levels: all that a user did in a session but purchases
    becomes one row, and each user and session then adds its revenue to both.
    """
    details = F.struct(*(c for c in events.columns if c not in ("user_id", "user_session", "chunk_no")))
    rows = events.select("user_id", "user_session", F.when(F.col("event_type") == "purchase", details).alias("purchase")).distinct()
    pairs = rows.groupBy("user_id", "user_session").agg(
        F.sum(F.coalesce("purchase.price", F.lit(0.0))).alias("revenue"), F.max(F.col("purchase").isNotNull().cast("int")).alias("bought"))
    of_levels = F.array(*(F.struct(F.lit(level).alias("level"), F.col(unit).cast("string").alias("unit"), arm(unit).alias("arm"))
                          for level, unit, arm in (("users", "user_id", user_variant), ("sessions", "user_session", session_variant))))
    units = (pairs.select("revenue", "bought", F.inline(of_levels)).where("unit is not null")
             .groupBy("level", "unit", "arm").agg(F.sum("revenue").alias("revenue"), F.max("bought").alias("bought")))
    per_arm = units.groupBy("level", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bought").alias("buyers"), F.sum("revenue").alias("revenue"), F.var_samp("revenue").alias("variance"))
    levels = events.sparkSession.createDataFrame([("users",), ("sessions",)], "level string")
    both = levels.join(per_arm, "level", "left").groupBy("level").agg(*[
        F.max(F.when(F.col("arm") == a, F.col(c))).alias(f"{c}_{a}") for c in ("n", "buyers", "revenue", "variance")
        for a in "AB"])
    c = {name: F.col(name) for name in both.columns}
    mean_a, mean_b = (F.try_divide(c[f"revenue_{a}"], c[f"n_{a}"]) for a in "AB")
    error = F.sqrt(c["variance_A"] / c["n_A"] + c["variance_B"] / c["n_B"])
    tested = evaluated_once(both.withColumns({
        "mean_A": mean_a, "mean_B": mean_b, "d": mean_b - mean_a, "e": error, "z_stat": F.try_divide(mean_a - mean_b, error)}))
    tested = evaluated_once(tested.withColumn("p_value", two_sided_p(F.col("z_stat"))))
    margin = F.lit(normal_quantile(1 - alpha / 2)) * F.col("e")
    none = F.lit(0).cast("long")
    return tested.select(
        "level", F.coalesce("n_A", none).alias("population_A"), F.coalesce("n_B", none).alias("population_B"),
        F.coalesce("buyers_A", none).alias("buyers_A"), F.coalesce("buyers_B", none).alias("buyers_B"),
        F.coalesce("revenue_A", F.lit(0.0)).alias("revenue_A"), F.coalesce("revenue_B", F.lit(0.0)).alias("revenue_B"),
        "mean_A", "mean_B", F.col("d").alias("absolute_uplift"),
        (F.try_divide("mean_B", "mean_A") - 1).alias("relative_uplift"), (F.col("d") - margin).alias("ci_low"),
        (F.col("d") + margin).alias("ci_high"), "z_stat", "p_value", (F.col("p_value") < alpha).alias("significant"))


REVENUE_AB_TEST_SQL = f"""
WITH p AS (SELECT DISTINCT * EXCLUDE (chunk_no) FROM store_events WHERE event_type = 'purchase'),
u AS (
  SELECT 'users' AS level, user_id::VARCHAR AS unit, {USER_VARIANT_SQL} AS arm, 0.0::DOUBLE AS price, 0 AS bought
  FROM store_events WHERE user_id IS NOT NULL
  UNION ALL SELECT 'users', user_id::VARCHAR, {USER_VARIANT_SQL}, COALESCE(price, 0), 1 FROM p WHERE user_id IS NOT NULL
  UNION ALL SELECT 'sessions', user_session, {SESSION_VARIANT_SQL}, 0.0, 0 FROM store_events WHERE user_session IS NOT NULL
  UNION ALL SELECT 'sessions', user_session, {SESSION_VARIANT_SQL}, COALESCE(price, 0), 1 FROM p
  WHERE user_session IS NOT NULL),
r AS (SELECT level, unit, arm, SUM(price) AS revenue, MAX(bought) AS bought FROM u GROUP BY ALL),
a AS (SELECT level, arm, COUNT(*) AS n, SUM(bought) AS buyers, SUM(revenue) AS revenue, AVG(revenue) AS m,
  VAR_SAMP(revenue) AS v FROM r GROUP BY ALL),
t AS (SELECT a.level, a.n AS na, b.n AS nb, a.buyers AS ba, b.buyers AS bb, a.revenue AS ra, b.revenue AS rb,
  a.m AS ma, b.m AS mb, sqrt(a.v / a.n + b.v / b.n) AS e
  FROM a JOIN a b ON a.level = b.level AND a.arm = 'A' AND b.arm = 'B'),
z AS (SELECT *, (ma - mb) / NULLIF(e, 0) AS z FROM t)
SELECT level, na::BIGINT AS population_A, nb::BIGINT AS population_B, ba::BIGINT AS buyers_A, bb::BIGINT AS buyers_B,
  ra AS revenue_A, rb AS revenue_B, ma AS mean_A, mb AS mean_B, mb - ma AS absolute_uplift,
  mb / NULLIF(ma, 0) - 1 AS relative_uplift, mb - ma - {normal_quantile(0.975)!r} * e AS ci_low,
  mb - ma + {normal_quantile(0.975)!r} * e AS ci_high, z AS z_stat, {two_sided_p_sql("z")} AS p_value,
  {two_sided_p_sql("z")} < 0.05 AS significant FROM z"""
