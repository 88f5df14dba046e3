"""A/B tests from an assignment log: only what happens after first exposure counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.stages import evaluated_once
from funnelspark.functions.stats import (
    TestSettings, pooled_z, rate, rates_valid, srm_p_value, two_arm_test_sql, two_proportion_test, two_sided_p,
    two_sided_p_sql,
)


def judged_assignments(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Distinct assignments with their experiment's goal and end, and ``reason`` where they don't count."""
    known = experiments.distinct().select("experiment_id", "goal", "started_at", "ended_at", F.lit(True).alias("known"))
    reason = (F.when(F.col("known").isNull(), "unknown experiment").when(F.col("user_id").isNull(), "no user")
              .when(F.col("assigned_at").isNull(), "no time").when(F.col("assigned_at") < F.col("started_at"), "before the start")
              .when(F.col("assigned_at") >= F.col("ended_at"), "after the end"))
    return assignments.distinct().join(known, "experiment_id", "left").withColumn("reason", reason).drop("known", "started_at")


def exposed_users(judged: DataFrame) -> DataFrame:
    """Each experiment's users with the time of first exposure ``exposed_at``, over assignments that count.

    ``variant`` and ``other`` differ for users assigned to several variants.
    """
    return (judged.filter("reason is null").groupBy("experiment_id", "user_id", "goal", "ended_at")
            .agg(F.min("assigned_at").alias("exposed_at"), F.min("variant").alias("variant"), F.max("variant").alias("other")))


def reached_goal(exposed: DataFrame, experiments: DataFrame, events: DataFrame) -> DataFrame:
    """Those of ``exposed`` with a goal event between first exposure and the experiment's end."""
    # A shopper's goal events are few once copies are gone, whatever else an account does.
    goals = (events.join(experiments.select(F.col("goal").alias("event_type")), "event_type", "left_semi")
             .filter("user_id is not null").select("user_id", "event_type", "event_time").distinct())
    return exposed.join(goals, (exposed["user_id"] == goals["user_id"]) & (exposed["goal"] == goals["event_type"])
                        & (goals["event_time"] >= exposed["exposed_at"])
                        & (exposed["ended_at"].isNull() | (goals["event_time"] < exposed["ended_at"])), "left_semi")


def exposure_ab_test(judged: DataFrame, experiments: DataFrame, events: DataFrame,
                     settings: TestSettings = TestSettings()) -> DataFrame:
    """The two-arm test of every experiment, counting goal events from first exposure to the end.

    ``judged`` comes from :func:`judged_assignments`. Users assigned to several
    variants are in no arm and counted as ``mixed_users``.
    """
    exposed = exposed_users(judged)
    reached = reached_goal(exposed, experiments, events)
    users = exposed.withColumn("x", F.lit(0)).unionByName(reached.withColumn("x", F.lit(1)))
    pure = F.col("variant") == F.col("other")

    def counted(arm: str, converted: int):
        return F.count_if(pure & (F.col("variant") == arm) & (F.col("x") == converted))

    per = users.groupBy("experiment_id").agg(
        F.count_if(~pure & (F.col("x") == 0)).alias("mixed_users"), counted("A", 0).alias("population_A"),
        counted("B", 0).alias("population_B"), counted("A", 1).alias("conversions_A"), counted("B", 1).alias("conversions_B"))
    names = per.columns[1:]
    full = (experiments.select("experiment_id").distinct().join(per, "experiment_id", "left")
            .select("experiment_id", *(F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in names)))
    arms = [F.col(c) for c in ("population_A", "conversions_A", "population_B", "conversions_B")]
    ok = rates_valid(rate(arms[1], arms[0]), rate(arms[3], arms[2]))
    staged = evaluated_once(full.withColumn("_z", F.when(ok, pooled_z(*arms))))
    staged = evaluated_once(staged.withColumns({"_p": two_sided_p(F.col("_z")), "_srm": srm_p_value(arms[0], arms[2])}))
    stats = two_proportion_test(*arms, settings, F.col("_p"), F.col("_srm"))
    wanted = ("cr_A", "cr_B", "absolute_uplift", "relative_uplift", "ci_low", "ci_high", "mde", "underpowered", "z_stat",
              "p_value", "significant", "srm_p_value", "srm_detected")
    return staged.select("experiment_id", *names, *(stats[n].alias(n) for n in wanted))


def adjusted_uplift(judged: DataFrame, experiments: DataFrame, events: DataFrame) -> DataFrame:
    """Each experiment's uplift with the part that earlier activity explains taken out.

    A user's outcome y is 1 if they reached the goal, and x is the number of days they
    were active on before first exposure. What x explains of y over both arms, theta
    times x, is subtracted before the arms are compared, which leaves the expected
    uplift as it is and narrows its error. Users assigned to several variants are left
    out. An experiment without users has a row of zeros and NULLs.

    Events are first reduced to the first time of every user and day, so an account
    joins with one row per day, whatever it did. Everything after the per-user rows
    follows from sums per experiment and arm.
    """
    exposed = exposed_users(judged).where("variant = other and variant in ('A', 'B')")
    days = (events.where("user_id is not null and event_time is not null")
            .groupBy("user_id", F.to_date("event_time").alias("day")).agg(F.min("event_time").alias("active_at")))
    active = (exposed.join(days, "user_id").where(F.col("active_at") < F.col("exposed_at"))
              .select("experiment_id", "user_id", "variant", F.lit(0).alias("y"), F.lit(1).alias("x")))
    rows = (exposed.select("experiment_id", "user_id", "variant", F.lit(0).alias("y"), F.lit(0).alias("x"))
            .unionByName(reached_goal(exposed, experiments, events)
                         .select("experiment_id", "user_id", "variant", F.lit(1).alias("y"), F.lit(0).alias("x")))
            .unionByName(active))
    users = rows.groupBy("experiment_id", "variant", "user_id").agg(F.max("y").alias("y"), F.sum("x").alias("x"))

    terms = {"n": F.lit(1), "y": F.col("y"), "x": F.col("x"), "xy": F.col("x") * F.col("y"), "xx": F.col("x") * F.col("x")}
    sums = users.groupBy("experiment_id").agg(*(
        F.coalesce(F.sum(F.when(F.col("variant") == arm, term)), F.lit(0)).cast("double").alias(f"{name}_{arm}")
        for arm in "AB" for name, term in terms.items()))
    every = (experiments.select("experiment_id").distinct().join(sums, "experiment_id", "left")
             .na.fill(0.0, [f"{name}_{arm}" for arm in "AB" for name in terms]))

    def both(name: str) -> Column:
        return F.col(f"{name}_A") + F.col(f"{name}_B")

    theta = F.coalesce(F.try_divide(both("n") * both("xy") - both("x") * both("y"),
                                    both("n") * both("xx") - both("x") * both("x")), F.lit(0.0))

    def mean(name: str, arm: str) -> Column:
        return F.try_divide(F.col(f"{name}_{arm}"), F.col(f"n_{arm}"))

    def error(of: Column) -> Column:
        """Of the difference of the arms' means of y - ``of`` x; y is its own square."""
        parts = []
        for arm in "AB":
            n, y, x, xy, xx = (F.col(f"{name}_{arm}") for name in terms)
            squares = (n * y - y * y) - 2 * of * (n * xy - x * y) + of * of * (n * xx - x * x)
            parts.append(F.try_divide(F.greatest(squares, F.lit(0.0)), n * n * (n - 1)))
        return F.sqrt(parts[0] + parts[1])

    raw = mean("y", "B") - mean("y", "A")
    staged = evaluated_once(every.withColumn("theta", theta))
    adjusted = raw - F.col("theta") * (mean("x", "B") - mean("x", "A"))
    staged = evaluated_once(staged.select(
        "experiment_id", F.col("n_A").cast("long").alias("population_A"), F.col("n_B").cast("long").alias("population_B"),
        "theta", raw.alias("raw_uplift"), adjusted.alias("adjusted_uplift"), error(F.lit(0.0)).alias("raw_error"),
        error(F.col("theta")).alias("adjusted_error")))
    staged = evaluated_once(staged.withColumn("z_stat", F.try_divide(-F.col("adjusted_uplift"), F.col("adjusted_error"))))
    return staged.withColumn("p_value", two_sided_p(F.col("z_stat")))


EXPOSURE_AB_TEST_SQL = f"""
WITH e AS (
  SELECT a.experiment_id, a.user_id, x.goal, x.ended_at, MIN(a.assigned_at) AS at, MIN(variant) AS v,
    COUNT(DISTINCT variant) > 1 AS mixed
  FROM assignments a JOIN experiments x ON a.experiment_id = x.experiment_id
  WHERE a.user_id IS NOT NULL AND a.assigned_at >= x.started_at AND (x.ended_at IS NULL OR a.assigned_at < x.ended_at)
  GROUP BY ALL),
c AS (SELECT *, EXISTS (SELECT 1 FROM store_events s WHERE s.user_id = e.user_id AND s.event_type = e.goal
  AND s.event_time >= e.at AND (e.ended_at IS NULL OR s.event_time < e.ended_at)) AS hit FROM e),
n AS (SELECT x.experiment_id, COUNT(*) FILTER (mixed) AS mixed, COUNT(*) FILTER (NOT mixed AND v = 'A') AS nA,
  COUNT(*) FILTER (NOT mixed AND v = 'B') AS nB, COUNT(*) FILTER (NOT mixed AND v = 'A' AND hit) AS xA,
  COUNT(*) FILTER (NOT mixed AND v = 'B' AND hit) AS xB
  FROM experiments x LEFT JOIN c ON c.experiment_id = x.experiment_id GROUP BY 1)
SELECT experiment_id, mixed::BIGINT AS mixed_users, nA::BIGINT AS population_A, nB::BIGINT AS population_B,
  xA::BIGINT AS conversions_A, xB::BIGINT AS conversions_B, crA AS cr_A, crB AS cr_B, d AS absolute_uplift,
  rel AS relative_uplift, ci_low, ci_high, mde, abs(d) < mde AS underpowered, z AS z_stat,
  {two_sided_p_sql("z")} AS p_value, {two_sided_p_sql("z")} < 0.05 AS significant,
  {two_sided_p_sql("srm_stat")} AS srm_p_value, {two_sided_p_sql("srm_stat")} < 0.01 AS srm_detected
FROM ({two_arm_test_sql("n", "experiment_id, mixed")}) t"""

ADJUSTED_UPLIFT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM experiments),
e AS (
  SELECT a.experiment_id, a.user_id, d.goal, d.ended_at, MIN(a.assigned_at) AS at, MIN(variant) AS v
  FROM assignments a JOIN d ON a.experiment_id = d.experiment_id
  WHERE a.user_id IS NOT NULL AND a.assigned_at >= d.started_at AND (d.ended_at IS NULL OR a.assigned_at < d.ended_at)
  GROUP BY ALL HAVING MIN(variant) = MAX(variant) AND MIN(variant) IN ('A', 'B')),
u AS (SELECT experiment_id, v,
    EXISTS (SELECT 1 FROM store_events s WHERE s.user_id = e.user_id AND s.event_type = e.goal
      AND s.event_time >= e.at AND (e.ended_at IS NULL OR s.event_time < e.ended_at))::INT::DOUBLE AS y,
    (SELECT COUNT(DISTINCT CAST(s.event_time AS DATE)) FROM store_events s
     WHERE s.user_id = e.user_id AND s.event_time < e.at)::DOUBLE AS x FROM e),
t AS (SELECT experiment_id, COALESCE(covar_pop(y, x) / NULLIF(var_pop(x), 0), 0) AS theta FROM u GROUP BY 1),
s AS (SELECT u.experiment_id, theta, COUNT(*) FILTER (v = 'A') AS nA, COUNT(*) FILTER (v = 'B') AS nB,
  AVG(y) FILTER (v = 'B') - AVG(y) FILTER (v = 'A') AS raw,
  AVG(y - theta * x) FILTER (v = 'B') - AVG(y - theta * x) FILTER (v = 'A') AS adjusted,
  sqrt(var_samp(y) FILTER (v = 'A') / nA + var_samp(y) FILTER (v = 'B') / nB) AS raw_error,
  sqrt(var_samp(y - theta * x) FILTER (v = 'A') / nA + var_samp(y - theta * x) FILTER (v = 'B') / nB) AS error
  FROM u JOIN t ON u.experiment_id = t.experiment_id GROUP BY 1, 2),
z AS (SELECT *, -adjusted / NULLIF(error, 0) AS z FROM s)
SELECT d.experiment_id, COALESCE(nA, 0)::BIGINT AS population_A, COALESCE(nB, 0)::BIGINT AS population_B,
  COALESCE(theta, 0) AS theta, raw AS raw_uplift, adjusted AS adjusted_uplift, raw_error, error AS adjusted_error,
  z AS z_stat, {two_sided_p_sql("z")} AS p_value
FROM (SELECT DISTINCT experiment_id FROM d) d LEFT JOIN z ON d.experiment_id = z.experiment_id"""
