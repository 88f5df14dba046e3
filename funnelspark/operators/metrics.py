"""Dashboard metrics: counts, daily series, event ratios and top-k tables.

Each metric is one aggregate over the event table. Top-k reports sort on a
total order (count, then key) so ties never make results vary, and Spark
plans them as a bounded top-k rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.arms import USER_VARIANT_SQL, event_day, session_variant, user_variant

VIEW, PURCHASE = "view", "purchase"


def total_events(events: DataFrame) -> DataFrame:
    """One row: the number of event rows, repeats and NULLs included."""
    return events.agg(F.count(F.lit(1)).alias("total_events"))


def daily_events(events: DataFrame) -> DataFrame:
    """Events per calendar day of the stored wall time, in day order."""
    return (events.groupBy(event_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("events")).orderBy("day"))


def _event_ratio(purchase: Column, view: Column) -> Column:
    """100 purchase rows per view row; NULL without views."""
    return F.try_divide(F.count_if(purchase).cast("double") * 100, F.count_if(view).cast("double"))


def event_conversion(events: DataFrame) -> DataFrame:
    """Purchase events per hundred view events, per user arm (an event ratio)."""
    et = F.col("event_type")
    return (events.groupBy(user_variant(F.col("user_id")).alias("variant_user"))
            .agg(_event_ratio(et == PURCHASE, et == VIEW).alias("conversion_rate")))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Events per raw event type (exact case, NULL included), largest first."""
    return (events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), F.asc_nulls_first("event_type")))


def daily_event_conversion(events: DataFrame) -> DataFrame:
    """The event ratio per day and user arm, in day order."""
    et = F.col("event_type")
    return (events.groupBy(event_day("event_time").alias("day"),
                           user_variant(F.col("user_id")).alias("variant_user"))
            .agg(_event_ratio(et == PURCHASE, et == VIEW).alias("conversion_rate"))
            .orderBy("day", "variant_user"))


def variant_series(events: DataFrame) -> DataFrame:
    """One row per day with each arm's event ratio side by side.

    Conditional counts in a single aggregate give the pivot without a
    second pass over the data.
    """
    et = F.col("event_type")
    arm = user_variant(F.col("user_id"))
    return (events.groupBy(event_day("event_time").alias("day"))
            .agg(_event_ratio((et == PURCHASE) & (arm == "A"), (et == VIEW) & (arm == "A")).alias("A"),
                 _event_ratio((et == PURCHASE) & (arm == "B"), (et == VIEW) & (arm == "B")).alias("B"))
            .orderBy("day"))


def top_brands(events: DataFrame, n: int = 5, event_type: str | None = None,
               count_name: str = "interactions") -> DataFrame:
    """The ``n`` non-NULL brands with most rows, ties by brand ascending."""
    rows = events.filter(F.col("brand").isNotNull())
    if event_type is not None:
        rows = rows.filter(F.col("event_type") == event_type)
    return (rows.groupBy("brand").agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc("brand")).limit(n))


def top_brands_by_events(events: DataFrame, n: int = 5) -> DataFrame:
    return top_brands(events, n, None, "interactions")


def top_brands_by_purchases(events: DataFrame, n: int = 5) -> DataFrame:
    return top_brands(events, n, PURCHASE, "purchases")


def tracking_consistency(events: DataFrame) -> DataFrame:
    """Mix of event types per user arm and the difference of shares.

    The arm totals are scalar subqueries over the per-type counts, so the
    events are scanned once, no window gathers rows into one partition and
    no cross join is planned.
    """
    arm = user_variant(F.col("user_id"))
    per_type = events.groupBy("event_type").agg(
        F.count_if(arm == "A").cast("long").alias("events_A"),
        F.count_if(arm == "B").cast("long").alias("events_B"))
    total_a = per_type.select(F.sum("events_A").cast("double")).scalar()
    total_b = per_type.select(F.sum("events_B").cast("double")).scalar()
    share_a = F.try_divide(F.col("events_A").cast("double"), total_a)
    share_b = F.try_divide(F.col("events_B").cast("double"), total_b)
    return per_type.select("event_type", "events_A", "events_B", share_a.alias("share_A"),
                           share_b.alias("share_B"), (share_b - share_a).alias("share_diff"))


def approx_daily_users(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day for a dashboard.

    The sketch is merged map-side, so the shuffle carries one small sketch
    per day and task whatever the number of users.
    """
    return (events.groupBy(event_day("event_time").alias("day"))
            .agg(F.approx_count_distinct("user_id", relative_sd).cast("double").alias("users_estimate")))


def approx_session_length_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sessions and approximate median and 90th percentile of events per session, per arm.

    ``percentile_approx`` keeps a bounded summary per arm, with rank error
    at most 1 / ``accuracy``.
    """
    lengths = (events.filter(F.col("user_session").isNotNull())
               .groupBy("user_session").agg(F.count(F.lit(1)).alias("_len")))
    q = F.percentile_approx(F.col("_len").cast("double"), [0.5, 0.9], accuracy)
    return (lengths.groupBy(session_variant(F.col("user_session")).alias("variant_session"))
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("variant_session", "sessions", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


# -- reference SQL: what each metric returns, stated over the raw table --------
TOTAL_EVENTS_SQL = "SELECT COUNT(*)::BIGINT AS total_events FROM store_events"

DAILY_EVENTS_SQL = """
SELECT CAST(event_time AS DATE) AS day, COUNT(*)::BIGINT AS events
FROM store_events GROUP BY 1 ORDER BY 1"""

EVENT_CONVERSION_SQL = f"""
SELECT {USER_VARIANT_SQL} AS variant_user,
  100.0::DOUBLE * COUNT(*) FILTER (WHERE event_type = 'purchase')
    / NULLIF(COUNT(*) FILTER (WHERE event_type = 'view'), 0) AS conversion_rate
FROM store_events GROUP BY 1"""

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, COUNT(*)::BIGINT AS events FROM store_events
GROUP BY 1 ORDER BY events DESC, event_type NULLS FIRST"""

DAILY_EVENT_CONVERSION_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, {USER_VARIANT_SQL} AS variant_user,
  100.0::DOUBLE * COUNT(*) FILTER (WHERE event_type = 'purchase')
    / NULLIF(COUNT(*) FILTER (WHERE event_type = 'view'), 0) AS conversion_rate
FROM store_events GROUP BY 1, 2 ORDER BY 1, 2"""

VARIANT_SERIES_SQL = f"""
SELECT day,
  100.0::DOUBLE * COUNT(*) FILTER (WHERE event_type = 'purchase' AND v = 'A')
    / NULLIF(COUNT(*) FILTER (WHERE event_type = 'view' AND v = 'A'), 0) AS "A",
  100.0::DOUBLE * COUNT(*) FILTER (WHERE event_type = 'purchase' AND v = 'B')
    / NULLIF(COUNT(*) FILTER (WHERE event_type = 'view' AND v = 'B'), 0) AS "B"
FROM (SELECT CAST(event_time AS DATE) AS day, event_type, {USER_VARIANT_SQL} AS v FROM store_events) e
GROUP BY day ORDER BY day"""

TOP_BRANDS_BY_EVENTS_SQL = """
SELECT brand, COUNT(*)::BIGINT AS interactions FROM store_events WHERE brand IS NOT NULL
GROUP BY brand ORDER BY interactions DESC, brand LIMIT 5"""

TOP_BRANDS_BY_PURCHASES_SQL = """
SELECT brand, COUNT(*)::BIGINT AS purchases FROM store_events
WHERE brand IS NOT NULL AND event_type = 'purchase'
GROUP BY brand ORDER BY purchases DESC, brand LIMIT 5"""

TRACKING_CONSISTENCY_SQL = f"""
WITH e AS (SELECT event_type, {USER_VARIANT_SQL} AS v FROM store_events),
t AS (SELECT COUNT(*) FILTER (WHERE v = 'A') AS ta, COUNT(*) FILTER (WHERE v = 'B') AS tb FROM e),
c AS (SELECT event_type, COUNT(*) FILTER (WHERE v = 'A')::BIGINT AS events_A,
             COUNT(*) FILTER (WHERE v = 'B')::BIGINT AS events_B FROM e GROUP BY event_type)
SELECT event_type, events_A, events_B,
  events_A::DOUBLE / NULLIF(ta, 0) AS share_A, events_B::DOUBLE / NULLIF(tb, 0) AS share_B,
  events_B::DOUBLE / NULLIF(tb, 0) - events_A::DOUBLE / NULLIF(ta, 0) AS share_diff
FROM c, t"""
