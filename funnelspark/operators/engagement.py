"""Post-purchase re-engagement and per-user event mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.config import DEFAULT_CONFIG, ABConfig
from funnelspark.functions.arms import SESSION_VARIANT_SQL, USER_VARIANT_SQL, user_variant, week_start
from funnelspark.functions.running import running_sums

PURCHASE = "purchase"


def first_purchase(events: DataFrame) -> DataFrame:
    """Earliest purchase time of each purchasing user, with the user's arm.

    A single aggregate; NULL times are ignored unless all are NULL.
    """
    return (events.filter((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("event_time").alias("first_purchase_time"))
            .select("user_id", user_variant(F.col("user_id")).alias("variant_user"),
                    "first_purchase_time"))


def events_after_purchase(events: DataFrame, salts: int = 32) -> DataFrame:
    """Per purchaser, events with a type strictly after the first purchase (0 kept).

    The purchasers' first times are joined back to the events on user id.
    The join is salted: each event row takes one of ``salts`` buckets from a
    hash of its time and type, and each purchaser's single row is repeated
    once per bucket, so even a user holding a large share of all rows is
    spread over ``salts`` tasks. Counts are then combined map-side per user.
    """
    firsts = first_purchase(events).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    typed = (events.filter(F.col("user_id").isNotNull())
             .select("user_id", "event_time", "event_type",
                     F.pmod(F.xxhash64("event_time", "event_type", "product_id"), F.lit(salts)).alias("_salt")))
    joined = typed.join(firsts, ["user_id", "_salt"], "inner")
    later = F.col("event_type").isNotNull() & (F.col("event_time") > F.col("first_purchase_time"))
    return (joined.groupBy("user_id", "variant_user")
            .agg(F.count_if(later).cast("long").alias("events_after_purchase")))


def reengagement(events: DataFrame) -> DataFrame:
    """Per user arm: purchasers, how many came back later, and the return rate.

    A purchaser returned when its latest typed event is later than its first
    purchase, so one aggregate per user answers it without a self-join.
    """
    per_user = (events.filter(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.min(F.when(F.col("event_type") == PURCHASE, F.col("event_time"))).alias("_first"),
                     F.max(F.when(F.col("event_type") == PURCHASE, F.lit(1))).alias("_buyer"),
                     F.max(F.when(F.col("event_type").isNotNull(), F.col("event_time"))).alias("_last")))
    buyers = per_user.filter(F.col("_buyer") == 1)
    returned = F.coalesce(F.col("_last") > F.col("_first"), F.lit(False))
    return (buyers.groupBy(user_variant(F.col("user_id")).alias("variant_user"))
            .agg(F.count(F.lit(1)).alias("converters"),
                 F.count_if(returned).cast("long").alias("returned"))
            .select("variant_user", "converters", "returned",
                    F.try_divide(F.col("returned").cast("double"), F.col("converters").cast("double"))
                    .alias("return_rate")))


def buyer_retention(events: DataFrame, weeks: int = 8, salts: int = 32) -> DataFrame:
    """Per cohort of first-time buyers, arm and week since purchase: how many came back and how many bought again.

    A cohort is everyone whose first purchase fell in one calendar week. A buyer's week
    k ends 7k days after that purchase, to the microsecond, and counts only if the
    events reach that far, so a young cohort isn't taken for one that stays away.
    Anything at the very time of the first purchase belongs to that order.

    The join with first purchases is salted like :func:`events_after_purchase`, and
    each task reduces an account to its weeks before they are shuffled.
    """
    timed = events.where("event_time is not null")
    latest = timed.select(F.max("event_time")).scalar()
    firsts = (first_purchase(timed).select("user_id", "variant_user", F.col("first_purchase_time").alias("first")))
    week = F.lit(7 * 24 * 3600 * 1_000_000)
    seen = (timed.where("user_id is not null and event_type is not null")
            .select("user_id", "event_time", (F.col("event_type") == PURCHASE).cast("int").alias("bought"),
                    F.pmod(F.xxhash64("event_time", "event_type", "product_id"), F.lit(salts)).alias("_salt")))
    salted = firsts.select("user_id", "first", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    after = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("event_time"))
    active = (seen.join(salted, ["user_id", "_salt"]).where(F.col("event_time") > F.col("first"))
              .select("user_id", F.ceil(after / week).cast("int").alias("week_no"), F.lit(1).alias("returned"), "bought")
              .where(F.col("week_no") <= weeks))
    whole = F.floor(F.timestamp_diff("MICROSECOND", F.col("first"), latest) / week).cast("int")
    observed = (firsts.withColumn("whole", F.least(whole, F.lit(weeks))).where("whole > 0")
                .select("user_id", "variant_user", week_start(F.to_date("first")).alias("cohort_week"),
                        F.explode(F.sequence(F.lit(1), F.col("whole"))).alias("week_no")))
    per_week = active.groupBy("user_id", "week_no").agg(F.max("returned").alias("returned"), F.max("bought").alias("bought"))
    return (observed.join(per_week, ["user_id", "week_no"], "left").groupBy("cohort_week", "variant_user", "week_no")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count("returned").alias("returned"),
                 F.count_if(F.col("bought") == 1).alias("bought_again"))
            .select("*", (F.col("returned") / F.col("buyers")).alias("return_rate"),
                    (F.col("bought_again") / F.col("buyers")).alias("repurchase_rate")))


def time_to_purchase(events: DataFrame, config: ABConfig = DEFAULT_CONFIG,
                     quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Per level and arm: how long buying units took from their first event to their first purchase.

    A unit with a non-NULL id, a timed event and a timed purchase is timed
    in whole seconds. Quantiles are exact nearest-rank values: the smallest
    time that at least a ``q`` share of the arm's timed units do not
    exceed. Exact quantiles never
    gather an arm's units in one task: units are counted per (arm, seconds),
    and the running count over those rows, hour by hour, finds each rank.
    """
    t = F.col("event_time")
    parts = []
    for level in config.levels:
        assign = config.user_assignment if level.id_col == config.user_id_col else config.session_assignment
        per_unit = (events.filter(F.col(level.id_col).isNotNull() & t.isNotNull())
                    .groupBy(level.id_col).agg(F.min(t).alias("_first"),
                                               F.min(F.when(F.col("event_type") == PURCHASE, t)).alias("_buy")))
        timed = per_unit.filter(F.col("_buy").isNotNull()).select(
            assign(F.col(level.id_col)).alias("variant"),
            F.timestamp_diff("SECOND", F.col("_first"), F.col("_buy")).alias("seconds"))
        summary = timed.groupBy("variant").agg(
            F.count(F.lit(1)).alias("units"), F.avg("seconds").alias("mean_seconds"))
        per_value = timed.groupBy("variant", "seconds").agg(F.count(F.lit(1)).alias("_n"))
        ranked = (running_sums(per_value, "seconds", ["_n"], by=["variant"], width=3600)
                  .join(summary.select("variant", F.col("units").alias("_all")), "variant").withColumnRenamed("_n", "_upto"))
        exact = ranked.groupBy("variant").agg(*[
            F.min(F.when(F.col("_upto") >= F.ceil(F.lit(q) * F.col("_all")), F.col("seconds")))
            .alias(f"p{round(q * 100)}_seconds") for q in quantiles])
        parts.append(summary.join(exact, "variant").select(F.lit(level.name).alias("level"), "*"))
    return parts[0].unionByName(parts[1])


def multi_event_users(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest user ids with more than one distinct event type.

    ``event_types`` lists the user's distinct types by code point, followed by
    one NULL when the user has a row without a type. The per-user list is
    built from distinct (user, type) pairs, so its length is bounded by the
    number of event types.
    """
    pairs = (events.filter(F.col("user_id").isNotNull())
             .select("user_id", "event_type").distinct())
    per_user = pairs.groupBy("user_id").agg(
        F.sort_array(F.collect_list("event_type")).alias("_types"),
        F.count("event_type").alias("_kinds"),
        F.max(F.col("event_type").isNull().cast("int")).alias("_has_null"))
    chosen = per_user.filter(F.col("_kinds") > 1).orderBy("user_id").limit(n)
    types = F.when(F.col("_has_null") == 1,
                   F.concat(F.col("_types"), F.array(F.lit(None).cast("string")))
                   ).otherwise(F.col("_types"))
    return chosen.select("user_id", types.alias("event_types"))


# -- reference SQL: what each report returns, stated over the raw table -------
_FIRST_PURCHASES_SQL = """
SELECT user_id, MIN(event_time) AS t0 FROM store_events
WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id"""

FIRST_PURCHASE_SQL = f"""
SELECT user_id, {USER_VARIANT_SQL} AS variant_user, t0 AS first_purchase_time
FROM ({_FIRST_PURCHASES_SQL}) f"""

EVENTS_AFTER_PURCHASE_SQL = f"""
SELECT f.user_id, CASE WHEN f.user_id % 2 = 0 THEN 'A' ELSE 'B' END AS variant_user,
  COUNT(e.event_type)::BIGINT AS events_after_purchase
FROM ({_FIRST_PURCHASES_SQL}) f
LEFT JOIN store_events e ON e.user_id = f.user_id AND e.event_time > f.t0
GROUP BY f.user_id"""

REENGAGEMENT_SQL = f"""
WITH r AS (
  SELECT f.user_id, EXISTS (SELECT 1 FROM store_events e WHERE e.user_id = f.user_id
                            AND e.event_type IS NOT NULL AND e.event_time > f.t0) AS came_back
  FROM ({_FIRST_PURCHASES_SQL}) f)
SELECT {USER_VARIANT_SQL} AS variant_user, COUNT(*)::BIGINT AS converters,
  COUNT(*) FILTER (WHERE came_back)::BIGINT AS returned,
  COUNT(*) FILTER (WHERE came_back)::DOUBLE / COUNT(*) AS return_rate
FROM r GROUP BY 1"""

MULTI_EVENT_USERS_SQL = """
WITH t AS (
  SELECT user_id, list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)) AS types,
         bool_or(event_type IS NULL) AS has_null, COUNT(DISTINCT event_type) AS kinds
  FROM store_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, CASE WHEN has_null THEN list_append(types, NULL) ELSE types END AS event_types
FROM t WHERE kinds > 1 ORDER BY user_id LIMIT 5"""


def _time_to_purchase_sql(unit: str, variant_sql: str, level: str) -> str:
    return f"""
SELECT '{level}' AS level, v AS variant, COUNT(*) AS units, AVG(s) AS mean_seconds,
  MIN(s) FILTER (WHERE rn >= CEIL(0.5 * n)) AS p50_seconds, MIN(s) FILTER (WHERE rn >= CEIL(0.9 * n)) AS p90_seconds
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY v ORDER BY s) AS rn, COUNT(*) OVER (PARTITION BY v) AS n
      FROM (SELECT {variant_sql} AS v, date_diff('second', MIN(event_time),
                   MIN(event_time) FILTER (WHERE event_type = 'purchase')) AS s
            FROM store_events WHERE {unit} IS NOT NULL AND event_time IS NOT NULL
            GROUP BY {unit}, 1) u
      WHERE s IS NOT NULL) r
GROUP BY 1, 2"""


TIME_TO_PURCHASE_SQL = f"""
{_time_to_purchase_sql('user_id', USER_VARIANT_SQL, 'users')}
UNION ALL {_time_to_purchase_sql('user_session', SESSION_VARIANT_SQL, 'sessions')}"""

BUYER_RETENTION_SQL = f"""
WITH f AS (SELECT user_id, MIN(event_time) AS t0 FROM store_events
           WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1),
w AS (SELECT f.*, k, t0 + to_days(7 * (k - 1)::INT) AS low, t0 + to_days(7 * k::INT) AS high FROM f, range(1, 9) r(k)
      WHERE high <= (SELECT MAX(event_time) FROM store_events)),
r AS (SELECT w.user_id, w.t0, w.k, COUNT(e.event_type) > 0 AS came, COUNT(*) FILTER (e.event_type = 'purchase') > 0 AS bought
      FROM w LEFT JOIN store_events e ON e.user_id = w.user_id AND e.event_time > low AND e.event_time <= high GROUP BY 1, 2, 3)
SELECT date_trunc('week', t0)::DATE AS cohort_week, {USER_VARIANT_SQL} AS variant_user, k::INT AS week_no,
  COUNT(*)::BIGINT AS buyers, COUNT(*) FILTER (came)::BIGINT AS returned, COUNT(*) FILTER (bought)::BIGINT AS bought_again,
  returned / buyers AS return_rate, bought_again / buyers AS repurchase_rate
FROM r GROUP BY 1, 2, 3"""
