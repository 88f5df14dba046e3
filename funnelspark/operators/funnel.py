"""Funnel flags per unit and the conversion tables built on them.

A funnel flag is 1 when the group has any event of that raw type; order is
ignored, so a unit can purchase without viewing. Every table here is a
``groupBy`` with partial (map-side) aggregation, so a very hot user or
session is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.config import DEFAULT_CONFIG, LEVELS, ABConfig, Level
from funnelspark.functions.arms import SESSION_VARIANT_SQL, USER_VARIANT_SQL, event_day, is_event
from funnelspark.functions.stats import pooled_z, rate, rates_valid, two_sided_p, two_sided_p_sql

# Funnel flag columns and the raw event type that sets each.
FLAG_TYPES = {"viewed": "view", "added_to_cart": "cart", "purchased": "purchase"}
FLAG_COLUMNS = tuple(FLAG_TYPES)


def _flag_aggregates() -> list:
    aggs = [F.max(is_event(t)).alias(flag) for flag, t in FLAG_TYPES.items()]
    aggs.append(F.count(F.lit(1)).alias("total_events"))
    return aggs


def funnel_daily(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flags and event count per user, session, date and both arms.

    Arms are functions of the ids, so the shuffle groups by the ids alone and
    the arms are derived once per group afterwards.
    """
    groups = (events
              .groupBy(config.user_id_col, config.session_id_col,
                       event_day("event_time").alias("event_date"))
              .agg(*_flag_aggregates()))
    return groups.select(
        config.user_id_col, config.session_id_col, "event_date",
        config.user_assignment(F.col(config.user_id_col)).alias(config.variant_user_col),
        config.session_assignment(F.col(config.session_id_col)).alias(config.variant_session_col),
        *FLAG_COLUMNS, "total_events")


def funnel_unit(events: DataFrame, level: Level, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flags and event count per unit of ``level`` over the whole period."""
    assign = config.user_assignment if level.id_col == config.user_id_col else config.session_assignment
    return (events.groupBy(level.id_col).agg(*_flag_aggregates())
            .select(level.id_col, assign(F.col(level.id_col)).alias(level.variant_col),
                    *FLAG_COLUMNS, "total_events"))


def unit_totals(groups: DataFrame, level: Level) -> DataFrame:
    """The funnel of :func:`funnel_unit`, from any finer groups with flags and event counts."""
    return groups.groupBy(level.id_col, level.variant_col).agg(
        *(F.max(c).alias(c) for c in FLAG_COLUMNS), F.sum("total_events").alias("total_events"))


def funnel_user(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per user (all NULL ids together) with flags and event count."""
    return funnel_unit(events, config.levels[0], config)


def funnel_session(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per session id (exact case; all NULL ids together)."""
    return funnel_unit(events, config.levels[1], config)


# Step labels of the funnel report, per level.
STEP_LABELS = {
    "users": ("Total Users", "Viewed Listing", "Added to Cart", "Purchased Item"),
    "sessions": ("Total Sessions", "Viewed Listing", "Added to Cart", "Purchased Item"),
}


def funnel_steps(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units reaching each funnel step, as a share of all units, per level."""
    parts = []
    for level in LEVELS:
        labels = STEP_LABELS[level.name]
        totals = funnel_unit(events, level, config).agg(
            F.count(F.lit(1)).alias("s1"),
            F.sum("viewed").alias("s2"),
            F.sum("added_to_cart").alias("s3"),
            F.sum("purchased").alias("s4"))
        steps = totals.select(
            F.lit(level.name).alias("level"),
            F.col("s1").alias("_total"),
            F.inline(F.array(*[
                F.struct(F.lit(i + 1).alias("step_no"), F.lit(label).alias("step"),
                         F.coalesce(F.col(f"s{i + 1}"), F.lit(0)).cast("long").alias("units"))
                for i, label in enumerate(labels)])))
        parts.append(steps.select("level", "step_no", "step", "units",
                                  rate(F.col("units"), F.col("_total")).alias("share")))
    return parts[0].unionByName(parts[1])


def funnel_steps_by_arm(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel steps per level and arm: units, share of the arm, and step-to-step rate.

    Shows where the arms diverge in the funnel. ``step_rate`` is the step's
    units over the previous step's units (NULL for the first step or a zero
    divisor); flags ignore order, so it can exceed 1.
    """
    parts = []
    for level in config.levels:
        labels = STEP_LABELS[level.name]
        per_arm = funnel_unit(events, level, config).groupBy(F.col(level.variant_col).alias("variant")).agg(
            F.count(F.lit(1)).alias("s1"), F.sum("viewed").alias("s2"),
            F.sum("added_to_cart").alias("s3"), F.sum("purchased").alias("s4"))
        steps = per_arm.select(
            F.lit(level.name).alias("level"), "variant", F.col("s1").alias("_total"),
            F.inline(F.array(*[
                F.struct(F.lit(i + 1).alias("step_no"), F.lit(label).alias("step"),
                         F.col(f"s{i + 1}").cast("long").alias("units"),
                         (F.col(f"s{i}") if i else F.lit(None)).cast("long").alias("_prev"))
                for i, label in enumerate(labels)])))
        parts.append(steps.select("level", "variant", "step_no", "step", "units",
                                  rate(F.col("units"), F.col("_total")).alias("share"),
                                  rate(F.col("units"), F.col("_prev")).alias("step_rate")))
    return parts[0].unionByName(parts[1])


def ordered_unit_steps(events: DataFrame, level: Level, config: ABConfig = DEFAULT_CONFIG,
                       by_day: bool = False) -> DataFrame:
    """Per unit of ``level``: its arm and the funnel steps it reached in order and in any order.

    With ``by_day`` each unit and calendar day is ordered on its own (an
    ``event_date`` column is added) and rows without a time, which have no
    day, are left out.

    A unit (all NULL ids together one unit) reaches step 2 with any view;
    step 3 with a cart at or after its earliest timed view; step 4 with a
    purchase at or after the earliest such cart. Rows without a time cannot
    be ordered and only count order-free. Columns ``s1``..``s4`` hold the
    ordered steps and ``a1``..``a4`` the order-free ones, as 0 or 1.

    One aggregate gives each unit's earliest view, latest purchase and
    order-free flags. The earliest cart after the first view needs each cart
    time against that unit's first view: cart rows are reduced to distinct
    (unit, time) pairs map-side and joined to the one-row-per-unit aggregate
    (adaptive execution splits a hot unit's partition). A unit buys in order
    when its latest purchase is not before that cart.
    """
    t = F.col("event_time")
    uid = level.id_col
    assign = config.user_assignment if uid == config.user_id_col else config.session_assignment
    # The unit as two non-NULL columns, so NULL ids form one unit and every
    # aggregate below is hash-partitioned the way the joins need.
    blank = F.lit("") if isinstance(events.schema[uid].dataType, T.StringType) else F.lit(0)
    keyed = events.select(F.coalesce(F.col(uid), blank).alias("_unit"),
                          F.col(uid).isNull().alias("_null_unit"), "event_type", t)
    unit = ["_unit", "_null_unit"]
    if by_day:
        keyed = keyed.filter(t.isNotNull()).withColumn("event_date", event_day(t))
        unit.append("event_date")
    firsts = keyed.groupBy(*unit).agg(
        F.min(F.when(is_event("view") == 1, t)).alias("_first_view"),
        F.max(F.when(is_event("purchase") == 1, t)).alias("_last_purchase"),
        *[F.max(is_event(kind)).alias(flag) for flag, kind in FLAG_TYPES.items()])
    carts = (keyed.filter((F.col("event_type") == "cart") & t.isNotNull())
             .select(*unit, t.alias("_cart_time")).distinct())
    timed = firsts.filter(F.col("_first_view").isNotNull()).select(*unit, "_first_view")
    first_cart = (carts.join(timed, unit)
                  .filter(F.col("_cart_time") >= F.col("_first_view"))
                  .groupBy(*unit).agg(F.min("_cart_time").alias("_first_cart")))
    units = firsts.join(first_cart, unit, "left")
    original_id = F.when(~F.col("_null_unit"), F.col("_unit"))
    in_order = [F.lit(1), F.col("viewed"), F.col("_first_cart").isNotNull().cast("int"),
                F.coalesce((F.col("_last_purchase") >= F.col("_first_cart")).cast("int"), F.lit(0))]
    any_order = [F.lit(1), F.col("viewed"), F.col("added_to_cart"), F.col("purchased")]
    return units.select(*(["event_date"] if by_day else []), assign(original_id).alias("variant"),
                        *[c.alias(f"s{i + 1}") for i, c in enumerate(in_order)],
                        *[c.alias(f"a{i + 1}") for i, c in enumerate(any_order)])


def _step_sums(kind: str) -> list:
    return [F.coalesce(F.sum(f"{kind}{i}"), F.lit(0)).cast("long").alias(f"{kind}{i}") for i in range(1, 5)]


def sequential_funnel(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel steps counted only in order, next to the order-free counts.

    Steps are those of :func:`ordered_unit_steps`; ``share`` is over all
    units and ``step_rate`` is a step's units over the previous step's.
    """
    parts = []
    for level in config.levels:
        totals = ordered_unit_steps(events, level, config).agg(*_step_sums("s"), *_step_sums("a"))
        steps = totals.select(
            F.lit(level.name).alias("level"), F.col("s1").alias("_total"),
            F.inline(F.array(*[
                F.struct(F.lit(i + 1).alias("step_no"), F.lit(label).alias("step"),
                         F.col(f"s{i + 1}").alias("units"),
                         (F.col(f"s{i}") if i else F.lit(None)).cast("long").alias("_prev"),
                         F.col(f"a{i + 1}").alias("units_any_order"))
                for i, label in enumerate(STEP_LABELS[level.name])])))
        parts.append(steps.select("level", "step_no", "step", "units",
                                  rate(F.col("units"), F.col("_total")).alias("share"),
                                  rate(F.col("units"), F.col("_prev")).alias("step_rate"),
                                  "units_any_order"))
    return parts[0].unionByName(parts[1])


def sequential_funnel_by_arm(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ordered funnel of each arm side by side, with a z-test per step.

    Per level and step: units reaching the step in order in each arm, their
    share of the arm's units, the relative uplift of B's share over A's, and
    the pooled two-proportion z-test of the shares, to show at which
    ordered step the arms diverge. Shares outside [0, 1] cannot occur here;
    a zero divisor gives NULL.
    """
    v = F.col("variant")
    parts = []
    for level in config.levels:
        per_unit = ordered_unit_steps(events, level, config)
        arms = per_unit.agg(*[F.coalesce(F.sum(F.when(v == arm, F.col(f"s{i}"))), F.lit(0)).cast("long")
                              .alias(f"{arm}{i}") for arm in ("A", "B") for i in range(1, 5)])
        steps = arms.select(
            F.lit(level.name).alias("level"), F.col("A1").alias("population_A"), F.col("B1").alias("population_B"),
            F.inline(F.array(*[
                F.struct(F.lit(i + 1).alias("step_no"), F.lit(label).alias("step"),
                         F.col(f"A{i + 1}").alias("units_A"), F.col(f"B{i + 1}").alias("units_B"))
                for i, label in enumerate(STEP_LABELS[level.name])])))
        na, nb, xa, xb = (F.col("population_A"), F.col("population_B"), F.col("units_A"), F.col("units_B"))
        share_a, share_b = rate(xa, na), rate(xb, nb)
        z = F.when(rates_valid(share_a, share_b), pooled_z(na, xa, nb, xb))
        parts.append(steps.select(
            "level", "step_no", "step", "population_A", "population_B", "units_A", "units_B",
            share_a.alias("share_A"), share_b.alias("share_B"),
            (F.try_divide(share_b, share_a) - F.lit(1.0)).alias("relative_uplift"),
            z.alias("z_stat"), two_sided_p(z).alias("p_value")))
    return parts[0].unionByName(parts[1])


def sequential_funnel_daily(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, level and arm: active units and the units reaching each step in order that day.

    Each unit's rows of one day are ordered on their own, so a unit that
    views on one day and buys on the next reaches neither in-order step on
    either day. ``purchase_share`` is in-order purchasers over active units.
    """
    parts = []
    for level in config.levels:
        per_day = (ordered_unit_steps(events, level, config, by_day=True)
                   .groupBy("event_date", "variant").agg(*_step_sums("s")))
        parts.append(per_day.select(
            "event_date", F.lit(level.name).alias("level"), "variant", F.col("s1").alias("units"),
            F.col("s2").alias("viewed"), F.col("s3").alias("carted_in_order"),
            F.col("s4").alias("purchased_in_order"),
            rate(F.col("s4"), F.col("s1")).alias("purchase_share")))
    return parts[0].unionByName(parts[1])


def conversion_by_arm(funnel: DataFrame, level: Level, unit_label: str, rate_label: str) -> DataFrame:
    """Units, converting units and rates per arm from a unit-level funnel."""
    return (funnel.groupBy(level.variant_col)
            .agg(F.count(level.id_col).alias(unit_label),
                 F.coalesce(F.sum("purchased"), F.lit(0)).cast("long").alias("conversions"),
                 F.sum("viewed").alias("_viewers"))
            .select(level.variant_col, unit_label, "conversions",
                    rate(F.col("conversions"), F.col(unit_label)).alias(rate_label),
                    rate(F.col("conversions"), F.col("_viewers")).alias("view_conversion_rate")))


def conversion_user(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per user arm: users, purchasers, conversion rate and purchasers per viewer."""
    return conversion_by_arm(funnel_user(events, config), config.levels[0],
                             "users", "user_conversion_rate")


def conversion_session(events: DataFrame, config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per session arm: sessions, purchasing sessions and the two rates."""
    return conversion_by_arm(funnel_session(events, config), config.levels[1],
                             "user_sessions", "session_conversion_rate")


def arm_totals(groups: DataFrame, level: Level, conversion_col: str = "purchased",
               counting: str = "rows") -> DataFrame:
    """Population and conversions per arm of ``level`` from flag rows.

    ``groups`` holds one row per converting opportunity (daily groups or a
    unit-level funnel). Population counts distinct non-NULL ids. With
    ``counting='rows'`` conversions sum the flag over all rows, so a unit can
    convert several times; with ``'units'`` each unit converts at most once,
    all NULL ids forming one unit. Both reduce per unit first, so the second
    shuffle carries one row per unit.
    """
    if counting not in ("rows", "units"):
        raise ValueError(f"counting must be 'rows' or 'units', not {counting!r}")
    combine = F.sum if counting == "rows" else F.max
    per_unit = groups.groupBy(level.variant_col, level.id_col).agg(
        combine(conversion_col).alias("_x"))
    return per_unit.groupBy(F.col(level.variant_col).alias("variant")).agg(
        F.count(level.id_col).alias("population"),
        F.coalesce(F.sum("_x"), F.lit(0)).cast("long").alias("conversions"))


def variant_counts(events: DataFrame, config: ABConfig = DEFAULT_CONFIG,
                   counting: str = "rows") -> DataFrame:
    """Population, conversions and rate per level and arm: the test's input."""
    groups = funnel_daily(events, config)
    parts = [arm_totals(groups, level, config.conversion_col, counting)
             .select(F.lit(level.name).alias("level"), "variant", "population", "conversions",
                     rate(F.col("conversions"), F.col("population")).alias("conversion_rate"))
             for level in config.levels]
    return parts[0].unionByName(parts[1])


# -- reference SQL: what each funnel table returns, stated over the raw table --
_FLAGS_SQL = """MAX(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END)::INT AS viewed,
  MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END)::INT AS added_to_cart,
  MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)::INT AS purchased,
  COUNT(*)::BIGINT AS total_events"""

FUNNEL_DAILY_SQL = f"""
SELECT user_id, user_session, CAST(event_time AS DATE) AS event_date,
  {USER_VARIANT_SQL} AS variant_user, {SESSION_VARIANT_SQL} AS variant_session,
  {_FLAGS_SQL}
FROM store_events GROUP BY 1, 2, 3, 4, 5"""

FUNNEL_USER_SQL = f"""
SELECT user_id, {USER_VARIANT_SQL} AS variant_user, {_FLAGS_SQL}
FROM store_events GROUP BY 1, 2"""

FUNNEL_SESSION_SQL = f"""
SELECT user_session, {SESSION_VARIANT_SQL} AS variant_session, {_FLAGS_SQL}
FROM store_events GROUP BY 1, 2"""

FUNNEL_STEPS_SQL = f"""
WITH u AS ({FUNNEL_USER_SQL}), s AS ({FUNNEL_SESSION_SQL}),
t AS (
  SELECT 'users' AS level, COUNT(*) AS n1, SUM(viewed) AS n2, SUM(added_to_cart) AS n3, SUM(purchased) AS n4 FROM u
  UNION ALL
  SELECT 'sessions', COUNT(*), SUM(viewed), SUM(added_to_cart), SUM(purchased) FROM s)
SELECT level, step_no, step, units::BIGINT AS units, units::DOUBLE / NULLIF(n1, 0) AS share FROM (
  SELECT level, 1 AS step_no, CASE WHEN level = 'users' THEN 'Total Users' ELSE 'Total Sessions' END AS step,
         n1 AS units, n1 FROM t
  UNION ALL SELECT level, 2, 'Viewed Listing', n2, n1 FROM t
  UNION ALL SELECT level, 3, 'Added to Cart', n3, n1 FROM t
  UNION ALL SELECT level, 4, 'Purchased Item', n4, n1 FROM t) x"""

CONVERSION_USER_SQL = f"""
SELECT variant_user, COUNT(user_id)::BIGINT AS users, SUM(purchased)::BIGINT AS conversions,
  SUM(purchased)::DOUBLE / NULLIF(COUNT(user_id), 0) AS user_conversion_rate,
  SUM(purchased)::DOUBLE / NULLIF(SUM(viewed), 0) AS view_conversion_rate
FROM ({FUNNEL_USER_SQL}) f GROUP BY variant_user"""

CONVERSION_SESSION_SQL = f"""
SELECT variant_session, COUNT(user_session)::BIGINT AS user_sessions, SUM(purchased)::BIGINT AS conversions,
  SUM(purchased)::DOUBLE / NULLIF(COUNT(user_session), 0) AS session_conversion_rate,
  SUM(purchased)::DOUBLE / NULLIF(SUM(viewed), 0) AS view_conversion_rate
FROM ({FUNNEL_SESSION_SQL}) f GROUP BY variant_session"""

VARIANT_COUNTS_SQL = f"""
WITH g AS ({FUNNEL_DAILY_SQL})
SELECT level, variant, population::BIGINT AS population, conversions::BIGINT AS conversions,
  conversions::DOUBLE / NULLIF(population, 0) AS conversion_rate FROM (
  SELECT 'users' AS level, variant_user AS variant, COUNT(DISTINCT user_id) AS population,
         SUM(purchased) AS conversions FROM g GROUP BY variant_user
  UNION ALL
  SELECT 'sessions', variant_session, COUNT(DISTINCT user_session), SUM(purchased)
  FROM g GROUP BY variant_session) x"""

FUNNEL_STEPS_BY_ARM_SQL = f"""
WITH u AS ({FUNNEL_USER_SQL}), s AS ({FUNNEL_SESSION_SQL}),
t AS (
  SELECT 'users' AS level, variant_user AS variant, COUNT(*) AS n1, SUM(viewed) AS n2,
         SUM(added_to_cart) AS n3, SUM(purchased) AS n4 FROM u GROUP BY variant_user
  UNION ALL
  SELECT 'sessions', variant_session, COUNT(*), SUM(viewed), SUM(added_to_cart), SUM(purchased)
  FROM s GROUP BY variant_session),
x AS (
  SELECT level, variant, 1 AS step_no, CASE WHEN level = 'users' THEN 'Total Users' ELSE 'Total Sessions' END
         AS step, n1 AS units, NULL AS prev, n1 FROM t
  UNION ALL SELECT level, variant, 2, 'Viewed Listing', n2, n1, n1 FROM t
  UNION ALL SELECT level, variant, 3, 'Added to Cart', n3, n2, n1 FROM t
  UNION ALL SELECT level, variant, 4, 'Purchased Item', n4, n3, n1 FROM t)
SELECT level, variant, step_no, step, units::BIGINT AS units, units::DOUBLE / NULLIF(n1, 0) AS share,
  units::DOUBLE / NULLIF(prev, 0) AS step_rate
FROM x"""


def _sequential_funnel_sql(unit: str, level: str, total_label: str) -> str:
    return f"""
SELECT '{level}' AS level, COUNT(*) AS s1, SUM(viewed) AS s2, COUNT(fc) AS s3,
  COUNT(*) FILTER (WHERE lp >= fc) AS s4, SUM(carted) AS a3, SUM(bought) AS a4, '{total_label}' AS total_label
FROM (
  SELECT f.*, (SELECT MIN(e.event_time) FROM store_events e
               WHERE e.event_type = 'cart' AND e.{unit} IS NOT DISTINCT FROM f.u AND e.event_time >= f.fv) AS fc
  FROM (SELECT {unit} AS u,
          MIN(event_time) FILTER (WHERE event_type = 'view') AS fv,
          MAX(event_time) FILTER (WHERE event_type = 'purchase') AS lp,
          MAX(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS viewed,
          MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS carted,
          MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought
        FROM store_events GROUP BY 1) f) g"""


SEQUENTIAL_FUNNEL_SQL = f"""
WITH t AS ({_sequential_funnel_sql('user_id', 'users', 'Total Users')}
           UNION ALL {_sequential_funnel_sql('user_session', 'sessions', 'Total Sessions')})
SELECT level, step_no, step, units::BIGINT AS units, units::DOUBLE / NULLIF(s1, 0) AS share,
  units::DOUBLE / NULLIF(prev, 0) AS step_rate, any_order::BIGINT AS units_any_order FROM (
  SELECT level, 1 AS step_no, total_label AS step, s1 AS units, s1, NULL AS prev, s1 AS any_order FROM t
  UNION ALL SELECT level, 2, 'Viewed Listing', s2, s1, s1, s2 FROM t
  UNION ALL SELECT level, 3, 'Added to Cart', s3, s1, s2, a3 FROM t
  UNION ALL SELECT level, 4, 'Purchased Item', s4, s1, s3, a4 FROM t) x"""


def _ordered_units_sql(unit: str, variant_sql: str, level: str) -> str:
    return f"""
SELECT '{level}' AS level, v, 1 AS s1, viewed AS s2, CASE WHEN fc IS NOT NULL THEN 1 ELSE 0 END AS s3,
  CASE WHEN lp >= fc THEN 1 ELSE 0 END AS s4
FROM (
  SELECT f.*, (SELECT MIN(e.event_time) FROM store_events e
               WHERE e.event_type = 'cart' AND e.{unit} IS NOT DISTINCT FROM f.u AND e.event_time >= f.fv) AS fc
  FROM (SELECT {unit} AS u, {variant_sql} AS v,
          MIN(event_time) FILTER (WHERE event_type = 'view') AS fv,
          MAX(event_time) FILTER (WHERE event_type = 'purchase') AS lp,
          MAX(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS viewed
        FROM store_events GROUP BY 1, 2) f) g"""


_BY_ARM_STEP_SQL = """SELECT level, {no} AS step_no, {label} AS step, A1 AS nA, B1 AS nB, A{no} AS xA, B{no} AS xB FROM a"""

SEQUENTIAL_FUNNEL_BY_ARM_SQL = f"""
WITH u AS ({_ordered_units_sql('user_id', USER_VARIANT_SQL, 'users')}
           UNION ALL {_ordered_units_sql('user_session', SESSION_VARIANT_SQL, 'sessions')}),
a AS (SELECT level, {", ".join(f"COALESCE(SUM(s{i}) FILTER (WHERE v = '{arm}'), 0) AS {arm}{i}"
                               for arm in "AB" for i in range(1, 5))} FROM u GROUP BY level),
st AS ({_BY_ARM_STEP_SQL.format(no=1, label="CASE WHEN level = 'users' THEN 'Total Users' ELSE 'Total Sessions' END")}
  UNION ALL {_BY_ARM_STEP_SQL.format(no=2, label="'Viewed Listing'")}
  UNION ALL {_BY_ARM_STEP_SQL.format(no=3, label="'Added to Cart'")}
  UNION ALL {_BY_ARM_STEP_SQL.format(no=4, label="'Purchased Item'")}),
r AS (SELECT *, xA::DOUBLE / NULLIF(nA, 0) AS crA, xB::DOUBLE / NULLIF(nB, 0) AS crB,
             (xA + xB)::DOUBLE / NULLIF(nA + nB, 0) AS q FROM st),
z AS (SELECT *, CASE WHEN crA BETWEEN 0 AND 1 AND crB BETWEEN 0 AND 1
                     THEN (crA - crB) / NULLIF(sqrt(q * (1 - q) * (1.0 / nA + 1.0 / nB)), 0) END AS z FROM r)
SELECT level, step_no, step, nA::BIGINT AS population_A, nB::BIGINT AS population_B, xA::BIGINT AS units_A,
  xB::BIGINT AS units_B, crA AS share_A, crB AS share_B, crB / NULLIF(crA, 0) - 1 AS relative_uplift,
  z AS z_stat, {two_sided_p_sql('z')} AS p_value
FROM z"""


def _ordered_daily_sql(unit: str, variant_sql: str, level: str) -> str:
    return f"""
SELECT d AS event_date, '{level}' AS level, v AS variant, COUNT(*) AS s1, SUM(viewed) AS s2,
  COUNT(fc) AS s3, COUNT(*) FILTER (WHERE lp >= fc) AS s4
FROM (
  SELECT f.*, (SELECT MIN(e.event_time) FROM store_events e
               WHERE e.event_type = 'cart' AND e.{unit} IS NOT DISTINCT FROM f.u
                 AND CAST(e.event_time AS DATE) = f.d AND e.event_time >= f.fv) AS fc
  FROM (SELECT {unit} AS u, CAST(event_time AS DATE) AS d, {variant_sql} AS v,
          MIN(event_time) FILTER (WHERE event_type = 'view') AS fv,
          MAX(event_time) FILTER (WHERE event_type = 'purchase') AS lp,
          MAX(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS viewed
        FROM store_events WHERE event_time IS NOT NULL GROUP BY 1, 2, 3) f) g
GROUP BY 1, 2, 3"""


SEQUENTIAL_FUNNEL_DAILY_SQL = f"""
SELECT event_date, level, variant, s1::BIGINT AS units, s2::BIGINT AS viewed, s3::BIGINT AS carted_in_order,
  s4::BIGINT AS purchased_in_order, s4::DOUBLE / NULLIF(s1, 0) AS purchase_share
FROM ({_ordered_daily_sql('user_id', USER_VARIANT_SQL, 'users')}
      UNION ALL {_ordered_daily_sql('user_session', SESSION_VARIANT_SQL, 'sessions')}) t"""
