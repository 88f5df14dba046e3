"""Segment analyses: the unit-to-segment bridge and conversion per segment.

The bridge links units to segments (brand, category, device). Joining a
unit funnel to the raw bridge multiplies conversions by the number of
bridge tuples, and the reports keep that counting on purpose. Instead of
a join, every analysis reduces the events in one scan to one row per
(unit, segment) with its number of tuples and conversion flag, and takes
the unit's flag as a window maximum over its (few) segment rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.config import DEFAULT_CONFIG, ABConfig, Level
from funnelspark.functions.arms import SESSION_VARIANT_SQL, USER_VARIANT_SQL, is_event, session_variant, user_variant
from funnelspark.functions.stages import evaluated_once
from funnelspark.functions.stats import TestSettings, bonferroni, rate, srm_p_value, two_arm_test_sql, two_sided_p_sql
from funnelspark.operators.experiment import grouped_two_arm_test
from funnelspark.operators.funnel import FLAG_TYPES

# The raw event type behind each conversion flag.
FLAG_EVENT = dict(FLAG_TYPES)

BRIDGE_COLUMNS = ("user_id", "user_session", "brand", "category_code")

# Label given when no device rule matches or the user agent is NULL.
DEFAULT_DEVICE = "desktop"


def segment_bridge(events: DataFrame) -> DataFrame:
    """Distinct (user, session, brand, category) tuples, NULLs included."""
    return events.select(*BRIDGE_COLUMNS).distinct()


def _unit_segment_rows(events: DataFrame, level: Level, segment_col: str,
                       config: ABConfig = DEFAULT_CONFIG, count_tuples: bool = True) -> DataFrame:
    """One row per (unit, segment) with its bridge tuples and the unit's conversion flag.

    One scan: the bridge tuples carry a purchase flag, each (unit, segment)
    counts its tuples, and the unit's own flag (a purchase of any segment,
    rows without a segment included) is a window maximum over that unit's
    segment rows, whose number is bounded by the number of segments. Without
    ``count_tuples`` (unit counting) the pairs come straight from the events,
    one shuffle fewer, and ``_tuples`` is 1.
    """
    conv = FLAG_EVENT[config.conversion_col]
    if count_tuples:
        tuples = events.groupBy(*BRIDGE_COLUMNS).agg(F.max(is_event(conv)).alias("_conv"))
        per_pair = (tuples.filter(F.col(level.id_col).isNotNull())
                    .groupBy(level.id_col, F.col(segment_col).alias("segment"))
                    .agg(F.count(F.lit(1)).alias("_tuples"), F.max("_conv").alias("_conv")))
    else:
        per_pair = (events.filter(F.col(level.id_col).isNotNull())
                    .groupBy(level.id_col, F.col(segment_col).alias("segment"))
                    .agg(F.lit(1).cast("long").alias("_tuples"), F.max(is_event(conv)).alias("_conv")))
    unit_flag = F.max("_conv").over(Window.partitionBy(level.id_col))
    return (per_pair.select("*", unit_flag.alias("_unit_conv"))
            .filter(F.col("segment").isNotNull()))


def segment_conversion(events: DataFrame, level: Level, segment_col: str = "brand",
                       counting: str = "rows", config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units, conversions and rate per segment and arm.

    With ``counting='rows'`` a converting unit counts once per bridge tuple
    of the segment, as an inner join of the unit funnel to the bridge
    gives, so rates can exceed 1; ``'units'`` counts it once. A purchase of
    anything counts for every segment the unit touched.
    """
    unit_label = "users" if level.id_col == config.user_id_col else "user_sessions"
    assign = config.user_assignment if level.id_col == config.user_id_col else config.session_assignment
    if counting not in ("rows", "units"):
        raise ValueError(f"counting must be 'rows' or 'units', not {counting!r}")
    rows = _unit_segment_rows(events, level, segment_col, config, count_tuples=counting == "rows")
    weight = F.col("_tuples") if counting == "rows" else F.lit(1)
    return (rows.groupBy("segment", assign(F.col(level.id_col)).alias(level.variant_col))
            .agg(F.count(F.lit(1)).alias(unit_label),
                 F.sum(F.col("_unit_conv") * weight).cast("long").alias("conversions"))
            .select("segment", level.variant_col, unit_label, "conversions",
                    rate(F.col("conversions"), F.col(unit_label)).alias("conversion_rate")))


def bridged_conversion(bridge: DataFrame, funnel: DataFrame, level: Level, segment_col: str = "brand") -> DataFrame:
    """:func:`segment_conversion` from the segment bridge and the unit funnel instead of events.

    The bridge is reduced to one row per unit and segment before it meets the funnel.
    """
    units = "users" if level.id_col == DEFAULT_CONFIG.user_id_col else "user_sessions"
    tuples = bridge.where(F.col(segment_col).isNotNull()).groupBy(level.id_col, F.col(segment_col).alias("segment")).count()
    return (tuples.join(funnel.select(level.id_col, level.variant_col, "purchased"), level.id_col)
            .groupBy("segment", level.variant_col)
            .agg(F.count(F.lit(1)).alias(units), F.sum(F.col("purchased") * F.col("count")).alias("conversions"))
            .select("*", rate(F.col("conversions"), F.col(units)).alias("conversion_rate")))


def top_segments(conversion: DataFrame, n: int = 8, size_col: str = "user_sessions") -> DataFrame:
    """Rows of the ``n`` segments with most units over both arms.

    Ties go to the smaller segment name. A segment's few rows, one per arm,
    stay together while segments are ranked, so the conversions are computed once.
    """
    return (conversion.groupBy("segment")
            .agg(F.sum(size_col).alias("_size"), F.collect_list(F.struct(*conversion.columns)).alias("_rows"))
            .orderBy(F.desc("_size"), F.asc("segment")).limit(n).select(F.inline("_rows")))


def segment_pivot(conversion: DataFrame, n: int = 8, variant_col: str = "variant_session",
                  size_col: str = "user_sessions") -> DataFrame:
    """One row per top segment with the conversion rate of each arm side by side."""
    top = top_segments(conversion, n, size_col)
    return top.groupBy("segment").agg(
        F.max(F.when(F.col(variant_col) == "A", F.col("conversion_rate"))).alias("A"),
        F.max(F.when(F.col(variant_col) == "B", F.col("conversion_rate"))).alias("B"))


def brand_conversion_user_units(events: DataFrame) -> DataFrame:
    """Per brand and user arm: users who touched the brand, and how many ever purchased."""
    return segment_conversion(events, DEFAULT_CONFIG.levels[0], "brand", counting="units")


def segment_balance(events: DataFrame, segment_col: str = "brand",
                    settings: TestSettings = TestSettings()) -> DataFrame:
    """Sample-ratio check per segment: are its users split 50/50 between arms?"""
    pairs = (events.filter(F.col("user_id").isNotNull() & F.col(segment_col).isNotNull())
             .select("user_id", F.col(segment_col).alias("segment")).distinct())
    arm = user_variant(F.col("user_id"))
    counts = pairs.groupBy("segment").agg(
        F.count_if(arm == "A").cast("long").alias("users_A"),
        F.count_if(arm == "B").cast("long").alias("users_B"))
    p = srm_p_value(F.col("users_A"), F.col("users_B"))
    return counts.select("segment", "users_A", "users_B", p.alias("srm_p_value"),
                         (p < F.lit(settings.srm_threshold)).alias("srm_detected"))


def _session_segment_counts(events: DataFrame, segment: Column) -> DataFrame:
    """Per segment and session arm: sessions with a row of the segment, and how many purchased.

    One scan: (session, segment) rows with a purchase flag, rows without a
    segment kept so that their purchases count; the session's flag is a
    window maximum over its segment rows.
    """
    pairs = (events.filter(F.col("user_session").isNotNull())
             .groupBy("user_session", segment.alias("segment"))
             .agg(F.max(is_event("purchase")).alias("_b")))
    return _counts_per_segment(pairs)


def _counts_per_segment(pairs: DataFrame) -> DataFrame:
    bought = F.max("_b").over(Window.partitionBy("user_session"))
    flagged = pairs.select("*", bought.alias("_bought")).filter(F.col("segment").isNotNull())
    return (flagged.groupBy("segment", session_variant(F.col("user_session")).alias("variant"))
            .agg(F.count(F.lit(1)).alias("population"),
                 F.sum("_bought").cast("long").alias("conversions")))


def segment_significance_test(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Z-test per segment with a Bonferroni correction across segments.

    The number of tests m is a scalar subquery over the per-segment result,
    so no row is collected and no cross join is planned.
    """
    tested = grouped_two_arm_test(counts, ["segment"], TestSettings(alpha=alpha))
    m = tested.select(F.count("p_value").cast("double")).scalar()
    adjusted = bonferroni(F.col("p_value"), m)
    return tested.select(
        "segment",
        F.col("population_A").alias("sessions_A"), F.col("population_B").alias("sessions_B"),
        "conversions_A", "conversions_B", "z_stat", "p_value",
        adjusted.alias("p_adjusted"), (adjusted < F.lit(alpha)).alias("significant"))


def segment_significance(events: DataFrame, segment_col: str = "brand", alpha: float = 0.05) -> DataFrame:
    """Per segment: session conversion of each arm, z-test and Bonferroni-adjusted p."""
    return segment_significance_test(_session_segment_counts(events, F.col(segment_col)), alpha)


def multiple_test_adjustments(tested: DataFrame, family: list[str], alpha: float) -> DataFrame:
    """Bonferroni and Holm adjusted p-values within each family of tests.

    With m non-NULL p-values in a family and p sorted ascending, Holm's
    step-down value of the j-th is the running maximum of (m - j + 1) p,
    capped at 1; tied p-values get equal values whatever their order. The
    windows span one family, that is one row per segment of a level.
    """
    p = F.col("p_value")
    fam = Window.partitionBy(*family)
    ordered = fam.orderBy(F.asc_nulls_last("p_value"), F.asc_nulls_last("segment"))
    m = F.count(p).over(fam)
    step = (m - F.row_number().over(ordered) + F.lit(1)) * p
    with_step = tested.select("*", m.alias("tests"), step.alias("_holm_step"))
    holm = F.when(p.isNotNull(), F.least(F.lit(1.0), F.max("_holm_step").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    bonf = bonferroni(p, F.col("tests"))
    return (with_step.select("*", bonf.alias("p_bonferroni"), holm.alias("p_holm"))
            .drop("_holm_step")
            .withColumn("significant_bonferroni", F.col("p_bonferroni") < F.lit(alpha))
            .withColumn("significant_holm", F.col("p_holm") < F.lit(alpha)))


def ab_test_segmented(events: DataFrame, segment_col: str = "brand",
                      settings: TestSettings = TestSettings(), config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """The full two-arm test per segment value, for users and sessions, with corrections.

    A unit belongs to every segment it has a row of and converts at most
    once (a purchase of anything counts). Each segment gets the interval,
    minimum detectable effect, z-test and sample-ratio check of the A/B
    test; Bonferroni and Holm adjust the p-values across the segments of
    each level. Counts come from the one-scan per-unit segment rows.
    """
    parts = []
    for level in config.levels:
        label = "users" if level.id_col == config.user_id_col else "user_sessions"
        counts = (segment_conversion(events, level, segment_col, counting="units", config=config)
                  .select(F.lit(level.name).alias("level"), "segment",
                          F.col(level.variant_col).alias("variant"),
                          F.col(label).alias("population"), "conversions"))
        parts.append(counts)
    tested = grouped_two_arm_test(parts[0].unionByName(parts[1]), ["level", "segment"], settings)
    return multiple_test_adjustments(tested, ["level"], settings.alpha)


def with_device(agents: DataFrame, rules: DataFrame, default: str = DEFAULT_DEVICE) -> DataFrame:
    """``agents`` and ``device``: the label of the first rule, by ``rule_no``, whose pattern occurs in ``user_agent``.

    Case is ignored. The ordered rules are one array that Spark computes once as a
    subquery, so any number of them works without a join. ``agents`` should hold
    distinct user agents rather than events.
    """
    usable = rules.where("pattern is not null and rule_no is not null")
    rule = F.struct("rule_no", F.lower("pattern").alias("pattern"), "label")
    ordered = usable.agg(F.array_sort(F.collect_list(rule))).scalar()
    staged = evaluated_once(agents.select("*", F.lower("user_agent").alias("_agent"), ordered.alias("_rules")))
    hits = F.filter("_rules", lambda r: F.contains(F.col("_agent"), r["pattern"]))
    staged = staged.withColumn("_hit", F.try_element_at(hits, F.lit(1)))
    label = F.when(F.col("_hit").isNull(), F.lit(default)).otherwise(F.col("_hit.label"))
    return staged.select(*agents.columns, label.alias("device"))


def derived_segment(events: DataFrame, rules: DataFrame, default: str = DEFAULT_DEVICE) -> DataFrame:
    """Device label and event count per distinct user agent (NULL included)."""
    agents = events.groupBy("user_agent").agg(F.count(F.lit(1)).alias("events"))
    return with_device(agents, rules, default).select("user_agent", "device", "events")


def per_device(pairs: DataFrame, rules: DataFrame, unit: str, flag: str) -> DataFrame:
    """``pairs`` of a ``unit`` and a ``user_agent`` with the agent's label as ``segment``, one row per unit and label.

    Each distinct agent is labelled once. ``flag`` is 1 where any of the unit's rows has it.
    """
    agents = pairs.select("user_agent").distinct()
    labels = with_device(agents, rules).select(F.col("user_agent").alias("_agent"), F.col("device").alias("segment"))
    return (pairs.join(labels, F.col("user_agent").eqNullSafe(F.col("_agent")))
            .groupBy(unit, "segment").agg(F.max(flag).alias(flag)))


def device_conversion_session(events: DataFrame, rules: DataFrame,
                              config: ABConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions, conversions and rate per derived device and session arm."""
    level = config.levels[1]
    conv = FLAG_EVENT[config.conversion_col]
    agents = (events.filter(F.col(level.id_col).isNotNull()).groupBy(level.id_col, "user_agent")
              .agg(F.max(is_event(conv)).alias("_c")))
    pairs = per_device(agents, rules, level.id_col, "_c")
    flagged = pairs.select("*", F.max("_c").over(Window.partitionBy(level.id_col)).alias("_conv"))
    return (flagged.groupBy("segment", config.session_assignment(F.col(level.id_col)).alias(level.variant_col))
            .agg(F.count(F.lit(1)).alias("user_sessions"),
                 F.sum("_conv").cast("long").alias("conversions"))
            .select("segment", level.variant_col, "user_sessions", "conversions",
                    rate(F.col("conversions"), F.col("user_sessions")).alias("conversion_rate")))


def device_ab_test(events: DataFrame, rules: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Session conversion test per derived device, Bonferroni-corrected across devices."""
    agents = (events.filter(F.col("user_session").isNotNull()).groupBy("user_session", "user_agent")
              .agg(F.max(is_event("purchase")).alias("_b")))
    counts = _counts_per_segment(per_device(agents, rules, "user_session", "_b"))
    return (segment_significance_test(counts, alpha)
            .withColumnRenamed("segment", "device"))


# -- reference SQL: what each segment report returns, stated over the raw tables --
SEGMENT_BRIDGE_SQL = "SELECT DISTINCT user_id, user_session, brand, category_code FROM store_events"


def _segment_conversion_sql(unit: str, variant_sql: str, variant: str, segment: str, count_name: str) -> str:
    return f"""
WITH f AS (
  SELECT {unit}, {variant_sql} AS {variant},
         MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
  FROM store_events GROUP BY 1, 2),
b AS ({SEGMENT_BRIDGE_SQL})
SELECT b.{segment} AS segment, f.{variant}, COUNT(DISTINCT f.{unit})::BIGINT AS {count_name},
  SUM(f.purchased)::BIGINT AS conversions,
  SUM(f.purchased)::DOUBLE / COUNT(DISTINCT f.{unit}) AS conversion_rate
FROM f JOIN b ON f.{unit} = b.{unit}
WHERE b.{segment} IS NOT NULL GROUP BY 1, 2"""


SEGMENT_CONVERSION_USER_SQL = _segment_conversion_sql(
    "user_id", USER_VARIANT_SQL, "variant_user", "brand", "users")
SEGMENT_CONVERSION_SESSION_SQL = _segment_conversion_sql(
    "user_session", SESSION_VARIANT_SQL, "variant_session", "brand", "user_sessions")
CATEGORY_CONVERSION_SESSION_SQL = _segment_conversion_sql(
    "user_session", SESSION_VARIANT_SQL, "variant_session", "category_code", "user_sessions")

TOP_SEGMENTS_SQL = f"""
WITH c AS ({SEGMENT_CONVERSION_SESSION_SQL}),
top AS (SELECT segment FROM c GROUP BY segment ORDER BY SUM(user_sessions) DESC, segment LIMIT 8)
SELECT * FROM c WHERE segment IN (SELECT segment FROM top)"""

SEGMENT_PIVOT_SQL = f"""
SELECT segment, MAX(conversion_rate) FILTER (WHERE variant_session = 'A') AS "A",
  MAX(conversion_rate) FILTER (WHERE variant_session = 'B') AS "B"
FROM ({TOP_SEGMENTS_SQL}) t GROUP BY segment"""

BRAND_CONVERSION_USER_UNITS_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, brand FROM store_events WHERE user_id IS NOT NULL AND brand IS NOT NULL),
buyers AS (SELECT DISTINCT user_id AS buyer FROM store_events WHERE event_type = 'purchase' AND user_id IS NOT NULL)
SELECT brand AS segment, {USER_VARIANT_SQL} AS variant_user, COUNT(*)::BIGINT AS users,
  COUNT(buyer)::BIGINT AS conversions, COUNT(buyer)::DOUBLE / COUNT(*) AS conversion_rate
FROM p LEFT JOIN buyers ON p.user_id = buyers.buyer GROUP BY 1, 2"""

SEGMENT_BALANCE_SQL = f"""
WITH c AS (
  SELECT brand AS segment, COUNT(DISTINCT user_id) FILTER (WHERE user_id % 2 = 0) AS a,
         COUNT(DISTINCT user_id) FILTER (WHERE user_id % 2 <> 0) AS b
  FROM store_events WHERE brand IS NOT NULL AND user_id IS NOT NULL GROUP BY brand),
s AS (SELECT segment, a, b, abs(a - b) / NULLIF(sqrt(a + b), 0) AS stat FROM c)
SELECT segment, a::BIGINT AS users_A, b::BIGINT AS users_B, {two_sided_p_sql('stat')} AS srm_p_value,
  {two_sided_p_sql('stat')} < 0.01 AS srm_detected
FROM s"""


def _segment_significance_sql(segment_sql: str, name: str) -> str:
    p = two_sided_p_sql("z")
    return f"""
WITH e AS (SELECT *, {segment_sql} AS seg FROM store_events),
bought AS (SELECT user_session, MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS b
           FROM store_events WHERE user_session IS NOT NULL GROUP BY user_session),
pairs AS (SELECT DISTINCT user_session, seg FROM e WHERE user_session IS NOT NULL AND seg IS NOT NULL),
c AS (
  SELECT seg, COUNT(*) FILTER (WHERE v = 'A') AS nA, COUNT(*) FILTER (WHERE v = 'B') AS nB,
         COALESCE(SUM(b) FILTER (WHERE v = 'A'), 0) AS xA, COALESCE(SUM(b) FILTER (WHERE v = 'B'), 0) AS xB
  FROM (SELECT pairs.*, bought.b, {SESSION_VARIANT_SQL.replace('user_session', 'pairs.user_session')} AS v
        FROM pairs JOIN bought ON pairs.user_session = bought.user_session) j
  GROUP BY seg),
r AS (SELECT *, xA::DOUBLE / NULLIF(nA, 0) AS crA, xB::DOUBLE / NULLIF(nB, 0) AS crB,
             (xA + xB)::DOUBLE / NULLIF(nA + nB, 0) AS q FROM c),
z AS (SELECT *, CASE WHEN crA BETWEEN 0 AND 1 AND crB BETWEEN 0 AND 1
                     THEN (crA - crB) / NULLIF(sqrt(q * (1 - q) * (1.0 / nA + 1.0 / nB)), 0) END AS z FROM r),
p AS (SELECT *, {p} AS p_value FROM z)
SELECT seg AS {name}, nA::BIGINT AS sessions_A, nB::BIGINT AS sessions_B, xA::BIGINT AS conversions_A,
  xB::BIGINT AS conversions_B, z AS z_stat, p_value,
  least(1.0, p_value * COUNT(p_value) OVER ()) AS p_adjusted,
  least(1.0, p_value * COUNT(p_value) OVER ()) < 0.05 AS significant
FROM p"""


SEGMENT_SIGNIFICANCE_SQL = _segment_significance_sql("brand", "segment")

_DEVICE_SQL = """COALESCE((SELECT r.label FROM device_rules r
  WHERE contains(lower(user_agent), lower(r.pattern)) ORDER BY r.rule_no LIMIT 1), 'desktop')"""

DERIVED_SEGMENT_SQL = f"""
SELECT user_agent, {_DEVICE_SQL} AS device, events
FROM (SELECT user_agent, COUNT(*)::BIGINT AS events FROM store_events GROUP BY user_agent) a"""

_AGENT_DEVICE_SQL = f"(SELECT DISTINCT user_agent, {_DEVICE_SQL} AS device FROM store_events)"

DEVICE_CONVERSION_SESSION_SQL = f"""
WITH d AS (
  SELECT DISTINCT e.user_session, m.device FROM store_events e
  JOIN {_AGENT_DEVICE_SQL} m ON e.user_agent IS NOT DISTINCT FROM m.user_agent
  WHERE e.user_session IS NOT NULL),
f AS (SELECT user_session, {SESSION_VARIANT_SQL} AS variant_session,
             MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
      FROM store_events GROUP BY 1, 2)
SELECT d.device AS segment, f.variant_session, COUNT(*)::BIGINT AS user_sessions,
  SUM(f.purchased)::BIGINT AS conversions, SUM(f.purchased)::DOUBLE / COUNT(*) AS conversion_rate
FROM d JOIN f ON d.user_session = f.user_session GROUP BY 1, 2"""

DEVICE_AB_TEST_SQL = _segment_significance_sql(
    "(SELECT m.device FROM " + _AGENT_DEVICE_SQL + " m WHERE m.user_agent IS NOT DISTINCT FROM store_events.user_agent)",
    "device")


def _segmented_counts_sql(unit: str, variant_sql: str, level: str, segment: str) -> str:
    return f"""
SELECT '{level}' AS level, p.seg AS segment,
  COUNT(*) FILTER (WHERE p.v = 'A') AS nA, COUNT(*) FILTER (WHERE p.v = 'B') AS nB,
  COUNT(b.u) FILTER (WHERE p.v = 'A') AS xA, COUNT(b.u) FILTER (WHERE p.v = 'B') AS xB
FROM (SELECT DISTINCT {unit} AS u, {segment} AS seg, {variant_sql} AS v FROM store_events
      WHERE {unit} IS NOT NULL AND {segment} IS NOT NULL) p
LEFT JOIN (SELECT DISTINCT {unit} AS u FROM store_events WHERE event_type = 'purchase') b ON p.u = b.u
GROUP BY 1, 2"""


def _ab_test_segmented_sql(segment: str, alpha: float = 0.05) -> str:
    counts = (f"({_segmented_counts_sql('user_id', USER_VARIANT_SQL, 'users', segment)} UNION ALL "
              f"{_segmented_counts_sql('user_session', SESSION_VARIANT_SQL, 'sessions', segment)}) c")
    stats = two_arm_test_sql(counts, "level, segment", alpha)
    p = two_sided_p_sql("z")
    srm = two_sided_p_sql("srm_stat")
    return f"""
WITH t AS (
  SELECT level, segment, nA::BIGINT AS population_A, nB::BIGINT AS population_B,
    xA::BIGINT AS conversions_A, xB::BIGINT AS conversions_B, crA AS cr_A, crB AS cr_B,
    d AS absolute_uplift, rel AS relative_uplift, ci_low, ci_high, mde,
    abs(d) < mde AS underpowered, z AS z_stat, {p} AS p_value, {p} < alpha AS significant,
    alpha, {srm} < srm_threshold AS srm_detected, {srm} AS srm_p_value
  FROM ({stats}) st),
r AS (SELECT *, COUNT(p_value) OVER (PARTITION BY level) AS tests,
        ROW_NUMBER() OVER (PARTITION BY level ORDER BY p_value NULLS LAST, segment) AS j FROM t),
h AS (SELECT *, MAX((tests - j + 1) * p_value) OVER (PARTITION BY level ORDER BY p_value NULLS LAST, segment
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM r)
SELECT level, segment, population_A, population_B, conversions_A, conversions_B, cr_A, cr_B,
  absolute_uplift, relative_uplift, ci_low, ci_high, mde, underpowered, z_stat, p_value, significant,
  alpha, srm_detected, srm_p_value, tests,
  least(1.0, p_value * tests) AS p_bonferroni,
  CASE WHEN p_value IS NOT NULL THEN least(1.0, running) END AS p_holm,
  least(1.0, p_value * tests) < {alpha!r} AS significant_bonferroni,
  CASE WHEN p_value IS NOT NULL THEN least(1.0, running) END < {alpha!r} AS significant_holm
FROM h"""


# The per-segment test over brands.
AB_TEST_SEGMENTED_SQL = _ab_test_segmented_sql("brand")
