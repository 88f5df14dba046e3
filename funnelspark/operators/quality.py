"""Data-quality checks over the built models, reported as rows.

Checks never stop a job: each reports its number of failing rows (or, for
uniqueness, failing values), and ``passed`` is failures = 0. All not-NULL
and expression checks of one model share one aggregate pass; uniqueness
checks are one grouped count each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared check: model, column, kind and, for expressions, the predicate."""

    model: str
    column: str
    kind: str  # 'not_null', 'unique' or 'expression'
    predicate: str | None = None

    @property
    def name(self) -> str:
        return self.kind if self.predicate is None else f"expression: {self.predicate}"


def _declare(model: str, spec: list[tuple[str, list[str]]]) -> list[Check]:
    out = []
    for column, kinds in spec:
        for kind in kinds:
            if kind in ("not_null", "unique"):
                out.append(Check(model, column, kind))
            else:
                out.append(Check(model, column, "expression", kind))
    return out


_ARM_USER = "variant_user in ('A', 'B')"
_ARM_SESSION = "variant_session in ('A', 'B')"


def _flag(c: str) -> str:
    return f"{c} in (1, 0)"


def _unit_rate(c: str) -> str:
    return f"{c} between 0 and 1"


# The declared checks of the published models: 66 in all.
DECLARED_CHECKS: tuple[Check, ...] = tuple(
    _declare("fct_funnel_user", [
        ("user_id", ["unique", "not_null"]),
        ("variant_user", ["not_null", _ARM_USER]),
        ("viewed", ["not_null", _flag("viewed")]),
        ("added_to_cart", ["not_null", _flag("added_to_cart")]),
        ("purchased", ["not_null", _flag("purchased")]),
        ("total_events", ["not_null"]),
    ])
    + _declare("fct_funnel_session", [
        ("user_session", ["unique", "not_null"]),
        ("variant_session", ["not_null", _ARM_SESSION]),
        ("viewed", ["not_null", _flag("viewed")]),
        ("added_to_cart", ["not_null", _flag("added_to_cart")]),
        ("purchased", ["not_null", _flag("purchased")]),
        ("total_events", ["not_null"]),
    ])
    + _declare("fct_ab_test_user", [
        ("variant_user", ["not_null", _ARM_USER]),
        ("users", ["not_null"]),
        ("conversions", ["not_null"]),
        ("user_conversion_rate", ["not_null", _unit_rate("user_conversion_rate")]),
        ("view_conversion_rate", ["not_null", _unit_rate("view_conversion_rate")]),
    ])
    + _declare("fct_ab_test_session", [
        ("variant_session", ["not_null", _ARM_SESSION]),
        ("user_sessions", ["not_null"]),
        ("conversions", ["not_null"]),
        ("session_conversion_rate", ["not_null", _unit_rate("session_conversion_rate")]),
        ("view_conversion_rate", ["not_null", _unit_rate("view_conversion_rate")]),
    ])
    + _declare("fct_ab_brand_user", [
        ("segment", ["not_null"]),
        ("variant_user", ["not_null", _ARM_USER]),
        ("users", ["not_null"]),
        ("conversions", ["not_null"]),
        ("conversion_rate", ["not_null", _unit_rate("conversion_rate")]),
    ])
    + _declare("fct_ab_brand_session", [
        ("segment", ["not_null"]),
        ("variant_session", ["not_null", _ARM_SESSION]),
        ("user_sessions", ["not_null"]),
        ("conversions", ["not_null"]),
        ("conversion_rate", ["not_null", _unit_rate("conversion_rate")]),
    ])
    + _declare("segments", [
        ("user_id", ["not_null"]),
        ("user_session", ["not_null"]),
        ("brand", ["not_null", "unique"]),
        ("category_code", ["not_null"]),
    ])
    + _declare("int_funnel_flagged", [
        ("user_id", ["not_null"]),
        ("user_session", ["not_null"]),
        ("event_date", ["not_null"]),
        ("variant_user", ["not_null", _ARM_USER]),
        ("variant_session", ["not_null", _ARM_SESSION]),
        ("purchased", ["not_null", "purchased in (0, 1)"]),
    ])
)

RESULT_COLUMNS = ("model", "column", "check", "failures", "passed")


def _failure_count(check: Check) -> Column:
    if check.kind == "not_null":
        return F.count_if(F.col(check.column).isNull())
    # A NULL predicate passes, as only a false one is counted.
    return F.count_if(~F.expr(check.predicate))


def _row_checks(model: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """Not-NULL and expression checks of one model in a single aggregate pass."""
    aggs = [_failure_count(c).cast("long").alias(f"c{i}") for i, c in enumerate(checks)]
    packed = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c.column).alias("column"),
                              F.lit(c.name).alias("check"), F.col(f"c{i}").alias("failures"))
                     for i, c in enumerate(checks)])
    return packed.select(F.lit(model).alias("model"), F.inline(rows))


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values found in more than one row."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).cast("long").alias("failures")))


def run_checks(models: dict[str, DataFrame], checks: tuple[Check, ...] = DECLARED_CHECKS) -> DataFrame:
    """Run declared checks over named models; one result row per check, in order."""
    parts = []
    order = {c: i for i, c in enumerate(checks)}
    for model in dict.fromkeys(c.model for c in checks):
        mine = [c for c in checks if c.model == model]
        row_checks = [c for c in mine if c.kind != "unique"]
        if row_checks:
            part = _row_checks(model, models[model], row_checks)
            idx = F.element_at(F.array(*[F.lit(order[c]) for c in row_checks]), F.col("ordinal") + 1)
            parts.append(part.select(idx.alias("ordinal"), "model", "column", "check", "failures"))
        for c in mine:
            if c.kind == "unique":
                parts.append(unique_failures(models[model], c.column).select(
                    F.lit(order[c]).alias("ordinal"), F.lit(model).alias("model"),
                    F.lit(c.column).alias("column"), F.lit("unique").alias("check"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.orderBy("ordinal")
            .select("model", "column", "check", "failures", (F.col("failures") == 0).alias("passed")))


def check_not_null(df: DataFrame) -> DataFrame:
    """NULL count of every column, in table order, from one aggregate pass."""
    checks = [Check("table", c, "not_null") for c in df.columns]
    return (_row_checks("table", df, checks).orderBy("ordinal")
            .select("column", "failures", (F.col("failures") == 0).alias("passed")))


def check_unique(models: dict[str, DataFrame], targets: list[tuple[str, str]]) -> DataFrame:
    """Uniqueness of ``(model, column)`` pairs: failing values per pair."""
    parts = [unique_failures(models[m], c).select(F.lit(m).alias("model"), F.lit(c).alias("column"),
                                                  "failures")
             for m, c in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column", "failures", (F.col("failures") == 0).alias("passed"))


# Checks of delivered daily flags: name and predicate (a NULL value passes).
DAILY_FLAG_CHECKS = (
    ("variant_user_in_ab", "variant_user in ('A', 'B')"),
    ("variant_session_in_ab", "variant_session in ('A', 'B')"),
    ("viewed_01", "viewed in (0, 1)"),
    ("added_to_cart_01", "added_to_cart in (0, 1)"),
    ("purchased_01", "purchased in (0, 1)"),
    ("total_events_positive", "total_events >= 1"),
)


def check_expression(df: DataFrame, checks: tuple[tuple[str, str], ...] = DAILY_FLAG_CHECKS) -> DataFrame:
    """Rows failing each named predicate, all checks in one aggregate pass."""
    packed = df.agg(*[F.count_if(~F.expr(pred)).cast("long").alias(f"c{i}")
                      for i, (_, pred) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("failures"))
                     for i, (name, _) in enumerate(checks)])
    return (packed.select(F.inline(rows))
            .select("check", "failures", (F.col("failures") == 0).alias("passed")))


# -- reference SQL: what each check returns, stated over the raw tables -------
_RAW_COLUMNS = ("event_time", "event_type", "product_id", "category_id", "category_code", "brand",
                "price", "user_id", "user_session", "user_agent", "chunk_no")

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS ordinal, '{c}' AS \"column\", COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS failures"
    f" FROM store_events" for i, c in enumerate(_RAW_COLUMNS))
CHECK_NOT_NULL_SQL = (f"SELECT \"column\", failures, failures = 0 AS passed FROM ({CHECK_NOT_NULL_SQL}) c"
                      " ORDER BY ordinal")

CHECK_UNIQUE_SQL = """
WITH u AS (SELECT DISTINCT user_id, CASE WHEN user_id % 2 = 0 THEN 'A' ELSE 'B' END AS v FROM store_events),
s AS (SELECT DISTINCT user_session, CASE WHEN right(user_session, 1) IN
        ('0', '2', '4', '6', '8', 'a', 'c', 'e', 'A', 'C', 'E') THEN 'A' ELSE 'B' END AS v FROM store_events),
b AS (SELECT DISTINCT user_id, user_session, brand, category_code FROM store_events),
r AS (
  SELECT 'fct_funnel_user' AS model, 'user_id' AS "column",
    (SELECT COUNT(*) FROM (SELECT user_id FROM u WHERE user_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) x) AS failures
  UNION ALL
  SELECT 'fct_funnel_session', 'user_session',
    (SELECT COUNT(*) FROM (SELECT user_session FROM s WHERE user_session IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) x)
  UNION ALL
  SELECT 'segments', 'brand',
    (SELECT COUNT(*) FROM (SELECT brand FROM b WHERE brand IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) x))
SELECT model, "column", failures::BIGINT AS failures, failures = 0 AS passed FROM r"""

CHECK_EXPRESSION_SQL = """
WITH c AS (
  SELECT 'variant_user_in_ab' AS "check",
         COUNT(*) FILTER (WHERE NOT (variant_user IN ('A', 'B'))) AS failures FROM daily_flags
  UNION ALL SELECT 'variant_session_in_ab', COUNT(*) FILTER (WHERE NOT (variant_session IN ('A', 'B'))) FROM daily_flags
  UNION ALL SELECT 'viewed_01', COUNT(*) FILTER (WHERE NOT (viewed IN (0, 1))) FROM daily_flags
  UNION ALL SELECT 'added_to_cart_01', COUNT(*) FILTER (WHERE NOT (added_to_cart IN (0, 1))) FROM daily_flags
  UNION ALL SELECT 'purchased_01', COUNT(*) FILTER (WHERE NOT (purchased IN (0, 1))) FROM daily_flags
  UNION ALL SELECT 'total_events_positive', COUNT(*) FILTER (WHERE NOT (total_events >= 1)) FROM daily_flags)
SELECT "check", failures::BIGINT AS failures, failures = 0 AS passed FROM c"""
