"""Publishing the analysis models as tables and views, in dependency order.

Views are defined by DataFrames and registered as temporary views, so they
last for the session. Tables are written as Parquet folders under a root the
caller chooses and registered as views over what was written, so every
downstream model reads the published table, as a scheduled build would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.config import SESSIONS, USERS
from funnelspark.operators.funnel import conversion_by_arm, funnel_daily, unit_totals
from funnelspark.operators.segments import bridged_conversion, segment_bridge
from funnelspark.functions.arms import session_variant, user_variant


@dataclass(frozen=True)
class Model:
    name: str
    kind: str  # 'table' or 'view'
    build: Callable[[dict[str, DataFrame], DataFrame], DataFrame]


def _staged(_: dict[str, DataFrame], raw: DataFrame) -> DataFrame:
    """Every raw row with both test arms added."""
    return raw.select("*", user_variant(F.col("user_id")).alias("variant_user"),
                      session_variant(F.col("user_session"), strict=True).alias("variant_session"))


# The published models in dependency order: each reads only earlier ones.
MODELS: tuple[Model, ...] = (
    Model("stg_events", "view", _staged),
    Model("int_funnel_flagged", "view", lambda m, raw: funnel_daily(m["stg_events"])),
    Model("fct_funnel_user", "table", lambda m, raw: unit_totals(m["int_funnel_flagged"], USERS)),
    Model("fct_funnel_session", "table", lambda m, raw: unit_totals(m["int_funnel_flagged"], SESSIONS)),
    Model("fct_ab_test_user", "table",
          lambda m, raw: conversion_by_arm(m["fct_funnel_user"], USERS, "users", "user_conversion_rate")),
    Model("fct_ab_test_session", "table",
          lambda m, raw: conversion_by_arm(m["fct_funnel_session"], SESSIONS, "user_sessions", "session_conversion_rate")),
    Model("segments", "view", lambda m, raw: segment_bridge(m["stg_events"])),
    Model("fct_ab_brand_user", "view", lambda m, raw: bridged_conversion(m["segments"], m["fct_funnel_user"], USERS)),
    Model("fct_ab_brand_session", "view", lambda m, raw: bridged_conversion(m["segments"], m["fct_funnel_session"], SESSIONS)),
)

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def build_models(raw: DataFrame) -> dict[str, DataFrame]:
    """All models as lazy DataFrames, without publishing anything."""
    models: dict[str, DataFrame] = {}
    for model in MODELS:
        models[model.name] = model.build(models, raw)
    return models


# Views that are worth storing when many results are drawn from them.
SHARED_VIEWS = ("int_funnel_flagged", "segments")


def published_models(spark: SparkSession, raw: DataFrame, root: str, stored_views: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The models as published under ``root``: tables as written, views over ``raw`` and the tables."""
    models: dict[str, DataFrame] = {}
    for model in MODELS:
        stored = model.kind == "table" or model.name in stored_views
        models[model.name] = spark.read.parquet(f"{root.rstrip('/')}/{model.name}") if stored else model.build(models, raw)
    return models


def materialize_models(spark: SparkSession, raw: DataFrame, root: str, stored_views: Sequence[str] = ()) -> DataFrame:
    """Publish the nine models under ``root`` for this session and report each model's row count.

    Models are built one at a time in dependency order; the first failure
    stops the build. Row counts are one small aggregate job per model.
    ``stored_views`` are written like tables, so that later models read them
    instead of ``raw``. For models that later sessions open by name, see
    :class:`funnelspark.plans.releases.ModelReleases`.
    """
    models: dict[str, DataFrame] = {}
    report = []
    for model in MODELS:
        df = model.build(models, raw)
        if model.kind == "table" or model.name in stored_views:
            path = f"{root.rstrip('/')}/{model.name}"
            df.write.mode("errorifexists").parquet(path)
            df = spark.read.parquet(path)
        df.createOrReplaceTempView(model.name)
        models[model.name] = df
        report.append((model.name, model.kind, int(df.agg(F.count(F.lit(1))).first()[0])))
    return spark.createDataFrame(report, REPORT_SCHEMA)


# -- reference SQL: each model's row count stated over the raw table ----------
MATERIALIZE_MODELS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN user_id % 2 = 0 THEN 'A' ELSE 'B' END AS vu,
    CASE WHEN right(user_session, 1) IN ('0', '2', '4', '6', '8', 'a', 'c', 'e', 'A', 'C', 'E')
         THEN 'A' ELSE 'B' END AS vs
  FROM store_events)
SELECT 'stg_events' AS model, 'view' AS kind, (SELECT COUNT(*) FROM s)::BIGINT AS rows
UNION ALL SELECT 'int_funnel_flagged', 'view',
  (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, user_session, CAST(event_time AS DATE), vu, vs FROM s) x)
UNION ALL SELECT 'fct_funnel_user', 'table', (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, vu FROM s) x)
UNION ALL SELECT 'fct_funnel_session', 'table', (SELECT COUNT(*) FROM (SELECT DISTINCT user_session, vs FROM s) x)
UNION ALL SELECT 'fct_ab_test_user', 'table', (SELECT COUNT(DISTINCT vu) FROM s)
UNION ALL SELECT 'fct_ab_test_session', 'table', (SELECT COUNT(DISTINCT vs) FROM s)
UNION ALL SELECT 'segments', 'view',
  (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, user_session, brand, category_code FROM s) x)
UNION ALL SELECT 'fct_ab_brand_user', 'view',
  (SELECT COUNT(*) FROM (SELECT DISTINCT brand, vu FROM s WHERE brand IS NOT NULL AND user_id IS NOT NULL) x)
UNION ALL SELECT 'fct_ab_brand_session', 'view',
  (SELECT COUNT(*) FROM (SELECT DISTINCT brand, vs FROM s WHERE brand IS NOT NULL AND user_session IS NOT NULL) x)
"""
