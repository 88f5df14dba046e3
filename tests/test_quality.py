"""Each data check catches a fault planted in otherwise clean models."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from events import events, t
from funnelspark.operators import quality
from funnelspark.plans.models import MODELS, build_models, materialize_models
from funnelspark.session import new_work_path


def _clean(spark):
    return events(spark, [(t(1), "view", 2, "s0", "X", "c"), (t(1), "purchase", 2, "s0", "X", "c"),
                          (t(2), "view", 3, "s1", "Y", "d")])


def test_clean_models_pass_all_row_checks(spark):
    result = quality.run_checks(build_models(_clean(spark))).collect()
    assert len(result) == 66
    failing = {(r["model"], r["column"], r["check"]) for r in result if not r["passed"]}
    # Each brand appears in one bridge tuple, so even the bridge's brand check passes.
    assert failing == set()


def test_planted_faults_are_counted(spark):
    faulty = _clean(spark).unionByName(events(spark, [
        (t(3), "view", None, "s2", "X", "c"),      # NULL user
        (t(3), "view", 4, None, None, None),       # NULL session, brand and category
        (t(3), "view", 5, "s3", "X", "e"),         # brand X in a second bridge tuple
    ]))
    got = {(r["model"], r["column"], r["check"]): r["failures"]
           for r in quality.run_checks(build_models(faulty)).collect()}
    assert got[("fct_funnel_user", "user_id", "not_null")] == 1
    assert got[("fct_funnel_session", "user_session", "not_null")] == 1
    assert got[("segments", "brand", "unique")] == 1
    assert got[("segments", "brand", "not_null")] == 1
    assert got[("int_funnel_flagged", "user_id", "not_null")] == 1


def test_expression_checks_count_false_and_pass_null(spark):
    df = spark.createDataFrame([("A", 1), ("C", 2), (None, 0), ("B", None)], "variant_user string, viewed int")
    got = {r["check"]: r["failures"] for r in quality.check_expression(
        df, (("arm", "variant_user in ('A', 'B')"), ("flag", "viewed in (0, 1)"))).collect()}
    assert got == {"arm": 1, "flag": 1}


def test_publishing_creates_tables_and_views(spark):
    root = new_work_path(spark, f"test-models-{uuid.uuid4().hex[:6]}")
    report = {r["model"]: (r["kind"], r["rows"]) for r in materialize_models(spark, _clean(spark), root).collect()}
    assert list(report) == [m.name for m in MODELS]
    assert report["stg_events"] == ("view", 3) and report["fct_funnel_user"] == ("table", 2)
    assert spark.table("fct_ab_brand_session").count() == report["fct_ab_brand_session"][1]
    assert spark.read.parquet(f"{root}/fct_funnel_session").agg(F.count("*")).first()[0] == 2
