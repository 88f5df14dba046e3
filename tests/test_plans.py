"""Plan properties: pushed filters, pruned columns and no Python in the hot path."""

from __future__ import annotations

import pytest

from funnelspark import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_window_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.ab_test_date_window(spark, small_dir))
    assert "PushedFilters" in plan and "event_time" in plan.split("PushedFilters")[1][:400]


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.ab_test(spark, small_dir))
    assert "ReadSchema: struct<event_time:timestamp_ntz,event_type:string,user_id:bigint,user_session:string>" in plan


@pytest.mark.parametrize("job", [jobs.ab_test, jobs.funnel_daily, jobs.segment_conversion_user,
                                 jobs.export_line_rejects, jobs.derived_segment, jobs.segment_significance,
                                 jobs.weekly_uplift, jobs.events_after_purchase, jobs.experiment_stats])
def test_no_python_udf(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("job", [jobs.sequential_funnel, jobs.sequential_funnel_by_arm, jobs.time_to_purchase,
                                 jobs.ab_test_segmented, jobs.weekly_uplift_units, jobs.load_audit])
def test_added_reports_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_load_audit_combines_copies_before_shuffling(spark, small_dir):
    plan = _plan(jobs.load_audit(spark, small_dir))
    assert "partial_count" in plan and plan.count("ReadSchema") == 1
    assert "ReadSchema: struct<event_time:timestamp_ntz,event_type:string,user_id:bigint,user_session:string,chunk_no:int>" in plan


def test_ordered_funnel_reads_only_time_type_and_unit(spark, small_dir):
    plan = _plan(jobs.sequential_funnel(spark, small_dir))
    for schema in ("struct<event_time:timestamp_ntz,event_type:string,user_id:bigint>",
                   "struct<event_time:timestamp_ntz,event_type:string,user_session:string>"):
        assert f"ReadSchema: {schema}" in plan
    assert "EqualTo(event_type,cart)" in plan


@pytest.mark.parametrize("job", [jobs.revenue_ab_test, jobs.cumulative_uplift])
def test_both_levels_come_from_one_scan(spark, small_dir, job):
    assert _plan(job(spark, small_dir)).count("store_events.parquet") == 1


def test_checks_read_the_stored_models(spark, small_dir):
    assert "store_events.parquet" not in _plan(jobs.quality_suite(spark, small_dir))
