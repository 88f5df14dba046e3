"""Later loads, time zones, folder tables, undefined arms, odd CSV lines and published models."""

from __future__ import annotations

import hashlib
import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from funnelspark import jobs
from funnelspark.functions.stats import normal_quantile
from funnelspark.operators import experiment
from funnelspark.operators.experiment import experiment_stats
from funnelspark.operators.quality import DECLARED_CHECKS, run_checks
from funnelspark.plans.models import materialize_models, published_models
from funnelspark.plans import run
from funnelspark.plans.run import ingest_csv_files
from funnelspark.session import new_work_path
from funnelspark.sinks.files import STAGED_SCHEMA, clustered_write, lookup_session
from funnelspark.operators.staging import stage_events
from funnelspark.sources.tables import export_lines, store_events


def test_loads_and_lookups_do_not_depend_on_the_time_zone(small_dir):
    code = textwrap.dedent("""
        import datetime as dt, sys
        from funnelspark import jobs
        from funnelspark.operators.staging import stage_events
        from funnelspark.session import local_session, new_work_path
        from funnelspark.sinks.files import clustered_write, lookup_events
        from funnelspark.sources.tables import export_lines, store_events
        spark = local_session(2, 2)
        path = new_work_path(spark, "clustered")
        clustered_write(stage_events(store_events(spark, sys.argv[1])), path)
        found = lookup_events(spark, path, "view", dt.datetime(2025, 10, 10), dt.datetime(2025, 10, 11))
        print("COUNTS", jobs.incremental_load(spark, sys.argv[1]).count(), found.count())
    """)
    counts = {zone: subprocess.run([sys.executable, "-c", code, small_dir], text=True, capture_output=True, check=True,
                                   env=os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join(sys.path)}
                                   ).stdout.rpartition("COUNTS")[2].split()
              for zone in ("UTC", "America/Los_Angeles")}
    assert counts["UTC"] == counts["America/Los_Angeles"] and int(counts["UTC"][1]) > 0


@pytest.mark.parametrize("name", ["stream_daily_events", "stream_dedup_events", "stream_funnel_session",
                                  "stream_experiment_counts", "stream_ingest_exports"])
def test_streams_read_tables_of_several_files(spark, small_dir, tmp_path, name):
    for table in ("store_events", "export_lines"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    job = getattr(jobs, name)
    found, want = job(spark, str(tmp_path)), job(spark, small_dir)
    assert found.count() > 0
    if name == "stream_ingest_exports":
        assert found.count() == want.count()
    else:
        assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_detectable_effect_needs_only_the_control(spark):
    rows = [(1, "users", "A", 200, 50), (1, "users", "B", 0, 0), (2, "users", "A", 200, 50), (2, "users", "B", 10, None),
            (3, "users", "A", 200, 50), (3, "users", "B", 10, 11)]
    found = {r.experiment_id: r for r in experiment_stats(spark.createDataFrame(
        rows, "experiment_id long, level string, variant string, population long, conversions long")).collect()}
    want = (normal_quantile(0.975) + normal_quantile(0.8)) * (2 * 0.25 * 0.75 / 200) ** 0.5
    assert found[1].mde == pytest.approx(want) and found[2].mde == pytest.approx(want)
    assert found[3].mde is None and found[1].z_stat is None and found[1].underpowered is None


def test_csv_ingestion_goes_on_with_its_own_folders(spark, tmp_path):
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
    line = "2025-10-0{} 00:00:00 UTC,view,1,2,a.b,c,1.5,{},s\n"
    os.makedirs(tmp_path / "in")
    (tmp_path / "in" / "a.csv").write_text(header + line.format(1, 1) + "broken\n")
    first = ingest_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "aside"))
    assert first.table().count() == 1
    (tmp_path / "in" / "b.csv").write_text(header + line.format(2, 2) + line.format(1, 1))
    again = ingest_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "aside"))
    assert again.table().count() == 2
    assert spark.read.parquet(str(tmp_path / "aside" / "rejects")).count() == 1


def test_checks_see_a_fault_in_a_published_table(spark, small_dir, tmp_path):
    raw = store_events(spark, small_dir)
    materialize_models(spark, raw, str(tmp_path))
    table = f"{tmp_path}/fct_funnel_user"
    before = run_checks(published_models(spark, raw, str(tmp_path)), DECLARED_CHECKS).filter("not passed").count()
    spark.read.parquet(table).limit(1).write.mode("append").parquet(table)
    after = run_checks(published_models(spark, raw, str(tmp_path)), DECLARED_CHECKS).filter("not passed").count()
    assert after > before


def test_export_load_audit_adds_up(spark, small_dir):
    rows = jobs.export_load_audit(spark, small_dir).collect()
    total = 0
    for r in rows:
        total += r.inserted
        assert r.total == total and r.inserted <= r.data_lines - r.rejected
    assert total == jobs.ingest_exports(spark, small_dir).count() > 0


def test_end_to_end_run_reports_every_stage(spark, small_dir):
    rows = jobs.end_to_end_run(spark, small_dir).collect()
    assert {r.stage for r in rows} == {"ingest", "models", "checks", "ab_test"}
    assert {r.item for r in rows if r.stage == "ab_test"} == {"users", "sessions"}
    assert next(r.rows for r in rows if r.stage == "checks") == len(DECLARED_CHECKS)


def test_estimated_daily_users_lie_near_the_exact_counts(spark, small_dir):
    events = store_events(spark, small_dir)
    exact = {r[0]: r[1] for r in events.groupBy(F.to_date("event_time")).agg(F.count_distinct("user_id")).collect()}
    found = [tuple(r)[:2] for r in jobs.approx_daily_users(spark, small_dir).collect()]
    assert {day for day, _ in found} == set(exact)
    assert all(abs(n - exact[day]) <= max(2, 0.05 * exact[day]) for day, n in found)


def test_estimated_session_lengths_have_ranks_near_the_quantiles(spark, small_dir):
    found = jobs.approx_session_length_quantiles(spark, small_dir)
    events = store_events(spark, small_dir).filter("user_session is not null")
    lengths = stage_events(events).groupBy("variant_session", "user_session").count().toPandas()
    value_columns = [c for c in found.columns if c != "variant_session" and found.schema[c].dataType.simpleString() != "string"]
    for row in found.collect():
        own = lengths[lengths.variant_session == row.variant_session]["count"]
        for column, q in ((c, 0.5 if "median" in c or "50" in c else 0.9) for c in value_columns
                          if any(k in c for k in ("median", "p50", "p90", "90"))):
            low, high = (own < row[column]).mean(), (own <= row[column]).mean()
            assert low - 0.01 <= q <= high + 0.01


def test_a_stopped_run_goes_on_where_it_ended(spark, small_dir, monkeypatch):
    lines, root = export_lines(spark, small_dir), new_work_path(spark, "stopped")
    stages = []
    while stage := next(run.run_stages(spark.newSession(), lines, root), None):
        stages.append(stage)
        if stage == "models":  # a failure half-way through the checks
            with monkeypatch.context() as broken:
                broken.setattr(run, "run_checks", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    next(run.run_stages(spark, lines, root))
    files = jobs.export_load_audit(spark, small_dir).filter("inserted > 0").count()
    assert stages == ["rejects", *["load"] * files, "models", "checks", "ab_test"]
    once = {r.level: r for r in experiment.ab_test(jobs.ingest_exports(spark, small_dir)).collect()}
    found = run.RecordedRun(spark, root).read("ab_test").collect()
    assert {r.level: (r.population_A, r.conversions_B, r.z_stat) for r in found} == {
        k: (r.population_A, r.conversions_B, r.z_stat) for k, r in once.items()}
    # Another run in the same folder adds nothing and reports the same.
    first = run.end_to_end_run(spark, lines, root)
    assert sorted(map(str, first.collect())) == sorted(map(str, run.end_to_end_run(spark, lines, root).collect()))
    assert not list(run.run_stages(spark, lines, root))


def test_session_lookups_skip_row_groups(spark, tmp_path):
    # So many different ids that no dictionary can hold them.
    events = spark.range(60_000).select(
        F.lit("view").alias("event_type"), F.md5(F.col("id").cast("string")).alias("user_session"),
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in STAGED_SCHEMA if f.name not in ("event_type", "user_session")))
    clustered_write(events, f"{tmp_path}/events", partitions=1)
    session = hashlib.md5(b"59").hexdigest()
    assert lookup_session(spark, f"{tmp_path}/events", session).count() == 1

    def rows_read(session: str) -> int:
        found = lookup_session(spark, f"{tmp_path}/events", session).select("event_time")
        found._jdf.queryExecution().toRdd().count()
        return found._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        unknown = hashlib.md5(b"unknown").hexdigest()
        assert rows_read(session) > 0 and rows_read(unknown) == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
