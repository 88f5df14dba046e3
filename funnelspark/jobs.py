"""Runnable jobs: each reads the input tables from a folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet dataset per input table (``store_events.parquet`` and so on), and
returns a DataFrame. Jobs that load, publish or export write under the
shared folder named by ``spark.checkpoint.dir`` (see
:func:`funnelspark.session.new_work_path`), each run in a fresh sub-folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.config import SESSIONS, USERS, ABConfig
from funnelspark.functions.stats import TestSettings
from funnelspark.operators import (
    balance, carts, engagement, experiment, exposure, funnel, metrics, monitoring, quality, revenue, segments,
)
from funnelspark.operators import staging as staging_ops
from funnelspark.operators.staging import stage_events as _stage
from funnelspark.plans import models as model_plans
from funnelspark.plans import refresh, releases
from funnelspark.plans import run as run_plans
from funnelspark.plans.loading import IDEMPOTENT, IncrementalLoader, first_load_audit, newest_chunk_rows
from funnelspark.session import new_work_path
from funnelspark.sinks import chunks, files, jdbc
from funnelspark.sources import exports, tables
from funnelspark.streaming import events as stream_events
from funnelspark.streaming import exports as stream_exports

# Parameters of the reports.
DATE_WINDOW = ("2025-10-15", "2025-11-14")
CHUNK_COL = "chunk_no"
SAMPLE_ROWS = 10
FILE_ROWS = 500


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.store_events(spark, data_dir)


# -- dashboard ---------------------------------------------------------------
def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_events(_events(spark, data_dir))


def daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_events(_events(spark, data_dir))


def event_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.event_conversion(_events(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.event_type_counts(_events(spark, data_dir))


def daily_event_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_event_conversion(_events(spark, data_dir))


def variant_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.variant_series(_events(spark, data_dir))


def top_brands_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_brands_by_events(_events(spark, data_dir))


def top_brands_by_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_brands_by_purchases(_events(spark, data_dir))


def tracking_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.tracking_consistency(_events(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_daily_users(_events(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_session_length_quantiles(_events(spark, data_dir))


# -- funnels -----------------------------------------------------------------
def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(_events(spark, data_dir))


def funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_daily(_events(spark, data_dir))


def funnel_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_user(_events(spark, data_dir))


def funnel_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_session(_events(spark, data_dir))


def sequential_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel steps reached in order (view, then cart, then purchase) per level."""
    return funnel.sequential_funnel(_events(spark, data_dir))


def sequential_funnel_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered funnel per test arm with a z-test of the arms' shares at each step."""
    return funnel.sequential_funnel_by_arm(_events(spark, data_dir))


def sequential_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered funnel per day, level and arm, each day's rows ordered on their own."""
    return funnel.sequential_funnel_daily(_events(spark, data_dir))


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_steps(_events(spark, data_dir))


def funnel_steps_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_steps_by_arm(_events(spark, data_dir))


def conversion_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.conversion_user(_events(spark, data_dir))


def conversion_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.conversion_session(_events(spark, data_dir))


def variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.variant_counts(_events(spark, data_dir))


# -- experiment --------------------------------------------------------------
def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: B against A at user and session level, alpha 0.05."""
    return experiment.ab_test(_events(spark, data_dir))


def ab_test_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_test(_events(spark, data_dir), date_from=DATE_WINDOW[0], date_to=DATE_WINDOW[1])


def ab_test_from_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_test_groups(tables.daily_flags(spark, data_dir))


def ab_test_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_test(_events(spark, data_dir), counting="units")


def ab_test_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_test(_events(spark, data_dir), TestSettings(alpha=0.01),
                              config=ABConfig(conversion_col="added_to_cart"))


def ab_test_unit_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.unit_grain_test(_events(spark, data_dir), alpha=0.01)


def ab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_summary(_events(spark, data_dir))


def experiment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.experiment_stats(tables.arm_counts(spark, data_dir))


def power_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.power_analysis(tables.arm_counts(spark, data_dir))


def required_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.required_sample_size(tables.arm_counts(spark, data_dir))


def weekly_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.weekly_uplift(_events(spark, data_dir))


def weekly_uplift_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly test with each user or session converting at most once per week."""
    return monitoring.weekly_uplift(_events(spark, data_dir), counting="units")


def cumulative_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.cumulative_uplift(_events(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.layer_reconciliation(_events(spark, data_dir))


# -- engagement --------------------------------------------------------------
def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.first_purchase(_events(spark, data_dir))


def events_after_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.events_after_purchase(_events(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level and arm: mean and exact median and 90th percentile of seconds to first purchase."""
    return engagement.time_to_purchase(_events(spark, data_dir))


def reengagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.reengagement(_events(spark, data_dir))


def multi_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.multi_event_users(_events(spark, data_dir))


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many first-time buyers return and buy again, by week of first purchase, arm and week since."""
    return engagement.buyer_retention(_events(spark, data_dir))


# -- segments ----------------------------------------------------------------
def segment_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_bridge(_events(spark, data_dir))


def segment_conversion_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_conversion(_events(spark, data_dir), USERS, "brand")


def segment_conversion_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_conversion(_events(spark, data_dir), SESSIONS, "brand")


def category_conversion_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_conversion(_events(spark, data_dir), SESSIONS, "category_code")


def brand_conversion_user_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.brand_conversion_user_units(_events(spark, data_dir))


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.top_segments(segments.segment_conversion(_events(spark, data_dir), SESSIONS, "brand"))


def segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_pivot(segments.segment_conversion(_events(spark, data_dir), SESSIONS, "brand"))


def segment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_balance(_events(spark, data_dir))


def segment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_significance(_events(spark, data_dir))


def ab_test_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full A/B test per brand for users and sessions, Bonferroni- and Holm-adjusted."""
    return segments.ab_test_segmented(_events(spark, data_dir), "brand")


def derived_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.derived_segment(_events(spark, data_dir), tables.device_rules(spark, data_dir))


def device_conversion_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.device_conversion_session(_events(spark, data_dir), tables.device_rules(spark, data_dir))


def device_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.device_ab_test(_events(spark, data_dir), tables.device_rules(spark, data_dir))


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far product mix, price level and devices differ between the arms."""
    return balance.covariate_balance(_events(spark, data_dir), tables.device_rules(spark, data_dir))


# -- data quality ------------------------------------------------------------
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_events(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    models = {"fct_funnel_user": funnel.funnel_user(ev), "fct_funnel_session": funnel.funnel_session(ev),
              "segments": segments.segment_bridge(ev)}
    return quality.check_unique(models, [("fct_funnel_user", "user_id"),
                                         ("fct_funnel_session", "user_session"), ("segments", "brand")])


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_expression(tables.daily_flags(spark, data_dir))


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared checks on the published models, which are built once and then read by all checks."""
    events, root = _events(spark, data_dir), new_work_path(spark, "checked-models")
    model_plans.materialize_models(spark, events, root, model_plans.SHARED_VIEWS)
    return quality.run_checks(model_plans.published_models(spark, events, root, model_plans.SHARED_VIEWS))


# -- loading -----------------------------------------------------------------
def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_chunk_rows(_events(spark, data_dir), CHUNK_COL)


def _chunk_loader(spark: SparkSession, name: str, rule=None) -> IncrementalLoader:
    path = new_work_path(spark, name)
    if rule is None:
        return IncrementalLoader(spark, path, tables.STORE_EVENTS_SCHEMA)
    return IncrementalLoader(spark, path, tables.STORE_EVENTS_SCHEMA, rule)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    loader = _chunk_loader(spark, "incremental_load")
    loader.load(_events(spark, data_dir), CHUNK_COL, stage_input=False)
    return loader.table()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted per chunk of an in-order load, from each key's first chunk in one pass."""
    audit = first_load_audit(_events(spark, data_dir), CHUNK_COL)
    return audit.select(F.col(CHUNK_COL).cast("int").alias("chunk_no"), "inserted", "total")


def reload_all_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    loader = _chunk_loader(spark, "reload_all_chunks")
    ev = _events(spark, data_dir)
    loader.load(ev, CHUNK_COL, run="first", stage_input=False)
    loader.load(ev, CHUNK_COL, run="rerun", stage_input=False)
    return loader.table()


def idempotent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    loader = _chunk_loader(spark, "idempotent_load", IDEMPOTENT)
    ev = _events(spark, data_dir)
    loader.load(ev, CHUNK_COL, run="first", stage_input=False)
    loader.load(ev, CHUNK_COL, run="rerun", stage_input=False)
    return loader.table()


def sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rows by user and time, saved once as a sample table."""
    return staging_ops.save_sample(_events(spark, data_dir), new_work_path(spark, "sample_events"), SAMPLE_ROWS)


def materialize_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_plans.materialize_models(spark, _events(spark, data_dir),
                                          new_work_path(spark, "models"))


def _new_database(spark: SparkSession, name: str) -> tuple[str, str]:
    """The name and folder of a catalog database that no other run uses."""
    folder = new_work_path(spark, name)
    return folder.rsplit("/", 1)[-1].replace("-", "_"), folder


def refresh_daily_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds delivery after delivery to a catalog's event table and returns the daily flags it keeps up to date."""
    events = _events(spark, data_dir)
    name, folder = _new_database(spark, "daily_flags")
    for delivery in refresh.delivery_numbers(events):
        refresh.FlagRefresh(spark, name, folder).run(refresh.delivered_rows(events, delivery), delivery)
    return refresh.FlagRefresh(spark, name, folder).flags()


def publish_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes all models after every delivery and returns the test results of all releases."""
    events = _events(spark, data_dir)
    name, folder = _new_database(spark, "releases")
    for delivery in refresh.delivery_numbers(events):
        releases.ModelReleases(spark, name, folder).publish(refresh.delivered_rows(events, delivery), delivery)
    return releases.ModelReleases(spark, name, folder).test_results()


# -- exports -----------------------------------------------------------------
def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.rejected_lines(tables.export_lines(spark, data_dir))


def typed_csv_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts each CSV export into numbered, typed Parquet chunks and reports where a column's type departs."""
    return chunks.write_typed_chunks(spark, tables.export_lines(spark, data_dir), new_work_path(spark, "typed-chunks"))


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converts each CSV export to numbered Parquet files of at most 500 rows and lists them."""
    path = new_work_path(spark, "csv-to-parquet")
    chunks.write_typed_chunks(spark, tables.export_lines(spark, data_dir), path, FILE_ROWS)
    return chunks.written_chunks(spark, path)


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    loader = run_plans.ingest_exports(spark, tables.export_lines(spark, data_dir),
                                      new_work_path(spark, "ingest_exports"))
    return loader.table()


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_plans.export_load_audit(spark, tables.export_lines(spark, data_dir),
                                       new_work_path(spark, "export_load_audit"))


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_plans.end_to_end_run(spark, tables.export_lines(spark, data_dir),
                                    new_work_path(spark, "end_to_end_run"))


def restarted_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over the exports, stopped after every stage and started again; returns its A/B test."""
    lines, root = tables.export_lines(spark, data_dir), new_work_path(spark, "restarted_run")
    while next(run_plans.run_stages(spark, lines, root), None):
        pass
    return run_plans.RecordedRun(spark, root).read("ab_test").select(
        "level", "population_A", "population_B", "conversions_A", "conversions_B", "z_stat", "p_value")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.export_csv(_stage(_events(spark, data_dir)), new_work_path(spark, "export_csv"))


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.clustered_write(_stage(_events(spark, data_dir)), new_work_path(spark, "clustered"))


def export_serving_table(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Load the serving table; by default into an in-process database of this run."""
    if url is None:
        name = new_work_path(spark, "serving").rsplit("/", 1)[-1].replace("-", "_")
        url = f"jdbc:derby:memory:{name};create=true"
    return jdbc.export_serving_table(_stage(_events(spark, data_dir)), url)


# -- shoppers and experiments ---------------------------------------------------
def open_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items each shopper left in the cart, to follow up on."""
    return carts.open_cart_items(_events(spark, data_dir))


def revenue_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether arm B earns more per user and per session."""
    return revenue.revenue_ab_test(_events(spark, data_dir))


def _judged_assignments(spark: SparkSession, data_dir: str, experiments: DataFrame) -> DataFrame:
    path = new_work_path(spark, "assignments")
    exposure.judged_assignments(tables.read_table(spark, data_dir, "assignments"), experiments).withColumn(
        "counts", F.col("reason").isNull()).write.partitionBy("counts").parquet(path)
    return spark.read.parquet(path).drop("counts")


def exposure_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test of every logged experiment; assignments that don't count are set aside with their reason."""
    experiments = tables.read_table(spark, data_dir, "experiments")
    return exposure.exposure_ab_test(_judged_assignments(spark, data_dir, experiments), experiments, _events(spark, data_dir))


def adjusted_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged experiment's uplift, sharpened by how active its users were before exposure."""
    experiments = tables.read_table(spark, data_dir, "experiments")
    return exposure.adjusted_uplift(_judged_assignments(spark, data_dir, experiments), experiments, _events(spark, data_dir))


# -- streams -----------------------------------------------------------------
def _run_stream(spark: SparkSession, name: str, stream: DataFrame | stream_events.RunningTotals) -> str:
    sink = new_work_path(spark, f"{name}-sink")
    query = stream_events.run_update_stream(stream, sink, new_work_path(spark, f"{name}-checkpoint"))
    query.awaitTermination()
    return sink


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    files = stream_events.table_files(f"{data_dir}/store_events.parquet")
    return stream_events.read_event_stream(spark, files, tables.STORE_EVENTS_SCHEMA)


def stream_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = _run_stream(spark, "stream_daily_events",
                       stream_events.daily_counts_stream(_event_stream(spark, data_dir)))
    return stream_events.daily_counts_result(spark, sink)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = _run_stream(spark, "stream_dedup_events", stream_events.dedup_stream(_event_stream(spark, data_dir)))
    return stream_events.dedup_result(spark, sink, tables.STORE_EVENTS_SCHEMA)


def stream_funnel_session(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = _run_stream(spark, "stream_funnel_session",
                       stream_events.session_funnel_stream(_event_stream(spark, data_dir)))
    return stream_events.session_funnel_result(spark, sink)


def stream_experiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = _run_stream(spark, "stream_experiment_counts",
                       stream_events.daily_groups_stream(_event_stream(spark, data_dir)))
    return stream_events.experiment_counts_result(spark, sink)


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = stream_exports.read_line_stream(
        spark, stream_events.table_files(f"{data_dir}/export_lines.parquet"))
    sink = new_work_path(spark, "stream_ingest_exports-sink")
    query = stream_exports.start_export_ingest(lines, sink, new_work_path(spark, "stream_ingest_exports-checkpoint"))
    query.awaitTermination()
    return stream_exports.ingested_rows(spark, sink)
