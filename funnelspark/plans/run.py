"""The whole workflow in one run: ingest exports, build models, check them, test A/B.

This is the entry point a scheduler calls. Each stage reads what the
previous one wrote under the run's folder, which cuts the lineage between
stages. A run that was stopped goes on with its first unfinished stage when it
is called again with the same folder.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.functions.stats import TestSettings
from funnelspark.operators.experiment import ab_test
from funnelspark.operators.quality import DECLARED_CHECKS, run_checks
from funnelspark.plans.loading import IncrementalLoader
from funnelspark.plans.models import SHARED_VIEWS, materialize_models, published_models
from funnelspark.sources.exports import EXPORT_EVENT_SCHEMA, good_rows, line_counts, rejected_lines
from funnelspark.sources.files import FILE_COL, parsed_rows, quarantined_rows, read_event_csv


def ingest_exports(spark: SparkSession, lines: DataFrame, table_path: str,
                   run: str = "ingest") -> IncrementalLoader:
    """Load good export lines file by file (ascending file name) into the raw table.

    A good line is skipped only when an earlier file loaded a line with the
    same complete event key; lines of one file never block each other.
    """
    loader = IncrementalLoader(spark, table_path, EXPORT_EVENT_SCHEMA)
    loader.load(good_rows(lines, keep_position=True), "file_name", run=run)
    return loader


def ingest_csv_files(spark: SparkSession, csv_paths: str | list[str], table_path: str,
                     quarantine_path: str, run: str = "ingest") -> IncrementalLoader:
    """Load raw CSV files into the raw table, one file per batch in file-name order.

    The files are parsed once into a new staged table under ``quarantine_path``;
    rows that did not parse are added to the quarantine there with their file,
    and the rest follow the same key rule as :func:`ingest_exports`. Called again
    with the same folders it goes on with files not yet quarantined or loaded.
    """
    folder = quarantine_path.rstrip("/")
    staged_path = f"{folder}/parsed-{uuid.uuid4().hex[:12]}"
    read_event_csv(spark, csv_paths).write.parquet(staged_path)
    rows = spark.read.parquet(staged_path)
    rejects = quarantined_rows(rows)
    rejects.limit(0).write.mode("append").parquet(f"{folder}/rejects")
    known = spark.read.schema(rejects.schema).parquet(f"{folder}/rejects").select(FILE_COL).distinct()
    rejects.join(known, FILE_COL, "left_anti").select(*rejects.columns).write.mode("append").parquet(f"{folder}/rejects")
    loader = IncrementalLoader(spark, table_path, EXPORT_EVENT_SCHEMA)
    loader.load(parsed_rows(rows), FILE_COL, run=run)
    return loader


def export_load_audit(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Per export file loaded in order: data lines, rejected lines, inserted rows, table total.

    A file without good lines appends no batch and reports 0 inserted. The
    running total spans the files, one row each, so its window is small.
    """
    loader = ingest_exports(spark, lines, table_path)
    audit = loader.audit().select(F.col("label").alias("file_name"), "inserted")
    per_file = (line_counts(lines).join(audit, "file_name", "left")
                .select("file_name", "data_lines", "rejected",
                        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted")))
    running = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_file.select("*", F.sum("inserted").over(running).cast("long").alias("total"))
            .orderBy("file_name"))


class RecordedRun:
    """Work in stages of which each is done once, however often the run is stopped and started.

    A stage writes to a folder of its own under ``root``. Its name and folder are
    recorded when it has finished. A stage that was cut short leaves no record and is
    done again in a new folder, so nothing half-written is ever read.
    """

    SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("folder", T.StringType())])

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._record([], "ignore")
        # One small row per stage.
        self._finished = dict(map(tuple, spark.read.schema(self.SCHEMA).parquet(f"{self.root}/finished").collect()))

    def _record(self, rows: list[tuple[str, str]], mode: str = "append") -> None:
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode(mode).parquet(f"{self.root}/finished")

    def folder(self, stage: str) -> str | None:
        """Where a finished stage left its result."""
        return self._finished.get(stage)

    def read(self, stage: str, table: str = "result") -> DataFrame:
        return self.spark.read.parquet(f"{self.folder(stage)}/{table}")

    def do(self, stage: str, work: Callable[[str], None]) -> bool:
        """Calls ``work`` with a new folder unless the stage has finished before; True if it was called."""
        if self.folder(stage):
            return False
        folder = f"{self.root}/{stage}-{uuid.uuid4().hex[:12]}"
        work(folder)
        self._record([(stage, folder)])
        self._finished[stage] = folder
        return True


def run_stages(spark: SparkSession, lines: DataFrame, root: str, settings: TestSettings = TestSettings()) -> Iterator[str]:
    """Ingests exports, publishes the models, runs the data checks and the A/B test, and yields after every stage.

    Bad lines are set aside first, each file's load is a stage, then come ``models``,
    ``checks`` and ``ab_test``. Whoever stops asking, or fails, can call this again with
    the same ``root``, also in another session: it goes on with the first stage that
    hasn't finished. Once all have, it yields nothing.
    """
    run = RecordedRun(spark, root)
    if run.do("rejects", lambda folder: rejected_lines(lines).write.parquet(f"{folder}/result")):
        yield "rejects"
    loader = IncrementalLoader(spark, f"{run.root}/raw", EXPORT_EVENT_SCHEMA)
    if not run.folder("models"):
        # All files are parsed and prepared together; a restart only appends the next one.
        for _ in loader.append_each(good_rows(lines, keep_position=True), "file_name", run="ingest"):
            yield "load"
    raw = loader.table()

    def publish(folder: str) -> None:
        materialize_models(spark, raw, f"{folder}/tables", SHARED_VIEWS).write.parquet(f"{folder}/result")

    if run.do("models", publish):
        yield "models"
    models = published_models(spark, raw, f"{run.folder('models')}/tables", SHARED_VIEWS)
    if run.do("checks", lambda folder: run_checks(models, DECLARED_CHECKS).write.parquet(f"{folder}/result")):
        yield "checks"
    if run.do("ab_test", lambda folder: ab_test(raw, settings).write.parquet(f"{folder}/result")):
        yield "ab_test"


def end_to_end_run(spark: SparkSession, lines: DataFrame, root: str,
                   settings: TestSettings = TestSettings()) -> DataFrame:
    """All of :func:`run_stages`, with one row per stage output: (stage, item, rows, passed)."""
    for _ in run_stages(spark, lines, root, settings):
        pass
    run = RecordedRun(spark, root)
    audit = IncrementalLoader(spark, f"{run.root}/raw", EXPORT_EVENT_SCHEMA).audit()
    unjudged = F.lit(None).cast("boolean").alias("passed")
    parts = [
        run.read("rejects").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("ingest").alias("stage"), F.lit("rejected_lines").alias("item"), "rows", unjudged),
        audit.select(F.lit("ingest").alias("stage"), F.col("label").alias("item"), F.col("inserted").alias("rows"), unjudged),
        run.read("models").select(F.lit("models").alias("stage"), F.col("model").alias("item"), "rows", unjudged),
        run.read("checks").agg(F.count(F.lit(1)).alias("rows"), F.bool_and("passed").alias("passed"))
        .select(F.lit("checks").alias("stage"), F.lit("declared_checks").alias("item"), "rows", "passed"),
        run.read("ab_test").select(F.lit("ab_test").alias("stage"), F.col("level").alias("item"),
                                   (F.col("population_A") + F.col("population_B")).alias("rows"),
                                   F.col("significant").alias("passed")),
    ]
    return functools.reduce(DataFrame.unionByName, parts)
