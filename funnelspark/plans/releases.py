"""Releases of the nine analysis models: readers always see one complete release.

Everything a release consists of is stored in partitions of its own number:

* ``staged_events`` holds each delivery's rows with their arms. A release reads all
  partitions up to its own, so no row is stored twice.
* The funnel and test tables hold one partition per release. A release's funnels
  merge those of the release before with the new delivery, so its cost follows the
  delivery and the number of units, not the history of events.

The models that readers open are views on these tables that show the release named
last in ``releases``. Adding one row there switches all nine at once. Until then a
new release is invisible, so a build that fails leaves readers where they were,
and its repetition replaces what it left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.config import SESSIONS, USERS, Level
from funnelspark.functions.arms import session_variant, user_variant
from funnelspark.operators.funnel import FLAG_COLUMNS, conversion_by_arm, funnel_unit, unit_totals
from funnelspark.sinks.catalog import Database
from funnelspark.sources.tables import STORE_EVENTS_SCHEMA

RELEASE = T.StructField("release", T.IntegerType())
RELEASES, STAGED = "releases", "staged_events"
_ARMS = [T.StructField("variant_user", T.StringType()), T.StructField("variant_session", T.StringType())]
_FLAGS = [*(T.StructField(c, T.IntegerType()) for c in FLAG_COLUMNS), T.StructField("total_events", T.LongType())]
# Per level: its funnel and test models, and how the test model names units and their rate.
LEVEL_MODELS = (
    (USERS, "fct_funnel_user", "fct_ab_test_user", "users", "user_conversion_rate"),
    (SESSIONS, "fct_funnel_session", "fct_ab_test_session", "user_sessions", "session_conversion_rate"),
)


def _stored(model: str) -> str:
    return f"{model}_releases"


def _funnel_fields(level: Level) -> list[T.StructField]:
    return [STORE_EVENTS_SCHEMA[level.id_col], T.StructField(level.variant_col, T.StringType()), *_FLAGS]


def _test_fields(level: Level, units: str, rate: str) -> list[T.StructField]:
    return [T.StructField(level.variant_col, T.StringType()), T.StructField(units, T.LongType()),
            T.StructField("conversions", T.LongType()), T.StructField(rate, T.DoubleType()),
            T.StructField("view_conversion_rate", T.DoubleType())]


class ModelReleases:
    """The models in the database ``name``, stored under ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.database = db = Database(spark, name, folder)
        db.open(RELEASES, T.StructType([RELEASE]))
        db.open(STAGED, T.StructType([*STORE_EVENTS_SCHEMA.fields, *_ARMS, RELEASE]), ("release",))
        for level, funnel, test, units, rate in LEVEL_MODELS:
            db.open(_stored(funnel), T.StructType([*_funnel_fields(level), RELEASE]), ("release",))
            db.open(_stored(test), T.StructType([*_test_fields(level, units, rate), RELEASE]), ("release",))
        if not spark.catalog.tableExists(db.full_name("fct_ab_brand_session")):
            self._define_models()

    def _define_models(self) -> None:
        """The nine models as views of the current release, each defined by the ones before it."""
        db = self.database
        current = f"(SELECT max(release) FROM {db.full_name(RELEASES)})"
        events = ", ".join([*STORE_EVENTS_SCHEMA.fieldNames(), "variant_user", "variant_session"])
        db.define_view("stg_events", f"SELECT {events} FROM {db.full_name(STAGED)} WHERE release <= {current}")
        db.define_view("int_funnel_flagged", f"""
            SELECT user_id, user_session, to_date(event_time) AS event_date, variant_user, variant_session,
              max(if(event_type = 'view', 1, 0)) AS viewed, max(if(event_type = 'cart', 1, 0)) AS added_to_cart,
              max(if(event_type = 'purchase', 1, 0)) AS purchased, count(*) AS total_events
            FROM {db.full_name("stg_events")} GROUP BY ALL""")
        for level, funnel, test, units, rate in LEVEL_MODELS:
            for model, fields in ((funnel, _funnel_fields(level)), (test, _test_fields(level, units, rate))):
                columns = ", ".join(f.name for f in fields)
                db.define_view(model, f"SELECT {columns} FROM {db.full_name(_stored(model))} WHERE release = {current}")
        db.define_view("segments", f"""
            SELECT DISTINCT user_id, user_session, brand, category_code FROM {db.full_name("stg_events")}""")
        for (level, funnel, _, units, _), model in zip(LEVEL_MODELS, ("fct_ab_brand_user", "fct_ab_brand_session")):
            # Each unit's tuples are counted per brand before they meet its funnel row.
            db.define_view(model, f"""
                SELECT brand AS segment, {level.variant_col}, count(*) AS {units}, sum(purchased * tuples) AS conversions,
                  sum(purchased * tuples) / count(*) AS conversion_rate
                FROM (SELECT {level.id_col}, brand, count(*) AS tuples FROM {db.full_name("segments")}
                      WHERE brand IS NOT NULL GROUP BY ALL) JOIN {db.full_name(funnel)} USING ({level.id_col})
                GROUP BY ALL""")

    def current(self) -> int | None:
        """The release that readers see, or None before the first."""
        return self.database.table(RELEASES).agg(F.max("release")).first()[0]

    def publish(self, rows: DataFrame, release: int) -> None:
        """Builds ``release`` from the one before it and the newly delivered ``rows``, then switches readers to it.

        Releases are published in ascending order. Publishing the current one again
        replaces it; an earlier one can't be changed any more.
        """
        now = self.current()
        if now is not None and release < now:
            raise ValueError(f"release {release} can't change any more, as release {now} builds on it")
        number = F.lit(release).cast("int").alias("release")
        db = self.database
        arms = user_variant("user_id").alias("variant_user"), session_variant("user_session").alias("variant_session")
        db.replace_partitions(STAGED, rows.select(*STORE_EVENTS_SCHEMA.fieldNames(), *arms, number))
        new = db.table(STAGED).where(F.col("release") == release)
        before = db.table(RELEASES).where(F.col("release") < release).agg(F.max("release")).first()[0]
        for level, funnel, test, units, rate in LEVEL_MODELS:
            names = [f.name for f in _funnel_fields(level)]
            earlier = db.table(_stored(funnel)).where(F.col("release") == (-1 if before is None else before)).select(*names)
            merged = unit_totals(earlier.unionByName(funnel_unit(new, level)), level)
            db.replace_partitions(_stored(funnel), merged.select("*", number))
            built = db.table(_stored(funnel)).where(F.col("release") == release)
            db.replace_partitions(_stored(test), conversion_by_arm(built, level, units, rate).select("*", number))
        if release != now:
            db.append(RELEASES, db.spark.createDataFrame([(release,)], T.StructType([RELEASE])).coalesce(1))

    def test_results(self) -> DataFrame:
        """Units, conversions and rate per published release, level and arm, to compare releases by."""
        parts = [self.database.table(_stored(test)).select(
            "release", F.lit(level.name).alias("level"), F.col(level.variant_col).alias("variant"), F.col(units).alias("units"),
            "conversions", F.col(rate).alias("conversion_rate")) for level, _, test, units, rate in LEVEL_MODELS]
        return parts[0].unionByName(parts[1]).join(self.database.table(RELEASES).distinct(), "release", "left_semi")


# -- reference SQL: every release's test results, stated over the raw table --------
def _results_sql(level: Level, arm: str) -> str:
    return f"""
SELECT d.release, '{level.name}' AS level, {arm} AS variant, COUNT(DISTINCT {level.id_col})::BIGINT AS units,
  (COUNT(DISTINCT {level.id_col}) FILTER (event_type = 'purchase')
   + COALESCE(MAX(1) FILTER (event_type = 'purchase' AND {level.id_col} IS NULL), 0))::BIGINT AS conversions,
  conversions::DOUBLE / NULLIF(units, 0) AS conversion_rate
FROM (SELECT DISTINCT chunk_no // 1000 AS release FROM store_events) d JOIN store_events e ON e.chunk_no // 1000 <= d.release
GROUP BY 1, 2, 3"""


PUBLISH_RELEASES_SQL = "\nUNION ALL\n".join((
    _results_sql(USERS, "CASE WHEN user_id % 2 = 0 THEN 'A' ELSE 'B' END"),
    _results_sql(SESSIONS, """CASE WHEN right(user_session, 1) IN ('0', '2', '4', '6', '8', 'a', 'c', 'e', 'A', 'C', 'E')
  THEN 'A' ELSE 'B' END""")))
