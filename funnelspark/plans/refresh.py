"""Daily funnel flags that are kept up to date, delivery by delivery.

Three catalog tables carry everything from run to run:

* ``events``: all rows loaded so far, partitioned by delivery;
* ``daily_flags``: one row per user, session and day, partitioned by day;
* ``runs``: what each finished run inserted.

A run appends its delivery as it comes, without a shuffle of whole rows. Only rows on
days that earlier deliveries reached can have been sent before, so only their keys are
looked up. The run then rewrites the flags of the delivery's days alone. A run that
stopped half-way is simply repeated: it replaces its own delivery and the same days,
and its row in ``runs``, written last, marks it as finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.functions.arms import event_day
from funnelspark.operators.funnel import funnel_daily
from funnelspark.plans.loading import EVENT_KEY, new_events
from funnelspark.session import new_work_path
from funnelspark.sinks.catalog import Database, on_days
from funnelspark.sources.tables import DAILY_FLAGS_SCHEMA, STORE_EVENTS_SCHEMA

EVENTS, FLAGS, RUNS = "events", "daily_flags", "runs"
# Chunks whose numbers share the thousands arrive in one delivery.
CHUNKS_PER_DELIVERY = 1000
# Keys or digests that every task can hold; more of them are joined by a shuffle.
MOST_HELD = 2_000_000
DELIVERY = T.StructField("delivery", T.LongType())
DAY = T.StructField("event_date", T.DateType())
RUNS_SCHEMA = T.StructType([DELIVERY, T.StructField("inserted", T.LongType()), T.StructField("total", T.LongType())])


def delivery_of(chunk_no: Column) -> Column:
    return F.floor(chunk_no / CHUNKS_PER_DELIVERY).cast("long")


def delivery_numbers(events: DataFrame) -> list[int]:
    """The deliveries that ``events`` has rows of, in ascending order."""
    # One small row per delivery.
    return [r[0] for r in events.select(delivery_of(F.col("chunk_no")).alias("d")).distinct().orderBy("d").collect()]


def delivered_rows(events: DataFrame, delivery: int) -> DataFrame:
    """The rows of one delivery, by a range of chunk numbers that reaches the scan."""
    first = delivery * CHUNKS_PER_DELIVERY
    return events.where((F.col("chunk_no") >= first) & (F.col("chunk_no") < first + CHUNKS_PER_DELIVERY))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once and read again, and sent to every task if they are few."""
    path = new_work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return F.broadcast(stored) if stored.count() <= MOST_HELD else stored


def sent_again(rows: DataFrame, earlier: DataFrame) -> DataFrame | None:
    """The complete keys of ``earlier`` rows that ``rows`` holds again, or None if no day has rows of both.

    ``earlier`` has its ``event_date``. A few keys that ``rows`` lacks may be among the result.
    """
    # One small row per day.
    days = [r[0] for r in earlier.select("event_date").distinct().collect() if r[0] is not None]
    if not days:
        return None
    digest = F.xxhash64(*EVENT_KEY).alias("digest")
    late = rows.where(on_days(event_day(), days)).dropna(subset=EVENT_KEY).select(digest).distinct()
    keys = earlier.dropna(subset=EVENT_KEY).select(*EVENT_KEY, digest)
    return _stored(keys.join(_stored(late, "late-digests"), "digest", "left_semi").select(*EVENT_KEY), "keys-sent-again")


class FlagRefresh:
    """The event table and its daily flags in the database ``name``, stored under ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.database = Database(spark, name, folder)
        self.database.open(EVENTS, T.StructType([*STORE_EVENTS_SCHEMA.fields, DAY, DELIVERY]), ("delivery",))
        days_last = [f for f in DAILY_FLAGS_SCHEMA.fields if f.name != "event_date"]
        self.database.open(FLAGS, T.StructType([*days_last, DAY]), ("event_date",))
        self.database.open(RUNS, RUNS_SCHEMA)

    def runs(self) -> DataFrame:
        """Per finished run its ``delivery``, the rows ``inserted`` and the table's ``total`` after it."""
        return self.database.table(RUNS)

    def flags(self) -> DataFrame:
        return self.database.table(FLAGS).select(*DAILY_FLAGS_SCHEMA.fieldNames())

    def run(self, rows: DataFrame, delivery: int) -> tuple[int, int]:
        """Adds one delivery and refreshes the flags of its days; returns rows inserted and the table's total.

        Rows whose complete key an earlier delivery holds are left out; rows of one
        delivery never exclude each other. A delivery that was added before changes nothing.
        """
        done = self.runs().where(F.col("delivery") == delivery).first()
        if done:
            return done["inserted"], done["total"]
        # One small row per day of the delivery.
        days = [r[0] for r in rows.select(event_day().alias("day")).distinct().collect()]
        table = self.database.table(EVENTS)
        others = F.col("delivery") != delivery
        known = sent_again(rows, table.where(others & on_days("event_date", days)))
        new = rows if known is None else new_events(rows, known)
        self.database.replace_partition(EVENTS, "delivery", delivery, new.withColumn("event_date", event_day()))

        added = self.database.table(EVENTS).where(~others).groupBy("event_date").count().collect()
        changed = [r["event_date"] for r in added]
        if changed:
            current = self.database.table(EVENTS).where(on_days("event_date", changed))
            self.database.replace_partitions(FLAGS, funnel_daily(current).hint("rebalance", "event_date"))
        inserted = sum(r["count"] for r in added)
        total = inserted + (self.runs().agg(F.sum("inserted")).first()[0] or 0)
        self.database.append(RUNS, self.database.spark.createDataFrame([(delivery, inserted, total)], RUNS_SCHEMA).coalesce(1))
        return inserted, total


# -- reference SQL: the flags after the last delivery, stated over the raw table --
REFRESH_DAILY_FLAGS_SQL = """
SELECT user_id, user_session, CAST(event_time AS DATE) AS event_date,
  CASE WHEN user_id % 2 = 0 THEN 'A' ELSE 'B' END AS variant_user,
  CASE WHEN right(user_session, 1) IN ('0', '2', '4', '6', '8', 'a', 'c', 'e', 'A', 'C', 'E') THEN 'A' ELSE 'B' END
    AS variant_session,
  MAX((event_type IS NOT DISTINCT FROM 'view')::INT) AS viewed,
  MAX((event_type IS NOT DISTINCT FROM 'cart')::INT) AS added_to_cart,
  MAX((event_type IS NOT DISTINCT FROM 'purchase')::INT) AS purchased, COUNT(*)::BIGINT AS total_events
FROM store_events e
WHERE NOT EXISTS (SELECT 1 FROM store_events t WHERE t.chunk_no // 1000 < e.chunk_no // 1000
  AND t.user_id = e.user_id AND t.user_session = e.user_session
  AND t.event_type = e.event_type AND t.event_time = e.event_time)
GROUP BY 1, 2, 3, 4, 5"""
