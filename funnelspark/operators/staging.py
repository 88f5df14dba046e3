"""Staging: project raw events, normalise event names and assign test arms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.config import DEFAULT_CONFIG, ABConfig
from funnelspark.functions.arms import event_name, session_variant

# Column order of the raw event table.
RAW_EVENT_COLUMNS = (
    "event_time", "event_type", "product_id", "category_id", "category_code", "brand",
    "price", "user_id", "user_session", "user_agent", "chunk_no",
)

# Column order of the staged event table.
STAGED_COLUMNS = (
    "user_id", "user_session", "product_id", "event_time", "event_type", "event_name",
    "variant_user", "variant_session", "brand", "category_code",
)


def stage_events(events: DataFrame, config: ABConfig = DEFAULT_CONFIG,
                 strict_sessions: bool = True) -> DataFrame:
    """Staged events: seven raw columns, the event name and both test arms.

    No row is dropped. With ``strict_sessions`` a session id that does not
    end in a hex digit fails the job rather than silently landing in arm B.
    """
    if strict_sessions and config.session_assignment is session_variant:
        sess = session_variant(F.col(config.session_id_col), strict=True)
    else:
        sess = config.session_assignment(F.col(config.session_id_col))
    return events.select(
        "user_id", "user_session", "product_id", "event_time", "event_type",
        event_name("event_type").alias("event_name"),
        config.user_assignment(F.col(config.user_id_col)).alias(config.variant_user_col),
        sess.alias(config.variant_session_col),
        "brand", "category_code",
    )


def sample_order(events: DataFrame, first: tuple[str, ...] = ("user_id", "event_time")) -> list[Column]:
    """A total order: ``first`` columns, then the rest in table order, NULLs last."""
    rest = [c for c in events.columns if c not in first]
    return [F.col(c).asc_nulls_last() for c in (*first, *rest)]


def sample_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` events by user and time; a top-k, not a global sort."""
    return events.orderBy(*sample_order(events)).limit(n)


def save_sample(events: DataFrame, path: str, n: int = 10) -> DataFrame:
    """Write the sample table only if ``path`` does not exist yet, and read it back."""
    sample_events(events, n).write.mode("ignore").parquet(path)
    return events.sparkSession.read.schema(events.schema).parquet(path).orderBy(*sample_order(events))


def check_date_window(date_from: dt.date | str | None, date_to: dt.date | str | None
                      ) -> tuple[dt.date | None, dt.date | None]:
    """Validate an inclusive date window on the driver, before any job runs."""
    if (date_from is None) != (date_to is None):
        raise ValueError("date_from and date_to must be given together")
    if date_from is None:
        return None, None
    lo = dt.date.fromisoformat(date_from) if isinstance(date_from, str) else date_from
    hi = dt.date.fromisoformat(date_to) if isinstance(date_to, str) else date_to
    return lo, hi


def date_window(df: DataFrame, date_from: dt.date | str | None, date_to: dt.date | str | None,
                date_col: str | Column = "event_date") -> DataFrame:
    """Keep rows whose date lies in [date_from, date_to]; no bounds keeps all rows.

    The filter is a plain comparison on a date expression, so Catalyst can
    push it below aggregates into the Parquet scan.
    """
    lo, hi = check_date_window(date_from, date_to)
    if lo is None:
        return df
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return df.filter(c.between(F.lit(lo), F.lit(hi)))


# -- reference SQL: the staged table stated over the raw table -----------------
STAGE_EVENTS_SQL = """
SELECT user_id, user_session, product_id, event_time, event_type,
  CASE event_type WHEN 'view' THEN 'view_item' WHEN 'cart' THEN 'add_to_cart'
                  WHEN 'purchase' THEN 'purchase_item' ELSE event_type END AS event_name,
  CASE WHEN user_id % 2 = 0 THEN 'A' ELSE 'B' END AS variant_user,
  CASE WHEN right(user_session, 1) IN ('0', '2', '4', '6', '8', 'a', 'c', 'e', 'A', 'C', 'E')
       THEN 'A' ELSE 'B' END AS variant_session,
  brand, category_code
FROM store_events"""

SAMPLE_EVENTS_SQL = """
SELECT * FROM store_events
ORDER BY user_id NULLS LAST, event_time NULLS LAST, event_type NULLS LAST, product_id NULLS LAST,
  category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST, price NULLS LAST,
  user_session NULLS LAST, user_agent NULLS LAST, chunk_no NULLS LAST
LIMIT 10"""
