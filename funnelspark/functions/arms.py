"""Column expressions that assign test arms and normalise event names.

Every function here returns a built-in Spark ``Column`` so that the work
stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw event types and the staged event names they map to.
EVENT_NAMES: Mapping[str, str] = {
    "view": "view_item",
    "cart": "add_to_cart",
    "purchase": "purchase_item",
}

# Hex digits of either case whose value is even: they put a session in arm A.
EVEN_HEX_DIGITS = ("0", "2", "4", "6", "8", "a", "c", "e", "A", "C", "E")
HEX_DIGITS = tuple("0123456789abcdefABCDEF")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_variant(user_id: str | Column = "user_id") -> Column:
    """'A' for an even user id, otherwise 'B'; a NULL id falls through to 'B'."""
    uid = _col(user_id)
    return F.when(uid % 2 == 0, F.lit("A")).otherwise(F.lit("B"))


def session_variant(user_session: str | Column = "user_session", strict: bool = False) -> Column:
    """'A' when the session id ends in an even hex digit, otherwise 'B'.

    A NULL session gives 'B'. With ``strict`` a non-NULL id whose last
    character is not a hex digit raises an error when the row is evaluated,
    instead of silently landing in arm B.
    """
    sid = _col(user_session)
    last = F.substring(sid, -1, 1)
    even = last.isin(*EVEN_HEX_DIGITS)
    if not strict:
        return F.when(even, F.lit("A")).otherwise(F.lit("B"))
    return (
        F.when(sid.isNull(), F.lit("B"))
        .when(even, F.lit("A"))
        .when(last.isin(*HEX_DIGITS), F.lit("B"))
        .otherwise(
            F.raise_error(F.concat(F.lit("session id does not end in a hex digit: "), sid))
        )
    )


def event_name(event_type: str | Column = "event_type", names: Mapping[str, str] = EVENT_NAMES) -> Column:
    """Map raw event types to staged names; other values and NULL pass through."""
    et = _col(event_type)
    expr = None
    for raw, staged in names.items():
        expr = (F.when(et == raw, F.lit(staged)) if expr is None
                else expr.when(et == raw, F.lit(staged)))
    return et if expr is None else expr.otherwise(et)


def is_event(event_type: str, column: str | Column = "event_type") -> Column:
    """1 when the row's raw type equals ``event_type`` exactly, else 0 (NULL gives 0)."""
    return F.when(_col(column) == event_type, F.lit(1)).otherwise(F.lit(0))


def event_day(event_time: str | Column = "event_time") -> Column:
    """Calendar date of a wall-clock timestamp, with no time-zone shift."""
    return F.to_date(_col(event_time))


def week_start(day: str | Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(_col(day), "week")


# The same arm rules as SQL text, for reference queries run by other engines.
USER_VARIANT_SQL = "CASE WHEN user_id % 2 = 0 THEN 'A' ELSE 'B' END"
SESSION_VARIANT_SQL = ("CASE WHEN right(user_session, 1) IN "
                       "('0', '2', '4', '6', '8', 'a', 'c', 'e', 'A', 'C', 'E') THEN 'A' ELSE 'B' END")


def wall_clock(time: dt.date) -> Column:
    """A date or time as a literal without a time zone, as event times are."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")
