"""Analysis levels and the configurable column roles of the A/B test."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column

from funnelspark.functions.arms import session_variant, user_variant


@dataclass(frozen=True)
class Level:
    """A unit of analysis: its name, id column and test-arm column."""

    name: str
    id_col: str
    variant_col: str


USERS = Level("users", "user_id", "variant_user")
SESSIONS = Level("sessions", "user_session", "variant_session")
LEVELS = (USERS, SESSIONS)

# How a unit's conversions are counted: ``rows`` sums the flags of its
# daily groups (one unit can convert several times), ``units`` counts each
# unit at most once.
COUNTING_MODES = ("rows", "units")


@dataclass(frozen=True)
class ABConfig:
    """Column roles of the A/B test.

    ``conversion_col`` is the funnel flag that counts as a conversion, such
    as ``purchased`` or ``added_to_cart``. The assignment functions build the
    arm columns from the id columns when events are staged.
    """

    conversion_col: str = "purchased"
    user_id_col: str = "user_id"
    session_id_col: str = "user_session"
    variant_user_col: str = "variant_user"
    variant_session_col: str = "variant_session"
    user_assignment: Callable[[Column], Column] = field(default=user_variant)
    session_assignment: Callable[[Column], Column] = field(default=session_variant)

    @property
    def levels(self) -> tuple[Level, Level]:
        return (Level("users", self.user_id_col, self.variant_user_col),
                Level("sessions", self.session_id_col, self.variant_session_col))


DEFAULT_CONFIG = ABConfig()
