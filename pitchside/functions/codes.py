"""Column expressions over the full-time result code.

The result code alone decides a match's outcome; the score never does.  Only the
exact codes ``H`` (home win), ``D`` (draw) and ``A`` (away win) count.  Any other
value - lower case, padded, ``X``, ``P``, ``AWD`` - is an unknown code, and a
missing code is null.  The two are kept apart because they spread differently:
an unknown code simply adds nothing, while a null code makes a record null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.rules import POINTS_DRAW, POINTS_LOSS, POINTS_WIN

HOME_WIN = "H"
DRAW = "D"
AWAY_WIN = "A"
RESULT_CODES = (HOME_WIN, DRAW, AWAY_WIN)

WIN = "W"
LOSS = "L"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def side_outcome(result: str | Column, venue: str) -> Column:
    """Outcome ``W``/``D``/``L`` of the side playing at ``venue`` (``H`` or ``A``).

    Null for an unknown or missing result code.
    """
    r = _col(result)
    win, loss = (HOME_WIN, AWAY_WIN) if venue == "H" else (AWAY_WIN, HOME_WIN)
    return F.when(r == win, F.lit(WIN)).when(r == DRAW, F.lit(DRAW)).when(r == loss, F.lit(LOSS))


def outcome_points(outcome: str | Column) -> Column:
    """League points for an outcome; null when the outcome is null."""
    o = _col(outcome)
    return (
        F.when(o == WIN, F.lit(POINTS_WIN))
        .when(o == DRAW, F.lit(POINTS_DRAW))
        .when(o == LOSS, F.lit(POINTS_LOSS))
        .cast("int")
    )


def side_points(result: str | Column, venue: str) -> Column:
    """League points of the side at ``venue``; null for an unknown or null code."""
    return outcome_points(side_outcome(result, venue))


def flag(result: str | Column, code: str) -> Column:
    """1 when the result is exactly ``code``, 0 for any other code, null when missing."""
    r = _col(result)
    return F.when(r.isNull(), F.lit(None).cast("int")).otherwise((r == code).cast("int"))


def score_result(home_goals: str | Column, away_goals: str | Column) -> Column:
    """The result code a score implies; null when either goal count is missing."""
    h, a = _col(home_goals), _col(away_goals)
    return F.when(h > a, F.lit(HOME_WIN)).when(h == a, F.lit(DRAW)).when(h < a, F.lit(AWAY_WIN))
