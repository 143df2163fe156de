"""Text formats of the standings table: ``W-L-D`` records and streak labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters of a streak: a win, a loss and a draw (a tie).
STREAK_WIN = "W"
STREAK_LOSS = "L"
STREAK_TIE = "T"
NO_STREAK = "No Streak0"

# Text standing for a count that is unknown because a result code is missing.
MISSING_COUNT = "NA"


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(MISSING_COUNT))


def record_text(wins: str | Column, losses: str | Column, draws: str | Column) -> Column:
    """``wins-losses-draws`` in plain decimal; a null count reads ``NA``."""
    return F.concat_ws("-", _text(wins), _text(losses), _text(draws))


def streak_text(win_streak: str | Column, loss_streak: str | Column, draw_streak: str | Column) -> Column:
    """``W3``, ``L1`` or ``T2`` for the one non-zero streak; ``No Streak0`` when none is."""
    w, l, d = (F.col(c) if isinstance(c, str) else c for c in (win_streak, loss_streak, draw_streak))
    return (
        F.when(w > 0, F.concat(F.lit(STREAK_WIN), w.cast("string")))
        .when(l > 0, F.concat(F.lit(STREAK_LOSS), l.cast("string")))
        .when(d > 0, F.concat(F.lit(STREAK_TIE), d.cast("string")))
        .otherwise(F.lit(NO_STREAK))
    )
