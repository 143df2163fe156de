"""Form: a team's latest matches, its record over them and its current streak.

A team's latest matches are its team-match rows ordered by ``match_date``
descending, then ``match_id`` descending (only verbatim repeats share a
``match_id``; ``venue`` breaks the remaining tie of a team meeting itself).

With a cap on how far back the form looks (ten matches for the recent record and
fifteen for the streak by default), the window is a per-team top-n:
``row_number() <= n`` plans as a ``WindowGroupLimit`` that Spark also runs *before*
the shuffle, so no task ever receives more than n rows per team from any input
partition - a team with millions of repeated rows stays cheap.  An uncapped streak
is found without any per-team window: the latest row that breaks the run is an
aggregate, and the rows after it are counted through a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import codes
from pitchside.functions.formatting import record_text, streak_text
from pitchside.operators.tallies import TEAM

RECENT_N = 10
STREAK_CAP = 15

_OUTCOMES = ((codes.WIN, "wins", "win_streak"), (codes.LOSS, "losses", "loss_streak"), (codes.DRAW, "draws", "draw_streak"))


def latest_first(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(
        F.col("match_date").desc(), F.col("match_id").desc(), F.col("venue").desc()
    )


def recent_matches(sides: DataFrame, n: int = RECENT_N, keys: Sequence[str] = TEAM) -> DataFrame:
    """Each team's latest ``n`` matches (all of them if it has fewer), 1 being the latest."""
    if n < 1:
        raise ValueError("n must be positive")
    rn = F.row_number().over(latest_first(keys))
    return (
        sides.select(*keys, "match_id", "match_date", "venue", "outcome", rn.alias("recency"))
        .where(F.col("recency") <= n)
        .select(*keys, "recency", "match_id", "match_date", "venue", "outcome")
    )


def _capped_form(sides: DataFrame, keys: Sequence[str], recent_n: int, streak_cap: int) -> DataFrame:
    n = max(recent_n, streak_cap)
    top = recent_matches(sides, n, keys)
    rn, o = F.col("recency"), F.col("outcome")
    aggs: list[Column] = []
    for code, name, streak in _OUTCOMES:
        aggs.append(F.count_if((rn <= recent_n) & (o == code)).alias(f"recent_{name}"))
        first_break = F.min(F.when(~o.eqNullSafe(code), rn))
        run = F.coalesce(first_break - 1, F.count(F.lit(1)))
        aggs.append(F.least(run, F.lit(streak_cap)).cast("long").alias(streak))
    return top.groupBy(*keys).agg(*aggs)


def _uncapped_form(sides: DataFrame, keys: Sequence[str], recent_n: int) -> DataFrame:
    """Form with uncapped streaks, without a window over all of a team's rows.

    The recent record comes from the per-team top-n above.  A run of one outcome
    is the number of the team's rows later than its latest row with another (or a
    null) outcome: that latest row is a max aggregate, which Spark combines
    map-side, and the rows after it are counted by a join back to the team's rows
    followed by a count.  No step needs a team's rows in one task; AQE can split
    a very large team's join partition.
    """
    keys = list(keys)
    at = F.struct("match_date", "match_id", "venue")
    o = F.col("outcome")
    breaks = sides.groupBy(*keys).agg(
        *(F.max(F.when(~o.eqNullSafe(code), at)).alias(f"_break_{name}") for code, name, _ in _OUTCOMES)
    )
    breaks = breaks.select(*(F.col(k).alias(f"_b_{k}") for k in keys), *(c for c in breaks.columns if c.startswith("_break_")))
    cond = None
    for k in keys:
        same = F.col(k).eqNullSafe(F.col(f"_b_{k}"))
        cond = same if cond is None else cond & same
    rows = sides.select(*keys, at.alias("_at")).join(breaks, cond, "inner")
    runs = rows.groupBy(*keys).agg(
        *(F.count_if(F.col(f"_break_{name}").isNull() | (F.col("_at") > F.col(f"_break_{name}"))).alias(streak)
          for _, name, streak in _OUTCOMES)
    )
    top = recent_matches(sides, recent_n, keys)
    recent = top.groupBy(*keys).agg(
        *(F.count_if(o == code).alias(f"recent_{name}") for code, name, _ in _OUTCOMES)
    )
    recent = recent.select(
        *(F.col(k).alias(f"_r_{k}") for k in keys), *(f"recent_{name}" for _, name, _ in _OUTCOMES)
    )
    cond = None
    for k in keys:
        same = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = same if cond is None else cond & same
    out: list[Column] = [F.col(k) for k in keys]
    for _, name, streak in _OUTCOMES:
        out += [F.col(f"recent_{name}").cast("long").alias(f"recent_{name}"), F.col(streak).cast("long").alias(streak)]
    return runs.join(recent, cond, "inner").select(*out)


def team_form(
    sides: DataFrame,
    keys: Sequence[str] = TEAM,
    recent_n: int = RECENT_N,
    streak_cap: int | None = STREAK_CAP,
) -> DataFrame:
    """Recent wins, losses and draws and the three streak lengths, one row per team.

    A match with a null or unknown result takes a slot and adds to no count; the
    three streak lengths are counted back from the latest match, at most one of them
    is non-zero, and all are 0 when the latest outcome is null.
    """
    if streak_cap is None:
        return _uncapped_form(sides, keys, recent_n)
    return _capped_form(sides, keys, recent_n, streak_cap)


def recent_record(sides: DataFrame, n: int = RECENT_N) -> DataFrame:
    """Wins, losses and draws over each team's latest ``n`` matches, and their ``W-L-D`` text."""
    top = recent_matches(sides, n)
    o = F.col("outcome")
    counts = top.groupBy(*TEAM).agg(
        F.count_if(o == codes.WIN).alias("wins"),
        F.count_if(o == codes.LOSS).alias("losses"),
        F.count_if(o == codes.DRAW).alias("draws"),
    )
    return counts.withColumn("recent_record", record_text("wins", "losses", "draws"))


def streak_lengths(sides: DataFrame, streak_cap: int | None = STREAK_CAP) -> DataFrame:
    """Current win, loss and draw runs counted back from each team's latest match."""
    form = team_form(sides, TEAM, RECENT_N, streak_cap)
    return form.select(*TEAM, "win_streak", "loss_streak", "draw_streak")


def streak_label(streaks: DataFrame) -> DataFrame:
    """Format streak lengths as ``W3``, ``L1``, ``T2`` or ``No Streak0``."""
    return streaks.select(
        *TEAM, streak_text("win_streak", "loss_streak", "draw_streak").alias("streak")
    )
