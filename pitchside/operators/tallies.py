"""Per-team totals: records, points, goals and matches played, by venue and overall.

All of them come from one conditional aggregation over the team-match rows, so a
job pays for a single shuffle of partial aggregates whatever subset it needs;
Catalyst prunes the aggregate expressions a job does not select.

Missing values spread the way the classic table spreads them: a record (wins,
losses, draws) is null when any match in scope has a null result code, points are
null when any match in scope has null points (null or unknown code), and a goal
total is null when any goal value in scope is null.  An unknown non-null code adds
nothing to a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions import codes
from pitchside.functions.formatting import record_text
from pitchside.operators.dealt import tasks_for
from pitchside.rules import COMPETITION

TEAM = [*COMPETITION, "team"]

#: Tasks that a timeline's rows are dealt over at most.
MOST_TASKS = 200


def _home() -> Column:
    return F.col("venue") == "H"


def _away() -> Column:
    return F.col("venue") == "A"


def _all() -> Column:
    return F.lit(True)


def _scopes() -> tuple[tuple[str, Column], ...]:
    return (("home_", _home()), ("away_", _away()), ("", _all()))


def _null_guarded_sum(scope: Column, value: str) -> Column:
    """Sum of ``value`` over rows in ``scope``; null when any of them is null."""
    v = F.col(value)
    return F.when(F.count_if(scope & v.isNull()) == 0, F.sum(F.when(scope, v).otherwise(0)))


def _guarded_count(scope: Column, outcome: str) -> Column:
    """Matches in ``scope`` with ``outcome``; null when any match in scope lacks a result."""
    return F.when(
        F.count_if(scope & F.col("result").isNull()) == 0,
        F.count_if(scope & (F.col("outcome") == outcome)),
    )


def total_columns() -> list[Column]:
    """Aggregate expressions of every per-team total, by venue and overall."""
    aggs = [
        F.count_if(_home()).alias("home_played"),
        F.count_if(_away()).alias("away_played"),
        F.count(F.lit(1)).alias("played"),
    ]
    for prefix, scope in _scopes():
        aggs += [
            _guarded_count(scope, codes.WIN).alias(f"{prefix}wins"),
            _guarded_count(scope, codes.LOSS).alias(f"{prefix}losses"),
            _guarded_count(scope, codes.DRAW).alias(f"{prefix}draws"),
            _null_guarded_sum(scope, "points").alias(f"{prefix}points"),
            _null_guarded_sum(scope, "goals_for").alias(f"{prefix}goals_for"),
            _null_guarded_sum(scope, "goals_against").alias(f"{prefix}goals_against"),
        ]
    return aggs


def team_totals(sides: DataFrame, keys: Sequence[str] = TEAM) -> DataFrame:
    """Every per-team total in one aggregation, grouped by ``keys``."""
    return sides.groupBy(*keys).agg(*total_columns())


def both_venues(df: DataFrame) -> DataFrame:
    """Keep teams that have played at least one home and one away match."""
    return df.where((F.col("home_played") > 0) & (F.col("away_played") > 0))


def _venue_record(sides: DataFrame, venue: str) -> DataFrame:
    prefix = "home_" if venue == "H" else "away_"
    t = team_totals(sides.where(F.col("venue") == venue))
    return t.select(
        *TEAM,
        F.col(f"{prefix}wins").alias("wins"),
        F.col(f"{prefix}losses").alias("losses"),
        F.col(f"{prefix}draws").alias("draws"),
    )


def home_record(sides: DataFrame) -> DataFrame:
    """Home wins, losses and draws of every team with at least one home match."""
    return _venue_record(sides, "H")


def away_record(sides: DataFrame) -> DataFrame:
    """Away wins, losses and draws of every team with at least one away match."""
    return _venue_record(sides, "A")


def overall_record(sides: DataFrame) -> DataFrame:
    """Wins, losses and draws over both venues, for teams that played at both."""
    return both_venues(team_totals(sides)).select(*TEAM, "wins", "losses", "draws")


def team_points(sides: DataFrame) -> DataFrame:
    """Home, away and total points, for teams that played at both venues."""
    return both_venues(team_totals(sides)).select(*TEAM, "home_points", "away_points", "points")


def team_goals(sides: DataFrame) -> DataFrame:
    """Goals scored and allowed by venue and overall, for teams that played at both venues."""
    return both_venues(team_totals(sides)).select(
        *TEAM,
        "home_goals_for",
        "home_goals_against",
        "away_goals_for",
        "away_goals_against",
        "goals_for",
        "goals_against",
    )


def matches_played(sides: DataFrame) -> DataFrame:
    """Home, away and total matches, whatever their result, for teams at both venues."""
    return both_venues(team_totals(sides)).select(*TEAM, "home_played", "away_played", "played")


def venue_join(sides: DataFrame) -> DataFrame:
    """A team's home totals beside its away totals, for teams that played at both venues.

    The pairing is a conditional aggregation rather than a join of two aggregates:
    one shuffle instead of three, and a null team name pairs with itself for free.
    """
    return both_venues(team_totals(sides)).select(
        *TEAM, "home_played", "away_played", "home_points", "away_points"
    )


def record_strings(sides: DataFrame, recent: DataFrame) -> DataFrame:
    """Overall, home, away and last-ten records as ``W-L-D`` text.

    ``recent`` is the output of :func:`pitchside.operators.form.recent_record`.  A
    record whose counts are null reads ``NA-NA-NA``.
    """
    totals = both_venues(team_totals(sides))
    joined = totals.join(recent.select(*TEAM, "recent_record"), _team_join(totals, recent), "inner")
    return joined.select(
        *(totals[c] for c in TEAM),
        record_text("wins", "losses", "draws").alias("record"),
        record_text("home_wins", "home_losses", "home_draws").alias("home_record"),
        record_text("away_wins", "away_losses", "away_draws").alias("away_record"),
        "recent_record",
    )


def _team_join(left: DataFrame, right: DataFrame, extra: Sequence[str] = ()) -> Column:
    """Join condition on competition and team, with null team names matching each other."""
    cond = (left["league"] == right["league"]) & (left["season"] == right["season"])
    for c in extra:
        cond = cond & (left[c] == right[c])
    return cond & left["team"].eqNullSafe(right["team"])


def _dealt_by_day(sides: DataFrame) -> DataFrame:
    """The same rows, those of one competition and day in one partition.

    A team rarely plays twice a day, so there are nearly as many groups of a team's day as
    rows.  Grouped as they are read, they would fill a task's memory.  Rows are therefore
    dealt before they are grouped, over more tasks the more there are.  To more than
    ``MOST_TASKS`` Spark would sort all rows of an input file in memory; up to that number it
    writes them straight to disk.
    """
    return sides.repartition(min(tasks_for(sides), MOST_TASKS), *COMPETITION, "match_date")


def team_day_results(sides: DataFrame) -> DataFrame:
    """Wins, losses and draws per team, match date and venue (null when a result is missing)."""
    scope = _all()
    given = F.when(F.col("result").isNotNull(), True)  # no more of the result matters beside the outcome
    dealt = _dealt_by_day(sides.select(*TEAM, "match_date", "venue", "outcome", given.alias("result")))
    return dealt.groupBy(*TEAM, "match_date", "venue").agg(
        _guarded_count(scope, codes.WIN).alias("wins"),
        _guarded_count(scope, codes.LOSS).alias("losses"),
        _guarded_count(scope, codes.DRAW).alias("draws"),
    )


def team_timeline(sides: DataFrame) -> DataFrame:
    """One row per team and date with that day's home and away results side by side.

    The side a team did not play at that day is null.  This merges the two venues'
    daily results with a conditional aggregation keyed by team and date, which is the
    full outer join of the two daily tables without its extra shuffles.
    """

    def side(scope: Column, prefix: str) -> list[Column]:
        played = F.count_if(scope) > 0
        return [
            F.when(played, _guarded_count(scope, o)).alias(f"{prefix}{name}")
            for o, name in ((codes.WIN, "wins"), (codes.LOSS, "losses"), (codes.DRAW, "draws"))
        ]

    return _dealt_by_day(sides).groupBy(*TEAM, "match_date").agg(*side(_home(), "home_"), *side(_away(), "away_"))


def timeline_flags(timeline: DataFrame) -> DataFrame:
    """Take every null daily count as 0 and add home and away into one daily tally."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return timeline.select(
        *TEAM,
        "match_date",
        (z("home_wins") + z("away_wins")).alias("wins"),
        (z("home_losses") + z("away_losses")).alias("losses"),
        (z("home_draws") + z("away_draws")).alias("draws"),
    )
