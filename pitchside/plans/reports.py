"""Checks and profiles of the archive, leaderboards and tables derived from standings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pitchside.functions import codes
from pitchside.functions.formatting import record_text
from pitchside.operators.form import streak_label, streak_lengths, recent_record
from pitchside.operators.ranking import rank_within
from pitchside.operators.rates import per_match_rates, rounded, rounded_rates
from pitchside.operators.sides import team_matches
from pitchside.operators.tallies import (
    TEAM,
    matches_played,
    record_strings,
    team_goals,
    team_points,
    team_totals,
)
from pitchside.plans.standings import ladder
from pitchside.rules import COMPETITION, STANDINGS_COLUMNS

MATCH_COLUMNS = ["match_id", "league", "season", "match_date", "home_team", "away_team",
                 "home_goals", "away_goals", "result"]


def _conflicting(matches: DataFrame) -> Column:
    implied = codes.score_result("home_goals", "away_goals")
    return (
        F.col("result").isin(*codes.RESULT_CODES)
        & F.col("home_goals").isNotNull()
        & F.col("away_goals").isNotNull()
        & (F.col("result") != implied)
    )


def result_score_conflicts(matches: DataFrame) -> DataFrame:
    """Matches whose exact result code disagrees with the score it was stored with."""
    rows = matches.where(_conflicting(matches)).select(
        *MATCH_COLUMNS, codes.score_result("home_goals", "away_goals").alias("score_result")
    )
    return rows.dropDuplicates(["match_id"])


def duplicate_fixtures(matches: DataFrame) -> DataFrame:
    """Home-away pairings stored more than once in a competition."""
    keys = [*COMPETITION, "home_team", "away_team"]
    return (
        matches.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("match_id").alias("distinct_ids"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("rows") > 1)
    )


def same_day_clashes(matches: DataFrame) -> DataFrame:
    """Teams recorded in more than one distinct match on one date of a competition."""
    return (
        team_matches(matches)
        .groupBy(*TEAM, "match_date")
        .agg(F.count_distinct("match_id").alias("matches"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("matches") > 1)
    )


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """A team name in Unicode NFC form, trimmed of white space and lower-cased."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def team_name_variants(matches: DataFrame) -> DataFrame:
    """Names within a competition that differ only by case, surrounding space or Unicode form.

    The fold runs once per distinct stored name of a competition (after a map-side
    combined count), not once per row.
    """
    names = matches.select(
        *COMPETITION, F.explode(F.array("home_team", "away_team")).alias("name")
    ).where(F.col("name").isNotNull())
    counted = names.groupBy(*COMPETITION, "name").agg(F.count(F.lit(1)).alias("n"))
    folded = counted.withColumn("folded", fold_name("name"))
    return (
        folded.groupBy(*COMPETITION, "folded")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("appearances"))
        .where(F.col("variants") > 1)
    )


def results_quality_report(matches: DataFrame) -> DataFrame:
    """Dirty rows of each competition, counted by kind."""
    r = F.col("result")
    return matches.groupBy(*COMPETITION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("match_date").isNull()).alias("null_dates"),
        F.count_if(r.isNull()).alias("null_results"),
        F.count_if(r.isNotNull() & ~r.isin(*codes.RESULT_CODES)).alias("unknown_results"),
        F.count_if(F.col("home_goals").isNull() | F.col("away_goals").isNull()).alias("null_goals"),
        F.count_if(_conflicting(matches)).alias("score_conflicts"),
        (F.count(F.lit(1)) - F.count_distinct("match_id")).alias("repeated_rows"),
    )


def competition_summary(matches: DataFrame) -> DataFrame:
    """One profile row per competition over its dated rows."""
    dated = F.col("match_date").isNotNull()
    r = F.col("result")
    both = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    per_match = matches.groupBy(*COMPETITION).agg(
        F.count_if(dated).alias("matches"),
        F.count_if(dated & (r == codes.HOME_WIN)).alias("home_wins"),
        F.count_if(dated & (r == codes.DRAW)).alias("draws"),
        F.count_if(dated & (r == codes.AWAY_WIN)).alias("away_wins"),
        F.count_if(dated & (r.isNull() | ~r.isin(*codes.RESULT_CODES))).alias("other_results"),
        F.coalesce(
            F.sum(F.when(dated & both, F.col("home_goals") + F.col("away_goals"))), F.lit(0)
        ).cast("long").alias("goals"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )
    names = matches.where(dated).select(
        *COMPETITION, F.explode(F.array("home_team", "away_team")).alias("name")
    )
    teams = names.groupBy(*COMPETITION).agg(F.count_distinct("name").alias("teams"))
    out = per_match.join(teams, COMPETITION, "left")
    return out.select(
        *COMPETITION, "matches", F.coalesce("teams", F.lit(0)).alias("teams"),
        "home_wins", "draws", "away_wins", "other_results", "goals", "first_date", "last_date",
    )


def approx_goal_quantiles(matches: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of goals per match per league, all seasons.

    ``percentile_approx`` keeps a bounded sketch per league (rank error 1/accuracy),
    merged across tasks, so no league's values are ever gathered in one place.
    """
    goals = (F.col("home_goals") + F.col("away_goals")).alias("goals")
    rows = matches.where(
        F.col("match_date").isNotNull() & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    ).select("league", goals)
    q = F.percentile_approx("goals", [0.5, 0.9], accuracy)
    return rows.groupBy("league").agg(F.count(F.lit(1)).alias("matches"), q.alias("_q")).select(
        "league", "matches", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


def approx_distinct_teams(matches: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimated number of distinct team names per league (a HyperLogLog sketch of ``2 ** lg_size`` slots)."""
    names = matches.select("league", F.explode(F.array("home_team", "away_team")).alias("name"))
    return names.groupBy("league").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_size)).cast("double").alias("teams_estimate")
    )


def _leaderboard(table: DataFrame, measure: str) -> DataFrame:
    order = [F.col(measure).desc_nulls_last(), F.col("team").asc_nulls_last()]
    return rank_within(table.select(*TEAM, measure), COMPETITION, order, "rank")


def team_leaderboard(matches: DataFrame) -> DataFrame:
    """Teams of each competition by total points, highest first."""
    return _leaderboard(team_points(team_matches(matches)), "points")


def goals_leaderboard(matches: DataFrame) -> DataFrame:
    """Teams of each competition by goals scored, highest first."""
    return _leaderboard(team_goals(team_matches(matches)), "goals_for")


def standings_order(matches: DataFrame) -> DataFrame:
    """Teams ranked within each competition by the tie-break ladder, on unrounded values."""
    rates = per_match_rates(team_matches(matches))
    ranked = rank_within(rates, COMPETITION, ladder(), "position")
    return ranked.select(
        *TEAM, "position", "points_per_match", "points", "goals_for_per_match",
        "goals_against_per_match", "goals_for",
    )


def league_leader(table: DataFrame, k: int = 1) -> DataFrame:
    """The top ``k`` teams of each competition's table."""
    if k < 1:
        raise ValueError("k must be positive")
    return table.where(F.col("position") <= k).select(*COMPETITION, "position", "team")


def _record_part(text: str, i: int) -> Column:
    return F.split(F.col(text), "-")[i].cast("long")


def form_table(table: DataFrame) -> DataFrame:
    """Teams ranked by points won in their latest ten matches, then by table position."""
    pts = 3 * _record_part("recent_record", 0) + _record_part("recent_record", 2)
    staged = table.select(*TEAM, "recent_record", pts.alias("form_points"), "position")
    order = [F.col("form_points").desc_nulls_last(), F.col("position").asc()]
    ranked = rank_within(staged, COMPETITION, order, "form_position")
    return ranked.select(*COMPETITION, "form_position", "team", "recent_record", "form_points", "position")


def previous_season(season: Column) -> Column:
    """Label of the season one year earlier: ``1999/00`` gives ``1998/99``."""
    year = F.substring(season, 1, 4).cast("int") - 1
    return F.when(
        season.rlike(r"^[0-9]{4}/[0-9]{2}$"),
        F.format_string("%04d/%02d", year, (year + 1) % 100),
    )


def team_season_history(table: DataFrame) -> DataFrame:
    """Each team's final position season by season, beside its previous season's position.

    The team count of each competition comes from an aggregate joined back (one row
    per competition), not a window over the competition, so no competition's rows
    need to meet in one task.
    """
    teams = table.groupBy(*COMPETITION).agg(F.count(F.lit(1)).alias("teams"))
    sized = table.select(*TEAM, "position", "points").join(teams, COMPETITION, "inner")
    prev = table.select(
        F.col("league").alias("_league"),
        F.col("season").alias("_season"),
        F.col("team").alias("_team"),
        F.col("position").alias("prev_position"),
    )
    cond = (
        (F.col("league") == F.col("_league"))
        & (previous_season(F.col("season")) == F.col("_season"))
        & F.col("team").eqNullSafe(F.col("_team"))
    )
    return sized.join(prev, cond, "left").select(
        *TEAM, "position", "teams", "points", "prev_position"
    )


def win_streak_of(streak: Column) -> Column:
    return F.when(streak.startswith("W"), F.substring(streak, 2, 10).cast("long")).otherwise(F.lit(0).cast("long"))


def streak_leaders(table: DataFrame) -> DataFrame:
    """The team or teams on the longest current winning run of each competition."""
    staged = table.select(*TEAM, win_streak_of(F.col("streak")).alias("win_streak"))
    best = staged.groupBy(*COMPETITION).agg(F.max("win_streak").alias("_best")).where(F.col("_best") > 0)
    return staged.join(best, COMPETITION, "inner").where(F.col("win_streak") == F.col("_best")).select(
        *TEAM, "win_streak"
    )


def venue_standings(matches: DataFrame, digits: int = 3) -> DataFrame:
    """Home-only and away-only tables of every competition, ranked by the standings ladder."""
    sides = team_matches(matches)
    totals = team_totals(sides, [*TEAM, "venue"])
    played = F.col("played")
    rated = totals.select(
        "*",
        (F.col("points").cast("double") / played).alias("points_per_match"),
        (F.col("goals_for").cast("double") / played).alias("goals_for_per_match"),
        (F.col("goals_against").cast("double") / played).alias("goals_against_per_match"),
    )
    ranked = rank_within(rated, [*COMPETITION, "venue"], ladder(), "position")
    return ranked.select(
        *COMPETITION, "venue", "position", "team",
        record_text("wins", "losses", "draws").alias("record"),
        "played", "points", rounded("points_per_match", digits).alias("points_per_match"),
        "goals_for", "goals_against",
    )


def standings_assemble(matches: DataFrame) -> DataFrame:
    """The standings row assembled by one-to-one joins of the separate per-team tables.

    Each part is its own operator; the joins pair rows by competition and team, with
    a null team name pairing with itself.  Teams missing from any part drop out.
    """
    sides = team_matches(matches)
    recent = recent_record(sides)
    parts = [
        record_strings(sides, recent),
        matches_played(sides).select(*TEAM, "played"),
        team_points(sides).select(*TEAM, "points"),
        team_goals(sides).select(*TEAM, "goals_for", "goals_against"),
        rounded_rates(sides),
        streak_label(streak_lengths(sides)),
        standings_order(matches).select(*TEAM, "position"),
    ]
    out = parts[0]
    for i, part in enumerate(parts[1:]):
        tag = f"_p{i}"
        right = part.select(*(F.col(c).alias(f"{tag}_{c}") if c in TEAM else F.col(c) for c in part.columns))
        cond = (
            (F.col("league") == F.col(f"{tag}_league"))
            & (F.col("season") == F.col(f"{tag}_season"))
            & F.col("team").eqNullSafe(F.col(f"{tag}_team"))
        )
        out = out.join(right, cond, "inner").drop(*(f"{tag}_{c}" for c in TEAM))
    return out.select(*STANDINGS_COLUMNS)

