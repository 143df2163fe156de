"""The standings table: ranked records, points, goals, rates, form and streak.

Plan shape for any set of competitions (one, or the whole archive):

* the team-match unpivot is a narrow generator over the scanned rows;
* totals are one hash aggregation keyed by competition and team, with partial
  aggregation before the shuffle, so repeated rows and large teams cost nothing
  extra;
* form is a per-team top-n (``WindowGroupLimit`` before and after the shuffle),
  so no task receives more than n rows of one team from any input partition;
* the two per-team results meet in a union and a regroup on the team key (a null
  team name is a team of its own and groups with itself);
* ranking is a window per competition over one row per team.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.dates import check_season_label, parse_cutoff
from pitchside.functions.formatting import record_text, streak_text
from pitchside.operators.form import team_form
from pitchside.operators.ranking import rank_within
from pitchside.operators.rates import RATE_COLUMNS, points_pct, rounded
from pitchside.operators.sides import team_matches
from pitchside.operators.tallies import total_columns
from pitchside.rules import COMPETITION, DEFAULT_RULES, STANDINGS_COLUMNS, Rules

_FORM_COLUMNS = [
    "recent_wins",
    "recent_losses",
    "recent_draws",
    "win_streak",
    "loss_streak",
    "draw_streak",
]


def ladder(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """The tie-break ladder, nulls last on every key, team names in binary order."""
    team = F.col("team").asc_nulls_last()
    if rules.rank_by == "goal_difference":
        return [*(F.col(c).desc_nulls_last() for c in ("points", "goal_difference", "goals_for")), team]
    return [
        F.col("points_per_match").desc_nulls_last(),
        F.col("points").desc_nulls_last(),
        F.col("goals_for_per_match").desc_nulls_last(),
        F.col("goals_against_per_match").asc_nulls_last(),
        F.col("goals_for").desc_nulls_last(),
        team,
    ]


def combine_per_team(keys: Sequence[str], *parts: DataFrame) -> DataFrame:
    """Put per-team tables (one row per key each) side by side.

    A union and a regroup rather than joins: grouping treats a null team name as a
    key of its own, and the per-team tables are small beside the match rows.
    """
    keys = list(keys)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    values = [c for c in merged.columns if c not in keys]
    return merged.groupBy(*keys).agg(*(F.max(c).alias(c) for c in values))


def team_metrics(sides: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every per-team total and form count, one row per ``keys`` + team, unranked and unfiltered."""
    team_keys = [*keys, "team"]
    totals = sides.groupBy(*team_keys).agg(*total_columns())
    form = team_form(sides, team_keys, rules.recent_n, rules.streak_cap)
    return combine_per_team(team_keys, totals, form)


def with_rates(metrics: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the four unrounded rates and the goal difference."""
    played = F.col("played")
    return metrics.select(
        "*",
        (F.col("points").cast("double") / played).alias("points_per_match"),
        points_pct(rules).alias("points_pct"),
        (F.col("goals_for").cast("double") / played).alias("goals_for_per_match"),
        (F.col("goals_against").cast("double") / played).alias("goals_against_per_match"),
        (F.col("goals_for") - F.col("goals_against")).cast("long").alias("goal_difference"),
    )


def qualifying(metrics: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Teams that make the table: under the default rules, both venues played."""
    if rules.require_both_venues:
        return metrics.where((F.col("home_played") > 0) & (F.col("away_played") > 0))
    return metrics.where(F.col("played") > 0)


def format_table(ranked: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The standings columns from ranked metrics: records as text, rates rounded."""
    keys = list(keys)
    extra = [k for k in keys if k not in COMPETITION]
    if rules.rank_by == "goal_difference":
        extra.append("goal_difference")
    out = []
    for name in STANDINGS_COLUMNS:
        if name == "record":
            out.append(record_text("wins", "losses", "draws").alias(name))
        elif name == "home_record":
            out.append(record_text("home_wins", "home_losses", "home_draws").alias(name))
        elif name == "away_record":
            out.append(record_text("away_wins", "away_losses", "away_draws").alias(name))
        elif name == "recent_record":
            out.append(record_text("recent_wins", "recent_losses", "recent_draws").alias(name))
        elif name == "streak":
            out.append(streak_text("win_streak", "loss_streak", "draw_streak").alias(name))
        elif name in RATE_COLUMNS:
            out.append(rounded(name, rules.digits).alias(name))
        elif name in ("played", "points", "goals_for", "goals_against", "position"):
            out.append(F.col(name).cast("long").alias(name))
        else:
            out.append(F.col(name))
    return ranked.select(*out, *extra)


def standings_table(
    sides: DataFrame,
    keys: Sequence[str] = COMPETITION,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ranked standings of every group ``keys`` (a competition, or a competition and a date)."""
    metrics = qualifying(with_rates(team_metrics(sides, keys, rules), rules), rules)
    ranked = rank_within(metrics, keys, ladder(rules), "position")
    return format_table(ranked, keys, rules)


def select_competition(matches: DataFrame, season: str, league: str | None = None) -> DataFrame:
    """Matches of one season, optionally one league; the season label is checked first."""
    check_season_label(season)
    cond = F.col("season") == F.lit(season)
    if league is not None:
        cond = cond & (F.col("league") == F.lit(league))
    return matches.where(cond)


def standings(
    matches: DataFrame,
    as_of: _dt.date | str,
    season: str,
    league: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The ranked table of one season (one league, or each league) as of an inclusive date.

    ``as_of`` is a ``datetime.date`` or month-first ``MM/DD/YYYY`` text; anything else,
    or a malformed season label, raises ``ValueError``.
    """
    cutoff = parse_cutoff(as_of)
    scoped = select_competition(matches, season, league).where(F.col("match_date") <= F.lit(cutoff))
    return standings_table(team_matches(scoped), COMPETITION, rules)


def standings_all_seasons(matches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The final table of every competition in the archive, over all its dated matches."""
    return standings_table(team_matches(matches), COMPETITION, rules)
