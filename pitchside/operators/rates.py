"""Per-match rates, the points percentage and their rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.tallies import TEAM, both_venues, team_totals
from pitchside.rules import DEFAULT_RULES, Rules

RATE_COLUMNS = ["points_per_match", "points_pct", "goals_for_per_match", "goals_against_per_match"]


def per_match(value: str, played: str = "played") -> Column:
    """``value / played`` as a double; null when either is null."""
    return F.col(value).cast("double") / F.col(played)


def points_pct(rules: Rules = DEFAULT_RULES) -> Column:
    """The standings' points percentage column.

    ``product`` is ``(points / 3) * played`` - the classic table's formula, which is
    not a share; ``share`` is the conventional ``points / (3 * played)``.
    """
    if rules.pct_formula == "share":
        return F.col("points").cast("double") / (F.lit(3) * F.col("played"))
    return F.col("points").cast("double") / F.lit(3) * F.col("played")


def with_rates(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the four unrounded rates to a per-team totals table."""
    return totals.select(
        "*",
        per_match("points").alias("points_per_match"),
        points_pct(rules).alias("points_pct"),
        per_match("goals_for").alias("goals_for_per_match"),
        per_match("goals_against").alias("goals_against_per_match"),
    )


def rounded(c: str, digits: int = 3) -> Column:
    """Round half to even at ``digits`` places (17/16 = 1.0625 gives 1.062)."""
    return F.bround(F.col(c), digits)


def per_match_rates(sides: DataFrame) -> DataFrame:
    """Points and goals per match played, unrounded, for teams at both venues."""
    t = with_rates(both_venues(team_totals(sides)))
    return t.select(
        *TEAM,
        "played",
        "points",
        "goals_for",
        "goals_against",
        "points_per_match",
        "goals_for_per_match",
        "goals_against_per_match",
    )


def points_pct_table(sides: DataFrame) -> DataFrame:
    """The classic points percentage beside the conventional points share."""
    t = both_venues(team_totals(sides))
    return t.select(
        *TEAM,
        "played",
        "points",
        points_pct(Rules(pct_formula="product")).alias("points_pct"),
        points_pct(Rules(pct_formula="share")).alias("points_share"),
    )


def rounded_rates(sides: DataFrame, digits: int = 3) -> DataFrame:
    """The four derived measures rounded half to even; nulls stay null."""
    t = with_rates(both_venues(team_totals(sides)))
    return t.select(*TEAM, *(rounded(c, digits).alias(c) for c in RATE_COLUMNS))
