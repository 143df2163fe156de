"""Per-match building blocks: points, outcome flags and the team-match unpivot.

``team_matches`` is the centre of every per-team job.  Each dated match becomes two
rows, one per side, so that home and away roles sit under one ``team`` key.  It is a
narrow transform (no shuffle): a generator over a two-element array of structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions import codes

TEAM_MATCH_COLUMNS = [
    "league",
    "season",
    "team",
    "match_id",
    "match_date",
    "venue",
    "outcome",
    "points",
    "goals_for",
    "goals_against",
    "result",
]


def match_points(matches: DataFrame) -> DataFrame:
    """League points of both sides of every match, from the result code alone.

    ``H`` gives 3 and 0, ``D`` 1 and 1, ``A`` 0 and 3; any other code or a null code
    gives null for both.  Goals never matter.  Every row is kept.
    """
    return matches.select(
        "match_id",
        "league",
        "season",
        "match_date",
        "home_team",
        "away_team",
        "result",
        codes.side_points("result", "H").alias("home_points"),
        codes.side_points("result", "A").alias("away_points"),
    )


def outcome_flags(matches: DataFrame) -> DataFrame:
    """Six 0/1 flags: win, draw and loss for the home side and for the away side.

    An unknown code gives 0 in all six; a null code gives null in all six.
    """
    r = "result"
    return matches.select(
        "match_id",
        "league",
        "season",
        "result",
        codes.flag(r, codes.HOME_WIN).alias("home_win"),
        codes.flag(r, codes.DRAW).alias("home_draw"),
        codes.flag(r, codes.AWAY_WIN).alias("home_loss"),
        codes.flag(r, codes.AWAY_WIN).alias("away_win"),
        codes.flag(r, codes.DRAW).alias("away_draw"),
        codes.flag(r, codes.HOME_WIN).alias("away_loss"),
    )


def team_matches(matches: DataFrame, *carry: str) -> DataFrame:
    """Unpivot dated matches into one row per side.

    Rows with a null ``match_date`` never count and are dropped; repeated rows are
    kept.  ``team`` is the name exactly as stored (null is a team of its own).
    ``outcome`` is ``W``/``D``/``L`` from that side's view, or null for an unknown or
    missing code; ``points`` follows the outcome; ``goals_for`` and
    ``goals_against`` are the side's own and the opponent's goals.  ``carry`` names
    extra match columns (such as ``as_of``) to keep on both rows.
    """
    sides = F.array(
        F.struct(
            F.col("home_team").alias("team"),
            F.lit("H").alias("venue"),
            codes.side_outcome("result", "H").alias("outcome"),
            F.col("home_goals").alias("goals_for"),
            F.col("away_goals").alias("goals_against"),
        ),
        F.struct(
            F.col("away_team").alias("team"),
            F.lit("A").alias("venue"),
            codes.side_outcome("result", "A").alias("outcome"),
            F.col("away_goals").alias("goals_for"),
            F.col("home_goals").alias("goals_against"),
        ),
    )
    rows = matches.where(F.col("match_date").isNotNull()).select(
        "league", "season", "match_id", "match_date", "result", *carry, F.inline(sides)
    )
    return rows.select(
        "league",
        "season",
        "team",
        "match_id",
        "match_date",
        "venue",
        "outcome",
        codes.outcome_points("outcome").alias("points"),
        "goals_for",
        "goals_against",
        "result",
        *carry,
    )
