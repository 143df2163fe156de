"""Standings rules and the column layout of a standings table."""

from __future__ import annotations

from dataclasses import dataclass

# A competition is one league in one season.
COMPETITION = ["league", "season"]

# Points for a win, a draw and a loss.  There are no deductions.
POINTS_WIN = 3
POINTS_DRAW = 1
POINTS_LOSS = 0

# Columns of a standings table, in order.
STANDINGS_COLUMNS = [
    "league",
    "season",
    "position",
    "team",
    "record",
    "home_record",
    "away_record",
    "played",
    "points",
    "points_per_match",
    "points_pct",
    "goals_for",
    "goals_for_per_match",
    "goals_against",
    "goals_against_per_match",
    "recent_record",
    "streak",
]


@dataclass(frozen=True)
class Rules:
    """How a standings table is built.

    The defaults give the classic table:

    * ``pct_formula="product"``: ``points_pct`` is ``(points / 3) * played``, which is
      not a share (90 points from 38 matches gives 1140).  ``"share"`` gives the
      conventional ``points / (3 * played)``.
    * ``require_both_venues=True``: a team appears only once it has played at least
      one home and one away match.  ``False`` keeps every team that has played, with
      ``0-0-0`` for a venue it has not played at.
    * ``streak_cap=15``: only the latest 15 matches are looked at for the streak, so a
      run of 16 wins reads ``W15``.  ``None`` lifts the cap.
    * ``recent_n=10``: the form column covers the latest ten matches.
    * ``digits=3``: the four rates are rounded half-to-even to three places, after
      ranking.
    * ``rank_by="points_per_match"``: teams are ranked by points per match first.
      ``"goal_difference"`` ranks by points, then goal difference, then goals scored, and
      adds a ``goal_difference`` column.
    """

    pct_formula: str = "product"
    require_both_venues: bool = True
    streak_cap: int | None = 15
    recent_n: int = 10
    digits: int = 3
    rank_by: str = "points_per_match"

    def __post_init__(self) -> None:
        if self.pct_formula not in ("product", "share"):
            raise ValueError(f"pct_formula must be 'product' or 'share', not {self.pct_formula!r}")
        if self.rank_by not in ("points_per_match", "goal_difference"):
            raise ValueError(f"rank_by must be 'points_per_match' or 'goal_difference', not {self.rank_by!r}")
        if self.streak_cap is not None and self.streak_cap < 1:
            raise ValueError("streak_cap must be a positive number or None")
        if self.recent_n < 1:
            raise ValueError("recent_n must be positive")


DEFAULT_RULES = Rules()

# The conventional rules: a true points share, every team that has played, no cap.
CONVENTIONAL_RULES = Rules(pct_formula="share", require_both_venues=False, streak_cap=None)

# The ladder of most leagues: points, goal difference, goals scored.
GOAL_DIFFERENCE_RULES = Rules(rank_by="goal_difference")
