"""DuckDB SQL that states what the queries return, as an independent check.

Each result's SQL is its own file, named for what it computes, in the package
that holds the query's code: per-team operators in ``pitchside/operators``,
standings and reports in ``pitchside/plans``, feed checks in ``pitchside/sources``.  Per-team results share three building blocks: the team rows, the
venue totals paired by team, and the latest-first form.  The SQL reads the stored
tables as views under their own names (``results``, ``feed_lines``, ...).
"""

from __future__ import annotations

from importlib import resources

_PARTS = {
    "rows": ["team_rows.sql"],
    "paired": ["team_rows.sql", "venue_totals.sql"],
    "form": ["team_rows.sql", "form.sql"],
    "all": ["team_rows.sql", "venue_totals.sql", "form.sql"],
}

# Query name -> (building blocks, result SQL file).
ORACLE_FILES: dict[str, tuple[str | None, str]] = {
    "away_record": ("paired", "away_record.sql"),
    "overall_record": ("paired", "overall_record.sql"),
    "team_points": ("paired", "team_points.sql"),
    "team_goals": ("paired", "team_goals.sql"),
    "matches_played": ("paired", "matches_played.sql"),
    "venue_join": ("paired", "venue_join.sql"),
    "per_match_rates": ("paired", "per_match_rates.sql"),
    "points_pct": ("paired", "points_pct.sql"),
    "rounded_rates": ("paired", "rounded_rates.sql"),
    "standings_order": ("paired", "standings_order.sql"),
    "team_leaderboard": ("paired", "points_leaderboard.sql"),
    "goals_leaderboard": ("paired", "goals_leaderboard.sql"),
    "recent_record": ("form", "recent_record.sql"),
    "streak_lengths": ("form", "streak_lengths.sql"),
    "streak_label": ("form", "streak_label.sql"),
    "record_strings": ("all", "record_strings.sql"),
    "standings_all_seasons": ("all", "final_tables.sql"),
    "standings_assemble": ("all", "final_tables.sql"),
    "team_day_results": ("rows", "team_day_results.sql"),
    "team_matches": ("rows", "team_rows_out.sql"),
    "same_day_clashes": ("rows", "same_day_clashes.sql"),
    "results_rollup": ("rows", "results_rollup.sql"),
    "match_points": (None, "match_points.sql"),
    "outcome_flags": (None, "outcome_flags.sql"),
    "matches_as_of": (None, "matches_as_of.sql"),
    "season_select": (None, "season_select.sql"),
    "result_score_conflicts": (None, "score_conflicts.sql"),
    "duplicate_fixtures": (None, "duplicate_fixtures.sql"),
    "results_quality_report": (None, "quality_counts.sql"),
    "competition_summary": (None, "competition_profile.sql"),
    "feed_layouts": (None, "header_layouts.sql"),
}

# The flagship table's competition and cutoff, as a filter on the archive.
_FLAGSHIP_SCOPE = (
    "(SELECT * FROM results WHERE league = 'AM1' AND season = '1993/94'"
    " AND match_date <= DATE '1994-01-15') AS results"
)


# Packages holding SQL files, searched in this order.
_HOMES = ("pitchside.operators", "pitchside.plans", "pitchside.sources")


def _read(name: str) -> str:
    for home in _HOMES:
        path = resources.files(home).joinpath(name)
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise FileNotFoundError(name)


def compose(parts: str | None, result: str) -> str:
    """Building blocks followed by the result SQL, as one statement."""
    blocks = [_read(f) for f in _PARTS[parts]] if parts else []
    return "\n".join([*blocks, _read(result)])


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    out = {name: compose(parts, result) for name, (parts, result) in ORACLE_FILES.items()}
    out["standings"] = compose("all", "final_tables.sql").replace("FROM results", "FROM " + _FLAGSHIP_SCOPE)
    return out
