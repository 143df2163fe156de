"""Uncapped form equals a plain-Python reading of each team's latest-first matches."""

import datetime as dt

from pitchside.operators.form import recent_matches, team_form
from pitchside.operators.sides import team_matches
from tests.conftest import make_results


def _latest_first(rows):
    # Latest date first with undated matches last, then match id and venue descending.
    return sorted(rows, key=lambda r: (r.match_date is not None, r.match_date or dt.date.min, r.match_id, r.venue),
                  reverse=True)


def _run(rows, code):
    n = 0
    for r in rows:
        if r.outcome != code:
            break
        n += 1
    return n


def test_uncapped_form_brute_force(spark, data_dir):
    sides = team_matches(spark.read.parquet(f"{data_dir}/odd/results.parquet"))
    got = {(r.league, r.season, r.team): tuple(r)[3:] for r in team_form(sides, streak_cap=None).collect()}
    teams = {}
    for r in sides.select("league", "season", "team", "match_date", "match_id", "venue", "outcome").collect():
        teams.setdefault((r.league, r.season, r.team), []).append(r)
    want = {}
    for key, rows in teams.items():
        rows = _latest_first(rows)
        cols = []
        for code in ("W", "L", "D"):
            cols += [sum(r.outcome == code for r in rows[:10]), _run(rows, code)]
        want[key] = tuple(cols)
    assert got == want
    assert max(max(v[1], v[3], v[5]) for v in want.values()) > 15


def test_recent_matches_of_a_heavily_copied_match(spark):
    # Made-up archive: the latest match is stored four times, an earlier one thirty times.
    day = dt.date(2000, 8, 1)
    early = (1, "L", "2000/01", day, "A", "B", 1, 0, "H")
    late = (2, "L", "2000/01", day + dt.timedelta(days=7), "B", "A", 1, 0, "H")
    got = recent_matches(team_matches(make_results(spark, [early] * 30 + [late] * 4)), 6).where("team = 'A'").collect()
    assert [(r.recency, r.match_id, r.outcome) for r in sorted(got, key=lambda r: r.recency)] == [
        (1, 2, "L"), (2, 2, "L"), (3, 2, "L"), (4, 2, "L"), (5, 1, "W"), (6, 1, "W")]
