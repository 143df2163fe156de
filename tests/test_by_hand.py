"""Small jobs on a few made-up matches, with results worked out by hand."""

import datetime as dt

import pytest

from pitchside.operators import form, tallies
from pitchside.operators.sides import team_matches
from pitchside.plans import reports
from pitchside.plans.standings import standings_all_seasons
from tests.conftest import make_results

DAYS = [dt.date(2000, 9, d) for d in range(1, 7)]


@pytest.fixture(scope="module")
def matches(spark):
    return make_results(spark, [
        (1, "L1", "2000/01", DAYS[0], "Ash", "Birch", 2, 0, "H"),
        (2, "L1", "2000/01", DAYS[1], "Birch", "Ash", 1, 1, "D"),
        (3, "L1", "2000/01", DAYS[2], "Ash", "Cedar", 0, 1, "A"),
        (4, "L1", "2000/01", DAYS[3], "Cedar", "Ash", 0, 0, None),
        (5, "L2", "2000/01", DAYS[4], "Elm", "Fir", 1, 0, "H"),
        (6, "L2", "2000/01", DAYS[5], "Fir", "Elm", 0, 1, "A"),
    ])


def test_recent_matches_start_from_the_latest(matches):
    rows = form.recent_matches(team_matches(matches), 2).where("team = 'Ash'").orderBy("recency").collect()
    assert [tuple(r)[3:] for r in rows] == [(1, 4, DAYS[3], "A", None), (2, 3, DAYS[2], "H", "L")]


def test_timeline_and_its_flags(matches):
    timeline = tallies.team_timeline(team_matches(matches)).where("team = 'Ash'")
    none = (None,) * 3
    assert [tuple(r)[3:] for r in timeline.orderBy("match_date").collect()] == [
        (DAYS[0], 1, 0, 0, *none), (DAYS[1], *none, 0, 0, 1), (DAYS[2], 0, 1, 0, *none), (DAYS[3], *none, *none)]
    assert [tuple(r)[3:] for r in tallies.timeline_flags(timeline).orderBy("match_date").collect()] == [
        (DAYS[0], 1, 0, 0), (DAYS[1], 0, 0, 1), (DAYS[2], 0, 1, 0), (DAYS[3], 0, 0, 0)]


def test_leaders(matches):
    tables = standings_all_seasons(matches.where("league = 'L2'"))
    assert [tuple(r) for r in reports.league_leader(tables).collect()] == [("L2", "2000/01", 1, "Elm")]
    assert {tuple(r)[2:] for r in reports.league_leader(tables, 2).collect()} == {(1, "Elm"), (2, "Fir")}


def test_venue_standings(matches):
    rows = reports.venue_standings(matches.where("league = 'L1' and result is not null")).collect()
    assert {tuple(r)[2:] for r in rows} == {
        ("H", 1, "Ash", "1-1-0", 2, 3, 1.5, 2, 1), ("H", 2, "Birch", "0-0-1", 1, 1, 1.0, 1, 1),
        ("A", 1, "Cedar", "1-0-0", 1, 3, 3.0, 1, 0), ("A", 2, "Ash", "0-0-1", 1, 1, 1.0, 1, 1), ("A", 3, "Birch", "0-1-0", 1, 0, 0.0, 0, 2)}
