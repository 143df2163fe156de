"""The clean archive and the jobs on teams' past, against plain-Python readings."""

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.plans import  refresh
from pitchside.plans.standings import standings_all_seasons
from pitchside.rules import GOAL_DIFFERENCE_RULES
from pitchside.sources import store
from tests.conftest import make_results

D = dt.date


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def plain_clean(rows):
    fold = lambda s: unicodedata.normalize("NFC", s).strip().lower()
    seen, usual = Counter(), {}
    for r in rows:
        seen.update((r["league"], r["season"], n) for n in (r["home_team"], r["away_team"]) if n is not None)
    for (league, season, name), n in sorted(seen.items(), key=lambda x: (-x[1], x[0][2].encode())):
        usual.setdefault((league, season, fold(name)), name)
    best = {}
    for r in rows:
        home, away = (None if n is None else usual[r["league"], r["season"], fold(n)] for n in (r["home_team"], r["away_team"]))
        code = (r["result"] or "").strip().upper()
        if r["match_date"] is None or home is None or away is None or home == away or code not in ("H", "D", "A"):
            continue
        key = (r["league"], r["season"], home, away)
        value = (r["loaded_at"], r["match_id"], r["match_date"], r["home_goals"], r["away_goals"], code)
        if key not in best or value[:2] > best[key][:2]:
            best[key] = value
    return {k: (v[1], v[2], v[3], v[4], v[5], v[0]) for k, v in best.items()}


@pytest.fixture(scope="module")
def fixtures(spark, folder):
    """Plain clean archive by fixture: (match_id, match_date, home_goals, away_goals, result, loaded_at)."""
    return plain_clean(spark.read.parquet(f"{folder}/results.parquet").collect())


def team_rows(fixtures):
    """Each team's matches in order: (date, id, outcome, points)."""
    teams = defaultdict(list)
    for (league, season, home, away), (match_id, date, _, _, code, _) in fixtures.items():
        for team, win in ((home, "H"), (away, "A")):
            outcome = "T" if code == "D" else "W" if code == win else "L"
            teams[league, season, team].append((date, match_id, outcome, {"W": 3, "T": 1, "L": 0}[outcome]))
    return {k: sorted(v) for k, v in teams.items()}


def test_clean_archive_is_written_once_per_fixture(spark, folder, fixtures):
    for _ in range(2):  # a rerun gives the same archive
        rows = jobs.clean_match_archive(spark, folder).collect()
        assert len(rows) == len(fixtures)
        assert {tuple(r)[:4]: tuple(r)[4:] for r in rows} == fixtures


def test_longest_runs(spark, folder, fixtures):
    runs = defaultdict(list)
    for (league, season, team), rows in team_rows(fixtures).items():
        for kind, run in groupby(rows, key=lambda r: r[2]):
            run = list(run)
            runs[league, kind].append((len(run), season, team, run[0][0], run[-1][0]))
    want = [(league, kind, season, team, n, first, last) for (league, kind), own in runs.items()
            for n, season, team, first, last in own if n == max(own)[0]]
    assert sorted(map(tuple, jobs.streak_records(spark, folder).collect())) == sorted(want)


def test_title_dates(spark, folder, fixtures):
    latest = max(r[0] for r in spark.read.parquet(f"{folder}/results.parquet").select("season").collect())
    competitions = defaultdict(dict)
    for (league, season, team), rows in team_rows(fixtures).items():
        if season < latest:
            competitions[league, season][team] = rows
    want = {}
    for key, teams in competitions.items():
        want[key] = (None,) * 4
        for day in sorted({r[0] for rows in teams.values() for r in rows}):
            points = {t: sum(r[3] for r in rows if r[0] <= day) for t, rows in teams.items()}
            left = {t: sum(r[0] > day for r in rows) for t, rows in teams.items()}
            leader = max(points, key=points.get)
            if all(points[leader] > points[t] + 3 * left[t] for t in teams if t != leader):
                want[key] = (day, leader, points[leader], left[leader])
                break
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.title_decided(spark, folder).collect()} == want


def test_meetings(spark, folder):
    pairs = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/results.parquet").collect():
        home, away = r["home_team"], r["away_team"]
        if r["match_date"] and home is not None and away is not None and home != away:
            first = home.encode() < away.encode()
            outcome = r["result"] and {"H": "W" if first else "L", "A": "L" if first else "W", "D": "D"}.get(r["result"], "?")
            goals = (r["home_goals"], r["away_goals"])
            pairs[r["league"], r["season"], *((home, away) if first else (away, home))].append((outcome, *(goals if first else goals[::-1])))
    total = lambda values: None if None in values else sum(values)
    want = {}
    for key, rows in pairs.items():
        outcomes, scored, conceded = zip(*rows)
        counts = [None if None in outcomes else outcomes.count(c) for c in "WLD"]
        want[key] = (len(rows), *counts, total(scored), total(conceded))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in jobs.head_to_head_record(spark, folder).collect()} == want


def test_goal_difference_ladder(spark, folder):
    matches = spark.read.parquet(f"{folder}/results.parquet")
    classic = {(r["league"], r["season"], r["team"]): r.asDict() for r in standings_all_seasons(matches).collect()}
    tables = defaultdict(list)
    for r in standings_all_seasons(matches, GOAL_DIFFERENCE_RULES).collect():
        line, old = r.asDict(), classic.pop((r["league"], r["season"], r["team"]))
        known = None not in (r["goals_for"], r["goals_against"])
        assert line.pop("goal_difference") == (r["goals_for"] - r["goals_against"] if known else None)
        assert line | {"position": 0} == old | {"position": 0}
        tables[r["league"], r["season"]].append(r)
    assert not classic
    last = lambda v: (v is None, -(v or 0))
    for table in tables.values():
        order = sorted(table, key=lambda r: (last(r["points"]), last(r["goal_difference"]), last(r["goals_for"]), r["team"] is None, (r["team"] or "").encode()))
        assert [r["position"] for r in order] == list(range(1, len(table) + 1))


def test_refresh_replaces_changed_tables_only(spark, folder):
    root, matches = store.fresh_folder(spark, "refresh-test"), spark.read.parquet(f"{folder}/results.parquet")
    since = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
    loaded = F.col("loaded_at") <= F.lit(since)
    key = lambda r: (r["league"], r["season"], r["team"])
    old = {key(r): r for r in standings_all_seasons(matches.where(loaded)).collect()}
    new = {key(r): r for r in standings_all_seasons(matches).collect()}
    report = refresh.standings_refresh(matches, since, root).collect()
    want = {k: (r["position"], old[k]["position"] if k in old else None) for k, r in new.items() if old.get(k) != r}
    assert {key(r): (r["position"], r["previous_position"]) for r in report} == want and len(report) == len(want)
    stored = store.read_latest(spark, root, standings_all_seasons(matches).schema)
    assert {key(r): r for r in stored.collect()} == new
    assert refresh.standings_refresh(matches, since, root).count() == 0
    assert refresh.standings_refresh(matches, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc), root).count() == 0


def test_refresh_stores_many_competitions_in_few_files(spark):
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(2 * c + n, f"L{c}", "2018/19", dt.date(2019, 1, 1 + n), *sides, 1, 0, "H")  # invented matches
            for c in range(60) for n, sides in enumerate((("A", "B"), ("B", "A")))]
    root, matches = store.fresh_folder(spark, "refresh-files"), make_results(spark, rows).withColumn("loaded_at", F.lit(at))
    assert refresh.standings_refresh(matches, at - dt.timedelta(1), root).count() == 120
    stored = store.read_latest(spark, root, standings_all_seasons(matches).schema)
    assert stored.count() == 120 and len(stored.inputFiles()) < 30
