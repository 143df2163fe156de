"""Reports derived from the archive and from final tables, against plain-Python versions."""

import math
import unicodedata

import pytest

from pitchside.plans import reports
from pitchside.plans.standings import standings_all_seasons
from pitchside.sources.archive import read_results


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return read_results(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def finals(odd):
    return standings_all_seasons(odd).collect()


def _by_competition(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r.league, r.season), []).append(r)
    return groups.items()


def _wld(text):
    w, l, d = (int(x) for x in text.split("-"))
    return w, l, d


def test_form_table_ranks_latest_ten(odd, finals):
    got = {(r.league, r.season, r.team): (r.form_position, r.form_points, r.position)
           for r in reports.form_table(standings_all_seasons(odd)).collect()}
    want = {}
    for (league, season), g in _by_competition(finals):
        pts = [3 * _wld(r.recent_record)[0] + _wld(r.recent_record)[2] for r in g]
        order = sorted(zip((-p for p in pts), (r.position for r in g), (r.team for r in g)), key=lambda x: x[:2])
        for i, (neg, pos, team) in enumerate(order, start=1):
            want[(league, season, team)] = (i, -neg, pos)
    assert got == want


def test_streak_leaders_lists_all_tied(odd, finals):
    got = sorted(map(repr, ((r.league, r.season, r.team, r.win_streak)
                            for r in reports.streak_leaders(standings_all_seasons(odd)).collect())))
    want = []
    for (league, season), g in _by_competition(finals):
        runs = [(int(r.streak[1:]) if r.streak.startswith("W") else 0, r.team) for r in g]
        best = max(n for n, _ in runs)
        if best > 0:
            want += [(league, season, t, n) for n, t in runs if n == best]
    assert got == sorted(map(repr, want))


def test_season_history_links_previous_season(odd, finals):
    got = {(r.league, r.season, r.team): (r.position, r.teams, r.points, r.prev_position)
           for r in reports.team_season_history(standings_all_seasons(odd)).collect()}
    sizes = {k: len(g) for k, g in _by_competition(finals)}
    pos = {(r.league, r.season, r.team): r.position for r in finals}

    def previous(season):
        y = int(season[:4]) - 1
        return f"{y:04d}/{(y + 1) % 100:02d}"

    want = {
        (r.league, r.season, r.team): (
            r.position, sizes[(r.league, r.season)], r.points, pos.get((r.league, previous(r.season), r.team))
        )
        for r in finals
    }
    assert got == want


def test_name_variants(odd):
    got = sorted((r.league, r.season, r.folded, r.variants, r.appearances)
                 for r in reports.team_name_variants(odd).collect())
    rows = odd.select("league", "season", "home_team", "away_team").collect()
    names, counts = {}, {}
    for r in rows:
        for name in (r.home_team, r.away_team):
            if name is None:
                continue
            key = (r.league, r.season, unicodedata.normalize("NFC", name).strip().lower())
            names.setdefault(key, set()).add(name)
            counts[key] = counts.get(key, 0) + 1
    want = sorted((*k, len(v), counts[k]) for k, v in names.items() if len(v) > 1)
    assert got == want


def test_goal_quantiles_within_rank_error(spark, data_dir):
    m = read_results(spark, f"{data_dir}/sf0.01")
    got = {r.league: r for r in reports.approx_goal_quantiles(m).collect()}
    rows = m.where("match_date is not null and home_goals is not null and away_goals is not null").select(
        "league", "home_goals", "away_goals").collect()
    values = {}
    for r in rows:
        values.setdefault(r.league, []).append(r.home_goals + r.away_goals)
    assert set(got) == set(values)
    for league, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[league].matches == n
        for q, v in ((0.5, got[league].p50), (0.9, got[league].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_teams_within_five_percent(spark, data_dir):
    m = read_results(spark, f"{data_dir}/sf0.01")
    got = {r.league: r.teams_estimate for r in reports.approx_distinct_teams(m).collect()}
    exact = {}
    for r in m.select("league", "home_team", "away_team").collect():
        s = exact.setdefault(r.league, set())
        s.update(n for n in (r.home_team, r.away_team) if n is not None)
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
