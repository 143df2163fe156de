"""Goal quantiles of all eras, and links between team names, against plain readings."""

import collections
import datetime
import random
import unicodedata

import pytest

from pitchside import jobs
from pitchside.plans import profiles
from pitchside.plans.names import nearest_names
from pitchside.sources import store


def _goals(spark, folder):
    out = collections.defaultdict(list)
    for r in spark.read.parquet(f"{folder}/results.parquet").collect():
        if None not in (r.match_date, r.home_goals, r.away_goals):
            out[r.league, r.season].append(r.home_goals + r.away_goals)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_quantiles_of_every_era(spark, data_dir, name):
    goals = _goals(spark, f"{data_dir}/{name}")
    got = {(r.league, r.first_season, r.last_season): r for r in jobs.goal_profile_sketches(spark, f"{data_dir}/{name}").collect()}
    seasons = collections.defaultdict(list)
    for league, season in sorted(goals):
        seasons[league].append(season)
    spans = {(league, a, b) for league, own in seasons.items() for a in own for b in own if a <= b}
    assert set(got) == spans
    for league, first, last in spans:
        values, row = sorted(g for s in seasons[league] if first <= s <= last for g in goals[league, s]), got[league, first, last]
        n = len(values)
        assert row.matches == n
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            wanted = -(-n * int(share * 10) // 10)
            assert ranks and ranks[0] - 0.01 * n <= wanted <= ranks[-1] + 0.01 * n


def test_spans_exchange_each_sketch_once(spark, tmp_path):
    matches = spark.createDataFrame(  # invented scores of one league
        [("L", f"{y}", datetime.date(y, 9, d), g, 1) for y in range(2000, 2012) for d in (1, 2) for g in range(4)],
        "league string, season string, match_date date, home_goals int, away_goals int")
    profiles.store_sketches(matches, str(tmp_path))
    spans = profiles.era_profiles(spark, str(tmp_path))
    assert {(r.matches, r.p50, r.p90) for r in spans.collect()} == {(8 * n, 2.0, 4.0) for n in range(1, 13)}
    plan = spans._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" not in plan and "kll_merge_agg" not in plan


def test_a_new_season_leaves_other_summaries(spark, data_dir, tmp_path):
    matches = spark.read.parquet(f"{data_dir}/sf0.001/results.parquet")
    last = matches.agg({"season": "max"}).first()[0]
    folder = str(tmp_path)
    profiles.store_sketches(matches.where(matches.season < last), folder)
    profiles.store_sketches(matches.where(matches.season == last), folder)
    assert profiles.era_profiles(spark, folder).count() == jobs.goal_profile_sketches(spark, f"{data_dir}/sf0.001").count()
    newest = spark.read.parquet(f"{folder}/{store.completed_runs(spark, folder)[-1]}")
    assert [r.season for r in newest.select("season").distinct().collect()] == [last]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _nearest(unknown, known, most):
    out = set()
    for name in unknown:
        near = [(distance(name, k), k) for k in known if abs(len(k) - len(name)) <= most]
        least = min(near, default=(most + 1,))[0]
        out |= {(name, k, d) for d, k in near if d == least <= most}
    return out


@pytest.mark.parametrize("most", [1, 2, 3])
def test_nearest_names_equal_all_pairs(spark, most):
    draw = random.Random(most)
    word = lambda: "".join(draw.choice("abcé") for _ in range(draw.randrange(9)))  # empty and very short ones too
    unknown, known = {word() for _ in range(150)}, {word() for _ in range(300)}
    frames = [spark.createDataFrame([(x,) for x in sorted(names)], "name string") for names in (unknown, known)]
    found = nearest_names(*frames, most)
    assert {tuple(r) for r in found.collect()} == _nearest(unknown, known, most)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and plan.count("Join Inner, (") == plan.count("Join Inner")


def test_links_of_the_stored_names(spark, data_dir):
    folder = f"{data_dir}/odd"
    fold = lambda s: unicodedata.normalize("NFC", s).strip().lower()
    counts = collections.Counter(fold(n) for r in jobs.match_csv_scan(spark, folder).collect() for n in (r.home_team, r.away_team) if n is not None)
    known = {fold(n) for r in spark.read.parquet(f"{folder}/results.parquet").select("home_team", "away_team").collect() for n in r if n is not None}
    unknown = set(counts) - known
    near = _nearest(unknown, known, 2)
    want = {(n, k, d, counts[n]) for n, k, d in near} | {(n, None, None, counts[n]) for n in unknown - {x[0] for x in near}}
    assert {tuple(r) for r in jobs.team_name_links(spark, folder).collect()} == want and want
