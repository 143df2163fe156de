"""Missing fixtures, fixture histories and forecasts against plain-Python readings and their own laws."""

import datetime
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.operators.linked import linked_sets
from pitchside.plans.fixtures import missing_fixtures
from pitchside.plans.forecasts import match_outcome_forecasts
from pitchside.sources import feed, store, versions
from pitchside.sources.archive import read_table


@pytest.mark.parametrize("most_links", [1000, 2, 0])  # all groups in one task each, one of them, none
def test_linked_sets_are_the_same_for_large_groups(spark, most_links):
    links = [("x", "c", "b"), ("x", "d", "c"), ("x", "f", "e"), ("y", "b", "a"), ("y", "c", "c")]
    got = linked_sets(spark.createDataFrame(links, "g string, a string, b string"), ["g"], most_links)
    assert sorted(tuple(r) for r in got.select("g", "node", "linked_set").collect()) == [
        ("x", "b", "b"), ("x", "c", "b"), ("x", "d", "b"), ("x", "e", "e"), ("x", "f", "e"), ("y", "a", "a"), ("y", "b", "a"), ("y", "c", "c")]


def test_linked_sets_follow_long_chains(spark):
    chain = [("x", f"n{i:03}", f"n{i + 1:03}") for i in range(40)]
    links = [*chain[::-1], ("x", "z1", "z2"), ("y", "n001", "n000"), ("y", "n001", "n001")]
    got = {(r.g, r.node): r.linked_set for r in linked_sets(spark.createDataFrame(links, "g string, a string, b string"), ["g"]).collect()}
    assert got == {**{("x", f"n{i:03}"): "n000" for i in range(41)}, ("x", "z1"): "z1", ("x", "z2"): "z1", ("y", "n000"): "n000", ("y", "n001"): "n000"}


def plain_versions(lines):
    """Versions of every fixture, read delivery by delivery."""
    held = defaultdict(dict)
    for r in feed.keyed_fixtures(feed.dated_records(lines)).collect():
        held[r.delivery_id][r.home_key, r.away_key] = tuple(r.value)
    files, out = defaultdict(list), set()
    for r in lines.where("line_no = 0").collect():
        files[r.feed_path].append((r.received_at, r.delivery_id))
    for path, deliveries in files.items():
        current = {}
        for at, delivery in sorted(deliveries):
            now = held[delivery]
            for fixture in [f for f in current if now.get(f) != current[f][1]]:
                first, value, since = current.pop(fixture)
                out.add((path, *fixture, first, *value, since, at))
            for fixture, value in now.items():
                current.setdefault(fixture, (delivery, value, at))
        out.update((path, *fixture, first, *value, since, None) for fixture, (first, value, since) in current.items())
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_equals_a_plain_reading(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rows = jobs.fixture_versions(spark, folder).collect()
    want = plain_versions(read_table(spark, folder, "feed_lines"))
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_new_deliveries_write_only_what_they_change(spark, tmp_path):
    # Made-up deliveries of two files.  Scores change, return to an earlier value, and a match is dropped and comes back.
    scores = {1: ["1,0,H", "2,2,D", "0,1,A"], 2: ["1,1,D", "2,1,H", None], 3: ["1,1,D", "2,2,D", "0,1,A"], 4: ["1,1,D", "2,2,D", "0,1,A"], 9: ["3,0,H"] * 3}
    rows = []
    for delivery, own in scores.items():
        head = (delivery, f"archive/1920/{'Z' if delivery == 9 else 'E'}0.csv", datetime.datetime(2020, 1, delivery))
        rows.append((*head, 0, "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR"))
        rows += [(*head, n, f"0{n}/08/2019,Home {n},Away {n},{score}") for n, score in enumerate(own, 1) if score]
    lines = spark.createDataFrame(rows, "delivery_id long, feed_path string, received_at timestamp, line_no int, line string")
    folder, before = str(tmp_path), set()
    for known, changes in (([1, 9], 6), ([1, 3, 9], 2), ([1, 2, 3, 9], 8), ([1, 2, 3, 4, 9], 0)):  # the third is late
        own = lines.where(F.col("delivery_id").isin(known))
        after = {tuple(r) for r in versions.update_history(own, folder).collect()}
        assert after == plain_versions(own)
        run = store.completed_runs(spark, f"{folder}/versions")[-1]
        written = spark.read.schema("delivery_id long").parquet(f"{folder}/versions/{run}").count()
        assert written == len({row[:4] for row in before ^ after}) == changes
        before = after
    runs = store.completed_runs(spark, f"{folder}/versions")
    versions.update_history(lines, folder)  # nothing is new
    assert store.completed_runs(spark, f"{folder}/versions") == runs
