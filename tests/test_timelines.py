"""Tables at many dates equal tables computed one date at a time."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.operators import dealt
from pitchside.operators.sides import team_matches
from pitchside.operators.tallies import team_day_results, team_timeline
from pitchside.plans.standings import standings
from tests.conftest import make_results


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plain_totals(sides):
    """Running totals by one window over each team's rows."""
    numbered = sides.withColumn("_r", F.monotonically_increasing_id())
    w = Window.partitionBy("league", "season", "team").orderBy(
        "match_date", "match_id", "venue", "_r"
    ).rowsBetween(Window.unboundedPreceding, 0)
    return numbered.select(
        "league", "season", "team", "match_id", "match_date",
        F.count(F.lit(1)).over(w).cast("long").alias("played"),
        *(F.when(F.count_if(F.col("result").isNull()).over(w) == 0, F.coalesce(F.count_if(F.col("outcome") == c).over(w), F.lit(0))).alias(n)
          for n, c in (("wins", "W"), ("losses", "L"), ("draws", "D"))),
        *(F.when(F.count_if(F.col(v).isNull()).over(w) == 0, F.sum(v).over(w)).cast("long").alias(v)
          for v in ("points", "goals_for", "goals_against")),
    )


def test_running_totals_exchange_matches_not_their_totals(spark, data_dir, capsys):
    """Totals of single matches stay where they are worked out; only matches and months' totals are exchanged."""
    got = jobs.running_totals(spark, f"{data_dir}/odd")
    got.explain()
    stays, found, _ = capsys.readouterr().out.partition("Exchange")
    assert found and "explode(" in stays and "Window" in stays and "inline(" in stays
    assert _same(got, _plain_totals(team_matches(spark.read.parquet(f"{data_dir}/odd/results.parquet"))))


@pytest.mark.parametrize("daily", [team_timeline, team_day_results])
def test_days_of_teams_are_grouped_after_dealing_them(spark, data_dir, capsys, daily):
    """Grouped as they are read, the nearly unique days of teams would fill the memory of a task."""
    daily(team_matches(spark.read.parquet(f"{data_dir}/sf0.001/results.parquet"))).explain()
    _, dealt, as_read = capsys.readouterr().out.partition("Exchange")
    assert dealt and "Aggregate" not in as_read and "Exchange" not in as_read


def test_team_timeline_of_a_large_archive_is_not_sorted_before_it_is_dealt(spark, data_dir, monkeypatch):
    """Rows for more than 200 tasks would be sorted in memory, a whole input file at a time."""
    monkeypatch.setattr(dealt, "MATCHES_PER_TASK", 1)
    sides = team_matches(spark.read.parquet(f"{data_dir}/sf0.001/results.parquet"))
    assert dealt.tasks_for(sides) > 200 >= team_timeline(sides).rdd.getNumPartitions()


def test_team_day_results_of_odd_rows(spark):
    day = dt.date(2000, 8, 1)
    rows = [(1, "L", "2000/01", day, "A", None, 1, 0, "H"), (1, "L", "2000/01", day, "A", None, 1, 0, "H"), (2, "L", "2000/01", day, None, "A", 1, 0, "?"),
            (3, "L", None, day, "B", "C", 0, 0, None), (4, "L", None, day, "B", "D", 0, 0, "D"), (5, "L", "2000/01", None, "A", "B", 2, 0, "H")]
    got = team_day_results(team_matches(make_results(spark, rows))).drop("league", "match_date").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("2000/01", "A", "H", 2, 0, 0), ("2000/01", None, "A", 0, 2, 0), ("2000/01", None, "H", 0, 0, 0), ("2000/01", "A", "A", 0, 0, 0),
        (None, "B", "H", None, None, None), (None, "C", "A", None, None, None), (None, "D", "A", 0, 0, 1)], key=str)
    assert team_day_results(team_matches(make_results(spark, []))).count() == 0
