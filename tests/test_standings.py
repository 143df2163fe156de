"""Golden tables from small hand-built seasons."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.plans.standings import standings, standings_all_seasons
from pitchside.rules import CONVENTIONAL_RULES
from tests.conftest import make_results

D = dt.date


def season_of_pairs(pairs, league="L0", season="1999/00", start=D(1999, 8, 1)):
    """Matches from (home, away, home_goals, away_goals, result), one per week."""
    return [
        (i + 1, league, season, start + dt.timedelta(days=7 * i), h, a, hg, ag, r)
        for i, (h, a, hg, ag, r) in enumerate(pairs)
    ]


def as_dict(df, key="team"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_flagship_columns_and_ladder(spark):
    rows = season_of_pairs([
        ("A", "B", 2, 0, "H"), ("B", "C", 1, 1, "D"), ("C", "A", 0, 3, "A"),
        ("B", "A", 1, 0, "H"), ("A", "C", 1, 1, "D"), ("C", "B", 2, 1, "H"),
    ])
    table = standings(make_results(spark, rows), "12/31/1999", "1999/00", "L0")
    assert table.columns[:4] == ["league", "season", "position", "team"]
    t = as_dict(table)
    assert t["A"]["record"] == "2-1-1" and t["A"]["home_record"] == "1-0-1" and t["A"]["away_record"] == "1-1-0"
    assert t["A"]["points"] == 7 and t["A"]["played"] == 4
    # The classic points percentage is (points / 3) * played, not a share.
    assert t["A"]["points_pct"] == pytest.approx(round(7 / 3 * 4, 3))
    assert t["A"]["position"] == 1
    # B and C: 4 points each from 4 matches; goals for per match decides (B 3, C 4).
    assert t["C"]["position"] == 2 and t["B"]["position"] == 3
    assert t["A"]["recent_record"] == "2-1-1"
    assert t["A"]["streak"] == "T1" and t["C"]["streak"] == "W1" and t["B"]["streak"] == "L1"


def test_cutoff_is_inclusive_and_both_venues_required(spark):
    rows = season_of_pairs([("A", "B", 1, 0, "H"), ("C", "D", 0, 0, "D"), ("B", "A", 2, 2, "D")])
    m = make_results(spark, rows)
    # After the first week nobody has played home and away: the table is empty.
    assert standings(m, D(1999, 8, 1), "1999/00", "L0").count() == 0
    # The third match is on 15 August; counted when the cutoff is that day.
    t = as_dict(standings(m, "08/15/1999", "1999/00", "L0"))
    assert set(t) == {"A", "B"}
    assert t["A"]["record"] == "1-0-1"


def test_bad_season_and_cutoff_are_rejected(spark):
    m = make_results(spark, season_of_pairs([("A", "B", 1, 0, "H")]))
    with pytest.raises(ValueError):
        standings(m, "12/31/1999", "1999/2000", "L0")
    with pytest.raises(ValueError):
        standings(m, "1999-12-31", "1999/00", "L0")
    with pytest.raises(ValueError):
        standings(m, "02/30/2000", "1999/00", "L0")


def test_missing_values_spread(spark):
    rows = season_of_pairs([
        ("A", "B", 1, 0, None), ("B", "A", 2, None, "H"), ("A", "B", 1, 1, "x"), ("B", "A", 0, 1, "A"),
    ])
    t = as_dict(standings_all_seasons(make_results(spark, rows)))
    # A null result makes the record at that venue and overall NA, and points null.
    assert t["A"]["record"] == "NA-NA-NA" and t["A"]["home_record"] == "NA-NA-NA"
    assert t["A"]["away_record"] == "1-1-0"
    assert t["A"]["points"] is None and t["A"]["points_per_match"] is None
    # A missing goal makes that goal total null; the unknown code adds nothing.
    assert t["A"]["goals_for"] is None and t["A"]["played"] == 4
    # Null-points teams rank after the others.
    assert t["A"]["position"] == 2 and t["B"]["position"] == 1
    # The latest match (a win) starts the streak; the unknown code ends it.
    assert t["A"]["streak"] == "W1" and t["A"]["recent_record"] == "1-1-0"


def test_streak_cap_and_conventional_rules(spark):
    pairs = [("A", f"T{i}", 1, 0, "H") if i % 2 == 0 else (f"T{i}", "A", 0, 1, "A") for i in range(16)]
    m = make_results(spark, season_of_pairs(pairs))
    classic = as_dict(standings_all_seasons(m))
    assert classic["A"]["streak"] == "W15" and classic["A"]["recent_record"] == "10-0-0"
    conventional = as_dict(standings_all_seasons(m, CONVENTIONAL_RULES))
    assert conventional["A"]["streak"] == "W16"
    assert conventional["A"]["points_pct"] == 1.0
    # Teams that played at one venue only appear under the conventional rules.
    assert "T0" not in classic and conventional["T0"]["home_record"] == "0-0-0"


def test_rates_round_half_to_even_after_ranking(spark):
    # 17 points from 16 matches: 1.0625 rounds to 1.062.
    pairs = []
    for i in range(16):
        h, a = ("A", "Z") if i % 2 == 0 else ("Z", "A")
        if i < 5:
            res = "H" if h == "A" else "A"
        elif i < 7:
            res = "D"
        else:
            res = "A" if h == "A" else "H"
        pairs.append((h, a, 0, 0, res))
    t = as_dict(standings_all_seasons(make_results(spark, season_of_pairs(pairs))))
    assert t["A"]["points"] == 17 and t["A"]["played"] == 16
    assert t["A"]["points_per_match"] == 1.062


def test_copies_and_null_teams(spark):
    rows = season_of_pairs([("A", None, 1, 0, "H"), (None, "A", 1, 0, "H")])
    rows.append(rows[0])
    t = standings_all_seasons(make_results(spark, rows)).collect()
    by = {r["team"]: r for r in t}
    assert by[None]["played"] == 3 and by["A"]["played"] == 3
    assert by["A"]["record"] == "2-1-0"


def test_input_order_and_partitioning_do_not_matter(spark, data_dir):
    m = spark.read.parquet(f"{data_dir}/sf0.001/results.parquet")
    a = standings_all_seasons(m)
    b = standings_all_seasons(m.repartition(7, F.rand(3)).orderBy(F.rand(5)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_laws_on_clean_rows(spark, data_dir):
    m = spark.read.parquet(f"{data_dir}/sf0.001/results.parquet").where(F.col("result").isin("H", "D", "A"))
    t = standings_all_seasons(m, CONVENTIONAL_RULES)
    parts = F.split("record", "-")
    bad = t.where(
        (parts[0].cast("long") + parts[1].cast("long") + parts[2].cast("long") != F.col("played"))
        | (3 * parts[0].cast("long") + parts[2].cast("long") != F.col("points"))
    )
    assert bad.count() == 0
