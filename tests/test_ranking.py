"""Ranking within groups against plain Python, ladder ties included."""

from pyspark.sql import functions as F

from pitchside.operators.ranking import rank_within
from pitchside.plans.standings import ladder


def test_positions_have_no_gaps(spark):
    rows = [(g, i % 7, i) for g in ("a", "b", None) for i in range(300)]
    ranked = rank_within(spark.createDataFrame(rows, "g string, score int, id int"), ["g"], [F.col("score").desc(), F.col("id")], "pos").collect()
    for g in ("a", "b", None):
        wanted = sorted(((s, i) for h, s, i in rows if h == g), key=lambda x: (-x[0], x[1]))
        assert [(r.score, r.id) for r in sorted((r for r in ranked if r.g == g), key=lambda r: r.pos)] == wanted


def test_ladder_breaks_ties_in_order(spark):
    # Made-up teams; each pair is level on all earlier measures.
    rows = [("first", 2.0, 4, 1.0, 1.0, 5), ("more_points", 1.0, 9, 1.0, 1.0, 5), ("scores_more", 1.0, 6, 2.0, 1.0, 5),
            ("allows_less", 1.0, 6, 1.0, 0.5, 5), ("more_goals", 1.0, 6, 1.0, 1.0, 6), ("name_a", 1.0, 6, 1.0, 1.0, 5), ("name_b", 1.0, 6, 1.0, 1.0, 5)]
    schema = "team string, points_per_match double, points int, goals_for_per_match double, goals_against_per_match double, goals_for int"
    df = spark.createDataFrame(rows[::-1], schema)
    ranked = rank_within(df.withColumn("g", F.lit(1)), ["g"], ladder())
    assert [r.team for r in ranked.orderBy("position").collect()] == [r[0] for r in rows]
