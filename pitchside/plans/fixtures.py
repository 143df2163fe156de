"""Fixtures that a competition's double round robin still lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.linked import linked_sets
from pitchside.plans.clean import FIXTURE, unusable_matches
from pitchside.rules import COMPETITION


def missing_fixtures(clean: DataFrame, matches: DataFrame) -> DataFrame:
    """Each fixture without a clean match, and how many unusable ``records`` of it ``matches`` holds.

    In a double round robin each team is at home once to every other team of its group.
    Teams are in one group if clean matches link them.  Groups that are complete are left
    out by their number of matches, before any fixture of theirs is written out.
    """
    # Stored names take far less room in files than in memory, so joins with them are told not to broadcast.
    sets = linked_sets(clean.select(*COMPETITION, F.col("home_team").alias("a"), F.col("away_team").alias("b")), COMPETITION).hint("merge")
    group = [*COMPETITION, "linked_set"]
    at_home = clean.groupBy(*COMPETITION, F.col("home_team").alias("node")).agg(F.count(F.lit(1)).alias("played"))
    totals = sets.join(at_home, [*COMPETITION, "node"], "left").groupBy(*group).agg(F.count(F.lit(1)).alias("teams"), F.sum("played").alias("played"))
    unfinished = totals.where(F.col("played") < F.col("teams") * (F.col("teams") - 1)).select(*group)
    sides = sets.join(unfinished, group, "left_semi").hint("merge")
    home, away = sides.withColumnRenamed("node", "home_team"), sides.withColumnRenamed("node", "away_team")
    fixtures = home.join(away, group).where(F.col("home_team") != F.col("away_team")).hint("merge")
    records = unusable_matches(matches).groupBy(*FIXTURE).agg(F.count_distinct("match_id").alias("records"))
    missing = fixtures.join(clean, FIXTURE, "left_anti").join(records, FIXTURE, "left")
    return missing.select(*FIXTURE, F.coalesce("records", F.lit(0)).alias("records"))
