"""Team names of the feed that the archive does not know, and the archive names they may mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.plans.reports import fold_name
from pitchside.sources.store import saved


def _names(rows: DataFrame) -> DataFrame:
    """Folded team names and how often either side has them.  Each stored spelling is folded once."""
    names = rows.select(F.explode(F.array("home_team", "away_team")).alias("name")).where(F.col("name").isNotNull())
    counted = names.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("folded", fold_name("name")).groupBy("folded").agg(F.sum("n").alias("appearances"))


def _cut(length: Column, k: Column, pieces: int) -> Column:
    """Where piece ``k`` of a name of this length starts, from 0."""
    return F.floor(length * k / pieces).cast("int")


def nearest_names(unknown: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each name in ``unknown``, those in ``known`` at the least edit distance, if at most ``max_distance``.

    Cut a known name into one piece more than the edits allowed, and at least one piece stays
    whole, moved by at most that many places.  So both sides are joined on such pieces and the
    length of the known name, and only the pairs found are compared.
    """
    pieces = F.sequence(F.lit(0), F.lit(max_distance))
    length = F.length("known_name")
    part = lambda name, size, k, moved: F.substring(name, _cut(size, k, max_distance + 1) + 1 + moved, _cut(size, k + 1, max_distance + 1) - _cut(size, k, max_distance + 1))
    index = known.select(F.col("name").alias("known_name")).select("known_name", length.alias("length"), F.explode(pieces).alias("k"))
    index = index.withColumn("piece", part(F.col("known_name"), F.col("length"), F.col("k"), F.lit(0)))
    spread = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    probes = unknown.select("name", F.explode(spread).alias("longer")).select("name", (F.length("name") + F.col("longer")).alias("length")).where("length >= 0")
    probes = probes.select("name", "length", F.explode(pieces).alias("k")).select("*", F.explode(spread).alias("moved"))
    start = _cut(F.col("length"), F.col("k"), max_distance + 1) + F.col("moved")
    probes = probes.where(start >= 0).withColumn("piece", part(F.col("name"), F.col("length"), F.col("k"), F.col("moved"))).drop("moved").distinct()
    pairs = probes.join(index, ["length", "k", "piece"]).select("name", "known_name").distinct()
    near = pairs.select("*", F.levenshtein("name", "known_name", max_distance).alias("distance")).where("distance >= 0")
    least = near.groupBy("name").agg(F.min("distance").alias("distance"))
    return near.join(least, ["name", "distance"]).select("name", "known_name", "distance")


def team_name_links(records: DataFrame, matches: DataFrame, max_distance: int = 2) -> DataFrame:
    """Feed names that no archive name equals, each with the nearest archive names (null if none is near)."""
    known = saved(_names(matches).select(F.col("folded").alias("name")), "archive-names")
    unknown = saved(_names(records).withColumnRenamed("folded", "name").join(known, "name", "left_anti"), "unknown-names")
    links = nearest_names(unknown, known, max_distance)
    return unknown.join(links, "name", "left").select(
        F.col("name").alias("feed_name"), F.col("known_name").alias("archive_name"), F.col("distance").cast("int").alias("distance"), "appearances")
