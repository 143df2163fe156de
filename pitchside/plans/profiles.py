"""Summaries over many levels or spans: results with all subtotals, and goal quantiles of any era."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.sides import team_matches
from pitchside.rules import COMPETITION
from pitchside.sources import store

_SIDE_SUMS = ["played", "wins", "draws", "losses", "goals_for", "goals_against"]


def results_rollup(matches: DataFrame) -> DataFrame:
    """Results and goals by league, season and venue, with every subtotal up to the grand total.

    A column that is totalled over is null.  A team name counts as one team within a league,
    and as another in any other league.  Rows are first added up by team, so the eight levels
    start from far fewer rows than there are matches.
    """
    outcome = lambda code: F.count_if(F.col("outcome") == code)
    goals = lambda column: F.coalesce(F.sum(column), F.lit(0))
    teams = team_matches(matches).groupBy(*COMPETITION, "venue", "team").agg(
        F.count(F.lit(1)).alias("played"), outcome("W").alias("wins"), outcome("D").alias("draws"), outcome("L").alias("losses"),
        goals("goals_for").alias("goals_for"), goals("goals_against").alias("goals_against"))
    club = F.when(F.col("team").isNotNull(), F.struct(F.col("league").alias("home_league"), "team"))
    levels = teams.withColumn("club", club).cube(*COMPETITION, "venue").agg(F.count_distinct("club").alias("teams"), *(F.sum(c).alias(c) for c in _SIDE_SUMS))
    return levels.select(*COMPETITION, "venue", "played", "teams", *_SIDE_SUMS[1:])


#: Size of a stored sketch: the rank of a quantile is then off by about 0.2% of the matches at most.
SKETCH_SIZE = 2000
_SKETCHES = "league string, season string, matches long, sketch binary"


def season_sketches(matches: DataFrame) -> DataFrame:
    """One mergeable quantile sketch of goals per match for each league and season."""
    goals = F.col("home_goals").cast("long") + F.col("away_goals")
    rows = matches.where(F.col("match_date").isNotNull() & goals.isNotNull()).select(*COMPETITION, goals.alias("goals"))
    return rows.groupBy(*COMPETITION).agg(F.count(F.lit(1)).alias("matches"), F.kll_sketch_agg_bigint("goals", SKETCH_SIZE).alias("sketch"))


def store_sketches(matches: DataFrame, folder: str) -> None:
    """Store sketches of the competitions in ``matches``; those of others stay as they are."""
    store.write_version(season_sketches(matches), folder, partition_by=[])


def era_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, median and 90th percentile of goals for every span of a league's seasons, from stored sketches."""
    seasons = store.read_latest(spark, folder, spark.createDataFrame([], _SKETCHES).schema)
    own = seasons.groupBy("league").agg(F.sort_array(F.collect_list(F.struct("season", "matches", "sketch"))).alias("seasons"))
    from_first = F.transform(F.sequence(F.lit(1), F.size("seasons")), lambda i: _spans(F.slice("seasons", i, F.size("seasons"))))
    return own.select("league", F.inline(F.flatten(from_first)))


_SPANS = "array<struct<first_season:string,last_season:string,matches:bigint,p50:double,p90:double>>"


def _spans(seasons: Column) -> Column:
    """The spans that start with the first of a league's ``seasons``.

    Each season's sketch is merged into that of the seasons before it, so a sketch is read once
    for each start, and none leaves the row of its league.
    """
    quantile = lambda sketch, share: F.kll_sketch_get_quantile_bigint(sketch, F.lit(share)).cast("double")

    def add(span: Column, season: Column) -> Column:
        sketch = F.when(span["sketch"].isNull(), season["sketch"]).otherwise(F.kll_sketch_merge_bigint(span["sketch"], season["sketch"]))
        return F.struct((span["matches"] + season["matches"]).alias("matches"), sketch.alias("sketch"), span["spans"].alias("spans"), season["season"].alias("last"))

    def report(span: Column) -> Column:
        row = F.struct(seasons[0]["season"].alias("first_season"), span["last"].alias("last_season"), span["matches"].alias("matches"),
                       quantile(span["sketch"], 0.5).alias("p50"), quantile(span["sketch"], 0.9).alias("p90"))
        return F.struct(span["matches"].alias("matches"), span["sketch"].alias("sketch"), F.array_append(span["spans"], row).alias("spans"), span["last"].alias("last"))

    start = F.struct(F.lit(0).cast("long").alias("matches"), F.lit(None).cast("binary").alias("sketch"), F.array().cast(_SPANS).alias("spans"), F.lit(None).cast("string").alias("last"))
    return F.aggregate(seasons, start, lambda span, season: F.transform(F.array(add(span, season)), report)[0], lambda span: span["spans"])
