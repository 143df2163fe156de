"""The history of every delivered fixture, kept as a table that only ever gets new rows.

A version is a fixture's value from the delivery that brought it until the one that changed
or dropped it.  The folder of a history holds ``versions``, one run for each update with the
versions that it added, closed or took back, and ``log``, the deliveries applied so far.
Of several rows of one version the newest counts.  An update that stops half-way is simply
done again: it then finds fewer rows to add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.sources import feed, store

KEY = ["feed_path", "home_team", "away_team", "delivery_id"]
VALUES = ["match_date", "home_goals", "away_goals", "result", "valid_from", "valid_to"]
_VERSIONS = ("feed_path string, home_team string, away_team string, delivery_id long, match_date date, home_goals int, "
             "away_goals int, result string, valid_from timestamp, valid_to timestamp, held boolean")


def versions_of(lines: DataFrame) -> DataFrame:
    """All versions of the fixtures in ``lines``, which has all deliveries of its files."""
    order = Window.partitionBy("feed_path").orderBy("received_at", "delivery_id")
    deliveries = lines.where("line_no = 0").select(
        "delivery_id", "received_at", F.row_number().over(order).alias("number"), F.lead("received_at").over(order).alias("next_at"))
    held = feed.keyed_fixtures(feed.dated_records(lines)).join(deliveries, "delivery_id")
    fixture = ["feed_path", "home_key", "away_key"]
    earlier = Window.partitionBy(*fixture).orderBy("number")
    same = (F.lag("number").over(earlier) == F.col("number") - 1) & F.lag("value").over(earlier).eqNullSafe(F.col("value"))
    held = held.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(earlier))
    runs = held.groupBy(*fixture, "version").agg(
        F.min_by(F.struct("delivery_id", "value", "received_at"), "number").alias("first"), F.max_by("next_at", "number").alias("valid_to"))
    return runs.select("feed_path", F.col("home_key").alias("home_team"), F.col("away_key").alias("away_team"), "first.delivery_id",
                       "first.value.*", F.col("first.received_at").alias("valid_from"), "valid_to")


def _runs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    folders = [f"{root}/{run}" for run in store.completed_runs(spark, root)]
    if not folders:
        return spark.createDataFrame([], f"{schema}, run string")
    return spark.read.schema(f"{schema}, run string").option("basePath", root).parquet(*folders)


def fixture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions that the history in ``folder`` holds.  Those with a null ``valid_to`` are current."""
    newest = _runs(spark, f"{folder}/versions", _VERSIONS).groupBy(*KEY).agg(F.max_by(F.struct(*VALUES, "held"), "run").alias("row"))
    return newest.where("row.held").select(*KEY, *(f"row.{c}" for c in VALUES))


def update_history(lines: DataFrame, folder: str) -> DataFrame:
    """Apply the deliveries among ``lines`` that the history lacks, and return the history.

    Only files with such a delivery are parsed, and only versions that it adds or closes are
    written.  A delivery that comes late, after newer ones of its file, may also take versions back.
    """
    spark = lines.sparkSession
    applied = _runs(spark, f"{folder}/log", "delivery_id long").select("delivery_id")
    new = store.saved(lines.where("line_no = 0").select("feed_path", "delivery_id").join(applied, "delivery_id", "left_anti"), "new-deliveries")
    if not new.isEmpty():
        files = new.select("feed_path").distinct()
        now = versions_of(lines.join(files, "feed_path", "left_semi")).select(*KEY, F.struct(*VALUES).alias("now"))
        before = fixture_history(spark, folder).join(files, "feed_path", "left_semi").select(*KEY, F.struct(*VALUES).alias("before"))
        changed = now.join(before, KEY, "full_outer").where(~F.col("now").eqNullSafe(F.col("before")))
        row = F.coalesce("now", "before")
        changed = changed.select(*KEY, row.alias("row"), F.col("now").isNotNull().alias("held")).select(*KEY, "row.*", "held")
        store.write_version(changed, f"{folder}/versions", partition_by=[])
        store.write_version(new.select("delivery_id"), f"{folder}/log", partition_by=[])
    return fixture_history(spark, folder)
