"""The typed archive kept current by upserts: a delivery replaces its file's rows and no others.

The folder of an archive holds:

* ``archive``: rows of the match schema and their ``feed_path``, in one run for each upsert,
  by league and season.  A run holds only the files that the upsert touched.
* ``quarantine``: the records among them that fail validation.
* ``log``: one row for each delivery of the touched files, with what it changed and the run
  that holds its file's rows.  It is written last, so an upsert that stops half-way counts for
  nothing and is done again.

Readers take each file's rows from the run that the newest log row of the file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources import feed, store

_CHANGES = ["records", "inserted", "updated", "deleted"]
_ARCHIVE = "league string, season string, match_id long, match_date date, home_team string, away_team string, home_goals int, away_goals int, result string, feed_path string"
_QUARANTINE = "delivery_id long, feed_path string, line_no int, reason string, line string"
_LOG = "delivery_id long, feed_path string, received_at timestamp, records long, inserted long, updated long, deleted long, archive_run string, quarantine_run string"


def _runs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of all finished runs under ``root``, with the name of their ``run``."""
    folders = [f"{root}/{run}" for run in store.completed_runs(spark, root)]
    if not folders:
        return spark.createDataFrame([], f"{schema}, run string")
    return spark.read.schema(f"{schema}, run string").option("basePath", root).parquet(*folders)


def delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    """The newest log row of each applied delivery."""
    rows = _runs(spark, f"{folder}/log", _LOG)
    newest = rows.groupBy("delivery_id").agg(F.max(F.struct("run", *(c for c in rows.columns if c not in ("run", "delivery_id")))).alias("row"))
    return newest.select("delivery_id", "row.*")


def _current(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    newest = _runs(spark, f"{folder}/log", _LOG).groupBy("feed_path").agg(F.max(F.struct("run", f"{table}_run")).alias("row"))
    newest = newest.select("feed_path", F.col(f"row.{table}_run").alias("run"))
    return _runs(spark, f"{folder}/{table}", schema).join(newest, ["feed_path", "run"], "left_semi")


def current_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The typed archive as of the last upsert."""
    return _current(spark, folder, "archive", _ARCHIVE).select(*feed.ARCHIVE_COLUMNS)


def current_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the current deliveries that fail validation, one row per failed check."""
    return _current(spark, folder, "quarantine", _QUARANTINE).select("delivery_id", "feed_path", "line_no", "reason", "line")


def upsert_files(lines: DataFrame, folder: str) -> None:
    """Replace the rows of the files that ``lines`` holds all deliveries of, and log each delivery.

    Every line is parsed once.  A file whose latest header lacks a required field gets no rows.
    """
    failed = feed.failed_checks()
    records = feed.dated_records(lines).withColumn("failed", failed)
    columns = [c for c in records.columns if c != "line"]
    records = store.saved(records.select(*columns, F.when(F.size("failed") > 0, F.col("line")).alias("line")), "feed-records")
    current = records.join(feed.latest_deliveries(lines), "delivery_id", "left_semi").where(feed.not_empty())
    rows = feed.match_columns(current.where("complete_header"), "feed_path")
    invalid = current.select("delivery_id", "feed_path", "line_no", F.explode("failed").alias("reason"), "line")
    run = {name: store.write_version(table, f"{folder}/{name}", partition_by=by).rsplit("/run=", 1)[1]
           for name, table, by in (("archive", rows, store.PARTITIONS), ("quarantine", invalid, []))}
    log = feed.delivery_changes(lines.where("line_no = 0"), records)
    log = log.select("*", *(F.lit(value).alias(f"{name}_run") for name, value in run.items()))
    store.write_version(log, f"{folder}/log", partition_by=[])


def apply_deliveries(lines: DataFrame, folder: str) -> DataFrame:
    """Apply the deliveries among ``lines`` that are not applied yet; return what every delivery changed.

    Only the files that have such a delivery are parsed and written.
    """
    spark = lines.sparkSession
    applied = delivery_log(spark, folder).select("delivery_id")
    new = lines.where("line_no = 0").join(applied, "delivery_id", "left_anti")
    files = store.saved(new.select("feed_path").distinct(), "changed-files")
    if not files.isEmpty():
        upsert_files(lines.join(files, "feed_path", "left_semi"), folder)
    return delivery_log(spark, folder).select("delivery_id", "feed_path", "received_at", *_CHANGES)
