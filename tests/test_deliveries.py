"""Upserts of made-up and stored deliveries: the archive equals a full ingest, and only changed files are written."""

import os

from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.sources import deliveries, feed, store
from pitchside.sources.archive import read_table


def same(one, other):
    return one.exceptAll(other.select(*one.columns)).isEmpty() and other.select(*one.columns).exceptAll(one).isEmpty()


def test_only_changed_files_are_written(spark, data_dir, tmp_path):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "feed_lines")
    last = lines.where("line_no = 0").orderBy(F.desc("received_at"), F.desc("delivery_id")).first()
    earlier, folder = lines.where(F.col("delivery_id") != last.delivery_id), str(tmp_path)

    deliveries.apply_deliveries(earlier, folder)
    assert same(deliveries.current_archive(spark, folder), feed.complete_archive(earlier))
    report = deliveries.apply_deliveries(lines, folder)
    assert same(deliveries.current_archive(spark, folder), feed.complete_archive(lines))
    assert same(deliveries.current_quarantine(spark, folder), feed.quarantine_feed_rows(lines))
    assert same(report, feed.delivery_changes(lines.where("line_no = 0"), feed.dated_records(lines)))

    runs = store.completed_runs(spark, f"{folder}/archive")
    written = spark.read.parquet(f"{folder}/archive/{runs[-1]}").select("feed_path").distinct().collect()
    assert len(runs) == 2 and [r.feed_path for r in written] == [last.feed_path]

    deliveries.apply_deliveries(lines, folder)  # nothing is new
    assert store.completed_runs(spark, f"{folder}/archive") == runs


def test_a_stopped_upsert_counts_for_nothing(spark, data_dir, tmp_path):
    lines, folder = read_table(spark, os.path.join(data_dir, "sf0.001"), "feed_lines"), str(tmp_path)
    store.write_version(feed.match_columns(feed.current_records(lines), "feed_path"), f"{folder}/archive")  # no log row names this run
    assert deliveries.current_archive(spark, folder).isEmpty()
    deliveries.apply_deliveries(lines, folder)
    assert same(deliveries.current_archive(spark, folder), feed.complete_archive(lines))


def test_report_over_the_stored_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    lines = read_table(spark, folder, "feed_lines")
    assert same(jobs.merge_feed_deliveries(spark, folder), feed.delivery_changes(lines.where("line_no = 0"), feed.dated_records(lines)))
