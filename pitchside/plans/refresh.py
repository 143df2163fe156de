"""Stored league tables, kept up to date by recomputing changed competitions only."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.tallies import TEAM
from pitchside.plans.standings import standings_all_seasons
from pitchside.rules import COMPETITION, STANDINGS_COLUMNS
from pitchside.sources import store

_REPORTED = ["position", "played", "points"]


def standings_refresh(matches: DataFrame, since: _dt.datetime, root: str) -> DataFrame:
    """Replace the stored tables of competitions with rows loaded after ``since``; report changed lines.

    A folder without stored tables first gets those of the rows loaded by ``since``.  Each
    run writes only changed competitions, and readers take the latest table of each (see
    :func:`pitchside.sources.store.read_latest`).  Many competitions share a file, as a small
    file for each would take far longer to write than the tables to compute.  Running it again
    reports no change.
    """
    spark, late = matches.sparkSession, F.col("loaded_at") > F.lit(since)
    if not store.completed_runs(spark, root):
        store.write_version(standings_all_seasons(matches.where(~late)), root, partition_by=[])
    changed = matches.where(late).select(*COMPETITION).distinct()
    new = standings_all_seasons(matches.join(changed, COMPETITION, "left_semi"))
    old = store.read_latest(spark, root, new.schema)
    new = spark.read.schema(new.schema).parquet(store.write_version(new, root, partition_by=[]))

    before = old.select(*(F.col(c).alias(f"previous_{c}") for c in STANDINGS_COLUMNS))
    same_team = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"previous_{c}")) for c in TEAM))
    same_line = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"previous_{c}")) for c in STANDINGS_COLUMNS))
    return new.join(before, same_team, "left").where(~same_line).select(
        *TEAM, *(c for name in _REPORTED for c in (name, f"previous_{name}")))
