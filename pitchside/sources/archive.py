"""The typed match archive and the other stored tables.

Every table is one Parquet dataset under a tables folder.  Reading goes through
``spark.read.parquet`` so that column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESULTS = "results"
FEED_LINES = "feed_lines"
RESULT_UPDATES = "result_updates"
CUTOFFS = "cutoffs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match archive: one row per loaded match record."""
    return read_table(spark, tables_dir, RESULTS)


def read_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested standings dates: ``league``, ``season``, ``as_of``."""
    return read_table(spark, tables_dir, CUTOFFS)
