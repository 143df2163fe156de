"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.sources.store import new_run_id, work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later steps then start from files that outlive any executor.
    """
    folder = f"{work_dir(df.sparkSession)}/{name}-{new_run_id()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
