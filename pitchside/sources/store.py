"""Written tables: standings exports, the typed archive and its quarantine.

Outputs are versioned rather than overwritten in place: each run writes a new
``run=<id>`` folder under the target, partitioned by league and season, and
readers take the greatest run.  A rerun therefore replaces the earlier output for
every reader without deleting anything, and a run that dies half-way leaves the
previous output current (its folder has no ``_SUCCESS`` marker and is skipped).
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PARTITIONS = ["league", "season"]


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: every executor must see the folder, so
    a machine-local fallback would lose data with a lost executor.  A ``local[...]``
    session without one gets a fresh folder of its own, which is then also set as
    the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    local = tempfile.mkdtemp(prefix="pitchside-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so that later steps start from files."""
    folder = f"{work_dir(df.sparkSession)}/{name}-{new_run_id()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def completed_runs(spark: SparkSession, root: str) -> list[str]:
    """Run folders under ``root`` whose write finished, oldest first."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    runs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run=") and exists(spark, f"{root}/{name}/_SUCCESS"):
            runs.append(name)
    return sorted(runs)


def _by_partition(df: DataFrame, partition_by) -> DataFrame:
    """Rows of one partition together, so that each folder gets few files; large ones are split."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by=PARTITIONS, together: bool = False) -> str:
    """Write ``df`` as a new run under ``root``; returns the run folder.

    ``together`` says that the rows of one partition already are in one task.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError("format must be 'parquet' or 'csv'")
    target = f"{root.rstrip('/')}/run={new_run_id()}"
    writer = (df if together else _by_partition(df, partition_by)).write.format(fmt).partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(target)
    return target


def read_current(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The latest finished run under ``root``, with the given schema (partition columns included)."""
    runs = completed_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], schema)
    folder = f"{root.rstrip('/')}/{runs[-1]}"
    reader = spark.read.format(fmt).schema(schema).option("basePath", folder)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(folder).select(*schema.fieldNames())


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Each competition's rows from the latest finished run under ``root`` that wrote any."""
    runs = completed_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], schema)
    folders = [f"{root.rstrip('/')}/{run}" for run in runs]
    rows = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).option("basePath", root).parquet(*folders)
    latest = rows.groupBy(*PARTITIONS).agg(F.max("run").alias("run"))
    return rows.join(latest, [*PARTITIONS, "run"], "left_semi").select(*schema.fieldNames())


def replace_table(df: DataFrame, root: str, fmt: str = "parquet", partition_by=PARTITIONS) -> None:
    """Make ``df`` the one table that a plain read of ``root`` gives.

    The new table is written to a folder that readers skip, since its name starts with an
    underscore.  Only when it is complete does it take the place of the earlier one, which
    is kept under such a name too.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError("format must be 'parquet' or 'csv'")
    spark, stamp = df.sparkSession, new_run_id()
    writer = _by_partition(df, partition_by).write.format(fmt).partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.save(f"{root}/_new-{stamp}")
    fs, current = _fs(spark, f"{root}/current")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(current) and not fs.rename(current, path(f"{root}/_replaced-{stamp}")):
        raise OSError(f"cannot put the earlier table of {root} aside")
    if not fs.rename(path(f"{root}/_new-{stamp}"), current):
        raise OSError(f"cannot publish the new table of {root}")


def standings_export(table: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Write a standings table partitioned by league and season, and read it back.

    A rerun replaces the earlier table.  Season labels such as ``1999/00`` survive the
    round trip: Spark escapes the slash in the folder name, and the read uses the table's
    own schema instead of inferring partition types.
    """
    replace_table(table, root, fmt)
    reader = table.sparkSession.read.format(fmt).schema(table.schema)
    return reader.options(header=True).load(root).select(*table.columns)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared work folder."""
    folder = f"{work_dir(spark)}/{name}/run={new_run_id()}"
    if "://" not in folder and not folder.startswith("file:"):
        os.makedirs(folder, exist_ok=True)
    return folder
