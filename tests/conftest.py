import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RESULTS_SCHEMA = (
    "match_id bigint, league string, season string, match_date date, kickoff_at timestamp, "
    "home_team string, away_team string, home_goals int, away_goals int, result string, "
    "source string, loaded_at timestamp"
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pitchside-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def make_results(spark, rows):
    """Archive rows from tuples (match_id, league, season, date, home, away, hg, ag, result)."""
    full = [(*r[:4], None, *r[4:], "archive/test.csv", None) for r in rows]
    return spark.createDataFrame(full, RESULTS_SCHEMA)
