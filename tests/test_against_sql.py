"""Every query with DuckDB SQL beside its code returns exactly what the SQL returns."""

import math
import os

import duckdb
import pytest

from pitchside import jobs
from pitchside.oracles import oracle_queries

TABLES = ["results", "feed_lines", "result_updates", "cutoffs"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _folders(data_dir):
    out = [f"{data_dir}/sf0.001"]
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    return out


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, data_dir, name):
    sql = oracle_queries()[name]
    for folder in _folders(data_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        rel = con.sql(sql)
        want_cols, want = rel.columns, _rows(rel.fetchall())
        df = getattr(jobs, name)(spark, folder)
        assert df.columns == want_cols
        assert _rows(df.collect()) == want, f"{name} differs on {folder}"
