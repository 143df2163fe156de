"""Running sums over many buckets of one group equal plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pitchside.operators.cumulative import cumulative_sums


def _rows():
    # Made-up rows: group "big" holds most of them, one null group key, null days and null values.
    rnd = random.Random(7)
    out = []
    for i in range(3000):
        g = "big" if i % 10 else rnd.choice(["a", "b", None])
        day = None if i % 97 == 0 else dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randrange(400))
        out.append((g, day, i, None if i % 13 == 0 else rnd.randrange(-5, 20)))
    return out


def test_sums_over_buckets_match_plain_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, day date, id int, v int")
    for include_current in (True, False):
        got = cumulative_sums(df, ["g"], [F.col("day"), F.col("id")], {"total": F.col("v"), "count": F.lit(1)}, F.trunc("day", "month"), include_current)
        wanted, sums = {}, {}
        for g, day, i, v in sorted(rows, key=lambda r: (r[1] is not None, r[1] or dt.date.min, r[2])):
            total, count = sums.get(g, (0, 0))
            sums[g] = total + (v or 0), count + 1
            wanted[i] = sums[g] if include_current else (total, count)
        assert {r.id: (r.total, r["count"]) for r in got.collect()} == wanted
