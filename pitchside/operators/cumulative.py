"""Running sums within groups, spread over many tasks by a fixed rule.

A running sum over a whole group would send all of its rows to one task.  Here each
group is cut into buckets that follow its order, such as months.  Sums run inside a
bucket and start from an opening row with the totals of the group's earlier buckets.
The totals are one row a bucket, so they stay small, and the plan is the same for
groups of every size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_sums(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    values: Mapping[str, Column],
    bucket: Column,
    include_current: bool = True,
    dealt: tuple[int, Sequence[str]] | None = None,
) -> DataFrame:
    """Add one column per ``values`` entry: the sum of that expression over the
    group's rows up to this one in ``order`` (up to the one before, without
    ``include_current``).  Null values count as 0 and every sum is non-null.

    ``order`` should be a total order within a group.  ``bucket`` must never fall along
    ``order``; a null bucket comes first, as a null does in an ascending order.

    Rows that already are repartitioned so that each bucket is in one task can stay there:
    ``dealt`` says over how many tasks and by which columns (of ``groups`` and ``_bucket``).
    """
    keys = [*groups, "_bucket"]
    staged = df.withColumn("_bucket", bucket).select("*", *(F.coalesce(v, F.lit(0)).alias(f"_v_{name}") for name, v in values.items()))
    totals = staged.groupBy(*keys).agg(*(F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    opening = totals.select(*keys, *(F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)).alias(f"_v_{name}") for name in values))
    if dealt:
        opening = opening.repartition(dealt[0], *dealt[1])
    rows = staged.withColumn("_own", F.lit(True)).unionByName(opening.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    frame = Window.partitionBy(*keys).orderBy("_own", *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1
    )
    sums = rows.select(*df.columns, "_own", *(F.sum(f"_v_{name}").over(frame).alias(name) for name in values))
    return sums.where("_own").drop("_own")
