"""Least-squares solutions for many groups at once, by conjugate gradients.

:func:`conjugate_gradients` solves groups that one task holds whole, and :func:`solve_groups`
groups of any size over tables.  There, each group, such as a competition, has its own symmetric system ``matrix * x = right``.  The
matrix is a table of its non-zero entries.  One step multiplies it by a vector (a join and a
partially aggregated sum), so a group of any size spreads over all tasks, and all groups
advance together.  Groups that are solved leave the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.sources.store import saved


def conjugate_gradients(
    product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, group: np.ndarray, precision: float = 1e-8, most_steps: int = 20_000,
) -> np.ndarray:
    """The shortest ``x`` with ``product(x) = right``, where the error left of each group's
    equations is at most ``precision`` times their right side.

    ``group`` numbers the group of each unknown.  ``product`` multiplies by a symmetric matrix
    without entries between groups.
    """
    total = lambda v: np.bincount(group, v)
    ratio = lambda a, b: np.divide(a, b, out=np.zeros(len(a)), where=b > 0)
    x, r, p = np.zeros(len(right)), right.astype(float), right.astype(float)
    size = left = total(r * r)
    for _ in range(most_steps):
        open_ = left > precision**2 * size
        if not open_.any():
            return x
        q = product(p)
        step = ratio(left * open_, total(p * q))[group]
        x, r = x + step * p, r - step * q
        after = total(r * r)
        p = r + ratio(after, left)[group] * p
        left = after
    raise ArithmeticError(f"some groups are not solved after {most_steps} steps")


def solve_groups(matrix: DataFrame, right: DataFrame, groups: Sequence[str], precision: float = 1e-8, most_steps: int = 2000) -> DataFrame:
    """``groups``, ``row`` and ``x``, where the error left of each group's equations is at most
    ``precision`` times their right side.

    ``matrix`` has ``groups``, ``row``, ``column`` and ``value``; entries of one place add up.
    ``right`` has ``groups``, ``row`` and ``value``, one row for each unknown.  Where several
    solutions exist, this is the shortest one, which for differences between linked rows
    averages 0 over each linked set.
    """
    groups, keys = list(groups), [*groups, "row"]
    state = right.select(*keys, F.lit(0.0).alias("x"), F.col("value").cast("double").alias("r"))
    state = saved(state.withColumn("p", F.col("r")), "solver-state")
    size = state.groupBy(*groups).agg(F.sum(F.col("r") * F.col("r")).alias("size"))
    state = saved(state.join(size, groups), "solver-state")
    solved = []
    for _ in range(most_steps):
        left = F.col("size") > 0
        if not solved:
            solved.append(state.where(~left).select(*keys, "x"))
            state = state.where(left)
        vector = state.select(*groups, F.col("row").alias("column"), "p")
        product = matrix.join(vector, [*groups, "column"]).groupBy(*keys).agg(F.sum(F.col("value") * F.col("p")).alias("q"))
        now = state.join(product, keys, "left").withColumn("q", F.coalesce("q", F.lit(0.0)))
        total = lambda a, b: F.sum(F.col(a) * F.col(b))
        sums = now.groupBy(*groups).agg(total("r", "r").alias("rr"), total("p", "q").alias("pq"), total("r", "q").alias("rq"), total("q", "q").alias("qq"))
        step = F.when(F.col("pq") > 0, F.try_divide("rr", "pq")).otherwise(0.0)
        after = F.greatest(F.col("rr") - 2 * F.col("step") * F.col("rq") + F.col("step") * F.col("step") * F.col("qq"), F.lit(0.0))
        sums = sums.withColumn("step", step).select(*groups, "step", F.coalesce(F.try_divide(after, "rr"), F.lit(0.0)).alias("turn"), after.alias("after"), "pq")
        now = now.join(sums, groups).withColumn("r", F.col("r") - F.col("step") * F.col("q"))
        done = (F.col("after") <= precision**2 * F.col("size")) | (F.col("pq") <= 0)
        state = saved(now.select(*keys, (F.col("x") + F.col("step") * F.col("p")).alias("x"), "r",
                                 (F.col("r") + F.col("turn") * F.col("p")).alias("p"), "size", done.alias("done")), "solver-state")
        solved.append(state.where("done").select(*keys, "x"))
        state = state.where("not done").drop("done")
        if state.isEmpty():
            return reduce(DataFrame.unionByName, solved)
    raise ArithmeticError(f"some groups are not solved after {most_steps} steps")
