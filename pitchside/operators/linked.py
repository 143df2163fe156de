"""Sets of rows that links join, directly or through others, for many groups at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.dealt import MOST_ROWS, numbered_ends, on_whole_groups
from pitchside.sources.store import saved


def linked_sets(links: DataFrame, groups: Sequence[str], most_links: int = MOST_ROWS) -> DataFrame:
    """``groups``, ``node`` and ``linked_set``, the least node that links join with it.

    ``links`` has ``groups`` and the two ends ``a`` and ``b`` of each link, all of them strings.
    Groups of up to ``most_links`` links are settled whole in one task each, and larger ones
    by joins over all tasks.
    """
    groups = list(groups)

    def work(table: pa.Table) -> pa.Table:
        a, b, nodes, _ = numbered_ends(table, groups, ("a", "b"), "node")
        return nodes.append_column("linked_set", nodes["node"].take(pa.array(_least_linked(a, b, len(nodes)))))

    schema = ", ".join(f"{c} string" for c in (*groups, "node", "linked_set"))
    sets, large = on_whole_groups(links, groups, work, schema, most_links)
    return saved(sets if large is None else sets.unionByName(_linked_by_joins(large, groups)), "linked-sets")


def _least_linked(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The least node linked with each node, directly or through others."""
    least = np.arange(nodes)
    while (least[a] != least[b]).any():
        np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
        while (least[least] != least).any():
            least = least[least]
    return least


def _linked_by_joins(links: DataFrame, groups: list[str]) -> DataFrame:
    """Linked sets of groups of any size.

    In each step a node takes the least set among its neighbours, and then that node's own set,
    so that the least name travels ever further at a time.  Links only meet sets in joins.
    """
    ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))
    links = saved(links.select(*groups, F.inline(ends)).distinct(), "links")
    sets = saved(links.groupBy(*groups, "node").agg(F.least("node", F.min("other")).alias("linked_set")), "linked-sets")
    while True:
        near = links.join(sets.select(*groups, F.col("node").alias("other"), "linked_set"), [*groups, "other"])
        near = near.groupBy(*groups, "node").agg(F.min("linked_set").alias("near"))
        further = sets.select(*groups, F.col("node").alias("linked_set"), F.col("linked_set").alias("further"))
        least = F.least("linked_set", "near", "further")
        now = sets.join(near, [*groups, "node"]).join(further, [*groups, "linked_set"])
        now = saved(now.select(*groups, "node", least.alias("linked_set"), (least < F.col("linked_set")).alias("moved")), "linked-sets")
        sets = now.drop("moved")
        if now.where("moved").isEmpty():
            return sets
