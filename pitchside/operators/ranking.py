"""Ranking within groups.

The rows that are ranked are teams: all matches have been added up before, with
map-side combine.  A group's window therefore holds one short row per team, however
many match records its competition has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group by ``order``; no gaps, no shared places.

    ``order`` should be a total order within a group (end it with a unique column)
    for the numbering to be deterministic.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("long"))
