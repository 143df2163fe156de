"""Work that needs all rows of a group together, such as a competition's equations.

Groups are dealt over tasks, and each task works on all of its groups at once in numpy.
Rows are exchanged once, however many steps the work takes.  Groups too large for one task
are left to the caller, who has a way for them that spreads one group over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task gets on average, and the largest group that goes to one task.
ROWS_PER_TASK, MOST_ROWS = 250_000, 2_000_000
#: Stored matches for each task that cleans them or builds tables.  A match gives several rows there.
MATCHES_PER_TASK = 100_000


def tasks_for(matches: DataFrame) -> int:
    """Tasks to deal competitions over, so that one task's share does not grow with the archive."""
    return max(matches.sparkSession.sparkContext.defaultParallelism, 1 + matches.count() // MATCHES_PER_TASK)


def on_whole_groups(
    rows: DataFrame, groups: Sequence[str], work: Callable[[pa.Table], pa.Table], schema: str, most_rows: int = MOST_ROWS,
) -> tuple[DataFrame, DataFrame | None]:
    """What ``work`` makes of all groups with at most ``most_rows`` rows, and the ``rows`` of larger groups, if any.

    ``work`` gets the rows of many whole groups in one table.
    """
    sizes = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"))
    total, largest = sizes.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.coalesce(F.max("_rows"), F.lit(0))).first()
    large = None
    if largest > most_rows:
        names = sizes.where(F.col("_rows") > most_rows).select(*groups)
        large, rows = rows.join(names, list(groups), "left_semi"), rows.join(names, list(groups), "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if own := [b for b in batches if b.num_rows]:
            yield from work(pa.Table.from_batches(own)).to_batches(max_chunksize=10_000)

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, 1 + total // ROWS_PER_TASK)
    return rows.repartition(tasks, *groups).mapInArrow(run, schema), large


def numbered(table: pa.Table, columns: Sequence[str]) -> tuple[np.ndarray, pa.Table]:
    """Each row's number among the distinct values of ``columns``, and these values in ascending order."""
    key = np.zeros(len(table), np.int64)
    for name in columns:
        values = pc.unique(table[name])
        values = values.take(pc.sort_indices(values))
        key = key * len(values) + pc.index_in(table[name], value_set=values).to_numpy()
    _, first, number = np.unique(key, return_index=True, return_inverse=True)
    return number, table.select(columns).take(first)


def numbered_ends(table: pa.Table, groups: Sequence[str], ends: tuple[str, str], name: str) -> tuple[np.ndarray, np.ndarray, pa.Table, np.ndarray]:
    """Numbers of both ends of each row, the table of all ends (``groups`` and ``name``), and the number of each one's group."""
    both = pa.concat_tables([table.select([*groups, end]).rename_columns([*groups, name]) for end in ends])
    number, values = numbered(both, [*groups, name])
    return number[:len(table)], number[len(table):], values, numbered(values, groups)[0]
