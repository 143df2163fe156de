"""Find long passages that occur in more than one document, with a sparse suffix array.

Not every suffix of a text is kept, only those that start at minimisers: of any 26
consecutive positions, the one whose next 25 words hash lowest.  The choice depends on
the words alone, so a passage of 50 words has the same kept suffix wherever it occurs.
Suffixes are sorted by their first 25 words over the whole corpus.  Neighbours that agree
there are extended to the left and right: each suffix carries a hash for every 50-word
window that it was chosen for, and windows that agree at the same distance from the
suffix are repeats.  Longer passages are unions of such windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import documents
from pitchside.llm.words import mix, rolling, room, slices, word_hashes

#: Shortest passage, the words that suffixes are sorted by, and the positions that one of them covers.
PASSAGE_WORDS = 50
PREFIX_WORDS = 25
REACH = PASSAGE_WORDS - PREFIX_WORDS + 1

SPAN = "doc long, start long, end long"
SUFFIX = "key long, lead int, windows binary, doc long, start long, end long, low long, high long"

SUFFIX_NAMES = [column.split()[0] for column in SUFFIX.split(", ")]


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - size + width], values[size - width:])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept suffixes of a batch.  ``low`` and ``high`` are the first and last document with the same windows.

    If two documents of a batch share all of a suffix's windows, all but one of their
    suffixes are settled here and travel on as finished spans (``windows`` null), so a
    passage in very many documents meets the others once a batch.
    """
    for batch in slices(batches, "text", 8 << 20):
        words, counts = word_hashes(batch.column("text"))
        windows = rolling(words, PASSAGE_WORDS)
        starts = np.flatnonzero(room(counts)[:len(windows)] >= PASSAGE_WORDS)
        if not len(starts):
            continue
        prefixes = rolling(words, PREFIX_WORDS)
        bits = np.uint64((1 << 26) - 1)  # positions settle ties between equal hashes: the leftmost wins
        suffix = (_lowest(prefixes & ~bits | np.arange(len(prefixes), dtype=np.uint64), REACH)[starts] & bits).astype(np.int64)
        doc_of = np.repeat(np.arange(len(counts)), counts)[starts]
        first = np.flatnonzero(np.diff(suffix, prepend=-1) | np.diff(doc_of, prepend=-1))
        last = np.append(first[1:], len(starts)) - 1
        lead, doc = suffix[first] - starts[first], batch.column("doc").to_numpy()[doc_of[first]]
        same = mix(windows[starts[first]] + np.uint64(3) * windows[starts[last]] + (lead * 64 + last - first).astype(np.uint64))
        _, shown, group = np.unique(same, return_index=True, return_inverse=True)
        low, high = np.full(len(shown), np.iinfo(np.int64).max), np.full(len(shown), -1)
        np.minimum.at(low, group, doc)
        np.maximum.at(high, group, doc)
        low, high = low[group], high[group]
        settled = low != high
        begin = starts[first] - (np.cumsum(counts) - counts)[doc_of[first]]
        ends = begin + last - first + PASSAGE_WORDS
        offsets = np.append(first, len(starts)).astype(np.int32) * 4
        data = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer((windows[starts] >> np.uint64(32)).astype("<u4"))])
        sent = ~settled
        sent[shown] = True
        table = pa.RecordBatch.from_arrays(
            [pa.array(prefixes[suffix[first]].view(np.int64)), pa.array(lead.astype(np.int32)), data, *map(pa.array, (doc, begin, ends, low, high))], SUFFIX_NAMES)
        yield table.filter(pa.array(sent))
        done = table.filter(pa.array(settled))
        spread = mix(done.column("doc").to_numpy().astype(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(spread), done.column("lead"), pa.nulls(done.num_rows, pa.binary()), *done.columns[3:]], SUFFIX_NAMES)


def _extend(rows: pa.Table) -> pa.RecordBatch:
    """Runs of windows that another document has too, among all suffixes with the same first words."""
    rows = rows.filter(pc.is_valid(rows.column("windows")))
    windows = rows.column("windows").combine_chunks()
    number = lambda name: rows.column(name).to_numpy()
    sizes = np.diff(np.frombuffer(windows.buffers()[1], np.int32)[windows.offset:windows.offset + len(windows) + 1]) // 4
    values = np.frombuffer(b"".join(windows.to_pylist()), "<u4").astype(np.uint64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    same = mix(number("key").view(np.uint64)[row] + values * np.uint64(64) + (number("lead")[row] - step).astype(np.uint64))
    order = np.argsort(same, kind="stable")
    cuts = np.flatnonzero(np.diff(same[order], prepend=~same[order[:1]]))
    low, high = np.minimum.reduceat(number("low")[row][order], cuts), np.maximum.reduceat(number("high")[row][order], cuts)
    repeated = np.empty(len(row), bool)
    repeated[order] = np.repeat(low != high, np.diff(np.append(cuts, len(row))))
    repeated &= (number("low") == number("high"))[row]  # the others are settled
    begins = repeated & ~(np.append(False, repeated[:-1]) & (step > 0))
    after = np.append(repeated[1:] & (step[1:] > 0), False)
    begins, ends = np.flatnonzero(begins), np.flatnonzero(repeated & ~after)
    start = number("start")[row]
    return pa.RecordBatch.from_arrays([pa.array(number("doc")[row[begins]]), pa.array(start[begins] + step[begins]), pa.array(start[ends] + step[ends] + PASSAGE_WORDS)],
                                      ["doc", "start", "end"])


def _spans(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    done = rows.filter(pc.is_null(rows.column("windows"))).select(["doc", "start", "end"])
    yield from done.to_batches()
    if done.num_rows < rows.num_rows:
        yield _extend(rows)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours in sorted suffixes; those with the last key of a batch wait for the next one."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut or waiting and waiting[-1].column("key")[-1].as_py() != keys[0]:
            yield from _spans(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield from _spans(pa.Table.from_batches(waiting))


def find_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of 50 words or more that at least one other document has as well.

    Returns ``doc_id``, ``start_word``, ``end_word`` (exclusive) and ``n_words``; passages of
    a document that overlap or touch are one row.  ``doc_id`` must be an integer; rows
    with a null id are left out, and rows that share an id count as one document.

    Null, empty and shorter texts have no passages.  A passage repeated only inside one
    document is not reported.  Other columns are ignored.  No rows give no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text")).where("doc is not null")
    suffixes = rows.mapInArrow(_suffixes, SUFFIX).repartition("key").sortWithinPartitions("key")
    spans = suffixes.mapInArrow(_compare, SPAN)
    by_start = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    parts = spans.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int")).withColumn("part", F.sum("new").over(by_start))
    merged = parts.groupBy("doc", "part").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"))
    return merged.select(F.col("doc").alias(doc_id), "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that documents share."""
    return find_repeated_passages(documents(spark, tables_dir))
