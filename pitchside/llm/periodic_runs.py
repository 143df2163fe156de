"""Stretches of text that repeat themselves, such as stuck generators and boilerplate loops.

A run is a stretch of consecutive words in which words a fixed distance (its period) apart
are identical, long enough to hold several periods.  Each of its words then occurs several
times.  So a word that is too rare in a text cannot be in a run, and cuts the text; within
the pieces more words are too rare, and so on until nothing changes.  Few pieces are left,
and these are compared with themselves at every distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.words import slices, word_hashes

#: Words in the shortest run, and periods that a run holds at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4

_PROBES = np.linspace(0, 1, 16)


def frequent_segments(words: np.ndarray, texts: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int]]:
    """Start and end of the stretches in which every word occurs at least ``least_periods`` times.

    ``words`` are numbers from 0, and ``texts`` says which text each is in.  No run crosses
    the border of such a stretch.
    """
    done, at, segment, kinds = [], np.arange(len(words)), texts.astype(np.int64), int(words.max(initial=0)) + 1
    while len(at):
        _, kind, count = np.unique(segment * kinds + words[at], return_inverse=True, return_counts=True)
        frequent = count[kind] >= least_periods
        begins = np.ones(len(at), bool)
        begins[1:] = segment[1:] != segment[:-1]
        edges = np.append(np.flatnonzero(begins), len(at))
        whole = np.logical_and.reduceat(frequent, edges[:-1])
        done += [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(edges[:-1][whole], edges[1:][whole]) if b - a >= least_words]
        left = frequent & ~np.repeat(whole, np.diff(edges))
        at, segment = at[left], segment[left]
        if not len(at):
            break
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) > 1) | (segment[1:] != segment[:-1])
        segment = np.cumsum(begins) - 1
        long = np.bincount(segment)[segment] >= least_words
        at, segment = at[long], segment[long]
    return sorted(done)


def runs_within(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of one stretch, as (start, end, period).

    A run of period q holds ``least_periods`` places that are multiples of q, and their words
    are equal.  Looking only there, all distances together take about n log n steps.  What
    agrees there is compared in full.
    """
    n, found = len(words), {}
    for period in range(1, n // least_periods + 1):
        steps = words[::period]
        same = steps[1:] == steps[:-1]
        hits = same[:len(same) - least_periods + 2].copy()
        for k in range(1, least_periods - 1):
            hits &= same[k:len(hits) + k]
        at = np.flatnonzero(hits) * period
        if len(at) and period > 1:
            for (start, end), own in found.items():  # these places repeat at a shorter period already
                if period % own == 0 and end - start > period and not (start and words[start - 1] == words[start - 1 + period]) and not (end < n and words[end] == words[end - period]):
                    at = at[(at < start) | (at + (least_periods - 1) * period >= end)]
            probes = (_PROBES * (least_periods - 2) * period).astype(np.int64)
            for probe in probes:
                at = at[words[at + probe] == words[at + probe + period]]
        if not len(at):
            continue
        equal = np.zeros(n - period + 2, np.int8)
        equal[1:-1] = words[:-period] == words[period:]
        turns = np.diff(equal)
        for start, end in zip(np.flatnonzero(turns == 1).tolist(), np.flatnonzero(turns == -1).tolist()):
            if end + period - start >= max(least_words, least_periods * period):
                found.setdefault((start, end + period), period)
    return [(start, end, period) for (start, end), period in found.items()]


def _find(batches: Iterator[pa.RecordBatch], least_words: int, least_periods: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20):
        hashes, counts = word_hashes(batch.column("text"))
        words = np.unique(hashes, return_inverse=True)[1]
        ends = np.cumsum(counts)
        runs: list[list[dict]] = [[] for _ in counts]
        repeats = np.zeros(len(words), bool)
        for start, end in frequent_segments(words, np.repeat(np.arange(len(counts)), counts), least_words, least_periods):
            row = int(np.searchsorted(ends, start, "right"))
            before = int(ends[row] - counts[row])
            for a, b, period in runs_within(words[start:end], least_words, least_periods):
                runs[row].append({"start": start + a - before, "length": b - a, "period": period})
                repeats[start + a + period:start + b] = True
        collapsed = []
        for row, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
            own = (text or b"").split()
            if runs[row]:
                runs[row].sort(key=lambda run: (run["start"], run["period"]))
                own = [own[k] for k in np.flatnonzero(~repeats[ends[row] - counts[row]:ends[row]])]
            collapsed.append(b" ".join(own))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts.astype(np.int64)), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["id", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    A run has at least ``least_words`` words and ``least_periods`` periods, has no shorter
    period, and neither neighbouring word continues it.  Returns one row per document:
    ``doc_id``, ``n_words``, ``runs`` (structs of ``start``, ``length`` and ``period`` in
    words, by start and period) and ``collapsed`` (the words, joined by single spaces,
    without those that any run holds after its first period).

    A null or empty text has no words.  Repeated rows and null ids are read row by row;
    other columns are ignored.  No rows give no rows.
    """
    if least_words < 2 or least_periods < 3:
        raise ValueError("a run needs at least two words and three periods")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(lambda batches: _find(batches, least_words, least_periods),
                            f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", doc_id)
