"""Find benchmark items inside documents.

A window as long as the item slides over each text.  Windows and items get a SimHash
fingerprint of their five-word shingles.  Fingerprints are cut into more blocks than the
search radius has bits, so any two within the radius agree on at least one block: an
index by block therefore misses none.  The shingles themselves, with their counts, then
decide: weighted Jaccard similarity of 0.8 or more is a match.

Windows that could not reach that similarity, because too few of their shingles occur in
any item, get no fingerprint.  The benchmark is shipped to the tasks in blocks of bounded
size, each with its own pass over the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import documents
from pitchside.llm.words import mix, rolling, room, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprint bits and search radius.  At similarity 0.8 fingerprints differ in 39 bits on average, with a deviation of 6.
BITS, RADIUS = 256, 63
BLOCK_BITS = BITS // (RADIUS + 1)
#: Characters of benchmark text that are sent to the tasks at once.
BENCHMARK_CHARS = 4_000_000


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes, as blocks of ``BLOCK_BITS`` bits."""
    votes = np.zeros((len(shingles), BITS), np.int32)
    for column in shingles.T:
        words = np.stack([mix(column + np.uint64(0x9E3779B97F4A7C15 * (k + 1) % 2**64)) for k in range(BITS // 64)], 1)
        votes += np.unpackbits(words.view(np.uint8), axis=1)
    bits = 2 * votes > shingles.shape[1]
    return bits.reshape(len(shingles), -1, BLOCK_BITS) @ (1 << np.arange(BLOCK_BITS))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingle hashes."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


class _Items:
    """Benchmark items of one length, found by fingerprint block."""

    def __init__(self, numbers: list[int], shingles: np.ndarray):
        self.numbers, self.shingles, self.marks = numbers, shingles, fingerprints(shingles)
        keys = self._keys(self.marks)
        order = np.argsort(keys.ravel(), kind="stable")
        self.keys, self.owners = keys.ravel()[order], order // keys.shape[1]

    @staticmethod
    def _keys(marks: np.ndarray) -> np.ndarray:
        return np.arange(marks.shape[1]) << BLOCK_BITS | marks

    def near(self, marks: np.ndarray) -> np.ndarray:
        """Pairs (row of ``marks``, item) within the radius."""
        keys = self._keys(marks).ravel()
        first, last = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        found = last - first
        place = np.repeat(first - (np.cumsum(found) - found), found) + np.arange(found.sum())
        pairs = np.unique(np.stack([np.repeat(np.arange(len(keys)) // marks.shape[1], found), self.owners[place]], 1), axis=0)
        apart = np.bitwise_count((marks[pairs[:, 0]] ^ self.marks[pairs[:, 1]]).astype(np.uint64)).sum(1)
        return pairs[apart <= RADIUS]


def _search(items: list[tuple[int, str]]):
    words, counts = word_hashes(pc.utf8_lower(pa.array([text for _, text in items], pa.string())))
    starts = np.cumsum(counts) - counts
    lengths: dict[int, list[int]] = {}
    for number, n in enumerate(counts):
        if n:
            lengths.setdefault(int(n), []).append(number)
    groups, known = {}, {}
    for n, numbers in lengths.items():
        size = min(SHINGLE_WORDS, n)
        groups[n] = _Items(numbers, np.stack([rolling(words[starts[k]:starts[k] + n], size) for k in numbers]))
        known.setdefault(size, []).append(groups[n].shingles.ravel())
    known = {size: np.unique(np.concatenate(x)) for size, x in known.items()}
    ids = [key for key, _ in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            words, counts = word_hashes(pc.utf8_lower(batch.column("text")))
            left, doc = room(counts), np.repeat(np.arange(len(counts)), counts)
            begins = np.cumsum(counts) - counts
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for size, hashes in known.items():
                shingles = rolling(words, size)
                place = np.minimum(np.searchsorted(hashes, shingles), len(hashes) - 1)
                hit = (hashes[place] == shingles) & (left[:len(shingles)] >= size)
                if not hit.any():
                    continue
                hits = np.concatenate([[0], np.cumsum(hit)])
                for n, group in groups.items():
                    if min(SHINGLE_WORDS, n) != size or len(words) < n:
                        continue
                    parts = n - size + 1
                    # Similarity s needs 2s / (1 + s) of the window's shingles to be shared.
                    enough = hits[parts:] - hits[:-parts] >= parts * 2 * SIMILARITY / (1 + SIMILARITY) - 1e-9
                    windows = np.flatnonzero(enough & (left[:len(enough)] >= n))
                    for at in range(0, len(windows), 4096):
                        own = windows[at:at + 4096]
                        rows = shingles[own[:, None] + np.arange(parts)]
                        for window, item in group.near(fingerprints(rows)):
                            alike = similarity(rows[window], group.shingles[item])
                            key = int(doc[own[window]]), group.numbers[item]
                            if alike >= SIMILARITY and alike > best.get(key, (0,))[0]:
                                best[key] = alike, int(own[window] - begins[key[0]]), n
            rows = [(d, ids[k], start, n, alike) for (d, k), (alike, start, n) in sorted(best.items())]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(columns[0], pa.int64())), *(pa.array(c, t) for c, t in zip(
                columns[1:], (pa.int64(), pa.int64(), pa.int64(), pa.float64())))], ["id", "item_id", "start_word", "n_words", "similarity"])
    return search


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for key, text in benchmark.toLocalIterator():
        block.append((key, text))
        size += len(text)
        if size >= BENCHMARK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         item_id: str = "item_id", item: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: the best matching window of each.

    Returns ``doc_id``, ``item_id`` (an integer), ``start_word``, ``n_words`` and
    ``similarity``.  Capitals count as small letters.  Items under five words must match as a whole.

    Null and empty texts and items match nothing.  Repeated documents are searched row by
    row, with null ids kept; repeated items each match.  Other columns are ignored.  An
    empty table on either side gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item_id long, start_word long, n_words long, similarity double"
    items = benchmark.select(F.col(item_id).cast("long"), F.col(item)).where(F.col(item).rlike(r"[^\x20\x09-\x0D]"))
    passes = [rows.mapInArrow(_search(block), schema) for block in _blocks(items)]
    found = reduce(DataFrame.unionAll, passes) if passes else docs.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("id", doc_id)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return find_benchmark_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
