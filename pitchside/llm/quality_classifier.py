"""Score text quality with a kernel ridge model over document statistics.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of each
text.  The ridge model's normal equations are sums over documents, so every partition adds
up its own and only the sums meet.  Isotonic regression, on training documents that the
ridge model has not seen, turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import documents, saved
from pitchside.llm.words import mix, slices, text_bytes, word_hashes

FEATURES, KERNEL_WIDTH, RIDGE = 256, 3.0, 1.0
#: Raw scores are counted in this many steps between -0.5 and 1.5 before calibration.
STEPS = 2000
#: Partial sums of the normal equations that meet on the driver.
SUMS = 8

#: Kinds of bytes that are counted: capitals, small letters, digits, line ends, sentence marks, bars, other marks.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n", b".,;:?'\"()-", b"|!", b"#$%&*+/<=>@[\\]^_`{}~"]
_KIND = np.zeros(256, np.int64)
for _number, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _number + 1
N_STATISTICS = len(_KINDS) + 6


def text_statistics(texts) -> np.ndarray:
    """One row of statistics for each text (null: empty)."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    kinds = np.bincount(doc * 8 + _KIND[data], minlength=8 * len(sizes)).reshape(-1, 8)
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    within = mix(words + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    pairs = mix(within[:-1] + np.uint64(3) * within[1:])[owner[:-1] == owner[1:]] if len(words) else within
    pair_owner = owner[:-1][owner[:-1] == owner[1:]] if len(words) else owner

    def distinct(keys, owners):
        return np.bincount(owners[np.unique(keys, return_index=True)[1]], minlength=len(counts))

    echoes = np.bincount(owner[1:][within[1:] == within[:-1]], minlength=len(counts))
    n = np.maximum(counts, 1)
    return np.column_stack([np.log1p(counts), np.log1p(sizes / n), distinct(within, owner) / n, (distinct(pairs, pair_owner) + 1) / n, echoes / n,
                            np.sqrt(kinds[:, 1:] / np.maximum(sizes, 1)[:, None]), counts == 0])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20):
        values = text_statistics(batch.column("text"))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "x"])


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


class _Kernel:
    """Standardized statistics mapped to random Fourier features."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(9)
        self.mean, self.spread = mean, spread
        self.waves, self.shift = random.normal(0, 1 / KERNEL_WIDTH, (N_STATISTICS, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(scaled @ self.waves + self.shift), np.ones(len(x))])


def _normal_equations(kernel: _Kernel):
    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = kernel(_matrix(batch.column("x")))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])
    return equations


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    for batch in batches:
        for row in batch.column("sums"):
            total += np.frombuffer(row.as_py())
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def _predict(kernel: _Kernel, weights: np.ndarray, steps: np.ndarray | None = None, chances: np.ndarray | None = None):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(kernel(_matrix(batch.column("x"))) @ weights, -0.5, 1.5)
            raw = raw if steps is None else np.interp(raw, steps, chances)
            rest = [n for n in batch.schema.names if n != "x"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(raw)], [*rest, "score"])
    return predict


def isotonic(values: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising calibration curve through counts of good cases at ascending values.

    Each pool counts one good and one bad case more than it has, at half weight each.
    """
    pools: list[list[float]] = []
    for x, g, n in zip(values, good, total):
        pools.append([x * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    x, g, n = np.array(pools).T
    return x / n, np.maximum.accumulate((g + 0.5) / (n + 1))


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``doc_id`` and ``score``: the chance, from 0 to 1, that a document's label is 1.

    ``labels`` has ``doc_id`` and a 0/1 ``label`` of the documents to learn from; rows
    with a null in either are left out.  Only the text is used for a score.

    Null texts count as empty ones, which are scored like any other.  Repeated rows and
    null ids are scored row by row.  Other columns are ignored.  With no labels at all
    every score is 0.5.  No documents give no rows.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    measured = saved(rows.mapInArrow(_measure, f"id {kind}, x array<double>"), "text-statistics")
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    known = saved(measured.join(known, "id"), "labelled-statistics")
    fit, check = known.where(F.xxhash64("id") % 4 != 0), known.where(F.xxhash64("id") % 4 == 0)
    numbers = range(N_STATISTICS)
    about = known.agg(*(F.avg(F.col("x")[i]) for i in numbers), *(F.stddev_pop(F.col("x")[i]) for i in numbers)).first()
    if about[0] is None:
        return measured.select(F.col("id").alias(doc_id), F.lit(0.5).alias("score"))
    kernel = _Kernel(np.array(about[:N_STATISTICS]), np.maximum(np.array(about[N_STATISTICS:]), 1e-3))
    sums = fit.select("x", "label").mapInArrow(_normal_equations(kernel), "sums binary").repartition(SUMS).mapInArrow(_add, "sums binary").collect()
    total = sum(np.frombuffer(row[0]) for row in sums).reshape(FEATURES + 1, FEATURES + 2)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    raw = check.select("x", "label").mapInArrow(_predict(kernel, weights), "label double, score double")
    counts = raw.groupBy(F.round(F.col("score") * (STEPS / 2)).alias("step")).agg(F.sum("label"), F.count("*")).orderBy("step").collect()
    if counts:
        steps, good, n = np.array(counts, float).T
        steps, chances = isotonic(steps / (STEPS / 2), good, n)
    else:
        steps, chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return measured.mapInArrow(_predict(kernel, weights, steps, chances), f"id {kind}, score double").withColumnRenamed("id", doc_id)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one in four, chosen by a checksum of its id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = score_quality(documents(spark, tables_dir), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
