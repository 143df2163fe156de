"""Mix sources to target weights, whole documents at a time.

Every document gets a random key from a hash of its id.  Documents are ordered by that
key within their source, and a source's documents are taken in this order until its
budget is met.  The running sums are distributed: each source is cut into key ranges of
a few thousand documents, sums run inside a range, and the totals of earlier ranges are
added.  A budget above a source's size repeats the whole source first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import documents, saved
from pitchside.llm.words import WORD

#: Documents in one key range, on average.
RANGE_ROWS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_epochs: int) -> DataFrame:
    """Words to take from each source: ``source``, ``source_no``, ``source_size``, ``ranges``, ``target``.

    The budget is ``share`` of all words, dealt by weight.  A target stops at
    ``most_epochs`` times its source's size, and what exceeds that goes to the others.
    """
    cap, weight = F.col("source_size") * F.lit(float(most_epochs)), F.col("weight")
    in_order = Window.orderBy(F.col("source").asc_nulls_last())  # one row a source
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / RANGE_ROWS).alias("ranges"))
    sources = sources.withColumn("source_no", F.row_number().over(in_order)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
    # Sources reach their cap in the order of cap over weight.  The common level is the highest that any start of this order allows.
    by_cap = Window.orderBy(cap / weight, "source_no")
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(share)
    earlier = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (budget - earlier) / F.sum(weight).over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return sources.withColumn("level", level).withColumn("target", F.least(cap, F.max("level").over(everything) * weight)).drop("level", "weight")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most_epochs: int = 2, seed: int = 0,
                doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How often the mixture takes each document.

    Sources in code-point order (null last) get the weights in turn.  Returns ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``.  The document
    at a source's cut is taken if that brings the source nearer to its target.

    A null text has no words.  Rows with the same id and source, null ids included, are
    taken or left together, as one row of the result.  Other columns are ignored.  No
    rows give no rows.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"),
                       F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = saved(rows.groupBy("id", "source").agg(F.sum("size").alias("size")), "word-counts")
    targets = saved(source_targets(sizes, weights, share, most_epochs), "source-targets")
    key = F.xxhash64(F.lit(seed), "id")
    place = (F.shiftrightunsigned(key, 32) * F.col("ranges") / F.lit(float(1 << 32))).cast("long")
    keyed = sizes.join(targets.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from"))).drop("from").select(
        "*", key.alias("key"), place.alias("range"))
    ranges = keyed.groupBy("source_no", "range").agg(F.sum("size").alias("in_range"))
    ranges = ranges.select("source_no", "range", (F.sum("in_range").over(Window.partitionBy("source_no").orderBy("range")) - F.col("in_range")).alias("in_earlier"))
    own = F.sum("size").over(Window.partitionBy("source_no", "range").orderBy(F.shiftrightunsigned("key", 32), "key", "id").rowsBetween(Window.unboundedPreceding, 0))
    summed = keyed.withColumn("own", own).join(ranges, ["source_no", "range"])
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("in_earlier") + F.col("own") - F.col("size") / 2
    return summed.select(F.col("id").alias(doc_id), F.col("source").alias(source), "size", "source_size", "target",
                         (epochs + (middle < rest).cast("int")).cast("int").alias("copies"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mixture takes from each document, by source weights 5, 2, 1 and one and a half epochs in all."""
    mixed = mix_sources(documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
