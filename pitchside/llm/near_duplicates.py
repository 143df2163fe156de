"""Group near-duplicate documents with DartMinHash signatures.

A text is a weighted set: its five-word shingles with their counts.  Darts are thrown,
by hash, at the region that each shingle's weight takes up; every dart has a time and a
coordinate, and the earliest dart of each coordinate is the signature.  Two texts agree on
a coordinate with a probability equal to their weighted Jaccard similarity.  Bands of the
signature bring candidates together, and the exact similarity decides.

Large groups are never expanded into all pairs.  Exact copies stand for one text.  In
each bucket, every text is first compared with one other, the bucket's centre; a few
turns with other centres follow for the texts that are still apart from them.  Only texts
of a bucket that are in different groups after that are compared in pairs, so no link
between candidates is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import documents, saved
from pitchside.llm.words import mix, rolling, room, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At similarity 0.8 a pair misses all bands with a probability of 0.00006.
BANDS, BAND_SIZE = 32, 6
SIZE = BANDS * BAND_SIZE
#: Turns in which the texts of a bucket are compared with one of them.
CENTRES = 2
#: Darts thrown at a text: enough to hit all coordinates in most cases; the others get more.
DARTS = SIZE * (np.log(SIZE) + 2)
#: Bits in the outline of a text, see :func:`outlines`.
OUTLINE = 512
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One element for each unit of weight: its hash and its text; and the weight of each text.

    The k-th occurrence of a shingle in a text is an element of its own.  A text of one to
    four words is one shingle.
    """
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    full = np.flatnonzero(room(counts)[:max(len(words) - SHINGLE_WORDS + 1, 0)] >= SHINGLE_WORDS)
    shingles, docs = rolling(words, SHINGLE_WORDS)[full], owner[full]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        starts = (np.cumsum(counts) - counts)[short]
        if len(short):
            shingles = np.concatenate([shingles, rolling(words, size)[starts]])
            docs = np.concatenate([docs, short])
    order = np.argsort(mix(shingles + docs.astype(np.uint64) * _GOLDEN), kind="stable")
    shingles, docs = shingles[order], docs[order]
    first = np.ones(len(docs), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (docs[1:] != docs[:-1])
    starts = np.flatnonzero(first)
    occurrence = np.arange(len(docs)) - np.repeat(starts, np.diff(np.append(starts, len(docs))))
    return mix(shingles + occurrence.astype(np.uint64) * _GOLDEN), docs, np.bincount(docs, minlength=len(counts))


def _throw(elements: np.ndarray, docs: np.ndarray, until: np.ndarray, out: np.ndarray) -> None:
    """Keep in ``out`` the earliest dart of each text and coordinate, up to the time ``until`` of each text.

    Darts arrive at each element at rate one.  Every unit of time has its own darts, so a
    text that is watched for longer sees the same ones first.
    """
    units = np.ceil(until[docs]).astype(np.int64)
    element = np.repeat(np.arange(len(docs)), units)
    unit = np.arange(len(element)) - np.repeat(np.cumsum(units) - units, units)
    seed, owner = mix(elements[element] + (unit + 1).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), docs[element]
    end = np.minimum(unit + 1.0, until[owner])
    time = unit.astype(np.float64)
    while len(seed):
        time = time - np.log1p(-(seed >> np.uint64(11)).astype(np.float64) / 2**53)
        landed = np.flatnonzero(time < end)
        seed, owner, end, time = seed[landed], owner[landed], end[landed], time[landed]
        seed = mix(seed + _GOLDEN)
        place = owner * SIZE + (seed % np.uint64(SIZE)).astype(np.int64)
        np.minimum.at(out, place, (time * 2**27).astype(np.uint64) << np.uint64(24) | seed >> np.uint64(40))
        seed = mix(seed ^ _GOLDEN)


def outlines(elements: np.ndarray, docs: np.ndarray, count: int) -> np.ndarray:
    """``OUTLINE`` bits for each text, as a row of 64-bit integers.

    Every element turns over one bit.  So two texts differ in at least as many elements as
    their outlines differ in bits, which rules out pairs without any risk of losing one.
    """
    place = docs * OUTLINE + (elements % np.uint64(OUTLINE)).astype(np.int64)
    odd = np.bincount(place, minlength=count * OUTLINE).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(count, OUTLINE // 64)


def signatures(elements: np.ndarray, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of ``SIZE`` coordinates for each text; texts without words have none that match."""
    missing = np.uint64(2**64 - 1)
    out = np.full(len(weights) * SIZE, missing)
    until = DARTS / np.maximum(weights, 1)
    while len(docs):
        _throw(elements, docs, until, out)
        short = (out.reshape(-1, SIZE) == missing).any(1)
        until = until * 2
        left = short[docs]
        elements, docs = elements[left], docs[left]
    return out.reshape(-1, SIZE)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in slices(batches, "text", 4 << 20):
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            elements, docs, weights = weighted_shingles(batch.column("text"))
            rows = signatures(elements, docs, weights).reshape(batch.num_rows, BANDS, BAND_SIZE)
            bands = np.zeros(rows.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_SIZE):
                bands = mix(bands * _GOLDEN + rows[:, :, k])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
            bits = pa.FixedSizeListArray.from_arrays(pa.array(outlines(elements, docs, batch.num_rows).ravel()), OUTLINE // 64).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists, pa.array(weights), bits], ["node", "bands", "weight", "outline"])


def similarities(left, right) -> np.ndarray:
    """Weighted Jaccard similarity of five-word shingles for each pair of texts."""
    (a, a_pair, a_weight), (b, b_pair, b_weight) = weighted_shingles(left), weighted_shingles(right)
    within = lambda elements, pair: mix(elements + pair.astype(np.uint64) * _GOLDEN)
    keys, other = within(a, a_pair), np.sort(within(b, b_pair))  # all distinct, so each key in common is weight in common
    place = np.minimum(np.searchsorted(other, keys), max(len(other) - 1, 0))
    common = np.bincount(a_pair[other[place] == keys], minlength=len(a_weight)) if len(other) else np.zeros(len(a_weight))
    return common / np.maximum(a_weight + b_weight - common, 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 8 << 20):
        alike = similarities(batch.column("text"), batch.column("other"))
        yield batch.select(["a", "b"]).filter(pa.array(alike >= SIMILARITY - 1e-12))


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 8 << 20):
        elements, docs, _ = weighted_shingles(batch.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array(elements.view(np.int64)), batch.column("node").take(pa.array(docs))], ["element", "node"])


def _shared_weight(texts: DataFrame, signed: DataFrame) -> DataFrame:
    """``node``, its ``weight`` and ``outline``, and the part of the weight that any other text has in ``common``.

    Two texts cannot be more similar than these allow, which rules out most pairs of
    texts that were edited too much.
    """
    elements = texts.mapInArrow(_elements, "element long, node long")
    owners = elements.groupBy("element").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    alone = owners.groupBy("node").agg(F.count("*").alias("alone"))
    return signed.select("node", "weight", "outline").join(alone, "node", "left").select(
        "node", "weight", "outline", (F.col("weight") - F.coalesce("alone", F.lit(0))).alias("common"))


def _may_be_alike() -> Column:
    """Whether the weights, common parts and outlines of two texts allow a similarity of ``SIMILARITY``."""
    both = F.col("weight") + F.col("other_weight")
    apart = sum((F.bit_count(F.col("outline")[k].bitwiseXOR(F.col("other_outline")[k])) for k in range(OUTLINE // 64)), F.lit(0))
    enough = F.least("common", "other_common") >= SIMILARITY / (1 + SIMILARITY) * both - 1e-6
    return enough & (apart <= (1 - SIMILARITY) / (1 + SIMILARITY) * both + 1e-6)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough."""
    left = texts.select(F.col("node").alias("a"), "text")
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("other"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text", "other").mapInArrow(_verify, "a long, b long")


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its least node) of all nodes with links ``a``, ``b``.

    Each round hangs a node's larger neighbours, and then its smaller ones, under the least
    of them, until every node hangs under the least of its group.
    """
    edges, before = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = saved(small.select("e.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
        before = now


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``group``, the least id of its near-duplicates.

    Documents are near-duplicates if a chain of texts joins them in which neighbours have a
    weighted Jaccard similarity of 0.8 or more.  Equal texts are always one group.

    Null and empty texts, and texts without words, are no one's duplicates: their group is
    their own id.  Rows that repeat an id are grouped like any others.  A row with a null id
    keeps its place in the result; a group of such rows alone is null.  Other columns are
    ignored.  No rows give no rows.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("node"), F.col(text).cast("string").alias("text"))
    words = rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    signed = saved(words.select("node", "text").mapInArrow(_sign, "node long, bands array<bigint>, weight long, outline array<bigint>").groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("bands", "weight", "outline"))), "signatures")
    members = signed.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(members.join(sizes, "band").select("band", "node"), "buckets")
    texts = words.select("node", "text").join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    texts = saved(texts, "candidate-texts")
    shared = saved(shared.join(_shared_weight(texts, signed), "node"), "buckets")
    placed, tried, links = shared.withColumn("group", F.col("node")), None, None
    for turn in range(CENTRES + 1):
        other = placed.select("band", *(F.col(c).alias(f"other_{c}") for c in ("node", "group", "weight", "common", "outline")))
        if turn < CENTRES:  # each text of a bucket with one other, first with that which has the least of its own
            rank = F.col("other_common") / F.col("other_weight") if turn == 0 else F.xxhash64("other_node", F.lit(turn))
            other = other.groupBy("band").agg(F.max(F.struct(rank.alias("rank"), *other.columns[1:])).alias("pick")).select("band", "pick.*").drop("rank")
        # After that the rest: all texts of a bucket that are still apart.
        apart = F.col("group") < F.col("other_group") if turn == CENTRES else F.col("group") != F.col("other_group")
        pairs = placed.join(other, (placed["band"] == other["band"]) & apart & _may_be_alike())
        pairs = pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()
        pairs = saved(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        found = _links(pairs, texts)
        tried = pairs if tried is None else tried.unionAll(pairs)
        links = saved(found if links is None else found.unionAll(links), "similar")
        groups = connected_groups(links)
        placed = shared.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
        mixed = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("band")
        placed = saved(placed.join(mixed, "band", "left_semi"), "buckets")
    groups = saved(groups, "groups")
    placed = rows.select("id", "node", F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("has_words")).join(groups, "node", "left")
    placed = saved(placed.select("id", F.when(F.col("has_words"), F.coalesce("group", "node")).alias("group")), "placed")
    least = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("least"))
    return placed.join(least, "group", "left").select(F.col("id").alias(doc_id), F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("least")).alias("group"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(documents(spark, tables_dir))
