"""Score texts with a word-pair model smoothed by deleted interpolation.

The probability of a word after the word before it mixes three estimates: the
pair's relative frequency, the word's relative frequency, and an equal share for
every word type (unseen words share one).  How much each estimate counts depends
on how often the preceding word was seen.  These weights are learned by
expectation-maximisation on deleted counts: each training token is held out in
turn, so its own occurrence is taken off the counts that predict it.

The corpus is counted without any table of counts on one machine.  Texts are first
packed into chunks of word codes.  Each chunk sends every distinct word and word
pair once to the bucket that its hash falls in, and gets the corpus-wide counts back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pitchside.llm.tables import documents, saved
from pitchside.llm.words import mix, slices, word_hashes

#: Hash of the token that ends every text; it is also what the first word follows.
END = np.uint64(0x5DEECE66D1234567 & ~1)
#: Text in one chunk.
CHUNK_BYTES = 8 << 20
#: Words whose keys one bucket should hold at most, on average.
BUCKET_WORDS = 4_000_000


def _pack(values: np.ndarray) -> bytes:
    """Integers by byte plane, compressed: the high planes are mostly zeros."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = pa.decompress(memoryview(data)[8:], decompressed_size=size, codec="zstd")
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _by_frequency(codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes renumbered so that frequent ones are small, and the old code of each new one."""
    order = np.argsort(-np.bincount(codes, minlength=n), kind="stable")
    new = np.empty(n, np.int32)
    new[order] = np.arange(n, dtype=np.int32)
    return new[codes], order


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for at in range(batch.num_rows):
        yield from batch.slice(at, 1).to_pylist()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number = TaskContext.get().partitionId(), 0
    for batch in slices(batches, "text", CHUNK_BYTES):
        words, counts = word_hashes(batch.column("text"), fold_case=True)
        tokens = np.full(len(words) + len(counts), END)
        tokens[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words & ~np.uint64(1)
        vocabulary, codes = np.unique(tokens, return_inverse=True)
        codes, order = _by_frequency(codes, len(vocabulary))
        one = lambda column: pa.array([column.to_pylist()], pa.list_(column.type))
        yield pa.RecordBatch.from_arrays([
            pa.array([(part << 32) + number]), one(batch.column("id")), one(batch.column("train")),
            pa.array([(counts + 1).tolist()], pa.list_(pa.int64())),
            pa.array([_pack(vocabulary)]), pa.array([_pack(order.astype(np.int32))]), pa.array([_pack(codes)]),
        ], ["chunk", "id", "train", "lengths", "vocabulary", "ranks", "codes"])
        number += 1


def _keys(row: dict) -> tuple[np.ndarray, ...]:
    """Distinct words and pairs of a chunk as sorted keys, with what leads back to its tokens."""
    vocabulary = _unpack(row["vocabulary"], np.uint64)
    codes = _unpack(row["ranks"], np.int32).astype(np.int64)[_unpack(row["codes"], np.int32)]
    before = np.concatenate([[np.searchsorted(vocabulary, END)], codes[:-1]])
    pairs, pair_of = np.unique(before << 32 | codes, return_inverse=True)
    first, second = vocabulary[pairs >> 32], vocabulary[pairs & 0xFFFFFFFF]
    pair_keys = mix(first * np.uint64(0x2545F4914F6CDD1D) + second) | np.uint64(1)
    keys = np.concatenate([vocabulary, pair_keys])
    order = np.argsort(keys, kind="stable")
    return keys[order], order, codes, pairs, pair_of


def _ask(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                keys, order, codes, pairs, pair_of = _keys(row)
                train = np.repeat(np.array(row["train"], bool), row["lengths"])
                words = len(keys) - len(pairs)
                seen = np.concatenate([np.bincount(codes[train], minlength=words),
                                       np.bincount(pair_of[train], minlength=len(pairs))])[order]
                bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                edges = np.searchsorted(bucket, np.arange(buckets + 1).astype(np.uint64))
                gaps = np.diff(keys, prepend=np.uint64(0))
                out = []
                for b in np.flatnonzero(np.diff(edges)):
                    s = slice(edges[b], edges[b + 1])
                    own = gaps[s].copy()
                    own[0] = keys[edges[b]]
                    out.append((int(b), row["chunk"], _pack(own), _pack(seen[s])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                    ["bucket", "chunk", "keys", "seen"])
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Sum each key of one bucket over all chunks, and send every chunk the sums of its keys."""
    bucket, chunks = table.column("bucket")[0].as_py(), table.column("chunk").to_pylist()
    keys = [np.cumsum(_unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("keys")]
    edges = np.cumsum([0, *map(len, keys)])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, np.concatenate([_unpack(x.as_py(), np.int64) for x in table.column("seen")]))
    types = int(np.count_nonzero(total[distinct & np.uint64(1) == 0]))
    answers = [_pack(total[place[a:b]]) for a, b in zip(edges[:-1], edges[1:])]
    return pa.table({"bucket": pa.array([bucket] * (len(chunks) + 1), pa.int32()), "chunk": pa.array([*chunks, -1], pa.int64()),
                     "totals": pa.array([*answers, None], pa.binary()), "types": pa.array([0] * len(chunks) + [types], pa.int64())})


def _level(counts: np.ndarray) -> np.ndarray:
    """The bucket of a context: the number of binary digits of its count."""
    return np.frexp(counts.astype(np.float64))[1]


def _cells(pair: np.ndarray, context: np.ndarray, word: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deleted counts by context bucket and by both estimates in half-octave steps."""
    kept = weight > 0
    pair, context, word, weight = pair[kept] - 1, context[kept] - 1, word[kept] - 1, weight[kept]
    with np.errstate(divide="ignore", invalid="ignore"):
        high = np.where(pair > 0, np.rint(-2 * np.log2(pair / context)) + 1, 0).astype(np.int64)
        low = np.where(word > 0, np.rint(2 * np.log2(word)) + 1, 0).astype(np.int64)
    cells, place = np.unique(_level(context) * 65536 + high * 256 + low, return_inverse=True)
    return cells, np.bincount(place, weight).astype(np.int64)


MATCHED = ("types long, id {id}, train array<boolean>, lengths array<bigint>, pair binary, word binary, "
           "codes binary, cells array<bigint>, cell_tokens array<bigint>")


def _match(kind: pa.DataType):
    schema = pa.schema([("types", pa.int64()), ("id", pa.list_(kind)), ("train", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
                        *((x, pa.binary()) for x in ("pair", "word", "codes")),
                        *((x, pa.list_(pa.int64())) for x in ("cells", "cell_tokens"))])

    def match(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """Each token's counts (with the word before it, and alone) as a code into the chunk's distinct ones."""
        if not chunk.num_rows:
            return pa.Table.from_pylist([{"types": sum(answers.column("types").to_pylist())}], schema)
        row = chunk.to_pylist()[0]
        keys, order, codes, pairs, pair_of = _keys(row)
        answers = answers.sort_by("bucket")
        total = np.empty(len(keys), np.int64)
        total[order] = np.concatenate([_unpack(x.as_py(), np.int64) for x in answers.column("totals")])
        pair, word = total[len(keys) - len(pairs):], total[pairs & 0xFFFFFFFF]
        train = np.repeat(np.array(row["train"], bool), row["lengths"])
        cells, weight = _cells(pair, total[pairs >> 32], word, np.bincount(pair_of[train], minlength=len(pairs)))
        both = mix((pair * 0x9E3779B97F4A7C1 + word * 0x5851F42D4C957F2).astype(np.uint64))
        _, first, code = np.unique(both, return_index=True, return_inverse=True)
        tokens, order = _by_frequency(code[pair_of], len(first))
        pair, word = (x[first[order]] for x in (pair, word))
        return pa.Table.from_pylist([{
            "types": 0, "id": row["id"], "train": row["train"], "lengths": row["lengths"], "pair": _pack(pair), "word": _pack(word),
            "codes": _pack(tokens), "cells": cells.tolist(), "cell_tokens": weight.tolist()}], schema)
    return match


def mixture_weights(cells: np.ndarray, tokens: np.ndarray, size: int, types: int, steps: int = 60) -> np.ndarray:
    """Weights of pair, word and equal-share estimates for each context bucket.

    Expectation-maximisation over the deleted counts, with one added observation
    for each estimate, so that none of them is ever ruled out.
    """
    level, high, low = cells // 65536, cells // 256 % 256, cells % 256
    estimates = np.stack([np.where(high > 0, 2.0 ** (-(high - 1) / 2), 0), np.where(low > 0, 2.0 ** ((low - 1) / 2), 0) / max(size, 1),
                          np.full(len(cells), 1 / (types + 1))])
    weights = np.full((3, 66), 1 / 3)
    for _ in range(steps):
        share = weights[:, level] * estimates
        share *= tokens / share.sum(0)
        weights = np.stack([np.bincount(level, x, 66) for x in share]) + 1.0
        weights[0, 0] = 0  # a context never seen says nothing about what follows
        weights /= weights.sum(0)
    return weights


def _score(weights: np.ndarray, size: int, types: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                pair, word = (_unpack(row[x].as_py(), np.int64) for x in ("pair", "word"))
                lengths = np.array(row["lengths"].as_py())
                starts = np.cumsum(lengths) - lengths
                tokens = _unpack(row["codes"].as_py(), np.int32)
                context = np.roll(word[tokens], 1)  # a chunk ends, as every text does, with the end token
                mixed = weights[:, _level(context)]
                p = mixed[0] * pair[tokens] / np.maximum(context, 1) + mixed[1] * word[tokens] / max(size, 1) + mixed[2] / (types + 1)
                base = np.log10((word + 1) / (size + types + 1))
                total = lambda x: np.add.reduceat(x, starts)
                yield pa.RecordBatch.from_arrays([row["id"].values, row["train"].values, pa.array(lengths), pa.array(total((word > 0).astype(np.int64)[tokens])),
                                                  pa.array(total(base[tokens])), pa.array(total(np.log10(p)))],
                                                 ["id", "train", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", train: str = "train") -> DataFrame:
    """One row per document: its log10 probability under a model of the training documents.

    ``train`` names a boolean column: the documents to learn from (null: not).  Texts
    are read whole, with A-Z in lower case; each ends with one end token.  Returns
    ``doc_id``, ``train``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score``.

    A null text counts as an empty one.  Repeated rows and rows with a null id are
    scored one by one.  Other columns are ignored.  No rows give no rows; with nothing
    to learn from, every token has probability one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(train), F.lit(False)).alias("train"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType
    chunks = saved(rows.mapInArrow(
        _chunks, f"chunk long, id array<{kind.simpleString()}>, train array<boolean>, lengths array<bigint>, vocabulary binary, ranks binary, codes binary"), "word-codes")
    sizes = chunks.select(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"),
                          F.aggregate(F.arrays_zip("train", "lengths"), F.lit(0).cast("long"), lambda a, x: a + F.when(x.train, x.lengths).otherwise(0)).alias("t"))
    n, size = (int(x or 0) for x in sizes.agg(F.sum("n"), F.sum("t")).first())
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // BUCKET_WORDS + 1)
    answers = (chunks.mapInArrow(_ask(buckets), "bucket int, chunk long, keys binary, seen binary")
               .groupBy("bucket").applyInArrow(_answer, "bucket int, chunk long, totals binary, types long"))
    counted = saved(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _match(to_arrow_type(kind)), MATCHED.format(id=f"array<{kind.simpleString()}>")), "token-counts")
    types = int(counted.agg(F.sum("types")).first()[0] or 0)
    cells = (counted.select(F.explode(F.arrays_zip("cells", "cell_tokens")).alias("c")).groupBy("c.cells").agg(F.sum("c.cell_tokens").alias("n"))
             .orderBy("cells").collect())  # at most one row per bucket and pair of half-octave steps
    weights = mixture_weights(np.array([r[0] for r in cells], np.int64), np.array([r[1] for r in cells], np.float64), size, types)
    scored = counted.where(F.col("id").isNotNull()).select("id", "train", "lengths", "pair", "word", "codes").mapInArrow(
        _score(weights, size, types), f"id {kind.simpleString()}, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(doc_id), "train", "n_tokens", "n_known", F.lit(size).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one in seven, chosen by a checksum of its id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(documents(spark, tables_dir).select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
