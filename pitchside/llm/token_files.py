"""Token ids of a corpus in compressed, checksummed files.

Every text is tokenized whole, and the ids are written in document order by an
adaptive range coder.  Three predictions of the next id are mixed: how often each id
has occurred in the block (order 0), the id that last followed the previous id (order
1), and the id that last followed the previous two (order 2).  The last two get as much
weight as their record of hits in the block has earned.  Each block starts from an empty model, so it
can be decoded alone.  Blocks of one shard are coded side by side as numpy lanes.

A shard is one row of a Parquet table: the ids of a run of whole documents.  Its
payload is a sequence of blocks, each with a header of three little-endian unsigned
32-bit integers (number of ids, payload bytes, CRC-32 of the payload).
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import documents, saved
from pitchside.llm.words import slices

#: Ids in a block, and in a shard (a document longer than that has a shard of its own).
BLOCK_IDS = 16_384
SHARD_IDS = 2_097_152
#: Id that ends every document.
END_ID = 2

_SLOTS = 1 << 14
_RELEARN = 1024  # ids after which a block's frequencies and weights are learned anew
_ROW = 64  # ids that a search looks at together
_U = np.uint64
_SAME_TOP, _SMALL, _SHIFT, _TOP = _U(1 << 48), _U(1 << 32), _U(16), _U(48)


class _Model:
    """Adaptive predictions for many blocks at once, one lane for each.

    The last id after each context is remembered at every step.  Frequencies, and the
    weight that each order's guesses have earned, are learned anew every 1,024 ids, and more
    often at a block's start.
    """

    def __init__(self, lanes: int, longest: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.seen = np.zeros((longest, lanes), np.int32)
        self.lane = np.arange(lanes)
        width = -(-(vocabulary + 1) // _ROW) * _ROW
        self.rows = self.lane * width
        self.next_one, self.next_two = np.zeros(lanes * _SLOTS, np.int32), np.zeros(lanes * _SLOTS, np.int32)
        self.one = self.two = self.lane * _SLOTS
        self.hits_one, self.hits_two = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        #: Where each id's share starts; and every 64th of these, for all lanes in one rising sequence.
        self.below = np.tile(np.arange(width, dtype=np.int32), (lanes, 1))
        self.below[:, vocabulary + 1:] = 2**31 - 1
        self.every = (self.below[:, ::_ROW] + (self.lane[:, None] << 32)).ravel()
        self.at, self.learn_at = 0, 64
        self._weigh(vocabulary)

    def _weigh(self, base) -> None:
        self.base = base
        earned = lambda hits: base * np.minimum(16 * (hits + 1) // (self.at - hits + 8), 4096) >> 4
        self.weight_one, self.weight_two = earned(self.hits_one), earned(self.hits_two)
        self.total = (self.base + self.weight_one + self.weight_two).astype(_U)

    def predict(self) -> None:
        if self.at == self.learn_at:
            for lane, row in enumerate(self.below):
                counts = np.bincount(self.seen[:self.at, lane], minlength=self.vocabulary)
                row[1:self.vocabulary + 1] = np.cumsum(counts * 32 + 1)
            self.every = (self.below[:, ::_ROW] + (self.lane[:, None] << 32)).ravel()
            self._weigh(self.below[:, self.vocabulary].astype(np.int64))
            self.learn_at += min(3 * self.learn_at, _RELEARN)
        self.guess_one, self.guess_two = self.next_one.take(self.one), self.next_two.take(self.two)

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's share of the total starts, and its size."""
        place = self.rows + ids
        start = self.below.take(place).astype(np.int64)
        size = self.below.take(place + 1) - start
        self.hit_one, self.hit_two = self.guess_one == ids, self.guess_two == ids
        start = start + self.weight_one * (self.guess_one < ids) + self.weight_two * (self.guess_two < ids)
        return start.astype(_U), (size + self.weight_one * self.hit_one + self.weight_two * self.hit_two).astype(_U)

    def find(self, point: np.ndarray) -> np.ndarray:
        """The id whose share holds each point.

        A guess's own weight follows its base share, so the weight is taken off points
        beyond it, and points within it are moved back into the base share.
        """
        swap = self.guess_one > self.guess_two
        for guess, weight in ((np.where(swap, self.guess_two, self.guess_one), np.where(swap, self.weight_two, self.weight_one)),
                              (np.where(swap, self.guess_one, self.guess_two), np.where(swap, self.weight_one, self.weight_two))):
            last = self.below.take(self.rows + guess + 1).astype(np.int64) - 1
            point = np.where(point > last, np.maximum(point - weight, last), point)
        row = np.searchsorted(self.every, point + (self.lane << 32), "right") - 1
        return row * _ROW - self.rows + (self.below.reshape(-1, _ROW)[row] <= point[:, None]).sum(1) - 1

    def update(self, ids: np.ndarray) -> None:
        self.hits_one += self.hit_one
        self.hits_two += self.hit_two
        self.next_one[self.one] = ids
        self.next_two[self.two] = ids
        before = self.seen[self.at - 1].astype(np.int64) if self.at else 0
        self.seen[self.at] = ids
        self.one = (ids * 40503 >> 2) % _SLOTS + self.lane * _SLOTS
        self.two = ((before * 7919 + ids) * 2654435761 >> 12) % _SLOTS + self.lane * _SLOTS
        self.at += 1


def _renormalize(low: np.ndarray, span: np.ndarray, move) -> None:
    """Shift out the top 16 bits of lanes where they are settled or the range is small."""
    while True:
        settled = (low ^ (low + span)) < _SAME_TOP
        small = span < _SMALL
        lanes = np.flatnonzero(settled | small)
        if not len(lanes):
            return
        tight = np.flatnonzero(small & ~settled)
        if len(tight):
            span[tight] = (~low[tight] + _U(1)) & (_SMALL - _U(1))
        move(lanes)
        low[lanes] <<= _SHIFT
        span[lanes] <<= _SHIFT


def encode(ids: np.ndarray, vocabulary: int, block_ids: int = BLOCK_IDS) -> bytes:
    """Compress ids below ``vocabulary`` into blocks of ``block_ids``."""
    lanes = -(-len(ids) // block_ids)
    if not lanes:
        return b""
    longest = min(len(ids), block_ids)
    grid = np.zeros(lanes * longest, np.int32)  # the last block is filled up with zeros, which readers skip
    grid[:len(ids)] = ids
    grid = grid.reshape(lanes, longest).T.copy()
    model = _Model(lanes, longest, vocabulary)
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    out, used = np.zeros((lanes, longest * 2 + 8), "<u2"), np.zeros(lanes, np.int64)

    def move(moved):
        out[moved, used[moved]] = low[moved] >> _TOP
        used[moved] += 1

    for row in grid:
        row = row.astype(np.int64)
        model.predict()
        start, size = model.span(row)
        span //= model.total
        low += start * span
        span *= size
        _renormalize(low, span, move)
        model.update(row)
    for _ in range(4):
        move(model.lane)
        low <<= _SHIFT
    blocks = []
    for lane in range(lanes):
        payload = out[lane, :used[lane]].tobytes()
        blocks.append(np.array([min(block_ids, len(ids) - lane * block_ids), len(payload), zlib.crc32(payload)], "<u4").tobytes() + payload)
    return b"".join(blocks)


def decode(data: bytes, vocabulary: int) -> np.ndarray:
    """The ids that :func:`encode` was given.  A damaged block raises ``ValueError``."""
    sizes, words, at = [], [], 0
    while at < len(data):
        size, length, checksum = (int(x) for x in np.frombuffer(data, "<u4", 3, at))
        payload = data[at + 12:at + 12 + length]
        if zlib.crc32(payload) != checksum:
            raise ValueError(f"the block at byte {at} does not match its checksum")
        sizes.append(size)
        words.append(np.frombuffer(payload, "<u2"))
        at += 12 + length
    if not sizes:
        return np.empty(0, np.int32)
    lanes = len(sizes)
    stream = np.zeros((lanes, max(map(len, words)) + 4), _U)
    for lane, own in enumerate(words):
        stream[lane, :len(own)] = own
    model = _Model(lanes, max(sizes), vocabulary)
    low, span, code = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U), np.zeros(lanes, _U)
    for k in range(4):
        code = code << _SHIFT | stream[:, k]
    used = np.full(lanes, 4)

    def move(moved):
        code[moved] = code[moved] << _SHIFT | stream[moved, used[moved]]
        used[moved] += 1

    for _ in range(max(sizes)):
        model.predict()
        span //= model.total
        ids = model.find(np.minimum((code - low) // span, model.total - _U(1)).astype(np.int64))
        start, size = model.span(ids)
        low += start * span
        span *= size
        _renormalize(low, span, move)
        model.update(ids)
    return np.concatenate([model.seen[:size, lane] for lane, size in enumerate(sizes)])


class _Pieces(dict):
    """Numbers for text pieces; new pieces wait in ``pending`` to be tokenized.

    A piece is a string if a space comes before it, and a tuple of one string at a text's start.
    """

    def __init__(self):
        self.pending: list[str | tuple[str]] = []

    def __missing__(self, piece: str | tuple[str]) -> int:
        self[piece] = number = len(self)
        self.pending.append(piece)
        return number


class Encoder:
    """Ids of whole texts; a piece that recurs is tokenized once.

    With byte-level tokenizers a single space between two other characters always starts
    a new token, so the pieces between such spaces can be tokenized on their own.  Texts
    with runs of white space, and other kinds of tokenizers, are tokenized in one go.
    New pieces that follow a space are joined and tokenized as one text: each of them begins
    with the only one of its tokens that begins with a space.
    """

    #: Pieces that are remembered, and pieces that the tokenizer gets at once.
    MOST_PIECES, AT_ONCE = 200_000, 5_000

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has a task already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        before, vocabulary = spec.get("pre_tokenizer") or {}, spec["model"]["vocab"]
        self.by_piece = (before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
                         and "Ġ" in vocabulary and not spec.get("truncation") and not spec.get("padding")
                         and not spec.get("normalizer") and not any(" " in x["content"] or x.get("lstrip") or x.get("rstrip") for x in spec.get("added_tokens", [])))
        #: For each id, whether its token begins with a space, which byte-level tokenizers write as this letter.
        self.after_space = np.zeros(_vocabulary(tokenizer_json), bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        self.pieces, self.ids, self.ends = _Pieces(), [np.empty(0, np.int32)], [np.zeros(1, np.int64)]

    def _tokenize(self, pieces: list[str | tuple[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces`` end to end, and the number of ids of each."""
        runs = [[*run] for _, run in groupby(pieces, lambda p: p if isinstance(p, tuple) else None)]
        joined = [isinstance(run[0], str) for run in runs]
        texts = [" " + " ".join(run) if j else run[0][0] for run, j in zip(runs, joined)]
        ids = [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = [np.diff(np.flatnonzero(self.after_space[own]), append=len(own)) if j else [len(own)] for own, j in zip(ids, joined)]
        return np.concatenate(ids), np.concatenate(lengths)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text."""
        if len(self.pieces) > self.MOST_PIECES:
            self.forget()
        numbers, counts = [], []
        for text in texts:
            parts = text.split(" ")
            # A part that is empty or touches white space is next to a run of white space.
            if self.by_piece and "" not in parts and not any(p[0].isspace() or p[-1].isspace() for p in parts):
                own = [self.pieces[parts[0],], *map(self.pieces.__getitem__, parts[1:])]
            else:
                own = [self.pieces[text,]]
            numbers.append(np.array(own, np.int64))
            counts.append(len(own))
        for at in range(0, len(self.pieces.pending), self.AT_ONCE):
            own, lengths = self._tokenize(self.pieces.pending[at:at + self.AT_ONCE])
            self.ids.append(own)
            self.ends.append(self.ends[-1][-1] + np.cumsum(lengths))
        self.pieces.pending = []
        ids, ends = np.concatenate(self.ids), np.concatenate(self.ends)
        self.ids, self.ends = [ids], [ends]
        numbers, counts = np.concatenate(numbers), np.array(counts)
        lengths = ends[numbers + 1] - ends[numbers]
        before = np.cumsum(lengths) - lengths
        flat = ids[np.repeat(ends[numbers] - before, lengths) + np.arange(lengths.sum())]
        return flat, np.add.reduceat(lengths, np.cumsum(counts) - counts)


def _with_end(flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    out = np.full(len(flat) + len(counts), END_ID, np.int32)
    out[np.arange(len(flat)) + np.repeat(np.arange(len(counts)), counts)] = flat
    return out


def _write(tokenizer_json: str, vocabulary: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = Encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        waiting, keys, lengths = [], [], []

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(waiting)
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([number]), pa.array([[k for x in keys for k in x.to_pylist()]], pa.list_(keys[0].type)),
                 pa.array([np.concatenate(lengths).tolist()], pa.list_(pa.int64())), pa.array([len(ids)]), pa.array([encode(ids, vocabulary)], pa.binary())],
                ["part", "shard", "id", "lengths", "n_ids", "payload"])

        for batch in slices(batches, "text", 1 << 20):
            flat, counts = encoder([x or "" for x in batch.column("text").to_pylist()])
            if waiting and sum(map(len, waiting)) + len(flat) + len(counts) > SHARD_IDS:
                yield shard()
                waiting, keys, lengths, number = [], [], [], number + 1
            waiting.append(_with_end(flat, counts))
            keys.append(batch.column("id"))
            lengths.append(counts + 1)
        if waiting:
            yield shard()
    return write


def _read(vocabulary: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                ids = decode(row["payload"].as_py(), vocabulary).astype("<u4")
                lengths = np.array(row["lengths"].as_py())
                ends = np.cumsum(lengths)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays([row["id"].values, pa.array(row["before"].as_py() + ends - lengths), pa.array(lengths), pa.array(texts, pa.large_binary()).cast(pa.binary())],
                                                 ["id", "start", "n_tokens", "ids"])
    return read


def tokenizer_spec(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's definition, from ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _vocabulary(tokenizer_json: str) -> int:
    spec = json.loads(tokenizer_json)
    return max([END_ID, *spec["model"]["vocab"].values(), *(x["id"] for x in spec.get("added_tokens", []))]) + 1


def write_token_ids(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every text and write the ids in ascending ``doc_id`` order.

    Returns the written shards: ``part`` and ``shard`` (their order), ``id`` and
    ``lengths`` (the documents and their numbers of ids), ``n_ids`` and ``payload``.

    A null text is written as its end id alone, and so is an empty one.  Null ids come
    first.  Rows that share an id stay together, in no set order.  Other columns are
    ignored.  No rows give no shards.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shards = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        _write(tokenizer_json, _vocabulary(tokenizer_json)), f"part long, shard long, id array<{kind}>, lengths array<bigint>, n_ids long, payload binary")
    return saved(shards, "token-ids")


def read_token_ids(shards: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode written shards: ``id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers) of every document."""
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("parts_before"))  # one row a partition
    own = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    placed = shards.select("part", "shard", own.alias("own_before")).join(parts, "part").select("part", "shard", (F.col("parts_before") + F.col("own_before")).alias("before"))
    kind = shards.schema["id"].dataType.elementType.simpleString()
    return shards.join(placed, ["part", "shard"]).select("id", "lengths", "payload", "before").mapInArrow(
        _read(_vocabulary(tokenizer_json)), f"id {kind}, start long, n_tokens long, ids binary")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and give each document's place and checksum."""
    spec = tokenizer_spec()
    read = read_token_ids(write_token_ids(documents(spark, tables_dir), spec), spec)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
