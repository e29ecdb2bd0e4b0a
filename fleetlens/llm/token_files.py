"""Token ids of a corpus in compressed binary files, in the order of document ids, and their reading back.

Ids are coded by a static range asymmetric numeral system. All files share one table of token frequencies. A file is a
run of blocks of whole documents, and each block can be decoded without the others. Inside a block,
neighbouring tokens go to neighbouring lanes, so that one step codes ``LANES`` tokens at once. A checkpoint every
``CHECKPOINT_STEPS`` steps keeps the lanes' states, and all parts between checkpoints are decoded side by side.

A block is, in little-endian integers: the 4-byte mark, 8-byte length of what follows; the file group and the number of
the group's tokens before the block; the numbers of documents, tokens, checkpoints and code words; per document its id,
whether the id is known, and its token count; per checkpoint the code words before it and the lanes' states;
the 4-byte code words; and the 4-byte crc32 of everything after the length. A line feed ends it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tokens import VOCABULARY, TextEncoder
from fleetlens.workspace import stored

LANES = 512
CHECKPOINT_STEPS = 256
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 24

#: Frequencies add up to two to this power; states stay between LEAST_STATE and 2**63.
_BITS = 20
_LEAST_STATE = np.uint64(1 << 31)
_MARK = b"rANS"
_LENGTH = struct.Struct("<4sQ")
_COUNTS = struct.Struct("<6Q")
_WORD, _SHIFT, _SLOT = np.uint64(32), np.uint64(_BITS), np.uint64((1 << _BITS) - 1)


@dataclass(frozen=True)
class FrequencyTable:
    """Per token id its share of all slots and its first slot, and per slot its id."""

    share: np.ndarray
    first: np.ndarray
    token: np.ndarray


def frequency_table(counts: np.ndarray) -> FrequencyTable:
    """A table from the number of times that each id occurs. Every id gets a slot, so that it can be coded."""
    slots, total = (1 << _BITS) - len(counts), max(int(counts.sum()), 1)
    share = np.array([1 + int(n) * slots // total for n in counts.tolist()], dtype=np.uint64)
    share[int(counts.argmax())] += np.uint64((1 << _BITS) - int(share.sum()))
    first = np.concatenate(([0], np.cumsum(share)[:-1])).astype(np.uint64)
    return FrequencyTable(share, first, np.repeat(np.arange(len(counts), dtype=np.uint32), share.astype(np.int64)))


def encode_tokens(table: FrequencyTable, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words of ``ids``, and per checkpoint the words before it and the states of the lanes."""
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, int(table.share.argmax()), dtype=np.int64)
    padded[: len(ids)] = ids
    share, first = table.share[padded].reshape(steps, LANES), table.first[padded].reshape(steps, LANES)
    limit = share << np.uint64(63 - _BITS)
    state = np.full(LANES, _LEAST_STATE)
    words: list[np.ndarray] = [np.zeros(0, np.uint32)] * steps
    states = np.zeros((-(-steps // CHECKPOINT_STEPS), LANES), dtype=np.uint64)
    for step in range(steps - 1, -1, -1):
        full = state >= limit[step]
        words[step] = state[full].astype(np.uint32)
        state = np.where(full, state >> _WORD, state)
        times = state // share[step]
        state = (times << _SHIFT) + (state - times * share[step]) + first[step]
        if step % CHECKPOINT_STEPS == 0:
            states[step // CHECKPOINT_STEPS] = state
    before = np.concatenate(([0], np.cumsum([len(w) for w in words])))[:-1][::CHECKPOINT_STEPS]
    return np.concatenate([np.zeros(0, np.uint32), *words]), before.astype(np.int64), states


def decode_tokens(table: FrequencyTable, count: int, words: np.ndarray, before: np.ndarray, states: np.ndarray) -> np.ndarray:
    """The ``count`` ids that ``encode_tokens`` coded; every part after a checkpoint takes its next step at the same time."""
    steps, parts = -(-count // LANES), len(before)
    ids = np.zeros((parts, CHECKPOINT_STEPS, LANES), dtype="<u4")
    state, at = states.copy(), before.copy()
    for step in range(min(steps, CHECKPOINT_STEPS)):
        active = parts - ((parts - 1) * CHECKPOINT_STEPS + step >= steps)
        slot = state[:active] & _SLOT
        token = table.token[slot]
        ids[:active, step] = token
        now = table.share[token] * (state[:active] >> _SHIFT) + slot - table.first[token]
        short = now < _LEAST_STATE
        taken = np.cumsum(short, axis=1)
        place = (at[:active, None] + taken - 1)[short]
        now[short] = now[short] << _WORD | words[place]
        state[:active] = now
        at[:active] += taken[:, -1]
    return ids.reshape(-1)[:count]


def pack_block(table: FrequencyTable, group: int, start: int, docs: list[tuple[int | None, np.ndarray]]) -> bytes:
    """The block of ``docs`` (id, token ids), ``start`` tokens after the beginning of its file group."""
    ids = np.concatenate([tokens for _, tokens in docs])
    words, before, states = encode_tokens(table, ids)
    body = b"".join((
        _COUNTS.pack(group, start, len(docs), len(ids), len(before), len(words)),
        np.array([i or 0 for i, _ in docs], "<i8").tobytes(), np.array([i is not None for i, _ in docs], "u1").tobytes(),
        np.array([len(tokens) for _, tokens in docs], "<i8").tobytes(), before.astype("<i8").tobytes(), states.astype("<u8").tobytes(), words.astype("<u4").tobytes(),
    ))
    return _LENGTH.pack(_MARK, len(body) + 4) + body + struct.pack("<I", zlib.crc32(body))


def _blocks(content: memoryview) -> Iterator[memoryview]:
    at = 0
    while at < len(content):
        mark, length = _LENGTH.unpack_from(content, at)
        at += _LENGTH.size
        if mark != _MARK or at + length > len(content):
            raise ValueError("not a block of token ids, or one cut short")
        yield content[at : at + length]
        at += length + 1


def unpack_block(table: FrequencyTable, block: memoryview) -> tuple[int, int, list[tuple[int | None, np.ndarray]]]:
    """File group, tokens before the block and documents of a block; raises ``ValueError`` if its bytes have changed."""
    if zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("the checksum of a block of token ids is wrong")
    group, start, docs, count, parts, size = _COUNTS.unpack_from(block)
    at = _COUNTS.size

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(block, kind, n, at)
        at += found.nbytes
        return found

    ids, known, lengths, before = take("<i8", docs), take("u1", docs), take("<i8", docs), take("<i8", parts)
    states = take("<u8", parts * LANES).reshape(parts, LANES)
    tokens = decode_tokens(table, count, take("<u4", size), before, states)
    cuts = np.cumsum(lengths)[:-1]
    return group, start, [(i if k else None, t) for i, k, t in zip(ids.tolist(), known.tolist(), np.split(tokens, cuts), strict=True)]


def _encode_texts(tokenizer_dir: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_dir)
        for batch in batches:
            for part in range(0, len(batch), 1000):
                rows = batch.slice(part, 1000)
                ids = [encoder.encode(text.as_py(), end_id).astype("<u2").tobytes() for text in rows.column("text")]
                yield pa.record_batch([rows.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return run


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(VOCABULARY, dtype=np.int64)
    for batch in batches:
        column = batch.column("ids").cast(pa.large_binary())
        if len(column):
            ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
            ids = np.frombuffer(column.buffers()[2], "<u2", (ends[-1] - ends[0]) // 2, ends[0])
            counts += np.bincount(ids, minlength=VOCABULARY)
    found = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["token", "times"])


def _write_blocks(table: FrequencyTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, start, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                tokens = np.frombuffer(ids.as_buffer(), "<u2")
                held.append((doc_id, tokens))
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield pa.record_batch([pa.array([pack_block(table, group, start, held)], pa.binary())], names=["block"])
                    start, held, size = start + size, [], 0
        if held:
            yield pa.record_batch([pa.array([pack_block(table, group, start, held)], pa.binary())], names=["block"])

    return run


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, tokenizer_dir: str, end_id: int) -> None:
    """Writes the ids of all ``docs (doc_id, text, ...)`` under ``path``, each document's followed by ``end_id``.

    Documents stand in the order of their ids, an unknown id first; rows that share an id come in any order. A null text is
    empty. Texts are encoded once and stored, as counting, sorting and coding each read their ids. ``path`` gets
    the binary files in ``blocks``, the token frequencies, and the number of tokens before each file group.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = rows.mapInArrow(_encode_texts(tokenizer_dir, end_id), "doc_id long, ids binary").withColumn("row", F.monotonically_increasing_id())
    encoded = stored(spark, encoded, "token-ids")
    # At most one row for each id of the vocabulary.
    times = encoded.select("ids").mapInArrow(_count_tokens, "token long, times long").groupBy("token").agg(F.sum("times").alias("times"))
    times.coalesce(1).write.parquet(f"{path}/frequencies")
    table = _stored_table(spark, path)
    total = spark.read.parquet(f"{path}/frequencies").agg(F.sum("times")).first()[0] or 0
    groups = max(int(total // FILE_TOKENS) + 1, min(spark.sparkContext.defaultParallelism, int(total // BLOCK_TOKENS) + 1))
    placed = encoded.repartitionByRange(groups, "doc_id", "row").sortWithinPartitions("doc_id", "row")
    # The text format writes the bytes of a value as they are.
    blocks = placed.select("doc_id", "ids").mapInArrow(_write_blocks(table), "block binary").select(F.col("block").cast("string").alias("value"))
    blocks.write.option("lineSep", "\n").text(f"{path}/blocks")

    sizes = _files(spark, path).mapInArrow(_block_sizes, "file_group long, tokens long").groupBy("file_group").agg(F.sum("tokens").alias("tokens"))
    # One row for each file group, thus for about FILE_TOKENS tokens.
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("file_group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes.select("file_group", before.alias("tokens_before")).write.parquet(f"{path}/groups")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/blocks").select("content")


def _stored_table(spark: SparkSession, path: str) -> FrequencyTable:
    counts = np.zeros(VOCABULARY, dtype=np.int64)
    found = spark.read.parquet(f"{path}/frequencies").toPandas()
    counts[found["token"].to_numpy(np.int64)] = found["times"].to_numpy(np.int64)
    return frequency_table(counts)


def _block_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_COUNTS.unpack_from(block) for content in batch.column("content") for block in _blocks(memoryview(content.as_buffer()))]
        yield pa.record_batch([pa.array([f[0] for f in found], pa.int64()), pa.array([f[3] for f in found], pa.int64())], names=["file_group", "tokens"])


def _read_blocks(table: FrequencyTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for block in _blocks(memoryview(content.as_buffer())):
                    group, at, docs = unpack_block(table, block)
                    lengths = np.array([len(tokens) for _, tokens in docs])
                    starts = at + np.cumsum(lengths) - lengths
                    yield pa.record_batch(
                        [pa.array([i for i, _ in docs], pa.int64()), pa.array(np.full(len(docs), group)), pa.array(starts), pa.array([t.tobytes() for _, t in docs], pa.binary())],
                        names=["doc_id", "file_group", "place", "token_bytes"],
                    )

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, token_bytes)`` of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it, and ``token_bytes`` holds its ids as little-endian 32-bit integers.
    """
    docs = _files(spark, path).mapInArrow(_read_blocks(_stored_table(spark, path)), "doc_id long, file_group long, place long, token_bytes binary")
    return docs.join(spark.read.parquet(f"{path}/groups"), "file_group").select(
        "doc_id", (F.col("place") + F.col("tokens_before")).alias("start"), F.expr("octet_length(token_bytes) div 4").cast("long").alias("n_tokens"), "token_bytes"
    )
