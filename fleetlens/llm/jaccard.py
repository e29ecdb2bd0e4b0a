"""Exact similarity join of documents on their word shingles, by size-banded tiles with bitmap signatures.

Two texts link when the Jaccard similarity of their shingle sets reaches a percentage. The join
never lists the pairs of a group; it returns each text's set size and its component of links.

1. A fixed-size table counts how often shingles occur. It only orders them, rare ones first, so
   its precision changes the cost and never the result.
2. Two linked sets share one of their first ``size - ceil(share * size) + 1`` shingles in any common
   order. Sets that share such a shingle form a bucket; buckets with equal members are one.
3. Members of a bucket are dealt to tiles by size band: linked sets lie in the same band or in
   neighbouring ones. Inside a tile, the bit counts of hashed bitmaps bound the overlap of two sets from
   above. Pairs over the bound connect sets into blocks. What is too large for one tile is cut into several
   that share a few members; then only sets that are still apart from the heaviest component meet the rest.
4. Blocks are split in the same way by bitmaps that are as wide as their sets need, as long texts fill the first ones.
5. Each block is dealt to tiles once more, now with its sorted shingle arrays. Bitmaps as wide as the
   tile's sets need give a sharper bound, and pairs that pass it are intersected exactly. A tile returns a
   spanning forest of its links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.words import mix, shingle_sets
from fleetlens.workspace import stored

WIDTH = 5
PERCENT = 80
COUNTER_BITS = 19
SIGNATURE_WORDS = 16
BUCKET_POSTINGS = 2_000_000
TILE_SHINGLES = 4_000_000
BATCH_BYTES = 16_000_000
SLICE_VALUES = 1 << 18
ID_SLOTS = 1 << 22
PIVOTS = 16

_COUNTERS = 1 << COUNTER_BITS
_CHUNKS = 16


def _node_ids(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set, equal for equal sets."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values ^ np.uint64(0xD6E8FEB86659FD93)), out=sums[1:])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64))


def _signatures(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A bitmap of hashed shingles for each set."""
    sizes = np.diff(offsets)
    bits = np.zeros((len(sizes), SIGNATURE_WORDS * 64), dtype=bool)
    bits[np.repeat(np.arange(len(sizes)), sizes), (values % np.uint64(SIGNATURE_WORDS * 64)).astype(np.int64)] = True
    return pa.array([x.tobytes() for x in np.packbits(bits, axis=1)], pa.binary())


def _wide_signature(values: np.ndarray) -> bytes | None:
    """A bitmap with at least two bits for every shingle, where the common bitmap has fewer."""
    bits = 1 << (2 * len(values) - 1).bit_length() if len(values) else 0
    if bits <= SIGNATURE_WORDS * 64:
        return None
    own = np.zeros(bits, dtype=bool)
    own[(values & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(own).tobytes()


def _folded(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps of different widths, all powers of two, brought to the smallest of them."""
    width = min(len(x) for x in bitmaps)
    return np.stack([x if len(x) == width else np.bitwise_or.reduce(x.reshape(-1, width), axis=0) for x in bitmaps])


def _sets_and_counts(width: int):
    """Per text its set's size, name and bitmaps; per task the counts of hashed shingles, in chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, dtype=np.int64)
        for batch in batches:
            sizes, nodes, bitmaps, wide = [], [], [], []
            for _, _, values, offsets in shingle_sets(batch.column("text"), width):
                sizes.append(np.diff(offsets))
                nodes.append(_node_ids(values, offsets))
                bitmaps.append(_signatures(values, offsets))
                wide += [_wide_signature(values[s:e]) for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                counts += np.bincount((values >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=_COUNTERS)
            if sizes:
                none = pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())
                yield pa.record_batch(
                    [batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(nodes).view(np.int64)), pa.concat_arrays(bitmaps), pa.array(wide, pa.binary()), *none],
                    names=["doc_id", "n", "node", "signature", "wide", "chunk", "counts"],
                )
        none = pa.nulls(_CHUNKS, pa.int64())
        parts = [part.astype(np.uint32).tobytes() for part in np.minimum(counts, 0xFFFFFFFF).reshape(_CHUNKS, -1)]
        yield pa.record_batch(
            [none, none, none, *[pa.nulls(_CHUNKS, pa.binary())] * 2, pa.array(range(_CHUNKS), pa.int32()), pa.array(parts, pa.binary())],
            names=["doc_id", "n", "node", "signature", "wide", "chunk", "counts"],
        )

    return run


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts"), strict=True):
            own = np.frombuffer(counts.as_buffer(), dtype=np.uint32)
            sums[chunk] = sums.get(chunk, 0) + own.astype(np.int64)
    if sums:
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["chunk", "counts"])


def _commonness(found: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, in quarter powers of two; always 2^19 bytes."""
    sums = found.where("chunk IS NOT NULL").select("chunk", "counts").repartition(_CHUNKS, "chunk").mapInArrow(_sum_counts, "chunk int, counts binary")
    counts = np.zeros((_CHUNKS, _COUNTERS // _CHUNKS), dtype=np.int64)
    for row in sums.collect():
        counts[row.chunk] = np.frombuffer(row.counts, dtype=np.int64)
    return np.minimum(4 * np.log2(counts.ravel() + 1), 255).astype(np.uint8)


def _prefixes(width: int, percent: int, parts: int, commonness):
    """The rarest shingles of every distinct set, packed by the part that shingle belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, owners, seen = [], [], set()
            for _, _, values, offsets in shingle_sets(batch.column("text"), width):
                rank = commonness.value[(values >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
                order = (rank << np.uint64(56)) | (mix(values) >> np.uint64(8))
                nodes, bounds = _node_ids(values, offsets).tolist(), offsets.tolist()
                for node, start, end in zip(nodes, bounds[:-1], bounds[1:], strict=True):
                    if start == end or node in seen:
                        continue
                    seen.add(node)
                    n = end - start
                    keep = n - -(-percent * n // 100) + 1
                    own = order[start:end]
                    tokens.append(np.partition(own, keep - 1)[:keep] if keep < n else own)
                    owners.append((node, keep))
            if not tokens:
                continue
            token = np.concatenate(tokens)
            node = np.repeat(np.array([x[0] for x in owners], np.uint64), [x[1] for x in owners])
            part = (mix(token) % np.uint64(parts)).astype(np.int64)
            by_part = np.argsort(part, kind="stable")
            token, node = token[by_part], node[by_part]
            cuts = np.concatenate(([0], np.cumsum(np.bincount(part, minlength=parts)))).tolist()
            full = [p for p in range(parts) if cuts[p] < cuts[p + 1]]
            yield pa.record_batch(
                [pa.array(full, pa.int32())] + [pa.array([x[cuts[p] : cuts[p + 1]].tobytes() for p in full], pa.binary()) for x in (token, node)],
                names=["part", "tokens", "nodes"],
            )

    return run


def _buckets(table: pa.Table) -> pa.Table:
    """Of one part: the members of each shingle with several sets. Equal member lists have one name and are kept once."""
    read = lambda name: np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table.column(name)])
    token, node = read("tokens"), read("nodes")
    order = np.lexsort((node, token))
    token, node = token[order], node[order]
    new = np.concatenate(([True], (token[1:] != token[:-1]) | (node[1:] != node[:-1])))
    token, node = token[new], node[new]
    starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(token)])))
    name = mix(np.add.reduceat(mix(node), starts) + sizes.astype(np.uint64))
    _, first = np.unique(name, return_index=True)
    first = first[sizes[first] > 1]
    member = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[first].tolist(), sizes[first].tolist(), strict=True)] or [np.zeros(0, np.int64)])
    return pa.table({"bucket": np.repeat(name[first], sizes[first]).view(np.int64), "node": node[member].view(np.int64)})


def _slots(spark: SparkSession, ids: DataFrame):
    """A bitmap of hashed ``doc_id``, always 2^22 bits: it may let other ids pass but misses none of these."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    words = ids.select(F.shiftright(slot, 5).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(31)).cast("int")).alias("bit"))
    bits = np.zeros(ID_SLOTS // 32, dtype="<u4")
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).collect():
        bits[row.word] = row.bits
    return slot, spark.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool))


def _shingle_arrays(width: int, wanted):
    """The name and sorted shingle array of each text whose slot is wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value[batch.column("slot").to_numpy()]))
            for _, _, values, offsets in shingle_sets(batch.column("text"), width):
                bounds = offsets.tolist()
                arrays = [values[s:e].tobytes() for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.record_batch([pa.array(_node_ids(values, offsets).view(np.int64)), pa.array(arrays, pa.binary())], names=["node", "shingles"])

    return run


def _cells(members: DataFrame, group: str, percent: int, weight: str) -> DataFrame:
    """``members (group, node, n, ...)`` with the size bands where they meet all members of their group that may link.

    ``weight`` is what a member takes of TILE_SHINGLES, and ``_chunks`` how many tiles the members of a cell fill.
    Bands are a trifle wider than the size ratio, so that rounding never sets linked sizes two bands apart.
    """
    band = F.floor(F.log(F.col("n")) / F.lit(math.log(100 / percent) * 1.000001)).cast("int")
    dealt = members.withColumn("_band", band).withColumn("_cell", F.explode(F.array(F.col("_band"), F.col("_band") - 1)))
    sizes = (
        dealt.groupBy(group, "_cell")
        .agg(F.sum(F.expr(weight)).alias("_weight"), F.count("*").alias("_members"), F.count_if(F.col("_band") == F.col("_cell")).alias("_home"))
        # Without members of the next band, a cell repeats pairs of the cell below, if that has members of its own.
        .withColumn("_below", F.expr(f"lag(struct(_cell, _home)) OVER (PARTITION BY {group} ORDER BY _cell)"))
        .where("_members > 1 AND _home > 0 AND NOT (_members = _home AND coalesce(_below._cell = _cell - 1 AND _below._home > 0, false))")
        .select(group, "_cell", "_members", F.ceil(F.col("_weight") / F.lit(TILE_SHINGLES)).cast("int").alias("_chunks"))
    )
    return dealt.join(sizes, [group, "_cell"]).drop("_band")


def _chunk(chunks: str):
    return F.pmod(F.xxhash64("node"), F.col(chunks)).cast("int")


def _first_tiles(cells: DataFrame, group: str) -> DataFrame:
    """Each member in one tile of its cell; about PIVOTS members of a cell are in all its tiles and connect them."""
    pivot = F.pmod(F.xxhash64("node", F.lit(PIVOTS)), F.ceil(F.col("_members") / F.lit(PIVOTS))) == 0
    chunks = F.when(pivot, F.sequence(F.lit(0), F.col("_chunks") - 1)).otherwise(F.array(_chunk("_chunks")))
    return cells.withColumn("_own", F.explode(chunks)).withColumn("tile", F.xxhash64(group, "_cell", "_own"))


def _other_tiles(cells: DataFrame, group: str, weight: str, known: DataFrame) -> DataFrame:
    """Tiles for the pairs of a cell that have not met, but for those inside its heaviest component of ``known``.

    Members outside that component meet each other and all of it; its own members need not meet again.
    """
    parts = cells.where("_chunks > 1").join(known, "node", "left").withColumn("_part", F.coalesce("component", "node")).drop("component")
    weights = parts.groupBy(group, "_cell", "_part").agg(F.sum(F.expr(weight)).alias("_weight"))
    main = (
        weights.groupBy(group, "_cell")
        .agg(F.max(F.struct("_weight", "_part")).alias("_main"), F.sum("_weight").alias("_all"))
        .where("_all > _main._weight")
        .select(
            group, "_cell", F.col("_main._part").alias("_main"),
            F.ceil(F.col("_main._weight") / F.lit(TILE_SHINGLES)).cast("int").alias("_inner"),
            F.ceil((F.col("_all") - F.col("_main._weight")) / F.lit(TILE_SHINGLES)).cast("int").alias("_outer"),
        )
    )
    # Chunks of the others are numbered from 0 to _outer - 1, those of the main component go on from there.
    inside = F.col("_part") == F.col("_main")
    return (
        parts.join(main, [group, "_cell"])
        .withColumn("_own", F.when(inside, F.col("_outer") + _chunk("_inner")).otherwise(_chunk("_outer")))
        .withColumn("_with", F.explode(F.sequence(F.lit(0), F.when(inside, F.col("_outer")).otherwise(F.col("_outer") + F.col("_inner")) - 1)))
        .where("_own <> _with")
        .withColumn("tile", F.xxhash64(group, "_cell", F.least("_own", "_with"), F.greatest("_own", "_with")))
    )


def _bitmaps(arrays: list[np.ndarray], largest: int) -> np.ndarray:
    """A bitmap of hashed shingles for each set of a tile, with at least eight bits for every shingle of the largest."""
    bits = 64 << (int(largest) // 8).bit_length()
    rows = np.zeros((len(arrays), bits // 64), dtype=np.uint64)
    for row, values in zip(rows, arrays, strict=True):
        own = np.zeros(bits, dtype=bool)
        own[(values & np.uint64(bits - 1)).astype(np.int64)] = True
        row[:] = np.packbits(own).view(np.uint64)
    return rows


def _shared_bits(bitmaps: np.ndarray, x: int, others: np.ndarray) -> np.ndarray:
    step = max(1, SLICE_VALUES // bitmaps.shape[1])
    return np.concatenate([np.bitwise_count(bitmaps[others[i : i + step]] & bitmaps[x]).sum(axis=1, dtype=np.int64) for i in range(0, len(others), step)])


def _intersections(own: np.ndarray, others: list[np.ndarray], largest: int) -> np.ndarray:
    """How many values of the sorted array ``own`` each of the sorted arrays ``others`` has."""
    counts, step = [], max(1, SLICE_VALUES // int(largest))
    for i in range(0, len(others), step):
        part = others[i : i + step]
        values = np.concatenate(part)
        found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        counts.append(np.add.reduceat(found, np.cumsum([0] + [len(x) for x in part[:-1]]), dtype=np.int64))
    return np.concatenate(counts)


def _forest(nodes: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray, arrays: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """A star for each group of members of a tile that their links connect; without ``arrays``, that the bitmap bound does."""
    filled = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    left, groups, queue = np.arange(len(nodes)), [], []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            groups.append(queue[:])
            continue
        x = queue.pop()
        n, m = sizes[x], sizes[left]
        # Set bits of x that y lacks stand for at least as many shingles outside the overlap, and so do those of y.
        both = _shared_bits(bitmaps, x, left)
        common = np.minimum(n - filled[x] + both, m - filled[left] + both)
        near = 100 * common >= percent * (n + m - common)
        if arrays is not None and near.any():
            some = np.flatnonzero(near)
            common = _intersections(arrays[x], [arrays[i] for i in left[some].tolist()], sizes.max())
            near[some] = 100 * common >= percent * (n + m[some] - common)
        reached = left[near].tolist()
        groups[-1] += reached
        queue += reached
        left = left[~near]
    found = [nodes[group].tolist() for group in groups if len(group) > 1]
    return [(min(group), node) for group in found for node in group]


def _link_tiles(percent: int, exact: bool):
    """Edges of each tile; rows come sorted by tile, and a tile may go on in the next batch."""

    def solve(table: pa.Table) -> list[tuple[int, int]]:
        tile = table.column("tile").to_numpy()
        nodes, sizes = table.column("node").to_numpy(), table.column("n").to_numpy()
        column = table.column("shingles" if exact else "signature")
        cuts = np.concatenate(([0], np.flatnonzero(tile[1:] != tile[:-1]) + 1, [len(tile)])).tolist()
        edges = []
        for s, e in zip(cuts[:-1], cuts[1:], strict=True):
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in column[s:e]]
            bitmaps = _bitmaps(sets, sizes[s:e].max()) if exact else _folded(sets)
            edges += _forest(nodes[s:e], sizes[s:e], bitmaps, sets if exact else None, percent)
        return edges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            tile = batch.column("tile").to_numpy()
            last = int(np.searchsorted(tile, tile[-1]))
            if last or (held and held[-1].column("tile")[-1].as_py() != tile[0]):
                whole = [*held, batch.slice(0, last)]
                yield _edge_batch(solve(pa.Table.from_batches(whole)))
                held = []
            held.append(batch.slice(last))
        if held:
            yield _edge_batch(solve(pa.Table.from_batches(held)))

    return run


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(edges, dtype=np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _edges(tiles: DataFrame, columns: list[str], percent: int) -> DataFrame:
    rows = tiles.select("tile", *columns).repartition("tile").sortWithinPartitions("tile")
    return rows.mapInArrow(_link_tiles(percent, "shingles" in columns), "a long, b long")


def _components(spark: SparkSession, members: DataFrame, group: str, weight: str, percent: int, columns: list[str], sets_of) -> DataFrame:
    """``(node, component)`` of all members that links inside their groups connect.

    ``sets_of(cells)`` gives the bitmaps or shingle arrays of the nodes of ``cells``. A cell that fills several tiles is
    first solved tile by tile; only what this leaves apart meets again, so a large group of near copies is read about once.
    """
    cells = stored(spark, _cells(members, group, percent, weight), "cells")
    links = stored(spark, _edges(_first_tiles(cells, group).join(sets_of(cells), "node"), columns, percent), "links")
    known = connected_components(spark, links)
    tiles = stored(spark, _other_tiles(cells, group, weight, known), "other-tiles")
    if tiles.isEmpty():
        return known
    others = stored(spark, _edges(tiles.join(sets_of(tiles), "node"), columns, percent), "links")
    return connected_components(spark, links.unionByName(others))


@contextmanager
def _batches_of(spark: SparkSession, size: int):
    """Arrow batches of at most about ``size`` bytes for what runs inside: long texts have long shingle arrays."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def similarity_components(spark: SparkSession, docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of ``docs (doc_id, text, ...)``, one row per row.

    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included. A null or blank text has
    no shingles and is linked with nothing. Rows that repeat a ``doc_id`` are texts of their own; with a null
    ``doc_id``, a text counts as one of its component but never names it. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n long, node long, signature binary, wide binary, chunk int, counts binary"
    found = stored(spark, texts.mapInArrow(_sets_and_counts(width), schema), "shingle-sets")
    sets = found.where("chunk IS NULL").select("doc_id", "n", "node")
    postings = sets.agg(F.sum(F.expr(f"n - ceil({percent} * n / 100) + 1"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(postings / BUCKET_POSTINGS))
    commonness = spark.sparkContext.broadcast(_commonness(found))

    packed = texts.mapInArrow(_prefixes(width, percent, parts, commonness), "part int, tokens binary, nodes binary")
    buckets = stored(spark, packed.groupBy("part").applyInArrow(_buckets, "bucket long, node long").distinct(), "buckets")

    named = stored(spark, found.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("n").alias("n"), F.min("signature").alias("signature"), F.min("wide").alias("wide")), "sets")
    members = buckets.join(named.select("node", "n"), "node")
    near = _components(spark, members, "bucket", "64", percent, ["node", "n", "signature"], lambda cells: named.select("node", "signature"))
    sizes = named.select("node", "n", "first_id")
    blocks = stored(spark, near.withColumnRenamed("component", "block").join(sizes, "node"), "blocks")
    wide = named.select("node", F.coalesce("wide", "signature").alias("signature"))
    near = _components(spark, blocks, "block", "n / 8 + 64", percent, ["node", "n", "signature"], lambda cells: wide)
    blocks = stored(spark, near.withColumnRenamed("component", "block").join(sizes, "node"), "blocks")

    def arrays(cells: DataFrame) -> DataFrame:
        slot, wanted = _slots(spark, cells.select(F.col("first_id").alias("doc_id")))
        found = texts.select("text", slot.alias("slot")).mapInArrow(_shingle_arrays(width, wanted), "node long, shingles binary")
        # Copies of a text may pass the bitmap too; each set goes to its tiles once.
        return found.groupBy("node").agg(F.first("shingles").alias("shingles"))

    with _batches_of(spark, BATCH_BYTES):
        groups = _components(spark, blocks, "block", "n + 64", percent, ["node", "n", "shingles"], arrays)

    lowest = named.join(groups, "node").groupBy("component").agg(F.min("first_id").alias("lowest"))
    reached = groups.join(lowest, "component").select("node", "lowest")
    own = named.join(reached, "node", "left").select(F.col("node").alias("_node"), F.coalesce("lowest", "first_id").alias("component_id"))
    return sets.join(own, (F.col("n") > 0) & (F.col("node") == F.col("_node")), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
