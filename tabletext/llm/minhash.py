"""Near duplicates: sketches propose clusters, full shingle sets confirm the links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.components import connected_components
from tabletext.llm.shingles import mix, shingle_hashes, slices
from tabletext.llm.stored import stored, with_package
from tabletext.sources.tables import table_path

BINS = 256
BANDS, BAND_ROWS = 36, 4  # misses a pair of similarity 0.75 once in a million
MIN_PERCENT = 75
# Sketches that agree in a smaller share of their bins rule out that two texts are near each other.
SKETCH_SHARE = 0.5
BLOCK_SHINGLES = 400_000
BLOCK_TEXTS = 1000

_ROUND_STEP = 0xA0761D6478BD642F
_ROUND = np.uint64(_ROUND_STEP)


def sketch(shingles: np.ndarray, at: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketches of many sets at once, one row of ``bins`` values each.

    In round ``i`` every shingle falls into one hashed bin with a hashed value,
    and a bin keeps its least value of the first round that reached it. After
    ``bins`` such rounds all shingles go to each bin in turn, so every bin of a
    set that isn't empty fills after ``2 * bins`` rounds at the latest; sets
    much larger than ``bins`` are full after one or two. The share of equal
    bins estimates the similarity of two sets, with no more spread than as
    many independent minima. Empty sets keep the greatest value throughout.
    """
    sizes = np.diff(at)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    table = np.full((len(sizes), bins), empty, np.uint64)
    flat = table.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(2 * bins):
        if len(owner) == 0:
            break
        value = mix(shingles + np.uint64(turn * _ROUND_STEP % 2**64))
        place = (value % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        cell = owner * bins + place
        # The round fills the high bits: an earlier round always wins.
        value = (value >> np.uint64(16)) | (np.uint64(turn) << np.uint64(48))
        open_ = flat[cell] > value
        np.minimum.at(flat, cell[open_], value[open_])
        unfinished = (table == empty).any(axis=1)[owner]
        shingles, owner = shingles[unfinished], owner[unfinished]
    return table


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: id, set size, a 128-bit fingerprint of the set, band keys and one byte per bin."""
    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, at = shingle_hashes(part.column("text"))
                sets = [np.unique(shingles[a:b]) for a, b in zip(at[:-1], at[1:])]
                sizes = np.array([len(s) for s in sets])
                at = np.append(0, np.cumsum(sizes))
                table = sketch(np.concatenate([np.zeros(0, np.uint64), *sets]), at)
                keys = np.zeros((len(sets), BANDS), np.uint64)
                for k in range(BAND_ROWS):
                    keys = mix(keys + table[:, k:BANDS * BAND_ROWS:BAND_ROWS])
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
                prints = [np.array([mix(s).sum(), mix(s ^ _ROUND).sum()], np.uint64).tobytes() for s in sets]
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()),
                                                 pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), bands,
                     pa.array([row.tobytes() for row in table.astype(np.uint8)], pa.binary())],
                    ["doc_id", "n_shingles", "print", "bands", "sketch"])

    return with_package(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, print binary, bands array<long>, sketch binary")


def _near(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the sketches (one byte per bin) agree in a share ``SKETCH_SHARE`` of their bins."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), BINS) for x in (left, right))
    return pa.array((a == b).mean(axis=1) >= SKETCH_SHARE)


def _joined(table: pa.Table, near: np.ndarray) -> pa.Table:
    """Links that join the texts of one tile wherever ``near`` (each text with each) does so."""
    ids, side = table.column("node").to_numpy(), table.column("side").to_numpy()
    near &= (side[:, None] != side[None, :]) | (side.max() == side.min())
    # One link per text suffices within a group: breadth-first from its smallest id.
    left, right, seen = [], [], np.zeros(len(ids), bool)
    for start in np.argsort(ids, kind="stable"):
        if seen[start]:
            continue
        seen[start], front = True, [start]
        while front:
            at = front.pop()
            new = np.flatnonzero(near[at] & ~seen)
            seen[new] = True
            left += [ids[at]] * len(new)
            right += list(ids[new])
            front += list(new)
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def _sketch_links(table: pa.Table) -> pa.Table:
    """For all texts of one tile: links from those that are ``apart`` to any whose sketch is near theirs."""
    apart = np.flatnonzero(table.column("apart").to_numpy())
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
    equal = np.zeros((len(apart), len(sketches)), np.uint16)
    for begin in range(0, BINS, 128):  # so many fit a byte
        part = np.zeros(equal.shape, np.uint8)
        for column in np.ascontiguousarray(sketches[:, begin:begin + 128].T):
            part += (column[apart][:, None] == column).view(np.uint8)
        equal += part
    near = np.zeros((len(sketches), len(sketches)), bool)
    near[apart] = equal >= SKETCH_SHARE * BINS
    return _joined(table, near | near.T)


def _links(least: int):
    """For all texts of one tile: links that join those of them that are similar enough."""
    def confirm(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        distinct, word = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        common = np.zeros((len(sets), len(sets)), np.float32)
        shared = np.bincount(word, minlength=len(distinct)) > 1  # the others are in no intersection
        column = np.cumsum(shared) - 1
        word, owner = column[word[shared[word]]], owner[shared[word]]
        step = max(1, (32 << 20) // (4 * len(sets)))
        order = np.argsort(word, kind="stable")
        word, owner = word[order], owner[order]
        for begin in range(0, int(shared.sum()), step):
            a, b = np.searchsorted(word, [begin, begin + step])
            held = np.zeros((len(sets), step), np.float32)
            held[owner[a:b], word[a:b] - begin] = 1
            common += held @ held.T
        near = 100 * common >= least * (sizes[:, None] + sizes[None, :] - common)
        return _joined(table, near)

    return confirm


def near_duplicates(docs: DataFrame, least: int = MIN_PERCENT) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least ``least`` percent alike.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. Equal sets are one node from the start, however many rows share
    them. Nodes that agree in a band of their sketches follow the smallest of
    them, unless the whole sketches rule the pair out; a node ruled out is held
    against all others of the band in the same way. What is connected so is a
    cluster. Clusters are cut into blocks of bounded size, and
    every two blocks of a cluster are compared on full sets in one task, so no
    pair inside a cluster goes unchecked and only confirmed links leave it.

    Returns one row per row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id that links lead to, its own included) and ``kept`` (whether
    that is the row's own id). Null and empty texts, and those of white space
    alone, have no shingles and no links. Rows without an id are kept and
    linked with nothing; rows that repeat an id are kept or dropped together.
    """
    rows = stored(_sketches(docs), "sketches")
    nodes = stored(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("print")
                   .agg(F.min_by(F.struct(F.col("doc_id").alias("node"), "n_shingles", "bands", "sketch"),
                                 "doc_id").alias("n")).select("print", "n.*"), "shingle_sets")
    members = nodes.select("node", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    led = members.join(leaders, "band").where("leader != node").select("band", "leader", "node")
    sketches = nodes.select("node", "sketch")
    near = F.arrow_udf(_near, "boolean")
    judged = stored(led.select("leader", "node").distinct().join(sketches, "node")
                    .join(sketches.select(F.col("node").alias("leader"), F.col("sketch").alias("led")), "leader")
                    .select("leader", "node", (~near("sketch", "led")).alias("apart")), "leader_links")
    proposed = (judged.where("NOT apart").select(F.col("leader").alias("a"), F.col("node").alias("b"))
                .union(_without_leader(led.join(judged, ["leader", "node"]), sketches)))
    clusters = connected_components(proposed).join(nodes.select("node", "n_shingles"), "node")
    blocks = clusters.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES + F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = (clusters.join(blocks, "component")
              .select("node", "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")))
    confirmed = _compare(docs, placed, least)
    groups = connected_components(confirmed).select("node", F.col("component").alias("found"))
    labels = nodes.select("print", "node").join(groups, "node", "left").select(
        "print", F.coalesce("found", "node").alias("group"))
    linked = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return (rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("print")).alias("print"))
            .join(labels, "print", "left")
            .select("doc_id", "n_shingles", linked.alias("component_id"),
                    F.col("doc_id").eqNullSafe(linked).alias("kept")))


def _tiles(members: DataFrame, group: str, *columns: str) -> GroupedData:
    """``members`` grouped so that every two blocks of a ``group`` meet in one tile."""
    # Block i meets block j in tile (min, max); a block alone meets itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.withColumn("other", other)
            .select(group, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    F.col("block").alias("side"), "node", *columns).groupBy(group, "i", "j"))


def _without_leader(led: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links by sketch from texts that are ``apart`` from their band's leader to the band's other members."""
    bands = (led.groupBy("band").agg(F.count("*").alias("n"), F.max("apart").alias("any")).where("any AND n > 1")
             .select("band", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks")))
    members = (led.select("band", "node", "apart").join(bands, "band").join(sketches, "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))
    return _tiles(members, "band", "apart", "sketch").applyInArrow(_sketch_links, "a long, b long")


def _compare(docs: DataFrame, placed: DataFrame, least: int) -> DataFrame:
    """Confirmed links among the nodes of each cluster, tile by tile."""
    def sets(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, at = shingle_hashes(part.column("text"))
                found = [np.unique(shingles[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.binary())],
                                                 [*part.schema.names[:-1], "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    members = (placed.join(texts, "node").select("node", "component", "blocks", "block", "text")
               .mapInArrow(sets, "node long, component long, blocks int, block int, shingles binary"))
    return _tiles(members, "component", "shingles").applyInArrow(_links(least), "a long, b long")


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`near_duplicates` of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
