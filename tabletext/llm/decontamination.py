"""Benchmark texts found in documents, also cut up and reordered, by greedy string tiling."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.shingles import byte_codes, slices, window_hashes, word_hashes
from tabletext.llm.stored import judged_once, with_package
from tabletext.sources.tables import table_path

MIN_TILE = 5  # words
MIN_COVERAGE = 0.75
BLOCK_CHARS = 20_000_000

# Words are runs of letters and digits, so changed punctuation hides nothing.
_CODES = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class SeedIndex:
    """Every run of ``MIN_TILE`` words of a block of benchmark items.

    ``seeds`` is sorted; ``item`` and ``place`` say where each run stands.
    """

    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SeedIndex:
        words, at = word_hashes(texts, _CODES)
        seeds = window_hashes(words, MIN_TILE)
        item = np.repeat(np.arange(len(texts)), np.diff(at))[:len(seeds)]
        place = np.arange(len(seeds)) - at[item]
        whole = np.arange(len(seeds)) + MIN_TILE <= at[item + 1]
        seeds, item, place = seeds[whole], item[whole], place[whole]
        order = np.argsort(seeds, kind="stable")
        return cls(seeds[order], item[order], place[order], np.diff(at))

    def shared(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and both word positions of every run that a text shares with an item."""
        words, at = word_hashes(texts, _CODES)
        runs = window_hashes(words, MIN_TILE)
        low = np.searchsorted(self.seeds, runs)
        hit = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == runs)
        owner = np.searchsorted(at, hit, side="right") - 1
        inside = hit + MIN_TILE <= at[owner + 1]
        hit, owner = hit[inside], owner[inside]
        counts = np.searchsorted(self.seeds, runs[hit], side="right") - low[hit]
        ends = np.cumsum(counts)
        seed = np.repeat(low[hit] - (ends - counts), counts) + np.arange(counts.sum())
        return np.repeat(owner, counts), self.item[seed], np.repeat(hit - at[owner], counts), self.place[seed]


def tile(text_places: np.ndarray, item_places: np.ndarray) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs, the longest first, as (text place, item place, words).

    Given are the starts of all common runs of ``MIN_TILE`` words. Runs that
    follow each other on both sides are one longer run. The longest run is
    marked; what overlaps it is cut back and takes its turn again, if it is
    still long enough. Of equal runs the earliest in the text goes first.
    """
    shift = text_places - item_places
    order = np.lexsort((text_places, shift))
    shift, begins = shift[order], text_places[order]
    first = np.flatnonzero(np.append(True, (np.diff(shift) != 0) | (np.diff(begins) != 1)))
    sizes = np.diff(np.append(first, len(begins))) + MIN_TILE - 1
    queue = [(-int(n), int(a), int(a - s)) for n, a, s in zip(sizes, begins[first], shift[first])]
    heapq.heapify(queue)
    in_text, in_item, tiles = set(), set(), []
    while queue:
        size, a, b = heapq.heappop(queue)
        free = [a + k not in in_text and b + k not in in_item for k in range(-size)]
        if all(free):
            tiles.append((a, b, -size))
            in_text.update(range(a, a - size))
            in_item.update(range(b, b - size))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= MIN_TILE:
                    heapq.heappush(queue, (start - k, a + start, b + start))
                start = None
    return tiles


def matches(index: SeedIndex, texts: pa.Array, least: float) -> list[list[tuple[int, float, int]]]:
    """Per text: item, covered share of its words and number of tiles, where the share is ``least`` or more."""
    found = [[] for _ in range(len(texts))]
    if len(index.seeds) == 0:
        return found
    text, item, text_place, item_place = index.shared(texts)
    order = np.lexsort((item, text))
    text, item, text_place, item_place = text[order], item[order], text_place[order], item_place[order]
    first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0))[:len(text)])
    for a, b in zip(first, np.append(first[1:], len(text))):
        size = index.sizes[item[a]]
        if (len(np.unique(item_place[a:b])) * MIN_TILE) < least * size:  # too few runs to cover it
            continue
        tiles = tile(text_place[a:b], item_place[a:b])
        covered = sum(n for _, _, n in tiles) / size
        if covered >= least:
            found[text[a]].append((int(item[a]), float(covered), len(tiles)))
    return found


def _searcher(shared, id_type: pa.DataType, least: float):
    kind = pa.list_(pa.struct([("item_id", id_type), ("coverage", pa.float64()), ("tiles", pa.int32())]))

    def search(texts: pa.Array) -> pa.Array:
        index, ids = shared.value
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [m for part in slices(rows, "text") for m in matches(index, part.column("text"), least)]
        return pa.array([[{"item_id": ids[i], "coverage": c, "tiles": n} for i, c, n in m] for m in found], kind)

    return search


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, least: float = MIN_COVERAGE,
                         block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows and columns of ``docs`` with ``benchmark_matches`` appended (replacing
    one of that name): an array of ``item_id``, ``coverage`` and ``tiles``.

    An item of ``benchmark`` (``item_id``, ``text``) matches when at least
    ``least`` of its words lie in common runs of :data:`MIN_TILE` or more
    words, in any order. Items with fewer words, and null or empty texts,
    match nothing. Repeated items match one by one. The benchmark reaches the
    tasks in blocks of about ``block_chars`` characters, each with a look at
    every document, so that a benchmark of any size fits in memory.
    """
    docs = with_package(docs).drop("benchmark_matches")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    kind = f"array<struct<item_id:{benchmark.schema['item_id'].dataType.simpleString()},coverage:double,tiles:int>>"
    parts = []
    for block in range(blocks):
        items = (benchmark.select("item_id", "text").where("text IS NOT NULL")
                 .where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        shared = docs.sparkSession.sparkContext.broadcast(
            (SeedIndex.of(items.column("text").combine_chunks()), items.column("item_id").to_pylist()))

        parts.append(judged_once(F.arrow_udf(_searcher(shared, items.schema.field("item_id").type, least), kind))("text"))
    return docs.withColumn("benchmark_matches", F.concat(*parts))


def documents_benchmark_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold text of the ``benchmark`` table: one row per document and item."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return (find_benchmark_texts(docs, benchmark).select("doc_id", F.explode("benchmark_matches").alias("match"))
            .select("doc_id", "match.*"))
