"""Ranked lexical search: the documents that share the rarest words with each query.

Documents are indexed in shards. A shard keeps, for every term, the documents
that hold it in compressed blocks with the highest score in each block. A
search adds up the terms' lists from the most to the least valuable one, and
stops reading whole lists once the rest can't lift a new document among the
best. The rest is only looked up for documents that may still get there.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tabletext.llm.shingles import byte_codes, slices, text_bytes, word_hashes, word_starts
from tabletext.llm.stored import stored, with_package
from tabletext.sources.tables import table_path

RESULTS = 10
SHARD_BYTES = 8 << 20  # text of one shard
BLOCK = 128  # documents in one block of a term's list
ITEMS_TOGETHER = 64  # queries that share one reading of a shard's lists
DOCUMENT_IDS = 0  # stands for a term in the row that holds a shard's ids

# Terms are made of ASCII letters and digits and of all characters beyond ASCII.
_CODES = byte_codes(bytes(k for k in range(128) if not chr(k).isalnum()))

RANKED_SEARCH_SQL = r"""
WITH t AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), q AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), sizes AS (SELECT doc_id, count(*) AS n FROM t GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM sizes),
counts AS (SELECT doc_id, term, count(*) AS tf FROM t WHERE term IN (SELECT term FROM q) GROUP BY ALL),
weights AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
            FROM counts, totals GROUP BY term),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms)))) AS BIGINT) AS score
  FROM q JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals GROUP BY item_id, doc_id
), ranked AS (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
  FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` (not negative) in bytes of seven bits each, lowest first, whose
    eighth bit says that the value goes on; and where each value ends."""
    sizes = 1 + sum((values >> 7 * k > 0).astype(np.int64) for k in range(1, 9))
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(int(sizes.max(initial=0))):
        more = sizes > k
        out[(ends - sizes)[more] + k] = values[more] >> 7 * k & 127 | (sizes[more] > k + 1) << 7
    return out, ends


def unpacked(data: bytes) -> np.ndarray:
    """The values that :func:`packed` made ``data`` from."""
    data = np.frombuffer(data, np.uint8)
    begins = np.flatnonzero(np.append(True, data[:-1] < 128))
    place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, begins)


def count_terms(docs: DataFrame) -> tuple[int, int]:
    """How many documents hold a term, and how many terms all documents hold together."""
    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sizes = np.diff(word_starts(*text_bytes(part.column("text")), _CODES)[1])
                yield pa.RecordBatch.from_pydict({"docs": [int((sizes > 0).sum())], "terms": [int(sizes.sum())]})

    row = with_package(docs).select("text").mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def _lists(values: np.ndarray, begins: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(begins, len(values)), pa.int32()), pa.array(values))


def _shard(ids: pa.Array, words: np.ndarray, sizes: np.ndarray, totals: tuple[int, int]) -> dict[str, pa.Array]:
    """The index rows of one shard: its documents' ids, the hashes of all their words, and how many each has."""
    order = pc.sort_indices(ids, null_placement="at_start").to_numpy().astype(np.int64)
    begins = (np.cumsum(sizes) - sizes)[order]
    sizes = sizes[order]
    doc = np.repeat(np.arange(len(order)), sizes)
    words = words[np.arange(len(doc)) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)]
    by_word = np.argsort(words, kind="stable")
    words, doc = words[by_word], doc[by_word]
    # One posting for each word of a document.
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (doc[1:] != doc[:-1]))[:len(words)])
    times = np.diff(np.append(first, len(words)))
    words, doc = words[first], doc[first]
    length = 25 + 75 * sizes[doc] * totals[0] // max(totals[1], 1)
    score = 1_000_000_000 * times // (1000 * times + 8 * length)
    term = np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)])
    counts = np.diff(np.append(term, len(words)))
    block = np.flatnonzero((np.arange(len(words)) - np.repeat(term, counts)) % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[block] = doc[block]
    data, ends = packed(np.stack([gaps, score], axis=1).ravel())
    edges = np.append(0, ends[np.append(block[1:], len(words)) * 2 - 1]) if len(words) else np.zeros(1, np.int64)
    blocks = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
    of_term = np.searchsorted(block, term)
    return {"term": pa.array(words[term].view(np.int64)), "documents": pa.array(counts),
            "lasts": _lists(doc[np.append(block[1:], len(words)) - 1] if len(words) else doc, of_term),
            "tops": _lists(np.maximum.reduceat(score, block) if len(words) else score, of_term),
            "blocks": pa.ListArray.from_arrays(pa.array(np.append(of_term, len(block)), pa.int32()), blocks),
            "ids": ids.take(pa.array(order))}


def index_documents(docs: DataFrame, totals: tuple[int, int]) -> DataFrame:
    """An index of ``docs`` (``doc_id``, ``text``) for scores that rest on ``totals``
    (see :func:`count_terms`): one row per shard and term.

    ``term`` is a 64-bit hash, ``documents`` the number of documents in
    ``blocks``. Each block holds the places of its documents in the shard's
    order by ``doc_id``, and the term's score there before it is weighted by
    how rare the term is. ``lasts`` and ``tops`` hold each block's last document
    and highest score. One more row per shard, with the term
    :data:`DOCUMENT_IDS`, has its ``ids``.
    """
    longs = ArrayType(LongType())
    schema = StructType([StructField("shard", LongType()), StructField("term", LongType()), StructField("documents", LongType()),
                         StructField("lasts", longs), StructField("tops", longs), StructField("blocks", ArrayType(BinaryType())),
                         StructField("ids", ArrayType(docs.schema["doc_id"].dataType))])

    def rows(number: int, ids: list, words: list, sizes: list) -> pa.RecordBatch:
        found = _shard(pa.concat_arrays(ids), np.concatenate(words), np.concatenate(sizes), totals)
        ids, n = found.pop("ids"), len(found["term"])
        own = {"term": pa.array([DOCUMENT_IDS]), "documents": pa.array([0]), **{k: pa.array([None], found[k].type)
                                                                            for k in ("lasts", "tops", "blocks")}}
        found = {k: pa.concat_arrays([column, own[k]]) for k, column in found.items()}
        found["ids"] = pa.ListArray.from_arrays(pa.array([None] * n + [0, len(ids)], pa.int32()), ids)
        shard = (TaskContext.get().partitionId() << 32) + number
        return pa.RecordBatch.from_pydict({"shard": pa.array(np.full(n + 1, shard))} | found)

    def index(batches):
        number, read, parts = 0, 0, []
        for batch in batches:
            for part in slices(batch, "text"):
                words, at = word_hashes(part.column("text"), _CODES)
                parts.append((part.column("doc_id"), np.maximum(words, np.uint64(DOCUMENT_IDS + 1)), np.diff(at)))
                read += part.column("text").nbytes
                if read >= SHARD_BYTES:
                    yield rows(number, *zip(*parts))
                    number, read, parts = number + 1, 0, []
        if parts:
            yield rows(number, *zip(*parts))

    return with_package(docs).select("doc_id", "text").mapInArrow(index, schema)


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and ``times`` of every term in the texts of ``items``."""
    schema = StructType([items.schema["item_id"], StructField("term", LongType())])

    def split(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, at = word_hashes(part.column("text"), _CODES)
                owner = pa.array(np.repeat(np.arange(part.num_rows), np.diff(at)))
                yield pa.RecordBatch.from_arrays([part.column("item_id").take(owner), pa.array(np.maximum(
                    words, np.uint64(DOCUMENT_IDS + 1)).view(np.int64))], ["item_id", "term"])

    return (with_package(items).select("item_id", "text").distinct().mapInArrow(split, schema)
            .groupBy("item_id", "term").agg(F.count("*").alias("times")))


class TermList:
    """One term's documents in a shard; blocks are unpacked when they are first asked for."""

    def __init__(self, lasts: list[int], tops: list[int], blocks: list[bytes]):
        self.lasts, self.tops, self.blocks = np.array(lasts), np.array(tops), blocks
        self.top = int(self.tops.max())
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of block ``k`` and their scores."""
        if k not in self.known:
            values = unpacked(self.blocks[k])
            self.known[k] = np.cumsum(values[::2]), values[1::2]
        return self.known[k]


def best_documents(lists: list[tuple[int, TermList]], size: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest-scoring of a shard's ``size`` documents, and their scores.

    ``lists`` has each term's weight and list. Of equal scores, the first documents are taken.
    """
    lists = sorted(lists, key=lambda x: x[0] * x[1].top, reverse=True)
    rest = sum(weight * terms.top for weight, terms in lists)  # the most that the lists not yet read can add
    scores, least, k = np.zeros(size, np.int64), 1, 0

    def reached() -> int:
        """A score that ``most`` documents have already."""
        return max(least, int(np.partition(scores, size - most)[size - most])) if size >= most else least

    # While a document in none of the lists read so far could still be among the best, whole lists are read.
    while k < len(lists) and rest >= least:
        weight, terms = lists[k]
        for number in range(len(terms.blocks)):
            docs, found = terms.block(number)
            scores[docs] += weight * found
        rest -= weight * terms.top
        least, k = reached(), k + 1
    left = np.flatnonzero((scores > 0) & (scores + rest >= least))
    # The others are only looked up for documents that can still get there, block by block.
    for weight, terms in lists[k:]:
        rest -= weight * terms.top
        place = np.searchsorted(terms.lasts, left)
        tops = np.append(terms.tops, 0)[place]
        stay = scores[left] + weight * tops + rest >= least
        left, place = left[stay], place[stay]
        for number in np.unique(place[place < len(terms.blocks)]).tolist():
            docs, found = terms.block(number)
            asked = left[place == number]
            at = np.minimum(np.searchsorted(docs, asked), len(docs) - 1)
            scores[asked] += np.where(docs[at] == asked, weight * found[at], 0)
        least = reached()
        left = left[scores[left] + rest >= least]
    left = left[np.lexsort((left, -scores[left]))][:most]
    return left, scores[left]


def search_documents(docs: DataFrame, items: DataFrame, most: int = RESULTS) -> DataFrame:
    """The ``most`` highest-scoring documents of ``docs`` (``doc_id``, ``text``) for
    each of ``items`` (``item_id``, ``text``), as ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for ``N``
    documents with a term and ``df`` with this one. A document scores, for each
    term of the item (repeats included), the weight times a share that grows
    with the term's count in the document and falls with the document's length.
    Equal scores are ordered by ``doc_id``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with
    ``A-Z`` lower-cased; they are told apart by 64-bit hashes. Documents without
    any (null and empty texts) are never found, and items without any, or whose
    terms no document holds, have no rows. Rows of ``docs`` with equal ids are
    ranked apart; repeated rows of ``items`` count once, and different texts
    under one ``item_id`` are one item. Further columns are ignored.
    """
    totals = count_terms(docs)
    wanted = stored(item_terms(items), "search/terms")
    groups = ceil(wanted.select("item_id").distinct().count() / ITEMS_TOGETHER)
    asked = wanted.select("term").distinct().union(docs.sparkSession.range(1).select(F.lit(DOCUMENT_IDS).cast("long")))
    index = stored(index_documents(docs, totals).join(stored(asked, "search/distinct_terms"), "term", "left_semi"), "search/index")
    weight = F.floor(1000 * F.log(F.lit(2.0 * totals[0] + 2) / (2 * F.sum("documents") + 1)))
    weights = index.where(F.col("term") != DOCUMENT_IDS).groupBy("term").agg(weight.alias("weight"))
    group = F.pmod(F.xxhash64("item_id"), F.lit(max(groups, 1))).alias("group")
    askers = (wanted.join(weights, "term").groupBy("term", group)
              .agg(F.collect_list(F.struct("item_id", (F.col("weight") * F.col("times")).alias("weight"))).alias("askers")))
    askers = askers.unionByName(askers.select("group").distinct().select(
        F.lit(DOCUMENT_IDS).cast("long").alias("term"), "group", F.array().cast(askers.schema["askers"].dataType).alias("askers")))
    kinds = StructType([items.schema["item_id"], docs.schema["doc_id"], StructField("score", LongType())])

    def search(table: pa.Table) -> pa.Table:
        ids, lists = None, {}
        for row in table.select(["ids", "lasts", "tops", "blocks", "askers"]).to_pylist():
            if row["ids"] is not None:
                ids = row["ids"]
                continue
            terms = TermList(row["lasts"], row["tops"], row["blocks"])
            for asker in row["askers"]:
                lists.setdefault(asker["item_id"], []).append((asker["weight"], terms))
        found = [(item, ids[doc], score) for item, own in lists.items()
                 for doc, score in zip(*(x.tolist() for x in best_documents(own, len(ids), most)))]
        kind = table.schema.field("askers").type.value_type.field("item_id").type
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(columns[0], kind), pa.array(columns[1], table.schema.field("ids").type.value_type),
                         pa.array(columns[2], pa.int64())], ["item_id", "doc_id", "score"])

    best = index.join(askers, "term").groupBy("shard", "group").applyInArrow(search, kinds)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item, from :func:`search_documents`."""
    return search_documents(spark.read.parquet(table_path(data_dir, "documents")),
                            spark.read.parquet(table_path(data_dir, "benchmark")))
