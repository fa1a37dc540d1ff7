"""Training sequences of power-of-two length, none of which mixes documents."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tabletext.llm.shingles import slices, text_bytes, word_ends, word_hashes, word_starts
from tabletext.llm.stored import with_package
from tabletext.sources.tables import table_path

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
KNOWN_WORDS = 1_000_000  # about 40 MB
WORDS_AT_ONCE = 20_000
TEXT_BYTES_AT_ONCE = 1 << 20


class WordTokenizer:
    """Token ids of texts under a tokenizer whose tokens never cross white space.

    Each distinct word is tokenized once and its ids are reused, which is many
    times faster than tokenizing whole texts. ``KNOWN_WORDS`` bounds the
    memory of that store; once full it starts anew.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_file(path).encode
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.begins = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: np.ndarray, raw: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> None:
        # The words one after another, with a space behind each.
        ends = np.cumsum(sizes + 1)
        line = raw[np.minimum(np.arange(ends[-1]) + np.repeat(begins - (ends - sizes - 1), sizes + 1), len(raw) - 1)]
        line[ends - 1] = ord(" ")
        found = self.encode(line.tobytes().decode(), add_special_tokens=False)
        chars = np.cumsum((line & 0xC0) != 0x80)[ends - 1]  # characters up to each word's space
        at = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found.ids))
        counts = np.bincount(np.searchsorted(chars, at, side="right"), minlength=len(words))
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.append(self.ids, np.array(found.ids, np.uint32))
        order = np.argsort(known := np.append(self.words, words), kind="stable")
        self.words = known[order]
        self.begins = np.append(self.begins, starts)[order]
        self.sizes = np.append(self.sizes, counts)[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) == 0:
            return np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return place, self.words[place] != hashes

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and their offsets per text."""
        hashes, words_at = word_hashes(texts)
        if len(hashes) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        # Sorted lookups of distinct words are far cheaper than one for every word of the texts.
        words, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        known, new = self._find(words)
        if new.any():
            raw, at = text_bytes(texts)
            begins = word_starts(raw, at)[0][first[new]]
            sizes = word_ends(raw, at, begins) - begins
            unknown = words[new]
            for k in range(0, len(unknown), WORDS_AT_ONCE):  # the tokenizer's own records are large
                part = slice(k, k + WORDS_AT_ONCE)
                self._learn(unknown[part], raw, begins[part], sizes[part])
            known, _ = self._find(words)
        known = known[place]
        sizes = self.sizes[known]
        ends = np.cumsum(sizes)
        take = np.arange(ends[-1]) + np.repeat(self.begins[known] - (ends - sizes), sizes)
        return self.ids[take], np.append(0, ends)[words_at]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return WordTokenizer(path)


def piece_lengths(tokens: int, most: int) -> list[int]:
    """``tokens`` as full pieces of ``most`` and then falling powers of two."""
    return [most] * (tokens // most) + [1 << k for k in range(most.bit_length() - 2, -1, -1) if tokens % most >> k & 1]


def pack_by_powers(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Cut each document of ``docs`` (``doc_id``, ``text``) into token sequences.

    A document's ids, with ``end_id`` after them, are split into pieces of
    ``most`` tokens (a power of two) and then one piece for each binary digit
    of the rest. Each piece is a sequence of its own: no padding, no document
    beside another. ``length`` is the bucket from which a trainer draws
    batches of equal length.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` (unique) and ``offset`` (place in the sequence, always 0).
    A null or empty text is one sequence of ``end_id`` alone; repeated rows and
    null ids are packed like any other row.
    """
    schema = StructType([docs.schema["doc_id"], StructField("start", LongType()), StructField("length", LongType()),
                         StructField("ids", BinaryType()), StructField("doc_tokens", LongType())])

    def pieces(batches):
        tokenize = _tokenizer(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES_AT_ONCE):
                ids, at = tokenize(part.column("text"))
                rows, starts, lengths, values, totals = [], [], [], [], []
                for i in range(part.num_rows):
                    own = np.append(ids[at[i]:at[i + 1]], np.uint32(end_id)).astype("<u4")
                    begin = 0
                    for length in piece_lengths(len(own), most):
                        rows.append(i)
                        starts.append(begin)
                        lengths.append(length)
                        values.append(own[begin:begin + length].tobytes())
                        totals.append(len(own))
                        begin += length
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(values, pa.binary()), pa.array(totals, pa.int64())],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    return (with_package(docs).select("doc_id", "text").mapInArrow(pieces, schema)
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))


def documents_packed(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """:func:`pack_by_powers` of the ``documents`` table, with a checksum for each piece's ids.

    ``tokenizer_path`` defaults to :data:`TOKENIZER_FILE` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_by_powers(spark.read.parquet(table_path(data_dir, "documents")), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
