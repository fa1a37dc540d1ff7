"""Repeated lines: lines found in many documents are removed from all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.stored import SPACE_CHARS, ascii_lower, stored
from tabletext.sources.tables import table_path

MIN_DOCUMENTS = 10
MIN_CHARS = 1

REPEATED_LINES_SQL = r"""
WITH l AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), k AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l
), f AS (
  SELECT key FROM k WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(f.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE f.key IS NULL), '')) AS kept_sha256
FROM k LEFT JOIN f USING (key) GROUP BY doc_id
"""


def _line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACE_CHARS)))


def _key_hash(key: Column) -> Column:
    # Two differently seeded 64-bit hashes: a trillion lines still do not clash.
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` or more documents share.

    Lines are compared without white space at their ends and with ``A-Z``
    lower-cased; keys shorter than ``min_chars`` characters always stay. Each
    row counts as one document, repeated rows too. A null text is one empty
    line.

    All columns of ``docs`` stay; ``text`` holds the remaining lines joined by
    newlines, and a column ``line_counts`` (struct ``total``, ``dropped``)
    is appended, replacing one of that name. Texts of an empty table, or texts
    left without lines, are empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n", -1)
    keys = F.array_distinct(F.filter(F.transform(lines, _line_key), lambda k: F.length(k) >= min_chars))
    common = stored(docs.select(F.explode(keys).alias("key")).groupBy(_key_hash(F.col("key")).alias("hash"))
                    .agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)
                    .select("hash"), "common_lines")
    # A row is found again by its id and its text, so repeated ids do no harm.
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64(text).alias("text"))
    placed = docs.select(row.alias("row"), F.posexplode(lines).alias("place", "line"))
    dropped = (placed.withColumn("key", _line_key(F.col("line"))).where(F.length("key") >= min_chars)
               .select("row", "place", _key_hash(F.col("key")).alias("hash")).join(common, "hash")
               .groupBy("row").agg(F.collect_set("place").alias("places")))
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row.alias("row"))
    joined = given.join(dropped, given.row == dropped.row, "left").select("doc", "places")
    text = F.coalesce("doc.text", F.lit(""))
    lines = F.split(text, "\n", -1)
    places = F.coalesce("places", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    kept = F.when(F.size(places) == 0, text).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    counts = F.struct(F.size(lines).cast("long").alias("total"), F.size(places).cast("long").alias("dropped"))
    others = [F.col("doc").getField(c).alias(c) if c != "text" else kept.alias("text")
              for c in docs.columns if c != "line_counts"]
    return joined.select(*others, counts.alias("line_counts"))


def documents_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of what stays."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", F.col("line_counts.total").alias("n_lines"), F.col("line_counts.dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))
