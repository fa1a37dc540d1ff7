"""Exact duplicates: equal texts form a group, and its smallest ``doc_id`` stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.stored import stored
from tabletext.sources.tables import table_path

SALTS = 16

EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM d WINDOW w AS (PARTITION BY t)
"""


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Texts are equal when they agree after every run of white space became one
    space; a null text counts as empty. Copies are combined where they lie,
    then per salt, then over all salts. The whole text is part of the key in
    each of these steps, so a digest never decides alone, and no task sees
    more than one row per salt and upstream task of a text, however often it
    is repeated.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``
    (rows), ``kept`` and ``text_sha256`` of the normalised text. Rows without
    an id are never a group's ``keep_id`` unless the whole group has none;
    repeated ids are told apart by nothing, so they are kept or dropped
    together. An empty table gives an empty result.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    per_salt = (rows.groupBy("digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
                .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    per_text = (per_salt.groupBy("digest", "text")
                .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    # Documents find their group by digest, which is safe only while each
    # digest stands for one text; the job stops rather than mix two up.
    clash = F.raise_error(F.lit("two different texts have one SHA-256 digest"))
    per_digest = (per_text.groupBy("digest")
                  .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                       F.count("*").alias("texts"))
                  .select("digest", "keep_id",
                          F.when(F.col("texts") == 1, F.col("group_size"))
                          .otherwise(clash.cast("long")).alias("group_size")))
    groups = stored(per_digest, "exact_groups")
    return (rows.select("doc_id", "digest").join(groups, "digest")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def documents_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`exact_duplicates` of the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
