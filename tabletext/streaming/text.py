"""Incremental word statistics over corpus lines read as a stream.

All three jobs keep a table of running totals (counts and exact integer sums)
that each micro-batch brings up to date. That needs no streaming state store
and no watermark: a line that arrives days late simply adds to the window of
its own ``written_at`` in whatever batch it comes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.functions.text import ascii_tokens, unicode_words
from tabletext.operators.words import explode_words, word_counts
from tabletext.sources.tables import read_table_stream, table_path
from tabletext.streaming.batches import KeyedTable, run_available, stream_folder

HOUR_MICROS = 3_600_000_000


def _keep_totals(spark: SparkSession, data_dir: str, job: str, keys: dict[str, str], sums: list[str],
                 partial: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None) -> DataFrame:
    """The table of ``sums`` per key that ``job`` keeps over the streamed lines.

    ``partial`` gives one batch's own sums; they are added to the table after
    each batch. ``keys`` maps key columns to their types.
    """
    folder = stream_folder(spark, data_dir, job, [table_path(data_dir, "text_lines")])
    schema = ", ".join([f"{k} {t}" for k, t in keys.items()] + [f"{s} long" for s in sums])
    totals = KeyedTable(spark, f"{folder}/totals", schema, list(keys))

    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(s).cast("long").alias(s) for s in sums])

    run_available(read_table_stream(spark, data_dir, "text_lines", max_files_per_trigger),
                  f"{folder}/checkpoint",
                  lambda batch, batch_id: totals.update(partial(batch), batch_id, add))
    return totals.read()


def hour_start(timestamp: str) -> F.Column:
    """``timestamp`` truncated to its UTC hour, whatever the session zone."""
    micros = F.unix_micros(F.col(timestamp))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def stream_text_word_count(spark: SparkSession, data_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """ASCII word counts maintained over streamed corpus lines."""
    return _keep_totals(spark, data_dir, "text_word_count", {"word": "string"}, ["count"],
                        lambda batch: word_counts(explode_words(batch, "line", "ascii")),
                        max_files_per_trigger)


def stream_file_length_stats(spark: SparkSession, data_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per file: lines, words, mean and sample deviation of word length
    (Unicode tokenizer), maintained over streamed lines.

    The table holds per-file line and word counts and exact sums of lengths
    and squared lengths, computed per line with array functions (no explode);
    the read combines them in decimal arithmetic.
    """
    def partial(batch: DataFrame) -> DataFrame:
        per_line = batch.select("file_name", unicode_words(F.col("line")).alias("w"))
        lengths = F.transform("w", lambda x: F.length(x).cast("long"))
        return per_line.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.size("w")).cast("long").alias("words"),
            F.sum(F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x)).alias("s1"),
            F.sum(F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x * x)).alias("s2"))

    totals = _keep_totals(spark, data_dir, "file_length_stats", {"file_name": "string"},
                          ["lines", "words", "s1", "s2"], partial, max_files_per_trigger)
    n, s1, s2 = (F.col(c).cast("decimal(38,0)") for c in ("words", "s1", "s2"))
    return totals.select(
        "file_name", "lines", "words",
        F.when(F.col("words") > 0, s1.cast("double") / F.col("words")).alias("word_mean"),
        F.when(F.col("words") >= 2, F.sqrt((n * s2 - s1 * s1).cast("double")
                                           / (n * (n - F.lit(1))).cast("double")))
         .alias("word_standard_deviation"))


def stream_hourly_word_counts(spark: SparkSession, data_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines and ASCII words per file and UTC hour of writing, late lines
    counted in their own hour whenever they arrive."""
    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy("file_name", hour_start("written_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.size(ascii_tokens(F.col("line")))).cast("long").alias("words"))

    return _keep_totals(spark, data_dir, "hourly_word_counts",
                        {"file_name": "string", "window_start": "timestamp"},
                        ["lines", "words"], partial, max_files_per_trigger)
