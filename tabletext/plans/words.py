"""Word-frequency and word-length jobs over manifest cells and the corpus.

Table jobs tokenize every cell of the unlabelled manifest (a row's columns
joined by spaces) with the ASCII tokenizer; text jobs tokenize each corpus
line on its own. Query functions take ``(spark, data_dir)`` and return a
DataFrame; those whose job is to produce a table also write it to the
shared work folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext import presets as P
from tabletext.console import tell
from tabletext.functions.text import TOKENIZERS, is_blank, row_text
from tabletext.functions.values import fixed_decimals
from tabletext.operators.arrival import late_rows
from tabletext.operators.frequency import top_k, top_k_per_group
from tabletext.operators.quantiles import approx_quantile
from tabletext.operators.words import (explode_words, explode_words_both, histogram_stats,
                                       length_histogram, occurrence_length_histogram,
                                       occurrence_moments, word_counts, word_positions)
from tabletext.plans.passengers import write_output
from tabletext.sources.literals import literal_rows
from tabletext.sources.stages import fresh_folder, run_folder
from tabletext.sources.tables import read_table, read_text_lines
from tabletext.sources.text import write_text

log = logging.getLogger("tabletext")


# --- reusable plans -----------------------------------------------------------

def table_words(table: DataFrame, columns: list[str]) -> DataFrame:
    """ASCII-word occurrences of all ``columns`` of every row."""
    return explode_words(table, row_text(columns), "ascii")


def length_stats_with_vocabulary(occurrences: DataFrame) -> DataFrame:
    """One row: words, distinct_words, word_mean, word_standard_deviation,
    word_median (exact lower median, int).

    Plan: one word-keyed count (map-side combined), then a length histogram
    of the vocabulary (bounded by the longest word), then exact statistics.
    """
    hist = length_histogram(word_counts(occurrences))
    stats = histogram_stats(hist, extra=[F.sum("distinct_words").alias("_distinct")])
    return stats.select(
        "words",
        F.coalesce(F.col("_distinct"), F.lit(0)).cast("long").alias("distinct_words"),
        "word_mean", "word_standard_deviation",
        F.col("word_median").cast("int").alias("word_median"))


def word_stats_report_text(mean, median, deviation):
    """The three statistics as labelled lines (4, 1 and 4 decimals,
    half-up; an undefined value prints as ``null``)."""
    def fmt(value, scale):
        return fixed_decimals(value, scale, null_text="null")
    return F.concat_ws("\n",
                       F.concat(F.lit("word_mean: "), fmt(mean, 4)),
                       F.concat(F.lit("word_median: "), fmt(median, 1)),
                       F.concat(F.lit("word_standard_deviation: "), fmt(deviation, 4)))


def _unlabelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    table = read_table(spark, data_dir, "passengers_unlabelled")
    return table_words(table, P.UNLABELLED_TEXT_COLUMNS)


def _line_words(spark: SparkSession, data_dir: str, tokenizer: str,
                keep: list[str] = ()) -> DataFrame:
    return explode_words(read_text_lines(spark, data_dir), "line", tokenizer, keep=keep)


# --- table word jobs ----------------------------------------------------------

def table_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each ASCII word in the unlabelled manifest's cells.

    Writes all counts ordered by count descending then word, and prints the
    thirty most frequent.
    """
    counts = word_counts(_unlabelled_words(spark, data_dir))
    written = write_output(spark, data_dir, "table_word_count", counts,
                           sort_by=[F.desc("count"), F.asc("word")])
    tell("Most frequent words", {row["word"]: row["count"] for row in top_k(written, P.TOP_WORDS).collect()})
    return written


def table_word_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ASCII-word length over all occurrences in the manifest's cells."""
    stats = occurrence_moments(_unlabelled_words(spark, data_dir)).select("word_mean")
    return write_output(spark, data_dir, "table_word_mean", stats, small=True)


def table_word_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median ASCII-word length (rank error 1/10000)."""
    length = F.length(F.col("word"))
    stats = _unlabelled_words(spark, data_dir).agg(
        approx_quantile(length, 0.5, P.ACCURACY_TABLE_WORD_MEDIAN).cast("int")
        .alias("word_median"))
    return write_output(spark, data_dir, "table_word_median", stats, small=True)


def table_word_standard_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of ASCII-word length in the manifest's cells."""
    stats = occurrence_moments(_unlabelled_words(spark, data_dir)).select(
        "word_standard_deviation")
    return write_output(spark, data_dir, "table_word_standard_deviation", stats, small=True)


def table_word_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All word-length statistics of the manifest's cells, exact median."""
    return length_stats_with_vocabulary(_unlabelled_words(spark, data_dir))


def table_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty most frequent ASCII words of the manifest's cells."""
    return top_k(word_counts(_unlabelled_words(spark, data_dir)), P.TOP_WORDS)


def word_length_histogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct words per word length in the manifest's cells."""
    return length_histogram(word_counts(_unlabelled_words(spark, data_dir)))


def name_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII-word counts over the names of both manifests."""
    names = (read_table(spark, data_dir, "passengers_labelled").select("Name")
             .unionByName(read_table(spark, data_dir, "passengers_unlabelled").select("Name")))
    return word_counts(explode_words(names, "Name", "ascii"))


# --- text corpus jobs ---------------------------------------------------------

def text_word_count_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each ASCII word in the corpus, written as a table."""
    counts = word_counts(_line_words(spark, data_dir, "ascii"))
    return write_output(spark, data_dir, "text_word_count_ascii", counts)


def text_word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each Unicode-tokenizer word in the corpus, written."""
    counts = word_counts(_line_words(spark, data_dir, "unicode"))
    return write_output(spark, data_dir, "text_word_count_unicode", counts)


def text_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty most frequent ASCII words of the corpus."""
    return top_k(word_counts(_line_words(spark, data_dir, "ascii")), P.TOP_WORDS)


def text_ascii_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, distinct words, mean, exact median and deviation (ASCII)."""
    return length_stats_with_vocabulary(_line_words(spark, data_dir, "ascii"))


def word_length_histogram_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tokenizer and length: occurrences and distinct words."""
    occurrences = explode_words_both(read_text_lines(spark, data_dir), "line")
    return length_histogram(word_counts(occurrences, by=["tokenizer"]), by=["tokenizer"])


def text_word_stats_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, words, mean, exact median and deviation (Unicode)."""
    lines = read_text_lines(spark, data_dir)
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    occurrences = explode_words(lines, "line", "unicode", keep=["file_name"])
    stats = histogram_stats(occurrence_length_histogram(occurrences, by=["file_name"]),
                            by=["file_name"])
    return (per_file.join(stats, on="file_name", how="left")
                    .select("file_name", "lines",
                            F.coalesce(F.col("words"), F.lit(0)).cast("long").alias("words"),
                            "word_mean", F.col("word_median").cast("int").alias("word_median"),
                            "word_standard_deviation"))


def text_top_words_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent ASCII words of each file."""
    counts = word_counts(_line_words(spark, data_dir, "ascii", keep=["file_name"]),
                         by=["file_name"])
    return top_k_per_group(counts, ["file_name"], P.TOP_WORDS_PER_FILE)


def text_file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each file apart from the others.

    A word's score is its count in the file times the logarithm of how many
    times more files there are than files with the word.
    """
    files = read_text_lines(spark, data_dir).agg(F.count_distinct("file_name")).first()[0]
    counts = word_counts(_line_words(spark, data_dir, "unicode", keep=["file_name"]), by=["file_name"])
    spread = counts.groupBy("word").agg(F.count("*").alias("files_with_word")).where(F.col("files_with_word") < files)
    score = F.round(F.col("count") * F.ln(F.lit(files) / F.col("files_with_word")), 6)
    order = Window.partitionBy("file_name").orderBy(F.desc("score"), F.asc("word"))
    return (counts.join(spread, "word").withColumn("score", score)
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= P.TOP_WORDS_PER_FILE)
            .select("file_name", "rank", "word", "count", "files_with_word", "score"))


def text_line_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, empty and blank lines, characters, time range."""
    line = F.col("line")
    return read_text_lines(spark, data_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(line == "", 1)).alias("empty_lines"),
        F.count(F.when(is_blank(line), 1)).alias("blank_lines"),
        F.coalesce(F.sum(F.length(line)), F.lit(0)).cast("long").alias("chars"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"))


def _tokenizer_rows(spark: SparkSession) -> DataFrame:
    return literal_rows(spark, [(t,) for t in TOKENIZERS], "tokenizer string")


def text_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tokenizer: word occurrences and the exact number of distinct words."""
    occurrences = explode_words_both(read_text_lines(spark, data_dir), "line")
    sizes = (word_counts(occurrences, by=["tokenizer"]).groupBy("tokenizer")
             .agg(F.sum("count").alias("words"), F.count(F.lit(1)).alias("distinct_words")))
    return (_tokenizer_rows(spark).join(sizes, on="tokenizer", how="left")
            .select("tokenizer",
                    F.coalesce(F.col("words"), F.lit(0)).cast("long").alias("words"),
                    F.coalesce(F.col("distinct_words"), F.lit(0)).cast("long")
                    .alias("distinct_words")))


def text_vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tokenizer: exact occurrences and a HyperLogLog distinct count.

    No shuffle keyed by word: each partition keeps a fixed-size sketch per
    tokenizer (relative standard deviation ``DISTINCT_RELATIVE_SD``) and
    sketches merge.
    """
    occurrences = explode_words_both(read_text_lines(spark, data_dir), "line")
    sizes = occurrences.groupBy("tokenizer").agg(
        F.count(F.lit(1)).alias("words"),
        F.approx_count_distinct("word", P.DISTINCT_RELATIVE_SD).alias("distinct_words_approx"))
    return (_tokenizer_rows(spark).join(sizes, on="tokenizer", how="left")
            .select("tokenizer",
                    F.coalesce(F.col("words"), F.lit(0)).cast("long").alias("words"),
                    F.coalesce(F.col("distinct_words_approx"), F.lit(0)).cast("long")
                    .alias("distinct_words_approx")))


def text_word_length_median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and exact lower median word length (Unicode tokenizer)."""
    hist = occurrence_length_histogram(_line_words(spark, data_dir, "unicode"))
    return histogram_stats(hist).select(
        "words", F.coalesce(F.col("word_median").cast("double"), F.lit(0.0)).alias("word_median"))


def text_word_length_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median word length (Unicode tokenizer, 1% rank error)."""
    occurrences = _line_words(spark, data_dir, "unicode")
    return occurrences.agg(F.coalesce(
        approx_quantile(F.length("word"), 0.5, P.ACCURACY_ONE_PERCENT).cast("double"),
        F.lit(0.0)).alias("word_median"))


def tokenizer_comparison_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: word and distinct-word counts under both tokenizers."""
    lines = read_text_lines(spark, data_dir)
    files = lines.select("file_name").distinct()
    occurrences = explode_words_both(lines, "line", keep=["file_name"])
    per_tokenizer = (word_counts(occurrences, by=["file_name", "tokenizer"])
                     .groupBy("file_name", "tokenizer")
                     .agg(F.sum("count").alias("words"), F.count(F.lit(1)).alias("distinct")))

    def pick(tokenizer, measure):
        return F.coalesce(F.sum(F.when(F.col("tokenizer") == tokenizer, F.col(measure))),
                          F.lit(0)).cast("long")

    wide = per_tokenizer.groupBy("file_name").agg(
        pick("ascii", "words").alias("ascii_words"),
        pick("unicode", "words").alias("unicode_words"),
        pick("ascii", "distinct").alias("ascii_distinct"),
        pick("unicode", "distinct").alias("unicode_distinct"))
    measures = ["ascii_words", "unicode_words", "ascii_distinct", "unicode_distinct"]
    return (files.join(wide, on="file_name", how="left")
                 .select("file_name", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m)
                                        for m in measures]))


def late_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines written more than an hour before an earlier-arrived line."""
    return late_rows(read_text_lines(spark, data_dir), order="line_id",
                     timestamp="written_at", tolerance_seconds=3600, keep=["file_name"])


def text_word_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, approximate median and deviation of word length (Unicode
    tokenizer) with a text report, written to a new folder per run."""
    moments = occurrence_moments(_line_words(spark, data_dir, "unicode"),
                                 median_accuracy=P.ACCURACY_ONE_PERCENT)
    stats = moments.select(
        "word_mean",
        F.coalesce(F.col("word_median").cast("double"), F.lit(0.0)).alias("word_median"),
        "word_standard_deviation")
    stats = stats.withColumn("report", word_stats_report_text(
        F.col("word_mean"), F.col("word_median"), F.col("word_standard_deviation")))
    written = write_output(spark, data_dir, "text_word_stats_report", stats, small=True)
    folder = fresh_folder(f"{run_folder(spark, 'reports', data_dir)}/text_word_stats")
    write_text(written.select("report").coalesce(1), folder)
    log.info("word statistics report written to %s", folder)
    return written


def text_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeated verbatim: every non-empty, non-blank line text that
    occurs on two or more lines, with its count, the number of files it
    appears in and the first line id.

    Headings, separators and boilerplate repeat most; a line text holding a
    large share of the corpus is combined map-side by the aggregate.
    """
    line = F.col("line")
    lines = read_text_lines(spark, data_dir).where((line != "") & ~is_blank(line))
    return (lines.groupBy("line")
                 .agg(F.count(F.lit(1)).alias("occurrences"),
                      F.countDistinct("file_name").alias("files"),
                      F.min("line_id").alias("first_line_id"))
                 .where(F.col("occurrences") >= 2))


def word_length_histogram_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and word length (Unicode tokenizer): occurrences and
    distinct words, to show which files' prose differs from the rest.

    One count keyed by (file, word), map-side combined, then a histogram of
    that vocabulary, so a file holding a large share of the lines is spread
    over the word-keyed shuffle.
    """
    occurrences = explode_words(read_text_lines(spark, data_dir), "line", "unicode",
                                keep=["file_name"])
    return length_histogram(word_counts(occurrences, by=["file_name"]), by=["file_name"])


# Rows in one row group of the search index, which a lookup reads whole.
INDEX_GROUP_ROWS = 10_000


def text_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each word of the corpus stands: one row per word and line, with the
    word's places in the line.

    The index is written sorted by word, so :func:`lines_with_word` reads only the
    files and row groups whose range of words holds the one it looks for.
    """
    index = word_positions(read_text_lines(spark, data_dir), "line_id", "line", keep=["file_name", "line_no"])
    path = fresh_folder(f"{run_folder(spark, 'outputs', data_dir)}/text_word_index")
    index.write.mode("errorifexists").option("parquet.block.row.count.limit", INDEX_GROUP_ROWS).parquet(path)
    return spark.read.parquet(path)


def lines_with_word(index: DataFrame, word: str) -> DataFrame:
    """The rows of a :func:`text_word_index` for ``word``, in any case."""
    return index.where(F.col("word") == word.lower())
