"""Word frequencies and word-length statistics.

Plans are shaped so that the only shuffle keyed by word is the frequency
count itself (with map-side combining, so a very common word is reduced on
every partition first). Length statistics come from a length histogram,
whose size is bounded by the longest word, so exact medians and exact
variances cost almost nothing once the histogram exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletext.functions.text import TOKENIZERS, words
from tabletext.operators.quantiles import approx_quantile


def explode_words(df: DataFrame, text: str | Column, tokenizer: str,
                  keep: list[str] = ()) -> DataFrame:
    """One row per word occurrence (column ``word``), with ``keep`` columns.

    ASCII words are lower-cased after the explode, one word at a time, so
    the case folding is generated code rather than a lambda over arrays.
    """
    text_col = F.col(text) if isinstance(text, str) else text
    exploded = df.select(*keep, F.explode(words(text_col, tokenizer, fold_ascii_case=False))
                         .alias("word"))
    if tokenizer == "ascii":
        return exploded.withColumn("word", F.lower("word"))
    return exploded


def explode_words_both(df: DataFrame, text: str, keep: list[str] = ()) -> DataFrame:
    """One row per occurrence under each tokenizer: ``keep..., tokenizer, word``.

    Both tokenizers run over one scan of the input.
    """
    per_tokenizer = F.array(*[F.struct(F.lit(t).alias("tokenizer"),
                                       words(F.col(text), t, fold_ascii_case=False)
                                       .alias("_words"))
                              for t in TOKENIZERS])
    word = F.col("word")
    return (df.select(*keep, F.inline(per_tokenizer))
              .select(*keep, "tokenizer", F.explode("_words").alias("word"))
              .withColumn("word", F.when(F.col("tokenizer") == "ascii", F.lower(word))
                                   .otherwise(word)))


def word_counts(occurrences: DataFrame, by: list[str] = ()) -> DataFrame:
    """``by..., word, count``: occurrences of each distinct word."""
    return occurrences.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def length_histogram(counts: DataFrame, by: list[str] = ()) -> DataFrame:
    """``by..., word_length, occurrences, distinct_words`` from word counts.

    Length is in Unicode code points.
    """
    return (counts.groupBy(*by, F.length("word").cast("int").alias("word_length"))
                  .agg(F.sum("count").cast("long").alias("occurrences"),
                       F.count(F.lit(1)).cast("long").alias("distinct_words")))


def occurrence_length_histogram(occurrences: DataFrame, by: list[str] = ()) -> DataFrame:
    """``by..., word_length, occurrences`` straight from occurrences (no
    per-word shuffle; use when distinct words are not needed)."""
    return (occurrences.groupBy(*by, F.length("word").cast("int").alias("word_length"))
                       .agg(F.count(F.lit(1)).cast("long").alias("occurrences")))


def histogram_stats(hist: DataFrame, by: list[str] = (), length: str = "word_length",
                    weight: str = "occurrences", extra: list[Column] = ()) -> DataFrame:
    """Exact length statistics per ``by`` group from a length histogram.

    Returns ``by..., words, word_mean, word_standard_deviation, word_median``
    (plus ``extra`` aggregates over histogram rows). The mean and the sample
    variance come from exact integer sums (decimal arithmetic), the median
    is the ceil(n/2)-th smallest length. The running count is a window over
    one group's distinct lengths, which the longest word bounds.
    """
    keys = list(by) or ["_group"]
    h = hist if by else hist.withColumn("_group", F.lit(0))
    running = Window.partitionBy(*keys).orderBy(length).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    h = (h.withColumn("_running", F.sum(weight).over(running))
          .withColumn("_n", F.sum(weight).over(Window.partitionBy(*keys))))
    dec = "decimal(38,0)"
    n = F.col("words").cast(dec)
    s1 = F.col("_s1")
    aggs = [F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("words"),
            F.sum(F.col(length).cast(dec) * F.col(weight)).alias("_s1"),
            F.sum(F.col(length).cast(dec) * F.col(length) * F.col(weight)).alias("_s2"),
            F.min(F.when(F.col("_running") >= F.ceil(F.col("_n") / F.lit(2)),
                         F.col(length))).alias("word_median"),
            *extra]
    # Without groups a global aggregate always yields its one row, even
    # when there are no words at all.
    grouped = h.groupBy(*keys).agg(*aggs) if by else h.agg(*aggs)
    out = (grouped
            .withColumn("word_mean", F.when(F.col("words") > 0,
                                            s1.cast("double") / F.col("words").cast("double")))
            .withColumn("word_standard_deviation",
                        F.when(F.col("words") >= 2, F.sqrt(
                            (n * F.col("_s2") - s1 * s1).cast("double")
                            / (n * (n - F.lit(1))).cast("double"))))
            .drop("_s1", "_s2"))
    return out


def occurrence_moments(occurrences: DataFrame, by: list[str] = (),
                       median_accuracy: int | None = None) -> DataFrame:
    """``words``, mean, sample deviation and optionally an approximate
    median of word length, aggregated straight from occurrences.

    One global (or per-group) aggregate with bounded buffers: moments and a
    quantile sketch merge map-side, so nothing is keyed by word.
    """
    length = F.length("word")
    aggs = [F.count(F.lit(1)).cast("long").alias("words"),
            F.avg(length).alias("word_mean"),
            F.stddev_samp(length).alias("word_standard_deviation")]
    if median_accuracy:
        aggs.append(approx_quantile(length, 0.5, median_accuracy).alias("word_median"))
    return occurrences.groupBy(*by).agg(*aggs)


def word_positions(lines: DataFrame, line_id: str, text: str, keep: list[str] = ()) -> DataFrame:
    """A search index: one row per distinct word and line that holds it, with
    ``positions``, the word's places in the line from 1 on (Unicode tokenizer).

    Rows are dealt out once, by ranges of word and line, and come sorted that
    way. A word found in most lines is spread over several ranges.
    """
    places = lines.select(line_id, *keep, F.posexplode(words(F.col(text), "unicode")).alias("_place", "word"))
    return (places.repartitionByRange("word", line_id).groupBy("word", line_id, *keep)
            .agg(F.sort_array(F.collect_list(F.col("_place") + 1)).alias("positions"))
            .sortWithinPartitions("word", line_id))
