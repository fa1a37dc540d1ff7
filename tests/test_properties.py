"""Properties: tokenizers against a brute-force Python version, totals that
must add up, and exact results that must not depend on partitioning."""

from __future__ import annotations

import random
import re
import unicodedata

from pyspark.sql import functions as F

from tabletext.functions.text import ascii_words, unicode_words
from tabletext.operators.frequency import most_frequent
from tabletext.operators.quantiles import lower_quantiles
from tabletext.plans import passengers as PP
from tabletext.plans import words as PW

# Characters of the kinds the corpus mixes: ASCII, accented Latin, Greek,
# Cyrillic, digits in other scripts, superscripts, fractions, ligatures,
# full-width letters, underscores, apostrophes, curly quotes, dashes and
# several kinds of white space. Lines built from them are made up.
ALPHABET = (list("abcXYZ019_'-.,;!?\"") + list("éßñøÅçü") + list("αβΣσςω") + list("жЯйё")
            + ["٣", "²", "½", "ﬁ", "Ａ", "ｂ", "“", "”", "—", "’", " ", " ", "\t", "　",
               " ", "\u0085", "\u001c", " ", "​", "😀"])

_WHITE = set(" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85")


def _keeps(ch: str) -> bool:
    category = unicodedata.category(ch)
    return (category[0] in "LN" or ch == "_" or ch in _WHITE or category[0] == "Z")


def python_unicode_words(text: str) -> list[str]:
    kept = "".join(ch for ch in text.lower() if _keeps(ch))
    words, current = [], []
    for ch in kept:
        if unicodedata.category(ch)[0] in "LN" or ch == "_":
            current.append(ch)
        elif current:
            words.append("".join(current))
            current = []
    if current:
        words.append("".join(current))
    return words


def python_ascii_words(text: str) -> list[str]:
    return [w.lower() for w in re.findall("[A-Za-z]+", text)]


def test_tokenizers_match_brute_force(spark):
    rng = random.Random(17)
    lines = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    got = {r["i"]: (r["a"], r["u"]) for r in
           df.select("i", ascii_words(F.col("t")).alias("a"),
                     unicode_words(F.col("t")).alias("u")).collect()}
    for i, text in enumerate(lines):
        assert got[i][0] == python_ascii_words(text), repr(text)
        assert got[i][1] == python_unicode_words(text), repr(text)


def test_report_totals_add_up_to_the_passengers(spark, sf_small):
    features = PP.PassengerChain(spark, sf_small).features()
    n = features.count()
    totals = (PP.passenger_reports(spark, sf_small).groupBy("report")
              .agg(F.sum("total_passengers").alias("t")).collect())
    assert len(totals) == 7 and all(r["t"] == n for r in totals)


def test_word_counts_add_up_to_occurrences(spark, sf_small):
    counted = PW.text_word_count_ascii(spark, sf_small).agg(F.sum("count")).first()[0]
    sizes = {r["tokenizer"]: r for r in PW.text_vocabulary_size(spark, sf_small).collect()}
    assert counted == sizes["ascii"]["words"]
    histogram = PW.word_length_histogram_text(spark, sf_small)
    by_tokenizer = {r["tokenizer"]: (r["o"], r["d"]) for r in histogram.groupBy("tokenizer").agg(
        F.sum("occurrences").alias("o"), F.sum("distinct_words").alias("d")).collect()}
    for tokenizer, row in sizes.items():
        assert by_tokenizer[tokenizer] == (row["words"], row["distinct_words"])


def test_exact_statistics_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), float(rng.randint(0, 300)), rng.choice(["x", "y", "z", None]))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, s string")
    results = []
    for parts in (1, 5, 13):
        part = df.repartition(parts)
        hist = part.groupBy("g", F.col("v").alias("value")).agg(F.count(F.lit(1)).alias("count"))
        medians = sorted(map(tuple, lower_quantiles(hist, {"m": 0.5, "q": 0.9}, by=["g"],
                                                    buckets=4).collect()))
        shist = part.groupBy("g", F.col("s").alias("value")).agg(F.count(F.lit(1)).alias("count"))
        modes = sorted(map(tuple, most_frequent(shist, by=["g"]).collect()))
        results.append((medians, modes))
    assert results[0] == results[1] == results[2]
