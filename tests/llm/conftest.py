"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from ``(doc_id, text)`` pairs, with extra columns whose
    names the operators use themselves."""
    def build(rows):
        from pyspark.sql import functions as F

        docs = spark.createDataFrame([(i, t, None, None, None if t is None else len(t)) for i, t in rows], SCHEMA)
        for name in ("node", "hash", "line_counts", "language", "toxicity", "benchmark_matches",
                     "personal_data", "digest", "row", "places", "doc"):
            docs = docs.withColumn(name, F.lit("mine"))
        return docs
    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one-word, very long, repeated and non-Latin texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    long = " ".join(rng.choice(words) for _ in range(60_000))
    return [None, "", " \t\n ", "word", "Word", "a b c", "ένα δύο τρία τέσσερα πέντε έξι", "x" * 300_000, long, long,
            "one two three four five six\nseven eight", "one  two three four five six\tseven eight", "\u0000 😀 1.2.3.4 @"]
