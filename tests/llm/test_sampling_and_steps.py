"""Samples of tables of any size, and pipeline steps on odd tables. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabletext.llm.stored import hash_bound, sampled


def test_a_sample_is_never_empty_however_large_the_table():
    for rows in (20_000, 10**9, 10**12, 10**15):
        share = (hash_bound(10_000, rows) + (1 << 63)) / 2**64
        assert share * rows == pytest.approx(10_000, rel=1e-3)
    assert hash_bound(5, 5) > 2**63 - 2**10


def test_sample_size(spark):
    ids = spark.range(50_000).withColumnRenamed("id", "doc_id")
    assert 1800 < sampled(ids, 2000).count() < 2200
    assert sampled(ids, 60_000).count() == 50_000


def test_documents_stay_when_none_has_a_language(spark, make_docs):
    docs = make_docs([(k, f"some text number {k}") for k in range(20)] + [(20, None)])
    assert corpus_pipeline.known_languages(spark, docs, "").count() == 21


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES[:-1])
def test_steps_keep_further_columns(spark, make_docs, odd_texts, sf_tiny, name, step):
    docs = make_docs(list(enumerate(odd_texts)) + [(1, ""), (30, "the same words in a known language here")])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") == 30, "en"))
    for given in (docs, docs.limit(0)):
        got = step(spark, given, sf_tiny)
        assert got.columns == given.columns
        further = [c for c in given.columns if c not in corpus_pipeline.COLUMNS]
        assert all(row[c] == "mine" for row in got.select(further).collect() for c in further)
