"""Sketch-based queries against their error bounds, and the classifier
against held-out accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabletext.plans import model, quality, words
from tabletext.plans import passenger_sql as PS
from tabletext.plans import word_sql as WS
from tabletext.plans.passengers import PassengerChain
from tabletext.sources.tables import read_table

from .compare import duckdb_rows


def within_rank_error(value, values, accuracy_divisor: int) -> bool:
    """Whether ``value`` sits at a position p of sorted ``values`` with
    |p - ceil(n/2)| <= ceil(n / accuracy_divisor)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(n / 2)
    slack = math.ceil(n / accuracy_divisor)
    lo, hi = max(1, target - slack), min(n, target + slack)
    return value in ordered and ordered[lo - 1] <= value <= ordered[hi - 1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_impute_median_approx(spark, data_dir):
    typed = duckdb_rows(data_dir, PS._with(*PS._TO_TYPED) + "SELECT Age, Fare FROM typed")
    row = quality.impute_median_approx(spark, data_dir).first()
    assert within_rank_error(row["age_median"], typed["Age"].dropna().tolist(), 100)
    assert within_rank_error(row["fare_median"], typed["Fare"].dropna().tolist(), 100)


def test_age_fare_median_approx(spark, data_dir):
    features = duckdb_rows(data_dir, PS.DERIVE_PASSENGER_FEATURES_SQL)
    got = quality.age_fare_median_approx(spark, data_dir).collect()
    assert sum(r["passengers"] for r in got) == len(features)
    for r in got:
        group = (features[features["Pclass"].isna()] if r["Pclass"] is None
                 else features[features["Pclass"] == r["Pclass"]])
        assert r["passengers"] == len(group)
        assert within_rank_error(r["fare_median"], group["Fare"].tolist(), 100)
        assert within_rank_error(r["age_median"], group["Age"].tolist(), 100)


def test_table_word_median(spark, data_dir):
    lengths = duckdb_rows(data_dir, f"WITH {WS.TABLE_WORDS_CTE} SELECT length(word) AS l FROM w")
    value = words.table_word_median(spark, data_dir).first()["word_median"]
    assert within_rank_error(value, lengths["l"].tolist(), 10000)


def test_text_word_length_median_approx(spark, data_dir):
    lengths = duckdb_rows(data_dir, f"WITH {WS.TEXT_UNICODE_CTE} SELECT length(word) AS l FROM w")
    value = words.text_word_length_median_approx(spark, data_dir).first()["word_median"]
    assert within_rank_error(value, lengths["l"].tolist(), 100)


def test_text_word_stats_report(spark, data_dir):
    lengths = duckdb_rows(data_dir, f"WITH {WS.TEXT_UNICODE_CTE} SELECT length(word) AS l FROM w")
    row = words.text_word_stats_report(spark, data_dir).first()
    values = lengths["l"]
    assert math.isclose(row["word_mean"], values.mean(), rel_tol=1e-9)
    assert math.isclose(row["word_standard_deviation"], values.std(ddof=1), rel_tol=1e-9)
    assert within_rank_error(row["word_median"], values.tolist(), 100)
    assert row["report"] == (f"word_mean: {row['word_mean']:.4f}\n"
                             f"word_median: {row['word_median']:.1f}\n"
                             f"word_standard_deviation: {row['word_standard_deviation']:.4f}")


def test_text_vocabulary_size_approx(spark, data_dir):
    exact = {r["tokenizer"]: r for r in
             duckdb_rows(data_dir, WS.TEXT_VOCABULARY_SIZE_SQL).to_dict("records")}
    for row in words.text_vocabulary_size_approx(spark, data_dir).collect():
        want = exact[row["tokenizer"]]
        assert row["words"] == want["words"]
        assert abs(row["distinct_words_approx"] - want["distinct_words"]) <= \
            0.05 * want["distinct_words"]


def test_outcome_model_beats_majority_on_held_out_rows(spark, sf_small):
    features = PassengerChain(spark, sf_small).features()
    keys = read_table(spark, sf_small, "passengers_labelled").select("PassengerId")
    labelled = features.join(keys, "PassengerId", "left_semi").where(F.col("Survived").isNotNull())
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=3)
    scored = model.score(model.fit_outcome_model(train), held_out).join(
        held_out.select("PassengerId", "Survived"), "PassengerId")
    total = scored.count()
    correct = scored.where(F.col("predicted_survived") == F.col("Survived")).count()
    majority = max(held_out.where("Survived = 1").count(), held_out.where("Survived = 0").count())
    assert total > 0 and correct / total > majority / total + 0.05


def test_predictions_cover_every_unlabelled_passenger(spark, sf_small):
    predictions = model.predict_missing_outcomes(spark, sf_small)
    features = PassengerChain(spark, sf_small).features()
    unlabelled = read_table(spark, sf_small, "passengers_unlabelled").select("PassengerId")
    expected = features.join(unlabelled, "PassengerId", "left_semi").count()
    assert predictions.count() == expected
    assert predictions.where((F.col("survival_probability") < 0)
                             | (F.col("survival_probability") > 1)).count() == 0
