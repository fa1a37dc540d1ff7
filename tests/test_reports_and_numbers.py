"""Run reports on every run, number parsing, family sizes, quarantine and written order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabletext.functions.features import family_size
from tabletext.functions.values import is_unparseable, parse_number
from tabletext.operators.arrival import late_rows
from tabletext.plans import model, passengers, quality, words


def test_each_run_reports_counts_and_fills(spark, sf_tiny, capfd):
    for _ in range(2):  # the second run finds all stages complete
        capfd.readouterr()
        passengers.passenger_end_to_end(spark, sf_tiny)
        shown = capfd.readouterr().err
        assert "Fill values\n  Age: " in shown and "  cleaned: " in shown and "  passengers_labelled: " in shown
    passengers.clean_passengers(spark, sf_tiny)
    shown = capfd.readouterr().err
    assert "  Embarked: " in shown and "  merged: " in shown and "  cleaned: " in shown


def test_word_count_shows_the_top_and_is_written_in_order(spark, sf_tiny, capfd):
    written = words.table_word_count(spark, sf_tiny)
    assert capfd.readouterr().err.count("\n  ") == 30
    rows = [(-r["count"], r["word"]) for path in sorted(written.inputFiles())
            for r in spark.read.parquet(path).coalesce(1).collect()]
    assert rows == sorted(rows)


@pytest.mark.parametrize("text,number", [
    ("7.25", 7.25), (" 8 ", 8.0), (".5", 0.5), ("1e3", 1000.0), ("7f", None), ("7.25d", None), ("0x1p3", None),
    ("inf", None), ("-Infinity", None), ("NaN", None), ("1e999", None), ("", None), (None, None)])
def test_only_finite_decimal_text_is_a_number(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_number(F.col("t"), "double"), is_unparseable(F.col("t"), "double")).first()
    assert row[0] == number
    assert row[1] == (number is None and text not in (None, "", "NaN"))


def test_family_size_beyond_range_is_null(spark):
    rows = spark.createDataFrame([(2147483647, 1), (1, 2), (None, 1)], "a int, b int")
    assert [r[0] for r in rows.select(family_size(F.col("a"), F.col("b"))).collect()] == [None, 4, None]


def test_passing_rows_are_unchanged(spark, data_root):
    data_dir = f"{data_root}/odd"
    merged = passengers.merge_passengers(spark, data_dir)
    failed = quality.validate_passenger_rows(spark, data_dir)
    passed = quality.passing_rows(merged)
    assert passed.schema == merged.schema
    assert passed.exceptAll(merged).isEmpty()
    assert passed.count() + failed.count() == merged.count()


def test_late_rows_with_widely_spread_ids(spark):
    minutes = [0, 200, 100, 300, 10, 310, 249, 180]
    ids = [-5 * 10**17, -3, 0, 7, 10**6, 10**12, 5 * 10**17, 9 * 10**18]
    rows = spark.createDataFrame(list(zip(ids, minutes)), "id long, m long").select(
        "id", F.timestamp_seconds(F.col("m") * 60).alias("at"))
    want = {(i, (max(minutes[:k]) - m) * 60) for k, (i, m) in enumerate(zip(ids, minutes))
            if k and max(minutes[:k]) - m > 60}
    got = late_rows(rows, "id", "at", block_size=4, fanout=16)
    assert {(r.id, r.lag_seconds) for r in got.collect()} == want


def test_a_rare_title_affects_its_own_prediction(spark):
    # Invented passengers: 100 titles, of which the last, with 30 rows, always survives.
    rows = [(k, k % 2 if k % 100 < 99 else 1, f"T{k % 100}") for k in range(3000)]
    table = spark.createDataFrame(rows, "PassengerId long, Survived int, Title string")
    for name in model.NUMERIC_FEATURES:
        table = table.withColumn(name, F.lit(1.0))
    for name in ("Sex", "Embarked", "Deck"):
        table = table.withColumn(name, F.lit("x"))
    fitted = model.fit_outcome_model(table, num_trees=10)
    chance = model.score(fitted, table).join(table, "PassengerId").groupBy(
        F.when(F.col("Title") == "T99", "rare").when(F.col("Title") == "T98", "other").alias("t")).agg(
        F.avg("survival_probability")).collect()
    chance = {r[0]: r[1] for r in chance}
    assert chance["rare"] > chance["other"] + 0.2
