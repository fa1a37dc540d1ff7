"""Version history, search index, filled values and the classifier's evaluation on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabletext.operators.history import version_history
from tabletext.plans import model, passengers, words
from tabletext.plans.passengers import PassengerChain


def versions_one_by_one(rows):
    found = []
    for key in sorted({row[0] for row in rows} - {None}):
        own, before = {}, None
        for _, time, *values in (row for row in rows if row[0] == key):
            own[time] = min(own.get(time, values), values, key=lambda v: [(x is not None, x) for x in v])
        for time, values in sorted(own.items()):
            if values == before:
                continue
            changed = sorted(name for name, a, b in zip("ab", values, before) if a != b) if before else []
            if before:
                found[-1][3] = time
            found.append([key, 1 if not before else found[-1][1] + 1, time, None, *values, changed])
            before = values
    return found


@pytest.mark.parametrize("span", ["day", "hour", "year"])
def test_versions_equal_those_found_one_by_one(spark, span):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    rows = [(rng.choice([None, 1, 1, 1, 2, 3]), start + dt.timedelta(hours=rng.randint(0, 90)), rng.choice([None, "x", "y"]),
             rng.choice([None, "p"])) for _ in range(300)]
    table = spark.createDataFrame(rows + rows[:50], "k long, t timestamp, a string, b string")
    found = version_history(table, "k", "t", ["a", "b"], span=span).orderBy("k", "version").collect()
    assert [list(row) for row in found] == versions_one_by_one(rows)


def test_last_version_is_the_current_row(spark, sf_small):
    from tabletext.streaming.passengers import upsert_passenger_master

    history = passengers.passenger_version_history(spark, sf_small).where("valid_to IS NULL")
    master = upsert_passenger_master(spark, sf_small)
    columns = ["PassengerId", "Survived", "Name", "Ticket", "Fare", "Cabin", "Embarked", "source"]
    assert history.count() == master.count()
    assert history.select(columns).exceptAll(master.select(columns)).count() == 0


def test_a_lookup_reads_a_small_part_of_the_index(spark, sf_small):
    index = words.text_word_index(spark, sf_small)
    found = words.lines_with_word(index, "River")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(word,river)" in plan
    ranges = []
    for file in index.inputFiles():
        footer = pq.ParquetFile(file.removeprefix("file://")).metadata
        for k in range(footer.num_row_groups):
            group = footer.row_group(k)
            ranges.append((group.column(0).statistics.min, group.column(0).statistics.max, group.num_rows))
    read = sum(rows for low, high, rows in ranges if low <= "river" <= high)
    assert found.count() > 0 and read < 0.3 * sum(rows for *_, rows in ranges)


def test_positions(spark):
    from tabletext.operators.words import word_positions

    lines = spark.createDataFrame([(1, "The boat, the river"), (2, "..."), (3, "")], "id long, text string")
    found = {(row.id, row.word): row.positions for row in word_positions(lines, "id", "text").collect()}
    assert found == {(1, "the"): [1, 3], (1, "boat"): [2], (1, "river"): [4]}


def test_a_tie_between_a_filled_and_a_given_value_is_not_filled(spark):
    # Two equal rows of passenger 1, but for an age that the fill value happens to match.
    typed = spark.createDataFrame([(1, 1, None, 5.0, "C1", "S"), (1, 1, 30.0, None, "C1", "S"), (2, 0, None, 5.0, None, "s")],
                                  "PassengerId long, Survived int, Age double, Fare double, Cabin string, Embarked string")
    typed = typed.withColumns({c: F.lit(None).cast(t) for c, t in (("Pclass", "int"), ("Name", "string"), ("Sex", "string"),
                              ("SibSp", "int"), ("Parch", "int"), ("Ticket", "string"), ("loaded_at", "timestamp"))})
    fills = {"Age": 30.0, "Fare": 5.0, "Cabin": "C1", "Embarked": "S"}
    rows = {row.PassengerId: row for row in passengers.features_with_fills(typed, fills).collect()}
    flags = ["Age_filled", "Fare_filled", "Cabin_filled", "Embarked_filled"]
    assert [rows[1][c] for c in flags] == [False] * 4
    assert [rows[2][c] for c in flags] == [True, False, True, False]


def test_outcomes_of_a_fold_do_not_reach_its_own_chances(spark, sf_tiny):
    rows = PassengerChain(spark, sf_tiny).features().where("Survived IS NOT NULL AND PassengerId IS NOT NULL")
    turned = rows.withColumn("Survived", F.when(F.col("PassengerId") % 2 == 0, 1 - F.col("Survived")).otherwise(F.col("Survived")))
    given, changed = ({row.PassengerId: row for row in model.cross_fitted(table, folds=2).collect()} for table in (rows, turned))
    assert all(given[k].probability == pytest.approx(changed[k].probability, abs=1e-12) for k in given if k % 2 == 0)
    assert any(given[k].probability != changed[k].probability for k in given if k % 2)
    error = {c: sum((row[c] - row.Survived) ** 2 for row in given.values()) for c in ("probability", "base_rate")}
    assert error["probability"] < 0.8 * error["base_rate"]


def test_chances_without_other_folds(spark, sf_tiny):
    rows = PassengerChain(spark, sf_tiny).features().where("PassengerId % 5 = 1 AND Survived IS NOT NULL")
    assert {(row.base_rate, row.probability) for row in model.cross_fitted(rows).collect()} == {(None, None)}


def test_keys_of_a_manifest_do_not_gather_on_the_driver(spark, sf_tiny):
    rows = model.manifest_features(spark, sf_tiny, "passengers_labelled")
    assert rows.count() > 0
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
