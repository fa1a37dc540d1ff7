"""Hand-made rows for the cleaning, feature, report and tokenizer rules.

Every name, ticket, label and text line below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tabletext.functions.features import bucket, cabin_deck, extract_title
from tabletext.functions.text import ascii_words, is_blank, unicode_words
from tabletext.functions.values import fixed_decimals, null_if_spelled, parse_number
from tabletext.operators.arrival import late_rows
from tabletext.operators.clean import (fit_fill_values, keep_first_per_key, latest_first,
                                       normalize_nulls)
from tabletext.operators.frequency import most_frequent, top_k, top_k_per_group
from tabletext.operators.quantiles import lower_quantiles, value_histogram
from tabletext.operators.reports import chart_series, outcome_stats, report_table
from tabletext.operators.words import (explode_words, histogram_stats,
                                       occurrence_length_histogram)


def test_null_spellings_trim_spaces_only(spark):
    df = spark.createDataFrame([(v,) for v in [" null ", "None", "", "Null", "N/A", " x ",
                                               "\tnull", "nan", "NaN ", None]], "v string")
    got = [r[0] for r in df.select(null_if_spelled(F.col("v"))).collect()]
    assert got == [None, None, None, "Null", "N/A", " x ", "\tnull", None, None, None]


def test_lenient_and_strict_parsing(spark):
    df = spark.createDataFrame([("22.0",), (" 7 ",), ("\t3",), ("N/A",), ("NAN",)], "v string")
    ints = [r[0] for r in df.select(parse_number(F.col("v"), "int")).collect()]
    doubles = [r[0] for r in df.select(parse_number(F.col("v"), "double")).collect()]
    assert ints == [None, 7, 3, None, None]
    assert doubles == [22.0, 7.0, 3.0, None, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("22.0",)], "v string").select(
            parse_number(F.col("v"), "int", strict=True)).collect()


def test_lower_median_is_observed(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    hist = value_histogram(df, ["v"])
    row = lower_quantiles(hist, {"m": 0.5, "q1": 0.25, "top": 1.0}, by=["column_name"]).first()
    assert (row["n"], row["m"], row["q1"], row["top"]) == (4, 2.0, 1.0, 4.0)


@pytest.mark.parametrize("buckets", [1, 3, 256])
def test_bucketed_quantiles_match_brute_force(spark, buckets):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 40)))
            for _ in range(500)] + [("hot", 5.0)] * 300 + [("hot", float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v double")
    hist = df.groupBy("g", F.col("v").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    probs = {"q1": 0.25, "m": 0.5, "q3": 0.75, "tiny": 0.001}
    got = {r["g"]: r for r in lower_quantiles(hist, probs, by=["g"], buckets=buckets).collect()}
    for group in {g for g, _ in rows}:
        values = sorted(v for g, v in rows if g == group)
        n = len(values)
        for name, q in probs.items():
            k = max(1, math.ceil(q * n))
            assert got[group][name] == values[k - 1], (group, name)


def test_quantiles_of_many_distinct_values_in_several_passes(spark, monkeypatch):
    from tabletext.operators import quantiles

    monkeypatch.setattr(quantiles, "BUCKET_VALUES", 40)
    monkeypatch.setattr(quantiles, "RANGES", 16)
    hist = spark.range(20_000).select(F.expr("IF(id % 10 = 0, NULL, 'large')").alias("g"), ((F.col("id") * 7919) % 20_011 / 8).alias("value"),
                                      (1 + F.col("id") % 5).alias("count"))
    rows = hist.collect()
    got = {r["g"]: r for r in lower_quantiles(hist, {"q1": 0.25, "m": 0.5, "top": 1.0}, by=["g"]).collect()}
    assert set(got) == {None, "large"}
    for group, row in got.items():
        values = sorted(r["value"] for r in rows if r["g"] == group for _ in range(r["count"]))
        assert row["n"] == len(values)
        assert [row[c] for c in ("q1", "m", "top")] == [values[math.ceil(q * len(values)) - 1] for q in (0.25, 0.5, 1.0)]


def test_fill_values_and_fallbacks(spark):
    df = spark.createDataFrame(
        [(1.0, None, "b"), (2.0, None, "b"), (3.0, None, "a"), (4.0, None, "a"),
         (None, None, None), (None, None, None), (None, None, None)],
        "age double, fare double, cabin string")
    fills = fit_fill_values(df, ["age", "fare"], ["cabin"], median_fallback=0.0,
                            mode_fallback="Unknown")
    assert fills == {"age": 2.0, "fare": 0.0, "cabin": "a"}
    empty = spark.createDataFrame([(None,)], "cabin string")
    assert fit_fill_values(empty, [], ["cabin"])["cabin"] == "Unknown"


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,), (None,), (None,)],
                               "v string")
    row = most_frequent(value_histogram(df, ["v"], "string"), by=["column_name"]).first()
    assert (row["mode_value"], row["mode_count"], row["non_null"]) == ("a", 2, 4)


def test_latest_row_per_key_independent_of_partitioning(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    t1 = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(1, "1", "old", t0), (1, "0", "new", t1), (1, None, "tie", t1),
            (None, "1", "n1", t0), (None, "1", "n2", t0), (2, "1", "z", t0), (2, "1", "a", t0)]
    df = spark.createDataFrame(rows, "k long, label string, note string, ts timestamp")
    expected = {1: (None, "tie"), None: ("1", "n1"), 2: ("1", "a")}
    for parts in (1, 3, 7):
        got = keep_first_per_key(df.repartition(parts), ["k"], [latest_first(F.col("ts"))])
        assert {r["k"]: (r["label"], r["note"]) for r in got.collect()} == expected


def test_buckets_titles_and_decks(spark):
    ages = spark.createDataFrame([(12.9,), (13.0,), (18.0,), (60.0,), (None,)], "a double")
    labels = [r[0] for r in ages.select(bucket(F.col("a"), [13.0, 18.0, 60.0],
                                               ["Child", "Teen", "Adult", "Senior"])).collect()]
    assert labels == ["Child", "Teen", "Adult", "Senior", "Senior"]
    fares = spark.createDataFrame([(0.0,), (10.0,), (50.0,), (None,)], "f double")
    labels = [r[0] for r in fares.select(bucket(F.col("f"), [10.0, 50.0],
                                                ["Low", "Medium", "High"])).collect()]
    assert labels == ["Low", "Medium", "High", "High"]
    names = spark.createDataFrame([("Doe, the Countess. Ann",), ("Untitled",), (None,),
                                   ("Roe,   Mr. Al",)], "n string")
    assert [r[0] for r in names.select(extract_title(F.col("n"))).collect()] == \
        ["the Countess", "", None, "Mr"]
    cabins = spark.createDataFrame([("C12 C14",), ("Unknown",), (None,), ("F G63",)], "c string")
    assert [r[0] for r in cabins.select(cabin_deck(F.col("c"))).collect()] == \
        ["C", "Unknown", "Unknown", "F"]


def test_report_denominators_and_rounding(spark):
    df = spark.createDataFrame([("g", 1, 1.005, 1.0), ("g", 0, 1.005, 1.0),
                                ("g", None, 1.005, 1.0)],
                               "k string, Survived int, Age double, Fare double")
    row = outcome_stats(df, ["k"]).first()
    assert (row["total_passengers"], row["survived_count"], row["survival_rate_percent"],
            row["avg_age"]) == (3, 1, 50.0, 1.01)
    overall = outcome_stats(df, []).first()
    assert overall["total_passengers"] == 3


def test_report_table_keeps_null_groups_apart_from_rollups(spark):
    df = spark.createDataFrame([("m", 1, 1, 10.0, 5.0), (None, 1, 0, 20.0, 5.0),
                                ("f", None, 1, 30.0, 5.0)],
                               "Sex string, Pclass int, Survived int, Age double, Fare double")
    long_table = report_table(df, {"by_sex": ["Sex"], "by_class": ["Pclass"]},
                              {"fare_by_class": "Pclass"})
    rows = {(r["report"], r["group_value"]): r for r in long_table.collect()}
    assert set(rows) == {("by_sex", "m"), ("by_sex", None), ("by_sex", "f"),
                         ("by_class", "1"), ("by_class", None),
                         ("fare_by_class", "1"), ("fare_by_class", None)}
    assert rows[("fare_by_class", "1")]["survived_count"] is None
    assert rows[("by_class", "1")]["survived_count"] == 1
    assert sum(r["total_passengers"] for k, r in rows.items() if k[0] == "by_sex") == 3


def test_chart_positions_follow_typed_order(spark):
    reports = spark.createDataFrame(
        [("sizes", "10", 4, None, None, None, None), ("sizes", "9", 3, None, None, None, None),
         ("sizes", None, 2, None, None, None, None), ("sexes", "m", 1, 1, None, None, None)],
        "report string, group_value string, total_passengers long, survived_count long, "
        "survival_rate_percent double, avg_age double, avg_fare double")
    charts = chart_series(reports, {"size_chart": ("sizes", "total_passengers"),
                                    "sex_chart": ("sexes", "survival_rate_percent")},
                          numeric_reports=["sizes"])
    got = sorted((r["chart"], r["position"], r["label"], r["value"], r["value_label"])
                 for r in charts.collect())
    assert got == [("sex_chart", 1, "m", 0.0, "0.00"),
                   ("size_chart", 1, "None", 2.0, "2.00"),
                   ("size_chart", 2, "9", 3.0, "3.00"),
                   ("size_chart", 3, "10", 4.0, "4.00")]


def test_fixed_decimals_half_up(spark):
    df = spark.createDataFrame([(0.125,), (2.5,), (None,)], "v double")
    assert [r[0] for r in df.select(fixed_decimals(F.col("v"))).collect()] == \
        ["0.13", "2.50", None]
    assert df.select(fixed_decimals(F.col("v"), 1, null_text="null")).collect()[2][0] == "null"


def test_tokenizers(spark):
    df = spark.createDataFrame([("It's well-known_x 42 café",), ("",), ("x² ½ ﬁne ＡＢ",)],
                               "t string")
    ascii_ = [r[0] for r in df.select(ascii_words(F.col("t"))).collect()]
    uni = [r[0] for r in df.select(unicode_words(F.col("t"))).collect()]
    assert ascii_[0] == ["it", "s", "well", "known", "x", "caf"]
    assert uni[0] == ["its", "wellknown_x", "42", "café"]
    assert ascii_[1] == [] and uni[1] == []
    assert uni[2] == ["x²", "½", "ﬁne", "ａｂ"]


def test_blank_lines(spark):
    df = spark.createDataFrame([(" \t",), ("　",), ("",), (" a ",)], "t string")
    assert [r[0] for r in df.select(is_blank(F.col("t"))).collect()] == [True, True, False,
                                                                         False]


def test_small_inputs_give_null_statistics(spark):
    one = spark.createDataFrame([("word",)], "t string")
    stats = histogram_stats(occurrence_length_histogram(explode_words(one, "t", "ascii"))).first()
    assert (stats["words"], stats["word_mean"], stats["word_standard_deviation"],
            stats["word_median"]) == (1, 4.0, None, 4)
    none = spark.createDataFrame([("42 !",)], "t string")
    stats = histogram_stats(occurrence_length_histogram(explode_words(none, "t", "ascii"))).first()
    assert (stats["words"], stats["word_mean"], stats["word_median"]) == (0, None, None)


def test_top_k_ranks_and_ties(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 5)], "word string, count long")
    assert [(r["rank"], r["word"]) for r in top_k(counts, 3).collect()] == \
        [(1, "d"), (2, "a"), (3, "b")]
    grouped = spark.createDataFrame([("f", "x", 2), ("f", "y", 2), ("f", "z", 1), ("g", "x", 1)],
                                    "file string, word string, count long")
    got = sorted((r["file"], r["rank"], r["word"]) for r in
                 top_k_per_group(grouped, ["file"], 2).collect())
    assert got == [("f", 1, "x"), ("f", 2, "y"), ("g", 1, "x")]


@pytest.mark.parametrize("block_size,fanout", [(1, 2), (3, 4), (7, 1024), (1 << 20, 1024)])
def test_late_rows_match_brute_force(spark, block_size, fanout):
    rng = random.Random(5)
    base = dt.datetime(2026, 3, 1)
    rows, ids = [], rng.sample(range(1, 400), 120)
    for i in sorted(ids):
        rows.append((i, f"f{i % 3}", base + dt.timedelta(seconds=rng.randint(0, 5 * 3600))))
    df = spark.createDataFrame(rows, "line_id long, file_name string, written_at timestamp")
    got = {r["line_id"]: r["lag_seconds"] for r in
           late_rows(df, "line_id", "written_at", 3600, block_size=block_size, fanout=fanout,
                     keep=["file_name"]).collect()}
    expected, running = {}, None
    for line_id, _, ts in rows:
        if running is not None and (running - ts).total_seconds() > 3600:
            expected[line_id] = int((running - ts).total_seconds())
        running = ts if running is None else max(running, ts)
    assert got == expected


def test_normalize_nulls_leaves_other_types(spark):
    df = spark.createDataFrame([(1, " none ")], "k long, v string")
    assert normalize_nulls(df).first() == (1, None)


def test_small_operators(spark):
    from tabletext.functions.text import drop_empty, word_length
    from tabletext.operators.clean import impute_median, impute_mode
    from tabletext.operators.combine import filter_not_null
    from tabletext.operators.frequency import preview_rows, sort_by_key
    df = spark.createDataFrame([(3, None, "b"), (None, 4.0, None), (1, 2.0, "b"), (2, None, "a")],
                               "k int, x double, c string")
    assert [r["k"] for r in sort_by_key(df, ["k"]).collect()] == [None, 1, 2, 3]
    assert [r["k"] for r in preview_rows(df, 2, key=["k"]).collect()] == [None, 1]
    assert filter_not_null(df, "x").count() == 2
    assert sorted(r["x"] for r in impute_median(df, ["x"]).collect()) == [2.0, 2.0, 2.0, 4.0]
    assert sorted(r["c"] for r in impute_mode(df, ["c"]).collect()) == ["a", "b", "b", "b"]
    words = spark.createDataFrame([(["ab", "", "x²"],)], "w array<string>")
    assert words.select(drop_empty(F.col("w"))).first()[0] == ["ab", "x²"]
    assert words.select(F.transform("w", word_length)).first()[0] == [2, 0, 2]


def test_validation_reasons_are_sorted_and_consistent_with_parsing(spark):
    from tabletext.operators.profile import validation_reasons
    # Made-up manifest rows: junk numbers, a NaN spelling that is no missing spelling.
    df = spark.createDataFrame([(None, "2.0", "N/A", " null "), (5, "1", "NAN", "3"),
                                (6, " 1 ", "4.5", None)],
                               "PassengerId long, Parch string, Fare string, SibSp string")
    got = [r["reasons"] for r in validation_reasons(
        df, "PassengerId", {"Parch": "int", "Fare": "double", "SibSp": "int"}).collect()]
    assert got == [["bad_Fare", "bad_Parch", "null_key"], ["bad_Fare"], []]


def test_command_line_lists_every_job():
    from tabletext.cli import jobs
    names = set(jobs())
    assert {"passenger_end_to_end", "text_top_words", "stream_text_word_count",
            "predict_missing_outcomes", "late_text_lines"} <= names
    assert "write_output" not in names and "merge_manifests" not in names


def test_hour_windows_are_utc_hours_in_any_session_zone(spark):
    from tabletext.streaming.text import hour_start
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone half an hour off UTC: local truncation would land on :30.
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT TIMESTAMP '2026-03-01 10:45:12.5+00:00' AS written_at")
        got = df.select(F.unix_micros(hour_start("written_at")).alias("u")).first()["u"]
        expected = int(dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc).timestamp()) * 10**6
        assert got == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_command_line_runs_a_job_and_writes_its_result(spark, sf_tiny, tmp_path):
    from tabletext.cli import main
    out = str(tmp_path / "survival_by_sex")
    assert main(["survival_by_sex", sf_tiny, "--show", "0", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[0] == "Sex" and written.count() > 0


def test_model_inputs_rate_every_value_and_unseen_ones(spark):
    from tabletext.plans.model import CATEGORY_FEATURES, NUMERIC_FEATURES, PRIOR_ROWS, model_inputs, value_rates
    # Made-up passengers: one common title, rare ones and a missing one.
    rows = [(i, int(i == 8), "Mr" if i < 6 else f"Rare{i}") for i in range(9)] + [(9, 0, None)]
    df = spark.createDataFrame(rows, "PassengerId long, Survived int, Title string")
    for name in set(NUMERIC_FEATURES + CATEGORY_FEATURES) - {"Title"}:
        df = df.withColumn(name, F.lit(None).cast("string"))
    seen = df.where("PassengerId != 7")
    inputs = model_inputs(df, {"Title": value_rates(seen, "Title", 0.1)}, 0.1).orderBy("PassengerId").collect()

    def rate(outcomes, count):
        return pytest.approx((outcomes + 0.1 * PRIOR_ROWS) / (count + PRIOR_ROWS))

    got = [r["Title_rate"] for r in inputs]
    assert got == [rate(0, 6)] * 6 + [rate(0, 1), pytest.approx(0.1), rate(1, 1), rate(0, 1)]
    assert inputs[0]["Age"] == -1.0
