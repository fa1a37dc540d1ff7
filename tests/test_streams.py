"""Passenger streams fed in several runs, in an order that tests the
incremental logic, compared with the batch jobs on the whole tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tabletext.plans import passengers as PP
from tabletext.plans import passenger_sql as PS
from tabletext.sources.tables import read_table
from tabletext.streaming import passengers as SP

from .compare import diff, duckdb_rows, normalise, spark_rows


def _append(spark, source_dir: str, target_dir: str, table: str, keep) -> None:
    rows = read_table(spark, source_dir, table).where(keep)
    rows.repartition(2).write.mode("append").parquet(os.path.join(target_dir, f"{table}.parquet"))


def _key_half(first: bool):
    half = (F.coalesce(F.col("PassengerId"), F.lit(0)) % 2) == 0
    return half if first else ~half


def test_merge_stream_with_labels_before_rows(spark, sf_small):
    data_dir = tempfile.mkdtemp(prefix="tabletext-merge-stream-")
    # Run 1: all labels and the labelled manifest, no unlabelled rows yet.
    _append(spark, sf_small, data_dir, "outcome_labels", F.lit(True))
    _append(spark, sf_small, data_dir, "passengers_labelled", F.lit(True))
    _append(spark, sf_small, data_dir, "passengers_unlabelled", F.lit(False))
    SP.stream_merge_passengers(spark, data_dir, max_files_per_trigger=1).collect()
    # Run 2: half of the unlabelled rows arrive.
    _append(spark, sf_small, data_dir, "passengers_unlabelled", _key_half(True))
    SP.stream_merge_passengers(spark, data_dir, max_files_per_trigger=1).collect()
    # Run 3: the rest arrive.
    _append(spark, sf_small, data_dir, "passengers_unlabelled", _key_half(False))
    merged = SP.stream_merge_passengers(spark, data_dir, max_files_per_trigger=1)
    problem = diff(merged, duckdb_rows(sf_small, PS.MERGE_PASSENGERS_SQL))
    assert problem is None, problem


def test_merge_stream_with_rows_before_labels(spark, sf_small):
    data_dir = tempfile.mkdtemp(prefix="tabletext-merge-stream-")
    _append(spark, sf_small, data_dir, "passengers_unlabelled", F.lit(True))
    _append(spark, sf_small, data_dir, "passengers_labelled", _key_half(True))
    _append(spark, sf_small, data_dir, "outcome_labels", F.lit(False))
    first = SP.stream_merge_passengers(spark, data_dir)
    # Before any label arrives every unlabelled row waits with a null label.
    assert first.where(F.col("Survived").isNotNull()).count() == \
        read_table(spark, sf_small, "passengers_labelled").where(
            _key_half(True) & F.col("Survived").isNotNull()).count()
    _append(spark, sf_small, data_dir, "outcome_labels", _key_half(True))
    _append(spark, sf_small, data_dir, "outcome_labels", _key_half(False))
    _append(spark, sf_small, data_dir, "passengers_labelled", _key_half(False))
    merged = SP.stream_merge_passengers(spark, data_dir, max_files_per_trigger=1)
    problem = diff(merged, duckdb_rows(sf_small, PS.MERGE_PASSENGERS_SQL))
    assert problem is None, problem


def test_upsert_keeps_newest_when_old_versions_arrive_late(spark, sf_small):
    data_dir = tempfile.mkdtemp(prefix="tabletext-upsert-stream-")
    labelled = read_table(spark, sf_small, "passengers_labelled")
    cutoff = labelled.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    newer = F.col("loaded_at") >= F.lit(cutoff)
    for table in ("passengers_labelled", "passengers_unlabelled"):
        _append(spark, sf_small, data_dir, table, newer)
    SP.upsert_passenger_master(spark, data_dir).collect()
    for table in ("passengers_labelled", "passengers_unlabelled"):
        _append(spark, sf_small, data_dir, table, ~newer)
    master = SP.upsert_passenger_master(spark, data_dir, max_files_per_trigger=1)
    problem = diff(master, duckdb_rows(sf_small, PS.UPSERT_PASSENGER_MASTER_SQL))
    assert problem is None, problem


def test_stream_reports_equal_batch_reports_after_several_runs(spark, sf_small):
    data_dir = tempfile.mkdtemp(prefix="tabletext-report-stream-")
    for table in ("passengers_labelled", "passengers_unlabelled", "outcome_labels"):
        _append(spark, sf_small, data_dir, table, _key_half(True))
    SP.stream_passenger_reports(spark, data_dir).collect()
    for table in ("passengers_labelled", "passengers_unlabelled", "outcome_labels"):
        _append(spark, sf_small, data_dir, table, _key_half(False))
    streamed = SP.stream_passenger_reports(spark, data_dir)
    batch = PP.passenger_reports(spark, sf_small)
    assert normalise(spark_rows(streamed)) == normalise(spark_rows(batch))


def test_streams_over_empty_folders_return_empty_results(spark):
    data_dir = tempfile.mkdtemp(prefix="tabletext-empty-stream-")
    assert SP.stream_passenger_reports(spark, data_dir).count() == 0
    assert SP.stream_merge_passengers(spark, data_dir).count() == 0


def test_reports_after_corrections_ties_and_late_labels(spark, sf_tiny):
    data_dir = tempfile.mkdtemp(prefix="tabletext-report-stream-")
    labelled = read_table(spark, sf_tiny, "passengers_labelled")
    waiting = read_table(spark, sf_tiny, "passengers_unlabelled")
    # Made-up corrections: rows as new as the first ones, which differ in values that
    # are filled where missing, older rows, and rows without a key.
    tied = labelled.withColumns({"Age": F.when(F.col("PassengerId") % 2 == 0, "61"), "Embarked": F.lit(None).cast("string")})
    older = labelled.withColumns({"loaded_at": F.col("loaded_at") - F.expr("INTERVAL 1 DAY"), "Sex": F.lit("male")})
    keyless = labelled.limit(20).withColumn("PassengerId", F.lit(None).cast("long"))
    labels = read_table(spark, sf_tiny, "outcome_labels")
    runs = [{"passengers_labelled": labelled, "passengers_unlabelled": waiting, "outcome_labels": labels.limit(0)},
            {"passengers_labelled": tied.union(older).union(keyless), "outcome_labels": labels},
            {"passengers_unlabelled": waiting.withColumn("Fare", F.lit("9")),
             "outcome_labels": labels.withColumn("Survived", F.lit("0"))}]
    for run in runs:
        for table, rows in run.items():
            rows.coalesce(1).write.mode("append").parquet(os.path.join(data_dir, f"{table}.parquet"))
        streamed = SP.stream_passenger_reports(spark, data_dir)
        batch = PP.passenger_report_table(PP.PassengerChain(spark, data_dir).features())
        assert normalise(spark_rows(streamed)) == normalise(spark_rows(batch))
    merged = SP.stream_merge_passengers(spark, data_dir, max_files_per_trigger=1)
    assert normalise(spark_rows(merged)) == normalise(spark_rows(PP.merge_passengers(spark, data_dir)))
