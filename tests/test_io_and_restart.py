"""CSV fidelity, resumable stages and restartable streams."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabletext.plans import passengers as PP
from tabletext.plans import words as PW
from tabletext.sources.csv import read_csv, write_csv
from tabletext.sources.tables import TEXT_LINES, read_table
from tabletext.streaming import text as ST
from tabletext.streaming.batches import KeyedTable

from .compare import diff, frame_rows, normalise, spark_rows


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"tabletext-{prefix}-")


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up rows with the characters CSV gets wrong: quotes, commas,
    # newlines, edge spaces, non-ASCII letters and nulls.
    rows = [(1, 'Roe, Mr. Al "X, Y"', " padded ", 1.5,
             dt.datetime(2026, 3, 1, 1, 2, 3, 456789)),
            (2, "line one\nline two", "tab\tinside", None, dt.datetime(2026, 3, 2)),
            (3, "Ünïcødé, ß ñ ø", None, 0.42, None),
            (None, "", "\\back\\slash", -0.0, dt.datetime(2026, 3, 31, 23, 59, 59, 1))]
    df = spark.createDataFrame(rows, "id long, name string, note string, x double, ts timestamp")
    path = os.path.join(_fresh("csv"), "out")
    write_csv(df, path, single_file=True)
    assert len(glob.glob(os.path.join(path, "part-*.csv"))) == 1
    back = read_csv(spark, path, schema=df.schema)
    # The reader cannot tell an empty string from null; every other value survives.
    expected = [tuple(None if v == "" else v for v in row) for row in df.collect()]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_cleaned_export_reads_back_unchanged(spark, sf_small):
    from tabletext.plans.quality import export_cleaned_passengers_csv
    exported = export_cleaned_passengers_csv(spark, sf_small)
    cleaned = PP.PassengerChain(spark, sf_small).cleaned()
    assert normalise(spark_rows(exported)) == normalise(spark_rows(cleaned))


def test_one_exported_file_is_read_back_in_parallel(spark, sf_tiny):
    from tabletext.plans.quality import export_cleaned_passengers_csv
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        exported = export_cleaned_passengers_csv(spark, sf_tiny)
        assert len(exported.inputFiles()) == 1 and exported.rdd.getNumPartitions() > 1
        assert normalise(spark_rows(exported)) == normalise(spark_rows(PP.PassengerChain(spark, sf_tiny).cleaned()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_export_keeps_line_breaks_in_values(spark, sf_tiny, tmp_path):
    from tabletext.plans.quality import export_cleaned_passengers_csv
    for name in PP.PASSENGER_TABLES:
        table = read_table(spark, sf_tiny, name)
        if "Name" in table.columns:  # made-up line breaks
            table = table.withColumn("Name", F.when(F.col("PassengerId") % 7 == 0, F.concat("Name", F.lit('\n"x",\r\ny')))
                                     .otherwise(F.col("Name")))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    exported = export_cleaned_passengers_csv(spark, str(tmp_path))
    assert exported.where(F.col("Name").contains("\n")).count() > 0
    assert normalise(spark_rows(exported)) == normalise(spark_rows(PP.PassengerChain(spark, str(tmp_path)).cleaned()))


def test_partial_stage_is_rebuilt_and_complete_one_reused(spark, sf_tiny):
    folder = _fresh("chain")
    uninterrupted = PP.PassengerChain(spark, sf_tiny, folder=_fresh("chain-ref")).features()
    expected = normalise(spark_rows(uninterrupted))

    chain = PP.PassengerChain(spark, sf_tiny, folder=folder)
    chain.merged()
    merged_path = chain.store.path("merged")
    merged_files = sorted(glob.glob(os.path.join(merged_path, "part-*")))
    stamp = [os.path.getmtime(p) for p in merged_files]
    # A stop during the cleaned write leaves data files but no commit marker.
    partial = os.path.join(chain.store.base("cleaned"), "99990101T000000000000-partial")
    spark.range(3).write.parquet(os.path.join(folder, "scratch"))
    os.makedirs(partial)
    for part in glob.glob(os.path.join(folder, "scratch", "part-*")):
        os.link(part, os.path.join(partial, os.path.basename(part)))

    resumed = PP.PassengerChain(spark, sf_tiny, folder=folder)
    assert resumed.store.is_complete("merged")
    assert not resumed.store.is_complete("cleaned")
    assert normalise(spark_rows(resumed.features())) == expected
    # The complete stage was reused as it was and the partial copy left alone.
    assert resumed.store.path("merged") == merged_path
    assert [os.path.getmtime(p) for p in merged_files] == stamp
    assert os.path.isdir(partial) and resumed.store.path("cleaned") != partial


def _split_lines(spark, source_dir: str, target_dir: str, parts: int, keep) -> None:
    lines = read_table(spark, source_dir, "text_lines").where(keep)
    lines.repartition(parts).write.mode("append").parquet(
        os.path.join(target_dir, "text_lines.parquet"))


def test_stream_restart_neither_loses_nor_double_counts(spark, sf_small):
    data_dir = _fresh("stream-data")
    _split_lines(spark, sf_small, data_dir, 3, F.col("line_id") % 2 == 0)
    first = ST.stream_text_word_count(spark, data_dir, max_files_per_trigger=1)
    first.collect()
    # More files arrive after the stop; the restarted query picks them up.
    _split_lines(spark, sf_small, data_dir, 2, F.col("line_id") % 2 == 1)
    again = ST.stream_text_word_count(spark, data_dir, max_files_per_trigger=1)
    batch = PW.word_counts(PW.explode_words(read_table(spark, sf_small, "text_lines"), "line",
                                            "ascii"))
    assert normalise(spark_rows(again)) == normalise(spark_rows(batch))
    # Running once more with nothing new changes nothing.
    assert normalise(spark_rows(ST.stream_text_word_count(spark, data_dir))) == \
        normalise(spark_rows(batch))


def test_stream_file_stats_match_batch_over_many_batches(spark, sf_small):
    data_dir = _fresh("stream-stats")
    _split_lines(spark, sf_small, data_dir, 4, F.lit(True))
    streamed = ST.stream_file_length_stats(spark, data_dir, max_files_per_trigger=1)
    batch = PW.text_word_stats_by_file(spark, sf_small).drop("word_median")
    assert normalise(spark_rows(streamed)) == normalise(spark_rows(batch))


def test_text_lines_schema_is_declared(spark, sf_small):
    assert read_table(spark, sf_small, "text_lines").schema == TEXT_LINES


def test_diff_helper_reports_mismatch(spark):
    import pandas as pd
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    assert diff(df, pd.DataFrame({"k": [1], "v": ["a"]})) is None
    assert diff(df, pd.DataFrame({"k": [2], "v": ["a"]})) is not None
    assert frame_rows(pd.DataFrame({"k": [None]})) == [(None,)]


def test_row_counts_observed_in_one_run_match_sql(spark, sf_small):
    from tabletext.plans import passenger_sql as PS

    from .compare import duckdb_rows
    chain = PP.PassengerChain(spark, sf_small, folder=_fresh("counts"))
    problem = diff(chain.row_counts(), duckdb_rows(sf_small, PS.STAGE_ROW_COUNTS_SQL))
    assert problem is None, problem


def test_batch_stopped_after_its_write_is_not_counted_twice(spark, sf_small, monkeypatch):
    data_dir = _fresh("stream-stopped")
    _split_lines(spark, sf_small, data_dir, 3, F.lit(True))
    update = KeyedTable.update

    def stop_after_second(self, changes, batch_id, combine):
        touched = update(self, changes, batch_id, combine)
        if batch_id == 1:
            raise RuntimeError("stopped before the batch was committed")
        return touched

    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "update", stop_after_second)
        with pytest.raises(Exception, match="stopped before"):
            ST.stream_text_word_count(spark, data_dir, max_files_per_trigger=1)
    again = ST.stream_text_word_count(spark, data_dir, max_files_per_trigger=1)
    assert normalise(spark_rows(again)) == normalise(spark_rows(PW.text_word_count_ascii(spark, sf_small)))


def test_stream_starts_over_when_a_file_it_read_is_rewritten(spark):
    # Made-up lines; the second write replaces the first under the same file name.
    data_dir = _fresh("stream-rewritten")
    for lines in (["one two"], ["two three", "three four"]):
        table = pa.table({"line_id": range(len(lines)), "line": lines})
        pq.write_table(table, os.path.join(data_dir, "text_lines.parquet"))
        counts = dict(map(tuple, ST.stream_text_word_count(spark, data_dir).collect()))
    assert counts == {"two": 1, "three": 2, "four": 1}


def test_small_batch_leaves_other_buckets_alone(spark):
    table = KeyedTable(spark, _fresh("keyed"), "k long, n long", ["k"])

    def add(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    table.update(spark.range(500).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n")), 0, add)
    before = {name.rsplit("/", 1)[0] for name in table.read().inputFiles()}
    one = spark.createDataFrame([(7, 5), (None, 2)], "k long, n long")
    touched = table.update(one, 1, add)
    after = {name.rsplit("/", 1)[0] for name in table.read().inputFiles()}
    assert len(after - before) == len(touched) <= 2 and len(before & after) == len(before) - len(touched)
    assert {r.k: r.n for r in table.read().where("k IS NULL OR k IN (7, 8)").collect()} == {7: 6, 8: 1, None: 2}
    # Running the same batch again starts from the state before it.
    table.update(one, 1, add)
    assert table.read().agg(F.sum("n")).first()[0] == 507
