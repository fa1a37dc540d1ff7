"""Incremental passenger jobs over manifests and labels read as streams.

The three passenger tables are read as one union stream with a ``kind``
tag, so one checkpoint tracks all of them and a label may arrive before or
after its manifest row. A batch that runs again changes nothing (see
:mod:`tabletext.streaming.batches`).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext import presets as P
from tabletext.operators.clean import keep_first_per_key, latest_first
from tabletext.operators.combine import attach_labels
from tabletext.operators.profile import validation_reasons
from tabletext.sources.literals import literal_rows
from tabletext.sources.stages import latest_complete, read_latest, sorted_output, write_fresh
from tabletext.sources.tables import SCHEMAS, read_table_stream, table_path
from tabletext.streaming.batches import (KeyedTable, append_batch, read_appended, run_available,
                                         stream_folder)
from tabletext.streaming.running_reports import RunningReports

log = logging.getLogger("tabletext")

_KINDS = {"passengers_labelled": "labelled", "passengers_unlabelled": "unlabelled",
          "outcome_labels": "label"}


def _folder(spark: SparkSession, data_dir: str, job: str) -> str:
    return stream_folder(spark, data_dir, job, [table_path(data_dir, t) for t in _KINDS])


def _tagged(df: DataFrame, table: str) -> DataFrame:
    """One stream's rows in the common shape ``kind`` + manifest columns."""
    present = set(df.columns)
    return df.select(F.lit(_KINDS[table]).alias("kind"),
                     *[(F.col(c) if c in present else F.lit(None).cast(
                         SCHEMAS["passengers_labelled"][c].dataType)).alias(c)
                       for c in P.MANIFEST_COLUMNS])


def passenger_stream(spark: SparkSession, data_dir: str, tables: list[str],
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Union stream of the named passenger tables with a ``kind`` column."""
    streams = [_tagged(read_table_stream(spark, data_dir, t, max_files_per_trigger), t)
               for t in tables]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


MANIFEST_SCHEMA = SCHEMAS["passengers_labelled"]
REPORT_SCHEMA = ("report string, group_value string, total_passengers bigint, "
                 "survived_count bigint, survival_rate_percent double, avg_age double, "
                 "avg_fare double")


def _ddl() -> str:
    """The manifest columns as a DDL column list."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MANIFEST_SCHEMA.fields)


def stream_validate_passengers(spark: SparkSession, data_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine manifest rows with a null key or unparseable numbers as
    they arrive; passing rows go on unchanged to a ``passed`` table."""
    folder = _folder(spark, data_dir, "validate_passengers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validation_reasons(batch.withColumnRenamed("kind", "source"), P.KEY, P.NUMERIC_TYPES)
        append_batch(checked.where(F.size("reasons") > 0), f"{folder}/quarantine", batch_id)
        append_batch(checked.where(F.size("reasons") == 0).drop("reasons"), f"{folder}/passed", batch_id)

    stream = passenger_stream(spark, data_dir, ["passengers_labelled", "passengers_unlabelled"],
                              max_files_per_trigger)
    run_available(stream, f"{folder}/checkpoint", handle)
    schema = "source string, " + _ddl() + ", reasons array<string>"
    return read_appended(spark, f"{folder}/quarantine", schema).select(
        "source", P.KEY, P.LOADED_AT, "reasons")


def _latest_version(rows: DataFrame) -> DataFrame:
    return keep_first_per_key(rows, [P.KEY], [latest_first(F.col(P.LOADED_AT))])


def upsert_passenger_master(spark: SparkSession, data_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """One current raw row per passenger key from streamed manifests.

    Each batch is reduced to its newest version per key and upserted into the
    master table, where the greatest ``loaded_at`` wins (ties to the smallest
    other columns), so an old version arriving late never replaces a newer one.
    """
    folder = _folder(spark, data_dir, "passenger_master")
    master = KeyedTable(spark, f"{folder}/master", _ddl() + ", source string", [P.KEY])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.col(P.KEY).isNotNull()).withColumnRenamed("kind", "source")
                     .select(*P.MANIFEST_COLUMNS, "source"))
        master.update(_latest_version(rows), batch_id, _latest_version)

    stream = passenger_stream(spark, data_dir, ["passengers_labelled", "passengers_unlabelled"],
                              max_files_per_trigger)
    run_available(stream, f"{folder}/checkpoint", handle)
    return master.read()


class _MergedRows:
    """The merged manifest as batches of rows; none is ever written again.

    A labelled row, or an unlabelled one with its label, is final and is
    appended once. Unlabelled rows and labels are kept as received, so that each
    finds the other whichever comes first, and a passenger's further labels
    too. What has no label yet is the small rest of the two.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.changes, self.unlabelled, self.labels = (f"{folder}/{t}" for t in ("changes", "unlabelled", "labels"))

    def _waiting(self, **batches: int) -> DataFrame:
        return read_appended(self.spark, self.unlabelled, _ddl(), **batches)

    def _labels(self, **batches: int) -> DataFrame:
        return read_appended(self.spark, self.labels, f"{P.KEY} bigint, {P.LABEL} string", **batches)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append what ``batch`` changes, and return it: rows with ``count`` 1, or
        -1 for rows ``waiting`` for a label until now."""
        append_batch(batch.where("kind = 'unlabelled'").drop("kind"), self.unlabelled, batch_id)
        append_batch(batch.where("kind = 'label'").select(P.KEY, P.LABEL), self.labels, batch_id)
        this = {"since": batch_id, "before": batch_id + 1}
        known, given = self._labels(before=batch_id), self._labels(**this)
        earlier = self._waiting(before=batch_id)
        found = known.unionByName(given).withColumn("found", F.lit(True))
        new = attach_labels(self._waiting(**this).drop(P.LABEL), found, P.KEY)
        first_labels = given.join(known, P.KEY, "left_anti").select(P.KEY).distinct()

        def change(rows: DataFrame, count: int, waiting: Column = F.lit(False)) -> DataFrame:
            return rows.select(*P.MANIFEST_COLUMNS, waiting.alias("waiting"), F.lit(count).cast("long").alias("count"))

        append_batch(change(batch.where("kind = 'labelled'"), 1)
                     .unionByName(change(new, 1, F.col("found").isNull()))
                     .unionByName(change(earlier.drop(P.LABEL).join(given, P.KEY), 1))
                     .unionByName(change(earlier.join(first_labels, P.KEY, "left_semi"), -1, F.lit(True))),
                     self.changes, batch_id)
        return self._changes(**this)

    def _changes(self, **batches: int) -> DataFrame:
        return read_appended(self.spark, self.changes, _ddl() + ", waiting boolean, count bigint", **batches)

    def read(self) -> DataFrame:
        """All merged rows, those without a label included."""
        waiting = self._waiting().join(self._labels(), P.KEY, "left_anti")
        return self._changes().where("NOT waiting").drop("waiting", "count").unionByName(waiting.select(*P.MANIFEST_COLUMNS))


def stream_merge_passengers(spark: SparkSession, data_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The merged manifest maintained from streamed manifests and labels.

    A label may come before or after its row; until it does, the row stands in
    the result with a null label. A batch appends rows and rewrites none.
    """
    folder = _folder(spark, data_dir, "merge_passengers")
    merged = _MergedRows(spark, folder)
    run_available(passenger_stream(spark, data_dir, list(_KINDS), max_files_per_trigger),
                  f"{folder}/checkpoint", merged.add)
    return merged.read()


def stream_passenger_reports(spark: SparkSession, data_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The seven reports kept current while passenger rows stream in.

    A batch adds its rows to the counts of :class:`RunningReports` and rewrites
    the seven report tables from them. Of earlier rows, it looks up the newest
    ones of the passengers that it brings itself.
    """
    folder = _folder(spark, data_dir, "passenger_reports")
    merged, running = _MergedRows(spark, folder), RunningReports(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        running.add(merged.add(batch, batch_id), batch_id)
        reports = spark.read.parquet(write_fresh(running.reports(batch_id).coalesce(1), f"{folder}/reports"))
        for name in P.REPORT_NAMES:
            write_fresh(sorted_output(reports.where(F.col("report") == name), ["group_value"], small=True),
                        f"{folder}/report_tables/{name}")

    stream = passenger_stream(spark, data_dir, list(_KINDS), max_files_per_trigger)
    run_available(stream, f"{folder}/checkpoint", handle)
    if latest_complete(spark, f"{folder}/reports") is None:
        # Nothing has arrived yet: the reports of no passengers are empty.
        return literal_rows(spark, [], REPORT_SCHEMA)
    return read_latest(spark, f"{folder}/reports")
