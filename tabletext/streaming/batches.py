"""Exactly-once micro-batches and the tables that they keep current.

Every job here runs a file-source stream through ``foreachBatch``. The
source's offsets live in the checkpoint folder, so a stopped and restarted
query neither skips nor re-reads files, and a batch that failed runs again
with the same id and the same files.

Two kinds of tables take a batch's output. Appended rows go to a fresh folder
under ``batch_id=<n>``, of which readers take the newest complete copy. A
:class:`KeyedTable` holds current rows per key: a batch rewrites only the key
buckets it touches, starting from the state before that batch. Running a batch
again therefore counts nothing twice, and nothing an earlier run wrote is
removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.sources.literals import literal_rows
from tabletext.sources.stages import (child_folders, file_listing, fresh_folder, latest_complete,
                                      run_folder, write_fresh)

_BATCH = "batch_id="
_BUCKET = "key_bucket"
# Version of the layout of stream progress and tables. Progress kept under
# another layout is not resumed, so a change of layout starts streams afresh.
LAYOUT_VERSION = 4


def stream_folder(spark: SparkSession, data_dir: str, job: str, inputs: list[str]) -> str:
    """Folder of ``job``'s progress and tables for ``data_dir``.

    A stream reads each file once, so a file that was rewritten under its old
    name would never be seen again. The files under ``inputs`` are therefore
    noted before each run; if a noted one has changed since, the job starts
    over in a new folder.
    """
    base = f"{run_folder(spark, f'streams-v{LAYOUT_VERSION}', data_dir)}/{job}"
    now = file_listing(spark, inputs)
    for run in reversed(child_folders(spark, base)):
        noted = latest_complete(spark, f"{base}/{run}/inputs")
        if noted is None:
            continue
        before = spark.read.parquet(noted).withColumnsRenamed(
            {"length": "old_length", "modificationTime": "old_time"})
        changed = now.join(before, "path").where("length != old_length OR modificationTime != old_time")
        folder = f"{base}/{run}" if changed.isEmpty() else fresh_folder(base)
        break
    else:
        folder = fresh_folder(base)
    write_fresh(now, f"{folder}/inputs")
    return folder


def run_available(stream: DataFrame, checkpoint: str, handle_batch) -> None:
    """Process everything the stream's sources hold now, then stop.

    ``handle_batch(batch_df, batch_id)`` is called once per micro-batch.
    A later call with the same ``checkpoint`` resumes where this one ended.
    """
    query = (stream.writeStream
                   .foreachBatch(handle_batch)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def _newest_batch(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Newest complete copy of the last batch of ``table`` (with id < ``before``)."""
    ids = [int(name[len(_BATCH):]) for name in child_folders(spark, table) if name.startswith(_BATCH)]
    for batch in sorted(ids, reverse=True):
        if before is None or batch < before:
            copy = latest_complete(spark, f"{table}/{_BATCH}{batch}")
            if copy is not None:
                return copy
    return None


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as the rows that batch ``batch_id`` adds to ``table``."""
    write_fresh(df, f"{table}/{_BATCH}{int(batch_id)}")


def read_appended(spark: SparkSession, table: str, schema: str, since: int = 0,
                  before: int | None = None) -> DataFrame:
    """The rows of all batches of ``table``, or of those from ``since`` on and
    before ``before``; none when nothing was written yet."""
    ids = [int(name[len(_BATCH):]) for name in child_folders(spark, table) if name.startswith(_BATCH)]
    copies = [latest_complete(spark, f"{table}/{_BATCH}{batch}") for batch in ids
              if since <= batch and (before is None or batch < before)]
    copies = [c for c in copies if c is not None]
    return spark.read.schema(schema).parquet(*copies) if copies else literal_rows(spark, [], schema)


class KeyedTable:
    """Current rows per key, kept in ``buckets`` key-hash buckets.

    Each batch writes the new content of the buckets it touches to a fresh
    folder, then a small index that names the current folder of every bucket.
    The index is what makes a batch's result visible. More buckets rewrite
    less for a small batch and make more files for a large one; how many tasks
    write follows the size of the rows, not the number of buckets.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = 32):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path, schema, keys, buckets

    def _folders(self, before: int | None = None) -> dict[int, str]:
        index = _newest_batch(self.spark, f"{self.path}/index", before)
        if index is None:
            return {}
        # One row per bucket reaches the driver.
        return {row[_BUCKET]: row["folder"] for row in self.spark.read.parquet(index).collect()}

    def read(self, only: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows (of the buckets ``only``), or those before batch ``before``."""
        folders = [f for b, f in sorted(self._folders(before).items()) if only is None or b in only]
        if not folders:
            return literal_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        return rows.withColumn(_BUCKET, bucket)

    def replace(self, rows: DataFrame, touched: list[int], batch_id: int) -> None:
        """Make ``rows`` the whole content of the buckets ``touched``."""
        # Rebalancing joins small and splits large write tasks, hot buckets included.
        spread = self._bucketed(rows).hint("rebalance", F.col(_BUCKET))
        folder = write_fresh(spread, f"{self.path}/data", partition_by=[_BUCKET])
        written = {int(name.split("=")[1]): f"{folder}/{name}" for name in child_folders(self.spark, folder)
                   if name.startswith(f"{_BUCKET}=")}
        kept = {b: f for b, f in self._folders(before=batch_id).items() if b not in touched}
        index = literal_rows(self.spark, sorted((kept | written).items()), f"{_BUCKET} int, folder string")
        write_fresh(index.coalesce(1), f"{self.path}/index/{_BATCH}{int(batch_id)}")

    def update(self, changes: DataFrame, batch_id: int,
               combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> list[int]:
        """Add ``changes`` to the rows before batch ``batch_id`` and reduce both with
        ``combine``, which must keep rows of different keys apart. Returns the
        buckets that ``changes`` touches."""
        folder = write_fresh(self._bucketed(changes), f"{self.path}/changes")
        changes = self.spark.read.parquet(folder)
        touched = [row[0] for row in changes.select(_BUCKET).distinct().collect()]
        if touched:
            before = self.read(only=touched, before=batch_id)
            self.replace(combine(before.unionByName(changes.drop(_BUCKET))), touched, batch_id)
        return touched
