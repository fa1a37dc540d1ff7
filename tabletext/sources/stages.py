"""Stage tables and outputs in the shared work folder; nothing is deleted.

Every write goes to a fresh folder (a UTC time stamp plus a random suffix,
so names sort by time) with ``mode("errorifexists")``. A folder counts as
complete once Spark's commit marker ``_SUCCESS`` is in it; readers take the
latest complete folder and ignore partial ones. A stage's folders live under
a path that names the fingerprint of its inputs, code and parameters, so a
stage built from other inputs is never mistaken for the current one. A
stopped job therefore resumes from its last complete stage, never reuses a
partly written one, and never removes what an earlier run left behind.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext import __version__
from tabletext.session import work_root
from tabletext.sources.literals import literal_rows

log = logging.getLogger("tabletext")

_SUCCESS = "_SUCCESS"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none when it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)
                  if status.isDirectory())


def fresh_folder(base: str) -> str:
    """A new folder name under ``base`` that no earlier write used."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{stamp}-{uuid.uuid4().hex[:12]}"


def latest_complete(spark: SparkSession, base: str) -> str | None:
    """The newest sub-folder of ``base`` holding a commit marker, if any."""
    for name in reversed(child_folders(spark, base)):
        candidate = f"{base.rstrip('/')}/{name}"
        if path_exists(spark, f"{candidate}/{_SUCCESS}"):
            return candidate
    return None


def file_listing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of every file under those
    of ``paths`` that exist. No file is opened: the columns come from the listing."""
    found = [p for p in paths if path_exists(spark, p)]
    if not found:
        return literal_rows(spark, [], "path string, length bigint, modificationTime timestamp")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(found)
            .select("path", "length", "modificationTime")
            .coalesce(spark.sparkContext.defaultParallelism))


def input_signature(spark: SparkSession, paths: list[str]) -> list[int]:
    """Number, total length and combined hash (names, lengths and modification
    times) of all files under ``paths``, reduced by one Spark job."""
    row = file_listing(spark, paths).agg(
        F.count("*"), F.sum("length"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return list(row)


def fingerprint(*parts) -> str:
    """Stable short hash of JSON-serialisable parts, with the code version."""
    text = json.dumps([__version__, *parts], sort_keys=True, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:20]


def run_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The shared folder for ``job`` run over ``data_dir``."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/tabletext/{job}/{tag}"


def sorted_output(df: DataFrame, sort_by: list | None, small: bool = False) -> DataFrame:
    """``df`` ordered for writing: a parallel range sort, or for a small
    (group-bounded) result one sorted partition."""
    if small:
        one = df.repartition(1)
        return one.sortWithinPartitions(*sort_by) if sort_by else one
    return df.orderBy(*sort_by) if sort_by else df


def write_fresh(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a fresh folder under ``base``; return it."""
    path = fresh_folder(base)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    """The latest complete Parquet folder under ``base``."""
    path = latest_complete(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete output under {base}")
    return spark.read.parquet(path)


class StageStore:
    """Complete-or-build Parquet stages under one run folder.

    Stage ``name`` lives in fresh folders under ``<folder>/<name>/<signature>``;
    the newest complete one is the stage.
    """

    def __init__(self, spark: SparkSession, folder: str, signature: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.signature = signature
        self._current: dict[str, str] = {}

    def base(self, name: str) -> str:
        """Folder holding the copies of stage ``name`` for this signature."""
        return f"{self.folder}/{name}/{self.signature}"

    def path(self, name: str) -> str | None:
        """Folder of the complete stage ``name``, or None."""
        if name not in self._current:
            found = latest_complete(self.spark, self.base(name))
            if found is None:
                return None
            self._current[name] = found
        return self._current[name]

    def is_complete(self, name: str) -> bool:
        return self.path(name) is not None

    def write(self, name: str, df: DataFrame, sort_by: list[str] | None = None,
              partition_by: list[str] | None = None, small: bool = False) -> None:
        """Write ``df`` as a new copy of stage ``name``.

        ``sort_by`` range-partitions and sorts the rows, so part files are
        in key order (a parallel global sort, not a single-task one). With
        ``small`` (a result bounded by a number of groups, not by rows) the
        rows go to one sorted file instead, which skips the sampling job a
        range partitioning needs.
        """
        out = sorted_output(df, sort_by, small)
        self._current[name] = write_fresh(out, self.base(name), partition_by)
        log.info("stage %s written to %s", name, self._current[name])

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if path is None:
            raise FileNotFoundError(f"stage {name} is not complete in {self.folder}")
        return self.spark.read.parquet(path)

    def ensure(self, name: str, build, resume: bool = True, sort_by: list[str] | None = None,
               partition_by: list[str] | None = None, small: bool = False) -> DataFrame:
        """Return stage ``name``, building it with ``build()`` unless a
        complete copy exists and ``resume`` is on."""
        if not (resume and self.is_complete(name)):
            self.write(name, build(), sort_by=sort_by, partition_by=partition_by, small=small)
        else:
            log.info("stage %s reused from %s", name, self.path(name))
        return self.read(name)
