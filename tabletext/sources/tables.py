"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference (no extra pass over the data)
and makes a missing or retyped column fail at once instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

_TEXT_ATTRIBUTES = ["Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket",
                    "Fare", "Cabin", "Embarked"]

PASSENGERS_LABELLED = StructType(
    [StructField("PassengerId", LongType()), StructField("Survived", StringType())]
    + [StructField(c, StringType()) for c in _TEXT_ATTRIBUTES]
    + [StructField("loaded_at", TimestampType())])

PASSENGERS_UNLABELLED = StructType(
    [StructField("PassengerId", LongType())]
    + [StructField(c, StringType()) for c in _TEXT_ATTRIBUTES]
    + [StructField("loaded_at", TimestampType())])

OUTCOME_LABELS = StructType([StructField("PassengerId", LongType()),
                             StructField("Survived", StringType())])

TEXT_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("written_at", TimestampType()),
])

SCHEMAS = {
    "passengers_labelled": PASSENGERS_LABELLED,
    "passengers_unlabelled": PASSENGERS_UNLABELLED,
    "outcome_labels": OUTCOME_LABELS,
    "text_lines": TEXT_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_passenger_tables(spark: SparkSession, data_dir: str
                          ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The labelled manifest, the unlabelled manifest and the outcome labels."""
    return (read_table(spark, data_dir, "passengers_labelled"),
            read_table(spark, data_dir, "passengers_unlabelled"),
            read_table(spark, data_dir, "outcome_labels"))


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain-text corpus, one row per line."""
    return read_table(spark, data_dir, "text_lines")


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of its Parquet files.

    A table stored as a folder is watched as that folder; a table stored as
    a single file is watched through its parent folder, filtered to the
    file's name (the file source needs a folder). New files arriving later
    form new micro-batches.
    """
    from tabletext.sources.stages import is_directory

    # Every file must be read once however old its time stamp is: files
    # copied in with their original times would otherwise be skipped as
    # older than the default maximum file age of seven days.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
