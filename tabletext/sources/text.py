"""Plain-text reader and writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, column ``line`` (splittable)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-string-column DataFrame as text.

    The default refuses an existing ``path`` so a report is never silently
    replaced; pass ``mode="overwrite"`` to replace.
    """
    df.write.mode(mode).text(path)
