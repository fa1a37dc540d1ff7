"""Intermediate tables in the cluster's shared folder, and columns made of text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tabletext
from tabletext.session import work_root
from tabletext.sources.stages import write_fresh

SPACE_CHARS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = write_fresh(df, f"{work_root(spark)}/tabletext/llm/{name}")
    return spark.read.schema(df.schema).parquet(path)


def sampled(docs: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``docs`` (all, if there are fewer), picked by their hashed
    ``doc_id``: the same rows on every run, wherever they lie."""
    rows = docs.count()
    return docs.where(F.xxhash64("doc_id") < hash_bound(most, rows)) if most < rows else docs


def hash_bound(most: int, rows: int) -> int:
    """The value that about ``most`` of ``rows`` 64-bit hashes lie below, however many rows there are."""
    return (most << 64) // max(rows, most, 1) - (1 << 63)


def with_package(df: DataFrame) -> DataFrame:
    """``df``, whose Python tasks find this package even where it is not installed
    but lies under the same path as here. (Elsewhere, submit it as a Python file.)"""
    environment = df.sparkSession.sparkContext.environment
    root = os.path.dirname(os.path.dirname(os.path.abspath(tabletext.__file__)))
    known = environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))
    return df


def judged_once(function):
    """``function`` (a Python one for columns), called once per row even if its
    result is filtered on: Spark would else call it for the filter and again for the rows left."""
    return function.asNondeterministic()


def ascii_lower(text: Column) -> Column:
    """``text`` with ``A-Z`` lower-cased and every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())
