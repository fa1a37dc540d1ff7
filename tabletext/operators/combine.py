"""Joining labels onto rows and appending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_labels(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Left equi-join of ``labels`` onto ``rows`` on ``key``.

    The key appears once; rows without a label get null label columns and a
    key with several labels yields one row per label. The planner picks a
    broadcast or a sort-merge join from the sizes it sees at run time, and
    adaptive execution splits a skewed key's partition on the row side.
    """
    return rows.join(labels, on=key, how="left")


def align_columns(df: DataFrame, template: DataFrame) -> DataFrame:
    """``df`` projected onto ``template``'s columns, in its order.

    Extra columns are dropped; a missing one is an analysis error.
    """
    return df.select(*template.columns)


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of both tables matched by column name, duplicates kept."""
    return first.unionByName(second)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is present (pushed into the scan when it can be)."""
    return df.where(df[column].isNotNull())
