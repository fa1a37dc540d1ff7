"""Most frequent values, ranking by frequency and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def most_frequent(hist: DataFrame, by: list[str] = (), value: str = "value",
                  weight: str = "count") -> DataFrame:
    """Mode per ``by`` group from a histogram: ``mode_value``, ``mode_count``,
    ``non_null``.

    Ties go to the smallest value. Null values are skipped; a group with no
    value has a null mode and count 0. ``min(struct(-count, value))`` is an
    ordinary aggregate with map-side combining, so a group with very many
    distinct values is reduced on every partition before its shuffle.
    """
    present = F.col(value).isNotNull()
    best = F.min(F.when(present, F.struct((-F.col(weight)).alias("neg"),
                                          F.col(value).alias("v"))))
    return (hist.groupBy(*by)
                .agg(best.alias("_best"),
                     F.sum(F.when(present, F.col(weight))).alias("_non_null"))
                .select(*by,
                        F.col("_best.v").alias("mode_value"),
                        F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("long").alias("mode_count"),
                        F.coalesce(F.col("_non_null"), F.lit(0)).cast("long").alias("non_null")))


def top_k(counts: DataFrame, k: int, value: str = "word", count: str = "count",
          rank: str = "rank") -> DataFrame:
    """The ``k`` most frequent rows with a 1-based ``rank`` column.

    ``orderBy(...).limit(k)`` plans as a take-ordered step: every partition
    keeps its own best ``k`` and only those are merged, so the cost is
    bounded by ``k`` per partition. The window ranks at most ``k`` rows.
    """
    best = counts.orderBy(F.desc(count), F.asc(value)).limit(k)
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc(count), F.asc(value))
    return best.select(F.row_number().over(order).cast("int").alias(rank), value, count)


def top_k_per_group(counts: DataFrame, group: list[str], k: int, value: str = "word",
                    count: str = "count", rank: str = "rank") -> DataFrame:
    """The ``k`` most frequent rows of each group with a 1-based ``rank``.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a group with a huge number of distinct values sends at most
    ``k`` rows per partition onward.
    """
    order = Window.partitionBy(*group).orderBy(F.desc(count), F.asc(value))
    return (counts.withColumn(rank, F.row_number().over(order).cast("int"))
                  .where(F.col(rank) <= k)
                  .select(*group, rank, value, count))


def sort_by_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """Global ascending sort, nulls first (a range-partitioned parallel sort)."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in columns])


def preview_rows(df: DataFrame, n: int, key: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``key`` the ``n`` smallest by key (nulls
    first), which is repeatable and plans as a bounded take-ordered step."""
    if key:
        return df.orderBy(*[F.asc_nulls_first(c) for c in key]).limit(n)
    return df.limit(n)
