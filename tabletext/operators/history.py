"""Versions of rows that are delivered again and again, with their periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(rows: DataFrame, key: str, time: str, values: list[str], span: str = "day") -> DataFrame:
    """One row per version of each ``key``: ``version`` (from 1), ``valid_from``,
    ``valid_to`` (null for the last), the version's ``values`` and
    ``changed_columns``, the names of those that differ from the version before.

    A row starts a version unless it equals its key's row before it. Of several
    rows with the same ``time``, only the smallest counts (``values`` in order,
    nulls first). Rows with a null key are left out.

    A key's rows are compared within one ``span`` of time each; one row per key
    and span then carries values and counts over to the next. So a key with very
    many rows is dealt out over its spans, and repeated rows are combined before
    they are sent anywhere.
    """
    row = F.struct(*values)
    rows = (rows.where(F.col(key).isNotNull()).groupBy(key, F.date_trunc(span, time).alias("_span"), time)
            .agg(F.min(row).alias("_row")))
    inside = Window.partitionBy(key, "_span").orderBy(time)
    across = Window.partitionBy(key).orderBy("_span")
    lasts = (rows.groupBy(key, "_span").agg(F.max_by("_row", time).alias("_last"))
             .select(key, "_span", F.lag("_last").over(across).alias("_carried")))
    starts = (rows.join(lasts, [key, "_span"])
              .withColumn("_before", F.coalesce(F.lag("_row").over(inside), "_carried"))
              .where(~F.col("_row").eqNullSafe(F.col("_before"))))
    counts = (starts.groupBy(key, "_span").agg(F.count("*").alias("_n"), F.min(time).alias("_first"))
              .select(key, "_span", (F.sum("_n").over(across) - F.col("_n")).alias("_earlier"),
                      F.lead("_first").over(across).alias("_next")))
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(F.col("_before").isNotNull() & ~F.col(f"_row.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values])))
    return starts.join(counts, [key, "_span"]).select(
        key, (F.col("_earlier") + F.row_number().over(inside)).cast("int").alias("version"), F.col(time).alias("valid_from"),
        F.coalesce(F.lead(time).over(inside), "_next").alias("valid_to"), *[F.col(f"_row.{c}").alias(c) for c in values],
        changed.alias("changed_columns"))
