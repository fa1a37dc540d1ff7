"""Data-quality profiles of the raw manifests and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.functions.values import is_null_spelling, is_unparseable


def _stack(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, raw)`` for every row and column, nulls included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("raw")) for c in columns])
    return df.select(F.inline(pairs))


def missing_value_profile(df: DataFrame, columns: list[str], numeric_types: dict[str, str]
                          ) -> DataFrame:
    """Per column: rows, true nulls, spelled nulls and unparseable numbers.

    ``numeric_types`` maps the columns that should parse to their type;
    other columns report a null ``unparseable``. One pass with one wide
    global aggregate (four counters per column, all combined map-side); only
    its single result row is unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(columns):
        value = F.col(name)
        aggs.append(F.count(F.when(value.isNull(), 1)).alias(f"_null_{i}"))
        aggs.append(F.count(F.when(is_null_spelling(value), 1)).alias(f"_spelled_{i}"))
        if name in numeric_types:
            aggs.append(F.count(F.when(is_unparseable(value, numeric_types[name]), 1))
                        .alias(f"_bad_{i}"))
    totals = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(name).alias("column_name"),
        F.col("_rows").alias("rows"),
        F.col(f"_null_{i}").alias("true_nulls"),
        F.col(f"_spelled_{i}").alias("spelled_nulls"),
        (F.col(f"_bad_{i}") if name in numeric_types else F.lit(None).cast("long"))
        .alias("unparseable")) for i, name in enumerate(columns)])
    return totals.select(F.inline(rows))


def category_spellings(df: DataFrame, lower: list[str], upper: list[str]) -> DataFrame:
    """Every distinct non-null raw text of the category columns, with its
    count and the value case normalisation turns it into."""
    columns = list(lower) + list(upper)
    lower_expr = F.lower(F.trim(F.col("raw_value")))
    upper_expr = F.upper(F.trim(F.col("raw_value")))
    return (_stack(df, columns).where(F.col("raw").isNotNull())
                               .groupBy("column_name", F.col("raw").alias("raw_value"))
                               .agg(F.count(F.lit(1)).alias("rows"))
                               .withColumn("normalized",
                                           F.when(F.col("column_name").isin(list(lower)), lower_expr)
                                            .otherwise(upper_expr)))


def repeated_keys(df: DataFrame, key: str, timestamp: str) -> DataFrame:
    """Keys on more than one row: row count, distinct versions, time range.

    Versions compare whole rows with nulls equal. Rows are first collapsed
    to distinct versions (map-side combined), then counted per key, so a key
    with very many copies is never held in one task.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(key)
                    .agg(F.sum("_copies").cast("long").alias("rows"),
                         F.count(F.lit(1)).cast("long").alias("versions"),
                         F.min(timestamp).alias(f"first_{timestamp}"),
                         F.max(timestamp).alias(f"last_{timestamp}"))
                    .where(F.col("rows") > 1))


def label_summary(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Per key: label rows and the number of distinct trimmed non-null labels."""
    return labels.groupBy(key).agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.countDistinct(F.trim(F.col(label))).alias("distinct_labels"))


def label_coverage(rows: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """How labels cover rows: one-row summary of matches and orphans.

    Both sides are reduced to one row per key before a single full outer
    join, so the join moves keys, not rows.
    """
    row_keys = rows.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    joined = row_keys.join(label_summary(labels, key, label), on=key, how="full_outer")
    has_rows = F.col("row_count").isNotNull()
    has_labels = F.col("label_rows").isNotNull()

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("row_count"))), F.lit(0)).cast("long")

    return joined.agg(
        total(has_rows).alias("unlabelled_rows"),
        total(has_rows & (F.col("label_rows") == 1)).alias("with_one_label"),
        total(has_rows & ~has_labels).alias("without_label"),
        total(has_rows & (F.col("label_rows") >= 2)).alias("with_several_labels"),
        F.count(F.when(has_rows & (F.col("distinct_labels") >= 2), 1)).cast("long")
         .alias("conflicting_keys"),
        F.coalesce(F.sum(F.when(~has_rows, F.col("label_rows"))), F.lit(0)).cast("long")
         .alias("orphan_labels"))


def conflicting_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Keys whose trimmed non-null labels disagree: the sorted distinct
    labels and all the key's rows. The set per key holds distinct label
    texts only, which is what bounds it."""
    return (labels.groupBy(key)
                  .agg(F.array_sort(F.collect_set(F.trim(F.col(label)))).alias("labels"),
                       F.count(F.lit(1)).alias("rows"))
                  .where(F.size("labels") >= 2))


def validation_reasons(df: DataFrame, key: str, numeric_types: dict[str, str]) -> DataFrame:
    """``df`` with ``reasons``: the sorted failed checks of each row.

    ``null_key`` for a null key; ``bad_<column>`` when the column's text,
    after missing spellings become null, is no number of its type.
    """
    checks = [F.when(F.col(key).isNull(), F.lit("null_key"))]
    for name, type_name in numeric_types.items():
        checks.append(F.when(is_unparseable(F.col(name), type_name), F.lit(f"bad_{name}")))
    return df.withColumn("reasons", F.array_sort(F.filter(F.array(*checks),
                                                          lambda x: x.isNotNull())))
