"""Cleaning operators: null spellings, typing, imputation, case, one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabletext.functions.values import null_if_spelled, parse_number
from tabletext.operators.frequency import most_frequent
from tabletext.operators.quantiles import lower_quantiles
from tabletext.session import frozen


def normalize_nulls(df: DataFrame, spellings: list[str] | None = None) -> DataFrame:
    """Turn missing-value spellings into null in every text column.

    Values that survive are left as they are (not trimmed). Non-text
    columns cannot hold a spelling and pass through.
    """
    kwargs = {} if spellings is None else {"spellings": spellings}
    return df.select(*[
        null_if_spelled(F.col(f.name), **kwargs).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Parse the named text columns into the given types (see ``parse_number``)."""
    return df.withColumns({name: parse_number(F.col(name), type_name, strict)
                           for name, type_name in types.items()})


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace null (and NaN) in each named column with its value."""
    return df.fillna(values)


def fit_fill_values(df: DataFrame, median_columns: list[str], mode_columns: list[str],
                    median_fallback: float = 0.0, mode_fallback: str = "Unknown",
                    median_buckets: int | None = None) -> dict[str, object]:
    """Global fill values: exact lower medians and most frequent texts.

    Medians are the ceil(n/2)-th smallest non-null value (never an
    interpolation); modes break ties to the smallest text. Repeated rows count
    every time. All columns share one histogram (one scan, one map-side
    combined aggregate, saved in the checkpoint folder); medians and modes
    are computed from it, and only the result (one row per column) reaches
    the driver.
    """
    # Saved once: both branches read it, so the input is scanned once.
    hist = frozen(fill_histogram(df, median_columns, mode_columns))
    return fill_values(hist, median_columns, mode_columns, median_fallback, mode_fallback, median_buckets)


def fill_histogram(df: DataFrame, median_columns: list[str], mode_columns: list[str],
                   weight: str | None = None) -> DataFrame:
    """How often each value of the named columns occurs: ``column_name``, ``num``
    (median columns) or ``txt`` (mode columns), and ``count``: of rows, or the sum
    of their column ``weight``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("num"),
                   F.lit(None).cast("string").alias("txt")) for c in median_columns],
        *[F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("num"),
                   F.col(c).cast("string").alias("txt")) for c in mode_columns])
    return (df.select((F.col(weight) if weight else F.lit(1)).alias("_weight"), F.inline(pairs))
            .where(F.col("num").isNotNull() | F.col("txt").isNotNull())
            .groupBy("column_name", "num", "txt").agg(F.sum("_weight").alias("count")))


def fill_values(hist: DataFrame, median_columns: list[str], mode_columns: list[str],
                median_fallback: float = 0.0, mode_fallback: str = "Unknown",
                median_buckets: int | None = None) -> dict[str, object]:
    """The medians and modes of a :func:`fill_histogram`; a fallback where it has no value."""
    medians = lower_quantiles(
        hist.where(F.col("num").isNotNull()).select("column_name", F.col("num").alias("value"),
                                                    "count"),
        {"median": 0.5}, by=["column_name"], buckets=median_buckets)
    modes = most_frequent(
        hist.where(F.col("txt").isNotNull()).select("column_name", F.col("txt").alias("value"),
                                                    "count"),
        by=["column_name"])
    found = {r["column_name"]: r["fill"] for r in
             medians.select("column_name", F.col("median").cast("string").alias("fill"))
                    .unionByName(modes.select("column_name", F.col("mode_value").alias("fill")))
                    .collect()}
    values: dict[str, object] = {}
    for name in median_columns:
        value = found.get(name)
        values[name] = float(value) if value is not None else float(median_fallback)
    for name in mode_columns:
        value = found.get(name)
        values[name] = value if value is not None else mode_fallback
    return values


def impute_median(df: DataFrame, columns: list[str], fallback: float = 0.0) -> DataFrame:
    """Fill nulls of numeric ``columns`` with their exact lower medians."""
    return fill_missing(df, fit_fill_values(df, list(columns), [], median_fallback=fallback))


def impute_mode(df: DataFrame, columns: list[str], fallback: str = "Unknown") -> DataFrame:
    """Fill nulls of text ``columns`` with their most frequent values."""
    return fill_missing(df, fit_fill_values(df, [], list(columns), mode_fallback=fallback))


def normalize_case(df: DataFrame, lower: list[str] = (), upper: list[str] = ()) -> DataFrame:
    """Trim spaces and lower-case or upper-case the named columns."""
    updates = {c: F.lower(F.trim(F.col(c))) for c in lower}
    updates.update({c: F.upper(F.trim(F.col(c))) for c in upper})
    return df.withColumns(updates)


def keep_first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` value: the smallest row under ``order``.

    ``order`` lists ascending sort keys (negate or otherwise map a column for
    descending); nulls sort first. Remaining ties go to the smallest values
    of the other columns in table order, so the result never depends on
    partitioning. A null key is one key.

    Built as ``min(struct(order..., row))`` per key: an aggregate with
    partial (map-side) aggregation, so a key holding a large share of the
    rows is reduced on every partition before the shuffle instead of
    landing whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    best = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          row.alias("_row"))).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in others])
              .select(*df.columns))


def latest_first(timestamp: Column) -> Column:
    """Ascending sort key that puts the greatest ``timestamp`` first, null last."""
    return F.coalesce(-F.unix_micros(timestamp), F.lit(2**63 - 1))
