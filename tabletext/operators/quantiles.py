"""Exact and approximate quantiles that never gather a column into one task.

Exact lower quantiles work on a value histogram (one row per distinct value
and count), so their cost follows the number of distinct values, not rows. Of
a large histogram only the values close around each quantile are ever sorted:
every pass cuts them into a fixed number of ranges, adds up how many values lie
in each, and keeps the range that holds the quantile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletext.session import frozen


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null (a null group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def value_histogram(df: DataFrame, columns: list[str], value_type: str = "double"
                    ) -> DataFrame:
    """``(column_name, value, count)`` over the non-null values of ``columns``.

    All columns are unpivoted in one pass and counted in one aggregate with
    map-side combining; repeated rows count every time.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast(value_type).alias("value"))
                      for c in columns])
    return (df.select(F.inline(pairs))
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("count")))


# Distinct values that one task sorts, a few dozen megabytes.
BUCKET_VALUES = 500_000
# Ranges that one pass cuts the values around a quantile into.
RANGES = 128


def lower_quantiles(hist: DataFrame, probs: dict[str, float], by: list[str] = (),
                    value: str = "value", weight: str = "count",
                    buckets: int | None = None) -> DataFrame:
    """Exact lower quantiles from a histogram, one row per ``by`` group.

    For a group with ``n`` values the q-quantile is the ceil(q*n)-th smallest
    value (the first when q*n < 1): always an observed value, never an
    interpolation, so 1, 2, 3, 4 have median 2. ``hist`` holds distinct
    ``(by..., value)`` rows with their ``weight``; the result has the
    ``by`` columns, ``n`` and one column per entry of ``probs``.

    Up to ``BUCKET_VALUES`` distinct values are simply sorted. Of more, each
    pass cuts the values around a quantile into ``RANGES`` ranges and goes on
    with the one that holds it, until that is small enough to sort. Use
    ``buckets=1`` when the number of distinct values per group is known to be
    small (word lengths), which skips counting them, or a greater number for
    one pass with so many ranges.
    """
    keys = list(by)
    h = hist
    if not keys:
        h = h.withColumn("_group", F.lit(0))
        keys = ["_group"]
    passes = [] if buckets in (None, 1) else [buckets]
    if buckets is None:
        # The histogram feeds its count and every pass; saving it once keeps
        # the input from being scanned again.
        h = frozen(h)
        values = h.count()
        while values > BUCKET_VALUES:
            passes.append(RANGES)
            values //= RANGES // 2  # ranges are only about equal
    ranks = {name: F.greatest(F.ceil(F.lit(float(q)) * F.col("n")), F.lit(1)) for name, q in probs.items()}
    if passes:
        targets = F.array(*[F.struct(F.lit(name).alias("_name"), rank.alias("_rank")) for name, rank in ranks.items()])
        bounds = h.groupBy(*keys).agg(F.sum(weight).alias("n")).select(
            *keys, "n", F.inline(targets), F.lit(None).cast(h.schema[value].dataType).alias("_low"),
            F.lit(None).cast(h.schema[value].dataType).alias("_high"), F.lit(0).cast("long").alias("_before"))
        for ranges in passes:
            bounds = _narrowed(h, bounds, keys, value, weight, ranges)
        running = F.sum(weight).over(Window.partitionBy(*keys, "_name").orderBy(value).rowsBetween(
            Window.unboundedPreceding, Window.currentRow))
        found = _between(h, bounds, keys, value).withColumn("_reached", F.col("_before") + running)
        picks = [F.min(F.when((F.col("_name") == name) & (F.col("_reached") >= F.col("_rank")), F.col(value))).alias(name)
                 for name in probs]
    else:
        group = Window.partitionBy(*keys)
        found = (h.withColumn("_reached", F.sum(weight).over(group.orderBy(value).rowsBetween(
                     Window.unboundedPreceding, Window.currentRow)))
                  .withColumn("n", F.sum(weight).over(group)))
        picks = [F.min(F.when(F.col("_reached") >= rank, F.col(value))).alias(name) for name, rank in ranks.items()]
    out = found.groupBy(*keys).agg(F.max("n").alias("n"), *picks)
    return out.drop("_group") if "_group" in out.columns else out


def _between(h: DataFrame, bounds: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The histogram rows in each range of ``bounds``: above ``_low``, up to ``_high``."""
    above = F.col("_low").isNull() | (F.col(value) > F.col("_low"))
    return join_on_keys(h, bounds, keys).where(above & (F.col("_high").isNull() | (F.col(value) <= F.col("_high"))))


def _narrowed(h: DataFrame, bounds: DataFrame, keys: list[str], value: str, weight: str, ranges: int) -> DataFrame:
    """``bounds`` drawn closer around the values of rank ``_rank``, to about a
    share of 1/``ranges``; ``_before`` counts the values up to ``_low``."""
    target = [*keys, "_name"]
    inside = _between(h, bounds, keys, value)
    # Sketches depend on arrival order, so the split points are saved: a
    # recomputed task must cut at the same values.
    splits = frozen(inside.groupBy(*target).agg(
        F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10 * ranges).alias("_splits")))
    place = F.size(F.filter("_splits", lambda s: s < F.col(value)))
    order = Window.partitionBy(*target).orderBy("_range")
    sums = (join_on_keys(inside, splits, target).withColumn("_range", place).groupBy(*target, "_range")
            .agg(F.sum(weight).alias("_total"), F.max(value).alias("_top"), *[F.first(c).alias(c) for c in ("n", "_rank", "_low", "_before")])
            .withColumn("_reached", F.col("_before") + F.sum("_total").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_low", F.coalesce(F.lag("_top").over(order), "_low")))
    holds = (F.col("_reached") >= F.col("_rank")) & (F.col("_reached") - F.col("_total") < F.col("_rank"))
    return frozen(sums.where(holds).select(*keys, "n", "_name", "_rank", "_low", F.col("_top").alias("_high"),
                                           (F.col("_reached") - F.col("_total")).alias("_before")))


def approx_quantile(value: Column, q: float, accuracy: int) -> Column:
    """Approximate q-quantile aggregate with rank error 1/``accuracy``.

    A mergeable sketch (bounded memory per task, combined map-side); the
    answer is an observed value within ceil(n/accuracy) ranks of ceil(q*n).
    """
    return F.percentile_approx(value, float(q), accuracy)
