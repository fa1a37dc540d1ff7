"""Arrival-order checks: lines written long before lines that came earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _earlier_maximum(blocks: DataFrame, fanout: int, values: int) -> DataFrame:
    """``_block, _prior_max``: the greatest ``_max`` of all smaller blocks, whose
    numbers lie in a range of ``values``."""
    blocks = blocks.withColumn("_group", F.floor(F.col("_block") / fanout) if values > fanout else F.lit(0))
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    within = blocks.select("_block", "_group", F.max("_max").over(earlier).alias("_prior_max"))
    if values <= fanout:
        return within.drop("_group")
    groups = blocks.groupBy(F.col("_group").alias("_block")).agg(F.max("_max").alias("_max"))
    above = _earlier_maximum(groups, fanout, (values + fanout - 2) // fanout + 1).select(
        F.col("_block").alias("_group"), F.col("_prior_max").alias("_above"))
    return within.join(above, on="_group", how="left").select(
        "_block", F.greatest("_prior_max", "_above").alias("_prior_max"))


def late_rows(df: DataFrame, order: str, timestamp: str, tolerance_seconds: int = 3600,
              block_size: int = 1 << 20, fanout: int = 1024,
              keep: list[str] = ()) -> DataFrame:
    """Rows whose ``timestamp`` is more than ``tolerance_seconds`` behind the
    greatest ``timestamp`` of all rows with a smaller ``order`` value.

    Returns ``order, keep..., timestamp, lag_seconds`` (the excess in whole
    seconds, rounded down). ``order`` must be unique.

    The running maximum over arrival order is computed without a global
    window. Rows are cut into blocks of ``block_size`` consecutive ``order``
    values (a block never holds more than ``block_size`` rows) and a window
    runs inside each block. The maximum of all earlier blocks is found the same
    way one level up, where ``fanout`` blocks form a block, and so on until a
    level has a single block; a first pass over ``order`` alone finds its range
    and so how many levels that takes. No window spans more than ``fanout`` rows above
    the first level, however widely the ``order`` values are spread.
    """
    micros = F.unix_micros(F.col(timestamp))
    block = F.expr(f"`{order}` div {int(block_size)}")
    rows = df.select(order, *keep, timestamp, micros.alias("_t"), block.alias("_block"))

    low, high = df.agg(F.min(order), F.max(order)).first()
    spread = 1 if low is None else high // block_size - low // block_size + 1

    prior = _earlier_maximum(rows.groupBy("_block").agg(F.max("_t").alias("_max")), fanout,
                             values=spread)
    earlier_rows = Window.partitionBy("_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    within = rows.withColumn("_in_block_max", F.max("_t").over(earlier_rows))
    lag = F.greatest(F.col("_in_block_max"), F.col("_prior_max")) - F.col("_t")
    return (within.join(prior, on="_block", how="left")
                  .withColumn("_lag", lag)
                  .where(F.col("_lag") > F.lit(tolerance_seconds * 1_000_000))
                  .select(order, *keep, timestamp,
                          F.expr("_lag div 1000000").alias("lag_seconds")))
