"""Passenger reports kept as counts, so that a batch adds its own rows only.

A report needs medians and modes of all rows, and one row per passenger. Both
change with every batch, but neither needs the old rows again:

* How often each value occurs gives the medians and modes.
* Each passenger's newest row is noted. If a batch brings a newer one, the old
  row's counts are taken back and the new row's are added.
* Missing values are counted as missing. The fill values of the day take
  their place only when the reports are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext import presets as P
from tabletext.functions.features import bucket
from tabletext.functions.values import round_half_up
from tabletext.operators.clean import fill_histogram, fill_values, latest_first, normalize_case
from tabletext.operators.reports import REPORT_COLUMNS
from tabletext.plans.passengers import add_features, clean_manifest, type_manifest
from tabletext.sources.tables import SCHEMAS
from tabletext.streaming.batches import KeyedTable, append_batch, read_appended

_TYPES = {f.name: f.dataType.simpleString() for f in SCHEMAS["passengers_labelled"].fields} | P.NUMERIC_TYPES
_VALUES = [c for c in P.MANIFEST_COLUMNS if c != P.KEY]
_ROWS = "array<struct<" + ",".join(f"{c}:{_TYPES[c]}" for c in _VALUES) + ">>"
# Rows of a passenger are ranked by these first, none of which is ever filled.
_ORDER = [P.LABEL, "Pclass", "Name", "Sex"]
_ORDER_TYPE = "struct<newest:bigint," + ",".join(f"{c}:{_TYPES[c]}" for c in _ORDER) + ">"
_COUNTED = ["part", "name", "txt", "num", P.KEY, "rows"]
_MEASURES = {"age": "Age", "fare": "Fare", "survived": P.LABEL}


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The first ``rows`` by ``order`` per ``keys``; more than one if they differ in later columns only."""
    return (rows.groupBy(*keys, "order").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("rows")))).alias("rows"))
            .groupBy(*keys).agg(F.min(F.struct("order", "rows")).alias("first")).select(*keys, "first.*"))


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_COUNTED).agg(F.sum("count").alias("count")).where("count != 0")


def _counted(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` in the columns of the table of counts."""
    types = {"part": "string", "name": "string", "txt": "string", "num": "double", P.KEY: "bigint", "rows": _ROWS}
    return df.select(*[columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()], "count")


def _report_counts(passengers: DataFrame) -> DataFrame:
    """Per report, group and measure, how often each value occurs among typed
    ``passengers``, each taken ``count`` times; missing values are null."""
    features = add_features(passengers).withColumn("AgeGroup", F.when(F.col("Age").isNotNull(), F.col("AgeGroup")))
    cells = F.array(*[
        F.struct(F.lit(part).alias("part"), F.lit(name).alias("name"), F.col(group).cast("string").alias("txt"),
                 F.col(value).cast("double").alias("num"))
        for name, group in P.REPORT_GROUPS.items() for part, value in _MEASURES.items()])
    cells = features.select("count", F.inline(cells))
    return _counted(cells, part=F.col("part"), name=F.col("name"), txt=F.col("txt"), num=F.col("num"))


class RunningReports:
    """The counts behind the seven reports, kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.newest = spark, f"{folder}/newest_rows"
        self.counts = KeyedTable(spark, f"{folder}/counts", f"part string, name string, txt string, num double, "
                                 f"{P.KEY} bigint, rows {_ROWS}, count bigint", _COUNTED, buckets=8)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Count merged rows that a batch adds (``count`` 1) or takes back (-1).

        Only rows that were ``waiting`` for a label are ever taken back, and then all of a passenger's at once.
        """
        typed = type_manifest(changes)
        values = fill_histogram(typed, P.MEDIAN_FILLED, P.MODE_FILLED, "count")
        schema = (f"{P.KEY} bigint, batch bigint, "
                  f"entries array<struct<waiting:boolean,order:{_ORDER_TYPE},rows:{_ROWS}>>")
        touched = changes.select(F.col(P.KEY).alias("touched")).distinct()
        before = (read_appended(self.spark, self.newest, schema, before=batch_id)
                  .join(touched, F.col(P.KEY).eqNullSafe(F.col("touched")), "left_semi")
                  .groupBy(P.KEY).agg(F.max_by("entries", "batch").alias("entries")).select(P.KEY, F.inline("entries")))
        labelled = changes.where("count < 0").select(P.KEY, "waiting").distinct()
        order = F.struct(latest_first(F.col(P.LOADED_AT)).alias("newest"), *_ORDER)
        added = (normalize_case(typed.where("count > 0"), lower=["Sex"], upper=["Embarked"])
                 .select(P.KEY, "waiting", order.alias("order"), F.array(F.struct(*_VALUES)).alias("rows")))
        after = _newest(before.join(labelled, [P.KEY, "waiting"], "left_anti").unionByName(added), [P.KEY, "waiting"])
        append_batch(after.groupBy(P.KEY).agg(F.collect_list(F.struct("waiting", "order", "rows")).alias("entries"))
                     .withColumn("batch", F.lit(batch_id).cast("long")), self.newest, batch_id)
        after = (read_appended(self.spark, self.newest, schema, since=batch_id, before=batch_id + 1)
                 .select(P.KEY, F.inline("entries")))
        shown = (_newest(before, [P.KEY]).withColumn("count", F.lit(-1))
                 .unionByName(_newest(after, [P.KEY]).withColumn("count", F.lit(1))))
        # Which of several equally new rows counts may depend on the fill values, so they stay together.
        several = shown.where(F.size("rows") > 1)
        one = shown.where(F.size("rows") == 1).select(P.KEY, "count", F.inline("rows"))
        counts = (_counted(values, part=F.lit("fill"), name=F.col("column_name"), txt=F.col("txt"), num=F.col("num"))
                  .unionByName(_report_counts(one))
                  .unionByName(_counted(several, part=F.lit("several"), **{P.KEY: F.col(P.KEY), "rows": F.col("rows")})))
        self.counts.update(_added_up(counts), batch_id, _added_up)

    def reports(self, batch_id: int) -> DataFrame:
        """The reports after batch ``batch_id``, as one long table."""
        counts = self.counts.read(before=batch_id + 1)
        fills = fill_values(counts.where("part = 'fill'").select(F.col("name").alias("column_name"), "num", "txt", "count"),
                            P.MEDIAN_FILLED, P.MODE_FILLED, P.MEDIAN_FALLBACK, P.MODE_FALLBACK)
        several = counts.where("part = 'several'").select(P.KEY, F.inline("rows")).select(*P.MANIFEST_COLUMNS)
        chosen = clean_manifest(several, fills).withColumn("count", F.lit(1).cast("long"))
        cells = counts.where(F.col("part").isin(list(_MEASURES))).unionByName(_report_counts(chosen))
        group = {"Embarked": F.upper(F.trim(F.lit(fills["Embarked"]))),
                 "AgeGroup": bucket(F.lit(fills["Age"]), P.AGE_EDGES, P.AGE_LABELS)}
        filled = F.coalesce("txt", *[F.when(F.col("name") == name, group[column])
                                     for name, column in P.REPORT_GROUPS.items() if column in group])
        value = F.coalesce("num", *[F.when(F.col("part") == part, F.lit(fills[column]))
                                    for part, column in _MEASURES.items() if column in fills])

        def total(part: str, of: Column) -> Column:
            return F.sum(F.when((F.col("part") == part) & F.col("value").isNotNull(), of))

        def mean(part: str) -> Column:
            return total(part, F.col("value") * F.col("count")) / total(part, F.col("count"))

        survived = F.col("report") != P.FARE_REPORT
        return (cells.select(F.col("name").alias("report"), filled.alias("group_value"), "part", value.alias("value"), "count")
                .groupBy("report", "group_value")
                .agg(total("age", F.col("count")).alias("total_passengers"),
                     total("survived", F.col("value") * F.col("count")).cast("long").alias("survived_count"),
                     round_half_up(mean("survived") * F.lit(100)).alias("survival_rate_percent"),
                     round_half_up(mean("age")).alias("avg_age"), round_half_up(mean("fare")).alias("avg_fare"))
                .withColumns({c: F.when(survived, F.col(c)) for c in ("survived_count", "survival_rate_percent")})
                .select(*REPORT_COLUMNS))
