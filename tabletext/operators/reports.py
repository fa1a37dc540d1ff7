"""Grouped outcome reports and chart series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletext.functions.values import fixed_decimals, round_half_up

REPORT_COLUMNS = ["report", "group_value", "total_passengers", "survived_count",
                  "survival_rate_percent", "avg_age", "avg_fare"]


def outcome_measures(label: str = "Survived", age: str = "Age", fare: str = "Fare"
                     ) -> list[Column]:
    """Passenger count, outcome count and rate, mean age and fare.

    The count covers every row while the outcome sum and rate skip a null
    label, so the rate is not always count / total. Rate and means are
    rounded half-up to 2 decimals; the rate is multiplied by 100 first.
    """
    return [F.count(F.lit(1)).alias("total_passengers"),
            F.sum(label).cast("long").alias("survived_count"),
            round_half_up(F.avg(label) * F.lit(100)).alias("survival_rate_percent"),
            round_half_up(F.avg(age)).alias("avg_age"),
            round_half_up(F.avg(fare)).alias("avg_fare")]


def outcome_stats(df: DataFrame, group_columns: list[str], label: str = "Survived",
                  age: str = "Age", fare: str = "Fare") -> DataFrame:
    """:func:`outcome_measures` per combination of ``group_columns``.

    A null group value is its own group; with no group columns the result is
    one row over the whole table. Partial aggregation runs before the
    shuffle, so only one row per group and partition moves.
    """
    measures = outcome_measures(label, age, fare)
    if not group_columns:
        return df.agg(*measures)
    return df.groupBy(*group_columns).agg(*measures)


def fare_stats(df: DataFrame, group_column: str = "Pclass", fare: str = "Fare",
               age: str = "Age") -> DataFrame:
    """Passenger count, mean fare and mean age per group (rounded half-up)."""
    return df.groupBy(group_column).agg(
        F.count(F.lit(1)).alias("total_passengers"),
        round_half_up(F.avg(fare)).alias("avg_fare"),
        round_half_up(F.avg(age)).alias("avg_age"))


def report_table(df: DataFrame, reports: dict[str, list[str]],
                 fare_reports: dict[str, str] | None = None,
                 label: str = "Survived", age: str = "Age", fare: str = "Fare"
                 ) -> DataFrame:
    """All single-column reports in one long table from one aggregate.

    ``reports`` maps a report name to its (single) group column;
    ``fare_reports`` maps a report name to a group column whose report keeps
    only the count and the means. Every distinct group column becomes one
    grouping set of a single ``GROUPING SETS`` aggregate, so the input is
    scanned once. ``grouping()`` (not a null test) tells a genuine null
    group from a rolled-up column.
    """
    fare_reports = fare_reports or {}
    specs = [(name, cols[0], False) for name, cols in reports.items()]
    specs += [(name, col, True) for name, col in fare_reports.items()]
    if any(len(cols) != 1 for cols in reports.values()):
        raise ValueError("report_table takes single-column reports")
    group_columns = list(dict.fromkeys(col for _, col, _ in specs))
    flags = {c: f"_grouped_{i}" for i, c in enumerate(group_columns)}
    agg = (df.groupingSets([[c] for c in group_columns], *group_columns)
             .agg(*outcome_measures(label, age, fare),
                  *[F.grouping(c).alias(flags[c]) for c in group_columns]))
    names = F.filter(F.array(*[F.when(F.col(flags[col]) == 0, F.lit(name))
                               for name, col, _ in specs]), lambda x: x.isNotNull())
    value = F.coalesce(*[F.when(F.col(flags[c]) == 0, F.col(c).cast("string"))
                         for c in group_columns])
    fare_only = F.col("report").isin([name for name, _, only in specs if only])
    return (agg.select(F.explode(names).alias("report"), value.alias("group_value"),
                       "total_passengers", "survived_count", "survival_rate_percent",
                       "avg_age", "avg_fare")
               .withColumn("survived_count",
                           F.when(~fare_only, F.col("survived_count")))
               .withColumn("survival_rate_percent",
                           F.when(~fare_only, F.col("survival_rate_percent")))
               .select(*REPORT_COLUMNS))


def report_from_table(long_table: DataFrame, report: str, group_column: str,
                      group_type: str, fare_only: bool = False) -> DataFrame:
    """One report of :func:`report_table` with its typed group column."""
    measures = (["total_passengers", "avg_fare", "avg_age"] if fare_only else
                ["total_passengers", "survived_count", "survival_rate_percent",
                 "avg_age", "avg_fare"])
    return (long_table.where(F.col("report") == report)
                      .select(F.col("group_value").cast(group_type).alias(group_column),
                              *measures))


def chart_series(long_table: DataFrame, charts: dict[str, tuple[str, str]],
                 numeric_reports: list[str]) -> DataFrame:
    """Bar series ``chart, position, label, value, value_label``.

    ``charts`` maps a chart to ``(report, measure)``. ``label`` is the group
    value as text (``None`` for the null group), ``value`` the measure as
    double (0.0 when null) and ``value_label`` its text with two decimals.
    Bars are numbered in ascending order of the typed group value, null
    first, so 9 comes before 10 for numeric groups. Each window spans one
    chart, whose size is its report's number of groups.
    """
    chart_of = {report: chart for chart, (report, _) in charts.items()}
    if len(chart_of) != len(charts):
        raise ValueError("each report feeds at most one chart")
    chart = F.coalesce(*[F.when(F.col("report") == r, F.lit(c)) for r, c in chart_of.items()])
    measure = F.coalesce(*[F.when(F.col("report") == report, F.col(m).cast("double"))
                           for report, m in charts.values()])
    numeric = F.col("report").isin(list(numeric_reports))
    rows = (long_table.where(F.col("report").isin(list(chart_of)))
                      .select(chart.alias("chart"), "group_value",
                              measure.alias("_measure"),
                              F.when(numeric, F.col("group_value").cast("double")).alias("_num"),
                              F.when(~numeric, F.col("group_value")).alias("_text")))
    order = Window.partitionBy("chart").orderBy(F.asc_nulls_first("_num"),
                                                F.asc_nulls_first("_text"))
    value = F.coalesce(F.col("_measure"), F.lit(0.0))
    return rows.select("chart",
                       F.row_number().over(order).cast("int").alias("position"),
                       F.coalesce(F.col("group_value"), F.lit("None")).alias("label"),
                       value.alias("value"),
                       fixed_decimals(value).alias("value_label"))

