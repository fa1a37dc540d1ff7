"""Data-quality jobs over the merged manifest and the labels, plus
per-class quantiles and the CSV export of the cleaned manifest.

All read the passenger chain's stages (see :class:`PassengerChain`), so the
merge join runs once however many of these jobs follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tabletext import presets as P
from tabletext.functions.values import null_if_spelled
from tabletext.operators.clean import normalize_nulls
from tabletext.operators.frequency import most_frequent
from tabletext.operators.profile import (category_spellings as spellings_of,
                                         conflicting_labels, label_coverage,
                                         missing_value_profile as profile_of, repeated_keys,
                                         validation_reasons)
from tabletext.operators.quantiles import approx_quantile, lower_quantiles, value_histogram
from tabletext.plans.passengers import PassengerChain, type_manifest
from tabletext.sources.csv import read_csv, write_csv
from tabletext.sources.literals import literal_rows
from tabletext.sources.stages import fresh_folder, run_folder, write_fresh
from tabletext.sources.tables import read_table


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent text of every attribute column after null spellings go.

    Ties go to the smallest text; a column without values has a null mode
    and count 0. One histogram over all eleven columns, then a map-side
    combined minimum per column, so high-cardinality columns (names,
    tickets) never gather in one task.
    """
    denulled = normalize_nulls(PassengerChain(spark, data_dir).merged())
    hist = value_histogram(denulled, P.ATTRIBUTES, value_type="string")
    modes = most_frequent(hist, by=["column_name"])
    names = literal_rows(spark, [(c,) for c in P.ATTRIBUTES], "column_name string")
    return (names.join(modes, on="column_name", how="left")
                 .select("column_name", "mode_value",
                         F.coalesce(F.col("mode_count"), F.lit(0)).cast("long").alias("mode_count"),
                         F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null")))


MEDIAN_COLUMNS = ["Pclass", "Age", "SibSp", "Parch", "Fare"]


def column_medians_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of each numeric column before imputation."""
    typed = type_manifest(PassengerChain(spark, data_dir).merged())
    medians = lower_quantiles(value_histogram(typed, MEDIAN_COLUMNS), {"median": 0.5},
                              by=["column_name"])
    names = literal_rows(spark, [(c,) for c in MEDIAN_COLUMNS], "column_name string")
    return (names.join(medians, on="column_name", how="left")
                 .select("column_name",
                         F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("non_null"),
                         F.col("median").cast("double").alias("median")))


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch medians of Age and Fare (1% rank error; 0.0 without values).

    One global aggregate with a bounded quantile sketch per column.
    """
    typed = type_manifest(PassengerChain(spark, data_dir).merged())
    return typed.agg(*[
        F.coalesce(approx_quantile(F.col(c), 0.5, P.ACCURACY_ONE_PERCENT),
                   F.lit(P.MEDIAN_FALLBACK)).cast("double").alias(f"{c.lower()}_median")
        for c in P.MEDIAN_FILLED])


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, true nulls, spelled nulls and unparseable numbers."""
    merged = PassengerChain(spark, data_dir).merged()
    return profile_of(merged, P.ATTRIBUTES, P.NUMERIC_TYPES)


def passing_rows(merged: DataFrame) -> DataFrame:
    """The rows that fail no check, unchanged: a filter, so nothing is copied."""
    return (validation_reasons(merged, P.KEY, P.NUMERIC_TYPES).where(F.size("reasons") == 0)
            .select(merged.columns))


def validate_passenger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows failing a check, with the sorted list of failed checks.

    Writes the failing rows, whole and with their reasons, as the quarantine
    table. :func:`passing_rows` gives the others.
    """
    merged = PassengerChain(spark, data_dir).merged()
    failed = validation_reasons(merged, P.KEY, P.NUMERIC_TYPES).where(F.size("reasons") > 0)
    path = write_fresh(failed, f"{run_folder(spark, 'outputs', data_dir)}/quarantined_passengers")
    return spark.read.schema(failed.schema).parquet(path).select(P.KEY, P.LOADED_AT, "reasons")


def repeated_passenger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on several merged rows: rows, distinct versions, time range."""
    merged = PassengerChain(spark, data_dir).merged()
    return repeated_keys(merged, P.KEY, P.LOADED_AT)


def label_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how outcome labels cover the unlabelled manifest."""
    unlabelled = read_table(spark, data_dir, "passengers_unlabelled").select(P.KEY)
    labels = read_table(spark, data_dir, "outcome_labels")
    return label_coverage(unlabelled, labels, P.KEY, P.LABEL)


def conflicting_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose trimmed non-null labels disagree."""
    labels = read_table(spark, data_dir, "outcome_labels")
    return conflicting_labels(labels, P.KEY, P.LABEL)


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of Sex and Embarked with counts and normalised values."""
    merged = PassengerChain(spark, data_dir).merged()
    denulled = merged.select(*[null_if_spelled(F.col(c)).alias(c) for c in ("Sex", "Embarked")])
    return spellings_of(denulled, lower=["Sex"], upper=["Embarked"])


def fare_quantiles_by_pclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower quartiles and median of fare, median age, per class.

    Fare and age share one histogram keyed by (class, column, value) and one
    bucketed quantile pass; each class is a group, so a class holding a
    third of all passengers is still cut into buckets.
    """
    features = PassengerChain(spark, data_dir).features()
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in ("Fare", "Age")])
    hist = (features.select("Pclass", F.inline(pairs))
                    .groupBy("Pclass", "column_name", "value")
                    .agg(F.count(F.lit(1)).alias("count")))
    quantiles = lower_quantiles(hist, {"q1": 0.25, "median": 0.5, "q3": 0.75},
                                by=["Pclass", "column_name"])

    def pick(column, measure):
        return F.max(F.when(F.col("column_name") == column, F.col(measure)))

    return (quantiles.groupBy("Pclass")
                     .agg(pick("Fare", "n").cast("long").alias("passengers"),
                          pick("Fare", "q1").alias("fare_q1"),
                          pick("Fare", "median").alias("fare_median"),
                          pick("Fare", "q3").alias("fare_q3"),
                          pick("Age", "median").alias("age_median")))


def age_fare_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch medians of fare and age per class (1% rank error)."""
    features = PassengerChain(spark, data_dir).features()
    return features.groupBy("Pclass").agg(
        F.count(F.lit(1)).alias("passengers"),
        approx_quantile(F.col("Fare"), 0.5, P.ACCURACY_ONE_PERCENT).alias("fare_median"),
        approx_quantile(F.col("Age"), 0.5, P.ACCURACY_ONE_PERCENT).alias("age_median"))


def export_cleaned_passengers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned manifest as one CSV file with a header and read it
    back with the cleaned types.

    Every value is quoted (quotes doubled), edge spaces are kept and
    timestamps carry microseconds and offset, so the file reads back to the
    same rows. One file means one writer task: it reads the compressed files
    of the cleaned stage, which is computed in parallel. The file is read back
    in parallel too, unless a value holds a line break: then only a reader
    that starts at the top can tell where rows end.
    """
    cleaned = PassengerChain(spark, data_dir).cleaned()
    path = fresh_folder(f"{run_folder(spark, 'outputs', data_dir)}/cleaned_passengers_csv")
    write_csv(cleaned.coalesce(1), path)
    schema: StructType = cleaned.schema
    texts = [F.col(field.name) for field in schema if field.dataType == StringType()]
    line_breaks = not cleaned.where(F.concat_ws("", *texts).rlike(r"[\r\n]")).isEmpty()
    return read_csv(spark, path, schema=schema, multi_line=line_breaks)
