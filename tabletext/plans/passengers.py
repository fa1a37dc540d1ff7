"""The passenger chain: merge, clean, derive features, report, chart.

Each step is a pure DataFrame transformation (``merge_manifests``,
``type_manifest``, ``clean_manifest``, ``add_features``); :class:`PassengerChain`
runs them as stages written to the shared work folder, so a later step reads
a compact Parquet stage instead of recomputing the join, and a stopped run
resumes from the last complete stage. Query functions at the bottom take
``(spark, data_dir)`` and return the result as a DataFrame.
"""

from __future__ import annotations

import hashlib
import logging
import pathlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext import presets as P
from tabletext.console import tell
from tabletext.functions.features import (bucket, cabin_deck, extract_title, family_size,
                                          is_alone)
from tabletext.operators.clean import (cast_columns, fill_missing, fit_fill_values,
                                       keep_first_per_key, latest_first, normalize_case,
                                       normalize_nulls)
from tabletext.functions.values import round_half_up
from tabletext.operators.combine import align_columns, attach_labels, union_by_name
from tabletext.operators.history import version_history
from tabletext.operators.reports import (chart_series, fare_stats, outcome_stats,
                                         report_from_table, report_table)
from tabletext.sources.stages import (StageStore, fingerprint, input_signature,
                                      run_folder, sorted_output, write_fresh)
from tabletext.sources.literals import literal_rows
from tabletext.sources.tables import read_passenger_tables, read_table, table_path

log = logging.getLogger("tabletext")

PASSENGER_TABLES = ["passengers_labelled", "passengers_unlabelled", "outcome_labels"]


# --- transformations -------------------------------------------------------

def merge_manifests(labelled: DataFrame, unlabelled: DataFrame, labels: DataFrame,
                    key: str = P.KEY) -> DataFrame:
    """Labelled rows unchanged, plus each unlabelled row with its label(s).

    An unlabelled row gets one row per matching label, or one row with a
    null label; labels matching no row add nothing. Columns follow the
    labelled table. Nothing is trimmed, cast or normalised.
    """
    labelled_rest = attach_labels(unlabelled, labels, key)
    return union_by_name(labelled, align_columns(labelled_rest, labelled))


def type_manifest(merged: DataFrame, types: dict[str, str] = P.NUMERIC_TYPES,
                  strict: bool = False) -> DataFrame:
    """Missing spellings to null, then numeric text to int or double."""
    return cast_columns(normalize_nulls(merged), types, strict=strict)


def fit_manifest_fills(typed: DataFrame) -> dict[str, object]:
    """The four global fill values (medians of Age, Fare; modes of Cabin,
    Embarked) over all typed rows, repeats included."""
    return fit_fill_values(typed, P.MEDIAN_FILLED, P.MODE_FILLED,
                           median_fallback=P.MEDIAN_FALLBACK, mode_fallback=P.MODE_FALLBACK)


def clean_manifest(typed: DataFrame, fills: dict[str, object], key: str = P.KEY) -> DataFrame:
    """Fill, normalise case and keep one row per key.

    The surviving row of a key has the greatest ``loaded_at``; ties go to the
    smallest label (null first) and then the smallest other columns in
    order. The fill happens before deduplication, as does case folding, so
    ``s`` and ``S`` count apart for the Embarked mode.
    """
    filled = fill_missing(typed, fills)
    normalised = normalize_case(filled, lower=["Sex"], upper=["Embarked"])
    return keep_first_per_key(normalised, [key], [latest_first(F.col(P.LOADED_AT))])


def add_features(cleaned: DataFrame) -> DataFrame:
    """Append FamilySize, IsAlone, Title, AgeGroup, FareGroup and Deck."""
    size = family_size(F.col("SibSp"), F.col("Parch"))
    return cleaned.withColumns({
        "FamilySize": size,
        "IsAlone": is_alone(size),
        "Title": extract_title(F.col("Name")),
        "AgeGroup": bucket(F.col("Age"), P.AGE_EDGES, P.AGE_LABELS),
        "FareGroup": bucket(F.col("Fare"), P.FARE_EDGES, P.FARE_LABELS),
        "Deck": cabin_deck(F.col("Cabin"), P.UNKNOWN_DECK),
    })


def passenger_report_table(features: DataFrame) -> DataFrame:
    """The seven reports as one long table (one grouping-sets aggregate)."""
    single = {name: cols for name, cols in P.OUTCOME_REPORTS.items()}
    return report_table(features, single, {P.FARE_REPORT: P.FARE_REPORT_GROUP})


def report_group_types(features: DataFrame) -> dict[str, str]:
    """Report name -> Spark type name of its group column."""
    types = {f.name: f.dataType.simpleString() for f in features.schema.fields}
    out = {name: types[cols[0]] for name, cols in P.OUTCOME_REPORTS.items()}
    out[P.FARE_REPORT] = types[P.FARE_REPORT_GROUP]
    return out


def passenger_charts(reports: DataFrame, group_types: dict[str, str]) -> DataFrame:
    """The six chart series from the long report table."""
    numeric = [name for name, t in group_types.items() if t in ("int", "bigint", "double")]
    return chart_series(reports, P.CHARTS, numeric)


# --- stages ----------------------------------------------------------------

def _code_digest() -> str:
    """Hash of this package's source, so a code change invalidates stages.

    A package shipped as an archive has no source files on disk; its
    version (part of every fingerprint) stands in for the source then.
    """
    root = pathlib.Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    sources = sorted(root.rglob("*.py")) if root.is_dir() else []
    for path in sources:
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16] if sources else "packaged"


class PassengerChain:
    """The chain over one folder of passenger tables, stage by stage.

    Stages (``merged``, ``fill_values``, ``cleaned``, ``features``,
    ``reports``, ``report_tables/<name>``, ``charts``, ``row_counts``) are
    Parquet folders under ``run_folder(spark, "passenger_chain", data_dir)``
    in the shared work folder. With ``resume`` a complete stage built from
    the same inputs and code is reused; a partial one is rebuilt.
    """

    def __init__(self, spark: SparkSession, data_dir: str, resume: bool = True,
                 folder: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.resume = resume
        paths = [table_path(data_dir, t) for t in PASSENGER_TABLES]
        signature = fingerprint(input_signature(spark, paths), _code_digest())
        self.store = StageStore(spark, folder or run_folder(spark, "passenger_chain", data_dir),
                                signature)
        self._counts: dict[str, int] = {}

    def _stage(self, name: str, build, sort_by=None, small: bool = False) -> DataFrame:
        if self.resume and self.store.is_complete(name):
            log.info("stage %s reused", name)
            return self.store.read(name)
        self.store.write(name, build(), sort_by=sort_by, small=small)
        return self.store.read(name)

    def count(self, stage: str) -> int:
        """Rows of a raw table or of a written stage, counted once.

        The count scans Parquet without decoding any column, so it costs a
        listing and the row-group footers rather than a pass over the data.
        """
        if stage not in self._counts:
            if stage in PASSENGER_TABLES:
                source = read_table(self.spark, self.data_dir, stage)
            else:
                source = self.store.read(stage)
            self._counts[stage] = source.count()
        return self._counts[stage]

    def merged(self) -> DataFrame:
        def build():
            return merge_manifests(*read_passenger_tables(self.spark, self.data_dir))
        return self._stage("merged", build)

    def typed(self) -> DataFrame:
        return type_manifest(self.merged())

    @cached_property
    def fill_values(self) -> dict[str, object]:
        name = "fill_values"
        if not (self.resume and self.store.is_complete(name)):
            fills = fit_manifest_fills(self.typed())
            row = literal_rows(
                self.spark,
                [(float(fills["Age"]), float(fills["Fare"]), fills["Cabin"], fills["Embarked"])],
                "age_fill double, fare_fill double, cabin_fill string, embarked_fill string")
            self.store.write(name, row, small=True)
        stored = self.store.read(name).first()
        return {"Age": stored["age_fill"], "Fare": stored["fare_fill"],
                "Cabin": stored["cabin_fill"], "Embarked": stored["embarked_fill"]}

    def cleaned(self) -> DataFrame:
        merged = self.merged()

        def build():
            return clean_manifest(type_manifest(merged), self.fill_values)
        return self._stage("cleaned", build, sort_by=[P.KEY])

    def features(self) -> DataFrame:
        cleaned = self.cleaned()
        return self._stage("features", lambda: add_features(cleaned), sort_by=[P.KEY])

    def reports(self) -> DataFrame:
        """The long report table; also writes each report as its own table
        under ``report_tables/<name>``, sorted by its group column."""
        features = self.features()
        reports = self._stage("reports", lambda: passenger_report_table(features),
                              sort_by=["report", "group_value"], small=True)
        types = report_group_types(features)
        for name, group_type in types.items():
            folder = f"report_tables/{name}"
            if self.resume and self.store.is_complete(folder):
                continue
            column = (P.OUTCOME_REPORTS.get(name) or [P.FARE_REPORT_GROUP])[0]
            table = report_from_table(reports, name, column, group_type,
                                      fare_only=(name == P.FARE_REPORT))
            self.store.write(folder, table, sort_by=[column], small=True)
        return reports

    def charts(self) -> DataFrame:
        reports = self.reports()
        types = report_group_types(self.features())
        return self._stage("charts", lambda: passenger_charts(reports, types),
                           sort_by=["chart", "position"], small=True)

    def row_counts(self) -> DataFrame:
        """``(stage, row_count)`` for the raw tables and the three stages."""
        name = "row_counts"
        if self.resume and self.store.is_complete(name):
            return self.store.read(name)
        self.features()
        wanted = PASSENGER_TABLES + ["merged", "cleaned", "features"]
        table = literal_rows(self.spark, [(s, self.count(s)) for s in wanted],
                             "stage string, row_count bigint")
        self.store.write(name, table, small=True)
        return self.store.read(name)

    def report_table_path(self, name: str) -> str:
        return self.store.path(f"report_tables/{name}")


def run_chain(chain: PassengerChain) -> DataFrame:
    """Complete every stage of ``chain``, print its fill values and row counts,
    and return the long report table."""
    chain.charts()
    tell("Fill values", chain.fill_values)
    tell("Rows", {row["stage"]: row["row_count"] for row in chain.row_counts().collect()})
    return chain.reports()


# --- outputs of single queries ---------------------------------------------

def write_output(spark: SparkSession, data_dir: str, name: str, df: DataFrame,
                 sort_by: list | None = None, small: bool = False) -> DataFrame:
    """Write a query's result table as a new copy and read it back.

    Earlier copies stay where they are; the newest complete one is current.
    ``small`` marks a result bounded by its number of groups (a report),
    which is written as one sorted file.
    """
    base = f"{run_folder(spark, 'outputs', data_dir)}/{name}"
    return spark.read.parquet(write_fresh(sorted_output(df, sort_by, small), base))


# --- query functions: (spark, data_dir) -> DataFrame ------------------------

def merge_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged manifest: labelled rows plus labelled-up unlabelled rows.

    Prints the row count of each input and of the merged table on every run.
    """
    chain = PassengerChain(spark, data_dir)
    merged = chain.merged()
    tell("Rows", {stage: chain.count(stage) for stage in PASSENGER_TABLES + ["merged"]})
    return merged


def clean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned manifest: typed, imputed, case-normalised, one row per key.

    Prints the fill values and the row counts before and after cleaning on
    every run.
    """
    chain = PassengerChain(spark, data_dir)
    cleaned = chain.cleaned()
    tell("Fill values", chain.fill_values)
    tell("Rows", {stage: chain.count(stage) for stage in ("merged", "cleaned")})
    return cleaned


def derive_passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned manifest with the six derived features."""
    return PassengerChain(spark, data_dir).features()


def passenger_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven grouped reports as one long table."""
    return PassengerChain(spark, data_dir).reports()


def report_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six chart-ready bar series built from the reports."""
    return PassengerChain(spark, data_dir).charts()


def passenger_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain, resumable; returns the long report table.

    Writes every stage, the seven report tables, the chart series and the
    per-stage row counts; the fill values are a stage too. Prints the fill
    values and row counts, also when all stages were complete already.
    """
    return run_chain(PassengerChain(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each raw table and of the merged, cleaned and feature stages."""
    return PassengerChain(spark, data_dir).row_counts()


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four fill values of the cleaning step as one row."""
    chain = PassengerChain(spark, data_dir)
    chain.fill_values
    return chain.store.read("fill_values")


def _typed_report(spark: SparkSession, data_dir: str, name: str,
                  group_columns: list[str]) -> DataFrame:
    features = PassengerChain(spark, data_dir).features()
    report = outcome_stats(features, group_columns)
    return write_output(spark, data_dir, name, report, sort_by=group_columns or None, small=True)


def survival_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per sex."""
    return _typed_report(spark, data_dir, "survival_by_sex", ["Sex"])


def survival_by_pclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per ticket class."""
    return _typed_report(spark, data_dir, "survival_by_pclass", ["Pclass"])


def survival_by_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per port of embarkation."""
    return _typed_report(spark, data_dir, "survival_by_embarked", ["Embarked"])


def survival_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per age group (alphabetical order)."""
    return _typed_report(spark, data_dir, "survival_by_age_group", ["AgeGroup"])


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per family size."""
    return _typed_report(spark, data_dir, "survival_by_family_size", ["FamilySize"])


def survival_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per name title (exact text, empty title included)."""
    return _typed_report(spark, data_dir, "survival_by_title", ["Title"])


def survival_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome measures over all passengers, one row."""
    return _typed_report(spark, data_dir, "survival_overall", [])


def survival_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per ticket class and sex."""
    return _typed_report(spark, data_dir, "survival_by_class_and_sex", ["Pclass", "Sex"])


def survival_by_fare_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per fare group."""
    return _typed_report(spark, data_dir, "survival_by_fare_group", ["FareGroup"])


def survival_by_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per cabin deck."""
    return _typed_report(spark, data_dir, "survival_by_deck", ["Deck"])


def survival_by_is_alone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report for passengers alone or with family."""
    return _typed_report(spark, data_dir, "survival_by_is_alone", ["IsAlone"])


def survival_by_sex_and_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per sex and age group."""
    return _typed_report(spark, data_dir, "survival_by_sex_and_age_group", ["Sex", "AgeGroup"])


def survival_by_embarked_and_pclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report per port and ticket class."""
    return _typed_report(spark, data_dir, "survival_by_embarked_and_pclass",
                         ["Embarked", "Pclass"])


def fare_by_pclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger count, mean fare and mean age per ticket class."""
    features = PassengerChain(spark, data_dir).features()
    return write_output(spark, data_dir, "fare_by_pclass", fare_stats(features, "Pclass"),
                        sort_by=["Pclass"], small=True)


def outcome_by_ticket_group_size(features: DataFrame) -> DataFrame:
    """Outcome report by ``TicketGroupSize``, the passengers who share a ticket.

    One row of counts and sums per ticket is made first and then summed per
    size, so passengers are never joined or gathered by ticket. Every passenger
    without a ticket is a group of one.
    """
    known = F.col("Ticket").isNotNull()
    sums = [F.sum(F.col(c)).alias(c) for c in ("Survived", "Age", "Fare")]
    counts = [F.count(c).alias(f"n_{c}") for c in ("Survived", "Age", "Fare")]
    tickets = (features.groupBy("Ticket").agg(F.count("*").alias("n"), *sums, *counts)
               .withColumn("TicketGroupSize", F.when(known, F.col("n")).otherwise(1).cast("int")))

    def mean(column):  # null when there is nothing to average
        return F.try_divide(F.sum(column), F.sum(f"n_{column}"))

    return tickets.groupBy("TicketGroupSize").agg(
        F.sum("n").alias("total_passengers"), F.sum("Survived").cast("long").alias("survived_count"),
        round_half_up(mean("Survived") * 100).alias("survival_rate_percent"),
        round_half_up(mean("Age")).alias("avg_age"), round_half_up(mean("Fare")).alias("avg_fare"))


def survival_by_ticket_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome report by how many cleaned passengers share the ticket."""
    report = outcome_by_ticket_group_size(PassengerChain(spark, data_dir).features())
    return write_output(spark, data_dir, "survival_by_ticket_group_size", report,
                        sort_by=["TicketGroupSize"], small=True)


MERGED_TITLES = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}


def title_normalisation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's report figures next to those after rare spellings are merged.

    A merged title's means are over all its passengers, not over the spellings' means.
    """
    features = PassengerChain(spark, data_dir).features()
    merged = F.coalesce(*[F.when(F.col("Title") == a, F.lit(b)) for a, b in MERGED_TITLES.items()], F.col("Title"))
    by_title = outcome_stats(features, ["Title"]).withColumn("merged_title", merged)
    by_merged = outcome_stats(features.select(merged.alias("m"), "Survived", "Age", "Fare"), ["m"])
    by_merged = by_merged.select("m", *[F.col(c).alias(f"merged_{c}") for c in by_merged.columns if c != "m"])
    joined = by_title.join(by_merged, by_title.merged_title.eqNullSafe(by_merged.m))
    report = joined.select("Title", "merged_title", *[c for c in by_title.columns if c not in ("Title", "merged_title")],
                           *[c for c in by_merged.columns if c != "m"])
    return write_output(spark, data_dir, "title_normalisation_report", report, sort_by=["Title"], small=True)


COMPARED_FEATURES = ["Sex", "Pclass", "Embarked", "AgeGroup", "FamilySize", "Title"]


def manifest_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the labelled and the unlabelled manifest differ, group by group.

    Per feature and value: passengers, their share of the manifest and their
    outcome rate, for either half. A passenger whose key is in the labelled
    manifest, null included, belongs to that half.
    """
    keys = (read_table(spark, data_dir, "passengers_labelled").select(F.col(P.KEY).alias("k")).distinct()
            .withColumn("labelled", F.lit(True)))
    features = PassengerChain(spark, data_dir).features()
    halves = (features.join(keys, features[P.KEY].eqNullSafe(keys.k), "left")
              .withColumn("labelled", F.coalesce("labelled", F.lit(False))))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("group_value"))
                      for c in COMPARED_FEATURES])
    groups = halves.select("labelled", "Survived", F.inline(pairs)).groupBy("feature", "group_value").agg(
        *[m for half in ("labelled", "unlabelled") for m in (
            F.count_if(F.col("labelled") == (half == "labelled")).alias(f"{half}_passengers"),
            F.avg(F.when(F.col("labelled") == (half == "labelled"), F.col("Survived"))).alias(f"{half}_rate"))])
    totals = groups.groupBy("feature").agg(*[F.sum(f"{h}_passengers").alias(f"{h}_total")
                                             for h in ("labelled", "unlabelled")])
    columns = [c for h in ("labelled", "unlabelled") for c in (
        F.col(f"{h}_passengers"),
        round_half_up(F.try_divide(F.col(f"{h}_passengers") * 100, F.col(f"{h}_total"))).alias(f"{h}_share_percent"),
        round_half_up(F.col(f"{h}_rate") * 100).alias(f"{h}_survival_rate_percent"))]
    return groups.join(totals, "feature").select("feature", "group_value", *columns)


def fare_group_by_pclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers in each fare group within each ticket class."""
    features = PassengerChain(spark, data_dir).features()
    return (features.groupBy("Pclass", "FareGroup")
                    .agg(F.count(F.lit(1)).alias("passengers")))


def preview_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first passengers by key (null key first) with their features."""
    features = PassengerChain(spark, data_dir).features()
    return (features.orderBy(F.asc_nulls_first(P.KEY)).limit(P.PREVIEW_ROWS)
                    .select(*P.PREVIEW_COLUMNS))



FILLED_FEATURES = {"AgeGroup": "Age", "FareGroup": "Fare", "Embarked": "Embarked", "Deck": "Cabin"}


def features_with_fills(typed: DataFrame, fills: dict[str, object]) -> DataFrame:
    """:func:`add_features` of the cleaned manifest, with a column
    ``<name>_filled`` for each source column of :data:`FILLED_FEATURES`.

    It says whether the passenger's value was missing and filled. Where equal
    rows tie for a passenger, it was filled only if it was missing in all of them.
    """
    flags = {f"{c}_filled": F.col(c).isNull() for c in FILLED_FEATURES.values()}
    filled = normalize_case(fill_missing(typed.withColumns(flags), fills), lower=["Sex"], upper=["Embarked"])
    alike = filled.groupBy(*typed.columns).agg(*[F.bool_and(c).alias(c) for c in flags])
    return add_features(keep_first_per_key(alike, [P.KEY], [latest_first(F.col(P.LOADED_AT))]))


def imputation_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group of the features that rest on filled values: all passengers, those
    who are in it only through a filled value, and the outcome rate with and without them."""
    chain = PassengerChain(spark, data_dir)
    features = features_with_fills(chain.typed(), chain.fill_values)
    groups = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("group_value"),
                                F.col(f"{source}_filled").alias("filled")) for name, source in FILLED_FEATURES.items()])
    known = F.when(~F.col("filled"), F.col(P.LABEL))
    report = features.select(P.LABEL, F.inline(groups)).groupBy("feature", "group_value").agg(
        F.count("*").alias("total_passengers"), F.count_if("filled").alias("filled_passengers"),
        round_half_up(F.avg(P.LABEL) * 100).alias("survival_rate_percent"),
        round_half_up(F.avg(known) * 100).alias("known_survival_rate_percent"))
    return write_output(spark, data_dir, "imputation_effect_report", report, sort_by=["feature", "group_value"], small=True)


def passenger_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each passenger's raw manifest row, with its period of validity."""
    manifests = [read_table(spark, data_dir, f"passengers_{source}").withColumn("source", F.lit(source))
                 for source in ("labelled", "unlabelled")]
    rows = manifests[0].unionByName(manifests[1], allowMissingColumns=True)
    history = version_history(rows, P.KEY, P.LOADED_AT, [*P.ATTRIBUTES, "source"])
    return write_output(spark, data_dir, "passenger_version_history", history, sort_by=[P.KEY, "version"])
