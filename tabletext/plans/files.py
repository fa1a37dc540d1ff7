"""File-to-file jobs: the passenger chain from CSV files to CSV reports, and
word statistics of a CSV table or of plain-text files.

These take paths, read with the CSV or text reader, run the same operators
as the table jobs and write with the matching sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext import presets as P
from tabletext.console import tell
from tabletext.functions.text import row_text
from tabletext.operators.frequency import top_k
from tabletext.operators.quantiles import approx_quantile
from tabletext.operators.words import explode_words, occurrence_moments, word_counts
from tabletext.plans.passengers import PASSENGER_TABLES, PassengerChain, run_chain
from tabletext.plans.words import word_stats_report_text
from tabletext.sources.csv import read_csv, write_csv
from tabletext.sources.literals import literal_rows
from tabletext.sources.stages import child_folders, fresh_folder, path_exists
from tabletext.sources.tables import SCHEMAS, table_path
from tabletext.sources.text import read_text, write_text

# Written after all other results of a passenger run, so it tells whether the run is complete.
LAST_WRITTEN = "row_counts"

TABLE_STATISTICS = ("count", "mean", "median", "standard_deviation")


def table_word_statistic(table: DataFrame, statistic: str,
                         median_accuracy: int = 10000) -> DataFrame:
    """One ASCII-word statistic over every cell of ``table``.

    ``count`` gives ``word, count``; ``mean``, ``median`` (sketch, rank
    error 1/``median_accuracy``) and ``standard_deviation`` give a one-row
    table named ``word_<statistic>``.
    """
    occurrences = explode_words(table, row_text(table.columns), "ascii")
    if statistic == "count":
        return word_counts(occurrences)
    length = F.length("word")
    if statistic == "mean":
        return occurrences.agg(F.avg(length).alias("word_mean"))
    if statistic == "median":
        return occurrences.agg(approx_quantile(length, 0.5, median_accuracy).cast("int")
                               .alias("word_median"))
    if statistic == "standard_deviation":
        return occurrences.agg(F.stddev_samp(length).alias("word_standard_deviation"))
    raise ValueError(f"statistic must be one of {TABLE_STATISTICS}")


def csv_table_words(spark: SparkSession, input_path: str, output_path: str,
                    statistic: str = "count", show: int = 30) -> DataFrame:
    """Read a CSV table (header, all text), compute one word statistic over
    all its cells and write it as CSV, one part file per partition.

    For ``count`` the rows are written by count descending then word, and
    the ``show`` most frequent words are printed.
    """
    table = read_csv(spark, input_path)
    result = table_word_statistic(table, statistic)
    if statistic == "count":
        result = result.orderBy(F.desc("count"), F.asc("word"))
    write_csv(result, output_path)
    written = read_csv(spark, output_path, schema=result.schema)
    if statistic == "count":
        tell("Most frequent words", {row["word"]: row["count"] for row in top_k(written, show).collect()})
    return written


def text_file_word_stats(spark: SparkSession, input_path: str, output_path: str,
                         median_accuracy: int = 100, mode: str = "errorifexists") -> DataFrame:
    """Word-length summary of plain-text files (Unicode tokenizer).

    Returns ``word_mean, word_median, word_standard_deviation, report`` and
    writes the three-line report as text to ``output_path``, refusing an
    existing path unless ``mode`` says otherwise.
    """
    occurrences = explode_words(read_text(spark, input_path), "line", "unicode")
    stats = occurrence_moments(occurrences, median_accuracy=median_accuracy).select(
        "word_mean",
        F.coalesce(F.col("word_median").cast("double"), F.lit(0.0)).alias("word_median"),
        "word_standard_deviation")
    stats = stats.withColumn("report", word_stats_report_text(
        F.col("word_mean"), F.col("word_median"), F.col("word_standard_deviation")))
    row = stats.first()
    result = literal_rows(spark, [tuple(row)], stats.schema)
    write_text(result.select("report").coalesce(1), output_path, mode=mode)
    return result


def passenger_chain_csv(spark: SparkSession, labelled_path: str, unlabelled_path: str,
                        labels_path: str, output_path: str, multi_line: bool = True) -> DataFrame:
    """The passenger chain from CSV files to a folder that may hold earlier results.

    Does what :func:`passenger_csv_reports` does, in a new folder below
    ``output_path`` for each run. No run touches the results of another;
    :func:`latest_run` names the folder of the newest complete one.
    """
    run = fresh_folder(output_path)
    tell("Results", {"folder": run})
    return passenger_csv_reports(spark, labelled_path, unlabelled_path, labels_path, run, multi_line)


def latest_run(spark: SparkSession, output_path: str) -> str | None:
    """The folder of the newest complete run of :func:`passenger_chain_csv`, if any."""
    runs = [f"{output_path.rstrip('/')}/{name}" for name in reversed(child_folders(spark, output_path))]
    return next((run for run in runs if path_exists(spark, f"{run}/{LAST_WRITTEN}/_SUCCESS")), None)


def passenger_csv_reports(spark: SparkSession, labelled_path: str, unlabelled_path: str,
                          labels_path: str, output_path: str, multi_line: bool = True) -> DataFrame:
    """The passenger chain from CSV files (or folders of them) to report files.

    Writes each report as CSV to ``<output_path>/<report name>``, each chart
    series to ``charts/<chart name>``, the row counts to ``row_counts``, the typed
    input tables to ``tables`` and every stage to ``stages`` beside them, and
    returns the long report table. An existing ``output_path/tables`` is an error.

    Columns are matched by header name, which all files of a table must have in
    the same order. One that is missing (such as ``loaded_at``) is null, as is a
    key that is no whole number. Turn ``multi_line`` off if no value holds a line
    break: large files are then read by several tasks each.
    """
    output_path = output_path.rstrip("/")
    for name, path in zip(PASSENGER_TABLES, (labelled_path, unlabelled_path, labels_path)):
        rows = read_csv(spark, path, multi_line=multi_line)
        columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None).cast("string"))
                   .try_cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
        rows.select(*columns).write.mode("errorifexists").parquet(table_path(f"{output_path}/tables", name))
    chain = PassengerChain(spark, f"{output_path}/tables", folder=f"{output_path}/stages")
    reports = run_chain(chain)
    write_chain_reports(chain, output_path)
    charts = {name: chain.charts().where(F.col("chart") == name) for name in P.CHARTS}
    write_report_set(charts, f"{output_path}/charts", sort_by={name: ["position"] for name in charts})
    write_csv(chain.row_counts(), f"{output_path}/{LAST_WRITTEN}", single_file=True)
    return reports


def write_chain_reports(chain: PassengerChain, base: str) -> None:
    """Write the chain's seven reports as a report set, ordered by group."""
    reports = {name: chain.spark.read.parquet(chain.report_table_path(name)) for name in P.REPORT_NAMES}
    write_report_set(reports, base, sort_by={name: [P.REPORT_GROUPS[name]] for name in reports})


def write_report_set(reports: dict[str, DataFrame], base: str,
                     sort_by: dict[str, list[str]] | None = None) -> None:
    """Write each named report to ``base/<name>`` as one CSV file."""
    for name, report in reports.items():
        keys = (sort_by or {}).get(name)
        ordered = report.repartition(1)
        if keys:
            ordered = ordered.sortWithinPartitions(*keys)
        write_csv(ordered, f"{base.rstrip('/')}/{name}")


def read_report(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read report ``name`` of a report set, inferring its column types."""
    return read_csv(spark, f"{base.rstrip('/')}/{name}", infer_types=True, multi_line=False)
