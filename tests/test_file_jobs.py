"""Jobs that start from and end in CSV files, from Python and the command line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabletext import presets as P
from tabletext.cli import main
from tabletext.plans import files
from tabletext.plans.passengers import PASSENGER_TABLES, passenger_reports
from tabletext.sources.csv import read_csv, write_csv
from tabletext.sources.tables import read_table

from .compare import normalise, spark_rows


def test_csv_files_give_the_same_reports_as_tables(spark, sf_tiny, tmp_path, capfd):
    inputs = [str(tmp_path / name) for name in PASSENGER_TABLES]
    for name, path in zip(PASSENGER_TABLES, inputs):
        write_csv(read_table(spark, sf_tiny, name).repartition(3), path)
    out = str(tmp_path / "out")
    assert main(["passenger_csv_reports", *inputs, out, "--set", "multi_line=true", "--show", "0"]) == 0
    assert "Fill values\n  Age: " in capfd.readouterr().err
    expected = passenger_reports(spark, sf_tiny)
    for name in P.REPORT_NAMES:
        column = P.REPORT_GROUPS[name]
        report = files.read_report(spark, out, name)
        assert report.columns[0] == column
        wanted = expected.where(F.col("report") == name).select("total_passengers", "avg_fare", "avg_age")
        assert normalise(spark_rows(report.select(*wanted.columns))) == normalise(spark_rows(wanted))
        groups = [row[0] for row in report.collect()]
        assert groups == sorted(groups, key=lambda g: (g is not None, g))


def test_csv_without_load_time_and_with_other_columns(spark, tmp_path):
    # Made-up passengers; the extra column is ignored, the bad key becomes null.
    (tmp_path / "a.csv").write_text("Note,PassengerId,Survived,Sex,Fare\nx,1,1,female,8.5\ny,one,0,male,7\n")
    (tmp_path / "b.csv").write_text("PassengerId,Sex,Fare\n2,male,9.5\n")
    (tmp_path / "c.csv").write_text("PassengerId,Survived\n2,1\n")
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv", "c.csv")]
    reports = files.passenger_csv_reports(spark, *paths, str(tmp_path / "out"))
    by_sex = reports.where("report = 'survival_by_sex'").select("group_value", "total_passengers", "survived_count")
    assert sorted(map(tuple, by_sex.collect())) == [("female", 1, 1), ("male", 2, 1)]


def test_a_second_run_has_only_its_own_results(spark, tmp_path):
    # Made-up passengers; the first name holds a line break, a comma, a quote and a backslash.
    (tmp_path / "a.csv").write_text('PassengerId,Name,Survived,Sex\n1,"Roe, Mrs. Ann ""\\\nB",1,female\n')
    (tmp_path / "b.csv").write_text("Sex,PassengerId\nmale,2\n")
    (tmp_path / "c.csv").write_text("Survived,PassengerId\n1,2\n")
    (tmp_path / "d.csv").write_text("Survived,PassengerId\n")
    a, b, c, d = (str(tmp_path / f"{name}.csv") for name in "abcd")
    out = str(tmp_path / "out")
    assert files.latest_run(spark, out) is None
    runs = []
    for labels, survived in ((c, 2), (d, 1)):
        assert main(["passenger_chain_csv", a, b, labels, out, "--show", "0"]) == 0
        runs.append(files.latest_run(spark, out))
        by_class = files.read_report(spark, runs[-1], "survival_by_pclass").first()
        assert (by_class["total_passengers"], by_class["survived_count"]) == (2, survived)
        for chart in P.CHARTS:
            assert read_csv(spark, f"{runs[-1]}/charts/{chart}").count() > 0
        counts = {row["stage"]: int(row["row_count"]) for row in read_csv(spark, f"{runs[-1]}/row_counts").collect()}
        assert counts["features"] == 2 and counts["outcome_labels"] == survived - 1
    assert runs[0] != runs[1]
    names = spark.read.parquet(f"{runs[0]}/tables/passengers_labelled.parquet").select("Name").first()
    assert names[0] == 'Roe, Mrs. Ann "\\\nB'


def test_files_with_other_headers_are_refused(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "t" / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path / "t")).collect()


def test_inferred_types_with_a_quoted_newline(spark, tmp_path):
    # Made-up rows; the first name spans two lines.
    (tmp_path / "t.csv").write_text('id,name,x\n1,"Roe,\nAnn",1.5\n2,Lee,2.5\n')
    table = read_csv(spark, str(tmp_path / "t.csv"), infer_types=True)
    assert [t for _, t in table.dtypes] == ["int", "string", "double"]
    assert [tuple(r) for r in table.orderBy("id").collect()] == [(1, "Roe,\nAnn", 1.5), (2, "Lee", 2.5)]


def test_word_statistic_from_the_command_line(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\nto be,or\nnot to,be\n")
    out = str(tmp_path / "out")
    assert main(["csv_table_words", str(tmp_path / "t.csv"), out, "--set", "statistic=mean", "--show", "0"]) == 0
    assert read_csv(spark, out, infer_types=True).first()[0] == pytest.approx(13 / 6)


def test_text_report_refuses_an_existing_path(spark, tmp_path):
    (tmp_path / "t.txt").write_text("one two\n")
    out = str(tmp_path / "out")
    files.text_file_word_stats(spark, str(tmp_path / "t.txt"), out)
    with pytest.raises(Exception, match="(?i)exists"):
        files.text_file_word_stats(spark, str(tmp_path / "t.txt"), out)
