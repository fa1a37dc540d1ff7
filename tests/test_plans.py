"""Physical-plan checks: no Python on data paths, pruned scans, bounded
top-k, one scan for all reports."""

from __future__ import annotations

import pytest

from tabletext.plans import passengers as PP
from tabletext.plans import quality as PQ
from tabletext.plans import words as PW


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")

LAZY_QUERIES = [PW.text_top_words, PW.text_ascii_length_stats, PW.word_length_histogram_text,
                PW.text_word_stats_by_file, PW.text_top_words_by_file,
                PW.text_line_counts_by_file, PW.text_vocabulary_size,
                PW.text_vocabulary_size_approx, PW.tokenizer_comparison_by_file,
                PW.late_text_lines, PW.table_top_words, PW.table_word_length_stats,
                PQ.column_modes, PQ.missing_value_profile, PQ.repeated_passenger_keys,
                PQ.label_coverage_summary, PQ.fare_quantiles_by_pclass, PP.fare_group_by_pclass]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_evaluation(spark, sf_tiny, query):
    text = plan_text(query(spark, sf_tiny))
    assert not any(node in text for node in PYTHON_NODES)


def test_line_counts_read_only_needed_columns(spark, sf_tiny):
    text = plan_text(PW.text_line_counts_by_file(spark, sf_tiny))
    # line_id is read only as the key that spreads a narrow scan over the cores.
    assert ("ReadSchema: struct<file_name:string,line:string,written_at:timestamp>" in text
            or "ReadSchema: struct<line_id:bigint,file_name:string,line:string,"
               "written_at:timestamp>" in text)
    assert "line_no" not in text


def test_top_words_per_file_limits_before_the_shuffle(spark, sf_tiny):
    text = plan_text(PW.text_top_words_by_file(spark, sf_tiny))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_global_top_words_is_take_ordered(spark, sf_tiny):
    text = plan_text(PW.text_top_words(spark, sf_tiny))
    assert "TakeOrderedAndProject" in text


def test_reports_scan_features_once(spark, sf_tiny):
    features = PP.PassengerChain(spark, sf_tiny).features()
    text = plan_text(PP.passenger_report_table(features))
    assert text.count("Scan parquet") == 1
    assert "Expand" in text


def test_latest_row_per_key_combines_before_the_shuffle(spark, sf_tiny):
    chain = PP.PassengerChain(spark, sf_tiny)
    text = plan_text(PP.clean_manifest(PP.type_manifest(chain.merged()), chain.fill_values))
    assert "partial_min" in text
