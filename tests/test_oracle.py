"""Each query against its reference SQL run in DuckDB on the same tables.

Runs on the regular sf0.01 tables and on the ``odd`` copy, whose nulls,
repeated rows and repeated keys exercise the cleaning rules.
"""

from __future__ import annotations

import pytest

from tabletext.plans import passenger_sql as PS
from tabletext.plans import passengers as PP
from tabletext.plans import quality as PQ
from tabletext.plans import word_sql as WS
from tabletext.plans import words as PW
from tabletext.streaming import passengers as SP
from tabletext.streaming import text as ST

from .compare import diff, duckdb_rows

CASES = [
    (PP.merge_passengers, PS.MERGE_PASSENGERS_SQL),
    (PP.clean_passengers, PS.CLEAN_PASSENGERS_SQL),
    (PP.derive_passenger_features, PS.DERIVE_PASSENGER_FEATURES_SQL),
    (PP.passenger_reports, PS.PASSENGER_REPORTS_SQL),
    (PP.report_chart_series, PS.REPORT_CHART_SERIES_SQL),
    (PP.passenger_end_to_end, PS.PASSENGER_END_TO_END_SQL),
    (PP.stage_row_counts, PS.STAGE_ROW_COUNTS_SQL),
    (PP.imputation_values, PS.IMPUTATION_VALUES_SQL),
    (PP.survival_by_sex, PS.SURVIVAL_BY_SEX_SQL),
    (PP.survival_by_pclass, PS.SURVIVAL_BY_PCLASS_SQL),
    (PP.survival_by_embarked, PS.SURVIVAL_BY_EMBARKED_SQL),
    (PP.survival_by_age_group, PS.SURVIVAL_BY_AGE_GROUP_SQL),
    (PP.survival_by_family_size, PS.SURVIVAL_BY_FAMILY_SIZE_SQL),
    (PP.survival_by_title, PS.SURVIVAL_BY_TITLE_SQL),
    (PP.survival_overall, PS.SURVIVAL_OVERALL_SQL),
    (PP.survival_by_class_and_sex, PS.SURVIVAL_BY_CLASS_AND_SEX_SQL),
    (PP.survival_by_fare_group, PS.SURVIVAL_BY_FARE_GROUP_SQL),
    (PP.survival_by_deck, PS.SURVIVAL_BY_DECK_SQL),
    (PP.survival_by_is_alone, PS.SURVIVAL_BY_IS_ALONE_SQL),
    (PP.survival_by_sex_and_age_group, PS.SURVIVAL_BY_SEX_AND_AGE_GROUP_SQL),
    (PP.survival_by_embarked_and_pclass, PS.SURVIVAL_BY_EMBARKED_AND_PCLASS_SQL),
    (PP.fare_by_pclass, PS.FARE_BY_PCLASS_SQL),
    (PP.fare_group_by_pclass, PS.FARE_GROUP_BY_PCLASS_SQL),
    (PP.preview_passengers, PS.PREVIEW_PASSENGERS_SQL),
    (PP.survival_by_ticket_group_size, PS.SURVIVAL_BY_TICKET_GROUP_SIZE_SQL),
    (PP.title_normalisation_report, PS.TITLE_NORMALISATION_REPORT_SQL),
    (PP.manifest_comparison_report, PS.MANIFEST_COMPARISON_REPORT_SQL),
    (PP.imputation_effect_report, PS.IMPUTATION_EFFECT_REPORT_SQL),
    (PP.passenger_version_history, PS.PASSENGER_VERSION_HISTORY_SQL),
    (PW.text_word_index, WS.TEXT_WORD_INDEX_SQL),
    (PW.text_file_keywords, WS.TEXT_FILE_KEYWORDS_SQL),
    (PW.text_repeated_lines, WS.TEXT_REPEATED_LINES_SQL),
    (PW.word_length_histogram_by_file, WS.WORD_LENGTH_HISTOGRAM_BY_FILE_SQL),
    (PW.name_word_count, PS.NAME_WORD_COUNT_SQL),
    (PQ.column_modes, PS.COLUMN_MODES_SQL),
    (PQ.column_medians_exact, PS.COLUMN_MEDIANS_EXACT_SQL),
    (PQ.missing_value_profile, PS.MISSING_VALUE_PROFILE_SQL),
    (PQ.validate_passenger_rows, PS.VALIDATE_PASSENGER_ROWS_SQL),
    (PQ.repeated_passenger_keys, PS.REPEATED_PASSENGER_KEYS_SQL),
    (PQ.label_coverage_summary, PS.LABEL_COVERAGE_SUMMARY_SQL),
    (PQ.conflicting_outcome_labels, PS.CONFLICTING_OUTCOME_LABELS_SQL),
    (PQ.category_spellings, PS.CATEGORY_SPELLINGS_SQL),
    (PQ.export_cleaned_passengers_csv, PS.EXPORT_CLEANED_PASSENGERS_CSV_SQL),
    (PQ.fare_quantiles_by_pclass, PS.FARE_QUANTILES_BY_PCLASS_SQL),
    (PW.table_word_count, WS.TABLE_WORD_COUNT_SQL),
    (PW.table_word_mean, WS.TABLE_WORD_MEAN_SQL),
    (PW.table_word_standard_deviation, WS.TABLE_WORD_STANDARD_DEVIATION_SQL),
    (PW.table_word_length_stats, WS.TABLE_WORD_LENGTH_STATS_SQL),
    (PW.table_top_words, WS.TABLE_TOP_WORDS_SQL),
    (PW.word_length_histogram_table, WS.WORD_LENGTH_HISTOGRAM_TABLE_SQL),
    (PW.text_word_count_ascii, WS.TEXT_WORD_COUNT_ASCII_SQL),
    (PW.text_word_count_unicode, WS.TEXT_WORD_COUNT_UNICODE_SQL),
    (PW.text_top_words, WS.TEXT_TOP_WORDS_SQL),
    (PW.text_ascii_length_stats, WS.TEXT_ASCII_LENGTH_STATS_SQL),
    (PW.word_length_histogram_text, WS.WORD_LENGTH_HISTOGRAM_TEXT_SQL),
    (PW.text_word_stats_by_file, WS.TEXT_WORD_STATS_BY_FILE_SQL),
    (PW.text_top_words_by_file, WS.TEXT_TOP_WORDS_BY_FILE_SQL),
    (PW.text_line_counts_by_file, WS.TEXT_LINE_COUNTS_BY_FILE_SQL),
    (PW.text_vocabulary_size, WS.TEXT_VOCABULARY_SIZE_SQL),
    (PW.text_word_length_median_exact, WS.TEXT_WORD_LENGTH_MEDIAN_EXACT_SQL),
    (PW.tokenizer_comparison_by_file, WS.TOKENIZER_COMPARISON_BY_FILE_SQL),
    (PW.late_text_lines, WS.LATE_TEXT_LINES_SQL),
    (ST.stream_text_word_count, WS.TEXT_WORD_COUNT_ASCII_SQL),
    (ST.stream_file_length_stats, WS.STREAM_FILE_LENGTH_STATS_SQL),
    (ST.stream_hourly_word_counts, WS.STREAM_HOURLY_WORD_COUNTS_SQL),
    (SP.stream_validate_passengers, PS.STREAM_VALIDATE_PASSENGERS_SQL),
    (SP.upsert_passenger_master, PS.UPSERT_PASSENGER_MASTER_SQL),
    (SP.stream_merge_passengers, PS.MERGE_PASSENGERS_SQL),
    (SP.stream_passenger_reports, PS.PASSENGER_REPORTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    result = query(spark, data_dir)
    problem = diff(result, duckdb_rows(data_dir, sql))
    assert problem is None, problem
