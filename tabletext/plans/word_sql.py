"""Reference SQL (DuckDB dialect) for the word-statistics queries.

Views: ``passengers_labelled``, ``passengers_unlabelled``, ``text_lines``.
DuckDB's regular expressions are RE2, whose ``\\s`` lacks U+000B, so the
Unicode tokenizer's white space is spelled out here.
"""

_ASCII_WORDS = "lower(unnest(regexp_extract_all({text}, '[A-Za-z]+')))"
_WS = r"\t\n\x0B\f\r \p{Z}\x1C-\x1F\x{85}"
_UNICODE_WORDS = (r"unnest(regexp_extract_all(regexp_replace(lower({text}), "
                  r"'[^\p{L}\p{N}_" + _WS + r"]', '', 'g'), '[\p{L}\p{N}_]+'))")

_MANIFEST_TEXT = ("concat_ws(' ', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '')" for c in
    ["PassengerId", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
     "Cabin", "Embarked"]) + ")")

TABLE_WORDS_CTE = (f"w AS (SELECT {_ASCII_WORDS.replace('{text}', 't')} AS word FROM "
                   f"(SELECT {_MANIFEST_TEXT} AS t FROM passengers_unlabelled))")
TEXT_ASCII_CTE = f"w AS (SELECT file_name, {_ASCII_WORDS.replace('{text}', 'line')} AS word FROM text_lines)"
TEXT_UNICODE_CTE = f"w AS (SELECT file_name, {_UNICODE_WORDS.replace('{text}', 'line')} AS word FROM text_lines)"
TEXT_BOTH_CTE = (f"w AS (SELECT file_name, 'ascii' AS tokenizer, {_ASCII_WORDS.replace('{text}', 'line')} "
                 f"AS word FROM text_lines UNION ALL SELECT file_name, 'unicode', "
                 f"{_UNICODE_WORDS.replace('{text}', 'line')} FROM text_lines)")

_COUNTS = "SELECT word, count(*) AS count FROM w GROUP BY word"
_TOP = """SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM w GROUP BY word) ORDER BY rank LIMIT 30"""
_LENGTH_STATS = """SELECT count(*) AS words, count(DISTINCT word) AS distinct_words,
       avg(length(word)) AS word_mean, stddev_samp(length(word)) AS word_standard_deviation,
       CAST(quantile_disc(length(word), 0.5) AS INTEGER) AS word_median FROM w"""
_HISTOGRAM = """SELECT CAST(length(word) AS INTEGER) AS word_length, count(*) AS occurrences,
       count(DISTINCT word) AS distinct_words FROM w GROUP BY 1"""

TABLE_WORD_COUNT_SQL = f"WITH {TABLE_WORDS_CTE} {_COUNTS}"
TABLE_WORD_MEAN_SQL = f"WITH {TABLE_WORDS_CTE} SELECT avg(length(word)) AS word_mean FROM w"
TABLE_WORD_STANDARD_DEVIATION_SQL = (f"WITH {TABLE_WORDS_CTE} SELECT stddev_samp(length(word)) "
                                     f"AS word_standard_deviation FROM w")
TABLE_WORD_LENGTH_STATS_SQL = f"WITH {TABLE_WORDS_CTE} {_LENGTH_STATS}"
TABLE_TOP_WORDS_SQL = f"WITH {TABLE_WORDS_CTE} {_TOP}"
WORD_LENGTH_HISTOGRAM_TABLE_SQL = f"WITH {TABLE_WORDS_CTE} {_HISTOGRAM}"

TEXT_WORD_COUNT_ASCII_SQL = f"WITH {TEXT_ASCII_CTE} {_COUNTS}"
TEXT_WORD_COUNT_UNICODE_SQL = f"WITH {TEXT_UNICODE_CTE} {_COUNTS}"
TEXT_TOP_WORDS_SQL = f"WITH {TEXT_ASCII_CTE} {_TOP}"
TEXT_ASCII_LENGTH_STATS_SQL = f"WITH {TEXT_ASCII_CTE} {_LENGTH_STATS}"

WORD_LENGTH_HISTOGRAM_TEXT_SQL = f"""WITH {TEXT_BOTH_CTE}
SELECT tokenizer, CAST(length(word) AS INTEGER) AS word_length, count(*) AS occurrences,
       count(DISTINCT word) AS distinct_words FROM w GROUP BY 1, 2"""

TEXT_WORD_STATS_BY_FILE_SQL = f"""WITH {TEXT_UNICODE_CTE},
s AS (SELECT file_name, count(*) AS words, avg(length(word)) AS word_mean,
             CAST(quantile_disc(length(word), 0.5) AS INTEGER) AS word_median,
             stddev_samp(length(word)) AS word_standard_deviation FROM w GROUP BY file_name),
l AS (SELECT file_name, count(*) AS lines FROM text_lines GROUP BY file_name)
SELECT l.file_name, lines, coalesce(words, 0) AS words, word_mean, word_median,
       word_standard_deviation
FROM l LEFT JOIN s ON l.file_name = s.file_name"""

TEXT_TOP_WORDS_BY_FILE_SQL = f"""WITH {TEXT_ASCII_CTE},
c AS (SELECT file_name, word, count(*) AS count FROM w GROUP BY 1, 2),
r AS (SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word)
             AS INTEGER) AS rank, word, count FROM c)
SELECT * FROM r WHERE rank <= 10"""

TEXT_LINE_COUNTS_BY_FILE_SQL = rf"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[{_WS}]+')) AS blank_lines,
       CAST(sum(length(line)) AS BIGINT) AS chars, min(written_at) AS first_written_at,
       max(written_at) AS last_written_at
FROM text_lines GROUP BY file_name"""

TEXT_VOCABULARY_SIZE_SQL = f"""WITH {TEXT_BOTH_CTE}
SELECT t.tokenizer, coalesce(words, 0) AS words, coalesce(distinct_words, 0) AS distinct_words
FROM (VALUES ('ascii'), ('unicode')) t(tokenizer)
LEFT JOIN (SELECT tokenizer, count(*) AS words, count(DISTINCT word) AS distinct_words
           FROM w GROUP BY tokenizer) s ON s.tokenizer = t.tokenizer"""

TEXT_WORD_LENGTH_MEDIAN_EXACT_SQL = f"""WITH {TEXT_UNICODE_CTE}
SELECT count(*) AS words,
       coalesce(CAST(quantile_disc(length(word), 0.5) AS DOUBLE), 0.0) AS word_median FROM w"""

TOKENIZER_COMPARISON_BY_FILE_SQL = f"""WITH {TEXT_BOTH_CTE},
s AS (SELECT file_name,
        count(*) FILTER (WHERE tokenizer = 'ascii') AS ascii_words,
        count(*) FILTER (WHERE tokenizer = 'unicode') AS unicode_words,
        count(DISTINCT word) FILTER (WHERE tokenizer = 'ascii') AS ascii_distinct,
        count(DISTINCT word) FILTER (WHERE tokenizer = 'unicode') AS unicode_distinct
      FROM w GROUP BY file_name)
SELECT f.file_name, coalesce(ascii_words, 0) AS ascii_words,
       coalesce(unicode_words, 0) AS unicode_words, coalesce(ascii_distinct, 0) AS ascii_distinct,
       coalesce(unicode_distinct, 0) AS unicode_distinct
FROM (SELECT DISTINCT file_name FROM text_lines) f LEFT JOIN s ON s.file_name = f.file_name"""

LATE_TEXT_LINES_SQL = """
WITH m AS (SELECT line_id, file_name, written_at,
                  max(written_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING) AS prev_max
           FROM text_lines)
SELECT line_id, file_name, written_at,
       CAST((epoch_us(prev_max) - epoch_us(written_at)) // 1000000 AS BIGINT) AS lag_seconds
FROM m WHERE epoch_us(prev_max) - epoch_us(written_at) > CAST(3600000000 AS BIGINT)"""

STREAM_FILE_LENGTH_STATS_SQL = f"""WITH {TEXT_UNICODE_CTE},
s AS (SELECT file_name, count(*) AS words, avg(length(word)) AS word_mean,
             stddev_samp(length(word)) AS word_standard_deviation FROM w GROUP BY file_name),
l AS (SELECT file_name, count(*) AS lines FROM text_lines GROUP BY file_name)
SELECT l.file_name, lines, coalesce(words, 0) AS words, word_mean, word_standard_deviation
FROM l LEFT JOIN s ON l.file_name = s.file_name"""

STREAM_HOURLY_WORD_COUNTS_SQL = """
SELECT file_name, date_trunc('hour', written_at) AS window_start, count(*) AS lines,
       CAST(sum(len(regexp_extract_all(line, '[A-Za-z]+'))) AS BIGINT) AS words
FROM text_lines GROUP BY 1, 2"""

TEXT_REPEATED_LINES_SQL = rf"""
SELECT line, count(*) AS occurrences, count(DISTINCT file_name) AS files,
       min(line_id) AS first_line_id
FROM text_lines
WHERE line <> '' AND NOT regexp_full_match(line, '[{_WS}]+')
GROUP BY line HAVING count(*) >= 2"""

WORD_LENGTH_HISTOGRAM_BY_FILE_SQL = f"""WITH {TEXT_UNICODE_CTE}
SELECT file_name, CAST(length(word) AS INTEGER) AS word_length, count(*) AS occurrences,
       count(DISTINCT word) AS distinct_words FROM w GROUP BY 1, 2"""

TEXT_FILE_KEYWORDS_SQL = f"""WITH {TEXT_UNICODE_CTE},
c AS (SELECT file_name, word, count(*) AS count FROM w GROUP BY 1, 2),
d AS (SELECT word, count(*) AS files_with_word FROM c GROUP BY word),
n AS (SELECT count(DISTINCT file_name) AS files FROM text_lines),
s AS (SELECT file_name, word, count, files_with_word, round(count * ln(files / files_with_word), 6) AS score
      FROM c JOIN d USING (word), n WHERE files_with_word < files),
r AS (SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER)
             AS rank, word, count, files_with_word, score FROM s)
SELECT * FROM r WHERE rank <= 10"""


TEXT_WORD_INDEX_SQL = f"""WITH l AS (
  SELECT line_id, file_name, line_no, {_UNICODE_WORDS.replace('{text}', 'line').removeprefix('unnest')} AS words FROM text_lines
), w AS (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM l)
SELECT word, line_id, file_name, line_no, CAST(list(place ORDER BY place) AS INTEGER[]) AS positions
FROM w GROUP BY word, line_id, file_name, line_no"""
