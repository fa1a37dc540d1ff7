"""Reference SQL (DuckDB dialect) for the passenger queries.

Each constant states a query's result declaratively over the raw tables,
registered as views named ``passengers_labelled``, ``passengers_unlabelled``
and ``outcome_labels``. Tests run them in DuckDB and compare with the Spark
jobs. Shared steps are common table expressions composed below.
"""

# Text that trims (spaces only) to a missing-value spelling becomes null.
_NULLS = "('', 'nan', 'NaN', 'null', 'NULL', 'None', 'none')"


def _nullify(column: str) -> str:
    return f"CASE WHEN trim({column}, ' ') IN {_NULLS} THEN NULL ELSE {column} END"


def _int(column: str) -> str:
    # Integer text only: DuckDB would round '2.0' or '1.5' into an int.
    text = f"trim({column}, ' \t\n\r')"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({text} AS INTEGER) END")


def _double(column: str) -> str:
    text = f"trim({column}, ' \t\n\r')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    decimal = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{decimal}') AND isfinite({value}) THEN {value} END"


def _round2(expr: str) -> str:
    # Half-up rounding on the double's shortest decimal text.
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


MERGED_CTE = """
merged AS (
  SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin,
         Embarked, loaded_at
  FROM passengers_labelled
  UNION ALL
  SELECT u.PassengerId, o.Survived, u.Pclass, u.Name, u.Sex, u.Age, u.SibSp, u.Parch,
         u.Ticket, u.Fare, u.Cabin, u.Embarked, u.loaded_at
  FROM passengers_unlabelled u LEFT JOIN outcome_labels o ON u.PassengerId = o.PassengerId
)"""

_TEXT = ["Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
         "Cabin", "Embarked"]

DENULLED_CTE = ("denulled AS (SELECT PassengerId, "
                + ", ".join(f"{_nullify(c)} AS {c}" for c in _TEXT)
                + ", loaded_at FROM merged)")

TYPED_CTE = f"""
typed AS (
  SELECT PassengerId, {_int('Survived')} AS Survived, {_int('Pclass')} AS Pclass, Name, Sex,
         {_double('Age')} AS Age, {_int('SibSp')} AS SibSp, {_int('Parch')} AS Parch, Ticket,
         {_double('Fare')} AS Fare, Cabin, Embarked, loaded_at
  FROM denulled
)"""

FILLS_CTE = """
fills AS (
  SELECT
    coalesce((SELECT CAST(quantile_disc(Age, 0.5) AS DOUBLE) FROM typed WHERE Age IS NOT NULL), 0.0)
      AS age_fill,
    coalesce((SELECT CAST(quantile_disc(Fare, 0.5) AS DOUBLE) FROM typed WHERE Fare IS NOT NULL), 0.0)
      AS fare_fill,
    coalesce((SELECT Cabin FROM typed WHERE Cabin IS NOT NULL GROUP BY Cabin
              ORDER BY count(*) DESC, Cabin LIMIT 1), 'Unknown') AS cabin_fill,
    coalesce((SELECT Embarked FROM typed WHERE Embarked IS NOT NULL GROUP BY Embarked
              ORDER BY count(*) DESC, Embarked LIMIT 1), 'Unknown') AS embarked_fill
)"""

CLEANED_CTE = """
filled AS (
  SELECT PassengerId, Survived, Pclass, Name, lower(trim(Sex, ' ')) AS Sex,
         coalesce(Age, age_fill) AS Age, SibSp, Parch, Ticket, coalesce(Fare, fare_fill) AS Fare,
         coalesce(Cabin, cabin_fill) AS Cabin,
         upper(trim(coalesce(Embarked, embarked_fill), ' ')) AS Embarked, loaded_at
  FROM typed, fills
),
cleaned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY PassengerId
      ORDER BY loaded_at DESC, Survived ASC NULLS FIRST, Pclass ASC NULLS FIRST,
               Name ASC NULLS FIRST, Sex ASC NULLS FIRST, Age ASC NULLS FIRST,
               SibSp ASC NULLS FIRST, Parch ASC NULLS FIRST, Ticket ASC NULLS FIRST,
               Fare ASC NULLS FIRST, Cabin ASC NULLS FIRST, Embarked ASC NULLS FIRST) AS rn
    FROM filled) WHERE rn = 1
)"""

FEATURES_CTE = r"""
features AS (
  SELECT *,
    CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize,
    CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsAlone,
    trim(regexp_extract(Name, ',\s*([^\.]+)\.', 1), ' ') AS Title,
    CASE WHEN Age < 13 THEN 'Child' WHEN Age < 18 THEN 'Teen' WHEN Age < 60 THEN 'Adult'
         ELSE 'Senior' END AS AgeGroup,
    CASE WHEN Fare < 10 THEN 'Low' WHEN Fare < 50 THEN 'Medium' ELSE 'High' END AS FareGroup,
    CASE WHEN Cabin IS NULL OR Cabin = 'Unknown' THEN 'Unknown' ELSE substring(Cabin, 1, 1) END
      AS Deck
  FROM cleaned
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_TO_TYPED = (MERGED_CTE, DENULLED_CTE, TYPED_CTE)
_TO_FEATURES = _TO_TYPED + (FILLS_CTE, CLEANED_CTE, FEATURES_CTE)

MERGE_PASSENGERS_SQL = _with(MERGED_CTE) + "SELECT * FROM merged"

CLEAN_PASSENGERS_SQL = _with(*_TO_TYPED, FILLS_CTE, CLEANED_CTE) + "SELECT * FROM cleaned"

DERIVE_PASSENGER_FEATURES_SQL = _with(*_TO_FEATURES) + "SELECT * FROM features"

IMPUTATION_VALUES_SQL = _with(*_TO_TYPED, FILLS_CTE) + "SELECT * FROM fills"

STAGE_ROW_COUNTS_SQL = _with(*_TO_FEATURES) + """
SELECT 'passengers_labelled' AS stage, count(*) AS row_count FROM passengers_labelled
UNION ALL SELECT 'passengers_unlabelled', count(*) FROM passengers_unlabelled
UNION ALL SELECT 'outcome_labels', count(*) FROM outcome_labels
UNION ALL SELECT 'merged', count(*) FROM merged
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'features', count(*) FROM features"""


def _measures() -> str:
    return (f"count(*) AS total_passengers, CAST(sum(Survived) AS BIGINT) AS survived_count, "
            f"{_round2('avg(Survived) * 100')} AS survival_rate_percent, "
            f"{_round2('avg(Age)')} AS avg_age, {_round2('avg(Fare)')} AS avg_fare")


def _grouped(columns: list[str]) -> str:
    cols = ", ".join(columns)
    if not columns:
        return _with(*_TO_FEATURES) + f"SELECT {_measures()} FROM features"
    return _with(*_TO_FEATURES) + f"SELECT {cols}, {_measures()} FROM features GROUP BY {cols}"


SURVIVAL_BY_SEX_SQL = _grouped(["Sex"])
SURVIVAL_BY_PCLASS_SQL = _grouped(["Pclass"])
SURVIVAL_BY_EMBARKED_SQL = _grouped(["Embarked"])
SURVIVAL_BY_AGE_GROUP_SQL = _grouped(["AgeGroup"])
SURVIVAL_BY_FAMILY_SIZE_SQL = _grouped(["FamilySize"])
SURVIVAL_BY_TITLE_SQL = _grouped(["Title"])
SURVIVAL_OVERALL_SQL = _grouped([])
SURVIVAL_BY_CLASS_AND_SEX_SQL = _grouped(["Pclass", "Sex"])
SURVIVAL_BY_FARE_GROUP_SQL = _grouped(["FareGroup"])
SURVIVAL_BY_DECK_SQL = _grouped(["Deck"])
SURVIVAL_BY_IS_ALONE_SQL = _grouped(["IsAlone"])
SURVIVAL_BY_SEX_AND_AGE_GROUP_SQL = _grouped(["Sex", "AgeGroup"])
SURVIVAL_BY_EMBARKED_AND_PCLASS_SQL = _grouped(["Embarked", "Pclass"])

FARE_BY_PCLASS_SQL = _with(*_TO_FEATURES) + f"""
SELECT Pclass, count(*) AS total_passengers, {_round2('avg(Fare)')} AS avg_fare,
       {_round2('avg(Age)')} AS avg_age
FROM features GROUP BY Pclass"""

FARE_GROUP_BY_PCLASS_SQL = _with(*_TO_FEATURES) + """
SELECT Pclass, FareGroup, count(*) AS passengers FROM features GROUP BY Pclass, FareGroup"""

_REPORT_SPECS = [("survival_by_sex", "Sex"), ("survival_by_pclass", "Pclass"),
                 ("survival_by_embarked", "Embarked"), ("survival_by_age_group", "AgeGroup"),
                 ("survival_by_family_size", "FamilySize"), ("survival_by_title", "Title")]

PASSENGER_REPORTS_SQL = _with(*_TO_FEATURES) + "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS report, CAST({col} AS VARCHAR) AS group_value, {_measures()} "
     f"FROM features GROUP BY {col}" for name, col in _REPORT_SPECS]
    + [f"SELECT 'fare_by_pclass', CAST(Pclass AS VARCHAR), count(*), NULL, NULL, "
       f"{_round2('avg(Age)')}, {_round2('avg(Fare)')} FROM features GROUP BY Pclass"])

PASSENGER_END_TO_END_SQL = PASSENGER_REPORTS_SQL

_CHART_SPECS = [("survival_by_sex", "Sex", "survival_rate_percent"),
                ("survival_by_pclass", "Pclass", "survival_rate_percent"),
                ("survival_by_embarked", "Embarked", "survival_rate_percent"),
                ("survival_by_age_group", "AgeGroup", "survival_rate_percent"),
                ("family_size_distribution", "FamilySize", "total_passengers"),
                ("fare_by_pclass", "Pclass", "avg_fare")]

REPORT_CHART_SERIES_SQL = _with(*_TO_FEATURES) + "\nUNION ALL\n".join(
    f"""SELECT '{chart}' AS chart,
       CAST(row_number() OVER (ORDER BY {col} ASC NULLS FIRST) AS INTEGER) AS position,
       coalesce(CAST({col} AS VARCHAR), 'None') AS label,
       coalesce(CAST(m AS DOUBLE), 0.0) AS value,
       printf('%.2f', coalesce(CAST(m AS DOUBLE), 0.0)) AS value_label
FROM (SELECT {col}, {'count(*)' if measure == 'total_passengers' else
                     _round2('avg(Fare)') if measure == 'avg_fare' else
                     _round2('avg(Survived) * 100')} AS m
      FROM features GROUP BY {col})"""
    for chart, col, measure in _CHART_SPECS)

COLUMN_MODES_SQL = _with(MERGED_CTE, DENULLED_CTE) + """,
pairs AS (UNPIVOT denulled ON Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare,
          Cabin, Embarked INTO NAME column_name VALUE value),
counts AS (SELECT column_name, value, count(*) AS n FROM pairs GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn
           FROM counts)
SELECT c.column_name, r.value AS mode_value, coalesce(r.n, 0) AS mode_count,
       coalesce(t.non_null, 0) AS non_null
FROM (VALUES ('Survived'), ('Pclass'), ('Name'), ('Sex'), ('Age'), ('SibSp'), ('Parch'),
             ('Ticket'), ('Fare'), ('Cabin'), ('Embarked')) c(column_name)
LEFT JOIN ranked r ON r.column_name = c.column_name AND r.rn = 1
LEFT JOIN (SELECT column_name, sum(n) AS non_null FROM counts GROUP BY 1) t
  ON t.column_name = c.column_name"""

COLUMN_MEDIANS_EXACT_SQL = _with(*_TO_TYPED) + """
SELECT 'Pclass' AS column_name, count(Pclass) AS non_null,
       CAST(quantile_disc(Pclass, 0.5) AS DOUBLE) AS median FROM typed
UNION ALL SELECT 'Age', count(Age), CAST(quantile_disc(Age, 0.5) AS DOUBLE) FROM typed
UNION ALL SELECT 'SibSp', count(SibSp), CAST(quantile_disc(SibSp, 0.5) AS DOUBLE) FROM typed
UNION ALL SELECT 'Parch', count(Parch), CAST(quantile_disc(Parch, 0.5) AS DOUBLE) FROM typed
UNION ALL SELECT 'Fare', count(Fare), CAST(quantile_disc(Fare, 0.5) AS DOUBLE) FROM typed"""


def _spelled(column: str) -> str:
    return f"trim({column}, ' ') IN {_NULLS}"


def _profile_row(column: str, kind: str | None) -> str:
    if kind == "int":
        bad = f"count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {_spelled(column)} AND ({_int(column)}) IS NULL)"
    elif kind == "double":
        bad = f"count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {_spelled(column)} AND ({_double(column)}) IS NULL)"
    else:
        bad = "CAST(NULL AS BIGINT)"
    return (f"SELECT '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS true_nulls, "
            f"count(*) FILTER (WHERE {_spelled(column)}) AS spelled_nulls, {bad} AS unparseable "
            f"FROM merged")


_KINDS = {"Survived": "int", "Pclass": "int", "SibSp": "int", "Parch": "int",
          "Age": "double", "Fare": "double"}

MISSING_VALUE_PROFILE_SQL = _with(MERGED_CTE) + "\nUNION ALL\n".join(
    _profile_row(c, _KINDS.get(c)) for c in _TEXT)


def _bad(column: str, kind: str) -> str:
    conv = _int(column) if kind == "int" else _double(column)
    return (f"CASE WHEN {column} IS NOT NULL AND NOT {_spelled(column)} AND ({conv}) IS NULL "
            f"THEN 'bad_{column}' END")


VALIDATE_PASSENGER_ROWS_SQL = _with(MERGED_CTE) + """,
checked AS (
  SELECT PassengerId, loaded_at, list_sort(list_filter([
    CASE WHEN PassengerId IS NULL THEN 'null_key' END, """ + ", ".join(
    _bad(c, k) for c, k in _KINDS.items()) + """], lambda x: x IS NOT NULL)) AS reasons
  FROM merged
)
SELECT * FROM checked WHERE len(reasons) > 0"""

REPEATED_PASSENGER_KEYS_SQL = _with(MERGED_CTE) + """
SELECT PassengerId, count(*) AS rows,
       count(DISTINCT (Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin,
                       Embarked, loaded_at)) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM merged GROUP BY PassengerId HAVING count(*) > 1"""

LABEL_COVERAGE_SUMMARY_SQL = """
WITH o AS (SELECT PassengerId, count(*) AS label_rows,
                  count(DISTINCT trim(Survived, ' ')) AS distinct_labels
           FROM outcome_labels GROUP BY PassengerId),
u AS (SELECT PassengerId, count(*) AS row_count FROM passengers_unlabelled GROUP BY PassengerId)
SELECT
  (SELECT count(*) FROM passengers_unlabelled) AS unlabelled_rows,
  coalesce((SELECT sum(row_count) FROM u JOIN o USING (PassengerId) WHERE label_rows = 1), 0)
    AS with_one_label,
  coalesce((SELECT sum(row_count) FROM u ANTI JOIN o USING (PassengerId)), 0) AS without_label,
  coalesce((SELECT sum(row_count) FROM u JOIN o USING (PassengerId) WHERE label_rows >= 2), 0)
    AS with_several_labels,
  (SELECT count(*) FROM u JOIN o USING (PassengerId) WHERE distinct_labels >= 2)
    AS conflicting_keys,
  coalesce((SELECT sum(label_rows) FROM o ANTI JOIN u USING (PassengerId)), 0) AS orphan_labels"""

CONFLICTING_OUTCOME_LABELS_SQL = """
SELECT PassengerId, list_sort(list_distinct(list(trim(Survived, ' ')))) AS labels,
       count(*) AS rows
FROM outcome_labels GROUP BY PassengerId
HAVING count(DISTINCT trim(Survived, ' ')) >= 2"""

CATEGORY_SPELLINGS_SQL = _with(MERGED_CTE, DENULLED_CTE) + """
SELECT 'Sex' AS column_name, Sex AS raw_value, count(*) AS rows,
       lower(trim(Sex, ' ')) AS normalized FROM denulled WHERE Sex IS NOT NULL GROUP BY Sex
UNION ALL
SELECT 'Embarked', Embarked, count(*), upper(trim(Embarked, ' '))
FROM denulled WHERE Embarked IS NOT NULL GROUP BY Embarked"""

EXPORT_CLEANED_PASSENGERS_CSV_SQL = CLEAN_PASSENGERS_SQL

FARE_QUANTILES_BY_PCLASS_SQL = _with(*_TO_FEATURES) + """
SELECT Pclass, count(*) AS passengers,
       CAST(quantile_disc(Fare, 0.25) AS DOUBLE) AS fare_q1,
       CAST(quantile_disc(Fare, 0.5) AS DOUBLE) AS fare_median,
       CAST(quantile_disc(Fare, 0.75) AS DOUBLE) AS fare_q3,
       CAST(quantile_disc(Age, 0.5) AS DOUBLE) AS age_median
FROM features GROUP BY Pclass"""

PREVIEW_PASSENGERS_SQL = _with(*_TO_FEATURES) + """
SELECT PassengerId, Survived, Pclass, Sex, Age, FamilySize, IsAlone, Title, AgeGroup,
       FareGroup, Deck
FROM features ORDER BY PassengerId ASC NULLS FIRST LIMIT 10"""

NAME_WORD_COUNT_SQL = """
WITH names AS (SELECT Name FROM passengers_labelled UNION ALL
               SELECT Name FROM passengers_unlabelled),
w AS (SELECT lower(unnest(regexp_extract_all(Name, '[A-Za-z]+'))) AS word FROM names
      WHERE Name IS NOT NULL)
SELECT word, count(*) AS count FROM w GROUP BY word"""

_MANIFESTS_CTE = """
manifests AS (
  SELECT 'labelled' AS source, PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch,
         Ticket, Fare, Cabin, Embarked, loaded_at FROM passengers_labelled
  UNION ALL
  SELECT 'unlabelled', PassengerId, NULL, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare,
         Cabin, Embarked, loaded_at FROM passengers_unlabelled
)"""

STREAM_VALIDATE_PASSENGERS_SQL = _with(_MANIFESTS_CTE) + """,
checked AS (
  SELECT source, PassengerId, loaded_at, list_sort(list_filter([
    CASE WHEN PassengerId IS NULL THEN 'null_key' END, """ + ", ".join(
    _bad(c, k) for c, k in _KINDS.items()) + """], lambda x: x IS NOT NULL)) AS reasons
  FROM manifests
)
SELECT * FROM checked WHERE len(reasons) > 0"""

UPSERT_PASSENGER_MASTER_SQL = _with(_MANIFESTS_CTE) + """
SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin,
       Embarked, loaded_at, source
FROM (SELECT *, row_number() OVER (
        PARTITION BY PassengerId
        ORDER BY loaded_at DESC, Survived NULLS FIRST, Pclass NULLS FIRST, Name NULLS FIRST,
                 Sex NULLS FIRST, Age NULLS FIRST, SibSp NULLS FIRST, Parch NULLS FIRST,
                 Ticket NULLS FIRST, Fare NULLS FIRST, Cabin NULLS FIRST,
                 Embarked NULLS FIRST, source) AS rn
      FROM manifests WHERE PassengerId IS NOT NULL)
WHERE rn = 1"""

SURVIVAL_BY_TICKET_GROUP_SIZE_SQL = _with(*_TO_FEATURES) + f""",
sized AS (
  SELECT f.*, coalesce(CAST(t.n AS INTEGER), 1) AS TicketGroupSize
  FROM features f LEFT JOIN (SELECT Ticket, count(*) AS n FROM features
                             WHERE Ticket IS NOT NULL GROUP BY Ticket) t
    ON f.Ticket = t.Ticket
)
SELECT TicketGroupSize, {_measures()} FROM sized GROUP BY TicketGroupSize"""

_MEASURES = ["total_passengers", "survived_count", "survival_rate_percent", "avg_age", "avg_fare"]

TITLE_NORMALISATION_REPORT_SQL = _with(*_TO_FEATURES) + f""",
titled AS (
  SELECT *, CASE Title WHEN 'Mlle' THEN 'Miss' WHEN 'Ms' THEN 'Miss' WHEN 'Mme' THEN 'Mrs' ELSE Title END
    AS merged_title FROM features
), own AS (SELECT Title, merged_title, {_measures()} FROM titled GROUP BY ALL),
merged_titles AS (SELECT merged_title, {_measures()} FROM titled GROUP BY merged_title)
SELECT o.*, {", ".join(f"m.{c} AS merged_{c}" for c in _MEASURES)}
FROM own o JOIN merged_titles m ON o.merged_title IS NOT DISTINCT FROM m.merged_title"""

_HALVES = ", ".join(
    f"count(*) FILTER (WHERE {condition}) AS {half}_passengers, "
    + _round2(f"(100.0 * count(*) FILTER (WHERE {condition}) / nullif((SELECT count(*) FROM halves WHERE {condition}), 0))")
    + f" AS {half}_share_percent, " + _round2(f"(avg(Survived) FILTER (WHERE {condition}) * 100)")
    + f" AS {half}_survival_rate_percent"
    for half, condition in (("labelled", "labelled"), ("unlabelled", "NOT labelled")))
MANIFEST_COMPARISON_REPORT_SQL = _with(*_TO_FEATURES) + """,
halves AS (
  SELECT *, EXISTS (SELECT 1 FROM passengers_labelled l WHERE l.PassengerId IS NOT DISTINCT FROM f.PassengerId)
    AS labelled FROM features f
)""" + " UNION ALL".join(
    f" SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS group_value, {_HALVES} FROM halves GROUP BY {c}"
    for c in ["Sex", "Pclass", "Embarked", "AgeGroup", "FamilySize", "Title"])


_VERSION_VALUES = _TEXT + ["source"]

PASSENGER_VERSION_HISTORY_SQL = _with(_MANIFESTS_CTE) + f""",
once AS (
  SELECT * FROM manifests WHERE PassengerId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PassengerId, loaded_at
                             ORDER BY {", ".join(f"{c} NULLS FIRST" for c in _VERSION_VALUES)}) = 1
),
compared AS (
  SELECT *, row_number() OVER w AS place,
    list_sort(list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _VERSION_VALUES)}],
                          lambda x: x IS NOT NULL)) AS changed
  FROM once WINDOW w AS (PARTITION BY PassengerId ORDER BY loaded_at)
),
starts AS (SELECT * FROM compared WHERE place = 1 OR len(changed) > 0)
SELECT PassengerId, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       {", ".join(_VERSION_VALUES)}, CASE WHEN place = 1 THEN [] ELSE changed END AS changed_columns
FROM starts WINDOW w AS (PARTITION BY PassengerId ORDER BY loaded_at)"""

# Equal rows that tie for a passenger have the same rank; a value counts as filled if it was in all of them.
IMPUTATION_EFFECT_REPORT_SQL = _with(*_TO_TYPED, FILLS_CTE) + f""",
filled AS (
  SELECT PassengerId, Survived, Pclass, Name, lower(trim(Sex, ' ')) AS Sex, coalesce(Age, age_fill) AS Age, SibSp, Parch,
         Ticket, coalesce(Fare, fare_fill) AS Fare, coalesce(Cabin, cabin_fill) AS Cabin,
         upper(trim(coalesce(Embarked, embarked_fill), ' ')) AS Embarked, loaded_at,
         Age IS NULL AS a, Fare IS NULL AS f, Cabin IS NULL AS c, Embarked IS NULL AS e
  FROM typed, fills
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC, {", ".join(f"{c} NULLS FIRST" for c in _TEXT)}) AS r
  FROM filled
),
cleaned AS (
  SELECT PassengerId, {", ".join(f"any_value({c}) AS {c}" for c in _TEXT)}, bool_and(a) AS a, bool_and(f) AS f,
         bool_and(c) AS c, bool_and(e) AS e
  FROM ranked WHERE r = 1 GROUP BY PassengerId
),
{FEATURES_CTE.strip()},
g AS (
  SELECT 'AgeGroup' AS feature, AgeGroup AS group_value, a AS filled, Survived FROM features
  UNION ALL SELECT 'FareGroup', FareGroup, f, Survived FROM features
  UNION ALL SELECT 'Embarked', Embarked, e, Survived FROM features
  UNION ALL SELECT 'Deck', Deck, c, Survived FROM features
)
SELECT feature, group_value, count(*) AS total_passengers, count(*) FILTER (filled) AS filled_passengers,
       {_round2('100 * avg(Survived)')} AS survival_rate_percent,
       {_round2('100 * avg(Survived) FILTER (NOT filled)')} AS known_survival_rate_percent
FROM g GROUP BY feature, group_value"""
