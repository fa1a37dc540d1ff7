"""Passenger-manifest names, thresholds and report definitions.

General operators know no column names; the passenger jobs take them from here.
"""

from __future__ import annotations

KEY = "PassengerId"
LABEL = "Survived"
LOADED_AT = "loaded_at"

# The manifest attribute columns, in the labelled table's order.
ATTRIBUTES = ["Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
              "Ticket", "Fare", "Cabin", "Embarked"]
MANIFEST_COLUMNS = [KEY] + ATTRIBUTES + [LOADED_AT]
# The unlabelled manifest's eleven text-bearing columns (no label, no load time).
UNLABELLED_TEXT_COLUMNS = [KEY] + [c for c in ATTRIBUTES if c != LABEL]

# Spellings of a missing value, compared after trimming spaces, case-sensitive.
NULL_SPELLINGS = ["", "nan", "NaN", "null", "NULL", "None", "none"]

# Typed columns: name -> Spark type that the text is parsed into.
INT_COLUMNS = ["Survived", "Pclass", "SibSp", "Parch"]
DOUBLE_COLUMNS = ["Age", "Fare"]
NUMERIC_TYPES = {**{c: "int" for c in INT_COLUMNS}, **{c: "double" for c in DOUBLE_COLUMNS}}

# Imputation: median-filled and mode-filled columns, and fallbacks.
MEDIAN_FILLED = ["Age", "Fare"]
MODE_FILLED = ["Cabin", "Embarked"]
MEDIAN_FALLBACK = 0.0
MODE_FALLBACK = "Unknown"

# Age buckets: below 13 Child, [13, 18) Teen, [18, 60) Adult, otherwise Senior.
AGE_EDGES = [13.0, 18.0, 60.0]
AGE_LABELS = ["Child", "Teen", "Adult", "Senior"]
# Fare buckets: below 10 Low, [10, 50) Medium, otherwise High.
FARE_EDGES = [10.0, 50.0]
FARE_LABELS = ["Low", "Medium", "High"]
UNKNOWN_DECK = "Unknown"

# Grouped outcome reports: report name -> group columns.
OUTCOME_REPORTS = {
    "survival_by_sex": ["Sex"],
    "survival_by_pclass": ["Pclass"],
    "survival_by_embarked": ["Embarked"],
    "survival_by_age_group": ["AgeGroup"],
    "survival_by_family_size": ["FamilySize"],
    "survival_by_title": ["Title"],
}
FARE_REPORT = "fare_by_pclass"
FARE_REPORT_GROUP = "Pclass"
REPORT_NAMES = list(OUTCOME_REPORTS) + [FARE_REPORT]
# Each report's group column.
REPORT_GROUPS = {name: columns[0] for name, columns in OUTCOME_REPORTS.items()} | {FARE_REPORT: FARE_REPORT_GROUP}

# Chart series: chart name -> (report, measure). The title report has no chart.
CHARTS = {
    "survival_by_sex": ("survival_by_sex", "survival_rate_percent"),
    "survival_by_pclass": ("survival_by_pclass", "survival_rate_percent"),
    "survival_by_embarked": ("survival_by_embarked", "survival_rate_percent"),
    "survival_by_age_group": ("survival_by_age_group", "survival_rate_percent"),
    "family_size_distribution": ("survival_by_family_size", "total_passengers"),
    "fare_by_pclass": ("fare_by_pclass", "avg_fare"),
}

# Columns shown by the passenger preview, and how many rows.
PREVIEW_COLUMNS = ["PassengerId", "Survived", "Pclass", "Sex", "Age", "FamilySize",
                   "IsAlone", "Title", "AgeGroup", "FareGroup", "Deck"]
PREVIEW_ROWS = 10

# Word reports: how many words the frequency tables show.
TOP_WORDS = 30
TOP_WORDS_PER_FILE = 10

# Approximate-median accuracy (1 / relative rank error) of the two word jobs
# and of the imputation sketch.
ACCURACY_ONE_PERCENT = 100
ACCURACY_TABLE_WORD_MEDIAN = 10000

# Relative standard deviation of the HyperLogLog distinct counts. 0.015 keeps
# a 5% error bound about four standard deviations away; 0.01 would double the
# register array every aggregation buffer carries for little gain.
DISTINCT_RELATIVE_SD = 0.015
