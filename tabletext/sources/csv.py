"""CSV readers and writers.

One dialect on both sides: RFC-4180 quoting (a quote inside a value is
doubled), no trimming of edge spaces, an empty unquoted field is null and an
empty string is written as ``""``. Spark's reader turns both back into null,
so an empty string is the one value that does not survive a round trip.
Timestamps carry their offset and microseconds so they read back to the same
instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             infer_types: bool = False, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header.

    With ``schema`` the columns are parsed into it (no inference pass). With
    ``infer_types`` Spark samples the data to pick types; otherwise every
    column is a string. ``multi_line`` allows quoted newlines but makes each
    file a single split, so turn it off for large files known to hold none.
    """
    reader = spark.read.options(**_DIALECT).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        # Files whose header differs from the first one's are an error, not read into the wrong columns.
        reader = reader.option("inferSchema", str(infer_types).lower()).option("enforceSchema", "false")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              mode: str = "errorifexists", quote_all: bool = True) -> None:
    """Write ``df`` as CSV with a header; an existing ``path`` is an error
    unless ``mode`` says otherwise.

    By default every partition writes its own part file in parallel. With
    ``single_file`` the rows are first gathered into one partition so exactly
    one part file results; the upstream plan still runs in parallel (a
    shuffle, not a coalesce, feeds the writer), but the write itself is one
    task, so keep it for outputs that must be one file.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode(mode).options(**_DIALECT)
        .option("quoteAll", str(quote_all).lower())
        .option("emptyValue", '""')
        .csv(path))
