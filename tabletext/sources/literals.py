"""Small literal tables built as JVM expressions.

``createDataFrame`` on a Python list ships the rows through Python workers;
a literal table made of ``lit`` expressions over a one-row range stays in
the JVM and plans as a local relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str | StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (a handful of literal values) with ``schema``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fields = schema.fields
    structs = [F.struct(*[F.lit(value).cast(field.dataType).alias(field.name)
                          for value, field in zip(row, fields)]) for row in rows]
    if not structs:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in fields])
    return spark.range(1).select(F.inline(F.array(*structs)))
