"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

PROJECT_TABLES = ["passengers_labelled", "passengers_unlabelled", "outcome_labels", "text_lines",
                  "documents", "pages", "benchmark"]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the project tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (int,)) or (hasattr(value, "item") and isinstance(value.item(), int)):
        return int(value)
    if isinstance(value, float) or hasattr(value, "item"):
        return round(float(value), 6)
    return value


def _key(row):
    return tuple((v is not None, str(v)) for v in row)


def normalise(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def frame_rows(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist")
                           and pd.isna(v)) else v for v in row)
            for row in frame.itertuples(index=False, name=None)]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff(spark_result, expected: pd.DataFrame, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    got = normalise(spark_rows(spark_result))
    want = normalise(frame_rows(expected))
    if len(got) != len(want):
        missing = [r for r in want if r not in got][:limit]
        extra = [r for r in got if r not in want][:limit]
        return f"row count {len(got)} != {len(want)}; missing {missing}; extra {extra}"
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_close(x, y) for x, y in zip(g, w))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None
