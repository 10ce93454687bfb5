"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ["behavior_log", "ad_click_log", "app_marketing", "login_events", "order_events", "receipt_log",
          "access_log", "keyed_records", "grade_feed", "salary_feed", "request_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return pd.Timestamp(value).tz_localize(None) if getattr(value, "tzinfo", None) else pd.Timestamp(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pd.notna(pdf[columns]), None)
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def compare(result: DataFrame, sql: str, data_dir: str, approx: dict[str, float] | None = None) -> tuple[int, int]:
    """Assert that ``result`` equals the SQL's rows (same columns, same multiset); return row counts."""
    columns = result.columns
    got = rows_of_pandas(result.toPandas(), columns)
    expected_pdf = duck(data_dir).execute(sql).fetchdf()
    assert list(expected_pdf.columns) == columns, (list(expected_pdf.columns), columns)
    want = rows_of_pandas(expected_pdf, columns)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
    return sum(got.values()), sum(want.values())
