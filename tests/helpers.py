"""Comparison helpers: Spark results against DuckDB SQL or against each other."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd

TABLES = (
    "purchases",
    "purchases_restated",
    "customers",
    "job_runs",
    "file_listing",
    "lineage_log",
    "table_loads",
    "slo_targets",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in row) for row in df.collect()]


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
        return value
    if isinstance(value, Decimal):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, ordered: bool = False):
    """Compare (columns, rows) pairs as bags (or lists when ``ordered``)."""
    (ca, a), (ce, e) = actual, expected
    assert list(ca) == list(ce), (list(ca), list(ce))
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"


def assert_same_bag(actual_df, expected_df, rel: float = 1e-9, ordered: bool = False):
    """Two Spark DataFrames hold the same rows."""
    assert_same_rows(spark_rows(actual_df), spark_rows(expected_df), rel=rel, ordered=ordered)


def assert_matches_sql(df, sql: str, root: str, rel: float = 1e-9, ordered: bool = False):
    """A Spark DataFrame holds the rows DuckDB computes from ``sql`` over ``root``."""
    assert_same_rows(spark_rows(df), duckdb_rows(sql, root), rel=rel, ordered=ordered)
