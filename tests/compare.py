"""Helpers that compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["impressions", "ad_static", "user_profiles", "ad_operations", "ad_requests"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Integral values compare as integers: nullable integer columns come
        # back from pandas as floats.
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row: tuple) -> tuple:
    def one(x):
        if isinstance(x, float):
            return (1, float(f"{x:.4g}"))
        return (0 if x is not None else 2, str(x))
    return tuple(one(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalised_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(r[c]) for c in columns) for r in pdf.to_dict("records")]
    return sorted(rows, key=_sort_key)


def assert_same_rows(spark_df, sql: str, root: str) -> int:
    """Assert the Spark DataFrame holds exactly the rows of ``sql`` (floats to a
    relative 1e-6); returns the row count."""
    cols = spark_df.columns
    got = normalised_rows(spark_df.toPandas(), cols)
    want_pdf = duckdb_rows(sql, root)
    assert list(want_pdf.columns) == cols, (list(want_pdf.columns), cols)
    want = normalised_rows(want_pdf, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
    return len(got)
