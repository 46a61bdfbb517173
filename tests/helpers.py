"""Result comparison for tests: Spark DataFrames against DuckDB results or Python rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("flights", "flight_drops", "flight_revisions", "airports", "carriers", "cancel_reasons")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, datetime.date)):
        v = pd.Timestamp(v)
        return v.tz_convert(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.6f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def rows_of(df) -> list[list]:
    pdf = df.toPandas() if hasattr(df, "toPandas") else df
    return sorted(([norm(v) for v in r] for r in pdf.itertuples(index=False)), key=_sort_key)


def same(u, v, rel=1e-9) -> bool:
    if u is None or v is None:
        return u is None and v is None
    if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
        return math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9)
    if hasattr(u, "isoformat") and hasattr(v, "isoformat"):
        return pd.Timestamp(u) == pd.Timestamp(v)
    return u == v


def assert_same_rows(spark_df, expected, columns: list[str] | None = None) -> None:
    """Same multiset of rows (order ignored), numbers within a relative 1e-9."""
    a = rows_of(spark_df)
    b = rows_of(expected)
    if columns is not None:
        assert list(spark_df.columns) == columns
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        assert all(same(u, v) for u, v in zip(x, y)), f"row differs: {x} vs {y}"
