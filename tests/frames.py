"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("policy_records", "policy_csv_lines", "score_requests")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def mismatches(spark_df: DataFrame, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} != {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} != {len(want)}")
    cols = list(got.columns)
    for a, b in zip(_rows(got, cols), _rows(want, cols)):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
