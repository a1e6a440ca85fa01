"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("logs_web", "users", "ip_reputation")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _is_missing(value) -> bool:
    if value is None or value is pd.NaT or value is pd.NA:
        return True
    return isinstance(value, float) and math.isnan(value)


def _canon(value, kind: str = ""):
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_canon(v) for v in value)
    if _is_missing(value):
        return None
    if kind == "date":
        return pd.Timestamp(value).date().isoformat()
    if kind == "int":
        return int(value)
    if kind == "double":
        return float(value)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (np.bool_, bool)):
        return bool(value)
    if isinstance(value, (np.integer, int)):
        return int(value)
    if isinstance(value, (np.floating, float)):
        return float(value)
    return value


def _kinds(schema) -> list[str]:
    from pyspark.sql import types as T

    kinds = []
    for field in schema.fields:
        t = field.dataType
        if isinstance(t, T.DateType):
            kinds.append("date")
        elif isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            kinds.append("int")
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            kinds.append("double")
        else:
            kinds.append("")
    return kinds


def rows_of(pdf: pd.DataFrame, kinds: list[str]) -> list[tuple]:
    return [tuple(_canon(v, k) for v, k in zip(rec, kinds))
            for rec in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.4f}"))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, columns: list[str] | None = None) -> None:
    """The Spark DataFrame and the DuckDB result hold the same multiset of rows."""
    columns = columns or spark_df.columns
    assert list(duck_pdf.columns) == list(columns), (list(duck_pdf.columns), list(columns))
    selected = spark_df.select(*columns)
    kinds = _kinds(selected.schema)
    left = sorted(rows_of(selected.toPandas(), kinds), key=_sort_key)
    right = sorted(rows_of(duck_pdf[columns], kinds), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark     {a}\n reference {b}")
