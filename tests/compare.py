"""Helpers that run a check statement in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ["product_ratings", "rating_lines", "pickups", "point_lines", "corpus_lines", "pickup_bases"]


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    frame = con.execute(sql).fetchdf()
    # integers with nulls become floats, as they do in spark_frame
    return frame.astype({c: "float64" for c in frame.columns if str(frame[c].dtype) == "Int64" and frame[c].isna().any()})


def spark_frame(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) > 0:
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or (isinstance(a, float) and pd.isna(a)):
        return b is None or (isinstance(b, float) and pd.isna(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (dt.date, pd.Timestamp)) or isinstance(b, (dt.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    actual, expected = actual.copy(), expected.copy()
    for frame in (actual, expected):
        for c in frame.columns:
            if str(frame[c].dtype).startswith("datetime64"):
                frame[c] = frame[c].astype("datetime64[us]").astype(object)
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = key or list(actual.columns)

    def text(v):
        v = _norm(v)
        if isinstance(v, (dt.date, pd.Timestamp)):
            return pd.Timestamp(v).isoformat()
        if isinstance(v, float):
            return repr(v + 0.0)
        return str(v)

    def sort_key(df):
        keys = df[cols].map(lambda v: (0, "") if v is None or (isinstance(v, float) and pd.isna(v)) else (1, text(v)))
        order = sorted(range(len(df)), key=lambda i: tuple(keys.iloc[i]))
        return df.iloc[order].reset_index(drop=True)

    a, e = sort_key(actual), sort_key(expected)
    for i in range(len(a)):
        for c in a.columns:
            assert _close(a.at[i, c], e.at[i, c], rel, abs_), (c, i, a.iloc[i].to_dict(), e.iloc[i].to_dict())
