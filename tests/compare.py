"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _cell(v):
    if hasattr(v, "tolist"):
        v = v.tolist()  # an array of one row
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "<null>"
    if isinstance(v, float):
        if v == int(v) and abs(v) < 2 ** 62:
            return str(int(v))
        return f"{v:.9g}"
    return str(v)


def _normalise(df: pd.DataFrame, date_columns: set[str]) -> list[tuple]:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            col = df[c]
            if c in date_columns:
                df[c] = col.dt.strftime("%Y-%m-%d")
                continue
            if getattr(col.dt, "tz", None) is None:
                col = col.dt.tz_localize("UTC")
            df[c] = col.dt.tz_convert("UTC").dt.strftime("%Y-%m-%dT%H:%M:%S.%f")
    df = df.astype(object).where(pd.notna(df), None)
    return sorted(tuple(_cell(v) for v in row) for row in df.itertuples(index=False))


def assert_same_rows(spark_df, sql: str, con) -> None:
    """Columns in the same order and the same multiset of rows."""
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = spark_df.toPandas()
    expected = con.execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    a, b = _normalise(got, dates), _normalise(expected, dates)
    if a != b:
        in_a, in_b = set(a), set(b)
        only_a = [r for r in a if r not in in_b][:5]
        only_b = [r for r in b if r not in in_a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in SQL: {only_b}")
