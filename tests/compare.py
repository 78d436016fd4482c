"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        return float(f"{float(v):.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _utc_micros(x) -> int:
    ts = pd.Timestamp(x)
    ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
    return int(ts.value // 1000)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of a Spark result; zone-aware timestamps become UTC microseconds, dates ISO text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def assert_same_rows(df: DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    assert list(df.columns) == list(expected.columns), (df.columns, list(expected.columns))
    got = spark_rows(df)
    expected = expected.copy()
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DateType):
            expected[f.name] = [None if pd.isna(x) else str(x)[:10] for x in expected[f.name]]
        if isinstance(f.dataType, T.TimestampType):
            micros = [None if pd.isna(x) else _utc_micros(x) for x in expected[f.name]]
            expected[f.name] = pd.Series(micros, expected.index, dtype=object)
    want = frame_rows(expected)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
