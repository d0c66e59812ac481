"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sensor_docs", "entity_docs", "registered_things", "property_updates",
          "lookup_requests", "property_replies", "device_messages", "device_inventory")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return round(float(v), 6) if math.isfinite(v) else str(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def rows(df: pd.DataFrame, ordered: bool = False):
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False)]
    return out if ordered else sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False):
    assert list(got.columns) == list(want.columns)
    g, w = rows(got, ordered), rows(want, ordered)
    assert len(g) == len(w)
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:3]
