"""Comparison helpers for tests."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "census_income",
    "wage_survey",
    "passenger_manifest",
    "flower_measurements",
    "world_series",
    "series_limits",
    "feature_catalog",
    "bit_patterns",
    "lineitem",
    "orders",
    "customer",
]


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
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, v) if not isinstance(v, float) else (1, round(v, 6)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, float) and math.isnan(v):
                v = None
            vals.append(v)
        out.append(tuple(vals))
    return out
