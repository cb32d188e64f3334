"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

DUMPS = ("game_catalog", "user_reviews", "user_libraries")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        r = round(float(v), 6)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(v, tuple):
            # pyarrow map values arrive as lists of (key, value) pairs
            return tuple(sorted((_norm(k), _norm(x)) for k, x in items))
        return tuple(_norm(x) for x in items)
    if pd.isna(v) if not isinstance(v, (str, bytes, bool, int)) else False:
        return None
    return v


def rows_of_spark(df) -> Counter:
    pdf = df.toPandas()
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in DUMPS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of_duckdb(con, sql: str) -> Counter:
    pdf = con.execute(sql).df()
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_spark = list((spark_rows - duck_rows).elements())[:limit]
    only_duck = list((duck_rows - spark_rows).elements())[:limit]
    return (f"spark={sum(spark_rows.values())} duckdb={sum(duck_rows.values())}\n"
            f"only spark: {only_spark}\nonly duckdb: {only_duck}")
