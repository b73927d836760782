"""Helpers to compare Spark results with DuckDB results as multisets."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["access_lines", "ip_ranges", "dwell_lines", "station_pos_lines", "station_net_lines",
          "text_lines"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(norm(r) for r in con.execute(sql).fetchall())
