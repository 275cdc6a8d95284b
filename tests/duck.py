"""Run SQL statements in DuckDB over a data folder and compare with Spark rows."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(sql: str, data_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[: -len('.parquet')]} as select * from read_parquet('{data_dir}/{f}')")
    return Counter(_norm(tuple(r)) for r in con.execute(sql).fetchall())


def spark_rows(df) -> Counter:
    return Counter(_norm(tuple(r)) for r in df.collect())
