"""Comparison of a job's Spark result with its reference SQL run by DuckDB."""

import math
import os
from collections import Counter

import duckdb

from safeplay.reference_sql import reference_sql

FEEDS = ["facility_items", "location_rows", "geo_hits", "equipment_items", "inspection_items",
         "accident_items", "feed_pages", "code_items"]


def duck(folder: str):
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_matches_reference(df, folder: str, name: str):
    sql = reference_sql([name])[name]
    got = rows_of_spark(df)
    want = rows_of_sql(duck(folder), sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
