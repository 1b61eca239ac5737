"""Helpers to compare a Spark result with a DuckDB reference query."""

import math

import duckdb

TABLES = ["searches", "runs", "captures", "network_log", "scraped_rows", "saved_files"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(spark_df, duck_rows, duck_cols):
    assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    left = sorted(rows_of(spark_df), key=repr)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=repr)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
