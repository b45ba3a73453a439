"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "pos_styles",
    "pos_tickets",
    "sku_lookups",
    "stock_report",
    "staging_rows",
    "request_keys",
    "listed_styles",
    "shipping_profiles",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def sql_rows(data_dir: str, query: str) -> tuple[list[str], Counter]:
    con = duck(data_dir)
    rel = con.sql(query)
    return rel.columns, rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of(df.collect())


def assert_same(df, data_dir: str, query: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = sql_rows(data_dir, query)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    if s_rows != d_rows:
        only_spark = list((s_rows - d_rows).items())[:5]
        only_sql = list((d_rows - s_rows).items())[:5]
        raise AssertionError(
            f"{sum(s_rows.values())} Spark rows vs {sum(d_rows.values())} SQL rows\n"
            f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
        )
