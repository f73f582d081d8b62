"""Helpers that compare a Spark result with a DuckDB query or Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1)
EPOCH_DATE = dt.date(1970, 1, 1)
TABLES = ["call_log", "call_feed", "login_events", "text_lines", "phone_book", "topic_records", "pair_feed"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return (v - EPOCH_DATE).days
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    a_sorted, e_sorted = sorted(a_rows, key=_key), sorted(e_rows, key=_key)
    if a_sorted != e_sorted:
        a_set, e_set = set(a_rows), set(e_rows)
        extra = sorted(a_set - e_set, key=_key)[:5]
        missing = sorted(e_set - a_set, key=_key)[:5]
        raise AssertionError(f"{len(a_rows)} rows vs {len(e_rows)} expected; "
                             f"unexpected {extra}; missing {missing}")


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str):
    assert_same_rows(spark_rows(df), duck_rows(sql, data_dir))
