"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("winlog_events", "hit_export", "alert_index", "user_rules", "tactic_order", "alert_writes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if hasattr(v, "asDict"):
        return tuple(_value(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_value(r[c]) for c in cols) for r in df.collect())


def rows_of_sql(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_value(row[i]) for i in idx) for row in rel.fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows).elements())[:limit]
    missing = list((sql_rows - spark_rows).elements())[:limit]
    return f"spark-only {sum((spark_rows - sql_rows).values())}: {extra}\nsql-only {sum((sql_rows - spark_rows).values())}: {missing}"
