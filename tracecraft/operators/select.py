"""Row selection and field projection: the first steps of every rule."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_range(df: DataFrame, start: dt.datetime, end: dt.datetime, closed: str = "left", ts: str = "ts") -> DataFrame:
    """Rows with ``start <= ts < end`` (``closed="left"``) or ``start <= ts <= end`` (``"both"``).

    Null times never pass. A plain comparison on the stored column, so the
    bounds reach the Parquet scan as pushed filters.
    """
    lo = F.col(ts) >= F.lit(start)
    if closed == "left":
        hi = F.col(ts) < F.lit(end)
    elif closed == "both":
        hi = F.col(ts) <= F.lit(end)
    else:
        raise ValueError(f"unknown closed {closed!r}")
    return df.where(lo & hi)


def of_kind(df: DataFrame, log_name: str, event_ids: Iterable[int]) -> DataFrame:
    """Events of one channel with one of the given event codes."""
    return df.where((F.col("log_name") == log_name) & F.col("event_id").isin(*list(event_ids)))


def project_fields(df: DataFrame, **aliases: str) -> DataFrame:
    """Select nested fields under new flat names: ``project_fields(df, src_ip="event_data.SourceIp")``."""
    return df.select(*[F.col(path).alias(name) for name, path in aliases.items()])


def drop_fields(df: DataFrame, *paths: str) -> DataFrame:
    """Remove top-level columns and nested ``struct.field`` paths."""
    out = df
    for p in paths:
        if "." in p:
            head, rest = p.split(".", 1)
            out = out.withColumn(head, F.col(head).dropFields(rest))
        else:
            out = out.drop(p)
    return out
