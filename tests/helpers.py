"""Builders of small event tables for tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tracecraft import schema as S
from tracecraft.operators.normalize import normalize_events

UTC = dt.timezone.utc


def raw_events(spark: SparkSession, rows: list[dict]):
    """Delivered documents from dicts; ``event_data`` given as a dict of its set fields."""
    out = []
    for r in rows:
        ed = r.get("event_data") or {}
        full = {f.name: None for f in S.WINLOG_EVENT.fields}
        full.update({k: v for k, v in r.items() if k != "event_data"})
        full["event_data"] = {name: ed.get(name) for name in S.EVENT_DATA_FIELDS}
        out.append(full)
    return spark.createDataFrame(out, S.WINLOG_EVENT)


def normalized(spark: SparkSession, rows: list[dict]):
    return normalize_events(raw_events(spark, rows))


def collect_set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def ts(h: int, m: int, s: float = 0.0, day: int = 12) -> dt.datetime:
    return dt.datetime(2026, 10, day, h, m, tzinfo=UTC) + dt.timedelta(seconds=s)


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as text."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scale_dir(data_root: str, scale: str) -> str:
    """Folder of one table set below ``TEST_DATA_DIR``; tests of a set that is not there are skipped."""
    path = os.path.join(data_root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables under {data_root}")
    return path


__all__ = ["scale_dir", "raw_events", "normalized", "collect_set", "ts", "F"]
