"""Epoch-aligned time slices, as a polling detector cuts the event history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecraft.functions.time import SLICE_WIDTH, bucket_index, index_start, to_micros


def assign_slices(df: DataFrame, duration: dt.timedelta = SLICE_WIDTH, closed: str = "left", ts: str = "ts") -> DataFrame:
    """Add ``slice_start`` and ``slice_end`` for every slice holding ``ts``.

    Slices are ``[k*d, (k+1)*d)`` from the Unix epoch with ``closed="left"``.
    With ``closed="both"`` a slice includes its end too, so an event exactly
    on a boundary belongs to two slices and appears twice.
    """
    k = bucket_index(ts, duration)
    if closed == "both":
        on_edge = F.unix_micros(F.col(ts)) == k * F.lit(to_micros(duration))
        ks = F.array(k, F.when(on_edge, k - 1))
        out = df.withColumn("_slice", F.explode(ks)).where(F.col("_slice").isNotNull())
    elif closed == "left":
        out = df.withColumn("_slice", k)
    else:
        raise ValueError(f"unknown closed {closed!r}")
    return out.withColumns(
        {
            "slice_start": index_start("_slice", duration),
            "slice_end": index_start(F.col("_slice") + 1, duration),
        }
    ).drop("_slice")


def complete_slices(df: DataFrame, as_of: dt.datetime, duration: dt.timedelta = SLICE_WIDTH, ts: str = "ts") -> DataFrame:
    """Rows whose half-open slice has ended strictly before ``as_of``, with slice bounds.

    A slice is released only once it is wholly in the past, so a detector
    never runs on a slice that may still receive events.
    """
    sliced = assign_slices(df, duration, "left", ts)
    return sliced.where(F.col("slice_end") < F.lit(as_of))
