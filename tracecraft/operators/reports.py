"""Dashboard panels over stored alerts: tiles, pies, series, host table, alert log.

Every panel is an aggregation of the alert store; none collects rows to the
driver. Tactic labels count only when they name a known tactic exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecraft.functions.time import HOUR, bucket_start
from tracecraft.operators.normalize import resolved_host



def alert_view(stored: DataFrame) -> DataFrame:
    """Stored alert documents as report rows: resolved ``host``, ``ts``, ``techniques``."""
    return stored.select(
        "doc_id",
        F.col("event_time").alias("ts"),
        resolved_host().alias("host"),
        "log_name",
        "record_number",
        "event_id",
        "tactics",
        F.col("technique").alias("techniques"),
        "computer_name",
        "beat",
    )


def tactic_counts(tagged: DataFrame, tactic_dim: DataFrame) -> DataFrame:
    """Alerts carrying each known tactic, zeros included: ``tactic_rank, tactic, n``."""
    counts = tagged.groupBy("tactic").agg(F.count(F.lit(1)).alias("n"))
    dim = tactic_dim.select("tactic_rank", "tactic")
    return dim.join(counts, "tactic", "left").select(
        "tactic_rank", "tactic", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def tactic_share(counts: DataFrame) -> DataFrame:
    """Each tactic's share of all tactic tags: ``tactic, n, share`` (null share if none)."""
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("tactic", "n", F.when(total > 0, F.col("n") / total).alias("share"))


def techniques_by_tactic(tagged: DataFrame) -> DataFrame:
    """Technique counts within each tactic, and their share of the tactic.

    An alert pairs each distinct known tactic with each distinct technique it
    carries (cross product of its two label arrays, not element by element).
    """
    pairs = tagged.select("tactic", F.explode(F.array_distinct("techniques")).alias("technique"))
    n = pairs.groupBy("tactic", "technique").agg(F.count(F.lit(1)).alias("n"))
    return n.select("tactic", "technique", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("tactic"))).alias("share"))


def host_summary(alerts: DataFrame) -> DataFrame:
    """Hosts with alert counts and first and last alert times."""
    return alerts.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def tactic_series(tagged: DataFrame, tactic_dim: DataFrame, bucket: dt.timedelta = HOUR) -> DataFrame:
    """Alerts per known tactic and epoch-aligned bucket, zero-filled: ``tactic, bucket_start, n``.

    The range runs from the earliest to the latest occupied bucket over all
    tactics. Each row of the tactic dimension expands to one ``sequence`` over
    that range, whose ends are scalar subqueries, so the grid needs no join:
    its size is tactics times buckets in range.
    """
    counted = tagged.where(F.col("ts").isNotNull()).select("tactic", bucket_start("ts", bucket).alias("bucket_start"))
    counts = counted.groupBy("tactic", "bucket_start").agg(F.count(F.lit(1)).alias("n"))
    lo = counts.select(F.min("bucket_start")).scalar()
    hi = counts.select(F.max("bucket_start")).scalar()
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(bucket.total_seconds()))
    grid = tactic_dim.select("tactic", F.explode(F.sequence(lo, hi, step)).alias("bucket_start"))
    return grid.join(counts, ["tactic", "bucket_start"], "left").select(
        "tactic", "bucket_start", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def moving_average(series: DataFrame, width: int = 5, position: str = "centred") -> DataFrame:
    """Mean of ``n`` over ``width`` buckets per tactic; null where the frame is incomplete.

    ``centred`` frames run from ``width // 2`` before to ``width // 2`` after;
    ``trailing`` frames end at the bucket. The series must be zero-filled.
    """
    if position == "centred":
        lo, hi = -(width // 2), width // 2
    elif position == "trailing":
        lo, hi = -(width - 1), 0
    else:
        raise ValueError(f"unknown position {position!r}")
    w = Window.partitionBy("tactic").orderBy("bucket_start").rowsBetween(lo, hi)
    full = F.count(F.lit(1)).over(w) == width
    return series.select("tactic", "bucket_start", "n", F.when(full, F.avg("n").over(w)).alias("n_avg"))


def alert_log(alerts: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """Newest-first page of alerts with its 1-based position ``pos``.

    Ordered by time (nulls last), then ``doc_id``. Only the first
    ``offset + limit`` rows of each partition take part in the final ordering.
    """
    order = [F.col("ts").desc_nulls_last(), F.col("doc_id").asc()]
    top = alerts.orderBy(*order).limit(offset + limit)
    ranked = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("pos") > offset).withColumn("pos", (F.col("pos") - offset).cast("int"))


def host_tactic_timeline(tagged: DataFrame) -> DataFrame:
    """First and last sighting and alert count per host and known tactic."""
    return (
        tagged.where(F.col("ts").isNotNull())
        .groupBy("host", "tactic", "tactic_rank")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    )


def drill_down(
    alerts: DataFrame,
    hosts: Sequence[str] = (),
    tactics: Sequence[str] = (),
    techniques: Sequence[str] = (),
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Narrow alerts by host, tactic, technique and half-open time range; empty means no filter."""
    cond = F.lit(True)
    if hosts:
        cond = cond & F.col("host").isin(*hosts)
    if tactics:
        cond = cond & F.arrays_overlap("tactics", F.array(*[F.lit(t) for t in tactics]))
    if techniques:
        cond = cond & F.arrays_overlap("techniques", F.array(*[F.lit(t) for t in techniques]))
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end))
    return alerts.where(cond)
