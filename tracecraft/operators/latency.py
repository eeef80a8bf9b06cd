"""How long alerts take from event to store, per micro-batch of a detection service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecraft.functions.time import to_micros

#: Values are first counted per minute, so that only the minute a percentile lies in is put in order.
CELL = to_micros(dt.timedelta(minutes=1))
WRITE = ["run_id", "batch_id", "rule_id", "event_uid"]


def first_writes(writes: DataFrame) -> DataFrame:
    """Each alert of a micro-batch once: a batch that failed part-way is written again, and its first write counts."""
    rest = [c for c in writes.columns if c not in (*WRITE, "written_at", "write_id")]
    best = writes.groupBy(*WRITE).agg(F.min(F.struct("written_at", "write_id", *rest)).alias("row"))
    return best.select(*WRITE, "row.*")


def exact_percentiles(values: DataFrame, keys: list[str], percents: tuple[int, ...], value: str = "value") -> DataFrame:
    """``(<keys>, percent, value)``: the smallest value that at least so many percent of a group don't exceed.

    ``values`` holds whole numbers, and its ``keys`` aren't null. Groups may be of any
    size: values are counted per cell, and only cells that hold a percentile are sorted.
    """
    rows = values.withColumn("cell", F.floor(F.col(value) / CELL))
    cells = rows.groupBy(*keys, "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy(*keys).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.floor((F.col("percent") * F.col("total") + 99) / 100)
    wanted = (
        cells.withColumn("below", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))
        .withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
        .withColumn("place", rank - F.col("below")).where("place between 1 and n")
        .select(*keys, "cell", "percent", "place")
    )
    needed = rows.join(wanted.select(*keys, "cell").distinct(), [*keys, "cell"], "left_semi")
    in_order = Window.partitionBy(*keys, "cell").orderBy(value)
    placed = needed.withColumn("place", F.row_number().over(in_order))
    return placed.join(wanted, [*keys, "cell", "place"]).select(*keys, "percent", value)


def write_latency(writes: DataFrame) -> DataFrame:
    """Delays of each micro-batch in seconds: ``run_id, batch_id, n_alerts`` and percentiles.

    ``delay`` runs from the event to the write of its alert; ``late`` is its part before
    the event reached the service and ``wait`` the part after. Alerts without an
    event time have a ``wait`` only. A host clock that runs ahead gives negative values.
    """
    group = ["run_id", "batch_id"]
    rows = first_writes(writes)
    spent = lambda until, since: F.unix_micros(until) - F.unix_micros(since)
    named = lambda name, micros: F.struct(F.lit(name).alias("measure"), micros.alias("value"))
    values = rows.select(*group, F.inline(F.array(
        named("delay", spent("written_at", "event_time")),
        named("late", spent("arrived_at", "event_time")),
        named("wait", spent("written_at", "arrived_at")),
    ))).where("value is not null")

    def seconds(measure: str, percent: int) -> Column:
        chosen = (F.col("measure") == measure) & (F.col("percent") == percent)
        return (F.max(F.when(chosen, F.col("value"))) / 1_000_000).alias(f"p{percent}_{measure}_s")

    found = exact_percentiles(values, [*group, "measure"], (50, 95)).groupBy(*group).agg(
        seconds("delay", 50), seconds("delay", 95), seconds("late", 95), seconds("wait", 95)
    )
    totals = rows.groupBy(*group).agg(
        F.count("*").alias("n_alerts"), (F.max(spent("written_at", "event_time")) / 1_000_000).alias("max_delay_s")
    )
    return totals.join(found, group, "left").select(
        *group, "n_alerts", "p50_delay_s", "p95_delay_s", "max_delay_s", "p95_late_s", "p95_wait_s"
    )
