"""Hosts that stop sending events, noticed on the live event stream.

What is kept of a host is when it was active: stretches of time in which no two
neighbouring events lie further apart than the allowed gap. The silences are what lies
between them. Late events lengthen, join or add stretches, however late they come, and
events seen before change none, so replayed micro-batches are harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracecraft.functions.text import host_prefix
from tracecraft.functions.time import to_micros
from tracecraft.operators.normalize import event_columns
from tracecraft.session import materialize, read_written
from tracecraft.sources.journal import exists, finish_stopped, replace_partitions, stage

GAP = dt.timedelta(hours=12)
#: Parts of the stored table; a micro-batch rewrites only those of its hosts.
HOST_BUCKETS = 16
ACTIVE = "host string, active_from timestamp, active_until timestamp, bucket int"


def _longer(start: Column, end: Column, gap: dt.timedelta) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > to_micros(gap)


def _bucket() -> Column:
    return F.pmod(F.hash("host"), F.lit(HOST_BUCKETS)).alias("bucket")


def active_hours(events: DataFrame) -> DataFrame:
    """First and last event of each host and hour, so that no later step meets all events of a host.

    A host is its name up to the first dot in lower case; events without a time are left out.
    """
    host = F.lower(host_prefix("host"))
    spans = events.where(F.col("ts").isNotNull()).groupBy(host.alias("host"), F.date_trunc("hour", "ts")).agg(
        F.min("ts").alias("active_from"), F.max("ts").alias("active_until")
    )
    return spans.select("host", "active_from", "active_until", _bucket())


def joined_stretches(spans: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Joins the spans of a host that overlap or lie at most ``gap`` apart."""
    in_order = Window.partitionBy("bucket", "host").orderBy("active_from", "active_until")
    before = F.max("active_until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("starts", F.coalesce(_longer(before, F.col("active_from"), gap), F.lit(True)).cast("int"))
    numbered = starts.withColumn("stretch", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("bucket", "host", "stretch").agg(
        F.min("active_from").alias("active_from"), F.max("active_until").alias("active_until")
    ).select("host", "active_from", "active_until", "bucket")


def silent_hosts(active: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """``(host, silent_from, silent_until)`` from active stretches; ``silent_until`` is null while the silence lasts.

    A silence lasts if the latest event of any host is more than ``gap`` after the host's own latest.
    """
    latest = active.agg(F.max("active_until").alias("latest"))
    following = F.lead("active_from").over(Window.partitionBy("bucket", "host").orderBy("active_from"))
    ends = active.select("host", F.col("active_until").alias("silent_from"), following.alias("silent_until"))
    silent = F.col("silent_until").isNotNull() | _longer(F.col("silent_from"), F.col("latest"), gap)
    return ends.join(F.broadcast(latest)).where(silent).select("host", "silent_from", "silent_until")


def stream_active_times(
    raw: DataFrame, store: str, checkpoint: str, gap: dt.timedelta = GAP, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the active stretches of every host current at ``store``; ``silent_hosts`` reads the silences from it at any time.

    The store takes one row per host and silence, however many events there are.
    """
    def merge(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        finish_stopped(spark, store)
        new = materialize(active_hours(batch), "active-hours")
        spans = new
        if exists(spark, store):
            buckets = [r[0] for r in new.select("bucket").distinct().collect()]
            spans = new.unionByName(read_written(spark, store, ACTIVE).where(F.col("bucket").isin(buckets)))
        replace_partitions(stage(joined_stretches(spans, gap)), store, ["bucket"])

    events = event_columns(raw).select("host", "ts")
    writer = events.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(merge)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
