"""Release of whole time slices from a live event stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracecraft.functions.time import SLICE_WIDTH, bucket_start, to_micros
from tracecraft.operators.normalize import event_columns, with_event_date
from tracecraft.session import read_written
from tracecraft.sources.sinks import append_new_rows

LATENESS = dt.timedelta(minutes=10)
EVENT_KEY = "event_uid string, ts timestamp, log_name string, event_date date"
SLICE_COUNT = "slice_start timestamp, n_events bigint, last_ts timestamp, event_date date"
RELEASED = "slice_start timestamp, n_events bigint"


def complete_counts(counts: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """The slices of ``counts`` that ended more than ``lateness`` before the latest event."""
    latest = counts.agg(F.max("last_ts").alias("latest"))
    end = F.unix_micros("slice_start") + to_micros(SLICE_WIDTH)
    return counts.join(F.broadcast(latest), end < F.unix_micros("latest") - to_micros(lateness)).select("slice_start", "n_events")


def stream_release_slices(
    raw: DataFrame, base: str, checkpoint: str, lateness: dt.timedelta = LATENESS, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the table ``<base>/released`` current: each complete half-hour slice with its number of events.

    A micro-batch adds the events that are new to ``<base>/events``, counts the
    slices of the days it touches again, and publishes the complete ones. So an
    event that comes after its slice was released corrects the count, one that is
    delivered again changes nothing, and neither does a micro-batch that is replayed.
    """
    events, counts = f"{base}/events", f"{base}/counts"
    keys = with_event_date(event_columns(raw).where(F.col("ts").isNotNull()).select("event_uid", "ts", "log_name"))

    def release(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            days = [r[0] for r in batch.select("event_date").distinct().collect()]
            if not days:
                return
            append_new_rows(batch, events, ("event_uid",))
        finally:
            batch.unpersist()
        held = read_written(spark, events, EVENT_KEY).where(F.col("event_date").isin(days))
        counted = held.groupBy("event_date", bucket_start("ts", SLICE_WIDTH).alias("slice_start")).agg(
            F.count("*").alias("n_events"), F.max("ts").alias("last_ts")
        )
        (
            counted.hint("rebalance", "event_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(counts)
        )
        complete_counts(read_written(spark, counts, SLICE_COUNT), lateness).write.mode("overwrite").parquet(f"{base}/released")

    writer = keys.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(release)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
