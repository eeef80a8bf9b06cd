"""Dashboard numbers kept current while alerts stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracecraft import schema as S
from tracecraft.functions.time import HOUR, bucket_start
from tracecraft.operators.reports import alert_view



def read_alert_stream(spark: SparkSession, source: str) -> DataFrame:
    return spark.readStream.schema(S.STORED_ALERT).parquet(source)


def tactic_bucket_counts(alerts: DataFrame, tactic_dim: DataFrame, bucket: dt.timedelta = HOUR) -> DataFrame:
    """Running alert counts per known tactic and epoch-aligned bucket of a stored-alert stream.

    No watermark: a late alert still updates its bucket. The state is one
    count per tactic and bucket, so it grows with the time span, not with the
    number of alerts.
    """
    dim = tactic_dim.select("tactic")
    view = alert_view(alerts).where(F.col("ts").isNotNull())
    tagged = view.withColumn("tactic", F.explode(F.array_distinct("tactics"))).join(dim, "tactic")
    return tagged.groupBy("tactic", bucket_start("ts", bucket).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n")
    )


def stream_tactic_counts(
    alerts: DataFrame,
    tactic_dim: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the hourly per-tactic counts table at ``target`` current.

    Each micro-batch rewrites the small counts table from the complete
    aggregation state held in the checkpoint.
    """
    counts = tactic_bucket_counts(alerts, tactic_dim)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = counts.writeStream.option("checkpointLocation", checkpoint).outputMode("complete").foreachBatch(publish)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_write_log(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log of alert writes of a detection service as a stream."""
    reader = spark.readStream.schema(S.ALERT_WRITE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_write_log(log: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the log of alert writes in Parquet files, each row exactly once across restarts.

    Delays are worked out over the landed rows, as a later row can repeat an alert
    of any earlier micro-batch; see ``operators.latency``.
    """
    writer = log.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start(target)
