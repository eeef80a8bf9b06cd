"""Ingest of exported search results into the normalised event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecraft.functions.time import display_time, parse_event_time as to_event_time
from tracecraft import schema as S
from tracecraft.operators.detect import rule_channels
from tracecraft.operators.normalize import normalize_events, timed_events, with_event_date
from tracecraft.plans.detection import backfill_alerts
from tracecraft.rules import builtin_rules
from tracecraft.session import materialize, read_written, run_dir
from tracecraft.sources import events as src
from tracecraft.sources import search_export as export
from tracecraft.sources import shipped
from tracecraft.sources.sinks import merge_min, upsert_alerts

#: Parts of the quarantine store; a merge rewrites only those of the files it brings.
QUARANTINE_BUCKETS = 64
QUARANTINE_SCHEMA = "line_key string, line_id bigint, file_name string, reason string, bucket int"
INGESTED_COLUMNS = ["event_uid", "doc_id", "ts", "host", "log_name", "event_id", "record_number", "image", "destination_port"]


def read_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits unwrapped from exported result lines, one row per hit with its envelope."""
    return export.read_search_export(src.hit_export(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's raw ``@timestamp`` text, the time it denotes and its display form."""
    hits = export.unwrap_hits(src.hit_export(spark, data_dir))
    raw = export.timestamp_text(F.col("hit._source.@timestamp"))
    return hits.select(
        "line_id",
        F.col("hit_pos").cast("int").alias("hit_pos"),
        raw.alias("raw"),
        to_event_time(raw).alias("ts"),
        display_time(to_event_time(raw)).alias("display"),
    )


def quarantine(bad: DataFrame, store: str) -> DataFrame:
    """Add rejected lines (``line_id, file_name, reason``) to a store, each line of a file once."""
    rows = bad.select(
        F.sha2(F.concat_ws("\n", "file_name", "line_id"), 256).alias("line_key"), "line_id", "file_name", "reason",
        F.pmod(F.hash("file_name"), F.lit(QUARANTINE_BUCKETS)).alias("bucket"),
    )
    return merge_min(rows, store, key="line_key", order="line_id", partition="bucket")


def ingest_lines(lines: DataFrame, events_store: str, quarantine_store: str) -> DataFrame:
    """Validate, unwrap and normalise export lines into the event store; returns the store.

    Invalid lines go to the quarantine store with their ``line_id``,
    ``file_name`` and a reason. Valid hits are normalised like delivered
    events and merged by ``event_uid``, keeping the smallest ``doc_id``;
    ingesting the same lines again adds nothing to either store.
    """
    quarantine(lines.transform(export.invalid_lines), quarantine_store)
    events = with_event_date(normalize_events(export.hit_documents(lines)))
    return merge_min(events, events_store, key="event_uid", order="doc_id", partition="event_date")


def ingest_hit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored export lines into a fresh event store and return its events."""
    base = run_dir(spark, "hit-ingest")
    store = ingest_lines(src.hit_export(spark, data_dir), f"{base}/events", f"{base}/quarantine")
    return store.select(*INGESTED_COLUMNS)


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path, QUARANTINE_SCHEMA).select("line_id", "file_name", "reason")


def detect_lines(lines: DataFrame, alert_store: str, quarantine_store: str) -> DataFrame:
    """Run all built-in rules on shipped documents and merge the alerts into a lasting store; returns the store.

    Lines that hold no document are set aside with a reason. Reading the same
    lines again adds nothing to either store.
    """
    quarantine(shipped.rejected_lines(lines), quarantine_store)
    events = materialize(timed_events(shipped.shipped_documents(lines), rule_channels(builtin_rules())), "shipped-events")
    return upsert_alerts(backfill_alerts(events), alert_store)


def detect_shipped_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the log shipper's raw lines to tagged alerts."""
    base = run_dir(spark, "shipped-docs")
    return detect_lines(src.shipped_docs(spark, data_dir), f"{base}/alerts", f"{base}/quarantine").select(*S.ALERT_COLUMNS)
