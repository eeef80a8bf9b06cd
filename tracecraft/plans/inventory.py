"""Data inventory and data-quality jobs over the delivered event table.

They answer questions that decide whether detection results can be trusted:
which channels arrive, which events were delivered twice, which hosts have
skewed clocks or several spellings, and how scalar helpers behave on real text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecraft.functions.text import matches_all as all_fragments
from tracecraft.functions.text import matches_any as any_pattern
from tracecraft.functions.text import path_basename as basename
from tracecraft.functions.text import text_to_number as to_number
from tracecraft.functions.time import parse_utc_text, utc_date
from tracecraft.operators import select, slices
from tracecraft.operators.normalize import event_uid, resolved_host, timed_events
from tracecraft.rules import builtin_rule, net, proc
from tracecraft.schema import SECURITY, SYSMON
from tracecraft.sources import events as src

UTC = dt.timezone.utc


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with resolved ``host``, ``ts`` and ``event_uid``; no deduplication."""
    raw = src.winlog_events(spark, data_dir)
    host = resolved_host()
    return raw.select(
        "*",
        host.alias("_host"),
        F.col("event_time").alias("ts"),
        event_uid(host, F.col("log_name"), F.col("record_number"), F.col("event_time")).alias("event_uid"),
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels and event codes present, with stored rows and distinct events of each."""
    return (
        _keyed(spark, data_dir)
        .groupBy("log_name", "event_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_uid").alias("n_events"))
    )


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events stored more than once, exactly or under a new document id."""
    grouped = _keyed(spark, data_dir).groupBy("event_uid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("doc_id").alias("n_doc_ids"),
        F.min("doc_id").alias("first_doc_id"),
    )
    return grouped.where(F.col("n_rows") >= 2)


def event_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows against distinct events per UTC day, host and channel."""
    keyed = _keyed(spark, data_dir).where(F.col("ts").isNotNull())
    return keyed.groupBy(utc_date("ts").alias("day"), F.col("_host").alias("host"), "log_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_uid").alias("n_events")
    )


def host_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines (by shipper host name) whose resolved host name is spelled several ways.

    The variant list of one machine is small (a handful of spellings), so it
    is gathered per machine after the distinct spellings are found.
    """
    raw = src.winlog_events(spark, data_dir).where(F.col("beat.hostname").isNotNull())
    rows = raw.select(F.col("beat.hostname").alias("beat_hostname"), resolved_host().alias("resolved"))
    per_variant = rows.groupBy("beat_hostname", "resolved").agg(F.count(F.lit(1)).alias("n"))
    return per_variant.groupBy("beat_hostname").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("resolved")).alias("variants"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )


def clock_skew_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts whose Sysmon clock (``UtcTime``) disagrees with the shipped event time.

    Skew beyond an hour breaks time-window rules on that host.
    """
    raw = src.winlog_events(spark, data_dir).where(F.col("event_time").isNotNull() & (F.col("log_name") == SYSMON))
    host = resolved_host()
    rows = raw.select(
        event_uid(host, F.col("log_name"), F.col("record_number"), F.col("event_time")).alias("event_uid"),
        F.col("doc_id"),
        host.alias("host"),
        F.col("event_time").alias("ts"),
        F.col("event_data.UtcTime").alias("utc_text"),
    )
    events = rows.groupBy("event_uid").agg(F.min(F.struct("doc_id", "host", "ts", "utc_text")).alias("r")).select("r.*")
    utc = parse_utc_text("utc_text")
    skew = (F.unix_micros("ts") - F.unix_micros(utc)) / F.lit(1_000_000.0)
    timed = events.select("host", F.abs(skew).alias("abs_skew")).where(F.col("abs_skew").isNotNull())
    return timed.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("abs_skew") > 3600, 1)).alias("n_skewed"),
        F.max("abs_skew").cast("double").alias("max_abs_skew_s"),
    )


def _events(spark: SparkSession, data_dir: str, rule_id: str = "R01") -> DataFrame:
    columns = ("log_name", "event_id", "image", "command_line")
    return timed_events(src.winlog_events(spark, data_dir), builtin_rule(rule_id).channels, columns)


def text_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination-port texts of network events, their integer value and event counts.

    Shows which port texts (blank, ``-``, padded, out of range) convert to null.
    """
    raw = src.winlog_events(spark, data_dir).where(F.col("log_name") == SYSMON)
    host = resolved_host()
    rows = raw.select(
        event_uid(host, F.col("log_name"), F.col("record_number"), F.col("event_time")).alias("event_uid"),
        "doc_id",
        "event_id",
        F.col("event_data.DestinationPort").alias("port_text"),
    )
    events = rows.groupBy("event_uid").agg(F.min(F.struct("doc_id", "event_id", "port_text")).alias("r")).select("r.*")
    kept = events.where(F.col("event_id") == 3)
    return kept.groupBy("port_text").agg(F.count(F.lit(1)).alias("n_events")).select(
        "port_text", to_number("port_text").alias("port"), "n_events"
    )


def path_basename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct process images with their file name and number of events."""
    events = _events(spark, data_dir).where(proc() & F.col("image").isNotNull())
    return events.groupBy(F.col("image")).agg(F.count(F.lit(1)).alias("n_events")).select(
        "image", basename("image").alias("basename"), "n_events"
    )


DISCOVERY_PATTERNS = ["whoami", "net (user|group) ", "systeminfo"]
REMOTE_WMIC_FRAGMENTS = [" process call create ", " /node:"]


def matches_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per process event: does the command line match any discovery pattern (and an empty list)."""
    events = _events(spark, data_dir).where(proc())
    return events.select(
        "event_uid",
        any_pattern("command_line", DISCOVERY_PATTERNS).alias("any_match"),
        any_pattern("command_line", []).alias("empty_match"),
    )


def matches_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per process event: does one line of the command line hold both remote-WMIC fragments."""
    events = _events(spark, data_dir).where(proc())
    return events.select("event_uid", all_fragments("command_line", REMOTE_WMIC_FRAGMENTS).alias("all_match"))


RANGE_START = dt.datetime(2026, 10, 15, tzinfo=UTC)
RANGE_END = dt.datetime(2026, 10, 16, tzinfo=UTC)


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of one day, half-open; copies stay."""
    raw = src.winlog_events(spark, data_dir)
    kept = select.time_range(raw, RANGE_START, RANGE_END, "left", ts="event_time")
    return kept.select("doc_id", F.col("event_time").alias("ts"), resolved_host().alias("host"), "log_name", "event_id")


def of_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored logon and failed-logon rows of the Security channel."""
    kept = select.of_kind(src.winlog_events(spark, data_dir), SECURITY, [4624, 4625])
    return kept.select(
        "doc_id",
        F.col("event_time").alias("ts"),
        resolved_host().alias("host"),
        "event_id",
        F.col("event_data.TargetUserName").alias("target_user_name"),
        F.col("event_data.LogonType").alias("logon_type"),
    )


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored network-connection rows with their address fields under flat names."""
    kept = select.of_kind(src.winlog_events(spark, data_dir), SYSMON, [3])
    return kept.select(
        "doc_id",
        F.col("event_time").alias("ts"),
        resolved_host().alias("host"),
        F.col("event_data.SourceIp").alias("src_ip"),
        F.col("event_data.SourcePort").alias("src_port"),
        F.col("event_data.DestinationIp").alias("dst_ip"),
        F.col("event_data.DestinationPort").alias("dst_port"),
    )


def assign_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with each 30-minute slice holding it, slice ends included."""
    events = timed_events(src.winlog_events(spark, data_dir), columns=("ts",))
    return slices.assign_slices(events, closed="both").select("event_uid", "slice_start", "slice_end")


AS_OF = dt.datetime(2026, 10, 25, 12, tzinfo=UTC)


def complete_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts of the 30-minute slices that had ended before the release time."""
    events = timed_events(src.winlog_events(spark, data_dir), columns=("ts",))
    done = slices.complete_slices(events, AS_OF)
    return done.groupBy("slice_start").agg(F.count(F.lit(1)).alias("n_events"))
