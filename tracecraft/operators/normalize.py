"""Event normalisation: one typed row per event with a stable identity.

A delivered document becomes a flat row: the host name is resolved, ports,
process ids and logon types become integers, and ``event_uid`` names the
event independently of which copy delivered it. Copies are collapsed with one
aggregation keyed on ``event_uid``; it combines map-side first, so a busy host
does not concentrate work in one task (the key is per event, not per host).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecraft import schema as S
from tracecraft.functions.text import text_to_number
from tracecraft.functions.time import utc_date


def resolved_host() -> Column:
    """First non-null of the computer name, the host field and the shipper's host name."""
    return F.coalesce(F.col("computer_name"), F.col("host"), F.col("beat.hostname"))


def event_uid(host: Column, log_name: Column, record_number: Column, ts: Column) -> Column:
    """Hex SHA-256 of ``host:log_name:record_number:epoch-millis``; null parts are skipped.

    The time is part of the identity because record numbers restart when a log is cleared.
    """
    millis = F.unix_millis(ts).cast("string")
    return F.sha2(F.concat_ws(":", host, log_name, record_number, millis), 256)


def event_columns(raw: DataFrame, *fields: str) -> DataFrame:
    """Per-document projection to the normalised columns, without deduplication.

    Further ``event_data`` fields come under their own names. Works on batch and
    streaming frames alike.
    """
    def ed(name: str) -> Column:
        return F.col(f"event_data.{name}")

    host = resolved_host()
    return raw.select(
        event_uid(host, F.col("log_name"), F.col("record_number"), F.col("event_time")).alias("event_uid"),
        F.col("doc_id"),
        F.col("event_time").alias("ts"),
        host.alias("host"),
        F.col("log_name"),
        F.col("event_id"),
        F.col("record_number"),
        F.col("level"),
        F.col("process_id").alias("top_process_id"),
        ed("Image").alias("image"),
        ed("ParentImage").alias("parent_image"),
        ed("CommandLine").alias("command_line"),
        ed("ProcessGuid").alias("process_guid"),
        ed("ParentProcessGuid").alias("parent_process_guid"),
        text_to_number(ed("ProcessId")).alias("process_id"),
        text_to_number(ed("ParentProcessId")).alias("parent_process_id"),
        ed("SourceIp").alias("source_ip"),
        text_to_number(ed("SourcePort")).alias("source_port"),
        ed("DestinationIp").alias("destination_ip"),
        text_to_number(ed("DestinationPort")).alias("destination_port"),
        text_to_number(ed("LogonType")).alias("logon_type"),
        ed("AuthenticationPackageName").alias("auth_package"),
        ed("TargetUserName").alias("target_user_name"),
        ed("TargetDomainName").alias("target_domain_name"),
        ed("param1").alias("param1"),
        ed("param2").alias("param2"),
        *[ed(name).alias(name) for name in fields],
    )


def deduplicate(events: DataFrame, key: str = "event_uid", order: str = "doc_id") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value, whole.

    ``min`` over a struct led by ``order`` picks that row in a single
    partially-aggregated shuffle; no sort of the whole table is needed.
    """
    rest = [c for c in events.columns if c not in (key, order)]
    picked = events.groupBy(key).agg(F.min(F.struct(order, *rest)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in [order, *rest]]).select(
        *events.columns
    )


def normalize_events(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated events: one row per ``event_uid`` (rows without a time kept)."""
    return deduplicate(event_columns(raw)).select(*S.NORMALIZED_COLUMNS)


def timed_rows(raw: DataFrame, channels: tuple[str, ...] | None = None) -> DataFrame:
    """Documents that carry a time, of some channels or all."""
    rows = raw.where(F.col("event_time").isNotNull())
    return rows if channels is None else rows.where(F.col("log_name").isin(*channels))


def timed_events(
    raw: DataFrame, channels: tuple[str, ...] | None = None, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Normalised events that carry a time, as every rule and time window needs.

    ``columns`` names those that the caller needs, ``event_uid`` always being one;
    others are neither read nor shuffled. By default all are there.

    The time and the channel are both part of ``event_uid``, so all copies of an
    event agree on them: filtering on them before deduplication is exact and
    keeps the shuffle to the rows that can matter. The filters reach the scan.
    """
    rows = timed_rows(raw, channels)
    wanted = S.NORMALIZED_COLUMNS if columns is None else list(dict.fromkeys(["event_uid", *columns]))
    return deduplicate(event_columns(rows).select(*dict.fromkeys([*wanted, "doc_id"]))).select(*wanted)


def with_event_date(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn("event_date", utc_date(F.col(ts)))
