"""Jobs that help analysts and rule authors tell what matters among many alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecraft.functions.time import HOUR, bucket_index, index_start
from tracecraft.operators.correlate import owning_starts, root_starts
from tracecraft.operators.detect import rule_channels
from tracecraft.operators.normalize import resolved_host, timed_events
from tracecraft.plans.dashboard import dedupe_alerts
from tracecraft.plans.detection import backfill_alerts, custom_rule_detect, prepared_events
from tracecraft.rules import builtin_rules, proc
from tracecraft.session import materialize
from tracecraft.sources import events as src
from tracecraft.sources.shipped import shipped_documents

#: An hour is a burst from this many alerts on, and from this many times the host's usual rate.
BURST_ALERTS = 3
BURST_TIMES = 10


def _program(path: str) -> Column:
    """The file name of a Windows path in lower case."""
    return F.lower(F.substring_index(path, "\\", -1))


def alert_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """On how many hosts each rule fires for each program and parent, so that routine work stands apart.

    ``host_share`` is taken of all hosts with events, whether they have alerts or not.
    """
    events = prepared_events(spark, data_dir, builtin_rules())
    programs = events.select("event_uid", _program("image").alias("program"), _program("parent_image").alias("parent"))
    hosts = src.winlog_events(spark, data_dir).where("event_time is not null").agg(
        F.count_distinct(resolved_host()).alias("all_hosts")
    )
    counts = backfill_alerts(events).join(programs, "event_uid").groupBy("rule_id", "program", "parent").agg(
        F.count("*").alias("n_alerts"), F.count_distinct("host").alias("n_hosts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    share = F.col("n_hosts") / F.lit(hosts.first()["all_hosts"])
    return counts.select("rule_id", "program", "parent", "n_alerts", "n_hosts", share.alias("host_share"), "first_ts", "last_ts")


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rules that fire on the same events, built-in and users' own, to find redundant ones.

    An event is joined with itself once for each pair of rules on it, which are few;
    events with one rule only leave no pair.
    """
    builtin = backfill_alerts(prepared_events(spark, data_dir, builtin_rules())).select("rule_id", "event_uid")
    users = custom_rule_detect(spark, data_dir).select(F.concat(F.lit("user:"), "rule_id").alias("rule_id"), "event_uid")
    fired = materialize(builtin.union(users).distinct(), "rule-events")
    totals = fired.groupBy("rule_id").count()
    pairs = (
        fired.select(F.col("rule_id").alias("rule_a"), "event_uid")
        .join(fired.select(F.col("rule_id").alias("rule_b"), "event_uid"), "event_uid").where("rule_a < rule_b")
        .groupBy("rule_a", "rule_b").agg(F.count("*").alias("n_both"))
    )
    return (
        pairs.join(totals.select(F.col("rule_id").alias("rule_a"), F.col("count").alias("n_a")), "rule_a")
        .join(totals.select(F.col("rule_id").alias("rule_b"), F.col("count").alias("n_b")), "rule_b")
        .select("rule_a", "rule_b", "n_a", "n_b", "n_both", (F.col("n_both") / F.least("n_a", "n_b")).alias("overlap"))
    )


def host_alert_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a host has far more alerts than usual, copies from reruns counted once.

    The usual rate spreads the host's alerts over all hours between the first and
    the last alert of any host, quiet ones included.
    """
    alerts = dedupe_alerts(src.stored_alerts(spark, data_dir)).where("ts is not null")
    hourly = materialize(
        alerts.groupBy("host", bucket_index("ts", HOUR).alias("hour")).agg(F.count("*").alias("n_alerts")), "hourly-alerts"
    )
    hours = hourly.agg((F.max("hour") - F.min("hour") + 1).alias("hours")).first()["hours"] or 1
    totals = hourly.groupBy(F.col("host").alias("of_host")).agg(F.sum("n_alerts").alias("total"))
    usual = F.col("total") / F.lit(hours)
    return (
        hourly.join(totals, F.col("host").eqNullSafe(F.col("of_host")))
        .where((F.col("n_alerts") >= BURST_ALERTS) & (F.col("n_alerts") * F.lit(hours) >= BURST_TIMES * F.col("total")))
        .select("host", index_start("hour", HOUR).alias("hour_start"), "n_alerts", usual.alias("usual_rate"),
                (F.col("n_alerts") / usual).alias("ratio"))
    )


def incidents(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts grouped by the process tree they come from, so that an analyst judges one attack, not many alerts.

    An alert on a process start belongs to that start, any other to the start of
    the process its event names; alerts of unknown processes are left out. Starts
    lead up their parents to a root. One row per root with alerts: ``root_uid, host,
    root_image, n_alerts, n_processes, n_rules, n_tactics, first_ts, last_ts``.
    """
    starts = events.where(proc() & F.col("process_guid").isNotNull())
    parents = materialize(owning_starts(starts.where("parent_process_guid is not null"), starts, "parent_process_guid"), "start-parents")
    roots = root_starts(parents)

    own = starts.select("event_uid", F.col("event_uid").alias("start_uid"))
    alerted = events.join(alerts.select("event_uid").distinct(), "event_uid", "left_semi")
    others = alerted.join(own, "event_uid", "left_anti").where("process_guid is not null")
    owners = own.union(owning_starts(others, starts, "process_guid"))
    placed = (
        alerts.select("event_uid", "rule_id", "tactics", "ts").join(owners, "event_uid")
        .join(roots.withColumnRenamed("event_uid", "start_uid"), "start_uid", "left")
        .withColumn("root_uid", F.coalesce("root_uid", "start_uid"))
    )
    # There are only as many different tactic lists as rules.
    tactics = F.size(F.array_distinct(F.flatten(F.collect_set("tactics")))).cast("bigint")
    summary = placed.groupBy("root_uid").agg(
        F.count("*").alias("n_alerts"), F.count_distinct("start_uid").alias("n_processes"),
        F.count_distinct("rule_id").alias("n_rules"), tactics.alias("n_tactics"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    named = starts.select(F.col("event_uid").alias("root_uid"), "host", F.col("image").alias("root_image"))
    return summary.join(named, "root_uid").select(
        "root_uid", "host", "root_image", "n_alerts", "n_processes", "n_rules", "n_tactics", "first_ts", "last_ts"
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents among the events in the log shipper's files."""
    docs = shipped_documents(src.shipped_docs(spark, data_dir))
    events = materialize(timed_events(docs, rule_channels(builtin_rules())), "shipped-events")
    return incidents(events, materialize(backfill_alerts(events), "shipped-alerts"))
