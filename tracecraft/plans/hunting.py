"""Jobs that look for what no single rule tells: movement between hosts, rare program chains, unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecraft import schema as S
from tracecraft.functions.text import host_prefix
from tracecraft.operators.behaviour import fit, host_days, judge_days
from tracecraft.operators.chains import rare_chains
from tracecraft.operators.detect import detect, rule_candidates
from tracecraft.operators.indicators import indicator_hits
from tracecraft.operators.movement import movement_paths
from tracecraft.operators.normalize import timed_events
from tracecraft.operators.sequences import frequent_sequences
from tracecraft.plans.dashboard import dedupe_alerts
from tracecraft.plans.detection import backfill_alerts, prepared_events
from tracecraft.rules import builtin_rules, proc
from tracecraft.session import materialize
from tracecraft.sources import events as src

#: A shell that the system opened, and connections by which one host can take over another.
SHELL_RULES = ("R12", "R17")
MOVE_RULES = ("R04", "R06", "R11", "R16")


def lateral_movement_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each host could be reached first from hosts where a system shell was opened, and over which connection.

    Hosts go by their short name in lower case.
    """
    rules = builtin_rules(rule_ids=SHELL_RULES + MOVE_RULES)
    events = rule_candidates(src.winlog_events(spark, data_dir), rules, "SourceHostname", "DestinationHostname")
    alerts = materialize(detect(events, rules).select("rule_id", "event_uid", "host", "ts"), "movement-alerts")
    name = lambda c: F.lower(host_prefix(c))
    starts = alerts.where(F.col("rule_id").isin(*SHELL_RULES) & F.col("host").isNotNull()).select(name("host").alias("host"), "ts")
    moves = (
        events.join(alerts.where(F.col("rule_id").isin(*MOVE_RULES)), "event_uid", "left_semi")
        .where("SourceHostname <> '' and DestinationHostname <> ''")
        .select(F.col("event_uid").alias("move_uid"), name("SourceHostname").alias("source"), name("DestinationHostname").alias("target"), "ts")
    )
    return movement_paths(starts, moves)


def all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents delivered in time and those read from the hosts later."""
    return src.winlog_events(spark, data_dir).unionByName(src.recovered_events(spark, data_dir))


#: What a chain of programs needs of a process start.
START_COLUMNS = ("ts", "host", "log_name", "event_id", "image", "process_guid", "parent_process_guid")


def rare_process_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual the chain of programs is that led to each process, over delivered and recovered events."""
    starts = timed_events(all_documents(spark, data_dir), (S.SYSMON,), START_COLUMNS).where(proc() & F.col("image").isNotNull())
    return rare_chains(starts)


def admin_or_adversary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a host's alerts of a day look like an administrator's routine or an adversary's work.

    Learns from the alerts that earlier runs stored, and judges those of the delivered events.
    """
    past = materialize(dedupe_alerts(src.stored_alerts(spark, data_dir)), "past-alerts")
    alerts = materialize(backfill_alerts(prepared_events(spark, data_dir, builtin_rules())), "alerts")
    return judge_days(host_days(alerts, past), fit(host_days(past))).select(
        "host", "event_date", "n_alerts", F.size("kinds").alias("n_kinds"), F.col("n_new").alias("n_new_kinds"),
        "adversary_chance", "verdict",
    )


def indicator_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the whole history that hold an address or file hash known from other attacks.

    Finds hosts that were hit before anyone knew the signs.
    """
    return indicator_hits(all_documents(spark, data_dir), src.indicators(spark, data_dir))


def frequent_attack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which orders rules fire within four hours on at least two hosts and one host in twenty."""
    return frequent_sequences(backfill_alerts(prepared_events(spark, data_dir, builtin_rules())))
