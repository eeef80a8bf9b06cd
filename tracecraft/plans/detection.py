"""Detection jobs over the delivered event table.

Each job takes the session and the folder holding the tables, reads what it
needs with declared schemas and returns a DataFrame. Jobs that store results
write them below the shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecraft import schema as S
from tracecraft.functions.text import path_basename
from tracecraft.functions.time import SLICE_WIDTH, bucket_start
from tracecraft.operators import correlate
from tracecraft.operators.assess import host_coverage, host_progression, verdict, with_known_tactics
from tracecraft.operators.custom import detect_user_rules, edited_rules, rule_events, rule_fields, runnable_rules, skipped_rules
from tracecraft.operators.detect import detect, rule_candidates, rule_channels
from tracecraft.operators.host_counts import daily_hosts, hosts_in_all_ranges
from tracecraft.operators.normalize import normalize_events as normalize, timed_events, with_event_date
from tracecraft.operators.repair import judge_again
from tracecraft.rules import PROFILES, RULE_IDS, Rule, builtin_rule, builtin_rules, custom_rule, net, proc
from tracecraft.session import materialize, read_written, run_dir, store_dir
from tracecraft.sources import events as src
from tracecraft.sources.sinks import replace_days, replace_events, replace_rules, upsert_alerts, write_alerts, write_rule_alerts
from tracecraft.sources.sinks import write_by_channel as write_partitioned

RULE_OUTPUT = ["profile", "rule_id", "event_uid", "host", "ts", "log_name", "event_id", "record_number", "tactics", "techniques"]


#: What the correlation joins read of process starts and of network connections.
PROCESS_COLUMNS = ("ts", "host", "log_name", "event_id", "image", "parent_image", "process_guid", "parent_process_guid")
NETWORK_COLUMNS = ("ts", "log_name", "event_id", "source_ip", "source_port", "destination_ip", "destination_port")


def _timed(spark: SparkSession, data_dir: str, rules=None, columns: tuple[str, ...] | None = None) -> DataFrame:
    raw = src.winlog_events(spark, data_dir)
    return timed_events(raw, rule_channels(rules) if rules else None, columns)


def prepared_events(spark: SparkSession, data_dir: str, rules=None) -> DataFrame:
    """The events that ``rules`` can need, written once and read back; see ``operators.detect.rule_candidates``.

    Jobs that run many rules read these files from the row-rule pass and from
    both sides of each correlation join: the deduplicating shuffle runs once,
    and the plans of the later steps stay small.
    """
    return rule_candidates(src.winlog_events(spark, data_dir), rules or builtin_rules())


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated events, written partitioned by event date.

    One row per ``event_uid`` (events without a time included); the row of the
    smallest ``doc_id`` represents the event.
    """
    events = with_event_date(normalize(src.winlog_events(spark, data_dir)))
    path = run_dir(spark, "normalized-events")
    events.write.partitionBy("event_date").parquet(path)
    return read_written(spark, path, events.schema).select(*S.NORMALIZED_COLUMNS)


def rule_alerts(spark: SparkSession, data_dir: str, rule_id: str) -> DataFrame:
    """Alerts of one built-in rule under both profiles, with a ``profile`` column.

    A correlation rule reads its events on both sides of a join, so they are
    deduplicated and written once first; a row rule reads them in one pass.
    """
    rules = [builtin_rule(rule_id, p) for p in PROFILES]
    if all(r.is_row_rule for r in rules):
        events = _timed(spark, data_dir, rules)
    else:
        events = prepared_events(spark, data_dir, rules)
    return detect(events, rules).select(*RULE_OUTPUT)


def _rule_query(rule_id: str, doc: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return rule_alerts(spark, data_dir, rule_id)

    query.__doc__ = f"{doc}: alerts of rule {rule_id} under the literal and corrected profiles."
    query.__name__ = query.__qualname__ = "rule_" + doc.lower().replace(" ", "_")
    return query


rule_cmd_spawn = _rule_query("R01", "Cmd spawn")
rule_reg_from_shell = _rule_query("R02", "Reg from shell")
rule_run_location = _rule_query("R03", "Run location")
rule_smb_request = _rule_query("R04", "Smb request")
rule_at_execution = _rule_query("R05", "At execution")
rule_rdp_connection = _rule_query("R06", "Rdp connection")
rule_archiving = _rule_query("R07", "Archiving")
rule_schtasks = _rule_query("R08", "Schtasks")
rule_rundll32 = _rule_query("R09", "Rundll32")
rule_powershell = _rule_query("R10", "Powershell")
rule_rpc_activity = _rule_query("R11", "Rpc activity")
rule_service_cmd = _rule_query("R12", "Service cmd")
rule_path_interception = _rule_query("R13", "Path interception")
rule_accessibility_debugger = _rule_query("R14", "Accessibility debugger")
rule_remote_powershell = _rule_query("R15", "Remote powershell")
rule_winrm = _rule_query("R16", "Winrm")
rule_winlogon_shell = _rule_query("R17", "Winlogon shell")
rule_host_discovery = _rule_query("R18", "Host discovery")
rule_wmic_remote = _rule_query("R19", "Wmic remote")
rule_log_cleared = _rule_query("R20", "Log cleared")
rule_defence_stopped = _rule_query("R21", "Defence stopped")
rule_local_logon = _rule_query("R22", "Local logon")
rule_rdp_logon = _rule_query("R23", "Rdp logon")


def all_profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of all 23 rules under both profiles, from one normalisation."""
    rules = [builtin_rule(r, p) for p in PROFILES for r in RULE_IDS]
    return detect(prepared_events(spark, data_dir, rules), rules)


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows, distinct hosts and first/last alert time per profile and rule (46 rows).

    Rules without alerts appear with zero counts, so profiles can be compared
    rule by rule and rule noise tracked over time.
    """
    alerts = all_profile_alerts(spark, data_dir)
    counts = alerts.groupBy("profile", "rule_id").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_distinct("host").alias("n_hosts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    grid = spark.createDataFrame([(p, r) for p in PROFILES for r in RULE_IDS], "profile string, rule_id string")
    return (
        F.broadcast(grid)
        .join(counts, ["profile", "rule_id"], "left")
        .select(
            "profile",
            "rule_id",
            F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"),
            F.coalesce("n_hosts", F.lit(0)).cast("bigint").alias("n_hosts"),
            "first_ts",
            "last_ts",
        )
    )


def literal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = builtin_rules("literal")
    return detect(prepared_events(spark, data_dir, rules), rules, "literal")


def rule_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal alerts per rule and epoch-aligned 30-minute slice, as a polling loop saw them."""
    alerts = literal_alerts(spark, data_dir)
    return alerts.groupBy("rule_id", bucket_start("ts", SLICE_WIDTH).alias("slice_start")).agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("host").alias("n_hosts")
    )


def backfill_alerts(events: DataFrame, profile: str = "corrected") -> DataFrame:
    """All built-in rules of ``profile`` over normalised, timed events, in alert-store columns."""
    return detect(events, builtin_rules(profile), profile).select(*S.ALERT_COLUMNS)


def _write_and_read(alerts: DataFrame, store: str) -> DataFrame:
    write_alerts(alerts, store)
    return read_written(alerts.sparkSession, store, alerts.schema).select(*S.ALERT_COLUMNS)


def detect_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 23 corrected rules over the whole history, in a lasting store partitioned by day and channel.

    Correlations see the whole history, not slices. Each run over the same tables
    replaces all days of the same store, so it never holds an alert twice or one that
    is no longer raised.
    """
    events = prepared_events(spark, data_dir, builtin_rules())
    return replace_days(backfill_alerts(events), store_dir(spark, data_dir, "alerts")).select(*S.ALERT_COLUMNS)


def repair_alerts(raw: DataFrame, late: DataFrame, store: str) -> DataFrame:
    """Add the events of ``late`` to a store of built-in alerts over ``raw``; returns the alerts it gained.

    The store ends as if all events had arrived in time: old events gain alerts whose
    partner came late, and an event that a late copy tells otherwise may lose some.
    ``late_event`` tells alerts of events that ``raw`` doesn't have.
    """
    events, alerts = judge_again(raw, late, builtin_rules())
    gained = replace_events(alerts.select(*S.ALERT_COLUMNS), store, events)
    return gained.join(events.select("event_uid", "late_event"), "event_uid").select(*S.ALERT_COLUMNS, "late_event")


def late_event_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that a store of the delivered events gains from events read from the hosts later."""
    store = store_dir(spark, data_dir, "repaired-alerts")
    replace_days(backfill_alerts(prepared_events(spark, data_dir, builtin_rules())), store)
    return repair_alerts(src.winlog_events(spark, data_dir), src.recovered_events(spark, data_dir), store)


def detect_literal_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 rules as originally coded (literal profile), written like the backfill.

    Correlations use epoch-aligned half-open 30-minute slices; literal R18 and
    R11 may repeat an event. For side-by-side comparison with the corrected run.
    """
    events = prepared_events(spark, data_dir, builtin_rules("literal"))
    return _write_and_read(backfill_alerts(events, "literal"), run_dir(spark, "literal-alerts"))


STORE_FIRST_END = dt.datetime(2026, 10, 22, tzinfo=dt.timezone.utc)
STORE_SECOND_START = dt.datetime(2026, 10, 20, tzinfo=dt.timezone.utc)


def alert_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill an alert store from events before one day, then merge a run from an earlier day on.

    The two runs overlap by two days; the merge by ``(rule_id, event_uid)``
    replaces overlapping alerts instead of duplicating them, so the store ends
    equal to one backfill over all events.
    """
    raw = src.winlog_events(spark, data_dir)
    chans = rule_channels(builtin_rules())
    first = materialize(timed_events(raw.where(F.col("event_time") < F.lit(STORE_FIRST_END)), chans), "events")
    second = materialize(timed_events(raw.where(F.col("event_time") >= F.lit(STORE_SECOND_START)), chans), "events")
    store = run_dir(spark, "alert-store")
    upsert_alerts(backfill_alerts(first), store)
    return upsert_alerts(backfill_alerts(second), store).select(*S.ALERT_COLUMNS)


def write_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts written in one pass partitioned by day and channel; rows per partition."""
    alerts = backfill_alerts(prepared_events(spark, data_dir, builtin_rules()))
    return write_partitioned(alerts, run_dir(spark, "alerts-by-channel"))


def distinct_hosts_per_rule_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hosts per rule and day (HyperLogLog++, 1% relative standard error)."""
    alerts = backfill_alerts(prepared_events(spark, data_dir, builtin_rules()))
    return alerts.groupBy("rule_id", "event_date").agg(
        F.approx_count_distinct("host", 0.01).cast("double").alias("n_hosts_approx")
    )


def distinct_hosts_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """On how many hosts each rule fired in any range of days, from one stored summary per rule and day.

    The numbers are exact.
    """
    alerts = backfill_alerts(prepared_events(spark, data_dir, builtin_rules()))
    ranges = hosts_in_all_ranges(materialize(daily_hosts(alerts), "daily-hosts"))
    return ranges.select("rule_id", "from_date", "to_date", F.col("n_hosts").cast("double").alias("n_hosts_approx"))


def host_assessment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: corrected detection, then a per-host verdict from tactic coverage and order.

    Scope is the seven tactics the built-in rules can emit; a host is judged
    ``likely`` when it shows all of them and they first appear mostly in
    kill-chain order.
    """
    alerts = materialize(backfill_alerts(prepared_events(spark, data_dir, builtin_rules())), "alerts")
    tactics = src.tactic_order(spark, data_dir)
    tagged = with_known_tactics(alerts, tactics)
    counts = alerts.groupBy("host").agg(F.count(F.lit(1)).alias("n_alerts"))
    cov = host_coverage(counts, tagged)
    prog = host_progression(counts, tagged)
    return (
        counts.join(cov, "host")
        .join(prog, "host")
        .select(
            "host", "n_alerts", "n_tactics", "coverage", "concordant", "discordant", "order_score",
            verdict(F.col("coverage"), F.col("order_score")).alias("verdict"),
        )
    )


def _proc_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timed(spark, data_dir, [builtin_rule("R01")], PROCESS_COLUMNS).where(proc())


def children_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process-creation events paired with their parent's, same host, within 30 minutes."""
    events = _proc_events(spark, data_dir)
    return correlate.children_of(events, events)


def _net_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timed(spark, data_dir, [builtin_rule("R04")], NETWORK_COLUMNS).where(net())


def _rpc_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    events = _net_events(spark, data_dir)
    dynamic = (F.col("source_port") >= 49152) & (F.col("destination_port") >= 49152)
    return events.where(F.col("destination_port") == 135), events.where(dynamic)


def followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """RPC mapper connections paired with dynamic-port connections on the same address pair.

    The follower must come strictly within two minutes after the mapper call.
    """
    return correlate.followed_by(*_rpc_sides(spark, data_dir))


def rpc_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """RPC follow-on pairs summarised per address pair: where lateral RPC concentrates."""
    return correlate.follower_counts(*_rpc_sides(spark, data_dir)).groupBy("source_ip", "destination_ip").agg(
        F.sum("n_followers").alias("n_pairs"),
        F.count(F.lit(1)).alias("n_first"),
        F.min("m_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def process_ancestry(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """Ancestors, up to ``max_depth`` levels, of each process that spawned ``cmd.exe``.

    See ``operators.correlate.ancestry`` for how parents are chosen.
    """
    events = materialize(_proc_events(spark, data_dir), "ancestry-nodes")
    starts = events.where(builtin_rule("R01").branches[0]).select(F.col("event_uid").alias("start_uid"))
    return correlate.ancestry(events, starts, max_depth)


#: Programs that look around on a machine or change how it runs.
SURVEY_PROGRAMS = (
    "at.exe", "hostname.exe", "ipconfig.exe", "net.exe", "quser.exe", "qwinsta.exe", "reg.exe", "sc.exe", "schtasks.exe",
    "systeminfo.exe", "tasklist.exe", "whoami.exe", "wmic.exe",
)


def survey_start() -> Column:
    return proc() & F.lower(path_basename("image")).isin(*SURVEY_PROGRAMS)


def command_series(events: DataFrame) -> DataFrame:
    """Starts of survey programs that follow two different others on their host within half an hour."""
    program = F.lower(path_basename("image"))
    return correlate.varied_series(events.where(proc()), program, SURVEY_PROGRAMS, 3, correlate.THIRTY_MINUTES)


def command_series_rule() -> Rule:
    """``command_series`` with its labels, as a user would plug it in."""
    return custom_rule("X01", ["Discovery", "Execution"], ["Command-Line Interface"], transform=command_series,
                       channels=(S.SYSMON,), name="Quick series of survey commands", reads=survey_start())


def plugin_analytic_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of a user's own multi-event analytic, run and stored together with the built-in rules.

    Shows how an analytic of several events is plugged in: a function from events
    to the matching ones, with its labels, is all that detection needs.
    """
    mine = command_series_rule()
    rules = builtin_rules() + [mine]
    alerts = detect(prepared_events(spark, data_dir, rules), rules).select(*S.ALERT_COLUMNS)
    return _write_and_read(alerts, run_dir(spark, "alerts")).where(F.col("rule_id") == mine.rule_id)


def user_rule_alerts(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts of the latest runnable ``rules`` over delivered documents, reading only what those rules need."""
    runnable = runnable_rules(rules)
    return detect_user_rules(rule_events(raw, runnable, rule_fields(runnable)), rules)


def apply_rule_edits(raw: DataFrame, rules: DataFrame, edits: DataFrame, store: str) -> DataFrame:
    """Bring a store of user-rule alerts up to date with edited rules; returns what changed.

    Only rules with a newer version are run again, over the whole history. Their
    stored alerts are replaced, so none of an older version stays; other rules'
    alerts are untouched. Returns ``rule_id, event_uid, change, host, ts`` for every
    alert of those rules before or after: ``added``, ``removed`` or ``kept``.
    Applying the same edits again leaves the store as it is.
    """
    edited = edited_rules(rules, edits)
    new = materialize(user_rule_alerts(raw, edited), "edited-rule-alerts")
    before = read_written(raw.sparkSession, store, new.schema).join(edited, "rule_id", "left_semi")
    side = lambda df, name: df.select("rule_id", "event_uid", F.struct("host", "ts").alias(name))
    both = side(before, "old").join(side(new, "new"), ["rule_id", "event_uid"], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("kept")
    event = F.coalesce("new", "old")
    changes = materialize(
        both.select("rule_id", "event_uid", change.alias("change"), event["host"].alias("host"), event["ts"].alias("ts")),
        "rule-changes",
    )
    replace_rules(new, store, edited.select("rule_id").distinct())
    return changes


def rule_change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a store with the alerts of the current user rules, then apply the waiting edits; what changed."""
    raw, rules = src.winlog_events(spark, data_dir), src.user_rules(spark, data_dir)
    store = run_dir(spark, "user-rule-alerts")
    write_rule_alerts(user_rule_alerts(raw, rules), store)
    return apply_rule_edits(raw, rules, src.rule_edits(spark, data_dir), store)


def custom_rule_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of the latest runnable version of each user-defined rule.

    Rules that cannot run are written, with their reason, next to the run's
    other outputs below the shared folder.
    """
    rules = src.user_rules(spark, data_dir)
    skipped_rules(rules).write.parquet(run_dir(spark, "skipped-user-rules"))
    return user_rule_alerts(src.winlog_events(spark, data_dir), rules)


def skipped_user_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest user-rule versions that cannot run, with the reason: ``rule_id, version, name, reason``.

    Reasons: disabled, null pattern, a pattern the regex engine rejects, or a
    field that events do not carry. Lets rule authors see why a rule is silent.
    """
    return skipped_rules(src.user_rules(spark, data_dir))
