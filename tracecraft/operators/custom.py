"""User-defined single-field rules, kept as data in a versioned rule table.

Each rule names a channel, event codes, one ``event_data`` field and a regex.
The rule table is joined to the events, so rules run as a distributed join
whatever their number, and a pattern is compiled by the same Java regex
engine that evaluates it. With many rules, an event first meets only those
whose patterns can match it. Rules that cannot run are reported, not dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecraft import schema as S
from tracecraft.operators.normalize import event_uid, resolved_host
from tracecraft.operators.patterns import needs_met, with_required_text
from tracecraft.session import materialize

#: Up to so many rules, counted once for each event code, are tried on every event of their kind.
FEW_RULES = 200


def latest_rules(rules: DataFrame) -> DataFrame:
    """The highest version of each rule, with ``reason`` set when it cannot run.

    Reasons: disabled, no pattern, a pattern Java cannot compile, or a field
    that ``event_data`` does not have.
    """
    latest = rules.groupBy("rule_id").agg(F.max(F.struct("version", *[c for c in rules.columns if c not in ("rule_id", "version")])).alias("r"))
    flat = latest.select("rule_id", "r.*")
    compiles = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("pattern")).isNotNull()
    reason = (
        F.when(~F.coalesce(F.col("enabled"), F.lit(False)), F.lit("disabled"))
        .when(F.col("pattern").isNull(), F.lit("pattern is null"))
        .when(~F.col("field").isin(*S.EVENT_DATA_FIELDS), F.lit("field is not an event_data field"))
        .when(~compiles, F.lit("pattern is not a valid regex"))
    )
    return flat.withColumn("reason", reason)


def skipped_rules(rules: DataFrame) -> DataFrame:
    """Latest rule versions that will not run: ``rule_id, version, name, reason``."""
    return latest_rules(rules).where(F.col("reason").isNotNull()).select("rule_id", "version", "name", "reason")


def _field_value(field: Column, names: list[str]) -> Column:
    """The ``event_data`` field named by ``field``, as text, among ``names``."""
    value = F.lit(None).cast("string")
    for name in names:
        value = F.when(field == name, F.col(f"event_data.{name}")).otherwise(value)
    return value


def runnable_rules(rules: DataFrame) -> DataFrame:
    """Latest versions that can run, one row per event code they read."""
    return latest_rules(rules).where(F.col("reason").isNull()).select(
        "rule_id",
        F.col("version").alias("rule_version"),
        F.col("log_name").alias("r_log_name"),
        F.explode(F.array_distinct("event_ids")).alias("r_event_id"),
        "field",
        "pattern",
        F.coalesce("negate", F.lit(False)).alias("negate"),
        F.array_distinct("tactics").alias("tactics"),
        F.array_distinct("techniques").alias("techniques"),
    )


def rule_fields(runnable: DataFrame) -> list[str]:
    """The ``event_data`` fields runnable rules read; at most the schema's field names."""
    named = {r["field"] for r in runnable.select("field").distinct().collect()}
    return [f for f in S.EVENT_DATA_FIELDS if f in named]


def rule_events(raw: DataFrame, runnable: DataFrame | None = None, fields: list[str] | None = None) -> DataFrame:
    """Deduplicated, timed events for user rules, keeping the ``event_data`` fields rules read.

    With ``runnable`` only documents of a (channel, event code) some rule
    reads are kept, by a broadcast semi-join before the deduplicating shuffle;
    copies of an event share both, so the pruning is exact. ``fields`` limits
    the ``event_data`` fields carried through the shuffle (default: all).
    """
    if runnable is not None:
        kinds = runnable.select("r_log_name", "r_event_id").distinct()
        raw = raw.join(kinds, (raw["log_name"] == kinds["r_log_name"]) & (raw["event_id"] == kinds["r_event_id"]), "left_semi")
    raw = raw.where(F.col("event_time").isNotNull())
    names = list(S.EVENT_DATA_FIELDS) if fields is None else fields
    data = F.struct(*[F.col(f"event_data.{n}").alias(n) for n in names])
    host = resolved_host()
    rows = raw.select(
        event_uid(host, F.col("log_name"), F.col("record_number"), F.col("event_time")).alias("event_uid"),
        "doc_id",
        F.col("event_time").alias("ts"),
        host.alias("host"),
        "log_name",
        "event_id",
        data.alias("event_data"),
    )
    best = rows.groupBy("event_uid").agg(F.min(F.struct("doc_id", "ts", "host", "log_name", "event_id", "event_data")).alias("r"))
    return best.select("event_uid", "r.*")


def edited_rules(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """The rows of ``edits`` for rules whose newest edit is above their version in ``rules``, or that are new."""
    held = rules.groupBy("rule_id").agg(F.max("version").alias("held_version"))
    newest = edits.groupBy("rule_id").agg(F.max("version").alias("new_version"))
    due = newest.join(held, "rule_id", "left").where("held_version is null or new_version > held_version")
    return edits.join(due, "rule_id", "left_semi")


def detect_user_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Matches of the runnable latest user rules, tagged like built-in alerts.

    ``events`` come from ``rule_events`` and carry at least the fields the
    rules read. One row per ``(rule_id, event_uid)``: ``rule_version, host,
    ts, tactics, techniques``, the label arrays without repeats in first-seen
    order. A null field never matches,
    with or without ``negate``.

    With more than ``FEW_RULES``, one pass over each event finds which of the texts
    that patterns need it holds, and only those patterns are tried on it.
    """
    runnable = runnable_rules(rules)
    names = events.schema["event_data"].dataType.names
    same_kind = lambda events, rules: (events["log_name"] == rules["r_log_name"]) & (events["event_id"] == rules["r_event_id"])
    if runnable.count() <= FEW_RULES:
        joined = events.join(runnable, same_kind(events, runnable))
    else:
        runnable = materialize(with_required_text(runnable), "rules-by-needed-text")
        needs = sorted(r[0] for r in runnable.where("needed is not null").select("needed").distinct().collect())
        picky, others = runnable.where("needed is not null"), runnable.where("needed is null").drop("needed")
        meeting = events.withColumn("_met", F.explode(needs_met(needs)))
        joined = (
            meeting.join(picky, same_kind(meeting, picky) & (F.col("_met") == F.col("needed"))).drop("_met", "needed")
            .unionByName(events.join(others, same_kind(events, others)))
        )
    joined = joined.withColumn("_value", _field_value(F.col("field"), names))
    hit = F.regexp_like(F.col("_value"), F.col("pattern"))
    matched = joined.where(F.col("_value").isNotNull() & F.when(F.col("negate"), ~hit).otherwise(hit))
    return matched.select("rule_id", "event_uid", "rule_version", "host", "ts", "tactics", "techniques")
