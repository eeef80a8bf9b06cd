"""Rule evaluation: normalised events in, tagged alerts out.

All row rules of all requested profiles are evaluated in one projection over
one scan: each branch contributes ``when(predicate, label)`` to an array whose
non-null labels are exploded, so an event matching k branches yields k alerts
and the table is read once however many rules run. Correlation rules run as joins and are
appended with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecraft import schema as S
from tracecraft.functions.time import utc_date
from tracecraft.operators.normalize import deduplicate, event_columns, timed_rows
from tracecraft.rules import Rule, builtin_rules
from tracecraft.session import materialize

ALERT_FIELDS = ("event_uid", "host", "ts", "log_name", "event_id", "record_number")


def literal_array(values: Iterable[str]) -> Column:
    """Constant ``array<string>`` from a list; an empty list gives an empty array."""
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _label(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.profile).alias("profile"),
        F.lit(rule.rule_id).alias("rule_id"),
        literal_array(rule.tactics).alias("tactics"),
        literal_array(rule.techniques).alias("techniques"),
    )


def tag_alerts(matches: DataFrame, rule: Rule) -> DataFrame:
    """Attach a rule's profile, id, tactics and techniques to its matching events."""
    return matches.select(*ALERT_FIELDS, F.inline(F.array(_label(rule))))


def _finish(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        "profile", "rule_id", *ALERT_FIELDS, "tactics", "techniques", utc_date(F.col("ts")).alias("event_date")
    )


def union_matches(*frames: DataFrame) -> DataFrame:
    """UNION ALL of a rule's branch results by column name; an event in two branches appears twice."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def detect_row_rules(events: DataFrame, rules: list[Rule]) -> DataFrame | None:
    """Single pass over ``events`` for every branch of every row rule."""
    branches = [(b, r) for r in rules if r.is_row_rule for b in r.branches]
    if not branches:
        return None
    # Each predicate is evaluated once per event, in generated code; the labels of
    # branches that do not match are null and go right after the explode.
    labels = F.array(*[F.when(b, _label(r)) for b, r in branches])
    hits = events.select(*ALERT_FIELDS, F.explode(labels).alias("hit")).where(F.col("hit").isNotNull())
    return hits.select(*ALERT_FIELDS, "hit.*")


def detect(events: DataFrame, rules: list[Rule] | None = None, profile: str = "corrected") -> DataFrame:
    """Alerts of ``rules`` (default: all built-in rules of ``profile``) over normalised events.

    ``events`` must be normalised, deduplicated and timed (see
    ``operators.normalize.timed_events``). Output columns: ``profile, rule_id,
    event_uid, host, ts, log_name, event_id, record_number, tactics,
    techniques, event_date``.
    """
    rules = builtin_rules(profile) if rules is None else rules
    parts = []
    rows = detect_row_rules(events, rules)
    if rows is not None:
        parts.append(rows)
    for rule in rules:
        if not rule.is_row_rule:
            parts.append(tag_alerts(rule.correlate(events), rule))
    if not parts:
        raise ValueError("no rules to run")
    return _finish(union_matches(*parts))


def rule_candidates(raw: DataFrame, rules: list[Rule], *fields: str) -> DataFrame:
    """Deduplicated, timed events that ``rules`` can need, from delivered documents, written once and read back.

    Rules give the same alerts on these as on all events. Documents are tested before
    they are deduplicated, so only those that some rule can need are shuffled and
    written. An event is what its smallest ``doc_id`` says, and that copy may say
    something else than the tested one: so events are left out again if a copy that no
    rule needs has a smaller id. Looking for these reads few columns.

    ``fields`` names further ``event_data`` fields to keep.
    """
    channels, needs = rule_channels(rules), [rule.needed for rule in rules]
    columns = [*S.NORMALIZED_COLUMNS, *fields]
    rows = event_columns(timed_rows(raw, channels), *fields)
    if any(need is None for need in needs):
        return materialize(deduplicate(rows).select(*columns), "events")
    found = materialize(deduplicate(rows.where(reduce(or_, needs))), "candidate-events")
    held = found.select("event_uid", F.col("doc_id").alias("held_id"))
    copies = rows.select("event_uid", "doc_id")
    smaller = (copies["event_uid"] == held["event_uid"]) & (F.col("doc_id") < F.col("held_id"))
    outdone = materialize(copies.join(held, smaller, "left_semi").select("event_uid").distinct(), "outdone-events")
    return found.join(outdone, "event_uid", "left_anti").select(*columns)


def rule_channels(rules: list[Rule]) -> tuple[str, ...] | None:
    """Log names the rules read, or ``None`` when some rule reads every channel."""
    chans: set[str] = set()
    for r in rules:
        if not r.channels:
            return None
        chans.update(r.channels)
    return tuple(sorted(chans))
