"""Brings stored alerts up to date with events that arrive after detection ran.

Only events that the late ones can change are judged again: themselves, and events
that seek a partner among them. Their partners are read along, however old they are.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecraft.functions.time import utc_date
from tracecraft.operators.detect import detect, rule_channels
from tracecraft.operators.normalize import deduplicate, event_columns, timed_rows
from tracecraft.rules import Rule
from tracecraft.session import materialize


def _keys(columns: list[Column]) -> Column:
    none = F.array().cast("array<string>")
    return F.array_compact(F.concat(none, *[F.coalesce(c, none) for c in columns]))


def changed_events(documents: DataFrame, late: DataFrame) -> DataFrame:
    """``(event_uid, late_event)``: events that ``late`` documents add or say something new about.

    An event is what its copy with the smallest id says, so a late copy with a larger
    id, or one delivered before, changes nothing. ``late_event`` tells that no earlier
    document has the event.
    """
    new = late.groupBy("event_uid").agg(F.min("doc_id").alias("new_id"))
    copies = documents.select("event_uid", "doc_id").join(new, "event_uid", "left_semi")
    held = copies.groupBy("event_uid").agg(F.min("doc_id").alias("held_id"))
    return new.join(held, "event_uid", "left").where("held_id is null or new_id < held_id").select(
        "event_uid", F.col("held_id").isNull().alias("late_event")
    )


def judge_again(raw: DataFrame, late: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """The events that ``late`` documents can change, and all alerts they give now.

    The events come as ``(event_uid, event_date, late_event)``. Documents are searched by
    id and by the keys that ``rules`` pair events with; only those found are shuffled.
    """
    joined = [r for r in rules if not r.is_row_rule]
    if any(r.seeks is None or r.offers is None or r.reads is None for r in joined):
        raise ValueError("a rule does not tell which events it pairs")
    channels = rule_channels(rules)
    before, after = (event_columns(timed_rows(df, channels)) for df in (raw, late))
    changed = materialize(changed_events(before, after), "changed-events")
    documents = before.unionByName(after)
    seeks, offers = (_keys([getattr(r, side) for r in joined]).alias(side) for side in ("seeks", "offers"))
    pairing = materialize(
        documents.where(reduce(or_, [r.reads for r in joined], F.lit(False))).select("event_uid", seeks, offers), "pairing-keys"
    )

    def partners(events: DataFrame, theirs: str, ours: str) -> DataFrame:
        """Ids of events with a key of ``ours`` that one of ``events`` has among ``theirs``."""
        keys = pairing.join(events, "event_uid", "left_semi").select(F.explode(theirs).alias("key")).distinct()
        return pairing.select("event_uid", F.explode(ours).alias("key")).join(keys, "key", "left_semi").select("event_uid")

    seeking = partners(changed, "offers", "seeks").withColumn("late_event", F.lit(False))
    touched = materialize(changed.unionByName(seeking).groupBy("event_uid").agg(F.max("late_event").alias("late_event")), "touched-events")
    needed = touched.select("event_uid").unionByName(partners(touched, "seeks", "offers")).distinct()
    events = materialize(deduplicate(documents.join(needed, "event_uid", "left_semi")), "events-to-judge")
    alerts = materialize(detect(events, rules).join(touched, "event_uid", "left_semi"), "new-alerts")
    judged = events.select("event_uid", utc_date(F.col("ts")).alias("event_date")).join(touched, "event_uid")
    return materialize(judged, "judged-events"), alerts
