"""Frequent orders in which rules fire one after another on a host.

Sequences grow by one rule at a time. A longer one can only be frequent if the shorter
ones in it are, so only frequent ones are extended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecraft.functions.time import to_micros
from tracecraft.session import materialize

FOUR_HOURS = dt.timedelta(hours=4)


def next_alerts(alerts: DataFrame, rules: list[str], within: dt.timedelta) -> DataFrame:
    """``(host, at, next)``: after each time of an alert, when each of ``rules`` fires next on its host.

    ``alerts`` are ``(host, rule_id, at)`` with times in microseconds; ``next`` holds
    ``(rule_id, at)`` for rules that fire later than ``at`` but at most ``within`` later.
    Alerts are sent to their own time bucket and the one before, so a busy host spreads
    over tasks, and each bucket is one ordered pass.
    """
    w = to_micros(within)
    copies = alerts.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1))))
    later = Window.partitionBy("host", F.floor(F.col("at") / w) - F.col("_copy")).orderBy(-F.col("at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    soonest = [F.min(F.when(F.col("rule_id") == r, F.col("at"))).over(later) for r in rules]
    steps = F.array(*[F.struct(F.lit(r).alias("rule_id"), at.alias("at")) for r, at in zip(rules, soonest)])
    near = F.filter("next", lambda step: step["at"] <= F.col("at") + w)
    return copies.withColumn("next", steps).where("_copy = 0").select("host", "at", near.alias("next")).distinct()


def frequent_sequences(alerts: DataFrame, within: dt.timedelta = FOUR_HOURS, at_least: int = 2, one_in: int = 20) -> DataFrame:
    """``(rules, n_hosts, share)``: sequences of different rules that many hosts show.

    A host shows a sequence if it has one alert of each rule, at rising times and at
    most ``within`` from first to last; other alerts may lie between. Listed are those of
    two or more rules shown by ``at_least`` hosts and by one in ``one_in`` of all hosts
    with alerts. ``share`` is the part of those hosts. Alerts without a host or time are skipped.

    Of a host's occurrences only those are kept that end first for their start and start
    last for their end, so their number per sequence never exceeds that of its alerts.
    """
    w = to_micros(within)
    seen = materialize(
        alerts.where("host is not null and ts is not null").select("host", "rule_id", F.unix_micros("ts").alias("at")).distinct(),
        "alert-times",
    )
    n_hosts = seen.select("host").distinct().count()
    needed = max(at_least, -(-n_hosts // one_in))

    def frequent(found: DataFrame) -> DataFrame:
        counts = found.select("rules", "host").distinct().groupBy("rules").agg(F.count(F.lit(1)).alias("n_hosts"))
        return materialize(counts.where(F.col("n_hosts") >= needed), "frequent-sequences")

    found = seen.select("host", F.array("rule_id").alias("rules"), F.col("at").alias("start"), F.col("at").alias("end"))
    known = frequent(found)
    rules = sorted(r["rules"][0] for r in known.collect())
    listed = known.limit(0)
    if rules:
        following = materialize(next_alerts(seen.where(F.col("rule_id").isin(rules)), rules, within).withColumnRenamed("at", "end"), "next-alerts")
    while not known.isEmpty():
        steps = found.join(known, "rules", "left_semi").join(following, ["host", "end"]).select(
            "host", "rules", "start", F.inline("next").alias("rule_id", "end")
        )
        longer = steps.where(~F.array_contains("rules", F.col("rule_id")) & (F.col("end") <= F.col("start") + w)).select(
            "host", F.array_append("rules", F.col("rule_id")).alias("rules"), "start", "end"
        )
        tail = F.slice("rules", 2, F.size("rules") - 1)
        possible = longer.withColumn("_tail", tail).join(known.select(F.col("rules").alias("_tail")), "_tail", "left_semi")
        found = materialize(possible.groupBy("host", "rules", "end").agg(F.max("start").alias("start")), "alert-sequences")
        known = frequent(found)
        listed = listed.unionByName(known)
    return listed.withColumn("share", F.col("n_hosts") / F.lit(n_hosts))
