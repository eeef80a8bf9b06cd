"""Distinct hosts over any range of days, from one small summary per rule and day.

Daily numbers of hosts can't be added up, as a host seen on several days would count
more than once. So a day's hosts are counted apart by the day on which the rule fired
on them before. In a range, a host is new on exactly one day: the one whose day before
lies outside the range. Adding up the hosts that are new gives the exact number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_hosts(alerts: DataFrame) -> DataFrame:
    """``(rule_id, event_date, hosts)``: how many hosts a rule fired on that day, by the day it fired on them before.

    ``hosts`` is an array of ``(before, n)``, with a null ``before`` for hosts without
    an earlier alert of the rule; it has at most one entry per earlier day. Alerts
    without a host count as none.
    """
    days = alerts.select("rule_id", "host", "event_date").distinct()
    before = F.lag("event_date").over(Window.partitionBy("rule_id", "host").orderBy("event_date"))
    counts = days.withColumn("before", before).groupBy("rule_id", "event_date", "before").agg(F.count("host").alias("n"))
    return counts.groupBy("rule_id", "event_date").agg(F.collect_list(F.struct("before", "n")).alias("hosts"))


def hosts_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(rule_id, n_hosts)`` for the rules with an alert from ``first`` to ``last``, both included."""
    inside = summaries.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    return inside.groupBy("rule_id").agg(F.sum(_new_hosts(F.lit(first))).alias("n_hosts"))


def _new_hosts(first):
    """Hosts of a summary on which the rule hadn't fired since ``first``."""
    new = F.filter("hosts", lambda h: h["before"].isNull() | (h["before"] < first))
    return F.aggregate(new, F.lit(0).cast("bigint"), lambda total, h: total + h["n"])


def hosts_in_all_ranges(summaries: DataFrame) -> DataFrame:
    """``(rule_id, from_date, to_date, n_hosts)`` for every range between two days of ``summaries``.

    Ranges in which a rule has no alert are left out. For each first day, one ordered
    pass adds up the days after it; the list of days is the only thing collected.
    """
    days = F.array(*[F.lit(r[0]) for r in summaries.select("event_date").distinct().orderBy("event_date").collect()]).cast("array<date>")
    begun = summaries.withColumn("from_date", F.explode(F.filter(days, lambda d: d <= F.col("event_date"))))
    order = Window.partitionBy("rule_id", "from_date").orderBy("event_date")
    total = F.sum(_new_hosts(F.col("from_date"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    sums = begun.withColumn("n_hosts", total).withColumn("_next", F.lead("event_date").over(order))
    # The number stays until the next day on which the rule fires.
    until = F.filter(days, lambda d: (d >= F.col("event_date")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return sums.select("rule_id", "from_date", F.explode(until).alias("to_date"), "n_hosts")
