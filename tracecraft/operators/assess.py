"""Per-host judgement of attack progression from tactic labels.

Alerts carry arrays of ATT&CK tactic labels. A host that shows many tactics,
first seen roughly in kill-chain order, is more likely compromised. Labels
count only when they name a known tactic exactly; the tactic dimension (ten
rows) is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecraft.schema import BUILTIN_RULE_TACTICS



def with_known_tactics(alerts: DataFrame, tactic_dim: DataFrame) -> DataFrame:
    """One row per alert and distinct known tactic label it carries.

    Adds ``tactic`` and ``tactic_rank``; labels not in ``tactic_dim`` (other
    case, trailing spaces, unknown names) are dropped.
    """
    dim = tactic_dim.select("tactic", "tactic_rank")
    exploded = alerts.withColumn("tactic", F.explode(F.array_distinct("tactics")))
    return exploded.join(dim, "tactic", "inner")


def host_coverage(alert_hosts: DataFrame, tagged: DataFrame, scope: Sequence[str] = BUILTIN_RULE_TACTICS) -> DataFrame:
    """Tactics in ``scope`` each host shows: ``host, n_tactics, coverage``.

    ``alert_hosts`` lists the hosts of all alerts, so a host whose labels are
    all out of scope still gets a row with ``n_tactics = 0``.
    """
    seen = (
        tagged.where(F.col("tactic").isin(*scope))
        .groupBy("host")
        .agg(F.count_distinct("tactic").alias("n_tactics"))
    )
    hosts = alert_hosts.select("host").distinct()
    n = F.coalesce(F.col("n_tactics"), F.lit(0)).cast("int")
    return hosts.join(seen, "host", "left").select(
        "host", n.alias("n_tactics"), (n / F.lit(float(len(scope)))).alias("coverage")
    )


def host_progression(alert_hosts: DataFrame, tagged: DataFrame, scope: Sequence[str] = BUILTIN_RULE_TACTICS) -> DataFrame:
    """Kill-chain order of first appearances per host.

    For every pair of in-scope tactics a host shows, the pair is concordant
    when the lower-ranked tactic is first seen strictly earlier and discordant
    when strictly later; ties count as neither. The pairs are counted inside
    one host's list of at most ``len(scope)`` first sightings, never by a join.

    Output: ``host, concordant, discordant, order_score``.
    """
    first = (
        tagged.where(F.col("tactic").isin(*scope) & F.col("ts").isNotNull())
        .groupBy("host", "tactic_rank")
        .agg(F.min("ts").alias("first_ts"))
    )
    per_host = first.groupBy("host").agg(
        F.collect_list(F.struct(F.col("tactic_rank").alias("r"), F.col("first_ts").alias("t"))).alias("seen")
    )

    def count_pairs(later: bool) -> F.Column:
        def in_order(a, b):
            return (a["r"] < b["r"]) & ((a["t"] < b["t"]) if later else (a["t"] > b["t"]))

        return F.aggregate(
            "seen",
            F.lit(0),
            lambda acc, a: acc + F.size(F.filter("seen", lambda b: in_order(a, b))),
        )

    pairs = per_host.select("host", count_pairs(True).alias("c"), count_pairs(False).alias("d"))
    hosts = alert_hosts.select("host").distinct()
    c = F.coalesce(F.col("c"), F.lit(0)).cast("int")
    d = F.coalesce(F.col("d"), F.lit(0)).cast("int")
    return hosts.join(pairs, "host", "left").select(
        "host",
        c.alias("concordant"),
        d.alias("discordant"),
        F.when(c + d > 0, c / (c + d)).alias("order_score"),
    )


def verdict(coverage: Column, order_score: Column, min_coverage: float = 1.0, min_order: float = 0.7) -> Column:
    """``likely`` when coverage and order both reach their thresholds, else ``unlikely``.

    The thresholds are uncalibrated parameters; a null order score is ``unlikely``.
    """
    likely = (coverage >= F.lit(min_coverage)) & (order_score >= F.lit(min_order))
    return F.when(F.coalesce(likely, F.lit(False)), F.lit("likely")).otherwise(F.lit("unlikely"))


def host_assessment(coverage: DataFrame, progression: DataFrame, min_coverage: float = 1.0, min_order: float = 0.7) -> DataFrame:
    """Per host: ``coverage``, ``order_score`` and the ``verdict`` they give."""
    return coverage.join(progression, "host").select(
        "host",
        "coverage",
        "order_score",
        verdict(F.col("coverage"), F.col("order_score"), min_coverage, min_order).alias("verdict"),
    )
