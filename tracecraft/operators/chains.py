"""Chains of programs that led to each process, and how unusual their steps are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecraft.functions.text import path_basename
from tracecraft.operators.correlate import owning_starts
from tracecraft.session import materialize


def start_links(starts: DataFrame) -> DataFrame:
    """``(event_uid, host, ts, program, up, surprise, at_once, leads)`` of every process start.

    ``up`` is the start of its parent, ``surprise`` is how unusual it is for the
    parent's program to start this one: -log2 of the share of such links among all links
    from the parent's program. ``at_once`` tells that both have the same time, ``leads``
    that the start is itself a parent.
    """
    nodes = materialize(
        starts.select("event_uid", "host", "ts", "process_guid", "parent_process_guid", F.lower(path_basename("image")).alias("program")), "program-starts"
    )
    linked = materialize(owning_starts(
        nodes.where("parent_process_guid is not null"), nodes.where("process_guid is not null"), "parent_process_guid", ("program",), ("program", "ts")
    ).withColumnRenamed("start_program", "parent"), "program-links")
    pairs = materialize(linked.groupBy("parent", "program").agg(F.count("*").alias("n")), "program-pairs")
    chance = pairs.join(pairs.groupBy("parent").agg(F.sum("n").alias("total")), "parent").select(
        "parent", "program", F.log2(F.col("total") / F.col("n")).alias("surprise")
    )
    up = linked.join(chance, ["parent", "program"]).select("event_uid", F.col("start_uid").alias("up"), "surprise", "start_ts")
    parents = materialize(linked.select(F.col("start_uid").alias("event_uid")).distinct(), "parent-starts").withColumn("leads", F.lit(True))
    return nodes.join(up, "event_uid", "left").join(parents, "event_uid", "left").select(
        "event_uid", "host", "ts", "program", "up", "surprise", (F.col("ts") == F.col("start_ts")).alias("at_once"),
        F.coalesce("leads", F.lit(False)).alias("leads"),
    )


def loop_chains(links: DataFrame) -> DataFrame:
    """``(event_uid, chain, surprise)`` of every start in a loop of parent links: once round the loop, itself last.

    A parent never starts later than its child, so all starts of a loop have one time,
    and only links between starts of one time are followed.
    """
    same = materialize(links.where("at_once"), "links-at-once")
    above = same.select(F.col("event_uid").alias("at"), F.col("up").alias("next"), F.col("program").alias("top"), F.col("surprise").alias("top_surprise"))
    walk = same.select("event_uid", F.col("up").alias("at"), F.array("event_uid").alias("seen"), F.array("program").alias("chain"),
                       F.lit(0.0).alias("surprise"), F.col("surprise").alias("open"))
    loops = walk.where(F.lit(False)).select("event_uid", "chain", "surprise")
    while not walk.isEmpty():
        loops = loops.unionByName(walk.where("at = event_uid").select("event_uid", "chain", "surprise"))
        further = walk.where(~F.array_contains("seen", F.col("at"))).join(above, "at")
        walk = materialize(further.select(
            "event_uid", F.col("next").alias("at"), F.array_append("seen", F.col("at")).alias("seen"),
            F.array_prepend("chain", F.col("top")).alias("chain"), (F.col("surprise") + F.col("open")).alias("surprise"),
            F.col("top_surprise").alias("open"),
        ), "loop-walk")
    return loops


def program_chains(starts: DataFrame) -> DataFrame:
    """``(event_uid, host, ts, chain, surprise)``: the programs from each start's topmost ancestor down to itself.

    Each pass doubles the length of the known ends of all chains, so their number grows
    with the logarithm of the depth, which has no limit. A walk up a loop of links stops
    before a start repeats. Starts without parent and child take no part in the passes, and
    only parents are looked up.
    """
    links = materialize(start_links(starts), "start-links")
    loops = loop_chains(links).select("event_uid", F.col("chain").alias("loop"), F.col("surprise").alias("loop_surprise"))
    alone = links.where("up is null and not leads").select("event_uid", "host", "ts", F.array("program").alias("chain"), F.lit(0.0).alias("surprise"))
    ends = materialize(links.where("up is not null or leads").join(loops, "event_uid", "left").select(
        "event_uid", "host", "ts", F.when(F.col("loop").isNull(), F.col("up")).alias("up"), "leads",
        F.coalesce("loop", F.array("program")).alias("chain"), F.coalesce("loop_surprise", "surprise", F.lit(0.0)).alias("surprise"),
    ), "chain-ends")
    while not ends.where("up is not null").isEmpty():
        above = ends.where("leads").select(
            F.col("event_uid").alias("up"), F.col("up").alias("next"), F.col("chain").alias("before"), F.col("surprise").alias("more")
        )
        longer = ends.where("up is not null").join(above, "up").select(
            "event_uid", "host", "ts", F.col("next").alias("up"), "leads", F.concat("before", "chain").alias("chain"),
            (F.col("more") + F.col("surprise")).alias("surprise"),
        )
        ends = materialize(ends.where("up is null").unionByName(longer), "chain-ends")
    return ends.drop("up", "leads").unionByName(alone)


def rare_chains(starts: DataFrame) -> DataFrame:
    """One row per different chain of two or more programs: ``chain, n_starts, n_hosts, first_ts, surprise``."""
    return program_chains(starts).where(F.size("chain") > 1).groupBy("chain").agg(
        F.count("*").alias("n_starts"), F.count_distinct("host").alias("n_hosts"), F.min("ts").alias("first_ts"),
        F.max("surprise").alias("surprise"),
    )
