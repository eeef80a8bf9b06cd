"""How far an adversary could have moved from host to host, and by when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecraft.session import materialize


def earliest_arrivals(starts: DataFrame, moves: DataFrame) -> DataFrame:
    """``(host, reached_at)``: when each host can be reached first, over moves that each come after the one before.

    ``starts(host, ts)`` are reached by themselves, and ``moves(move_uid, source,
    target, ts)`` can be used only if their source was reached strictly before ``ts``.
    Each pass follows moves only from hosts whose time has just become earlier, and
    the passes end once there are none, so loops do no harm.
    """
    reached = materialize(starts.groupBy("host").agg(F.min("ts").alias("reached_at")), "reached-hosts")
    changed = reached
    while True:
        offers = (
            moves.join(changed.withColumnRenamed("host", "source"), "source").where("ts > reached_at")
            .groupBy(F.col("target").alias("host")).agg(F.min("ts").alias("offered_at"))
        )
        earlier = offers.join(reached, "host", "left").where("reached_at is null or offered_at < reached_at")
        changed = materialize(earlier.select("host", F.col("offered_at").alias("reached_at")), "newly-reached-hosts")
        if changed.isEmpty():
            return reached
        reached = materialize(reached.join(changed, "host", "left_anti").unionByName(changed), "reached-hosts")


def movement_paths(starts: DataFrame, moves: DataFrame) -> DataFrame:
    """``(host, reached_at, steps, from_host, via_uid)`` of every host that can be reached from ``starts``.

    ``via_uid`` is the smallest of the usable moves that reach the host at its
    earliest time, ``from_host`` is that move's source, and ``steps`` counts the moves
    since the start. A start that no move reaches earlier has 0 steps and no move.
    """
    moves = materialize(moves.select("move_uid", "source", "target", "ts").distinct(), "moves")
    reached = earliest_arrivals(starts, moves)
    own = starts.groupBy("host").agg(F.min("ts").alias("start_ts"))
    moved = reached.join(own, "host", "left").where("start_ts is null or reached_at < start_ts")
    usable = (
        moves.join(moved.select(F.col("host").alias("target"), F.col("reached_at").alias("ts")), ["target", "ts"])
        .join(reached.select(F.col("host").alias("source"), F.col("reached_at").alias("left_after")), "source").where("ts > left_after")
    )
    via = usable.groupBy(F.col("target").alias("host")).agg(F.min(F.struct("move_uid", "source")).alias("via"))
    found = materialize(
        reached.join(via, "host", "left").select("host", "reached_at", F.col("via.source").alias("from_host"), F.col("via.move_uid").alias("via_uid")),
        "movement-links",
    )
    # Each pass doubles how far a host looks back. Times fall along the way, so every way ends at a start.
    back = found.select("host", F.col("from_host").alias("up"), F.col("from_host").isNotNull().cast("int").alias("steps"))
    while not back.where("up is not null").isEmpty():
        above = back.select(F.col("host").alias("up"), F.col("up").alias("further"), F.col("steps").alias("more"))
        back = materialize(
            back.join(above, "up", "left").select("host", F.col("further").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")),
            "movement-steps",
        )
    return found.join(back.select("host", "steps"), "host").select("host", "reached_at", "steps", "from_host", "via_uid")
