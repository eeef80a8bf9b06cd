"""Correlation joins between events: parent/child links and time-ordered pairs.

Both joins carry a time band. An equality key alone would pair every event of
a busy key with every other one; the band, turned into a time-bucket key,
keeps each join linear in its output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecraft.functions.time import to_micros
from tracecraft.session import materialize

TWO_MINUTES = dt.timedelta(minutes=2)
THIRTY_MINUTES = dt.timedelta(minutes=30)


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def children_of(
    children: DataFrame,
    parents: DataFrame,
    within: dt.timedelta = THIRTY_MINUTES,
    how: str = "inner",
) -> DataFrame:
    """Join child processes to their parent process events.

    A pair holds when both run on the same host, the parent's ``process_guid``
    equals the child's ``parent_process_guid`` and the child starts no earlier
    than the parent and at most ``within`` after it. With ``how="left_semi"``
    each child comes back once, whatever the number of parents.

    Output for ``inner``: ``child_uid, parent_uid, host, child_ts, parent_ts,
    child_image, parent_image``.
    """
    c = children.where(F.col("parent_process_guid").isNotNull()).alias("c")
    p = parents.where(F.col("process_guid").isNotNull()).alias("p")
    cond = (
        (F.col("c.host") == F.col("p.host"))
        & (F.col("c.parent_process_guid") == F.col("p.process_guid"))
        & (F.col("p.ts") <= F.col("c.ts"))
        & (_micros("c.ts") <= _micros("p.ts") + F.lit(to_micros(within)))
    )
    if how == "left_semi":
        keys = p.select("host", "process_guid", "ts").alias("p")
        return c.join(keys, cond, "left_semi")
    return c.join(p, cond, "inner").select(
        F.col("c.event_uid").alias("child_uid"),
        F.col("p.event_uid").alias("parent_uid"),
        F.col("c.host").alias("host"),
        F.col("c.ts").alias("child_ts"),
        F.col("p.ts").alias("parent_ts"),
        F.col("c.image").alias("child_image"),
        F.col("p.image").alias("parent_image"),
    )


def followed_by(
    first: DataFrame,
    then: DataFrame,
    keys: tuple[str, ...] = ("source_ip", "destination_ip"),
    within: dt.timedelta = TWO_MINUTES,
) -> DataFrame:
    """All pairs ``(m, e)`` with equal non-null ``keys`` and ``m.ts < e.ts < m.ts + within``.

    Time is cut into epoch-aligned buckets of length ``within``. A partner of
    ``m`` lies in ``m``'s bucket or the next one, so ``m`` is sent to both and
    ``e`` to its own; the bucket joins the equality key. A busy key is spread
    over many join keys, and each ``m`` meets only events at most two buckets
    away, so the work stays proportional to the pairs found. Each pair is
    produced once, for the bucket of ``e``.

    Output: ``m_uid, e_uid, <keys>, m_ts, e_ts``.
    """
    w = to_micros(within)
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    m = first.where(nonnull).select(
        *keys,
        F.col("event_uid").alias("m_uid"),
        F.col("ts").alias("m_ts"),
        F.explode(
            F.array(
                F.floor(_micros("ts") / w).cast("bigint"),
                F.floor(_micros("ts") / w).cast("bigint") + 1,
            )
        ).alias("bucket"),
    )
    e = then.where(nonnull).select(
        *keys,
        F.col("event_uid").alias("e_uid"),
        F.col("ts").alias("e_ts"),
        F.floor(_micros("ts") / w).cast("bigint").alias("bucket"),
    )
    band = (F.col("m_ts") < F.col("e_ts")) & (_micros("e_ts") < _micros("m_ts") + F.lit(w))
    return m.join(e, [*keys, "bucket"], "inner").where(band).select(
        "m_uid", "e_uid", *keys, "m_ts", "e_ts"
    )


def has_follower(
    first: DataFrame,
    then: DataFrame,
    keys: tuple[str, ...] = ("source_ip", "destination_ip"),
    within: dt.timedelta = TWO_MINUTES,
) -> DataFrame:
    """Rows of ``first`` that have at least one partner under ``followed_by``; each once.

    Only existence matters, so ``then`` is first reduced to, per key and bucket
    of length ``within``, its latest time and the earliest time of the next
    bucket. ``m`` has a partner exactly when its bucket holds a later event or
    the next bucket starts with one inside the band. The reduction combines
    map-side, so a key holding a third of all events costs one small row per
    bucket and never builds pairs.
    """
    w = to_micros(within)
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    bucket = F.floor(_micros("ts") / w).cast("bigint")
    spread = then.where(nonnull).select(
        *keys,
        F.inline(
            F.array(
                F.struct(bucket.alias("bucket"), F.col("ts").alias("cur_ts"), F.lit(None).cast("timestamp").alias("next_ts")),
                F.struct((bucket - 1).alias("bucket"), F.lit(None).cast("timestamp").alias("cur_ts"), F.col("ts").alias("next_ts")),
            )
        ),
    )
    reach = spread.groupBy(*keys, "bucket").agg(
        F.max("cur_ts").alias("cur_max"), F.min("next_ts").alias("next_min")
    )
    m = first.where(nonnull).withColumn("bucket", bucket)
    cond = [m[k] == reach[k] for k in keys] + [m["bucket"] == reach["bucket"]]
    inside = (reach["cur_max"] > m["ts"]) | (
        F.unix_micros(reach["next_min"]) < F.unix_micros(m["ts"]) + F.lit(w)
    )
    return m.join(reach, [*cond, inside], "left_semi").drop("bucket")


def follower_counts(
    first: DataFrame,
    then: DataFrame,
    keys: tuple[str, ...] = ("source_ip", "destination_ip"),
    within: dt.timedelta = TWO_MINUTES,
) -> DataFrame:
    """For each row of ``first`` with partners under ``followed_by``, how many, and the time of the last.

    No pair is built. Each ``m`` puts a mark at its own time and one where its
    band ends, and the followers seen so far are counted at both. A bucket of a
    key is one ordered pass over its rows, so a busy key costs time in proportion
    to its events, and its buckets spread over tasks.

    Output: ``m_uid, <keys>, m_ts, n_followers, last_ts``.
    """
    w = to_micros(within)
    known = [F.col(k).isNotNull() for k in keys]
    at, bucket = _micros("ts"), F.floor(_micros("ts") / w).cast("bigint")
    followers, marks = then, first
    for condition in known:
        followers, marks = followers.where(condition), marks.where(condition)
    # At equal times the end of a band comes before followers and its start after them: both are outside.
    row = lambda time, place, sign: F.struct(time.alias("at"), F.lit(place).alias("place"), F.lit(sign).alias("sign"))
    marks = marks.select(*keys, bucket.alias("bucket"), F.col("event_uid").alias("m_uid"), F.col("ts").alias("m_ts"),
                         F.inline(F.array(row(at + w, 0, 1), row(at, 2, -1))))
    followers = followers.select(*keys, F.explode(F.array(bucket - 1, bucket)).alias("bucket"), at.alias("at"),
                                 F.lit(1).alias("place"), F.col("ts").alias("e_ts"))
    so_far = Window.partitionBy(*keys, "bucket").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        marks.unionByName(followers, allowMissingColumns=True)
        .withColumn("seen", F.count("e_ts").over(so_far)).withColumn("last_ts", F.max("e_ts").over(so_far))
        .where(F.col("m_uid").isNotNull())
    )
    return counted.groupBy(*keys, "bucket", "m_uid", "m_ts").agg(
        F.sum(F.col("sign") * F.col("seen")).alias("n_followers"), F.max("last_ts").alias("last_ts")
    ).where("n_followers > 0").drop("bucket")


def varied_series(events: DataFrame, value: Column, values: tuple[str, ...], at_least: int, within: dt.timedelta,
                  key: str = "host") -> DataFrame:
    """Events that end a series of different things on one ``key`` in a short time.

    ``value`` is one of ``values`` for the events that count; one of them comes back
    if at least ``at_least`` different values, its own included, occurred on its
    ``key`` from ``within`` before it up to its time, both ends included.

    Events are sent to their own time bucket and the next, so a busy key spreads
    over tasks, and the last time of each value is carried along in one ordered pass.
    """
    w = to_micros(within)
    bucket = F.floor(_micros("ts") / w).cast("bigint")
    rows = events.withColumn("_value", value).where(F.col("_value").isin(*values) & F.col(key).isNotNull()).withColumn(
        "_copy", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    so_far = Window.partitionBy(key, bucket + F.col("_copy")).orderBy(_micros("ts")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last = [F.max(F.when(F.col("_value") == v, _micros("ts"))).over(so_far) for v in values]
    recent = F.filter(F.array(*last), lambda t: t >= F.col("_micros") - w)
    return (
        rows.withColumn("_micros", _micros("ts")).withColumn("_recent", F.size(recent))
        .where((F.col("_copy") == 0) & (F.col("_recent") >= at_least)).select(*events.columns)
    )


def owning_starts(
    events: DataFrame, starts: DataFrame, guid: str, of_event: tuple[str, ...] = (), of_start: tuple[str, ...] = ()
) -> DataFrame:
    """``(event_uid, start_uid)``: the process start that each event's ``guid`` column names.

    It is another event on the same host with that ``process_guid``, not later than
    the event; of several the latest, then the one with the smallest ``event_uid``.
    Events without such a start are left out. Columns ``of_event`` come along under their
    names and those ``of_start`` with ``start_`` before them, so that neither is looked up again.
    """
    named = events.select("event_uid", "host", F.col(guid).alias("process_guid"), "ts", *of_event)
    brought = [f"start_{c}" for c in of_start]
    begun = starts.select(
        "host", "process_guid", F.col("event_uid").alias("start_uid"), F.col("ts").alias("begun_ts"),
        *[F.col(c).alias(name) for c, name in zip(of_start, brought)],
    )
    pairs = named.join(begun, ["host", "process_guid"]).where("begun_ts <= ts and start_uid <> event_uid")
    best = F.min(F.struct((-_micros("begun_ts")).alias("age"), "start_uid", *brought))
    return pairs.groupBy("event_uid", *of_event).agg(best.alias("best")).select(
        "event_uid", "best.start_uid", *of_event, *[f"best.{name}" for name in brought]
    )


def root_starts(links: DataFrame) -> DataFrame:
    """``(event_uid, root_uid)`` for every event of ``links(event_uid, start_uid)``: the last start up its links.

    Each pass doubles the steps taken, so their number grows with the logarithm of
    the depth, which has no limit. Where links form a loop, its smallest id is the
    root of all that leads there.
    """
    paths = materialize(
        links.select("event_uid", F.col("start_uid").alias("up"), F.least("event_uid", "start_uid").alias("low")), "start-paths"
    )
    steps, before = 1, None
    while True:
        above = paths.select(F.col("event_uid").alias("up"), F.col("up").alias("next"), F.col("low").alias("next_low"))
        paths = materialize(
            paths.join(above, "up", "left").select(
                "event_uid", F.coalesce("next", "up").alias("up"), F.least("low", "next_low").alias("low"),
                F.col("next").isNotNull().alias("goes_on"),
            ),
            "start-paths",
        )
        going = paths.where("goes_on").count()
        if not going:
            return paths.select("event_uid", F.col("up").alias("root_uid"))
        # With none finished since the last pass only loops go on; after as many steps as they have rows, all are walked.
        if going == before and steps >= going:
            break
        before, steps = going, 2 * steps
    loops = paths.select(F.col("event_uid").alias("up"), F.col("low").alias("loop_root"))
    return paths.join(loops, "up", "left").select(
        "event_uid", F.when(F.col("goes_on"), F.col("loop_root")).otherwise(F.col("up")).alias("root_uid")
    )


def parent_links(nodes: DataFrame) -> DataFrame:
    """For each process event, its parent process event, if any.

    The parent of ``c`` is a node on the same host whose ``process_guid`` is
    ``c.parent_process_guid`` and that started no later than ``c``; among
    several, the latest wins, then the smallest ``event_uid``. The choice is
    one aggregation per child, so it combines map-side.

    Output: ``child_uid, parent_uid, parent_image``.
    """
    c = nodes.where(F.col("parent_process_guid").isNotNull()).select(
        F.col("event_uid").alias("child_uid"), "host", F.col("parent_process_guid").alias("guid"), F.col("ts").alias("c_ts")
    )
    p = nodes.where(F.col("process_guid").isNotNull()).select(
        F.col("event_uid").alias("p_uid"), "host", F.col("process_guid").alias("guid"), F.col("ts").alias("p_ts"), F.col("image").alias("p_image")
    )
    pairs = c.join(p, ["host", "guid"]).where(F.col("p_ts") <= F.col("c_ts"))
    best = pairs.groupBy("child_uid").agg(
        F.min(F.struct((-F.unix_micros("p_ts")).alias("k"), F.col("p_uid"), F.col("p_image"))).alias("b")
    )
    return best.select("child_uid", F.col("b.p_uid").alias("parent_uid"), F.col("b.p_image").alias("parent_image"))


def ancestry(nodes: DataFrame, starts: DataFrame, max_depth: int = 10) -> DataFrame:
    """Walk parent links up from each ``start_uid`` for at most ``max_depth`` steps.

    The walk stops at a node without parent, at ``max_depth`` or when a node
    would repeat. Each step is one join of the current frontier with the
    written parent links; the frontier is written too, so a step never
    recomputes earlier ones. Output: ``start_uid, depth, ancestor_uid, ancestor_image``.
    """
    links = materialize(parent_links(nodes), "parent-links")
    frontier = starts.select(
        "start_uid",
        F.lit(0).alias("depth"),
        F.col("start_uid").alias("node_uid"),
        F.array(F.col("start_uid")).alias("seen"),
    )
    found = []
    for depth in range(1, max_depth + 1):
        step = (
            frontier.join(links, frontier["node_uid"] == links["child_uid"])
            .where(~F.array_contains(F.col("seen"), F.col("parent_uid")))
            .select(
                "start_uid",
                F.lit(depth).alias("depth"),
                F.col("parent_uid").alias("node_uid"),
                F.array_append(F.col("seen"), F.col("parent_uid")).alias("seen"),
                F.col("parent_image").alias("ancestor_image"),
            )
        )
        frontier = materialize(step, "ancestry-frontier")
        found.append(frontier.select("start_uid", "depth", F.col("node_uid").alias("ancestor_uid"), "ancestor_image"))
        if depth < max_depth and frontier.isEmpty():
            break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.withColumn("depth", F.col("depth").cast("int"))
