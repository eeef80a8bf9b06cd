"""Conversations from reply trees, formatted with a chat template that can be read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecraft.session import materialize

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""``text`` without control strings: ``\`` becomes ``\b`` and ``<|`` becomes ``<\p``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("<\\p"))


def escape_role(role: Column) -> Column:
    r"""``role`` escaped like a text, and with ``\n`` for line breaks, as a role ends at one."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape(text: Column) -> Column:
    """Reads back what ``escape`` or ``escape_role`` wrote."""
    for code, plain in (("\\n", "\n"), ("\\p", "|"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def chain_replies(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """Linear conversations as reply trees: each row answers the row before it.

    Rows go by turn, null first; rows of one turn go by role and text, so that
    the order does not depend on how the table is stored. Every row is a turn,
    repeated ones included. Null roles and texts become empty.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    return (
        turns.select(F.col(conv_col).alias("tree"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                     F.col(text_col).alias("text"))
        .withColumn("node", F.row_number().over(order).cast("long"))
        .select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                F.lit(0.0).alias("score"))
    )


def reply_paths(replies: DataFrame) -> DataFrame:
    """``(tree, leaf, node, up)`` for every node on the way from each leaf to its root, ``up`` steps above the leaf.

    ``replies`` has ``tree, node, parent``. Each self-join doubles the steps that
    are known, so their number grows with the logarithm of the depth. A reply
    whose parent is missing begins a conversation of its own. Replies whose
    ancestors form a loop have no root and belong to no path.
    """
    nodes = replies.select("tree", "node").distinct()
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = materialize(
        replies.where("parent is not null").select("tree", "node", "parent").distinct()
        .join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("above")), "reply-jumps"
    )
    answered = jumps.select("tree", F.col("above").alias("node")).distinct()
    paths = nodes.join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")
    )
    paths, step, most = materialize(paths, "reply-paths"), 1, None
    while True:
        found = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("up") + step).alias("up")
        )
        further = jumps.alias("a").join(
            jumps.alias("b"), (F.col("a.tree") == F.col("b.tree")) & (F.col("a.above") == F.col("b.node"))
        ).select("a.tree", "a.node", "b.above")
        paths, jumps, step = materialize(paths.union(found), "reply-paths"), materialize(further, "reply-jumps"), 2 * step
        if jumps.isEmpty():
            return paths
        # A path has at most as many steps as its table has rows; only loops go on.
        most = nodes.count() if most is None else most
        if step > most:
            endless = jumps.select("tree", F.col("node").alias("leaf")).distinct()
            return paths.join(endless, ["tree", "leaf"], "left_anti")


def format_branches(replies: DataFrame, branches: int = 1, loss_role: str = "assistant") -> DataFrame:
    """The best ``branches`` root-to-leaf paths of each reply tree, each formatted as one conversation.

    ``replies`` has ``tree, node, parent, role, text, score``; further columns are
    ignored. Paths rank by the sum of their scores, null counting as zero, then by
    the smaller leaf. Returns ``tree, leaf, rank, n_turns, formatted`` and
    ``loss_spans``: where in ``formatted`` the texts of ``loss_role`` lie, as an
    array of ``(start, length)`` in characters from zero. Null is a tree like any
    other. An empty table gives an empty result.
    """
    # As a record, a null tree equals itself, so that it joins like any other.
    replies = replies.withColumn("tree", F.struct("tree"))
    paths = reply_paths(replies)
    lines = replies.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    totals = paths.join(lines.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(
        F.sum("score").alias("total")
    )
    best = Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")
    chosen = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)

    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    turns = (
        paths.join(chosen.select("tree", "leaf", "rank"), ["tree", "leaf"]).join(lines, ["tree", "node"])
        .select("tree", "leaf", "rank", "up", "role", head.alias("head"), escape(F.col("text")).alias("body"))
        .withColumn("line", F.concat("head", "body", F.lit(END + "\n")))
    )
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up"), "line").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("line")).over(before), F.lit(0))
    span = F.struct((F.col("start") + F.length("head")).cast("int").alias("start"), F.length("body").alias("length"))
    placed = turns.withColumn("start", start).withColumn("span", F.when(F.col("role") == loss_role, span))
    rows = F.array_sort(F.collect_list(F.struct("start", "line", "span")))
    return placed.groupBy("tree", "leaf", "rank").agg(rows.alias("rows")).select(
        "tree.tree", "leaf", "rank", F.size("rows").cast("long").alias("n_turns"),
        F.array_join("rows.line", "").alias("formatted"),
        F.filter("rows.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``, with their texts unescaped."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, "\n", 1)).alias("role"), unescape(_body(p)).alias("text")
    ))


def _body(part: Column) -> Column:
    """What stands between a turn's first line and its end mark."""
    first = F.length(F.substring_index(part, "\n", 1)) + 1
    return F.substr(part, first + 1, F.length(part) - first - len(END) - 1)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped, one span after another."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back, as digests with which a copy can be compared.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``: the first digest covers role, line break, text and line
    break of each turn as read from the formatted conversation; the second covers
    the assistant's texts under the loss mask.
    """
    said = F.array_join(
        F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return (
        format_branches(chain_replies(turns))
        .select(F.col("tree").alias("conv_id"), "n_turns", F.sha2(said, 256).alias("turns_sha256"),
                loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
                F.length("formatted").cast("long").alias("formatted_chars"))
        .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
    )
