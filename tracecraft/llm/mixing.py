"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEAT = 2.0
SEED = 20240
#: Size classes per doubling of the size; documents of a class differ by at most 4.5 % in size.
CLASSES_PER_DOUBLING = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs without ASCII white space in ``text``; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Adds ``target`` to ``sources(source, source_size, ...)``, one row per source.

    Sources in code point order, null last, take the weights in turn and share
    ``total_share`` of all sizes. No target exceeds ``max_repeat`` times its
    source's size: what a full source leaves over goes to the others by weight.
    The level at which that settles is found in one ordered pass: with sources
    sorted by how soon they fill up, it is the first level below which no
    further source is full. A table of only empty sources gets targets of zero.
    """
    given = Window.orderBy(F.asc_nulls_last("source"))
    filling = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    turn = (F.row_number().over(given) - 1) % len(weights)
    rows = (
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("most", F.col("source_size") * max_repeat)
        .withColumn("fills_at", F.col("most") / F.col("weight"))
    )
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * total_share
    leveled = rows.withColumn("level", (wanted - full_before) / weight_left).withColumn(
        "place", F.row_number().over(filling)
    )
    open_level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("place", "level"))).over(everything)
    target = F.least("most", F.coalesce(open_level["level"] * F.col("weight"), F.col("most")))
    return leveled.withColumn("target", target).select(*sources.columns, "target")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeat: float = MAX_REPEAT, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    A document's expected copies are its source's target over its source's size.
    Within a source, documents stand in a fixed order and their expected copies
    are summed up; with one offset per source, drawn from ``seed``, a document is
    taken once for each whole number that the sum crosses at it. So each is taken
    the expected number of times, rounded down or up, and reruns agree. As
    documents of like size stand together, the taken words stay near the target.

    The running sum is made in two steps, so that no source is ordered in one
    task: rows are counted per cell (source, size class, hash slice), cells are
    summed up within their source, and rows are ordered within their cell.

    Null and empty texts have size zero and take no words. Null is a source of
    its own. An empty table gives an empty result.
    """
    slices = max(1, math.ceil(math.sqrt(docs.count()) / 8))
    size = F.col("size")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source_col).cast("string").alias("source"), F.col(id_col).alias("id"),
        word_count(F.col(text_col)).alias("size"),
    ).withColumn(
        "class", F.when(size < 1, -1).otherwise(F.floor(F.log2(size.cast("double")) * CLASSES_PER_DOUBLING)).cast("int")
    ).withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)))

    cells = rows.groupBy("source", "class", "slice").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, total_share, max_repeat)
    before = Window.partitionBy("source").orderBy("class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    placed = placed.alias("c").join(
        targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))
    ).select("c.source", "c.class", "c.slice", "start", "source_size", "target")

    in_cell = Window.partitionBy("source", "class", "slice").orderBy("size", "id")
    ordered = rows.withColumn("place", F.row_number().over(in_cell))
    same = (
        F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.class") == F.col("p.class"))
        & (F.col("r.slice") == F.col("p.slice"))
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A short binary fraction, so that adding it to whole numbers loses nothing.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("r.source")), F.lit(1 << 20)) / float(1 << 20)
    end = F.col("start") + F.col("place")
    copies = F.floor(offset + rate * end) - F.floor(offset + rate * (end - 1))
    return ordered.alias("r").join(placed.alias("p"), same).select(
        "doc", "r.source", "size", "source_size", "target", F.least(copies, F.ceil(rate)).alias("copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document's row as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    repeated = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select("doc.*")
