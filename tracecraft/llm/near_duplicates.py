"""Near-duplicate documents by SimHash fingerprints and segment popcounts.

A fingerprint's 32 two-bit segments each hold 0, 1 or 2 set bits. These counts
are a point on a grid, and the Manhattan distance of two points never exceeds
the number of bits in which their fingerprints differ. Fingerprints within two
bits therefore lie at most two grid steps apart and share a cell that is at
most one step from either. Each fingerprint is published to its own cell and
to the cells one step away, an equality join on cells finds the candidates, and
the differing bits are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecraft.llm.components import connected_components
from tracecraft.session import materialize

MAX_BITS = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
#: The lower bit of each two-bit segment.
LOW_BITS = 0x5555555555555555
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
SLICE = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of UTF-8 ``text``: each bit is the majority over its shingles' hashes.

    Letters A-Z are lower-cased and words are runs without ASCII white space. A
    text with fewer words than a shingle counts as one shingle; a text without
    words, or null, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    spans = zip(starts, (e - 1 for e in ends[width - 1:]))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SLICE):
        octets = hashes[i:i + SLICE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, mark, bits)`` of every row: ``bits`` is the fingerprint as a signed long, ``mark`` tells texts of one id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py(), shingle_words) for t in batch.column(2).cast(pa.binary())]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bits], ["id", "mark", "bits"])

    text = F.col(text_col).cast("string")
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    return plain.mapInArrow(run, "id long, mark long, bits long")


def segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, in that segment's place."""
    low = bits.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def grid_cells(points: DataFrame) -> DataFrame:
    """Each row of ``points(bits, ...)`` once for its own grid cell and once for each cell a step away.

    A step changes one segment's count by one, which flips its lower bit or both
    bits; counts of three do not exist, so such cells are left out.
    """
    steps = [0] + [m << s for s in range(0, 64, 2) for m in (1, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in steps]
    cell = segment_counts(F.col("bits")).bitwiseXOR(F.col("step"))
    three = F.col("cell").bitwiseAND(F.shiftrightunsigned("cell", 1)).bitwiseAND(F.lit(LOW_BITS))
    return (
        points.withColumn("step", F.explode(F.lit(signed).cast("array<bigint>")))
        .withColumn("cell", cell).where(three == 0).drop("step")
    )


def near_links(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of nodes in ``prints(node, bits)`` whose distinct fingerprints differ in at most two bits."""
    cells = grid_cells(prints)
    left = cells.select("cell", F.col("bits").alias("bits_a"), F.col("node").alias("a"))
    right = cells.select("cell", F.col("bits").alias("bits_b"), F.col("node").alias("b"))
    apart = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    near = (F.col("bits_a") < F.col("bits_b")) & (apart <= MAX_BITS)
    # Spark takes the cells for no larger than the fingerprints they come from, and would gather them all in its driver.
    return left.join(right.hint("merge"), (left["cell"] == right["cell"]) & near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, mark, bits, root, component)`` of every document: its fingerprint, its group, and the group's smallest id.

    Exact copies and other documents of one fingerprint are folded into one node
    before any pair is formed, so a group of copies costs one row in the join.
    ``root`` is a fingerprint and names the group. Documents without words share
    fingerprint zero and are linked like others. Rows that share an id but not a text
    are documents of their own, told apart by ``mark``, and can be in different groups;
    repeated rows give repeated results. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy(F.col("bits").alias("node")).agg(F.min("id").alias("low")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes.withColumn("bits", F.col("node"))))
    named = nodes.join(groups, "node", "left").select(F.col("node").alias("bits"), "low", F.coalesce("component", "node").alias("root"))
    # Most fingerprints are alone, so only those of larger groups are looked up.
    lowest = materialize(
        named.join(groups.select(F.col("node").alias("bits")), "bits", "left_semi").groupBy("root").agg(F.min("low").alias("lowest")),
        "group-ids",
    )
    named = named.join(lowest, "root", "left").select("bits", "root", F.coalesce("lowest", "low").alias("component"))
    return prints.join(named, "bits").select("id", "mark", "bits", "root", "component")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows are judged by id and text, so one whose text differs stays even if its id
    is repeated. Of rows in one group that share the smallest id, the first in the
    order of their values stays. Rows without an id cannot be compared and stay.
    """
    groups = materialize(near_duplicate_groups(docs.where(F.col(id_col).isNotNull()), id_col, text_col), "near-duplicate-groups")
    key = lambda name: F.col(name).alias(f"_{name}")
    surplus = groups.where("id <> component").select(key("id"), key("mark")).distinct()
    first = groups.where("id = component")
    repeated = first.groupBy("id", "root").count().where("count > 1").select("id", "root")
    again = materialize(first.join(repeated, ["id", "root"]).select(key("id"), key("mark"), key("root")).distinct(), "repeated-ids")

    same = (docs[id_col].cast("long") == F.col("_id")) & (F.xxhash64(docs[text_col].cast("string")) == F.col("_mark"))
    # Written first, so that Spark knows its size and sends a short list to the documents instead of shuffling them.
    listed = materialize(surplus.unionByName(again.drop("_root")), "listed-documents")
    single = docs.join(listed, same, "left_anti")
    row = F.struct(*[docs[c] for c in docs.columns])
    chosen = docs.join(again, same).select("_id", "_root", row.alias("_row")).groupBy("_id", "_root").agg(
        F.min_by("_row", F.to_json("_row")).alias("_row")
    )
    return single.unionByName(chosen.select("_row.*"))
