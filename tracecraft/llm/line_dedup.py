"""Lines that many documents share, found by sorting line hashes and left out by bitmaps.

Only hashes, ids and places travel: a line's hash is sorted together with the
document and the place it comes from, and one pass over the sorted rows meets each
document of a line once. The result says per document which lines stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecraft.session import materialize

MIN_DOCUMENTS = 10
MIN_CHARS = 1
LINE = "high long, low long, id long, mark long, places array<int>"


def document_mark(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id but not a text."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string"))


def line_places(text: bytes | None, min_chars: int) -> dict[bytes, list[int]]:
    """Where each line key of ``text`` stands: lines without surrounding ASCII white space, A-Z in lower case.

    Keys of fewer than ``min_chars`` characters are left out.
    """
    places: dict[bytes, list[int]] = {}
    for place, line in enumerate((text or b"").split(b"\n")):
        places.setdefault(line.strip().lower(), []).append(place)
    # A character has one to four bytes, so most keys need no decoding.
    return {k: v for k, v in places.items() if len(k) >= 4 * min_chars or len(k.decode()) >= min_chars}


def line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``(high, low, id, mark, places)``: one row per document and different line, with the line's 128-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, digests, places = [], [], []
            for row, text in enumerate(batch.column(2).cast(pa.binary())):
                for key, at in line_places(text.as_py(), min_chars).items():
                    owner.append(row)
                    digests.append(xxhash.xxh3_128_digest(key))
                    places.append(at)
            high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            owner = pa.array(owner, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(high), pa.array(low), batch.column(0).take(owner), batch.column(1).take(owner),
                 pa.array(places, pa.list_(pa.int32()))], ["high", "low", "id", "mark", "places"],
            )

    plain = docs.select(F.col(id_col).cast("long").alias("id"), document_mark(id_col, text_col).alias("mark"),
                        F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(run, LINE)


def shared_in_order(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """The rows of lines that at least ``least`` documents hold, from rows sorted by line and document.

    Each document counts where its first row of a line is met. No more than
    ``least`` documents of one line are held back until the line is decided; those
    after them pass straight on. The sorted table is cut into partitions, so the
    first and the last line here may go on elsewhere: their rows come with the
    line's hash, and ``docs`` says for how many documents a row speaks. Such a line
    that is frequent already gets one more row, without a document, which says so.
    """
    held, sure, at_start = None, None, True

    def edge(rows: pa.Table) -> pa.Table:
        return rows.append_column("docs", pa.array(np.ones(len(rows), np.int64)))

    def known(line: tuple[int, int]) -> pa.Table:
        return pa.table({"high": [line[0]], "low": [line[1]], "docs": [least]})

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        if not len(rows):
            continue
        line = np.stack([rows[c].to_numpy() for c in ("high", "low")])
        owner = np.stack([pc.fill_null(rows["id"], 0).to_numpy(), rows["mark"].to_numpy()])
        changes = lambda x: np.append(True, (x[:, 1:] != x[:, :-1]).any(axis=0))
        new_line = changes(line)
        new_doc = new_line | changes(owner)
        rows, line, new_line = rows.filter(pa.array(new_doc)), line[:, new_doc], new_line[new_doc]
        number = new_line.cumsum() - 1
        frequent = np.bincount(number) >= least
        starts = np.flatnonzero(new_line)
        first, last = (tuple(line[:, i].tolist()) for i in (0, -1))
        if sure == first:
            frequent[0] = True
        yield rows.filter(pa.array(frequent[number])).select(["id", "mark", "places"])
        if at_start and frequent[0]:
            yield known(first)
            at_start = False
        elif at_start and len(starts) > 1:
            yield edge(rows.slice(0, int(starts[1])))
            at_start = False
        sure = last if frequent[-1] else None
        held = None if sure else rows.slice(int(starts[-1]))
    if sure:
        yield known(sure)
    elif held is not None:
        yield edge(held)


def keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, mark, keep)`` of every document that holds a line which ``min_documents`` documents share.

    ``keep`` is a compressed bitmap with one bit per line, the first line's being the
    highest of the first byte: 1 if the line stays. Lines beyond its end stay too.
    ``mark`` tells documents apart that share an id; rows alike in id and text count as one.

    Line hashes are partitioned by ranges of hash and document, so a line that most
    documents hold is spread over many tasks.
    """
    lines = materialize(line_hashes(docs, id_col, text_col, min_chars), "line-hashes")
    order = ["high", "low", "id", "mark"]
    schema = "id long, mark long, places array<int>, high long, low long, docs long"
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in shared_in_order(batches, min_documents):
            columns = [part[n].cast(k) if n in part.column_names else pa.nulls(len(part), k) for n, k in zip(names, kinds)]
            yield from pa.table(columns, names=names).to_batches()

    found = materialize(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema), "shared-lines"
    )
    cut = found.where("docs is not null")
    frequent = cut.groupBy("high", "low").agg(F.sum("docs").alias("total")).where(F.col("total") >= min_documents)
    shared = found.where("docs is null").unionByName(
        cut.where("places is not null").join(frequent.select("high", "low"), ["high", "low"], "left_semi")
    )
    dropped = shared.groupBy("id", "mark").agg(F.flatten(F.collect_list("places")).alias("places"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for places in batch.column(2):
                places = places.values.to_numpy()
                bits = np.ones(places.max() // 8 * 8 + 8, np.uint8)
                bits[places] = 0
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keep, pa.binary())], ["id", "mark", "keep"])

    return dropped.mapInArrow(build, "id long, mark long, keep binary")


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str | None, int, int]:
    """``text`` without the lines that ``keep`` leaves out, how many lines it had, and how many are gone."""
    if text is None or keep is None:
        return text, 1 + (text or "").count("\n"), 0
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
    kept = [line for line, stays in zip_longest(lines, bits[:len(lines)], fillvalue=1) if stays]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``kept``, ``n_lines`` and ``n_dropped``.

    ``kept`` is the text without the lines that at least ``min_documents`` documents
    hold, however often each does; they go from every document. Lines are compared
    without surrounding ASCII white space and with A-Z in lower case, and those of
    fewer than ``min_chars`` characters always stay. Null and empty texts have one
    empty line and stay as they are. Rows alike in id and text count as one document,
    others that share an id are documents of their own. An empty table gives an empty result.
    """
    bitmaps = keep_bitmaps(docs, min_documents, min_chars, id_col, text_col)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).cast("long").alias("doc_key"),
                       document_mark(id_col, text_col).alias("doc_mark"), F.col(text_col).cast("string").alias("text"))
    same = rows["doc_key"].eqNullSafe(bitmaps["id"]) & (rows["doc_mark"] == bitmaps["mark"])

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def apply(text: pa.Array, keep: pa.Array) -> pa.Array:
        found = [kept_lines(t.as_py(), k.as_py()) for t, k in zip(text, keep)]
        texts, lines, gone = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"]
        )

    joined = rows.join(bitmaps, same, "left").select("doc", apply("text", "keep").alias("left"))
    return joined.select("doc", F.col("left.text").alias("kept"), "left.n_lines", "left.n_dropped")
