"""Dropping of shared lines against a plain count over small tables and the stored documents."""

import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tracecraft.llm.line_dedup import drop_shared_lines, kept_lines, shared_in_order

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def expected(rows, least, min_chars=1):
    """What is left of each row, by counting; rows alike in id and text are one document."""
    counts = Counter(k for _, text in set(rows) for k in {key(line) for line in (text or "").split("\n")})
    gone = {k for k, n in counts.items() if n >= least and len(k) >= min_chars}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in gone]
        out.append((doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


def result(df):
    return Counter((r["doc"]["doc_id"], r["kept"], r["n_lines"], r["n_dropped"]) for r in df.collect())


def made_up_rows(seed):
    rng = random.Random(seed)
    lines = ["Menu", "menu ", " menu", "ÄB", "äB", "", "  ", "x", "Read more", *[f"line {i}" for i in range(40)]]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 12)))) for i in range(60)]
    rows += [(i, f"one line for all\r\nown {i}\none LINE for all") for i in range(100, 160)]
    rows += [(7, "another text\nof id 7"), rows[3], rows[3], (None, "Menu\nx"), (None, "Menu\ny"), (200, None), (201, ""), (202, "a\n" * 5000)]
    return rows


@pytest.mark.parametrize("least, min_chars", [(1, 1), (3, 1), (10, 1), (10, 5), (1000, 1)])
def test_lines_equal_a_plain_count(spark, least, min_chars):
    rows = made_up_rows(least)
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, keep string, mark int").repartition(3)
    assert result(drop_shared_lines(df, least, min_chars)) == expected(rows, least, min_chars)


def test_an_empty_table_stays_empty(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("batch_rows", [1, 2, 5, 100])
@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_lines_cut_anywhere_are_counted_whole(batch_rows, partitions):
    rng = random.Random(batch_rows * partitions)
    sizes = [1, 2, 3, 4, 5, 30, 2, 3, 1, 9]
    rows = [(line, line, doc, 0, [rng.randrange(9)]) for line, n in enumerate(sizes) for doc in range(n)]
    schema = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("id", pa.int64()), ("mark", pa.int64()), ("places", pa.list_(pa.int32()))])
    cuts = sorted(rng.sample(range(1, len(rows)), partitions - 1))
    docs, totals, found = Counter(), Counter(), set()
    waiting = []
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        part = rows[a:b]
        batches = [pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in part[i:i + batch_rows]], schema)
                   for i in range(0, len(part), batch_rows)]
        for table in shared_in_order(iter(batches), 3):
            for r in table.to_pylist():
                if r.get("docs") is None:
                    docs[r["id"]] += 1
                else:
                    totals[r["high"]] += r["docs"]
                    waiting.append(r)
    docs.update(r["id"] for r in waiting if r.get("places") is not None and totals[r["high"]] >= 3)
    assert docs == Counter(doc for n in sizes if n >= 3 for doc in range(n))


def test_lines_beyond_the_bitmap_stay():
    import zlib

    assert kept_lines("a\nb\nc" + "\nd" * 9, zlib.compress(bytes([0b01111111]))) == ("b\nc" + "\nd" * 9, 12, 1)


def test_stored_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in pq.read_table(path, columns=["doc_id", "text"]).to_pylist()]
    assert result(drop_shared_lines(spark.read.parquet(path))) == expected(rows, 10)
