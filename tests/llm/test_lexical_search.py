"""Ranked search against scoring every document, over small tables and the stored ones."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tracecraft.llm import lexical_search
from tracecraft.llm.lexical_search import DocumentTree, rank_documents, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, items, k=20):
    """Every document's score, without any index."""
    bags = [(i, Counter(plain_terms(text))) for i, text in docs]
    n_docs, n_words = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = {}
    for item, text in items:
        scores = []
        for doc, bag in bags:
            if not bag or doc is None:
                continue
            m = 75 + 25 * sum(bag.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in plain_terms(text) if t in bag)
            if score > 0:
                scores.append((-score, doc))
        out[item] = [(rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return {i: rows for i, rows in out.items() if rows}


def result(df):
    found = defaultdict(list)
    for r in df.collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    return {i: sorted(rows) for i, rows in found.items()}


def test_terms_equal_the_pattern():
    text = "Über-Größe, A1b_c x\x7fİ\n42 ¿no? 日本"
    assert [t.decode() for t in terms(text.encode())] == plain_terms(text)


@pytest.mark.parametrize("tree_docs, leaf, block", [(1 << 15, 32, 1024), (50, 2, 2)])
def test_ranks_equal_scoring_all(spark, monkeypatch, tree_docs, leaf, block):
    monkeypatch.setattr(lexical_search, "TREE_DOCS", tree_docs)
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", leaf)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Ö", "ö", "The"]
    share = 1 / np.arange(1, len(words) + 1)
    make = lambda n: " ".join(rng.choice(words, n, p=share / share.sum()))
    docs = [(i, make(int(rng.integers(1, 60)))) for i in range(300)]
    docs += [(i, docs[5][1]) for i in range(1000, 1100)]  # many copies of one text
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "w1 w2 w3"), (2003, "w40 " * 5000), (7, "w1 w50")]
    items = [(i, make(12)) for i in range(8)] + [(50, None), (51, "nowhere"), (52, docs[5][1]), (53, "w1 w1 w1 THE"), (None, "w7 w9")]
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    q = spark.createDataFrame([(t, i, 0) for i, t in items + items[:2]], "text string, item_id long, rank int")
    assert result(rank_documents(d, q)) == expected(docs, items)


def test_different_texts_of_one_item_count_as_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "c d")], "doc_id long, text string")
    items = lambda rows: spark.createDataFrame(rows, "item_id long, text string")
    assert result(rank_documents(docs, items([(1, "a"), (1, "d")]))) == result(rank_documents(docs, items([(1, "d a")])))


def test_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_subtrees_are_left_out():
    """Documents of four languages, which share no words."""
    rng = np.random.default_rng(1)
    docs, n_terms = 4000, 500
    common = rng.integers(0, 10, (docs, 6)) + 10 * (np.arange(docs) % 4)[:, None]
    rare = 40 + rng.integers(0, 115, (docs, 6)) * 4 + (np.arange(docs) % 4)[:, None]
    pairs = np.array(sorted({(doc, t) for doc, row in enumerate(np.hstack([common, rare]).tolist()) for t in row})).T
    tree = DocumentTree(np.arange(docs), np.full(docs, 100), pairs[0], pairs[1], np.ones(len(pairs[0]), int), n_terms)
    own = pairs[1][pairs[0] == 77]
    best, scored = tree.search(own, np.where(own < 40, 1000, 6000), 5)
    assert best[0][1] == 77 and scored < docs / 2


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    read = lambda name: [tuple(r.values()) for r in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()]
    docs = [(r[0], r[1]) for r in read("documents")]
    frame = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    assert result(rank_documents(frame("documents"), frame("benchmark"))) == expected(docs, read("benchmark"))
