"""Ranked lexical search: a tree of documents, searched for each item by branch and bound.

Documents are cut down to the terms that occur in items and ordered by how many
documents hold each term, so that documents with common terms share a path from the
root. Every subtree knows how often each term occurs in one of its documents at most,
and how short the shortest of them is. That bounds the score of all its documents, and
subtrees that cannot reach an item's best documents are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecraft.session import materialize

#: Items that are searched at once; their terms are sent to every task.
BLOCK_ITEMS = 1024
#: Documents of one tree, and at least so many in a leaf.
TREE_DOCS = 1 << 15
LEAF_DOCS = 32
#: Numbers in a tree's table of term maxima; with many terms, leaves get larger.
TABLE_CELLS = 1 << 23
NONE = np.iinfo(np.int64).max
#: Term bytes stay, A-Z become lower case, all other bytes become spaces.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def terms(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters in UTF-8 ``text``, with A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``(id, n, terms, counts)``: each document's number of terms, and how often it holds those of ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = terms(text.as_py())
                known = Counter(filter(vocabulary.__contains__, found))
                sizes.append(len(found))
                held.append([vocabulary[t] for t in known])
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["id", "n", "terms", "counts"],
            )

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>")


@dataclass
class Node:
    """A subtree: its documents are ``start`` to ``end`` of the tree's order."""

    start: int
    end: int
    children: list[Node] = field(default_factory=list)
    number: int = 0


def grow(paths: list[bytes], start: int, end: int, depth: int, leaf: int) -> Node:
    """The subtree of the documents ``start`` to ``end``, whose sorted ``paths`` share their first ``depth`` terms.

    Children follow the next term. Neighbours that hold few documents together share a leaf.
    """
    node = Node(start, end)
    while end - start > leaf:
        step = lambda i: paths[i][4 * depth:4 * depth + 4]
        runs = [len(list(g)) for _, g in groupby(range(start, end), step)]
        depth += 1
        if len(runs) > 1 or not step(start):
            break
    else:
        return node
    if len(runs) == 1:  # Documents with the same terms.
        node.children = [Node(a, min(a + leaf, end)) for a in range(start, end, leaf)]
        return node
    at, waiting = start, start
    for size in [*runs, leaf + 1]:
        if at > waiting and at - waiting + size > leaf:
            node.children.append(grow(paths, waiting, at, depth, leaf))
            waiting = at
        at += size
    return node


class DocumentTree:
    """Documents by their terms, most common ones first, with bounds for every subtree.

    ``owner, term, count`` are aligned and list every term of every document by its
    rank; ``lengths`` are the documents' length factors.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, owner: np.ndarray, term: np.ndarray, count: np.ndarray, n_terms: int):
        entries = np.lexsort((term, owner))
        owner, term, count = owner[entries], term[entries], count[entries]
        ends = np.searchsorted(owner, np.arange(len(ids) + 1))
        sequence = term.astype(">u4").tobytes()
        paths = [sequence[4 * a:4 * b] for a, b in zip(ends, ends[1:])]
        order = sorted(range(len(ids)), key=lambda i: (paths[i], ids[i]))
        self.ids, self.lengths = ids[order], lengths[order]
        sizes = np.diff(ends)[order]
        self.ends = np.append(0, sizes.cumsum())
        moved = np.repeat(ends[:-1][order] - self.ends[:-1], sizes) + np.arange(len(term))
        self.term, self.count = term[moved], count[moved]
        self.gain = gain(self.count, np.repeat(self.lengths, sizes))
        leaf = max(LEAF_DOCS, math.ceil(4 * len(ids) * n_terms / TABLE_CELLS))
        self.root = grow([paths[i] for i in order], 0, len(ids), 0, leaf)

        nodes, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            node.number = len(nodes)
            nodes.append(node)
            waiting += node.children
        self.most = np.zeros((len(nodes), n_terms), np.int32)
        self.shortest, self.first_id = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        for node in reversed(nodes):  # Children come before their parents.
            if node.children:
                self.most[node.number] = self.most[[c.number for c in node.children]].max(axis=0)
            else:
                rows = slice(self.ends[node.start], self.ends[node.end])
                np.maximum.at(self.most[node.number], self.term[rows], self.count[rows])
            self.shortest[node.number] = self.lengths[node.start:node.end].min()
            self.first_id[node.number] = self.ids[node.start:node.end].min()

    def search(self, wanted: np.ndarray, weight: np.ndarray, k: int) -> tuple[list[tuple[int, int]], int]:
        """The ``k`` best ``(-score, id)`` for an item with terms ``wanted`` and their weights, and the documents scored.

        Goes down the most promising branch first and leaves out subtrees whose bound
        is below the ``k``-th best score so far, or equals it while all their ids are larger.
        """
        bound = (gain(self.most[:, wanted], self.shortest[:, None]) * weight).sum(axis=1)
        weights = np.zeros(self.most.shape[1], np.int64)
        weights[wanted] = weight
        best, scored, waiting = [], 0, [self.root]
        while waiting:
            node = waiting.pop()
            reach = (-int(bound[node.number]), int(self.first_id[node.number]))
            if reach[0] == 0 or (len(best) == k and reach > best[-1]):
                continue
            if node.children:
                waiting += sorted(node.children, key=lambda c: bound[c.number])
                continue
            a, b = self.ends[node.start], self.ends[node.end]
            sums = np.append(0, (weights[self.term[a:b]] * self.gain[a:b]).cumsum())
            score = np.diff(sums[self.ends[node.start:node.end + 1] - a])
            scored += len(score)
            found = [(-int(s), int(i)) for s, i in zip(score, self.ids[node.start:node.end]) if s > 0]
            best = sorted(best + found)[:k]
        return best, scored


def gain(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term that occurs ``count`` times adds per unit of weight: more if frequent, less in a long document."""
    count = count.astype(np.int64)
    return 1_000_000_000 * count // np.maximum(1, 1000 * count + 12 * length)


def trees(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[DocumentTree]:
    """Document trees over ``(id, length, terms, counts)``, each of at most ``TREE_DOCS`` rows."""

    def build(rows: pa.Table) -> DocumentTree:
        rows = rows.combine_chunks()
        held = rows["terms"].combine_chunks()
        owner = np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy())
        flat = lambda c: rows[c].combine_chunks().flatten().to_numpy()
        return DocumentTree(rows["id"].to_numpy(), rows["length"].to_numpy(), owner, flat("terms"), flat("counts"), n_terms)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        while sum(map(len, held)) + len(batch) >= TREE_DOCS:
            take = TREE_DOCS - sum(map(len, held))
            yield build(pa.Table.from_batches([*held, batch.slice(0, take)]))
            held, batch = [], batch.slice(take)
        if len(batch):
            held.append(batch)
    if held:
        yield build(pa.Table.from_batches(held))


def search_block(docs: DataFrame, items: list[tuple[int | None, Counter]], k: int, id_col: str, text_col: str) -> DataFrame | None:
    """``(item, id, score)``: each item's ``k`` best of every tree; ``item`` is its place in ``items``."""
    names = sorted(set().union(*[bag for _, bag in items]))
    if not names:
        return None
    vectors = materialize(term_vectors(docs, {t: i for i, t in enumerate(names)}, id_col, text_col), "term-vectors")
    n_docs, n_words = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return None
    held = np.zeros(len(names), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()]
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(names))
    place = {t: i for i, t in enumerate(names)}
    asked = []
    for number, (_, bag) in enumerate(items):
        own = [place[t] for t in bag]
        asked.append((number, rank[own], np.array([weight[i] for i in own], np.int64) * np.array(list(bag.values()), np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = (
            pa.RecordBatch.from_arrays(
                [b["id"], b["length"],
                 pa.ListArray.from_arrays(b["terms"].offsets, pa.array(rank[b["terms"].values.to_numpy()])), b["counts"]],
                ["id", "length", "terms", "counts"],
            ) for b in batches
        )
        for tree in trees(ranked, len(names)):
            rows = [(number, i, -s) for number, own, w in asked if len(own) for s, i in tree.search(own, w, k)[0]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.int64(), pa.int64()))],
                ["item", "id", "score"],
            )

    length = F.expr(f"75 + (25 * n * {n_docs}L) div {n_words}L")
    rows = vectors.where("id is not null and size(terms) > 0").select("id", length.alias("length"), "terms", "counts")
    return rows.mapInArrow(run, "item int, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: each item's ``k`` best documents by weighted terms, with a score above 0.

    A term weighs more the fewer documents hold it. It adds more the more often a
    document holds it and the shorter the document is, and once for each time the item
    has it. Equal scores rank by the smaller id. Scores are whole numbers, so they do
    not depend on how documents are spread over trees.

    Items are read in blocks, and only a block's terms are sent to the tasks. Each task
    builds trees over its own documents, so nothing is shuffled but their best ones.

    Null and empty texts have no terms. Different texts of one item id count as one longer
    text, repeated rows of it once. Documents without an id count in the weights but are
    not returned; repeated ids give a row each. Empty tables give an empty result.
    """
    texts = items.groupBy(F.col(item_col).cast("long").alias("item")).agg(
        F.array_join(F.array_sort(F.collect_set(F.col(item_text_col).cast("string"))), " ").alias("text")
    )
    source, results = texts.toLocalIterator(), []
    while block := [(r["item"], Counter(terms(r["text"].encode()))) for r in islice(source, BLOCK_ITEMS)]:
        found = search_block(docs, block, k, id_col, text_col)
        if found is None:
            continue
        best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "item int, item_id long")
        results.append(materialize(
            ranked.join(names, "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score"), "ranked-documents"
        ))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
