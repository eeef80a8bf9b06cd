"""Approximate nearest neighbours by low-dimensional stable projections in a kd-tree."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecraft.llm.vectors import PACK_ROWS, QUERY_ROWS, best_rows, pack, search_packs, unpack, valid_vectors

#: Dimensions of the projected space; even, so that the chi-square distribution has a short closed form.
PROJECTED = 8
#: A true neighbour is missed with at most this chance by the stopping test.
MISS = 0.02
LEAF_ROWS = 64
SEED = 7
#: Scores this close are settled by the exact measure.
CLOSE = 1e-9
SLICE = 1 << 16


def chi_square_limit(dims: int, miss: float) -> float:
    """The value that a chi-square variable of ``dims`` (even) degrees exceeds with chance ``miss``."""
    tail = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dims // 2))
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if tail(middle) > miss else (low, middle)
    return high


def projection(dim: int) -> np.ndarray:
    """Independent normal weights: a distance shrinks or grows by a chi-square variable, whatever the vectors are."""
    return np.random.default_rng(SEED).standard_normal((dim, PROJECTED))


def unit(data: np.ndarray) -> np.ndarray:
    data = data / np.abs(data).max(axis=1, keepdims=True)
    return data / np.sqrt((data ** 2).sum(axis=1, keepdims=True))


def build_tree(ids: np.ndarray, data: np.ndarray) -> tuple:
    """Orders a pack by the leaves of a kd-tree over the projections, and keeps each leaf's box.

    Each split halves the rows at the median of the widest dimension, so copies of
    one vector cannot make it deep.
    """
    low = unit(data) @ projection(data.shape[1])
    leaves, open_nodes = [], [np.arange(len(ids))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        widest = int(np.ptp(low[rows], axis=0).argmax())
        rows = rows[np.argpartition(low[rows, widest], len(rows) // 2)]
        open_nodes += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    boxes = np.array([[low[rows].min(axis=0), low[rows].max(axis=0)] for rows in leaves])
    order = np.concatenate(leaves)
    return ids[order], data[order], boxes.tobytes(), np.array([len(r) for r in leaves]).tobytes()


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal vectors give equal values wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def search_tree(candidates: dict, queries: dict, k: int, miss: float) -> tuple:
    """Each query's nearest in a pack: leaves by projected distance, verified until the test stops them.

    A neighbour at distance d is projected to a distance whose square over d²
    follows the chi-square distribution. Once the next leaf is so far off that a
    vector nearer than the ``k``-th best so far would hardly be projected there,
    the search of that query ends.
    """
    dim = candidates["dim"]
    ids, data = unpack(candidates["ids"], candidates["data"], dim)
    query_ids, points = unpack(queries["ids"], queries["data"], dim)
    boxes = np.frombuffer(candidates["boxes"]).reshape(-1, 2, PROJECTED)
    sizes = np.frombuffer(candidates["sizes"], np.int64)
    member = np.concatenate([[0], sizes.cumsum()[:-1]])[:, None] + np.arange(sizes.max())
    real = np.arange(sizes.max()) < sizes[:, None]
    member = np.where(real, member, 0)
    rows, asked_for = unit(data)[member], unit(points)

    low = asked_for @ projection(dim)
    outside = np.maximum(0, np.maximum(boxes[None, :, 0] - low[:, None], low[:, None] - boxes[None, :, 1]))
    distance = (outside ** 2).sum(axis=2)
    order = distance.argsort(axis=1, kind="stable")
    limit = chi_square_limit(PROJECTED, miss)
    best = np.full((len(points), k), -np.inf)
    active, found = np.arange(len(points)), []
    for step in range(len(boxes)):
        leaf = order[active, step]
        # On unit vectors the squared distance is 2 - 2 cos.
        goes_on = distance[active, leaf] <= limit * (2 - 2 * best[active, 0] + CLOSE)
        active, leaf = active[goes_on], leaf[goes_on]
        if not len(active):
            break
        score = np.matmul(rows[leaf], asked_for[active][:, :, None])[:, :, 0]
        score[~real[leaf] | (ids[member[leaf]] == query_ids[active][:, None])] = -np.inf
        best[active] = np.sort(np.partition(np.concatenate([best[active], score], axis=1), -k, axis=1)[:, -k:], axis=1)
        q, v = np.nonzero((score >= best[active, 0][:, None] - CLOSE) & (score > -np.inf))
        found.append((active[q], member[leaf[q], v], score[q, v]))
    q, v, score = (np.concatenate(x) for x in zip(*found))
    keep = score >= best[q, 0] - CLOSE
    q, v = q[keep], v[keep]
    exact = np.concatenate([cosine(points[q[i:i + SLICE]], data[v[i:i + SLICE]]) for i in range(0, len(q), SLICE)] or [[]])
    top = best_rows(q, ids[v], exact, k)
    return query_ids[q[top]], ids[v[top]], exact[top].astype(float)


def nearest_neighbours(table: DataFrame, k: int = 5, query_every: int = 50, id_col: str = "vec_id",
                       vector_col: str = "embedding", miss: float = MISS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for every ``query_every``-th id, by cosine.

    Every row is indexed. Each pack of rows has a kd-tree of its own, and every
    query asks all of them, so a true neighbour is missed with a chance of at most
    ``miss`` wherever it lies. Scores are exact cosines in double precision; ties go
    to the smaller id. Candidates are all rows but the query's own, and with fewer
    than ``k`` all are returned. Vectors that are null, empty, zero or hold null or
    non-finite components take no part; only vectors of one dimension are compared.
    """
    vectors = valid_vectors(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    queries = pack(vectors.where(F.pmod("id", F.lit(query_every)) == 0), QUERY_ROWS, lambda ids, data: (ids, data))
    packs = pack(vectors, PACK_ROWS, build_tree, "boxes binary, sizes binary")
    return search_packs(packs, queries, lambda c, q: search_tree(c, q, k, miss), k, "double")
