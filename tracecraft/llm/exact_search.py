"""Exact top-k inner products with a pivot-distance index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecraft.llm.vectors import PACK_ROWS, QUERY_ROWS, best_rows, pack, search_packs, unpack, valid_vectors

SCALE = 64
#: Pivots of one pack, and rows of a ring between two distances from a pivot.
PIVOTS = 16
RING_ROWS = 128
EXACT = float(1 << 53)
LEAST = np.iinfo(np.int64).min


def build_index(ids: np.ndarray, data: np.ndarray) -> tuple:
    """Sorts a pack by nearest pivot and distance from it, and cuts it into rings.

    Pivots are spread out: each is the vector farthest from those before it. Each
    ring keeps its first row, its pivot, its smallest and largest distance, and
    the largest squared length of its vectors.
    """
    away = np.full(len(data), np.inf)
    nearest, pivots, pick = np.zeros(len(data), int), [], 0
    for number in range(min(PIVOTS, len(data))):
        pivots.append(data[pick])
        distance = np.sqrt(((data - data[pick]) ** 2).sum(axis=1))
        nearest[distance < away] = number
        away = np.minimum(away, distance)
        pick = int(away.argmax())
    order = np.lexsort((ids, away, nearest))
    ids, data, away, nearest = ids[order], data[order], away[order], nearest[order]
    starts = [i for p in range(len(pivots))
              for i in range(*np.searchsorted(nearest, (p, p + 1)), RING_ROWS)]
    ends = [*starts[1:], len(ids)]
    lengths = (data ** 2).sum(axis=1)
    rings = [(a, nearest[a], away[a], away[b - 1], lengths[a:b].max()) for a, b in zip(starts, ends)]
    return ids, data, np.array(pivots).tobytes(), np.array(rings, float).tobytes()


def exact_scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Integer inner products: by floating point while that is exact, else by whole numbers within a long."""
    most = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * max(1, data.shape[1])
    if most < EXACT:
        return (queries @ data.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(data).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def search_rings(candidates: dict, queries: dict, k: int) -> tuple:
    """Each query's best in a pack, ring by ring, leaving out rings that cannot reach its ``k``-th best.

    By the triangle inequality a vector in a ring is at least as far from the
    query as the ring's nearest edge, and an inner product is half of what both
    squared lengths exceed the squared distance by.
    """
    dim = candidates["dim"]
    ids, data = unpack(candidates["ids"], candidates["data"], dim)
    query_ids, points = unpack(queries["ids"], queries["data"], dim)
    pivots = np.frombuffer(candidates["pivots"]).reshape(-1, dim)
    first, pivot, near, far, length = np.frombuffer(candidates["rings"]).reshape(-1, 5).T
    away = np.sqrt(((points[:, None, :] - pivots[None, :, :]) ** 2).sum(axis=2))[:, pivot.astype(int)]
    gap = np.maximum(0, np.maximum(near - away, away - far))
    own = (points ** 2).sum(axis=1)
    bound = (own[:, None] + length - gap ** 2) / 2
    bound += 1e-9 * (own[:, None] + length) + 1

    ends = np.append(first[1:], len(ids)).astype(int)
    reached = np.full((len(points), k), LEAST)
    found = []
    for ring in np.argsort(-bound.mean(axis=0)):
        rows = slice(int(first[ring]), ends[ring])
        asked = np.flatnonzero((bound[:, ring] >= reached[:, 0]) | (reached[:, 0] == LEAST))
        if not len(asked):
            continue
        score = exact_scores(points[asked], data[rows])
        other = query_ids[asked][:, None] != ids[rows][None, :]
        q, v = np.nonzero(other & (score >= reached[asked, 0][:, None]))
        found.append((asked[q], v + rows.start, score[q, v]))
        both = np.concatenate([reached[asked], np.where(other, score, LEAST)], axis=1)
        reached[asked] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    q, v, score = (np.concatenate(x) for x in zip(*found))
    keep = score >= reached[q, 0]
    q, v, score = q[keep], v[keep], score[keep]
    best = best_rows(q, ids[v], score, k)
    return query_ids[q[best]], ids[v[best]], score[best]


def top_inner_products(table: DataFrame, k: int = 20, query_every: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of every ``query_every``-th id.

    Components are scaled and rounded down to whole numbers first. Candidates are
    all rows but the query's own; with fewer than ``k``, all are returned, and ties
    go to the smaller id. Vectors that are null, empty or hold null or non-finite
    components take no part, and only vectors of one dimension are compared. Scores
    beyond a long stop at its ends. The result is exact whatever the vectors are;
    where distances tell little, fewer rings can be left out.
    """
    vectors = valid_vectors(table, id_col, vector_col)
    whole = lambda data: np.floor(data * scale)
    queries = pack(vectors.where(F.pmod("id", F.lit(query_every)) == 0), QUERY_ROWS,
                   lambda ids, data: (ids, whole(data)))
    packs = pack(vectors, PACK_ROWS, lambda ids, data: build_index(ids, whole(data)), "pivots binary, rings binary")
    return search_packs(packs, queries, lambda c, q: search_rings(c, q, k), k, "long")
