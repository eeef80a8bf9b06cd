"""Vectors in packs, and the meeting of query packs with candidate packs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecraft.session import materialize

#: Most vectors in one pack of candidates and of queries, which bounds a task's memory.
PACK_ROWS = 8192
QUERY_ROWS = 1024
PACK = "pack long, dim int, ids binary, data binary"


def valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, dim, vector)`` of the rows that can be compared: with components, and only finite ones."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return table.select(
        F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("dim"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).where((F.col("dim") > 0) & ~F.exists("vector", broken))


def pack(vectors: DataFrame, rows: int, build: Callable[[np.ndarray, np.ndarray], tuple],
         extra: str = "") -> DataFrame:
    """``vectors(id, dim, vector)`` in packs of about ``rows`` rows of one dimension, dealt by hash.

    ``build(ids, data)`` returns the ids and data in the order to keep them, and
    the values of the ``extra`` columns, which are binary. Copies of one vector
    have ids of their own and so spread over all packs.
    """
    groups = max(1, math.ceil(vectors.count() / rows))
    dealt = vectors.withColumn("pack", F.pmod(F.xxhash64("id", "vector"), F.lit(groups)))
    names = ["pack", "dim", "ids", "data", *[c.split()[0] for c in extra.split(",") if c]]

    def run(table: pa.Table) -> pa.Table:
        dim = table.column("dim")[0].as_py()
        ids = table.column("id").to_numpy().astype(np.int64)
        data = table.column("vector").combine_chunks().values.to_numpy(zero_copy_only=False).reshape(-1, dim)
        ids, data, *more = build(ids, data)
        values = [table.column("pack")[0].as_py(), dim, ids.astype("<i8").tobytes(), data.astype("<f8").tobytes(), *more]
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary()] + [pa.binary()] * len(more)
        return pa.table([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

    return dealt.groupBy("pack", "dim").applyInArrow(run, PACK + (f", {extra}" if extra else ""))


def unpack(ids: bytes, data: bytes, dim: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(data, "<f8").reshape(-1, dim)


def search_packs(packs: DataFrame, queries: DataFrame, search: Callable[[dict, dict], tuple], k: int,
                 score_type: str) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best over all candidate packs.

    Every query pack meets every candidate pack of its dimension once. The packs
    are dealt to the columns and rows of a grid whose sides grow with the square
    root of their numbers, and joined on its squares: each pack is copied once per
    row or column, not once per partner, and the work is spread evenly, whatever
    the vectors are. ``search(candidates, queries)`` gets the two packs as dicts and
    returns arrays of query ids, vector ids and scores with at least each query's
    ``k`` best in that pack; ties go to the smaller id.
    """
    packs, queries = materialize(packs, "vector-packs"), materialize(queries, "query-packs")
    columns, rows = (math.ceil(math.sqrt(max(1, side.count()))) for side in (packs, queries))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = packs.select(F.pmod("pack", F.lit(columns)).alias("column"), everywhere(rows).alias("row"), "dim",
                        F.struct(*packs.columns).alias("candidates"))
    right = queries.select(everywhere(columns).alias("column"), F.pmod("pack", F.lit(rows)).alias("row"), "dim",
                           F.struct(*queries.columns).alias("queries"))
    met = left.join(right, ["row", "column", "dim"]).select("candidates", "queries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = search(batch.column(0)[i].as_py(), batch.column(1)[i].as_py())
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found))), preserve_index=False
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.mapInArrow(run, f"query_id long, vec_id long, score {score_type}")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_rows(query: np.ndarray, vec_ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indices of each query's ``k`` best rows, ties to the smaller vector id."""
    order = np.lexsort((vec_ids, -score, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]
