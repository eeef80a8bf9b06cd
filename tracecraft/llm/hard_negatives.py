"""Hard negatives from a multiway hyperplane tree whose split points know their distances to sibling subtrees.

Each vector belongs to the split point nearest to it. A split point keeps the smallest
and the largest distance to the vectors of each sibling subtree. A query asks for scores
in a window, and with the lengths of the vectors a window of inner products is a ring of
distances around the query. By the triangle inequality, the ranges of all split points
tell which subtrees that ring can meet; only those are searched further, down to leaves
that are scored exactly. Spark holds the tree's root and deals the subtrees out as packs
of bounded size; what lies below a pack's root is built where the pack is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecraft.llm.exact_search import exact_scores
from tracecraft.llm.vectors import best_rows
from tracecraft.session import materialize

#: Components are scaled by this and rounded down to whole numbers.
SCALE = 256
#: Bytes of vectors in one pack, and windows that are searched at once.
PACK_BYTES = 1 << 22
BLOCK_WINDOWS = 1024
#: Rows from which the root's split points are chosen, at most so many bytes of them.
SAMPLE_ROWS = 2048
SAMPLE_BYTES = 1 << 23
ROOT_POINTS = 64
POINTS = 16
LEAF_ROWS = 64
DEPTH = 8
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T))


def split_points(data: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` different rows of ``data`` that lie far apart; one only if all rows are alike.

    Each is the row farthest from those before it, out of a few times as many evenly
    picked rows and the row farthest from the first.
    """
    far = int(((data - data[0]) ** 2).sum(axis=1).argmax())
    pool = data[np.unique([far, *np.linspace(0, len(data) - 1, 3 * most).astype(int)])]
    chosen, away = [0], ((pool - pool[0]) ** 2).sum(axis=1)
    while len(chosen) < most and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((pool - pool[chosen[-1]]) ** 2).sum(axis=1))
    return pool[chosen]


@dataclass
class Ranges:
    """What is known of subtrees: distances from each split point (first axis) to each subtree, and squared lengths."""

    near: np.ndarray
    far: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, away: np.ndarray, home: np.ndarray, lengths: np.ndarray) -> Ranges:
        members = [home == j for j in range(away.shape[1])]
        return cls(np.array([away[m].min(axis=0) for m in members]).T, np.array([away[m].max(axis=0) for m in members]).T,
                   np.array([lengths[m].min() for m in members]), np.array([lengths[m].max() for m in members]))

    def scores(self, queries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that each query can have with a vector of each subtree, within a long."""
        away = distances(queries, points)[:, :, None]
        nearest = np.maximum(0, np.maximum(away - self.far, self.near - away)).max(axis=1)
        farthest = (away + self.far).min(axis=1)
        own = (queries * queries).sum(axis=1)[:, None]
        slack = 1 + 1e-9 * (own + self.longest)
        worst = (own + self.shortest - farthest ** 2) / 2 - slack
        best = (own + self.longest - nearest ** 2) / 2 + slack
        return np.clip(worst, LEAST, MOST), np.clip(best, LEAST, MOST)


@dataclass
class Node:
    """A subtree: its split points with their ranges and children, or the rows of a leaf."""

    rows: np.ndarray
    points: np.ndarray | None = None
    ranges: Ranges | None = None
    children: tuple[Node, ...] = ()


def grow(data: np.ndarray, rows: np.ndarray, depth: int = 0) -> Node:
    if len(rows) <= LEAF_ROWS or depth == DEPTH:
        return Node(rows)
    own = data[rows]
    points = split_points(own, POINTS)
    away = distances(own, points)
    home = away.argmin(axis=1)
    used = np.unique(home)
    if len(used) == 1:
        return Node(rows)
    points, away, home = points[used], away[:, used], np.searchsorted(used, home)
    ranges = Ranges.of(away, home, (own * own).sum(axis=1))
    return Node(rows, points, ranges, tuple(grow(data, rows[home == j], depth + 1) for j in range(len(points))))


@dataclass
class Pack:
    """Vectors with their ids and labels, and the tree over them."""

    ids: np.ndarray
    labels: np.ndarray
    data: np.ndarray
    tree: Node


def search(pack: Pack, windows: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Each window's ``k`` best in ``pack``: places of the windows, vector ids, scores; and how many scores were worked out.

    ``windows`` has ``id, label, same, low, high, vector``: rows of the same label or of
    others, with a score from ``low`` to ``high``. A window's lower end rises to its ``k``-th best so far.
    """
    low, high, vectors = windows["low"].copy(), windows["high"], windows["vector"]
    reached = np.full((len(low), k), LEAST)
    found, scored = [], 0

    def visit(node: Node, asked: np.ndarray) -> None:
        nonlocal scored
        if node.children:
            worst, best = node.ranges.scores(vectors[asked], node.points)
            for j in np.argsort(-best.mean(axis=0)):
                out = (best[:, j] < low[asked]) | (worst[:, j] > high[asked])
                if not out.all():
                    visit(node.children[j], asked[~out])
            return
        score = exact_scores(vectors[asked], pack.data[node.rows])
        scored += score.size
        fits = (pack.labels[node.rows] == windows["label"][asked, None]) == windows["same"][asked, None]
        fits &= (pack.ids[node.rows] != windows["id"][asked, None])
        fits &= (score >= low[asked, None]) & (score <= high[asked, None])
        q, v = np.nonzero(fits)
        found.append((asked[q], node.rows[v], score[q, v]))
        both = np.concatenate([reached[asked], np.where(fits, score, LEAST)], axis=1)
        reached[asked] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)
        low[asked] = np.maximum(low[asked], reached[asked, 0])

    visit(pack.tree, np.arange(len(low)))
    q, v, score = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    top = best_rows(q, pack.ids[v], score, k)
    return q[top], pack.ids[v[top]], score[top], scored


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Root:
    """The tree's root: split points for vectors of the usual length, the sample they come from, and their ranges."""

    points: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    data: np.ndarray
    ranges: Ranges | None = None
    cells: np.ndarray | None = None

    @classmethod
    def from_sample(cls, vectors: DataFrame) -> Root | None:
        """From a sample of at most ``SAMPLE_ROWS`` rows of the commonest vector length, the same in every run."""
        usual = vectors.groupBy("dim").count().orderBy(F.desc("count"), "dim").first()
        if usual is None:
            return None
        size = max(1, min(SAMPLE_ROWS, SAMPLE_BYTES // (8 * usual["dim"])))
        few = vectors.where(F.col("dim") == usual["dim"]).orderBy(F.xxhash64("id"), "id").limit(size).toArrow().combine_chunks()
        data = matrix(few["vector"].combine_chunks())
        packs = max(2, int(usual["count"]) * 8 * usual["dim"] // PACK_BYTES)
        return cls(split_points(data, min(ROOT_POINTS, packs)), few["id"].to_numpy(), few["label"].to_numpy(), data)


def add_cells(vectors: DataFrame, root: Root) -> DataFrame:
    """``vectors`` with the number of the nearest split point as ``cell``; vectors of another length have cells of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = -batch["dim"].to_numpy().astype(np.int32)
            usual = np.flatnonzero(-cell == root.points.shape[1])
            if len(usual):
                cell[usual] = distances(matrix(batch["vector"].take(pa.array(usual))), root.points).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    return vectors.mapInArrow(run, "id long, label long, dim int, vector array<double>, cell int")


def build_packs(vectors: DataFrame, root: Root) -> DataFrame:
    """``(cell, part, ids, labels, data, near, far, shortest, longest)``: the vectors of each cell in packs of bounded size."""
    placed = materialize(add_cells(vectors, root), "vector-cells")
    parts = F.ceil(F.sum(F.col("dim").cast("long") * 8) / PACK_BYTES).cast("int")
    sizes = placed.groupBy("cell").agg(parts.alias("parts"))

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        data = matrix(rows["vector"].combine_chunks())
        lengths = (data * data).sum(axis=1)
        away = distances(data, root.points) if data.shape[1] == root.points.shape[1] else np.zeros((len(data), 0))
        return pa.table({
            "cell": rows["cell"][:1], "part": rows["part"][:1], "dim": pa.array([data.shape[1]], pa.int32()),
            "ids": [rows["id"].to_numpy().tobytes()], "labels": [rows["label"].to_numpy().tobytes()], "data": [data.tobytes()],
            "near": [away.min(axis=0)], "far": [away.max(axis=0)], "shortest": [lengths.min()], "longest": [lengths.max()],
        })

    dealt = placed.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("id", "vector"), "parts").cast("int"))
    return dealt.select("cell", "part", "id", "label", "vector").groupBy("cell", "part").applyInArrow(
        run, "cell int, part int, dim int, ids binary, labels binary, data binary, near array<double>, far array<double>, "
             "shortest double, longest double",
    )


def root_ranges(packs: DataFrame, root: Root) -> Root:
    """``root`` with the ranges of its cells, of which there are at most ``ROOT_POINTS``."""
    usual = packs.where(F.col("cell") >= 0)
    lengths = usual.groupBy("cell").agg(F.min("shortest"), F.max("longest")).orderBy("cell").collect()
    root.cells = np.array([r[0] for r in lengths], np.int32)
    shape = (len(root.points), len(lengths))
    near, far = np.empty(shape), np.empty(shape)
    both = usual.select("cell", F.posexplode(F.arrays_zip("near", "far")).alias("point", "range"))
    for cell, point, low, high in both.groupBy("cell", "point").agg(F.min("range.near"), F.max("range.far")).collect():
        at = np.searchsorted(root.cells, cell)
        near[point, at], far[point, at] = low, high
    root.ranges = Ranges(near, far, np.array([r[1] for r in lengths]), np.array([r[2] for r in lengths]))
    return root


WINDOW = "id long, tag int, label long, same boolean, low long, high long, dim int, vector array<double>"


def route(windows: DataFrame, root: Root, k: int) -> DataFrame:
    """Each window once per cell that it can meet. Its best in the sample tell how good the ``k``-th best is at least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = Pack(root.ids, root.labels, root.data, Node(np.arange(len(root.ids))))
        for batch in batches:
            for start in range(0, len(batch), BLOCK_WINDOWS):
                part = batch.slice(start, BLOCK_WINDOWS)
                usual = part["dim"].to_numpy() == root.points.shape[1]
                rest = part.filter(pa.array(~usual))
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(-rest["dim"].to_numpy(), pa.int32())], [*part.schema.names, "cell"])
                part = part.filter(pa.array(usual))
                if not len(part):
                    continue
                asked = read_windows(part)
                q, _, score, _ = search(sample, asked, k)
                enough = np.flatnonzero(np.bincount(q, minlength=len(part)) == k)
                worst_found = np.full(len(part), MOST)
                np.minimum.at(worst_found, q, score)
                asked["low"][enough] = np.maximum(asked["low"][enough], worst_found[enough])
                worst, best = root.ranges.scores(asked["vector"], root.points)
                row, cell = np.nonzero(~((best < asked["low"][:, None]) | (worst > asked["high"][:, None])))
                part = part.set_column(part.schema.get_field_index("low"), "low", pa.array(asked["low"])).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(root.cells[cell])], [*part.schema.names, "cell"])

    return windows.mapInArrow(run, WINDOW + ", cell int")


def read_windows(rows: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    plain = {c: np.array(rows[c].to_numpy(zero_copy_only=False)) for c in ("id", "tag", "label", "same", "low", "high")}
    vector = rows["vector"]
    return plain | {"vector": matrix(vector.combine_chunks() if isinstance(vector, pa.ChunkedArray) else vector)}


def best_in_windows(packs: DataFrame, windows: DataFrame, root: Root, k: int) -> DataFrame:
    """``(id, tag, rank, other, score)``: each window's ``k`` best vectors, ties to the smaller id.

    Windows go in blocks to the packs that they can meet; a pack that many windows ask for
    meets their blocks one after another. Spark takes the routed windows for no larger than
    ``windows``, so the joins are named: only the few numbers of parts are sent to every task.
    """
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    parts = packs.groupBy("cell").agg(F.max("part").alias("last_part"))
    routed = route(windows, root, k).join(F.broadcast(parts), "cell").withColumn("part", F.explode(F.sequence(F.lit(0), "last_part"))).withColumn(
        "block", F.pmod(F.xxhash64("id", "tag"), F.lit(blocks))
    )
    names = [c.split()[0] for c in WINDOW.split(", ")]
    grouped = routed.groupBy("cell", "part", "block").agg(F.collect_list(F.struct(*names)).alias("windows"))
    # Packs are few and take long to search, so they are dealt thinly and not gathered by their size.
    dealt = packs.select("cell", "part", "dim", "ids", "labels", "data").repartition(4 * max(1, packs.count()), "cell", "part")
    met = dealt.join(grouped.drop("block").hint("merge"), ["cell", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pack = None, None
        for batch in batches:
            for i in range(len(batch)):
                here = batch["cell"][i].as_py(), batch["part"][i].as_py()
                if here != last:
                    read = lambda c, kind: np.frombuffer(batch[c][i].as_buffer(), kind)
                    data = read("data", np.float64).reshape(-1, batch["dim"][i].as_py())
                    last, pack = here, Pack(read("ids", np.int64), read("labels", np.int64), data, grow(data, np.arange(len(data))))
                asked = read_windows(pa.Table.from_struct_array(batch["windows"][i].values))
                q, other, score, _ = search(pack, asked, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked["id"][q]), pa.array(asked["tag"][q]), pa.array(other), pa.array(score)], ["id", "tag", "other", "score"]
                )

    best = Window.partitionBy("id", "tag").orderBy(F.desc("score"), "other")
    found = met.mapInArrow(run, "id long, tag int, other long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(table: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, exactly.

    Anchors are the rows whose id ``anchor_every`` divides. An anchor's positives are the
    ``positives`` other rows of its label with the largest inner products. For each, the
    ``negatives`` best rows of other labels come back that score no more than the positive
    and at least ``least_percent`` % of it. Equal scores rank by the smaller id. With fewer
    rows than asked for, all are returned; a positive with a negative score has no negatives.

    Components are scaled and rounded down to whole numbers first; they and the scores stop
    at the ends of a long. Rows without id, label or vector, and vectors that are empty or
    hold null or non-finite components, take no part; only vectors of one length are
    compared. Of anchor rows that repeat an id the smallest asks; other repeated rows
    each count. An empty table gives an empty result.
    """
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    vectors = materialize(
        table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & ~F.exists(vector_col, broken))
        .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.size(vector_col).alias("dim"),
                whole.alias("vector")), "labelled-vectors",
    )
    root = Root.from_sample(vectors)
    if root is None:
        return table.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                      "positive_score long, negative_score long")
    packs = materialize(build_packs(vectors, root), "vector-packs")
    root = root_ranges(packs, root)
    anchors = vectors.where(F.col("id") % anchor_every == 0).groupBy("id").agg(F.min(F.struct("label", "dim", "vector")).alias("row"))
    anchors = materialize(anchors.select("id", "row.*"), "anchors")

    def ask(rows: DataFrame, tag: str, same: bool, low: str, high: str, k: int) -> DataFrame:
        windows = rows.selectExpr("id", f"{tag} as tag", "label", f"{same} as same", f"{low} as low", f"{high} as high", "dim", "vector")
        return best_in_windows(packs, windows, root, k)

    near = materialize(
        ask(anchors, "0", True, f"{-MOST}L - 1L", f"{MOST}L", positives)
        .select("id", F.col("rank").alias("tag"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score")), "positives",
    )
    least = f"(positive_score div 100) * {least_percent} + ((positive_score % 100) * {least_percent} + 99) div 100"
    found = ask(anchors.join(near.where("positive_score >= 0"), "id"), "tag", False, least, "positive_score", negatives)
    return found.join(near, ["id", "tag"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
