"""Hard negatives against scoring all rows, over vectors that the test draws."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tracecraft.llm import hard_negatives
from tracecraft.llm.hard_negatives import Pack, grow, mine_hard_negatives, search

ODD = [(5000, 1, None), (5100, 1, []), (5200, 1, [math.nan] + [1.0] * 15), (5300, 1, [None] + [1.0] * 15), (5400, 1, [math.inf] * 16),
       (5500, None, [1.0] * 16), (None, 1, [1.0] * 16), (5600, 1, [2.0, 1.0]), (5601, 1, [1.0, 1.0]), (5602, 2, [1.0, 0.5]), (5603, 3, [2.0, 0.5])]


def drawn(n=1500, dim=16):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((10, dim))[rng.integers(0, 10, n)] + rng.standard_normal((n, dim)) * 0.7).astype(np.float32)
    data[100:600] = data[100]  # a third of all rows is one vector
    data[700] = 0
    return rng.integers(0, 4, n), data


def expected(ids, labels, data, every=100, k=5, scale=256):
    ids, whole = np.array(ids), np.floor(np.array(data, float) * scale).astype(np.int64)
    rows = Counter()
    for a in np.flatnonzero(ids % every == 0):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        order = order[ids[order] != ids[a]]
        alike = labels[order] == labels[a]
        for p in order[alike][:k]:
            fits = [v for v in order[~alike] if 80 * score[p] <= 100 * score[v] <= 100 * score[p]]
            rows.update((int(ids[a]), int(ids[p]), r, int(ids[v]), int(score[p]), int(score[v])) for r, v in enumerate(fits[:k], 1))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, l, v, 0.5) for i, l, v in rows], "vec_id long, label int, embedding array<float>, score double").repartition(3)


@pytest.mark.parametrize("pack_bytes, block", [(1 << 22, 1024), (1 << 13, 7)])
def test_negatives_equal_scoring_all(spark, monkeypatch, pack_bytes, block):
    monkeypatch.setattr(hard_negatives, "PACK_BYTES", pack_bytes)
    monkeypatch.setattr(hard_negatives, "BLOCK_WINDOWS", block)
    labels, data = drawn()
    rows = [(i, int(l), v.tolist()) for i, (l, v) in enumerate(zip(labels, data))]
    found = Counter(tuple(r) for r in mine_hard_negatives(frame(spark, rows + ODD)).collect())
    short = expected([5600, 5601, 5602, 5603], np.array([1, 1, 2, 3]), [[2, 1], [1, 1], [1, .5], [2, .5]])
    assert found == expected(range(len(data)), labels, data) + short and short


def test_windows_are_shuffled_to_the_packs_however_few_are_asked(spark, capsys):
    labels, data = drawn(800)
    mine_hard_negatives(frame(spark, [(i, int(l), v.tolist()) for i, (l, v) in enumerate(zip(labels, data))])).explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin(\(skew=true\))? \[cell#\d+, part#\d+\]", plan)
    assert re.search(r"BroadcastHashJoin \[cell#\d+\], \[cell#\d+\], Inner, BuildRight", plan)


def test_nothing_to_mine(spark):
    assert mine_hard_negatives(frame(spark, [])).count() == 0
    assert mine_hard_negatives(frame(spark, ODD[:7])).count() == 0
    assert mine_hard_negatives(frame(spark, [(0, 1, [1.0, 2.0])])).count() == 0


def test_huge_components_stop_at_the_ends_of_a_long(spark):
    rows = [(0, 1, [1e30, 1.0]), (1, 1, [1e30, 0.0]), (2, 2, [1e30, 5.0]), (3, 2, [-1e30, 0.0])]
    assert [tuple(r) for r in mine_hard_negatives(frame(spark, rows)).collect()] == [(0, 1, 1, 2, 2**63 - 1, 2**63 - 1)]


def test_subtrees_out_of_the_window_are_left_out():
    """Twenty well-parted groups: a window just below a group's own scores meets few others."""
    rng = np.random.default_rng(2)
    data = np.floor(256 * (4 * rng.standard_normal((20, 16))[np.arange(4000) % 20] + 0.1 * rng.standard_normal((4000, 16))))
    ids, labels = np.arange(4000), np.arange(4000) % 3
    own = int(data[0] @ data[20])
    ask = {"id": np.array([0]), "label": np.array([0]), "same": np.array([False]), "low": np.array([own * 8 // 10]), "high": np.array([own]),
           "vector": data[:1]}
    _, found, score, scored = search(Pack(ids, labels, data, grow(data, ids)), ask, 5)
    all_scores = (data @ data[0]).astype(int)
    fits = [v for v in np.lexsort((ids, -all_scores)) if labels[v] and own * 8 // 10 <= all_scores[v] <= own]
    assert found.tolist() == fits[:5] and scored < 2000
