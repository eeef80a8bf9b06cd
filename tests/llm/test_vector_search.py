"""Vector searches against brute force over vectors that the test draws."""

import math

import numpy as np
import pytest

from tracecraft.llm import ann, exact_search
from tracecraft.llm.ann import chi_square_limit, nearest_neighbours
from tracecraft.llm.exact_search import top_inner_products

ODD = [(5000, None), (5050, []), (5100, [0.0] * 16), (5150, [math.nan] + [1.0] * 15), (5200, [None] + [1.0] * 15),
       (5250, [math.inf] + [1.0] * 15), (5300, [1.0, 2.0]), (5350, [2.0, 1.0])]


def table(spark, n=1500):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((10, 16))[rng.integers(0, 10, n)] + rng.standard_normal((n, 16)) * 0.7).astype(np.float32)
    data[100:600] = data[100]  # a third of all rows is one vector
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    return data, spark.createDataFrame([(i, v, "x") for i, v in rows + ODD], "vec_id long, embedding array<float>, score string")


def results(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


@pytest.fixture(params=[8192, 300])
def pack_rows(request, monkeypatch):
    for module in (ann, exact_search):
        monkeypatch.setattr(module, "PACK_ROWS", request.param)
        monkeypatch.setattr(module, "QUERY_ROWS", request.param // 10)


def test_inner_products_are_exact(spark, pack_rows):
    data, df = table(spark)
    whole = np.floor(data.astype(float) * 64).astype(int)
    found = results(top_inner_products(df))
    for q in range(0, len(data), 20):
        score = whole @ whole[q]
        best = sorted((i for i in range(len(data)) if i != q and i >= 0), key=lambda i: (-score[i], i))
        # The zero vector (5100) takes part here, with scores of zero.
        rest = [(i, score[i]) for i in best if score[i] > 0][:20]
        assert found[q][:len(rest)] == rest
    assert found[5300] == [(5350, 64 * 128 * 2)]
    assert {5000, 5200}.isdisjoint(found)


def test_huge_components_stop_at_the_ends_of_a_long(spark):
    df = spark.createDataFrame([(0, [1e30, 1.0]), (1, [1e30, 0.0]), (2, [-1e30, 0.0])], "vec_id long, embedding array<double>")
    assert results(top_inner_products(df))[0] == [(1, 2**63 - 1), (2, -(2**63))]


def test_nearest_neighbours_are_found(spark, pack_rows):
    data, df = table(spark)
    data = data.astype(float)
    found, hits, asked = results(nearest_neighbours(df)), 0, 0
    for q in range(0, len(data), 50):
        score = data @ data[q] / np.linalg.norm(data, axis=1) / np.linalg.norm(data[q])
        for i, s in found[q]:
            assert i != q and s == pytest.approx(score[i], abs=1e-12)
        best = sorted((i for i in range(len(data)) if i != q), key=lambda i: (-round(score[i], 12), i))[:5]
        hits, asked = hits + len(set(best) & {i for i, _ in found[q]}), asked + 5
    assert hits >= 0.95 * asked
    assert [i for i, _ in found[300]] == [100, 101, 102, 103, 104]
    assert [i for i, _ in found[5300]] == [5350]
    assert {5000, 5050, 5100, 5150, 5200, 5250}.isdisjoint(found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(empty).count() == 0
    assert top_inner_products(empty).count() == 0


def test_chi_square_limit():
    assert chi_square_limit(8, 0.05) == pytest.approx(15.507, abs=1e-3)
