"""Targets against the rule carried out step by step, and the mix against its targets."""

import random
from collections import Counter

import pytest

from tracecraft.llm.mixing import mix_sources, mixed_documents, source_targets


def plain_targets(sizes):
    """Shares by weight; what exceeds a source's limit is shared again among the others."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else share[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_the_rule_step_by_step(spark, seed):
    dice = random.Random(seed)
    names = ["b", "a", "é", "\U0001f600", "\uffee", "Z", None, "", "zz"][: 2 + seed + dice.randint(0, 1)]
    sizes = {s: dice.choice([0, 1, 10, 500, 100_000]) + dice.randint(0, 9) for s in names}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def documents(spark):
    dice = random.Random(1)
    rows = [(i, "word " * dice.choice([0, 1, 7, 30, 200, 3000]), dice.choice(["hot", "hot", "hot", "b", "c", None]), "x") for i in range(3000)]
    rows += [(9000 + i, "the same text", "hot", "x") for i in range(900)] + [(1, None, None, None), (2, "a b", "b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")


def test_taken_words_come_near_the_targets(spark):
    docs = documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken, target, sizes = Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r["copies"] <= 2
        assert r["size"] == len((r["doc"]["text"] or "").split())
        taken[r["source"]] += r["copies"] * r["size"]
        sizes[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert target == pytest.approx(plain_targets(sizes))
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, abs=2 * 3000), source


def test_reruns_agree_whatever_the_partitions(spark):
    docs = documents(spark)
    pick = lambda d: sorted((r["doc"]["doc_id"], r["size"], r["copies"]) for r in mix_sources(d).collect())
    assert pick(docs) == pick(docs.repartition(7, "text"))


def test_mixed_documents_repeat_rows_with_their_columns(spark):
    docs = documents(spark)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in mix_sources(docs).collect())
    assert mixed_documents(docs.limit(0)).count() == 0
