"""Fingerprints and groups against plain Python over all pairs. All texts are made up."""

import random
import re

import xxhash

from tracecraft.llm.components import connected_components
from tracecraft.llm.near_duplicates import keep_one_per_group, near_duplicate_groups, near_links

SCHEMA = "doc_id long, text string, id string, bits string"


def plain_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {(i, f, group[i]) for i, f in prints}


def documents():
    dice = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "naïve", "HELLO", "a\u00a0b"]
    texts = [None, "", "  \n", "one", "Two words", "three little words", "THREE  little\twords"]
    for _ in range(25):
        base = dice.choices(words, k=dice.randint(3, 600))
        texts.append(" ".join(base))
        for _ in range(4):  # copies with a few changed words
            near = list(base)
            near[dice.randrange(len(near))] = dice.choice(words)
            texts.append(" ".join(near))
    texts += ["the same text again and again"] * 30 + ["x " * 70_000]
    return [(i * 7 - 50, t) for i, t in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = documents()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = {(r["id"], r["bits"] % (1 << 64), r["component"]) for r in near_duplicate_groups(docs).collect()}
    want = plain_groups(rows)
    assert got == want
    assert len({c for _, _, c in want}) < len(rows) - 40, "the test needs groups"


def test_one_document_of_each_group_stays_with_its_columns(spark):
    rows = documents()
    docs = spark.createDataFrame([(i, t, f"n{i}", None) for i, t in rows] + [(None, "no id", "", "")] + [(-50, None, "n-50", None)], SCHEMA)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted({c for _, _, c in plain_groups(rows)})
    assert kept.where("doc_id is null").count() == 1


def test_rows_that_repeat_an_id_are_judged_by_their_texts(spark):
    a, b, c = "one text about apples and pears", "quite another text about the sea", "a third one on stones"
    for rows, want in (
        ([(1, a), (3, a), (3, b), (5, b)], {(1, a), (3, b)}),
        ([(1, a), (3, a), (3, c)], {(1, a), (3, c)}),
        ([(3, a), (3, c), (3, c), (4, c)], {(3, a), (3, c)}),
    ):
        kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert len(kept) == len(want) and {tuple(r) for r in kept} == want


def test_cells_are_shuffled_however_small_the_fingerprints_are(spark, capsys, scratch):
    spark.createDataFrame([(0, 0), (1, 1), (7, 7)], "node long, bits long").write.parquet(f"{scratch}/prints")
    links = near_links(spark.read.parquet(f"{scratch}/prints"))
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in links.collect()} == {(0, 1), (1, 7)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    assert keep_one_per_group(empty).count() == 0


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(5, i) for i in range(1000, 1100)]
    links = spark.createDataFrame([*chain, *star, (7, 8), (8, 9), (9, 7), (-3, -3), (8, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 301)}, **{i: 5 for i in [5, *range(1000, 1100)]}, 7: 7, 8: 7, 9: 7, -3: -3}
