"""The language model against a plain one, and the classifier on texts that the test draws."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tracecraft.llm import quality
from tracecraft.llm.quality import good_documents, judge_quality, log_probabilities, ngrams

SYLLABLES = {"en": "the an er on re ing tion".split(), "de": "der sch ung ein keit zu".split(), None: "la que mi os".split()}


def sentence(dice, lang):
    words = ["".join(dice.choices(SYLLABLES[lang], k=dice.randint(1, 3))) for _ in range(dice.randint(5, 60))]
    return " ".join(words).capitalize() + "."


def plain_model(texts):
    """Interpolated modified Kneser-Ney over code points below 2048, straight from its definition."""
    counts = Counter()
    for text in texts:
        padded = "\x02" * 3 + text
        counts.update(padded[i:i + 4] for i in range(len(text)))
    levels = {4: counts}
    for n in (3, 2, 1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])

    def discount(n):
        seen = Counter(levels[n].values())
        share = seen[1] / (seen[1] + 2 * seen[2]) if seen[1] else 0
        return [0] + [min(c, max(0, c - (c + 1) * share * seen[c + 1] / seen[c])) if seen[c] else c / 2 for c in (1, 2, 3)]

    off = {n: discount(n) for n in levels}
    following = {n: defaultdict(list) for n in levels}
    for n, level in levels.items():
        for g, c in level.items():
            following[n][g[:-1]].append(c)

    def p(gram):
        if not gram:
            return 1 / 4096
        n, after = len(gram), following[len(gram)].get(gram[:-1])
        if not after:
            return p(gram[1:])
        c = levels[n][gram]
        return (c - off[n][min(c, 3)] + sum(off[n][min(x, 3)] for x in after) * p(gram[1:])) / sum(after)

    return p


def test_model_equals_the_plain_one(spark):
    dice = random.Random(2)
    trusted, other = [sentence(dice, "en") for _ in range(30)], ["Zebra!! the xx", "été", "the"]
    texts = spark.createDataFrame([(t, True) for t in trusted] + [(t, False) for t in other], "text string, trusted boolean")
    grams = quality.count_ngrams(texts)
    found = {r["gram"]: r["log_p"] for r in log_probabilities(grams).collect()}
    p = plain_model(trusted)
    for text in trusted + other:
        padded = "\x02" * 3 + text
        keys = [int(k) for part in ngrams(text) for k in part]
        assert [found[k] for k in keys] == pytest.approx([math.log(p(padded[i:i + 4])) for i in range(len(text))])


@pytest.fixture()
def documents(spark):
    dice = random.Random(4)
    rows = [(i, sentence(dice, lang), lang, "x") for i, lang in enumerate(dice.choices(list(SYLLABLES), k=1200))]
    junk = [(5000 + i, " ".join(w + "###" for w in sentence(dice, "en").upper().split()), "en", "x") for i in range(100)]
    odd = [(6000, None, "en", None), (6001, "", "en", None), (6002, "The.", "en", None), (None, "The on.", "en", None), (3, rows[3][1], rows[3][2], "again")]
    return spark.createDataFrame(rows + junk + odd, "doc_id long, text string, lang string, threshold string")


def test_junk_is_rejected_and_good_texts_are_kept(spark, documents, monkeypatch):
    trusted = spark.range(0, 1200, 2)
    judged = {r["id"]: r["keep"] for r in judge_quality(documents, trusted).collect()}
    assert not any(judged[i] for i in range(5000, 5100))
    assert sum(judged[i] for i in range(1200)) > 1150
    assert judged[6000] and judged[6001] and judged[6002]
    kept = good_documents(documents, trusted)
    assert kept.columns == documents.columns
    assert kept.count() == documents.count() - sum(not k for i, k in judged.items() if i is not None) - (not judged[3])
    monkeypatch.setattr(quality, "SHARD_GRAMS", 200)
    assert {r["id"]: r["keep"] for r in judge_quality(documents, trusted).collect()} == judged


@pytest.mark.parametrize("few", [0, 1, 3])
def test_a_language_with_few_trusted_texts_keeps_its_good_ones(spark, documents, few):
    trusted = documents.where("doc_id < 1200 and doc_id % 2 = 0 and (lang is null or lang = 'en')").selectExpr("doc_id as id")
    held_out = documents.where("doc_id < 1200 and lang = 'de' and pmod(xxhash64(doc_id), 10) = 0").orderBy("doc_id")
    trusted = trusted.union(held_out.select("doc_id").limit(few))
    judged = [r for r in judge_quality(documents, trusted).collect() if r["lang"] == "de"]
    good = [r["keep"] for r in judged if r["id"] is not None and r["id"] < 1200]
    assert sum(good) > 0.97 * len(good)


def test_without_trusted_texts_all_are_kept(spark, documents):
    assert good_documents(documents, spark.range(0)).count() == documents.count()
    assert good_documents(documents.limit(0), spark.range(5)).count() == 0


@pytest.mark.parametrize("few", [1, 2, 8])
def test_few_trusted_texts_still_reject_junk(spark, documents, few):
    trusted = documents.where("doc_id < 1200 and lang = 'en'").orderBy("doc_id").limit(few).selectExpr("doc_id as id")
    judged = {r["id"]: r["keep"] for r in judge_quality(documents.where("lang = 'en'"), trusted).collect()}
    good = [keep for i, keep in judged.items() if i is not None and i < 1200]
    assert sum(good) > 0.95 * len(good) and not any(judged[i] for i in range(5000, 5100))
