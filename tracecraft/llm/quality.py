"""A quality classifier: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts characters from the three before them, so it also judges texts
whose words it has never seen. Symbols take 12 bits each: the first 2048 code
points stand for themselves, all others share 2048 further symbols by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecraft.session import materialize

ORDER = 4
BITS = 12
SYMBOLS = 1 << BITS
#: Characters of text that are turned into n-grams at once.
SLICE = 1 << 21
#: Most n-grams in one shard of the model; a shard is sent to every task.
SHARD_GRAMS = 2_000_000
#: One in so many trusted texts is kept out of the counts, to set the thresholds.
HELD_OUT = 10
#: At least so many are kept out where there are few, but never more than half of them.
LEAST_HELD_OUT = 5
#: Share of trusted texts of a language that its threshold lets pass, and how much farther from their median the
#: threshold lies than that quantile, as junk is much farther off and few trusted texts give a rough quantile.
QUANTILE = 0.995
MARGIN = 1.5
#: In a bell curve that quantile lies about so many times as far from the median as a quartile does.
QUARTILES = 4
#: All documents of a language weigh as much as so many held-out texts in its threshold, as few of those tell little.
PRIOR_TEXTS = 20
#: Characters of average text added to each document, so that a short one isn't judged by a few characters.
PRIOR_CHARS = 50


def ngrams(text: str) -> Iterator[np.ndarray]:
    """The n-gram that ends at each character of ``text``, packed into whole numbers; the text's start is padded."""
    padded = "\x02" * (ORDER - 1) + text
    for i in range(0, len(text), SLICE):
        part = padded[i:i + SLICE + ORDER - 1]
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        high = code >= SYMBOLS // 2
        code[high] = SYMBOLS // 2 + (code[high] * 2654435761 >> 16) % (SYMBOLS // 2)
        gram = code[:len(code) - ORDER + 1]
        for j in range(1, ORDER):
            gram = gram << BITS | code[j:len(code) - ORDER + 1 + j]
        yield gram


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``(gram, n)`` for every n-gram in ``texts(text, trusted)``: how often trusted texts hold it, zero included."""

    def summed(parts: list[np.ndarray], weight: int) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n * weight)], ["gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = {0: [], 1: []}
        size = {0: 0, 1: 0}
        for batch in batches:
            for text, trusted in zip(batch.column(0), batch.column(1)):
                key = int(trusted.as_py())
                for part in ngrams(text.as_py() or ""):
                    waiting[key].append(part)
                    size[key] += len(part)
                if size[key] >= SLICE:
                    yield summed(waiting[key], key)
                    waiting[key], size[key] = [], 0
        for key, parts in waiting.items():
            if parts:
                yield summed(parts, key)

    return texts.select("text", "trusted").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and 3 or more, by how many n-grams have each count."""
    seen = dict(counts.where("n between 1 and 4").groupBy("n").count().collect())
    ones, twos = seen.get(1, 0), seen.get(2, 0)
    share = ones / (ones + 2 * twos) if ones else 0.0
    return [0.0] + [
        min(float(n), max(0.0, n - (n + 1) * share * seen.get(n + 1, 0) / seen[n])) if seen.get(n) else n / 2
        for n in (1, 2, 3)
    ]


def log_probabilities(grams: DataFrame) -> DataFrame:
    """``(gram, log_p)`` for every row of ``grams(gram, n)``, by joins of n-grams with their counts.

    The highest order uses plain counts; each lower one counts the different
    symbols that precede an n-gram. Each order's probability is its discounted
    share plus, by the weight that the discounts leave, that of the order below;
    the lowest is mixed with equal chances for all symbols. All tables are
    partitioned by n-gram or context, so none has to fit into one task.
    """
    counts, wanted = [grams.where("n > 0")], [grams.select("gram")]
    for order in range(ORDER - 1, 0, -1):
        tail = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1)).alias("gram")
        counts.append(materialize(counts[-1].groupBy(tail).agg(F.count("*").alias("n")), "ngram-counts"))
        wanted.append(wanted[-1].select(tail).distinct())
    known = None
    for order, (count, want) in enumerate(zip(reversed(counts), reversed(wanted)), 1):
        off = F.element_at(F.array(*map(F.lit, discounts(count))), (F.least("n", F.lit(3)) + 1).cast("int"))
        taken = count.select("gram", "n", off.alias("off"), F.shiftright("gram", BITS).alias("context"))
        contexts = taken.groupBy("context").agg(F.sum("n").alias("total"), F.sum("off").alias("left_over"))
        rows = want.withColumn("context", F.shiftright("gram", BITS)).join(contexts, "context", "left").join(
            taken.select("gram", (F.col("n") - F.col("off")).alias("kept")), "gram", "left"
        )
        if known is None:
            rows = rows.withColumn("below", F.lit(1.0 / SYMBOLS))
        else:
            tail = F.col("gram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))
            rows = rows.withColumn("tail", tail).join(known.select(F.col("gram").alias("tail"), F.col("p").alias("below")), "tail")
        mixed = (F.coalesce("kept", F.lit(0.0)) + F.col("left_over") * F.col("below")) / F.col("total")
        known = materialize(rows.select("gram", F.coalesce(mixed, "below").alias("p")), "ngram-probabilities")
    return known.select("gram", F.log(F.greatest("p", F.lit(1e-12))).alias("log_p"))


def surprise(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``(id, lang, loss, chars)``: the summed negative log probability of all characters of ``docs(id, lang, text)``.

    The model comes in shards of bounded size, dealt by hash; each is sent to the
    tasks, which add up what it knows, and the sums are joined per document.
    """
    spark = docs.sparkSession
    shards = max(1, math.ceil(model.count() / SHARD_GRAMS))
    sums = []
    for number in range(shards):
        part = model.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == number).orderBy("gram").toArrow()
        shard = spark.sparkContext.broadcast((part.column(0).to_numpy(), part.column(1).to_numpy()))

        def run(batches: Iterator[pa.RecordBatch], shard=shard, first=number == 0) -> Iterator[pa.RecordBatch]:
            grams, log_p = shard.value
            for batch in batches:
                loss, chars = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
                for i, text in enumerate(batch.column(2)):
                    for asked in ngrams(text.as_py() or "") if len(grams) else ():
                        at = np.minimum(np.searchsorted(grams, asked), len(grams) - 1)
                        loss[i] -= log_p[at][grams[at] == asked].sum()
                        chars[i] += len(asked) if first else 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(loss), pa.array(chars)], ["id", "lang", "loss", "chars"]
                )

        sums.append(docs.select("id", "lang", "text").mapInArrow(run, "id long, lang string, loss double, chars long"))
    both = sums[0]
    for more in sums[1:]:
        both = both.union(more)
    return both.groupBy("id", "lang").agg(F.sum("loss").alias("loss"), F.sum("chars").alias("chars"))


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """``(id, lang, perplexity, threshold, keep)`` of every document.

    ``trusted(id)`` names documents known to be good. Nine in ten of them train the
    model. The tenth sets each language's threshold, from the median of their log
    perplexity and the ``quantile`` of it. Where these are few, the median and lower
    quartile of all documents in the language, which junk hardly moves, and the
    spread over all languages weigh in; they alone count for a language without
    trusted texts, as the model has not learned it and all its documents surprise
    it. A single trusted text both trains the model and counts for the threshold.
    Without any trusted texts, all documents are kept. Texts that are null or empty have average
    perplexity and are kept. Rows that repeat an id are judged together, and null is
    a language of its own.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    good = trusted.select(F.col("id").cast("long").alias("good_id")).where("good_id is not null").distinct()
    first = [r[0] for r in good.orderBy(F.xxhash64("good_id"), "good_id").limit(2 * LEAST_HELD_OUT).collect()]
    held = F.col("good_id").isin(first[:max(1, len(first) // 2)])
    if len(first) == 2 * LEAST_HELD_OUT:
        held = held | (F.pmod(F.xxhash64("good_id"), F.lit(HELD_OUT)) == 0)
    training = (good if len(first) == 1 else good.where(~held)).hint("shuffle_hash")
    marked = texts.join(training, texts["id"] == training["good_id"], "left").select(
        "text", F.col("good_id").isNotNull().alias("trusted")
    )
    grams = materialize(count_ngrams(marked), "ngrams")
    scores = materialize(surprise(texts, log_probabilities(grams)), "text-surprise")

    known = scores.join(good.where(held), scores["id"] == good["good_id"], "left_semi").where("chars > 0")
    mean = lambda rows: rows.agg((F.sum("loss") / F.expr("nullif(sum(chars), 0)")).alias("mean")).first()["mean"]
    # Trusted texts can all be empty or missing here; then all documents set the thresholds.
    average = (mean(known) or mean(scores)) if first else None
    if average is None:
        return scores.select("id", "lang", F.exp(F.col("loss") / F.greatest("chars", F.lit(1))).alias("perplexity"),
                             F.lit(None).cast("double").alias("threshold"), F.lit(True).alias("keep"))
    level = (F.col("loss") + PRIOR_CHARS * average) / (F.col("chars") + PRIOR_CHARS)
    at = lambda value, share: F.percentile_approx(value, F.lit(share), F.lit(10_000))
    learned = materialize(
        known.groupBy(F.col("lang").alias("known_lang")).agg(
            F.count("*").alias("n"), at(level, 0.5).alias("known_middle"), (at(level, quantile) - at(level, 0.5)).alias("known_spread")
        ),
        "trusted-languages",
    )
    from_middle = known.join(learned, F.col("lang").eqNullSafe(F.col("known_lang"))).select((level - F.col("known_middle")).alias("off"))
    usual = from_middle.agg(at(F.col("off"), quantile).alias("spread")).first()["spread"] or 0.0
    filled = F.when(F.col("chars") > 0, level)
    blend = lambda known_value, value: (
        F.coalesce(F.col("n") * F.col(known_value), F.lit(0.0)) + PRIOR_TEXTS * F.col(value)
    ) / (F.coalesce("n", F.lit(0)) + PRIOR_TEXTS)
    # One row per language: written first, so that Spark knows its size and needn't deal documents by language.
    limits = materialize(
        scores.groupBy(F.col("lang").alias("limit_lang"))
        .agg(at(filled, 0.5).alias("middle"), (at(filled, 0.5) - at(filled, 0.25)).alias("quartile"))
        .withColumn("spread", F.greatest(F.lit(usual), QUARTILES * F.col("quartile")))
        .join(learned, F.col("limit_lang").eqNullSafe(F.col("known_lang")), "left")
        .select("limit_lang", F.exp(blend("known_middle", "middle") + MARGIN * blend("known_spread", "spread")).alias("threshold")),
        "language-thresholds",
    )
    return (
        scores.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang")))
        .select("id", "lang", F.exp(level).alias("perplexity"), "threshold",
                ((F.col("chars") == 0) | (F.exp(level) <= F.col("threshold"))).alias("keep"))
    )


def good_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that the classifier keeps, with all their columns; rows without an id stay."""
    judged = judge_quality(docs, trusted, id_col, **options)
    rejected = materialize(judged.where("not keep").select(F.col("id").alias("rejected_id")).distinct(), "rejected-ids")
    return docs.join(rejected, docs[id_col] == rejected["rejected_id"], "left_anti")
