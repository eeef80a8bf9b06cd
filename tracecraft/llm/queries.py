"""Ready-made jobs over a folder of stored tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecraft.llm.ann import nearest_neighbours
from tracecraft.llm.exact_search import top_inner_products
from tracecraft.llm.html_text import extract_text
from tracecraft.llm.lexical_search import rank_documents
from tracecraft.llm.licenses import license_report
from tracecraft.llm.line_dedup import drop_shared_lines
from tracecraft.llm.mixing import mix_sources
from tracecraft.llm.near_duplicates import near_duplicate_groups
from tracecraft.llm.quality import judge_quality
from tracecraft.llm.sentencepiece_codec import decode_ids, encode_texts
from tracecraft.llm.urls import Rule, judge_urls
from tracecraft.session import table_path

TOKENIZER = "piece_bpe_32k.model"
#: Which sites to take: (verdict, host, path).
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that readers found good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group, to keep one text of each group."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc.doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours found for every fiftieth vector."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's perplexity, its language's threshold, and whether to keep it."""
    judged = judge_quality(_table(spark, data_dir, "documents"), trusted_ids(_table(spark, data_dir, "labels")))
    return judged.withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may be taken, and the rule that says so."""
    judged = judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth vector, exactly."""
    return top_inner_products(_table(spark, data_dir, "embeddings"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License wording in every document."""
    return license_report(_table(spark, data_dir, "documents"))


def tokenized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's vocabulary ids, and the text read back from them."""
    path = tokenizer_path()
    decoded = decode_ids(encode_texts(_table(spark, data_dir, "documents"), path), path)
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_ids"), "ids", "text")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because ten documents or more hold them, and a digest of what is left."""
    left = drop_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("kept", F.lit("")), 256)
    return left.select("doc.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
