"""From raw documents to token ids: quality, near-duplicates, mixing, tokens.

Every stage takes ``(spark, docs, data_dir)`` and is written to the shared folder
before the next one reads it, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecraft.llm.mixing import mixed_documents
from tracecraft.llm.near_duplicates import keep_one_per_group
from tracecraft.llm.quality import good_documents
from tracecraft.llm.queries import tokenizer_path, trusted_ids
from tracecraft.llm.sentencepiece_codec import encode_texts
from tracecraft.session import materialize, table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from the labelled ones."""
    return good_documents(docs, trusted_ids(spark.read.parquet(table_path(data_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents, so that sources have their target weights."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, ids, n_ids)`` of every document in the mix."""
    encoded = encode_texts(docs, tokenizer_path())
    return encoded.select(F.col("id").alias("doc_id"), "ids", F.size("ids").alias("n_ids"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
