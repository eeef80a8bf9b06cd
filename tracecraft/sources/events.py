"""Readers for event documents and the small dimension tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracecraft import schema as S
from tracecraft.session import table_path


def read_events(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType = S.WINLOG_EVENT,
) -> DataFrame:
    """Scan delivered event documents with a declared schema.

    ``source`` may be a folder, a file or a glob. Any Spark data source works:
    Parquet and JSON here, or a search-index connector by its format name and
    options. The schema is always given, so nothing is inferred.
    """
    reader = spark.read.format(format).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(source)


def read_table(spark: SparkSession, data_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """One stored Parquet table of a data folder, read with its declared schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


def winlog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "winlog_events", S.WINLOG_EVENT)


def recovered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that were read from the hosts' own logs later."""
    return read_table(spark, data_dir, "recovered_events", S.WINLOG_EVENT)


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and file hashes known from other attacks."""
    return read_table(spark, data_dir, "indicators", S.INDICATOR)


def stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_index", S.STORED_ALERT)


def user_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_rules", S.USER_RULE)


def rule_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_edits", S.USER_RULE)


def tactic_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tactic_order", S.TACTIC_ORDER)


def hit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hit_export", S.HIT_EXPORT)


def shipped_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipped_docs", S.SHIPPED_DOC)
