"""Exported search results: one stored row per exported text line.

A good line holds one hit ``{"_index","_type","_id","_score","_source"}`` or a
JSON array of hits. Lines are parsed where they sit, with ``from_json`` and a
declared schema; no line is sent to the driver. Scalar document fields are
read as text and converted afterwards, so one odd value cannot invalidate a
whole hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracecraft import schema as S
from tracecraft.functions.text import text_to_number
from tracecraft.functions.time import parse_event_time

_S = T.StringType()

# The event document inside a hit, under the shipper's field names.
SOURCE = T.StructType(
    [
        T.StructField("@timestamp", _S),
        T.StructField("@version", _S),
        T.StructField("activity_id", _S),
        T.StructField("beat", S.BEAT),
        T.StructField("computer_name", _S),
        T.StructField("event_data", S.EVENT_DATA),
        T.StructField("event_id", _S),
        T.StructField("host", _S),
        T.StructField("keywords", _S),
        T.StructField("level", _S),
        T.StructField("log_name", _S),
        T.StructField("message", _S),
        T.StructField("opcode", _S),
        T.StructField("process_id", _S),
        T.StructField("provider_guid", _S),
        T.StructField("record_number", _S),
        T.StructField("source_name", _S),
        T.StructField("tags", _S),
        T.StructField("task", _S),
        T.StructField("thread_id", _S),
        T.StructField("type", _S),
        T.StructField("user", S.USER),
        T.StructField("user_data", S.USER_DATA),
        T.StructField("version", _S),
    ]
)

HIT = T.StructType(
    [
        T.StructField("_index", _S),
        T.StructField("_type", _S),
        T.StructField("_id", _S),
        T.StructField("_score", T.DoubleType()),
        T.StructField("_source", SOURCE),
    ]
)

# Strict JSON: single quotes (Python literals), NaN and other leniencies are errors.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# White space that JSON allows around a value.
JSON_SPACE = " \t\r\n"


# How a JSON number with a fraction or exponent reads back as text (Java's double rendering).
_DOUBLE_TEXT = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"


def timestamp_text(raw: Column) -> Column:
    """``@timestamp`` as text, with numbers in plain digits (``1.5E12`` becomes ``1500000000000``)."""
    plain = F.regexp_replace(raw.try_cast("decimal(38,9)").cast("string"), r"\.?0+\z", "")
    return F.when(raw.rlike(_DOUBLE_TEXT), F.coalesce(plain, raw)).otherwise(raw)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``hits`` (array of parsed hits, null when invalid) and ``reason`` (null when valid).

    Each line is parsed once, as an array of arrays of hits, with the brackets it
    lacks put around it: text after a first value then makes the array malformed
    or longer than one, which a plain parse of the line would ignore. A field of
    an unexpected type is read as null without invalidating the rest of the hit.
    """
    text = F.btrim("line", F.lit(JSON_SPACE))
    single = text.startswith("{") & text.endswith("}")
    several = text.startswith("[") & text.endswith("]")
    wrapped = F.when(single, F.concat(F.lit("[["), text, F.lit("]]"))).when(several, F.concat(F.lit("["), text, F.lit("]")))
    # Exploding an array of one keeps later steps from parsing again wherever they use the result.
    once = F.explode(F.array(F.from_json(wrapped, T.ArrayType(T.ArrayType(HIT)), JSON_OPTIONS)))
    parsed = lines.withColumn("_parsed", once).withColumns({
        "_kind": F.when(single, "single").when(several, "several"),
        "_blank": F.coalesce(text == "", F.lit(True)),
    })
    hits = F.when(F.size("_parsed") == 1, F.col("_parsed")[0])
    hits = F.when((F.col("_kind") == "several") | (F.size(hits) == 1), hits)
    reason = (
        F.when(F.col("_blank"), "blank line")
        .when(F.col("line").rlike(r"^\s*[\[{]\s*u?'"), "python literal, not JSON")
        .when(F.col("_kind").isNull(), "not a JSON object or array, or truncated")
        .when(hits.isNull() | F.exists(hits, lambda h: h.isNull()), "malformed or truncated JSON, or more than one value")
        .when(F.exists(hits, lambda h: h["_source"].isNull()), "hit without an object _source")
    )
    return parsed.withColumn("reason", reason).withColumn("hits", F.when(F.col("reason").isNull(), hits)).drop(
        "_parsed", "_kind", "_blank"
    )


def unwrap_hits(lines: DataFrame) -> DataFrame:
    """One row per hit of every valid line: ``line_id, file_name, hit_pos, hit``."""
    classified = classify_lines(lines).where(F.col("reason").isNull())
    return classified.select("line_id", "file_name", F.posexplode("hits").alias("hit_pos", "hit"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold no valid hit: ``line_id, file_name, reason``."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason")


def read_search_export(lines: DataFrame) -> DataFrame:
    """Hits with their envelope fields and the document's identity fields.

    Columns: ``line_id, hit_pos, _index, _id, _score, host, log_name,
    event_id, record_number``; absent fields are null, repeated hits stay.
    """
    hits = unwrap_hits(lines)
    src = F.col("hit._source")
    return hits.select(
        "line_id",
        F.col("hit_pos").cast("int").alias("hit_pos"),
        F.col("hit._index").alias("_index"),
        F.col("hit._id").alias("_id"),
        F.col("hit._score").alias("_score"),
        F.coalesce(src["computer_name"], src["host"], src["beat"]["hostname"]).alias("host"),
        src["log_name"].alias("log_name"),
        text_to_number(src["event_id"]).alias("event_id"),
        src["record_number"].alias("record_number"),
    )


def hit_documents(lines: DataFrame) -> DataFrame:
    """The documents of all valid hits as delivered event rows (``WINLOG_EVENT`` shape).

    The hit's ``_id`` becomes ``doc_id`` and ``@timestamp`` (epoch
    milliseconds or ISO-8601 text with zone) becomes ``event_time``.
    """
    hits = unwrap_hits(lines)
    s = F.col("hit._source")

    def arr(c: Column) -> Column:
        return F.from_json(c, T.ArrayType(_S))

    return hits.select(
        F.col("hit._id").alias("doc_id"),
        parse_event_time(timestamp_text(s["@timestamp"])).alias("event_time"),
        s["@version"].alias("doc_version"),
        s["activity_id"].alias("activity_id"),
        s["beat"].alias("beat"),
        s["computer_name"].alias("computer_name"),
        s["event_data"].alias("event_data"),
        text_to_number(s["event_id"]).alias("event_id"),
        s["host"].alias("host"),
        arr(s["keywords"]).alias("keywords"),
        s["level"].alias("level"),
        s["log_name"].alias("log_name"),
        s["message"].alias("message"),
        s["opcode"].alias("opcode"),
        text_to_number(s["process_id"]).alias("process_id"),
        s["provider_guid"].alias("provider_guid"),
        s["record_number"].alias("record_number"),
        s["source_name"].alias("source_name"),
        arr(s["tags"]).alias("tags"),
        s["task"].alias("task"),
        text_to_number(s["thread_id"]).alias("thread_id"),
        s["type"].alias("type"),
        s["user"].alias("user"),
        s["user_data"].alias("user_data"),
        text_to_number(s["version"]).alias("version"),
    )


def read_export_files(spark, path: str) -> DataFrame:
    """Export files as lines, to start from raw files instead of a table of lines.

    ``line_id`` comes from the file's name and the line, so a line keeps it however
    often and with whatever other files it is read.
    """
    text = spark.read.text(path).select(F.col("value").alias("line"), F.input_file_name().alias("file_name"))
    return text.withColumn("line_id", F.xxhash64("file_name", "line"))
