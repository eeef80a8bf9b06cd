"""Event documents as a log shipper writes them: one JSON object per line, without envelope or document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecraft.sources.search_export import JSON_SPACE, hit_documents, invalid_lines

#: How a JSON list or object begins that was read where one value belongs.
_NESTED = r'^(\{\s*["}]|\[\s*(["\]{\[]|-?\d|true|false|null))'


def _single(value: Column) -> Column:
    """``value``, or null if it is the text of a JSON list or object."""
    return F.when(~(value.rlike(_NESTED) & F.try_parse_json(value).isNotNull()), value)


def _as_hits(lines: DataFrame) -> DataFrame:
    """Each line as a search hit around its document; lines that don't hold an object stay as they are."""
    text = F.btrim("line", F.lit(JSON_SPACE))
    is_object = text.startswith("{") & text.endswith("}")
    hit = F.concat(F.lit('{"_id":"'), F.lpad(F.col("line_id").cast("string"), 20, "0"), F.lit('","_source":'), text, F.lit("}"))
    return lines.withColumn("line", F.when(is_object, hit).when(~text.startswith("["), F.col("line")))


def shipped_documents(lines: DataFrame) -> DataFrame:
    """The documents in ``lines(line_id, file_name, line)``, in the columns of delivered events.

    ``doc_id`` is the padded line id, so of copies the one on the first line counts.
    A list or object where a single value belongs reads as null.
    """
    docs = hit_documents(_as_hits(lines))
    data = docs.schema["event_data"].dataType.names
    flat = {c: _single(F.col(c)) for c, kind in docs.dtypes if kind == "string" and c != "doc_id"}
    fields = F.struct(*[_single(F.col(f"event_data.{n}")).alias(n) for n in data])
    return docs.withColumns(flat | {"event_data": F.when(F.col("event_data").isNotNull(), fields)})


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, file_name, reason)`` of the lines that hold no document."""
    return invalid_lines(_as_hits(lines))
