"""Events that hold addresses or file hashes known from other attacks.

An address and a range of addresses become texts of bits, so that an address lies in
a range exactly if its text begins with the range's. Each different address is joined by
its beginnings, of the few lengths that ranges have; no address is tried on each range.
"""

from __future__ import annotations

import ipaddress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecraft.operators.normalize import event_columns, timed_rows
from tracecraft.session import materialize

SHA1 = r"^[0-9a-f]{40}$"


def range_bits(text: str | None) -> str | None:
    """An address, or the fixed part of a range ``address/length``, as version and bits; ``None`` if it is neither."""
    address, slash, length = (text or "").strip().partition("/")
    try:
        parsed = ipaddress.ip_address(address)
    except ValueError:
        return None
    bits = f"{int(parsed):0{parsed.max_prefixlen}b}"
    if slash:
        if not (length.isascii() and length.isdigit() and int(length) <= len(bits)):
            return None
        bits = bits[: int(length)]
    return f"{parsed.version}:{bits}"


def _bits(address: Column) -> Column:
    @F.arrow_udf("string")
    def convert(texts: pa.Array) -> pa.Array:
        return pa.array([range_bits(t) for t in texts.to_pylist()], pa.string())

    return convert(address)


def _sha1s(hashes: Column) -> Column:
    """The values under SHA1 in a list ``NAME=VALUE,...``, in lower case."""
    parts = F.transform(F.split(F.lower(hashes), ","), lambda part: F.split(part, "=", 2))
    return F.transform(F.filter(parts, lambda p: F.trim(p[0]) == "sha1"), lambda p: F.trim(F.get(p, F.lit(1))))


def known_values(indicators: DataFrame, addresses: DataFrame) -> DataFrame:
    """``(value, indicator_id, valid_from, valid_until)``: which of ``addresses(value)`` and which hashes indicators name.

    Hashes come as ``sha1=`` and their digits. Indicators that can't be read name nothing.
    """
    rest = ("indicator_id", "valid_from", "valid_until")
    hashes = indicators.where("kind = 'sha1'").withColumn("value", F.lower(F.regexp_replace("value", r"^\s+|\s+$", "")))
    hashes = hashes.where(F.col("value").rlike(SHA1)).select(F.concat(F.lit("sha1="), "value").alias("value"), *rest)
    ranges = materialize(
        indicators.where("kind = 'address'").select(_bits(F.col("value")).alias("range"), *rest).where("range is not null"), "address-ranges"
    )
    # A range has at most as many lengths as an address has bits.
    lengths = [r[0] for r in ranges.select(F.length("range")).distinct().collect()]
    bits = addresses.where(~F.contains("value", F.lit("/"))).withColumn("_bits", _bits(F.col("value"))).where("_bits is not null")
    beginnings = F.array(*[F.when(F.length("_bits") >= n, F.substring("_bits", 1, n)) for n in lengths]).cast("array<string>")
    return bits.select("value", F.explode(beginnings).alias("range")).join(ranges, "range").select("value", *rest).unionByName(hashes)


def indicator_hits(raw: DataFrame, indicators: DataFrame) -> DataFrame:
    """``(indicator_id, event_uid, host, ts, field)``: delivered events that hold what an indicator names while it is valid.

    An indicator counts from ``valid_from`` until before ``valid_until``; without an end it
    always goes on. ``field`` is the first of ``SourceIp``, ``DestinationIp`` and ``Hashes``
    that is hit. Case and the spelling of addresses don't matter, and an IPv4 address is
    never one of IPv6. Events without a time are skipped.

    Documents are tested before they are deduplicated, so only the ids of events with a
    hit are compared with those of their other copies.
    """
    rows = event_columns(timed_rows(raw), "Hashes")
    addresses = rows.select(F.explode(F.array("source_ip", "destination_ip")).alias("value")).where("value is not null").distinct()
    known = materialize(known_values(indicators, addresses), "known-values")
    place = lambda order, field, value: F.struct(F.lit(order).alias("order"), F.lit(field).alias("field"), value.alias("value"))
    held = F.concat(
        F.array(place(0, "SourceIp", F.col("source_ip")), place(1, "DestinationIp", F.col("destination_ip"))),
        F.transform(F.coalesce(_sha1s(F.col("Hashes")), F.array().cast("array<string>")), lambda h: place(2, "Hashes", F.concat(F.lit("sha1="), h))),
    )
    found = rows.select("event_uid", "doc_id", "host", "ts", F.inline(held)).join(known, "value")
    valid = (F.col("valid_from") <= F.col("ts")) & (F.col("valid_until").isNull() | (F.col("ts") < F.col("valid_until")))
    found = materialize(found.where(valid).select("indicator_id", "event_uid", "doc_id", "host", "ts", "order", "field"), "indicator-hits")
    # An event is what its copy with the smallest id says.
    copies = rows.select("event_uid", "doc_id").join(found.select("event_uid").distinct(), "event_uid", "left_semi")
    decisive = copies.groupBy("event_uid").agg(F.min("doc_id").alias("doc_id"))
    first = F.min(F.struct("order", "field", "host", "ts")).alias("hit")
    return found.join(decisive, ["event_uid", "doc_id"]).groupBy("indicator_id", "event_uid").agg(first).select(
        "indicator_id", "event_uid", "hit.host", "hit.ts", "hit.field"
    )
