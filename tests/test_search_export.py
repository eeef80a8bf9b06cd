"""Search-export lines: unwrapping, time parsing and ingest, against a plain-Python reading.

The Python reading uses the standard ``json`` module (NaN and other
non-standard constants rejected) and follows the definitions of the results
directly, one line at a time.
"""

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import scale_dir
from oracle import rows_of_spark
from tracecraft.functions.time import display_time, parse_event_time
from tracecraft.plans import ingest
from tracecraft.sources import search_export as export

UTC = dt.timezone.utc
SCALES = ("sf0.001", "sf0.01", "odd")


def _reject(name):
    raise ValueError(name)


def py_hits(line):
    """Hits of a line, or None when the line is invalid."""
    if line is None or not line.strip():
        return None
    try:
        value = json.loads(line, parse_constant=_reject)
    except ValueError:
        return None
    hits = [value] if isinstance(value, dict) else value if isinstance(value, list) else None
    if hits is None or not all(isinstance(h, dict) and isinstance(h.get("_source"), dict) for h in hits):
        return None
    return hits


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return format(v, "f").rstrip("0").rstrip(".") if v == v else None
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def number(v):
    t = text(v)
    if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
        return int(t)
    return None


def py_time(raw):
    if raw is None:
        return None
    if re.fullmatch(r"[0-9]+", raw):
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=int(raw))
    try:
        t = dt.datetime.fromisoformat(raw)
    except ValueError:
        return None
    return t.astimezone(UTC) if t.tzinfo is not None else None


def expected_hits(lines):
    for line_id, line in lines:
        for pos, h in enumerate(py_hits(line) or []):
            yield line_id, pos, h


def expected_read(lines):
    out = Counter()
    for line_id, pos, h in expected_hits(lines):
        s = h["_source"]
        beat = s.get("beat") if isinstance(s.get("beat"), dict) else {}
        host = next((text(v) for v in (s.get("computer_name"), s.get("host"), beat.get("hostname")) if v is not None), None)
        score = h.get("_score")
        out[(
            line_id, pos, text(h.get("_index")), text(h.get("_id")),
            float(score) if isinstance(score, (int, float)) and not isinstance(score, bool) else None,
            host, text(s.get("log_name")), number(s.get("event_id")), text(s.get("record_number")),
        )] += 1
    return out


def expected_times(lines):
    out = Counter()
    for line_id, pos, h in expected_hits(lines):
        raw = text(h["_source"].get("@timestamp"))
        t = py_time(raw)
        shown = None if t is None else t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"
        out[(line_id, pos, raw, None if t is None else t.isoformat(), shown)] += 1
    return out


# Made-up export lines covering each way a line can be valid or not.
ODD_LINES = [
    (1, '{"_index":"i","_id":"a","_score":1.5,"_source":{"computer_name":"H1","log_name":"L","event_id":4624,"record_number":"7","@timestamp":1760270700123}}'),
    (2, '[{"_id":"b","_source":{"host":"H2","event_id":"1","@timestamp":"2026-10-12T12:05:00.5Z"}},{"_id":"c","_source":{"beat":{"hostname":"H3"}}}]'),
    (3, '{"_id":"d","_score":"high","_source":{"event_data":"not an object","log_name":"L","record_number":12}}'),
    (4, '{"_id":"e","_source":{"beat":5,"user":"bob","@timestamp":1.5e12}}'),
    (5, '{"_id":"f","_source":{}} {"_id":"g","_source":{}}'),
    (6, '{"_id":"f","_source":{}}, {"_id":"g","_source":{}}'),
    (7, '[{"_id":"h","_source":{}}] junk]'),
    (8, "{u'_index': u'i', u'_id': u'x', u'_source': {}}"),
    (9, '{"_id":"m","_score":NaN,"_source":{}}'),
    (10, '{"_index":"i","_id":"trunc","_source":{"log_name":"Sec'),
    (11, "   "),
    (12, ""),
    (13, "[]"),
    (14, '[{"_id":"n","_source":{}}, 5]'),
    (15, '{"_id":"o","_source":null}'),
    (16, '{"_id":"p"}'),
    (17, '"just text"'),
    (18, '{"_id":"q","_source":{"@timestamp":"not-a-time","event_id":"-"}}'),
    (19, '{"_id":"r","_source":{"@timestamp":"2026-10-12 12:05:00"}}'),
    (20, '{"_id":"s","_source":{"@timestamp":"2026-10-12T14:05:00+02:00","computer_name":null,"host":"H4"}}'),
    (21, '[{"_id":"t","_source":{"record_number":"1"}},{"_id":"t","_source":{"record_number":"1"}}]'),
]


def lines_frame(spark, lines):
    rows = [(i, "made-up.json", dt.datetime(2026, 10, 31, tzinfo=UTC), line) for i, line in lines]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, exported_at timestamp, line string")


def table_lines(data_root, scale):
    t = pq.read_table(os.path.join(scale_dir(data_root, scale), "hit_export.parquet"), columns=["line_id", "line"])
    return list(zip(t.column("line_id").to_pylist(), t.column("line").to_pylist()))


def test_odd_lines_unwrap_like_python(spark):
    got = rows_of_spark(export.read_search_export(lines_frame(spark, ODD_LINES)))
    assert got == expected_read(ODD_LINES)


def times_of(df):
    return Counter(
        (r["line_id"], r["hit_pos"], r["raw"], None if r["ts"] is None else r["ts"].astimezone(UTC).isoformat(), r["display"])
        for r in df.collect()
    )


def test_odd_lines_times_like_python(spark):
    hits = export.unwrap_hits(lines_frame(spark, ODD_LINES))
    raw = export.timestamp_text(F.col("hit._source.@timestamp"))
    df = hits.select(
        "line_id", F.col("hit_pos").cast("int").alias("hit_pos"), raw.alias("raw"),
        parse_event_time(raw).alias("ts"), display_time(parse_event_time(raw)).alias("display"),
    )
    assert times_of(df) == expected_times(ODD_LINES)


def test_invalid_lines_get_a_reason(spark):
    bad = export.invalid_lines(lines_frame(spark, ODD_LINES))
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    want = {i for i, line in ODD_LINES if py_hits(line) is None}
    assert set(reasons) == want
    assert reasons[8] == "python literal, not JSON"
    assert reasons[11] == reasons[12] == "blank line"
    assert all(reasons.values())


@pytest.mark.parametrize("scale", SCALES)
def test_read_search_export_matches_python(spark, data_root, scale):
    got = rows_of_spark(ingest.read_search_export(spark, scale_dir(data_root, scale)))
    assert got == expected_read(table_lines(data_root, scale))


@pytest.mark.parametrize("scale", SCALES)
def test_parse_event_time_matches_python(spark, data_root, scale):
    df = ingest.parse_event_time(spark, scale_dir(data_root, scale))
    assert times_of(df) == expected_times(table_lines(data_root, scale))


def test_ingest_quarantines_and_is_idempotent(spark, scratch):
    lines = lines_frame(spark, ODD_LINES)
    events, quarantine = f"{scratch}/events", f"{scratch}/quarantine"
    first = sorted(map(tuple, ingest.ingest_lines(lines, events, quarantine).select(*ingest.INGESTED_COLUMNS).collect()))
    again = sorted(map(tuple, ingest.ingest_lines(lines, events, quarantine).select(*ingest.INGESTED_COLUMNS).collect()))
    assert first == again
    uids = [r[0] for r in first]
    assert len(uids) == len(set(uids))
    # Line 21 holds the same hit twice: one event.
    assert sum(1 for r in first if r[1] == "t") == 1
    bad = ingest.quarantine_table(spark, quarantine)
    assert bad.count() == sum(1 for _, line in ODD_LINES if py_hits(line) is None)
    assert bad.where("reason is null or file_name is null").count() == 0


def test_ingested_times_and_ports(spark, scratch):
    store = ingest.ingest_lines(lines_frame(spark, ODD_LINES), f"{scratch}/e", f"{scratch}/q")
    by_doc = {r["doc_id"]: r for r in store.collect()}
    assert by_doc["a"]["ts"].astimezone(UTC) == dt.datetime(2025, 10, 12, 12, 5, 0, 123000, tzinfo=UTC)
    assert by_doc["e"]["ts"].astimezone(UTC) == dt.datetime(2017, 7, 14, 2, 40, tzinfo=UTC)
    assert by_doc["s"]["ts"].astimezone(UTC) == dt.datetime(2026, 10, 12, 12, 5, tzinfo=UTC)
    # Hits q and r carry no host, record number or time: one identity, the smaller doc_id stays.
    assert by_doc["q"]["ts"] is None and "r" not in by_doc
    assert by_doc["b"]["host"] == "H2" and by_doc["c"]["host"] == "H3"
