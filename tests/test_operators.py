"""Correlation joins and column helpers against brute-force Python on small built rows."""

import datetime as dt
import random
import time

from pyspark.sql import functions as F

from helpers import plan_text
from tracecraft.functions.text import matches_all, matches_any, path_basename, text_to_number
from tracecraft.functions.time import bucket_start, parse_event_time
from tracecraft.operators import correlate

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 10, 12, 12, 0, tzinfo=UTC)


def _net_rows(n=600, seed=7):
    """Connections on a few address pairs; one pair is hot and holds about a third of the rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        pair = ("10.0.0.1", "10.0.0.9") if i % 3 == 0 else (f"10.0.1.{rnd.randint(0, 4)}", "10.0.0.9")
        if i % 50 == 0:
            pair = (None, "10.0.0.9")
        t = BASE + dt.timedelta(seconds=rnd.randint(0, 3600), microseconds=rnd.choice([0, 1, 999_999]))
        rows.append((f"u{i:04d}", t, *pair))
    # Exact band edges: a follower exactly two minutes later is outside, one microsecond less is inside.
    rows += [("edge-m", BASE, "10.9.9.9", "10.0.0.9"), ("edge-out", BASE + dt.timedelta(minutes=2), "10.9.9.9", "10.0.0.9"),
             ("edge-in", BASE + dt.timedelta(minutes=2, microseconds=-1), "10.9.9.9", "10.0.0.9"),
             ("edge-same", BASE, "10.9.9.9", "10.0.0.9")]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "event_uid string, ts timestamp, source_ip string, destination_ip string")


def _brute_pairs(first, then):
    w = dt.timedelta(minutes=2)
    return sorted(
        (m[0], e[0]) for m in first for e in then
        if m[2] is not None and m[2] == e[2] and m[3] == e[3] and m[1] < e[1] < m[1] + w
    )


def test_followed_by_equals_brute_force(spark):
    rows = _net_rows()
    first, then = rows[::2], rows[1::2] + rows[-3:]
    got = sorted((r["m_uid"], r["e_uid"]) for r in correlate.followed_by(_frame(spark, first), _frame(spark, then)).collect())
    assert got == _brute_pairs(first, then)
    assert ("edge-m", "edge-in") in got and ("edge-m", "edge-out") not in got


def test_has_follower_equals_brute_force(spark):
    rows = _net_rows()
    first, then = rows[::2], rows[1::2] + rows[-3:]
    got = sorted(r["event_uid"] for r in correlate.has_follower(_frame(spark, first), _frame(spark, then)).collect())
    assert got == sorted({m for m, _ in _brute_pairs(first, then)})


def test_has_follower_builds_no_pairs(spark):
    rows = _net_rows()
    plan = plan_text(correlate.has_follower(_frame(spark, rows), _frame(spark, rows)))
    assert "LeftSemi" in plan and "Inner" not in plan


def test_children_of_equals_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        t = BASE + dt.timedelta(minutes=rnd.randint(0, 90))
        rows.append((f"p{i:03d}", t, rnd.choice(["H1", "H2"]), f"g{rnd.randint(0, 40)}", f"g{rnd.randint(0, 40)}", "x.exe"))
    schema = "event_uid string, ts timestamp, host string, process_guid string, parent_process_guid string, image string"
    df = spark.createDataFrame(rows, schema)
    got = sorted((r["child_uid"], r["parent_uid"]) for r in correlate.children_of(df, df).collect())
    w = dt.timedelta(minutes=30)
    want = sorted(
        (c[0], p[0]) for c in rows for p in rows
        if c[2] == p[2] and c[4] == p[3] and p[1] <= c[1] <= p[1] + w
    )
    assert got == want


def _values(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col(F.col("v")).alias("r")).collect()]


def test_matches_any_and_all(spark):
    texts = ["cmd.exe /c dir", "powershell -enc AAA", None, "line one\nwmic process call create"]
    assert _values(spark, lambda c: matches_any(c, ["cmd\\.exe", "power"]), texts) == [True, True, None, False]
    assert _values(spark, lambda c: matches_any(c, []), texts) == [False, False, False, False]
    assert _values(spark, lambda c: matches_all(c, ["process", "call", "create"]), texts) == [False, False, None, True]
    assert _values(spark, lambda c: matches_all(c, ["one", "create"]), texts) == [False, False, None, False]
    # Fragments are literal text, regex characters included.
    assert _values(spark, lambda c: matches_all(c, ["cmd.exe", "/c"]), ["cmd.exe /c", "cmdxexe /c"]) == [True, False]


def test_matches_all_takes_time_by_the_length_of_a_line_and_not_its_square(spark):
    long = "x " * 200_000
    began = time.monotonic()
    texts = [long, f"{long}one\r\n{long}two", f"one\n{long}two one"]
    assert _values(spark, lambda c: matches_all(c, ["one", "two"]), texts) == [False, False, True]
    assert time.monotonic() - began < 30


def test_path_basename_and_numbers(spark):
    paths = ["C:\\Windows\\System32\\cmd.exe", "cmd.exe", "C:\\dir\\", None]
    assert _values(spark, path_basename, paths) == ["cmd.exe", "cmd.exe", "", None]
    nums = ["445", "+7", "-1", " 80", "80 ", "-", "", "9223372036854775808", "0x1F", None, "12\n"]
    assert _values(spark, text_to_number, nums) == [445, 7, -1, None, None, None, None, None, None, None, None]


def test_event_times_and_buckets(spark):
    raws = ["1760270700123", "2026-10-12T12:05:00Z", "2026-10-12T14:05:00.5+02:00", "2026-10-12 12:05:00", "soon", None]
    got = _values(spark, parse_event_time, raws)
    assert [None if t is None else t.astimezone(UTC) for t in got] == [
        dt.datetime(2025, 10, 12, 12, 5, 0, 123000, tzinfo=UTC),
        dt.datetime(2026, 10, 12, 12, 5, tzinfo=UTC),
        dt.datetime(2026, 10, 12, 12, 5, 0, 500000, tzinfo=UTC),
        None, None, None,
    ]
    times = [BASE + dt.timedelta(minutes=29, seconds=59, microseconds=999_999), BASE + dt.timedelta(minutes=30)]
    starts = _values(spark, lambda c: bucket_start(c, dt.timedelta(minutes=30)), times, "v timestamp")
    assert [s.astimezone(UTC) for s in starts] == [BASE, BASE + dt.timedelta(minutes=30)]


def test_field_compare(spark):
    from tracecraft.functions.text import field_compare

    ports = ["3389", "445", "junk", None]
    assert _values(spark, lambda c: field_compare(c, "=", 3389), ports) == [True, False, None, None]
    assert _values(spark, lambda c: field_compare(c, ">=", 1000), ports) == [True, False, None, None]
    assert _values(spark, lambda c: field_compare(c, "!=", "445"), ports) == [True, False, True, None]

    def both(c):
        return field_compare(c, ">", 400) & field_compare(c, "<", 500)

    assert _values(spark, both, ports) == [False, True, None, None]


def test_union_matches_keeps_duplicates(spark):
    from tracecraft.operators.detect import union_matches

    a = spark.createDataFrame([("e1", 1)], "event_uid string, n int")
    b = spark.createDataFrame([(1, "e1"), (2, "e2")], "n int, event_uid string")
    assert sorted(tuple(r) for r in union_matches(a, b).collect()) == [("e1", 1), ("e1", 1), ("e2", 2)]
