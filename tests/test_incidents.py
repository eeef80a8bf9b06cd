"""Process trees, incidents, edited rules and series of programs, on small tables and against plain Python."""

import random

from pyspark.sql import functions as F

from helpers import normalized, ts
from tracecraft import schema as S
from tracecraft.operators.correlate import THIRTY_MINUTES, root_starts, varied_series
from tracecraft.operators.latency import exact_percentiles
from tracecraft.operators.normalize import normalize_events
from tracecraft.plans.triage import incidents


def start(number, guid, parent=None, minute=0, image="a.exe", host="H"):
    return {"doc_id": f"d{number:03}", "event_time": ts(9, minute), "computer_name": host, "log_name": S.SYSMON, "event_id": 1,
            "record_number": str(number), "event_data": {"Image": image, "ProcessGuid": guid, "ParentProcessGuid": parent}}


def test_roots_of_deep_trees_and_loops(spark):
    chain = [(f"c{i:03}", f"c{i - 1:03}") for i in range(1, 71)]
    loop = [("l1", "l2"), ("l2", "l3"), ("l3", "l1"), ("tail0", "tail1"), ("tail1", "l2")]
    found = dict(root_starts(spark.createDataFrame(chain + loop, "event_uid string, start_uid string")).collect())
    assert found == {child: "c000" for child, _ in chain} | {child: "l1" for child, _ in loop}


def test_roots_of_no_links(spark):
    assert root_starts(spark.createDataFrame([], "event_uid string, start_uid string")).collect() == []


def test_incidents_follow_the_latest_start_of_a_process(spark):
    connection = {"doc_id": "n1", "event_time": ts(9, 30), "computer_name": "H", "log_name": S.SYSMON, "event_id": 3,
                  "record_number": "90", "event_data": {"ProcessGuid": "leaf"}}
    stray = connection | {"doc_id": "n2", "record_number": "91", "event_data": {"ProcessGuid": "unknown"}}
    rows = [start(1, "root", image="old.exe"), start(2, "root", minute=5, image="root.exe"), start(3, "mid", "root", 10),
            start(4, "leaf", "mid", 20), start(5, "root", minute=40, image="late.exe"), start(6, "self", "self", 3),
            start(7, "leaf", "mid", 20, host="other"), connection, stray]
    events = normalized(spark, rows)
    uid = dict(events.select("doc_id", "event_uid").collect())
    fired = [("A", "n1", ["x", "y"]), ("A", "n2", ["x"]), ("A", "d003", ["x"]), ("B", "d003", ["z"]), ("A", "d006", ["x"])]
    alerts = spark.createDataFrame([(r, uid[d], t) for r, d, t in fired], "rule_id string, event_uid string, tactics array<string>")
    alerts = alerts.join(events.select("event_uid", "ts"), "event_uid")
    found = {r["root_uid"]: r for r in incidents(events, alerts).collect()}
    assert set(found) == {uid["d002"], uid["d006"]}
    root = found[uid["d002"]]
    assert (root["host"], root["root_image"], root["n_alerts"], root["n_processes"], root["n_rules"], root["n_tactics"]) == (
        "H", "root.exe", 3, 2, 2, 3)


def test_series_of_programs_across_time_buckets(spark):
    draw = random.Random(3)
    programs = ("a.exe", "b.exe", "c.exe", "d.exe")
    rows = [start(i, f"g{i}", minute=draw.randrange(60), image=draw.choice(programs), host=draw.choice("HHHHK"))
            | {"event_time": ts(draw.randrange(8), draw.randrange(12) * 5)} for i in range(120)]
    events = normalized(spark, rows)
    found = {r["doc_id"] for r in varied_series(events, F.col("image"), programs[:3], 3, THIRTY_MINUTES).collect()}
    counted = [r for r in rows if r["event_data"]["Image"] in programs[:3]]
    want = {
        a["doc_id"] for a in counted
        if len({b["event_data"]["Image"] for b in counted if b["computer_name"] == a["computer_name"]
                and a["event_time"] - THIRTY_MINUTES <= b["event_time"] <= a["event_time"]}) == 3
    }
    assert want and found == want


def test_percentiles_are_values_of_the_group(spark):
    draw = random.Random(4)
    groups = {g: [draw.randrange(-10**9, 10**9) // 10**7 * 10**7 for _ in range(n)] for g, n in (("a", 1), ("b", 20), ("c", 333))}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, value long")
    found = {(r["g"], r["percent"]): r["value"] for r in exact_percentiles(rows, ["g"], (50, 95)).collect()}
    assert found == {(g, p): sorted(v)[-(-p * len(v) // 100) - 1] for g, v in groups.items() for p in (50, 95)}


def rule(name, version, pattern, enabled=True):
    row = dict.fromkeys(S.USER_RULE.names)
    return row | {"rule_id": name, "version": version, "log_name": S.SYSMON, "event_ids": [1], "field": "Image", "pattern": pattern,
                  "negate": False, "tactics": ["t"], "techniques": [], "enabled": enabled}
