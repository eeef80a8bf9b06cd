"""Jobs without reference SQL, checked against brute-force Python or exact round trips."""

import json
import os
import re
from collections import Counter

import pytest

import pyref
from helpers import scale_dir
from helpers import normalized, ts
from tracecraft.operators import correlate
from tracecraft.plans import dashboard, detection
from tracecraft.schema import SYSMON

SCALES = ("sf0.01", "odd")


def _dir(data_root, scale):
    return scale_dir(data_root, scale)


def expected_user_rule_hits(data_dir):
    latest = {}
    for r in pyref.rows(data_dir, "user_rules"):
        if r["rule_id"] not in latest or r["version"] > latest[r["rule_id"]]["version"]:
            latest[r["rule_id"]] = r
    runnable = []
    for r in latest.values():
        try:
            ok = r["enabled"] and r["pattern"] is not None and re.compile(r["pattern"]) is not None
        except re.error:
            ok = False
        if ok:
            runnable.append(r)
    out = Counter()
    for ev in pyref.events(data_dir):
        if ev["ts"] is None:  # an event without a time never matches
            continue
        for r in runnable:
            if ev["log_name"] != r["log_name"] or ev["event_id"] not in (r["event_ids"] or []):
                continue
            value = ev["event_data"].get(r["field"])
            if value is None:
                continue
            if (re.search(r["pattern"], value) is not None) != bool(r["negate"]):
                out[(r["rule_id"], ev["event_uid"], r["version"], ev["host"],
                     ev["ts"].isoformat(),
                     tuple(pyref.distinct_in_order(r["tactics"])), tuple(pyref.distinct_in_order(r["techniques"])))] += 1
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_custom_rule_detect_matches_python(spark, data_root, scale):
    df = detection.custom_rule_detect(spark, _dir(data_root, scale))
    got = Counter(
        (r["rule_id"], r["event_uid"], r["rule_version"], r["host"],
         r["ts"].astimezone(pyref.UTC).isoformat(), tuple(r["tactics"]), tuple(r["techniques"]))
        for r in df.collect()
    )
    want = expected_user_rule_hits(_dir(data_root, scale))
    assert got == want
    assert len(got) > 0


def test_skipped_user_rules_have_reasons(spark, data_root):
    from tracecraft.operators.custom import skipped_rules
    from tracecraft.sources.events import user_rules

    skipped = {r["rule_id"]: r["reason"] for r in skipped_rules(user_rules(spark, _dir(data_root, "sf0.01"))).collect()}
    assert skipped["U-0113"] == "pattern is not a valid regex"
    assert skipped["U-0115"] == "pattern is null"
    assert skipped["U-0104"] == "disabled"
    assert skipped["U-0105"] == "disabled"
    assert "U-0101" not in skipped


def _without_nulls(v):
    if isinstance(v, dict):
        return {k: _without_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_without_nulls(x) for x in v]
    return v


@pytest.mark.parametrize("scale", SCALES)
def test_bulk_export_round_trips(spark, data_root, scale):
    lines = [r["line"] for r in dashboard.bulk_export_ndjson(spark, _dir(data_root, scale)).collect()]
    actions = [ln for ln in lines if ln == '{"index":{}}']
    docs = Counter(json.dumps(json.loads(ln), sort_keys=True) for ln in lines if ln != '{"index":{}}')
    stored = pyref.rows(_dir(data_root, scale), "alert_index")
    want = Counter()
    for r in stored:
        doc = {k: v for k, v in r.items() if k != "doc_id"}
        if doc["event_time"] is not None:
            doc["event_time"] = pyref.millis(doc["event_time"])
        want[json.dumps(_without_nulls(doc), sort_keys=True)] += 1
    assert len(actions) == len(stored) == sum(docs.values())
    assert docs == want


def expected_ancestry(events, starts, max_depth=10):
    nodes = [e for e in events if e["ts"] is not None and e["log_name"] == SYSMON and e["event_id"] == 1]
    by_guid = {}
    for n in nodes:
        g = n["event_data"].get("ProcessGuid")
        if g is not None:
            by_guid.setdefault((n["host"], g), []).append(n)
    uid = {n["event_uid"]: n for n in nodes}

    def parent(c):
        g = c["event_data"].get("ParentProcessGuid")
        cands = [p for p in by_guid.get((c["host"], g), []) if p["ts"] <= c["ts"]] if g is not None else []
        if not cands:
            return None
        latest = max(p["ts"] for p in cands)
        return min((p for p in cands if p["ts"] == latest), key=lambda p: p["event_uid"])

    out = Counter()
    for s in starts:
        seen, node = {s}, uid[s]
        for depth in range(1, max_depth + 1):
            node = parent(node)
            if node is None or node["event_uid"] in seen:
                break
            seen.add(node["event_uid"])
            out[(s, depth, node["event_uid"], node["event_data"].get("Image"))] += 1
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_process_ancestry_matches_python(spark, data_root, scale):
    d = _dir(data_root, scale)
    starts = [r["event_uid"] for r in detection.rule_cmd_spawn(spark, d).where("profile = 'corrected'").collect()]
    got = Counter(tuple(r) for r in detection.process_ancestry(spark, d).select("start_uid", "depth", "ancestor_uid", "ancestor_image").collect())
    assert got == expected_ancestry(pyref.events(d), starts)


def _proc(row, guid, parent_guid, sec, image="x.exe"):
    return {"doc_id": f"d{row}", "event_time": ts(12, 0, sec), "computer_name": "H", "log_name": SYSMON, "event_id": 1,
            "record_number": str(row), "event_data": {"ProcessGuid": guid, "ParentProcessGuid": parent_guid, "Image": image}}


def test_ancestry_picks_latest_parent_and_stops_on_cycles(spark):
    rows = [
        _proc(1, "A", "B", 50, "cmd.exe"),
        _proc(2, "B", "C", 40, "old-b.exe"),
        _proc(3, "B", "C", 45, "new-b.exe"),   # the later of two B's is the parent
        _proc(4, "B", "C", 55, "late-b.exe"),  # after the child: not a parent
        _proc(5, "C", "A", 30, "c.exe"),       # its parent guid loops back to A
        _proc(6, "A", "Z", 10, "first-a.exe"),
    ]
    events = normalized(spark, rows)
    starts = events.where("record_number = '1'").select(events["event_uid"].alias("start_uid"))
    got = sorted((r["depth"], r["ancestor_image"]) for r in correlate.ancestry(events, starts, 10).collect())
    assert got == [(1, "new-b.exe"), (2, "c.exe"), (3, "first-a.exe")]


@pytest.mark.parametrize("scale", ("sf0.01",))
def test_distinct_hosts_estimate_within_five_percent(spark, data_root, scale):
    from pyspark.sql import functions as F

    d = _dir(data_root, scale)
    exact = {
        (r["rule_id"], r["event_date"]): r["n"]
        for r in detection.detect_backfill(spark, d).groupBy("rule_id", "event_date").agg(F.count_distinct("host").alias("n")).collect()
    }
    approx = {(r["rule_id"], r["event_date"]): r["n_hosts_approx"] for r in detection.distinct_hosts_per_rule_approx(spark, d).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_user_rules_with_nothing_runnable(spark):
    import datetime as dt

    from helpers import raw_events
    from tracecraft.operators.custom import detect_user_rules, rule_events, rule_fields, runnable_rules
    from tracecraft.schema import USER_RULE

    when = dt.datetime(2026, 10, 12, tzinfo=pyref.UTC)
    rules = spark.createDataFrame(
        [("U-1", 1, "off", SYSMON, [1], "Image", "x", False, ["Execution"], ["T"], 30, False, None, when),
         ("U-2", 1, "bad", SYSMON, [1], "Image", "(", False, ["Execution"], ["T"], 30, True, None, when)],
        USER_RULE,
    )
    raw = raw_events(spark, [{"doc_id": "d1", "event_time": when, "computer_name": "H", "log_name": SYSMON,
                              "event_id": 1, "record_number": "1", "event_data": {"Image": "x.exe"}}])
    runnable = runnable_rules(rules)
    assert rule_fields(runnable) == []
    assert detect_user_rules(rule_events(raw, runnable, rule_fields(runnable)), rules).count() == 0
