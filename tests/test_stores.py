"""Stores under reruns, repeated merges and damaged files. Alerts and lines here are made up."""

import datetime as dt
import glob
import json
import shutil

import pytest

from helpers import ts
from tracecraft import schema as S
from tracecraft.plans.ingest import detect_lines, quarantine
from tracecraft.session import read_written

DAYS = [dt.date(2026, 10, d) for d in (12, 13, 14)]
COLUMNS = "rule_id string, event_uid string, host string, event_date date, log_name string"


def alerts(spark, *rows):
    return spark.createDataFrame([(r, u, h, DAYS[d], c) for r, u, h, d, c in rows], COLUMNS)


def held(store):
    return sorted((r["rule_id"], r["event_uid"], r["host"]) for r in store.collect())


FIRST = [("R1", "a", "h", 0, "Security"), ("R1", "b", "h", 0, "System"), ("R2", "c", "h", 1, "System"), ("R2", "d", "h", 2, "System")]


def test_lines_of_different_files_stay_apart_in_quarantine(spark, scratch):
    bad = spark.createDataFrame([(1, "a", "blank line"), (1, "b", "blank line")], "line_id long, file_name string, reason string")
    quarantine(bad, f"{scratch}/bad")
    assert quarantine(bad, f"{scratch}/bad").count() == 2


def test_shipped_lines_give_alerts_once(spark, scratch):
    doc = {
        "@timestamp": "2026-10-12T10:00:00.000Z", "log_name": S.SYSMON, "event_id": "1", "record_number": 7, "computer_name": ["A", "B"], "host": "pc",
        "event_data": {"Image": "C:\\Windows\\System32\\cmd.exe", "ParentImage": "C:\\x\\outlook.exe", "ProcessGuid": "{1A}", "ProcessId": 4},
    }
    late = doc | {"@timestamp": int(ts(11, 0).timestamp() * 1000), "computer_name": "PC2"}
    lines = [json.dumps(doc), "\t" + json.dumps(late) + "\r", json.dumps(doc), json.dumps(doc) * 2, json.dumps(doc)[:-5], " \t", "[]", json.dumps([doc]), None]
    df = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_id long, file_name string, line string")
    for _ in range(2):
        found = detect_lines(df, f"{scratch}/alerts", f"{scratch}/bad")
        assert sorted((r["host"], r["ts"].hour, r["record_number"]) for r in found.where("rule_id = 'R01'").collect()) == [("PC2", 11, "7"), ("pc", 10, "7")]
        assert sorted(r["line_id"] for r in read_written(spark, f"{scratch}/bad", "line_id long").collect()) == [3, 4, 5, 6, 7, 8]


class Stopped(Exception):
    """Stands for a job that is killed."""
