"""Column helpers and user-written rules on a few events that are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import normalized, plan_text, ts
from tracecraft import schema as S
from tracecraft.functions.text import field_matches
from tracecraft.functions.time import add_interval
from tracecraft.operators.detect import detect
from tracecraft.operators.normalize import timed_events
from tracecraft.operators.select import drop_fields
from tracecraft.rules import builtin_rule, custom_rule
from tracecraft.sources import events as src


def event(record, minute, line):
    return {
        "doc_id": f"d{record}", "event_time": ts(10, minute), "host": "PC", "log_name": S.SYSMON, "event_id": 1,
        "record_number": str(record), "event_data": {"CommandLine": line, "Image": "C:\\Windows\\System32\\cmd.exe"},
    }


def test_own_rules_run_beside_built_in_ones(spark):
    events = normalized(spark, [event(1, 0, "x -enc AAA"), event(2, 1, "whoami"), event(3, 2, "y")])
    row = custom_rule("U-1", ["Execution"], ["PowerShell"], predicate="command_line rlike '-enc '")
    several = custom_rule("U-2", ["Discovery"], [], transform=lambda e: e.join(e.groupBy("host").count().where("count > 2"), "host"))
    found = detect(events, [builtin_rule("R01"), row, several])
    assert sorted((r["rule_id"], r["record_number"], *r["tactics"]) for r in found.where("rule_id like 'U%'").collect()) == [
        ("U-1", "1", "Execution"), ("U-2", "1", "Discovery"), ("U-2", "2", "Discovery"), ("U-2", "3", "Discovery"),
    ]
    with pytest.raises(ValueError):
        custom_rule("U-3", [], [])


def test_fields_and_times(spark):
    df = spark.createDataFrame([("Abc", ts(10, 0), {"a": 1, "b": 2}), (None, None, None)], "t string, at timestamp, s struct<a: int, b: int>")
    assert drop_fields(df, "t", "s.a").schema.simpleString() == "struct<at:timestamp,s:struct<b:int>>"
    got = df.select(field_matches("t", "b"), field_matches("t", "B"), field_matches("t", "B", negate=True),
                    F.unix_micros(add_interval("at", dt.timedelta(seconds=90.5))) - F.unix_micros("at")).collect()
    assert [tuple(r) for r in got] == [(True, False, True, 90_500_000), (None, None, None, None)]


def test_only_the_named_columns_are_read(spark, small_dir):
    plan = plan_text(timed_events(src.winlog_events(spark, small_dir), columns=("ts", "host")))
    assert "CommandLine" not in plan and "ReadSchema" in plan
