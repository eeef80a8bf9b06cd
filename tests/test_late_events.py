"""A store repaired with late events equals detection over all events. The small events are made up."""

import pytest

from helpers import plan_text, raw_events, ts
from tracecraft.operators import repair
from tracecraft.operators.detect import rule_candidates
from tracecraft.operators.repair import judge_again
from tracecraft.plans import detection
from tracecraft.plans.detection import backfill_alerts
from tracecraft.rules import builtin_rules, custom_rule
from tracecraft.schema import SYSMON
from tracecraft.session import materialize
from tracecraft.sources import events as src

SHELL = {"Image": "C:\\Windows\\System32\\cmd.exe", "ParentImage": "C:\\x\\winword.exe", "ProcessGuid": "{1}"}
REG = {"Image": "C:\\Windows\\System32\\reg.exe", "ParentImage": "C:\\Windows\\System32\\cmd.exe", "ParentProcessGuid": "{1}"}
CALL = {"SourceIp": "10.0.0.1", "DestinationIp": "10.0.0.2", "SourcePort": "50000", "DestinationPort": "135"}


def doc(name, data, at, event_id=1, record=None):
    return {"doc_id": name, "event_time": at, "host": "pc", "log_name": SYSMON, "event_id": event_id, "record_number": record or name, "event_data": data}


def alerts_of(raw):
    return backfill_alerts(rule_candidates(raw, builtin_rules()))


def rows(df):
    return sorted((r["rule_id"], r["event_uid"], r["host"], r["ts"], tuple(r["tactics"]), r["event_date"]) for r in df.collect())


def test_stored_events_end_as_if_all_had_come_in_time(spark, small_dir):
    gained = detection.late_event_repair(spark, small_dir)
    raw, late = src.winlog_events(spark, small_dir), src.recovered_events(spark, small_dir)
    before = {r[:2] for r in rows(alerts_of(raw))}
    want = [r for r in rows(alerts_of(raw.unionByName(late))) if r[:2] not in before]
    assert rows(gained) == want and want


def test_only_touched_events_are_judged_again(spark):
    raw = raw_events(spark, [doc(f"s{n}", SHELL | {"ProcessGuid": f"{{{n}}}"}, ts(10, n)) for n in range(20)])
    late = raw_events(spark, [doc("late", REG | {"ParentProcessGuid": "{7}"}, ts(10, 8))])
    events, alerts = judge_again(raw, late, builtin_rules())
    assert events.count() == 1 and "R02" in {r["rule_id"] for r in alerts.collect()}


def test_stored_documents_are_read_three_times(spark, scratch, monkeypatch):
    raw_events(spark, [doc("b-reg", REG, ts(10, 5)), doc("b-call", CALL, ts(11, 59, 59), 3)]).write.parquet(f"{scratch}/stored")
    plans = []
    monkeypatch.setattr(repair, "materialize", lambda df, name: plans.append(plan_text(df)) or materialize(df, name))
    late = raw_events(spark, [doc("c-shell", SHELL, ts(10, 0)), doc("c-next", CALL | {"DestinationPort": "50001"}, ts(12, 0, 1), 3)])
    events, _ = judge_again(src.read_events(spark, f"{scratch}/stored"), late, builtin_rules())
    # For copies of late events, for the keys of partners and for the events to judge.
    assert sum(plan.count(f"{scratch}/stored]") for plan in plans) == 3
    assert "Join" not in plan_text(events)
    assert sorted(r["late_event"] for r in events.collect()) == [False, False, True, True]


def test_rules_without_known_partners_are_refused(spark):
    mine = custom_rule("U", [], [], transform=lambda events: events)
    with pytest.raises(ValueError):
        judge_again(raw_events(spark, []), raw_events(spark, []), [mine])
