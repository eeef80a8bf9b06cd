"""Rule scenarios: each scenario's events and the alerts expected under both profiles.

Every scenario runs on its own host and address pair, so scenarios do not
interact. The base time is 12:05:00 UTC, except scenario 35 (23:59:00).
"""

import datetime as dt
from collections import Counter

import pytest

from helpers import normalized, plan_text, raw_events, ts
from tracecraft.operators.detect import detect, rule_candidates, rule_channels
from tracecraft.operators.normalize import timed_events
from tracecraft.rules import PROFILES, RULE_IDS, builtin_rule, builtin_rules
from tracecraft.schema import SECURITY, SYSMON, SYSTEM
from tracecraft.sources import events as events_source


def _path(name):
    if name is None or "\\" in name:
        return name
    return "C:\\Windows\\System32\\" + name


# (row, seconds, Image, ParentImage, CommandLine, literal hits, corrected hits)
PROCESS = [
    ("0.0", 0, "cmd.exe", "outlook.exe", "cmd /c dir", "R01", "R01"),
    ("1.0", 0, "cmd.exe", "explorer.exe", "cmd", "", ""),
    ("2.0", 0, "cmd.exe", None, "cmd", "", ""),
    ("3.0", 0, "CMD.EXE", "outlook.exe", "cmd", "R13", ""),
    ("4.0", 0, "dsregcmd.exe", "svchost.exe", "dsregcmd", "R01", "R01"),
    ("5.0", 0, "C:\\RECYCLER\\x.exe", "explorer.exe", "x", "R03", "R03"),
    ("6.0", 0, "C:\\System Volume Information\\x.exe", "explorer.exe", "x", "", ""),
    ("7.0", 0, "at.exe", "cmd.exe", "at 10:00 job", "R05", "R05"),
    ("8.0", 0, "netstat.exe", "cmd.exe", "netstat -a", "R05", "R05"),
    ("9.0", 0, "C:\\Program Files\\7-Zip\\7z.exe", "cmd.exe", "7z a out.zip docs", "R07", "R07"),
    ("10.0", 0, "schtasks.exe", "cmd.exe", "schtasks /run", "R08", "R08"),
    ("11.0", 0, "rundll32.exe", "svchost.exe", "rundll32 x.dll,Run", "R09", "R09"),
    ("12.0", 0, "powershell.exe", "winlogon.exe", "powershell", "R10 R17", "R10 R17"),
    ("13.0", 0, "cmd.exe", "services.exe", "cmd.exe /c job", "R01", "R01 R12"),
    ("14.0", 0, "C:\\services.exe\\cmd.exe", "explorer.exe", "cmd", "R12", ""),
    ("15.0", 0, "C:\\Tools\\run.com", "explorer.exe", "run", "R13", ""),
    ("16.0", 0, "C:\\Program.exe", "services.exe", "C:\\Program Files\\App\\svc.exe", "", "R13"),
    ("17.0", 0, "cmd.exe", "winlogon.exe", "cmd.exe sethc.exe 211", "R01 R17", "R01 R14 R17"),
    ("18.0", 0, "wsmprovhost.exe", "svchost.exe", "wsmprovhost", "R15", "R15"),
    ("19.0", 0, "whoami.exe", "cmd.exe", "whoami", "R18", "R18"),
    ("20.0", 0, "sc.exe", "cmd.exe", "sc query", "R18", "R18"),
    ("21.0", 0, "sc.exe", "cmd.exe", "sc start x", "", ""),
    ("22.0", 0, "C:\\net.exe\\sc.exe", "cmd.exe", "sc qc x", "R18 R18", "R18"),
    ("23.0", 0, "wmic.exe", "cmd.exe", "wmic /node:h2 process call create notepad", "R19", "R19"),
    ("24.0", 0, "wmic.exe", "cmd.exe", "wmic process call create notepad", "", ""),
    ("25.0", 0, "cmd.exe", "outlook.exe", "cmd", "R01", "R01"),
    ("25.1", 5, "reg.exe", "cmd.exe", "reg query HKLM", "", "R02"),
    ("26.0", 0, "cmd.exe", "outlook.exe", "cmd", "R01", "R01"),
    ("26.1", 5, "reg.exe", "sysmon.exe", "reg query HKLM", "R02", ""),
]

# (row, seconds, SourcePort, DestinationPort, literal, corrected)
NETWORK = [
    ("27.0", 0, "50000", "445", "R04", "R04"),
    ("28.0", 0, "50000", "3389", "", "R06"),
    ("29.0", 0, "3389", "3389", "R06", "R06"),
    ("30.0", 0, "50000", "5985", "R16", "R16"),
    ("31.0", 0, "50000", "5986", "R16", "R16"),
    ("32.0", 0, "-", "-", "", ""),
    ("33.0", 0, "50000", "135", "", "R11"),
    ("33.1", 30, "50001", "49152", "", ""),
    ("33.2", 60, "50002", "49153", "", ""),
    ("34.0", 0, "50000", "135", "", ""),
    ("34.1", 120, "50001", "49152", "", ""),
    ("35.0", 0, "50000", "135", "R11 R11", "R11"),
    ("35.1", 10, "50001", "49152", "", ""),
    ("35.2", 20, "50002", "49153", "", ""),
]

# (row, seconds, log_name, event_id, param1, param2, literal, corrected)
LOGS = [
    ("36.0", 0, SYSTEM, 104, None, None, "R20", "R20"),
    ("37.0", 0, SECURITY, 1102, None, None, "R20", "R20"),
    ("38.0", 0, SECURITY, 1100, None, None, "R20", "R20"),
    ("39.0", 0, "Application", 104, None, None, "", ""),
    ("40.0", 0, SYSTEM, 7036, "Windows Firewall", "stopped", "R21", "R21"),
    ("41.0", 0, SYSTEM, 7036, "Windows Defender", "running", "", ""),
]

# (row, seconds, package, LogonType, TargetUserName, TargetDomainName, literal, corrected)
LOGONS = [
    ("42.0", 0, "NTLM", "3", "admin", "{host}", "R22", "R22"),
    ("43.0", 0, "NTLM", "3", "admin", "CORP", "R22", ""),
    ("44.0", 0, "NTLM", "3", "ANONYMOUS LOGON", "{host}", "", ""),
    ("45.0", 0, "Negotiate", "10", "admin", "CORP", "", "R23"),
    ("46.0", 0, "Negotiate", "2", "admin", "CORP", "R23", ""),
]


def _base(n):
    return ts(23, 59) if n == 35 else ts(12, 5)


def scenario_rows():
    rows, expected = [], {"literal": Counter(), "corrected": Counter()}

    def common(row, secs):
        n, step = (int(x) for x in row.split("."))
        host = f"host-{n}"
        return n, {
            "doc_id": f"d-{row}",
            "event_time": _base(n) + dt.timedelta(seconds=secs),
            "computer_name": host,
            "host": host,
            "beat": {"hostname": host, "name": host, "version": "5.6.3"},
            "record_number": str(n * 10 + step),
            "level": "Information",
            "process_id": 1984,
            "type": "wineventlog",
        }, step

    def expect(n, lit, cor):
        for r in lit.split():
            expected["literal"][(n, r)] += 1
        for r in cor.split():
            expected["corrected"][(n, r)] += 1

    for row, secs, image, parent, cmd, lit, cor in PROCESS:
        n, doc, step = common(row, secs)
        doc.update(log_name=SYSMON, event_id=1)
        ed = {"Image": _path(image), "ParentImage": _path(parent), "CommandLine": cmd,
              "ProcessGuid": f"g-{n}-{step}", "ParentProcessId": "3000"}
        if row == "25.1":
            ed["ParentProcessGuid"] = "g-25-0"
        if row == "26.1":
            ed["ParentProcessId"] = "1984"
        doc["event_data"] = ed
        rows.append(doc)
        expect(n, lit, cor)
    for row, secs, sport, dport, lit, cor in NETWORK:
        n, doc, _ = common(row, secs)
        doc.update(log_name=SYSMON, event_id=3)
        doc["event_data"] = {"SourcePort": sport, "DestinationPort": dport,
                             "SourceIp": f"10.0.0.{n}", "DestinationIp": f"10.1.0.{n}"}
        rows.append(doc)
        expect(n, lit, cor)
    for row, secs, log, eid, p1, p2, lit, cor in LOGS:
        n, doc, _ = common(row, secs)
        doc.update(log_name=log, event_id=eid)
        doc["event_data"] = {"param1": p1, "param2": p2}
        rows.append(doc)
        expect(n, lit, cor)
    for row, secs, pkg, ltype, user, domain, lit, cor in LOGONS:
        n, doc, _ = common(row, secs)
        doc.update(log_name=SECURITY, event_id=4624)
        doc["event_data"] = {"AuthenticationPackageName": pkg, "LogonType": ltype, "TargetUserName": user,
                             "TargetDomainName": f"host-{n}" if domain == "{host}" else domain}
        rows.append(doc)
        expect(n, lit, cor)
    return rows, expected


@pytest.fixture(scope="module")
def scenario_events(spark):
    rows, expected = scenario_rows()
    return normalized(spark, rows).cache(), expected


@pytest.mark.parametrize("profile", PROFILES)
def test_scenarios_match_expected_hits(scenario_events, profile):
    events, expected = scenario_events
    alerts = detect(events, builtin_rules(profile), profile)
    got = Counter((int(r.host.split("-")[1]), r.rule_id) for r in alerts.select("host", "rule_id").collect())
    assert got == expected[profile]


def test_single_pass_equals_rule_by_rule(scenario_events):
    events, _ = scenario_events
    for profile in PROFILES:
        together = detect(events, builtin_rules(profile), profile)
        alone = None
        for rid in RULE_IDS:
            part = detect(events, [builtin_rule(rid, profile)], profile)
            alone = part if alone is None else alone.unionByName(part)
        cols = ["rule_id", "event_uid"]
        assert sorted(together.select(*cols).collect()) == sorted(alone.select(*cols).collect())


def test_tags_follow_profile(scenario_events):
    events, _ = scenario_events
    lit = detect(events, [builtin_rule("R19", "literal")], "literal").first()
    cor = detect(events, [builtin_rule("R19")]).first()
    assert lit.techniques == ["Windows Management Instrumentation   "]
    assert cor.techniques == ["Windows Management Instrumentation"]
    assert cor.tactics == ["Execution"]


def test_row_rules_read_events_once(scenario_events):
    events, _ = scenario_events
    row_rules = [r for r in builtin_rules() if r.is_row_rule]
    plan = plan_text(detect(events, row_rules))
    assert "Generate" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_alerts_need_only_candidate_events(spark, small_dir):
    """On stored documents, and on copies of one event that say different things."""
    raw = events_source.winlog_events(spark, small_dir)
    odd = [
        {"doc_id": doc, "event_time": ts(10, minute), "log_name": SYSMON, "event_id": 1, "record_number": "1", "host": "pc",
         "event_data": {"Image": f"C:\\{name}.exe", "ParentImage": "C:\\outlook.exe"}}
        for doc, minute, name in (("b", 1, "cmd"), ("a", 1, "notepad"), ("c", 2, "cmd"), ("d", 2, "notepad"), ("e", 3, "notepad"))
    ]
    raw = raw.unionByName(raw_events(spark, odd))
    for profile in PROFILES:
        rules = builtin_rules(profile)
        found, want = (
            sorted(map(str, detect(events, rules, profile).collect())) for events in (rule_candidates(raw, rules), timed_events(raw, rule_channels(rules)))
        )
        assert found == want
    uids = [r["doc_id"] for r in rule_candidates(raw_events(spark, odd), builtin_rules()).collect()]
    assert uids == ["c"]
