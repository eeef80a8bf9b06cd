"""Movement between hosts, program chains and behaviour models, against plain Python. Hosts and programs are made up."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pyref
from helpers import normalized, plan_text, ts
from tracecraft.operators import chains
from tracecraft.operators.behaviour import fit, host_days, judge_days
from tracecraft.operators.chains import program_chains, rare_chains
from tracecraft.operators.movement import movement_paths
from tracecraft.plans import detection, hunting
from tracecraft.schema import SYSMON
from tracecraft.session import materialize


def plain_paths(starts, moves):
    """Takes moves by time; those of one time see only hosts reached before it."""
    first = {}
    for host, at in starts:
        first[host] = min(at, first.get(host, at))
    reached = {host: (at, 0, None, None) for host, at in first.items()}
    by_time = defaultdict(set)
    for move in moves:
        by_time[move[3]].add(move)
    for at in sorted(by_time):
        usable = [m for m in by_time[at] if m[1] in reached and reached[m[1]][0] < at]
        for uid, source, target, _ in sorted(usable, reverse=True):
            if target not in reached or reached[target][0] > at or (reached[target][0] == at and reached[target][3] is not None):
                reached[target] = (at, reached[source][1] + 1, source, uid)
    return reached


def test_paths_equal_taking_moves_by_time(spark):
    for seed in range(4):
        dice = random.Random(seed)
        hosts = [f"h{i}" for i in range(25)]
        moves = [(f"m{i}", dice.choice(hosts), dice.choice(hosts), ts(1, 0, dice.randrange(60))) for i in range(120)]
        moves += [(f"c{i}", f"chain{i}", f"chain{i + 1}", ts(2, 0, i)) for i in range(12)] + moves[:5]
        starts = [("h0", ts(1, 0, 20)), ("h0", ts(1, 0, 5)), ("h1", ts(1, 0, 30)), ("alone", ts(0, 0)), ("chain0", ts(1, 0))]
        found = movement_paths(spark.createDataFrame(starts, "host string, ts timestamp"),
                               spark.createDataFrame(moves, "move_uid string, source string, target string, ts timestamp"))
        got = {r["host"]: (r["reached_at"].astimezone(dt.timezone.utc), r["steps"], r["from_host"], r["via_uid"]) for r in found.collect()}
        assert got == plain_paths(starts, moves)
    assert got["chain12"][1] == 12


def test_stored_events_give_paths(spark, small_dir):
    alerts = [r for r in detection.detect_backfill(spark, small_dir).collect()]
    events = {e["event_uid"]: e for e in pyref.events(small_dir)}
    short = lambda name: name.split(".")[0].lower()
    utc = lambda t: t.astimezone(dt.timezone.utc)
    starts = [(short(a["host"]), utc(a["ts"])) for a in alerts if a["rule_id"] in ("R12", "R17") and a["host"]]
    moves = set()
    for a in alerts:
        data = events[a["event_uid"]]["event_data"]
        if a["rule_id"] in ("R04", "R06", "R11", "R16") and data["SourceHostname"] and data["DestinationHostname"]:
            moves.add((a["event_uid"], short(data["SourceHostname"]), short(data["DestinationHostname"]), utc(a["ts"])))
    got = {r["host"]: (utc(r["reached_at"]), r["steps"], r["from_host"], r["via_uid"]) for r in hunting.lateral_movement_paths(spark, small_dir).collect()}
    assert got == plain_paths(starts, moves)


def plain_chains(rows):
    """``rows`` are ``(uid, host, ts, guid, parent guid, program)``; walks up from each start."""
    parent = {}
    for uid, host, at, _, up, _ in rows:
        known = [(-p[2].timestamp(), p[0]) for p in rows if up and p[1] == host and p[3] == up and p[2] <= at and p[0] != uid]
        parent[uid] = min(known)[1] if known else None
    program = {r[0]: r[5] for r in rows}
    links = Counter((program[up], program[uid]) for uid, up in parent.items() if up)
    total = Counter()
    for (a, _), n in links.items():
        total[a] += n
    found = {}
    for uid in program:
        seen = [uid]
        while (up := parent[seen[-1]]) and up not in seen:
            seen.append(up)
        chain = tuple(program[u] for u in reversed(seen))
        found[uid] = (chain, sum(-math.log2(links[pair] / total[pair[0]]) for pair in zip(chain, chain[1:])))
    return found


def test_chains_equal_walking_up(spark):
    dice = random.Random(7)
    specs = [(f"g{i}", f"g{dice.randrange(max(1, i - 6), i + 1)}" if i % 9 else None, i) for i in range(1, 90)]
    specs += [(f"d{i}", f"d{i - 1}", 100 + i) for i in range(1, 40)]  # deep
    specs += [("l1", "l3", 200), ("l2", "l1", 200), ("l3", "l2", 200), ("l4", "l2", 201), ("l5", "l4", 202), ("own", "own", 203)]  # loops
    specs += [("g5", "g2", 300), (None, "g5", 301), ("late", "g5", 299)]  # a GUID that is used again
    programs = ["cmd", "Explorer", "winword", "POWERSHELL", "reg"]
    raw = [{"doc_id": str(i), "event_time": ts(1, 0, s), "log_name": SYSMON, "event_id": 1, "record_number": str(i), "host": "pc",
            "event_data": {"Image": f"C:\\{dice.choice(programs)}.exe", "ProcessGuid": g, "ParentProcessGuid": up}} for i, (g, up, s) in enumerate(specs)]
    starts = normalized(spark, raw)
    rows = [(r["event_uid"], r["host"], r["ts"], r["process_guid"], r["parent_process_guid"], r["image"][3:].lower()) for r in starts.collect()]
    want = plain_chains(rows)
    got = {r["event_uid"]: (tuple(r["chain"]), r["surprise"]) for r in program_chains(starts).collect()}
    assert {u: c for u, (c, _) in got.items()} == {u: c for u, (c, _) in want.items()}
    assert all(math.isclose(got[u][1], s, abs_tol=1e-9) for u, (_, s) in want.items())
    counts = Counter(c for c, _ in want.values() if len(c) > 1)
    assert {tuple(r["chain"]): r["n_starts"] for r in rare_chains(starts).collect()} == counts


def test_only_starts_with_relatives_are_walked(spark, monkeypatch):
    written = []
    monkeypatch.setattr(chains, "materialize", lambda df, name: written.append((name, df.count(), plan_text(df))) or materialize(df, name))
    specs = [("a", None, "pc"), ("b", "a", "pc"), ("c", "b", "pc"), ("a", None, None), ("x", "a", None), (None, None, "pc"), ("d", "gone", "pc"), ("e", "", "pc")]
    starts = normalized(spark, [
        {"doc_id": str(i), "event_time": ts(1, 0, i), "log_name": SYSMON, "event_id": 1, "record_number": str(i), "host": host,
         "event_data": {"Image": f"C:\\{i}.exe", "ProcessGuid": guid, "ParentProcessGuid": up}} for i, (guid, up, host) in enumerate(specs)
    ])
    found = sorted("".join(name[0] for name in r["chain"]) for r in program_chains(starts).collect())
    assert found == ["0", "01", "012", "3", "4", "5", "6", "7"]
    assert {n for name, n, _ in written if name == "chain-ends"} == {3}
    # The parent's program comes with the parent, and isn't looked up again.
    assert [plan.count("Join type:") for name, _, plan in written if name == "program-links"] == [1]


def test_a_planted_chain_is_the_rarest(spark):
    usual = [("explorer", "outlook", "winword"), ("explorer", "chrome", "chrome"), ("services", "svchost", "taskhost")] * 30
    raw, number = [], 0
    for chain in [*usual, ("services", "winword", "cmd")]:
        for i, program in enumerate(chain):
            number += 1
            raw.append({"doc_id": str(number), "event_time": ts(1, 0, number), "log_name": SYSMON, "event_id": 1, "record_number": str(number),
                        "host": "pc", "event_data": {"Image": f"C:\\{program}.exe", "ProcessGuid": f"p{number}", "ParentProcessGuid": f"p{number - 1}" if i else None}})
    first = rare_chains(normalized(spark, raw)).orderBy("surprise", ascending=False).first()
    assert first["chain"][:2] == ["services.exe", "winword.exe"]


def made_up_days(dice, days):
    """Administrators repeat few techniques every day; attackers use many on one day."""
    routine = ["Windows Admin Shares", "Remote Desktop Protocol", "PowerShell", "Scheduled Task"]
    attack = routine + ["Query Registry", "Pass the Hash", "New Service", "Indicator Blocking", "Rundll32", "Masquerading", "Account Discovery"]
    rows = []
    for host in range(30):
        own = dice.sample(routine, 2)
        for day in days:
            for _ in range(dice.randint(1, 40)):
                rows.append((f"admin{host}.corp", ts(9, dice.randrange(60), day=day), ["Lateral Movement"], [dice.choice(own)]))
    for host in range(4):
        for technique in dice.sample(attack, 6):
            rows.append((f"VICTIM{host}", ts(3, dice.randrange(60), day=days[-1] - host % 2), ["Execution", technique], [technique + "  "]))
    return rows


def test_attackers_rank_above_administrators_on_later_days(spark):
    dice = random.Random(1)
    frame = lambda rows: spark.createDataFrame(rows, "host string, ts timestamp, tactics array<string>, techniques array<string>")
    odd = [(None, ts(1, 0), ["x"], ["y"]), ("pc", None, ["x"], ["y"]), ("pc", ts(1, 0), [], None)]
    past, later = frame(made_up_days(dice, range(1, 15)) + odd), frame(made_up_days(dice, range(15, 25)) + odd)
    judged = judge_days(host_days(later, past), fit(host_days(past))).collect()
    chance = lambda name: [r["adversary_chance"] for r in judged if r["host"].startswith(name)]
    assert len(chance("victim")) == 4 and min(chance("victim")) > max(chance("admin"))
    assert {r["verdict"] for r in judged if r["host"].startswith("victim")} == {"adversary"}
    assert sum(r["n_alerts"] for r in judged) == later.where("host is not null and ts is not null").count()


def test_without_past_alerts_nothing_is_known(spark):
    nothing = spark.createDataFrame([], "host string, ts timestamp, tactics array<string>, techniques array<string>")
    assert fit(host_days(nothing)).weights == {}
