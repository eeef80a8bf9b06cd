"""Known addresses and hashes, orders of alerts, and hosts by range of days, against plain Python. All rows are made up."""

import datetime as dt
import ipaddress
import itertools
import random

import pytest

import pyref
from helpers import raw_events, ts
from tracecraft.operators.host_counts import daily_hosts, hosts_between, hosts_in_all_ranges
from tracecraft.operators.indicators import indicator_hits, range_bits
from tracecraft.operators.sequences import frequent_sequences
from tracecraft.plans import hunting
from tracecraft.schema import INDICATOR, SYSMON



def event(n, source=None, target=None, hashes=None, at=ts(10, 0), **more):
    data = {"SourceIp": source, "DestinationIp": target, "Hashes": hashes}
    return {"doc_id": f"d{n}", "event_time": at, "host": f"h{n}", "log_name": SYSMON, "event_id": 3, "record_number": str(n), "event_data": data} | more


def signs(spark, *rows):
    return spark.createDataFrame([(i, kind, value, "feed", start, end) for i, kind, value, start, end in rows], INDICATOR)


def test_ranges_hold_addresses_by_value():
    assert range_bits("2001:db8::5") == range_bits(" 2001:DB8:0:0:0:0:0:5 ")
    assert range_bits("10.1.2.3").startswith(range_bits("10.1.255.255/16"))
    assert not range_bits("::ffff:10.1.2.3").startswith(range_bits("10.0.0.0/8"))
    assert range_bits("1.2.3.4").startswith(range_bits("0.0.0.0/0"))
    for text in (None, "", "1.2.3", "1.2.3.4/33", "1.2.3.4/", "1.2.3.4/-1", "1.2.3.4/255.0.0.0", "host"):
        assert range_bits(text) is None


def test_indicators_hit_while_valid(spark):
    sha = "AB" * 20
    raw = raw_events(spark, [
        event(1, "10.0.0.1", "10.0.0.2", f"MD5=00,SHA1={sha}"), event(2, "2001:DB8:0::5", None), event(3, None, "10.0.0.1"),
        event(4, "10.0.0.1", at=None), event(5, "junk", "", f"SHA256={sha}"), event(6, hashes="SHA1=,sha1"),
        # Two copies of one event: the one with the smaller id counts, and names another address.
        event(7, "10.9.9.9", doc_id="d7b"), event(7, "192.0.2.1", doc_id="d7a"), event(3, None, "10.0.0.1"),
    ])
    known = signs(
        spark, (1, "address", "10.0.0.77/24", ts(9, 0), None), (2, "sha1", f" {sha.lower()} ", ts(10, 0), ts(10, 1)),
        (3, "address", "2001:db8::5", ts(0, 0), None), (4, "address", "10.0.0.1", ts(0, 0), ts(10, 0)), (5, "address", "10.9.9.9", ts(0, 0), None),
        (6, "sha1", "", ts(0, 0), None), (7, "address", None, ts(0, 0), None), (8, "address", "10.0.0.1", ts(10, 0, 1), None),
        (9, "address", "10.0.0.2", ts(0, 0), None), (10, "address", "nonsense", ts(0, 0), None),
    )
    found = sorted((r["indicator_id"], r["host"], r["field"]) for r in indicator_hits(raw, known).collect())
    assert found == [(1, "h1", "SourceIp"), (1, "h3", "DestinationIp"), (2, "h1", "Hashes"), (3, "h2", "SourceIp"), (9, "h1", "DestinationIp")]
    assert indicator_hits(raw, known.limit(0)).collect() == indicator_hits(raw.limit(0), known).collect() == []


def test_stored_indicators_equal_a_search_through_all(spark, small_dir):
    events = {}
    for table in ("winlog_events", "recovered_events"):
        for e in pyref.events(small_dir, table):
            if e["event_uid"] not in events or e["doc_id"] < events[e["event_uid"]]["doc_id"]:
                events[e["event_uid"]] = e

    def parsed(read, text):
        try:
            return read((text or "").strip())
        except ValueError:
            return None

    known = [(s, parsed(lambda t: ipaddress.ip_network(t, strict=False), s["value"])) for s in pyref.rows(small_dir, "indicators")]
    want = set()
    for e in events.values():
        data = e["event_data"]
        addresses = [(f, parsed(ipaddress.ip_address, data.get(f))) for f in ("SourceIp", "DestinationIp")]
        hashes = [p.split("=")[1].lower() for p in (data.get("Hashes") or "").split(",") if p.upper().startswith("SHA1=")]
        for sign, network in known:
            if e["ts"] is None or e["ts"] < sign["valid_from"] or (sign["valid_until"] and e["ts"] >= sign["valid_until"]):
                continue
            if sign["kind"] == "address":
                fields = [f for f, a in addresses if a and network and a in network]
            else:
                fields = ["Hashes"] if (sign["value"] or "").strip().lower() in hashes else []
            if fields:
                want.add((sign["indicator_id"], e["event_uid"], e["host"], fields[0]))
    got = [(r["indicator_id"], r["event_uid"], r["host"], r["field"]) for r in hunting.indicator_hunt(spark, small_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def plain_sequences(alerts, hours, at_least, one_in):
    """Tries every order of every set of rules on every host."""
    by_host = {}
    for host, rule, at in alerts:
        by_host.setdefault(host, []).append((at, rule))

    def ends(rows, rules, start, after):
        if not rules:
            return True
        return any(ends(rows, rules[1:], start or at, at) for at, rule in rows
                   if rule == rules[0] and (after is None or after < at) and (start is None or at - start <= dt.timedelta(hours=hours)))

    names = sorted({rule for _, rule, _ in alerts})
    found = {}
    for size in range(2, len(names) + 1):
        for rules in itertools.permutations(names, size):
            n = sum(ends(rows, rules, None, None) for rows in by_host.values())
            if n >= at_least and n * one_in >= len(by_host):
                found[rules] = n
    return found


@pytest.mark.parametrize("seed", range(3))
def test_sequences_equal_trying_all_orders(spark, seed):
    dice = random.Random(seed)
    rows = [(f"h{dice.randrange(8)}", f"R{dice.randrange(4)}", ts(0, 0, 1800 * dice.randrange(60))) for _ in range(200)]
    rows += [("alone", "R9", ts(0, 0)), *rows[:5]]
    got = frequent_sequences(spark.createDataFrame(rows, "host string, rule_id string, ts timestamp"), at_least=3, one_in=4).collect()
    want = plain_sequences(rows, 4, 3, 4)
    assert {tuple(r["rules"]): r["n_hosts"] for r in got} == want and len(got) == len(want)
    assert max(map(len, want)) > 2
    assert all(r["share"] == r["n_hosts"] / len({h for h, _, _ in rows}) for r in got)


def test_no_alerts_give_no_sequences(spark):
    empty = spark.createDataFrame([(None, "R1", ts(0, 0)), ("h", "R1", None)], "host string, rule_id string, ts timestamp")
    assert frequent_sequences(empty).collect() == []


def test_hosts_of_any_range_are_counted_once(spark):
    dice = random.Random(1)
    day = lambda n: dt.date(2026, 10, 1) + dt.timedelta(days=n)
    rows = [(f"R{dice.randrange(3)}", f"h{dice.randrange(12)}", day(dice.choice([0, 1, 2, 5, 6, 11]))) for _ in range(60)]
    rows += [("R7", None, day(1)), ("R7", "h1", day(5))]
    daily = daily_hosts(spark.createDataFrame(rows, "rule_id string, host string, event_date date"))
    days, want = sorted({d for _, _, d in rows}), {}
    for first, last in itertools.combinations_with_replacement(days, 2):
        for rule, host, at in rows:
            if first <= at <= last:
                want.setdefault((rule, first, last), set()).update([host] if host else [])
    want = {key: len(hosts) for key, hosts in want.items()}
    got = [tuple(r) for r in hosts_in_all_ranges(daily).collect()]
    assert sorted(got) == sorted((*key, n) for key, n in want.items())
    # A range may begin and end on days without alerts.
    assert {r["rule_id"]: r["n_hosts"] for r in hosts_between(daily, day(3), day(8)).collect()} == {
        rule: n for (rule, first, last), n in want.items() if (first, last) == (day(5), day(6))
    }
