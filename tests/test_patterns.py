"""Texts that patterns need, and many rules at once. Patterns and events are made up."""

import os
import random
import re

import pytest

from tracecraft.operators import custom
from tracecraft.operators.custom import detect_user_rules, rule_events
from tracecraft.operators.patterns import required_text
from tracecraft.schema import SYSMON, USER_RULE
from tracecraft.sources import events as src


@pytest.mark.parametrize("pattern, text", [
    ("cmd.exe", "cmd"), (r"\\cmd\.exe$", "\\cmd.exe"), ("(?i)PowerShell", "powershell"), ("a|bcde", None), ("(abc|def)ghi", "ghi"), ("abcd?", "abc"),
    ("abcd{0,2}efgh", "efgh"), ("abc+def", "abc"), ("[a-z]]xyz", "]xyz"), ("[]a]bcd", None), (r"\Qabc\E", None), (r"\x41bcd", None), (r"\dabc\wde", "abc"),
    ("(?x)a b c", None), ("(?:abc)*de", None), ("ab", None), ("", None), (r"[\]\[]quit", "quit"), ("(?=.*one )two", "two"), ("É(?i)abc", None), ("ÉTÉ", "ÉtÉ"),
])
def test_required_text(pattern, text):
    assert required_text(pattern) == text


def test_every_match_holds_the_required_text():
    dice = random.Random(3)
    parts = ["abc", "de", "f", "(gh|ij)", "(kl)?", "m*", "n+", ".", "[op]", "q{0,1}", r"\.", r"\d", "|", "(?:rs)"]
    subjects = ["".join(dice.choices("abcdefghijklmnopq.1rs", k=40)) for _ in range(300)] + ["abcdefghklmn.o1rs", "abcabcdede.f1", "abc", "defgh"]
    matches = 0
    for _ in range(3000):
        pattern = "".join(dice.choices(parts, k=dice.randint(1, 5)))
        need = required_text(pattern)
        for found in [s for s in subjects if need and re.search(pattern, s)]:
            matches += 1
            assert need in found, pattern
    assert matches > 100


def test_many_rules_give_the_same_alerts(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    stored = src.user_rules(spark, folder)
    words = ["cmd", "powershell", "exe", "System32", "svchost", "(?i)OUTLOOK", "net.*exe", "a|b", "^C:", "reg(edit)?", "no such program"]
    row = lambda i, word, negate: (f"M{i}", 1, "", SYSMON, [1, 3], ("Image", "CommandLine")[i % 2], word, negate, [], [], 30, True, "", None)
    more = spark.createDataFrame([row(i, w, i % 5 == 0) for i, w in enumerate(words * 2)], USER_RULE)
    rules, events = stored.unionByName(more), rule_events(src.winlog_events(spark, folder))
    keys = lambda: sorted((r["rule_id"], r["event_uid"]) for r in detect_user_rules(events, rules).collect())
    one_by_one = keys()
    monkeypatch.setattr(custom, "FEW_RULES", 0)
    assert keys() == one_by_one and len({rule for rule, _ in one_by_one}) > 15
