"""Rule overlap against sets of events in plain Python."""

from collections import defaultdict
from itertools import combinations

from tracecraft.plans import detection, triage


def test_rule_overlap_equals_common_events(spark, small_dir):
    fired = defaultdict(set)
    for r in detection.detect_backfill(spark, small_dir).collect():
        fired[r["rule_id"]].add(r["event_uid"])
    for r in detection.custom_rule_detect(spark, small_dir).collect():
        fired["user:" + r["rule_id"]].add(r["event_uid"])
    want = {
        (a, b, len(fired[a]), len(fired[b]), len(both), len(both) / min(len(fired[a]), len(fired[b])))
        for a, b in combinations(sorted(fired), 2) if (both := fired[a] & fired[b])
    }
    assert want and {tuple(r) for r in triage.rule_overlap(spark, small_dir).collect()} == want
