"""Streaming jobs: drained results equal the batch results, and restarts neither lose nor repeat rows."""

import os

import pyarrow.parquet as pq
import pytest
from tracecraft import schema as S
from tracecraft.plans import dashboard
from tracecraft.sources.events import tactic_order
from tracecraft.streaming import reports as live_reports


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def events_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _split_by_time(src_dir, out_dir, parts):
    """Writes the event table as ``parts`` files in event-time order (null times first)."""
    table = pq.read_table(os.path.join(src_dir, "winlog_events.parquet"))
    table = table.sort_by([("event_time", "ascending")])
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_stream_tactic_counts_update_with_late_alerts(spark, events_dir, scratch):
    source = f"{scratch}/alerts"
    os.makedirs(source)
    table = pq.read_table(os.path.join(events_dir, "alert_index.parquet")).sort_by([("event_time", "descending")])
    half = table.num_rows // 2
    dim = tactic_order(spark, events_dir)
    target, checkpoint = f"{scratch}/counts", f"{scratch}/checkpoint"
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(part, os.path.join(source, f"part-{i}.parquet"))
        q = live_reports.stream_tactic_counts(live_reports.read_alert_stream(spark, source), dim, target, checkpoint)
        q.awaitTermination()
    got = spark.read.parquet(target)
    want = dashboard.tactic_series(spark, events_dir).where("n > 0")
    assert _rows(got, ["tactic", "bucket_start", "n"]) == _rows(want, ["tactic", "bucket_start", "n"])
