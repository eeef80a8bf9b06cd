"""Plain-Python readings of the stored tables, used as brute-force references in tests.

They follow the written definitions directly (one dict per row, loops, the
standard ``re`` and ``hashlib`` modules) and share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
SYSMON = "Microsoft-Windows-Sysmon/Operational"


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def millis(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(milliseconds=1)


def integer(text):
    if text is not None and re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def events(data_dir: str, table: str = "winlog_events") -> list[dict]:
    """Delivered documents reduced to one per event identity, smallest ``doc_id`` kept."""
    best: dict[str, dict] = {}
    for r in rows(data_dir, table):
        beat = r["beat"] or {}
        host = next((v for v in (r["computer_name"], r["host"], beat.get("hostname")) if v is not None), None)
        ts = r["event_time"]
        parts = [host, r["log_name"], r["record_number"], None if ts is None else str(millis(ts))]
        uid = hashlib.sha256(":".join(p for p in parts if p is not None).encode()).hexdigest()
        ev = {"event_uid": uid, "doc_id": r["doc_id"], "ts": ts, "host": host, "log_name": r["log_name"],
              "event_id": r["event_id"], "event_data": r["event_data"] or {}}
        if uid not in best or ev["doc_id"] < best[uid]["doc_id"]:
            best[uid] = ev
    return list(best.values())


def distinct_in_order(values):
    out = []
    for v in values or []:
        if v not in out:
            out.append(v)
    return out
