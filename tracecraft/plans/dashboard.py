"""Dashboard and alert-store jobs over stored alerts.

Stored alerts count as stored: every document counts, rerun copies included,
unless the job is the one that removes those copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecraft.operators import assess, reports
from tracecraft.operators.normalize import event_uid
from tracecraft.session import materialize, read_written, run_dir
from tracecraft.sources import events as src
from tracecraft.sources.sinks import bulk_lines

UTC = dt.timezone.utc


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_view(src.stored_alerts(spark, data_dir))


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return assess.with_known_tactics(_alerts(spark, data_dir), src.tactic_order(spark, data_dir))


def tactic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per tactic for the ten dashboard tiles, zeros included."""
    return reports.tactic_counts(_tagged(spark, data_dir), src.tactic_order(spark, data_dir))


def tactic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tactic's share of all tactic tags, for the tactic pie."""
    return reports.tactic_share(tactic_counts(spark, data_dir))


def techniques_by_tactic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technique counts and shares within each tactic, for the per-tactic pies."""
    return reports.techniques_by_tactic(_tagged(spark, data_dir))


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed hosts with alert counts and first and last alert times."""
    return reports.host_summary(_alerts(spark, data_dir))


def tactic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly alert counts per tactic, zero-filled, for the time-series panel."""
    return reports.tactic_series(_tagged(spark, data_dir), src.tactic_order(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly tactic series smoothed with a centred five-bucket moving average."""
    return reports.moving_average(tactic_series(spark, data_dir), width=5)


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page (100 rows) of the newest-first alert log."""
    page = reports.alert_log(_alerts(spark, data_dir), limit=100, offset=0)
    return page.select("pos", "doc_id", "ts", "host", "log_name", "tactics", "techniques")


def host_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the seven rule-emitted tactics each host shows."""
    return assess.host_coverage(_alerts(spark, data_dir), _tagged(spark, data_dir))


def host_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each host's tactics first appear in kill-chain order."""
    return assess.host_progression(_alerts(spark, data_dir), _tagged(spark, data_dir))


def host_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host verdict, adversary presence ``likely`` or ``unlikely``, from the stored alerts."""
    return assess.host_assessment(host_coverage(spark, data_dir), host_progression(spark, data_dir))


def host_tactic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting and count of each known tactic per host."""
    return reports.host_tactic_timeline(_tagged(spark, data_dir))


DRILL_HOSTS = ("SRV-DC01",)
DRILL_TACTICS = ("Lateral Movement",)
DRILL_START = dt.datetime(2026, 9, 28, tzinfo=UTC)
DRILL_END = dt.datetime(2026, 10, 5, tzinfo=UTC)


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateral-movement alerts of the domain controller in one week."""
    kept = reports.drill_down(
        _alerts(spark, data_dir), hosts=DRILL_HOSTS, tactics=DRILL_TACTICS, start=DRILL_START, end=DRILL_END
    )
    return kept.select("doc_id", "ts", "host", "tactics", "techniques")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every dashboard panel table from the alert store in one run.

    The labelled alerts are written once and every panel reads them: tiles,
    tactic pie, technique pies, hourly series and its smoothed form, host
    table, host timeline and assessment, and the first page of the alert log.
    Each panel is written below the shared folder; the result lists the
    panels with their row counts and locations.
    """
    dim = src.tactic_order(spark, data_dir)
    alerts = materialize(_alerts(spark, data_dir), "dashboard-alerts")
    tagged = materialize(assess.with_known_tactics(alerts, dim), "dashboard-tagged")
    counts = reports.tactic_counts(tagged, dim)
    series = reports.tactic_series(tagged, dim)
    coverage = assess.host_coverage(alerts, tagged)
    progression = assess.host_progression(alerts, tagged)
    panels = {
        "tactic_tiles": counts,
        "tactic_pie": reports.tactic_share(counts),
        "technique_pies": reports.techniques_by_tactic(tagged),
        "tactic_series": series,
        "tactic_series_smoothed": reports.moving_average(series, 5),
        "host_table": reports.host_summary(alerts),
        "host_timeline": reports.host_tactic_timeline(tagged),
        "host_assessment": assess.host_assessment(coverage, progression),
        "alert_log": reports.alert_log(alerts, 100, 0).select(
            "pos", "doc_id", "ts", "host", "log_name", "tactics", "techniques"
        ),
    }
    base = run_dir(spark, "dashboard")
    rows = []
    for name, df in panels.items():
        path = f"{base}/{name}"
        df.write.parquet(path)
        rows.append(read_written(spark, path, df.schema).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("panel"), "n_rows", F.lit(path).alias("path")
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def dedupe_alerts(stored: DataFrame) -> DataFrame:
    """Collapse alerts stored more than once into one row per (event, tactics, techniques).

    Keeps the smallest ``doc_id`` and counts the collapsed ``copies``; one
    partially-aggregated shuffle on the alert identity.
    """
    view = reports.alert_view(stored)
    keyed = view.withColumn("event_uid", event_uid(F.col("host"), F.col("log_name"), F.col("record_number"), F.col("ts")))
    grouped = keyed.groupBy("event_uid", "tactics", "techniques").agg(
        F.min(F.struct("doc_id", "host", "ts", "log_name", "record_number")).alias("r"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select(
        "event_uid", "tactics", "techniques",
        F.col("r.doc_id").alias("doc_id"), "copies",
        F.col("r.host").alias("host"), F.col("r.ts").alias("ts"),
        F.col("r.log_name").alias("log_name"), F.col("r.record_number").alias("record_number"),
    )


def alert_index_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the alert store without rerun copies; returns the rewritten store."""
    stored = src.stored_alerts(spark, data_dir)
    path = run_dir(spark, "alert-index-deduped")
    deduped = dedupe_alerts(stored)
    deduped.write.parquet(path)
    return read_written(spark, path, deduped.schema)


def bulk_export_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts as bulk-load text; returns the written lines, read back."""
    path = run_dir(spark, "bulk-ndjson")
    bulk_lines(src.stored_alerts(spark, data_dir)).write.text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))
