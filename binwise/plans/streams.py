"""Streaming jobs over the input tables: each runs its stream to the end of the
available files and returns the final table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binwise.session import run_folder
from binwise.sources.schemas import COLLECTIONS, DRIVER_EVENTS, TELEMETRY
from binwise.sources.tables import Tables
from binwise.streaming import alerts, jobs


def stream_ingest_telemetry(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream sensor messages into the partitioned reading table; returns the final table."""
    out = output or run_folder(spark, "stream_readings")
    q = jobs.start_ingest_telemetry(jobs.read_stream(spark, folder, "telemetry", TELEMETRY),
                                    Tables(spark, folder).bins, out, f"{out}/_checkpoint")
    jobs.run_to_end(q)
    return jobs.ingested_readings(spark, out)


def stream_bin_state(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Keep each bin's fill and last pickup current from reading and pickup streams."""
    out = output or run_folder(spark, "stream_bin_state")
    q = jobs.start_bin_state(jobs.read_stream(spark, folder, "telemetry", TELEMETRY),
                             jobs.read_stream(spark, folder, "collections", COLLECTIONS), out, f"{out}/_checkpoint")
    jobs.run_to_end(q)
    return jobs.streamed_bin_state(spark, out, Tables(spark, folder).bins)


def stream_lifecycle(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fold the dispatch and handset log as a stream into each bin's collection status."""
    out = output or run_folder(spark, "stream_lifecycle")
    q = jobs.start_lifecycle(jobs.read_stream(spark, folder, "driver_events", DRIVER_EVENTS), out,
                             f"{out}/_checkpoint")
    jobs.run_to_end(q)
    return jobs.streamed_lifecycle(spark, out)


def stream_fill_alerts(spark: SparkSession, folder: str, output: str | None = None, max_files: int | None = None) -> DataFrame:
    """One alert when a bin becomes critically full and one when it overflows; returns the alert table."""
    out = output or run_folder(spark, "fill_alerts")
    jobs.run_to_end(alerts.start_fill_alerts(jobs.read_stream(spark, folder, "telemetry", TELEMETRY, max_files), Tables(spark, folder).bins,
                                             f"{out}/alerts", f"{out}/_checkpoint"))
    return alerts.read_alerts(spark, f"{out}/alerts")


FILL_ALERTS_SQL = """
WITH arrived AS (
    SELECT DISTINCT ON (reading_id) t.reading_id, b.depot_id, t.bin_id, t.timestamp, t.received_at, t.sensor_fill_level_pct AS fill
    FROM telemetry t JOIN bins b USING (bin_id) WHERE t.sensor_anomaly IS DISTINCT FROM 1),
taken AS (SELECT * FROM arrived QUALIFY coalesce({'t': timestamp, 'i': reading_id} > max({'t': timestamp, 'i': reading_id}) OVER (
              PARTITION BY bin_id ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
spells AS (SELECT *, CASE WHEN fill >= 100 THEN 2 WHEN fill >= 90 THEN 1 ELSE 0 END AS level,
                  count(*) FILTER (fill < 50) OVER (PARTITION BY bin_id ORDER BY received_at, reading_id) AS spell FROM taken),
earlier AS (SELECT *, coalesce(max(level) OVER (PARTITION BY bin_id, spell ORDER BY received_at, reading_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS alarm FROM spells)
SELECT reading_id, depot_id, bin_id, timestamp, received_at, fill AS sensor_fill_level_pct,
       CASE level WHEN 2 THEN 'EMERGENCY' ELSE 'CRITICAL' END AS alert_level
FROM earlier WHERE level > alarm
"""
