"""Jobs over the timelines of bins: pickups checked against handsets, hourly series, overflow incidents.

Each has a DuckDB statement of its result beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binwise.operators import timelines
from binwise.sources.tables import Tables


def pickup_reconciliation(spark: SparkSession, folder: str, minutes: int = timelines.MATCH_MINUTES) -> DataFrame:
    """Logged pickups beside the completes sent from handsets, and what only one side has."""
    t = Tables(spark, folder)
    return timelines.reconcile_pickups(t.collections, t.driver_events, minutes)


PICKUP_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT ON (id) id, bin_id, driver_id, collected_at, collected_weight_kg FROM collections),
e AS (SELECT DISTINCT ON (event_id) event_id, bin_id, truck_id, event_time FROM driver_events
      WHERE lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) = 'complete'),
pairs AS (SELECT id, event_id, collected_at, event_time, abs(epoch_us(collected_at) - epoch_us(event_time)) AS apart
          FROM p JOIN e USING (bin_id) WHERE abs(epoch_us(collected_at) - epoch_us(event_time)) <= 3600000000),
matched AS (SELECT id, event_id FROM pairs
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY apart, event_time, event_id) = 1
                AND row_number() OVER (PARTITION BY event_id ORDER BY apart, collected_at, id) = 1)
SELECT p.bin_id, CASE WHEN m.event_id IS NULL THEN 'not_reported' ELSE 'matched' END AS status, m.event_id, e.truck_id, e.event_time,
       p.id AS pickup_id, p.driver_id, p.collected_at, p.collected_weight_kg
FROM p LEFT JOIN matched m USING (id) LEFT JOIN e ON e.event_id = m.event_id
UNION ALL
SELECT bin_id, 'not_logged', event_id, truck_id, event_time, NULL, NULL, NULL, NULL FROM e WHERE event_id NOT IN (SELECT event_id FROM matched)
"""


def hourly_bin_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour of every bin with its fill and inflow, without gaps."""
    t = Tables(spark, folder)
    return timelines.hourly_series(t.telemetry, t.collections)


HOURLY_BIN_SERIES_SQL = """
WITH t AS (SELECT DISTINCT ON (reading_id) * FROM telemetry),
c AS (SELECT DISTINCT ON (id) * FROM collections WHERE collected_at IS NOT NULL),
hours AS (SELECT bin_id, unnest(generate_series(date_trunc('hour', min(timestamp)), date_trunc('hour', max(timestamp)), INTERVAL 1 HOUR)) AS hour_start
          FROM t GROUP BY bin_id),
r AS (SELECT bin_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS readings FROM t GROUP BY ALL),
i AS (SELECT bin_id, date_trunc('hour', timestamp) AS hour_start, sum(inflow_pct) AS inflow
      FROM (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY bin_id, timestamp ORDER BY reading_id DESC) = 1) GROUP BY ALL),
k AS (SELECT bin_id, date_trunc('hour', collected_at) AS hour_start, count(*) AS pickups FROM c GROUP BY ALL),
events AS (SELECT bin_id, timestamp AS moment, 0 AS kind, reading_id, NULL AS id, sensor_fill_level_pct AS fill FROM t
           UNION ALL SELECT bin_id, collected_at, 1, NULL, id, fill_level_after_pct FROM c),
states AS (SELECT bin_id, date_trunc('hour', moment) AS hour_start, fill FROM events
           QUALIFY row_number() OVER (PARTITION BY bin_id, date_trunc('hour', moment) ORDER BY moment DESC, kind DESC, reading_id DESC, id DESC) = 1)
SELECT h.bin_id, h.hour_start, coalesce(r.readings, 0) AS readings, coalesce(k.pickups, 0) AS pickups,
       least(greatest(s.fill, 0), 100) AS fill_level_pct, coalesce(i.inflow, 0) AS inflow_pct
FROM hours h ASOF JOIN states s ON h.bin_id = s.bin_id AND h.hour_start >= s.hour_start
LEFT JOIN r ON r.bin_id = h.bin_id AND r.hour_start = h.hour_start LEFT JOIN i ON i.bin_id = h.bin_id AND i.hour_start = h.hour_start
LEFT JOIN k ON k.bin_id = h.bin_id AND k.hour_start = h.hour_start
"""


def overflow_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Every time a bin overflowed, how full it got and when it was emptied."""
    t = Tables(spark, folder)
    return timelines.overflow_incidents(t.telemetry, t.collections, t.bins)


OVERFLOW_INCIDENTS_SQL = """
WITH f AS (SELECT DISTINCT ON (reading_id) * FROM telemetry WHERE sensor_fill_level_pct >= 100 AND sensor_anomaly IS DISTINCT FROM 1),
c AS (SELECT DISTINCT bin_id, collected_at FROM collections WHERE collected_at IS NOT NULL),
s AS (SELECT f.*, c.collected_at AS since FROM f ASOF LEFT JOIN c ON f.bin_id = c.bin_id AND f.timestamp >= c.collected_at),
g AS (SELECT bin_id, since, min(timestamp) AS started_at, max(timestamp) AS last_full_at, count(*) AS full_readings,
             max(sensor_fill_level_pct) AS peak_fill_pct FROM s GROUP BY bin_id, since)
SELECT b.depot_id, g.bin_id, started_at, last_full_at, full_readings, peak_fill_pct, c.collected_at AS emptied_at,
       (epoch_us(c.collected_at) - epoch_us(started_at)) / 3.6e9 AS hours_to_empty
FROM g ASOF LEFT JOIN c ON g.bin_id = c.bin_id AND g.started_at < c.collected_at LEFT JOIN bins b ON b.bin_id = g.bin_id
"""
