"""DuckDB SQL statements of what several jobs return, over views named after the tables.

They restate the rules independently of the Spark code (plain per-bin windows,
no skew handling, no as-of tricks) and the tests compare both.  Timestamps are
compared in UTC.
"""

from __future__ import annotations


def _r(expr: str, places: int) -> str:
    """Half-up rounding of the decimal a double stands for (9 places first)."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,9)), {places}) AS DOUBLE)"


_READINGS = """
r AS (SELECT DISTINCT * FROM telemetry),
s AS (SELECT *, least(greatest(sensor_fill_level_pct, 0), 100) AS cur, coalesce(inflow_pct, 0) AS infl FROM r)
"""

_LAG_DROPS = [(1, 2), (2, 4), (3, 6), (6, 12), (12, 24), (24, 40)]

LAG_FEATURES_SQL = "WITH " + _READINGS + """,
w AS (SELECT reading_id, bin_id, timestamp, cur,
        row_number() OVER b AS pos, first_value(cur) OVER b AS first_cur,
        """ + ",\n        ".join(f"lag(cur, {k}) OVER b AS l{k}" for k, _ in _LAG_DROPS) + """
      FROM s WINDOW b AS (PARTITION BY bin_id ORDER BY timestamp, reading_id))
SELECT reading_id, bin_id, timestamp,
""" + ",\n".join(
    "  " + _r(f"CASE WHEN pos > {k} THEN l{k} WHEN pos > 1 THEN first_cur ELSE greatest(0, cur - {d}) END", 2)
    + f" AS previous_fill_{k}h_pct" for k, d in _LAG_DROPS) + "\nFROM w"

FORWARD_LABELS_SQL = "WITH " + _READINGS + """,
w AS (SELECT reading_id, cur, row_number() OVER b AS pos, count(*) OVER (PARTITION BY bin_id) AS n,
        sum(infl) OVER (b ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS f3,
        sum(infl) OVER (b ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING) AS f6,
        sum(infl) OVER (b ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS f12,
        sum(infl) OVER (b ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS f24
      FROM s WINDOW b AS (PARTITION BY bin_id ORDER BY timestamp, reading_id))
SELECT reading_id,
  CASE WHEN pos + 3 <= n THEN cur + f3 END AS target_fill_level_3h_pct,
  CASE WHEN pos + 6 <= n THEN cur + f6 END AS target_fill_level_6h_pct,
  CASE WHEN pos + 12 <= n THEN cur + f12 END AS target_fill_level_12h_pct,
  CASE WHEN pos + 24 <= n THEN cur + f24 END AS target_fill_level_24h_pct,
  CASE WHEN pos + 6 > n THEN NULL WHEN cur + f6 >= 100 THEN 1 ELSE 0 END AS target_overflow_6h
FROM w"""

ROLLING_FEATURES_SQL = "WITH " + _READINGS + "\nSELECT reading_id,\n" + ",\n".join([
    "  " + _r("avg(cur) OVER (b ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)", 2) + " AS avg_fill_6h_pct",
    "  " + _r("avg(cur) OVER (b ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)", 2) + " AS avg_fill_24h_pct",
    "  " + _r("avg(cur) OVER (b ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)", 2) + " AS avg_fill_7d_pct",
    "  " + _r("max(cur) OVER (b ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)", 2) + " AS max_fill_24h_pct",
    "  " + _r("avg(cur) OVER (b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)", 2) + " AS historical_avg_fill_pct",
    "  " + _r("max(cur) OVER (b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)", 2) + " AS historical_max_fill_pct",
]) + """
FROM s WINDOW b AS (PARTITION BY bin_id ORDER BY timestamp, reading_id)"""

_STANDIN = "WITH " + _READINGS + """,
p AS (SELECT *, least(120, cur + sum(infl) OVER (PARTITION BY bin_id ORDER BY timestamp, reading_id
                                              ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS pred FROM s),
q AS (SELECT *, 100 * least(greatest((pred - 80) / 30, 0), 1) AS prob FROM p),
t AS (SELECT *, CASE WHEN cur >= 100 OR pred >= 100 OR prob >= 85 THEN 'EMERGENCY'
                     WHEN pred >= 90 OR prob >= 62 OR cur >= 90 THEN 'CRITICAL'
                     WHEN pred >= 75 OR prob >= 40 OR cur >= 75 THEN 'HIGH'
                     WHEN pred >= 50 OR cur >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level FROM q)
"""

PRIORITY_SCORE_SQL = _STANDIN + """
SELECT reading_id, bin_id, cur AS current_fill_pct, pred AS predicted_fill_6h_pct, prob AS overflow_probability_pct,
  """ + _r("""least(greatest(0.40 * least(greatest(pred, 0), 100) + 0.35 * prob + 0.15 * cur
        + 10 * least(greatest(pred - cur, 0), 30) / 30 + CASE WHEN pred >= 100 THEN 5 ELSE 0 END, 0), 100)""", 2) + """
    AS priority_score
FROM t"""

RISK_TIER_SQL = _STANDIN + "SELECT reading_id, risk_level FROM t"

ACTION_COUNTS_SQL = _STANDIN + """,
h AS (SELECT *, CASE WHEN cur >= 100 THEN 0 WHEN pred > cur THEN least((100 - cur) / ((pred - cur) / 6), 999)
                     ELSE 999 END AS hours FROM t),
a AS (SELECT CASE risk_level WHEN 'EMERGENCY' THEN 'COLLECT NOW'
          WHEN 'CRITICAL' THEN CASE WHEN hours <= 6 THEN 'COLLECT WITHIN 2 HOURS' ELSE 'PRIORITY COLLECTION' END
          WHEN 'HIGH' THEN 'SCHEDULE NEXT ROUTE' WHEN 'MEDIUM' THEN 'MONITOR' ELSE 'ROUTINE COLLECTION' END
        AS recommended_action FROM h)
SELECT recommended_action, count(*) AS readings, count(*) / (SELECT count(*) FROM a) AS share
FROM a GROUP BY recommended_action"""

_PLAN = """
WITH r AS (SELECT DISTINCT * FROM telemetry WHERE timestamp <= TIMESTAMPTZ '2025-03-28 00:00:00+00'),
k AS (SELECT *, row_number() OVER (PARTITION BY bin_id ORDER BY timestamp DESC, reading_id DESC) AS rk FROM r),
l AS (SELECT bin_id, max_by(sensor_fill_level_pct, rk * -1) AS fill, sum(coalesce(inflow_pct, 0)) AS s6
      FROM k WHERE rk <= 6 GROUP BY bin_id),
c AS (SELECT b.depot_id, b.bin_id, least(greatest(l.fill, 0), 100) AS cur, l.s6 FROM bins b JOIN l USING (bin_id)),
p AS (SELECT *, least(120, cur + s6) AS pred FROM c),
q AS (SELECT *, 100 * least(greatest((pred - 80) / 30, 0), 1) AS prob FROM p),
sc AS (SELECT *, """ + _r("""least(greatest(0.40 * least(pred, 100) + 0.35 * prob + 0.15 * cur
         + 10 * least(greatest(pred - cur, 0), 30) / 30 + CASE WHEN pred >= 100 THEN 5 ELSE 0 END, 0), 100)""", 2) + """
         AS priority_score FROM q),
t AS (SELECT *, CASE WHEN cur >= 100 OR pred >= 100 OR prob >= 85 THEN 'EMERGENCY'
                     WHEN pred >= 90 OR prob >= 62 OR cur >= 90 THEN 'CRITICAL'
                     WHEN pred >= 75 OR prob >= 40 OR cur >= 75 THEN 'HIGH'
                     WHEN pred >= 50 OR cur >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level FROM sc)
"""

DEPOT_DISPATCH_LIST_SQL = _PLAN + """,
m AS (SELECT *, (pred >= 100 OR prob >= 62 OR cur >= 95) AS is_mandatory,
        0.45 * priority_score + 0.30 * prob + 0.15 * cur + 0.10 * pred AS sel FROM t),
f AS (SELECT *, row_number() OVER (PARTITION BY depot_id ORDER BY sel DESC, bin_id) AS rank
      FROM m WHERE is_mandatory OR cur >= 60 OR priority_score >= 30)
SELECT depot_id, rank, bin_id, priority_score, is_mandatory FROM f WHERE rank <= 8"""

TIER_DISTRIBUTION_SQL = _PLAN + """,
g AS (SELECT DISTINCT depot_id FROM bins),
tiers AS (SELECT unnest(['EMERGENCY', 'CRITICAL', 'HIGH', 'MEDIUM', 'LOW']) AS risk_level)
SELECT g.depot_id, tiers.risk_level, count(t.bin_id) AS bins
FROM g CROSS JOIN tiers LEFT JOIN t ON t.depot_id = g.depot_id AND t.risk_level = tiers.risk_level
GROUP BY g.depot_id, tiers.risk_level"""

FLEET_KPIS_SQL = _PLAN + """
SELECT depot_id, count(*) AS total_bins, avg(cur) AS avg_fill_pct, avg(least(pred, 100)) AS avg_predicted_fill_pct,
  count(*) FILTER (WHERE pred >= 75 OR prob >= 40 OR cur >= 75) AS at_risk_bins
FROM t GROUP BY depot_id"""

HOURS_SINCE_COLLECTION_SQL = """
WITH r AS (SELECT DISTINCT reading_id, bin_id, timestamp FROM telemetry),
p AS (SELECT DISTINCT id, bin_id, collected_at FROM collections WHERE collected_at IS NOT NULL),
e AS (SELECT bin_id, collected_at AS t FROM p
      UNION ALL SELECT bin_id, last_collected_at FROM bins WHERE last_collected_at IS NOT NULL),
j AS (SELECT r.reading_id, r.bin_id, r.timestamp, max(e.t) AS last_t
      FROM r LEFT JOIN e ON e.bin_id = r.bin_id AND e.t <= r.timestamp
      GROUP BY r.reading_id, r.bin_id, r.timestamp)
SELECT reading_id, bin_id, timestamp,
  CASE WHEN last_t IS NULL THEN 12.0
       ELSE """ + _r("greatest(0.5, (epoch_us(timestamp) - epoch_us(last_t)) / 3.6e9)", 2) + """ END AS hours_since_collection
FROM j"""

COLLECTION_COUNT_7D_SQL = """
WITH r AS (SELECT DISTINCT reading_id, bin_id, timestamp FROM telemetry),
p AS (SELECT DISTINCT id, bin_id, collected_at FROM collections WHERE collected_at IS NOT NULL)
SELECT r.reading_id, count(p.id)::INTEGER AS collection_count_7d
FROM r LEFT JOIN p ON p.bin_id = r.bin_id AND p.collected_at <= r.timestamp
                   AND p.collected_at > r.timestamp - INTERVAL 168 HOUR
GROUP BY r.reading_id"""

_LABELLED = _STANDIN + """,
a AS (SELECT *, cur + sum(infl) OVER (PARTITION BY bin_id ORDER BY timestamp, reading_id
                                       ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING) AS actual,
        count(*) OVER (PARTITION BY bin_id ORDER BY timestamp, reading_id
                       ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING) AS ahead FROM t),
span AS (SELECT min(epoch_us(timestamp)) AS t0, max(epoch_us(timestamp)) AS t1 FROM telemetry),
x AS (SELECT a.*, (pred - 80) / 30 AS p_raw, CASE WHEN actual >= 100 THEN 1 ELSE 0 END AS label,
        CASE WHEN epoch_us(timestamp) < t0 + CAST(trunc((t1 - t0) * 0.70) AS BIGINT) THEN 'train'
             WHEN epoch_us(timestamp) < t0 + CAST(trunc((t1 - t0) * 0.85) AS BIGINT) THEN 'validation'
             ELSE 'test' END AS split
      FROM a, span WHERE ahead = 6),
y AS (SELECT *, least(greatest(p_raw, 0), 1) AS p FROM x)
"""

REGRESSION_METRICS_SQL = _LABELLED + """
SELECT split, count(*) AS rows, avg(abs(actual - pred)) AS mae, sqrt(avg((actual - pred) ^ 2)) AS rmse,
  CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - pred) ^ 2) / var_pop(actual) END AS r2
FROM y GROUP BY split"""

CLASSIFICATION_METRICS_SQL = _LABELLED + """,
c AS (SELECT count(*) FILTER (WHERE label = 1 AND p::DECIMAL(20,12) >= 0.62) AS tp,
             count(*) FILTER (WHERE label = 0 AND p::DECIMAL(20,12) >= 0.62) AS fp,
             count(*) FILTER (WHERE label = 0 AND p::DECIMAL(20,12) < 0.62) AS tn,
             count(*) FILTER (WHERE label = 1 AND p::DECIMAL(20,12) < 0.62) AS fn
      FROM y WHERE split = 'test')
SELECT tp, fp, tn, fn,
  CASE WHEN tp + fp + tn + fn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

THRESHOLD_SWEEP_SQL = _LABELLED + """,
g AS (SELECT i / 100 AS threshold, i FROM range(5, 96) t(i)),
c AS (SELECT g.threshold,
        count(*) FILTER (WHERE y.label = 1 AND y.p::DECIMAL(20,12) >= g.i / 100) AS tp,
        count(*) FILTER (WHERE y.label = 0 AND y.p::DECIMAL(20,12) >= g.i / 100) AS fp,
        count(*) FILTER (WHERE y.label = 1 AND y.p::DECIMAL(20,12) < g.i / 100) AS fn
      FROM g LEFT JOIN y ON y.split = 'validation' GROUP BY g.threshold)
SELECT threshold, tp, fp, fn,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in ["telemetry", "bins", "collections", "driver_events", "trucks", "profiles", "bin_updates", "calendar"])

CONFORM_DEFAULTS_SQL = """
SELECT bin_id, coalesce(latitude, 10.0) AS latitude, coalesce(longitude, 76.3) AS longitude,
  coalesce(locality, 'Central') AS locality, coalesce(collection_zone, 'Z1') AS collection_zone,
  coalesce(area_type, 'Residential') AS area_type, coalesce(bin_capacity_liters, 800) AS bin_capacity_liters,
  coalesce(bin_type, 'Mixed') AS bin_type, installation_date, coalesce(demand_multiplier, 1.0) AS demand_multiplier,
  coalesce(sensor_noise_std_pct, 1.5) AS sensor_noise_std_pct, coalesce(service_window, '08:00-14:00') AS service_window,
  coalesce(active, true) AS active, coalesce(current_fill_level_pct, 20) AS current_fill_level_pct,
  last_collected_at, depot_id
FROM bins"""

UPDATE_BIN_FILLS_SQL = """
WITH e AS (SELECT bin_id, max_by({'f': current_fill_level_pct, 'p': last_collected_at},
                                  {'u': updated_at, 'i': update_id}) AS x
           FROM bin_updates WHERE current_fill_level_pct IS NOT NULL GROUP BY bin_id)
SELECT b.bin_id,
  CASE WHEN e.x IS NULL THEN b.current_fill_level_pct ELSE least(greatest(e.x.f, 0), 100) END AS current_fill_level_pct,
  coalesce(e.x.p, b.last_collected_at) AS last_collected_at
FROM bins b LEFT JOIN e USING (bin_id)"""

DISTANCE_MATRIX_SQL = """
SELECT t.depot_id, t.truck_id, b.bin_id,
  2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
FROM (SELECT t.depot_id, t.truck_id, b.bin_id,
        pow(sin(radians(b.latitude - t.depot_latitude) / 2), 2)
        + cos(radians(t.depot_latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - t.depot_longitude) / 2), 2) AS a
      FROM trucks t JOIN bins b ON b.depot_id = t.depot_id) x
JOIN trucks t USING (truck_id) JOIN bins b USING (bin_id)"""

_T = "t"  # the tiered stand-in readings of _STANDIN

CALENDAR_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT reading_id, timestamp FROM telemetry),
c AS (SELECT reading_id, hour(timestamp AT TIME ZONE 'UTC') AS hour,
        (isodow(timestamp AT TIME ZONE 'UTC') - 1) AS day_of_week, day(timestamp AT TIME ZONE 'UTC') AS day_of_month,
        month(timestamp AT TIME ZONE 'UTC') AS month, weekofyear(timestamp AT TIME ZONE 'UTC') AS week_of_year FROM r)
SELECT reading_id, hour, day_of_week, day_of_month, month, week_of_year,
  CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour < 6 OR hour >= 20 THEN 1 ELSE 0 END AS is_night,
  """ + _r("sin(2 * pi() * hour / 24)", 4) + """ AS hour_sin, """ + _r("cos(2 * pi() * hour / 24)", 4) + """ AS hour_cos,
  """ + _r("sin(2 * pi() * day_of_week / 7)", 4) + """ AS dow_sin, """ + _r("cos(2 * pi() * day_of_week / 7)", 4) + """ AS dow_cos,
  """ + _r("sin(2 * pi() * month / 12)", 4) + """ AS month_sin, """ + _r("cos(2 * pi() * month / 12)", 4) + """ AS month_cos
FROM c"""

WEATHER_CONDITION_SQL = """
SELECT DISTINCT reading_id,
  CASE WHEN coalesce(rainfall_mm, 0) > 1 THEN 'Rainy' WHEN coalesce(temperature_c, 28.5) > 32 THEN 'Hot'
       WHEN coalesce(temperature_c, 28.5) < 20 THEN 'Cold' ELSE 'Clear' END AS weather_condition
FROM telemetry"""

HOLIDAY_JOIN_SQL = """
WITH r AS (SELECT DISTINCT reading_id, timestamp FROM telemetry)
SELECT r.reading_id, coalesce(c.is_public_holiday, 0) AS is_holiday, coalesce(c.event_name, 'None') AS global_event
FROM r LEFT JOIN calendar c ON c.event_date = CAST(r.timestamp AT TIME ZONE 'UTC' AS DATE)"""

CHRONOLOGICAL_SPLIT_SQL = """
WITH span AS (SELECT min(epoch_us(timestamp)) AS t0, max(epoch_us(timestamp)) AS t1 FROM telemetry)
SELECT DISTINCT reading_id,
  CASE WHEN epoch_us(timestamp) < t0 + CAST(trunc((t1 - t0) * 0.70) AS BIGINT) THEN 'train'
       WHEN epoch_us(timestamp) < t0 + CAST(trunc((t1 - t0) * 0.85) AS BIGINT) THEN 'validation'
       ELSE 'test' END AS split
FROM telemetry, span"""

NORMALIZE_FORECAST_SQL = _STANDIN + """
SELECT reading_id, pred AS raw_predicted_fill_6h_pct, least(pred, 100) AS predicted_fill_6h_pct,
  greatest(pred - 100, 0) AS predicted_overflow_pct FROM t"""

HOURS_TO_FULL_SQL = _STANDIN + """
SELECT reading_id, pred - cur AS predicted_fill_growth_6h_pct, greatest(0, 100 - cur) AS remaining_capacity_pct,
  CASE WHEN cur >= 100 THEN 0 WHEN (pred - cur) / 6 > 0 THEN least(greatest(0, 100 - cur) / ((pred - cur) / 6), 999)
       ELSE 999 END AS estimated_hours_to_full
FROM t"""

OVERFLOW_FLAG_SQL = _STANDIN + """
SELECT reading_id,
  CASE WHEN least(greatest((pred - 80) / 30, 0), 1)::DECIMAL(20,12) >= 0.62 THEN 1 ELSE 0 END AS predicted_overflow,
  CASE WHEN least(greatest((pred - 80) / 30, 0), 1)::DECIMAL(20,12) >= 0.62 OR pred >= 95 THEN 1 ELSE 0 END
    AS live_predicted_overflow
FROM t"""

ESTIMATE_LOAD_SQL = _STANDIN + """
SELECT t.reading_id, t.bin_id, t.pred / 100 * coalesce(b.bin_capacity_liters, 800) AS estimated_waste_liters,
  0.55 * (t.pred / 100 * coalesce(b.bin_capacity_liters, 800)) AS estimated_waste_kg,
  """ + _r("coalesce(b.bin_capacity_liters, 800) * t.cur / 100 * 0.55", 1) + """ AS current_waste_kg
FROM t JOIN bins b USING (bin_id)"""

URGENCY_SCORE_SQL = _STANDIN + """,
u AS (SELECT *, """ + _r("""least(greatest(0.40 * least(pred, 100) + 0.35 * prob + 0.15 * cur
        + 10 * least(greatest(pred - cur, 0), 30) / 30 + CASE WHEN pred >= 100 THEN 5 ELSE 0 END, 0), 100)""", 2) + """
      AS score FROM t)
SELECT reading_id, risk_level,
  0.40 * score / 100 + 0.30 * prob / 100 + 0.15 * cur / 100 + 0.15 * least(pred, 110) / 110 AS urgency_score,
  CASE risk_level WHEN 'EMERGENCY' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END
    AS risk_rank
FROM u"""

LATEST_PER_BIN_SQL = """
SELECT bin_id, reading_id, timestamp, sensor_fill_level_pct, temperature_c, humidity_pct, rainfall_mm, is_holiday,
  local_event, sensor_anomaly, inflow_pct, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY bin_id ORDER BY timestamp DESC, reading_id DESC) AS k FROM telemetry)
WHERE k = 1"""

BIN_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM telemetry)
SELECT bin_id, position, reading_id, timestamp, sensor_fill_level_pct, temperature_c, humidity_pct, rainfall_mm
FROM (SELECT *, row_number() OVER (PARTITION BY bin_id ORDER BY timestamp DESC, reading_id DESC) AS position FROM r)
WHERE position <= 50"""

RECENT_LOGS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, bin_id, timestamp FROM telemetry),
c AS (SELECT DISTINCT id, bin_id, collected_at FROM collections WHERE collected_at IS NOT NULL)
SELECT * FROM (SELECT 'telemetry' AS log, row_number() OVER (ORDER BY timestamp DESC, reading_id DESC) AS position,
                 CAST(reading_id AS VARCHAR) AS record_id, bin_id, timestamp AS event_time FROM r) WHERE position <= 20
UNION ALL
SELECT * FROM (SELECT 'collections' AS log, row_number() OVER (ORDER BY collected_at DESC, id DESC) AS position,
                 id AS record_id, bin_id, collected_at AS event_time FROM c) WHERE position <= 20"""

COLLECTION_CANDIDATES_SQL = _PLAN + """,
m AS (SELECT *, (pred >= 100 OR prob >= 62 OR cur >= 95) AS is_mandatory,
        (cur >= 60 OR priority_score >= 30) AS is_additional,
        0.45 * priority_score + 0.30 * prob + 0.15 * cur + 0.10 * pred AS selection_score FROM t)
SELECT depot_id, bin_id, cur AS current_fill_pct, pred AS predicted_fill_6h_pct, prob AS overflow_probability_pct,
  priority_score, is_mandatory, is_additional, selection_score,
  row_number() OVER (PARTITION BY depot_id ORDER BY selection_score DESC, bin_id) AS candidate_rank
FROM m WHERE is_mandatory OR is_additional"""

PRIORITY_RANKING_SQL = _PLAN + """
SELECT depot_id, bin_id, priority_score,
  row_number() OVER (PARTITION BY depot_id ORDER BY priority_score DESC, bin_id) AS priority_rank,
  row_number() OVER (ORDER BY priority_score DESC, bin_id) AS global_rank
FROM t"""

INITIAL_STATE_SQL = _PLAN.replace("max_by(sensor_fill_level_pct, rk * -1) AS fill",
                                  "max_by(sensor_fill_level_pct, rk * -1) AS fill, max_by(timestamp, rk * -1) AS ts") \
    .replace("SELECT b.depot_id, b.bin_id, least(greatest(l.fill, 0), 100) AS cur, l.s6",
             "SELECT b.depot_id, b.bin_id, l.fill, l.ts, least(greatest(l.fill, 0), 100) AS cur, l.s6") + """
SELECT bin_id, ts AS timestamp, fill AS sensor_fill_level_pct, pred AS predicted_fill_6h_pct, risk_level,
  fill AS operational_fill_level_pct, 'PENDING' AS collection_status, NULL::VARCHAR AS assigned_truck,
  NULL::TIMESTAMPTZ AS collection_started_at, NULL::TIMESTAMPTZ AS collection_completed_at,
  NULL::TIMESTAMPTZ AS last_reset_at, 0 AS collection_count
FROM t"""

APPLY_ASSIGNMENTS_SQL = _PLAN + """,
ev AS (SELECT DISTINCT event_id, event_time, truck_id, bin_id, lower(trim(action)) AS action FROM driver_events),
a AS (SELECT bin_id, max_by(truck_id, (event_time, event_id)) AS truck FROM ev
      WHERE action = 'assign' AND event_time <= TIMESTAMPTZ '2025-03-28 00:00:00+00' GROUP BY bin_id)
SELECT t.bin_id, CASE WHEN a.truck IS NULL THEN 'PENDING' ELSE 'ASSIGNED' END AS collection_status,
  a.truck AS assigned_truck
FROM t LEFT JOIN a USING (bin_id)"""

BASELINE_ASSIGNMENT_SQL = DEPOT_DISPATCH_LIST_SQL.replace(
    "SELECT depot_id, rank, bin_id, priority_score, is_mandatory FROM f WHERE rank <= 8", """,
d AS (SELECT f.depot_id, f.bin_id, b.collection_zone, b.latitude, b.longitude FROM f JOIN bins b USING (bin_id)
      WHERE f.rank <= 8),
z AS (SELECT depot_id, home_zone, min(truck_id) AS zt FROM trucks GROUP BY depot_id, home_zone),
n AS (SELECT d.bin_id, min_by(tr.truck_id, (2 * 6371.0 * atan2(sqrt(x.a), sqrt(1 - x.a)), tr.truck_id)) AS nt
      FROM d JOIN trucks tr ON tr.depot_id = d.depot_id,
      LATERAL (SELECT pow(sin(radians(d.latitude - tr.depot_latitude) / 2), 2)
               + cos(radians(tr.depot_latitude)) * cos(radians(d.latitude))
                 * pow(sin(radians(d.longitude - tr.depot_longitude) / 2), 2) AS a) x
      GROUP BY d.bin_id)
SELECT d.depot_id, d.bin_id, coalesce(z.zt, n.nt) AS truck_id,
  CASE WHEN z.zt IS NOT NULL THEN 'zone' WHEN n.nt IS NOT NULL THEN 'nearest' END AS assigned_by
FROM d LEFT JOIN z ON z.depot_id = d.depot_id AND z.home_zone = d.collection_zone LEFT JOIN n USING (bin_id)""")

WITHIN_TOLERANCE_SQL = _LABELLED + """
SELECT count(*) AS rows, count(*) FILTER (WHERE abs(actual - pred) <= 5) AS within,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE abs(actual - pred) <= 5) / count(*) END AS pct_within
FROM y WHERE split = 'test'"""

ERROR_BY_AREA_SQL = _LABELLED + """
SELECT b.area_type, avg(abs(actual - pred)) AS mean_error, median(abs(actual - pred)) AS median_error,
  max(abs(actual - pred)) AS max_error, count(*) AS rows
FROM y LEFT JOIN bins b USING (bin_id) WHERE split = 'test' GROUP BY b.area_type"""

CLASS_WEIGHTS_SQL = _LABELLED + """,
g AS (SELECT label, count(*) AS row_count FROM y WHERE split = 'train' GROUP BY label)
SELECT label, row_count, (SELECT sum(row_count) FROM g) / (2 * row_count) AS weight FROM g"""

MEAN_FILL_BY_SQL = """
WITH r AS (SELECT DISTINCT * FROM telemetry)
SELECT 'hour' AS dimension, CAST(hour(timestamp AT TIME ZONE 'UTC') AS VARCHAR) AS value,
  avg(sensor_fill_level_pct) AS mean_fill, count(*) AS rows FROM r GROUP BY 2
UNION ALL
SELECT 'area_type', b.area_type, avg(r.sensor_fill_level_pct), count(*) FROM r JOIN bins b USING (bin_id) GROUP BY 2"""

LIST_BINS_SQL = "SELECT * FROM bins"

IMPUTE_MEDIAN_SQL = """
WITH span AS (SELECT min(epoch_us(timestamp)) AS t0, max(epoch_us(timestamp)) AS t1 FROM telemetry),
r AS (SELECT DISTINCT reading_id, timestamp, temperature_c, humidity_pct, rainfall_mm FROM telemetry),
tr AS (SELECT r.* FROM r, span WHERE epoch_us(r.timestamp) < t0 + CAST(trunc((t1 - t0) * 0.70) AS BIGINT)),
m AS (SELECT median(temperature_c) AS mt, median(humidity_pct) AS mh, median(rainfall_mm) AS mr FROM tr)
SELECT reading_id, coalesce(temperature_c, mt) AS temperature_c, coalesce(humidity_pct, mh) AS humidity_pct,
  coalesce(rainfall_mm, mr) AS rainfall_mm FROM r, m"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'telemetry' AS table_name, 'duplicate_key' AS rule, CAST(reading_id AS VARCHAR) AS key_value, count(*) AS row_count
  FROM telemetry GROUP BY reading_id HAVING count(*) > 1
UNION ALL SELECT 'telemetry', 'unknown_bin', CAST(reading_id AS VARCHAR), count(*) FROM telemetry
  WHERE bin_id NOT IN (SELECT bin_id FROM bins) GROUP BY reading_id
UNION ALL SELECT 'collections', 'duplicate_key', id, count(*) FROM collections GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'collections', 'unknown_bin', id, count(*) FROM collections
  WHERE bin_id NOT IN (SELECT bin_id FROM bins) GROUP BY id
UNION ALL SELECT 'collections', 'unknown_driver', id, count(*) FROM collections
  WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM profiles) GROUP BY id
UNION ALL SELECT 'profiles', 'bad_role', id, count(*) FROM profiles
  WHERE role NOT IN ('admin', 'driver', 'operator') GROUP BY id
UNION ALL SELECT 'profiles', 'duplicate_email', email, count(*) FROM profiles GROUP BY email HAVING count(*) > 1"""

BASELINE_ROUTES_SQL = "WITH ba AS (" + BASELINE_ASSIGNMENT_SQL.strip() + """),
s AS (SELECT ba.depot_id, ba.truck_id, ba.bin_id, b.latitude, b.longitude, t.depot_latitude AS slat,
        t.depot_longitude AS slon, t.fuel_efficiency_km_per_liter AS eff,
        row_number() OVER (PARTITION BY ba.truck_id ORDER BY ba.bin_id) AS k
      FROM ba JOIN bins b USING (bin_id) JOIN trucks t USING (truck_id) WHERE ba.truck_id IS NOT NULL),
p AS (SELECT *, coalesce(lag(latitude) OVER w, slat) AS plat, coalesce(lag(longitude) OVER w, slon) AS plon,
        k = max(k) OVER (PARTITION BY truck_id) AS last
      FROM s WINDOW w AS (PARTITION BY truck_id ORDER BY k)),
h AS (SELECT *, pow(sin(radians(latitude - plat) / 2), 2) + cos(radians(plat)) * cos(radians(latitude))
                  * pow(sin(radians(longitude - plon) / 2), 2) AS a,
        pow(sin(radians(slat - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(slat))
                  * pow(sin(radians(slon - longitude) / 2), 2) AS ra FROM p),
g AS (SELECT depot_id, truck_id, count(*)::INTEGER AS stops,
        sum(2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)))
          + sum(CASE WHEN last THEN 2 * 6371.0 * atan2(sqrt(ra), sqrt(1 - ra)) ELSE 0 END) AS distance_km,
        any_value(eff) AS eff FROM h GROUP BY depot_id, truck_id)
SELECT depot_id, truck_id, stops, distance_km, distance_km / eff AS fuel_liters,
  distance_km / 30 + stops * 5.0 / 60 AS route_time_hours,
  100 * (distance_km / eff) + 15 * distance_km + 500 AS total_cost
FROM g"""

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, c.column_name, c.null_count, "
    f"(SELECT count(*) FROM {t}) AS row_count, (SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys "
    f"FROM (UNPIVOT (SELECT {', '.join(f'count(*) FILTER (WHERE {c} IS NULL) AS {c}' for c in cols)} FROM {t}) "
    f"ON COLUMNS(*) INTO NAME column_name VALUE null_count) c) WHERE null_count > 0"
    for t, k, cols in [
        ("telemetry", "reading_id", ["reading_id", "bin_id", "timestamp", "sensor_fill_level_pct", "temperature_c",
                                     "humidity_pct", "rainfall_mm", "is_holiday", "local_event", "sensor_anomaly",
                                     "inflow_pct", "received_at"]),
        ("bins", "bin_id", ["bin_id", "latitude", "longitude", "locality", "collection_zone", "area_type",
                            "bin_capacity_liters", "bin_type", "installation_date", "demand_multiplier",
                            "sensor_noise_std_pct", "service_window", "active", "current_fill_level_pct",
                            "last_collected_at", "depot_id"]),
        ("collections", "id", ["id", "bin_id", "driver_id", "collected_at", "fill_level_before_pct",
                               "fill_level_after_pct", "collected_weight_kg", "route_stop_number", "notes",
                               "created_at"]),
        ("driver_events", "event_id", ["event_id", "event_time", "truck_id", "bin_id", "action"]),
        ("trucks", "truck_id", ["truck_id", "home_zone", "truck_capacity_kg", "fuel_efficiency_km_per_liter",
                                "depot_latitude", "depot_longitude", "available_from", "available_until", "active",
                                "depot_id"]),
        ("profiles", "id", ["id", "email", "full_name", "role", "phone"]),
        ("bin_updates", "update_id", ["update_id", "bin_id", "updated_at", "locality", "collection_zone",
                                      "area_type", "bin_capacity_liters", "bin_type", "service_window", "active",
                                      "current_fill_level_pct", "last_collected_at"]),
        ("calendar", "event_date", ["event_date", "event_name", "event_scope", "is_public_holiday"]),
    ])

DESCRIBE_FILL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
    f"max({c}) AS max FROM telemetry"
    for c in ["sensor_fill_level_pct", "temperature_c", "humidity_pct", "rainfall_mm", "inflow_pct"])

FILL_HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT reading_id, sensor_fill_level_pct AS x FROM telemetry),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM r),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(50, CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER) + 1) END
        AS bucket FROM r, s),
g AS (SELECT range + 1 AS bucket FROM range(50))
SELECT g.bucket::INTEGER AS bucket, lo + (g.bucket - 1) * ((hi - lo) / 50) AS lower, lo + g.bucket * ((hi - lo) / 50) AS upper,
  count(b.bucket) AS count
FROM g CROSS JOIN s LEFT JOIN b ON b.bucket = g.bucket GROUP BY g.bucket, lo, hi"""

UPSERT_BINS_SQL = """
WITH u AS (SELECT bin_id,
  """ + ",\n  ".join(f"max_by({c}, (updated_at, update_id)) FILTER (WHERE {c} IS NOT NULL) AS u_{c}" for c in [
    "locality", "collection_zone", "area_type", "bin_capacity_liters", "bin_type", "service_window", "active",
    "current_fill_level_pct", "last_collected_at"]) + """
  FROM bin_updates GROUP BY bin_id)
SELECT coalesce(b.bin_id, u.bin_id) AS bin_id, b.latitude, b.longitude,
  coalesce(u.u_locality, b.locality) AS locality, coalesce(u.u_collection_zone, b.collection_zone) AS collection_zone,
  coalesce(u.u_area_type, b.area_type) AS area_type,
  coalesce(u.u_bin_capacity_liters, b.bin_capacity_liters) AS bin_capacity_liters,
  coalesce(u.u_bin_type, b.bin_type) AS bin_type, b.installation_date, b.demand_multiplier, b.sensor_noise_std_pct,
  coalesce(u.u_service_window, b.service_window) AS service_window, coalesce(u.u_active, b.active) AS active,
  coalesce(u.u_current_fill_level_pct, b.current_fill_level_pct) AS current_fill_level_pct,
  coalesce(u.u_last_collected_at, b.last_collected_at) AS last_collected_at, b.depot_id
FROM bins b FULL OUTER JOIN u ON u.bin_id = b.bin_id"""

SEARCH_BINS_SQL = _PLAN + """
SELECT b.bin_id, b.locality, b.collection_zone, b.area_type, t.risk_level FROM bins b LEFT JOIN t USING (bin_id)"""

OVERFLOW_SHARE_SQL = _STANDIN + """
SELECT count(*) AS readings,
  count(*) FILTER (WHERE least(greatest((pred - 80) / 30, 0), 1)::DECIMAL(20,12) >= 0.62) AS flagged,
  100.0 * count(*) FILTER (WHERE least(greatest((pred - 80) / 30, 0), 1)::DECIMAL(20,12) >= 0.62) / count(*)
    AS flagged_pct
FROM t"""

ROC_AUC_SQL = _LABELLED + """,
te AS (SELECT label, p FROM y WHERE split = 'test'),
pos AS (SELECT p FROM te WHERE label = 1), neg AS (SELECT p FROM te WHERE label = 0),
w AS (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0 END) AS wins
      FROM pos CROSS JOIN neg)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
  CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
       THEN wins / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc
FROM w"""

SELECT_THRESHOLD_SQL = "WITH sw AS (" + THRESHOLD_SWEEP_SQL.strip() + """),
m AS (SELECT bool_or(recall >= 0.95) AS met FROM sw)
SELECT threshold, precision, recall, f1, m.met AS met_recall_target
FROM sw, m WHERE NOT m.met OR recall >= 0.95
ORDER BY f1 DESC, precision DESC, threshold LIMIT 1"""

WORST_PREDICTIONS_SQL = _LABELLED + """
SELECT row_number() OVER (ORDER BY abs(actual - pred) DESC, reading_id) AS rank, reading_id, bin_id,
  actual AS actual_fill_6h, pred AS predicted_fill_6h, abs(actual - pred) AS absolute_error
FROM y WHERE split = 'test' QUALIFY rank <= 20"""

PREDICTION_AUDIT_SQL = _LABELLED + """
SELECT y.reading_id, y.bin_id, y.timestamp, y.sensor_fill_level_pct, b.area_type, actual AS actual_fill_6h,
  pred AS predicted_fill_6h, abs(actual - pred) AS absolute_error, p AS overflow_probability,
  label AS target_overflow_6h, ((p::DECIMAL(20,12) >= 0.62) = (label = 1)) AS correct
FROM y LEFT JOIN bins b USING (bin_id) WHERE split = 'test'"""

COLLECTION_LIFECYCLE_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_time, truck_id, bin_id, lower(trim(action)) AS action FROM driver_events),
u AS (SELECT * FROM e WHERE action IN ('assign', 'start', 'complete')),
k AS (SELECT *, last_value(CASE WHEN action = 'assign' THEN truck_id END IGNORE NULLS)
               OVER (PARTITION BY bin_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS cur_truck FROM u),
j AS (SELECT *, action = 'assign' OR coalesce(truck_id = cur_truck, false) AS ok FROM k)
SELECT bin_id,
  max_by(truck_id, (event_time, event_id)) FILTER (WHERE action = 'assign') AS assigned_truck,
  coalesce(CASE max_by(action, (event_time, event_id)) FILTER (WHERE ok)
             WHEN 'assign' THEN 'ASSIGNED' WHEN 'start' THEN 'IN PROGRESS' WHEN 'complete' THEN 'COLLECTED' END,
           'PENDING') AS collection_status,
  max(event_time) FILTER (WHERE ok AND action = 'start') AS collection_started_at,
  max(event_time) FILTER (WHERE ok AND action = 'complete') AS collection_completed_at,
  max(event_time) FILTER (WHERE ok AND action = 'complete') AS last_reset_at,
  (count(*) FILTER (WHERE ok AND action = 'complete'))::INTEGER AS collection_count,
  count(*) FILTER (WHERE ok AND action <> 'assign') AS accepted_events,
  count(*) FILTER (WHERE NOT ok) AS rejected_events
FROM j GROUP BY bin_id"""

IMPUTE_MODE_SQL = """
WITH span AS (SELECT min(epoch_us(timestamp)) AS t0, max(epoch_us(timestamp)) AS t1 FROM telemetry),
r AS (SELECT DISTINCT t.reading_id, t.timestamp, b.service_window, b.bin_type
      FROM telemetry t LEFT JOIN bins b USING (bin_id)),
tr AS (SELECT r.* FROM r, span WHERE epoch_us(r.timestamp) < t0 + CAST(trunc((t1 - t0) * 0.70) AS BIGINT)),
ms AS (SELECT service_window AS v FROM tr WHERE service_window IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, v LIMIT 1),
mb AS (SELECT bin_type AS v FROM tr WHERE bin_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT reading_id, coalesce(service_window, (SELECT v FROM ms)) AS service_window,
  coalesce(bin_type, (SELECT v FROM mb)) AS bin_type FROM r"""

_LIVE = """
WITH r AS (SELECT DISTINCT * FROM telemetry WHERE timestamp <= TIMESTAMPTZ '2025-03-28 00:00:00+00'),
k AS (SELECT *, row_number() OVER (PARTITION BY bin_id ORDER BY timestamp DESC, reading_id DESC) AS rk FROM r),
l AS (SELECT bin_id, max_by(sensor_fill_level_pct, -rk) AS fill, sum(coalesce(inflow_pct, 0)) AS s6
      FROM k WHERE rk <= 6 GROUP BY bin_id),
c AS (SELECT b.depot_id, b.bin_id, b.latitude, b.longitude, """ + _r("least(greatest(l.fill, 0), 100)", 1) + """ AS cur, l.s6
      FROM bins b JOIN l USING (bin_id)),
p AS (SELECT *, least(100, cur + s6) AS pred FROM c),
q AS (SELECT *, 100 * least(greatest((pred - 80) / 30, 0), 1) AS prob FROM p),
f AS (SELECT *, (cur >= 80 OR pred >= 90 OR prob >= 62 OR cur >= 90 OR pred >= 100 OR prob >= 85 OR cur >= 100) AS prim,
        bool_or(cur >= 80 OR pred >= 90 OR prob >= 62) OVER (PARTITION BY depot_id) AS any_prim,
        bool_or(cur >= 60) OVER (PARTITION BY depot_id) AS any_60,
        row_number() OVER (PARTITION BY depot_id ORDER BY cur DESC, bin_id) AS fr FROM q),
g AS (SELECT *, CASE WHEN any_prim THEN 'none' WHEN any_60 THEN 'fullest_3' ELSE 'fullest_1' END AS fallback,
        CASE WHEN any_prim THEN prim WHEN any_60 THEN cur >= 60 AND fr <= 3 ELSE fr = 1 END AS is_primary FROM f),
targets AS (SELECT depot_id, bin_id, latitude, longitude, cur AS current_fill_pct,
              CASE WHEN is_primary THEN 'primary' WHEN cur >= 50 THEN 'corridor' END AS target_type, fallback
            FROM g WHERE is_primary OR cur >= 50)
"""

ROUTE_TARGETS_SQL = _LIVE + "SELECT depot_id, bin_id, current_fill_pct, target_type, fallback FROM targets"


def _hav(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    a = (f"pow(sin(radians({b_lat} - {a_lat}) / 2), 2) + cos(radians({a_lat})) * cos(radians({b_lat}))"
         f" * pow(sin(radians({b_lon} - {a_lon}) / 2), 2)")
    return f"(2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - ({a}))))"


NEAREST_NEIGHBOR_TOUR_SQL = "WITH RECURSIVE " + _LIVE.strip()[len("WITH "):] + """,
starts AS (SELECT depot_id, min_by(depot_latitude, truck_id) AS slat, min_by(depot_longitude, truck_id) AS slon
           FROM trucks GROUP BY depot_id),
prim AS (SELECT t.* FROM targets t WHERE target_type = 'primary'),
n AS (SELECT depot_id, count(*) AS n FROM prim GROUP BY depot_id),
tour(depot_id, seq, bin_id, lat, lon, visited, leg_km) AS (
  SELECT s.depot_id, 0, NULL::VARCHAR, s.slat, s.slon, []::VARCHAR[], 0.0::DOUBLE FROM starts s JOIN n USING (depot_id)
  UNION ALL
  SELECT t.depot_id, t.seq + 1, x.bin_id, x.latitude, x.longitude, list_append(t.visited, x.bin_id), x.d
  FROM tour t JOIN n ON n.depot_id = t.depot_id,
  LATERAL (SELECT p.bin_id, p.latitude, p.longitude, """ + _hav("t.lat", "t.lon", "p.latitude", "p.longitude") + """ AS d
           FROM prim p WHERE p.depot_id = t.depot_id AND NOT list_contains(t.visited, p.bin_id)
           ORDER BY d, p.bin_id LIMIT 1) x
  WHERE t.seq < n.n)
SELECT depot_id, seq AS sequence, bin_id, leg_km FROM tour WHERE seq > 0"""


def _bearing(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    return (f"atan2(sin(radians({b_lon} - {a_lon})) * cos(radians({b_lat})), "
            f"cos(radians({a_lat})) * sin(radians({b_lat})) - sin(radians({a_lat})) * cos(radians({b_lat}))"
            f" * cos(radians({b_lon} - {a_lon})))")


_CORRIDOR = NEAREST_NEIGHBOR_TOUR_SQL.replace(
    "SELECT depot_id, seq AS sequence, bin_id, leg_km FROM tour WHERE seq > 0", "") + """,
tp AS (SELECT depot_id, seq, bin_id, lat, lon, leg_km FROM tour WHERE seq > 0),
legs AS (SELECT tp.depot_id, tp.seq AS leg, coalesce(lag(tp.lat) OVER w, s.slat) AS a_lat,
           coalesce(lag(tp.lon) OVER w, s.slon) AS a_lon, tp.lat AS b_lat, tp.lon AS b_lon
         FROM tp JOIN starts s USING (depot_id) WINDOW w AS (PARTITION BY tp.depot_id ORDER BY tp.seq)
         UNION ALL
         SELECT tp.depot_id, max(tp.seq) + 1, max_by(tp.lat, tp.seq), max_by(tp.lon, tp.seq), any_value(s.slat),
           any_value(s.slon)
         FROM tp JOIN starts s USING (depot_id) GROUP BY tp.depot_id),
pairs AS (SELECT c.depot_id, c.bin_id, c.latitude AS c_lat, c.longitude AS c_lon, l.*
          FROM targets c JOIN legs l USING (depot_id)
          WHERE c.target_type = 'corridor'
            AND c.latitude BETWEEN least(l.a_lat, l.b_lat) - 0.003 AND greatest(l.a_lat, l.b_lat) + 0.003
            AND c.longitude BETWEEN least(l.a_lon, l.b_lon) - 0.003 AND greatest(l.a_lon, l.b_lon) + 0.003),
dd AS (SELECT *, """ + _hav("a_lat", "a_lon", "c_lat", "c_lon") + """ AS d_ac,
         """ + _hav("a_lat", "a_lon", "b_lat", "b_lon") + """ AS d_ab,
         """ + _hav("c_lat", "c_lon", "b_lat", "b_lon") + """ AS d_cb,
         """ + _bearing("a_lat", "a_lon", "c_lat", "c_lon") + " - " + _bearing("a_lat", "a_lon", "b_lat", "b_lon") + """ AS dth
       FROM pairs),
xt AS (SELECT *, abs(6371.0 * asin(least(greatest(sin(d_ac / 6371.0) * sin(dth), -1), 1))) AS xt0 FROM dd),
mm AS (SELECT *,
         CASE WHEN d_ac < 1e-6 THEN 0 WHEN d_ab < 1e-6 THEN d_ac ELSE xt0 END AS cross_km,
         CASE WHEN d_ac < 1e-6 THEN 0 WHEN d_ab < 1e-6 THEN 0
              ELSE 6371.0 * acos(least(greatest(cos(d_ac / 6371.0) / cos(xt0 / 6371.0), -1), 1)) END AS along_km,
         greatest(0, d_ac + d_cb - d_ab) AS detour_km FROM xt),
ok AS (SELECT * FROM mm WHERE along_km >= 0.15 * d_ab AND along_km <= 0.85 * d_ab AND cross_km <= 0.35
         AND detour_km <= 0.35 QUALIFY row_number() OVER (PARTITION BY depot_id, bin_id ORDER BY leg) = 1),
corridor AS (SELECT depot_id, bin_id, leg, row_number() OVER (PARTITION BY depot_id, leg ORDER BY along_km, bin_id)
               AS order_in_leg, along_km, cross_km, detour_km, c_lat, c_lon FROM ok)
"""

CORRIDOR_JOIN_SQL = _CORRIDOR + """
SELECT depot_id, bin_id, leg, order_in_leg, along_km, cross_km, detour_km FROM corridor"""

_LIVE_STOPS = _CORRIDOR + """,
st AS (SELECT depot_id, NULL::VARCHAR AS bin_id, 0 AS leg, 0 AS kind, 0 AS oil, slat AS lat, slon AS lon,
         'depot_start' AS type FROM starts WHERE depot_id IN (SELECT depot_id FROM tp)
       UNION ALL SELECT depot_id, bin_id, leg, 0, order_in_leg, c_lat, c_lon, 'on_the_way_collection' FROM corridor
       UNION ALL SELECT depot_id, bin_id, seq, 1, 0, lat, lon, 'primary_collection' FROM tp
       UNION ALL SELECT depot_id, NULL, 1000000000, 2, 0, slat, slon, 'depot_return' FROM starts
                 WHERE depot_id IN (SELECT depot_id FROM tp)),
sn AS (SELECT *, row_number() OVER (PARTITION BY depot_id ORDER BY leg, kind, oil) - 1 AS stop_number FROM st),
sd AS (SELECT *, coalesce(""" + _hav("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon") + """, 0) AS dprev
       FROM sn WINDOW w AS (PARTITION BY depot_id ORDER BY stop_number)),
sc AS (SELECT *, sum(dprev) OVER w AS cum, sum(CASE WHEN bin_id IS NOT NULL THEN 1 ELSE 0 END) OVER w AS nbins
       FROM sd WINDOW w AS (PARTITION BY depot_id ORDER BY stop_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

PLAN_LIVE_ROUTE_SQL = _LIVE_STOPS + """
SELECT depot_id, stop_number::INTEGER AS stop_number, type, bin_id, """ + _r("dprev", 2) + """ AS distance_from_prev_km,
  """ + _r("cum", 2) + """ AS cumulative_distance_km, """ + _r("cum / 30 * 60 + 5 * nbins", 1) + """ AS eta_minutes
FROM sc"""

ROUTE_SAVINGS_SQL = _LIVE_STOPS + """,
j AS (SELECT sc.*, coalesce(b.bin_capacity_liters, 800) AS cap, t.current_fill_pct AS cur
      FROM sc LEFT JOIN bins b ON b.bin_id = sc.bin_id
              LEFT JOIN targets t ON t.depot_id = sc.depot_id AND t.bin_id = sc.bin_id),
gs AS (SELECT depot_id, count(bin_id)::INTEGER AS total_collection_stops,
        count(*) FILTER (WHERE type = 'primary_collection')::INTEGER AS primary_stops_count,
        count(*) FILTER (WHERE type = 'on_the_way_collection')::INTEGER AS on_the_way_stops_count,
        """ + _r("max(cum)", 2) + """ AS km, max(cum / 30 * 60 + 5 * nbins) AS eta,
        sum(CASE WHEN bin_id IS NOT NULL THEN cap * cur / 100 END) AS litres FROM j GROUP BY depot_id),
hs AS (SELECT *, km * 0.22 AS fuel, 42.5 * 0.22 * 1.15 AS base FROM gs)
SELECT depot_id, total_collection_stops, primary_stops_count, on_the_way_stops_count, km AS total_route_distance_km,
  """ + _r("eta", 1) + """ AS estimated_duration_minutes, """ + _r("coalesce(litres, 0)", 1) + """ AS total_waste_collected_liters,
  """ + _r("greatest(0, 42.5 - km)", 2) + """ AS distance_saved_km, """ + _r("fuel", 2) + """ AS fuel_consumed_liters,
  """ + _r("greatest(0, base - fuel)", 2) + """ AS fuel_saved_liters,
  """ + _r("100 * greatest(0, base - fuel) / base", 1) + """ AS fuel_savings_pct,
  """ + _r("100 * greatest(0, base - fuel)", 2) + """ AS estimated_cost_savings
FROM hs"""

BIN_ROUTE_OVERLAY_SQL = _LIVE_STOPS + """,
tiers AS (SELECT depot_id, bin_id, cur,
            CASE WHEN cur >= 100 OR pred >= 100 OR prob >= 85 THEN 'EMERGENCY'
                 WHEN pred >= 90 OR prob >= 62 OR cur >= 90 THEN 'CRITICAL'
                 WHEN pred >= 75 OR prob >= 40 OR cur >= 75 THEN 'HIGH'
                 WHEN pred >= 50 OR cur >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level FROM q)
SELECT t.depot_id, t.bin_id, s.stop_number::INTEGER AS stop_number, t.risk_level,
  CASE WHEN t.cur >= 100 OR t.risk_level = 'EMERGENCY' THEN 'emergency'
       WHEN t.cur >= 90 OR t.risk_level = 'CRITICAL' THEN 'critical'
       WHEN t.cur >= 75 OR t.risk_level = 'HIGH' THEN 'high'
       WHEN t.cur >= 50 OR t.risk_level = 'MEDIUM' THEN 'medium' ELSE 'low' END AS display_level,
  CASE WHEN s.stop_number IS NOT NULL THEN '#' || CAST(s.stop_number AS VARCHAR)
       ELSE CAST(CAST(""" + _r("t.cur", 0) + """ AS BIGINT) AS VARCHAR) || '%' END AS label
FROM tiers t LEFT JOIN (SELECT depot_id, bin_id, stop_number FROM sc WHERE bin_id IS NOT NULL) s USING (depot_id, bin_id)"""

_CANDIDATES = _PLAN + """,
m AS (SELECT *, (pred >= 100 OR prob >= 62 OR cur >= 95) AS is_mandatory,
        0.45 * priority_score + 0.30 * prob + 0.15 * cur + 0.10 * pred AS sel FROM t),
f AS (SELECT *, row_number() OVER (PARTITION BY depot_id ORDER BY sel DESC, bin_id) AS rank
      FROM m WHERE is_mandatory OR cur >= 60 OR priority_score >= 30),
cand AS (SELECT f.depot_id, f.bin_id, f.cur, f.pred, f.prob, f.priority_score, f.risk_level, b.collection_zone,
           b.latitude, b.longitude, 0.55 * f.pred / 100 * coalesce(b.bin_capacity_liters, 800) AS kg,
           0.40 * f.priority_score / 100 + 0.30 * f.prob / 100 + 0.15 * f.cur / 100 + 0.15 * least(f.pred, 110) / 110
             AS urgency,
           CASE f.risk_level WHEN 'EMERGENCY' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END
             AS risk_rank
         FROM f JOIN bins b ON b.bin_id = f.bin_id WHERE f.rank <= 8)
"""

FLEET_ASSIGNMENT_SQL = "WITH RECURSIVE " + _CANDIDATES.strip()[len("WITH "):] + """,
ordered AS (SELECT *, row_number() OVER (PARTITION BY depot_id ORDER BY risk_rank, urgency DESC, bin_id) AS k FROM cand),
tr AS (SELECT depot_id, list(truck_id ORDER BY truck_id) AS ids, list(truck_capacity_kg ORDER BY truck_id) AS caps,
         list(home_zone ORDER BY truck_id) AS zones, list(depot_latitude ORDER BY truck_id) AS tlat,
         list(depot_longitude ORDER BY truck_id) AS tlon FROM trucks GROUP BY depot_id),
plans AS (SELECT d.depot_id, coalesce(tr.ids, []::VARCHAR[]) AS ids, coalesce(tr.caps, []::DOUBLE[]) AS caps,
            coalesce(tr.zones, []::VARCHAR[]) AS zones, coalesce(tr.tlat, []::DOUBLE[]) AS tlat,
            coalesce(tr.tlon, []::DOUBLE[]) AS tlon
          FROM (SELECT DISTINCT depot_id FROM ordered) d LEFT JOIN tr USING (depot_id)),
steps(depot_id, k, loads, used, bin_id, truck_id, kg, load_after) AS (
  SELECT depot_id, 0, list_transform(caps, lambda x: 0.0::DOUBLE), list_transform(caps, lambda x: false),
    NULL::VARCHAR, NULL::VARCHAR, NULL::DOUBLE, NULL::DOUBLE FROM plans
  UNION ALL
  SELECT s.depot_id, s.k + 1,
    list_transform(range(1, len(p.ids) + 1), lambda i: CASE WHEN i = x.idx THEN s.loads[i] + o.kg ELSE s.loads[i] END),
    list_transform(range(1, len(p.ids) + 1), lambda i: s.used[i] OR i = x.idx),
    o.bin_id, p.ids[x.idx], o.kg, CASE WHEN x.idx IS NOT NULL THEN s.loads[x.idx] + o.kg END
  FROM steps s JOIN ordered o ON o.depot_id = s.depot_id AND o.k = s.k + 1 JOIN plans p ON p.depot_id = s.depot_id,
  LATERAL (SELECT list_transform(range(1, len(p.ids) + 1), lambda i:
             CASE WHEN s.loads[i] + o.kg <= p.caps[i]
                  THEN """ + _hav("p.tlat[i]", "p.tlon[i]", "o.latitude", "o.longitude") + """
                       + CASE WHEN p.zones[i] = o.collection_zone THEN 0 ELSE 2 END
                       + CASE WHEN s.used[i] THEN -5 ELSE 5 END + 5 * s.loads[i] / p.caps[i]
                  ELSE 'Infinity'::DOUBLE END) AS costs) c,
  LATERAL (SELECT CASE WHEN len(c.costs) > 0 AND list_min(c.costs) < 'Infinity'::DOUBLE
                       THEN list_position(c.costs, list_min(c.costs)) END AS idx) x)
SELECT depot_id, k::INTEGER AS assignment_order, bin_id, truck_id, kg AS estimated_waste_kg, load_after AS truck_load_kg
FROM steps WHERE k > 0"""

_ASSIGNED = (FLEET_ASSIGNMENT_SQL.replace(
    "SELECT depot_id, k::INTEGER AS assignment_order, bin_id, truck_id, kg AS estimated_waste_kg, load_after AS truck_load_kg\nFROM steps WHERE k > 0",
    "") + """,
asg AS (SELECT s.depot_id, s.truck_id, s.bin_id, o.latitude AS lat, o.longitude AS lon, o.risk_level, o.prob,
          o.priority_score, o.urgency
        FROM steps s JOIN ordered o ON o.depot_id = s.depot_id AND o.bin_id = s.bin_id
        WHERE s.k > 0 AND s.truck_id IS NOT NULL),
tn AS (SELECT a.depot_id, a.truck_id, count(*) AS n, any_value(t.depot_latitude) AS slat,
         any_value(t.depot_longitude) AS slon FROM asg a JOIN trucks t USING (truck_id) GROUP BY a.depot_id, a.truck_id),
route(depot_id, truck_id, seq, lat, lon, elapsed, visited, bin_id, decision, d) AS (
  SELECT depot_id, truck_id, 0, slat, slon, 0.0::DOUBLE, []::VARCHAR[], NULL::VARCHAR, NULL::VARCHAR, NULL::DOUBLE FROM tn
  UNION ALL
  SELECT r.depot_id, r.truck_id, r.seq + 1, nx.lat, nx.lon, r.elapsed + nx.d / 30 + 5.0 / 60,
    list_append(r.visited, nx.bin_id), nx.bin_id, nx.decision, nx.d
  FROM route r JOIN tn ON tn.truck_id = r.truck_id,
  LATERAL (
    SELECT c.* FROM (
      SELECT 1 AS pri, a.bin_id, a.lat, a.lon, """ + _hav("r.lat", "r.lon", "a.lat", "a.lon") + """ AS d,
        'OPPORTUNISTIC_ON_WAY' AS decision,
        """ + _hav("r.lat", "r.lon", "a.lat", "a.lon") + " + " + _hav("a.lat", "a.lon", "e.lat", "e.lon") + " - "
    + _hav("r.lat", "r.lon", "e.lat", "e.lon") + """ AS o1, 0.0 AS o2, a.bin_id AS o3
      FROM asg a, (SELECT x.* FROM asg x WHERE x.truck_id = r.truck_id AND x.risk_level = 'EMERGENCY'
                   AND NOT list_contains(r.visited, x.bin_id)
                   ORDER BY x.prob DESC, x.priority_score DESC, x.bin_id LIMIT 1) e
      WHERE a.truck_id = r.truck_id AND NOT list_contains(r.visited, a.bin_id) AND a.bin_id <> e.bin_id
        AND """ + _hav("r.lat", "r.lon", "a.lat", "a.lon") + " + " + _hav("a.lat", "a.lon", "e.lat", "e.lon") + " - "
    + _hav("r.lat", "r.lon", "e.lat", "e.lon") + """ <= 0.8
        AND r.elapsed + (""" + _hav("r.lat", "r.lon", "a.lat", "a.lon") + " + " + _hav("a.lat", "a.lon", "e.lat", "e.lon") + """) / 30 <= 1
      UNION ALL
      SELECT 2, x.bin_id, x.lat, x.lon, """ + _hav("r.lat", "r.lon", "x.lat", "x.lon") + """, 'EMERGENCY_PRIORITY',
        -x.prob, -x.priority_score, x.bin_id
      FROM asg x WHERE x.truck_id = r.truck_id AND x.risk_level = 'EMERGENCY' AND NOT list_contains(r.visited, x.bin_id)
      UNION ALL
      SELECT 3, a.bin_id, a.lat, a.lon, """ + _hav("r.lat", "r.lon", "a.lat", "a.lon") + """, 'COST_OPTIMIZED',
        """ + _hav("r.lat", "r.lon", "a.lat", "a.lon") + """ - 4 * a.urgency, 0.0, a.bin_id
      FROM asg a WHERE a.truck_id = r.truck_id AND NOT list_contains(r.visited, a.bin_id)
        AND NOT EXISTS (SELECT 1 FROM asg y WHERE y.truck_id = r.truck_id AND y.risk_level = 'EMERGENCY'
                        AND NOT list_contains(r.visited, y.bin_id))
    ) c ORDER BY c.pri, c.o1, c.o2, c.o3 LIMIT 1) nx
  WHERE r.seq < tn.n)
""")

EMERGENCY_ROUTE_SQL = _ASSIGNED + """
SELECT depot_id, truck_id, seq::INTEGER AS stop_sequence, bin_id, decision AS route_decision,
  d AS travel_distance_to_stop_km FROM route WHERE seq > 0"""

_TOTALS = _ASSIGNED + """,
rs AS (SELECT r.depot_id, r.truck_id, r.seq AS stop_sequence, r.bin_id, r.decision AS route_decision,
         r.d AS travel_distance_to_stop_km, r.lat, r.lon FROM route r WHERE r.seq > 0),
per AS (SELECT rs.truck_id, sum(rs.travel_distance_to_stop_km) AS legs, max_by(rs.lat, rs.stop_sequence) AS llat,
          max_by(rs.lon, rs.stop_sequence) AS llon, count(*) AS stops FROM rs GROUP BY rs.truck_id),
kg AS (SELECT truck_id, sum(kg) AS load FROM steps WHERE k > 0 AND truck_id IS NOT NULL GROUP BY truck_id),
tot AS (SELECT p.truck_id, p.stops, p.legs + """ + _hav("p.llat", "p.llon", "t.depot_latitude", "t.depot_longitude") + """
          AS dist, t.fuel_efficiency_km_per_liter AS eff, t.truck_capacity_kg AS cap, kg.load
        FROM per p JOIN trucks t USING (truck_id) JOIN kg USING (truck_id))
"""

ROUTE_TOTALS_SQL = _TOTALS + """
SELECT rs.depot_id, rs.truck_id, rs.stop_sequence::INTEGER AS stop_sequence, rs.bin_id, tot.dist AS route_distance_km,
  tot.dist / tot.eff AS route_fuel_liters, tot.dist / 30 + tot.stops * 5.0 / 60 AS route_time_hours,
  tot.cap AS truck_capacity_kg, tot.load AS truck_load_kg
FROM rs JOIN tot USING (truck_id)"""

ROUTE_COST_SQL = _TOTALS + """,
rc AS (SELECT d.depot_id, tot.truck_id, tot.stops::INTEGER AS stops, tot.load AS waste_kg, tot.dist AS distance_km,
         tot.dist / tot.eff AS fuel_liters FROM tot JOIN (SELECT DISTINCT depot_id, truck_id FROM rs) d USING (truck_id))
SELECT depot_id, truck_id, stops, waste_kg, distance_km, fuel_liters, 100 * fuel_liters AS fuel_cost,
  15 * distance_km AS distance_cost, 500.0::DOUBLE AS dispatch_cost, 100 * fuel_liters + 15 * distance_km + 500 AS total_cost
FROM rc"""

ROUTE_COMPARISON_SQL = "WITH b AS (" + BASELINE_ROUTES_SQL.strip() + "),\ns AS (" + ROUTE_COST_SQL.strip() + """),
bs AS (SELECT depot_id, count(*)::DOUBLE AS trucks, sum(distance_km) AS km, sum(fuel_liters) AS fuel,
         sum(total_cost) AS cost FROM b GROUP BY depot_id),
ss AS (SELECT depot_id, count(*)::DOUBLE AS trucks, sum(distance_km) AS km, sum(fuel_liters) AS fuel,
         sum(total_cost) AS cost FROM s GROUP BY depot_id),
j AS (SELECT coalesce(bs.depot_id, ss.depot_id) AS depot_id,
        coalesce(bs.trucks, 0) AS bt, coalesce(ss.trucks, 0) AS st, coalesce(bs.km, 0) AS bk, coalesce(ss.km, 0) AS sk,
        coalesce(bs.fuel, 0) AS bf, coalesce(ss.fuel, 0) AS sf, coalesce(bs.cost, 0) AS bc, coalesce(ss.cost, 0) AS sc
      FROM bs FULL OUTER JOIN ss USING (depot_id)),
m AS (SELECT depot_id, 'trucks_dispatched' AS metric, bt AS baseline, st AS smart FROM j
      UNION ALL SELECT depot_id, 'distance_km', bk, sk FROM j
      UNION ALL SELECT depot_id, 'fuel_liters', bf, sf FROM j
      UNION ALL SELECT depot_id, 'operating_cost', bc, sc FROM j)
SELECT depot_id, metric, baseline, smart, baseline - smart AS saved,
  CASE WHEN baseline = 0 THEN 0 ELSE 100 * (baseline - smart) / baseline END AS savings_percent
FROM m"""

OPTIMIZATION_SUMMARY_SQL = "WITH cmp AS (" + ROUTE_COMPARISON_SQL.strip() + "),\npl AS (" + _PLAN.strip() + """
  SELECT depot_id, count(*)::DOUBLE AS n FROM t GROUP BY depot_id),
dl AS (SELECT depot_id, count(*)::DOUBLE AS n FROM (""" + DEPOT_DISPATCH_LIST_SQL.strip() + """) GROUP BY depot_id),
v AS (SELECT pl.depot_id, pl.n AS bins_evaluated, coalesce(dl.n, 0) AS collection_candidates,
        coalesce(max(CASE WHEN metric = 'trucks_dispatched' THEN baseline END), 0) AS baseline_trucks,
        coalesce(max(CASE WHEN metric = 'trucks_dispatched' THEN smart END), 0) AS smart_trucks,
        coalesce(max(CASE WHEN metric = 'distance_km' THEN savings_percent END), 0) AS distance_savings_percent,
        coalesce(max(CASE WHEN metric = 'fuel_liters' THEN savings_percent END), 0) AS fuel_savings_percent,
        coalesce(max(CASE WHEN metric = 'operating_cost' THEN savings_percent END), 0) AS cost_savings_percent
      FROM pl LEFT JOIN dl USING (depot_id) LEFT JOIN cmp USING (depot_id) GROUP BY pl.depot_id, pl.n, dl.n)
SELECT depot_id, metric, value FROM v UNPIVOT (value FOR metric IN (bins_evaluated, collection_candidates,
  baseline_trucks, smart_trucks, distance_savings_percent, fuel_savings_percent, cost_savings_percent))"""

PLAN_FLEET_ROUTES_SQL = _TOTALS + """
SELECT TIMESTAMPTZ '2025-03-28 00:00:00+00' AS as_of, rs.depot_id, rs.truck_id, rs.stop_sequence::INTEGER AS stop_sequence,
  rs.bin_id, rs.route_decision, rs.travel_distance_to_stop_km, tot.dist AS route_distance_km,
  tot.dist / tot.eff AS route_fuel_liters, tot.dist / 30 + tot.stops * 5.0 / 60 AS route_time_hours,
  tot.load AS truck_load_kg
FROM rs JOIN tot USING (truck_id)"""

RATE_FEATURES_SQL = "WITH " + _READINGS + """,
w AS (SELECT reading_id, cur, row_number() OVER b AS pos, first_value(cur) OVER b AS first_cur,
        lag(cur, 1) OVER b AS l1, lag(cur, 6) OVER b AS l6, lag(cur, 24) OVER b AS l24
      FROM s WINDOW b AS (PARTITION BY bin_id ORDER BY timestamp, reading_id)),
v AS (SELECT reading_id, cur,
        CASE WHEN pos > 1 THEN l1 WHEN pos > 1 THEN first_cur ELSE greatest(0, cur - 2) END AS g1,
        CASE WHEN pos > 6 THEN l6 WHEN pos > 1 THEN first_cur ELSE greatest(0, cur - 12) END AS g6,
        CASE WHEN pos > 24 THEN l24 WHEN pos > 1 THEN first_cur ELSE greatest(0, cur - 40) END AS g24 FROM w)
SELECT reading_id, """ + _r("cur - g1", 2) + """ AS fill_change_1h_pct, """ + _r("cur - g6", 2) + """ AS fill_change_6h_pct,
  """ + _r("(cur - g1) / 1", 3) + """ AS fill_rate_1h_pct_per_hour, """ + _r("(cur - g6) / 6", 3) + """ AS fill_rate_6h_pct_per_hour,
  """ + _r("greatest(0, (cur - g24) / 24)", 3) + """ AS fill_rate_24h_est_pct_per_hour,
  """ + _r("greatest(0, 100 - cur)", 2) + """ AS capacity_remaining_pct,
  """ + _r("CASE WHEN (cur - g6) / 6 > 0.01 THEN least(greatest(greatest(0, 100 - cur) / ((cur - g6) / 6), 0), 999) ELSE 999 END", 2) + """
    AS estimated_hours_to_full
FROM v"""

RECOMMENDED_ACTION_SQL = _STANDIN + """,
h AS (SELECT *, CASE WHEN cur >= 100 THEN 0 WHEN pred > cur THEN least((100 - cur) / ((pred - cur) / 6), 999)
                     ELSE 999 END AS hours FROM t)
SELECT reading_id, risk_level,
  CASE risk_level WHEN 'EMERGENCY' THEN 'COLLECT NOW'
    WHEN 'CRITICAL' THEN CASE WHEN hours <= 6 THEN 'COLLECT WITHIN 2 HOURS' ELSE 'PRIORITY COLLECTION' END
    WHEN 'HIGH' THEN 'SCHEDULE NEXT ROUTE' WHEN 'MEDIUM' THEN 'MONITOR' ELSE 'ROUTINE COLLECTION' END AS batch_action,
  CASE risk_level WHEN 'EMERGENCY' THEN 'IMMEDIATE DISPATCH' WHEN 'CRITICAL' THEN 'SCHEDULE URGENT PICKUP'
    WHEN 'HIGH' THEN 'ROUTE OPTIMIZATION CANDIDATE' WHEN 'MEDIUM' THEN 'ON-THE-WAY CANDIDATE' ELSE 'MONITOR' END
    AS live_action
FROM h"""

CLASS_REPORT_SQL = _LABELLED + """,
c AS (SELECT count(*) FILTER (WHERE label = 1 AND p::DECIMAL(20,12) >= 0.62) AS tp,
             count(*) FILTER (WHERE label = 0 AND p::DECIMAL(20,12) >= 0.62) AS fp,
             count(*) FILTER (WHERE label = 0 AND p::DECIMAL(20,12) < 0.62) AS tn,
             count(*) FILTER (WHERE label = 1 AND p::DECIMAL(20,12) < 0.62) AS fn FROM y WHERE split = 'test'),
k AS (SELECT '0' AS class, tn AS t, fn AS f_p, fp AS f_n FROM c UNION ALL SELECT '1', tp, fp, fn FROM c),
m AS (SELECT class, CASE WHEN t + f_p = 0 THEN 0 ELSE t / (t + f_p) END AS precision,
        CASE WHEN t + f_n = 0 THEN 0 ELSE t / (t + f_n) END AS recall, t + f_n AS support FROM k),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT class, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
  coalesce(sum(recall * support) / nullif(sum(support), 0), 0), coalesce(sum(f1 * support) / nullif(sum(support), 0), 0),
  sum(support) FROM f"""

INGEST_TELEMETRY_SQL = """
SELECT DISTINCT t.reading_id, t.bin_id, t.timestamp, t.sensor_fill_level_pct, coalesce(t.temperature_c, 28.5) AS temperature_c,
  coalesce(t.humidity_pct, 75) AS humidity_pct, coalesce(t.rainfall_mm, 0) AS rainfall_mm,
  coalesce(t.is_holiday, 0) AS is_holiday, coalesce(t.local_event, 0) AS local_event,
  coalesce(t.sensor_anomaly, 0) AS sensor_anomaly, t.inflow_pct, t.received_at,
  CAST(t.timestamp AT TIME ZONE 'UTC' AS DATE) AS reading_date
FROM telemetry t WHERE t.bin_id IN (SELECT bin_id FROM bins)"""

INGEST_COLLECTIONS_SQL = """
SELECT DISTINCT c.id, c.bin_id, p.id AS driver_id, c.collected_at, c.fill_level_before_pct, c.fill_level_after_pct,
  coalesce(c.collected_weight_kg, 0) AS collected_weight_kg, c.route_stop_number, c.notes, c.created_at,
  CAST(c.collected_at AT TIME ZONE 'UTC' AS DATE) AS collected_date
FROM collections c LEFT JOIN profiles p ON p.id = c.driver_id WHERE c.bin_id IN (SELECT bin_id FROM bins)"""

INGEST_DRIVER_EVENTS_SQL = """
SELECT DISTINCT event_id, event_time, truck_id, bin_id, lower(trim(action)) AS action FROM driver_events
WHERE lower(trim(action)) IN ('assign', 'start', 'complete')"""

ONE_HOT_ENCODING_SQL = """
WITH span AS (SELECT min(epoch_us(timestamp)) AS t0, max(epoch_us(timestamp)) AS t1 FROM telemetry),
r AS (SELECT DISTINCT t.reading_id, t.timestamp, b.locality, b.collection_zone, b.area_type, b.bin_type, b.service_window
      FROM telemetry t LEFT JOIN bins b USING (bin_id)),
l AS (SELECT reading_id, timestamp, feature, value FROM r
      UNPIVOT INCLUDE NULLS (value FOR feature IN (locality, collection_zone, area_type, bin_type, service_window))),
v AS (SELECT DISTINCT feature, value FROM l, span
      WHERE value IS NOT NULL AND epoch_us(timestamp) < t0 + CAST(trunc((t1 - t0) * 0.70) AS BIGINT)),
vi AS (SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "C") - 1)::INTEGER AS idx,
         (count(*) OVER (PARTITION BY feature))::INTEGER AS size FROM v),
sz AS (SELECT DISTINCT feature, size FROM vi)
SELECT l.reading_id, l.feature, vi.idx AS category_index, coalesce(sz.size, 0) AS vocabulary_size
FROM l LEFT JOIN vi ON vi.feature = l.feature AND vi.value = l.value LEFT JOIN sz ON sz.feature = l.feature"""

STREAM_INGEST_TELEMETRY_SQL = INGEST_TELEMETRY_SQL
STREAM_LIFECYCLE_SQL = COLLECTION_LIFECYCLE_SQL

STREAM_BIN_STATE_SQL = """
WITH r AS (SELECT bin_id, max_by({'t': timestamp, 'k': 0, 'r': reading_id, 'f': sensor_fill_level_pct},
                                 (timestamp, reading_id)) AS x FROM telemetry GROUP BY bin_id),
p AS (SELECT bin_id, max_by({'t': collected_at, 'k': 1, 'f': fill_level_after_pct}, (collected_at, id)) AS x,
        max(collected_at) AS last_pick FROM collections WHERE collected_at IS NOT NULL GROUP BY bin_id)
SELECT b.bin_id,
  CASE WHEN r.x IS NULL AND p.x IS NULL THEN b.current_fill_level_pct
       WHEN p.x IS NOT NULL AND (r.x IS NULL OR p.x.t >= r.x.t) THEN least(greatest(p.x.f, 0), 100)
       ELSE least(greatest(r.x.f, 0), 100) END AS current_fill_level_pct,
  CASE WHEN b.last_collected_at IS NULL THEN p.last_pick WHEN p.last_pick IS NULL THEN b.last_collected_at
       ELSE greatest(b.last_collected_at, p.last_pick) END AS last_collected_at
FROM bins b LEFT JOIN r USING (bin_id) LEFT JOIN p USING (bin_id)"""

_JUDGED = """
ev_all AS (SELECT DISTINCT event_id, event_time, truck_id, bin_id, lower(trim(action)) AS action FROM driver_events),
ev_use AS (SELECT * FROM ev_all WHERE action IN ('assign', 'start', 'complete')),
ev_cur AS (SELECT *, last_value(CASE WHEN action = 'assign' THEN truck_id END IGNORE NULLS)
               OVER (PARTITION BY bin_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS cur_truck FROM ev_use),
ev_ok AS (SELECT *, action = 'assign' OR coalesce(truck_id = cur_truck, false) AS ok FROM ev_cur)
"""

RECORD_PICKUPS_SQL = "WITH " + _JUDGED + """,
c AS (SELECT event_id, bin_id, truck_id, event_time FROM ev_ok WHERE ok AND action = 'complete'),
f AS (SELECT c.event_id, max_by(t.sensor_fill_level_pct, (t.timestamp, t.reading_id)) AS fill
      FROM c JOIN telemetry t ON t.bin_id = c.bin_id AND t.timestamp <= c.event_time GROUP BY c.event_id)
SELECT c.event_id, c.bin_id, c.truck_id, c.event_time AS collected_at,
  coalesce(least(greatest(f.fill, 0), 100), 0) AS fill_level_before_pct,
  """ + _r("coalesce(b.bin_capacity_liters, 800) * coalesce(least(greatest(f.fill, 0), 100), 0) / 100 * 0.55", 1) + """
    AS collected_weight_kg
FROM c LEFT JOIN f USING (event_id) LEFT JOIN bins b ON b.bin_id = c.bin_id"""

OPERATIONAL_BIN_STATE_SQL = INITIAL_STATE_SQL.split("\nSELECT bin_id, ts AS timestamp,")[0] + """,
""" + _JUDGED.replace("FROM driver_events)", "FROM driver_events WHERE event_time <= TIMESTAMPTZ '2025-03-28 00:00:00+00')") + """,
fo AS (SELECT bin_id,
  max_by(truck_id, (event_time, event_id)) FILTER (WHERE action = 'assign') AS assigned_truck,
  coalesce(CASE max_by(action, (event_time, event_id)) FILTER (WHERE ok)
             WHEN 'assign' THEN 'ASSIGNED' WHEN 'start' THEN 'IN PROGRESS' WHEN 'complete' THEN 'COLLECTED' END,
           'PENDING') AS collection_status,
  max(event_time) FILTER (WHERE ok AND action = 'start') AS started,
  max(event_time) FILTER (WHERE ok AND action = 'complete') AS completed,
  (count(*) FILTER (WHERE ok AND action = 'complete'))::INTEGER AS n
  FROM ev_ok GROUP BY bin_id)
SELECT t.bin_id, t.ts AS timestamp, t.fill AS sensor_fill_level_pct, t.pred AS predicted_fill_6h_pct, t.risk_level,
  CASE WHEN fo.completed > t.ts THEN 0.0 ELSE t.fill END AS operational_fill_level_pct,
  coalesce(fo.collection_status, 'PENDING') AS collection_status, fo.assigned_truck,
  fo.started AS collection_started_at, fo.completed AS collection_completed_at, fo.completed AS last_reset_at,
  coalesce(fo.n, 0) AS collection_count
FROM t LEFT JOIN fo USING (bin_id)"""

ROUTE_GEOMETRY_SQL = _TOTALS + """
SELECT depot_id, truck_id,
  list({'stop_sequence': stop_sequence::INTEGER, 'latitude': lat, 'longitude': lon} ORDER BY stop_sequence) AS path,
  avg(lat) AS centre_latitude, avg(lon) AS centre_longitude
FROM rs GROUP BY depot_id, truck_id"""

ASSIGNMENT_TABLE_SQL = _ASSIGNED + """
SELECT o.depot_id, o.bin_id, o.collection_zone, b.sensor_fill_level_pct, least(o.pred, 100) AS displayed_predicted_fill_6h_pct,
  o.pred AS raw_predicted_fill_6h_pct, greatest(o.pred - 100, 0) AS predicted_overflow_pct,
  o.prob AS overflow_probability, o.priority_score, o.risk_level, o.urgency AS urgency_score, o.kg AS estimated_waste_kg,
  s.truck_id
FROM ordered o JOIN steps s ON s.depot_id = o.depot_id AND s.bin_id = o.bin_id
JOIN (SELECT bin_id, max_by(sensor_fill_level_pct, (timestamp, reading_id)) AS sensor_fill_level_pct FROM telemetry
      WHERE timestamp <= TIMESTAMPTZ '2025-03-28 00:00:00+00' GROUP BY bin_id) b ON b.bin_id = o.bin_id"""

VALUE_COUNTS_SQL = _STANDIN + """,
h AS (SELECT t.*, b.area_type,
        CASE WHEN cur >= 100 THEN 0 WHEN pred > cur THEN least((100 - cur) / ((pred - cur) / 6), 999) ELSE 999 END AS hours
      FROM t LEFT JOIN bins b USING (bin_id)),
d AS (SELECT 'recommended_action' AS dimension,
        CASE risk_level WHEN 'EMERGENCY' THEN 'COLLECT NOW'
          WHEN 'CRITICAL' THEN CASE WHEN hours <= 6 THEN 'COLLECT WITHIN 2 HOURS' ELSE 'PRIORITY COLLECTION' END
          WHEN 'HIGH' THEN 'SCHEDULE NEXT ROUTE' WHEN 'MEDIUM' THEN 'MONITOR' ELSE 'ROUTINE COLLECTION' END AS value FROM h
      UNION ALL SELECT 'overflow_class',
        CASE WHEN least(greatest((pred - 80) / 30, 0), 1)::DECIMAL(20,12) >= 0.62 THEN '1' ELSE '0' END FROM h
      UNION ALL SELECT 'area_type', area_type FROM h)
SELECT dimension, value, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM d GROUP BY dimension, value"""
