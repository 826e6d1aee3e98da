"""Declared schemas of the input tables.  Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

TELEMETRY = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("bin_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("sensor_fill_level_pct", T.DoubleType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("rainfall_mm", T.DoubleType()),
    T.StructField("is_holiday", T.IntegerType()),
    T.StructField("local_event", T.IntegerType()),
    T.StructField("sensor_anomaly", T.IntegerType()),
    T.StructField("inflow_pct", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

BINS = T.StructType([
    T.StructField("bin_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("locality", T.StringType()),
    T.StructField("collection_zone", T.StringType()),
    T.StructField("area_type", T.StringType()),
    T.StructField("bin_capacity_liters", T.DoubleType()),
    T.StructField("bin_type", T.StringType()),
    T.StructField("installation_date", T.DateType()),
    T.StructField("demand_multiplier", T.DoubleType()),
    T.StructField("sensor_noise_std_pct", T.DoubleType()),
    T.StructField("service_window", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("current_fill_level_pct", T.DoubleType()),
    T.StructField("last_collected_at", T.TimestampType()),
    T.StructField("depot_id", T.LongType()),
])

COLLECTIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("bin_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("fill_level_before_pct", T.DoubleType()),
    T.StructField("fill_level_after_pct", T.DoubleType()),
    T.StructField("collected_weight_kg", T.DoubleType()),
    T.StructField("route_stop_number", T.IntegerType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DRIVER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("truck_id", T.StringType()),
    T.StructField("bin_id", T.StringType()),
    T.StructField("action", T.StringType()),
])

TRUCKS = T.StructType([
    T.StructField("truck_id", T.StringType()),
    T.StructField("home_zone", T.StringType()),
    T.StructField("truck_capacity_kg", T.DoubleType()),
    T.StructField("fuel_efficiency_km_per_liter", T.DoubleType()),
    T.StructField("depot_latitude", T.DoubleType()),
    T.StructField("depot_longitude", T.DoubleType()),
    T.StructField("available_from", T.StringType()),
    T.StructField("available_until", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("depot_id", T.LongType()),
])

PROFILES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("phone", T.StringType()),
])

BIN_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("bin_id", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("locality", T.StringType()),
    T.StructField("collection_zone", T.StringType()),
    T.StructField("area_type", T.StringType()),
    T.StructField("bin_capacity_liters", T.DoubleType()),
    T.StructField("bin_type", T.StringType()),
    T.StructField("service_window", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("current_fill_level_pct", T.DoubleType()),
    T.StructField("last_collected_at", T.TimestampType()),
])

CALENDAR = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_scope", T.StringType()),
    T.StructField("is_public_holiday", T.IntegerType()),
])

TABLES = {
    "telemetry": TELEMETRY,
    "bins": BINS,
    "collections": COLLECTIONS,
    "driver_events": DRIVER_EVENTS,
    "trucks": TRUCKS,
    "profiles": PROFILES,
    "bin_updates": BIN_UPDATES,
    "calendar": CALENDAR,
}

#: Order in which the profiling reports list the tables.
TABLE_ORDER = list(TABLES)
