"""Ingest of raw logs into clean, date-partitioned tables with a quarantine for bad rows.

Each ingest is a pure DataFrame transformation (``clean_*``) plus a writer.
Writers never delete: a run writes a fresh folder, and Spark's commit protocol
only publishes complete outputs, so a rerun or a restart after a failure
produces the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Declared defaults of reading fields.
READING_DEFAULTS = {"temperature_c": 28.5, "humidity_pct": 75.0, "rainfall_mm": 0.0,
                    "is_holiday": 0, "local_event": 0, "sensor_anomaly": 0}

ACTIONS = ["assign", "start", "complete"]


@dataclass
class Ingested:
    clean: DataFrame
    quarantine: DataFrame


def clean_telemetry(telemetry: DataFrame, bins: DataFrame) -> Ingested:
    """One row per reading_id; unknown bins quarantined; defaults; ``reading_date``."""
    t = telemetry.dropDuplicates(["reading_id"])
    known = bins.select("bin_id")
    good = t.join(known, "bin_id", "left_semi")
    # Copies of a reading name the same bin, so only the few readings of unknown bins are compared here.
    bad = telemetry.join(known, "bin_id", "left_anti").dropDuplicates(["reading_id"]).withColumn("reason", F.lit("unknown_bin"))
    good = good.select(*[F.coalesce(F.col(c), F.lit(READING_DEFAULTS[c])).cast(t.schema[c].dataType).alias(c)
                         if c in READING_DEFAULTS else F.col(c) for c in telemetry.columns])
    good = good.withColumn("reading_date", F.to_date("timestamp"))
    return Ingested(good, bad)


def clean_collections(collections: DataFrame, bins: DataFrame, profiles: DataFrame) -> Ingested:
    """One row per id; unknown bins quarantined; unknown drivers nulled; missing weight 0."""
    c = collections.dropDuplicates(["id"])
    good = c.join(bins.select("bin_id"), "bin_id", "left_semi")
    bad = c.join(bins.select("bin_id"), "bin_id", "left_anti").withColumn("reason", F.lit("unknown_bin"))
    drivers = profiles.select(F.col("id").alias("_driver")).distinct()
    good = good.join(drivers, F.col("driver_id") == F.col("_driver"), "left")
    good = good.withColumns({
        "driver_id": F.col("_driver"),
        "collected_weight_kg": F.coalesce(F.col("collected_weight_kg"), F.lit(0.0)),
        "collected_date": F.to_date("collected_at"),
    }).drop("_driver")
    return Ingested(good.select(*collections.columns, "collected_date"), bad)


def clean_driver_events(events: DataFrame) -> Ingested:
    """One row per event_id with a normalised action; other actions quarantined."""
    e = events.dropDuplicates(["event_id"]).withColumn("action", F.lower(F.regexp_replace("action", r"^\s+|\s+$", "")))
    good = e.filter(F.col("action").isin(ACTIONS))
    bad = e.filter(~F.col("action").isin(ACTIONS) | F.col("action").isNull()).withColumn(
        "reason", F.lit("unknown_action"))
    return Ingested(good, bad)


def write_ingested(ing: Ingested, folder: str, partition: str | None) -> None:
    w = ing.clean.write.mode("errorifexists")
    if partition:
        w = w.partitionBy(partition)
    w.parquet(f"{folder}/clean")
    ing.quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
