"""Alerts for bins that become critically full or overflow, raised as readings arrive.

Each bin keeps three values between micro-batches: the newest reading taken and its
alarm level.  Readings are taken in their order of arrival, so how the log is cut into
batches does not matter, and the file sink counts every batch once after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.session import ship_package

#: Fill from which a reading is critical (1) and an emergency (2), and below which the alarm is over.
CRITICAL_PCT, EMERGENCY_PCT, CALM_PCT = 90.0, 100.0, 50.0
LEVEL_NAMES = {1: "CRITICAL", 2: "EMERGENCY"}
#: Readings turned into Python values at once; a faulty sensor sends millions in one batch.
TAKEN_AT_ONCE = 1 << 16

ALERTS = ("reading_id long, depot_id long, bin_id string, timestamp timestamp, received_at timestamp, "
          "sensor_fill_level_pct double, alert_level string")


def take_readings(readings: pd.DataFrame, state: tuple[int, int, int] | None) -> tuple[list[tuple[int, int]], tuple[int, int, int]]:
    """((row, level) of each alert, new state) of one bin; ``state`` is the time and id of the newest reading taken, and the alarm level.

    A reading that is not newer than one already taken is passed over.  That also covers copies.
    """
    taken, alarm = ((state[0], state[1]), state[2]) if state else ((-2**63, -2**63), 0)
    alerts = []
    order = np.lexsort((readings["reading_id"], readings["arrived"]))
    for start in range(0, len(order), TAKEN_AT_ONCE):
        part = readings.iloc[order[start:start + TAKEN_AT_ONCE]]
        for row, at, reading, fill in zip(part.index.tolist(), part["measured"].tolist(), part["reading_id"].tolist(),
                                          part["sensor_fill_level_pct"].tolist()):
            if (at, reading) <= taken:
                continue
            taken = at, reading
            if fill < CALM_PCT:
                alarm = 0
            level = 2 if fill >= EMERGENCY_PCT else 1 if fill >= CRITICAL_PCT else 0
            if level > alarm:
                alarm = level
                alerts.append((row, level))
    return alerts, (*taken, alarm)


def fill_alerts(readings: DataFrame, bins: DataFrame) -> DataFrame:
    """Stream of alerts from a stream of readings; those of unknown bins and anomalous sensors are passed over."""
    ship_package(readings.sparkSession)

    def update(key, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat([part.drop(columns="bin_id") for part in parts], ignore_index=True)
        alerts, new = take_readings(rows, state.get if state.exists else None)
        state.update(new)
        if alerts:
            out = rows.loc[[row for row, _ in alerts], ["reading_id", "depot_id", "measured", "arrived", "sensor_fill_level_pct"]]
            out.insert(2, "bin_id", key[0])
            yield out.assign(alert_level=[LEVEL_NAMES[level] for _, level in alerts])

    known = readings.where(F.coalesce("sensor_anomaly", F.lit(0)) != 1).join(bins.select("bin_id", "depot_id"), "bin_id")
    rows = known.select("bin_id", "depot_id", "reading_id", F.unix_micros("timestamp").alias("measured"), F.unix_micros("received_at").alias("arrived"),
                        "sensor_fill_level_pct")
    alerts = rows.groupBy("bin_id").applyInPandasWithState(
        update, "reading_id long, depot_id long, bin_id string, measured long, arrived long, sensor_fill_level_pct double, alert_level string",
        "measured long, reading_id long, alarm int", "append", "NoTimeout")
    return alerts.select("reading_id", "depot_id", "bin_id", F.timestamp_micros("measured").alias("timestamp"),
                         F.timestamp_micros("arrived").alias("received_at"), "sensor_fill_level_pct", "alert_level")


def start_fill_alerts(readings: DataFrame, bins: DataFrame, out: str, checkpoint: str):
    """Start writing alerts to the table ``out``."""
    return fill_alerts(readings, bins).writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint).outputMode("append").start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts written so far."""
    return spark.read.schema(ALERTS).parquet(out)
