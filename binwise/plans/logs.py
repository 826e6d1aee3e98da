"""Jobs that write the reading and pickup logs: deliveries, and pickups recorded for bins or whole routes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwise.functions.numeric import clip, round_half_up
from binwise.operators.operations import PICKUP_READING, WASTE_KG_PER_LITRE
from binwise.operators.standin import DEFAULT_AS_OF, as_of_literal, latest_per_bin
from binwise.plans.routes import live_plan
from binwise.session import run_folder
from binwise.sources import logs
from binwise.sources.schemas import BINS, COLLECTIONS, TELEMETRY
from binwise.sources.tables import Tables

#: Key, time of the event and time of arrival of each log.
LOGS = {"telemetry": ("reading_id", "timestamp", "received_at"), "collections": ("id", "collected_at", "created_at")}
#: When the example delivery begins; its first day repeats rows that are in the logs already.
DELIVERY_CUT = dt.datetime(2025, 3, 22)
REPEATED_HOURS = 24


def append_logs(spark: SparkSession, folder: str, cut=DELIVERY_CUT, mode: str = "append", output: str | None = None) -> DataFrame:
    """Deliver readings and pickups to existing logs; rows before, delivered, added and after for each log and date.

    The logs start with what had arrived before ``cut``; the delivery is what arrived from a
    day earlier on.  ``append`` adds the ids a log lacks, ``replace`` leaves the delivery alone.
    It is delivered twice, as a sender that missed the receipt would; that adds nothing.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be append or replace, not {mode!r}")
    out, t, cut = output or run_folder(spark, "logs"), Tables(spark, folder), as_of_literal(cut)
    report = []
    for name, (key, time, arrival) in LOGS.items():
        rows, log = t.get(name), f"{out}/{name}"
        delivery = rows.where((F.col(arrival) >= cut - F.make_dt_interval(hours=F.lit(REPEATED_HOURS))) | F.col(arrival).isNull())
        logs.replace_log(rows.where(F.col(arrival) < cut), log, key, time)
        start = logs.current_version(spark, log)
        counts = [_per_date(logs.read_log(spark, log, rows.schema), "rows_before"), _per_date(logs.dated(delivery, key, time), "rows_delivered"),
                  _per_date(logs.missing_rows(delivery, log, key, time, start), "rows_added")]
        merged = counts[0].unionByName(counts[1]).unionByName(counts[2])
        # Counted before the log changes.
        merged.write.parquet(f"{out}/counts/{name}")
        for _ in range(2):
            (logs.append_to_log if mode == "append" else logs.replace_log)(delivery, log, key, time)
        merged = spark.read.parquet(f"{out}/counts/{name}").unionByName(_per_date(logs.read_log(spark, log, rows.schema), "rows_after"))
        report.append(merged.groupBy(F.lit(name).alias("log_name"), "log_date").agg(*[
            F.coalesce(F.sum(F.when(F.col("what") == c, F.col("n"))), F.lit(0)).alias(c)
            for c in ("rows_before", "rows_delivered", "rows_added", "rows_after")]))
    return report[0].unionByName(report[1])


def _per_date(rows: DataFrame, what: str) -> DataFrame:
    return rows.groupBy(logs.LOG_DATE).agg(F.count("*").alias("n")).withColumn("what", F.lit(what))


def collect_route_stops(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, bin_ids: Sequence[str] | None = None,
                        output: str | None = None) -> DataFrame:
    """Record a pickup at ``as_of`` for every stop of the live routes, or for the bins given.

    Below ``output`` it appends to the pickup log (``collections``), adds a zero reading per
    pickup to the reading log (``telemetry``), writes the next version of the register
    (``bins``) with the bins emptied, and logs ids that are in no register (``unknown_bins``).
    Ids follow from bin and time, so running it again adds nothing.
    """
    t, now, out = Tables(spark, folder), as_of_literal(as_of), output or run_folder(spark, "route_pickups")
    pinned = run_folder(spark, "collected_now")
    stops = live_plan(t.telemetry, t.bins, t.trucks, as_of).stops.where("bin_id is not null").select("bin_id", F.col("stop_number").cast("int"))
    if bin_ids is None:
        chosen = stops
    else:
        wanted = spark.createDataFrame([(b,) for b in set(bin_ids)], "bin_id string")
        chosen = wanted.join(stops, "bin_id", "left")
        unknown = wanted.join(t.bins, "bin_id", "left_anti").select(F.concat_ws("@", "bin_id", F.unix_micros(now)).alias("id"), "bin_id", now.alias("asked_at"))
        logs.append_to_log(unknown, f"{out}/unknown_bins", "id", "asked_at")
    latest = latest_per_bin(t.telemetry.select("bin_id", "timestamp", "reading_id", "sensor_fill_level_pct"), as_of)
    rows = t.bins.join(chosen, "bin_id").join(latest.select("bin_id", "sensor_fill_level_pct"), "bin_id", "left")
    rows = rows.withColumn("fill_level_before_pct", round_half_up(
        clip(F.coalesce("sensor_fill_level_pct", "current_fill_level_pct"), 0.0, 100.0), 1))
    rows = rows.select(
        "depot_id", "bin_id", now.alias("collected_at"), "fill_level_before_pct", F.lit(0.0).alias("fill_level_after_pct"),
        round_half_up(F.col("bin_capacity_liters") * F.col("fill_level_before_pct") / 100.0 * WASTE_KG_PER_LITRE, 1).alias("collected_weight_kg"),
        F.col("stop_number").alias("route_stop_number"))
    rows.withColumn("depot_weight_kg", F.sum("collected_weight_kg").over(Window.partitionBy("depot_id"))).write.parquet(pinned)
    rows = spark.read.parquet(pinned)
    _record(rows, out, t.bins, now)
    return rows


def _record(pickups: DataFrame, out: str, register: DataFrame, now) -> None:
    """Write ``pickups`` to the logs below ``out`` and empty their bins in the register kept there."""
    spark = pickups.sparkSession

    def as_table(rows: DataFrame, schema) -> DataFrame:
        return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])

    own = F.concat_ws("@", "bin_id", F.unix_micros("collected_at"))
    logs.append_to_log(as_table(pickups.withColumns({"id": own, "created_at": F.col("collected_at")}), COLLECTIONS),
                       f"{out}/collections", "id", "collected_at")
    zero = pickups.select(
        # Sensors have positive ids.
        F.xxhash64("bin_id", "collected_at").bitwiseOR(F.lit(-2**63)).alias("reading_id"), "bin_id", F.col("collected_at").alias("timestamp"),
        F.col("collected_at").alias("received_at"), *[F.lit(v).alias(c) for c, v in PICKUP_READING.items()], F.lit(0.0).alias("rainfall_mm"),
        *[F.lit(0).alias(c) for c in ("is_holiday", "local_event", "sensor_anomaly")])
    logs.append_to_log(as_table(zero, TELEMETRY), f"{out}/telemetry", "reading_id", "timestamp")
    version = logs.current_version(spark, f"{out}/bins")
    before = spark.read.schema(BINS).parquet(f"{out}/bins/version={version}") if version else register
    # A later pickup in the register stays.
    emptied = before.join(pickups.select("bin_id", "collected_at"), "bin_id", "left").withColumn(
        "emptied", F.col("collected_at").isNotNull() & (F.col("last_collected_at").isNull() | (F.col("last_collected_at") < F.col("collected_at"))))
    if emptied.where("emptied").isEmpty() and version:
        return
    logs.write_snapshot(emptied.withColumns({
        "current_fill_level_pct": F.when(F.col("emptied"), 0.0).otherwise(F.col("current_fill_level_pct")),
        "last_collected_at": F.when(F.col("emptied"), F.col("collected_at")).otherwise(F.col("last_collected_at"))}).select(*BINS.fieldNames()),
        f"{out}/bins")
