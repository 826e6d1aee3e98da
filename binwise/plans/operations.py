"""Operational jobs: bin state at a planning time, the collection lifecycle and pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.operators import operations as op
from binwise.operators.standin import DEFAULT_AS_OF, as_of_literal, plan_bins
from binwise.plans.routes import fleet_plan
from binwise.session import folder_exists, run_folder
from binwise.sources.tables import Tables


def _state(t: Tables, as_of) -> DataFrame:
    return op.initial_state(plan_bins(t.telemetry, t.bins, as_of))


def initial_state(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One PENDING row per bin with a reading at or before ``as_of``."""
    return _state(Tables(spark, folder), as_of).select(*op.STATE_COLUMNS)


def apply_assignments(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    s = op.apply_assignments(_state(t, as_of), t.driver_events, as_of_literal(as_of))
    return s.select("bin_id", "collection_status", "assigned_truck")


def collection_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each bin's collection status folded from the whole dispatch and handset log."""
    return op.fold_lifecycle(Tables(spark, folder).driver_events)


def operational_bin_state(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                          output: str | None = None) -> DataFrame:
    """Write and return each bin's operational state at ``as_of``."""
    t = Tables(spark, folder)
    s = op.operational_state(_state(t, as_of), t.driver_events, as_of_literal(as_of))
    out = output or run_folder(spark, "bin_state")
    s.select("as_of", *op.STATE_COLUMNS).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*op.STATE_COLUMNS)


def route_progress(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each truck's planned stops with status (UNKNOWN if no state), next stop and bins left."""
    t = Tables(spark, folder)
    fp = fleet_plan(t.telemetry, t.bins, t.trucks, (as_of,))
    state = op.operational_state(_state(t, as_of), t.driver_events, as_of_literal(as_of))
    r = fp.routes.join(state.select("bin_id", "collection_status"), "bin_id", "left").withColumn(
        "collection_status", F.coalesce(F.col("collection_status"), F.lit("UNKNOWN")))
    pending = F.col("collection_status") != "COLLECTED"
    per_truck = r.groupBy("depot_id", "truck_id").agg(
        F.min(F.when(pending, F.col("stop_sequence"))).alias("next_stop_sequence"),
        F.count_if(pending).alias("bins_remaining"))
    nxt = r.select("truck_id", F.col("stop_sequence").alias("next_stop_sequence"),
                   F.col("bin_id").alias("next_bin_id"))
    per_truck = per_truck.join(nxt, ["truck_id", "next_stop_sequence"], "left")
    return r.select("depot_id", "truck_id", "stop_sequence", "bin_id", "route_decision",
                    "collection_status").join(per_truck, ["depot_id", "truck_id"])


def _append_new(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose keys the table at ``path`` lacks; returns the whole table."""
    spark = rows.sparkSession
    if folder_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*keys), keys, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def record_pickups(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Pickup rows for accepted completes; appends log rows, zero readings and reset fills.

    Appends to the tables below ``output``: ``pickups``, ``collections`` (pickup log
    rows), ``telemetry`` (a 0% reading at 28.5 C and 75% humidity per pickup),
    ``bin_fills`` (fill 0 and the pickup time per collected bin; the latest row
    of a bin counts) and ``truck_totals`` (kg per truck; the row with the most pickups
    counts).  Zero readings have negative ids made from the event, so they never meet
    those of sensors.  What an earlier run has recorded there is not added again.
    Returns all pickup rows.
    """
    t = Tables(spark, folder)
    out = output or run_folder(spark, "pickups")
    rows = _append_new(op.pickup_rows(op.accepted_completes(t.driver_events), t.telemetry, t.bins),
                       f"{out}/pickups", ["event_id"])
    log = rows.select(F.concat(F.lit("evt-"), F.col("event_id").cast("string")).alias("id"), "bin_id",
                      F.lit(None).cast("string").alias("driver_id"), "collected_at", "fill_level_before_pct",
                      F.lit(0.0).alias("fill_level_after_pct"), "collected_weight_kg",
                      F.lit(None).cast("int").alias("route_stop_number"), F.lit(None).cast("string").alias("notes"),
                      F.col("collected_at").alias("created_at"))
    _append_new(log, f"{out}/collections", ["id"])
    zero = rows.select((-1 - F.col("event_id")).alias("reading_id"), "bin_id", F.col("collected_at").alias("timestamp"),
                       *[F.lit(v).alias(k) for k, v in op.PICKUP_READING.items()],
                       F.lit(0.0).alias("rainfall_mm"), F.lit(0).alias("is_holiday"), F.lit(0).alias("local_event"),
                       F.lit(0).alias("sensor_anomaly"), F.lit(None).cast("double").alias("inflow_pct"),
                       F.col("collected_at").alias("received_at"), F.col("event_id").alias("source_event_id"))
    _append_new(zero, f"{out}/telemetry", ["reading_id"])
    fills = rows.groupBy("bin_id").agg(F.max("collected_at").alias("last_collected_at")).withColumn(
        "current_fill_level_pct", F.lit(0.0))
    _append_new(fills, f"{out}/bin_fills", ["bin_id", "last_collected_at"])
    totals = rows.groupBy("truck_id").agg(F.sum("collected_weight_kg").alias("total_kg"), F.count(F.lit(1)).alias("pickups"))
    _append_new(totals, f"{out}/truck_totals", ["truck_id", "pickups"])
    return rows
