"""Operational state of bins: dispatch and handset events folded into collection status.

Status runs PENDING -> ASSIGNED -> IN PROGRESS -> COLLECTED.  The only guard is
that a start or complete comes from the truck the bin is assigned to at that
point of its (event_time, event_id) order.  Because the last accepted event
decides the status, the fold is an as-of lookup (the assigned truck at each
event) followed by one grouped aggregate per bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.functions.numeric import clip, round_half_up
from binwise.operators.asof import latest_before, latest_before_ordered

ACTIONS = ["assign", "start", "complete"]
STATUS = {"assign": "ASSIGNED", "start": "IN PROGRESS", "complete": "COLLECTED"}
PENDING = "PENDING"
#: A logged pickup: kg per litre, capacity when unknown, and the reading appended after it.
WASTE_KG_PER_LITRE = 0.55
DEFAULT_CAPACITY_L = 800.0
PICKUP_READING = {"sensor_fill_level_pct": 0.0, "temperature_c": 28.5, "humidity_pct": 75.0}


def clean_events(events: DataFrame) -> DataFrame:
    """One row per event_id, action trimmed and lower-cased."""
    return events.dropDuplicates(["event_id"]).withColumn("action", F.lower(F.regexp_replace("action", r"^\s+|\s+$", "")))


def judged_events(events: DataFrame) -> DataFrame:
    """Usable events with the truck assigned at that point and whether they were accepted."""
    e = clean_events(events).filter(F.col("action").isin(ACTIONS))
    last = latest_before_ordered(e, F.col("action") == "assign", "bin_id", "event_time", "event_id")
    assigns = e.filter(F.col("action") == "assign").select(F.col("event_id").alias("latest_tie"),
                                                           F.col("truck_id").alias("current_truck"))
    j = last.join(assigns, "latest_tie", "left")
    accepted = F.when(F.col("action") == "assign", F.lit(True)).otherwise(
        F.coalesce(F.col("truck_id") == F.col("current_truck"), F.lit(False)))
    return j.withColumn("accepted", accepted)


def fold_lifecycle(events: DataFrame) -> DataFrame:
    """One row per bin with a usable event: truck, status, times, pickup count, event counts."""
    j = judged_events(events)
    order = F.struct("event_time", "event_id")
    ok = F.col("accepted")
    is_start = ok & (F.col("action") == "start")
    is_done = ok & (F.col("action") == "complete")
    status = F.when(ok, F.col("action"))
    g = j.groupBy("bin_id").agg(
        F.max_by(F.when(F.col("action") == "assign", F.col("truck_id")),
                 F.when(F.col("action") == "assign", order)).alias("assigned_truck"),
        F.max_by(status, F.when(ok, order)).alias("_last_action"),
        F.max(F.when(is_start, F.col("event_time"))).alias("collection_started_at"),
        F.max(F.when(is_done, F.col("event_time"))).alias("collection_completed_at"),
        F.count_if(is_done).cast("int").alias("collection_count"),
        F.count_if(ok & (F.col("action") != "assign")).alias("accepted_events"),
        F.count_if(~ok).alias("rejected_events"))
    st = F.coalesce(F.element_at(F.create_map(*[x for k, v in STATUS.items() for x in (F.lit(k), F.lit(v))]),
                                 F.col("_last_action")), F.lit(PENDING))
    return g.select("bin_id", "assigned_truck", st.alias("collection_status"), "collection_started_at",
                    "collection_completed_at", F.col("collection_completed_at").alias("last_reset_at"),
                    "collection_count", "accepted_events", "rejected_events")


def initial_state(plan: DataFrame) -> DataFrame:
    """One PENDING row per plan bin from its latest reading and stand-in forecast and tier."""
    null_ts = F.lit(None).cast("timestamp")
    return plan.select(
        "as_of", "bin_id", "timestamp", "sensor_fill_level_pct", F.col("pred").alias("predicted_fill_6h_pct"),
        "risk_level", F.col("sensor_fill_level_pct").alias("operational_fill_level_pct"),
        F.lit(PENDING).alias("collection_status"), F.lit(None).cast("string").alias("assigned_truck"),
        null_ts.alias("collection_started_at"), null_ts.alias("collection_completed_at"),
        null_ts.alias("last_reset_at"), F.lit(0).alias("collection_count"))


STATE_COLUMNS = ["bin_id", "timestamp", "sensor_fill_level_pct", "predicted_fill_6h_pct", "risk_level",
                 "operational_fill_level_pct", "collection_status", "assigned_truck", "collection_started_at",
                 "collection_completed_at", "last_reset_at", "collection_count"]


def apply_assignments(state: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Mark bins with an assign at or before ``as_of`` ASSIGNED to the latest such truck."""
    a = clean_events(events).filter((F.col("action") == "assign") & (F.col("event_time") <= as_of))
    last = a.groupBy("bin_id").agg(F.max_by("truck_id", F.struct("event_time", "event_id")).alias("_truck"))
    j = state.join(last, "bin_id", "left")
    return j.withColumns({
        "assigned_truck": F.coalesce(F.col("_truck"), F.col("assigned_truck")),
        "collection_status": F.when(F.col("_truck").isNotNull(), F.lit("ASSIGNED"))
                              .otherwise(F.col("collection_status")),
    }).drop("_truck")


def operational_state(state: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Initial state with the fold of events up to ``as_of`` on top (once per planning time)."""
    fold = fold_lifecycle(events.filter(F.col("event_time") <= as_of))
    f = fold.select("bin_id", *[F.col(c).alias(f"_f_{c}") for c in
                                ("assigned_truck", "collection_status", "collection_started_at",
                                 "collection_completed_at", "last_reset_at", "collection_count")])
    j = state.join(f, "bin_id", "left")
    has = F.col("_f_collection_status").isNotNull()
    out = j.withColumns({c: F.when(has, F.col(f"_f_{c}")).otherwise(F.col(c)) for c in
                         ("assigned_truck", "collection_status", "collection_started_at",
                          "collection_completed_at", "last_reset_at", "collection_count")})
    reset = F.col("collection_completed_at") > F.col("timestamp")
    out = out.withColumn("operational_fill_level_pct",
                         F.when(reset, F.lit(0.0)).otherwise(F.col("sensor_fill_level_pct")))
    return out.drop(*[c for c in out.columns if c.startswith("_f_")])


def accepted_completes(events: DataFrame) -> DataFrame:
    return judged_events(events).filter(F.col("accepted") & (F.col("action") == "complete")).select(
        "event_id", "bin_id", "truck_id", "event_time")


def pickup_rows(completes: DataFrame, telemetry: DataFrame, bins: DataFrame) -> DataFrame:
    """Pickup log rows for accepted completes, with the fill before and the collected kg.

    The fill before is the bin's latest reading at or before the pickup
    (as-of lookup along the bin's timeline), clipped to 0..100, 0 without one.
    """
    probes = completes.select("bin_id", F.col("event_time").alias("t"), F.col("event_id").alias("tie"))
    values = telemetry.select("bin_id", F.col("timestamp").alias("t"), F.col("reading_id").alias("tie"))
    hit = latest_before(probes, values, "bin_id", "t", "tie").select(
        F.col("tie").alias("event_id"), F.col("latest_tie").alias("reading_id"))
    fills = telemetry.select("reading_id", "sensor_fill_level_pct").dropDuplicates(["reading_id"])
    c = completes.join(hit, "event_id", "left").join(fills, "reading_id", "left")
    c = c.join(bins.select("bin_id", "bin_capacity_liters"), "bin_id", "left")
    before = F.coalesce(clip("sensor_fill_level_pct", 0.0, 100.0), F.lit(0.0))
    cap = F.coalesce(F.col("bin_capacity_liters"), F.lit(DEFAULT_CAPACITY_L))
    return c.select("event_id", "bin_id", "truck_id", F.col("event_time").alias("collected_at"),
                    before.alias("fill_level_before_pct"),
                    round_half_up(cap * before / 100.0 * WASTE_KG_PER_LITRE, 1).alias("collected_weight_kg"))
