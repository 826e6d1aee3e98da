"""Readings, pickups and handset events of a bin put side by side in time.

No step needs all rows of a bin in one task: bins are cut into hours, or use the
windows that split bins with very many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwise.functions.numeric import clip
from binwise.operators.operations import clean_events
from binwise.operators.sequence import over_bins

#: Pickups and completes further apart than this are never the same visit.
MATCH_MINUTES = 60


def _nearest(own: DataFrame, others: DataFrame, span: int) -> DataFrame:
    """(bin_id, t, near) for the times ``own``: the nearest of ``others`` within ``span``, the earlier of two equally near.

    Bins are cut into stretches of ``span``, and every other time is seen from the stretches beside its own.
    """
    part = F.floor(F.col("t") / span)
    seen = others.select("bin_id", "t", F.explode(F.array(part - 1, part, part + 1)).alias("part"), F.col("t").alias("other"))
    both = own.select("bin_id", "t", part.alias("part"), F.lit(None).cast("long").alias("other")).unionByName(seen)
    order = Window.partitionBy("bin_id", "part").orderBy("t")
    before = F.max("other").over(order.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min("other").over(order.rangeBetween(0, Window.unboundedFollowing))
    near = F.when(after.isNull() | (F.col("t") - before <= after - F.col("t")), before).otherwise(after)
    return both.withColumn("near", near).where(F.col("other").isNull() & (F.abs(F.col("near") - F.col("t")) <= span)).select("bin_id", "t", "near")


def reconcile_pickups(collections: DataFrame, events: DataFrame, minutes: int = MATCH_MINUTES) -> DataFrame:
    """Each logged pickup and each complete once: matched, not_logged or not_reported.

    Two match when each is the other's nearest within ``minutes``; of several at one
    time the lowest id counts.
    """
    span = minutes * 60_000_000
    picks = collections.dropDuplicates(["id"]).select("bin_id", F.col("id").alias("pickup_id"), "driver_id", "collected_at", "collected_weight_kg")
    done = clean_events(events).where("action = 'complete'").select("bin_id", "event_id", "truck_id", "event_time")
    pick_times = picks.where("collected_at is not null").groupBy("bin_id", F.unix_micros("collected_at").alias("t")).agg(F.min("pickup_id").alias("pickup_id"))
    done_times = done.where("event_time is not null").groupBy("bin_id", F.unix_micros("event_time").alias("t")).agg(F.min("event_id").alias("event_id"))
    from_picks = _nearest(pick_times, done_times, span).select("bin_id", F.col("t").alias("picked"), F.col("near").alias("done"))
    from_done = _nearest(done_times, pick_times, span).select("bin_id", F.col("near").alias("picked"), F.col("t").alias("done"))
    pairs = (from_picks.join(from_done, ["bin_id", "picked", "done"])
             .join(pick_times.withColumnRenamed("t", "picked"), ["bin_id", "picked"])
             .join(done_times.withColumnRenamed("t", "done"), ["bin_id", "done"]).select("pickup_id", "event_id"))
    logged = picks.join(pairs, "pickup_id", "left").join(done.drop("bin_id"), "event_id", "left").withColumn(
        "status", F.when(F.col("event_id").isNull(), "not_reported").otherwise("matched"))
    unlogged = done.join(pairs, "event_id", "left_anti").withColumn("status", F.lit("not_logged"))
    return logged.unionByName(unlogged, allowMissingColumns=True).select(
        "bin_id", "status", "event_id", "truck_id", "event_time", "pickup_id", "driver_id", "collected_at", "collected_weight_kg")


#: Readings that one task sorts at most, as far as they are dealt evenly.
READINGS_PER_TASK = 1_000_000


def _dealt(df: DataFrame, readings: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to the usual number of tasks, or to more if ``readings`` are too many for these."""
    tasks = -(-readings // READINGS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)


def hourly_series(telemetry: DataFrame, collections: DataFrame) -> DataFrame:
    """One row per bin and hour from its first to its last reading: counts, fill at the hour's end, inflow.

    A pickup sets the fill that readings before or at its time reported.  Hours without
    readings or pickups keep the fill and have no inflow.
    """
    hour = F.date_trunc("hour", F.col("timestamp"))
    # Dealt by bin and hour once; every grouping below then finds its rows in one place.
    total = telemetry.count()
    dealt = _dealt(telemetry.select("bin_id", "reading_id", "timestamp", "sensor_fill_level_pct", "inflow_pct", hour.alias("hour_start")),
                   total, "bin_id", "hour_start")
    readings = dealt.dropDuplicates(["bin_id", "hour_start", "timestamp", "reading_id"])
    moments = readings.groupBy("bin_id", "hour_start", "timestamp").agg(
        F.count("*").alias("readings"), F.max_by(F.struct("sensor_fill_level_pct", "inflow_pct"), "reading_id").alias("r"))
    read = moments.groupBy("bin_id", "hour_start").agg(
        F.sum("readings").alias("readings"), F.max_by("r.sensor_fill_level_pct", "timestamp").alias("fill"), F.max("timestamp").alias("at"),
        F.coalesce(F.sum("r.inflow_pct"), F.lit(0.0)).alias("inflow_pct"))
    picked = collections.where("collected_at is not null").dropDuplicates(["id"]).groupBy(
        "bin_id", F.date_trunc("hour", F.col("collected_at")).alias("hour_start")).agg(
        F.count("*").alias("pickups"), F.max("collected_at").alias("picked_at"),
        F.max_by("fill_level_after_pct", F.struct("collected_at", "id")).alias("left"))
    by_bin = Window.partitionBy("bin_id")
    ends = read.groupBy("bin_id").agg(F.min("hour_start").alias("first_hour"), F.max("hour_start").alias("last_hour"))
    hours = _dealt(read.join(picked, ["bin_id", "hour_start"], "full"), total, "bin_id").join(ends, "bin_id").where("hour_start between first_hour and last_hour")
    emptied = F.col("at").isNull() | (F.col("picked_at") >= F.col("at"))
    hours = hours.select("bin_id", "hour_start", F.coalesce("readings", F.lit(0)).alias("readings"), F.coalesce("pickups", F.lit(0)).alias("pickups"),
                         clip(F.when(emptied, F.col("left")).otherwise(F.col("fill")), 0.0, 100.0).alias("fill_level_pct"),
                         F.coalesce("inflow_pct", F.lit(0.0)).alias("inflow_pct"),
                         # A bin has at most one row an hour here, however many readings it sends.
                         F.lead("hour_start").over(by_bin.orderBy("hour_start")).alias("next_hour"))
    step = F.expr("interval 1 hour")
    filled = F.explode(F.when(F.col("next_hour").isNull(), F.array("hour_start")).otherwise(
        F.sequence(F.col("hour_start"), F.col("next_hour") - step, step)))
    own = F.col("hour") == F.col("hour_start")
    return hours.withColumn("hour", filled).select(
        "bin_id", F.col("hour").alias("hour_start"), F.when(own, F.col("readings")).otherwise(0).alias("readings"),
        F.when(own, F.col("pickups")).otherwise(0).alias("pickups"), "fill_level_pct",
        F.when(own, F.col("inflow_pct")).otherwise(0.0).alias("inflow_pct"))


#: Fill from which a bin overflows.
FULL_PCT = 100.0


def overflow_incidents(telemetry: DataFrame, collections: DataFrame, bins: DataFrame) -> DataFrame:
    """Full readings of a bin without a pickup between them, as one row each time.

    A pickup at a reading's own time comes before it.  Readings of anomalous sensors are left out.
    """
    none = F.lit(None).cast("long")
    picks = collections.where("collected_at is not null").select("bin_id", F.col("collected_at").alias("timestamp")).distinct()
    full = telemetry.where((F.col("sensor_fill_level_pct") >= FULL_PCT) & (F.coalesce("sensor_anomaly", F.lit(0)) != 1))
    timeline = full.select("bin_id", "timestamp", F.lit(1).alias("kind"), "reading_id", "sensor_fill_level_pct", none.alias("picked")).unionByName(
        picks.select("bin_id", "timestamp", F.lit(0).alias("kind"), none.alias("reading_id"), F.lit(None).cast("double").alias("sensor_fill_level_pct"),
                     F.unix_micros("timestamp").alias("picked")))
    since = over_bins(timeline, lambda ctx: [{"since": ctx.expanding_max("picked")}], order=("timestamp", "kind", "reading_id"),
                      dedup="reading_id", carry=("picked",)).where("kind = 1")
    incidents = since.groupBy("bin_id", F.coalesce("since", F.lit(-2**63)).alias("since")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("last_full_at"), F.count("*").alias("full_readings"),
        F.max("sensor_fill_level_pct").alias("peak_fill_pct"))
    by_bin = Window.partitionBy("bin_id").orderBy("timestamp")
    emptied = picks.select("bin_id", F.unix_micros("timestamp").alias("since"), F.lead("timestamp").over(by_bin).alias("emptied_at")).unionByName(
        picks.groupBy("bin_id").agg(F.lit(-2**63).alias("since"), F.min("timestamp").alias("emptied_at")))
    return incidents.join(emptied, ["bin_id", "since"], "left").join(bins.select("bin_id", "depot_id"), "bin_id", "left").select(
        "depot_id", "bin_id", "started_at", "last_full_at", "full_readings", "peak_fill_pct", "emptied_at",
        _hours("started_at", "emptied_at").alias("hours_to_empty"))


def _hours(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9
