"""Per-reading jobs: features, labels, split and the stand-in decision scores.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame with one row per distinct reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwise.functions.numeric import clip, round_half_up
from binwise.functions.scoring import (batch_action, hours_to_full, live_action, priority_score,
                                       risk_tier, routing_tier_rank, urgency_score)
from binwise.operators import features as feat
from binwise.operators.standin import standin_scores
from binwise.sources.tables import Tables

#: Default overflow threshold on the probability (0..1).
DEFAULT_THRESHOLD = 0.62
#: Capacity assumed for bins without one, and the density of waste (kg per litre).
DEFAULT_CAPACITY_L = 800.0
WASTE_KG_PER_LITRE = 0.55


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fill 1, 2, 3, 6, 12 and 24 readings back per reading."""
    return feat.lag_features(Tables(spark, folder).telemetry)


def rate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fill changes, rates, remaining capacity and hours to full per reading."""
    return feat.rate_features(Tables(spark, folder).telemetry)


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing and whole-history fill statistics per reading."""
    return feat.rolling_features(Tables(spark, folder).telemetry)


def hours_since_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from the bin's last pickup (log or register) to each reading."""
    t = Tables(spark, folder)
    return feat.pickup_features(t.telemetry, t.collections, t.bins).select(
        "reading_id", "bin_id", "timestamp", "hours_since_collection")


def collection_count_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups of the bin in the 168 hours up to each reading."""
    t = Tables(spark, folder)
    return feat.pickup_features(t.telemetry, t.collections).select(
        "reading_id", "collection_count_7d")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.calendar_features(Tables(spark, folder).telemetry)


def weather_condition(spark: SparkSession, folder: str) -> DataFrame:
    return feat.weather_condition(Tables(spark, folder).telemetry)


def holiday_join(spark: SparkSession, folder: str) -> DataFrame:
    """Public-holiday flag and observance name of each reading's UTC date."""
    t = Tables(spark, folder)
    r = feat.distinct_readings(t.telemetry).select("reading_id", "timestamp")
    return feat.holiday_join(r, t.calendar).select("reading_id", "is_holiday", "global_event")


def forward_labels(spark: SparkSession, folder: str) -> DataFrame:
    return feat.forward_labels(Tables(spark, folder).telemetry)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    return feat.chronological_split(Tables(spark, folder).telemetry)


# ---------------------------------------------------------------- stand-in scores


def _scores(spark: SparkSession, folder: str, with_actual: bool = False) -> DataFrame:
    return standin_scores(Tables(spark, folder).telemetry, with_actual=with_actual)


def priority_score_readings(spark: SparkSession, folder: str, variant: str = "batch") -> DataFrame:
    """0..100 priority of every reading from the stand-in forecast and probability."""
    s = _scores(spark, folder)
    pred = clip("pred", 0.0, 100.0) if variant == "live" else F.col("pred")
    return s.select("reading_id", "bin_id", F.col("cur").alias("current_fill_pct"),
                    pred.alias("predicted_fill_6h_pct"), F.col("prob").alias("overflow_probability_pct"),
                    priority_score("pred", "prob", "cur", variant).alias("priority_score"))


def risk_tier_readings(spark: SparkSession, folder: str, critical_prob: float = 62.0) -> DataFrame:
    s = _scores(spark, folder)
    return s.select("reading_id", risk_tier("cur", "pred", "prob", critical_prob).alias("risk_level"))


def recommended_action_readings(spark: SparkSession, folder: str) -> DataFrame:
    s = _scores(spark, folder).withColumn("risk_level", risk_tier("cur", "pred", "prob"))
    return s.select("reading_id", "risk_level",
                    batch_action("risk_level", hours_to_full("cur", "pred")).alias("batch_action"),
                    live_action("risk_level").alias("live_action"))


def hours_to_full_readings(spark: SparkSession, folder: str) -> DataFrame:
    s = _scores(spark, folder)
    return s.select("reading_id", (F.col("pred") - F.col("cur")).alias("predicted_fill_growth_6h_pct"),
                    F.greatest(F.lit(0.0), F.lit(100.0) - F.col("cur")).alias("remaining_capacity_pct"),
                    hours_to_full("cur", "pred").alias("estimated_hours_to_full"))


def overflow_flag_readings(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Overflow flags at the threshold, and the live rule that also flags forecasts >= 95."""
    s = _scores(spark, folder)
    p = (F.col("prob") / 100.0).cast("decimal(20,12)")
    flag = p >= F.lit(threshold).cast("decimal(20,12)")
    return s.select("reading_id", flag.cast("int").alias("predicted_overflow"),
                    (flag | (F.col("pred") >= 95)).cast("int").alias("live_predicted_overflow"))


def normalize_forecast(spark: SparkSession, folder: str) -> DataFrame:
    s = _scores(spark, folder)
    return s.select("reading_id", F.col("pred").alias("raw_predicted_fill_6h_pct"),
                    F.least(F.col("pred"), F.lit(100.0)).alias("predicted_fill_6h_pct"),
                    F.greatest(F.col("pred") - 100.0, F.lit(0.0)).alias("predicted_overflow_pct"))


def estimate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Litres and kg from the raw forecast (batch) and kg from the current fill (live)."""
    t = Tables(spark, folder)
    s = standin_scores(t.telemetry)
    cap = F.coalesce(F.col("bin_capacity_liters"), F.lit(DEFAULT_CAPACITY_L))
    out = s.join(t.bins.select("bin_id", "bin_capacity_liters"), "bin_id")
    litres = F.col("pred") / 100.0 * cap
    return out.select("reading_id", "bin_id", litres.alias("estimated_waste_liters"),
                      (F.lit(WASTE_KG_PER_LITRE) * litres).alias("estimated_waste_kg"),
                      round_half_up(cap * F.col("cur") / 100.0 * WASTE_KG_PER_LITRE, 1).alias("current_waste_kg"))


def urgency_score_readings(spark: SparkSession, folder: str) -> DataFrame:
    s = _scores(spark, folder).withColumns({
        "priority_score": priority_score("pred", "prob", "cur", floor_forecast=False),
        "risk_level": risk_tier("cur", "pred", "prob")})
    return s.select("reading_id", "risk_level",
                    urgency_score("priority_score", "prob", "cur", "pred").alias("urgency_score"),
                    routing_tier_rank("risk_level").alias("risk_rank"))


def action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and share per recommended batch action."""
    s = _scores(spark, folder).withColumn("risk_level", risk_tier("cur", "pred", "prob"))
    acts = s.select(batch_action("risk_level", hours_to_full("cur", "pred")).alias("recommended_action"))
    counts = acts.groupBy("recommended_action").agg(F.count(F.lit(1)).alias("readings"))
    # At most one row per action, so the total is a window over a handful of rows.
    total = F.sum("readings").over(Window.partitionBy())
    return counts.withColumn("share", F.col("readings") / total)


def value_counts(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Count and share of readings by recommended action, overflow class and area type (long format)."""
    t = Tables(spark, folder)
    s = _scores(spark, folder).withColumn("risk_level", risk_tier("cur", "pred", "prob"))
    s = s.join(t.bins.select("bin_id", "area_type"), "bin_id", "left")
    flag = ((F.col("prob") / 100.0).cast("decimal(20,12)") >= F.lit(threshold).cast("decimal(20,12)"))
    dims = F.array(
        F.struct(F.lit("recommended_action").alias("dimension"),
                 batch_action("risk_level", hours_to_full("cur", "pred")).alias("value")),
        F.struct(F.lit("overflow_class").alias("dimension"), flag.cast("int").cast("string").alias("value")),
        F.struct(F.lit("area_type").alias("dimension"), F.col("area_type").alias("value")))
    long = s.select(F.explode(dims).alias("d")).select("d.dimension", "d.value")
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("readings"))
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(Window.partitionBy("dimension")))


def overflow_share(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    s = _scores(spark, folder)
    flag = ((F.col("prob") / 100.0).cast("decimal(20,12)") >= F.lit(threshold).cast("decimal(20,12)"))
    return s.agg(F.count(F.lit(1)).alias("readings"), F.count_if(flag).alias("flagged")).withColumn(
        "flagged_pct", F.try_divide(F.lit(100.0) * F.col("flagged"), "readings"))
