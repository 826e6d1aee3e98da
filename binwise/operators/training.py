"""The per-reading training table: ids, 45 numeric and 7 categorical features, targets, split.

The pickup features come from a timeline of each bin's readings and pickups.  All
row-counted features (lags, rates, rolling and historical fill) and the forward
targets are windows along the same timeline, so readings are shuffled and sorted
once; bin attributes, weather, calendar and observance are plain joins and expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from binwise.functions.numeric import round_half_up
from binwise.operators import features as feat
from binwise.operators.sequence import DEFAULT_HOT_ROWS, over_bins

IDS = ["reading_id", "bin_id", "timestamp"]

#: Model inputs in order: 45 numeric, then 7 categorical.
NUMERIC_FEATURES = [
    "latitude", "longitude", "bin_capacity_liters", "demand_multiplier", "sensor_fill_level_pct",
    "hours_since_collection", "temperature_c", "humidity_pct", "rainfall_mm", "is_holiday", "local_event",
    "sensor_anomaly", "previous_fill_1h_pct", "previous_fill_2h_pct", "previous_fill_3h_pct",
    "previous_fill_6h_pct", "previous_fill_12h_pct", "previous_fill_24h_pct", "fill_change_1h_pct",
    "fill_change_6h_pct", "fill_rate_1h_pct_per_hour", "fill_rate_6h_pct_per_hour", "avg_fill_6h_pct",
    "avg_fill_24h_pct", "avg_fill_7d_pct", "max_fill_24h_pct", "collection_count_7d", "day_of_week",
    "day_of_month", "month", "week_of_year", "hour", "is_weekend", "is_night", "hour_sin", "hour_cos",
    "dow_sin", "dow_cos", "month_sin", "month_cos", "historical_avg_fill_pct", "historical_max_fill_pct",
    "capacity_remaining_pct", "fill_rate_24h_est_pct_per_hour", "estimated_hours_to_full",
]
CATEGORICAL_FEATURES = ["locality", "collection_zone", "area_type", "bin_type", "service_window",
                        "weather_condition", "global_event"]
TARGETS = ["target_fill_level_3h_pct", "target_fill_level_6h_pct", "target_fill_level_12h_pct",
           "target_fill_level_24h_pct", "target_overflow_6h"]
#: Bin attributes joined onto readings (numeric and categorical).
BIN_ATTRIBUTES = ["latitude", "longitude", "bin_capacity_liters", "demand_multiplier", "locality",
                  "collection_zone", "area_type", "bin_type", "service_window"]


def _sequence_stages(ctx):
    lags = feat.lag_stage(ctx)
    rate_first, rate_second = feat.rate_stage(ctx)
    totals, rolling = feat.rolling_stage(ctx)
    targets, flag = feat.label_stage(ctx)
    return [totals, {**lags, **rate_first, **rolling, **targets}, {**rate_second, **flag}]


def sequence_block(readings: DataFrame, telemetry: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Lags, rates, rolling/historical fill and forward targets of ``readings``: those of ``telemetry`` along the pickup timeline."""
    base = feat.with_exact_fill(feat.with_fill(readings))
    out = over_bins(base, _sequence_stages, order=feat.TIMELINE, dedup=None, carry=("cur", "cur_exact"), lookback=167,
                    lookahead=24, hot_rows=hot_rows, sizes=telemetry)
    rounded = {f"previous_fill_{k}h_pct": 2 for k in feat.LAG_STEPS}
    rounded.update(feat.RATE_ROUNDING)
    rounded.update({c: 2 for c in feat.ROLLING_COLUMNS})
    return out.select(*readings.columns, *[round_half_up(c, p).alias(c) for c, p in rounded.items()], *TARGETS)


def training_table(telemetry: DataFrame, bins: DataFrame, collections: DataFrame, calendar: DataFrame,
                   hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per distinct reading with ids, features in model order, targets and split."""
    t = sequence_block(feat.with_pickups(telemetry, collections, bins, hot_rows), telemetry, hot_rows)
    t = t.join(bins.select("bin_id", *BIN_ATTRIBUTES), "bin_id", "left")
    t = feat.holiday_join(t.drop("is_holiday"), calendar)
    t = t.withColumns(feat.calendar_columns()).withColumn("weather_condition", feat.weather_condition_column())
    t = t.withColumn("split", feat.split_column(telemetry))
    return t.select(*IDS, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *TARGETS, "split")
