"""Per-reading time-series features, labels and the chronological split.

Every function takes the raw ``telemetry`` table (repeated rows under one
``reading_id`` are dropped inside the per-bin window) and returns one row per
reading.  Frames count readings, not hours: "the 6h lag" is the reading six
positions earlier in the bin's (timestamp, reading_id) order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwise.functions.numeric import clip, round_half_up
from binwise.operators.sequence import DEFAULT_HOT_ROWS, over_bins

#: Reading offsets of the lag features and the drop assumed when a bin has no history.
LAG_STEPS = {1: 2.0, 2: 4.0, 3: 6.0, 6: 12.0, 12: 24.0, 24: 40.0}

#: Reading horizons of the forward fill targets.
LABEL_STEPS = (3, 6, 12, 24)

#: Readings in each trailing mean (named after the hourly cadence they stand for).
ROLLING_MEANS = {"avg_fill_6h_pct": 6, "avg_fill_24h_pct": 24, "avg_fill_7d_pct": 168}

#: Defaults used when a reading's weather fields are missing.
DEFAULT_TEMPERATURE_C = 28.5
DEFAULT_RAINFALL_MM = 0.0

#: Chronological split fractions (train before the first cut, test after the second).
SPLIT_CUTS = (0.70, 0.85)


def with_fill(telemetry: DataFrame) -> DataFrame:
    """Add ``cur`` (fill clipped to 0..100) and ``infl`` (inflow, null as 0)."""
    return telemetry.withColumns({
        "cur": clip("sensor_fill_level_pct", 0.0, 100.0),
        "infl": F.coalesce(F.col("inflow_pct"), F.lit(0.0)),
    })


def _lag_column(ctx, k: int, drop: float) -> Column:
    return (F.when(ctx.pos > k, ctx.lag("cur", k))
            .when(ctx.pos > 1, ctx.first("cur"))
            .otherwise(F.greatest(F.lit(0.0), F.col("cur") - drop)))


def lag_stage(ctx, steps=LAG_STEPS) -> dict:
    return {f"previous_fill_{k}h_pct": _lag_column(ctx, k, d) for k, d in steps.items()}


def lag_features(telemetry: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Fill 1, 2, 3, 6, 12 and 24 readings back, with first-reading and no-history fallbacks."""
    out = over_bins(with_fill(telemetry), lambda ctx: [lag_stage(ctx)], carry=("cur",),
                    lookback=max(LAG_STEPS), hot_rows=hot_rows)
    names = [f"previous_fill_{k}h_pct" for k in LAG_STEPS]
    return out.select("reading_id", "bin_id", "timestamp",
                      *[round_half_up(n, 2).alias(n) for n in names])


def rate_stage(ctx) -> list[dict]:
    lags = {1: _lag_column(ctx, 1, LAG_STEPS[1]), 6: _lag_column(ctx, 6, LAG_STEPS[6]),
            24: _lag_column(ctx, 24, LAG_STEPS[24])}
    cur = F.col("cur")
    first = {"_lag1": lags[1], "_lag6": lags[6], "_lag24": lags[24]}
    rate6 = (cur - F.col("_lag6")) / 6.0
    remaining = F.greatest(F.lit(0.0), F.lit(100.0) - cur)
    second = {
        "fill_change_1h_pct": cur - F.col("_lag1"),
        "fill_change_6h_pct": cur - F.col("_lag6"),
        "fill_rate_1h_pct_per_hour": (cur - F.col("_lag1")) / 1.0,
        "fill_rate_6h_pct_per_hour": rate6,
        "fill_rate_24h_est_pct_per_hour": F.greatest(F.lit(0.0), (cur - F.col("_lag24")) / 24.0),
        "capacity_remaining_pct": remaining,
        "estimated_hours_to_full": F.when(rate6 > 0.01, clip(remaining / rate6, 0.0, 999.0))
                                    .otherwise(999.0),
    }
    return [first, second]


RATE_ROUNDING = {
    "fill_change_1h_pct": 2, "fill_change_6h_pct": 2, "fill_rate_1h_pct_per_hour": 3,
    "fill_rate_6h_pct_per_hour": 3, "fill_rate_24h_est_pct_per_hour": 3,
    "capacity_remaining_pct": 2, "estimated_hours_to_full": 2,
}


def rate_features(telemetry: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Fill changes, rates, remaining capacity and hours to full per reading."""
    out = over_bins(with_fill(telemetry), rate_stage, carry=("cur",), lookback=24,
                    hot_rows=hot_rows)
    return out.select("reading_id", *[round_half_up(c, p).alias(c) for c, p in RATE_ROUNDING.items()])


#: Exact type for whole-history sums, so the result does not depend on summation order.
EXACT_FILL = "decimal(38,12)"


def with_exact_fill(df: DataFrame) -> DataFrame:
    return df.withColumn("cur_exact", F.col("cur").cast(EXACT_FILL))


def rolling_stage(ctx) -> list[dict]:
    """Trailing means are differences of running totals, so their cost does not depend on how many readings they span."""
    totals = {"_total": F.coalesce(ctx.running(F.sum, "cur_exact"), F.lit(0).cast(EXACT_FILL)),
              "_filled": ctx.running(F.count, "cur_exact")}

    def since(c: str, n: int) -> Column:
        return F.col(c) - F.coalesce(ctx.lag(c, n), F.lit(0))

    return [totals, {
        **{name: F.try_divide(since("_total", n).cast("double"), since("_filled", n)) for name, n in ROLLING_MEANS.items()},
        "max_fill_24h_pct": ctx.trailing(F.max, "cur", 24),
        "historical_avg_fill_pct": ctx.expanding_mean("cur_exact").cast("double"),
        "historical_max_fill_pct": ctx.expanding_max("cur_exact").cast("double"),
    }]


ROLLING_COLUMNS = [*ROLLING_MEANS, "max_fill_24h_pct", "historical_avg_fill_pct",
                   "historical_max_fill_pct"]


def rolling_features(telemetry: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Trailing means over 6, 24 and 168 readings, 24-reading max and whole-history mean and max."""
    out = over_bins(with_exact_fill(with_fill(telemetry)), rolling_stage,
                    carry=("cur_exact",),
                    lookback=max(ROLLING_MEANS.values()) - 1, hot_rows=hot_rows)
    return out.select("reading_id", *[round_half_up(c, 2).alias(c) for c in ROLLING_COLUMNS])


def label_stage(ctx, steps=LABEL_STEPS) -> list[dict]:
    targets = {f"target_fill_level_{h}h_pct": F.when(ctx.pos + h <= ctx.n,
                                                      F.col("cur") + ctx.ahead_sum("infl", h))
               for h in steps}
    six = F.col("target_fill_level_6h_pct")
    flag = {"target_overflow_6h": F.when(six.isNull(), F.lit(None).cast("int"))
                                   .when(six >= 100, 1).otherwise(0)}
    return [targets, flag]


def forward_labels(telemetry: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Natural fill 3, 6, 12 and 24 readings ahead (pickups never subtracted) and the overflow label."""
    out = over_bins(with_fill(telemetry), label_stage, lookahead=max(LABEL_STEPS), hot_rows=hot_rows)
    return out.select("reading_id", *[f"target_fill_level_{h}h_pct" for h in LABEL_STEPS],
                      "target_overflow_6h")


def calendar_columns(ts: str = "timestamp") -> dict:
    """Calendar parts, weekend/night flags and cyclical encodings (4 places)."""
    t = F.col(ts)
    hour, dow, month = F.hour(t), F.weekday(t), F.month(t)

    def cyclic(fn, part: Column, period: int) -> Column:
        """``fn`` of the part's angle, looked up among its few possible values."""
        return F.get(F.array(*[round_half_up(fn(F.lit(2 * math.pi) * k / period), 4) for k in range(period + 1)]), part)

    return {
        "hour": hour, "day_of_week": dow, "day_of_month": F.dayofmonth(t), "month": month,
        "week_of_year": F.weekofyear(t),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "is_night": F.when((hour < 6) | (hour >= 20), 1).otherwise(0),
        "hour_sin": cyclic(F.sin, hour, 24),
        "hour_cos": cyclic(F.cos, hour, 24),
        "dow_sin": cyclic(F.sin, dow, 7),
        "dow_cos": cyclic(F.cos, dow, 7),
        "month_sin": cyclic(F.sin, month, 12),
        "month_cos": cyclic(F.cos, month, 12),
    }


def distinct_readings(telemetry: DataFrame) -> DataFrame:
    """One row per reading_id (rows sharing one are identical copies)."""
    return telemetry.dropDuplicates(["reading_id"])


def calendar_features(telemetry: DataFrame) -> DataFrame:
    return distinct_readings(telemetry).select("reading_id", *[c.alias(n) for n, c in calendar_columns().items()])


def weather_condition_column(rain: str = "rainfall_mm", temp: str = "temperature_c") -> Column:
    """Rainy if rain > 1 mm, else Hot above 32 °C, Cold below 20 °C, else Clear."""
    r = F.coalesce(F.col(rain), F.lit(DEFAULT_RAINFALL_MM))
    t = F.coalesce(F.col(temp), F.lit(DEFAULT_TEMPERATURE_C))
    return (F.when(r > 1, "Rainy").when(t > 32, "Hot").when(t < 20, "Cold").otherwise("Clear"))


def weather_condition(telemetry: DataFrame) -> DataFrame:
    return distinct_readings(telemetry).select("reading_id", weather_condition_column().alias("weather_condition"))


def holiday_join(readings: DataFrame, calendar: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``is_holiday`` and ``global_event`` from the calendar by UTC date.

    The calendar holds one row per dated observance (a few hundred at most per
    year), so it is broadcast.
    """
    cal = F.broadcast(calendar.select(F.col("event_date").alias("_cal_date"),
                                      F.col("is_public_holiday").alias("_cal_hol"),
                                      F.col("event_name").alias("_cal_name")))
    out = readings.withColumn("_cal_d", F.to_date(F.col(ts))).join(
        cal, F.col("_cal_d") == F.col("_cal_date"), "left")
    return (out.withColumn("is_holiday", F.coalesce(F.col("_cal_hol"), F.lit(0)))
            .withColumn("global_event", F.coalesce(F.col("_cal_name"), F.lit("None")))
            .drop("_cal_d", "_cal_date", "_cal_hol", "_cal_name"))


def split_bounds(telemetry: DataFrame, cuts=SPLIT_CUTS) -> tuple[Column, Column]:
    """Scalar-subquery Columns for the two cut times (microseconds since the epoch).

    cut = t0 + trunc(f * (t1 - t0)) with t0, t1 the least and greatest timestamp.
    """
    span = telemetry.agg(F.min(F.unix_micros("timestamp")).alias("t0"),
                         F.max(F.unix_micros("timestamp")).alias("t1"))
    c1 = span.select((F.col("t0") + ((F.col("t1") - F.col("t0")) * cuts[0]).cast("long"))).scalar()
    c2 = span.select((F.col("t0") + ((F.col("t1") - F.col("t0")) * cuts[1]).cast("long"))).scalar()
    return c1, c2


def split_column(telemetry: DataFrame, ts: str = "timestamp", cuts=SPLIT_CUTS) -> Column:
    """train / validation / test by time; a timestamp equal to a cut goes to the later split."""
    c1, c2 = split_bounds(telemetry, cuts)
    t = F.unix_micros(F.col(ts))
    return F.when(t < c1, "train").when(t < c2, "validation").otherwise("test")


def chronological_split(telemetry: DataFrame) -> DataFrame:
    return distinct_readings(telemetry).select("reading_id", split_column(telemetry).alias("split"))


#: Trailing span, in hours, of the pickup count feature.
PICKUP_COUNT_HOURS = 168
#: Hours since collection reported for bins never collected, and the floor otherwise.
NO_PICKUP_HOURS = 12.0
MIN_PICKUP_HOURS = 0.5


#: Order of readings and pickups along a bin's timeline; readings are of kind 1.
TIMELINE = ("timestamp", "kind", "reading_id")


def with_pickups(telemetry: DataFrame, collections: DataFrame, bins: DataFrame | None = None,
                 hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each distinct reading with its kind, the hours since the last pickup and the pickups in 7 days.

    Readings and pickup events are merged into one per-bin timeline.  A pickup
    adds 1 to a running count and a matching "expiry" event 168 h later takes it
    away; both sort before readings of the same instant, so a pickup at exactly
    a reading's time counts.  The register's ``last_collected_at`` joins the
    timeline as a pickup that is not counted.  The running max of pickup times
    is the last pickup at each reading.  Rows come out in the order of TIMELINE within
    each bin, so that further windows in that order need no sorting.
    """
    def events(rows: DataFrame, at: Column, delta: int, pickup: bool = True) -> DataFrame:
        return rows.select("bin_id", at.alias("timestamp"), F.lit(0).alias("kind"),
                           (F.unix_micros(at) if pickup else F.lit(None).cast("long")).alias("pick_us"), F.lit(delta).alias("delta"))

    picks = (collections.filter(F.col("collected_at").isNotNull()).dropDuplicates(["id"])
             .select("bin_id", "collected_at"))
    expiry = F.col("collected_at") + F.expr(f"INTERVAL {PICKUP_COUNT_HOURS} HOURS")
    others = [events(picks, F.col("collected_at"), 1), events(picks, expiry, -1, pickup=False)]
    if bins is not None:
        others.append(events(bins.filter(F.col("last_collected_at").isNotNull()), F.col("last_collected_at"), 0))
    timeline = telemetry.withColumns({"kind": F.lit(1), "pick_us": F.lit(None).cast("long"), "delta": F.lit(0)})
    for rows in others:
        timeline = timeline.unionByName(rows, allowMissingColumns=True)

    def stages(ctx):
        return [{"last_pickup_us": ctx.expanding_max("pick_us"),
                 "collection_count_7d": ctx.expanding_sum("delta").cast("int"),
                 "copy": F.coalesce(ctx.lag("reading_id", 1) == F.col("reading_id"), F.lit(False))}]

    # Copies of a reading add nothing to either total, so they are dropped after the one window.
    out = over_bins(timeline, stages, order=TIMELINE, dedup=None, carry=("pick_us", "delta"), lookback=1,
                    hot_rows=hot_rows).filter((F.col("kind") == 1) & ~F.col("copy"))
    hours = (F.unix_micros("timestamp") - F.col("last_pickup_us")) / 3.6e9
    return out.select(
        *telemetry.columns, "kind",
        F.when(F.col("last_pickup_us").isNull(), F.lit(NO_PICKUP_HOURS))
         .otherwise(round_half_up(F.greatest(F.lit(MIN_PICKUP_HOURS), hours), 2)).alias("hours_since_collection"),
        "collection_count_7d")


def pickup_features(telemetry: DataFrame, collections: DataFrame, bins: DataFrame | None = None,
                    hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """As-of join of readings to pickups: hours since the last pickup and pickups in 7 days."""
    return with_pickups(telemetry.select("reading_id", "bin_id", "timestamp"), collections, bins, hot_rows).drop("kind")
