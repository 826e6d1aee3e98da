"""Stand-in fill forecast and overflow probability, and per-bin snapshots.

Until trained models are plugged in, the 6-step forecast is the current fill
plus the inflow reported by the reading and its five predecessors (capped at
120), and the overflow probability rises linearly from 0 at a forecast of 80
to 1 at 110.  These stand-ins drive the scoring, planning and evaluation jobs,
so every job can run on raw readings alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwise.functions.numeric import clip, round_half_up
from binwise.functions.scoring import (overflow_probability_pct, priority_score, risk_tier,
                                       selection_score)
from binwise.operators.features import with_fill
from binwise.operators.sequence import DEFAULT_HOT_ROWS, over_bins

#: Readings whose inflow makes up the stand-in forecast (the reading and 5 before it).
FORECAST_READINGS = 6
#: Upper bound of the stand-in forecast.
FORECAST_CAP = 120.0
#: Readings ahead whose inflow gives the actual 6-step fill.
HORIZON_READINGS = 6

#: Default planning time of the planning and state jobs.
DEFAULT_AS_OF = dt.datetime(2025, 3, 28, 0, 0, 0)


def as_of_literal(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    return F.lit(as_of).cast("timestamp")


def standin_stage(ctx, with_actual: bool = False) -> list[dict]:
    pred = F.least(F.lit(FORECAST_CAP), F.col("cur") + ctx.trailing(F.sum, "infl", FORECAST_READINGS))
    stages = [{"pred": pred}, {"prob": overflow_probability_pct("pred")}]
    if with_actual:
        stages.append({"actual_6h": F.when(ctx.pos + HORIZON_READINGS <= ctx.n,
                                           F.col("cur") + ctx.ahead_sum("infl", HORIZON_READINGS))})
    return stages


def standin_scores(telemetry: DataFrame, with_actual: bool = False,
                   hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per distinct reading with ``cur``, ``infl``, ``pred``, ``prob`` (percent).

    ``with_actual`` adds ``actual_6h`` = cur + inflow of the next 6 readings,
    null when fewer than 6 later readings exist.
    """
    return over_bins(with_fill(telemetry), lambda ctx: standin_stage(ctx, with_actual),
                     lookback=FORECAST_READINGS - 1,
                     lookahead=HORIZON_READINGS if with_actual else 0, hot_rows=hot_rows)


def latest_per_bin(telemetry: DataFrame, as_of=None) -> DataFrame:
    """Newest reading (greatest (timestamp, reading_id)) of every bin at or before ``as_of``.

    A grouped ``max_by`` is combined map-side, so a bin with a huge share of
    rows still leaves one small partial row per task.
    """
    t = telemetry if as_of is None else telemetry.filter(F.col("timestamp") <= as_of_literal(as_of))
    cols = [c for c in telemetry.columns if c != "bin_id"]
    latest = t.groupBy("bin_id").agg(
        F.max_by(F.struct(*cols), F.struct("timestamp", "reading_id")).alias("_r"))
    return latest.select("bin_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


SNAPSHOT_COLUMNS = ["reading_id", "timestamp", "sensor_fill_level_pct", "inflow_pct"]


def recent_snapshot(telemetry: DataFrame, as_of=None, readings: int = FORECAST_READINGS,
                    columns=SNAPSHOT_COLUMNS) -> DataFrame:
    """Per bin: its latest reading at ``as_of`` and the inflow summed over its last ``readings``.

    ``dense_rank() <= k`` lets Spark cut every bin to its newest k readings in
    each task before the shuffle (a partial window-group limit), and copies of
    one reading share a rank, so they are dropped afterwards on the small rest.
    """
    cols = [c for c in (columns or telemetry.columns) if c != "bin_id"]
    t = telemetry.select("bin_id", *cols)
    t = t if as_of is None else t.filter(F.col("timestamp") <= as_of_literal(as_of))
    w = Window.partitionBy("bin_id").orderBy(F.desc("timestamp"), F.desc("reading_id"))
    top = (t.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") <= readings)
           .drop("_rank").dropDuplicates(["reading_id"]))
    agg = top.groupBy("bin_id").agg(
        F.max_by(F.struct(*cols), F.struct("timestamp", "reading_id")).alias("_r"),
        F.sum(F.coalesce(F.col("inflow_pct"), F.lit(0.0))).alias("recent_inflow"))
    return agg.select("bin_id", *[F.col(f"_r.{c}").alias(c) for c in cols], "recent_inflow")


def plan_bins(telemetry: DataFrame, bins: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bins with a reading at or before ``as_of``, scored from their latest reading.

    Columns: the bins attributes, ``timestamp``/``reading_id``/``sensor_fill_level_pct``
    of the latest reading, ``cur``, ``pred`` (stand-in, capped at 120), ``prob``
    (percent), ``priority_score``, ``risk_level``.
    """
    snap = recent_snapshot(telemetry, as_of).select(
        "bin_id", "reading_id", "timestamp", "sensor_fill_level_pct", "recent_inflow")
    out = bins.join(snap, "bin_id")
    cur = clip("sensor_fill_level_pct", 0.0, 100.0)
    out = out.withColumn("cur", cur).withColumn(
        "pred", F.least(F.lit(FORECAST_CAP), F.col("cur") + F.col("recent_inflow")))
    return with_plan_scores(out.withColumn("prob", overflow_probability_pct("pred")), as_of)


def with_plan_scores(bins: DataFrame, as_of) -> DataFrame:
    """``bins`` with the scores and tier that follow from ``cur``, ``pred`` and ``prob``, and the planning time."""
    return (bins.withColumn("priority_score", priority_score("pred", "prob", "cur", floor_forecast=False))
            .withColumn("risk_level", risk_tier("cur", "pred", "prob"))
            .withColumn("selection_score", selection_score("priority_score", "prob", "cur", "pred"))
            .withColumn("as_of", as_of_literal(as_of)))


def live_plan_bins(telemetry: DataFrame, bins: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Plan bins as the live service sees them: fill rounded to 1 place, forecast capped at 100."""
    snap = recent_snapshot(telemetry, as_of).select(
        "bin_id", "reading_id", "timestamp", "sensor_fill_level_pct", "recent_inflow")
    out = bins.join(snap, "bin_id").withColumn(
        "cur", round_half_up(clip("sensor_fill_level_pct", 0.0, 100.0), 1))
    out = out.withColumn("pred", F.least(F.lit(100.0), F.col("cur") + F.col("recent_inflow")))
    return (out.withColumn("prob", overflow_probability_pct("pred"))
            .withColumn("risk_level", risk_tier("cur", "pred", "prob"))
            .withColumn("as_of", as_of_literal(as_of)))
