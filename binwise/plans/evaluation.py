"""Forecast and overflow-flag quality jobs on the stand-in scores.

The stand-in forecast is compared with the natural fill 6 readings later
(current fill plus the inflow of the next 6 readings); readings without 6 later
readings have no actual value and are left out.  The same measures apply to
trained models through ``binwise.operators.evaluation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.functions.numeric import clip
from binwise.operators import evaluation as ev
from binwise.operators.features import split_column
from binwise.operators.standin import standin_scores
from binwise.sources.tables import Tables

DEFAULT_THRESHOLD = 0.62
#: Forecast error, in fill points, still counted as on target.
TOLERANCE_POINTS = 5.0


def labelled_scores(telemetry: DataFrame) -> DataFrame:
    """Stand-in scores with ``actual_6h``, ``p`` (0..1), ``label`` and ``split``."""
    s = standin_scores(telemetry, with_actual=True).filter(F.col("actual_6h").isNotNull())
    return s.withColumns({
        "p": clip((F.col("pred") - 80.0) / 30.0, 0.0, 1.0),
        "label": F.when(F.col("actual_6h") >= 100, 1).otherwise(0),
        "split": split_column(telemetry),
        "absolute_error": F.abs(F.col("actual_6h") - F.col("pred")),
    })


def _split(spark, folder, name: str) -> DataFrame:
    t = Tables(spark, folder).telemetry
    return labelled_scores(t).filter(F.col("split") == name)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and R² of the 6-step forecast per chronological split."""
    s = labelled_scores(Tables(spark, folder).telemetry)
    return ev.regression_metrics(s, "actual_6h", "pred", by="split")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 at 91 thresholds on the validation split."""
    return ev.threshold_sweep(_split(spark, folder, "validation"))


def select_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return ev.select_threshold(ev.threshold_sweep(_split(spark, folder, "validation")))


def classification_metrics(spark: SparkSession, folder: str,
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return ev.confusion(_split(spark, folder, "test"), "label", ev.flag_at("p", threshold))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc(_split(spark, folder, "test"), "label", "p")


def class_report(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return ev.class_report(_split(spark, folder, "test"), "label", ev.flag_at("p", threshold))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced weights of the 6-step overflow label over labelled training rows."""
    return ev.class_weights(_split(spark, folder, "train"), "label")


def prediction_audit(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per test reading: actual and forecast fill, error, probability and whether the flag was right."""
    t = Tables(spark, folder)
    s = labelled_scores(t.telemetry).filter(F.col("split") == "test")
    s = s.join(t.bins.select("bin_id", "area_type"), "bin_id", "left")
    return s.select("reading_id", "bin_id", "timestamp", "sensor_fill_level_pct", "area_type",
                    F.col("actual_6h").alias("actual_fill_6h"), F.col("pred").alias("predicted_fill_6h"),
                    "absolute_error", F.col("p").alias("overflow_probability"),
                    F.col("label").alias("target_overflow_6h"),
                    (ev.flag_at("p", threshold) == (F.col("label") == 1)).alias("correct"))


def worst_predictions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` test readings with the largest forecast error (a top-k, taken per task first)."""
    s = _split(spark, folder, "test")
    top = s.orderBy(F.desc("absolute_error"), F.asc("reading_id")).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("absolute_error"), F.asc("reading_id"))
    return top.select(F.row_number().over(w).alias("rank"), "reading_id", "bin_id",
                      F.col("actual_6h").alias("actual_fill_6h"), F.col("pred").alias("predicted_fill_6h"),
                      "absolute_error")


def within_tolerance(spark: SparkSession, folder: str, points: float = TOLERANCE_POINTS) -> DataFrame:
    s = _split(spark, folder, "test")
    agg = s.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("absolute_error") <= points).alias("within"))
    return agg.withColumn("pct_within", F.when(F.col("rows") > 0, 100.0 * F.col("within") / F.col("rows")))


def error_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, exact median, max and count of forecast error per area type on the test split."""
    t = Tables(spark, folder)
    s = _split(spark, folder, "test").join(t.bins.select("bin_id", "area_type"), "bin_id", "left")
    return ev.error_by(s, "area_type")
