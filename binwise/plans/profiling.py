"""Exploratory profiling jobs over the input tables and the reading table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.operators import profiling as pr
from binwise.operators.features import distinct_readings
from binwise.sources.schemas import TABLE_ORDER
from binwise.sources.tables import Tables

#: Quantiles of the per-bin fill summary, and the sketch accuracy (rank error about 1/accuracy).
FILL_QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.005


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _union([pr.table_profile(n, t.get(n)) for n in TABLE_ORDER]).orderBy(F.desc("null_count"))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _union([pr.duplicate_rows(n, t.get(n)) for n in TABLE_ORDER])


def describe_fill(spark: SparkSession, folder: str) -> DataFrame:
    return pr.describe(Tables(spark, folder).telemetry)


def fill_histogram(spark: SparkSession, folder: str) -> DataFrame:
    r = distinct_readings(Tables(spark, folder).telemetry)
    return pr.histogram(r, "sensor_fill_level_pct")


def mean_fill_by(spark: SparkSession, folder: str) -> DataFrame:
    """Mean measured fill by UTC hour of day and by area type."""
    t = Tables(spark, folder)
    r = distinct_readings(t.telemetry)
    by_hour = r.groupBy(F.hour("timestamp").cast("string").alias("value")).agg(
        F.avg("sensor_fill_level_pct").alias("mean_fill"), F.count(F.lit(1)).alias("rows")).withColumn(
        "dimension", F.lit("hour"))
    by_area = r.join(t.bins.select("bin_id", "area_type"), "bin_id").groupBy(
        F.col("area_type").alias("value")).agg(F.avg("sensor_fill_level_pct").alias("mean_fill"),
                                                F.count(F.lit(1)).alias("rows")).withColumn(
        "dimension", F.lit("area_type"))
    cols = ["dimension", "value", "mean_fill", "rows"]
    return by_hour.select(*cols).unionByName(by_area.select(*cols))


def fill_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fill per bin (mergeable sketches)."""
    r = distinct_readings(Tables(spark, folder).telemetry)
    q = F.percentile_approx("sensor_fill_level_pct", FILL_QUANTILES, QUANTILE_ACCURACY)
    g = r.groupBy("bin_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return g.select("bin_id", "readings", *[F.col("_q")[i].alias(n) for i, n in
                                            enumerate(["p50", "p90", "p99"])])


def distinct_bins_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and approximate distinct reporting bins per UTC day (HyperLogLog++)."""
    t = Tables(spark, folder).telemetry
    return t.groupBy(F.to_date("timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("bin_id", DISTINCT_RSD).alias("reporting_bins"))


def eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """One long table of the exploratory report: section, item, metric, value."""
    t = Tables(spark, folder)
    tel = t.telemetry
    shape = tel.agg(F.count(F.lit(1)).cast("double").alias("rows")).select(
        F.lit("shape").alias("section"), F.lit("telemetry").alias("item"), F.lit("rows").alias("metric"),
        F.col("rows").alias("value"))
    cols = shape.unionByName(spark.createDataFrame([("shape", "telemetry", "columns", float(len(tel.columns)))],
                                                   shape.schema))
    nulls = pr.table_profile("telemetry", tel).select(F.lit("nulls").alias("section"),
                                                      F.col("column_name").alias("item"),
                                                      F.lit("null_count").alias("metric"),
                                                      F.col("null_count").cast("double").alias("value"))
    dups = pr.duplicate_rows("telemetry", tel).select(F.lit("repeats").alias("section"), F.lit("telemetry").alias("item"),
                                                      F.lit("duplicate_rows").alias("metric"),
                                                      F.col("duplicate_rows").cast("double").alias("value"))
    d = pr.describe(tel)
    stats = d.select("column_name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")])).alias("s")).select(
        F.lit("summary").alias("section"), F.col("column_name").alias("item"), "s.metric", "s.value")
    hist = fill_histogram(spark, folder).select(F.lit("fill_histogram").alias("section"),
                                                F.col("bucket").cast("string").alias("item"),
                                                F.lit("count").alias("metric"), F.col("count").cast("double").alias("value"))
    means = mean_fill_by(spark, folder).select(F.concat(F.lit("mean_fill_by_"), F.col("dimension")).alias("section"),
                                               F.col("value").alias("item"), F.lit("mean_fill").alias("metric"),
                                               F.col("mean_fill").alias("value"))
    return _union([cols, nulls, dups, stats, hist, means])
