"""Profiling of input tables: shape, nulls, repeats, summaries, histograms.

Every measure is one aggregate per table (or per column group), combined
map-side; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.operators.ranking import exact_quantiles

#: Numeric reading columns summarised by ``describe``.
READING_NUMERIC = ["sensor_fill_level_pct", "temperature_c", "humidity_pct", "rainfall_mm", "inflow_pct"]
#: Buckets of the fill histogram.
HISTOGRAM_BUCKETS = 50


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows for the columns of ``df`` that hold nulls, with row count and distinct first-column keys."""
    first = df.columns[0]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    # Apart from the counts, which would otherwise be kept for every single key.
    keys = df.select(F.col(first).alias("_key")).distinct().agg(F.count("_key").alias("_keys"))
    a = df.agg(*aggs).withColumn("_keys", keys.scalar())
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(df.columns)])
    out = a.select(F.lit(name).alias("table_name"), F.explode(pairs).alias("p"),
                   F.col("_rows").alias("row_count"), F.col("_keys").alias("distinct_keys"))
    return (out.select("table_name", "p.column_name", "p.null_count", "row_count", "distinct_keys")
            .filter(F.col("null_count") > 0))


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows minus distinct rows (nulls equal to nulls), via one grouped count."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return g.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("row_count"),
                 (F.coalesce(F.sum("_c"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"))


def describe(df: DataFrame, columns=READING_NUMERIC) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation) and max per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    a = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                              F.col(f"m{i}").alias("mean"),
                              F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("std"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max")) for i, c in enumerate(columns)])
    summary = a.select(F.explode(rows).alias("r")).select("r.*")
    return summary.join(exact_quantiles(df, columns, (0.25, 0.5, 0.75)), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", *[F.col("quantiles")[k].alias(name) for k, name in enumerate(("p25", "p50", "p75"))], "max")


def histogram(df: DataFrame, column: str, buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """Equal-width buckets between the column's min and max, empty buckets included."""
    rng = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    width = (hi - lo) / buckets
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(buckets), F.floor((F.col(column) - lo) / width).cast("int") + 1))
    counts = df.filter(F.col(column).isNotNull()).groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, buckets + 1).select(F.col("id").cast("int").alias("bucket"))
    out = grid.join(counts, "bucket", "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)))
    return out.select("bucket", (lo + (F.col("bucket") - 1) * width).alias("lower"),
                      (lo + F.col("bucket") * width).alias("upper"), F.col("count").cast("long"))
