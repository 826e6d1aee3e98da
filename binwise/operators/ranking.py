"""Ranks over a whole table without funnelling it through one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "global_rank",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` (which must be a total order).

    A window without ``partitionBy`` would sort everything in one task.  Here
    the rows are range-partitioned on the order (Spark samples the keys, so a
    crowded key range is split), the partition ids are pinned by a reliable
    checkpoint, each partition numbers its rows, and a table with one count per
    partition gives the offsets.
    """
    spark = df.sparkSession
    from binwise.session import checkpoint_root

    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = (df.repartitionByRange(n, *order).withColumn("_gr_pid", F.spark_partition_id())
             .checkpoint(eager=True))
    local = parts.withColumn("_gr_local", F.row_number().over(
        Window.partitionBy("_gr_pid").orderBy(*order)))
    counts = parts.groupBy("_gr_pid").agg(F.count(F.lit(1)).alias("_gr_cnt"))
    offsets = counts.select("_gr_pid", F.coalesce(
        F.sum("_gr_cnt").over(Window.orderBy("_gr_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_gr_off"))
    # One row per partition: bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_gr_pid")
    return out.withColumn(name, (F.col("_gr_off") + F.col("_gr_local")).cast("long")).drop(
        "_gr_pid", "_gr_local", "_gr_off")


def global_prefix_sums(df: DataFrame, order: Sequence[Column], cols: Sequence[str],
                       partitions: int | None = None, inclusive: bool = True) -> DataFrame:
    """Running sums of ``cols`` over the whole table in ``order`` (a total order).

    Same layout as :func:`global_rank`: range partitions pinned by a checkpoint,
    running sums inside each partition and a one-row-per-partition table of
    partition totals for the offsets.  ``inclusive=False`` sums strictly
    earlier rows.  Adds ``<col>_before`` (or ``<col>_upto``) columns.
    """
    spark = df.sparkSession
    from binwise.session import checkpoint_root

    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = (df.repartitionByRange(n, *order).withColumn("_gp_pid", F.spark_partition_id())
             .checkpoint(eager=True))
    w = Window.partitionBy("_gp_pid").orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    suffix = "upto" if inclusive else "before"
    local = parts.withColumns({f"_gp_l_{c}": F.coalesce(F.sum(c).over(frame), F.lit(0)) for c in cols})
    totals = parts.groupBy("_gp_pid").agg(*[F.sum(c).alias(f"_gp_t_{c}") for c in cols])
    wp = Window.orderBy("_gp_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_gp_pid", *[F.coalesce(F.sum(f"_gp_t_{c}").over(wp), F.lit(0)).alias(f"_gp_o_{c}")
                                         for c in cols])
    out = local.join(F.broadcast(offsets), "_gp_pid")
    out = out.withColumns({f"{c}_{suffix}": F.col(f"_gp_o_{c}") + F.col(f"_gp_l_{c}") for c in cols})
    return out.drop("_gp_pid", *[f"_gp_l_{c}" for c in cols], *[f"_gp_o_{c}" for c in cols])


def quantiles_of_counts(counts: DataFrame, keys: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """``keys``, rows, mean, max and exact ``quantiles`` (linear between two values) of each group.

    ``counts`` (keys, value, n) holds every value of a group once, with its number
    of rows and no null value, so no task needs all rows of a group.  Null keys
    form groups of their own.
    """
    # Structs with the same nulls are equal, unlike the nulls themselves.
    keyed = counts.select(F.struct(*keys).alias("key"), "value", "n")
    upto = global_prefix_sums(keyed, [F.col("key"), F.col("value")], ["n"])
    # Where the values of each group begin and how many there are.
    spans = upto.groupBy("key").agg(F.min(F.col("n_upto") - F.col("n")).alias("begin"), F.sum("n").alias("rows"))
    places = upto.join(spans, "key").withColumn("upto", F.col("n_upto") - F.col("begin"))
    bounds, between = [], []
    for k, share in enumerate(shares):
        place = F.lit(share) * (F.col("rows") - 1)
        for name, own in ((f"low{k}", F.floor(place)), (f"high{k}", F.ceil(place))):
            bounds.append(F.min(F.when(F.col("upto") > own, F.col("value"))).alias(name))
        part = place - F.floor(place)
        between.append(F.when(part == 0, F.col(f"low{k}")).otherwise((1 - part) * F.col(f"low{k}") + part * F.col(f"high{k}")))
    found = places.groupBy("key", "rows").agg(
        F.sum(F.col("value") * F.col("n")).alias("total"), F.max("value").alias("max"), *bounds)
    return found.select("key.*", "rows", (F.col("total") / F.col("rows")).alias("mean"), "max", F.array(*between).alias("quantiles"))


#: Columns whose values one scan counts.  Each row yields one value a column, and the code
#: generated for many columns at once is too long to be compiled.
COLUMNS_PER_SCAN = 5


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """(column_name, quantiles): exact quantiles of numeric columns, linear between two values, nulls left out.

    A column without values has no row.  Every COLUMNS_PER_SCAN columns take a scan of ``df``,
    so a table with more of them should be a stored one.
    """
    def counts(some: Sequence[str]) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in some]))
        return df.select(each.alias("c")).select("c.*").where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))

    scans = [counts(columns[i:i + COLUMNS_PER_SCAN]) for i in range(0, len(columns), COLUMNS_PER_SCAN)]
    return quantiles_of_counts(reduce(DataFrame.unionByName, scans), ["column_name"], shares).select("column_name", "quantiles")
