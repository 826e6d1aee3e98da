"""Register maintenance: defaults, constraint reports, merges and fill updates.

Parquet has no in-place update, so merges produce a new snapshot that callers
write next to (never over) the table they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.functions.numeric import clip

#: Declared defaults of the bin register, used when a value is missing.
BIN_DEFAULTS = {
    "latitude": 10.0, "longitude": 76.3, "locality": "Central", "collection_zone": "Z1",
    "area_type": "Residential", "bin_capacity_liters": 800.0, "bin_type": "Mixed",
    "demand_multiplier": 1.0, "sensor_noise_std_pct": 1.5, "service_window": "08:00-14:00",
    "current_fill_level_pct": 20.0, "active": True,
}

#: Columns a register edit may change.
EDITABLE = ["locality", "collection_zone", "area_type", "bin_capacity_liters", "bin_type",
            "service_window", "active", "current_fill_level_pct", "last_collected_at"]

#: Staff roles the operational schema accepts.
ROLES = ["admin", "driver", "operator"]


def conform_defaults(bins: DataFrame) -> DataFrame:
    """Fill missing bin attributes with the declared defaults; other values pass unchanged."""
    return bins.select(*[
        F.coalesce(F.col(c), F.lit(BIN_DEFAULTS[c])).cast(bins.schema[c].dataType).alias(c)
        if c in BIN_DEFAULTS else F.col(c) for c in bins.columns])


def constraint_violations(telemetry: DataFrame, collections: DataFrame, profiles: DataFrame,
                          bins: DataFrame) -> DataFrame:
    """Key, reference, uniqueness and role violations, one row per offending key."""
    def dup(df, table, key, text):
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)
                .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                        text.alias("key_value"), "row_count"))

    def orphan(df, table, rule, key_col, ref, ref_col, id_col):
        miss = df.join(ref.select(F.col(ref_col).alias("_ref")), F.col(key_col) == F.col("_ref"), "left_anti")
        return (miss.groupBy(F.col(id_col).cast("string").alias("key_value"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key_value", "row_count"))

    parts = [
        dup(telemetry, "telemetry", "reading_id", F.col("reading_id").cast("string")),
        orphan(telemetry, "telemetry", "unknown_bin", "bin_id", bins, "bin_id", "reading_id"),
        dup(collections, "collections", "id", F.col("id")),
        orphan(collections, "collections", "unknown_bin", "bin_id", bins, "bin_id", "id"),
        orphan(collections.filter(F.col("driver_id").isNotNull()), "collections", "unknown_driver",
               "driver_id", profiles, "id", "id"),
        (profiles.filter(~F.col("role").isin(ROLES) | F.col("role").isNull())
         .groupBy(F.col("id").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
         .select(F.lit("profiles").alias("table_name"), F.lit("bad_role").alias("rule"), "key_value", "row_count")),
        (profiles.groupBy(F.col("email").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
         .filter(F.col("row_count") > 1)
         .select(F.lit("profiles").alias("table_name"), F.lit("duplicate_email").alias("rule"), "key_value",
                 "row_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_by_key(base: DataFrame, updates: DataFrame, key: str, order: list[str],
                  editable: list[str]) -> DataFrame:
    """Merge ``updates`` into ``base`` by ``key``; only supplied (non-null) values change.

    For every key and editable column the last non-null value in ``order``
    wins (one grouped ``max_by`` per column, combined map-side); keys only in
    ``updates`` become new rows with the other columns null.
    """
    rank = F.struct(*order)
    last = updates.groupBy(key).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(f"_u_{c}") for c in editable])
    j = base.join(last, key, "full_outer")
    cols = []
    for c in base.columns:
        if c in editable:
            cols.append(F.coalesce(F.col(f"_u_{c}"), F.col(c)).cast(base.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def upsert_bins(bins: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge register edits by bin id in (updated_at, update_id) order; nulls never clear values."""
    return upsert_by_key(bins, updates, "bin_id", ["updated_at", "update_id"], EDITABLE)


def update_bin_fills(bins: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each known bin's last fill edit (clamped to 0..100) and its optional pickup time."""
    e = updates.filter(F.col("current_fill_level_pct").isNotNull())
    last = e.groupBy("bin_id").agg(F.max_by(F.struct(F.col("current_fill_level_pct").alias("fill"),
                                                     F.col("last_collected_at").alias("picked")),
                                            F.struct("updated_at", "update_id")).alias("_e"))
    j = bins.join(last, "bin_id", "left")
    return j.select("bin_id",
                    F.when(F.col("_e").isNotNull(), clip("_e.fill", 0.0, 100.0))
                     .otherwise(F.col("current_fill_level_pct")).alias("current_fill_level_pct"),
                    F.coalesce(F.col("_e.picked"), F.col("last_collected_at")).alias("last_collected_at"))
