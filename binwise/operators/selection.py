"""Which bins a depot should collect: candidate lists and live-route targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bins kept per depot for the fleet plan.
DISPATCH_TOP_K = 8


def with_candidate_flags(plan: DataFrame) -> DataFrame:
    """Mark mandatory (forecast >= 100, prob >= 62 or fill >= 95) and additional bins."""
    return plan.withColumns({
        "is_mandatory": (F.col("pred") >= 100) | (F.col("prob") >= 62) | (F.col("cur") >= 95),
        "is_additional": (F.col("cur") >= 60) | (F.col("priority_score") >= 30),
    })


def collection_candidates(plan: DataFrame) -> DataFrame:
    """Every plan bin that is mandatory or additional, ranked per depot by selection score."""
    c = with_candidate_flags(plan).filter(F.col("is_mandatory") | F.col("is_additional"))
    w = Window.partitionBy("as_of", "depot_id").orderBy(F.desc("selection_score"), "bin_id")
    return c.withColumn("candidate_rank", F.row_number().over(w))


def dispatch_list(plan: DataFrame, k: int = DISPATCH_TOP_K) -> DataFrame:
    """The top ``k`` candidates of each depot (a per-group limit Spark applies map-side too)."""
    c = with_candidate_flags(plan).filter(F.col("is_mandatory") | F.col("is_additional"))
    w = Window.partitionBy("as_of", "depot_id").orderBy(F.desc("selection_score"), "bin_id")
    return c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


#: Live-route rules: primary when this full or tier CRITICAL or worse; corridor from this fill.
PRIMARY_FILL = 80.0
CORRIDOR_FILL = 50.0
FALLBACK_FILL = 60.0
FALLBACK_COUNT = 3


def route_targets(live_plan: DataFrame) -> DataFrame:
    """Split each depot's live plan bins into primary stops and corridor candidates.

    Primary: cur >= 80 or tier CRITICAL or worse.  A depot with no primary takes
    its 3 fullest bins with cur >= 60 (``fullest_3``), else its single fullest
    (``fullest_1``).  Corridor: every other bin with cur >= 50.
    """
    p = live_plan.withColumn(
        "_prim", (F.col("cur") >= PRIMARY_FILL) | F.col("risk_level").isin("EMERGENCY", "CRITICAL"))
    plan_w = Window.partitionBy("as_of", "depot_id")
    full_w = plan_w.orderBy(F.desc("cur"), "bin_id")
    p = p.withColumns({
        "_any_prim": F.max(F.col("_prim").cast("int")).over(plan_w),
        "_any_60": F.max((F.col("cur") >= FALLBACK_FILL).cast("int")).over(plan_w),
        "_full_rank": F.row_number().over(full_w),
    })
    fallback = (F.when(F.col("_any_prim") == 1, "none")
                .when(F.col("_any_60") == 1, "fullest_3").otherwise("fullest_1"))
    primary = (F.when(F.col("_any_prim") == 1, F.col("_prim"))
               .when(F.col("_any_60") == 1,
                     (F.col("cur") >= FALLBACK_FILL) & (F.col("_full_rank") <= FALLBACK_COUNT))
               .otherwise(F.col("_full_rank") == 1))
    p = p.withColumn("fallback", fallback).withColumn("_is_primary", primary)
    target = (F.when(F.col("_is_primary"), "primary")
              .when(F.col("cur") >= CORRIDOR_FILL, "corridor"))
    return (p.withColumn("target_type", target).filter(F.col("target_type").isNotNull())
            .drop("_prim", "_any_prim", "_any_60", "_full_rank", "_is_primary"))
