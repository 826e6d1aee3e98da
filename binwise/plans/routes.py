"""Route planning jobs: the single-truck live route and the many-truck fleet plan.

A plan is one depot at one planning time; every job plans all depots (and, for
``plan_fleet_routes``, all requested planning times) in one Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.functions.numeric import round_half_up
from binwise.operators import routing as ro
from binwise.operators import selection
from binwise.operators.standin import DEFAULT_AS_OF, live_plan_bins, plan_bins
from binwise.session import checkpoint_root, run_folder
from binwise.sources.tables import Tables


# ------------------------------------------------------------------ live route


@dataclass
class LivePlan:
    plan: DataFrame
    targets: DataFrame
    starts: DataFrame
    tour: DataFrame
    corridor: DataFrame
    stops: DataFrame


def live_plan(telemetry: DataFrame, bins: DataFrame, trucks: DataFrame, as_of=DEFAULT_AS_OF) -> LivePlan:
    plan = live_plan_bins(telemetry, bins, as_of)
    targets = selection.route_targets(plan)
    starts = ro.depot_starts(trucks)
    tour = ro.nearest_neighbor_tour(targets, starts)
    checkpoint_root(telemetry.sparkSession)
    tour = tour.checkpoint(eager=True)
    legs = ro.tour_legs(tour, starts)
    corridor = ro.corridor_join(targets, legs)
    stops = ro.live_route(tour, corridor, starts)
    return LivePlan(plan, targets, starts, tour, corridor, stops)


def _live(spark, folder, as_of=DEFAULT_AS_OF) -> LivePlan:
    t = Tables(spark, folder)
    return live_plan(t.telemetry, t.bins, t.trucks, as_of)


def route_targets(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Primary stops and corridor candidates of each depot's live route."""
    t = Tables(spark, folder)
    tg = selection.route_targets(live_plan_bins(t.telemetry, t.bins, as_of))
    return tg.select("depot_id", "bin_id", F.col("cur").alias("current_fill_pct"), "target_type", "fallback")


def distance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ro.distance_matrix(t.trucks, t.bins)


def nearest_neighbor_tour(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lp = _live(spark, folder, as_of)
    return lp.tour.select("depot_id", "sequence", "bin_id", "leg_km")


def corridor_join(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lp = _live(spark, folder, as_of)
    return lp.corridor.select("depot_id", "bin_id", F.col("leg").cast("int"), F.col("order_in_leg").cast("int"),
                              "along_km", "cross_km", "detour_km")


def plan_live_route(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                    output: str | None = None) -> DataFrame:
    """Each depot's live route; stops and per-route summary are written, stops returned."""
    lp = _live(spark, folder, as_of)
    out = output or run_folder(spark, "live_route")
    stops = ro.round_live_stops(lp.stops)
    stops.write.mode("errorifexists").parquet(f"{out}/stops")
    ro.live_route_savings(lp.stops, lp.plan).write.mode("errorifexists").parquet(f"{out}/summary")
    back = spark.read.parquet(f"{out}/stops")
    return back.select("depot_id", "stop_number", "type", "bin_id", "distance_from_prev_km",
                       "cumulative_distance_km", "eta_minutes")


def route_savings(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lp = _live(spark, folder, as_of)
    return ro.live_route_savings(lp.stops, lp.plan).drop("as_of")


def bin_route_overlay(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every plan bin with its live-route stop number and the worse of fill band and tier."""
    lp = _live(spark, folder, as_of)
    stops = lp.stops.filter(F.col("bin_id").isNotNull()).select(*ro.PLAN, "bin_id", "stop_number")
    b = lp.plan.join(stops, [*ro.PLAN, "bin_id"], "left")
    cur, tier = F.col("cur"), F.col("risk_level")
    level = (F.when((cur >= 100) | (tier == "EMERGENCY"), "emergency")
             .when((cur >= 90) | (tier == "CRITICAL"), "critical")
             .when((cur >= 75) | (tier == "HIGH"), "high")
             .when((cur >= 50) | (tier == "MEDIUM"), "medium").otherwise("low"))
    label = F.when(F.col("stop_number").isNotNull(), F.concat(F.lit("#"), F.col("stop_number").cast("string"))) \
             .otherwise(F.concat(round_half_up(cur, 0).cast("long").cast("string"), F.lit("%")))
    return b.select("depot_id", "bin_id", F.col("stop_number").cast("int"), "risk_level",
                    level.alias("display_level"), label.alias("label"))


# ------------------------------------------------------------------ fleet plan


@dataclass
class FleetPlan:
    plan: DataFrame
    dispatch: DataFrame
    candidates: DataFrame
    assignments: DataFrame
    routes: DataFrame
    totals: DataFrame
    costs: DataFrame
    baseline_assign: DataFrame
    baseline: DataFrame
    comparison: DataFrame
    summary: DataFrame


def fleet_plan(telemetry: DataFrame, bins: DataFrame, trucks: DataFrame, as_ofs=(DEFAULT_AS_OF,)) -> FleetPlan:
    """All fleet-plan tables for every depot and planning time."""
    plans = [plan_bins(telemetry, bins, a) for a in as_ofs]
    plan = plans[0]
    for p in plans[1:]:
        plan = plan.unionByName(p)
    return plan_fleet(plan, trucks)


def plan_fleet(plan: DataFrame, trucks: DataFrame) -> FleetPlan:
    """All fleet-plan tables for bins scored at one or more planning times."""
    dispatch = selection.dispatch_list(plan)
    # The capped candidate lists, assignments and routes are small and feed several
    # outputs: pin them with a reliable checkpoint instead of recomputing them.
    checkpoint_root(plan.sparkSession)
    cands = ro.with_routing_scores(dispatch).checkpoint(eager=True)
    assignments = ro.fleet_assignment(cands, trucks).checkpoint(eager=True)
    routes = ro.emergency_routes(assignments, cands, trucks).checkpoint(eager=True)
    totals = ro.route_totals(routes, assignments, trucks, cands)
    costs = ro.route_cost(totals)
    b_assign = ro.baseline_assignment(cands, trucks)
    baseline = ro.baseline_routes(b_assign, cands, trucks)
    comparison = ro.route_comparison(baseline, costs)
    summary = ro.optimization_summary(plan, dispatch, comparison)
    return FleetPlan(plan, dispatch, cands, assignments, routes, totals, costs, b_assign, baseline,
                     comparison, summary)


def _fleet(spark, folder, as_of=DEFAULT_AS_OF) -> FleetPlan:
    t = Tables(spark, folder)
    return fleet_plan(t.telemetry, t.bins, t.trucks, (as_of,))


def fleet_assignment(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fp = _fleet(spark, folder, as_of)
    return fp.assignments.drop("as_of")


def emergency_route(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fp = _fleet(spark, folder, as_of)
    return fp.routes.select("depot_id", "truck_id", "stop_sequence", "bin_id", "route_decision",
                            "travel_distance_to_stop_km")


def route_totals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fp = _fleet(spark, folder, as_of)
    return fp.totals.select("depot_id", "truck_id", "stop_sequence", "bin_id", "route_distance_km",
                            "route_fuel_liters", "route_time_hours", "truck_capacity_kg", "truck_load_kg")


def route_cost(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fp = _fleet(spark, folder, as_of)
    return fp.costs.select("depot_id", "truck_id", "stops", "waste_kg", "distance_km", "fuel_liters",
                           "fuel_cost", "distance_cost", "dispatch_cost", "total_cost")


def baseline_assignment(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fp = _fleet(spark, folder, as_of)
    return fp.baseline_assign.drop("as_of")


def baseline_routes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fp = _fleet(spark, folder, as_of)
    return fp.baseline.drop("as_of")


def route_comparison(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fp = _fleet(spark, folder, as_of)
    return fp.comparison.drop("as_of")


def optimization_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fp = _fleet(spark, folder, as_of)
    return fp.summary.drop("as_of")


def route_geometry(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fp = _fleet(spark, folder, as_of)
    return ro.route_geometry(fp.routes, fp.candidates).drop("as_of")


def assignment_table(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each capped candidate with its scores, estimated load and assigned truck (null if none)."""
    fp = _fleet(spark, folder, as_of)
    a = fp.assignments.select(*ro.PLAN, "bin_id", "truck_id")
    c = fp.candidates.join(a, [*ro.PLAN, "bin_id"], "left")
    return c.select("depot_id", "bin_id", "collection_zone", "sensor_fill_level_pct",
                    F.least(F.col("pred"), F.lit(100.0)).alias("displayed_predicted_fill_6h_pct"),
                    F.col("pred").alias("raw_predicted_fill_6h_pct"),
                    F.greatest(F.col("pred") - 100.0, F.lit(0.0)).alias("predicted_overflow_pct"),
                    F.col("prob").alias("overflow_probability"), "priority_score", "risk_level", "urgency_score",
                    "estimated_waste_kg", "truck_id")


def leg_measures(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bearing-based cross-track, along-track and detour km of corridor bins near each live-route leg."""
    lp = _live(spark, folder, as_of)
    legs = ro.tour_legs(lp.tour, lp.starts)
    return ro.leg_measures(lp.targets, legs).select("depot_id", "leg", "bin_id", "leg_km", "along_km",
                                                    "cross_km", "detour_km")


def write_fleet_plan(plan: FleetPlan, folder: str) -> None:
    """Write assignments, routes, costs, baseline comparison and summary partitioned by planning time."""
    tables = {"assignments": plan.assignments, "routes": plan.totals, "route_costs": plan.costs,
              "comparison": plan.comparison, "summary": plan.summary}
    for name, df in tables.items():
        df.withColumn("plan_time", F.date_format("as_of", "yyyyMMdd'T'HHmmss")).write.mode("errorifexists").partitionBy(
            "plan_time").parquet(f"{folder}/{name}")


def plan_fleet_routes(spark: SparkSession, folder: str, as_ofs=(DEFAULT_AS_OF,),
                      output: str | None = None) -> DataFrame:
    """Plan every depot at every planning time in one job and write all plan tables.

    Assignments (null-truck rows included), routes, route costs, the baseline
    comparison and the summary are written partitioned by planning time; the
    written routes are returned.
    """
    t = Tables(spark, folder)
    out = output or run_folder(spark, "fleet_plan")
    write_fleet_plan(fleet_plan(t.telemetry, t.bins, t.trucks, tuple(as_ofs)), out)
    routes = spark.read.parquet(f"{out}/routes")
    return routes.select("as_of", "depot_id", "truck_id", "stop_sequence", "bin_id", "route_decision",
                         "travel_distance_to_stop_km", "route_distance_km", "route_fuel_liters",
                         "route_time_hours", "truck_load_kg")
