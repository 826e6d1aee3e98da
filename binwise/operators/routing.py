"""Route planning as Spark jobs keyed by plan: ``(as_of, depot_id)``.

Every planning time and depot is an independent plan, so one job plans them
all.  Distances, legs, totals, costs and comparisons are joins, windows and
aggregates; only the three greedy orderings (see ``greedy``) run as pandas
functions, one plan group at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwise.functions.geo import haversine_km, track_distances
from binwise.functions.numeric import round_half_up
from binwise.functions.scoring import routing_tier_rank, urgency_score
from binwise.operators import greedy
from binwise.session import ship_package

PLAN = ["as_of", "depot_id"]
#: Live-route corridor rules: box padding (degrees), along-track band, cross-track and detour limits (km).
BOX_PAD_DEG = 0.003
ALONG_BAND = (0.15, 0.85)
CROSS_LIMIT_KM = 0.35
CORRIDOR_DETOUR_KM = 0.35
#: Grid cell (degrees) used to pair corridor bins with nearby legs only.
CELL_DEG = 0.01
#: Live routes: minutes per stop, and the fixed route that savings are measured against.
STOP_MINUTES = 5.0
FIXED_ROUTE_KM = 42.5
FUEL_L_PER_KM = 0.22
FIXED_ROUTE_FUEL_FACTOR = 1.15
FUEL_PRICE = 100.0
#: Fleet routes: cost per km and per dispatched truck; waste density.
COST_PER_KM = 15.0
DISPATCH_COST = 500.0
WASTE_KG_PER_LITRE = 0.55
DEFAULT_CAPACITY_L = 800.0


def depot_starts(trucks: DataFrame) -> DataFrame:
    """A depot's live-route start point: the start of its truck with the smallest id."""
    return trucks.groupBy("depot_id").agg(
        F.min_by(F.struct(F.col("depot_latitude").alias("start_lat"),
                          F.col("depot_longitude").alias("start_lon")), "truck_id").alias("_s")
    ).select("depot_id", "_s.start_lat", "_s.start_lon")


def distance_matrix(trucks: DataFrame, bins: DataFrame) -> DataFrame:
    """Great-circle km from every truck's start to every bin of the same depot."""
    return trucks.select("depot_id", "truck_id", "depot_latitude", "depot_longitude").join(
        bins.select("depot_id", "bin_id", "latitude", "longitude"), "depot_id").select(
        "depot_id", "truck_id", "bin_id",
        haversine_km("depot_latitude", "depot_longitude", "latitude", "longitude").alias("distance_km"))


# ------------------------------------------------------------------ live route

TOUR_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampType()), T.StructField("depot_id", T.LongType()),
    T.StructField("bin_id", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("sequence", T.IntegerType()),
    T.StructField("leg_km", T.DoubleType()),
])


def nearest_neighbor_tour(targets: DataFrame, starts: DataFrame) -> DataFrame:
    """Order each plan's primary bins greedily from the depot start."""
    prim = (targets.filter(F.col("target_type") == "primary")
            .select(*PLAN, "bin_id", "latitude", "longitude").join(starts, "depot_id"))
    ship_package(targets.sparkSession)
    return prim.groupBy(*PLAN).applyInPandas(greedy.nearest_neighbor_tour, TOUR_SCHEMA)


def tour_legs(tour: DataFrame, starts: DataFrame) -> DataFrame:
    """Legs start -> 1, k -> k+1, n -> start; a leg is numbered by its end (return = n+1)."""
    w = Window.partitionBy(*PLAN).orderBy("sequence")
    t = tour.join(starts, "depot_id")
    legs = t.select(*PLAN, F.col("sequence").alias("leg"), F.col("bin_id").alias("end_bin"),
                    F.coalesce(F.lag("latitude").over(w), F.col("start_lat")).alias("a_lat"),
                    F.coalesce(F.lag("longitude").over(w), F.col("start_lon")).alias("a_lon"),
                    F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"))
    last = t.groupBy(*PLAN).agg(F.max_by(F.struct("sequence", "latitude", "longitude", "start_lat",
                                                  "start_lon"), "sequence").alias("_l"))
    ret = last.select(*PLAN, (F.col("_l.sequence") + 1).alias("leg"), F.lit(None).cast("string").alias("end_bin"),
                      F.col("_l.latitude").alias("a_lat"), F.col("_l.longitude").alias("a_lon"),
                      F.col("_l.start_lat").alias("b_lat"), F.col("_l.start_lon").alias("b_lon"))
    return legs.unionByName(ret)


def leg_measures(targets: DataFrame, legs: DataFrame, cell: float = CELL_DEG) -> DataFrame:
    """Cross-track, along-track and detour km of each corridor bin inside a leg's padded box.

    Legs are exploded over the grid cells their padded box covers and bins are
    keyed by their cell, so the equi-join on (plan, cell) only pairs a bin with
    legs passing near it.
    """
    lat_lo = F.least("a_lat", "b_lat") - BOX_PAD_DEG
    lat_hi = F.greatest("a_lat", "b_lat") + BOX_PAD_DEG
    lon_lo = F.least("a_lon", "b_lon") - BOX_PAD_DEG
    lon_hi = F.greatest("a_lon", "b_lon") + BOX_PAD_DEG
    boxed = legs.withColumns({"lat_lo": lat_lo, "lat_hi": lat_hi, "lon_lo": lon_lo, "lon_hi": lon_hi})
    leg_cells = (boxed
                 .withColumn("cell_i", F.explode(F.sequence(F.floor(F.col("lat_lo") / cell),
                                                            F.floor(F.col("lat_hi") / cell))))
                 .withColumn("cell_j", F.explode(F.sequence(F.floor(F.col("lon_lo") / cell),
                                                            F.floor(F.col("lon_hi") / cell)))))
    corr = (targets.filter(F.col("target_type") == "corridor")
            .select(*PLAN, "bin_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
            .withColumn("cell_i", F.floor(F.col("c_lat") / cell).cast("long"))
            .withColumn("cell_j", F.floor(F.col("c_lon") / cell).cast("long")))
    pairs = corr.join(leg_cells, [*PLAN, "cell_i", "cell_j"]).filter(
        F.col("c_lat").between(F.col("lat_lo"), F.col("lat_hi"))
        & F.col("c_lon").between(F.col("lon_lo"), F.col("lon_hi")))
    xt, at = track_distances("a_lat", "a_lon", "b_lat", "b_lon", "c_lat", "c_lon")
    d_ab = haversine_km("a_lat", "a_lon", "b_lat", "b_lon")
    d_ac = haversine_km("a_lat", "a_lon", "c_lat", "c_lon")
    d_cb = haversine_km("c_lat", "c_lon", "b_lat", "b_lon")
    return pairs.withColumns({"cross_km": xt, "along_km": at, "leg_km": d_ab,
                              "detour_km": F.greatest(F.lit(0.0), d_ac + d_cb - d_ab)})


def corridor_join(targets: DataFrame, legs: DataFrame, cell: float = CELL_DEG) -> DataFrame:
    """Corridor bins lying along a tour leg; each keeps its earliest matching leg."""
    m = leg_measures(targets, legs, cell)
    ok = ((F.col("along_km") >= ALONG_BAND[0] * F.col("leg_km")) & (F.col("along_km") <= ALONG_BAND[1] * F.col("leg_km"))
          & (F.col("cross_km") <= CROSS_LIMIT_KM) & (F.col("detour_km") <= CORRIDOR_DETOUR_KM))
    m = m.filter(ok)
    first = m.withColumn("_r", F.row_number().over(Window.partitionBy(*PLAN, "bin_id").orderBy("leg"))) \
             .filter(F.col("_r") == 1)
    w = Window.partitionBy(*PLAN, "leg").orderBy("along_km", "bin_id")
    return first.select(*PLAN, "bin_id", "leg", F.row_number().over(w).alias("order_in_leg"),
                        "along_km", "cross_km", "detour_km", "c_lat", "c_lon")


def live_route(tour: DataFrame, corridor: DataFrame, starts: DataFrame) -> DataFrame:
    """Stops of each live route: start, corridor bins then primary per leg, return.

    Returns unrounded ``distance_from_prev_km``, ``cumulative_distance_km`` and ``eta_minutes``.
    """
    prim = tour.select(*PLAN, "bin_id", F.col("sequence").alias("leg"), F.lit(1).alias("_kind"),
                       F.lit(0).alias("order_in_leg"), "latitude", "longitude",
                       F.lit("primary_collection").alias("type"))
    corr = corridor.select(*PLAN, "bin_id", "leg", F.lit(0).alias("_kind"), "order_in_leg",
                           F.col("c_lat").alias("latitude"), F.col("c_lon").alias("longitude"),
                           F.lit("on_the_way_collection").alias("type"))
    plans = tour.select(*PLAN).distinct().join(starts, "depot_id")
    start = plans.select(*PLAN, F.lit(None).cast("string").alias("bin_id"), F.lit(0).alias("leg"),
                         F.lit(0).alias("_kind"), F.lit(0).alias("order_in_leg"),
                         F.col("start_lat").alias("latitude"), F.col("start_lon").alias("longitude"),
                         F.lit("depot_start").alias("type"))
    end = plans.select(*PLAN, F.lit(None).cast("string").alias("bin_id"), F.lit(2 ** 30).alias("leg"),
                       F.lit(2).alias("_kind"), F.lit(0).alias("order_in_leg"),
                       F.col("start_lat").alias("latitude"), F.col("start_lon").alias("longitude"),
                       F.lit("depot_return").alias("type"))
    stops = start.unionByName(corr).unionByName(prim).unionByName(end)
    w = Window.partitionBy(*PLAN).orderBy("leg", "_kind", "order_in_leg")
    s = stops.withColumn("stop_number", (F.row_number().over(w) - 1).cast("int"))
    dist = haversine_km(F.lag("latitude").over(w), F.lag("longitude").over(w), "latitude", "longitude")
    s = s.withColumn("distance_from_prev_km", F.coalesce(dist, F.lit(0.0)))
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumns({
        "cumulative_distance_km": F.sum("distance_from_prev_km").over(run),
        "_bin_stops": F.sum(F.col("bin_id").isNotNull().cast("int")).over(run),
    })
    return (s.withColumn("eta_minutes", F.col("cumulative_distance_km") / 30.0 * 60.0
                         + STOP_MINUTES * F.col("_bin_stops"))
            .drop("_kind", "_bin_stops", "order_in_leg"))


def round_live_stops(stops: DataFrame) -> DataFrame:
    return stops.select(*PLAN, "stop_number", "type", "bin_id",
                        round_half_up("distance_from_prev_km", 2).alias("distance_from_prev_km"),
                        round_half_up("cumulative_distance_km", 2).alias("cumulative_distance_km"),
                        round_half_up("eta_minutes", 1).alias("eta_minutes"))


def live_route_savings(stops: DataFrame, live_plan: DataFrame) -> DataFrame:
    """Per live route: stop counts, distance, time, waste volume and savings against a fixed route."""
    cap = F.coalesce(F.col("bin_capacity_liters"), F.lit(DEFAULT_CAPACITY_L))
    s = stops.join(live_plan.select(*PLAN, "bin_id", "bin_capacity_liters", "cur"), [*PLAN, "bin_id"], "left")
    g = s.groupBy(*PLAN).agg(
        F.count_if(F.col("bin_id").isNotNull()).cast("int").alias("total_collection_stops"),
        F.count_if(F.col("type") == "primary_collection").cast("int").alias("primary_stops_count"),
        F.count_if(F.col("type") == "on_the_way_collection").cast("int").alias("on_the_way_stops_count"),
        F.max("cumulative_distance_km").alias("_km"), F.max("eta_minutes").alias("_eta"),
        F.sum(F.when(F.col("bin_id").isNotNull(), cap * F.col("cur") / 100.0)).alias("_litres"))
    km = round_half_up("_km", 2)
    base_fuel = FIXED_ROUTE_KM * FUEL_L_PER_KM * FIXED_ROUTE_FUEL_FACTOR
    fuel = km * FUEL_L_PER_KM
    saved = F.greatest(F.lit(0.0), F.lit(base_fuel) - fuel)
    return g.select(
        *PLAN, "total_collection_stops", "primary_stops_count", "on_the_way_stops_count",
        km.alias("total_route_distance_km"), round_half_up("_eta", 1).alias("estimated_duration_minutes"),
        round_half_up(F.coalesce(F.col("_litres"), F.lit(0.0)), 1).alias("total_waste_collected_liters"),
        round_half_up(F.greatest(F.lit(0.0), F.lit(FIXED_ROUTE_KM) - km), 2).alias("distance_saved_km"),
        round_half_up(fuel, 2).alias("fuel_consumed_liters"), round_half_up(saved, 2).alias("fuel_saved_liters"),
        round_half_up(100.0 * saved / base_fuel, 1).alias("fuel_savings_pct"),
        round_half_up(FUEL_PRICE * saved, 2).alias("estimated_cost_savings"))


# ------------------------------------------------------------------ fleet routes

ASSIGN_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampType()), T.StructField("depot_id", T.LongType()),
    T.StructField("assignment_order", T.IntegerType()), T.StructField("bin_id", T.StringType()),
    T.StructField("truck_id", T.StringType()), T.StructField("estimated_waste_kg", T.DoubleType()),
    T.StructField("truck_load_kg", T.DoubleType()),
])

ROUTE_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampType()), T.StructField("depot_id", T.LongType()),
    T.StructField("truck_id", T.StringType()), T.StructField("bin_id", T.StringType()),
    T.StructField("stop_sequence", T.IntegerType()), T.StructField("route_decision", T.StringType()),
    T.StructField("travel_distance_to_stop_km", T.DoubleType()),
])


def with_routing_scores(plan: DataFrame) -> DataFrame:
    """Add urgency, tier sort rank and estimated kg (from the raw forecast) to plan rows."""
    cap = F.coalesce(F.col("bin_capacity_liters"), F.lit(DEFAULT_CAPACITY_L))
    return plan.withColumns({
        "urgency_score": urgency_score("priority_score", "prob", "cur", "pred"),
        "risk_rank": routing_tier_rank("risk_level"),
        "estimated_waste_kg": F.lit(WASTE_KG_PER_LITRE) * F.col("pred") / 100.0 * cap,
    })


def plan_trucks(candidates: DataFrame, trucks: DataFrame) -> DataFrame:
    """The trucks of every planned depot, keyed by plan (fresh key columns, not a self-join)."""
    keys = candidates.select(*[F.col(c).alias(c) for c in PLAN]).distinct()
    return keys.join(trucks, "depot_id")


def fleet_assignment(candidates: DataFrame, trucks: DataFrame) -> DataFrame:
    """Greedy capacity-limited assignment of each plan's candidates to its trucks."""
    b = candidates.select(*PLAN, "bin_id", "collection_zone", "latitude", "longitude", "risk_rank",
                          "urgency_score", "estimated_waste_kg")
    tr = plan_trucks(candidates, trucks).select(*PLAN, "truck_id", "home_zone", "truck_capacity_kg",
                                                "depot_latitude", "depot_longitude")

    def run(left, right):
        return greedy.fleet_assignment(left, right)

    ship_package(candidates.sparkSession)
    return b.groupBy(*PLAN).cogroup(tr.groupBy(*PLAN)).applyInPandas(run, ASSIGN_SCHEMA)


def emergency_routes(assignments: DataFrame, candidates: DataFrame, trucks: DataFrame) -> DataFrame:
    """Order each truck's assigned bins (emergencies first, then by distance and urgency)."""
    a = (assignments.filter(F.col("truck_id").isNotNull()).select(*PLAN, "bin_id", "truck_id")
         .join(candidates.select(*PLAN, "bin_id", "latitude", "longitude", "risk_level", "prob",
                                 "priority_score", "urgency_score"), [*PLAN, "bin_id"])
         .join(trucks.select("truck_id", F.col("depot_latitude").alias("start_lat"),
                             F.col("depot_longitude").alias("start_lon")), "truck_id"))
    ship_package(assignments.sparkSession)
    return a.groupBy(*PLAN, "truck_id").applyInPandas(greedy.emergency_route, ROUTE_SCHEMA)


def route_totals(routes: DataFrame, assignments: DataFrame, trucks: DataFrame,
                 candidates: DataFrame) -> DataFrame:
    """Closed-loop distance, fuel, time and load of each truck route, on every stop."""
    r = routes.join(assignments.select(*PLAN, "bin_id", "estimated_waste_kg"), [*PLAN, "bin_id"]) \
              .join(candidates.select(*PLAN, "bin_id", "latitude", "longitude"), [*PLAN, "bin_id"]) \
              .join(trucks.select("truck_id", "truck_capacity_kg", "fuel_efficiency_km_per_liter",
                                  "depot_latitude", "depot_longitude"), "truck_id")
    route = Window.partitionBy(*PLAN, "truck_id")
    last = F.max_by(F.struct("latitude", "longitude"), "stop_sequence").over(route)
    back = haversine_km(last.getField("latitude"), last.getField("longitude"),
                        "depot_latitude", "depot_longitude")
    r = r.withColumns({
        "route_distance_km": F.sum("travel_distance_to_stop_km").over(route) + back,
        "_stops": F.count(F.lit(1)).over(route),
        "truck_load_kg": F.sum("estimated_waste_kg").over(route),
    })
    return r.select(*PLAN, "truck_id", "stop_sequence", "bin_id", "route_decision",
                    "travel_distance_to_stop_km", "route_distance_km",
                    (F.col("route_distance_km") / F.col("fuel_efficiency_km_per_liter")).alias("route_fuel_liters"),
                    (F.col("route_distance_km") / 30.0 + F.col("_stops") * 5.0 / 60.0).alias("route_time_hours"),
                    "truck_capacity_kg", "truck_load_kg")


def _costs(per_truck: DataFrame) -> DataFrame:
    return per_truck.withColumns({
        "fuel_cost": FUEL_PRICE * F.col("fuel_liters"),
        "distance_cost": COST_PER_KM * F.col("distance_km"),
        "dispatch_cost": F.lit(DISPATCH_COST),
    }).withColumn("total_cost", F.col("fuel_cost") + F.col("distance_cost") + F.col("dispatch_cost"))


def route_cost(totals: DataFrame) -> DataFrame:
    """Per planned truck: stops, waste, distance, fuel and the cost split."""
    g = totals.groupBy(*PLAN, "truck_id").agg(
        F.count(F.lit(1)).cast("int").alias("stops"), F.first("truck_load_kg").alias("waste_kg"),
        F.first("route_distance_km").alias("distance_km"), F.first("route_fuel_liters").alias("fuel_liters"))
    return _costs(g)


def baseline_assignment(candidates: DataFrame, trucks: DataFrame) -> DataFrame:
    """Fixed-route baseline: the zone's first truck, else the nearest truck; capacity ignored."""
    zone_truck = trucks.groupBy("depot_id", F.col("home_zone").alias("collection_zone")).agg(
        F.min("truck_id").alias("_zone_truck"))
    c = candidates.select(*PLAN, "bin_id", "collection_zone", "latitude", "longitude").join(
        zone_truck, ["depot_id", "collection_zone"], "left")
    need = c.filter(F.col("_zone_truck").isNull())
    near = (need.join(trucks.select("depot_id", "truck_id", "depot_latitude", "depot_longitude"), "depot_id")
            .withColumn("_d", haversine_km("depot_latitude", "depot_longitude", "latitude", "longitude"))
            .groupBy(*PLAN, "bin_id").agg(F.min_by("truck_id", F.struct("_d", "truck_id")).alias("_near")))
    out = c.join(near, [*PLAN, "bin_id"], "left")
    truck = F.coalesce("_zone_truck", "_near")
    by = F.when(F.col("_zone_truck").isNotNull(), "zone").when(F.col("_near").isNotNull(), "nearest")
    return out.select(*PLAN, "bin_id", truck.alias("truck_id"), by.alias("assigned_by"))


def baseline_routes(assign: DataFrame, candidates: DataFrame, trucks: DataFrame) -> DataFrame:
    """Cost each baseline truck visiting its bins in id order from its start and back."""
    a = (assign.filter(F.col("truck_id").isNotNull())
         .join(candidates.select(*PLAN, "bin_id", "latitude", "longitude"), [*PLAN, "bin_id"])
         .join(trucks.select("truck_id", "fuel_efficiency_km_per_liter", "depot_latitude", "depot_longitude"),
               "truck_id"))
    w = Window.partitionBy(*PLAN, "truck_id").orderBy("bin_id")
    legs = a.withColumn("_leg", haversine_km(F.coalesce(F.lag("latitude").over(w), F.col("depot_latitude")),
                                             F.coalesce(F.lag("longitude").over(w), F.col("depot_longitude")),
                                             "latitude", "longitude"))
    g = legs.groupBy(*PLAN, "truck_id").agg(
        F.count(F.lit(1)).cast("int").alias("stops"), F.sum("_leg").alias("_km"),
        F.max_by(F.struct("latitude", "longitude"), "bin_id").alias("_last"),
        F.first("depot_latitude").alias("_slat"), F.first("depot_longitude").alias("_slon"),
        F.first("fuel_efficiency_km_per_liter").alias("_eff"))
    dist = F.col("_km") + haversine_km("_last.latitude", "_last.longitude", "_slat", "_slon")
    g = g.withColumn("distance_km", dist).withColumn("fuel_liters", F.col("distance_km") / F.col("_eff"))
    g = g.withColumn("route_time_hours", F.col("distance_km") / 30.0 + F.col("stops") * 5.0 / 60.0)
    g = _costs(g)
    return g.select(*PLAN, "truck_id", "stops", "distance_km", "fuel_liters", "route_time_hours", "total_cost")


COMPARISON_METRICS = ["trucks_dispatched", "distance_km", "fuel_liters", "operating_cost"]


def route_comparison(baseline: DataFrame, smart: DataFrame) -> DataFrame:
    """Baseline against planned routes per plan, with the amount and percent saved."""
    def sums(df, side):
        return df.groupBy(*PLAN).agg(
            F.count(F.lit(1)).cast("double").alias(f"{side}_trucks_dispatched"),
            F.sum("distance_km").alias(f"{side}_distance_km"),
            F.sum("fuel_liters").alias(f"{side}_fuel_liters"),
            F.sum("total_cost").alias(f"{side}_operating_cost"))
    j = sums(baseline, "b").join(sums(smart, "s"), PLAN, "full_outer")
    rows = [F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(f"b_{m}"), F.lit(0.0)).alias("baseline"),
                     F.coalesce(F.col(f"s_{m}"), F.lit(0.0)).alias("smart")) for m in COMPARISON_METRICS]
    out = j.select(*PLAN, F.explode(F.array(*rows)).alias("r")).select(*PLAN, "r.*")
    out = out.withColumn("saved", F.col("baseline") - F.col("smart"))
    return out.withColumn("savings_percent", F.when(F.col("baseline") == 0, F.lit(0.0))
                          .otherwise(100.0 * F.col("saved") / F.col("baseline")))


def optimization_summary(plan: DataFrame, dispatch: DataFrame, comparison: DataFrame) -> DataFrame:
    """Seven headline metrics per plan."""
    bins = plan.groupBy(*PLAN).agg(F.count(F.lit(1)).cast("double").alias("bins_evaluated"))
    cands = dispatch.groupBy(*PLAN).agg(F.count(F.lit(1)).cast("double").alias("collection_candidates"))
    piv = comparison.groupBy(*PLAN).agg(
        F.max(F.when(F.col("metric") == "trucks_dispatched", F.col("baseline"))).alias("baseline_trucks"),
        F.max(F.when(F.col("metric") == "trucks_dispatched", F.col("smart"))).alias("smart_trucks"),
        *[F.max(F.when(F.col("metric") == m, F.col("savings_percent"))).alias(f"{n}_savings_percent")
          for m, n in (("distance_km", "distance"), ("fuel_liters", "fuel"), ("operating_cost", "cost"))])
    j = bins.join(cands, PLAN, "left").join(piv, PLAN, "left")
    names = ["bins_evaluated", "collection_candidates", "baseline_trucks", "smart_trucks",
             "distance_savings_percent", "fuel_savings_percent", "cost_savings_percent"]
    rows = [F.struct(F.lit(n).alias("metric"), F.coalesce(F.col(n), F.lit(0.0)).alias("value")) for n in names]
    return j.select(*PLAN, F.explode(F.array(*rows)).alias("r")).select(*PLAN, "r.*")


def route_geometry(routes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ordered stop coordinates of each truck route and the mean centre of its stops."""
    r = routes.join(candidates.select(*PLAN, "bin_id", "latitude", "longitude"), [*PLAN, "bin_id"])
    g = r.groupBy(*PLAN, "truck_id").agg(
        F.array_sort(F.collect_list(F.struct("stop_sequence", "latitude", "longitude"))).alias("path"),
        F.avg("latitude").alias("centre_latitude"), F.avg("longitude").alias("centre_longitude"))
    return g
