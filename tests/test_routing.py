"""Route planning: a hand-checked six-stop route, greedy rules and plan-wide laws."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from binwise.operators import greedy
from binwise.plans import routes

START = (10.01289864503642, 76.33335548899456)
# (bin, latitude, longitude, cur, pred, prob, score, tier) of a six-bin truck route.
STOPS = [
    ("B0019", 10.017822144809424, 76.36145549333565, 72.6, 73.9, 0.0, 40.91, "MEDIUM"),
    ("B0018", 10.01816675433942, 76.36112171818226, 98.2, 101.4, 98.0, 95.09, "EMERGENCY"),
    ("B0007", 10.030794801572934, 76.3441801568611, 86.5, 87.7, 0.0, 48.47, "HIGH"),
    ("B0020", 10.013467056015953, 76.33081301410151, 58.9, 61.7, 0.0, 34.46, "MEDIUM"),
    ("B0014", 10.003339643108518, 76.2964815887383, 63.4, 66.2, 0.0, 36.94, "MEDIUM"),
    ("B0002", 9.996268647638479, 76.29762863847215, 71.1, 73.6, 0.0, 40.91, "MEDIUM"),
]
EXPECTED = [("B0019", "OPPORTUNISTIC_ON_WAY", 3.125288), ("B0018", "EMERGENCY_PRIORITY", 0.052954),
            ("B0007", "COST_OPTIMIZED", 2.326573), ("B0020", "COST_OPTIMIZED", 2.419658),
            ("B0014", "COST_OPTIMIZED", 3.924427), ("B0002", "COST_OPTIMIZED", 0.796229)]


def _urgency(cur, pred, prob, score):
    return 0.40 * score / 100 + 0.30 * prob / 100 + 0.15 * cur / 100 + 0.15 * min(pred, 110) / 110


def test_six_stop_route_order_decisions_and_legs():
    rows = [dict(as_of=pd.Timestamp("2025-03-28"), depot_id=1, truck_id="T04", bin_id=b, latitude=la, longitude=lo,
                 risk_level=t, prob=p, priority_score=s, urgency_score=_urgency(c, pr, p, s),
                 start_lat=START[0], start_lon=START[1]) for b, la, lo, c, pr, p, s, t in reversed(STOPS)]
    out = greedy.emergency_route(pd.DataFrame(rows))
    got = list(zip(out["bin_id"], out["route_decision"], out["travel_distance_to_stop_km"]))
    assert [g[:2] for g in got] == [e[:2] for e in EXPECTED]
    for (_, _, km), (_, _, want) in zip(got, EXPECTED):
        assert km == pytest.approx(want, abs=1e-5)
    last = STOPS[-1]
    back = greedy.haversine_np(last[1], last[2], *START)
    assert sum(g[2] for g in got) + back == pytest.approx(16.972371, abs=1e-5)


def test_nearest_neighbour_tour_matches_brute_force():
    pts = [("B3", 10.0, 76.0), ("B1", 10.01, 76.0), ("B2", 10.0, 76.01), ("B4", 10.02, 76.02), ("B5", 10.01, 76.0)]
    df = pd.DataFrame([dict(as_of=pd.Timestamp("2025-03-28"), depot_id=1, bin_id=b, latitude=la, longitude=lo,
                            start_lat=10.0, start_lon=76.005) for b, la, lo in pts])
    out = greedy.nearest_neighbor_tour(df)
    # Brute force: scan every unvisited point, ties to the lower bin id.
    cur, left, order = (10.0, 76.005), sorted(pts), []
    while left:
        best = min(left, key=lambda p: (round(greedy.haversine_np(cur[0], cur[1], p[1], p[2]), 12), p[0]))
        order.append(best[0])
        left.remove(best)
        cur = (best[1], best[2])
    assert list(out["bin_id"]) == order
    assert list(out["sequence"]) == list(range(1, len(pts) + 1))


def test_fleet_assignment_respects_capacity_and_marks_unplaceable_bins():
    bins = pd.DataFrame([dict(as_of=pd.Timestamp("2025-03-28"), depot_id=1, bin_id=f"B{i}", collection_zone="Z1",
                              latitude=10.0 + i / 1000, longitude=76.0, risk_rank=0, urgency_score=1 - i / 10,
                              estimated_waste_kg=kg) for i, kg in enumerate([600.0, 500.0, 900.0, 2000.0])])
    trucks = pd.DataFrame([dict(truck_id="T1", home_zone="Z1", truck_capacity_kg=1100.0, depot_latitude=10.0,
                                depot_longitude=76.0),
                           dict(truck_id="T2", home_zone="Z2", truck_capacity_kg=1000.0, depot_latitude=10.0,
                                depot_longitude=76.0)])
    out = greedy.fleet_assignment(bins, trucks)
    assert list(out["bin_id"]) == ["B0", "B1", "B2", "B3"]
    assert list(out["truck_id"])[:3] == ["T1", "T1", "T2"]
    assert out["truck_id"].iloc[3] is None  # fits no truck: stays in the list without a truck
    loads = out.dropna(subset=["truck_id"]).groupby("truck_id")["estimated_waste_kg"].sum()
    assert loads["T1"] <= 1100 and loads["T2"] <= 1000


@pytest.fixture(scope="module")
def fleet(spark, sf001):
    return routes.plan_fleet_routes(spark, sf001).toPandas()


def test_fleet_plan_laws(spark, sf001, fleet):
    assert not fleet.duplicated(["as_of", "bin_id"]).any()
    for _, g in fleet.groupby(["as_of", "truck_id"]):
        assert sorted(g["stop_sequence"]) == list(range(1, len(g) + 1))
    trucks = spark.read.parquet(f"{sf001}/trucks.parquet").toPandas().set_index("truck_id")
    for t, g in fleet.groupby("truck_id"):
        assert g["truck_load_kg"].iloc[0] <= trucks.loc[t, "truck_capacity_kg"] + 1e-9


def test_fleet_plan_ignores_partitioning(spark, sf001, fleet):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = routes.plan_fleet_routes(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    key = ["truck_id", "stop_sequence"]
    a = fleet.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b[a.columns])


def test_multi_time_plan_equals_single_time_plans(spark, sf001):
    times = ["2025-03-20 00:00:00", "2025-03-28 00:00:00"]
    both = routes.plan_fleet_routes(spark, sf001, as_ofs=times).toPandas()
    for t in times:
        one = routes.plan_fleet_routes(spark, sf001, as_ofs=[t]).toPandas()
        part = both[both["as_of"] == pd.Timestamp(t)].drop(columns="as_of").sort_values(["truck_id", "stop_sequence"])
        one = one.drop(columns="as_of").sort_values(["truck_id", "stop_sequence"])
        pd.testing.assert_frame_equal(part.reset_index(drop=True), one.reset_index(drop=True))


def test_live_route_shape(spark, sf001):
    stops = routes.plan_live_route(spark, sf001).toPandas()
    for _, g in stops.groupby("depot_id"):
        g = g.sort_values("stop_number")
        assert list(g["stop_number"]) == list(range(len(g)))
        assert g["type"].iloc[0] == "depot_start" and g["type"].iloc[-1] == "depot_return"
        assert g["bin_id"].iloc[1:-1].notna().all()
        assert (g["cumulative_distance_km"].diff().dropna() >= -0.011).all()


def test_corridor_cells_find_every_box_match(spark, sf001):
    lp = routes._live(spark, sf001)
    got = {(r["depot_id"], r["bin_id"]) for r in lp.corridor.collect()}
    # Brute force: pair every corridor bin with every leg of its depot.
    legs = routes.ro.tour_legs(lp.tour, lp.starts).toPandas()
    corr = lp.targets.filter(F.col("target_type") == "corridor").toPandas()
    want = set()
    for _, c in corr.iterrows():
        for _, leg in legs[legs["depot_id"] == c["depot_id"]].sort_values("leg").iterrows():
            lat_ok = min(leg.a_lat, leg.b_lat) - 0.003 <= c.latitude <= max(leg.a_lat, leg.b_lat) + 0.003
            lon_ok = min(leg.a_lon, leg.b_lon) - 0.003 <= c.longitude <= max(leg.a_lon, leg.b_lon) + 0.003
            if not (lat_ok and lon_ok):
                continue
            d = lambda a, b, c2, d2: float(greedy.haversine_np(a, b, c2, d2))
            dab, dac, dcb = d(leg.a_lat, leg.a_lon, leg.b_lat, leg.b_lon), d(leg.a_lat, leg.a_lon, c.latitude, c.longitude), \
                d(c.latitude, c.longitude, leg.b_lat, leg.b_lon)
            if dac < 1e-6:
                xt, at = 0.0, 0.0
            elif dab < 1e-6:
                xt, at = dac, 0.0
            else:
                def brg(la1, lo1, la2, lo2):
                    p1, p2, dl = math.radians(la1), math.radians(la2), math.radians(lo2 - lo1)
                    return math.atan2(math.sin(dl) * math.cos(p2),
                                      math.cos(p1) * math.sin(p2) - math.sin(p1) * math.cos(p2) * math.cos(dl))
                r = 6371.0
                s = math.sin(dac / r) * math.sin(brg(leg.a_lat, leg.a_lon, c.latitude, c.longitude)
                                                 - brg(leg.a_lat, leg.a_lon, leg.b_lat, leg.b_lon))
                xt = abs(r * math.asin(max(-1, min(1, s))))
                at = r * math.acos(max(-1, min(1, math.cos(dac / r) / math.cos(xt / r))))
            if 0.15 * dab <= at <= 0.85 * dab and xt <= 0.35 and max(0.0, dac + dcb - dab) <= 0.35:
                want.add((c["depot_id"], c["bin_id"]))
                break
    assert got == want
