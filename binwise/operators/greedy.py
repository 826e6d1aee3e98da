"""Greedy route-building steps that must run one decision after another.

Each function receives the rows of ONE plan group (one depot, or one truck of
a depot, at one planning time) as pandas DataFrames and is applied with
``groupBy(...).applyInPandas`` / ``cogroup(...).applyInPandas``: Spark runs
all groups in parallel and a group only holds the bins of a single route
plan.  Each step depends on the previous one, so a group cannot be split
further; groups above ``MAX_GROUP_ROWS`` fail loudly instead of running
quadratic loops on huge inputs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from binwise.functions.geo import EARTH_RADIUS_KM

#: Largest number of bins one greedy plan group may hold.
MAX_GROUP_ROWS = 200_000

#: Average truck speed (km/h) and service time per stop (hours).
SPEED_KMH = 30.0
SERVICE_HOURS = 5.0 / 60.0
#: Emergency routing: largest detour (km) for an on-the-way stop, and the time target (h).
DETOUR_LIMIT_KM = 0.8
EMERGENCY_HOURS = 1.0
#: Weight of urgency against distance when no emergency remains.
URGENCY_WEIGHT_KM = 4.0
#: Fleet assignment costs (km equivalents): wrong zone, reuse bonus / new truck, load factor.
ZONE_PENALTY = 2.0
REUSE_BONUS = -5.0
NEW_TRUCK_PENALTY = 5.0
LOAD_WEIGHT = 5.0


def haversine_np(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dphi = p2 - p1
    dlmb = np.radians(lon2) - np.radians(lon1)
    a = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlmb / 2) ** 2
    return 2 * radius * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def _check(n: int) -> None:
    if n > MAX_GROUP_ROWS:
        raise ValueError(f"route plan group of {n} bins exceeds {MAX_GROUP_ROWS}")


def nearest_neighbor_tour(pdf: pd.DataFrame) -> pd.DataFrame:
    """Visit the nearest unvisited bin from the current point, ties to the lower bin_id.

    Input columns: as_of, depot_id, bin_id, latitude, longitude, start_lat, start_lon.
    """
    _check(len(pdf))
    pdf = pdf.sort_values("bin_id", kind="mergesort").reset_index(drop=True)
    lat, lon = pdf["latitude"].to_numpy(float), pdf["longitude"].to_numpy(float)
    left = np.ones(len(pdf), dtype=bool)
    cur_lat, cur_lon = float(pdf["start_lat"].iloc[0]), float(pdf["start_lon"].iloc[0])
    order, legs = [], []
    for _ in range(len(pdf)):
        d = haversine_np(cur_lat, cur_lon, lat, lon)
        d = np.where(left, d, np.inf)
        i = int(np.argmin(d))
        order.append(i)
        legs.append(float(d[i]))
        left[i] = False
        cur_lat, cur_lon = lat[i], lon[i]
    out = pdf.iloc[order][["as_of", "depot_id", "bin_id", "latitude", "longitude"]].copy()
    out["sequence"] = np.arange(1, len(order) + 1, dtype=np.int32)
    out["leg_km"] = legs
    return out


def fleet_assignment(bins: pd.DataFrame, trucks: pd.DataFrame) -> pd.DataFrame:
    """Assign a plan's bins one by one to the cheapest truck with room.

    bins: as_of, depot_id, bin_id, collection_zone, latitude, longitude, risk_rank,
    urgency_score, estimated_waste_kg.  trucks: truck_id, home_zone, truck_capacity_kg,
    depot_latitude, depot_longitude.
    """
    cols = ["as_of", "depot_id", "assignment_order", "bin_id", "truck_id",
            "estimated_waste_kg", "truck_load_kg"]
    if bins.empty:
        return pd.DataFrame(columns=cols)
    _check(len(bins) * max(len(trucks), 1))
    bins = bins.sort_values(["risk_rank", "urgency_score", "bin_id"], ascending=[True, False, True],
                            kind="mergesort").reset_index(drop=True)
    trucks = trucks.sort_values("truck_id", kind="mergesort").reset_index(drop=True)
    cap = trucks["truck_capacity_kg"].to_numpy(float)
    load = np.zeros(len(trucks))
    used = np.zeros(len(trucks), dtype=bool)
    zones = trucks["home_zone"].to_numpy(object)
    rows = []
    for k, b in enumerate(bins.itertuples(index=False), start=1):
        kg = float(b.estimated_waste_kg)
        chosen, chosen_load = None, None
        if len(trucks):
            km = haversine_np(trucks["depot_latitude"].to_numpy(float), trucks["depot_longitude"].to_numpy(float),
                              b.latitude, b.longitude)
            cost = (km + np.where(zones == b.collection_zone, 0.0, ZONE_PENALTY)
                    + np.where(used, REUSE_BONUS, NEW_TRUCK_PENALTY) + LOAD_WEIGHT * load / cap)
            cost = np.where(load + kg <= cap, cost, np.inf)
            i = int(np.argmin(cost))
            if np.isfinite(cost[i]):
                load[i] += kg
                used[i] = True
                chosen, chosen_load = trucks["truck_id"].iloc[i], float(load[i])
        rows.append((b.as_of, b.depot_id, k, b.bin_id, chosen, kg, chosen_load))
    return pd.DataFrame(rows, columns=cols)


def emergency_route(pdf: pd.DataFrame) -> pd.DataFrame:
    """Order one truck's bins: emergencies first (with on-the-way detours), then by cost.

    Input columns: as_of, depot_id, truck_id, bin_id, latitude, longitude, risk_level,
    prob, priority_score, urgency_score, start_lat, start_lon.
    """
    _check(len(pdf))
    pdf = pdf.sort_values("bin_id", kind="mergesort").reset_index(drop=True)
    lat, lon = pdf["latitude"].to_numpy(float), pdf["longitude"].to_numpy(float)
    emer = (pdf["risk_level"] == "EMERGENCY").to_numpy()
    prob, score = pdf["prob"].to_numpy(float), pdf["priority_score"].to_numpy(float)
    urg = pdf["urgency_score"].to_numpy(float)
    left = np.ones(len(pdf), dtype=bool)
    p_lat, p_lon = float(pdf["start_lat"].iloc[0]), float(pdf["start_lon"].iloc[0])
    elapsed = 0.0
    stops = []
    idx = np.arange(len(pdf))
    while left.any():
        d_pc = haversine_np(p_lat, p_lon, lat, lon)
        pending = left & emer
        if pending.any():
            cand = idx[pending]
            # Greatest (prob, score); lexsort keys run last-to-first, bin_id order breaks ties.
            best = cand[np.lexsort((cand, -score[cand], -prob[cand]))[0]]
            d_ct = haversine_np(lat, lon, lat[best], lon[best])
            detour = d_pc + d_ct - d_pc[best]
            ok = left & (idx != best) & (detour <= DETOUR_LIMIT_KM) & \
                (elapsed + (d_pc + d_ct) / SPEED_KMH <= EMERGENCY_HOURS)
            if ok.any():
                cand = idx[ok]
                i = cand[np.lexsort((cand, detour[cand]))[0]]
                decision = "OPPORTUNISTIC_ON_WAY"
            else:
                i, decision = best, "EMERGENCY_PRIORITY"
        else:
            cost = d_pc - URGENCY_WEIGHT_KM * urg
            cand = idx[left]
            i = cand[np.lexsort((cand, cost[cand]))[0]]
            decision = "COST_OPTIMIZED"
        stops.append((i, decision, float(d_pc[i])))
        elapsed += d_pc[i] / SPEED_KMH + SERVICE_HOURS
        left[i] = False
        p_lat, p_lon = lat[i], lon[i]
    out = pdf.iloc[[s[0] for s in stops]][["as_of", "depot_id", "truck_id", "bin_id"]].copy()
    out["stop_sequence"] = np.arange(1, len(stops) + 1, dtype=np.int32)
    out["route_decision"] = [s[1] for s in stops]
    out["travel_distance_to_stop_km"] = [s[2] for s in stops]
    return out
