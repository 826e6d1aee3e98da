"""Collection lifecycle fold on hand-made dispatch logs, and the pickup rows it yields."""

import datetime as dt

import pytest

from binwise.operators import operations as op
from binwise.plans.operations import record_pickups
from binwise.sources.schemas import BINS, DRIVER_EVENTS, TELEMETRY

T0 = dt.datetime(2025, 3, 10, 8, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


EVENTS = [
    # bin A: assign T1, wrong truck starts, T1 completes without a start, completes again, replayed row
    (1, at(0), "T1", "A", "assign"),
    (2, at(5), "T2", "A", "start"),
    (3, at(10), "T1", "A", " Complete "),
    (4, at(20), "T1", "A", "complete"),
    (4, at(20), "T1", "A", "complete"),
    # bin B: events arrive out of order; reassigned to T2 before T1's start
    (12, at(30), "T1", "B", "start"),
    (10, at(0), "T1", "B", "ASSIGN"),
    (11, at(15), "T2", "B", "assign"),
    # bin C: start before any assign is rejected; an unknown action is ignored
    (20, at(0), "T3", "C", "start"),
    (21, at(1), "T3", "C", "pause"),
    # bin D: same time, the lower event id comes first
    (31, at(0), "T4", "D", "start"),
    (30, at(0), "T4", "D", "assign"),
]


@pytest.fixture(scope="module")
def fold(spark):
    ev = spark.createDataFrame(EVENTS, DRIVER_EVENTS)
    return {r["bin_id"]: r for r in op.fold_lifecycle(ev).collect()}


def test_wrong_truck_rejected_and_repeated_completes_count(fold):
    a = fold["A"]
    assert a["assigned_truck"] == "T1" and a["collection_status"] == "COLLECTED"
    assert a["collection_count"] == 2 and a["accepted_events"] == 2 and a["rejected_events"] == 1
    assert a["collection_started_at"] is None and a["collection_completed_at"] == at(20)
    assert a["last_reset_at"] == at(20)


def test_out_of_order_events_fold_by_event_time(fold):
    b = fold["B"]
    assert b["assigned_truck"] == "T2" and b["collection_status"] == "ASSIGNED"
    assert b["rejected_events"] == 1 and b["accepted_events"] == 0


def test_start_without_assign_is_rejected(fold):
    c = fold["C"]
    assert c["collection_status"] == "PENDING" and c["assigned_truck"] is None
    assert c["rejected_events"] == 1


def test_ties_in_time_follow_event_id(fold):
    d = fold["D"]
    assert d["collection_status"] == "IN PROGRESS" and d["collection_started_at"] == at(0)


def test_pickup_rows_use_fill_at_or_before_the_pickup(spark):
    ev = spark.createDataFrame(EVENTS, DRIVER_EVENTS)
    tel = spark.createDataFrame([
        (1, "A", at(10), 120.0, None, None, None, 0, 0, 0, None, at(10)),  # same instant as the complete
        (2, "A", at(15), 30.0, None, None, None, 0, 0, 0, None, at(15)),
        (3, "A", at(25), 99.0, None, None, None, 0, 0, 0, None, at(25)),
    ], TELEMETRY)
    bins = spark.createDataFrame([("A",) + (None,) * 5 + (1000.0,) + (None,) * 8 + (1,)], BINS)
    rows = {r["event_id"]: r for r in op.pickup_rows(op.accepted_completes(ev), tel, bins, ).collect()}
    assert rows[3]["fill_level_before_pct"] == 100.0 and rows[3]["collected_weight_kg"] == 550.0
    assert rows[4]["fill_level_before_pct"] == 30.0 and rows[4]["collected_weight_kg"] == 165.0


def test_recording_pickups_again_adds_nothing(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.001", str(tmp_path / "log")
    first = record_pickups(spark, folder, out).count()
    assert first > 0 and record_pickups(spark, folder, out).count() == first
    for name in ("collections", "telemetry", "pickups"):
        assert spark.read.parquet(f"{out}/{name}").count() == first
    assert spark.read.parquet(f"{out}/telemetry").dropDuplicates(["reading_id"]).count() == first
