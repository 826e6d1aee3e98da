"""Jobs over the timelines of bins against their DuckDB statements, on generated and on crowded made-up tables."""

import datetime as dt
import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from binwise.operators import timelines as operators
from binwise.plans import streams, timelines
from binwise.sources.schemas import BINS, COLLECTIONS, DRIVER_EVENTS, TELEMETRY
from binwise.sources.tables import read_table
from binwise.streaming import alerts
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (timelines.pickup_reconciliation, timelines.PICKUP_RECONCILIATION_SQL, ["event_id", "pickup_id", "bin_id", "status", "truck_id", "event_time",
                                                                             "driver_id", "collected_at", "collected_weight_kg"]),
    (timelines.hourly_bin_series, timelines.HOURLY_BIN_SERIES_SQL, ["bin_id", "hour_start", "readings", "pickups", "fill_level_pct", "inflow_pct"]),
    (timelines.overflow_incidents, timelines.OVERFLOW_INCIDENTS_SQL, ["bin_id", "started_at", "depot_id", "last_full_at", "full_readings",
                                                                       "peak_fill_pct", "emptied_at", "hours_to_empty"]),
    (streams.stream_fill_alerts, streams.FILL_ALERTS_SQL, ["reading_id", "bin_id", "depot_id", "timestamp", "received_at", "sensor_fill_level_pct",
                                                           "alert_level"]),
]
IDS = [job.__name__ for job, _, _ in CASES]


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Made up for the test: few bins with many events at the same minutes, copies, late rows and nulls."""
    rng = random.Random(8)
    folder = tmp_path_factory.mktemp("crowded")

    def at(minutes):
        return dt.datetime(2025, 3, 10, 22, 0) + dt.timedelta(minutes=minutes)

    telemetry, arrived = [], 0
    for k in range(900):
        arrived += rng.randint(0, 3)
        telemetry.append((k, f"B{rng.randint(0, 5)}", at(arrived - rng.choice([0, 0, 0, 5, 200])), rng.choice([-3.0, 20.0, 49.9, 50.0, 90.0, 95.0, 100.0, 130.0]),
                          None, None, None, None, None, rng.choice([0, 0, 0, 1, None]), rng.choice([1.5, 0.0, None]), at(arrived)))
    telemetry += rng.choices(telemetry, k=60)
    picks = [(f"p{rng.random()}", f"B{rng.randint(0, 6)}", rng.choice(["d", None]), rng.choice([None] + [at(5 * rng.randint(-20, 300))] * 20), 90.0,
              rng.choice([0.0, 4.0, -1.0, 101.0]), 1.0, None, None, None) for _ in range(300)]
    events = [(k, at(5 * rng.randint(-20, 300)), "T1", f"B{rng.randint(0, 6)}", rng.choice(["complete", " Complete\t", "start"])) for k in range(400)]
    bins = [(f"B{k}",) + (None,) * 14 + (k % 2,) for k in range(5)]
    for name, rows, schema in (("telemetry", telemetry, TELEMETRY), ("collections", picks + picks[:9], COLLECTIONS),
                               ("driver_events", events + events[:9], DRIVER_EVENTS), ("bins", bins, BINS)):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), folder / f"{name}.parquet")
    for name in ("trucks", "profiles", "bin_updates", "calendar"):
        (folder / f"{name}.parquet").write_bytes((folder / "bins.parquet").read_bytes())
    return str(folder)


@pytest.mark.parametrize("job, sql, columns", CASES, ids=IDS)
@pytest.mark.parametrize("tables", ["generated", "crowded"])
def test_job_equals_its_statement(spark, sf001, crowded, job, sql, columns, tables):
    folder = sf001 if tables == "generated" else crowded
    got = rows_of_spark(job(spark, folder), columns)
    assert len(got) > 20
    assert_same_rows(got, rows_of_duck(duck(folder), sql, columns), 2)


def test_alerts_do_not_depend_on_batches_or_restarts(spark, crowded, tmp_path):
    """The log in order of arrival, cut into files that are read one by one, with a restart in the middle."""
    from binwise.streaming import alerts, jobs

    rows = read_table(spark, crowded, "telemetry").orderBy("received_at", "reading_id").toArrow()
    bins = read_table(spark, crowded, "bins")
    source = tmp_path / "telemetry.parquet"
    source.mkdir()
    for k, start in enumerate(range(0, len(rows), 200)):
        pq.write_table(rows.slice(start, 200), source / f"part{k}.parquet")
        if k in (2, 4):
            stream = jobs.read_stream(spark, str(tmp_path), "telemetry", TELEMETRY, 1)
            jobs.run_to_end(alerts.start_fill_alerts(stream, bins, str(tmp_path / "out"), str(tmp_path / "progress")))
    job, sql, columns = CASES[3]
    assert_same_rows(rows_of_spark(alerts.read_alerts(spark, str(tmp_path / "out")), columns), rows_of_duck(duck(crowded), sql, columns), 1)


def test_many_readings_are_dealt_to_more_tasks(spark, crowded, monkeypatch):
    monkeypatch.setattr(operators, "READINGS_PER_TASK", 50)
    series = timelines.hourly_bin_series(spark, crowded)
    assert series.rdd.getNumPartitions() == -(-960 // 50)


def test_readings_of_one_bin_are_taken_in_bounded_memory():
    """Made up for the test: a sensor that sends very often and is always calm."""
    n = 1_000_000
    readings = pd.DataFrame({"reading_id": np.arange(n), "measured": np.arange(n), "arrived": np.arange(n), "sensor_fill_level_pct": 10.0})
    tracemalloc.start()
    try:
        assert alerts.take_readings(readings, None) == ([], (n - 1, n - 1, 0))
        assert tracemalloc.get_traced_memory()[1] < 60 * n
    finally:
        tracemalloc.stop()
