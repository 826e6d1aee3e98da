"""Streams equal their batch forms across micro-batches, replays, late rows and a restart."""

import datetime as dt
import os
import tempfile

from binwise.operators import operations as op
from binwise.sources import ingest
from binwise.sources.schemas import BINS, COLLECTIONS, DRIVER_EVENTS, TELEMETRY
from binwise.streaming import jobs

T0 = dt.datetime(2025, 3, 10, 8, 0)


def at(m):
    return T0 + dt.timedelta(minutes=m)


def _write_parts(spark, rows, schema, folder, start):
    for i, part in enumerate(rows):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{start + i}"))


def _files_folder(base, name):
    path = os.path.join(base, f"{name}.parquet")
    os.makedirs(path)
    return path


def test_lifecycle_stream_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-life-")
    src = _files_folder(base, "driver_events")
    first = [[(1, at(0), "T1", "A", "assign"), (2, at(10), "T1", "A", "start")],
             [(3, at(20), "T1", "A", "complete"), (2, at(10), "T1", "A", "start")]]  # replay in a later batch
    second = [[(5, at(40), "T2", "A", "complete"), (4, at(30), "T2", "A", "assign")],  # out of order
              [(6, at(1), "T9", "B", "start"), (3, at(20), "T1", "A", "complete")]]
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _write_parts(spark, first, DRIVER_EVENTS, src, 0)
    jobs.run_to_end(jobs.start_lifecycle(jobs.read_stream(spark, base, "driver_events", DRIVER_EVENTS, 1), out, ckpt))
    _write_parts(spark, second, DRIVER_EVENTS, src, 2)
    jobs.run_to_end(jobs.start_lifecycle(jobs.read_stream(spark, base, "driver_events", DRIVER_EVENTS, 1), out, ckpt))
    got = sorted(jobs.streamed_lifecycle(spark, out).collect())
    every = spark.createDataFrame([r for part in first + second for r in part], DRIVER_EVENTS)
    want = sorted(op.fold_lifecycle(every).collect())
    assert got == want
    a = {r["bin_id"]: r for r in got}["A"]
    assert a["collection_count"] == 2 and a["assigned_truck"] == "T2"


def test_ingest_stream_keeps_readings_of_a_file_days_late(spark):
    base = tempfile.mkdtemp(prefix="stream-late-")
    src = _files_folder(base, "telemetry")
    row = lambda rid, m: (rid, "A", at(m), 10.0, None, 60.0, None, None, 0, 0, 1.0, at(m))
    _write_parts(spark, [[row(5, 0)], [row(6, 9000)], [row(1, -5000), row(5, 0)]], TELEMETRY, src, 0)
    bins = spark.createDataFrame([("A",) + (None,) * 14 + (1,)], BINS)
    out = os.path.join(base, "out")
    stream = jobs.read_stream(spark, base, "telemetry", TELEMETRY, 1)
    jobs.run_to_end(jobs.start_ingest_telemetry(stream, bins, out, os.path.join(base, "ckpt")))
    assert sorted(r.reading_id for r in spark.read.parquet(f"{out}/clean").collect()) == [1, 5, 6]


def test_ingest_stream_drops_copies_across_batches(spark):
    base = tempfile.mkdtemp(prefix="stream-ingest-")
    src = _files_folder(base, "telemetry")
    row = lambda rid, b, m, fill: (rid, b, at(m), fill, None, 60.0, None, None, 0, 0, 1.0, at(m + 5))
    late = (9, "A", at(-3000), 55.0, 30.0, None, None, 1, 0, 0, None, at(10))  # measured two days earlier
    parts = [[row(1, "A", 0, 10.0), row(2, "A", 1, 11.0)],
             [row(2, "A", 1, 11.0), row(3, "GHOST", 2, 12.0), late],
             [row(4, "A", 3, 13.0), row(1, "A", 0, 10.0)]]
    _write_parts(spark, parts, TELEMETRY, src, 0)
    bins = spark.createDataFrame([("A",) + (None,) * 14 + (1,)], BINS)
    out = os.path.join(base, "out")
    q = jobs.start_ingest_telemetry(jobs.read_stream(spark, base, "telemetry", TELEMETRY, 1), bins, out,
                                    os.path.join(base, "ckpt"))
    jobs.run_to_end(q)
    got = sorted(jobs.ingested_readings(spark, out).collect())
    every = spark.createDataFrame([r for p in parts for r in p], TELEMETRY)
    want = sorted(ingest.clean_telemetry(every, bins).clean.collect())
    assert got == want
    assert {r["reading_id"] for r in got} == {1, 2, 4, 9}
    assert all(r["temperature_c"] is not None and r["rainfall_mm"] == 0.0 for r in got)


def test_bin_state_stream_matches_latest_event(spark):
    base = tempfile.mkdtemp(prefix="stream-state-")
    tsrc, csrc = _files_folder(base, "telemetry"), _files_folder(base, "collections")
    tel = [[(1, "A", at(0), 40.0, None, None, None, 0, 0, 0, 1.0, at(0)),
            (2, "B", at(0), 130.0, None, None, None, 0, 0, 0, 1.0, at(0))],
           [(3, "A", at(30), 70.0, None, None, None, 0, 0, 0, 1.0, at(31))]]
    col = [[("p1", "A", None, at(20), 60.0, 0.0, None, None, None, at(20)),
            ("p2", "B", None, at(0), 90.0, 5.0, None, None, None, at(0))]]  # same instant: the pickup wins
    _write_parts(spark, tel, TELEMETRY, tsrc, 0)
    _write_parts(spark, col, COLLECTIONS, csrc, 0)
    bins = spark.createDataFrame([("A",) + (None,) * 12 + (20.0, at(-600), 1),
                                  ("B",) + (None,) * 12 + (20.0, None, 1),
                                  ("C",) + (None,) * 12 + (33.0, None, 1)], BINS)
    out = os.path.join(base, "out")
    q = jobs.start_bin_state(jobs.read_stream(spark, base, "telemetry", TELEMETRY, 1),
                             jobs.read_stream(spark, base, "collections", COLLECTIONS, 1), out,
                             os.path.join(base, "ckpt"))
    jobs.run_to_end(q)
    got = {r["bin_id"]: r for r in jobs.streamed_bin_state(spark, out, bins).collect()}
    assert got["A"]["current_fill_level_pct"] == 70.0 and got["A"]["last_collected_at"] == at(20)
    assert got["B"]["current_fill_level_pct"] == 5.0 and got["B"]["last_collected_at"] == at(0)
    assert got["C"]["current_fill_level_pct"] == 33.0 and got["C"]["last_collected_at"] is None
