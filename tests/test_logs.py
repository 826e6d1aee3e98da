"""Logs on disk: repeated and late deliveries, replacing, and pickups recorded for routes and chosen bins."""

import datetime as dt
import os
import re
from collections import Counter

import pytest

from binwise.plans import logs as jobs
from binwise.plans.routes import plan_live_route
from binwise.sources import logs
from binwise.sources.schemas import BINS, COLLECTIONS, TELEMETRY
from binwise.sources.tables import Tables

CUT = jobs.DELIVERY_CUT


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_deliveries_are_counted_per_log_and_date(spark, small, tmp_path, mode):
    got = {(r.log_name, r.log_date): tuple(r[2:]) for r in jobs.append_logs(spark, small, mode=mode, output=str(tmp_path)).collect()}
    want = {}
    for name, (key, time, arrival) in jobs.LOGS.items():
        rows = Tables(spark, small).get(name).select(key, time, arrival).distinct().collect()
        day = {r[0]: r[1] and r[1].date() for r in rows}
        before = {r[0] for r in rows if r[2] is not None and r[2] < CUT}
        delivered = {r[0] for r in rows if r[2] is None or r[2] >= CUT - dt.timedelta(hours=24)}
        after = before | delivered if mode == "append" else delivered
        counts = [Counter(day[k] for k in keys) for keys in (before, delivered, delivered - before, after)]
        want |= {(name, d): tuple(c[d] for c in counts) for d in counts[0] | counts[1]}
    assert got == want
    assert any(0 < r[2] < r[1] for r in got.values())


def test_append_reads_only_the_dates_it_touches(spark, tmp_path, capsys):
    row = lambda k, day: (f"p{k}", "B1", None, day and dt.datetime(2025, 3, day, 23, 59), 1.0, 0.0, None, None, None, None)
    log = str(tmp_path)
    logs.append_to_log(spark.createDataFrame([row(k, k) for k in range(1, 9)], COLLECTIONS), log, "id", "collected_at")
    late = spark.createDataFrame([row(2, 2), row(20, 2), row(30, None), row(30, None)], COLLECTIONS)
    logs.missing_rows(late, log, "id", "collected_at").explain()
    assert re.search(r"PartitionFilters: \[[^\]]*log_date", capsys.readouterr().out)
    for _ in range(2):
        logs.append_to_log(late, log, "id", "collected_at")
        rows = logs.read_log(spark, log, COLLECTIONS).collect()
        assert sorted(r.id for r in rows) == sorted([*(f"p{k}" for k in range(1, 9)), "p20", "p30"])
    assert {r.log_date for r in rows if r.id in ("p20", "p30")} == {dt.date(2025, 3, 2), None}


def test_empty_logs(spark, tmp_path):
    assert logs.read_log(spark, str(tmp_path / "none"), TELEMETRY).isEmpty()
    logs.replace_log(spark.createDataFrame([], TELEMETRY), str(tmp_path / "empty"), "reading_id", "timestamp")
    assert logs.current_version(spark, str(tmp_path / "empty")) == 1
    assert logs.read_log(spark, str(tmp_path / "empty"), TELEMETRY).isEmpty()


def tables(spark, out):
    """Number of rows of everything a collection writes, and the register."""
    sizes = [logs.read_log(spark, f"{out}/{name}", schema).count() for name, schema in (("collections", COLLECTIONS), ("telemetry", TELEMETRY))]
    version = logs.current_version(spark, f"{out}/bins")
    return sizes, version, {r.bin_id: r for r in spark.read.schema(BINS).parquet(f"{out}/bins/version={version}").collect()}


def test_every_stop_of_the_live_routes_is_collected_once(spark, small, tmp_path):
    out = str(tmp_path)
    rows = jobs.collect_route_stops(spark, small, output=out).collect()
    stops = {r.bin_id: r.stop_number for r in plan_live_route(spark, small).collect() if r.bin_id}
    assert {r.bin_id: r.route_stop_number for r in rows} == stops and len(rows) == len(stops)
    litres = {r.bin_id: r.bin_capacity_liters for r in Tables(spark, small).bins.collect()}
    for r in rows:
        assert r.collected_weight_kg == pytest.approx(litres[r.bin_id] * r.fill_level_before_pct / 100 * 0.55, abs=0.0501)
        assert r.depot_weight_kg == pytest.approx(sum(x.collected_weight_kg for x in rows if x.depot_id == r.depot_id))
    first = tables(spark, out)
    assert first[0] == [len(rows)] * 2 and first[1] == 1
    assert all((b.current_fill_level_pct == 0 and b.last_collected_at == rows[0].collected_at) == (k in stops) for k, b in first[2].items())
    assert sorted(jobs.collect_route_stops(spark, small, output=out).collect()) == sorted(rows)
    assert tables(spark, out) == first


def test_chosen_bins_are_collected_and_unknown_ones_reported(spark, small, tmp_path):
    known = sorted(r.bin_id for r in Tables(spark, small).bins.collect())[:2]
    got = jobs.collect_route_stops(spark, small, bin_ids=[*known, known[0], "nowhere"], output=str(tmp_path)).collect()
    assert sorted(r.bin_id for r in got) == known
    assert [r.bin_id for r in spark.read.parquet(f"{tmp_path}/unknown_bins/version=1").collect()] == ["nowhere"]
