"""Ingest, register merges and constraint reports on hand-made rows with odd values."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from binwise.functions.numeric import round_half_up
from binwise.plans import models
from binwise.sources import ingest, maintenance
from binwise.sources.schemas import BIN_UPDATES, BINS, COLLECTIONS, DRIVER_EVENTS, PROFILES, TELEMETRY

T0 = dt.datetime(2025, 3, 1, 6, 0)


def _bin(bin_id, **kw):
    row = dict(bin_id=bin_id, latitude=10.0, longitude=76.0, locality="North", collection_zone="Z1",
               area_type="School", bin_capacity_liters=900.0, bin_type="Mixed", installation_date=None,
               demand_multiplier=None, sensor_noise_std_pct=None, service_window=None, active=True,
               current_fill_level_pct=10.0, last_collected_at=None, depot_id=1)
    row.update(kw)
    return tuple(row[f] for f in BINS.fieldNames())


def test_upsert_keeps_values_when_edits_are_null(spark):
    bins = spark.createDataFrame([_bin("A"), _bin("B")], BINS)
    edits = spark.createDataFrame([
        (1, "A", T0, " north", None, None, None, None, None, None, 55.0, None),
        (2, "A", T0, None, "Z9", None, None, None, None, False, None, None),  # same time, later id
        (3, "A", T0 - dt.timedelta(days=1), "Old", None, None, 1.0, None, None, None, 99.0, None),
        (4, "NEW", T0, "East", None, None, None, None, None, None, 150.0, None),
    ], BIN_UPDATES)
    out = {r["bin_id"]: r for r in maintenance.upsert_bins(bins, edits).collect()}
    a = out["A"]
    assert a["locality"] == " north" and a["collection_zone"] == "Z9" and a["active"] is False
    assert a["current_fill_level_pct"] == 55.0 and a["bin_capacity_liters"] == 1.0
    assert out["B"] == spark.createDataFrame([_bin("B")], BINS).first()
    assert out["NEW"]["current_fill_level_pct"] == 150.0 and out["NEW"]["latitude"] is None
    fills = {r["bin_id"]: r for r in maintenance.update_bin_fills(bins, edits).collect()}
    assert fills["A"]["current_fill_level_pct"] == 55.0 and "NEW" not in fills


def test_ingest_quarantines_and_defaults(spark):
    bins = spark.createDataFrame([_bin("A")], BINS)
    tel = spark.createDataFrame([
        (1, "A", T0, 105.0, None, None, None, None, 0, 0, None, T0),
        (1, "A", T0, 105.0, None, None, None, None, 0, 0, None, T0),
        (2, "ZZ", T0, 5.0, 20.0, 50.0, 1.0, 0, 0, 0, 1.0, T0),
        (3, "A", T0, 7.0, 20.0, 50.0, 1.0, 1, 1, 1, 1.0, T0),  # resend at the same time, new id
    ], TELEMETRY)
    ing = ingest.clean_telemetry(tel, bins)
    rows = {r["reading_id"]: r for r in ing.clean.collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["temperature_c"] == 28.5 and rows[1]["humidity_pct"] == 75.0 and rows[1]["rainfall_mm"] == 0.0
    assert rows[1]["is_holiday"] == 0 and rows[1]["inflow_pct"] is None and rows[1]["sensor_fill_level_pct"] == 105.0
    assert rows[1]["reading_date"] == T0.date()
    assert [r["reading_id"] for r in ing.quarantine.collect()] == [2]

    ev = spark.createDataFrame([(1, T0, "T", "A", " START"), (1, T0, "T", "A", " START"),
                                (2, T0, "T", "A", "pause")], DRIVER_EVENTS)
    e = ingest.clean_driver_events(ev)
    assert [(r["event_id"], r["action"]) for r in e.clean.collect()] == [(1, "start")]
    assert [r["event_id"] for r in e.quarantine.collect()] == [2]


def test_collections_ingest_and_constraints(spark):
    bins = spark.createDataFrame([_bin("A")], BINS)
    # Made-up staff rows for the test.
    prof = spark.createDataFrame([("p1", "a@x.org", "Ana", "driver", None), ("p2", "a@x.org", "Bo", "Driver", None)],
                                 PROFILES)
    col = spark.createDataFrame([
        ("c1", "A", "p1", T0, 90.0, 0.0, None, 1, "Ünïcode note", T0),
        ("c1", "A", "p1", T0, 90.0, 0.0, None, 1, "Ünïcode note", T0),
        ("c2", "A", "nobody", None, 90.0, 0.0, 12.0, None, None, T0),
        ("c3", "GONE", None, T0, 90.0, 0.0, 12.0, None, None, T0),
    ], COLLECTIONS)
    ing = ingest.clean_collections(col, bins, prof)
    rows = {r["id"]: r for r in ing.clean.collect()}
    assert set(rows) == {"c1", "c2"} and rows["c1"]["collected_weight_kg"] == 0.0
    assert rows["c2"]["driver_id"] is None and rows["c2"]["collected_date"] is None
    tel = spark.createDataFrame([(1, "A", T0, 1.0, None, None, None, 0, 0, 0, None, T0),
                                 (1, "A", T0, 1.0, None, None, None, 0, 0, 0, None, T0)], TELEMETRY)
    v = {(r["table_name"], r["rule"], r["key_value"]): r["row_count"]
         for r in maintenance.constraint_violations(tel, col, prof, bins).collect()}
    assert v == {("telemetry", "duplicate_key", "1"): 2, ("collections", "duplicate_key", "c1"): 2,
                 ("collections", "unknown_bin", "c3"): 1, ("collections", "unknown_driver", "c2"): 1,
                 ("profiles", "bad_role", "p2"): 1, ("profiles", "duplicate_email", "a@x.org"): 2}


def test_wide_tables_are_computed_by_compiled_methods(spark, monkeypatch, sf001):
    """The training table is written while long generated methods are split; the session's own setting comes back."""
    name, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(name)
    monkeypatch.setattr(models, "training_table", lambda *tables: seen.append(spark.conf.get(name)) or spark.range(1).withColumn("split", F.lit("train")))
    assert models.build_training_table(spark, sf001).count() == 1
    assert (seen, spark.conf.get(name)) == (["8000"], before)


def test_rounding_equals_that_of_decimals(spark):
    values = [0.125, -0.125, 12.924999999999999, 1.005, 2.675, -0.001, 0.0049999999, 99.995, 1e12 + 0.125, None] + [k / 1000 for k in range(-300, 300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for value, rounded in df.select("v", round_half_up("v", 2)).collect():
        assert rounded == (None if value is None else float(Decimal(repr(value)).quantize(Decimal("1.000000000"), ROUND_HALF_UP).quantize(Decimal("1.00"), ROUND_HALF_UP)))
