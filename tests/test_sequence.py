"""Per-bin sequence windows: the blocked path for hot bins equals the plain window,
and both equal a brute-force pandas computation on hand-made rows."""

import datetime as dt
import re

import pandas as pd
import pytest

from binwise.operators import features, standin
from binwise.sources.schemas import TELEMETRY

T0 = dt.datetime(2025, 3, 1)


def _rows():
    rows, rid = [], 0
    # A busy bin with irregular gaps, a repeated row and two readings sharing one timestamp.
    for i in range(60):
        rid += 1
        ts = T0 + dt.timedelta(minutes=7 * i + (i % 3))
        fill = (i * 13) % 120 - 5.0  # below 0 and above 100 on purpose
        rows.append((rid, "HOT", ts, fill, None, None, None, 0, 0, 0, None if i % 11 == 0 else float(i % 5), ts))
        if i == 20:
            rows.append(rows[-1])  # an exact copy under the same reading id
        if i == 30:
            rid += 1
            rows.append((rid, "HOT", ts, fill + 1, None, None, None, 0, 0, 0, 1.0, ts))  # resend, new id
    for b, n in (("ONE", 1), ("FEW", 3)):
        for i in range(n):
            rid += 1
            ts = T0 + dt.timedelta(hours=i)
            rows.append((rid, b, ts, 40.0 + i, None, None, None, 0, 0, 0, 2.0, ts))
    return rows


@pytest.fixture(scope="module")
def telemetry(spark):
    return spark.createDataFrame(_rows(), TELEMETRY)


def _brute(rows):
    df = pd.DataFrame(rows, columns=TELEMETRY.fieldNames()).drop_duplicates("reading_id")
    df = df.sort_values(["bin_id", "timestamp", "reading_id"])
    df["cur"] = df["sensor_fill_level_pct"].clip(0, 100)
    df["infl"] = df["inflow_pct"].fillna(0.0)
    out = {}
    for _, g in df.groupby("bin_id"):
        cur, infl = list(g["cur"]), list(g["infl"])
        for i, rid in enumerate(g["reading_id"]):
            lags = {}
            for k, d in features.LAG_STEPS.items():
                lags[k] = cur[i - k] if i >= k else (cur[0] if i >= 1 else max(0.0, cur[i] - d))
            pred = min(120.0, cur[i] + sum(infl[max(0, i - 5): i + 1]))
            ahead = cur[i] + sum(infl[i + 1: i + 7]) if i + 6 < len(cur) else None
            out[rid] = dict(lags=lags, pred=pred, actual=ahead, hist=sum(cur[: i + 1]) / (i + 1),
                            avg24=sum(cur[max(0, i - 23): i + 1]) / len(cur[max(0, i - 23): i + 1]))
    return out


@pytest.mark.parametrize("hot_rows", [None, 4, 7, 1000])
def test_standin_matches_brute_force(telemetry, hot_rows):
    want = _brute(_rows())
    got = standin.standin_scores(telemetry, with_actual=True, hot_rows=hot_rows).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r["reading_id"]]
        assert r["pred"] == pytest.approx(w["pred"])
        assert (r["actual_6h"] is None) == (w["actual"] is None)
        if w["actual"] is not None:
            assert r["actual_6h"] == pytest.approx(w["actual"])


@pytest.mark.parametrize("hot_rows", [3, 25])
def test_blocked_path_equals_plain_window(telemetry, hot_rows):
    for job in (features.lag_features, features.rolling_features, features.rate_features, features.forward_labels):
        plain = sorted(job(telemetry, hot_rows=None).collect())
        blocked = sorted(job(telemetry, hot_rows=hot_rows).collect())
        assert plain == blocked, job.__name__


def test_lags_and_history_match_brute_force(telemetry):
    want = _brute(_rows())
    lags = {r["reading_id"]: r for r in features.lag_features(telemetry, hot_rows=5).collect()}
    roll = {r["reading_id"]: r for r in features.rolling_features(telemetry, hot_rows=5).collect()}
    for rid, w in want.items():
        for k in features.LAG_STEPS:
            assert lags[rid][f"previous_fill_{k}h_pct"] == pytest.approx(round(w["lags"][k] + 1e-12, 2), abs=1e-9)
        assert roll[rid]["historical_avg_fill_pct"] == pytest.approx(w["hist"], abs=0.005 + 1e-9)
        assert roll[rid]["avg_fill_24h_pct"] == pytest.approx(w["avg24"], abs=0.005 + 1e-9)


def test_means_over_many_readings_are_not_added_up_anew(telemetry, capsys):
    features.rolling_features(telemetry).explain()
    assert "RowFrame, -167" not in capsys.readouterr().out


def test_pickup_timeline_counts_and_last_pickup(spark):
    from binwise.sources.schemas import BINS, COLLECTIONS

    t = spark.createDataFrame([
        (1, "A", T0 + dt.timedelta(hours=10), 50.0, None, None, None, 0, 0, 0, 1.0, T0),
        (2, "A", T0 + dt.timedelta(hours=20), 50.0, None, None, None, 0, 0, 0, 1.0, T0),
        (3, "A", T0 + dt.timedelta(hours=200), 50.0, None, None, None, 0, 0, 0, 1.0, T0),
        (4, "B", T0 + dt.timedelta(hours=1), 50.0, None, None, None, 0, 0, 0, 1.0, T0),
    ], TELEMETRY)
    c = spark.createDataFrame([
        ("p1", "A", None, T0 + dt.timedelta(hours=10), 80.0, 0.0, None, None, None, None),  # at a reading's time
        ("p1", "A", None, T0 + dt.timedelta(hours=10), 80.0, 0.0, None, None, None, None),  # repeated row
        ("p2", "A", None, T0 + dt.timedelta(hours=15), 80.0, 0.0, None, None, None, None),
        ("p3", "A", None, None, 80.0, 0.0, None, None, None, None),
    ], COLLECTIONS)
    b = spark.createDataFrame([("A",) + (None,) * 14 + (1,)], BINS)
    out = {r["reading_id"]: r for r in features.pickup_features(t, c, b, hot_rows=2).collect()}
    assert out[1]["hours_since_collection"] == 0.5 and out[1]["collection_count_7d"] == 1
    assert out[2]["hours_since_collection"] == 5.0 and out[2]["collection_count_7d"] == 2
    assert out[3]["hours_since_collection"] == 185.0 and out[3]["collection_count_7d"] == 0
    assert out[4]["hours_since_collection"] == 12.0 and out[4]["collection_count_7d"] == 0


@pytest.mark.parametrize("hot_rows", [2, 5])
def test_as_of_lookup_blocked_path_equals_plain(spark, telemetry, hot_rows):
    from pyspark.sql import functions as F

    from binwise.operators.asof import latest_before

    values = telemetry.select("bin_id", F.col("timestamp").alias("t"), F.col("reading_id").alias("tie"))
    probes = telemetry.select("bin_id", (F.col("timestamp") + F.expr("INTERVAL 90 SECONDS")).alias("t"),
                              (F.col("reading_id") + 1000).alias("tie"))
    plain = sorted(latest_before(probes, values, "bin_id", "t", "tie", hot_rows=None).collect())
    blocked = sorted(latest_before(probes, values, "bin_id", "t", "tie", hot_rows=hot_rows).collect())
    assert plain == blocked
    # Brute force: the latest (timestamp, reading_id) at or before each probe time.
    rows = telemetry.collect()
    for p in plain[:40]:
        cands = [(r["timestamp"], r["reading_id"]) for r in rows if r["bin_id"] == p["bin_id"] and r["timestamp"] <= p["t"]]
        assert p["latest_tie"] == (max(cands)[1] if cands else None)


def _training_table(spark, telemetry, **options):
    from binwise.operators.training import training_table
    from binwise.sources.schemas import BINS, CALENDAR, COLLECTIONS

    pickups = [(f"p{i}", "HOT", None, T0 + dt.timedelta(minutes=50 * i), 80.0, 0.0, None, None, None, None) for i in range(1, 6)]
    bins = [("HOT",) + (None,) * 15, ("FEW",) + (None,) * 15]
    return training_table(telemetry, spark.createDataFrame(bins, BINS), spark.createDataFrame(pickups, COLLECTIONS),
                          spark.createDataFrame([], CALENDAR), **options)


def test_training_table_shuffles_and_sorts_readings_once(spark, telemetry, capsys):
    _training_table(spark, telemetry).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Sort \[bin_id#\d+ ASC NULLS FIRST, timestamp", plan)) == 1 and "hashpartitioning(reading_id" not in plan


def test_training_table_is_the_same_with_hot_bins(spark, telemetry):
    plain, blocked = (sorted(map(repr, _training_table(spark, telemetry, hot_rows=n).collect())) for n in (None, 25))
    assert len(plain) == telemetry.select("reading_id").distinct().count() and plain == blocked
