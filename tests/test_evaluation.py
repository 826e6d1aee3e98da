"""Quality measures against brute force on small made-up label/score tables."""

import itertools

import pytest
from pyspark.sql import functions as F

from binwise.operators import evaluation as ev

ROWS = [(1, 0.9), (1, 0.7), (0, 0.7), (0, 0.2), (1, 0.2), (0, 0.0), (0, 0.62), (1, 0.62), (0, 0.95)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(ROWS, "label int, p double")


def test_roc_auc_counts_ties_half(scored):
    pos = [p for y, p in ROWS if y == 1]
    neg = [p for y, p in ROWS if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    got = ev.roc_auc(scored, "label", "p").first()
    assert got["positives"] == len(pos) and got["negatives"] == len(neg)
    assert got["roc_auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_roc_auc_null_without_a_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, p double")
    assert ev.roc_auc(df, "label", "p").first()["roc_auc"] is None


def test_sweep_matches_brute_force(scored):
    got = {round(r["threshold"], 2): r for r in ev.threshold_sweep(scored).collect()}
    assert len(got) == 91
    for i in range(5, 96):
        t = i / 100
        tp = sum(1 for y, p in ROWS if y == 1 and p >= t - 1e-12)
        fp = sum(1 for y, p in ROWS if y == 0 and p >= t - 1e-12)
        fn = sum(1 for y, p in ROWS if y == 1 and p < t - 1e-12)
        r = got[t]
        assert (r["tp"], r["fp"], r["fn"]) == (tp, fp, fn), t
        prec = tp / (tp + fp) if tp + fp else 0.0
        assert r["precision"] == pytest.approx(prec)


def test_select_threshold_prefers_recall_target(scored):
    best = ev.select_threshold(ev.threshold_sweep(scored)).first()
    assert best["met_recall_target"] and best["recall"] >= 0.95
    empty = scored.filter(F.lit(False))
    none = ev.select_threshold(ev.threshold_sweep(empty)).first()
    assert none["threshold"] == pytest.approx(0.05) and none["f1"] == 0 and not none["met_recall_target"]


def test_class_report_and_weights(scored):
    rep = {r["class"]: r for r in ev.class_report(scored, "label", ev.flag_at("p", 0.62)).collect()}
    c = ev.confusion(scored, "label", ev.flag_at("p", 0.62)).first()
    assert rep["1"]["precision"] == pytest.approx(c["precision"])
    assert rep["macro avg"]["f1"] == pytest.approx((rep["0"]["f1"] + rep["1"]["f1"]) / 2)
    assert rep["weighted avg"]["support"] == len(ROWS)
    w = {r["label"]: r["weight"] for r in ev.class_weights(scored, "label").collect()}
    assert w[1] == pytest.approx(len(ROWS) / (2 * 4)) and w[0] == pytest.approx(len(ROWS) / (2 * 5))


def test_error_by_keeps_null_groups_and_ties(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 4.0), ("a", 9.5), (None, 2.0), (None, 3.0), ("b", 0.0), ("b", None)]
    got = {r.area: tuple(r)[1:] for r in ev.error_by(spark.createDataFrame(rows, "area string, absolute_error double"), "area").collect()}
    assert got == {"a": (3.875, 2.5, 9.5, 4), None: (2.5, 2.5, 3.0, 2), "b": (0.0, 0.0, 0.0, 1)}
    assert ev.error_by(spark.createDataFrame([], "area string, absolute_error double"), "area").count() == 0
