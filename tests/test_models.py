"""Model machinery on small forests: leakage guards, quality laws, persistence, names."""

import pytest
from pyspark.sql import functions as F
from binwise.operators.training import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGETS
from binwise.plans import models

SMALL = dict(numTrees=10, maxDepth=6)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def run(spark, folder):
    run = models.start_training(spark, folder)
    models.fit_fill_model(run, **SMALL)
    models.fit_overflow_model(run, **SMALL)
    return run


def test_training_table_layout(spark, folder, run):
    assert run.table.columns[3:3 + 45] == NUMERIC_FEATURES
    assert run.table.columns[48:55] == CATEGORICAL_FEATURES
    assert set(TARGETS) <= set(run.table.columns)
    inputs = models.model_inputs(spark, folder)
    assert not set(inputs.columns) & set(TARGETS + ["reading_id", "bin_id", "timestamp"])


def test_fill_model_beats_no_change_forecast(spark, folder, run):
    test = {r["split"]: r for r in models.train_fill_model(spark, folder, **SMALL).collect()}["test"]
    now = F.least(F.greatest("sensor_fill_level_pct", F.lit(0.0)), F.lit(100.0))
    assert test["mae"] < run.split("test").select(F.avg(F.abs(F.col(models.FILL_LABEL) - now))).first()[0]


def test_overflow_model_ranks_better_than_chance(spark, folder):
    row = models.train_overflow_model(spark, folder, **SMALL).first()
    assert row["test_roc_auc"] > 0.5
    assert 0.05 <= row["threshold"] <= 0.95


def test_saved_models_score_the_same_after_reload(spark, folder, run):
    row = models.model_round_trip(spark, folder, run.folder).first()
    assert row["rows"] > 0
    assert (row["max_forecast_diff"], row["max_probability_diff"], row["flag_mismatches"]) == (0, 0, 0)
    assert row["threshold"] == row["reloaded_threshold"]


def test_live_predictions_cover_active_bins(spark, folder, run):
    live = models.live_predictions(spark, folder, model_folder=run.folder).toPandas()
    active = {r[0] for r in spark.read.parquet(f"{folder}/bins.parquet").where("active").select("bin_id").collect()}
    assert len(live) and live.bin_id.is_unique and set(live.bin_id) <= active
    for _, depot in live.groupby("depot_id"):
        assert sorted(depot.priority_rank) == list(range(1, len(depot) + 1))
        assert (depot.emergency_bins == (depot.urgency_tier == "EMERGENCY").sum()).all()


def test_live_decisions_per_tier(spark):
    # Fill, forecast, probability, flag and fill rate are made up: one row per tier and two at the edges.
    rows = [("full", 104.0, 70.0, 5.0, 0, 1.0), ("soon", 60.0, 96.0, 30.0, 0, 8.0), ("high", 70.0, 74.96, 40.0, 0, 0.01),
            ("half", 50.0, 49.0, 10.0, 0, 0.02), ("calm", 10.0, 12.0, 0.0, 0, -1.0), ("near", 60.0, 89.96, 61.96, 1, 3.0)]
    scored = spark.createDataFrame(rows, "bin_id string, sensor_fill_level_pct double, predicted_fill_6h_pct double, "
                                   "overflow_probability double, predicted_overflow int, fill_rate_6h_pct_per_hour double")
    found = {r["bin_id"]: (r["urgency_tier"], r["predicted_overflow"], r["estimated_hours_to_full"], r["recommended_action"])
             for r in models.live_decisions(scored.withColumn("depot_id", F.lit(1)), 0.62).collect()}
    assert found == {
        "full": ("EMERGENCY", False, 0.0, "IMMEDIATE DISPATCH"),
        "soon": ("CRITICAL", True, 5.0, "SCHEDULE URGENT PICKUP"),
        "high": ("HIGH", False, 999.0, "ROUTE OPTIMIZATION CANDIDATE"),
        "half": ("MEDIUM", False, 999.0, "ON-THE-WAY CANDIDATE"),
        "calm": ("LOW", False, 999.0, "MONITOR"),
        "near": ("HIGH", True, 13.3, "ROUTE OPTIMIZATION CANDIDATE")}


def test_reports_from_saved_models(spark, folder, run):
    report = models.model_evaluation_report(spark, folder, run.folder)
    assert {r[0] for r in report.select("section").distinct().collect()} == {
        "regression", "classification", "tolerance", "error_by_area", "worst_predictions", "feature_importance"}
    scores = models.batch_priority_scores(spark, folder, model_folder=run.folder)
    assert scores.count() == run.table.where(F.col("split") == "test").count()
