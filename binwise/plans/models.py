"""Model jobs: training table, preprocessing, the two forests, scoring and reports.

Training jobs always train.  Scoring jobs load saved models from the folder they
are given; without one they first train and save models of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwise.functions.numeric import clip, round_half_up
from binwise.functions.scoring import (batch_action, hours_to_full, live_action, NEVER_HOURS, priority_score, risk_tier,
                                       TIERS)
from binwise.operators import evaluation as ev
from binwise.operators import ml
from binwise.operators.features import split_column
from binwise.operators.standin import DEFAULT_AS_OF, as_of_literal
from binwise.operators.training import (CATEGORICAL_FEATURES, IDS, NUMERIC_FEATURES, TARGETS,
                                        training_table)
from binwise.operators.ranking import global_rank
from binwise.session import compiled_methods, run_folder
from binwise.sources.tables import Tables

FILL_LABEL = "target_fill_level_6h_pct"
OVERFLOW_LABEL = "target_overflow_6h"


def build_training_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the per-reading training table partitioned by split and return it."""
    t = Tables(spark, folder)
    out = output or run_folder(spark, "training_table")
    with compiled_methods(spark):
        training_table(t.telemetry, t.bins, t.collections, t.calendar).write.mode("errorifexists") \
            .partitionBy("split").parquet(out)
    return spark.read.parquet(out)


def model_inputs(spark: SparkSession, folder: str, label: str = FILL_LABEL) -> DataFrame:
    """Ordered model features and one label; ids and the other targets stay out."""
    tt = build_training_table(spark, folder)
    return tt.select(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, F.col(label).alias("label"))


# ---------------------------------------------------------------- preprocessing jobs

WEATHER = ["temperature_c", "humidity_pct", "rainfall_mm"]


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Weather nulls filled with exact medians of the training split."""
    t = Tables(spark, folder).telemetry
    r = t.dropDuplicates(["reading_id"]).withColumn("split", split_column(t))
    med = ml.exact_medians(r.filter(F.col("split") == "train"), WEATHER)
    return r.select("reading_id", *[F.coalesce(F.col(c), F.lit(med[c]).cast("double")).alias(c) for c in WEATHER])


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Category nulls of readings filled with the training mode (ties to the smallest value)."""
    tb = Tables(spark, folder)
    t = tb.telemetry
    r = (t.dropDuplicates(["reading_id"]).withColumn("split", split_column(t))
         .join(tb.bins.select("bin_id", "service_window", "bin_type"), "bin_id", "left"))
    m = ml.modes(r.filter(F.col("split") == "train"), ["service_window", "bin_type"])
    return r.select("reading_id", *[F.coalesce(F.col(c), F.lit(m[c])).alias(c) for c in ("service_window", "bin_type")])


ONE_HOT_FEATURES = ["locality", "collection_zone", "area_type", "bin_type", "service_window"]


def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each reading's category in the sorted training vocabulary (null if unseen)."""
    tb = Tables(spark, folder)
    t = tb.telemetry
    r = (t.dropDuplicates(["reading_id"]).withColumn("split", split_column(t))
         .join(tb.bins.select("bin_id", *ONE_HOT_FEATURES), "bin_id", "left"))
    long = r.select("reading_id", "split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in ONE_HOT_FEATURES])).alias("p")) \
        .select("reading_id", "split", "p.feature", "p.value")
    vocab = (long.filter((F.col("split") == "train") & F.col("value").isNotNull())
             .select("feature", "value").distinct())
    vocab = vocab.withColumn("category_index", (F.row_number().over(
        Window.partitionBy("feature").orderBy("value")) - 1).cast("int")).withColumn(
        "vocabulary_size", F.count(F.lit(1)).over(Window.partitionBy("feature")).cast("int"))
    sizes = vocab.select("feature", "vocabulary_size").distinct()
    out = long.join(vocab.select("feature", "value", "category_index"), ["feature", "value"], "left")
    out = out.join(sizes, "feature", "left")
    return out.select("reading_id", "feature", "category_index",
                      F.coalesce(F.col("vocabulary_size"), F.lit(0)).alias("vocabulary_size"))


def preprocess_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit preprocessing on the training split and apply it to all splits."""
    tt = build_training_table(spark, folder)
    train = ml.cast_numeric(tt.filter(F.col("split") == "train"))
    prep = ml.preprocessing(train).fit(train)
    x = prep.transform(ml.cast_numeric(tt))
    return x.select("reading_id", "split", "features",
                    F.lit(len(ml.feature_names(prep))).alias("feature_count"))


# ---------------------------------------------------------------- training


#: Forests of the jobs that only build on scores, on all training rows; training jobs, score_readings and
#: feature_importance fit the full-size ones.
EVERYDAY_FOREST = {"numTrees": 20, "maxDepth": 8}


@dataclass
class Training:
    """One training run: its folder, table, preprocessing and labelled rows as model inputs."""

    folder: str
    table: DataFrame
    preprocessing: PipelineModel
    inputs: DataFrame

    def split(self, name: str) -> DataFrame:
        return self.inputs.where(F.col("split") == name)


@dataclass
class Models:
    """Fitted preprocessing, both forests and the overflow threshold."""

    preprocessing: PipelineModel
    fill: PipelineModel
    overflow: PipelineModel
    threshold: float

    def score(self, rows: DataFrame) -> DataFrame:
        return ml.score(self.preprocessing, self.fill, self.overflow, rows, self.threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.preprocessing.write().save(f"{folder}/preprocessing")
        self.fill.write().save(f"{folder}/fill_model")
        self.overflow.write().save(f"{folder}/overflow_model")
        ml.save_threshold(spark, f"{folder}/threshold", self.threshold)


def load_models(spark: SparkSession, folder: str) -> Models:
    """The models saved in ``folder``."""
    return Models(PipelineModel.load(f"{folder}/preprocessing"), PipelineModel.load(f"{folder}/fill_model"),
                  PipelineModel.load(f"{folder}/overflow_model"), ml.load_threshold(spark, f"{folder}/threshold"))


def start_training(spark: SparkSession, folder: str) -> Training:
    """Build the training table, fit preprocessing on its training split and save both in a fresh folder."""
    out = run_folder(spark, "models")
    table = build_training_table(spark, folder, f"{out}/training_table")
    labelled = ml.cast_numeric(table.where(F.col(FILL_LABEL).isNotNull()))
    train = labelled.where(F.col("split") == "train")
    prep = ml.preprocessing(train).fit(train)
    prep.write().save(f"{out}/preprocessing")
    with compiled_methods(spark):
        prep.transform(labelled).select(*IDS, "split", "features", *TARGETS, "sensor_fill_level_pct").write.parquet(
            f"{out}/inputs")
    return Training(out, table, prep, spark.read.parquet(f"{out}/inputs"))


def fit_fill_model(run: Training, **settings) -> PipelineModel:
    """Fit the fill forecaster and save it with the run."""
    model = ml.fit_forest(ml.fill_forest(**settings), run.split("train").select("features", FILL_LABEL))
    model.write().save(f"{run.folder}/fill_model")
    return model


def fit_overflow_model(run: Training, **settings) -> tuple[PipelineModel, DataFrame]:
    """Fit the overflow classifier, pick its threshold on validation and save both with the run.

    The second result is the threshold's row: threshold, precision, recall and f1 on validation.
    """
    train = run.split("train").select("features", OVERFLOW_LABEL)
    model = ml.fit_forest(ml.overflow_forest(**settings), ml.with_balanced_weights(train, OVERFLOW_LABEL))
    model.write().save(f"{run.folder}/overflow_model")
    validation = ml.with_probability(model, run.split("validation")).select(F.col(OVERFLOW_LABEL).alias("label"), "p")
    chosen = ev.select_threshold(ev.threshold_sweep(validation)).first()
    ml.save_threshold(run.table.sparkSession, f"{run.folder}/threshold", chosen["threshold"])
    return model, chosen


def train_fill_model(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """Train the fill forecaster; rows, MAE, RMSE and R² per split."""
    run = start_training(spark, folder)
    return ev.regression_metrics(ml.with_forecast(fit_fill_model(run, **settings), run.inputs),
                                 FILL_LABEL, "raw_forecast", by="split")


def train_overflow_model(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """Train the overflow classifier and write its test predictions; threshold, validation and test quality."""
    run = start_training(spark, folder)
    model, chosen = fit_overflow_model(run, **settings)
    ml.with_probability(model, run.split("test")).select(
        *IDS, "sensor_fill_level_pct", OVERFLOW_LABEL, "p",
        ev.flag_at("p", chosen["threshold"]).cast("int").alias("predicted_overflow")).write.parquet(
        f"{run.folder}/test_predictions")
    test = spark.read.parquet(f"{run.folder}/test_predictions")
    quality = ev.confusion(test, OVERFLOW_LABEL, F.col("predicted_overflow") == 1)
    auc = ev.roc_auc(test, OVERFLOW_LABEL, "p").first()["roc_auc"]
    return quality.select(
        *[F.lit(chosen[c]).alias(name) for c, name in (("threshold", "threshold"), ("precision", "val_precision"),
                                                       ("recall", "val_recall"), ("f1", "val_f1"))],
        F.col("precision").alias("test_precision"), F.col("recall").alias("test_recall"),
        F.col("f1").alias("test_f1"), F.lit(auc).cast("double").alias("test_roc_auc"))


def _models_and_table(spark: SparkSession, folder: str, model_folder: str | None,
                      full_size: bool = False) -> tuple[Models, DataFrame]:
    """Models loaded from ``model_folder``, or trained now, and the table of features of all readings."""
    if model_folder:
        return load_models(spark, model_folder), build_training_table(spark, folder)
    run = start_training(spark, folder)
    settings = {} if full_size else EVERYDAY_FOREST
    fit_fill_model(run, **settings)
    fit_overflow_model(run, **settings)
    return load_models(spark, run.folder), run.table


SCORES = ["predicted_fill_6h_pct", "overflow_probability", "predicted_overflow"]


def score_readings(spark: SparkSession, folder: str, model_folder: str | None = None, full_size: bool = True) -> DataFrame:
    """Forecast, overflow probability and flag of every test reading, by the models saved in ``model_folder``.

    Without a folder it trains models first: the large forests of the training jobs, or EVERYDAY_FOREST unless ``full_size``.
    """
    models, table = _models_and_table(spark, folder, model_folder, full_size)
    return models.score(table.where(F.col("split") == "test")).select("reading_id", "bin_id", "timestamp", *SCORES)


def model_round_trip(spark: SparkSession, folder: str, model_folder: str | None = None) -> DataFrame:
    """Save, reload and score again: number of test readings and largest differences (0 when equal)."""
    models, table = _models_and_table(spark, folder, model_folder)
    copy = run_folder(spark, "models_copy")
    models.save(spark, copy)
    reloaded = load_models(spark, copy)
    rows = table.where(F.col("split") == "test")
    again = reloaded.score(rows).select("reading_id", *[F.col(c).alias(f"{c}_2") for c in SCORES])
    both = models.score(rows).select("reading_id", *SCORES).join(again, "reading_id")
    return both.agg(
        F.count("*").alias("rows"),
        F.max(F.abs(F.col("predicted_fill_6h_pct") - F.col("predicted_fill_6h_pct_2"))).alias("max_forecast_diff"),
        F.max(F.abs(F.col("overflow_probability") - F.col("overflow_probability_2"))).alias("max_probability_diff"),
        F.count_if(F.col("predicted_overflow") != F.col("predicted_overflow_2")).alias("flag_mismatches"),
        F.lit(models.threshold).alias("threshold"), F.lit(reloaded.threshold).alias("reloaded_threshold"))


def named_importances(spark: SparkSession, preprocessing: PipelineModel, fill: PipelineModel, k: int = 20) -> DataFrame:
    """Rank, name and importance of the ``k`` inputs that matter most; ties by name."""
    named = zip(ml.feature_names(preprocessing), ml.importances(fill))
    top = sorted(named, key=lambda x: (-x[1], x[0]))[:k]
    return spark.createDataFrame([(i, *x) for i, x in enumerate(top, 1)], "rank int, feature string, importance double")


def feature_importance(spark: SparkSession, folder: str, k: int = 20, **settings) -> DataFrame:
    """The fill forecaster's top ``k`` named impurity importances; ``settings`` are those of its forest."""
    run = start_training(spark, folder)
    return named_importances(spark, run.preprocessing, fit_fill_model(run, **settings), k)


def batch_priority_scores(spark: SparkSession, folder: str, output: str | None = None,
                          model_folder: str | None = None) -> DataFrame:
    """Score test readings with both models, add growth, hours to full, score, tier, action, rank; write."""
    models, table = _models_and_table(spark, folder, model_folder)
    x = models.score(table.where(F.col("split") == "test")).select(
        "reading_id", "bin_id", "timestamp", *SCORES, "latitude", "longitude", "locality", "collection_zone",
        "area_type", "bin_capacity_liters", "sensor_fill_level_pct", "hours_since_collection",
        clip("sensor_fill_level_pct", 0.0, 100.0).alias("cur"))
    pred, prob = F.col("predicted_fill_6h_pct"), F.col("overflow_probability")
    x = x.withColumns({
        "predicted_fill_growth_6h_pct": pred - F.col("cur"),
        "remaining_capacity_pct": F.greatest(F.lit(0.0), 100.0 - F.col("cur")),
        "estimated_hours_to_full": hours_to_full("cur", pred),
        "priority_score": priority_score(pred, prob, "cur"),
        "risk_level": risk_tier("cur", pred, prob),
    }).withColumn("recommended_action", batch_action("risk_level", "estimated_hours_to_full"))
    ranked = global_rank(x.drop("cur"), [F.desc("priority_score"), F.asc("reading_id")], name="priority_rank")
    out = output or run_folder(spark, "priority_table")
    ranked.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


#: Forecasts from here on count as overflow whatever the classifier says.
LIVE_OVERFLOW_FORECAST = 95.0
#: Slowest fill rate, in points per hour, that gives an estimate of the hours to full.
LEAST_FILL_RATE = 0.01


def live_decisions(scored: DataFrame, threshold: float) -> DataFrame:
    """Displayed values, score, tier, action and hours to full of scored readings; rounded last."""
    x = scored.withColumns({"cur": clip("sensor_fill_level_pct", 0.0, 100.0),
                            "pred": clip("predicted_fill_6h_pct", 0.0, 100.0), "prob": F.col("overflow_probability")})
    rate = F.col("fill_rate_6h_pct_per_hour")
    hours = F.when(F.col("cur") >= 100, 0.0).when(
        rate > LEAST_FILL_RATE, round_half_up(F.least((100.0 - F.col("cur")) / rate, F.lit(NEVER_HOURS)), 1)).otherwise(
        NEVER_HOURS)
    return x.select(
        "depot_id", "bin_id", round_half_up("cur", 1).alias("current_fill_level_pct"),
        round_half_up("pred", 1).alias("predicted_fill_6h_pct"),
        round_half_up("prob", 1).alias("overflow_probability_pct"),
        ((F.col("predicted_overflow") == 1) | (F.col("pred") >= LIVE_OVERFLOW_FORECAST)).alias("predicted_overflow"),
        priority_score("pred", "prob", "cur", "live").alias("priority_score"),
        risk_tier("cur", "pred", "prob", critical_prob=100.0 * threshold).alias("urgency_tier"),
        hours.alias("estimated_hours_to_full")).withColumn("recommended_action", live_action("urgency_tier"))


def live_predictions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                     model_folder: str | None = None) -> DataFrame:
    """Forecast, tier, action and rank of every active bin from its latest reading at ``as_of``.

    Every row also holds its depot's number of bins at risk and in each tier.
    """
    models, table = _models_and_table(spark, folder, model_folder)
    bins = Tables(spark, folder).bins.where("active").select("bin_id", "depot_id")
    past = table.where(F.col("timestamp") <= as_of_literal(as_of)).join(bins, "bin_id")
    latest = past.groupBy("bin_id").agg(F.max_by("reading_id", F.struct("timestamp", "reading_id")).alias("reading_id"))
    s = live_decisions(models.score(past.join(latest, ["bin_id", "reading_id"])), models.threshold)
    depot = Window.partitionBy("depot_id")
    at_risk = F.col("urgency_tier").isin("EMERGENCY", "CRITICAL", "HIGH")
    return s.select(
        "*", F.row_number().over(depot.orderBy(F.desc("priority_score"), F.asc("bin_id"))).alias("priority_rank"),
        F.count_if(at_risk).over(depot).alias("at_risk_bins"),
        *[F.count_if(F.col("urgency_tier") == t).over(depot).alias(f"{t.lower()}_bins") for t in TIERS])


def model_evaluation_report(spark: SparkSession, folder: str, model_folder: str | None = None) -> DataFrame:
    """Long table of model quality on the test split: section, item, metric, value."""
    models, table = _models_and_table(spark, folder, model_folder)
    out = run_folder(spark, "test_scores")
    models.score(table.where((F.col("split") == "test") & F.col(FILL_LABEL).isNotNull())).select(
        "reading_id", "split", "area_type", FILL_LABEL, OVERFLOW_LABEL, *SCORES,
        F.abs(F.col(FILL_LABEL) - F.col("predicted_fill_6h_pct")).alias("absolute_error")).write.parquet(out)
    s = spark.read.parquet(out)

    def long(df, section, item_col, metrics):
        return df.select(F.lit(section).alias("section"), F.col(item_col).cast("string").alias("item"),
                         F.explode(F.array(*[F.struct(F.lit(x).alias("metric"), F.col(x).cast("double").alias("value"))
                                             for x in metrics])).alias("m")).select("section", "item", "m.metric", "m.value")

    reg = long(ev.regression_metrics(s, FILL_LABEL, "predicted_fill_6h_pct", by="split"), "regression", "split", ["rows", "mae", "rmse", "r2"])
    lab = s.select(F.col(OVERFLOW_LABEL).alias("label"), (F.col("overflow_probability") / 100.0).alias("p"))
    cls = long(ev.confusion(lab, "label", ev.flag_at("p", models.threshold)).withColumn("item", F.lit("test")),
               "classification", "item", ["tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1"])
    tol = s.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("absolute_error") <= 5).alias("within")) \
        .withColumn("pct_within", 100.0 * F.col("within") / F.col("rows")).withColumn("item", F.lit("test"))
    tol = long(tol, "tolerance", "item", ["rows", "within", "pct_within"])
    area = long(ev.error_by(s, "area_type"), "error_by_area", "area_type", ["mean_error", "median_error", "max_error", "rows"])
    worst = s.orderBy(F.desc("absolute_error"), "reading_id").limit(20)
    worst = long(worst, "worst_predictions", "reading_id", ["absolute_error", "predicted_fill_6h_pct", FILL_LABEL])
    imp = long(named_importances(spark, models.preprocessing, models.fill), "feature_importance", "feature", ["importance"])
    out = reg
    for part in (cls, tol, area, worst, imp):
        out = out.unionByName(part)
    return out
