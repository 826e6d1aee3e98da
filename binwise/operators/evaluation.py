"""Model quality measures over any table of labels and scores.

Every measure is an aggregate (or a small table derived from one), so it runs
map-side combined over the scored rows and never gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwise.operators.ranking import global_prefix_sums, quantiles_of_counts

#: Threshold grid of the sweep: i / 100 for i = 5..95.
SWEEP_RANGE = (5, 95)
#: Recall the chosen threshold should reach.
RECALL_TARGET = 0.95
#: Exact decimal used to compare probabilities with thresholds.
PROB_DECIMAL = "decimal(20,12)"


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def regression_metrics(df: DataFrame, actual: str, pred: str, by: str | None = None) -> DataFrame:
    """rows, MAE, RMSE and R² (1 - MSE / population variance of actual; null if that is 0)."""
    err = F.col(actual) - F.col(pred)
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
            F.avg(err * err).alias("_mse"), F.var_pop(actual).alias("_var")]
    g = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    return (g.withColumn("rmse", F.sqrt("_mse"))
            .withColumn("r2", F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")))
            .select(*([by] if by else []), "rows", "mae", "rmse", "r2"))


def flag_at(p: str, threshold: float) -> Column:
    return F.col(p).cast(PROB_DECIMAL) >= F.lit(threshold).cast(PROB_DECIMAL)


def threshold_sweep(df: DataFrame, label: str = "label", p: str = "p",
                    grid=SWEEP_RANGE) -> DataFrame:
    """tp, fp, fn, precision, recall and F1 of ``p >= i/100`` for every grid step.

    Rows are first counted per (hundredth of probability, label): at most 202
    rows, whatever the input size.  Cumulative counts from the top give every
    threshold's confusion counts.
    """
    hundredth = F.floor(F.col(p).cast(PROB_DECIMAL) * 100).cast("int")
    counts = df.groupBy(hundredth.alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    spark = df.sparkSession
    steps = spark.range(0, 101).select(F.col("id").cast("int").alias("k"))
    full = steps.join(counts, "k", "left").fillna(0, ["pos", "neg"])
    # 101 rows: a single small window is the cheapest way to take the cumulative counts.
    above = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    cum = full.select("k", F.sum("pos").over(above).alias("tp"), F.sum("neg").over(above).alias("fp"),
                      F.sum("pos").over(Window.partitionBy()).alias("_pos_all"))
    lo, hi = grid
    out = cum.filter((F.col("k") >= lo) & (F.col("k") <= hi)).select(
        (F.col("k") / 100.0).alias("threshold"), F.col("tp").cast("long"), F.col("fp").cast("long"),
        (F.col("_pos_all") - F.col("tp")).cast("long").alias("fn"))
    prec = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (out.withColumn("precision", prec).withColumn("recall", rec)
            .withColumn("f1", _f1(F.col("precision"), F.col("recall"))))


def select_threshold(sweep: DataFrame, recall_target: float = RECALL_TARGET) -> DataFrame:
    """Best (F1, precision) among thresholds reaching the recall target, else best overall."""
    met = F.col("recall") >= recall_target
    s = sweep.withColumn("met_recall_target", F.max(met.cast("int")).over(Window.partitionBy()) == 1)
    s = s.filter(~F.col("met_recall_target") | met)
    return (s.orderBy(F.desc("f1"), F.desc("precision"), F.asc("threshold")).limit(1)
            .select("threshold", "precision", "recall", "f1", "met_recall_target"))


def confusion(df: DataFrame, label: str, flag: Column) -> DataFrame:
    """One row: tp, fp, tn, fn, accuracy, precision, recall, f1 (0 for 0/0)."""
    y = F.col(label) == 1
    c = df.agg(F.count_if(y & flag).alias("tp"), F.count_if(~y & flag).alias("fp"),
               F.count_if(~y & ~flag).alias("tn"), F.count_if(y & ~flag).alias("fn"))
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    c = c.withColumn("accuracy", _ratio(tp + tn, tp + fp + tn + fn))
    c = c.withColumn("precision", _ratio(tp, tp + fp)).withColumn("recall", _ratio(tp, tp + fn))
    return c.withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def class_report(df: DataFrame, label: str, flag: Column) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted averages."""
    c = confusion(df, label, flag)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    rows = []
    for name, t_p, f_p, f_n in (("0", tn, fn, fp), ("1", tp, fp, fn)):
        p, r = _ratio(t_p, t_p + f_p), _ratio(t_p, t_p + f_n)
        rows.append(F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                             _f1(p, r).alias("f1"), (t_p + f_n).alias("support")))
    per = c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    total = F.sum("support").over(Window.partitionBy())
    macro = per.agg(F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                    F.sum("support").alias("support"))
    weighted = (per.withColumn("_w", _ratio(F.col("support"), total))
                .agg(F.lit("weighted avg").alias("class"),
                     F.coalesce(F.sum(F.col("precision") * F.col("_w")), F.lit(0.0)).alias("precision"),
                     F.coalesce(F.sum(F.col("recall") * F.col("_w")), F.lit(0.0)).alias("recall"),
                     F.coalesce(F.sum(F.col("f1") * F.col("_w")), F.lit(0.0)).alias("f1"),
                     F.sum("support").alias("support")))
    return per.unionByName(macro).unionByName(weighted).withColumn("support", F.col("support").cast("long"))


def roc_auc(df: DataFrame, label: str, p: str) -> DataFrame:
    """positives, negatives and the area under the ROC curve (ties count one half).

    Rows are counted per distinct score; a global running count of negatives
    below each score (range-partitioned, see ``global_prefix_sums``) gives the
    Mann-Whitney statistic.
    """
    by_score = df.groupBy(F.col(p).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    cum = global_prefix_sums(by_score, [F.asc("_s")], ["_neg"], inclusive=False)
    wins = F.col("_pos") * (F.col("_neg_before") + 0.5 * F.col("_neg"))
    agg = cum.agg(F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
                  F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"),
                  F.sum(wins).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return agg.select("positives", "negatives", auc.alias("roc_auc"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weight per class present: n / (2 * n_class)."""
    g = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    n = F.sum("row_count").over(Window.partitionBy())
    return g.withColumn("weight", n / (2 * F.col("row_count")))


def error_by(scored: DataFrame, group: str) -> DataFrame:
    """Mean, exact median and largest ``absolute_error`` and row count per value of ``group`` (nulls are one value).

    Everything comes from the number of rows per error, so a group with most of
    the rows is spread over many tasks.  Rows without an error are left out.
    """
    counts = scored.where("absolute_error IS NOT NULL").groupBy(group, F.col("absolute_error").alias("value")).agg(F.count("*").alias("n"))
    return quantiles_of_counts(counts, [group], [0.5]).select(
        group, F.col("mean").alias("mean_error"), F.col("quantiles")[0].alias("median_error"), F.col("max").alias("max_error"), "rows")
