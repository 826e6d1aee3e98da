"""Profiling jobs against pandas and the stated error bounds of the sketches."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from binwise.operators import profiling as pr
from binwise.plans import profiling


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 2, 10]], "v double")
    rows = {r["bucket"]: r for r in pr.histogram(df, "v").collect()}
    assert len(rows) == 50 and rows[50]["count"] == 1 and rows[1]["count"] == 1
    assert sum(r["count"] for r in rows.values()) == 5
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert {r["bucket"]: r["count"] for r in pr.histogram(same, "v").collect()}[1] == 2


def test_describe_matches_pandas(spark, sf001):
    tel = spark.read.parquet(f"{sf001}/telemetry.parquet")
    got = {r["column_name"]: r for r in pr.describe(tel).collect()}
    pdf = tel.select(*pr.READING_NUMERIC).toPandas()
    for c in pr.READING_NUMERIC:
        s = pdf[c].dropna()
        assert got[c]["count"] == len(s)
        assert got[c]["mean"] == pytest.approx(s.mean())
        assert got[c]["std"] == pytest.approx(s.std(ddof=1))
        assert got[c]["p25"] == pytest.approx(s.quantile(0.25))
        assert got[c]["p75"] == pytest.approx(s.quantile(0.75))


def test_approximate_quantiles_and_distinct_counts(spark, sf001):
    q = profiling.fill_quantiles_approx(spark, sf001).toPandas().set_index("bin_id")
    tel = spark.read.parquet(f"{sf001}/telemetry.parquet").dropDuplicates(["reading_id"]).toPandas()
    for b, g in tel.groupby("bin_id"):
        v = g["sensor_fill_level_pct"].sort_values().to_numpy()
        n = len(v)
        for name, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            x = q.loc[b, name]
            lo, hi = (v < x).sum() + 1, (v <= x).sum()
            slack = max(1, 0.01 * n)
            assert x in v and lo - slack <= qq * n <= hi + slack, (b, name)
    d = profiling.distinct_bins_approx(spark, sf001).toPandas().set_index("reading_date")
    raw = spark.read.parquet(f"{sf001}/telemetry.parquet").toPandas()
    raw["reading_date"] = pd.to_datetime(raw["timestamp"], utc=True).dt.date
    exact = raw.groupby("reading_date")["bin_id"].nunique()
    for day, n in exact.items():
        assert abs(d.loc[day, "reporting_bins"] - n) <= max(1, 0.02 * n)


def test_exact_quantiles_equal_numpy(spark):
    import random

    import numpy as np

    from binwise.operators.ranking import exact_quantiles

    rng = random.Random(4)
    rows = [(rng.choice([None, 1.5, 2.0, 7.25]), rng.gauss(0, 9), None) for _ in range(500)]
    got = {r.column_name: r.quantiles for r in exact_quantiles(
        spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"], (0.0, 0.25, 0.5, 0.9, 1.0)).collect()}
    assert set(got) == {"a", "b"}
    for k, name in enumerate("ab"):
        assert np.allclose(got[name], np.quantile([r[k] for r in rows if r[k] is not None], (0.0, 0.25, 0.5, 0.9, 1.0)))


def test_quantiles_of_many_columns_are_counted_a_few_at_a_time(spark, monkeypatch):
    from binwise.operators import ranking

    names = [f"c{i}" for i in range(2 * ranking.COLUMNS_PER_SCAN + 1)]
    rows = spark.range(1, 4).select(*[(F.col("id") * i).cast("double").alias(c) for i, c in enumerate(names)])
    seen = []

    def noted(counts, keys, shares):
        seen.append(counts._jdf.queryExecution().optimizedPlan().toString().count("Generate explode"))
        return quantiles(counts, keys, shares)

    quantiles = ranking.quantiles_of_counts
    monkeypatch.setattr(ranking, "quantiles_of_counts", noted)
    got = {r.column_name: r.quantiles for r in ranking.exact_quantiles(rows, names, (0.5,)).collect()}
    assert got == {c: [2.0 * i] for i, c in enumerate(names)}
    assert seen == [3]


def test_profile_keeps_nothing_but_the_key_for_each_key(spark, capsys):
    rows = spark.createDataFrame([(1, None), (1, "a"), (2, "b"), (None, None)], "id long, word string")
    profile = pr.table_profile("words", rows)
    assert sorted(map(tuple, profile.collect())) == [("words", "id", 1, 4, 2), ("words", "word", 2, 4, 2)]
    profile.explain()
    assert "(distinct" not in capsys.readouterr().out
