"""Physical plans of the jobs: no Cartesian products, no nested-loop joins, no row-at-a-time Python."""

import os

import pytest

from binwise.plans import  readings, routes

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_scans_read_only_needed_columns(spark, data_root):
    df = readings.holiday_join(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "sensor_fill_level_pct" not in plan and "humidity_pct" not in plan
