"""Edge cases of operators: moved nulls, empty sides, empty bins, first batches and impossible changes."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from retentio.operators import audit, monitoring
from retentio.operators import evaluation as ev
from retentio.plans import explain_jobs, pipeline_jobs
from retentio.streaming.batch_replay import running_fairness

from .conftest import sf_dir


def test_fingerprint_sees_a_value_in_another_column(spark):
    a = spark.createDataFrame([("x", None)], "a string, b string")
    b = spark.createDataFrame([(None, "x")], "a string, b string")
    assert a.agg(audit.fingerprint(a)).first()[0] != b.agg(audit.fingerprint(b)).first()[0]


def test_distance_to_nothing_is_null(spark):
    rows = [("f", 1.0, "ref"), ("f", 2.0, "ref"), ("g", 1.0, "ref"), ("g", 3.0, "ref"), ("g", 3.0, "cur")]
    got = monitoring.wasserstein(spark.createDataFrame(rows, "f string, v double, s string"), "f", "v", "s").collect()
    assert {r["f"]: r["distance"] for r in got} == {"f": None, "g": pytest.approx(1.0)}


def test_bins_are_numbered_without_gaps(spark):
    rows = [(float(x), x % 2) for x in [0] * 5 + [1] + [10] * 10]
    got = ev.calibration_bins(spark.createDataFrame(rows, "s double, y int"), "s", "y").orderBy("bin").collect()
    assert [r["bin"] for r in got] == list(range(1, len(got) + 1)) and sum(r["n"] for r in got) == len(rows)


def test_running_recall_before_and_without_positives(spark, tmp_path):
    counts = [(0, "M", 0, 0), (0, "F", 4, 1), (1, "M", 2, 1)]
    spark.createDataFrame(counts, "batch_id int, gender string, positives long, hits long") \
        .write.partitionBy("batch_id").parquet(f"{tmp_path}/counts")
    got = {r["batch_id"]: (r["recall_m"], r["recall_f"]) for r in running_fairness(spark, str(tmp_path)).collect()}
    assert got == {0: (None, 0.25), 1: (0.5, 0.25)}


@pytest.mark.parametrize("change, possible", [
    ({}, True),
    ({"clicks_wk3": 12, "active_days_0_29": 5}, True),
    ({"active_days_0_29": 5}, False),                          # a day without added clicks
    ({"clicks_wk3": 11, "active_days_0_29": 5}, False),        # two days from one click
    ({"clicks_wk4": 3, "active_days_0_29": 2}, False),         # three busy weeks need three days
    ({"distinct_sites_0_29": 0}, False),
    ({"distinct_sites_0_29": 99}, False),
    ({"clicks_wk1": 4}, False),                                # before the first active day
])
def test_feasible_changes(spark, change, possible):
    learner = {"clicks_wk1": 0, "clicks_wk2": 5, "clicks_wk3": 10, "clicks_wk4": 0, "active_days_0_29": 3,
               "distinct_sites_0_29": 4, "first_active_day": 8}
    changed = learner | change
    changed["clicks_0_29"] = sum(changed[f"clicks_wk{k}"] for k in range(1, 5))
    row = spark.range(1).select(*[F.lit(float(v)).alias(k) for k, v in learner.items()],
                                *[F.lit(float(v)).alias(f"cf_{k}") for k, v in changed.items()])
    assert row.select(explain_jobs.feasible()).first()[0] is possible


def test_promotion_validates_what_it_reads_back(spark, tmp_path):
    secret = "made-up-secret-for-tests"
    summary = pipeline_jobs.validate_and_promote(spark, sf_dir("sf0.01"), str(tmp_path / "a"), secret).collect()
    staged = pipeline_jobs.promote_staged_tables(spark, sf_dir("sf0.01"), str(tmp_path / "b"), secret).collect()
    assert all(r["success"] for r in summary) == all(r["version"] is not None for r in staged)
