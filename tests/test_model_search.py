"""Model fits in a session that observes queries, and the search over class weights."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from retentio.operators import models as md


@pytest.mark.parametrize("family,params", [
    ("logistic_regression", {"regParam": 0.01}),
    ("random_forest", {"numTrees": 3, "maxDepth": 3, "minInstancesPerNode": 1, "featureSubsetStrategy": "sqrt"})])
def test_models_score_after_the_session_observed_a_query(spark, family, params):
    seen = Observation("rows")
    assert spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).count() == 5 and seen.get["n"] == 5
    rows = spark.range(200).selectExpr("cast(id % 2 as int) as y", "double(id % 2 + id % 7) as x", "'AAA' as code_module")
    scored = md.positive_score(md.fit(rows, family, params, "y", ["x"]).transform(rows))
    means = {r[0]: r[1] for r in scored.groupBy("y").agg(F.avg("score")).collect()}
    assert means[1] > means[0]


@pytest.mark.parametrize("penalty", [1e-5, 0.05])
def test_logistic_scores_of_a_search_equal_the_fitted_model(spark, penalty):
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.normal(size=(300, 2)), np.zeros(300)])
    y = (x[:, 0] + rng.normal(size=300) > 0.3).astype(float)
    w = rng.choice([1.0, 3.0], 300)
    rows = spark.createDataFrame([(i, Vectors.dense(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x, y, w))],
                                 ["id", "features", "y", "w"])
    model = md.trained(md.classifier("logistic_regression", {"regParam": penalty}, "y", weight="w").setTol(1e-12), rows)
    expected = [r["score"] for r in md.positive_score(model.transform(rows)).orderBy("id").collect()]
    assert np.allclose(md.logistic_scores(x, y, w, penalty), expected, atol=1e-5)


def test_forests_of_a_search_share_one_job_above_the_size_of_a_small_table(spark, monkeypatch):
    monkeypatch.setattr(md, "ROWS_A_TASK", 10)
    monkeypatch.setattr(md, "trained", None)             # a model fitted by itself would call it
    rows = spark.range(1, 121, 1, 2).selectExpr("cast(id % 2 as int) as y", "double(id % 2 + id % 7) as x", "'AAA' as code_module",
                                                "cast(id % 3 as int) as fold")
    forest = {"maxDepth": 3, "minInstancesPerNode": 2, "featureSubsetStrategy": "all"}
    found = md.grouped_search(rows, "random_forest", [forest | {"numTrees": n} for n in (2, 5)], "y", ["x"], folds=(0, 1, 2))
    assert sorted(r["draw"] for r in found.where("ap_mean > 0.6 and auc_mean > 0.5").collect()) == [0, 1]


def test_logistic_models_of_a_large_table_are_fitted_together(spark, monkeypatch):
    rows = spark.range(0, 600, 1, 3).selectExpr(
        "cast(id * 7919 % 11 < 3 + id % 5 as int) as y", "double(id % 5) as x", "if(id % 6 = 0, null, double(id * 31 % 17)) as z",
        "if(id % 2 = 0, 'AAA', 'BBB') as code_module", "cast(id div 5 % 3 as int) as fold")
    draws = [{"C": 1.0, "regParam": 0.01, "class_weight": "none"}, {"C": 1.0, "regParam": 0.001, "class_weight": "balanced"}]

    def found():
        result = md.grouped_search(rows, "logistic_regression", draws, "y", ["x", "z"], folds=(0, 1, 2)).orderBy("draw")
        return [tuple(r)[3:] for r in result.collect()]

    small = found()
    monkeypatch.setattr(md, "ROWS_A_TASK", 10)
    monkeypatch.setattr(md, "trained", None)             # a model fitted by itself would call it
    assert len(small) == 2 and np.allclose(small, found(), atol=1e-9)
