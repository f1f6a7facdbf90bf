"""Recall-parity training on made-up learners whose groups a plain model reaches unequally."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from retentio.operators.evaluation import flag_at_capacity
from retentio.operators.parity import recall_parity_model


def learners(spark, telling: bool):
    """Positives of group F show a weaker signal; ``telling`` adds a feature that mostly differs between the groups."""
    rng = np.random.default_rng(8)
    n = 6000
    g, y = rng.random(n) < 0.35, rng.random(n) < 0.4
    signal = rng.normal(size=n) + y * np.where(g, 0.7, 1.8)
    other = rng.normal(size=n) + (2.0 * g if telling else 0)
    rows = [(i, "F" if a else "M", int(b), Vectors.dense([s, o])) for i, (a, b, s, o) in enumerate(zip(g, y, signal, other))]
    return spark.createDataFrame(rows, ["id", "gender", "y", "features"])


def test_the_gap_falls_below_its_limit(spark):
    data = learners(spark, True)
    model = recall_parity_model(data, "y", "gender", ("M", "F"), 0.25)
    assert model.rounds[0].gap > 0.1 and model.rounds[model.chosen].gap <= 0.01
    assert model.rounds[model.chosen].price["F"] > model.rounds[model.chosen].price["M"]
    flagged = flag_at_capacity(data.withColumn("s", model.score()), "s", [], 0.25)
    recall = {r["gender"]: r["r"] for r in flagged.where("y = 1").groupBy("gender").agg(
        F.avg(F.col("flag").cast("int")).alias("r")).collect()}
    assert abs(recall["M"] - recall["F"]) <= 0.012
    assert min(recall.values()) > 0.3                   # the flags still find positives: 0.25 would be chance


def test_first_round_is_the_plain_logistic_model(spark):
    from pyspark.ml.classification import LogisticRegression
    data = learners(spark, True)
    model = recall_parity_model(data, "y", "gender", ("M", "F"), 0.25, rounds=1)
    plain = LogisticRegression(labelCol="y", regParam=1e-3, standardization=False, tol=1e-10).fit(data)
    assert np.allclose(model.coefficients, [*plain.coefficients, plain.intercept], atol=1e-4)


def test_groups_that_no_feature_tells_apart_keep_the_best_round(spark):
    model = recall_parity_model(learners(spark, False), "y", "gender", ("M", "F"), 0.25, rounds=4)
    assert len(model.rounds) == 4 and model.rounds[model.chosen].gap == min(r.gap for r in model.rounds) > 0.01


def test_tables_without_rows_or_positives_are_refused(spark):
    data = learners(spark, True)
    for rows in (data.where("id < 0"), data.where("y = 0")):
        with pytest.raises(ValueError):
            recall_parity_model(rows, "y", "gender", ("M", "F"), 0.25)
