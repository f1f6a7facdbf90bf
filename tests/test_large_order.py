"""Ordered statistics equal NumPy's on many distinct values, however Spark plans the shuffles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.functions.ordering import exact_quantiles, prefix_sums
from retentio.operators import evaluation as ev

ROWS = 300_000


@pytest.fixture(params=[("8", "true", "true"), ("200", "false", "false")], ids=["defaults", "no reuse"])
def planned(spark, request):
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.exchange.reuse")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, request.param):
        spark.conf.set(name, value)
    yield spark
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_ranks_quantiles_and_auc(planned):
    score = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    df = planned.range(ROWS).withColumn("score", score) \
        .withColumn("y", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(100)) < 20 + 40 * F.col("score")).cast("int"))
    frame = df.toPandas()
    values, y = frame["score"].to_numpy(), frame["y"].to_numpy()
    rank = np.empty(ROWS, int)
    rank[np.argsort(values, kind="stable")] = np.arange(1, ROWS + 1)
    got = prefix_sums(df, [F.col("score").asc(), F.col("id").asc()], ["y"], row_number="pos").toPandas().sort_values("id")
    assert (got["pos"].to_numpy() == rank).all()
    q = exact_quantiles(df.withColumn("g", F.lit(1)), "score", {"q": 0.75}, ["g"]).first()["q"]
    assert q == pytest.approx(np.quantile(values, 0.75), abs=1e-12)
    positives = y.sum()
    auc = (rank[y == 1].sum() - positives * (positives + 1) / 2) / (positives * (ROWS - positives))
    got = ev.auc(df.withColumn("g", F.lit(1)), "score", "y", ["g"]).first()["auc"]
    assert got == pytest.approx(auc, abs=1e-9)
