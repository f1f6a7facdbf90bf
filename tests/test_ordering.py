"""Distributed running sums and exact quantiles equal their single-machine definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retentio.functions.ordering import exact_quantiles, prefix_sums
from retentio.functions.stats import chi2_sf


def test_prefix_sums_match_pandas_and_survive_repartitioning(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "k": np.arange(500), "v": rng.integers(0, 10, 500)})
    df = spark.createDataFrame(pdf)
    for parts in (1, 7):
        got = prefix_sums(df.repartition(parts), [F.col("k").asc()], ["v"], ["g"], row_number="rn",
                          with_totals=True).toPandas().sort_values("k")
        want = pdf.sort_values(["g", "k"]).assign(cum=lambda d: d.groupby("g")["v"].cumsum(),
                                                  rn=lambda d: d.groupby("g").cumcount() + 1).sort_values("k")
        assert got["cum_v"].tolist() == want["cum"].tolist()
        assert got["rn"].tolist() == want["rn"].tolist()
        assert (got["tot_v"] == got["g"].map(pdf.groupby("g")["v"].sum())).all()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]))
def test_exact_quantile_matches_numpy_linear(spark, values, p):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = exact_quantiles(df, "x", {"q": p}).collect()[0]["q"]
    assert abs(got - float(np.percentile(values, p * 100))) < 1e-9


def test_chi2_upper_tail_known_values(spark):
    df = spark.createDataFrame([(3.841458820694124, 1), (5.991464547107979, 2), (7.814727903251178, 3),
                                (0.0, 2)], "x double, k int")
    got = [r[0] for r in df.select(chi2_sf(F.col("x"), F.col("k"))).collect()]
    assert abs(got[0] - 0.05) < 1e-6 and abs(got[1] - 0.05) < 1e-9 and abs(got[2] - 0.05) < 1e-6
    assert got[3] == 1.0
