"""Model-layer properties: exact contributions add up, decisions follow the rule, feasibility holds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from retentio.operators import contributions as ct
from retentio.operators import models as md
from retentio.operators import monitoring as mo


@pytest.fixture(scope="module")
def planted(spark):
    """Invented rows with a planted signal in two features and a missing value pattern."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        a, b = float(rng.normal()), float(rng.integers(0, 20))
        y = int(a + 0.1 * b + rng.normal(scale=0.5) > 1.0)
        rows.append((i, "AAA" if i % 3 else "BBB", a, None if i % 17 == 0 else b, y))
    return spark.createDataFrame(rows, "id long, code_module string, a double, b double, y int")


def test_tree_contributions_sum_to_log_odds(spark, planted):
    model = md.fit(planted, "boosted_trees", {"numTrees": 15, "maxDepth": 3, "stepSize": 0.2, "l2": 1,
                                              "subsamplingRate": 1.0, "featureShare": 1.0, "minChildWeight": 1},
                   "y", ["a", "b"])
    out = model.transform(planted)
    contribs = ct.ensemble_contributions(out, model.stages[-1], ["id"])
    p = vector_to_array(F.col("probability")).getItem(1)
    check = contribs.join(out.select("id", F.log(p / (1 - p)).alias("lo")), "id").select(
        (F.col("base_value") + F.aggregate(F.map_values("contributions"), F.lit(0.0), lambda x, y: x + y)
         - F.col("lo")).alias("err"))
    assert check.agg(F.max(F.abs("err"))).first()[0] < 1e-9


def test_random_forest_contributions_are_additive_in_probability(spark, planted):
    model = md.fit(planted, "random_forest", {"numTrees": 10, "maxDepth": 4, "minInstancesPerNode": 1,
                                              "featureSubsetStrategy": "all"}, "y", ["a", "b"])
    out = model.transform(planted)
    contribs = ct.ensemble_contributions(out, model.stages[-1], ["id"], log_odds_scale=1.0)
    p = vector_to_array(F.col("probability")).getItem(1)
    # A forest averages its trees' class-1 shares, so contributions add up to the probability.
    check = contribs.join(out.select("id", p.alias("m")), "id").select(
        (F.col("base_value") + F.aggregate(F.map_values("contributions"), F.lit(0.0), lambda x, y: x + y)
         - F.col("m")).alias("err"))
    assert check.agg(F.max(F.abs("err"))).first()[0] < 1e-6


@pytest.mark.parametrize("challenger,gate,expected", [
    ({"auc": 0.762, "recall": 0.45}, True, (True, True)),
    ({"auc": 0.740, "recall": 0.45}, True, (False, False)),
    ({"auc": 0.765, "recall": 0.45}, False, (True, False)),
])
def test_retraining_rule(challenger, gate, expected):
    d = md.decide({"auc": 0.760, "recall": 0.45}, challenger, gate)
    assert (d["register_as_challenger"], d["eligible_for_release_review"]) == expected


def test_gap_alert_severity_depends_on_p_value(spark):
    # Invented batch metrics for the rule.
    df = spark.createDataFrame([("a", 0.08, 0.3), ("b", 0.08, 0.01)], "batch string, gap double, p double")
    rules = [("high", "significant_gap", (F.col("gap") > 0.05) & (F.col("p") < 0.05)),
             ("low", "gap", (F.col("gap") > 0.05) & (F.col("p") >= 0.05))]
    got = {r.batch: r.level for r in mo.alerts(df, rules, ["batch"]).collect()}
    assert got == {"a": "low", "b": "high"}


def test_counterfactual_feasibility_rules(spark):
    from retentio.plans.explain_jobs import feasible
    base = {"clicks_wk1": 5.0, "clicks_wk2": 5.0, "clicks_wk3": 0.0, "clicks_wk4": 0.0, "active_days_0_29": 4.0,
            "first_active_day": 2.0, "clicks_0_29": 10.0, "distinct_sites_0_29": 2.0}
    ok = {**base, "clicks_wk3": 10.0, "clicks_0_29": 20.0, "active_days_0_29": 8.0}
    too_many_days = {**ok, "active_days_0_29": 20.0}
    no_sites = {**ok, "distinct_sites_0_29": 0.0}
    rows = [tuple(base[k] for k in base) + tuple(c[k] for k in base) for c in (ok, too_many_days, no_sites)]
    schema = ", ".join([f"{k} double" for k in base] + [f"cf_{k} double" for k in base])
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(feasible()).collect()]
    assert got == [True, False, False]


def test_kmeans_segments_laws(spark, tmp_path):
    from retentio.operators import segments as sg
    from retentio.plans import segment_jobs as sj

    from .conftest import sf_dir
    out = str(tmp_path / "seg")
    seg = sj.kmeans_segments(spark, sf_dir("sf0.01"), out)
    cents = {r.segment: (r.c1, r.c2, r.c3, r.c4) for r in spark.read.parquet(f"{out}/centroids").collect()}
    assert sorted(cents) == sorted(sg.SEGMENT_NAMES)
    z = sj.engagement_zscores(spark, sf_dir("sf0.01"))
    rows = seg.join(z, ["code_module", "code_presentation", "id_student"]).toPandas()
    assert set(rows["segment"]) == set(sg.SEGMENT_NAMES)
    for name, g in rows.groupby("segment"):
        mean = g[["z1", "z2", "z3", "z4"]].to_numpy().mean(axis=0)
        assert np.abs(mean - np.array(cents[name])).max() < 1e-4
    pts = rows[["z1", "z2", "z3", "z4"]].to_numpy()
    names = list(cents)
    d = np.stack([np.sqrt(((pts - np.array(cents[n])) ** 2).sum(axis=1)) for n in names], axis=1)
    own = np.array([names.index(s) for s in rows["segment"]])
    assert (d[np.arange(len(rows)), own] <= d.min(axis=1) + 1e-12).all()


def test_recall_parity_thresholds_match_brute_force(spark):
    from retentio.plans.mitigation_jobs import recall_parity_thresholds
    rng = np.random.default_rng(4)
    rows = [(g, float(round(rng.random(), 2)), int(rng.random() < 0.4)) for g in ("M", "F") for _ in range(150)]
    df = spark.createDataFrame(rows, "gender string, s double, y int")
    grid = [0.1, 0.5, 0.9]
    got = {(r.t, r.gender): r for r in recall_parity_thresholds(df, "s", "y", "gender", grid).collect()}
    pdf = df.toPandas()
    for t in grid:
        tp_all = fp_all = 0
        for g, part in pdf.groupby("gender"):
            cands = [v for v in sorted(part.s.unique(), reverse=True)
                     if (part[(part.s >= v)].y.sum() / part.y.sum()) >= t - 1e-12]
            thr = max(cands)
            assert got[(t, g)].threshold == thr
            tp_all += part[(part.s >= thr)].y.sum()
            fp_all += ((part.s >= thr) & (part.y == 0)).sum()
        ba = (tp_all / pdf.y.sum() + 1 - fp_all / (pdf.y == 0).sum()) / 2
        assert abs(got[(t, "M")].balanced_accuracy - ba) < 1e-12
