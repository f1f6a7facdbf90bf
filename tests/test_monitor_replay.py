"""Alert rules of the batch replay on planted metrics, and equal-recall thresholds against NumPy."""

from __future__ import annotations

import numpy as np

from retentio.operators.fairness import equal_opportunity_thresholds
from retentio.plans.monitor_jobs import raise_alerts


def test_each_alert_rule_fires_alone(spark):
    batches = {
        # auc, recall, flag_rate, psi, drift_share, attribute, recall_gap, p_value -> expected (level, rule)
        "2013B": (0.80, 0.60, 0.25, None, None, "gender", 0.01, 0.9, set()),
        "2013J": (0.69, 0.60, 0.25, 0.01, 0.1, "gender", 0.01, 0.9, {("high", "auc_below_floor")}),
        "2014B": (0.80, 0.54, 0.36, 0.25, 0.3, "gender", 0.06, 0.9,
                  {("high", "score_psi"), ("medium", "recall_drop"), ("medium", "flag_rate_out_of_band"),
                   ("medium", "input_drift"), ("low", "recall_gap")}),
        "2014J": (0.80, 0.56, 0.15, 0.10, 0.2, "imd_band", 0.06, 0.04,
                  {("low", "score_psi"), ("high", "imd_heterogeneity"), ("high", "significant_recall_gap")}),
        "2015B": (None, 0.60, 0.25, None, None, "gender", None, None, set()),
    }
    perf = spark.createDataFrame([(b, *v[:3]) for b, v in batches.items()],
                                 "code_presentation string, auc double, recall double, flag_rate double")
    drift = spark.createDataFrame([(b, *v[3:5]) for b, v in batches.items()],
                                  "code_presentation string, psi double, drift_share double")
    fair = spark.createDataFrame([(b, *v[5:8]) for b, v in batches.items()],
                                 "code_presentation string, attribute string, recall_gap double, p_value double")
    found = {tuple(r) for r in raise_alerts(perf, fair, drift, "2013B").collect()}
    assert found == {(b, *alert) for b, v in batches.items() for alert in v[8]}


def test_equal_recall_thresholds_match_numpy_on_distinct_scores(spark):
    rng = np.random.default_rng(3)
    score, label = rng.random(3000), rng.random(3000) < 0.4
    group = np.where(rng.random(3000) < 0.7, "M", "F")
    rows = spark.createDataFrame([(float(s), int(y), str(g)) for s, y, g in zip(score, label, group)],
                                 "s double, y int, gender string")
    best = None
    for i in range(200, 801):
        cut = {g: np.quantile(score[label & (group == g)], (1000 - i) / 1000) for g in ("M", "F")}
        flagged = score >= np.where(group == "M", cut["M"], cut["F"])
        gap = abs(flagged.mean() - 0.25)
        if best is None or gap < best[0]:
            best = gap, i, {g: (cut[g], flagged[label & (group == g)].mean()) for g in cut}
    found = {r[0]: r[1:] for r in map(tuple, equal_opportunity_thresholds(rows, "s", "y", "gender").collect())}
    for g, (threshold, recall) in best[2].items():
        assert found[g][0] == best[1] / 1000
        assert np.allclose(found[g][1:], (threshold, recall), atol=1e-9)
