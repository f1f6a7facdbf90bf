"""Release-side jobs on a fitted model: the retraining decision and the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import CAPACITY, GAP_LIMIT, GATE_MIN_POSITIVES, P_VALUE_LIMIT, PROTECTED_ATTRIBUTES
from retentio.operators import contributions as ct
from retentio.operators import evaluation as ev
from retentio.operators import explain as ex
from retentio.operators import fairness as fa
from retentio.operators import models as md
from retentio.operators import segments as sg
from retentio.plans.model_jobs import CHAMPION, LABEL, NUMERIC, TRAIN_FOLDS, _fit_champion, model_table
from retentio.plans.pipeline_jobs import materialise
from retentio.plans.scored import KEYS
from retentio.session import scratch_dir


def _attrs(df: DataFrame) -> DataFrame:
    return df.withColumn("imd_band", F.coalesce("imd_band", F.lit("Missing")))


def retrain_decision_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit a challenger with the champion's parameters, refit its capacity threshold on out-of-fold
    scores and its gender thresholds for equal opportunity, score champion and challenger on the
    test fold, gate the challenger on fairness, and decide: register, review or reject."""
    data = model_table(spark, data_dir, out_dir)
    family, params = CHAMPION
    train = data.where(F.col("fold").isin(*TRAIN_FOLDS))
    test = _attrs(data.where(F.col("fold") == 0))
    from concurrent.futures import ThreadPoolExecutor

    def evaluate(role_seed):
        role, seed = role_seed
        model = md.fit(train, family, params, LABEL, NUMERIC, seed)
        oof = md.out_of_fold(train, family, params, LABEL, NUMERIC, [*KEYS, "gender"], "fold", TRAIN_FOLDS, seed)
        thr = oof.select(ev.threshold_value(oof, "oof_score", CAPACITY).alias("t")).first()["t"]
        scored = md.positive_score(model.transform(test)).select(*KEYS, LABEL, "score", *PROTECTED_ATTRIBUTES)
        a = ev.auc(scored.withColumn("_g", F.lit(1)), "score", LABEL, ["_g"]).first()["auc"]
        rec = scored.agg(ev.ratio(F.count_if((F.col(LABEL) == 1) & (F.col("score") >= thr)),
                                  F.count_if(F.col(LABEL) == 1), 0.0)).first()[0]
        return (role, a, rec, thr), oof, scored

    # Champion and challenger are fitted side by side; both see the same folds and hold-out.
    with ThreadPoolExecutor(max_workers=2) as pool:
        (champ_row, _, _), (chall_row, oof, scored) = list(pool.map(evaluate, (("champion", 42),
                                                                               ("challenger", 7))))
    rows = [champ_row, chall_row]
    thr = chall_row[3]
    eo = fa.equal_opportunity_thresholds(oof, "oof_score", LABEL, "gender", ("M", "F"), CAPACITY)
    thresholds = {r["gender"]: r["threshold"] for r in eo.collect()}
    flagged = fa.apply_group_thresholds(scored, "score", "gender", thresholds, thr)
    groups = fa.group_table(flagged, LABEL, "flagged", PROTECTED_ATTRIBUTES, GATE_MIN_POSITIVES)
    gate = fa.release_gate(fa.attribute_summary(groups), fa.heterogeneity(groups), GAP_LIMIT, P_VALUE_LIMIT)
    gate_pass = gate.where(F.col("attribute") == "overall").first()["passed"]
    champ, chall = ({"auc": r[1], "recall": r[2]} for r in rows)
    decision = md.decide(champ, chall, bool(gate_pass))
    verdict = "reject" if not decision["register_as_challenger"] else \
        ("review" if decision["eligible_for_release_review"] else "register")
    return spark.createDataFrame(
        [(rows[0][1], rows[1][1], rows[0][2], rows[1][2], rows[0][3], rows[1][3], bool(gate_pass), verdict,
          decision["reasons"])],
        "champion_auc double, challenger_auc double, champion_recall double, challenger_recall double, "
        "champion_threshold double, challenger_threshold double, fairness_gate_passed boolean, decision string, "
        "reasons array<string>")


def dashboard_data_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the test fold with the default model and write every dashboard table: ROC/PR points,
    calibration, capacity curve, risk bands, cohort breakdowns, score histograms, effect curves
    and segment profiles.  Returns one row per written table."""
    out = out_dir or scratch_dir(spark, "dashboard")
    data = model_table(spark, data_dir, out)
    model = _fit_champion(data)
    test = data.where(F.col("fold") == 0)
    transformed = model.transform(test)
    scored = materialise(_attrs(md.positive_score(transformed).select(*data.columns, "score")), f"{out}/scored")
    flagged = ev.flag_at_capacity(scored, "score", [], CAPACITY)
    contribs = ct.fold_contributions(ct.ensemble_contributions(transformed, model.stages[-1], KEYS), KEYS,
                                     {n: ct.parent_feature(n) for n in ct.feature_names(transformed)})
    values = scored.select(*KEYS, F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                               F.col(f).cast("double").alias("x"))
                                                      for f in NUMERIC])).alias("e")).select(*KEYS, "e.*")
    effects = contribs.join(values, [*KEYS, "feature"]).select("feature", "x", F.col("contribution").alias("v"))
    weekly = data.select("code_module", "fold", *[F.col(f"clicks_wk{i}").alias(f"wk{i}") for i in range(1, 5)])
    z = sg.standardise(scored.select(*KEYS, "score", LABEL, *[F.col(f"clicks_wk{i}").alias(f"wk{i}")
                                                              for i in range(1, 5)]),
                       sg.module_statistics(weekly, F.col("fold") != 0), [*KEYS, "score", LABEL])
    segs = sg.nearest_centroid(z, sg.FIXED_CENTROIDS).where(F.col("segment").isNotNull())
    profile = segs.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("outcome_rate"),
                                          F.avg("score").alias("mean_risk"))
    tables = {
        "roc_pr_curve": ev.curve_points(scored, "score", LABEL),
        "calibration": ev.calibration_bins(scored, "score", LABEL, 10),
        "capacity_curve": ev.capacity_curve(scored, "score", LABEL, KEYS),
        "risk_bands": ev.risk_bands(scored, "score", LABEL, ev.threshold_value(scored, "score", CAPACITY)),
        "cohort_breakdown": ev.cohort_breakdown(flagged, "score", LABEL, "flag",
                                                ("gender", "age_band", "disability", "imd_band", "code_module"),
                                                F.col("label_withdrew_after_30")),
        "score_histograms": fa.score_histograms(scored, "score", LABEL, PROTECTED_ATTRIBUTES, 1000),
        "effect_curves": ex.effect_curves(effects, 8, 10, {"submit_rate_by_30": (-0.001, 0.001, 0.999, 1.0)}),
        "segment_profiles": profile,
    }
    index = []
    for name, df in tables.items():
        written = materialise(df, f"{out}/dashboard/{name}")
        index.append((name, written.count(), f"{out}/dashboard/{name}"))
    return spark.createDataFrame(index, "table_name string, rows bigint, path string")
