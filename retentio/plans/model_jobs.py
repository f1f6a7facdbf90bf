"""Model jobs on the at-risk population: grouped folds, family searches, selection, out-of-fold
scores, baselines, persistence, sensitivity and label choice.

The model table (population rows, features, labels, audit attributes, fold) is
written once per job and read back, so the many fits of a search read a compact
materialised table instead of recomputing the integration plan.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import ASSESSMENT_FEATURES, CAPACITY, FEATURES, LABELS, REGISTRATION_FEATURES
from retentio.operators import evaluation as ev
from retentio.operators import models as md
from retentio.operators import splits as sp
from retentio.plans.pipeline_jobs import integrated, materialise
from retentio.plans.scored import KEYS
from retentio.session import scratch_dir

LABEL = "label_non_completion"
NUMERIC = list(FEATURES)
ATTRIBUTES = ("gender", "disability", "imd_band", "age_band", "region", "highest_education")
TRAIN_FOLDS = (1, 2, 3, 4)
# Parameters of the default boosted-trees model used where no search result is given.
CHAMPION = ("boosted_trees", {"numTrees": 200, "maxDepth": 4, "stepSize": 0.05, "subsamplingRate": 0.85,
                              "featureShare": 0.6, "minChildWeight": 10, "l2": 1})


def model_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, label: str = LABEL,
                seed: int = 42) -> DataFrame:
    """Population rows with features, both labels, audit attributes and a person-grouped fold."""
    pop = integrated(spark, data_dir, check=False).where(F.col("in_population") == 1)
    folds = sp.grouped_folds(pop.select(*KEYS, F.col(label).alias("_y")), "_y", 5, seed)
    rows = pop.join(folds, KEYS, "inner").select(*KEYS, *NUMERIC, *LABELS, *ATTRIBUTES, "fold", "split")
    return materialise(rows, f"{out_dir or scratch_dir(spark, 'model_table')}/model_table")


def _search(spark: SparkSession, data_dir: str, family: str, out_dir: str | None = None,
            seed: int = 42) -> DataFrame:
    data = model_table(spark, data_dir, out_dir)
    train = data.where(F.col("fold").isin(*TRAIN_FOLDS))
    draws = md.sample_params(family, md.DRAWS[family], seed, train.count())
    result = md.grouped_search(train, family, draws, LABEL, NUMERIC, "fold", TRAIN_FOLDS, seed)
    return materialise(result, f"{out_dir or scratch_dir(spark, 'search')}/{family}")


def logistic_regression_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twelve logistic regressions over C (log-uniform in 1e-3..10) and class weight, on grouped folds."""
    return _search(spark, data_dir, "logistic_regression", out_dir)


def random_forest_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twelve random forests over trees, depth, leaf size, feature share and class weight, on grouped folds."""
    return _search(spark, data_dir, "random_forest", out_dir)


def boosted_trees_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twenty gradient-boosted tree models over trees, depth, rate and sampling, on grouped folds."""
    return _search(spark, data_dir, "boosted_trees", out_dir)


def _metrics(scored: DataFrame, label: str, threshold, by=()) -> DataFrame:
    """AUC, AP and metrics at the threshold (a literal or a Column) for a scored table."""
    flagged = scored.withColumn("flag", F.col("score") >= threshold)
    a = ev.auc(flagged.withColumn("_g", F.lit(1)), "score", label, ["_g", *by]).select("_g", *by, "n", "auc")
    p = ev.average_precision(flagged.withColumn("_g", F.lit(1)), "score", label, ["_g", *by])
    c = ev.classification_metrics(flagged.withColumn("_g", F.lit(1)), "score", label, "flag", ["_g", *by]) \
        .select("_g", *by, "brier", "recall", "precision", "flag_rate")
    return a.join(p, ["_g", *by]).join(c, ["_g", *by]).drop("_g")


def _fit_champion(data: DataFrame, label: str = LABEL, seed: int = 42, params: dict | None = None):
    family, default = CHAMPION
    return md.fit(data.where(F.col("fold").isin(*TRAIN_FOLDS)), family, params or default, label, NUMERIC, seed)


def _score(model, df: DataFrame) -> DataFrame:
    return md.positive_score(model.transform(df)).drop("features", "rawPrediction", "probability", "prediction")


def out_of_fold_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every training row scored by the default model fitted without its fold."""
    data = model_table(spark, data_dir, out_dir)
    family, params = CHAMPION
    oof = md.out_of_fold(data.where(F.col("fold").isin(*TRAIN_FOLDS)), family, params, LABEL, NUMERIC, KEYS,
                         "fold", TRAIN_FOLDS)
    return materialise(oof, f"{out_dir or scratch_dir(spark, 'oof')}/oof")


def train_and_select_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search the three families on grouped folds, keep the best average precision within and
    across families, fit thresholds on out-of-fold scores, evaluate on the test fold and save the
    model with its threshold and feature list to a staging folder."""
    out = out_dir or scratch_dir(spark, "training")
    data = model_table(spark, data_dir, out)
    train = data.where(F.col("fold").isin(*TRAIN_FOLDS))
    n_train = train.count()
    from concurrent.futures import ThreadPoolExecutor

    def search(family: str) -> DataFrame:
        draws = md.sample_params(family, md.DRAWS[family], 42, n_train)
        return md.grouped_search(train, family, draws, LABEL, NUMERIC, "fold", TRAIN_FOLDS)

    # The three searches are independent; running them side by side keeps the cluster busy
    # while each one waits on its many small fitting jobs.
    with ThreadPoolExecutor(max_workers=len(md.FAMILIES)) as pool:
        parts = list(pool.map(search, md.FAMILIES))
    results = parts[0]
    for r in parts[1:]:
        results = results.unionByName(r)
    best = results.orderBy(F.col("ap_mean").desc(), F.col("family"), F.col("draw")).first()
    params = json.loads(best["params"])
    model = md.fit(train, best["family"], params, LABEL, NUMERIC, 42)
    oof = md.out_of_fold(train, best["family"], params, LABEL, NUMERIC, KEYS, "fold", TRAIN_FOLDS)
    threshold = ev.threshold_value(oof, "oof_score", CAPACITY)
    test = _score(model, data.where(F.col("fold") == 0))
    metrics = _metrics(test, LABEL, threshold).withColumn("threshold", threshold).first()
    version = uuid.uuid4().hex[:12]
    path = f"{out}/models/{version}"
    save_model(spark, model, path, {"family": best["family"], "params": params, "threshold": metrics["threshold"],
                                    "features": NUMERIC, "label": LABEL, "stage": "Staging"})
    return results.withColumn("champion", (F.col("family") == best["family"]) & (F.col("draw") == best["draw"])) \
        .withColumn("test_auc", F.when(F.col("champion"), F.lit(metrics["auc"]))) \
        .withColumn("test_ap", F.when(F.col("champion"), F.lit(metrics["ap"]))) \
        .withColumn("threshold", F.when(F.col("champion"), F.lit(metrics["threshold"]))) \
        .withColumn("model_path", F.when(F.col("champion"), F.lit(path)))


def save_model(spark: SparkSession, model, path: str, meta: dict) -> None:
    """Persist the pipeline model and, beside it, its thresholds and feature list."""
    model.write().save(f"{path}/pipeline")
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").coalesce(1) \
        .write.mode("errorifexists").json(f"{path}/meta")


def load_model(spark: SparkSession, path: str):
    from pyspark.ml import PipelineModel
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    return PipelineModel.load(f"{path}/pipeline"), meta


def model_save_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist the default model with threshold and features, reload it and rescore the test fold."""
    out = out_dir or scratch_dir(spark, "model_io")
    data = model_table(spark, data_dir, out)
    model = _fit_champion(data)
    test = data.where(F.col("fold") == 0)
    before = _score(model, test).select(*KEYS, F.col("score").alias("before"))
    threshold = ev.threshold_value(before, "before", CAPACITY)
    thr = before.select(threshold.alias("t")).first()["t"]
    save_model(spark, model, f"{out}/model", {"threshold": thr, "features": NUMERIC, "label": LABEL,
                                               "family": CHAMPION[0], "params": CHAMPION[1]})
    loaded, meta = load_model(spark, f"{out}/model")
    after = _score(loaded, test).select(*KEYS, F.col("score").alias("after"))
    j = before.join(after, KEYS)
    return j.agg(F.count(F.lit(1)).alias("rows"), F.max(F.abs(F.col("before") - F.col("after"))).alias("max_abs_diff"),
                 F.count_if((F.col("before") >= thr) != (F.col("after") >= meta["threshold"])).alias("flag_changes")) \
        .withColumn("identical", F.col("max_abs_diff") == 0).withColumn("threshold", F.lit(meta["threshold"])) \
        .withColumn("n_features", F.lit(len(meta["features"])))


def baseline_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Majority, seeded-random and two feature-subset logistic baselines on the test fold, with the
    threshold of each taken as its own capacity quantile on the test scores."""
    data = model_table(spark, data_dir, out_dir)
    train = data.where(F.col("fold").isin(*TRAIN_FOLDS))
    test = data.where(F.col("fold") == 0)
    base_rate = train.agg(F.avg(LABEL)).scalar()
    parts = [test.select(F.lit("majority").alias("baseline"), LABEL, base_rate.alias("score")),
             test.select(F.lit("random").alias("baseline"), LABEL,
                         ((F.abs(F.xxhash64(F.lit(42), *[F.col(k) for k in KEYS])) % 1000003) / 1000003.0)
                         .alias("score"))]
    subsets = {"registration_only": list(REGISTRATION_FEATURES), "first_assessment_only": ["n_due_by_30",
               "n_submitted_by_30", "submit_rate_by_30"]}
    for name, cols in subsets.items():
        m = md.fit(train, "logistic_regression", {"regParam": 1.0 / max(train.count(), 1)}, LABEL, cols, 42, True)
        parts.append(_score(m, test).select(F.lit(name).alias("baseline"), LABEL, "score"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    # The majority class is "completes", so that baseline flags nobody.
    flagged = ev.flag_at_capacity(scored, "score", ["baseline"], CAPACITY) \
        .withColumn("flag", F.col("flag") & (F.col("baseline") != "majority"))
    a = ev.auc(flagged, "score", LABEL, ["baseline"]).select("baseline", "n", "auc")
    ap = ev.average_precision(flagged, "score", LABEL, ["baseline"])
    c = ev.classification_metrics(flagged, "score", LABEL, "flag", ["baseline"]).select(
        "baseline", "brier", "recall", "precision", "flag_rate")
    return a.join(ap, "baseline").join(c, "baseline")


NOISY = ("clicks_pre_start", "clicks_0_29", "clicks_wk1", "clicks_wk2", "clicks_wk3", "clicks_wk4",
         "active_days_0_29", "distinct_sites_0_29")


def with_noise(df: DataFrame, level: float, seed: int = 7) -> DataFrame:
    """Multiply counts by U(1 - level, 1 + level), round half-even, clip active days to 0..30.
    The uniforms come from key hashes, so they do not depend on partitioning."""
    out = df
    for c in NOISY:
        u = (F.abs(F.xxhash64(F.lit(seed), F.lit(c), F.lit(level), *[F.col(k) for k in KEYS])) % 1000003) / 1000003.0
        out = out.withColumn(c, F.bround(F.col(c) * (F.lit(1 - level) + u * (2 * level)), 0))
    return out.withColumn("active_days_0_29", F.least(F.lit(30.0), F.greatest(F.lit(0.0), F.col("active_days_0_29"))))


def input_noise_sensitivity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """AUC, flag flips and mean score change of the test fold under 10% and 25% count noise."""
    data = model_table(spark, data_dir, out_dir)
    model = _fit_champion(data)
    test = data.where(F.col("fold") == 0)
    base = _score(model, test).select(*KEYS, LABEL, F.col("score").alias("base"))
    threshold = ev.threshold_value(base, "base", CAPACITY)
    parts = []
    for level in (0.10, 0.25):
        noisy = _score(model, with_noise(test, level)).select(*KEYS, F.col("score"))
        parts.append(base.join(noisy, KEYS).withColumn("noise", F.lit(level)))
    both = parts[0].unionByName(parts[1]).withColumn("t", threshold)
    aucs = ev.auc(both, "score", LABEL, ["noise"]).select("noise", "auc")
    flips = both.groupBy("noise").agg(
        F.avg(((F.col("score") >= F.col("t")) != (F.col("base") >= F.col("t"))).cast("int")).alias("flag_flip_rate"),
        F.avg(F.abs(F.col("score") - F.col("base"))).alias("mean_abs_score_change"))
    return aucs.join(flips, "noise")


def blank_family_sensitivity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blank the assessment family (counts 0, rate and score missing) and rescore the test fold."""
    data = model_table(spark, data_dir, out_dir)
    model = _fit_champion(data)
    test = data.where(F.col("fold") == 0)
    full = _score(model, test)
    threshold = ev.threshold_value(full, "score", CAPACITY)
    blank = test
    for c in ASSESSMENT_FEATURES:
        blank = blank.withColumn(c, F.lit(None).cast("double") if c in ("submit_rate_by_30", "mean_score_by_30")
                                 else F.lit(0).cast("long"))
    both = full.withColumn("variant", F.lit("full")).unionByName(
        _score(model, blank).withColumn("variant", F.lit("no_assessment_evidence")))
    return _metrics(both, LABEL, threshold, ["variant"])


def out_of_time_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           test_period: str = "2014J") -> DataFrame:
    """Refit on earlier presentations and score new learners of the last one; the threshold is the
    capacity quantile of that cohort's own scores (no labels used to set it)."""
    data = model_table(spark, data_dir, out_dir)
    split = sp.time_aware(data.select(*KEYS), "code_presentation", test_period)
    rows = data.drop("split").join(split, KEYS)
    family, params = CHAMPION
    model = md.fit(rows.where(F.col("split") == "train"), family, params, LABEL, NUMERIC)
    test = _score(model, rows.where(F.col("split") == "test"))
    n_train = rows.where(F.col("split") == "train").count()
    return _metrics(test, LABEL, ev.threshold_value(test, "score", CAPACITY)).withColumn("n_train", F.lit(n_train))


def seed_stability(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   seeds=(1, 7, 2024)) -> DataFrame:
    """Test AUC of the default model refitted with three seeds."""
    data = model_table(spark, data_dir, out_dir)
    test = data.where(F.col("fold") == 0)
    parts = [_score(_fit_champion(data, seed=s), test).select(F.lit(s).alias("seed"), LABEL, "score") for s in seeds]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return ev.auc(scored, "score", LABEL, ["seed"]).select("seed", "auc")


def target_check(spark: SparkSession, data_dir: str, out_dir: str | None = None, margin: float = 0.03) -> DataFrame:
    """Grouped cross-validated AUC of both labels; switch to non-completion when it gains >= 0.03."""
    from concurrent.futures import ThreadPoolExecutor
    family, params = CHAMPION

    def check(label: str) -> tuple:
        data = model_table(spark, data_dir, f"{out_dir.rstrip('/')}/{label}" if out_dir else None, label=label)
        oof = md.out_of_fold(data, family, params, label, NUMERIC, KEYS, "fold", (0, 1, 2, 3, 4))
        per_fold = ev.auc(oof, "oof_score", label, ["fold"])
        agg = per_fold.agg(F.avg("auc").alias("auc_mean"), F.stddev_pop("auc").alias("auc_sd")).first()
        base = data.agg(F.avg(label)).first()[0]
        return label, agg["auc_mean"], agg["auc_sd"], base

    with ThreadPoolExecutor(max_workers=len(LABELS)) as pool:
        rows = list(pool.map(check, LABELS))
    diff = rows[1][1] - rows[0][1]
    decision = "label_non_completion" if diff >= margin else "label_withdrew_after_30"
    return spark.createDataFrame([(*r, diff, decision) for r in rows],
                                 "label string, auc_mean double, auc_sd double, base_rate double, "
                                 "difference double, decision string")
