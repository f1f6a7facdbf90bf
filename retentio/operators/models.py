"""Model building on MLlib: exact preprocessing, three classifier families, grouped-fold search,
out-of-fold scores, and persistence with thresholds.

Search evaluates every parameter draw of a fold in one grouped Spark job (the
validation predictions of all draws are unioned with a ``draw`` column and the
exact AP and AUC operators run with ``by=['draw']``); fits run concurrently.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.portable import pickle_by_value
from retentio.operators import evaluation as ev
from retentio.operators import histogram_trees as ht
from retentio.operators.histogram_trees import HistogramTrees, fitted_in_tasks, held_out_scores
from retentio.operators.preprocess import numeric_statistics
from retentio.session import scratch_dir

FAMILIES = ("logistic_regression", "random_forest", "boosted_trees")
DRAWS = {"logistic_regression": 12, "random_forest": 12, "boosted_trees": 20}


class ExactImputeScale(Estimator, HasInputCols):
    """Median imputation (exact), missing indicators for columns with nulls in training, and
    scaling by the population sd, all fitted on the training rows; the fitted stage is a
    plain SQL transformer, so the whole pipeline model saves and loads with MLlib."""

    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        cols = self.getInputCols()
        stats = {r["feature"]: r for r in numeric_statistics(dataset, cols).collect()}
        exprs = []
        indicators = dataset.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols]).first()
        for c in cols:
            r = stats[c]
            med = r["median"] if r["median"] is not None else 0.0
            sd = r["sd"] if r["sd"] else 1.0
            mean = r["mean"] if r["mean"] is not None else 0.0
            exprs.append(f"(coalesce(CAST(`{c}` AS DOUBLE), {med!r}) - {mean!r}) / {sd!r} AS `__s_{c}`")
            if r["has_nulls"]:
                p = float(indicators[c])
                isd = math.sqrt(p * (1 - p)) or 1.0
                exprs.append(f"(CAST(`{c}` IS NULL AS DOUBLE) - {p!r}) / {isd!r} AS `__m_{c}`")
        return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def assembled_columns(model: PipelineModel) -> list[str]:
    return list(model.stages[3].getInputCols())


class _Assemble(Estimator):
    """Assemble whatever the preprocessing produced (scaled, indicators, one-hot) into ``features``."""

    def _fit(self, dataset: DataFrame) -> VectorAssembler:
        cols = [c for start in (("__s_", "__m_"), "__oh_") for c in dataset.columns if c.startswith(start)]
        return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")


def preprocessing(numeric: Sequence[str], categorical: str = "code_module") -> Pipeline:
    """Imputation, indicators, scaling, one-hot module and assembly into ``features``."""
    return Pipeline(stages=[
        ExactImputeScale(inputCols=numeric),
        StringIndexer(inputCol=categorical, outputCol="__ix_" + categorical, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="__ix_" + categorical, outputCol="__oh_" + categorical, dropLast=True),
        _Assemble(),
    ])


def pipeline(classifier, numeric: Sequence[str], categorical: str = "code_module") -> Pipeline:
    return Pipeline(stages=preprocessing(numeric, categorical).getStages() + [classifier])


DEEPEST = 30                 # levels of a tree without a depth limit: as many as Spark's own forests allow
ROWS_A_TASK = 50_000         # training rows per partition: small tables are not worth many tasks per tree level


def trained(estimator, data: DataFrame):
    """Fit ``estimator``; the model keeps no training summary.

    A summary refers to the session, which cannot be sent to tasks once the session has observed a query.
    """
    model = estimator.fit(data)
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(data.sparkSession.sparkContext._jvm.scala.Option.empty())
    return model


def is_balanced(params: dict, balanced: bool = False) -> bool:
    """Whether classes weigh inversely to their frequency: for all draws, or as one of the settings."""
    return balanced or params.get("class_weight") == "balanced"


def classifier(family: str, params: dict, label: str, seed: int = 42, weight: str | None = None):
    if family == "logistic_regression":
        lr = LogisticRegression(labelCol=label, featuresCol="features", regParam=params["regParam"],
                                elasticNetParam=0.0, standardization=False, maxIter=200)
        if weight:
            lr.setWeightCol(weight)
        return lr
    if family in ("random_forest", "boosted_trees"):
        return HistogramTrees(family, params, label, seed, weight)
    raise ValueError(family)


def sample_params(family: str, draws: int, seed: int, n_train: int) -> list[dict]:
    """Random-search draws (seeded): C log-uniform in 1e-3..10 for the logistic model; trees, depth, leaf size and
    feature share for forests; trees, depth, rate, row and column sampling, child weight and L2 for boosted trees.  Logistic models and
    forests also draw their class weights; each of the two occurs in half of the draws."""
    rng = np.random.default_rng(seed)
    weights = rng.permutation(["none", "balanced"] * (draws // 2 + 1))[:draws].tolist()
    if draws > 1 and len(set(weights)) == 1:
        weights[0] = "none" if weights[0] == "balanced" else "balanced"
    out = []
    for class_weight in weights:
        if family == "logistic_regression":
            c = float(10 ** rng.uniform(-3, 1))
            out.append({"C": c, "regParam": 1.0 / (c * max(n_train, 1)), "class_weight": class_weight})
        elif family == "random_forest":
            out.append({"numTrees": int(rng.choice([200, 400])), "maxDepth": int(rng.choice([6, 10, 14, DEEPEST])),
                        "minInstancesPerNode": int(rng.choice([5, 20, 50])),
                        "featureSubsetStrategy": str(rng.choice(["sqrt", "0.5"])), "class_weight": class_weight})
        else:
            out.append({"numTrees": int(rng.choice([200, 400, 700])), "maxDepth": int(rng.integers(3, 7)),
                        "stepSize": float(rng.choice([0.03, 0.05, 0.1])),
                        "subsamplingRate": float(rng.choice([0.7, 0.85, 1.0])),
                        "featureShare": float(rng.choice([0.6, 0.8, 1.0])),
                        "minChildWeight": int(rng.choice([1, 5, 10])), "l2": int(rng.choice([1, 5]))})
    return out


def positive_score(df: DataFrame, out: str = "score") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col("probability")).getItem(1))


def balanced_weight(df: DataFrame, label: str, out: str = "w") -> DataFrame:
    """Class weights n / (2 n_class), as a scalar-subquery expression (no collect)."""
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("p"))
    n, p = counts.select("n").scalar(), counts.select("p").scalar()
    return df.withColumn(out, F.when(F.col(label) == 1, n / (2.0 * p)).otherwise(n / (2.0 * (n - p))))


def fit(df: DataFrame, family: str, params: dict, label: str, numeric: Sequence[str], seed: int = 42,
        balanced: bool = False) -> PipelineModel:
    """Fit preprocessing and classifier on ``df``; one PipelineModel that saves and loads."""
    balanced = is_balanced(params, balanced)
    data = balanced_weight(df, label) if balanced else df
    prep = preprocessing(numeric).fit(data)
    clf = trained(classifier(family, params, label, seed, "w" if balanced else None), prep.transform(data))
    return PipelineModel(stages=prep.stages + [clf])


def logistic_scores(x: np.ndarray, y: np.ndarray, w: np.ndarray, penalty: float) -> np.ndarray:
    """Every row's score by the weighted logistic model with an L2 penalty, fitted by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge, total, beta = np.r_[np.full(x.shape[1] - 1, penalty), 1e-9], w.sum(), np.zeros(x.shape[1])

    def loss(b: np.ndarray) -> float:
        margin = x @ b
        return (w * (np.logaddexp(0, margin) - y * margin)).sum() / total + (ridge * b * b).sum() / 2

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        slope = x.T @ (w * (p - y)) / total + ridge * beta
        step = np.linalg.solve((x.T * (w * p * (1 - p))) @ x / total + np.diag(ridge), slope)
        while loss(beta - step) > loss(beta) + 1e-12 and np.abs(step).max() > 1e-9:
            step /= 2
        beta = beta - step
        if np.abs(step).max() < 1e-7:
            break
    return 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))


def logistic_search(rows: DataFrame, settings: list[dict], label: str) -> DataFrame:
    """Score held-out rows by logistic models of all ``settings`` and folds: ``draw``, ``k``, label and ``score``.

    ``rows`` are those of ``fitted_in_tasks``, of any number.  All models take their Newton steps together: one job adds
    up the equations of every model over all rows, and only these sums reach the driver.
    """
    penalties, weighted = [p["regParam"] for p in settings], [is_balanced(p) for p in settings]
    sizes = {r["k"]: r["n"] + 1 for r in rows.groupBy("k").agg(F.max(F.size("x")).alias("n")).collect()}
    beta = {(k, i): np.zeros(n) for k, n in sizes.items() for i in range(len(settings))}
    before, lowest, active = dict(beta), dict.fromkeys(beta, np.inf), set(beta)

    def step(sums: np.ndarray, m: tuple[int, int]) -> None:
        size, b = len(beta[m]), beta[m]
        ridge = np.r_[np.full(size - 1, penalties[m[1]]), 1e-9]
        sums = sums[1:] / sums[0]
        loss = sums[0] + (ridge * b * b).sum() / 2
        if loss > lowest[m] + 1e-12 and np.abs(b - before[m]).max() > 1e-9:      # the step went too far: halve it
            beta[m] = (b + before[m]) / 2
            return
        before[m], lowest[m] = b, loss
        change = np.linalg.solve(sums[1 + size:].reshape(size, size) + np.diag(ridge), sums[1: 1 + size] + ridge * b)
        beta[m] = b - change
        if np.abs(change).max() < 1e-7:
            active.discard(m)

    def added_up(now: dict) -> dict:
        def run(batches):
            total = {}
            for k, part in (pair for b in batches for pair in b.groupby("k")):
                x, y = np.column_stack([np.stack(part["x"]), np.ones(len(part))]), part["y"].to_numpy()
                for m in (m for m in now if m[0] == k):
                    w, margin = part["w"].to_numpy() if weighted[m[1]] else np.ones(len(y)), x @ now[m]
                    p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
                    sums = np.r_[w.sum(), (w * (np.logaddexp(0, margin) - y * margin)).sum(), x.T @ (w * (p - y)),
                                 ((x.T * (w * p * (1 - p))) @ x).ravel()]
                    total[m] = total.get(m, 0) + sums
            for (k, draw), sums in total.items():
                yield pd.DataFrame({"k": k, "draw": draw, "cell": np.arange(len(sums)), "value": sums})

        cells = rows.where("not held_out").mapInPandas(run, "k int, draw int, cell int, value double") \
            .groupBy("k", "draw", "cell").agg(F.sum("value").alias("value")).toPandas()
        return {m: part.sort_values("cell")["value"].to_numpy() for m, part in cells.groupby(["k", "draw"])}

    for _ in range(100):
        if not active:
            break
        for m, sums in added_up({m: beta[m] for m in active}).items():
            step(sums, m)

    def scores(batches):
        for k, part in (pair for b in batches for pair in b.groupby("k")):
            x = np.column_stack([np.stack(part["x"]), np.ones(len(part))])
            for draw in range(len(settings)):
                score = 1 / (1 + np.exp(-np.clip(x @ beta[k, draw], -500, 500)))
                yield pd.DataFrame({"draw": draw, "k": k, label: part["y"], "score": score})

    return rows.where("held_out").mapInPandas(scores, f"draw int, k int, `{label}` double, score double")


def grouped_search(data: DataFrame, family: str, draws: list[dict], label: str, numeric: Sequence[str],
                   fold_col: str = "fold", folds: Sequence[int] = (1, 2, 3, 4), seed: int = 42,
                   balanced: bool = False, parallelism: int = 8) -> DataFrame:
    """Cross-validated AP and AUC (mean and population sd over folds) for every draw.

    Preprocessing is fitted once per fold on that fold's training rows and its output
    persisted; all draws of the fold then fit concurrently on it.  On tables that fit into one task,
    all models are fitted in a single job, one task per draw and fold.  Logistic models of larger tables
    are fitted together, too, from sums over all rows.
    """
    spark = data.sparkSession
    weighted = any(is_balanced(p, balanced) for p in draws)
    rows = data.count()
    parts = max(1, -(-rows // ROWS_A_TASK))
    path = scratch_dir(spark, "fold-predictions")
    prepared = {}

    def prepare(k):
        train = data.where(F.col(fold_col) != k)
        if weighted:
            train = balanced_weight(train, label)
        prep = preprocessing(numeric).fit(train)
        cols = [label, "features"] + (["w"] if weighted else [])
        tr = prep.transform(train).select(*cols).coalesce(parts).persist()
        va = prep.transform(data.where(F.col(fold_col) == k)).select(label, "features").coalesce(parts).persist()
        prepared[k] = (tr, va)

    def in_one_job() -> None:
        def fold(k):
            held_out = F.col(fold_col) == k
            train = balanced_weight(data.where(~held_out), label)
            both = train.unionByName(data.where(held_out).withColumn("w", F.lit(0.0)))
            return preprocessing(numeric).fit(train).transform(both).select(
                F.lit(k).alias("k"), held_out.alias("held_out"), "w", label, "features")

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            every = reduce(DataFrame.unionByName, pool.map(fold, folds))
        used = [p | {"class_weight": "balanced"} if balanced else p for p in draws]
        if family == "logistic_regression" and rows > ROWS_A_TASK:
            every = every.select(F.col("k").cast("int").alias("k"), "held_out", F.col("w").cast("double").alias("w"),
                                 F.col(label).cast("double").alias("y"), vector_to_array("features").alias("x")) \
                .repartition(max(parts, spark.sparkContext.defaultParallelism)).persist()
            try:
                logistic_search(every, used, label).write.parquet(path)
            finally:
                every.unpersist()
            return
        if family == "logistic_regression":
            found = fitted_in_tasks(every, used, list(folds), label, lambda p, k, x, y, w: logistic_scores(
                np.stack(x), y, w, p["regParam"]))
        else:
            found = held_out_scores(every, family, used, label, seed)
        found.write.parquet(path)

    def run(job):
        # Each model's predictions are written once: a single plan over all models would be evaluated
        # anew for every metric, and is too large to ship once it holds dozens of forests.
        k, i, p = job
        train, held_out = prepared[k]
        model = trained(classifier(family, p, label, seed, "w" if is_balanced(p, balanced) else None), train)
        positive_score(model.transform(held_out)).select(label, "score").write.parquet(f"{path}/draw={i}/k={k}")

    try:
        if family == "logistic_regression" or rows <= ht.ROWS_A_TASK:
            in_one_job()
        else:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                list(pool.map(prepare, folds))
                list(pool.map(run, [(k, i, p) for k in folds for i, p in enumerate(draws)]))
        preds = spark.read.parquet(path)
        aps = ev.average_precision(preds, "score", label, ["draw", "k"])
        aucs = ev.auc(preds, "score", label, ["draw", "k"]).select("draw", "k", "auc")
        per = aps.join(aucs, ["draw", "k"]).groupBy("draw").agg(
            F.avg("ap").alias("ap_mean"), F.stddev_pop("ap").alias("ap_sd"),
            F.avg("auc").alias("auc_mean"), F.stddev_pop("auc").alias("auc_sd")).collect()
    finally:
        for tr, va in prepared.values():
            tr.unpersist()
            va.unpersist()
    table = {i: json.dumps(p, sort_keys=True) for i, p in enumerate(draws)}
    rows = [(family, r["draw"], table[r["draw"]], r["ap_mean"], r["ap_sd"], r["auc_mean"], r["auc_sd"])
            for r in per]
    return spark.createDataFrame(rows, "family string, draw int, params string, ap_mean double, ap_sd double, "
                                       "auc_mean double, auc_sd double")


def out_of_fold(data: DataFrame, family: str, params: dict, label: str, numeric: Sequence[str],
                keys: Sequence[str], fold_col: str = "fold", folds: Sequence[int] = (1, 2, 3, 4),
                seed: int = 42, parallelism: int = 4, balanced: bool = False) -> DataFrame:
    """Each training row scored by a model fitted without its fold, class-weighted if ``balanced``."""
    def run(k):
        model = fit(data.where(F.col(fold_col).isin(*folds) & (F.col(fold_col) != k)), family, params, label,
                    numeric, seed, balanced)
        return positive_score(model.transform(data.where(F.col(fold_col) == k))).select(
            *keys, fold_col, label, F.col("score").alias("oof_score"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(run, folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decide(champion: dict, challenger: dict, gate_pass: bool, max_auc_drop: float = 0.01,
           max_recall_drop: float = 0.02) -> dict:
    """Register the challenger unless it loses AUC or recall; release review also needs the gate."""
    reasons = []
    if challenger["auc"] < champion["auc"] - max_auc_drop:
        reasons.append("auc_drop")
    if challenger["recall"] < champion["recall"] - max_recall_drop:
        reasons.append("recall_drop")
    accepted = not reasons
    if not gate_pass:
        reasons.append("fairness_gate_fails")
    return {"register_as_challenger": accepted, "eligible_for_release_review": accepted and gate_pass,
            "reasons": reasons}


def decision_column(champ_auc: Column, chall_auc: Column, champ_recall: Column, chall_recall: Column,
                    gate_pass: Column, max_auc_drop: float = 0.01, max_recall_drop: float = 0.02) -> Column:
    """The same rule as a Column: 'reject', 'review' (gate passed) or 'register'."""
    reject = (chall_auc < champ_auc - max_auc_drop) | (chall_recall < champ_recall - max_recall_drop)
    return F.when(reject, "reject").when(F.coalesce(gate_pass, F.lit(False)), "review").otherwise("register")


def predict_table(scored: DataFrame, score: str, group: str | None, group_thresholds: dict[str, float] | None,
                  default_threshold: float, model_id: str) -> DataFrame:
    """Serve a scored table: threshold by group (falling back to the default), flag, rule name, model id."""
    if group and group_thresholds:
        lookup = F.create_map(*[x for k, v in group_thresholds.items() for x in (F.lit(k), F.lit(float(v)))])
        t = F.coalesce(F.try_element_at(lookup, F.col(group)), F.lit(float(default_threshold)))
        rule = F.when(F.try_element_at(lookup, F.col(group)).isNotNull(),
                      F.lit("group-specific equal-opportunity threshold (mitigated)")) \
            .otherwise(F.lit("single capacity threshold"))
    else:
        t, rule = F.lit(float(default_threshold)), F.lit("single capacity threshold")
    return scored.withColumn("threshold", t).withColumn("flagged", F.col(score) >= F.col("threshold")) \
        .withColumn("decision_rule", rule).withColumn("model_id", F.lit(model_id))


pickle_by_value(__name__)
