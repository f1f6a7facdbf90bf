"""Local surrogate explanations: perturb around each explained row, score the perturbations with
the model, and fit a kernel-weighted ridge regression per row on "same bin as the row" indicators.

Perturbations are generated by Spark (a fixed number per row, values drawn by key hashes from
the training quartile bins, missing values kept as their own bin), scored by the model in one
``transform``, and each row's small regression runs in ``applyInPandas`` grouped by the row key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.ordering import exact_quantiles
from retentio.functions.portable import pickle_by_value


def quartile_bins(train: DataFrame, features: Sequence[str]) -> dict[str, dict]:
    """Per feature: quartile edges and, per bin, its share and mean value on the training rows
    (bin -1 holds missing values).  One small row per feature and bin is collected."""
    long = train.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                                            for f in features])).alias("e")).select("e.*")
    edges = exact_quantiles(long, "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}, ["feature"])
    e = {r["feature"]: sorted({r["q1"], r["q2"], r["q3"]}) for r in edges.collect()}
    emap = F.create_map(*[x for f, v in e.items() for x in (F.lit(f), F.array(*[F.lit(float(q)) for q in v]))])
    binned = long.withColumn("_e", emap[F.col("feature")]).withColumn(
        "bin", F.when(F.col("v").isNull(), -1).otherwise(F.size(F.filter("_e", lambda q: q < F.col("v")))))
    stats = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"))
    out = {f: {"edges": e[f], "bins": {}} for f in e}
    for r in stats.collect():
        out[r["feature"]]["bins"][int(r["bin"])] = (int(r["n"]), r["mean"])
    return out


def _bin_of(col: Column, edges: Sequence[float]) -> Column:
    b = F.lit(0)
    for q in edges:
        b = b + F.when(col > q, 1).otherwise(0)
    return F.when(col.isNull(), -1).otherwise(b)


def perturb(rows: DataFrame, keys: Sequence[str], features: Sequence[str], bins: dict, n: int = 200,
            seed: int = 42) -> DataFrame:
    """n samples per row (sample 0 is the row itself): each feature's bin is drawn from the training
    bin shares by a key hash, its value is that bin's training mean; z_<f> marks 'same bin as the row'."""
    exploded = rows.select(*keys, *features, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("sample"))
    cols = [*keys, "sample"]
    zs = []
    for f in features:
        info = bins[f]
        order = sorted(info["bins"])
        total = sum(info["bins"][b][0] for b in order)
        u = (F.abs(F.xxhash64(F.lit(seed), F.lit(f), F.col("sample"), *[F.col(k) for k in keys])) % 1000003) / 1000003.0
        pick = None
        acc = 0.0
        for b in order:
            acc += info["bins"][b][0] / total
            mean = info["bins"][b][1]
            val = F.lit(None).cast("double") if mean is None else F.lit(float(mean))
            cond = u < acc
            pick = F.when(cond, F.struct(F.lit(b).alias("b"), val.alias("v"))) if pick is None else \
                pick.when(cond, F.struct(F.lit(b).alias("b"), val.alias("v")))
        last = order[-1]
        last_mean = info["bins"][last][1]
        pick = pick.otherwise(F.struct(F.lit(last).alias("b"),
                                       (F.lit(None).cast("double") if last_mean is None else F.lit(float(last_mean)))
                                       .alias("v")))
        own = _bin_of(F.col(f).cast("double"), info["edges"])
        draw = F.when(F.col("sample") == 0, F.struct(own.alias("b"), F.col(f).cast("double").alias("v"))).otherwise(pick)
        cols.append(draw.alias(f"_d_{f}"))
        zs.append((f, own))
    out = exploded.select(*cols, *[own.alias(f"_own_{f}") for f, own in zs])
    return out.select(*keys, "sample", *[F.col(f"_d_{f}.v").alias(f) for f in features],
                      *[(F.col(f"_d_{f}.b") == F.col(f"_own_{f}")).cast("double").alias(f"z_{f}") for f in features],
                      *[F.col(f"_own_{f}").alias(f"b_{f}") for f in features])


def rule_text(feature: str, band: int, edges: Sequence[float]) -> str:
    """Readable condition for a quartile band (band -1 is the missing-value band)."""
    if band == -1:
        return f"{feature} is missing"
    if band == 0:
        return f"{feature} <= {edges[0]:g}"
    if band >= len(edges):
        return f"{feature} > {edges[-1]:g}"
    return f"{edges[band - 1]:g} < {feature} <= {edges[band]:g}"


def fit_surrogates(scored: DataFrame, keys: Sequence[str], features: Sequence[str], bins: dict, k: int = 6,
                   alpha: float = 1.0) -> DataFrame:
    """Per row key: kernel-weighted ridge of the model score on the z indicators; the k largest
    absolute weights with their rule text (the row's own quartile band of the feature)."""
    width = 0.75 * math.sqrt(len(features))
    zcols = [f"z_{f}" for f in features]
    bcols = [f"b_{f}" for f in features]
    edges = {f: bins[f]["edges"] for f in features}
    keys = list(keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        z = pdf[zcols].to_numpy(dtype=float)
        y = pdf["score"].to_numpy(dtype=float)
        d = np.sqrt(((1.0 - z) ** 2).sum(axis=1))
        w = np.sqrt(np.exp(-(d ** 2) / width ** 2))
        x = np.c_[np.ones(len(z)), z]
        reg = alpha * np.eye(x.shape[1])
        reg[0, 0] = 0.0
        coef = np.linalg.solve(x.T @ (x * w[:, None]) + reg, x.T @ (w * y))
        order = np.argsort(-np.abs(coef[1:]), kind="stable")[:k]
        head = pdf.iloc[0]
        return pd.DataFrame({**{c: [head[c]] * len(order) for c in keys},
                             "rank": np.arange(1, len(order) + 1, dtype=np.int32),
                             "rule": [rule_text(features[i], int(head[bcols[i]]), edges[features[i]]) for i in order],
                             "weight": coef[1:][order], "intercept": [coef[0]] * len(order)})

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scored.select(*keys).schema.fields)
    schema += ", rank int, rule string, weight double, intercept double"
    return scored.select(*keys, "score", *zcols, *bcols).groupBy(*keys).applyInPandas(fit, schema)


pickle_by_value(__name__)
