"""Engagement trajectory segmentation: module-standardised log weekly clicks, k-means,
naming, nearest-centroid assignment and silhouettes.

Per-module statistics and centroids are tiny tables (modules x weeks, k x weeks)
and are broadcast; every learner-level step is a projection or an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.portable import pickle_by_value

WEEK_COLS = ("wk1", "wk2", "wk3", "wk4")
Z_COLS = ("z1", "z2", "z3", "z4")
# The four named trajectories used when centroids are fixed, in id order.
FIXED_CENTROIDS = (
    ("Disengaged", (-1.0, -1.0, -1.0, -1.0)),
    ("Steady", (1.0, 1.0, 1.0, 1.0)),
    ("Slipping", (1.0, 0.0, -1.0, -1.0)),
    ("Late starter", (-1.0, 0.0, 1.0, 1.0)),
)
SEGMENT_NAMES = ("Disengaged", "Steady", "Slipping", "Late starter")


class SegmentError(ValueError):
    pass


def module_statistics(weekly: DataFrame, train: Column, group: str = "code_module") -> DataFrame:
    """Mean and sample sd of ln(1 + clicks) per module and week over training rows."""
    logs = [F.log(F.lit(1.0) + F.col(w)).alias(f"x{i}") for i, w in enumerate(WEEK_COLS, start=1)]
    x = weekly.where(train).select(group, *logs)
    aggs = []
    for i in range(1, 5):
        aggs += [F.avg(f"x{i}").alias(f"mean{i}"), F.stddev_samp(f"x{i}").alias(f"sd{i}")]
    return x.groupBy(group).agg(*aggs)


def standardise(weekly: DataFrame, stats: DataFrame, keep: Sequence[str], group: str = "code_module") -> DataFrame:
    """z_k = (ln(1 + w_k) - mean) / sd; 0 when sd is 0 or null; null for a module without statistics."""
    j = weekly.join(F.broadcast(stats), group, "left")
    zs = []
    for i, w in enumerate(WEEK_COLS, start=1):
        x = F.log(F.lit(1.0) + F.col(w))
        sd, mean = F.col(f"sd{i}"), F.col(f"mean{i}")
        z = (F.when(mean.isNull(), F.lit(None).cast("double"))
             .when(sd.isNull() | (sd == 0), F.lit(0.0))
             .otherwise((x - mean) / sd))
        zs.append(z.alias(f"z{i}"))
    return j.select(*keep, *zs)


def nearest_centroid(df: DataFrame, centroids: Sequence[tuple[str, Sequence[float]]],
                     cols: Sequence[str] = Z_COLS) -> DataFrame:
    """Segment of the nearest centroid (Euclidean, lowest id on ties) and its distance; null when z is null."""
    cands = []
    for cid, (name, c) in enumerate(centroids):
        d2 = sum(((F.col(col) - F.lit(float(v))) ** 2 for col, v in zip(cols, c)), F.lit(0.0))
        cands.append(F.struct(F.sqrt(d2).alias("d"), F.lit(cid).alias("id"), F.lit(name).alias("segment")))
    best = F.array_min(F.array(*cands))
    any_null = F.lit(False)
    for col in cols:
        any_null = any_null | F.col(col).isNull()
    return df.withColumn("_best", F.when(~any_null, best)) \
        .withColumn("segment", F.col("_best.segment")).withColumn("distance", F.col("_best.d")).drop("_best")


def name_centroids(centres: np.ndarray) -> list[str]:
    """Lowest mean 'Disengaged', highest 'Steady'; the others 'Slipping' when week 1 exceeds
    the mean of weeks 3 and 4, else 'Late starter'.  Refuses unless all four names occur."""
    means = centres.mean(axis=1)
    order = np.argsort(means, kind="stable")
    names = [""] * len(centres)
    names[order[0]] = "Disengaged"
    names[order[-1]] = "Steady"
    for i in order[1:-1]:
        names[i] = "Slipping" if centres[i, 0] > (centres[i, 2] + centres[i, 3]) / 2 else "Late starter"
    if sorted(names) != sorted(SEGMENT_NAMES):
        raise SegmentError(f"centroids do not give the four trajectories: {names}")
    return names


def fit_kmeans(df: DataFrame, k: int = 4, starts: int = 10, seed: int = 42, cols: Sequence[str] = Z_COLS,
               max_iter: int = 100, tol: float = 1e-7):
    """MLlib k-means from ``starts`` seeds; the model with the lowest within-cluster sum of squares."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=list(cols), outputCol="features").transform(df)
    vec = vec.persist()
    best = None
    try:
        for s in range(starts):
            model = KMeans(k=k, seed=seed + s, maxIter=max_iter, tol=tol, featuresCol="features").fit(vec)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, model)
    finally:
        vec.unpersist()
    return best[1]


def silhouette(sample: DataFrame, label: str, cols: Sequence[str] = Z_COLS) -> DataFrame:
    """Mean Euclidean silhouette of a bounded sample.

    The sample (a few thousand rows at most, so of proven size) is broadcast; each
    task scores its own slice of rows against it with NumPy and emits one value per
    row, so no pairs are materialised.
    """
    spark = sample.sparkSession
    local = sample.select(*cols, label).toPandas()
    pts = local[list(cols)].to_numpy(dtype=float)
    labs = local[label].to_numpy()
    bc = spark.sparkContext.broadcast((pts, labs))
    cols_ = list(cols)

    def score(batches):
        all_pts, all_labs = bc.value
        uniq = np.unique(all_labs)
        for pdf in batches:
            x = pdf[cols_].to_numpy(dtype=float)
            own = pdf[label].to_numpy()
            d = np.sqrt(((x[:, None, :] - all_pts[None, :, :]) ** 2).sum(axis=2))
            per = np.stack([d[:, all_labs == u].sum(axis=1) for u in uniq], axis=1)
            counts = np.array([(all_labs == u).sum() for u in uniq], dtype=float)
            idx = np.searchsorted(uniq, own)
            n_own = counts[idx]
            a = np.where(n_own > 1, per[np.arange(len(x)), idx] / np.maximum(n_own - 1, 1), 0.0)
            other = per / counts
            other[np.arange(len(x)), idx] = np.inf
            b = other.min(axis=1)
            s = np.where(n_own > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0)
            yield pd.DataFrame({"s": s})

    return sample.select(*cols, label).mapInPandas(score, "s double").agg(
        F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n_rows"))


pickle_by_value(__name__)
