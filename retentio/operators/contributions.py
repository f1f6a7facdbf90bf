"""Exact additive feature contributions of fitted models, in log-odds.

Tree ensembles: path-dependent Shapley values (Lundberg, Erion and Lee, 2018, "Consistent Individualized
Feature Attribution for Tree Ensembles").  A tree is the sum of its leaves, and a leaf asks each feature on its
path for a range of values.  A row meets that range (1) or not (0); when the feature is unknown, the share of
training rows that went the leaf's way stands in.  With those two numbers per feature, the Shapley weights over
all orders of the features equal an integral of a product over the path, which a few Gauss points give exactly.
So whole batches of rows are explained by array operations over all leaves, whatever the number of trees.

MLlib's boosted trees give P = 1 / (1 + exp(-2 * margin)), so log-odds contributions are twice the margin's.
Random forests average their trees' class-1 shares, so their contributions are in probability units (pass
``log_odds_scale=1``).

Linear models: w_j * x_j on the scaled features (centred on the training mean), with the intercept as the base value.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.portable import pickle_by_value
from retentio.session import scratch_dir

CELLS = 1 << 21              # path steps times rows that are held at once


class Paths(NamedTuple):
    """Leaves whose paths ask equally many features: one row per leaf, one column per feature asked."""

    feature: np.ndarray
    above: np.ndarray            # the leaf needs above < value <= upto
    upto: np.ndarray
    share: np.ndarray            # of the training rows at the feature's splits, those that went the leaf's way
    value: np.ndarray            # per leaf
    sets: list                   # (leaf, column, allowed values) of features that are split by category


def feature_names(df: DataFrame, col: str = "features") -> list[str]:
    """Slot names of an assembled vector column, from its ML attribute metadata."""
    attrs = df.schema[col].metadata["ml_attr"]["attrs"]
    slots = {}
    for group in attrs.values():
        for a in group:
            slots[a["idx"]] = a["name"]
    return [slots[i] for i in range(len(slots))]


def tree_nodes(model, spark) -> pd.DataFrame:
    """The nodes of a fitted tree ensemble: tree, node, children, split, training rows (``cover``) and weighted value."""
    path = f"{scratch_dir(spark, 'explained-model')}/model"
    model.save(path)
    n = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toPandas()
    weight = np.array(model.treeWeights, float)[n["treeID"]]
    stats = n["impurityStats"]
    if "Regression" in type(model.trees[0]).__name__:
        cover, value = stats.map(lambda s: s[0]), n["prediction"] * weight
    else:                                               # classification trees are averaged by their class-1 shares
        cover = stats.map(sum)
        value = stats.map(lambda s: s[1] if len(s) > 1 else 0.0) / cover.clip(lower=1e-300) * weight / sum(model.treeWeights)
    return pd.DataFrame({"tree": n["treeID"], "node": n["id"], "left": n["leftChild"], "right": n["rightChild"],
                         "feature": n["split"].map(lambda s: s["featureIndex"]), "cover": cover, "value": value,
                         "cut": n["split"].map(lambda s: list(s["leftCategoriesOrThreshold"])),
                         "categories": n["split"].map(lambda s: s["numCategories"])})


def leaf_paths(nodes: pd.DataFrame) -> tuple[list[Paths], float]:
    """The leaves of all trees by the number of features on their paths, and the mean value over the training rows."""
    by_count: dict[int, list] = {}
    base = 0.0
    for _, tree in nodes.groupby("tree"):
        at = {n.node: n for n in tree.itertuples()}
        todo = [(at[0], 1.0, {})]
        while todo:
            n, reach, asked = todo.pop()
            if n.left < 0:
                base += reach * n.value
                by_count.setdefault(len(asked), []).append((n.value, asked))
                continue
            for child, left in ((at[n.left], True), (at[n.right], False)):
                share = child.cover / n.cover if n.cover else 0.0
                above, upto, before, allowed = asked.get(n.feature, (-np.inf, np.inf, 1.0, None))
                if n.categories >= 0:
                    every = set(map(float, range(n.categories))) if allowed is None else allowed
                    allowed = every & set(n.cut) if left else every - set(n.cut)
                elif left:
                    upto = min(upto, n.cut[0])
                else:
                    above = max(above, n.cut[0])
                todo.append((child, reach * share, asked | {n.feature: (above, upto, before * share, allowed)}))
    out = []
    for count, leaves in by_count.items():
        if count:                                       # a tree of a single leaf explains nothing
            steps = [list(asked.values()) for _, asked in leaves]
            above, upto, share = (np.array([[s[i] for s in row] for row in steps], float) for i in range(3))
            sets = [(i, j, sorted(s[3])) for i, row in enumerate(steps) for j, s in enumerate(row) if s[3] is not None]
            out.append(Paths(np.array([list(asked) for _, asked in leaves]), above, upto, share,
                             np.array([v for v, _ in leaves]), sets))
    return out, base


def shapley_values(x: np.ndarray, groups: Sequence[Paths]) -> np.ndarray:
    """Contributions of every feature (columns) to the ensemble's value of every row of ``x``."""
    phi = np.zeros(x.shape)
    for p in groups:
        leaves, asked = p.feature.shape
        order = np.argsort(p.feature, axis=None, kind="stable")
        features, first = np.unique(p.feature.ravel()[order], return_index=True)
        points, weights = np.polynomial.legendre.leggauss((asked + 1) // 2)
        # A way that no training row went would make a factor zero, and the product below is divided by it.
        share = np.maximum(p.share, 1e-12)
        step = max(1, CELLS // p.feature.size)
        for a in range(0, len(x), step):
            seen = x[a: a + step][:, p.feature]
            met = (seen > p.above) & (seen <= p.upto)
            for i, j, allowed in p.sets:
                met[:, i, j] = np.isin(seen[:, i, j], allowed)
            others = np.zeros(met.shape)
            for t, w in zip((points + 1) / 2, weights / 2):
                factor = t * met + (1 - t) * share
                others += w * factor.prod(axis=2, keepdims=True) / factor
            part = (others * (met - share) * p.value[:, None]).reshape(len(seen), -1)
            phi[a: a + step, features] += np.add.reduceat(part[:, order], first, axis=1)
    return phi


def ensemble_contributions(df: DataFrame, model, keys: Sequence[str], log_odds_scale: float = 2.0,
                           features: str = "features") -> DataFrame:
    """Per row: base value, contribution map (vector slot name -> log-odds), which add up to the model's log-odds."""
    spark = df.sparkSession
    names = feature_names(df, features)
    groups, base = leaf_paths(tree_nodes(model, spark))
    shared = spark.sparkContext.broadcast(groups)       # bounded by the model's number and depth of trees
    keys = list(keys)

    def explain(batches):
        for b in batches:
            x = b.column(len(keys)).flatten().to_numpy().reshape(len(b), len(names))
            phi = log_odds_scale * shapley_values(x, shared.value)
            ends = pa.array(np.arange(len(b) + 1, dtype=np.int32) * len(names))
            yield pa.record_batch([*b.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(phi.ravel()))],
                                  names=[*keys, "_phi"])

    schema = T.StructType([*df.select(*keys).schema.fields, T.StructField("_phi", T.ArrayType(T.DoubleType()))])
    slots = F.array(*[F.lit(n) for n in names])
    return df.select(*keys, vector_to_array(F.col(features)).alias("_x")).mapInArrow(explain, schema) \
        .select(*keys, F.lit(log_odds_scale * base).alias("base_value"),
                F.map_from_arrays(slots, "_phi").alias("contributions"))


def linear_contributions(df: DataFrame, lr_model, keys: Sequence[str], features: str = "features") -> DataFrame:
    """w_j * x_j per slot with the intercept as base value (features already centred and scaled)."""
    names = feature_names(df, features)
    w = [float(v) for v in lr_model.coefficients]
    x = vector_to_array(F.col(features))
    entries = F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                                F.array(*[x.getItem(i) * F.lit(w[i]) for i in range(len(names))]))
    return df.select(*keys, F.lit(float(lr_model.intercept)).alias("base_value"), entries.alias("contributions"))


def parent_feature(name):
    """Parent feature of an assembled slot: scaled, missing-indicator and one-hot slots fold into it."""
    for prefix in ("__s_", "__m_"):
        if name.startswith(prefix):
            return name[len(prefix):]
    if name.startswith("__oh_"):
        rest = name[len("__oh_"):]
        return rest.rsplit("_", 1)[0] if "_" in rest else rest
    return name


def fold_contributions(contribs: DataFrame, keys: Sequence[str], parents: dict[str, str]) -> DataFrame:
    """Sum slot contributions into parent features (long form: keys, feature, contribution)."""
    lookup = F.create_map(*[x for k, v in parents.items() for x in (F.lit(k), F.lit(v))])
    long = contribs.select(*keys, F.explode("contributions").alias("slot", "value"))
    return long.groupBy(*keys, F.coalesce(F.try_element_at(lookup, F.col("slot")), F.col("slot")).alias("feature")) \
        .agg(F.sum("value").alias("contribution"))


pickle_by_value(__name__)

