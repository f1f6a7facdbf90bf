"""Trees grown from added-up histograms, against a plain version that tries every split on every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from retentio.operators import models as md
from retentio.operators.histogram_trees import Grower, HistogramTrees, boosted, forest, grown_nodes, held_out_scores

PARAMS = {"numTrees": 12, "maxDepth": 3, "stepSize": 0.3, "subsamplingRate": 1.0, "featureShare": 1.0,
          "minChildWeight": 1, "l2": 5}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 12, 400), rng.integers(0, 2, 400), rng.integers(0, 30, 400) / 4, np.zeros(400)])
    y = ((x[:, 0] > 6) ^ (x[:, 1] > 0)) | (rng.random(400) < 0.1)
    return x, y.astype(float)


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(Vectors.dense(x), float(y)) for x, y in zip(*rows)], ["features", "y"])


def plain_margins(x, y, p):
    """Boosting without histograms, tasks or bins."""
    margin = np.full(len(y), np.log(y.mean() / (1 - y.mean())))

    def grow(idx, depth, g, h):
        def worth(i):
            return g[i].sum() ** 2 / (h[i].sum() + p["l2"])
        best = (1e-9, None)
        for f in range(x.shape[1]) if depth else ():
            for cut in np.unique(x[idx, f])[:-1]:
                left, right = idx[x[idx, f] <= cut], idx[x[idx, f] > cut]
                gain = worth(left) + worth(right) - worth(idx)
                if min(h[left].sum(), h[right].sum()) >= p["minChildWeight"] and gain > best[0] + 1e-9:
                    best = (gain, (left, right))
        if best[1] is None:
            margin[idx] -= p["stepSize"] * g[idx].sum() / (h[idx].sum() + p["l2"])
        else:
            for side in best[1]:
                grow(side, depth - 1, g, h)

    for _ in range(p["numTrees"]):
        prob = 1 / (1 + np.exp(-margin))
        grow(np.arange(len(y)), p["maxDepth"], prob - y, prob * (1 - prob))
    return margin


def test_boosted_trees_equal_a_plain_version(table, rows):
    x, y = rows
    model = HistogramTrees("boosted_trees", PARAMS, "y").fit(table)
    found = {tuple(r["features"]): r["score"] for r in md.positive_score(model.transform(table)).collect()}
    expected = 1 / (1 + np.exp(-plain_margins(x, y, PARAMS)))
    assert max(abs(found[tuple(a)] - b) for a, b in zip(x, expected)) < 1e-9


def test_tasks_that_share_the_rows_grow_the_same_trees(table):
    def nodes(rows_a_task):
        found = grown_nodes(table, "boosted_trees", PARAMS | {"numTrees": 3}, "y", rows_a_task=rows_a_task).orderBy("tree", "node").toPandas()
        return found.drop(columns=["value", "gain", "weight"]), found["value"]
    one, several = nodes(1000), nodes(150)
    assert one[0].equals(several[0]) and np.allclose(one[1], several[1])


def test_forest_learns_an_interaction_and_respects_leaf_size(table, tmp_path):
    params = {"numTrees": 40, "maxDepth": 30, "minInstancesPerNode": 20, "featureSubsetStrategy": "0.5"}
    nodes = grown_nodes(table, "random_forest", params, "y")
    assert nodes.where("rows < 20").count() == 0 and nodes.where("value < -1e-9 or value > 1 + 1e-9").count() == 0
    model = HistogramTrees("random_forest", params, "y").fit(table)
    model.save(str(tmp_path / "forest"))
    scored = md.positive_score(type(model).load(str(tmp_path / "forest")).transform(table))
    hits = scored.select(F.avg(((F.col("score") > 0.5) == (F.col("y") > 0.5)).cast("double"))).first()[0]
    assert hits > 0.85


def test_class_weights_raise_the_scores_of_a_rare_class(table):
    rare = table.withColumn("w", F.when(F.col("y") == 1, 10.0).otherwise(1.0))
    for family, params in (("boosted_trees", PARAMS), ("random_forest", {
            "numTrees": 10, "maxDepth": 4, "minInstancesPerNode": 5, "featureSubsetStrategy": "sqrt"})):
        means = [md.positive_score(HistogramTrees(family, params, "y", weight=w).fit(rare).transform(rare))
                 .agg(F.avg("score")).first()[0] for w in (None, "w")]
        assert means[1] > means[0] + 0.05


def test_search_scores_equal_a_model_fitted_without_the_fold(spark, table):
    numbered = table.withColumn("k", F.lit(1)).withColumn("held_out", F.col("features").cast("string") > "[5") \
        .withColumn("w", F.lit(1.0)).persist()
    found = held_out_scores(numbered, "boosted_trees", [PARAMS | {"numTrees": 2}, PARAMS], "y")
    model = HistogramTrees("boosted_trees", PARAMS, "y").fit(numbered.where(~F.col("held_out")))
    expected = md.positive_score(model.transform(numbered.where("held_out")))
    assert np.allclose(*[np.sort([r[0] for r in s.select("score").collect()]) for s in (found.where("draw = 1"), expected)])


def test_only_the_smaller_side_of_a_split_is_counted(rows, monkeypatch):
    x, y = rows
    cuts, seen, histograms = [np.unique(c)[:-1] for c in x.T], [], Grower.histograms
    monkeypatch.setattr(Grower, "histograms", lambda self, slot, *rest: seen.append(len(slot)) or histograms(self, slot, *rest))
    grower = Grower(cuts)
    grower.add(np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1).astype(np.uint8))
    trees = [nodes for nodes, _ in boosted(grower, y, np.ones(len(y)), PARAMS | {"numTrees": 1}, 42, 0)]
    assert len(trees[1]) >= 7 and len(seen) == 3 and sum(seen) <= 2 * len(y)


def test_trees_do_not_depend_on_the_order_of_rows(rows):
    x, y = rows
    cuts, w, found = [np.unique(c)[:-1] for c in x.T], np.where(y == 1, 0.3, 0.7), []
    for order in (np.arange(len(y)), np.random.default_rng(1).permutation(len(y))):
        grower = Grower(cuts)
        grower.add(np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1).astype(np.uint8)[order])
        found.append(np.concatenate([nodes for nodes, _ in boosted(grower, y[order], w[order], PARAMS, 42, 0)][1:]))
    assert np.array_equal(found[0][:, :4], found[1][:, :4]) and np.allclose(*found, atol=1e-7)


def test_a_tree_takes_one_exchange_a_level(rows):
    x, y = rows
    cuts, exchanges = [np.unique(c)[:-1] for c in x.T], []
    grower = Grower(cuts, lambda part: exchanges.append(part.size) or part)
    grower.add(np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1).astype(np.uint8))
    trees = list(boosted(grower, y, np.ones(len(y)), PARAMS | {"numTrees": 4}, 42, 0))
    assert len(trees) == 5 and len(exchanges) <= 1 + 4 * PARAMS["maxDepth"]
    assert all(nodes[0, 6] == len(y) for nodes, _ in trees)


def test_weighted_forests_count_only_the_features_drawn_for_a_node(rows, monkeypatch):
    x, y = rows
    cuts, seen, histograms = [np.unique(c)[:-1] for c in x.T], set(), Grower.histograms
    monkeypatch.setattr(Grower, "histograms", lambda self, *args: seen.add(args[-1].shape[1]) or histograms(self, *args))
    grower = Grower(cuts)
    grower.add(np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1).astype(np.uint8))
    params = {"numTrees": 3, "maxDepth": 4, "minInstancesPerNode": 5, "featureSubsetStrategy": "0.5"}
    trees = list(forest(grower, y, np.where(y == 1, 0.3, 0.7), params, 42, 0))
    assert len(trees) == 3 and seen == {2}


def grower_of(bins, rows, seed=5):
    """A grower with random bin numbers, made up for the test."""
    rng = np.random.default_rng(seed)
    grower = Grower([np.arange(b - 1.0) for b in bins])
    grower.add(np.column_stack([rng.integers(0, b, rows) for b in bins]).astype(np.uint8))
    return grower, rng


@pytest.mark.parametrize("weights", [(1.0, 1.0), (0.75, 1.5)])
def test_one_sum_counts_both_classes_of_a_forest(weights, monkeypatch):
    grower, rng = grower_of([5, 9, 2], 3000)
    y, drawn = rng.integers(0, 2, 3000), rng.poisson(1.0, 3000).astype(float)
    w = np.where(y == 1, *weights)
    stats, slot, rows = np.stack([-y * w * drawn, w * drawn, drawn]), rng.integers(0, 2, 3000), np.arange(3000)
    features, calls, bincount = np.array([[0, 1], [1, 2]]), [], np.bincount
    expected = grower.histograms(slot, rows, stats, None, features)
    monkeypatch.setattr(np, "bincount", lambda *args: calls.append(1) or bincount(*args))
    assert np.array_equal(grower.histograms(slot, rows, stats, grower.classes(stats), features), expected)
    assert len(calls) == 2
    w = rng.choice([1.0, 2.0], 3000)                    # rows of a class that weigh differently are summed as they are
    assert grower.classes(np.stack([-y * w * drawn, w * drawn, drawn])) is None


def test_features_of_large_nodes_are_counted_together(monkeypatch):
    bins, calls, bincount = [64, 2, 3, 2, 60, 7, 2, 5], [], np.bincount
    grower, rng = grower_of(bins, 20_000)
    stats = np.rint(rng.normal(size=(3, 20_000)) * 1024) / 1024
    rows, features = np.flatnonzero(rng.random(20_000) < 0.9), np.array([[0, 2, 4, 5, 6, 7], [1, 2, 3, 4, 5, 7]])
    slot = rng.integers(0, 2, len(rows))
    monkeypatch.setattr(np, "bincount", lambda *args: calls.append(1) or bincount(*args))
    found = grower.histograms(slot, rows, stats, None, features)
    assert len(calls) < 3 * features.shape[1]
    for node, chosen in enumerate(features):
        own = rows[slot == node]
        for k, f in enumerate(chosen):
            for s in range(3):
                assert np.array_equal(found[s, node, k], bincount(grower.codes[f, own], stats[s, own], 64))
