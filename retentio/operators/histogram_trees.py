"""Boosted trees and random forests grown from histograms that the tasks of one Spark stage add up.

Every task keeps its rows as small bin numbers.  For each level of a tree the tasks count gradients, weights
and rows per node and bin, exchange these histograms through the stage's barrier and take the same best splits.
One stage fits a whole model, where a job per tree level would spend its time on scheduling.  A lost executor
restarts that stage.  Barrier stages need a free slot for every task and no dynamic allocation; tables of up to
``ROWS_A_TASK`` rows are fitted in one ordinary task.

The grown trees are written in the format in which Spark stores its own tree models and loaded as such, so
scoring, saving and explaining work as for any other model of Spark.
"""

from __future__ import annotations

import base64
import json
import uuid
from collections.abc import Callable, Generator, Iterator

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext, TaskContext
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.portable import pickle_by_value
from retentio.session import scratch_dir

BINS = 64                        # candidate intervals per feature
ROWS_A_TASK = 2_000_000          # training rows that one task holds, one byte a feature
EXCHANGE_BYTES = 128 << 20       # histograms that a task receives at once; wide levels are split into several exchanges
TREES_AT_ONCE = 16               # trees of a forest that share their exchanges, each of which takes about a second
ROWS_AT_ONCE = 20_000            # rows counted per step, which keeps their numbers in a processor's cache
STEPS = 1 << 30                  # parts of one to which gradients and weights are rounded: their sums are then exact
JOINT_CELLS = BINS * BINS         # features that have no more combinations of bins than this are counted together
CLASS_STEP = float(1 << 26)      # rows of the positive class count this much more, so that one sum holds both classes
NODE = ("tree int, node int, feature int, threshold double, left int, right int, value double, gain double, "
        "rows double, weight double")


def cut_points(data: DataFrame, by: str) -> dict[int, list[np.ndarray]]:
    """Split candidates of each feature for each value of ``by``: quantiles over all rows, without the highest value."""
    found = {}
    cells = data.select(by, F.posexplode(vector_to_array("features")).alias("f", "x")).groupBy(by, "f") \
        .agg(F.percentile_approx("x", [i / BINS for i in range(BINS)]).alias("cuts"), F.max("x").alias("highest"))
    for r in cells.orderBy(by, "f").collect():
        found.setdefault(r[by], []).append(np.array(sorted({v for v in r["cuts"] if v < r["highest"]})))
    return found


def bin_numbers(cuts: list[np.ndarray], features: pd.Series) -> np.ndarray:
    """The bin of every feature, one row of bytes for each row of ``features``."""
    x = np.stack(features.to_numpy())
    return np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], 1).astype(np.uint8)


def alone(part: np.ndarray) -> np.ndarray:
    """The sum over all tasks where there is only one."""
    return part


def by_itself(growing: Generator):
    """Result of a generator whose arrays are complete, since there is only one task."""
    part = next(growing)
    while True:
        try:
            part = growing.send(part)
        except StopIteration as done:
            return done.value


def together(growing: list[Generator], total: Callable) -> list:
    """Results of generators that each yield arrays to be added up over all tasks, in one exchange per step."""
    if total is alone:
        return [by_itself(g) for g in growing]
    results, waiting = [None] * len(growing), {i: next(g) for i, g in enumerate(growing)}
    while waiting:
        sums = total(np.concatenate([part.ravel() for part in waiting.values()]))
        pieces = np.split(sums, np.cumsum([part.size for part in waiting.values()])[:-1])
        following = {}
        for (i, part), piece in zip(waiting.items(), pieces):
            try:
                following[i] = growing[i].send(piece.reshape(part.shape))
            except StopIteration as done:
                results[i] = done.value
        waiting = following
    return results


def unweighted(parts: np.ndarray) -> list[np.ndarray | None]:
    """The weights of ``np.bincount``, which counts rows faster without any where all are one."""
    return [None if (part == 1).all() else part for part in parts]


class Grower:
    """Grows trees over one task's rows; ``total`` adds an array up over all tasks."""

    def __init__(self, cuts: list[np.ndarray], total: Callable = alone, tasks: int = 1):
        self.cuts, self.total, self.codes = cuts, total, np.zeros((len(cuts), 0), np.uint8)
        self.by_row, self.joint, self.bins = None, None, max(len(c) + 1 for c in cuts)
        self.edges = np.stack([np.pad(c, (0, self.bins - len(c))) for c in cuts])
        self.nodes_at_once = max(1, EXCHANGE_BYTES // (32 * sum(len(c) + 1 for c in cuts) * tasks * (4 if total is alone else TREES_AT_ONCE)))

    def add(self, codes: np.ndarray) -> None:
        """Keep more rows of this task, given as bin numbers."""
        self.codes = np.concatenate([self.codes, codes.T], 1)
        self.by_row = self.joint = None

    def joint_codes(self) -> list[tuple[list[int], list[int], np.ndarray]]:
        """Groups of features with their numbers of bins and each row's combination of bins."""
        groups = []
        for f in sorted(range(len(self.cuts)), key=lambda f: -len(self.cuts[f])):
            size = len(self.cuts[f]) + 1
            group = next((g for g in groups if np.prod(g[1]) * size <= JOINT_CELLS), None)
            if group is None:
                groups.append(group := ([], []))
            group[0].append(f)
            group[1].append(size)
        return [(members, sizes, np.ravel_multi_index(tuple(self.codes[members]), sizes).astype(np.uint16))
                for members, sizes in groups]

    def joint_histograms(self, slot: np.ndarray, rows: np.ndarray, values: np.ndarray, features: np.ndarray) -> np.ndarray:
        """The sums of ``histograms`` from combinations of features, for few nodes with many rows."""
        nodes, wanted, parts = len(features), set(features.ravel().tolist()), unweighted(values[:, rows])
        out = np.zeros((len(values), len(self.cuts), nodes, self.bins))
        self.joint = self.joint or self.joint_codes()
        for members, sizes, code in self.joint:
            if wanted.isdisjoint(members):
                continue
            cells = int(np.prod(sizes))
            keys = slot * cells + code.take(rows)
            for total, part in zip(out, parts):
                sums, before = np.bincount(keys, part, nodes * cells), 1
                for f, size in zip(members, sizes):
                    if f in wanted:
                        total[f, :, :size] = sums.reshape(nodes, before, size, -1).sum((1, 3))
                    before *= size
        return out[:, features.T, np.arange(nodes)].reshape(len(values), features.shape[1], -1)

    def classes(self, stats: np.ndarray) -> tuple[np.ndarray, float, float] | None:
        """Each row's count for a sum of both classes, and the weights of the classes, if all rows of a class weigh the same."""
        g, h, n = stats
        ones, present = g != 0, n > 0
        if not np.array_equal(g[ones], -h[ones]):
            return None
        weights = [(h[rows] / n[rows]) if rows.any() else np.zeros(1) for rows in (ones & present, ~ones & present)]
        if any((w != w[0]).any() for w in weights):
            return None
        return n + CLASS_STEP * n * ones, float(weights[0][0]), float(weights[1][0])

    def histograms(self, slot: np.ndarray, rows: np.ndarray, stats: np.ndarray, classes: tuple | None,
                   features: np.ndarray) -> np.ndarray:
        """Sums of every statistic per node, feature and bin over this task's rows, for the ``features`` of each node.

        Where ``classes`` are given, the statistics follow from the number of rows of each class.
        """
        nodes, several = features.shape
        values = classes[0][None] if classes else stats
        jointly = len(rows) >= 2 * nodes * JOINT_CELLS
        if jointly:
            out = self.joint_histograms(slot, rows, values, features)
        else:
            out = np.zeros((len(values), several, nodes * self.bins))
        alike, columns = (features == features[0]).all(0), np.ascontiguousarray(features.T)
        if self.by_row is None:
            self.by_row = self.codes.T.ravel()
        size = max(ROWS_AT_ONCE, nodes * 64)
        for i in range(0, 0 if jointly else len(rows), size):
            at, row = slot[i:i + size], rows[i:i + size]
            first, place, parts = at * self.bins, row * len(self.cuts), unweighted(values[:, row])
            for k in range(several):
                code = self.codes[columns[k, 0]].take(row) if alike[k] else self.by_row.take(place + columns[k].take(at))
                keys = first + code
                for total, part in zip(out, parts):
                    total[k] += np.bincount(keys, part, nodes * self.bins)
        if classes:
            ones = np.floor(out[0] / CLASS_STEP)
            count = out[0] - CLASS_STEP * ones
            out = np.stack([-classes[1] * ones, classes[1] * ones + classes[2] * (count - ones), count])
        return out.reshape(len(stats), several, nodes, self.bins).swapaxes(1, 2)

    def splits(self, sums: np.ndarray, l2: float, leaf_rows: float, leaf_weight: float):
        """Place of every node's best feature, its bin, the gain (below zero where no split is allowed), and the sums of both sides."""
        left = sums.cumsum(-1)
        node = left[:, :, :1, -1:]
        # Deep levels have many small nodes, few of whose bins leave enough rows on both sides.
        fits = np.flatnonzero((left[2] > leaf_rows - 0.5) & (node[2] - left[2] > leaf_rows - 0.5))
        gain = np.full((len(left[2]), left[2][0].size), -1.0)
        g, h, _ = left.reshape(3, -1)[:, fits]
        all_g, all_h, _ = node.reshape(3, -1)[:, fits // gain.shape[1]]
        with np.errstate(divide="ignore", invalid="ignore"):
            found = g ** 2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g ** 2 / (all_h + l2)
        gain.ravel()[fits] = np.where(np.minimum(h, all_h - h) >= max(leaf_weight, 1e-12), found, -1.0)
        best, each = gain.argmax(1), np.arange(len(gain))
        place, code = np.divmod(best, self.bins)
        one = left[:, each, place, code]
        return place, code, gain[each, best], one, node[:, :, 0, 0] - one

    def tree(self, stats: np.ndarray, depth: int, features: Callable[[int], np.ndarray], l2: float,
             leaf_rows: float, leaf_weight: float, alike: bool = False) -> Generator:
        """One tree and the leaf of each of this task's rows; yields what all tasks have to add up.

        ``stats`` holds each row's gradient, weight and presence; ``features`` gives the features that each of so
        many nodes may split on, as many for each.  If they are ``alike`` for all nodes, only the smaller side of a
        split is counted, and the other one is the rest of their parent.  A node's columns are feature (-1 for a leaf),
        threshold, left, right, value, gain, rows and weight; its value is -gradient / (weight + l2).
        """
        def leaves(g: np.ndarray, h: np.ndarray, n: np.ndarray) -> np.ndarray:
            found = np.tile([-1, 0.0, -1, -1, 0.0, -1.0, 0.0, 0.0], (len(g), 1))
            np.divide(-g, h + l2, out=found[:, 4], where=h + l2 > 0)
            found[:, 6], found[:, 7] = n, h
            return found

        def counted(some: list[int], chosen: np.ndarray) -> np.ndarray:
            slots = np.full(len(nodes), -1)
            slots[some] = np.arange(len(some))
            slot = slots[at[present]]
            inside = np.flatnonzero(slot >= 0)
            return self.histograms(slot[inside], present[inside], stats, classes, chosen)

        stats = np.rint(stats * STEPS) / STEPS
        moving, classes = np.arange(stats.shape[1]), self.classes(stats)
        at = np.zeros(stats.shape[1], np.int64)
        # The first level's histograms give the root's own sums, which saves an exchange.
        nodes, level, above = leaves(*(np.zeros((3, 1)) if depth else (yield stats.sum(1))[:, None])), [0], {}
        for _ in range(depth):
            following, halves, above, held, moved = [], above, {}, {}, []
            present = moving[stats[2].take(moving) > 0]
            for i in range(0, len(level), self.nodes_at_once):
                some = level[i:i + self.nodes_at_once]
                chosen = features(len(some))
                if alike:
                    smaller = dict.fromkeys(halves[n][0] if n in halves else n for n in some)
                    if count := [n for n in smaller if n not in held]:
                        held |= zip(count, (yield counted(count, np.repeat(chosen[:1], len(count), 0))).swapaxes(0, 1))
                    sums = np.stack([held[n] if n in held else halves[n][1] - held[halves[n][0]] for n in some], 1)
                else:
                    sums = yield counted(some, chosen)
                if level == [0]:
                    nodes = leaves(*sums[:, :, 0].sum(-1))
                place, code, gain, *sides = self.splits(sums, l2, leaf_rows, leaf_weight)
                feature = chosen[np.arange(len(some)), place]
                slots, first = np.zeros(len(nodes), np.int64), np.full(len(nodes), -1)
                slots[some] = np.arange(len(some))
                split = np.flatnonzero(gain > 1e-9)
                parent, child = np.array(some)[split], len(nodes) + 2 * np.arange(len(split))
                first[parent] = child
                nodes[parent, :4] = np.stack([feature[split], self.edges[feature[split], code[split]], child, child + 1], 1)
                nodes[parent, 5] = gain[split]
                if alike:
                    for k, n in zip(split, child.tolist()):
                        half = n + int(sides[1][2, k] < sides[0][2, k]), sums[:, k]
                        above |= {n: half, n + 1: half}
                added = leaves(*np.stack(sides, -1)[:, split].reshape(3, -1))
                large = (added[:, 6] > 2 * leaf_rows - 0.5) & (added[:, 7] >= 2 * leaf_weight)
                following += (len(nodes) + np.flatnonzero(large)).tolist()
                nodes = np.concatenate([nodes, added])
                old = at.take(moving)
                go = np.flatnonzero(first.take(old) >= 0)
                rows, old = moving[go], old[go]
                slot = slots.take(old)
                at[rows] = first.take(old) + (self.by_row.take(rows * len(self.cuts) + feature.take(slot)) > code.take(slot))
                moved.append(rows)
            level, moving = following, np.concatenate([moving[:0], *moved])
        return nodes, at


def boosted(grower: Grower, y: np.ndarray, w: np.ndarray, p: dict, seed: int, task: int) -> Iterator[tuple]:
    """Trees, with the leaf of each row, that follow the gradient of the logistic loss, after a single leaf with the log-odds of all rows.

    Values are halved: Spark's boosted trees give the probability 1 / (1 + exp(-2 * sum)).  Rows without weight are
    only led to their leaves.
    """
    size = len(grower.cuts)
    ones, rows = grower.total(np.array([(y * w).sum(), w.sum()]))
    share = np.clip(ones / max(rows, 1e-12), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(y), base)
    yield np.array([[-1, 0.0, -1, -1, base / 2, -1.0, rows, rows]]), np.zeros(len(y), np.int64)
    for t in range(p["numTrees"]):
        shared, own = np.random.default_rng([seed, t]), np.random.default_rng([seed, t, task])
        chosen = np.sort(shared.permutation(size)[:max(1, round(p["featureShare"] * size))])[None]
        take = ((own.random(len(y)) < p["subsamplingRate"]) & (w > 0)).astype(float)
        prob = 1 / (1 + np.exp(-margin))
        stats = np.stack([(prob - y) * w * take, prob * (1 - prob) * w * take, take])
        (tree, at), = together([grower.tree(stats, p["maxDepth"], lambda k: np.repeat(chosen, k, 0), p["l2"], 1,
                                            p["minChildWeight"], alike=True)], grower.total)
        tree[:, 4] *= p["stepSize"]
        margin += tree[at, 4]
        tree[:, 4] /= 2
        yield tree, at


def forest(grower: Grower, y: np.ndarray, w: np.ndarray, p: dict, seed: int, task: int) -> Iterator[tuple]:
    """Trees, with the leaf of each row, over rows drawn with replacement; every node chooses among features of its own.  Values are class shares."""
    size = len(grower.cuts)
    share, w = p["featureSubsetStrategy"], np.rint(w * STEPS) / STEPS
    wanted = {"sqrt": size ** 0.5, "all": size}.get(share) or float(share) * size

    def one(t: int) -> Generator:
        shared, own = np.random.default_rng([seed, t]), np.random.default_rng([seed, t, task])
        drawn = own.poisson(1.0, len(y)) * (w > 0.0)
        return grower.tree(np.stack([-y * w * drawn, w * drawn, drawn]), p["maxDepth"],
                           lambda k: np.nonzero(shared.random((k, size)).argsort(1) < max(1, int(wanted)))[1].reshape(k, -1),
                           0.0, p["minInstancesPerNode"], 0.0)

    for first in range(0, p["numTrees"], TREES_AT_ONCE):
        several = range(first, min(first + TREES_AT_ONCE, p["numTrees"]))
        yield from together([one(t) for t in several], grower.total)


GROW = {"boosted_trees": boosted, "random_forest": forest}


def grown_nodes(data: DataFrame, family: str, params: dict, label: str, weight: str | None = None, seed: int = 42,
                rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """The nodes of all trees fitted on ``data``, as one row each."""
    cuts = cut_points(data.withColumn("_all", F.lit(0)), "_all")[0]
    tasks = max(1, -(-data.count() // rows_a_task))

    def fit(batches):
        context = BarrierTaskContext.get() if tasks > 1 else None

        def total(part: np.ndarray) -> np.ndarray:
            if context is None:
                return part
            texts = context.allGather(base64.b64encode(part.tobytes()).decode())
            return sum(np.frombuffer(base64.b64decode(t)) for t in texts).reshape(part.shape)

        grower, y, w = Grower(cuts, total, tasks), [np.zeros(0)], [np.zeros(0)]
        for b in batches:
            if len(b):
                grower.add(bin_numbers(cuts, b["x"]))
                y.append(b["y"].to_numpy(float))
                w.append(b["w"].to_numpy(float))
        task = TaskContext.get().partitionId()
        for t, (nodes, _) in enumerate(GROW[family](grower, np.concatenate(y), np.concatenate(w), params, seed, task)):
            if task == 0:
                out = pd.DataFrame(nodes, columns=["feature", "threshold", "left", "right", "value", "gain", "rows", "weight"])
                yield out.assign(tree=t, node=range(len(out)))[[c.split()[0] for c in NODE.split(", ")]]

    rows = data.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"),
                       (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("w"))
    return rows.repartition(tasks).mapInPandas(fit, NODE, barrier=tasks > 1)


def held_out_scores(rows: DataFrame, family: str, settings: list[dict], label: str, seed: int = 42) -> DataFrame:
    """Scores by trees of the rows with ``held_out``, for each of the ``settings`` (``draw``) and each fold ``k``."""
    cuts = cut_points(rows.where(~F.col("held_out")), "k")

    def scores(p: dict, k: int, x: pd.Series, y: np.ndarray, w: np.ndarray) -> np.ndarray:
        grower = Grower(cuts[k])
        grower.add(np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1))
        score = sum(nodes[at, 4] for nodes, at in GROW[family](grower, y, w, p, seed, 0))
        return 1 / (1 + np.exp(-2 * score)) if family == "boosted_trees" else score / p["numTrees"]

    def binned(batches):
        for b in batches:
            for k, part in b.groupby("k"):
                yield part.assign(x=[c.tobytes() for c in bin_numbers(cuts[k], part["x"])])

    columns = "k int, held_out boolean, w double, y double, x binary, order long"
    return fitted_in_tasks(rows, settings, list(cuts), label, scores, lambda r: r.mapInPandas(binned, columns))


def fitted_in_tasks(rows: DataFrame, settings: list[dict], folds: list[int], label: str, scores: Callable,
                    packed: Callable[[DataFrame], DataFrame] = lambda r: r) -> DataFrame:
    """Fit each of the ``settings`` on each fold in a task of its own: ``draw``, ``k``, label and score of held-out rows.

    ``rows`` holds every fold's training and held-out rows with their ``features`` and class weight ``w``, which
    settings with a balanced ``class_weight`` use.  ``scores`` takes a setting, a fold, features, labels and weights
    and gives every row's score; held-out rows have no weight.  ``packed`` may shorten the features, which are sent to
    every setting.  A fold must not be larger than a task can hold.
    """
    def fit(batches):
        held = [b for b in batches if len(b)]
        for (draw, k), b in pd.concat(held).groupby(["draw", "k"]) if held else ():
            p = settings[draw]
            b = b.sort_values("order", ignore_index=True)
            out = b["held_out"].to_numpy(bool)
            weight = np.where(out, 0.0, b["w"] if p.get("class_weight") == "balanced" else 1.0)
            score = scores(p, k, b["x"], np.where(out, 0.0, b["y"]), weight)
            yield pd.DataFrame({"draw": draw, "k": k, label: b["y"], "score": score})[out]

    once = packed(rows.select(F.col("k").cast("int").alias("k"), "held_out", F.col("w").cast("double").alias("w"),
                              F.col(label).cast("double").alias("y"), vector_to_array("features").alias("x"),
                              F.xxhash64(vector_to_array("features"), label).alias("order")))
    # Each model has its own partition, and those with the most work come first.
    work = sorted(range(len(settings)), key=lambda i: -settings[i].get("numTrees", 1) * settings[i].get("maxDepth", 1))
    place = F.array_position(F.array(*map(F.lit, work)), F.col("draw")) - 1
    fold = F.array_position(F.array(*map(F.lit, folds)), F.col("k")) - 1
    return once.withColumn("draw", F.explode(F.array(*map(F.lit, range(len(settings)))))) \
        .repartitionById(len(settings) * len(folds), (place * len(folds) + fold).cast("int")) \
        .mapInPandas(fit, f"draw int, k int, `{label}` double, score double")


class HistogramTrees:
    """Estimator of one family; ``fit`` returns Spark's own model class with the grown trees."""

    def __init__(self, family: str, params: dict, label: str, seed: int = 42, weight: str | None = None):
        self.family, self.params, self.label, self.seed, self.weight = family, params, label, seed, weight

    def fit(self, data: DataFrame):
        spark = data.sparkSession
        path = scratch_dir(spark, "grown-trees")
        boosting = self.family == "boosted_trees"
        value, rows, weight = F.col("value"), F.col("rows"), F.col("weight")
        stats = F.array(rows, rows * value, rows * value * value) if boosting \
            else F.array(weight * (1 - value), weight * value)
        split = F.struct(F.col("feature").alias("featureIndex"),
                         F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
                         .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
        grown_nodes(data, self.family, self.params, self.label, self.weight, self.seed).select(
            F.col("tree").alias("treeID"), F.struct(
                F.col("node").alias("id"),
                (value if boosting else (value > 0.5).cast("double")).alias("prediction"),
                (F.lit(0.0) if boosting else 2 * value * (1 - value)).alias("impurity"), stats.alias("impurityStats"),
                rows.cast("long").alias("rawCount"), "gain", F.col("left").alias("leftChild"),
                F.col("right").alias("rightChild"), split.alias("split")).alias("nodeData")).write.parquet(f"{path}/data")
        trees = self.params["numTrees"] + boosting
        size = len(data.first()["features"])
        model, tree = ("classification.GBTClassificationModel", "regression.DecisionTreeRegressionModel") if boosting \
            else ("classification.RandomForestClassificationModel", "classification.DecisionTreeClassificationModel")

        impurity = {"impurity": "variance" if boosting else "gini"}

        def about(kind: str, settings: dict, **more) -> str:
            return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version,
                               "uid": f"{self.family}_{uuid.uuid4().hex[:12]}", "paramMap": settings, "defaultParamMap": {}, **more})

        sizes = {"numFeatures": size, "numTrees": trees} | ({} if boosting else {"numClasses": 2})
        spark.range(1).select(F.lit(about(model, impurity | ({} if boosting else {"numTrees": trees}), **sizes))).coalesce(1).write.text(f"{path}/metadata")
        spark.range(0, trees, 1, 1).select(F.col("id").cast("int").alias("_1"), F.lit(about(
            tree, impurity, numFeatures=size, **({} if boosting else {"numClasses": 2}))).alias("_2"), F.lit(1.0).alias("_3")) \
            .write.parquet(f"{path}/treesMetadata")
        return (GBTClassificationModel if boosting else RandomForestClassificationModel).load(path)


pickle_by_value(__name__)
