"""Tree contributions against Shapley values summed over all subsets of features."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd

from retentio.operators.contributions import leaf_paths, shapley_values

COLUMNS = ["tree", "node", "left", "right", "feature", "cut", "categories", "cover", "value"]
# Two made-up trees: the first asks feature 0 twice on one path, the second splits feature 2 by category.
NODES = pd.DataFrame([
    (0, 0, 1, 2, 0, [0.5], -1, 100.0, 0.0), (0, 1, 3, 4, 1, [2.0], -1, 60.0, 0.0), (0, 2, -1, -1, -1, [], -1, 40.0, 1.5),
    (0, 3, 5, 6, 0, [-1.0], -1, 45.0, 0.0), (0, 4, -1, -1, -1, [], -1, 15.0, -2.0),
    (0, 5, -1, -1, -1, [], -1, 5.0, 3.0), (0, 6, -1, -1, -1, [], -1, 40.0, 0.25),
    (1, 0, 1, 2, 2, [0.0, 2.0], 4, 80.0, 0.0), (1, 1, 3, 4, 1, [1.0], -1, 50.0, 0.0), (1, 2, -1, -1, -1, [], -1, 30.0, 0.7),
    (1, 3, -1, -1, -1, [], -1, 20.0, -0.4), (1, 4, -1, -1, -1, [], -1, 30.0, 0.9),
    (2, 0, -1, -1, -1, [], -1, 80.0, 0.125)], columns=COLUMNS)


def expected(x, known) -> float:
    """The trees' value of ``x`` when only the features in ``known`` are known."""
    def down(at, n):
        if n.left < 0:
            return n.value
        left, right = at[n.left], at[n.right]
        if n.feature not in known:
            return (left.cover * down(at, left) + right.cover * down(at, right)) / n.cover
        goes_left = x[n.feature] in n.cut if n.categories >= 0 else x[n.feature] <= n.cut[0]
        return down(at, left if goes_left else right)
    trees = [{n.node: n for n in t.itertuples()} for _, t in NODES.groupby("tree")]
    return sum(down(at, at[0]) for at in trees)


def test_contributions_equal_the_sum_over_all_subsets():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=60), rng.integers(0, 4, 60), rng.integers(0, 4, 60), rng.normal(size=60)])
    groups, base = leaf_paths(NODES)
    found = shapley_values(x, groups)
    assert abs(base - expected(x[0], ())) < 1e-12
    for row, phi in zip(x, found):
        for f in range(4):
            others = [g for g in range(4) if g != f]
            value = sum(factorial(k) * factorial(3 - k) / factorial(4) * (expected(row, {*s, f}) - expected(row, s))
                        for k in range(4) for s in combinations(others, k))
            assert abs(phi[f] - value) < 1e-12


def test_no_rows_give_no_contributions():
    assert shapley_values(np.zeros((0, 4)), leaf_paths(NODES)[0]).shape == (0, 4)
