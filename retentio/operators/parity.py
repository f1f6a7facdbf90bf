"""Training a classifier whose recall differs little between groups, without using the group when it scores.

The best logistic model is sought among those that flag a fixed share of all rows and reach positives of every
group about equally often.  Each group has a multiplier, the price of missing its positives: a round fits the
model at the current prices, measures the groups' recall among the flagged rows, and raises the price where
recall lies below the mean.  A price may fall so low that a group's positives count as negatives.

Fits are Newton steps.  Spark adds up their equations over all rows, and each round starts from the last model,
so a round reads the rows a few times only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.portable import pickle_by_value

BINS = 20_000                # of scores from 0 to 1, when the flagged share is measured
STEPS = 30                   # Newton steps at most in one fit


class Round(NamedTuple):
    recall: dict[str, float]
    gap: float
    price: dict[str, float]      # weight of each group's positives; negatives weigh 1


class ParityModel(NamedTuple):
    coefficients: list[float]    # the intercept comes last
    rounds: list[Round]
    chosen: int                  # the round whose model this is

    def score(self, features: str = "features") -> Column:
        """Probability of the positive class for a vector column."""
        terms = F.zip_with(vector_to_array(F.col(features)), F.array(*map(F.lit, self.coefficients[:-1])), lambda a, b: a * b)
        return F.lit(1.0) / (1 + F.exp(-F.aggregate(terms, F.lit(self.coefficients[-1]), lambda a, b: a + b)))


def added_up(rows: DataFrame, size: int, part: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``part`` of features, labels and group numbers gives ``size`` numbers for some rows: their sums over all rows."""
    def run(batches):
        total = np.zeros(size)
        for b in batches:
            if len(b):
                total += part(np.stack(b["x"]), b["y"].to_numpy(), b["g"].to_numpy())
        at = np.flatnonzero(total)
        yield pd.DataFrame({"cell": at, "value": total[at]})

    sums = rows.mapInPandas(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size)
    out[sums["cell"]] = sums["value"]
    return out


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -500, 500)))


def fitted(rows: DataFrame, w: np.ndarray, price: np.ndarray, n: float, ridge: float) -> np.ndarray:
    """The logistic model at the given prices, sought from ``w`` on."""
    size = len(w)
    penalty = np.r_[np.full(size - 1, ridge), 1e-9]
    before, lowest = w, np.inf
    for _ in range(STEPS):
        def equations(x, y, g, w=w):
            cost = np.where(y == 1, price[g], 1.0)
            target, weight = np.where(cost < 0, 0, y), np.abs(cost)
            p = probability(x, w)
            x = np.column_stack([x, np.ones(len(x))])
            loss = -(weight * np.log(np.clip(np.where(target == 1, p, 1 - p), 1e-300, None))).sum()
            return np.r_[loss, x.T @ (weight * (p - target)), ((x.T * (weight * p * (1 - p))) @ x).ravel()]

        sums = added_up(rows, 1 + size + size * size, equations) / n
        loss = sums[0] + (penalty * w * w).sum() / 2
        if loss > lowest + 1e-12:                       # the step went too far: halve it
            w = (w + before) / 2
            continue
        before, lowest = w, loss
        step = np.linalg.solve(sums[1 + size:].reshape(size, size) + np.diag(penalty), sums[1: 1 + size] + penalty * w)
        w = w - step
        if np.abs(step).max() < 1e-4:
            break
    return w


def recall_parity_model(data: DataFrame, label: str, group: str, groups: Sequence[str], capacity: float,
                        limit: float = 0.01, rounds: int = 30, ridge: float = 1e-3, features: str = "features") -> ParityModel:
    """Fit until the recall of ``groups`` differs by ``limit`` or less when ``capacity`` of the rows are flagged.

    ``features`` is a vector column on a common scale.  Rows of other groups take no part.  Where the limit is not
    reached, for instance because no feature tells the groups apart, the model of the round with the smallest gap is
    returned; its rounds say so.  Groups without positives have no recall and are left out of the gap.
    """
    number = F.array_position(F.array(*map(F.lit, groups)), F.col(group)) - 1
    rows = data.where(F.col(group).isin(*groups)).select(
        vector_to_array(F.col(features)).alias("x"), F.col(label).cast("int").alias("y"), number.alias("g")).persist()
    try:
        first = rows.first()
        if first is None:
            raise ValueError("no rows of the given groups")
        counts = added_up(rows, 2 * len(groups), lambda x, y, g: np.bincount(2 * g + y, minlength=2 * len(groups)))
        n, positives = counts.sum(), counts[1::2]
        some = positives > 0
        if not some.any():
            raise ValueError("no positive rows")
        w, multiplier, rate = np.zeros(len(first["x"]) + 1), np.zeros(len(groups)), 4.0
        history, models, last = [], [], None
        for _ in range(rounds):
            # A unit of recall is worth the same in every group, so members of small groups weigh more.
            price = 1 + multiplier * positives.sum() / np.maximum(positives, 1) / some.sum()
            w = fitted(rows, w, price, n, ridge)

            def histogram(x, y, g, w=w):
                at = np.minimum((probability(x, w) * BINS).astype(int), BINS - 1)
                return np.bincount((2 * g + y) * BINS + at, minlength=2 * len(groups) * BINS)

            above = added_up(rows, 2 * len(groups) * BINS, histogram).reshape(-1, BINS)[:, ::-1].cumsum(1)
            flagged = above[:, np.searchsorted(above.sum(0), capacity * n)]
            recall = flagged[1::2] / np.maximum(positives, 1)
            gap = float(np.ptp(recall[some]))
            history.append(Round({k: float(r) for k, r, s in zip(groups, recall, some) if s}, gap,
                                 dict(zip(groups, map(float, price)))))
            models.append(w.tolist())
            if gap <= limit:
                break
            short = np.where(some, recall[some].mean() - recall, 0.0)
            if last is not None and short @ last < 0:   # the prices went past the balance
                rate /= 2
            multiplier, last = multiplier + rate * short, short
    finally:
        rows.unpersist()
    chosen = min(range(len(history)), key=lambda k: history[k].gap)
    return ParityModel(models[chosen], history, chosen)


pickle_by_value(__name__)
