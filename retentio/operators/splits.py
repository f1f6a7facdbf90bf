"""Person-grouped, label-stratified folds and the time-aware split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.config import PERSON, REGISTRATION_KEY
from retentio.functions.ordering import prefix_sums


def grouped_folds(df: DataFrame, label: str, k: int = 5, seed: int = 42, person: str = PERSON,
                  keys: Sequence[str] = REGISTRATION_KEY) -> DataFrame:
    """Assign every registration a fold in 0..k-1 so that no person is in two folds.

    People are stratified by their label profile (registrations, positives), ordered
    by a seeded hash of the person id inside each stratum, and dealt round-robin in
    one global order, so every fold gets an equal share of each stratum.  The hash
    and the distributed row number make the assignment reproducible for a seed and
    independent of partitioning.  Fold 0 is the test split.
    """
    people = df.groupBy(person).agg(F.count(F.lit(1)).alias("_r"), F.sum(F.col(label)).alias("_p")) \
        .withColumn("_h", F.xxhash64(F.lit(seed), F.col(person)))
    ordered = prefix_sums(people, [F.col("_r").asc(), F.col("_p").asc(), F.col("_h").asc(), F.col(person).asc()],
                          [], row_number="_pos")
    folds = ordered.select(person, ((F.col("_pos") - 1) % k).cast("int").alias("fold"))
    return df.join(folds, person, "inner").select(
        *keys, "fold", F.when(F.col("fold") == 0, "test").otherwise("train").alias("split"))


def time_aware(registrations: DataFrame, period_col: str, test_period: str, person: str = PERSON,
               keys: Sequence[str] = REGISTRATION_KEY) -> DataFrame:
    """Train on every other period; test on the test period less anyone seen in training."""
    train = registrations.where(F.col(period_col) != test_period)
    test = registrations.where(F.col(period_col) == test_period) \
        .join(train.select(person).distinct(), person, "left_anti")
    return (train.select(*keys, F.lit("train").alias("split"))
            .unionByName(test.select(*keys, F.lit("test").alias("split"))))
