"""Imputation and scaling statistics fitted on training rows, and their application."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.ordering import exact_quantiles


def numeric_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: exact median of non-null values, has_nulls, and the mean and
    population standard deviation after imputing nulls with the median."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                                         for f in features])).alias("e")).select("e.*")
    med = exact_quantiles(long, "v", {"median": 0.5}, ["feature"]).select("feature", "median")
    filled = long.join(F.broadcast(med), "feature", "left") \
        .withColumn("x", F.coalesce(F.col("v"), F.col("median")))
    stats = filled.groupBy("feature").agg(F.bool_or(F.col("v").isNull()).alias("has_nulls"),
                                          F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    return med.join(stats, "feature", "right").select("feature", "median", "has_nulls", "mean", "sd")


def apply_statistics(df: DataFrame, stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Impute with the median, add a missing indicator for features that had nulls, and
    scale to zero mean and unit population sd (sd 0 leaves the centred value)."""
    rows = {r["feature"]: r for r in stats.collect()}
    out = df
    for f in features:
        r = rows[f]
        x = F.coalesce(F.col(f).cast("double"), F.lit(r["median"]))
        sd = r["sd"] or 1.0
        if r["has_nulls"]:
            out = out.withColumn(f"{f}_missing", F.col(f).isNull().cast("double"))
        out = out.withColumn(f, (x - F.lit(r["mean"])) / F.lit(sd))
    return out

