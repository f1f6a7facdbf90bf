"""Explanation summaries over per-feature contributions (maps of feature to log-odds effect)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.ordering import quantiles_from_counts, value_counts


def top_reasons(df: DataFrame, id_col: str, contributions: str, k: int = 3) -> DataFrame:
    """Per id the k entries with the largest absolute effect (ties by feature name), with direction.

    Sorting happens inside each row's own array, so no shuffle is needed.
    """
    entries = F.transform(F.map_entries(F.col(contributions)),
                          lambda e: F.struct(F.negative(F.abs(e["value"])).alias("o"), e["key"].alias("feature"),
                                             e["value"].alias("effect")))
    top = F.slice(F.array_sort(entries), 1, k)
    return df.select(id_col, F.posexplode(top).alias("pos", "e")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("position"), F.col("e.feature").alias("feature"),
        F.col("e.effect").alias("effect"),
        F.when(F.col("e.effect") > 0, "raises").otherwise("lowers").alias("direction"))


def global_importance(df: DataFrame, group: Column, contributions: str, group_name: str) -> DataFrame:
    """Mean |effect| and mean effect per group and feature, ranked within the group."""
    long = df.select(group.alias(group_name), F.explode(F.col(contributions)).alias("feature", "effect"))
    agg = long.groupBy(group_name, "feature").agg(F.avg(F.abs("effect")).alias("mean_abs"),
                                                  F.avg("effect").alias("mean_effect"))
    w = Window.partitionBy(group_name).orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def effect_curves(long: DataFrame, bands: int = 8, min_cell: int = 10,
                  fixed_cuts: dict[str, Sequence[float]] | None = None) -> DataFrame:
    """Mean effect per value band of each feature.

    ``long`` has columns feature, x (value, null when missing) and v (effect).  Bands
    are the distinct interpolated quantiles at 0, 1/bands, ..., 1 of x per feature
    (or ``fixed_cuts`` for a feature), right-closed with the lowest edge included.
    Bands with fewer than ``min_cell`` rows are dropped; a missing band (x null) is
    kept when it has at least ``min_cell`` rows.
    """
    fixed_cuts = fixed_cuts or {}
    present = long.where(F.col("x").isNotNull())
    probs = {f"q{i}": i / bands for i in range(bands + 1)}
    edges = quantiles_from_counts(value_counts(present, "x", ["feature"]), "x", probs, ["feature"]) \
        .select("feature", F.array_distinct(F.array_sort(F.array(*[F.col(k) for k in probs]))).alias("_edges"))
    if fixed_cuts:
        fixed = F.create_map(*[x for f, cuts in fixed_cuts.items()
                               for x in (F.lit(f), F.array(*[F.lit(float(c)) for c in cuts]))])
        edges = edges.withColumn("_edges", F.coalesce(F.try_element_at(fixed, F.col("feature")), F.col("_edges")))
    banded = present.join(edges, "feature", "inner").withColumn(
        "band", F.greatest(F.lit(1), F.size(F.filter("_edges", lambda e: e < F.col("x")))).cast("int"))
    agg = banded.groupBy("feature", "band").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.avg("v").alias("effect"),
        F.count(F.lit(1)).alias("learners"))
    missing = long.where(F.col("x").isNull()).groupBy("feature").agg(
        F.lit(None).cast("int").alias("band"), F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"), F.avg("v").alias("effect"), F.count(F.lit(1)).alias("learners"))
    return agg.unionByName(missing).where(F.col("learners") >= min_cell) \
        .withColumn("missing", F.col("band").isNull())
