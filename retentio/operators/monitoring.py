"""Drift and batch monitoring: PSI, Wasserstein and Jensen-Shannon distances, alerts and roll-ups."""

from __future__ import annotations


from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.ordering import exact_quantiles, prefix_sums

SHARE_FLOOR = 1e-6


def psi(values: DataFrame, score: str, group: str, reference: str, bins: int = 10) -> DataFrame:
    """Population stability of each group's scores against the reference group.

    Edges are the reference's interpolated quantiles at 1/bins .. (bins-1)/bins with
    infinite outer edges; bins are left-closed; shares are floored at 1e-6.  One row
    per non-reference group with its row count and psi.
    """
    spark = values.sparkSession
    probs = {f"q{i}": i / bins for i in range(1, bins)}
    ref = values.where(F.col(group) == reference)
    edges = exact_quantiles(ref, score, probs).select(F.array(*[F.col(k) for k in probs]).alias("e"))
    binned = values.withColumn("_edges", edges.scalar()).withColumn(
        "bin", F.size(F.filter("_edges", lambda e: e <= F.col(score))))
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy(group).agg(F.sum("c").alias("n"))
    dense = totals.crossJoin(F.broadcast(spark.range(bins).select(F.col("id").cast("int").alias("bin"))))
    shares = dense.join(counts, [group, "bin"], "left").select(
        group, "bin", "n", F.greatest(F.coalesce(F.col("c"), F.lit(0)) / F.col("n"), F.lit(SHARE_FLOOR)).alias("a"))
    e = shares.where(F.col(group) == reference).select("bin", F.col("a").alias("e"))
    cur = shares.where(F.col(group) != reference).join(F.broadcast(e), "bin", "inner")
    return cur.groupBy(group).agg(F.first("n").alias("n"),
                                  F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"))


def wasserstein(long: DataFrame, feature: str, value: str, side: str) -> DataFrame:
    """First Wasserstein distance between the 'ref' and 'cur' sides per feature, divided by the
    reference population sd.  ``long`` has feature, value (non-null) and side columns."""
    counts = long.groupBy(feature, value).agg(
        F.count_if(F.col(side) == "ref").alias("r"), F.count_if(F.col(side) == "cur").alias("c"))
    return wasserstein_from_counts(counts, feature, value)


def wasserstein_from_counts(counts: DataFrame, feature: str, value: str) -> DataFrame:
    """The same distance from a table of distinct values with reference and current counts r, c."""
    ranked = prefix_sums(counts, [F.col(value).asc()], ["r", "c"], [feature], row_number="_i", with_totals=True)
    nxt = ranked.select(feature, (F.col("_i") - 1).alias("_i"), F.col(value).alias("_next"))
    steps = ranked.join(nxt, [feature, "_i"], "left")
    gap = F.coalesce(F.col("_next") - F.col(value), F.lit(0.0))
    # A side without values has no distribution, and the distance is null.
    diff = F.abs(F.try_divide("cum_r", "tot_r") - F.try_divide("cum_c", "tot_c"))
    w = steps.groupBy(feature).agg(F.sum(gap * diff).alias("w"))
    ref_counts = counts.where(F.col("r") > 0)
    means = ref_counts.groupBy(feature).agg((F.sum(F.col("r") * F.col(value)) / F.sum("r")).alias("_mean"))
    ref = ref_counts.join(means, feature).groupBy(feature).agg(
        F.sqrt(F.sum(F.col("r") * (F.col(value) - F.col("_mean")) ** 2) / F.sum("r")).alias("sd"))
    return w.join(ref, feature, "inner").select(feature, F.try_divide("w", "sd").alias("distance"))


def jensen_shannon(long: DataFrame, feature: str, category: str, side: str) -> DataFrame:
    """Jensen-Shannon distance (natural log) between the category frequencies of the two sides."""
    cat = F.coalesce(F.col(category), F.lit("\u0000null"))
    counts = long.groupBy(feature, cat.alias("_cat")).agg(
        F.count_if(F.col(side) == "ref").alias("r"), F.count_if(F.col(side) == "cur").alias("c"))
    from pyspark.sql import Window
    w = Window.partitionBy(feature)
    p = F.col("r") / F.sum("r").over(w)
    q = F.col("c") / F.sum("c").over(w)
    shares = counts.select(feature, p.alias("p"), q.alias("q"))
    m = (F.col("p") + F.col("q")) / 2

    def kl(x: Column) -> Column:
        return F.when(x > 0, x * F.log(x / m)).otherwise(F.lit(0.0))

    return shares.groupBy(feature).agg(F.sum(0.5 * kl(F.col("p")) + 0.5 * kl(F.col("q"))).alias("jsd")) \
        .select(feature, F.sqrt(F.greatest(F.col("jsd"), F.lit(0.0))).alias("distance"))


def severity_rank(level: Column) -> Column:
    return F.when(level == "high", 3).when(level == "medium", 2).when(level == "low", 1).otherwise(0)


def alerts(metrics: DataFrame, rules: Sequence[tuple[str, str, Column]], keys: Sequence[str]) -> DataFrame:
    """One row per key and raised alert: (level, code) for every rule whose condition holds."""
    items = [F.when(cond, F.struct(F.lit(level).alias("level"), F.lit(code).alias("code")))
             for level, code, cond in rules]
    return metrics.select(*keys, F.explode(F.array_compact(F.array(*items))).alias("a")) \
        .select(*keys, "a.level", "a.code")


def status_rollup(alerts_df: DataFrame, keys: Sequence[str], all_keys: DataFrame) -> DataFrame:
    """'alert' on any high alert, 'warning' on any other alert, else 'ok'."""
    worst = alerts_df.groupBy(*keys).agg(F.max(severity_rank(F.col("level"))).alias("_s"))
    s = F.coalesce(F.col("_s"), F.lit(0))
    return all_keys.join(worst, list(keys), "left").select(
        *keys, F.when(s >= 3, "alert").when(s >= 1, "warning").otherwise("ok").alias("status"))


