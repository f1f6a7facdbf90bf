"""Score evaluation: capacity thresholds, rank metrics, curves, calibration and breakdowns.

Every operator takes a scored DataFrame (a score column and a 0/1 label column)
and optional ``by`` columns, so one job covers every batch, model or fold.  Rank
metrics run on counts per distinct score, ranked with the range-partitioned
helpers in ``retentio.functions.ordering``; no global window is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.ordering import (prefix_sums, quantiles_from_counts, rank_counts,
                                         value_counts)


def ratio(num: Column, den: Column, default: float | None = None) -> Column:
    """num / den as double; ``default`` (null if None) when den is 0 or null."""
    fallback = F.lit(default).cast("double") if default is not None else F.lit(None).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(num.cast("double") / den)


def capacity_thresholds(df: DataFrame, score: str, by: Sequence[str], capacity: float = 0.25,
                        name: str = "threshold") -> DataFrame:
    """Per group: n, the linearly interpolated quantile at 1 - capacity, and n_flagged (s >= t)."""
    by = list(by)
    counts = value_counts(df, score, by)
    q = quantiles_from_counts(counts, score, {name: 1.0 - capacity}, by)
    flagged = (counts.join(q.select(*by, name), by, "inner")
               .where(F.col(score) >= F.col(name))
               .groupBy(*by).agg(F.sum("n").alias("n_flagged")))
    return (q.join(flagged, by, "left")
            .select(*by, "n", name, F.coalesce("n_flagged", F.lit(0)).cast("long").alias("n_flagged")))


def threshold_value(df: DataFrame, score: str, capacity: float = 0.25) -> Column:
    """The overall capacity threshold as a scalar-subquery column."""
    q = quantiles_from_counts(value_counts(df.withColumn("_g", F.lit(0)), score, ["_g"]), score,
                              {"t": 1.0 - capacity}, ["_g"])
    return q.select("t").scalar()


def flag_at_capacity(df: DataFrame, score: str, by: Sequence[str], capacity: float = 0.25,
                     flag: str = "flag", threshold: str = "threshold") -> DataFrame:
    """Add the group's capacity threshold and ``flag = score >= threshold`` to every row.

    The thresholds table has one row per group and is joined on the group keys
    (a single-row scalar subquery when there are no groups).
    """
    by = list(by)
    if by:
        t = capacity_thresholds(df, score, by, capacity, threshold).select(*by, threshold)
        out = df.join(t, by, "left")
    else:
        out = df.withColumn(threshold, threshold_value(df, score, capacity))
    return out.withColumn(flag, F.col(score) >= F.col(threshold))


def with_overall(counts: DataFrame, group: str, keys: Sequence[str], sums: Sequence[str],
                 label: str = "all") -> DataFrame:
    """Append an overall group ``label`` to a count table by summing the counts over groups."""
    total = counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]) \
        .withColumn(group, F.lit(label))
    return counts.unionByName(total.select(*counts.columns))


def _score_counts(df: DataFrame, score: str, label: str, by: Sequence[str], overall: str | None,
                  group: str | None) -> tuple[DataFrame, list[str]]:
    by = list(by)
    counts = value_counts(df, score, by, {
        "pos": F.when(F.col(label) == 1, 1).otherwise(0),
        "neg": F.when(F.col(label) == 1, 0).otherwise(1)}).drop("n")
    if overall is not None:
        assert group and by == [group]
        counts = with_overall(counts, group, [score], ["pos", "neg"], overall)
    return counts, by


def auc(df: DataFrame, score: str, label: str, by: Sequence[str] = (), overall: str | None = None) -> DataFrame:
    """ROC AUC per group: P(positive scores higher than negative), ties counting one half.

    Null with one class.  ``overall`` adds a row for all groups together under that
    name (``by`` must then be a single column).
    """
    counts, by = _score_counts(df, score, label, by, overall, by[0] if overall else None)
    ranked = prefix_sums(counts, [F.col(score).asc()], ["neg"], by)
    below = F.col("cum_neg") - F.col("neg")
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("long").alias("n"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum(F.col("pos") * (below.cast("double") + 0.5 * F.col("neg"))).alias("_wins"))
    negatives = F.col("n") - F.col("positives")
    return agg.select(*by, "n", "positives",
                      F.when((F.col("positives") > 0) & (negatives > 0),
                             F.col("_wins") / (F.col("positives").cast("double") * negatives)).alias("auc"))


def average_precision(df: DataFrame, score: str, label: str, by: Sequence[str] = (),
                      overall: str | None = None) -> DataFrame:
    """Sum over distinct descending scores of (recall step) x precision; null with no positive."""
    counts, by = _score_counts(df, score, label, by, overall, by[0] if overall else None)
    ranked = prefix_sums(counts, [F.col(score).desc()], ["pos", "neg"], by, with_totals=True)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = ranked.groupBy(*by).agg(
        F.first("tot_pos").alias("_p"),
        F.sum(ratio(F.col("pos"), F.col("tot_pos"), 0.0) * precision).alias("_ap"))
    return agg.select(*by, F.when(F.col("_p") > 0, F.col("_ap")).alias("ap"))


def confusion(df: DataFrame, label: str, flag: str, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn per group."""
    y, f = F.col(label) == 1, F.col(flag)
    return df.groupBy(*by).agg(
        F.count_if(y & f).alias("tp"), F.count_if(~y & f).alias("fp"),
        F.count_if(~y & ~f).alias("tn"), F.count_if(y & ~f).alias("fn"))


def classification_metrics(df: DataFrame, score: str, label: str, flag: str,
                           by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts, Brier score, flag rate, recall, precision, F1 and accuracy.

    A ratio with a zero divisor is 0.
    """
    y, f = F.col(label) == 1, F.col(flag)
    agg = df.groupBy(*by).agg(
        F.count_if(y & f).alias("tp"), F.count_if(~y & f).alias("fp"),
        F.count_if(~y & ~f).alias("tn"), F.count_if(y & ~f).alias("fn"),
        F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    recall = ratio(tp, tp + fn, 0.0)
    precision = ratio(tp, tp + fp, 0.0)
    return agg.select(
        *by, "tp", "fp", "tn", "fn", "brier",
        ratio(tp + fp, n, 0.0).alias("flag_rate"), recall.alias("recall"),
        precision.alias("precision"),
        ratio(F.lit(2) * precision * recall, precision + recall, 0.0).alias("f1"),
        ratio(tp + tn, n, 0.0).alias("accuracy"))


def curve_points(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """ROC and precision-recall points at every distinct score t (flag = score >= t)."""
    by = list(by)
    ranked = rank_counts(df, score, label, by, descending=True)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return ranked.select(*by, F.col(score).alias("threshold"), tp.cast("long").alias("tp"),
                         fp.cast("long").alias("fp"),
                         ratio(tp, F.col("tot_pos"), 0.0).alias("tpr"),
                         ratio(fp, F.col("tot_neg"), 0.0).alias("fpr"),
                         ratio(tp, tp + fp).alias("precision"))


def calibration_bins(df: DataFrame, score: str, label: str, q: int = 10) -> DataFrame:
    """Reliability table on quantile bins of the score.

    Edges are the interpolated quantiles at 0, 1/q, ..., 1 with repeats kept once;
    bins are right-closed, the first also holding its lower edge.  One row per non-empty
    bin, numbered from 1 in ascending order: n, mean score, mean label.
    """
    counts = value_counts(df.withColumn("_g", F.lit(0)), score, ["_g"], {
        "pos": F.col(label).cast("long"), "ssum": F.col(score)})
    probs = {f"q{i}": i / q for i in range(q + 1)}
    edges = quantiles_from_counts(counts.select("_g", score, "n"), score, probs, ["_g"])
    edge_array = edges.select(F.array_distinct(F.array_sort(F.array(*[F.col(k) for k in probs])))
                              .alias("edges"))
    binned = counts.withColumn("_edges", edge_array.scalar()).withColumn(
        "bin", F.greatest(F.lit(1), F.size(F.filter("_edges", lambda x: x < F.col(score)))).cast("int"))
    filled = binned.groupBy("bin").agg(
        F.sum("n").alias("n"),
        (F.sum("ssum") / F.sum("n")).alias("predicted"),
        (F.sum("pos") / F.sum("n")).alias("observed"))
    in_order = Window.partitionBy(F.lit(0)).orderBy("bin")      # at most q rows
    return filled.withColumn("bin", F.row_number().over(in_order))


def capacity_curve(df: DataFrame, score: str, label: str, tie_keys: Sequence[str],
                   shares: Sequence[float] | None = None) -> DataFrame:
    """Recall and precision of the top k = round-half-even(share * n) rows.

    Rows are ordered by score descending, ties by ``tie_keys`` ascending; the
    position and running positives come from the range-partitioned prefix sums.
    """
    shares = shares if shares is not None else [i / 100 for i in range(5, 61, 5)]
    spark = df.sparkSession
    ordered = prefix_sums(df.select(score, label, *tie_keys).withColumn("_y", F.col(label).cast("long")),
                          [F.col(score).desc(), *[F.col(k).asc() for k in tie_keys]],
                          ["_y"], row_number="_pos", with_totals=True)
    grid = spark.createDataFrame([(float(s),) for s in shares], "share double")
    totals = ordered.agg(F.struct(F.max("tot_rows").alias("n"), F.max("tot__y").alias("p")).alias("t"))
    t = totals.scalar()
    ks = grid.select("share", F.bround(F.col("share") * t["n"], 0).cast("long").alias("k"),
                     t["p"].alias("p"))
    hits = ordered.select(F.col("_pos").alias("k"), F.col("cum__y").alias("hits"))
    joined = ks.join(hits, "k", "left")
    hit = F.coalesce(F.col("hits"), F.lit(0))
    return joined.select("share", "k", ratio(hit, F.col("p"), 0.0).alias("recall"),
                         ratio(hit, F.col("k"), 0.0).alias("precision"))


def risk_bands(df: DataFrame, score: str, label: str, threshold: Column,
               fixed_edges: Sequence[float] = (0.0, 0.2, 0.4, 0.8)) -> DataFrame:
    """Rows per left-closed risk band [a, b), the last closed at 1; empty bands kept.

    Edges are the fixed ones plus ``threshold`` (a scalar column), sorted, repeats dropped.
    """
    spark = df.sparkSession
    edge_list = spark.range(1).select(F.array(*[F.lit(float(x)) for x in fixed_edges], threshold).alias("e")) \
        .select(F.array_distinct(F.array_sort("e")).alias("e"))
    edges = edge_list.scalar()
    counts = df.groupBy(score).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("pos"))
    with_band = counts.withColumn("_edges", edges).withColumn(
        "band_lower", F.element_at(F.col("_edges"),
                                   F.greatest(F.lit(1), F.size(F.filter("_edges", lambda x: x <= F.col(score))))))
    per_band = with_band.groupBy("band_lower").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    bands = spark.range(1).select(F.explode(edges).alias("band_lower"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return (bands.join(per_band, "band_lower", "left")
            .select("band_lower", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    ratio(F.col("pos"), F.col("n")).alias("observed_rate"),
                    ratio(F.coalesce("n", F.lit(0)), total, 0.0).alias("share")))


def group_value(col: str, missing: str = "Missing") -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(missing))


def stack_attributes(df: DataFrame, attributes: Sequence[str], keep: Sequence[str],
                     name: str = "attribute", value: str = "group_value",
                     missing: str | None = "Missing", overall: str | None = None) -> DataFrame:
    """Long form: one row per input row and attribute, with the attribute's value.

    Nulls become ``missing`` (or stay null when it is None).  ``overall`` adds an
    attribute of that name whose value is the same text, covering all rows.
    """
    items = []
    for a in attributes:
        v = F.col(a).cast("string")
        if missing is not None:
            v = F.coalesce(v, F.lit(missing))
        items.append(F.struct(F.lit(a).alias(name), v.alias(value)))
    if overall is not None:
        items.append(F.struct(F.lit(overall).alias(name), F.lit(overall).alias(value)))
    return df.select(*keep, F.explode(F.array(*items)).alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")


def cohort_breakdown(df: DataFrame, score: str, label: str, flag: str, dimensions: Sequence[str],
                     withdrawn: Column, suppress_below: int = 10) -> DataFrame:
    """Per dimension and value: n, outcome rates, mean risk and flag rate, plus an 'all' row.

    Cells with fewer than ``suppress_below`` rows keep their count, null every rate
    and set ``suppressed``.
    """
    base = df.select(score, label, F.col(flag).cast("int").alias("_f"), withdrawn.cast("int").alias("_w"),
                     *dimensions)
    long = stack_attributes(base, dimensions, [score, label, "_f", "_w"], "dimension", "value",
                            missing="Missing", overall="all")
    agg = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(label).alias("nc"), F.avg("_w").alias("wd"),
        F.avg(score).alias("mr"), F.avg("_f").alias("fr"))
    small = F.col("n") < suppress_below

    def keep(c: str) -> Column:
        return F.when(small, F.lit(None).cast("double")).otherwise(F.col(c))

    return agg.select("dimension", "value", "n", keep("nc").alias("non_completion_rate"),
                      keep("wd").alias("withdrawn_rate"), keep("mr").alias("mean_risk"),
                      keep("fr").alias("flag_rate"), small.alias("suppressed"))


def capacity_curve_by_threshold(df: DataFrame, score: str, label: str, shares) -> DataFrame:
    """Recall, precision and flag rate when flagging score >= the interpolated quantile at 1 - share,
    for each share (the threshold form of the capacity curve; ties may flag more than the share)."""
    counts = value_counts(df.withColumn("_g", F.lit(0)), score, ["_g"], {"pos": F.col(label).cast("long")})
    probs = {f"t{i}": 1.0 - float(s) for i, s in enumerate(shares)}
    q = quantiles_from_counts(counts.select("_g", score, "n"), score, probs, ["_g"])
    grid = q.select(F.explode(F.array(*[F.struct(F.lit(float(s)).alias("share"), F.col(f"t{i}").alias("threshold"))
                                        for i, s in enumerate(shares)])).alias("e")).select("e.*")
    joined = F.broadcast(grid).crossJoin(counts.select(score, "n", "pos"))
    agg = joined.groupBy("share", "threshold").agg(
        F.sum(F.when(F.col(score) >= F.col("threshold"), F.col("n")).otherwise(0)).alias("flagged"),
        F.sum(F.when(F.col(score) >= F.col("threshold"), F.col("pos")).otherwise(0)).alias("hits"),
        F.sum("n").alias("rows"), F.sum("pos").alias("positives"))
    return agg.select("share", "threshold", ratio(F.col("hits"), F.col("positives"), 0.0).alias("recall"),
                      ratio(F.col("hits"), F.col("flagged"), 0.0).alias("precision"),
                      ratio(F.col("flagged"), F.col("rows"), 0.0).alias("flag_rate"))
