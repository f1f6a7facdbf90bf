"""Fairness audit operators: group tables, gaps, heterogeneity tests, gates and thresholds.

Inputs are scored rows with a 0/1 label and a boolean flag.  Attributes are
stacked into long form once (``attribute``, ``group_value``) so every attribute is
audited by one aggregation; the per-group tables are small and every later step
works on them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.ordering import prefix_sums, value_counts
from retentio.functions.stats import chi2_sf
from retentio.operators.evaluation import ratio, stack_attributes


def group_table(df: DataFrame, label: str, flag: str, attributes: Sequence[str],
                min_positives: int = 100, by: Sequence[str] = (), missing: str | None = "Missing") -> DataFrame:
    """Per attribute and group: n, positives, selection rate, recall, FPR and precision.

    A zero divisor gives null.  ``gated`` marks groups with at least ``min_positives``
    positives.  Null attribute values form the group ``missing`` (rows are dropped
    when ``missing`` is None).
    """
    by = list(by)
    base = df.select(*by, F.col(label).cast("int").alias("_y"), F.col(flag).cast("boolean").alias("_f"),
                     *attributes)
    long = stack_attributes(base, attributes, [*by, "_y", "_f"], missing=missing)
    if missing is None:
        long = long.where(F.col("group_value").isNotNull())
    y, f = F.col("_y") == 1, F.col("_f")
    agg = long.groupBy(*by, "attribute", "group_value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y).alias("positives"),
        F.count_if(f).alias("flagged"), F.count_if(y & f).alias("tp"), F.count_if(~y & f).alias("fp"))
    neg = F.col("n") - F.col("positives")
    return agg.select(
        *by, "attribute", "group_value", "n", "positives",
        ratio(F.col("flagged"), F.col("n")).alias("selection_rate"),
        ratio(F.col("tp"), F.col("positives")).alias("recall"),
        ratio(F.col("fp"), neg).alias("fpr"),
        ratio(F.col("tp"), F.col("flagged")).alias("precision"),
        (F.col("positives") >= min_positives).alias("gated"),
        "tp", "flagged")


def attribute_summary(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per attribute, over gated groups: recall gap, parity difference, equalised odds,
    impact ratio, the number of gated groups and the ungated groups (ascending)."""
    by = list(by)
    g = F.col("gated")

    def over_gated(c: str, fn) -> Column:
        return fn(F.when(g, F.col(c)))

    agg = groups.groupBy(*by, "attribute").agg(
        F.count_if(g).cast("int").alias("n_gated"),
        (over_gated("recall", F.max) - over_gated("recall", F.min)).alias("recall_gap"),
        (over_gated("selection_rate", F.max) - over_gated("selection_rate", F.min)).alias("parity_difference"),
        (over_gated("fpr", F.max) - over_gated("fpr", F.min)).alias("_fpr_gap"),
        ratio(over_gated("selection_rate", F.min), over_gated("selection_rate", F.max)).alias("impact_ratio"),
        F.array_sort(F.collect_list(F.when(~g, F.col("group_value")))).alias("excluded"))
    return agg.select(*by, "attribute", "n_gated", "recall_gap", "parity_difference",
                      F.greatest("recall_gap", "_fpr_gap").alias("equalised_odds"),
                      "impact_ratio", "excluded")


def heterogeneity(groups: DataFrame, by: Sequence[str] = (), yates_at_two: bool = True) -> DataFrame:
    """Chi-square test of flagged versus missed positives across gated groups.

    Pearson statistic, with the continuity correction (capped at |O - E|) when
    exactly two groups are tested; dof = groups - 1.  chi2, dof and p_value are
    null with fewer than two gated groups or an expected cell of zero.
    """
    by = list(by)
    gated = groups.where(F.col("gated")).select(
        *by, "attribute", "group_value", F.col("tp").alias("hit"),
        (F.col("positives") - F.col("tp")).alias("miss"))
    w = Window.partitionBy(*by, "attribute")
    rows = F.col("hit") + F.col("miss")
    t = gated.select(
        "*", F.sum("hit").over(w).alias("_hit_tot"), F.sum("miss").over(w).alias("_miss_tot"),
        F.sum(rows).over(w).alias("_tot"), F.count(F.lit(1)).over(w).alias("_k"))
    e_hit = ratio(rows * F.col("_hit_tot"), F.col("_tot"), 0.0)
    e_miss = ratio(rows * F.col("_miss_tot"), F.col("_tot"), 0.0)

    def cell(obs: Column, exp: Column) -> Column:
        d = F.abs(obs - exp)
        if yates_at_two:
            d = F.when(F.col("_k") == 2, d - F.least(F.lit(0.5), d)).otherwise(d)
        return F.when(exp > 0, d * d / exp)

    terms = t.select(*by, "attribute", "_k",
                     (F.least(e_hit, e_miss) <= 0).alias("_zero"),
                     (cell(F.col("hit"), e_hit) + cell(F.col("miss"), e_miss)).alias("_c"))
    agg = terms.groupBy(*by, "attribute").agg(
        F.max("_k").alias("_k"), F.bool_or("_zero").alias("_zero"), F.sum("_c").alias("_chi2"))
    names = groups.select(*by, "attribute").distinct()
    out = names.join(agg, [*by, "attribute"], "left")
    valid = (F.coalesce(F.col("_k"), F.lit(0)) >= 2) & ~F.coalesce(F.col("_zero"), F.lit(False))
    chi2 = F.when(valid, F.col("_chi2"))
    dof = F.when(valid, F.col("_k") - 1).cast("int")
    return out.select(*by, "attribute", F.coalesce(F.col("_k"), F.lit(0)).cast("int").alias("groups"),
                      chi2.alias("chi2"), dof.alias("dof"), chi2_sf(chi2, dof).alias("p_value"))


def release_gate(summary: DataFrame, tests: DataFrame, gap_limit: float = 0.05,
                 p_limit: float = 0.05) -> DataFrame:
    """Per attribute: with more than two gated groups pass when p >= p_limit; with two,
    when the recall gap <= gap_limit; fewer than two fail.  Plus an 'overall' row."""
    j = summary.select("attribute", "n_gated", "recall_gap").join(
        tests.select("attribute", "p_value"), "attribute", "left")
    k = F.col("n_gated")
    rule = F.when(k > 2, "chi_square").when(k == 2, "recall_gap").otherwise("insufficient")
    passed = (F.when(k > 2, F.coalesce(F.col("p_value") >= p_limit, F.lit(False)))
              .when(k == 2, F.coalesce(F.col("recall_gap") <= gap_limit, F.lit(False)))
              .otherwise(F.lit(False)))
    per = j.select("attribute", rule.alias("rule"), passed.alias("passed"))
    overall = per.agg(F.coalesce(F.bool_and("passed"), F.lit(False)).alias("passed")) \
        .select(F.lit("overall").alias("attribute"), F.lit("all").alias("rule"), "passed")
    return per.unionByName(overall)


def apply_group_thresholds(df: DataFrame, score: str, group: str, thresholds: Mapping[str, float],
                           default: float) -> DataFrame:
    """Per-row threshold looked up by group, with ``default`` for unknown or null groups."""
    lookup = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(float(v)))])
    t = F.when(F.col(group).isNull(), F.lit(float(default))).otherwise(
        F.coalesce(F.try_element_at(lookup, F.col(group)), F.lit(float(default))))
    return df.withColumn("threshold", t).withColumn("flagged", F.col(score) >= F.col("threshold"))


def equal_opportunity_thresholds(df: DataFrame, score: str, label: str, group: str,
                                 groups: Sequence[str] = ("M", "F"), capacity: float = 0.25,
                                 lo: int = 200, hi: int = 800, scale: int = 1000) -> DataFrame:
    """Per-group thresholds that equalise recall, choosing the common recall target
    whose overall flag rate is nearest ``capacity`` (lowest target on ties).

    Targets are r = i / scale for i in lo..hi.  A group's threshold is the linearly
    interpolated quantile at 1 - r of its positives' scores.  Work is on count tables
    per distinct score: the 601 x groups targets meet the ranked positives in a range
    join against a broadcast grid of fixed size.
    """
    spark = df.sparkSession
    rows = df.where(F.col(group).isin(*groups))
    pos_counts = value_counts(rows.where(F.col(label) == 1), score, [group])
    ranked = prefix_sums(pos_counts, [F.col(score).asc()], ["n"], [group], with_totals=True)
    grid = spark.range(lo, hi + 1).select(
        F.col("id").cast("int").alias("i"),
        ((F.lit(scale) - F.col("id")).cast("double") / F.lit(float(scale))).alias("q"),
        F.explode(F.array(*map(F.lit, groups))).alias(group))
    totals = ranked.select(group, "tot_n").distinct()
    targets = F.broadcast(grid.join(totals, group, "inner").select(
        "i", group, "q", ((F.col("tot_n") - 1).cast("double") * F.col("q")).alias("pos")))
    cum, n = F.col("cum_n"), F.col("n")
    r = ranked.alias("r")
    t = targets.alias("t")
    lo_pos, hi_pos = F.floor(F.col("t.pos")), F.ceil(F.col("t.pos"))
    covers = (F.col("r." + group) == F.col("t." + group)) & (
        ((cum - n <= lo_pos) & (lo_pos < cum)) | ((cum - n <= hi_pos) & (hi_pos < cum)))
    picked = r.join(t, covers, "inner").groupBy("t.i", "t." + group).agg(
        F.first("t.pos").alias("pos"),
        F.max(F.when((cum - n <= lo_pos) & (lo_pos < cum), F.col("r." + score))).alias("v_lo"),
        F.max(F.when((cum - n <= hi_pos) & (hi_pos < cum), F.col("r." + score))).alias("v_hi"))
    frac = F.col("pos") - F.floor(F.col("pos"))
    thresholds = picked.select("i", group, F.when(frac == 0, F.col("v_lo")).otherwise(
        F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac).alias("threshold"))
    # Thresholds take their place among the score counts of all rows, behind equal scores, where the
    # running totals from the highest score down are the rows and positives that they flag.
    all_counts = value_counts(rows, score, [group], {"pos": F.col(label).cast("long")})
    thresholds = thresholds.checkpoint()
    nothing = F.lit(0).cast("long")
    placed = all_counts.select(group, F.col(score).cast("double").alias("at"), F.lit(None).cast("int").alias("i"),
                               "n", "pos").unionByName(
        thresholds.select(group, F.col("threshold").alias("at"), "i", nothing.alias("n"), nothing.alias("pos")))
    flagged = prefix_sums(placed, [F.col("at").desc(), F.col("i").asc_nulls_first()], ["n", "pos"], [group]) \
        .where("i is not null").select("i", group, F.col("cum_n").alias("flagged"), F.col("cum_pos").alias("hits"))
    per = thresholds.join(flagged, ["i", group], "left").join(
        all_counts.groupBy(group).agg(F.sum("pos").alias("positives")), group, "left").checkpoint()
    n_rows = rows.agg(F.count(F.lit(1))).scalar()
    by_target = per.groupBy("i").agg(F.sum(F.coalesce("flagged", F.lit(0))).alias("f"))
    gap = F.abs(F.col("f") / n_rows - F.lit(capacity))
    best = by_target.withColumn("gap", gap).agg(F.min_by("i", F.struct("gap", "i")).alias("i")).scalar()
    chosen = per.where(F.col("i") == best)
    return chosen.select(group, (F.col("i") / F.lit(float(scale))).alias("target_recall"), "threshold",
                         ratio(F.coalesce("hits", F.lit(0)), F.col("positives")).alias("recall"))


def score_histograms(df: DataFrame, score: str, label: str, attributes: Sequence[str],
                     bins: int = 1000) -> DataFrame:
    """Counts per attribute, group, label and non-empty equal-width score bin on [0, 1]."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    base = df.select(F.col(label).cast("int").alias("y"), b.alias("bin"), *attributes)
    long = stack_attributes(base, attributes, ["y", "bin"])
    return long.groupBy("attribute", "group_value", "y", "bin").agg(F.count(F.lit(1)).alias("n"))


def fairness_at_capacity(hist: DataFrame, capacities: Sequence[float], min_positives: int = 100,
                         bins: int = 1000) -> DataFrame:
    """Recall gap and selection-rate ratio at each capacity, from histograms alone.

    The cut bin is the one whose tail count (rows in bins >= b) is nearest
    capacity * n, lowest bin on ties, over all ``bins`` bins.  Groups with at least
    ``min_positives`` positives are compared.
    """
    spark = hist.sparkSession
    first_attr = hist.agg(F.min("attribute")).scalar()
    per_bin = hist.where(F.col("attribute") == first_attr).groupBy("bin").agg(F.sum("n").alias("n"))
    dense = spark.range(bins).select(F.col("id").cast("int").alias("bin")).join(per_bin, "bin", "left") \
        .select("bin", F.coalesce("n", F.lit(0)).alias("n"))
    tail = dense.select("bin", F.sum("n").over(
        Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, 0)).alias("tail"))
    total = per_bin.agg(F.sum("n")).scalar()
    caps = spark.createDataFrame([(float(c),) for c in capacities], "capacity double")
    dist = F.abs(F.col("tail") - F.col("capacity") * total)
    cuts = F.broadcast(caps).crossJoin(tail).groupBy("capacity").agg(
        F.min_by("bin", F.struct(dist, F.col("bin"))).alias("cut_bin"))
    groups = hist.join(F.broadcast(cuts), how="cross").groupBy("capacity", "attribute", "group_value").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("y") == 1, F.col("n")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("bin") >= F.col("cut_bin"), F.col("n")).otherwise(0)).alias("flagged"),
        F.sum(F.when((F.col("bin") >= F.col("cut_bin")) & (F.col("y") == 1), F.col("n")).otherwise(0))
        .alias("hits"), F.first("cut_bin").alias("cut_bin"))
    gated = groups.where(F.col("pos") >= min_positives).select(
        "capacity", "attribute", (F.col("hits") / F.col("pos")).alias("recall"),
        (F.col("flagged") / F.col("n")).alias("sel"))
    per = gated.groupBy("capacity", "attribute").agg(
        (F.max("recall") - F.min("recall")).alias("recall_gap"),
        ratio(F.min("sel"), F.max("sel")).alias("ratio"))
    attrs = groups.select("capacity", "attribute", "cut_bin").distinct()
    return attrs.join(per, ["capacity", "attribute"], "left").select(
        "capacity", "attribute", (F.col("cut_bin") / F.lit(float(bins))).alias("cut"), "recall_gap", "ratio")
