"""Explanation jobs on the default boosted-trees model: exact contributions, folding, local
surrogates, counterfactual search and feasibility, what-if rescoring and typical cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from retentio.config import WEEKS
from retentio.operators import contributions as ct
from retentio.plans.model_jobs import LABEL, _fit_champion, model_table
from retentio.plans.scored import KEYS

ONE_HOT = "code_module"


def _explained(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    data = model_table(spark, data_dir, out_dir)
    model = _fit_champion(data)
    test = model.transform(data.where(F.col("fold") == 0))
    return data, model, test


def tree_contributions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per test row: TreeSHAP contributions in log-odds per model input, base value and the check
    that base + contributions equals the model's log-odds."""
    _, model, test = _explained(spark, data_dir, out_dir)
    contribs = ct.ensemble_contributions(test, model.stages[-1], KEYS + [LABEL])
    p = vector_to_array(F.col("probability")).getItem(1)
    log_odds = test.select(*KEYS, F.log(p / (F.lit(1.0) - p)).alias("log_odds"))
    total = F.aggregate(F.map_values("contributions"), F.lit(0.0), lambda a, b: a + b)
    return contribs.join(log_odds, KEYS).withColumn("additive_error",
                                                   F.abs(F.col("base_value") + total - F.col("log_odds")))


def fold_contributions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contributions per parent feature: one-hot and missing-indicator slots summed into their parent."""
    _, model, test = _explained(spark, data_dir, out_dir)
    contribs = ct.ensemble_contributions(test, model.stages[-1], KEYS)
    parents = {n: ct.parent_feature(n) for n in ct.feature_names(test)}
    return ct.fold_contributions(contribs, KEYS, parents)


# ---------------------------------------------------------------- counterfactuals

ACTIONABLE = ("n_submitted_by_30", "active_days_0_29", "clicks_wk3", "clicks_wk4", "distinct_sites_0_29")
WEEK_COLUMNS = ("clicks_wk1", "clicks_wk2", "clicks_wk3", "clicks_wk4")
STEPS = (0.0, 0.25, 0.5, 1.0)


def _flagged_test(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    from retentio.config import CAPACITY
    from retentio.operators import evaluation as ev
    from retentio.operators import models as md
    data, model, test = _explained(spark, data_dir, out_dir)
    scored = md.positive_score(test).select(*data.columns, "score")
    thr = scored.select(ev.threshold_value(scored, "score", CAPACITY).alias("t")).first()["t"]
    return data, model, scored, thr


def feasible() -> Column:
    """Whether a learner could have produced the changed activity (``cf_`` columns) from what is recorded.

    * Added days are bounded by added clicks: no day is added without a click of its own, nor more days
      than the weeks with added clicks have.
    * Weeks are consistent: every week with clicks has an active day, and no day is without a click.
    * Sites are consistent: activity touches at least one site, and each site takes a click.
    * Nothing is added before the first active day.
    """
    clicks, days, sites = (F.col(f"cf_{c}") for c in ("clicks_0_29", "active_days_0_29", "distinct_sites_0_29"))
    added_days = days - F.col("active_days_0_29")
    weeks = [F.struct(F.lit(float(last - first + 1)).alias("length"), F.lit(last).alias("last"),
                      F.col(f"cf_{week}").alias("clicks"), (F.col(f"cf_{week}") - F.col(week)).alias("added"))
             for week, (first, last) in zip(WEEK_COLUMNS, WEEKS)]
    grown = F.filter(F.array(*weeks), lambda w: w["added"] > 0)
    room = F.aggregate(grown, F.lit(0.0), lambda total, w: total + F.least(w["length"], w["added"]))
    busy = F.size(F.filter(F.array(*weeks), lambda w: w["clicks"] > 0))
    too_early = F.exists(grown, lambda w: w["last"] < F.coalesce("first_active_day", F.lit(-1)))
    return (added_days <= room) & days.between(busy, F.least(clicks, F.lit(30.0))) \
        & sites.between(F.when(clicks > 0, 1).otherwise(0), clicks) & ~too_early


def _candidates(spark: SparkSession, data: DataFrame, flagged: DataFrame) -> DataFrame:
    """Every flagged learner crossed with a fixed grid of actionable changes (raise toward the
    training 95th percentile, submit what is due, add active days), totals repaired."""
    from itertools import product
    train = data.where(F.col("fold") != 0)
    p95 = train.select(*[F.percentile_approx(F.col(c).cast("double"), 0.95, 10000).alias(c)
                         for c in ("clicks_wk3", "clicks_wk4", "distinct_sites_0_29")]).first()
    grid = spark.createDataFrame([(i, *g) for i, g in enumerate(product((0, 1), STEPS, STEPS, STEPS, STEPS))],
                                 "candidate int, g_sub int, g_days double, g_wk3 double, g_wk4 double, g_sites double")
    x = flagged.crossJoin(F.broadcast(grid))

    def toward(col: str, step: str, top) -> Column:
        base = F.col(col).cast("double")
        return F.bround(base + F.col(step) * F.greatest(F.lit(0.0), F.lit(float(top)) - base), 0)

    x = x.withColumn("cf_n_submitted_by_30", F.when(F.col("g_sub") == 1, F.col("n_due_by_30"))
                     .otherwise(F.col("n_submitted_by_30")).cast("double")) \
        .withColumn("cf_clicks_wk1", F.col("clicks_wk1").cast("double")) \
        .withColumn("cf_clicks_wk2", F.col("clicks_wk2").cast("double")) \
        .withColumn("cf_clicks_wk3", toward("clicks_wk3", "g_wk3", p95["clicks_wk3"])) \
        .withColumn("cf_clicks_wk4", toward("clicks_wk4", "g_wk4", p95["clicks_wk4"])) \
        .withColumn("cf_distinct_sites_0_29", toward("distinct_sites_0_29", "g_sites", p95["distinct_sites_0_29"])) \
        .withColumn("cf_active_days_0_29", F.least(F.lit(30.0), F.bround(
            F.col("active_days_0_29") + F.col("g_days") * (F.lit(30.0) - F.col("active_days_0_29")), 0)))
    x = x.withColumn("cf_clicks_0_29", F.col("cf_clicks_wk1") + F.col("cf_clicks_wk2") + F.col("cf_clicks_wk3")
                     + F.col("cf_clicks_wk4"))
    return x.withColumn("feasible", feasible())


def counterfactual_feasibility(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every proposed change for every flagged learner with the feasibility verdict."""
    data, _, scored, thr = _flagged_test(spark, data_dir, out_dir)
    cands = _candidates(spark, data, scored.where(F.col("score") >= thr))
    cols = [f"cf_{c}" for c in ("n_submitted_by_30", "active_days_0_29", "clicks_wk3", "clicks_wk4",
                                "distinct_sites_0_29", "clicks_0_29")]
    return cands.select(*KEYS, "candidate", *cols, "feasible")


def counterfactual_search(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 3) -> DataFrame:
    """Up to n feasible changes per flagged learner that bring the risk below the threshold,
    lowest risk first (submission rate recomputed for every change)."""
    from pyspark.sql import Window
    from retentio.operators import models as md
    data, model, scored, thr = _flagged_test(spark, data_dir, out_dir)
    cands = _candidates(spark, data, scored.where(F.col("score") >= thr)).where("feasible")
    changed = cands.select(*[F.col(c) for c in cands.columns if not c.startswith("cf_") and c not in ACTIONABLE
                             and c != "clicks_0_29" and c != "submit_rate_by_30" and c != "score"],
                           *[F.col(f"cf_{c}").alias(c) for c in ACTIONABLE], F.col("cf_clicks_0_29").alias("clicks_0_29"),
                           F.col("score").alias("original_risk"))
    changed = changed.withColumn("submit_rate_by_30", F.when(F.col("n_due_by_30") > 0,
                                                             F.col("n_submitted_by_30") / F.col("n_due_by_30")))
    same = Window.partitionBy(*KEYS, *ACTIONABLE).orderBy("candidate")      # of equal changes the first stays
    changed = changed.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")
    rescored = md.positive_score(model.transform(changed)).where(F.col("score") < thr)
    w = Window.partitionBy(*KEYS).orderBy(F.col("score").asc(), F.col("candidate").asc())
    return rescored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        *KEYS, "rank", "original_risk", F.col("score").alias("risk"), *ACTIONABLE, "clicks_0_29",
        F.lit(thr).alias("threshold"))


# ---------------------------------------------------------------- what-if and typical cases

SCENARIOS = (
    ("submit_all_due", {"n_submitted_by_30": "n_due_by_30"}),
    ("plus_five_active_days", {"active_days_0_29": "active_days_0_29 + 5"}),
    ("double_recent_clicks", {"clicks_wk3": "clicks_wk3 * 2", "clicks_wk4": "clicks_wk4 * 2"}),
)


def what_if_rescoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply each scenario to every test learner, clamp dependent fields, rescore, and report the
    change in risk, flag and trajectory segment (fixed centroids, training module statistics)."""
    from retentio.operators import models as md
    from retentio.operators import segments as sg
    data, model, scored, thr = _flagged_test(spark, data_dir, out_dir)
    weekly = data.select("code_module", *[F.col(f"clicks_wk{i}").alias(f"wk{i}") for i in range(1, 5)],
                         "fold")
    stats = sg.module_statistics(weekly, F.col("fold") != 0)

    def segment(df: DataFrame) -> DataFrame:
        w = df.select(*KEYS, *[F.col(f"clicks_wk{i}").alias(f"wk{i}") for i in range(1, 5)])
        z = sg.standardise(w, stats, KEYS)
        return sg.nearest_centroid(z, sg.FIXED_CENTROIDS).select(*KEYS, "segment")

    test = data.where(F.col("fold") == 0)
    base = scored.select(*KEYS, F.col("score").alias("risk_before")).join(
        segment(test).withColumnRenamed("segment", "segment_before"), KEYS)
    parts = []
    for name, overrides in SCENARIOS:
        s = test
        for col, expr in overrides.items():
            s = s.withColumn(col, F.expr(expr).cast(s.schema[col].dataType))
        s = s.withColumn("n_submitted_by_30", F.least("n_submitted_by_30", "n_due_by_30")) \
            .withColumn("clicks_0_29", F.col("clicks_wk1") + F.col("clicks_wk2") + F.col("clicks_wk3")
                        + F.col("clicks_wk4")) \
            .withColumn("active_days_0_29", F.least(F.lit(30), F.col("active_days_0_29"), F.col("clicks_0_29"))) \
            .withColumn("submit_rate_by_30", F.when(F.col("n_due_by_30") > 0,
                                                    F.col("n_submitted_by_30") / F.col("n_due_by_30")))
        after = md.positive_score(model.transform(s)).select(*KEYS, F.col("score").alias("risk_after")) \
            .join(segment(s).withColumnRenamed("segment", "segment_after"), KEYS)
        parts.append(base.join(after, KEYS).withColumn("scenario", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("scenario", *KEYS, "risk_before", "risk_after",
                      (F.col("risk_after") - F.col("risk_before")).alias("risk_change"),
                      (F.col("risk_before") >= thr).alias("flag_before"), (F.col("risk_after") >= thr).alias("flag_after"),
                      "segment_before", "segment_after")


def typical_case_picks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three typical cases of the scored test set: a true positive a quarter of the way down the
    ranked true positives, the first learner within 0.03 of the threshold, and the median missed
    non-completer (risk below 0.6 x threshold with an item due).  Positions come from
    range-partitioned ranks."""
    from retentio.functions.ordering import prefix_sums
    _, _, scored, thr = _flagged_test(spark, data_dir, out_dir)
    order = [F.col("score").desc(), *[F.col(k).asc() for k in KEYS]]

    def nth(df: DataFrame, case: str, position: str) -> DataFrame:
        ranked = prefix_sums(df.select(*KEYS, LABEL, "score"), order, [], row_number="pos", with_totals=True)
        pick = {"quarter": F.greatest(F.lit(1), F.ceil(F.col("tot_rows") * 0.25)),
                "first": F.lit(1),
                "median": F.floor(F.col("tot_rows") / 2) + 1}[position]
        return ranked.where(F.col("pos") == pick).select(F.lit(case).alias("case"), *KEYS, LABEL,
                                                         F.col("score").alias("risk"))

    tp = scored.where((F.col(LABEL) == 1) & (F.col("score") >= thr))
    near = scored.where(F.abs(F.col("score") - thr) <= 0.03)
    miss = scored.where((F.col(LABEL) == 1) & (F.col("score") < 0.6 * thr) & (F.col("n_due_by_30") > 0))
    miss_asc = miss.withColumn("score", -F.col("score"))
    median_miss = nth(miss_asc, "median_miss", "median").withColumn("risk", -F.col("risk"))
    return nth(tp, "true_positive_quarter", "quarter").unionByName(nth(near, "near_threshold", "first")) \
        .unionByName(median_miss).withColumn("threshold", F.lit(thr))


# ---------------------------------------------------------------- local surrogates

def local_surrogate_explanations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 samples: int = 200) -> DataFrame:
    """Six weighted rules per flagged test learner from a local surrogate fitted on perturbations."""
    from retentio.operators import models as md
    from retentio.operators import surrogate as sr
    from retentio.plans.model_jobs import NUMERIC
    data, model, scored, thr = _flagged_test(spark, data_dir, out_dir)
    bins = sr.quartile_bins(data.where(F.col("fold") != 0), NUMERIC)
    flagged = scored.where(F.col("score") >= thr)
    pert = sr.perturb(flagged, KEYS, NUMERIC, bins, samples)
    context = flagged.select(*KEYS, *[c for c in data.columns if c not in NUMERIC and c not in KEYS])
    rows = pert.join(context, KEYS)
    scored_pert = md.positive_score(model.transform(rows)).select(
        *KEYS, "score", *[f"z_{f}" for f in NUMERIC], *[f"b_{f}" for f in NUMERIC])
    return sr.fit_surrogates(scored_pert, KEYS, NUMERIC, bins, 6)
