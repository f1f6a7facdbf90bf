"""Batch monitoring: course presentations replayed as arriving batches of scored learners.

Per batch: performance at a fixed threshold, fairness over gated groups, score and
input drift against the first batch, alerts at three severities and a status
roll-up.  Every metric is an aggregate of the scored table grouped by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.config import MONITOR_MIN_POSITIVES
from retentio.functions.stats import sql_chi2_sf
from retentio.operators import evaluation as ev
from retentio.operators import fairness as fa
from retentio.operators import monitoring as mo
from retentio.plans.evaluation_jobs import _sql_stack
from retentio.plans.prep_jobs import click_window_table
from retentio.plans.scored import KEYS, SCORED_ROWS_CTES, scored_rows
from retentio.session import ensure_checkpoint_dir

BATCH = "code_presentation"
FIXED_THRESHOLD = 0.5
MONITOR_ATTRIBUTES = ("gender", "disability", "age_band", "imd_band")
CUMULATIVE_MIN_POSITIVES = 100
AUC_FLOOR = 0.70
PSI_HIGH, PSI_LOW = 0.25, 0.10
GAP = 0.05
RECALL_DROP = 0.05
FLAG_RATE_BAND = (0.15, 0.35)
DRIFT_SHARE_MEDIUM = 0.30
DRIFT_FEATURES = ("clicks_pre_start", "clicks_0_29", "active_days_0_29", "distinct_sites_0_29", "first_active_day")


def _flagged(spark: SparkSession, data_dir: str, days: DataFrame | None = None) -> DataFrame:
    return scored_rows(spark, data_dir, days=days).withColumn("flag", F.col("s") >= FIXED_THRESHOLD)


def batch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per presentation: size, base rate, AUC, recall, precision, flag rate, mean score, calibration gap."""
    return performance(_flagged(spark, data_dir))


def performance(s: DataFrame) -> DataFrame:
    """``batch_performance`` of flagged, scored rows."""
    y, f = F.col("y") == 1, F.col("flag")
    agg = s.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("base_rate"), F.count_if(y & f).alias("tp"),
        F.count_if(y).alias("p"), F.count_if(f).alias("fl"), F.avg("s").alias("mean_score"))
    aucs = ev.auc(s, "s", "y", [BATCH]).select(BATCH, "auc")
    return agg.join(aucs, BATCH, "left").select(
        BATCH, "n", "base_rate", "auc", ev.ratio(F.col("tp"), F.col("p"), 0.0).alias("recall"),
        ev.ratio(F.col("tp"), F.col("fl"), 0.0).alias("precision"), ev.ratio(F.col("fl"), F.col("n"), 0.0)
        .alias("flag_rate"), "mean_score", (F.col("mean_score") - F.col("base_rate")).alias("calibration_gap"))


BATCH_PERFORMANCE_SQL = f"""
WITH {SCORED_ROWS_CTES},
f AS (SELECT *, s >= 0.5 AS flag FROM scored),
r AS (SELECT code_presentation, y, rank() OVER (PARTITION BY code_presentation ORDER BY s) AS r0,
             count(*) OVER (PARTITION BY code_presentation, s) AS c FROM scored),
a AS (SELECT code_presentation, count(*) AS n, sum(y) AS p,
             sum(CASE WHEN y = 1 THEN r0 + (c - 1) / 2.0 ELSE 0 END) AS rs FROM r GROUP BY 1),
m AS (SELECT code_presentation, count(*) AS n, avg(y) AS base_rate, count(*) FILTER (WHERE y = 1 AND flag) AS tp,
             count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE flag) AS fl, avg(s) AS mean_score FROM f
      GROUP BY 1)
SELECT m.code_presentation, m.n, base_rate,
       CASE WHEN a.p > 0 AND a.n - a.p > 0 THEN (a.rs - a.p * (a.p + 1) / 2.0) / (a.p * (a.n - a.p)) END AS auc,
       CASE WHEN m.p = 0 THEN 0.0 ELSE tp / m.p END AS recall,
       CASE WHEN fl = 0 THEN 0.0 ELSE tp / fl END AS precision,
       CASE WHEN m.n = 0 THEN 0.0 ELSE fl / m.n END AS flag_rate, mean_score, mean_score - base_rate AS calibration_gap
FROM m JOIN a USING (code_presentation)"""


def batch_groups(flagged: DataFrame, min_positives: int) -> DataFrame:
    """Per batch, attribute and group counts; rows with a missing IMD band are left out of its test."""
    others = fa.group_table(flagged, "y", "flag", [a for a in MONITOR_ATTRIBUTES if a != "imd_band"],
                            min_positives, [BATCH])
    imd = fa.group_table(flagged, "y", "flag", ["imd_band"], min_positives, [BATCH], missing=None)
    return others.unionByName(imd)


def batch_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per presentation and attribute: recall gap, heterogeneity p-value and flag-rate ratio
    over groups with 50 or more positives."""
    return group_fairness(_flagged(spark, data_dir))


def group_fairness(flagged: DataFrame) -> DataFrame:
    """``batch_fairness`` of flagged, scored rows."""
    groups = batch_groups(flagged, MONITOR_MIN_POSITIVES)
    summary = fa.attribute_summary(groups, [BATCH])
    tests = fa.heterogeneity(groups, [BATCH])
    two = F.col("n_gated") >= 2
    return summary.join(tests.select(BATCH, "attribute", "p_value"), [BATCH, "attribute"], "left").select(
        BATCH, "attribute", "n_gated", F.when(two, F.col("recall_gap")).alias("recall_gap"),
        F.when(two, F.col("impact_ratio")).alias("flag_ratio"), F.when(two, F.col("p_value")).alias("p_value"))


def _sql_cell(o: str, e: str) -> str:
    d = f"abs({o} - {e})"
    return (f"CASE WHEN {e} <= 0 THEN NULL WHEN k = 2 THEN ({d} - least(0.5, {d})) * ({d} - least(0.5, {d})) / {e} "
            f"ELSE {d} * {d} / {e} END")


BATCH_FAIRNESS_SQL = f"""
WITH {SCORED_ROWS_CTES},
f AS (SELECT *, s >= 0.5 AS flag FROM scored),
l AS ({_sql_stack('f', [a for a in MONITOR_ATTRIBUTES if a != 'imd_band'], 'code_presentation, y, flag')}
  UNION ALL SELECT 'imd_band', imd_band, code_presentation, y, flag FROM f WHERE imd_band IS NOT NULL),
g AS (SELECT code_presentation, attribute, group_value, count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos,
             count(*) FILTER (WHERE flag) AS fl, count(*) FILTER (WHERE y = 1 AND flag) AS tp
      FROM l GROUP BY 1, 2, 3),
gg AS (SELECT *, tp / pos AS recall, fl / n AS sel FROM g WHERE pos >= 50),
sm AS (SELECT code_presentation, attribute, count(*) AS k, max(recall) - min(recall) AS gap,
              CASE WHEN max(sel) = 0 THEN NULL ELSE min(sel) / max(sel) END AS ratio FROM gg GROUP BY 1, 2),
ht AS (SELECT gg.code_presentation, gg.attribute, sm.k, tp AS hit, pos - tp AS miss,
              pos * sum(tp) OVER w / sum(pos) OVER w AS eh, pos * sum(pos - tp) OVER w / sum(pos) OVER w AS em
       FROM gg JOIN sm USING (code_presentation, attribute)
       WINDOW w AS (PARTITION BY gg.code_presentation, gg.attribute)),
hc AS (SELECT code_presentation, attribute, max(k) AS k, bool_or(least(eh, em) <= 0) AS zero,
              sum({_sql_cell('hit', 'eh')} + {_sql_cell('miss', 'em')}) AS chi FROM ht GROUP BY 1, 2),
names AS (SELECT DISTINCT code_presentation, attribute FROM g)
SELECT n.code_presentation, n.attribute, CAST(coalesce(sm.k, 0) AS INTEGER) AS n_gated,
       CASE WHEN sm.k >= 2 THEN sm.gap END AS recall_gap, CASE WHEN sm.k >= 2 THEN sm.ratio END AS flag_ratio,
       CASE WHEN sm.k >= 2 AND NOT hc.zero THEN {sql_chi2_sf('hc.chi', 'hc.k - 1')} END AS p_value
FROM names n LEFT JOIN sm USING (code_presentation, attribute) LEFT JOIN hc USING (code_presentation, attribute)"""


def cumulative_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall gap by gender over all presentations so far, in presentation order."""
    scored = _flagged(spark, data_dir)
    s = scored.where(F.col("gender").isin("M", "F"))
    per = s.groupBy(BATCH).agg(*[
        F.count_if((F.col("gender") == g) & (F.col("y") == 1)).alias(f"p_{g}") for g in ("M", "F")], *[
        F.count_if((F.col("gender") == g) & (F.col("y") == 1) & F.col("flag")).alias(f"h_{g}") for g in ("M", "F")])
    batches = scored.select(BATCH).distinct()
    dense = batches.join(per, BATCH, "left").na.fill(0)
    w = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, 0)
    cum = dense.select(BATCH, *[F.sum(c).over(w).alias(c) for c in ("p_M", "p_F", "h_M", "h_F")])
    rm, rf = ev.ratio(F.col("h_M"), F.col("p_M")), ev.ratio(F.col("h_F"), F.col("p_F"))
    both = (F.col("p_M") >= CUMULATIVE_MIN_POSITIVES) & (F.col("p_F") >= CUMULATIVE_MIN_POSITIVES)
    gap = F.when(both, F.abs(rm - rf))
    return cum.select(BATCH, F.col("p_M").cast("long").alias("positives_m"), F.col("p_F").cast("long")
                      .alias("positives_f"), rm.alias("recall_m"), rf.alias("recall_f"), gap.alias("recall_gap"),
                      (gap > GAP).alias("alert"))


CUMULATIVE_FAIRNESS_SQL = f"""
WITH {SCORED_ROWS_CTES},
f AS (SELECT *, s >= 0.5 AS flag FROM scored),
b AS (SELECT DISTINCT code_presentation FROM scored),
per AS (SELECT code_presentation,
               count(*) FILTER (WHERE gender = 'M' AND y = 1) AS pm, count(*) FILTER (WHERE gender = 'F' AND y = 1) AS pf,
               count(*) FILTER (WHERE gender = 'M' AND y = 1 AND flag) AS hm,
               count(*) FILTER (WHERE gender = 'F' AND y = 1 AND flag) AS hf FROM f GROUP BY 1),
c AS (SELECT b.code_presentation,
             sum(coalesce(pm, 0)) OVER w AS pm, sum(coalesce(pf, 0)) OVER w AS pf,
             sum(coalesce(hm, 0)) OVER w AS hm, sum(coalesce(hf, 0)) OVER w AS hf
      FROM b LEFT JOIN per USING (code_presentation)
      WINDOW w AS (ORDER BY b.code_presentation ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT *, CASE WHEN pm = 0 THEN NULL ELSE hm / pm END AS rm, CASE WHEN pf = 0 THEN NULL ELSE hf / pf END AS rf
      FROM c)
SELECT code_presentation, CAST(pm AS BIGINT) AS positives_m, CAST(pf AS BIGINT) AS positives_f, rm AS recall_m,
       rf AS recall_f, CASE WHEN pm >= 100 AND pf >= 100 THEN abs(rm - rf) END AS recall_gap,
       CASE WHEN pm >= 100 AND pf >= 100 THEN abs(rm - rf) END > 0.05 AS alert
FROM r"""


def batch_drift(s: DataFrame, clicks: DataFrame, reference: str) -> DataFrame:
    """Per batch of scored rows: score PSI and the share of drifted click features against the reference batch."""
    psi_rows = mo.psi(s.select(BATCH, "s"), "s", BATCH, reference, 10).select(BATCH, "psi")
    feats = s.select(*KEYS).join(clicks, KEYS, "left").na.fill(0)
    long = feats.select(BATCH, F.explode(F.array(*[
        F.struct(F.lit(f).alias("f"), F.col(f).cast("double").alias("value")) for f in DRIFT_FEATURES])).alias("e")) \
        .select(BATCH, "e.*")
    counts = long.groupBy(BATCH, "f", "value").agg(F.count(F.lit(1)).alias("n"))
    ref = counts.where(F.col(BATCH) == reference).select("f", "value", F.col("n").alias("r"))
    cur = counts.where(F.col(BATCH) != reference).select(BATCH, "f", "value", F.col("n").alias("c"))
    # Reference counts per distinct value are paired with each later batch through its feature list.
    pairs = cur.select(BATCH, "f").distinct()
    both = pairs.join(ref, "f").select(BATCH, "f", "value", "r", F.lit(0).cast("long").alias("c")) \
        .unionByName(cur.select(BATCH, "f", "value", F.lit(0).cast("long").alias("r"), "c")) \
        .groupBy(BATCH, "f", "value").agg(F.sum("r").alias("r"), F.sum("c").alias("c")) \
        .withColumn("feature", F.concat_ws("|", BATCH, "f"))
    dist = mo.wasserstein_from_counts(both.select("feature", "value", "r", "c"), "feature", "value") \
        .withColumn(BATCH, F.split("feature", r"\|").getItem(0))
    share = dist.groupBy(BATCH).agg(F.avg((F.col("distance") >= 0.1).cast("int")).alias("drift_share"))
    return psi_rows.join(share, BATCH, "full")


def replay(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Performance, drift and alerts of every batch, from one scan of the click log.

    Performance and drift have one row per batch and are stored, as several results are read from them.
    """
    ensure_checkpoint_dir(spark)
    clicks = click_window_table(spark, data_dir).checkpoint()
    scored = _flagged(spark, data_dir, clicks.select(*KEYS, F.col("active_days_0_29").alias("d")))
    reference = scored.agg(F.min(BATCH)).first()[0]
    perf = performance(scored).checkpoint()
    drift = batch_drift(scored, clicks, reference).checkpoint()
    return perf, drift, raise_alerts(perf, group_fairness(scored), drift, reference)


def batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per batch: high (AUC below 0.70, PSI >= 0.25, IMD p < 0.05, a significant gap
    above 5 points), medium (recall down more than 5 points from the reference batch, flag
    rate outside 15-35%, drift share >= 0.30), low (PSI >= 0.10, any other gap above 5 points)."""
    return replay(spark, data_dir)[2]


def raise_alerts(perf: DataFrame, fair: DataFrame, drift: DataFrame, reference: str) -> DataFrame:
    """``batch_alerts`` from the batches' performance, fairness and drift."""
    ref_recall = perf.where(F.col(BATCH) == reference).select("recall").scalar()
    fair_b = fair.groupBy(BATCH).agg(
        F.bool_or((F.col("attribute") == "imd_band") & (F.col("p_value") < 0.05)).alias("imd_sig"),
        F.bool_or((F.col("recall_gap") > GAP) & (F.col("p_value") < 0.05)).alias("gap_sig"),
        F.bool_or((F.col("recall_gap") > GAP) & ~F.coalesce(F.col("p_value") < 0.05, F.lit(False)))
        .alias("gap_other"))
    m = perf.join(fair_b, BATCH, "left").join(drift, BATCH, "left")

    def c(e):
        return F.coalesce(e, F.lit(False))

    rules = [
        ("high", "auc_below_floor", c(F.col("auc") < AUC_FLOOR)),
        ("high", "score_psi", c(F.col("psi") >= PSI_HIGH)),
        ("high", "imd_heterogeneity", c(F.col("imd_sig"))),
        ("high", "significant_recall_gap", c(F.col("gap_sig"))),
        ("medium", "recall_drop", c(F.col("recall") < ref_recall - RECALL_DROP)),
        ("medium", "flag_rate_out_of_band", c((F.col("flag_rate") < FLAG_RATE_BAND[0])
                                              | (F.col("flag_rate") > FLAG_RATE_BAND[1]))),
        ("medium", "input_drift", c(F.col("drift_share") >= DRIFT_SHARE_MEDIUM)),
        ("low", "score_psi", c((F.col("psi") >= PSI_LOW) & (F.col("psi") < PSI_HIGH))),
        ("low", "recall_gap", c(F.col("gap_other"))),
    ]
    return mo.alerts(m, rules, [BATCH])


def monitor_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status per batch ('alert' on any high alert, 'warning' on any other, else 'ok') and overall,
    where the overall status is also 'alert' when the last batch's AUC is below the floor."""
    perf, _, alerts = replay(spark, data_dir)
    per = mo.status_rollup(alerts, [BATCH], perf.select(BATCH))
    last_auc = perf.orderBy(F.col(BATCH).desc()).limit(1).select("auc").scalar()
    worst = per.agg(F.max(F.when(F.col("status") == "alert", 2).when(F.col("status") == "warning", 1)
                          .otherwise(0)).alias("w")).select(
        F.when((F.col("w") >= 2) | F.coalesce(last_auc < AUC_FLOOR, F.lit(False)), "alert")
        .when(F.col("w") >= 1, "warning").otherwise("ok").alias("status"))
    return per.unionByName(worst.select(F.lit("overall").alias(BATCH), "status"))


def monitor_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay report: per batch performance, drift, alert counts by severity and status."""
    perf, drift, alerts = replay(spark, data_dir)
    alerts = alerts.checkpoint()
    counts = alerts.groupBy(BATCH).pivot("level", ["high", "medium", "low"]).count().na.fill(0)
    status = mo.status_rollup(alerts, [BATCH], perf.select(BATCH))
    return perf.join(drift, BATCH, "left").join(counts, BATCH, "left").join(status, BATCH, "left") \
        .na.fill(0, ["high", "medium", "low"]).orderBy(BATCH)
