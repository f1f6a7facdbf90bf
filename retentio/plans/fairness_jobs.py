"""Fairness audit jobs on the stand-in scored table.

The flag is the overall capacity rule (score at or above the 0.75 quantile) unless
a job says otherwise; protected attributes come from ``student_info``, with a
missing IMD band audited as its own group 'Missing'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import CAPACITY, GAP_LIMIT, GATE_MIN_POSITIVES, P_VALUE_LIMIT, PROTECTED_ATTRIBUTES
from retentio.functions.stats import sql_chi2_sf
from retentio.operators import evaluation as ev
from retentio.operators import fairness as fa
from retentio.plans.evaluation_jobs import _sql_stack
from retentio.plans.scored import KEYS, SCORED_ROWS_CTES, scored_rows

ATTRS = PROTECTED_ATTRIBUTES
GROUP_COLUMNS = ["attribute", "group_value", "n", "positives", "selection_rate", "recall", "fpr",
                 "precision", "gated"]
GENDER_THRESHOLDS = {"F": 0.6, "M": 0.7}
DEFAULT_THRESHOLD = 0.75
AUDIT_CAPACITIES = [i / 100 for i in range(10, 51, 5)]


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flag_at_capacity(scored_rows(spark, data_dir), "s", [], CAPACITY)


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return fa.group_table(flagged_rows(spark, data_dir), "y", "flag", ATTRS, GATE_MIN_POSITIVES).checkpoint()


def fairness_group_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protected attribute and group: size, positives and rates at the capacity flag."""
    return _groups(spark, data_dir).select(*GROUP_COLUMNS)


_FLAGGED = """f AS (SELECT *, s >= (SELECT quantile_cont(s, 0.75) FROM scored) AS flag FROM scored)"""
_GROUPS = f"""l AS ({_sql_stack('f', ATTRS, 'y, flag')}),
g0 AS (SELECT attribute, group_value, count(*) AS n, count(*) FILTER (WHERE y = 1) AS positives,
              count(*) FILTER (WHERE flag) AS flagged, count(*) FILTER (WHERE y = 1 AND flag) AS tp,
              count(*) FILTER (WHERE y = 0 AND flag) AS fp FROM l GROUP BY 1, 2),
g AS (SELECT attribute, group_value, n, positives,
             CASE WHEN n = 0 THEN NULL ELSE flagged / n END AS selection_rate,
             CASE WHEN positives = 0 THEN NULL ELSE tp / positives END AS recall,
             CASE WHEN n - positives = 0 THEN NULL ELSE fp / (n - positives) END AS fpr,
             CASE WHEN flagged = 0 THEN NULL ELSE tp / flagged END AS precision,
             positives >= 100 AS gated, tp FROM g0)"""

FAIRNESS_GROUP_TABLE_SQL = f"""
WITH {SCORED_ROWS_CTES}, {_FLAGGED}, {_GROUPS}
SELECT {', '.join(GROUP_COLUMNS)} FROM g"""


def fairness_attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protected attribute: gaps between gated groups and the groups left out."""
    return fa.attribute_summary(_groups(spark, data_dir))


_SUMMARY = """sm AS (
  SELECT attribute, CAST(count(*) FILTER (WHERE gated) AS INTEGER) AS n_gated,
         max(recall) FILTER (WHERE gated) - min(recall) FILTER (WHERE gated) AS recall_gap,
         max(selection_rate) FILTER (WHERE gated) - min(selection_rate) FILTER (WHERE gated) AS parity_difference,
         max(fpr) FILTER (WHERE gated) - min(fpr) FILTER (WHERE gated) AS fpr_gap,
         CASE WHEN max(selection_rate) FILTER (WHERE gated) = 0 THEN NULL
              ELSE min(selection_rate) FILTER (WHERE gated) / max(selection_rate) FILTER (WHERE gated) END
           AS impact_ratio,
         coalesce(list_sort(list(group_value) FILTER (WHERE NOT gated)), CAST([] AS VARCHAR[])) AS excluded
  FROM g GROUP BY 1)"""

FAIRNESS_ATTRIBUTE_SUMMARY_SQL = f"""
WITH {SCORED_ROWS_CTES}, {_FLAGGED}, {_GROUPS}, {_SUMMARY}
SELECT attribute, n_gated, recall_gap, parity_difference, greatest(recall_gap, fpr_gap) AS equalised_odds,
       impact_ratio, excluded FROM sm"""


def fairness_heterogeneity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of recall differences across gated groups of each attribute."""
    return fa.heterogeneity(_groups(spark, data_dir))


def _sql_cell(o: str, e: str) -> str:
    d = f"abs({o} - {e})"
    return (f"CASE WHEN {e} <= 0 THEN NULL WHEN k = 2 THEN ({d} - least(0.5, {d})) * ({d} - least(0.5, {d})) / {e} "
            f"ELSE {d} * {d} / {e} END")


_TESTS = f"""h AS (SELECT attribute, tp AS hit, positives - tp AS miss FROM g WHERE gated),
ht AS (SELECT *, (hit + miss) * sum(hit) OVER w / sum(hit + miss) OVER w AS eh,
              (hit + miss) * sum(miss) OVER w / sum(hit + miss) OVER w AS em,
              count(*) OVER w AS k FROM h WINDOW w AS (PARTITION BY attribute)),
hc AS (SELECT attribute, max(k) AS k, bool_or(least(eh, em) <= 0) AS zero,
              sum({_sql_cell('hit', 'eh')} + {_sql_cell('miss', 'em')}) AS chi FROM ht GROUP BY 1),
tests AS (
  SELECT a.attribute, CAST(coalesce(hc.k, 0) AS INTEGER) AS groups,
         CASE WHEN coalesce(hc.k, 0) >= 2 AND NOT hc.zero THEN hc.chi END AS chi2,
         CAST(CASE WHEN coalesce(hc.k, 0) >= 2 AND NOT hc.zero THEN hc.k - 1 END AS INTEGER) AS dof
  FROM (SELECT DISTINCT attribute FROM g) a LEFT JOIN hc ON a.attribute = hc.attribute),
tests_p AS (SELECT *, {sql_chi2_sf('chi2', 'dof')} AS p_value FROM tests)"""

FAIRNESS_HETEROGENEITY_TEST_SQL = f"""
WITH {SCORED_ROWS_CTES}, {_FLAGGED}, {_GROUPS}, {_TESTS}
SELECT attribute, groups, chi2, dof, p_value FROM tests_p"""


def fairness_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute and overall: may the model be released under the fairness gate?"""
    groups = _groups(spark, data_dir)
    return fa.release_gate(fa.attribute_summary(groups), fa.heterogeneity(groups), GAP_LIMIT, P_VALUE_LIMIT)


FAIRNESS_RELEASE_GATE_SQL = f"""
WITH {SCORED_ROWS_CTES}, {_FLAGGED}, {_GROUPS}, {_SUMMARY}, {_TESTS},
per AS (SELECT sm.attribute,
               CASE WHEN n_gated > 2 THEN 'chi_square' WHEN n_gated = 2 THEN 'recall_gap' ELSE 'insufficient' END AS rule,
               CASE WHEN n_gated > 2 THEN coalesce(p_value >= 0.05, false)
                    WHEN n_gated = 2 THEN coalesce(recall_gap <= 0.05, false) ELSE false END AS passed
        FROM sm LEFT JOIN tests_p t ON sm.attribute = t.attribute)
SELECT attribute, rule, passed FROM per
UNION ALL SELECT 'overall', 'all', coalesce(bool_and(passed), false) FROM per"""


def group_threshold_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each learner with a gender-specific threshold, falling back to a default."""
    s = scored_rows(spark, data_dir)
    return fa.apply_group_thresholds(s, "s", "gender", GENDER_THRESHOLDS, DEFAULT_THRESHOLD) \
        .select(*KEYS, "threshold", "flagged")


GROUP_THRESHOLD_APPLY_SQL = f"""
WITH {SCORED_ROWS_CTES},
t AS (SELECT *, CASE WHEN gender = 'F' THEN 0.6 WHEN gender = 'M' THEN 0.7 ELSE 0.75 END::DOUBLE AS threshold
      FROM scored)
SELECT code_module, code_presentation, id_student, threshold, s >= threshold AS flagged FROM t"""


def equal_opportunity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gender thresholds of equal recall whose overall flag rate is nearest 25%."""
    return fa.equal_opportunity_thresholds(scored_rows(spark, data_dir), "s", "y", "gender",
                                           ("M", "F"), CAPACITY)


EQUAL_OPPORTUNITY_THRESHOLDS_SQL = f"""
WITH {SCORED_ROWS_CTES},
rows_mf AS (SELECT * FROM scored WHERE gender IN ('M', 'F')),
p AS (SELECT gender, s, row_number() OVER (PARTITION BY gender ORDER BY s) - 1 AS idx,
             count(*) OVER (PARTITION BY gender) AS np FROM rows_mf WHERE y = 1),
r AS (SELECT i, CAST(1000 - i AS DOUBLE) / 1000 AS q FROM range(200, 801) t(i)),
tg AS (SELECT r.i, g.gender, CAST(g.np - 1 AS DOUBLE) * r.q AS pos
       FROM r, (SELECT DISTINCT gender, np FROM p) g),
th AS (SELECT tg.i, tg.gender, tg.pos, lo.s AS vlo, hi.s AS vhi FROM tg
       JOIN p lo ON lo.gender = tg.gender AND lo.idx = floor(tg.pos)
       JOIN p hi ON hi.gender = tg.gender AND hi.idx = ceil(tg.pos)),
t2 AS (SELECT i, gender, CASE WHEN pos - floor(pos) = 0 THEN vlo
                              ELSE vlo + (vhi - vlo) * (pos - floor(pos)) END AS threshold FROM th),
fl AS (SELECT t2.i, t2.gender, t2.threshold, count(*) FILTER (WHERE x.s >= t2.threshold) AS flagged,
              count(*) FILTER (WHERE x.s >= t2.threshold AND x.y = 1) AS hits,
              count(*) FILTER (WHERE x.y = 1) AS positives
       FROM t2 JOIN rows_mf x ON x.gender = t2.gender GROUP BY 1, 2, 3),
per_i AS (SELECT i, sum(flagged) AS f FROM fl GROUP BY 1),
best AS (SELECT i FROM per_i ORDER BY abs(CAST(f AS DOUBLE) / (SELECT count(*) FROM rows_mf) - 0.25), i LIMIT 1)
SELECT gender, CAST(i AS DOUBLE) / 1000 AS target_recall, threshold,
       CASE WHEN positives = 0 THEN NULL ELSE hits / positives END AS recall
FROM fl WHERE i = (SELECT i FROM best)"""


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learner counts in 1,000 equal score bins by protected attribute, group and outcome."""
    return fa.score_histograms(scored_rows(spark, data_dir), "s", "y", ATTRS, 1000)


_HIST = f"""hb AS (SELECT *, CAST(least(floor(s * 1000), 999) AS INTEGER) AS bin FROM scored),
hl AS ({_sql_stack('hb', ATTRS, 'y, bin')})"""

SCORE_HISTOGRAMS_SQL = f"""
WITH {SCORED_ROWS_CTES}, {_HIST}
SELECT attribute, group_value, y, bin, count(*) AS n FROM hl GROUP BY 1, 2, 3, 4"""


def fairness_at_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the score histograms alone: recall gap and selection ratio at each capacity."""
    hist = fa.score_histograms(scored_rows(spark, data_dir), "s", "y", ATTRS, 1000)
    return fa.fairness_at_capacity(hist, AUDIT_CAPACITIES, GATE_MIN_POSITIVES, 1000)


FAIRNESS_AT_CAPACITY_SQL = f"""
WITH {SCORED_ROWS_CTES}, {_HIST},
pb AS (SELECT bin, count(*) AS n FROM hb GROUP BY 1),
dense AS (SELECT CAST(b.i AS INTEGER) AS bin, coalesce(pb.n, 0) AS n FROM range(0, 1000) b(i)
          LEFT JOIN pb ON pb.bin = b.i),
tail AS (SELECT bin, sum(n) OVER (ORDER BY bin DESC) AS tail FROM dense),
caps AS (SELECT CAST(i AS DOUBLE) / 100 AS capacity FROM range(10, 55, 5) t(i)),
ranked AS (SELECT capacity, bin, row_number() OVER (PARTITION BY capacity
              ORDER BY abs(tail - capacity * (SELECT count(*) FROM scored)), bin) AS rn FROM caps, tail),
cuts AS (SELECT capacity, bin AS cut_bin FROM ranked WHERE rn = 1),
gs AS (SELECT c.capacity, hl.attribute, hl.group_value, c.cut_bin, count(*) AS n,
              count(*) FILTER (WHERE hl.y = 1) AS pos, count(*) FILTER (WHERE hl.bin >= c.cut_bin) AS flagged,
              count(*) FILTER (WHERE hl.bin >= c.cut_bin AND hl.y = 1) AS hits
       FROM hl, cuts c GROUP BY 1, 2, 3, 4),
per AS (SELECT capacity, attribute, max(hits / pos) - min(hits / pos) AS recall_gap,
               CASE WHEN max(flagged / n) = 0 THEN NULL ELSE min(flagged / n) / max(flagged / n) END AS ratio
        FROM gs WHERE pos >= 100 GROUP BY 1, 2),
attrs AS (SELECT DISTINCT capacity, attribute, cut_bin FROM gs)
SELECT a.capacity, a.attribute, a.cut_bin / 1000.0 AS cut, per.recall_gap, per.ratio
FROM attrs a LEFT JOIN per ON a.capacity = per.capacity AND a.attribute = per.attribute"""


def champion_challenger_decision(spark: SparkSession, data_dir: str, holdout: str = "2014J") -> DataFrame:
    """Retraining rule on two fixed scorers over one hold-out presentation.

    Champion: the stand-in score.  Challenger: the same score raised by 0.1 for
    learners with no active day.  Reject when the challenger loses more than 0.01
    AUC or 0.02 recall at its capacity threshold; otherwise 'review' when its
    gender recall gap passes the fairness gate, else 'register'.
    """
    s = scored_rows(spark, data_dir).where(F.col("code_presentation") == holdout) \
        .withColumn("c", F.when(F.col("d") == 0, F.col("s") + 0.1).otherwise(F.col("s")))
    aucs = {}
    for name in ("s", "c"):
        aucs[name] = ev.auc(s, name, "y").select("auc").scalar()
    flagged = (ev.flag_at_capacity(s, "s", [], CAPACITY, "f_s", "t_s")
               .transform(lambda d: ev.flag_at_capacity(d, "c", [], CAPACITY, "f_c", "t_c")))
    y = F.col("y") == 1
    recalls = flagged.agg(ev.ratio(F.count_if(y & F.col("f_s")), F.count_if(y), 0.0).alias("rs"),
                          ev.ratio(F.count_if(y & F.col("f_c")), F.count_if(y), 0.0).alias("rc"))
    gender = fa.group_table(flagged, "y", "f_c", ["gender"], GATE_MIN_POSITIVES)
    gate = fa.release_gate(fa.attribute_summary(gender), fa.heterogeneity(gender), GAP_LIMIT, P_VALUE_LIMIT) \
        .where(F.col("attribute") == "overall").select("passed")
    out = recalls.select(aucs["s"].alias("champion_auc"), aucs["c"].alias("challenger_auc"),
                         F.col("rs").alias("champion_recall"), F.col("rc").alias("challenger_recall"))
    reject = ((F.col("challenger_auc") < F.col("champion_auc") - 0.01)
              | (F.col("challenger_recall") < F.col("champion_recall") - 0.02))
    return out.withColumn("decision", F.when(reject, "reject")
                          .when(F.coalesce(gate.scalar(), F.lit(False)), "review").otherwise("register"))


def _sql_auc(source: str, score: str) -> str:
    return f"""(SELECT CASE WHEN p > 0 AND n - p > 0 THEN (rs - p * (p + 1) / 2.0) / (p * (n - p)) END FROM (
      SELECT count(*) AS n, sum(y) AS p, sum(CASE WHEN y = 1 THEN r0 + (c - 1) / 2.0 ELSE 0 END) AS rs FROM (
        SELECT y, rank() OVER (ORDER BY {score}) AS r0, count(*) OVER (PARTITION BY {score}) AS c FROM {source})))"""


CHAMPION_CHALLENGER_DECISION_SQL = f"""
WITH {SCORED_ROWS_CTES},
ho AS (SELECT *, CASE WHEN d = 0 THEN s + 0.1 ELSE s END AS c FROM scored WHERE code_presentation = '2014J'),
fl AS (SELECT *, s >= (SELECT quantile_cont(s, 0.75) FROM ho) AS fs,
              c >= (SELECT quantile_cont(c, 0.75) FROM ho) AS fc FROM ho),
rec AS (SELECT CASE WHEN count(*) FILTER (WHERE y = 1) = 0 THEN 0.0
                    ELSE count(*) FILTER (WHERE y = 1 AND fs) / count(*) FILTER (WHERE y = 1) END AS rs,
               CASE WHEN count(*) FILTER (WHERE y = 1) = 0 THEN 0.0
                    ELSE count(*) FILTER (WHERE y = 1 AND fc) / count(*) FILTER (WHERE y = 1) END AS rc FROM fl),
gg AS (SELECT coalesce(gender, 'Missing') AS g, count(*) FILTER (WHERE y = 1) AS pos,
              count(*) FILTER (WHERE y = 1 AND fc) AS hit FROM fl GROUP BY 1),
gate AS (SELECT count(*) = 2 AND max(hit / pos) - min(hit / pos) <= 0.05 AS passed FROM gg WHERE pos >= 100),
m AS (SELECT {_sql_auc('ho', 's')} AS champion_auc, {_sql_auc('ho', 'c')} AS challenger_auc,
             rs AS champion_recall, rc AS challenger_recall FROM rec)
SELECT *, CASE WHEN challenger_auc < champion_auc - 0.01 OR challenger_recall < champion_recall - 0.02
               THEN 'reject' WHEN coalesce((SELECT passed FROM gate), false) THEN 'review' ELSE 'register' END
          AS decision FROM m"""
