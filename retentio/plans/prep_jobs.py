"""Preparation jobs: features, labels, population and splits at the registration grain.

Registrations come from ``student_registration`` (text cleaned, exact repeats
dropped).  Fact tables are reduced to the registration grain before they are
joined, so every join is between tables of at most one row per registration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import CUTOFF_DAY
from retentio.operators import features as fe
from retentio.operators import labels as lb
from retentio.operators import splits as sp
from retentio.operators.preprocess import numeric_statistics
from retentio.plans.scored import KEYS
from retentio.sources.tables import cleaned, sql_cleaned
from retentio.session import scratch_dir

TEST_PERIOD = "2014J"


def _regs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, "student_registration")


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, "student_vle", dedup=False)


def click_window_table(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_DAY) -> DataFrame:
    """The click-window aggregate (lazy), for composition into larger plans."""
    return fe.click_window(_clicks(spark, data_dir), cutoff)


def early_window_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aggregate the click log into per-registration activity before day 30.

    The number of source rows is observed in the same scan that feeds the aggregate and
    recorded in the audit log beside the window table, which is written (to ``out_dir`` or a
    fresh folder under the checkpoint location) and read back, cutting the lineage.
    """
    from pyspark.sql import Observation
    from retentio.operators import audit as au
    out = out_dir or scratch_dir(spark, "early_window")
    obs = Observation("click_log_source")
    clicks = _clicks(spark, data_dir).observe(obs, F.count(F.lit(1)).alias("source_rows"))
    fe.click_window(clicks, CUTOFF_DAY).write.mode("errorifexists").parquet(f"{out}/window")
    window = spark.read.parquet(f"{out}/window")
    au.append_audit(au.audit_records(spark, "features", [
        {"action": "read", "dataset": "student_vle", "path": data_dir, "rows": int(obs.get["source_rows"]),
         "n_columns": len(clicks.columns)},
        {"action": "write", "dataset": "early_window", "path": f"{out}/window", "n_columns": len(window.columns),
         "note": "rows counted on read"}]), f"{out}/_audit_log")
    return window


def _sql_click_window(source: str) -> str:
    inside = "date >= 0 AND date <= 29"
    return f"""SELECT code_module, code_presentation, id_student,
       CAST(sum(CASE WHEN date < 0 THEN sum_click ELSE 0 END) AS BIGINT) AS clicks_pre_start,
       CAST(sum(CASE WHEN {inside} THEN sum_click ELSE 0 END) AS BIGINT) AS clicks_0_29,
       CAST(sum(CASE WHEN date BETWEEN 0 AND 6 THEN sum_click ELSE 0 END) AS BIGINT) AS clicks_wk1,
       CAST(sum(CASE WHEN date BETWEEN 7 AND 13 THEN sum_click ELSE 0 END) AS BIGINT) AS clicks_wk2,
       CAST(sum(CASE WHEN date BETWEEN 14 AND 20 THEN sum_click ELSE 0 END) AS BIGINT) AS clicks_wk3,
       CAST(sum(CASE WHEN date BETWEEN 21 AND 29 THEN sum_click ELSE 0 END) AS BIGINT) AS clicks_wk4,
       count(DISTINCT CASE WHEN {inside} THEN date END) AS active_days_0_29,
       count(DISTINCT CASE WHEN {inside} THEN id_site END) AS distinct_sites_0_29,
       CAST(coalesce(min(CASE WHEN {inside} THEN date END), -1) AS INTEGER) AS first_active_day
FROM {source} WHERE date < 30 GROUP BY 1, 2, 3"""


CLICK_WINDOW_SQL = _sql_click_window(f"({sql_cleaned('student_vle', distinct=False)})")
EARLY_WINDOW_CLICKS_SQL = CLICK_WINDOW_SQL


def vle_features_densified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-window features on every registration, zero-filled, with the no-activity flag."""
    regs = _regs(spark, data_dir).select(*KEYS).distinct()
    return fe.densify_clicks(regs, click_window_table(spark, data_dir))


_REG_KEYS_SQL = f"SELECT DISTINCT code_module, code_presentation, id_student FROM ({sql_cleaned('student_registration')})"

VLE_FEATURES_DENSIFIED_SQL = f"""
WITH r AS ({_REG_KEYS_SQL}), w AS ({CLICK_WINDOW_SQL})
SELECT r.code_module, r.code_presentation, r.id_student,
       coalesce(clicks_pre_start, 0) AS clicks_pre_start, coalesce(clicks_0_29, 0) AS clicks_0_29,
       coalesce(clicks_wk1, 0) AS clicks_wk1, coalesce(clicks_wk2, 0) AS clicks_wk2,
       coalesce(clicks_wk3, 0) AS clicks_wk3, coalesce(clicks_wk4, 0) AS clicks_wk4,
       coalesce(active_days_0_29, 0) AS active_days_0_29, coalesce(distinct_sites_0_29, 0) AS distinct_sites_0_29,
       CAST(coalesce(first_active_day, -1) AS INTEGER) AS first_active_day,
       CAST(CASE WHEN w.id_student IS NULL THEN 1 ELSE 0 END AS INTEGER) AS no_vle_activity
FROM r LEFT JOIN w ON r.code_module = w.code_module AND r.code_presentation = w.code_presentation
                   AND r.id_student = w.id_student"""


def weekly_engagement_matrix(spark: SparkSession, data_dir: str, with_days: bool = False) -> DataFrame:
    """The four weekly click sums of the first 30 days for every registration (0 when none).

    ``with_days`` adds the distinct active days as ``d``.
    """
    regs = _regs(spark, data_dir).select(*KEYS).distinct()
    weeks = fe.weekly_clicks(_clicks(spark, data_dir), CUTOFF_DAY)
    j = regs.join(weeks, KEYS, "left")
    return j.select(*KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                             for c in ("wk1", "wk2", "wk3", "wk4", *["d"] * with_days)])


_WEEKS_SQL = f"""SELECT code_module, code_presentation, id_student,
         sum(CASE WHEN date BETWEEN 0 AND 6 THEN sum_click ELSE 0 END) AS wk1,
         sum(CASE WHEN date BETWEEN 7 AND 13 THEN sum_click ELSE 0 END) AS wk2,
         sum(CASE WHEN date BETWEEN 14 AND 20 THEN sum_click ELSE 0 END) AS wk3,
         sum(CASE WHEN date BETWEEN 21 AND 29 THEN sum_click ELSE 0 END) AS wk4
  FROM ({sql_cleaned('student_vle', distinct=False)}) WHERE date >= 0 AND date < 30 GROUP BY 1, 2, 3"""

WEEKLY_ENGAGEMENT_MATRIX_SQL = f"""
WITH r AS ({_REG_KEYS_SQL}), w AS ({_WEEKS_SQL})
SELECT r.code_module, r.code_presentation, r.id_student,
       CAST(coalesce(wk1, 0) AS BIGINT) AS wk1, CAST(coalesce(wk2, 0) AS BIGINT) AS wk2,
       CAST(coalesce(wk3, 0) AS BIGINT) AS wk3, CAST(coalesce(wk4, 0) AS BIGINT) AS wk4
FROM r LEFT JOIN w ON r.code_module = w.code_module AND r.code_presentation = w.code_presentation
                   AND r.id_student = w.id_student"""


def assessments_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments due by day 30 per course run (0 when none)."""
    courses = cleaned(spark, data_dir, "courses")
    return fe.items_due(courses, cleaned(spark, data_dir, "assessments"), CUTOFF_DAY)


_EARLY_SQL = f"""SELECT DISTINCT code_module, code_presentation, id_assessment
  FROM ({sql_cleaned('assessments')}) WHERE assessment_type <> 'Exam' AND date IS NOT NULL AND date <= 30"""

ASSESSMENTS_DUE_SQL = f"""
WITH c AS (SELECT DISTINCT code_module, code_presentation FROM ({sql_cleaned('courses')})),
e AS ({_EARLY_SQL})
SELECT c.code_module, c.code_presentation, count(e.id_assessment) AS n_due_by_30
FROM c LEFT JOIN e ON c.code_module = e.code_module AND c.code_presentation = e.code_presentation
GROUP BY 1, 2"""


def assessment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration: early items due and submitted, banked sum, mean score, submission rate."""
    return fe.assessment_features(_regs(spark, data_dir), cleaned(spark, data_dir, "assessments"),
                                  cleaned(spark, data_dir, "student_assessment"), CUTOFF_DAY)


ASSESSMENT_FEATURES_SQL = f"""
WITH r AS ({_REG_KEYS_SQL}), e AS ({_EARLY_SQL}),
due AS (SELECT code_module, code_presentation, count(*) AS n FROM e GROUP BY 1, 2),
sub AS (SELECT e.code_module, e.code_presentation, s.id_student, count(DISTINCT s.id_assessment) AS n_sub,
               sum(s.is_banked) AS banked, avg(s.score) AS mean_score
        FROM ({sql_cleaned('student_assessment')}) s JOIN e ON s.id_assessment = e.id_assessment
        WHERE s.date_submitted <= 30 GROUP BY 1, 2, 3)
SELECT r.code_module, r.code_presentation, r.id_student, coalesce(due.n, 0) AS n_due_by_30,
       coalesce(sub.n_sub, 0) AS n_submitted_by_30, CAST(coalesce(sub.banked, 0) AS BIGINT) AS n_banked_by_30,
       sub.mean_score AS mean_score_by_30,
       CASE WHEN coalesce(due.n, 0) = 0 THEN NULL ELSE coalesce(sub.n_sub, 0) / due.n END AS submit_rate_by_30
FROM r LEFT JOIN due ON r.code_module = due.code_module AND r.code_presentation = due.code_presentation
LEFT JOIN sub ON r.code_module = sub.code_module AND r.code_presentation = sub.code_presentation
             AND r.id_student = sub.id_student"""


def landmark_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-30 landmark labels per registration."""
    return lb.landmark_labels(_regs(spark, data_dir), cleaned(spark, data_dir, "student_info"), CUTOFF_DAY)


_REGS_SQL = f"({sql_cleaned('student_registration')})"
_INFO_SQL = f"({sql_cleaned('student_info')})"

LANDMARK_LABELS_SQL = f"""
SELECT r.code_module, r.code_presentation, r.id_student,
       CAST(CASE WHEN r.date_unregistration IS NOT NULL AND r.date_unregistration <= 30 THEN 1 ELSE 0 END AS INTEGER)
         AS left_by_day_30,
       CAST(CASE WHEN r.date_unregistration IS NOT NULL AND r.date_unregistration > 30 THEN 1 ELSE 0 END AS INTEGER)
         AS label_withdrew_after_30,
       CAST(CASE WHEN i.final_result IN ('Withdrawn', 'Fail') THEN 1 ELSE 0 END AS INTEGER) AS label_non_completion,
       CAST(CASE WHEN r.date_registration IS NULL THEN 1 ELSE 0 END AS INTEGER) AS date_registration_missing
FROM {_REGS_SQL} r LEFT JOIN {_INFO_SQL} i ON r.code_module = i.code_module
  AND r.code_presentation = i.code_presentation AND r.id_student = i.id_student"""


def at_risk_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations scored at day 30: not left and free of label conflicts."""
    return lb.at_risk_population(_regs(spark, data_dir), cleaned(spark, data_dir, "student_info"), CUTOFF_DAY)


AT_RISK_POPULATION_SQL = f"""
WITH j AS (
  SELECT r.code_module, r.code_presentation, r.id_student, r.date_unregistration,
         i.id_student IS NOT NULL AS has_info, coalesce(i.final_result = 'Withdrawn', false) AS wd
  FROM {_REGS_SQL} r LEFT JOIN {_INFO_SQL} i ON r.code_module = i.code_module
    AND r.code_presentation = i.code_presentation AND r.id_student = i.id_student),
k AS (SELECT *, CAST(CASE WHEN has_info AND wd <> (date_unregistration IS NOT NULL) THEN 1 ELSE 0 END AS INTEGER)
                AS label_conflict FROM j)
SELECT code_module, code_presentation, id_student, label_conflict,
       CAST(CASE WHEN coalesce(date_unregistration <= 30, false) OR label_conflict = 1 THEN 0 ELSE 1 END AS INTEGER)
         AS in_population
FROM k"""


def time_aware_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 2014J as test, dropping learners also seen in training presentations."""
    regs = _regs(spark, data_dir).select(*KEYS).distinct()
    return sp.time_aware(regs, "code_presentation", TEST_PERIOD)


TIME_AWARE_SPLIT_SQL = f"""
WITH r AS ({_REG_KEYS_SQL}),
tr AS (SELECT * FROM r WHERE code_presentation <> '2014J')
SELECT code_module, code_presentation, id_student, 'train' AS split FROM tr
UNION ALL
SELECT code_module, code_presentation, id_student, 'test' FROM r
WHERE code_presentation = '2014J' AND id_student NOT IN (SELECT id_student FROM tr)"""


def grouped_holdout_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Five label-stratified folds with no person in two; fold 0 is the test set."""
    regs = _regs(spark, data_dir).select(*KEYS).distinct()
    info = cleaned(spark, data_dir, "student_info").select(*KEYS, "final_result")
    rows = regs.join(info, KEYS, "inner").select(
        *KEYS, F.when(F.col("final_result").isin("Withdrawn", "Fail"), 1).otherwise(0).alias("y"))
    return sp.grouped_folds(rows, "y", 5, seed)


def preprocess_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, null presence, mean and population sd of numeric registration features on training rows."""
    regs = _regs(spark, data_dir)
    info = cleaned(spark, data_dir, "student_info")
    train = regs.join(info, KEYS, "inner").where(F.col("code_presentation") != TEST_PERIOD)
    return numeric_statistics(train, ["num_of_prev_attempts", "studied_credits", "date_registration"])


def _sql_stats(feature: str) -> str:
    return f"""SELECT '{feature}' AS feature, median(v) AS median, bool_or(v IS NULL) AS has_nulls,
         avg(coalesce(v, m)) AS mean, stddev_pop(coalesce(v, m)) AS sd
  FROM (SELECT CAST({feature} AS DOUBLE) AS v, (SELECT median(CAST({feature} AS DOUBLE)) FROM t) AS m FROM t)"""


PREPROCESS_STATISTICS_SQL = f"""
WITH t AS (SELECT r.*, i.num_of_prev_attempts, i.studied_credits FROM {_REGS_SQL} r JOIN {_INFO_SQL} i
           ON r.code_module = i.code_module AND r.code_presentation = i.code_presentation
           AND r.id_student = i.id_student WHERE r.code_presentation <> '2014J')
{_sql_stats('num_of_prev_attempts')}
UNION ALL {_sql_stats('studied_credits')}
UNION ALL {_sql_stats('date_registration')}"""



class MissingClickSource(FileNotFoundError):
    """Neither the raw click log nor a pre-aggregated window table exists."""


def build_early_window(spark: SparkSession, raw_clicks: str | None = None, preaggregated: str | None = None,
                       cutoff: int = CUTOFF_DAY) -> DataFrame:
    """The click-window table from the raw click log when given, else from a pre-aggregated table;
    both are coerced to the same schema.  Raises when neither source is given."""
    from retentio.sources.tables import SCHEMAS
    from retentio.functions.text import clean_strings
    if raw_clicks:
        clicks = clean_strings(spark.read.schema(SCHEMAS["student_vle"]).parquet(raw_clicks))
        return fe.click_window(clicks, cutoff)
    if preaggregated:
        pre = spark.read.parquet(preaggregated)
        long_cols = [c for c in fe.CLICK_COLUMNS if c != "first_active_day"]
        return pre.select(*[F.col(k).cast("long" if k == "id_student" else "string").alias(k) for k in KEYS],
                          *[F.col(c).cast("long").alias(c) for c in long_cols],
                          F.col("first_active_day").cast("int").alias("first_active_day"))
    raise MissingClickSource("give the raw click log or a pre-aggregated click-window table")
