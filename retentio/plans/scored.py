"""The stand-in scored table shared by the evaluation, fairness and monitoring jobs.

One row per distinct registration of ``student_registration`` that has a
``student_info`` row.  ``y`` is 1 for a Withdrawn or Fail result.  The stand-in
risk score is ``s = (30 - d) / 30`` where ``d`` is the number of distinct active
days in 0..29 (fewer active days, higher risk); it lets every evaluation and audit
job run end to end on the real tables without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import CUTOFF_DAY, NON_COMPLETION_RESULTS, REGISTRATION_KEY
from retentio.operators.features import active_days
from retentio.operators.clean import repair_imd
from retentio.session import ensure_checkpoint_dir
from retentio.sources.tables import cleaned, sql_cleaned

KEYS = list(REGISTRATION_KEY)
ATTRIBUTE_COLUMNS = ("gender", "age_band", "disability", "imd_band", "highest_education", "region")


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registration keys."""
    return cleaned(spark, data_dir, "student_registration").select(*KEYS).distinct()


def scored_rows(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_DAY, materialise: bool = True,
                days: DataFrame | None = None) -> DataFrame:
    """keys, y, d, s, final_result and the demographic attributes (imd_band repaired).

    Every job reads this table several times (thresholds, counts, joins back), so by
    default it is checkpointed once to the session's checkpoint folder: the click-log
    aggregation runs once per job and the lineage of later stages starts from files.
    A job that has aggregated the click log already passes its active days as ``days`` (keys, d).
    """
    info = cleaned(spark, data_dir, "student_info")
    if days is None:
        days = active_days(cleaned(spark, data_dir, "student_vle", dedup=False), cutoff)
    d = F.coalesce(F.col("d"), F.lit(0)).cast("long")
    out = (registrations(spark, data_dir)
           .join(info, KEYS, "inner")
           .join(days, KEYS, "left")
           .select(*KEYS,
                   F.when(F.col("final_result").isin(*NON_COMPLETION_RESULTS), 1).otherwise(0)
                   .cast("int").alias("y"),
                   d.alias("d"),
                   ((F.lit(cutoff) - d).cast("double") / F.lit(cutoff)).alias("s"),
                   "final_result", "gender", "age_band", "disability",
                   repair_imd(F.col("imd_band")).alias("imd_band"),
                   "highest_education", "region"))
    if not materialise:
        return out
    ensure_checkpoint_dir(spark)
    return out.checkpoint()


SCORED_ROWS_CTES = f"""
reg AS (SELECT DISTINCT code_module, code_presentation, id_student
        FROM ({sql_cleaned('student_registration')})),
info AS ({sql_cleaned('student_info')}),
vle_days AS (SELECT code_module, code_presentation, id_student, count(DISTINCT date) AS d
             FROM ({sql_cleaned('student_vle', distinct=False)})
             WHERE date >= 0 AND date < 30 GROUP BY 1, 2, 3),
scored AS (
  SELECT r.code_module, r.code_presentation, r.id_student,
         CASE WHEN i.final_result IN ('Withdrawn', 'Fail') THEN 1 ELSE 0 END AS y,
         coalesce(v.d, 0) AS d,
         CAST(30 - coalesce(v.d, 0) AS DOUBLE) / 30 AS s,
         i.final_result, i.gender, i.age_band, i.disability,
         CASE WHEN i.imd_band = '10-20' THEN '10-20%' ELSE i.imd_band END AS imd_band,
         i.highest_education, i.region
  FROM reg r
  JOIN info i ON r.code_module = i.code_module AND r.code_presentation = i.code_presentation
             AND r.id_student = i.id_student
  LEFT JOIN vle_days v ON r.code_module = v.code_module AND r.code_presentation = v.code_presentation
             AND r.id_student = v.id_student)"""
