"""Typed loaders for the learning-analytics tables.

Each table is read from ``{data_dir}/{name}.parquet`` with an explicit schema so a
job never depends on inference, and so column pruning and filter pushdown reach
the Parquet scan.  ``cleaned`` adds the standard cleaning: text trimmed, the
``?`` marker turned into null, and (optionally) exact repeated rows dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retentio.functions.text import clean_strings, sql_clean_text

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_RUN = (("code_module", S), ("code_presentation", S))

SCHEMAS: dict[str, T.StructType] = {
    "courses": _schema(*_RUN, ("module_presentation_length", L)),
    "assessments": _schema(*_RUN, ("id_assessment", L), ("assessment_type", S), ("date", L), ("weight", D)),
    "vle": _schema(("id_site", L), *_RUN, ("activity_type", S), ("week_from", L), ("week_to", L)),
    "student_info": _schema(*_RUN, ("id_student", L), ("gender", S), ("region", S),
                            ("highest_education", S), ("imd_band", S), ("age_band", S),
                            ("num_of_prev_attempts", L), ("studied_credits", L), ("disability", S),
                            ("final_result", S)),
    "student_registration": _schema(*_RUN, ("id_student", L), ("date_registration", L),
                                    ("date_unregistration", L)),
    "student_assessment": _schema(("id_assessment", L), ("id_student", L), ("date_submitted", L),
                                  ("is_banked", L), ("score", D)),
    "student_vle": _schema(*_RUN, ("id_student", L), ("id_site", L), ("date", I), ("sum_click", L)),
    "cohort_upload": _schema(("line_id", L), ("upload_id", S), ("row_number", L), ("learner_ref", S),
                             *[(c, S) for c in (
                                 "code_module", "num_of_prev_attempts", "studied_credits",
                                 "date_registration", "n_due_by_30", "n_submitted_by_30",
                                 "n_banked_by_30", "mean_score_by_30", "clicks_pre_start",
                                 "clicks_0_29", "clicks_wk1", "clicks_wk2", "clicks_wk3",
                                 "clicks_wk4", "active_days_0_29", "distinct_sites_0_29",
                                 "first_active_day")]),
    "cohort_outcomes": _schema(("line_id", L), ("final_result", S)),
    "learner_folds": _schema(("id_student", L), ("fold", L), ("cv_fold", L)),
    "prediction_log": _schema(
        ("id", S), ("schema_version", S), ("created_utc", T.TimestampType()),
        ("model", _schema(("algorithm", S), ("version", S), ("stage", S), ("sha256", S))),
        ("request_sha256", S), ("inputs", S), ("risk_score", D), ("threshold", D),
        ("decision_rule", S), ("flagged", T.BooleanType()),
        ("contributions", T.MapType(S, D, True))),
}

RAW_TABLES = ("courses", "assessments", "vle", "student_info", "student_registration",
              "student_assessment")

TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "courses": ("code_module", "code_presentation"),
    "assessments": ("id_assessment",),
    "vle": ("id_site",),
    "student_info": ("code_module", "code_presentation", "id_student"),
    "student_registration": ("code_module", "code_presentation", "id_student"),
    "student_assessment": ("id_assessment", "id_student"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (tables without one are read as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def cleaned(spark: SparkSession, data_dir: str, name: str, dedup: bool = True) -> DataFrame:
    """Read a table, trim text, turn '?' into null and drop exact repeated rows."""
    df = clean_strings(read_table(spark, data_dir, name))
    return df.dropDuplicates() if dedup else df


def sql_cleaned(name: str, distinct: bool = True) -> str:
    """SQL text of ``cleaned`` for an engine where the tables are views named after them."""
    cols = []
    for f in SCHEMAS[name].fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(f"{sql_clean_text(f.name)} AS {f.name}")
        else:
            cols.append(f.name)
    return f"SELECT {'DISTINCT ' if distinct else ''}{', '.join(cols)} FROM {name}"
