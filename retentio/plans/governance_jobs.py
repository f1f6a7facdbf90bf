"""Governance jobs: ingestion, duplicates, domains, quarantine, expectations, privacy and audit.

Jobs with side effects (typed tables, quarantine, summaries, audit records) write
under ``out_dir`` or, when none is given, a fresh folder below the session's
checkpoint location, and return the report as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.config import (BIAS_ATTRIBUTES, CUTOFF_DAY, FINAL_RESULTS, FLAG_DOMAINS,
                             NON_COMPLETION_RESULTS, ORDERED_DOMAINS, QUASI_IDENTIFIERS)
from retentio.operators import audit as au
from retentio.operators import clean as cl
from retentio.operators import privacy as pv
from retentio.operators import quality as dq
from retentio.operators.labels import conflict_flag
from retentio.operators.evaluation import ratio, stack_attributes
from retentio.plans.scored import KEYS
from retentio.session import scratch_dir
from retentio.sources import ingest
from retentio.sources.tables import RAW_TABLES, SCHEMAS, TABLE_KEYS, cleaned, read_table, sql_cleaned

SECRET_ENV = "RETENTIO_PSEUDONYM_SECRET"


class DuplicateConflict(RuntimeError):
    """More rows share a key than repeat exactly."""


class DomainError(ValueError):
    """A categorical label lies outside its documented domain."""


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_dir(spark, name)


# ---------------------------------------------------------------- ingestion

def ingest_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the six raw tables with fixed column lists, clean text, cast strictly and write typed tables.

    One row per table: rows, n_columns, values nulled from the '?' marker and values
    changed by trimming.  One audit record per read and per write is appended.
    """
    out = _out(spark, out_dir, "ingest")
    stats = ingest.ingest_all(spark, data_dir, out)
    entries = []
    for s in stats:
        entries.append({"action": "read", "dataset": s["table_name"], "path": f"{data_dir}/{s['table_name']}.parquet",
                        "rows": s["rows"], "n_columns": s["n_columns"]})
        entries.append({"action": "write", "dataset": s["table_name"], "path": s["path"], "rows": s["rows"],
                        "n_columns": s["n_columns"]})
    au.append_audit(au.audit_records(spark, "ingest", entries), f"{out}/_audit_log")
    schema = "table_name string, rows bigint, n_columns int, nulls_from_marker bigint, padded_values bigint"
    return spark.createDataFrame([(s["table_name"], s["rows"], s["n_columns"], s["nulls_from_marker"],
                                   s["padded_values"]) for s in stats], schema)


def _sql_ingest_one(name: str) -> str:
    strings = [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)]
    chars = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    marker = " + ".join(f"CASE WHEN trim({c}, {chars}) = '?' THEN 1 ELSE 0 END" for c in strings) or "0"
    padded = " + ".join(f"CASE WHEN {c} <> trim({c}, {chars}) THEN 1 ELSE 0 END" for c in strings) or "0"
    return (f"SELECT '{name}' AS table_name, count(*) AS rows, CAST({len(SCHEMAS[name].fields)} AS INTEGER) AS n_columns, "
            f"CAST(coalesce(sum({marker}), 0) AS BIGINT) AS nulls_from_marker, "
            f"CAST(coalesce(sum({padded}), 0) AS BIGINT) AS padded_values FROM {name}")


INGEST_RAW_TABLES_SQL = "\nUNION ALL ".join(_sql_ingest_one(t) for t in RAW_TABLES)


# ---------------------------------------------------------------- duplicates and domains

def duplicate_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for t in RAW_TABLES:
        df = cleaned(spark, data_dir, t, dedup=False)
        parts.append(cl.duplicate_counts(df, TABLE_KEYS[t]).select(F.lit(t).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("conflict", F.col("key_surplus") > F.col("exact_surplus"))


def duplicate_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Surplus exact and key repeats per source table; fails after reporting on conflicting keys,
    otherwise writes the deduplicated tables."""
    out = _out(spark, out_dir, "duplicates")
    report_path = f"{out}/duplicate_report"
    duplicate_counts_all(spark, data_dir).coalesce(1).write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    bad = [r["table_name"] for r in report.where("conflict").select("table_name").collect()]
    if bad:
        raise DuplicateConflict(f"key repeats exceed exact repeats in {bad}; report at {report_path}")
    for t in RAW_TABLES:
        cleaned(spark, data_dir, t).write.mode("errorifexists").parquet(f"{out}/{t}")
    return report


def _sql_dup_one(name: str) -> str:
    cols = ", ".join(f.name for f in SCHEMAS[name].fields)
    keys = ", ".join(TABLE_KEYS[name])
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM c_{name}) AS rows, "
            f"(SELECT count(*) FROM c_{name}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM c_{name})) "
            f"AS exact_surplus, "
            f"(SELECT count(*) FROM c_{name}) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM c_{name})) "
            f"AS key_surplus")


DUPLICATE_REPORT_SQL = "WITH " + ",\n".join(
    f"c_{t} AS ({sql_cleaned(t, distinct=False)})" for t in RAW_TABLES) + ",\nd AS (" + \
    "\nUNION ALL ".join(_sql_dup_one(t) for t in RAW_TABLES) + \
    ")\nSELECT *, key_surplus > exact_surplus AS conflict FROM d"


def _repaired_info(spark: SparkSession, data_dir: str, dedup: bool = True) -> DataFrame:
    info = cleaned(spark, data_dir, "student_info", dedup=dedup)
    return info.withColumn("imd_band", cl.repair_imd(F.col("imd_band")))


def categorical_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label outside the ordered and flag domains after repairing known defects."""
    info = _repaired_info(spark, data_dir, dedup=False)
    return cl.domain_offenders(info, {**ORDERED_DOMAINS, **FLAG_DOMAINS})


def _sql_in(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


_INFO_FIXED = f"""SELECT * REPLACE (CASE WHEN imd_band = '10-20' THEN '10-20%' ELSE imd_band END AS imd_band)
  FROM ({sql_cleaned('student_info', distinct=False)})"""

CATEGORICAL_DOMAIN_CHECK_SQL = f"WITH i AS ({_INFO_FIXED})\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS label, count(*) AS rows FROM i "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN {_sql_in(v)} GROUP BY 1, 2"
    for c, v in {**ORDERED_DOMAINS, **FLAG_DOMAINS}.items())


# ---------------------------------------------------------------- cleaning and quarantine

def clean_and_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate and repair registrations and demographics, refuse unknown labels, and
    quarantine registrations whose outcome contradicts their exit date."""
    out = _out(spark, out_dir, "clean")
    counts = []
    for t in ("student_info", "student_registration"):
        counts.append(cl.duplicate_counts(cleaned(spark, data_dir, t, dedup=False), TABLE_KEYS[t])
                      .select(F.lit(t).alias("table_name"), "*"))
    dup = counts[0].unionByName(counts[1])
    dup.coalesce(1).write.mode("errorifexists").parquet(f"{out}/duplicate_report")
    dup = spark.read.parquet(f"{out}/duplicate_report")
    bad = [r["table_name"] for r in dup.where(F.col("key_surplus") > F.col("exact_surplus")).collect()]
    if bad:
        raise DuplicateConflict(f"conflicting key repeats in {bad}")
    info = _repaired_info(spark, data_dir)
    offenders = cl.domain_offenders(info, ORDERED_DOMAINS).limit(20).collect()
    if offenders:
        raise DomainError(f"labels outside their domains: {[(r[0], r[1]) for r in offenders]}")
    regs = cleaned(spark, data_dir, "student_registration")
    info.write.mode("errorifexists").parquet(f"{out}/student_info")
    regs.write.mode("errorifexists").parquet(f"{out}/student_registration")
    info, regs = spark.read.parquet(f"{out}/student_info"), spark.read.parquet(f"{out}/student_registration")
    conflicts = cl.label_conflicts(info, regs)
    conflicts.write.mode("errorifexists").parquet(f"{out}/quarantine")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    quarantine.groupBy("reason").count().coalesce(1).write.mode("errorifexists").parquet(f"{out}/quarantine_counts")
    return quarantine


CLEAN_AND_QUARANTINE_SQL = f"""
WITH i AS ({sql_cleaned('student_info')}), r AS ({sql_cleaned('student_registration')})
SELECT r.code_module, r.code_presentation, r.id_student,
       CASE WHEN i.final_result = 'Withdrawn' AND r.date_unregistration IS NULL
            THEN 'withdrawn_without_unregistration_date'
            ELSE 'unregistration_date_but_not_withdrawn' END AS reason
FROM r JOIN i ON r.code_module = i.code_module AND r.code_presentation = i.code_presentation
  AND r.id_student = i.id_student
WHERE (i.final_result = 'Withdrawn') <> (r.date_unregistration IS NOT NULL)"""


# ---------------------------------------------------------------- expectations

def registration_suite() -> list:
    return [
        dq.between("num_of_prev_attempts", 0, 6),
        dq.between("studied_credits", 30, 655),
        dq.between("date_registration", -400, 200),
        dq.not_null("date_registration", 0.99),
        dq.in_set("gender", ("M", "F")),
        dq.in_set("disability", ("Y", "N")),
        dq.in_set("final_result", FINAL_RESULTS),
        dq.not_match_regex("imd_band", r"^\?$", "no_marker"),
        dq.unique_key(KEYS),
    ]


def expectation_suite_results(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              raise_on_failure: bool = True) -> DataFrame:
    """Evaluate the registration suite in one aggregation; write the summary, then raise on failure."""
    regs = cleaned(spark, data_dir, "student_registration")
    info = cleaned(spark, data_dir, "student_info")
    joined = regs.join(info, KEYS, "left")
    out = _out(spark, out_dir, "expectations")
    dq.evaluate(joined, registration_suite()).coalesce(1).write.mode("errorifexists").parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    failed = [r["rule"] for r in summary.where(~F.col("success")).collect()]
    if failed and raise_on_failure:
        raise dq.ExpectationFailure(f"rules failed: {failed}; summary at {out}/summary")
    return summary


EXPECTATION_SUITE_RESULTS_SQL = f"""
WITH j AS (SELECT r.*, i.gender, i.disability, i.final_result, i.imd_band, i.num_of_prev_attempts,
                  i.studied_credits
           FROM ({sql_cleaned('student_registration')}) r LEFT JOIN ({sql_cleaned('student_info')}) i
           ON r.code_module = i.code_module AND r.code_presentation = i.code_presentation
           AND r.id_student = i.id_student),
rules AS (
  SELECT 'num_of_prev_attempts:between' AS rule, count(num_of_prev_attempts) AS evaluated,
         count(*) FILTER (WHERE num_of_prev_attempts < 0 OR num_of_prev_attempts > 6) AS unexpected, NULL AS ok FROM j
  UNION ALL SELECT 'studied_credits:between', count(studied_credits),
         count(*) FILTER (WHERE studied_credits < 30 OR studied_credits > 655), NULL FROM j
  UNION ALL SELECT 'date_registration:between', count(date_registration),
         count(*) FILTER (WHERE date_registration < -400 OR date_registration > 200), NULL FROM j
  UNION ALL SELECT 'date_registration:not_null', count(*), count(*) - count(date_registration),
         count(date_registration) / count(*) >= 0.99 FROM j
  UNION ALL SELECT 'gender:in_set', count(gender), count(*) FILTER (WHERE gender NOT IN ('M', 'F')), NULL FROM j
  UNION ALL SELECT 'disability:in_set', count(disability), count(*) FILTER (WHERE disability NOT IN ('Y', 'N')),
         NULL FROM j
  UNION ALL SELECT 'final_result:in_set', count(final_result),
         count(*) FILTER (WHERE final_result NOT IN {_sql_in(FINAL_RESULTS)}), NULL FROM j
  UNION ALL SELECT 'imd_band:no_marker', count(imd_band), count(*) FILTER (WHERE imd_band = '?'), NULL FROM j
  UNION ALL SELECT 'key:unique', count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT code_module, code_presentation, id_student FROM j)), NULL
         FROM j)
SELECT rule, evaluated, unexpected, coalesce(ok, unexpected = 0) AS success FROM rules"""


# ---------------------------------------------------------------- bias audit

def bias_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_size: int = 300,
               min_ratio: float = 0.8) -> DataFrame:
    """Retention into the at-risk population and outcome rates per attribute and group; groups with
    fewer than ``min_size`` retained registrations are small, and groups retained at under
    ``min_ratio`` of the attribute's best retention are flagged."""
    regs = cleaned(spark, data_dir, "student_registration")
    info = _repaired_info(spark, data_dir).withColumn("_info", F.lit(True))
    j = regs.join(info, KEYS, "left")
    conflict = conflict_flag(F.col("final_result"), F.col("date_unregistration"), F.col("_info").isNotNull())
    base = j.where(conflict == 0).select(
        *BIAS_ATTRIBUTES,
        F.coalesce(F.col("date_unregistration").isNull() | (F.col("date_unregistration") > CUTOFF_DAY),
                   F.lit(False)).cast("int").alias("_ret"),
        (F.col("final_result") == "Withdrawn").cast("int").alias("_wd"),
        F.col("final_result").isin(*NON_COMPLETION_RESULTS).cast("int").alias("_nc"))
    long = stack_attributes(base, BIAS_ATTRIBUTES, ["_ret", "_wd", "_nc"])
    g = long.groupBy("attribute", "group_value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_ret").cast("long").alias("n_retained"),
        F.sum(F.when(F.col("_ret") == 1, F.col("_wd"))).alias("_wd"),
        F.sum(F.when(F.col("_ret") == 1, F.col("_nc"))).alias("_nc"))
    from pyspark.sql import Window
    w = Window.partitionBy("attribute")
    retention = ratio(F.col("n_retained"), F.col("n"))
    out = g.select("attribute", "group_value", "n", "n_retained", retention.alias("retention"),
                   ratio(F.col("n"), F.sum("n").over(w)).alias("share_all"),
                   ratio(F.col("n_retained"), F.sum("n_retained").over(w)).alias("share_retained"),
                   ratio(F.col("_wd"), F.col("n_retained")).alias("withdrawal_rate"),
                   ratio(F.col("_nc"), F.col("n_retained")).alias("non_completion_rate"),
                   (F.col("n_retained") < min_size).alias("small"),
                   F.coalesce(ratio(retention, F.max(retention).over(w)) < min_ratio, F.lit(False))
                   .alias("low_ratio"))
    path = f"{_out(spark, out_dir, 'bias_audit')}/report"
    out.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _sql_stack_plain(source: str, attributes, columns: str) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{a}' AS attribute, coalesce({a}, 'Missing') AS group_value, {columns} FROM {source}"
        for a in attributes)


BIAS_AUDIT_SQL = f"""
WITH j AS (SELECT r.*, i.id_student IS NOT NULL AS has_info, i.final_result, i.gender, i.disability,
                  i.age_band, i.highest_education,
                  CASE WHEN i.imd_band = '10-20' THEN '10-20%' ELSE i.imd_band END AS imd_band
           FROM ({sql_cleaned('student_registration')}) r LEFT JOIN ({sql_cleaned('student_info')}) i
           ON r.code_module = i.code_module AND r.code_presentation = i.code_presentation
           AND r.id_student = i.id_student),
b AS (SELECT *, CASE WHEN date_unregistration IS NULL OR date_unregistration > 30 THEN 1 ELSE 0 END AS ret,
             CASE WHEN final_result = 'Withdrawn' THEN 1 ELSE 0 END AS wd,
             CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 ELSE 0 END AS nc
      FROM j WHERE NOT (has_info AND coalesce(final_result = 'Withdrawn', false) <> (date_unregistration IS NOT NULL))),
l AS ({_sql_stack_plain('b', BIAS_ATTRIBUTES, 'ret, wd, nc')}),
g AS (SELECT attribute, group_value, count(*) AS n, CAST(sum(ret) AS BIGINT) AS n_retained,
             sum(CASE WHEN ret = 1 THEN wd END) AS wd, sum(CASE WHEN ret = 1 THEN nc END) AS nc FROM l GROUP BY 1, 2),
h AS (SELECT *, CASE WHEN n = 0 THEN NULL ELSE n_retained / n END AS retention,
             sum(n) OVER (PARTITION BY attribute) AS tot, sum(n_retained) OVER (PARTITION BY attribute) AS tot_ret
      FROM g)
SELECT attribute, group_value, n, n_retained, retention,
       CASE WHEN tot = 0 THEN NULL ELSE n / tot END AS share_all,
       CASE WHEN tot_ret = 0 THEN NULL ELSE n_retained / tot_ret END AS share_retained,
       CASE WHEN n_retained = 0 THEN NULL ELSE wd / n_retained END AS withdrawal_rate,
       CASE WHEN n_retained = 0 THEN NULL ELSE nc / n_retained END AS non_completion_rate,
       n_retained < 300 AS small,
       coalesce(CASE WHEN max(retention) OVER (PARTITION BY attribute) = 0 THEN NULL
                     ELSE retention / max(retention) OVER (PARTITION BY attribute) END < 0.8, false) AS low_ratio
FROM h"""


# ---------------------------------------------------------------- privacy

PRIVACY_VARIANTS = {"all": QUASI_IDENTIFIERS,
                    "without_region": tuple(c for c in QUASI_IDENTIFIERS if c != "region")}


def privacy_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """k-anonymity of registrations over the quasi-identifiers, with and without region,
    plus a personal-data scan of the table's string columns (written beside the report)."""
    info = _repaired_info(spark, data_dir)
    out = _out(spark, out_dir, "privacy")
    pv.pii_scan(info, "student_info").coalesce(1).write.mode("errorifexists").parquet(f"{out}/pii_scan")
    report = pv.k_anonymity(info, PRIVACY_VARIANTS, "id_student", k)
    report.coalesce(1).write.mode("errorifexists").parquet(f"{out}/k_anonymity")
    return spark.read.parquet(f"{out}/k_anonymity")


def _sql_kanon(name: str, cols) -> str:
    c = ", ".join(cols)
    return f"""SELECT '{name}' AS variant, min(size) AS min_k, count(*) AS classes,
       count(*) FILTER (WHERE size < 5) AS classes_below_k,
       CAST(coalesce(sum(size) FILTER (WHERE size < 5), 0) AS BIGINT) AS people_below_k,
       coalesce(sum(size) FILTER (WHERE size < 5), 0) / (SELECT count(DISTINCT id_student) FROM i) AS share_below_k
  FROM (SELECT {c}, count(DISTINCT id_student) AS size FROM i GROUP BY {c})"""


PRIVACY_REPORT_SQL = f"WITH i AS ({_INFO_FIXED})\n" + "\nUNION ALL ".join(
    _sql_kanon(n, v) for n, v in PRIVACY_VARIANTS.items())


def pseudonymise_ids(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Keyed, stable 16-hex pseudonym per distinct learner id.

    The secret comes from the argument or the RETENTIO_PSEUDONYM_SECRET environment
    variable, must have at least 16 characters, and is never written anywhere.
    """
    secret = secret if secret is not None else os.environ.get(SECRET_ENV)
    pv.check_secret(secret)
    ids = cleaned(spark, data_dir, "student_info", dedup=False).select("id_student").distinct()
    return pv.pseudonymise(ids, "id_student", secret)


def pii_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the uploaded cohort and the prediction log that look like personal data."""
    a = pv.pii_scan(read_table(spark, data_dir, "cohort_upload"), "cohort_upload")
    b = pv.pii_scan(read_table(spark, data_dir, "prediction_log"), "prediction_log")
    return a.unionByName(b)


def _sql_pii(table: str) -> str:
    name_re = pv.PII_NAME_PATTERN.replace("(?i)", "")
    parts = []
    for f in SCHEMAS[table].fields:
        nh = f"regexp_matches('{f.name}', '{name_re}', 'i')"
        if isinstance(f.dataType, T.StringType):
            vh = (f"coalesce((SELECT bool_or(regexp_matches({f.name}, '{pv.EMAIL_PATTERN}') OR "
                  f"regexp_full_match({f.name}, '\\+?\\d[\\d\\s().-]{{8,}}\\d')) FROM {table}), false)")
        else:
            vh = "false"
        parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {nh} AS name_hit, {vh} AS value_hit")
    return "\nUNION ALL ".join(parts)


PII_COLUMN_SCAN_SQL = ("SELECT *, name_hit OR value_hit AS flagged FROM (\n" + _sql_pii("cohort_upload")
                       + "\nUNION ALL " + _sql_pii("prediction_log") + ")")


# ---------------------------------------------------------------- audit profiles

AUDITED_TABLES = ("student_info", "student_registration", "student_assessment", "student_vle",
                  "cohort_upload", "prediction_log")


def audit_table_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metadata-only lineage record per table, appended to the audit log."""
    parts = [au.table_profile(read_table(spark, data_dir, t), t) for t in AUDITED_TABLES]
    profile = parts[0]
    for p in parts[1:]:
        profile = profile.unionByName(p)
    out = _out(spark, out_dir, "audit")
    profile.coalesce(1).write.mode("errorifexists").parquet(f"{out}/profiles")
    profile = spark.read.parquet(f"{out}/profiles")
    records = profile.select(
        F.current_timestamp().cast("timestamp").alias("ts_utc"), F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("string").alias("actor"), F.lit("audit").alias("stage"), F.lit("profile").alias("action"),
        F.col("table_name").alias("dataset"), F.lit(data_dir).alias("path"), "fingerprint", "rows", "n_columns",
        "sensitive_columns", "direct_identifiers", F.lit(None).cast("string").alias("note"))
    au.append_audit(records, f"{out}/_audit_log")
    return profile


