"""The preparation pipeline end to end: integrate, guard, pseudonymise, publish, validate, promote.

One lazy plan runs from the raw tables to the integrated registration table; it
is written once and read back, and every later step (tiers, suites, promotion)
reads that materialised table.  Staged tables become live by switching a single
manifest, so readers never see a half-promoted release.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import (AGE_BANDS, CONTEXT_COLUMNS, CUTOFF_DAY, EDUCATION_LEVELS, FEATURES, FINAL_RESULTS,
                             FORBIDDEN_COLUMNS, IMD_BANDS, LABELS, REGISTRATION_FEATURES, SENSITIVE_COLUMNS)
from retentio.operators import clean as cl
from retentio.operators import features as fe
from retentio.operators import labels as lb
from retentio.operators import privacy as pv
from retentio.operators import quality as dq
from retentio.plans.governance_jobs import SECRET_ENV
from retentio.plans.scored import KEYS
from retentio.session import scratch_dir
from retentio.sources.tables import cleaned

RUN = ["code_module", "code_presentation"]
DEMOGRAPHICS = ["gender", "region", "highest_education", "imd_band", "age_band", "num_of_prev_attempts",
                "studied_credits", "disability", "final_result"]
CLICK_FEATURES = list(fe.CLICK_COLUMNS) + ["no_vle_activity"]
ASSESS_COLUMNS = ["n_due_by_30", "n_submitted_by_30", "n_banked_by_30", "mean_score_by_30", "submit_rate_by_30"]
INTEGRATED_COLUMNS = (KEYS + DEMOGRAPHICS + ["date_registration", "date_unregistration"] + ASSESS_COLUMNS
                      + CLICK_FEATURES + ["left_by_day_30", "label_withdrew_after_30", "label_non_completion",
                                          "date_registration_missing", "label_conflict", "in_population"])
SENTINEL_REGEX = r"^\s*\?\s*$"


class JoinChangedRows(RuntimeError):
    """A left join would duplicate rows: the right side's keys are not unique."""


def assert_unique(df: DataFrame, keys, name: str) -> None:
    """Refuse a join side whose keys repeat (one aggregation; the join then keeps the row count)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise JoinChangedRows(f"{name}: keys {list(keys)} are not unique")


def integrated(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """One row per registration: demographics, registration dates, assessment and click
    features, landmark labels, conflict mark and the at-risk population flag (35 columns)."""
    regs = cleaned(spark, data_dir, "student_registration")
    info = cleaned(spark, data_dir, "student_info").withColumn("imd_band", cl.repair_imd(F.col("imd_band")))
    if check:
        assert_unique(regs, KEYS, "student_registration")
        assert_unique(info, KEYS, "student_info")
    assess = fe.assessment_features(regs, cleaned(spark, data_dir, "assessments"),
                                    cleaned(spark, data_dir, "student_assessment"), CUTOFF_DAY)
    clicks = fe.densify_clicks(regs.select(*KEYS), fe.click_window(
        cleaned(spark, data_dir, "student_vle", dedup=False), CUTOFF_DAY))
    landmarks = lb.landmark_labels(regs, info, CUTOFF_DAY)
    population = lb.at_risk_population(regs, info, CUTOFF_DAY)
    out = (regs.join(info, KEYS, "left").join(assess, KEYS, "left").join(clicks, KEYS, "left")
           .join(landmarks, KEYS, "left").join(population, KEYS, "left"))
    return out.select(*INTEGRATED_COLUMNS)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write and read back: cuts the lineage and survives executor loss."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def integrate_registrations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The integrated 35-column registration table with the at-risk population flag."""
    out = out_dir or scratch_dir(spark, "integrated")
    return materialise(integrated(spark, data_dir), f"{out}/integrated")


def leakage_report(columns, features=FEATURES) -> list[tuple]:
    """Role of every column and whether it may enter the feature matrix."""
    forbidden = set(FORBIDDEN_COLUMNS) | set(SENSITIVE_COLUMNS) | set(LABELS)
    rows = []
    for c in columns:
        role = ("label" if c in LABELS else "protected" if c in SENSITIVE_COLUMNS
                else "forbidden" if c in forbidden else "feature" if c in features
                else "context" if c in CONTEXT_COLUMNS else "other")
        rows.append((c, role, c in features and c not in forbidden))
    return rows


class LeakageError(RuntimeError):
    pass


def check_leakage(features=FEATURES) -> None:
    bad = sorted(set(features) & (set(FORBIDDEN_COLUMNS) | set(SENSITIVE_COLUMNS) | set(LABELS)))
    if bad:
        raise LeakageError(f"features include forbidden, label or protected columns: {bad}")


def leakage_guard(spark: SparkSession, data_dir: str, label: str = "label_non_completion",
                  separation: float = 0.45) -> DataFrame:
    """Role of every integrated column and whether it may enter the model (refusing a feature list
    that touches forbidden, label or protected columns), plus a data check: the AUC of each numeric
    column alone against the label on the at-risk population, with columns that separate the label
    almost perfectly (|AUC - 0.5| > ``separation``) marked as suspected leaks."""
    from retentio.operators import evaluation as ev
    check_leakage(FEATURES)
    integ = integrated(spark, data_dir, check=False)
    roles = spark.createDataFrame(leakage_report(integ.columns), "column_name string, role string, allowed boolean")
    numeric = [f.name for f in integ.schema.fields
               if f.dataType.simpleString() in ("bigint", "int", "double") and f.name not in (label, "id_student")]
    pop = integ.where(F.col("in_population") == 1)
    long = pop.select(F.col(label).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric])).alias("e")) \
        .select("_y", "e.*").where(F.col("v").isNotNull())
    aucs = ev.auc(long, "v", "_y", ["column_name"]).select("column_name", F.col("auc").alias("single_column_auc"))
    return roles.join(aucs, "column_name", "left").withColumn(
        "suspected_leak", F.coalesce(F.abs(F.col("single_column_auc") - 0.5) > separation, F.lit(False)))


def _secret(secret: str | None) -> str:
    return secret if secret is not None else os.environ.get(SECRET_ENV, "")


def tiers(integrated_df: DataFrame, secret: str) -> dict[str, DataFrame]:
    """The three publication tiers, keyed by pseudonym; raw identifiers never leave."""
    keyed = pv.pseudonymise(integrated_df, "id_student", secret)
    pop = keyed.where(F.col("in_population") == 1)
    model_ready = pop.select("learner_key", *CONTEXT_COLUMNS, "code_presentation", *FEATURES, *LABELS)
    attributes = pop.select("learner_key", *RUN, "gender", "disability", "imd_band", "age_band", "region",
                            "highest_education")
    leavers = keyed.where(F.col("left_by_day_30") == 1).select(
        "learner_key", *RUN, *REGISTRATION_FEATURES, "date_unregistration")
    return {"model_ready": model_ready, "audit_attributes": attributes, "early_leavers": leavers}


def refuse_identifiers(df: DataFrame, name: str) -> None:
    """Refuse a table that still holds a raw learner id or a column named like personal data."""
    hits = [c for c in df.columns if c == "id_student" or pv.name_hit(c)]
    if hits:
        raise pv.PrivacyError(f"{name} would publish identifying columns {hits}")


def publish(integrated_df: DataFrame, staged_dir: str, secret: str) -> DataFrame:
    """Write the three tiers to ``staged_dir``; return one row per tier."""
    spark = integrated_df.sparkSession
    pv.check_secret(secret)
    rows = []
    for name, df in tiers(integrated_df, secret).items():
        refuse_identifiers(df, name)
        path = f"{staged_dir.rstrip('/')}/{name}"
        written = materialise(df, path)
        rows.append((name, path, written.count(), len(written.columns)))
    return spark.createDataFrame(rows, "tier string, path string, rows bigint, n_columns int")


def publish_tiers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  secret: str | None = None) -> DataFrame:
    """Pseudonymise learners and stage the three publication tiers."""
    out = out_dir or scratch_dir(spark, "publish")
    integ = materialise(integrated(spark, data_dir), f"{out}/integrated")
    return publish(integ, f"{out}/staged", _secret(secret))


def guarded_publication(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        secret: str | None = None) -> DataFrame:
    """Publish the three tiers only when no column looks like personal data, by its name or any value.

    All values are scanned before anything is published.  One row per tier, also when publication is
    refused: who may read it, its rows and learners, and the columns that were flagged.
    """
    out = out_dir or scratch_dir(spark, "guarded_publication")
    return publish_if_clean(materialise(integrated(spark, data_dir, check=False), f"{out}/integrated"),
                            f"{out}/published", _secret(secret))


def publish_if_clean(source: DataFrame, publish_dir: str, secret: str) -> DataFrame:
    """``guarded_publication`` of an integrated table."""
    flagged = sorted(r["column_name"] for r in pv.pii_scan(source, "integrated").where("flagged").collect())
    if not flagged:
        publish(source.select(*INTEGRATED_COLUMNS), publish_dir, secret)
    at_risk, left = F.col("in_population") == 1, F.col("left_by_day_30") == 1
    tables = [("model_ready", "analyst", at_risk), ("audit_attributes", "fairness_auditor", at_risk),
              ("early_leavers", "analyst", left)]
    counts = source.agg(*[c for name, _, rows in tables for c in (
        F.count_if(rows).alias(f"{name}_rows"), F.count_distinct(F.when(rows, F.col("id_student"))).alias(name))])
    return counts.select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.lit(tier).alias("access_tier"), F.col(f"{name}_rows").alias("n_rows"),
        F.col(name).alias("n_learners")) for name, tier, _ in tables])).alias("t")).select(
        "t.*", F.array(*map(F.lit, flagged)).cast("array<string>").alias("flagged_columns"),
        F.lit(not flagged).alias("published"))


def integrated_suite(expected_rows: int, max_conflicts: int = 200) -> list:
    rules = [dq.row_count_between(expected_rows, expected_rows, "table:row_count"), dq.unique_key(KEYS)]
    rules += [dq.not_null(c) for c in ["code_module", "code_presentation", "id_student", "final_result"]]
    rules += [dq.in_set("final_result", FINAL_RESULTS), dq.in_set("imd_band", IMD_BANDS),
              dq.not_null("imd_band", 0.95), dq.in_set("age_band", AGE_BANDS),
              dq.in_set("highest_education", EDUCATION_LEVELS), dq.in_set("gender", ("M", "F")),
              dq.in_set("disability", ("Y", "N"))]
    rules += [dq.not_match_regex(c, SENTINEL_REGEX, f"not_match_regex_{i}")
              for i, c in enumerate(["code_module", "code_presentation", "gender", "region", "disability"])]
    rules += feature_rules()
    rules += [dq.in_set(c, (0, 1)) for c in ["in_population", "left_by_day_30", "label_conflict", *LABELS]]
    rules.append(dq.sum_between("label_conflict", 0, max_conflicts))
    return rules


def feature_rules() -> list:
    rules = [dq.between("studied_credits", 30, 655), dq.between("num_of_prev_attempts", 0, 6),
             dq.between("date_registration", -400, 200), dq.not_null("date_registration", 0.99)]
    for c in ["clicks_pre_start", "clicks_0_29", "clicks_wk1", "clicks_wk2", "clicks_wk3", "clicks_wk4",
              "distinct_sites_0_29", "n_due_by_30", "n_submitted_by_30", "n_banked_by_30"]:
        rules += [dq.between(c, 0, None), dq.not_null(c)]
    rules += [dq.between("active_days_0_29", 0, 30), dq.between("first_active_day", -1, 29),
              dq.in_set("no_vle_activity", (0, 1)), dq.between("submit_rate_by_30", 0, 1),
              dq.between("mean_score_by_30", 0, 100)]
    return rules


def model_ready_suite(df: DataFrame, min_rows: int, max_rows: int, base_rate=(0.15, 0.21)) -> list:
    expected = ["learner_key", *CONTEXT_COLUMNS, "code_presentation", *FEATURES, *LABELS]
    rules = [dq.column_list_rule(df, expected), dq.row_count_between(min_rows, max_rows),
             dq.not_null("learner_key"), dq.match_regex("learner_key", r"^[0-9a-f]{16}$"),
             dq.unique_key(["learner_key", "code_module", "code_presentation"])]
    rules += feature_rules()
    for c in LABELS:
        rules += [dq.not_null(c), dq.in_set(c, (0, 1))]
    rules.append(dq.mean_between("label_withdrew_after_30", *base_rate))
    return rules


def validate(integrated_df: DataFrame, model_ready: DataFrame, expected_rows: int) -> DataFrame:
    a = dq.evaluate(integrated_df, integrated_suite(expected_rows)).withColumn("suite", F.lit("integrated"))
    b = dq.evaluate(model_ready, model_ready_suite(model_ready, 1, expected_rows)).withColumn(
        "suite", F.lit("model_ready"))
    return a.unionByName(b).select("suite", "rule", "evaluated", "unexpected", "success")


def promote(spark: SparkSession, staged: dict[str, str], live_dir: str, summary: DataFrame) -> str | None:
    """Copy staged tables to a new versioned folder, validate the read-back row counts, then switch
    the manifest in one write.  Returns the version, or None when any rule failed."""
    if summary.where(~F.col("success")).limit(1).count():
        return None
    version = uuid.uuid4().hex[:12]
    paths = {}
    for name, path in staged.items():
        src = spark.read.parquet(path)
        dst = f"{live_dir.rstrip('/')}/v={version}/{name}"
        src.write.mode("errorifexists").parquet(dst)
        if spark.read.parquet(dst).count() != src.count():
            raise RuntimeError(f"read-back of {name} differs from the staged table")
        paths[name] = dst
    manifest = spark.createDataFrame([(version, json.dumps(paths, sort_keys=True))], "version string, tables string")
    stamp = f"{int(time.time() * 1000):015d}-{version}"
    manifest.coalesce(1).write.mode("errorifexists").json(f"{live_dir.rstrip('/')}/manifest/release={stamp}")
    return version


def live_tables(spark: SparkSession, live_dir: str) -> dict[str, str]:
    """The tables of the newest committed release.  A release becomes visible only when its
    manifest folder is committed, so readers switch from one complete release to the next."""
    manifests = spark.read.json(f"{live_dir.rstrip('/')}/manifest")
    newest = manifests.orderBy(F.col("release").desc()).first()
    return json.loads(newest["tables"])


def validate_and_promote(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         secret: str | None = None) -> DataFrame:
    """Run both suites on the integrated and model-ready tables; promote the staged tiers only
    when every rule passes.  Returns every rule's result with the promotion outcome."""
    out = out_dir or scratch_dir(spark, "release")
    integ = materialise(integrated(spark, data_dir), f"{out}/integrated")
    staged = publish(integ, f"{out}/staged", _secret(secret)).collect()
    paths = {r["tier"]: r["path"] for r in staged}
    expected = cleaned(spark, data_dir, "student_registration").select(*KEYS).distinct().count()
    summary = materialise(validate(integ, spark.read.parquet(paths["model_ready"]), expected), f"{out}/summary")
    version = promote(spark, paths, f"{out}/live", summary)
    return summary.withColumn("promoted_version", F.lit(version).cast("string"))


def promote_staged_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          secret: str | None = None) -> DataFrame:
    """Stage the tiers, run both suites on what is read back, then write them to a versioned location
    and switch the live manifest at once.  ``version`` is null when a rule failed and nothing changed."""
    out = out_dir or scratch_dir(spark, "promote")
    integ = materialise(integrated(spark, data_dir), f"{out}/integrated")
    staged = publish(integ, f"{out}/staged", _secret(secret))
    paths = {r["tier"]: r["path"] for r in staged.collect()}
    expected = cleaned(spark, data_dir, "student_registration").select(*KEYS).distinct().count()
    summary = materialise(validate(integ, spark.read.parquet(paths["model_ready"]), expected), f"{out}/summary")
    version = promote(spark, paths, f"{out}/live", summary)
    return staged.withColumn("version", F.lit(version).cast("string"))


