"""Jobs over the append-only log of served predictions: reasons, importance, lookup,
request integrity, score and input drift, and served-decision summaries."""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.canonical_json import canonical_json
from retentio.functions.timefmt import utc_month
from retentio.operators import audit as au
from retentio.operators import explain as ex
from retentio.operators import monitoring as mo
from retentio.session import scratch_dir
from retentio.sources.tables import read_table

REFERENCE_MONTH = "2024-10"
CURRENT_FROM = "2025-01-01 00:00:00"
DRIFT_LIMIT = 0.1
MAX_CATEGORICAL_DISTINCT = 5


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged prediction, the three features with the largest absolute effect."""
    return ex.top_reasons(_log(spark, data_dir), "id", "contributions", 3)


TOP_REASONS_SQL = """
WITH e AS (SELECT id, unnest(map_entries(contributions)) AS kv FROM prediction_log),
r AS (SELECT id, kv.key AS feature, kv.value AS effect,
             row_number() OVER (PARTITION BY id ORDER BY abs(kv.value) DESC, kv.key) AS position FROM e)
SELECT id, CAST(position AS INTEGER) AS position, feature, effect,
       CASE WHEN effect > 0 THEN 'raises' ELSE 'lowers' END AS direction
FROM r WHERE position <= 3"""


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute contribution per model version and feature, ranked within the version."""
    return ex.global_importance(_log(spark, data_dir), F.col("model.version"), "contributions", "model_version")


GLOBAL_IMPORTANCE_SQL = """
WITH e AS (SELECT model.version AS model_version, unnest(map_entries(contributions)) AS kv FROM prediction_log),
a AS (SELECT model_version, kv.key AS feature, avg(abs(kv.value)) AS mean_abs, avg(kv.value) AS mean_effect
      FROM e GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY model_version ORDER BY mean_abs DESC, feature) AS INTEGER) AS rank
FROM a"""


def input_values(log: DataFrame) -> DataFrame:
    """Long form of the logged inputs: id, created_utc, field, text value, numeric value."""
    m = F.from_json(F.col("inputs"), "map<string,string>")
    return log.select("id", "created_utc", F.explode(m).alias("field", "text")) \
        .withColumn("num", F.col("text").try_cast("double"))


def effect_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean logged effect per octile band of each numeric input (fixed bands for the
    submission rate), with a missing band; bands under ten rows are dropped."""
    log = _log(spark, data_dir)
    values = input_values(log).select("id", "field", "num")
    effects = log.select("id", F.explode("contributions").alias("feature", "v"))
    numeric = values.groupBy("field").agg((F.count("num") > 0).alias("_numeric")).where("_numeric")
    long = effects.join(values.withColumnRenamed("field", "feature"), ["id", "feature"], "inner") \
        .join(numeric.withColumnRenamed("field", "feature").select("feature"), "feature", "left_semi") \
        .select("feature", F.col("num").alias("x"), "v")
    return ex.effect_curves(long, 8, 10, {"submit_rate_by_30": (-0.001, 0.001, 0.999, 1.0)})


def prediction_log_lookup(spark: SparkSession, data_dir: str, requested: DataFrame | None = None) -> DataFrame:
    """Fetch stored records for requested ids (exact, 32-character ids only) and count all records.

    ``requested`` is a one-column DataFrame of ids.  By default every stored id is
    requested together with two malformed variants of each (a truncated and an
    upper-cased id), which exercises the refusal rules over the whole log.
    """
    log = _log(spark, data_dir)
    if requested is None:
        ids = log.select("id")
        requested = ids.unionByName(ids.select(F.substring("id", 1, 31).alias("id"))) \
            .unionByName(ids.select(F.upper("id").alias("id")))
    wanted = requested.select(F.col(requested.columns[0]).alias("id")).where(F.length("id") == 32).distinct()
    total = log.agg(F.count(F.lit(1))).scalar()
    return log.join(wanted, "id", "left_semi").select(
        "id", "created_utc", "risk_score", "threshold", "decision_rule", "flagged",
        F.col("model.version").alias("model_version"), total.alias("total_records"))


PREDICTION_LOG_LOOKUP_SQL = """
WITH req AS (SELECT id FROM prediction_log UNION ALL SELECT substr(id, 1, 31) FROM prediction_log
             UNION ALL SELECT upper(id) FROM prediction_log),
w AS (SELECT DISTINCT id FROM req WHERE length(id) = 32)
SELECT id, created_utc, risk_score, threshold, decision_rule, flagged, model.version AS model_version,
       (SELECT count(*) FROM prediction_log) AS total_records
FROM prediction_log WHERE id IN (SELECT id FROM w)"""


def prediction_request_hash_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each request's SHA-256 from its stored inputs; report mismatches and repeats."""
    log = _log(spark, data_dir)
    copies = log.groupBy("request_sha256").agg(F.count(F.lit(1)).alias("copies"))
    recomputed = F.sha2(canonical_json(F.col("inputs")), 256)
    return log.select("id", "request_sha256", recomputed.alias("recomputed")) \
        .join(copies, "request_sha256", "left") \
        .select("id", "recomputed", F.coalesce(F.col("recomputed") == F.col("request_sha256"), F.lit(False))
                .alias("matches"), "copies")


def _months(spark: SparkSession, log: DataFrame) -> DataFrame:
    return log.withColumn("month", utc_month(spark, F.col("created_utc")))


def psi_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of served risk scores per month against October 2024."""
    log = _months(spark, _log(spark, data_dir))
    out = mo.psi(log.select("month", "risk_score"), "risk_score", "month", REFERENCE_MONTH, 10)
    return out.where(F.col("month") > REFERENCE_MONTH).select("month", "n", "psi")


PSI_SCORE_DRIFT_SQL = """
WITH l AS (SELECT strftime(created_utc, '%Y-%m') AS month, risk_score FROM prediction_log),
e AS (SELECT quantile_cont(risk_score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
      FROM l WHERE month = '2024-10'),
b AS (SELECT month, len(list_filter(e.edges, lambda x: x <= risk_score)) AS bin FROM l, e),
c AS (SELECT month, bin, count(*) AS c FROM b GROUP BY 1, 2),
t AS (SELECT month, count(*) AS n FROM b GROUP BY 1),
d AS (SELECT t.month, t.n, r.bin, greatest(coalesce(c.c, 0) / t.n, 1e-6) AS a
      FROM t CROSS JOIN range(0, 10) r(bin) LEFT JOIN c ON c.month = t.month AND c.bin = r.bin),
ref AS (SELECT bin, a AS e FROM d WHERE month = '2024-10')
SELECT d.month, d.n, sum((a - e) * ln(a / e)) AS psi
FROM d JOIN ref ON d.bin = ref.bin WHERE d.month > '2024-10' GROUP BY 1, 2"""


def _drift_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = input_values(_log(spark, data_dir))
    side = F.when(F.col("created_utc") < F.to_timestamp(F.lit(CURRENT_FROM)), "ref").otherwise("cur")
    return vals.withColumn("side", side)


def _field_kinds(vals: DataFrame) -> DataFrame:
    """Per field: numeric (every non-null value parses) and distinct non-null reference values."""
    return vals.groupBy("field").agg(
        (F.count("text") == F.count("num")).alias("numeric"),
        F.count_distinct(F.when(F.col("side") == "ref", F.col("num"))).alias("ref_distinct"))


def numeric_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised Wasserstein distance per numeric input with more than five reference values."""
    vals = _drift_inputs(spark, data_dir)
    kinds = _field_kinds(vals).where(F.col("numeric") & (F.col("ref_distinct") > MAX_CATEGORICAL_DISTINCT))
    long = vals.join(kinds.select("field"), "field", "left_semi").where(F.col("num").isNotNull()) \
        .select(F.col("field").alias("feature"), F.col("num").alias("value"), "side")
    return mo.wasserstein(long, "feature", "value", "side") \
        .withColumn("drifted", F.col("distance") >= DRIFT_LIMIT)


_INPUTS_SQL = """inp AS (
  SELECT id, CASE WHEN created_utc < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'ref' ELSE 'cur' END AS side,
         k AS field, json_extract_string(inputs, '$."' || k || '"') AS text
  FROM (SELECT id, created_utc, inputs, unnest(json_keys(inputs)) AS k FROM prediction_log)),
inp2 AS (SELECT *, TRY_CAST(text AS DOUBLE) AS num FROM inp),
kinds AS (SELECT field, count(text) = count(num) AS numeric,
                 count(DISTINCT num) FILTER (WHERE side = 'ref') AS ref_distinct FROM inp2 GROUP BY 1)"""

NUMERIC_FEATURE_DRIFT_SQL = f"""
WITH {_INPUTS_SQL},
v AS (SELECT field AS feature, num AS value, side FROM inp2
      WHERE num IS NOT NULL AND field IN (SELECT field FROM kinds WHERE numeric AND ref_distinct > 5)),
c AS (SELECT feature, value, count(*) FILTER (WHERE side = 'ref') AS r, count(*) FILTER (WHERE side = 'cur') AS c
      FROM v GROUP BY 1, 2),
k AS (SELECT feature, value, lead(value) OVER (PARTITION BY feature ORDER BY value) AS nxt,
             sum(r) OVER (PARTITION BY feature ORDER BY value) / sum(r) OVER (PARTITION BY feature) AS fr,
             sum(c) OVER (PARTITION BY feature ORDER BY value) / sum(c) OVER (PARTITION BY feature) AS fc FROM c),
w AS (SELECT feature, sum(coalesce(nxt - value, 0) * abs(fr - fc)) AS w FROM k GROUP BY 1),
sd AS (SELECT feature, stddev_pop(value) AS sd FROM v WHERE side = 'ref' GROUP BY 1)
SELECT w.feature, w.w / sd.sd AS distance, w.w / sd.sd >= 0.1 AS drifted FROM w JOIN sd USING (feature)"""


def categorical_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance of the module mix and of small-range inputs (null is a category)."""
    vals = _drift_inputs(spark, data_dir)
    kinds = _field_kinds(vals).where(~F.col("numeric") | (F.col("ref_distinct") <= MAX_CATEGORICAL_DISTINCT))
    long = vals.join(kinds.select("field", "numeric"), "field", "inner").select(
        F.col("field").alias("feature"),
        F.when(F.col("numeric"), F.col("num").cast("string")).otherwise(F.col("text")).alias("category"), "side")
    return mo.jensen_shannon(long, "feature", "category", "side") \
        .withColumn("drifted", F.col("distance") >= DRIFT_LIMIT)


CATEGORICAL_FEATURE_DRIFT_SQL = f"""
WITH {_INPUTS_SQL},
v AS (SELECT i.field AS feature, coalesce(CASE WHEN k.numeric THEN CAST(i.num AS VARCHAR) ELSE i.text END,
                                          '<null>') AS category, side
      FROM inp2 i JOIN kinds k ON i.field = k.field WHERE NOT k.numeric OR k.ref_distinct <= 5),
c AS (SELECT feature, category, count(*) FILTER (WHERE side = 'ref') AS r,
             count(*) FILTER (WHERE side = 'cur') AS c FROM v GROUP BY 1, 2),
s AS (SELECT feature, r / sum(r) OVER (PARTITION BY feature) AS p, c / sum(c) OVER (PARTITION BY feature) AS q FROM c),
j AS (SELECT feature, sum(0.5 * CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                        + 0.5 * CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) AS jsd FROM s GROUP BY 1)
SELECT feature, sqrt(greatest(jsd, 0)) AS distance, sqrt(greatest(jsd, 0)) >= 0.1 AS drifted FROM j"""


def dataset_drift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of drifted input fields, with the dataset-level flag at half."""
    both = numeric_feature_drift(spark, data_dir).unionByName(categorical_feature_drift(spark, data_dir))
    return both.agg(F.count(F.lit(1)).alias("n_columns"), F.count_if("drifted").alias("n_drifted")) \
        .withColumn("share", F.when(F.col("n_columns") > 0, F.col("n_drifted") / F.col("n_columns"))) \
        .withColumn("dataset_drift", F.coalesce(F.col("share") >= 0.5, F.lit(False)))


DATASET_DRIFT_SHARE_SQL = f"""
WITH a AS ({NUMERIC_FEATURE_DRIFT_SQL.strip()}), b AS ({CATEGORICAL_FEATURE_DRIFT_SQL.strip()}),
u AS (SELECT drifted FROM a UNION ALL SELECT drifted FROM b)
SELECT count(*) AS n_columns, count(*) FILTER (WHERE drifted) AS n_drifted,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE drifted) / count(*) END AS share,
       coalesce(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE drifted) / count(*) END >= 0.5, false)
         AS dataset_drift
FROM u"""


def served_decisions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version, decision rule and month: requests, distinct requests, flag rate, means."""
    log = _months(spark, _log(spark, data_dir))
    return log.groupBy(F.col("model.version").alias("model_version"), "decision_rule", "month").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("request_sha256").alias("distinct_requests"),
        F.avg(F.col("flagged").cast("int")).alias("flag_rate"), F.avg("risk_score").alias("mean_risk"),
        F.avg("threshold").alias("mean_threshold"))


SERVED_DECISIONS_SUMMARY_SQL = """
SELECT model.version AS model_version, decision_rule, strftime(created_utc, '%Y-%m') AS month,
       count(*) AS requests, count(DISTINCT request_sha256) AS distinct_requests,
       avg(CAST(flagged AS INTEGER)) AS flag_rate, avg(risk_score) AS mean_risk, avg(threshold) AS mean_threshold
FROM prediction_log GROUP BY 1, 2, 3"""


def prediction_log_retention(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             as_of: datetime = datetime(2026, 1, 15, tzinfo=timezone.utc),
                             months: int = 12) -> DataFrame:
    """Archive predictions older than ``months`` and write the log that remains.

    The archive is written and compared with its source before the remaining log is; the log that was
    read is never changed, so a run that stopped halfway is simply repeated.  Counts per month and model
    version come from the two written tables.
    """
    log = _log(spark, data_dir)
    out = out_dir or scratch_dir(spark, "log_retention")
    oldest = (pd.Timestamp(as_of) - pd.DateOffset(months=months)).timestamp()
    expired = F.coalesce(F.col("created_utc") < F.timestamp_seconds(F.lit(int(oldest))), F.lit(False))
    parts = []
    for name, rows in (("archive", log.where(expired)), ("log", log.where(~expired))):
        rows.write.mode("errorifexists").parquet(f"{out}/{name}")
        written = spark.read.schema(log.schema).parquet(f"{out}/{name}")
        if written.agg(au.fingerprint(written)).first() != rows.agg(au.fingerprint(rows)).first():
            raise RuntimeError(f"the written {name} differs from the prediction log")
        parts.append(written.select(utc_month(spark, F.col("created_utc")).alias("month"),
                                    F.col("model.version").alias("model_version"),
                                    F.lit(name == "archive").alias("archived")))
    return parts[0].unionByName(parts[1]).groupBy("month", "model_version").agg(
        F.count_if("archived").alias("n_archived"), F.count_if(~F.col("archived")).alias("n_kept"))


PREDICTION_LOG_RETENTION_SQL = """
SELECT strftime(created_utc, '%Y-%m') AS month, model.version AS model_version,
       count(*) FILTER (coalesce(created_utc < TIMESTAMP '2025-01-15', false)) AS n_archived,
       count(*) FILTER (NOT coalesce(created_utc < TIMESTAMP '2025-01-15', false)) AS n_kept
FROM (SELECT * REPLACE (CAST(created_utc AS TIMESTAMP) AS created_utc) FROM prediction_log) GROUP BY 1, 2"""
