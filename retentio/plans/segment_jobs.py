"""Trajectory segmentation jobs over the weekly engagement matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.config import CAPACITY, CUTOFF_DAY
from retentio.functions.ordering import exact_quantiles
from retentio.operators import evaluation as ev
from retentio.operators import labels as lb
from retentio.operators import segments as sg
from retentio.operators.evaluation import ratio
from retentio.plans.cohort_jobs import PARSED_UPLOAD_SQL, parsed_upload
from retentio.plans.prep_jobs import (AT_RISK_POPULATION_SQL, LANDMARK_LABELS_SQL, TEST_PERIOD,
                                      WEEKLY_ENGAGEMENT_MATRIX_SQL, weekly_engagement_matrix)
from retentio.plans.scored import KEYS, SCORED_ROWS_CTES, scored_rows
from retentio.session import ensure_checkpoint_dir, scratch_dir
from retentio.sources.tables import cleaned, sql_cleaned

SILHOUETTE_ROWS = 5000


def engagement_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log weekly clicks standardised within each module by training mean and sample sd."""
    return zscores(weekly_engagement_matrix(spark, data_dir))


def zscores(weekly: DataFrame) -> DataFrame:
    """``engagement_zscores`` of a weekly engagement matrix."""
    stats = sg.module_statistics(weekly, F.col("code_presentation") != TEST_PERIOD)
    return sg.standardise(weekly, stats, KEYS)


def _sql_z(i: int) -> str:
    x = f"ln(1 + wk{i})"
    return (f"CASE WHEN s.mean{i} IS NULL THEN NULL WHEN s.sd{i} IS NULL OR s.sd{i} = 0 THEN 0.0 "
            f"ELSE ({x} - s.mean{i}) / s.sd{i} END AS z{i}")


ENGAGEMENT_ZSCORES_SQL = f"""
WITH w AS ({WEEKLY_ENGAGEMENT_MATRIX_SQL.strip()}),
s AS (SELECT code_module, {', '.join(f'avg(ln(1 + wk{i})) AS mean{i}, stddev_samp(ln(1 + wk{i})) AS sd{i}'
                                   for i in range(1, 5))}
      FROM w WHERE code_presentation <> '2014J' GROUP BY 1)
SELECT w.code_module, w.code_presentation, w.id_student, {', '.join(_sql_z(i) for i in range(1, 5))}
FROM w LEFT JOIN s ON w.code_module = s.code_module"""


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the four fixed trajectory centroids for every registration."""
    return fixed_segments(weekly_engagement_matrix(spark, data_dir))


def fixed_segments(weekly: DataFrame) -> DataFrame:
    """``assign_segments`` of a weekly engagement matrix."""
    return sg.nearest_centroid(zscores(weekly), sg.FIXED_CENTROIDS).select(*KEYS, "segment", "distance")


def _sql_dist(c) -> str:
    return "sqrt(" + " + ".join(f"(z{i} - ({v})) * (z{i} - ({v}))" for i, v in enumerate(c, start=1)) + ")"


ASSIGN_SEGMENTS_SQL = f"""
WITH z AS ({ENGAGEMENT_ZSCORES_SQL.strip()}),
d AS (SELECT *, {', '.join(f'{_sql_dist(c)} AS d{i}' for i, (_, c) in enumerate(sg.FIXED_CENTROIDS))} FROM z),
m AS (SELECT *, least(d0, d1, d2, d3) AS dm FROM d)
SELECT code_module, code_presentation, id_student,
       CASE WHEN dm IS NULL THEN NULL WHEN d0 = dm THEN 'Disengaged' WHEN d1 = dm THEN 'Steady'
            WHEN d2 = dm THEN 'Slipping' ELSE 'Late starter' END AS segment, dm AS distance
FROM m"""


def kmeans_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Four k-means trajectory segments of training registrations, best of ten starts, named.

    The centroids (with names) and the per-module statistics are saved beside the result.
    """
    weekly = weekly_engagement_matrix(spark, data_dir)
    train = F.col("code_presentation") != TEST_PERIOD
    stats = sg.module_statistics(weekly, train)
    z = sg.standardise(weekly.where(train), stats, KEYS).dropna(subset=list(sg.Z_COLS))
    model = sg.fit_kmeans(z, 4, 10, seed)
    centres = np.array(model.clusterCenters())
    names = sg.name_centroids(centres)
    out = out_dir or scratch_dir(spark, "segments")
    spark.createDataFrame([(i, names[i], *map(float, c)) for i, c in enumerate(centres)],
                          "centroid int, segment string, c1 double, c2 double, c3 double, c4 double") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{out}/centroids")
    stats.coalesce(1).write.mode("errorifexists").parquet(f"{out}/module_statistics")
    named = [(names[i], tuple(map(float, c))) for i, c in enumerate(centres)]
    return sg.nearest_centroid(z, named).select(*KEYS, "segment")


def silhouette_sweep(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Mean silhouette for k = 3, 4, 5 on a reproducible sample of at most 5,000 standardised rows."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    weekly = weekly_engagement_matrix(spark, data_dir)
    train = F.col("code_presentation") != TEST_PERIOD
    z = sg.standardise(weekly.where(train), sg.module_statistics(weekly, train), KEYS) \
        .dropna(subset=list(sg.Z_COLS))
    sample = z.orderBy(F.xxhash64(F.lit(seed), *[F.col(k) for k in KEYS]), *KEYS).limit(SILHOUETTE_ROWS)
    vec = VectorAssembler(inputCols=list(sg.Z_COLS), outputCol="features").transform(sample).persist()
    parts = []
    try:
        for k in (3, 4, 5):
            labelled = KMeans(k=k, seed=seed, maxIter=100, featuresCol="features", predictionCol="label") \
                .fit(vec).transform(vec)
            parts.append(sg.silhouette(labelled, "label").select(F.lit(k).alias("k"), "silhouette", "n_rows"))
        out = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        vec.unpersist()


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fixed trajectory segment: size, share, outcome rate, mean risk, flag rate and median clicks."""
    ensure_checkpoint_dir(spark)
    engagement = weekly_engagement_matrix(spark, data_dir, with_days=True).checkpoint()    # the click log, read once
    scored = scored_rows(spark, data_dir, days=engagement.select(*KEYS, "d"))
    scored = ev.flag_at_capacity(scored, "s", [], CAPACITY)
    seg = fixed_segments(engagement).where(F.col("segment").isNotNull())
    clicks = engagement.select(*KEYS, sum(F.col(f"wk{i}") for i in range(1, 5)).cast("double").alias("clicks"))
    rows = scored.join(seg.select(*KEYS, "segment"), KEYS).join(clicks, KEYS).checkpoint()
    agg = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("outcome_rate"), F.avg("s").alias("mean_risk"),
        F.avg(F.col("flag").cast("int")).alias("flag_rate"))
    med = exact_quantiles(rows, "clicks", {"median_clicks": 0.5}, ["segment"]).select("segment", "median_clicks")
    total = rows.agg(F.count(F.lit(1))).scalar()
    return agg.join(med, "segment", "left").select(
        "segment", "n", (F.col("n") / total).alias("share"), "outcome_rate", "mean_risk", "flag_rate",
        "median_clicks")


SEGMENT_SUMMARY_SQL = f"""
WITH {SCORED_ROWS_CTES},
seg AS ({ASSIGN_SEGMENTS_SQL.strip()}),
wk AS ({WEEKLY_ENGAGEMENT_MATRIX_SQL.strip()}),
r AS (SELECT sc.*, seg.segment, CAST(coalesce(wk.wk1 + wk.wk2 + wk.wk3 + wk.wk4, 0) AS DOUBLE) AS clicks,
             sc.s >= (SELECT quantile_cont(s, 0.75) FROM scored) AS flag
      FROM scored sc JOIN seg USING (code_module, code_presentation, id_student)
      LEFT JOIN wk USING (code_module, code_presentation, id_student) WHERE seg.segment IS NOT NULL)
SELECT segment, count(*) AS n, count(*) / (SELECT count(*) FROM r) AS share, avg(y) AS outcome_rate,
       avg(s) AS mean_risk, avg(CAST(flag AS INTEGER)) AS flag_rate, median(clicks) AS median_clicks
FROM r GROUP BY 1"""


def save_segment_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Save the four trajectory centroids and the module statistics of the training registrations."""
    spark.createDataFrame([(i, name, *centre) for i, (name, centre) in enumerate(sg.FIXED_CENTROIDS)],
                          "centroid int, segment string, c1 double, c2 double, c3 double, c4 double") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{path}/centroids")
    sg.module_statistics(weekly_engagement_matrix(spark, data_dir), F.col("code_presentation") != TEST_PERIOD) \
        .coalesce(1).write.mode("errorifexists").parquet(f"{path}/module_statistics")


def saved_segments(weekly: DataFrame, path: str, keep: list[str]) -> DataFrame:
    """Segment and distance of weekly clicks (``code_module``, ``wk1`` to ``wk4``) under a saved segment model."""
    spark = weekly.sparkSession
    centroids = [(r["segment"], (r["c1"], r["c2"], r["c3"], r["c4"]))
                 for r in spark.read.parquet(f"{path}/centroids").orderBy("centroid").collect()]
    z = sg.standardise(weekly, spark.read.parquet(f"{path}/module_statistics"), keep)
    return sg.nearest_centroid(z, centroids).select(*keep, "segment", "distance")


def segment_cohort_upload(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Engagement segment of every valid uploaded line, without fitting anything anew.

    ``model_dir`` holds a model that ``save_segment_model`` or ``kmeans_segments`` saved; without it the
    fixed trajectories are saved first.
    """
    if model_dir is None:
        model_dir = scratch_dir(spark, "segment_model")
        save_segment_model(spark, data_dir, model_dir)
    lines = parsed_upload(spark, data_dir).where("ok").select(
        "line_id", "upload_id", F.col("p_code_module").alias("code_module"),
        *[F.col(f"p_clicks_{w}").alias(w) for w in sg.WEEK_COLS])
    return saved_segments(lines, model_dir, ["line_id", "upload_id"])


SEGMENT_COHORT_UPLOAD_SQL = f"""
WITH w AS ({WEEKLY_ENGAGEMENT_MATRIX_SQL.strip()}),
s AS (SELECT code_module, {', '.join(f'avg(ln(1 + wk{i})) AS mean{i}, stddev_samp(ln(1 + wk{i})) AS sd{i}'
                                   for i in range(1, 5))}
      FROM w WHERE code_presentation <> '2014J' GROUP BY 1),
u AS (SELECT line_id, upload_id, upper(trim(code_module)) AS code_module,
             {', '.join(f'p_clicks_wk{i} AS wk{i}' for i in range(1, 5))}
      FROM ({PARSED_UPLOAD_SQL}) WHERE field IS NULL),
z AS (SELECT line_id, upload_id, {', '.join(_sql_z(i) for i in range(1, 5))}
      FROM u LEFT JOIN s ON u.code_module = s.code_module),
d AS (SELECT *, {', '.join(f'{_sql_dist(c)} AS d{i}' for i, (_, c) in enumerate(sg.FIXED_CENTROIDS))} FROM z),
m AS (SELECT *, least(d0, d1, d2, d3) AS dm FROM d)
SELECT line_id, upload_id,
       CASE WHEN dm IS NULL THEN NULL WHEN d0 = dm THEN 'Disengaged' WHEN d1 = dm THEN 'Steady'
            WHEN d2 = dm THEN 'Slipping' ELSE 'Late starter' END AS segment, dm AS distance
FROM m"""


def activity_use_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of learning-site activity that completers and non-completers use in the first 30 days.

    Per module, outcome and activity type over the at-risk population: users, clicks, the share of all
    learners who used it and its share of all clicks.  Sites that are not listed count as 'unknown'.
    """
    regs, info = (cleaned(spark, data_dir, t) for t in ("student_registration", "student_info"))
    outcome = lb.landmark_labels(regs, info, CUTOFF_DAY).select(
        *KEYS, F.col("label_non_completion").alias("non_completion"))
    learners = lb.at_risk_population(regs, info, CUTOFF_DAY).where("in_population = 1").select(*KEYS) \
        .join(info.select(*KEYS), KEYS, "left_semi").join(outcome, KEYS).distinct()
    sites = cleaned(spark, data_dir, "vle").groupBy("id_site").agg(F.min("activity_type").alias("activity_type"))
    use = cleaned(spark, data_dir, "student_vle", dedup=False).where(F.col("date").between(0, CUTOFF_DAY - 1)) \
        .groupBy(*KEYS, "id_site").agg(F.sum("sum_click").alias("clicks")).join(sites, "id_site", "left") \
        .groupBy(*KEYS, F.coalesce("activity_type", F.lit("unknown")).alias("activity_type")) \
        .agg(F.sum("clicks").alias("clicks"))
    group = ["code_module", "non_completion"]
    by_type = learners.join(use, KEYS).groupBy(*group, "activity_type").agg(
        F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"))
    sizes = learners.groupBy(*group).agg(F.count(F.lit(1)).alias("n_learners"))
    all_clicks = F.sum("clicks").over(Window.partitionBy(*group))         # a few activity types per group
    return by_type.join(sizes, group).select(
        *group, "activity_type", "n_users", "clicks", ratio(F.col("n_users"), F.col("n_learners")).alias("reach"),
        ratio(F.col("clicks"), all_clicks).alias("click_share"))


ACTIVITY_USE_BY_OUTCOME_SQL = f"""
WITH info AS ({sql_cleaned('student_info')}),
l AS (SELECT DISTINCT p.code_module, p.code_presentation, p.id_student, y.label_non_completion AS non_completion
      FROM ({AT_RISK_POPULATION_SQL.strip()}) p
      JOIN ({LANDMARK_LABELS_SQL.strip()}) y USING (code_module, code_presentation, id_student)
      SEMI JOIN info USING (code_module, code_presentation, id_student) WHERE p.in_population = 1),
v AS (SELECT id_site, min(activity_type) AS activity_type FROM ({sql_cleaned('vle')}) GROUP BY 1),
c AS (SELECT l.code_module, l.non_completion, coalesce(v.activity_type, 'unknown') AS activity_type,
             count(DISTINCT (l.code_presentation, l.id_student)) AS n_users,
             CAST(coalesce(sum(s.sum_click), 0) AS BIGINT) AS clicks
      FROM ({sql_cleaned('student_vle', distinct=False)}) s JOIN l USING (code_module, code_presentation, id_student)
      LEFT JOIN v ON s.id_site = v.id_site WHERE s.date BETWEEN 0 AND 29 GROUP BY 1, 2, 3),
n AS (SELECT code_module, non_completion, count(*) AS n_learners FROM l GROUP BY 1, 2)
SELECT c.*, n_users / n_learners AS reach,
       clicks / nullif(sum(clicks) OVER (PARTITION BY code_module, non_completion), 0) AS click_share
FROM c JOIN n USING (code_module, non_completion)"""
