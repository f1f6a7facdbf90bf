"""Evaluation jobs on the stand-in scored table (see ``retentio.plans.scored``).

Batches are course presentations.  Each job has a SQL statement of the same
result over the raw tables, used by the test suite as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import CAPACITY
from retentio.operators import evaluation as ev
from retentio.plans.scored import KEYS, SCORED_ROWS_CTES, scored_rows

BATCH = "code_presentation"
CAPACITY_SHARES = [i / 100 for i in range(5, 61, 5)]
BREAKDOWN_DIMENSIONS = ("gender", "age_band", "disability", "imd_band", "highest_education", "code_module")


def capacity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per presentation, the score threshold that flags the riskiest quarter, and the flagged count."""
    return ev.capacity_thresholds(scored_rows(spark, data_dir), "s", [BATCH], CAPACITY)


CAPACITY_THRESHOLD_SQL = f"""
WITH {SCORED_ROWS_CTES},
t AS (SELECT code_presentation, count(*) AS n, quantile_cont(s, 0.75) AS threshold
      FROM scored GROUP BY 1)
SELECT t.code_presentation, t.n, t.threshold,
       (SELECT count(*) FROM scored x WHERE x.code_presentation = t.code_presentation
          AND x.s >= t.threshold) AS n_flagged
FROM t"""


def approx_capacity_threshold(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate per-presentation 0.75 quantile of the score for very large cohorts.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges the
    summaries across partitions, so memory does not grow with the group; its rank
    error is at most n / accuracy.
    """
    s = scored_rows(spark, data_dir)
    return s.groupBy(BATCH).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx("s", 1.0 - CAPACITY, accuracy).alias("threshold"))


def roc_auc_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the stand-in score per presentation and overall ('all')."""
    s = scored_rows(spark, data_dir).withColumnRenamed(BATCH, "batch")
    return ev.auc(s, "s", "y", ["batch"], overall="all")


_BOTH = """both_batches AS (
  SELECT code_presentation AS batch, y, s FROM scored
  UNION ALL SELECT 'all' AS batch, y, s FROM scored)"""

ROC_AUC_BY_BATCH_SQL = f"""
WITH {SCORED_ROWS_CTES}, {_BOTH},
r AS (SELECT batch, y, rank() OVER (PARTITION BY batch ORDER BY s) AS r0,
             count(*) OVER (PARTITION BY batch, s) AS c FROM both_batches),
g AS (SELECT batch, count(*) AS n, sum(y) AS positives,
             sum(CASE WHEN y = 1 THEN r0 + (c - 1) / 2.0 ELSE 0 END) AS rank_sum FROM r GROUP BY 1)
SELECT batch, n, CAST(positives AS BIGINT) AS positives,
       CASE WHEN positives > 0 AND n - positives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * (n - positives)) END AS auc
FROM g"""


def average_precision_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the stand-in score per presentation and overall ('all')."""
    s = scored_rows(spark, data_dir).withColumnRenamed(BATCH, "batch")
    return ev.average_precision(s, "s", "y", ["batch"], overall="all")


AVERAGE_PRECISION_BY_BATCH_SQL = f"""
WITH {SCORED_ROWS_CTES}, {_BOTH},
c AS (SELECT batch, s, sum(y) AS pos, sum(1 - y) AS neg FROM both_batches GROUP BY 1, 2),
k AS (SELECT batch, s, pos,
             sum(pos) OVER (PARTITION BY batch ORDER BY s DESC) AS tp,
             sum(neg) OVER (PARTITION BY batch ORDER BY s DESC) AS fp,
             sum(pos) OVER (PARTITION BY batch) AS p FROM c)
SELECT batch, CASE WHEN max(p) > 0 THEN sum((pos / p) * (tp / (tp + fp))) END AS ap
FROM k GROUP BY 1"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics per presentation at its capacity threshold."""
    s = ev.flag_at_capacity(scored_rows(spark, data_dir), "s", [BATCH], CAPACITY)
    return ev.classification_metrics(s, "s", "y", "flag", [BATCH])


CLASSIFICATION_METRICS_SQL = f"""
WITH {SCORED_ROWS_CTES},
t AS (SELECT code_presentation, quantile_cont(s, 0.75) AS t FROM scored GROUP BY 1),
f AS (SELECT s.*, s.s >= t.t AS flag FROM scored s JOIN t USING (code_presentation)),
m AS (SELECT code_presentation,
             count(*) FILTER (WHERE y = 1 AND flag) AS tp, count(*) FILTER (WHERE y = 0 AND flag) AS fp,
             count(*) FILTER (WHERE y = 0 AND NOT flag) AS tn, count(*) FILTER (WHERE y = 1 AND NOT flag) AS fn,
             avg((s - y) * (s - y)) AS brier FROM f GROUP BY 1),
r AS (SELECT *, tp + fp + tn + fn AS n,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision FROM m)
SELECT code_presentation, tp, fp, tn, fn, brier,
       CASE WHEN n = 0 THEN 0.0 ELSE (tp + fp) / n END AS flag_rate, recall, precision,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy
FROM r"""


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall points at every distinct stand-in score."""
    return ev.curve_points(scored_rows(spark, data_dir), "s", "y")


ROC_PR_CURVE_SQL = f"""
WITH {SCORED_ROWS_CTES},
c AS (SELECT s, sum(y) AS pos, sum(1 - y) AS neg FROM scored GROUP BY 1),
k AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
             sum(pos) OVER () AS p, sum(neg) OVER () AS q FROM c)
SELECT s AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN p = 0 THEN 0.0 ELSE tp / p END AS tpr,
       CASE WHEN q = 0 THEN 0.0 ELSE fp / q END AS fpr,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision
FROM k"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table over score deciles (right-closed bins, repeated edges once)."""
    return ev.calibration_bins(scored_rows(spark, data_dir), "s", "y", 10)


CALIBRATION_BINS_SQL = f"""
WITH {SCORED_ROWS_CTES},
e AS (SELECT list_sort(list_distinct(quantile_cont(s, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
             AS edges FROM scored),
b AS (SELECT CAST(greatest(1, len(list_filter(e.edges, lambda x: x < s))) AS INTEGER) AS bin, s, y
      FROM scored, e)
SELECT CAST(row_number() OVER (ORDER BY bin) AS INTEGER) AS bin, count(*) AS n, avg(s) AS predicted,
       avg(y) AS observed
FROM b GROUP BY b.bin"""


def capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision when contacting the riskiest 5%, 10%, ..., 60%."""
    return ev.capacity_curve(scored_rows(spark, data_dir), "s", "y", KEYS, CAPACITY_SHARES)


CAPACITY_CURVE_SQL = f"""
WITH {SCORED_ROWS_CTES},
o AS (SELECT y, row_number() OVER (ORDER BY s DESC, code_module, code_presentation, id_student) AS pos
      FROM scored),
c AS (SELECT pos, sum(y) OVER (ORDER BY pos) AS hits FROM o),
tot AS (SELECT count(*) AS n, sum(y) AS p FROM scored),
g AS (SELECT CAST(i AS DOUBLE) / 100 AS share FROM range(5, 65, 5) r(i)),
k AS (SELECT share, CAST(round_even(share * tot.n, 0) AS BIGINT) AS k, tot.p FROM g, tot)
SELECT share, k.k, CASE WHEN p = 0 THEN 0.0 ELSE coalesce(c.hits, 0) / p END AS recall,
       CASE WHEN k.k = 0 THEN 0.0 ELSE coalesce(c.hits, 0) / k.k END AS precision
FROM k LEFT JOIN c ON c.pos = k.k"""


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners per risk band cut at 0, 0.2, 0.4, the capacity threshold and 0.8."""
    s = scored_rows(spark, data_dir)
    return ev.risk_bands(s, "s", "y", ev.threshold_value(s, "s", CAPACITY))


RISK_BANDS_SQL = f"""
WITH {SCORED_ROWS_CTES},
e AS (SELECT list_sort(list_distinct([0.0, 0.2, 0.4, quantile_cont(s, 0.75), 0.8])) AS edges FROM scored),
b AS (SELECT e.edges[greatest(1, len(list_filter(e.edges, lambda x: x <= s)))] AS band_lower, y FROM scored, e),
bands AS (SELECT unnest(edges) AS band_lower FROM e),
agg AS (SELECT band_lower, count(*) AS n, avg(y) AS observed_rate FROM b GROUP BY 1)
SELECT bands.band_lower, coalesce(agg.n, 0) AS n, agg.observed_rate,
       coalesce(agg.n, 0) / (SELECT count(*) FROM scored) AS share
FROM bands LEFT JOIN agg ON bands.band_lower = agg.band_lower"""


def cohort_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per demographic dimension and value: size, outcome rates, mean risk, flag rate; cells under ten suppressed."""
    s = ev.flag_at_capacity(scored_rows(spark, data_dir), "s", [], CAPACITY)
    return ev.cohort_breakdown(s, "s", "y", "flag", BREAKDOWN_DIMENSIONS,
                               withdrawn=F.col("final_result") == "Withdrawn")


def _sql_stack(source: str, attributes, columns: str, missing: str | None = "'Missing'",
               overall: bool = False, name: str = "attribute", value: str = "group_value") -> str:
    parts = []
    for a in attributes:
        v = f"coalesce({a}, {missing})" if missing else a
        parts.append(f"SELECT '{a}' AS {name}, {v} AS {value}, {columns} FROM {source}")
    if overall:
        parts.append(f"SELECT 'all' AS {name}, 'all' AS {value}, {columns} FROM {source}")
    return "\n  UNION ALL ".join(parts)


COHORT_BREAKDOWN_SQL = f"""
WITH {SCORED_ROWS_CTES},
f AS (SELECT *, CAST(s >= (SELECT quantile_cont(s, 0.75) FROM scored) AS INTEGER) AS flag,
             CASE WHEN final_result = 'Withdrawn' THEN 1 ELSE 0 END AS w FROM scored),
l AS ({_sql_stack('f', BREAKDOWN_DIMENSIONS, 'y, s, flag, w', overall=True, name='dimension', value='value')}),
a AS (SELECT dimension, value, count(*) AS n, avg(y) AS nc, avg(w) AS wd, avg(s) AS mr, avg(flag) AS fr
      FROM l GROUP BY 1, 2)
SELECT dimension, value, n,
       CASE WHEN n < 10 THEN NULL ELSE nc END AS non_completion_rate,
       CASE WHEN n < 10 THEN NULL ELSE wd END AS withdrawn_rate,
       CASE WHEN n < 10 THEN NULL ELSE mr END AS mean_risk,
       CASE WHEN n < 10 THEN NULL ELSE fr END AS flag_rate,
       n < 10 AS suppressed
FROM a"""
