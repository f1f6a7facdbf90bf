"""Jobs whose results cannot be stated in SQL, checked against brute force or their laws."""

from __future__ import annotations

import hashlib
import hmac
import json

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from retentio.plans import evaluation_jobs as ev
from retentio.plans import governance_jobs as gj
from retentio.plans import prediction_log_jobs as pl
from retentio.plans import prep_jobs as pj
from retentio.plans.scored import scored_rows

from .conftest import sf_dir

SECRET = "made-up-test-secret-for-ids"


def test_approximate_threshold_is_within_stated_rank_error(spark):
    got = {r.code_presentation: r for r in ev.approx_capacity_threshold(spark, sf_dir("sf0.01")).collect()}
    rows = scored_rows(spark, sf_dir("sf0.01")).select("code_presentation", "s").toPandas()
    for batch, g in rows.groupby("code_presentation"):
        s = np.sort(g["s"].to_numpy())
        n = len(s)
        r = got[batch]
        assert r.n == n
        ranks = np.flatnonzero(s == r.threshold)
        assert len(ranks) and np.min(np.abs(ranks - 0.75 * n)) <= 0.01 * n + 1


def test_pseudonymised_ids_equal_python_hmac(spark):
    got = gj.pseudonymise_ids(spark, sf_dir("sf0.01"), SECRET).collect()
    assert len({r.id_student for r in got}) == len(got)
    for r in got[:50]:
        want = hmac.new(SECRET.encode(), str(r.id_student).encode(), hashlib.sha256).hexdigest()[:16]
        assert r.learner_key == want


def test_request_hashes_recompute_and_count_copies(spark):
    got = pl.prediction_request_hash_check(spark, sf_dir("sf0.01")).toPandas()
    log = pq.read_table(f"{sf_dir('sf0.01')}/prediction_log.parquet").to_pandas()
    want = log["inputs"].map(lambda t: hashlib.sha256(json.dumps(json.loads(t), sort_keys=True).encode()).hexdigest())
    merged = got.merge(log.assign(brute=want)[["id", "brute", "request_sha256"]], on="id")
    assert (merged["recomputed"] == merged["brute"]).all()
    assert merged["matches"].mean() > 0.99
    copies = log.groupby("request_sha256").size()
    assert (merged["copies"] == merged["request_sha256"].map(copies)).all()


def test_folds_are_person_grouped_and_balanced(spark):
    folds = pj.grouped_holdout_folds(spark, sf_dir("sf0.01")).toPandas()
    assert folds.groupby("id_student")["fold"].nunique().max() == 1
    assert set(folds["fold"]) == {0, 1, 2, 3, 4}
    assert (folds["split"] == np.where(folds["fold"] == 0, "test", "train")).all()


def test_audit_profile_lists_roles_and_fingerprints(spark, tmp_path):
    prof = {r.table_name: r for r in gj.audit_table_profile(spark, sf_dir("sf0.01"), str(tmp_path)).collect()}
    assert prof["student_info"].direct_identifiers == ["id_student"]
    assert prof["prediction_log"].sensitive_columns == []
    again = {r.table_name: r.fingerprint for r in
             gj.audit_table_profile(spark, sf_dir("sf0.01"), str(tmp_path / "b")).collect()}
    assert all(prof[t].fingerprint == again[t] for t in prof)
    log = spark.read.parquet(str(tmp_path / "_audit_log"))
    assert log.count() == 6 and log.where(F.col("rows").isNull()).count() == 0
