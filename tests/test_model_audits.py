"""Audits of the stored model, replayed requests and guarded publication, against plain pandas."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retentio.plans import pipeline_jobs

from .conftest import sf_dir

SECRET = "made-up-secret-for-tests"


def test_one_personal_value_refuses_publication(spark, tmp_path):
    clean = pipeline_jobs.guarded_publication(spark, sf_dir("sf0.01"), str(tmp_path / "clean"), SECRET).collect()
    assert len(clean) == 3 and all(r["published"] and r["flagged_columns"] == [] for r in clean)
    for r in clean:
        written = spark.read.parquet(f"{tmp_path}/clean/published/{r['table_name']}")
        assert written.count() == r["n_rows"] and written.select("learner_key").distinct().count() == r["n_learners"]
    source = spark.read.parquet(f"{tmp_path}/clean/integrated")
    one = source.limit(1).withColumn("region", F.lit("write to made.up@example.org"))     # a made-up address
    refused = pipeline_jobs.publish_if_clean(source.unionByName(one), str(tmp_path / "refused"), SECRET).collect()
    assert all(not r["published"] and r["flagged_columns"] == ["region"] for r in refused) and len(refused) == 3
    assert not (tmp_path / "refused").exists()
