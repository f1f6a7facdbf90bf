"""Single operators on small invented inputs: privacy, cohort validation, ranking, drift, decisions."""

from __future__ import annotations

import hashlib
import hmac
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from retentio.operators import audit as au
from retentio.operators import monitoring as mo
from retentio.operators import privacy as pv
from retentio.operators import splits as sp


def test_pseudonyms_are_keyed_stable_and_short(spark):
    ids = spark.createDataFrame([(11,), (11,), (2024,)], "id_student long")
    a = [r.learner_key for r in pv.pseudonymise(ids, "id_student", "first-made-up-secret!").collect()]
    b = [r.learner_key for r in pv.pseudonymise(ids, "id_student", "other-made-up-secret!").collect()]
    assert a[0] == a[1] and a[0] != b[0] and all(len(x) == 16 for x in a)
    want = hmac.new(b"first-made-up-secret!", b"2024", hashlib.sha256).hexdigest()[:16]
    assert a[2] == want
    with pytest.raises(pv.PrivacyError):
        pv.pseudonymise(ids, "id_student", "short")


def test_pii_scan_flags_names_emails_and_phones(spark):
    # Invented personal data for the test.
    df = spark.createDataFrame([("Ann Lee", "ann@example.org", "+44 20 7946 0958", "AAA", "North")],
                               "full_name string, contact string, tel string, code_module string, region string")
    got = {r.column_name: r.flagged for r in pv.pii_scan(df, "t").collect()}
    assert got == {"full_name": True, "contact": True, "tel": True, "code_module": False, "region": False}


def test_k_anonymity_counts_people_not_rows(spark):
    df = spark.createDataFrame([(1, "M", "N"), (1, "M", "N"), (2, "F", "S"), (3, "F", "S"), (4, "F", "S")],
                               "id_student long, gender string, region string")
    r = pv.k_anonymity(df, {"all": ("gender", "region")}, "id_student", 2).collect()[0]
    assert r.min_k == 1 and r.classes_below_k == 1 and r.people_below_k == 1


GOOD = ["aaa ", "0", "60", "-10", "2", "1", "", "70.5", "5", "40", "10", "10", "10", "10", "8", "5", "2"]


def test_psi_is_zero_for_same_and_large_for_shifted(spark):
    rng = np.random.default_rng(1)
    ref = rng.beta(2, 3, 5000)
    rows = [("ref", float(x)) for x in ref] + [("same", float(x)) for x in ref] + \
           [("shift", float(min(x + 0.3, 1.0))) for x in ref]
    df = spark.createDataFrame(rows, "g string, s double")
    got = {r.g: r.psi for r in mo.psi(df, "s", "g", "ref").collect()}
    assert abs(got["same"]) < 1e-12 and got["shift"] > 0.25


def test_grouped_folds_keep_people_together_and_balance_labels(spark):
    rng = np.random.default_rng(5)
    rows = []
    for person in range(400):
        for run in range(int(rng.integers(1, 3))):
            rows.append(("AAA", f"P{run}", person, int(rng.random() < 0.4)))
    df = spark.createDataFrame(rows, "code_module string, code_presentation string, id_student long, y int")
    folds = sp.grouped_folds(df, "y", 5, 42).join(df, ["code_module", "code_presentation", "id_student"])
    pdf = folds.toPandas()
    assert pdf.groupby("id_student")["fold"].nunique().max() == 1
    overall = pdf["y"].mean()
    assert (pdf.groupby("fold")["y"].mean() - overall).abs().max() <= 0.02 + 1e-9
    again = sp.grouped_folds(df.repartition(3), "y", 5, 42).toPandas()
    merged = pdf.merge(again, on=["code_module", "code_presentation", "id_student"])
    assert (merged["fold_x"] == merged["fold_y"]).all()


def test_fingerprint_ignores_order_but_not_values(spark):
    df = spark.range(200).select(F.col("id"), (F.col("id") % 7).alias("g"))
    a = au.table_profile(df, "t").collect()[0].fingerprint
    b = au.table_profile(df.repartition(5).orderBy(F.desc("id")), "t").collect()[0].fingerprint
    c = au.table_profile(df.withColumn("g", F.when(F.col("id") == 3, 99).otherwise(F.col("g"))), "t") \
        .collect()[0].fingerprint
    assert a == b and a != c


def test_raw_csv_ingestion_keeps_na_and_refuses_wrong_header(spark, tmp_path):
    from retentio.sources import ingest
    # Invented course rows for the test.
    good = tmp_path / "courses.csv"
    good.write_text("code_module,code_presentation,module_presentation_length\n"
                    " AAA ,2013J,268\nNA,?,240\n", encoding="latin-1")
    rows = ingest.read_raw_csv(spark, str(good), "courses").collect()
    assert rows[0].code_module == "AAA" and rows[1].code_module == "NA" and rows[1].code_presentation is None
    bad = tmp_path / "bad.csv"
    bad.write_text("module,code_presentation,module_presentation_length\nAAA,2013J,268\n", encoding="latin-1")
    with pytest.raises(ingest.SchemaMismatch):
        ingest.read_raw_csv(spark, str(bad), "courses")


def test_early_window_source_choice(spark, tmp_path):
    from retentio.plans.prep_jobs import MissingClickSource, build_early_window
    with pytest.raises(MissingClickSource):
        build_early_window(spark)


def test_threshold_capacity_curve_matches_numpy(spark):
    from retentio.operators.evaluation import capacity_curve_by_threshold
    rng = np.random.default_rng(9)
    s, y = rng.random(300).round(2), (rng.random(300) < 0.4).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y int")
    got = {round(r.share, 3): r for r in capacity_curve_by_threshold(df, "s", "y", [0.1, 0.25, 0.5]).collect()}
    for share in (0.1, 0.25, 0.5):
        t = np.percentile(s, (1 - share) * 100)
        f = s >= t
        assert abs(got[share].recall - (y[f].sum() / y.sum())) < 1e-12
        assert abs(got[share].flag_rate - f.mean()) < 1e-12


def test_column_list_rule_passes_then_fails_on_an_extra_column(spark):
    from retentio.operators import quality as dq
    df = spark.createDataFrame([(i, float(i)) for i in range(5)], "learner long, x double")
    ok = dq.evaluate(df, [dq.column_list_rule(df, ["learner", "x"])]).first()
    extra = df.withColumn("date_unregistration", F.lit(1))
    bad = dq.evaluate(extra, [dq.column_list_rule(extra, ["learner", "x"])]).first()
    assert ok.success and not bad.success


def test_trajectory_naming_finds_four_shapes_and_refuses_flat_centroids(spark):
    from retentio.operators import segments as sg
    with pytest.raises(sg.SegmentError):
        sg.name_centroids(np.zeros((4, 4)))
    rng = np.random.default_rng(2)
    shapes = np.array([[-1, -1, -1, -1], [1, 1, 1, 1], [1.5, 0.5, -1, -1], [-1, 0, 1, 1.5]], dtype=float)
    rows = [tuple(float(v) for v in shapes[i % 4] + rng.normal(scale=0.3, size=4)) for i in range(400)]
    df = spark.createDataFrame(rows, "z1 double, z2 double, z3 double, z4 double")
    model = sg.fit_kmeans(df, 4, 3, 42)
    assert sorted(sg.name_centroids(np.array(model.clusterCenters()))) == sorted(sg.SEGMENT_NAMES)
