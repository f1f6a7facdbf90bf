"""The five-learner course run: features, labels, population and publication end to end."""

from __future__ import annotations

import pytest

from retentio.plans import pipeline_jobs as pp

from .fixtures import five_learners

SECRET = "made-up-test-secret-0123"


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return five_learners(str(tmp_path_factory.mktemp("five")))


@pytest.fixture(scope="module")
def rows(spark, tables):
    df = pp.integrated(spark, tables)
    assert len(df.columns) == 35
    return {r["id_student"]: r for r in df.collect()}


def test_learner_one_features(rows):
    r = rows[1]
    assert (r.clicks_pre_start, r.clicks_0_29, r.clicks_wk1, r.clicks_wk4) == (3, 12, 10, 2)
    assert (r.active_days_0_29, r.distinct_sites_0_29, r.first_active_day) == (3, 2, 0)
    assert (r.n_due_by_30, r.n_submitted_by_30, r.mean_score_by_30) == (1, 1, 78.0)
    assert r.submit_rate_by_30 == 1.0 and r.in_population == 1


def test_early_leaver_and_band_repair(rows):
    r = rows[2]
    assert r.left_by_day_30 == 1 and r.in_population == 0 and r.imd_band == "10-20%"


def test_late_withdrawal_stays_in_population(rows):
    r = rows[3]
    assert r.in_population == 1 and r.label_withdrew_after_30 == 1
    assert r.n_submitted_by_30 == 0 and r.mean_score_by_30 is None and r.no_vle_activity == 1


def test_conflict_is_outside_population(rows):
    assert rows[4].label_conflict == 1 and rows[4].in_population == 0


def test_missing_values_and_late_clicks(rows):
    r = rows[5]
    assert r.no_vle_activity == 1 and r.first_active_day == -1 and r.clicks_0_29 == 0
    assert r.label_non_completion == 1 and r.imd_band is None and r.date_registration_missing == 1


def test_publication_refuses_raw_ids_and_keys_learners(spark, rows, tables, tmp_path):
    integ = pp.integrated(spark, tables)
    summary = {r.tier: r for r in pp.publish(integ, str(tmp_path / "staged"), SECRET).collect()}
    assert summary["model_ready"].rows == 3 and summary["early_leavers"].rows == 1
    model_ready = spark.read.parquet(summary["model_ready"].path)
    assert "id_student" not in model_ready.columns
    assert all(len(r.learner_key) == 16 for r in model_ready.collect())


def test_leakage_guard_refuses_forbidden_features():
    with pytest.raises(pp.LeakageError):
        pp.check_leakage(("clicks_0_29", "final_result"))
    pp.check_leakage()


def test_bias_audit_flags_small_and_under_retained_groups(spark, tmp_path):
    from retentio.plans.governance_jobs import bias_audit

    from .fixtures import write_tables
    run = {"code_module": "AAA", "code_presentation": "2014J"}
    info, regs = [], []
    # Invented registrations: band A 10 (5 leave early), band B 10 (all stay), 2 with no band.
    for i in range(22):
        band = "10-20%" if i < 10 else ("20-30%" if i < 20 else "?")
        leaves = i < 5
        info.append({**run, "id_student": i, "gender": "F", "region": "North",
                     "highest_education": "HE Qualification", "imd_band": band, "age_band": "0-35",
                     "num_of_prev_attempts": 0, "studied_credits": 60, "disability": "N",
                     "final_result": "Withdrawn" if leaves else "Pass"})
        regs.append({**run, "id_student": i, "date_registration": -5, "date_unregistration": 10 if leaves else None})
    folder = write_tables(str(tmp_path / "t"), {"student_info": info, "student_registration": regs})
    rows = {(r.attribute, r.group_value): r for r in
            bias_audit(spark, folder, str(tmp_path / "out"), min_size=3).collect()}
    a, b, missing = rows[("imd_band", "10-20%")], rows[("imd_band", "20-30%")], rows[("imd_band", "Missing")]
    assert (a.n, a.n_retained, a.retention) == (10, 5, 0.5) and a.low_ratio and not a.small
    assert b.retention == 1.0 and not b.low_ratio
    assert missing.n == 2 and missing.small
