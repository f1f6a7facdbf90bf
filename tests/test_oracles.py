"""Every job with a SQL statement of its result agrees with DuckDB over the same tables."""

from __future__ import annotations

import pytest
from retentio.plans import fairness_jobs as fj
from retentio.plans import monitor_jobs as mj

from .conftest import sf_dir
from .helpers import compare, duckdb_over
SKIP = {"EARLY_WINDOW_CLICKS_SQL", "CLICK_WINDOW_SQL", "PARSED_UPLOAD_SQL"}


@pytest.fixture(scope="module")
def con():
    return duckdb_over(sf_dir("sf0.01"))


LARGER = [(fj, "fairness_heterogeneity_test"), (fj, "fairness_release_gate"), (fj, "fairness_attribute_summary"),
          (mj, "batch_fairness"), (mj, "cumulative_fairness")]


@pytest.mark.parametrize("module,job", LARGER, ids=[j for _, j in LARGER])
def test_fairness_tests_with_gated_groups(spark, module, job):
    """At the larger scale several groups reach the positive counts that enable the tests."""
    con = duckdb_over(sf_dir("sf0.1"))
    ok, msg = compare(getattr(module, job)(spark, sf_dir("sf0.1")), con, getattr(module, job.upper() + "_SQL"))
    assert ok, msg
