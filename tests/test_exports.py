"""Lists written for download, and scores of modules that the model has never seen."""

from __future__ import annotations

import csv
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from retentio.operators.export import read_lists, write_lists
from retentio.plans.export_jobs import caseload_export
from retentio.plans.segment_jobs import segment_cohort_upload

from .conftest import sf_dir

# Made-up learner names with everything that a CSV file can trip over.
ODD_NAMES = ['a,b', 'say "hi"', 'two\nlines', 'old\r\nstyle', 'lone\rreturn', ' padded\t', 'Zoë 学生 🎓', "\\back\\", "'", "#1"]


def in_file_order(folder: Path) -> list[int]:
    rows = []
    for file in sorted(folder.glob("part-*")):
        with open(file, newline="", encoding="utf-8") as f:
            rows += [int(r["rank"]) for r in csv.DictReader(f)]
    return rows


def test_lists_keep_their_order_and_every_character(spark, tmp_path):
    rows = [(name, i + 1, ODD_NAMES[i % len(ODD_NAMES)], None if i % 7 else "x")
            for name, n in (("big", 900), ("007", 40), ("a/b = ü", 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "name string, rank int, learner string, note string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")        # as if the lists were long
    try:
        write_lists(df.repartition(5), str(tmp_path / "out"), "name", "rank", rows_a_file=100)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = read_lists(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    folders = {len(in_file_order(f)): f for f in (tmp_path / "out").glob("list=*")}
    assert sorted(folders) == [3, 40, 900]
    assert all(in_file_order(f) == list(range(1, n + 1)) for n, f in folders.items())
    assert len(list(folders[900].glob("part-*"))) > 1 and len(list(folders[40].glob("part-*"))) == 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_caseload_lists_equal_a_plain_ranking(spark, tmp_path, tables):
    found = caseload_export(spark, sf_dir(tables), str(tmp_path / "out")).toPandas()
    upload = pd.read_parquet(f"{sf_dir(tables)}/cohort_upload.parquet")
    segments = segment_cohort_upload(spark, sf_dir(tables)).toPandas()
    lines = upload.merge(segments.drop(columns="upload_id"), on="line_id")
    terms = pd.read_parquet(f"{sf_dir(tables)}/model_terms.parquet")

    def risk(r):
        x = {c: float(r[c]) if r[c] is not None and r[c].strip() else None for c in upload.columns[5:]}
        x["n_banked_by_30"] = x["n_banked_by_30"] or 0.0
        x["submit_rate_by_30"] = x["n_submitted_by_30"] / x["n_due_by_30"] if x["n_due_by_30"] else None
        x["date_registration_missing"] = float(x["date_registration"] is None)
        x["no_vle_activity"] = float(x["clicks_pre_start"] == 0 and x["clicks_0_29"] == 0)
        x["intercept"] = 1.0
        total = 0.0
        for t in terms.itertuples():
            value = float(r["code_module"].strip().upper() == t.level) if t.feature == "code_module" else x.get(t.feature, "none")
            if value != "none":
                total += t.weight * ((t.fill if value is None else value) - t.centre)
        return 1 / (1 + np.exp(-total))

    assert list(upload.columns[:5]) == ["line_id", "upload_id", "row_number", "learner_ref", "code_module"]
    lines["risk"] = lines.apply(risk, axis=1)
    ref = lines["learner_ref"].fillna("").str.strip()
    lines["ref"] = ref.where(ref != "", "row " + lines["row_number"].astype(str))
    assert len(found) == len(lines) > 0
    for name, want in lines.groupby("upload_id"):
        got = found[found["upload_id"] == name].sort_values("rank")
        assert got["rank"].tolist() == list(range(1, len(want) + 1))
        assert np.allclose(got["risk"], np.sort(want["risk"])[::-1])
        assert got["in_caseload"].sum() == np.ceil(0.25 * len(want))
        assert sorted(zip(got["learner_ref"], got["segment"].fillna("")), key=str) == \
            sorted(zip(want["ref"], want["segment"].fillna("")), key=str)
    assert found["top_reasons"].str.fullmatch(r"(\w+ \((raises|lowers) risk\)(; |$)){3}").all()
    rejected = spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / "out/rejected"))
    assert rejected.count() == len(upload) - len(lines) and rejected.where("problem is null").count() == 0
