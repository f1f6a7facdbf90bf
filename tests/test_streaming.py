"""Streaming jobs survive stops: results after several runs equal the batch aggregate."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from retentio.operators.features import click_window
from retentio.sources.tables import cleaned
from retentio.streaming.click_window import maintain_click_window
from retentio.streaming.prediction_monitor import daily_served, maintain_daily_served
from retentio.streaming.runner import read_latest

from .conftest import sf_dir
from .helpers import rows_of


def _split(table: str, folder: str, parts: int) -> list[str]:
    data = pq.read_table(os.path.join(sf_dir("sf0.01"), f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_click_window_stream_resumes_without_double_counting(spark, tmp_path):
    staging = str(tmp_path / "all")
    paths = _split("student_vle", staging, 3)
    source = str(tmp_path / "source")
    os.makedirs(source)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    os.link(paths[0], os.path.join(source, "part-0.parquet"))
    maintain_click_window(spark, source, table, ckpt)
    first = read_latest(spark, table).count()
    for p in paths[1:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    maintain_click_window(spark, source, table, ckpt)
    maintain_click_window(spark, source, table, ckpt)
    got = read_latest(spark, table)
    want = click_window(cleaned(spark, sf_dir("sf0.01"), "student_vle", dedup=False))
    cols = want.columns
    assert first > 0
    assert sorted(rows_of(got.select(cols).toPandas())) == sorted(rows_of(want.toPandas()))


def test_prediction_monitor_stream_resumes(spark, tmp_path):
    paths = _split("prediction_log", str(tmp_path / "all"), 2)
    source = str(tmp_path / "source")
    os.makedirs(source)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    os.link(paths[0], os.path.join(source, "part-0.parquet"))
    maintain_daily_served(spark, source, table, ckpt)
    os.link(paths[1], os.path.join(source, "part-1.parquet"))
    maintain_daily_served(spark, source, table, ckpt)
    from retentio.sources.tables import read_table
    want = daily_served(read_table(spark, sf_dir("sf0.01"), "prediction_log"))
    got = read_latest(spark, table).select(*want.columns)
    assert sorted(rows_of(got.toPandas())) == sorted(rows_of(want.toPandas()))


def test_batch_replay_logs_each_row_once_and_keeps_running_counts(spark, tmp_path):
    from pyspark.sql import functions as F

    from retentio.plans.scored import scored_rows
    from retentio.streaming.batch_replay import SCORED_SCHEMA, replay, running_fairness
    scored = scored_rows(spark, sf_dir("sf0.01")).select(*[f.name for f in SCORED_SCHEMA.fields])
    source = tmp_path / "arrivals"
    for i, batch in enumerate(sorted(r[0] for r in scored.select("code_presentation").distinct().collect())):
        scored.where(F.col("code_presentation") == batch).coalesce(1).write.parquet(str(source / f"b{i}"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, d in enumerate(sorted(source.iterdir())):
        for f in d.glob("*.parquet"):
            os.link(f, flat / f"batch-{i}.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    replay(spark, str(flat), out, ckpt)
    replay(spark, str(flat), out, ckpt)
    logged = spark.read.parquet(f"{out}/predictions")
    assert logged.count() == scored.count()
    assert logged.select("id_student", "code_module", "code_presentation").distinct().count() == scored.count()
    run = running_fairness(spark, out, 1).orderBy("batch_id").collect()
    total_pos_m = scored.where("gender = 'M' AND y = 1").count()
    assert run[-1].positives_m == total_pos_m
