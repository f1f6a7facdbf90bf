"""Contact lists that coaches download for the learners they uploaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import CAPACITY
from retentio.functions.text import trimmed
from retentio.operators import caseload as cs
from retentio.operators import segments as sg
from retentio.operators.export import read_lists, write_lists
from retentio.plans.cohort_jobs import parsed_upload
from retentio.plans.scoring_jobs import stored_terms, term_effects, with_risk
from retentio.plans.segment_jobs import save_segment_model, saved_segments
from retentio.session import scratch_dir

LIST = "upload_id string, rank int, learner_ref string, course string, risk double, segment string, top_reasons string, " \
       "in_caseload boolean"


def reasons(effects: dict[str, Column], n: int = 3) -> Column:
    """The ``n`` features with the largest absolute effect and their direction, as one text; ties by name."""
    every = F.array(*[F.struct((-F.abs(e)).alias("size"), F.lit(f).alias("feature"), (e > 0).alias("raises"))
                      for f, e in effects.items() if f != "intercept"])
    return F.array_join(F.transform(F.slice(F.sort_array(every), 1, n), lambda x: F.concat(
        x["feature"], F.when(x["raises"], " (raises risk)").otherwise(" (lowers risk)"))), "; ")


def caseload_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Each upload's valid learners by falling risk under the stored model, with segment and reasons, as CSV files.

    ``lists`` below ``out_dir`` holds one list per upload, ``rejected`` each upload's lines in error with row number,
    learner and problem.  The result is read back from the lists.  ``model_dir`` holds a saved segment model; without
    it the fixed trajectories are saved first.
    """
    out = out_dir or scratch_dir(spark, "caseload_export")
    if model_dir is None:
        model_dir = f"{out}/segment_model"
        save_segment_model(spark, data_dir, model_dir)
    row_name = F.concat(F.lit("row "), F.col("row_number").cast("string"))
    parsed = parsed_upload(spark, data_dir).withColumn("learner_ref", F.coalesce(F.nullif(trimmed("learner_ref"), F.lit("")), row_name))
    write_lists(parsed.where("not ok").select("upload_id", "row_number", "learner_ref", F.col("field").alias("problem")),
                f"{out}/rejected", "upload_id", "row_number")
    derived = ["submit_rate_by_30", "date_registration_missing", "no_vle_activity"]
    inputs = parsed.where("ok").select("line_id", "upload_id", "learner_ref", *derived,
                                       *[F.col(f"p_{f}").alias(f) for f in cs.INPUT_FIELDS])
    effects = term_effects(stored_terms(spark, data_dir))
    scored = with_risk(inputs, effects).select(
        "line_id", "upload_id", "learner_ref", "code_module", F.col("code_module").alias("course"),
        F.col("risk_score").alias("risk"), reasons(effects).alias("top_reasons"),
        *[F.col(f"clicks_{w}").alias(w) for w in sg.WEEK_COLS])
    placed = saved_segments(scored, model_dir, ["line_id", "upload_id", "learner_ref", "course", "risk", "top_reasons"])
    ranked = cs.rank_within(placed, "upload_id", "risk", "line_id", CAPACITY)
    write_lists(ranked.select(*[c.split()[0] for c in LIST.split(", ")]), f"{out}/lists", "upload_id", "rank")
    return read_lists(spark, f"{out}/lists", LIST)
