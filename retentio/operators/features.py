"""Feature aggregations over the click log and the assessment tables.

All aggregations reduce the fact tables to the registration grain before any
join (partial aggregation runs map-side), and the cutoff filter is written
before the aggregate so it reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.config import CUTOFF_DAY, REGISTRATION_KEY, WEEKS

CLICK_COLUMNS = ("clicks_pre_start", "clicks_0_29", "clicks_wk1", "clicks_wk2", "clicks_wk3",
                 "clicks_wk4", "active_days_0_29", "distinct_sites_0_29", "first_active_day")


def _in_window(day: Column, lo: int, hi: int) -> Column:
    return (day >= lo) & (day <= hi)


def distinct_days(day: Column, inside: Column, cutoff: int) -> Column:
    """Aggregate counting distinct days in 0..cutoff-1.

    For cutoffs up to 63 the days are OR-ed into one 64-bit mask per group (a
    fixed-size, code-generated partial aggregate) and counted by bit_count; this
    needs one shuffle instead of the two of a general count distinct.
    """
    if cutoff <= 63:
        bit = F.when(inside, F.pow(F.lit(2.0), day).cast("long"))
        return F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(0)).cast("long")
    return F.count_distinct(F.when(inside, day)).cast("long")


def week_bounds(cutoff: int = CUTOFF_DAY) -> list[tuple[int, int]]:
    """Weekly day ranges; the last week runs to the day before the cutoff."""
    weeks = [list(w) for w in WEEKS]
    weeks[-1][1] = cutoff - 1
    return [tuple(w) for w in weeks]


def click_window(clicks: DataFrame, cutoff: int = CUTOFF_DAY,
                 keys: Sequence[str] = REGISTRATION_KEY) -> DataFrame:
    """Per registration activity before the cutoff (rows with date < cutoff).

    Sums of clicks before day 0, in 0..cutoff-1 and per week; distinct active days and
    sites in 0..cutoff-1; first active day, or -1.  A registration with only
    pre-start rows appears with zeros and -1.  Every input row counts.
    """
    day = F.col("date")
    inside = _in_window(day, 0, cutoff - 1)
    clicks_ = F.col("sum_click")
    aggs = [
        F.sum(F.when(day < 0, clicks_).otherwise(0)).cast("long").alias("clicks_pre_start"),
        F.sum(F.when(inside, clicks_).otherwise(0)).cast("long").alias("clicks_0_29"),
    ]
    for i, (lo, hi) in enumerate(week_bounds(cutoff), start=1):
        aggs.append(F.sum(F.when(_in_window(day, lo, hi), clicks_).otherwise(0)).cast("long")
                    .alias(f"clicks_wk{i}"))
    aggs += [
        distinct_days(day, inside, cutoff).alias("active_days_0_29"),
        F.count_distinct(F.when(inside, F.col("id_site"))).cast("long").alias("distinct_sites_0_29"),
        F.coalesce(F.min(F.when(inside, day)), F.lit(-1)).cast("int").alias("first_active_day"),
    ]
    return clicks.where(day < cutoff).groupBy(*keys).agg(*aggs)


def active_days(clicks: DataFrame, cutoff: int = CUTOFF_DAY,
                keys: Sequence[str] = REGISTRATION_KEY) -> DataFrame:
    """Distinct active days in 0..cutoff-1 per registration (only registrations with any)."""
    day = F.col("date")
    inside = (day >= 0) & (day < cutoff)
    return clicks.where(inside).groupBy(*keys).agg(distinct_days(day, inside, cutoff).alias("d"))


def weekly_clicks(clicks: DataFrame, cutoff: int = CUTOFF_DAY,
                  keys: Sequence[str] = REGISTRATION_KEY, prefix: str = "wk") -> DataFrame:
    """The four weekly click sums of the first days and the active days ``d``, one row per registration with any."""
    day = F.col("date")
    inside = (day >= 0) & (day < cutoff)
    aggs = [F.sum(F.when(_in_window(day, lo, hi), F.col("sum_click")).otherwise(0)).cast("long")
            .alias(f"{prefix}{i}") for i, (lo, hi) in enumerate(week_bounds(cutoff), start=1)]
    return clicks.where(inside).groupBy(*keys).agg(*aggs, distinct_days(day, inside, cutoff).alias("d"))


def densify_clicks(registrations: DataFrame, window: DataFrame,
                   keys: Sequence[str] = REGISTRATION_KEY) -> DataFrame:
    """Put click features on every registration: zeros, first day -1, and a
    no-activity flag taken before the fill (1 when the registration has no row)."""
    marked = window.withColumn("_present", F.lit(1))
    joined = registrations.join(marked, list(keys), "left")
    fills = [F.coalesce(F.col(c), F.lit(-1 if c == "first_active_day" else 0))
             .cast("int" if c == "first_active_day" else "long").alias(c) for c in CLICK_COLUMNS]
    return joined.select(*[F.col(c) for c in registrations.columns], *fills,
                         F.when(F.col("_present").isNull(), 1).otherwise(0).cast("int").alias("no_vle_activity"))


def early_items(assessments: DataFrame, cutoff: int = CUTOFF_DAY) -> DataFrame:
    """Assessments due early: not an exam, dated, due on or before the cutoff."""
    return (assessments
            .where((F.col("assessment_type") != "Exam") & F.col("date").isNotNull() & (F.col("date") <= cutoff))
            .select("code_module", "code_presentation", "id_assessment").distinct())


def items_due(runs: DataFrame, assessments: DataFrame, cutoff: int = CUTOFF_DAY) -> DataFrame:
    """Distinct early items per course run, 0 for a run with none."""
    due = early_items(assessments, cutoff).groupBy("code_module", "code_presentation") \
        .agg(F.count(F.lit(1)).alias("n_due_by_30"))
    return (runs.select("code_module", "code_presentation").distinct()
            .join(due, ["code_module", "code_presentation"], "left")
            .select("code_module", "code_presentation",
                    F.coalesce("n_due_by_30", F.lit(0)).cast("long").alias("n_due_by_30")))


def assessment_features(registrations: DataFrame, assessments: DataFrame, submissions: DataFrame,
                        cutoff: int = CUTOFF_DAY) -> DataFrame:
    """Per registration: early items due and submitted by the cutoff, banked sum, mean score,
    and the submission rate (null when nothing is due).  Counts default to 0."""
    items = early_items(assessments, cutoff)
    run = ["code_module", "code_presentation"]
    counted = (submissions.where(F.col("date_submitted") <= cutoff)
               .join(items, "id_assessment", "inner"))
    per_reg = counted.groupBy(*run, "id_student").agg(
        F.count_distinct("id_assessment").cast("long").alias("n_submitted_by_30"),
        F.sum("is_banked").cast("long").alias("n_banked_by_30"),
        F.avg("score").alias("mean_score_by_30"))
    due = items.groupBy(*run).agg(F.count(F.lit(1)).cast("long").alias("n_due"))
    regs = registrations.select(*REGISTRATION_KEY).distinct()
    out = (regs.join(due, run, "left").join(per_reg, list(REGISTRATION_KEY), "left"))
    n_due = F.coalesce(F.col("n_due"), F.lit(0)).cast("long")
    n_sub = F.coalesce(F.col("n_submitted_by_30"), F.lit(0)).cast("long")
    return out.select(
        *REGISTRATION_KEY, n_due.alias("n_due_by_30"), n_sub.alias("n_submitted_by_30"),
        F.coalesce(F.col("n_banked_by_30"), F.lit(0)).cast("long").alias("n_banked_by_30"),
        F.col("mean_score_by_30"),
        F.when(n_due > 0, n_sub / n_due).alias("submit_rate_by_30"))
