"""Landmark labels and the at-risk population as of the cutoff day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.config import CUTOFF_DAY, NON_COMPLETION_RESULTS, REGISTRATION_KEY


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def landmark_labels(registrations: DataFrame, info: DataFrame, cutoff: int = CUTOFF_DAY,
                    keys: Sequence[str] = REGISTRATION_KEY) -> DataFrame:
    """Per registration: left by the cutoff, withdrew after it, non-completion and
    missing registration date (all 0/1).  final_result comes from ``info`` on the key."""
    exit_day = F.col("date_unregistration")
    j = registrations.select(*keys, "date_registration", "date_unregistration") \
        .join(info.select(*keys, "final_result"), list(keys), "left")
    return j.select(
        *keys,
        _flag(exit_day.isNotNull() & (exit_day <= cutoff)).alias("left_by_day_30"),
        _flag(exit_day.isNotNull() & (exit_day > cutoff)).alias("label_withdrew_after_30"),
        _flag(F.coalesce(F.col("final_result").isin(*NON_COMPLETION_RESULTS), F.lit(False)))
        .alias("label_non_completion"),
        _flag(F.col("date_registration").isNull()).alias("date_registration_missing"))


def conflict_flag(final_result: Column, exit_day: Column, has_info: Column) -> Column:
    """1 when the registration has an info row and exactly one of: Withdrawn, has an exit date."""
    withdrawn = F.coalesce(final_result == "Withdrawn", F.lit(False))
    return _flag(has_info & (withdrawn != exit_day.isNotNull()))


def at_risk_population(registrations: DataFrame, info: DataFrame, cutoff: int = CUTOFF_DAY,
                       keys: Sequence[str] = REGISTRATION_KEY) -> DataFrame:
    """Per registration: label_conflict and in_population (not left by the cutoff, no conflict)."""
    exit_day = F.col("date_unregistration")
    j = registrations.select(*keys, "date_unregistration").join(
        info.select(*keys, "final_result").withColumn("_info", F.lit(True)), list(keys), "left")
    conflict = conflict_flag(F.col("final_result"), exit_day, F.col("_info").isNotNull())
    left = F.coalesce(exit_day <= cutoff, F.lit(False))
    return j.select(*keys, conflict.alias("label_conflict"),
                    _flag(~left & (conflict == 0)).alias("in_population"))
