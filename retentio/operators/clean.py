"""Cleaning operators: label repair, domain checks, duplicate accounting and label conflicts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.config import FLAG_DOMAINS, IMD_REPAIRS, ORDERED_DOMAINS, REGISTRATION_KEY


def repair_imd(col: Column) -> Column:
    """Repair known IMD label defects ('10-20' -> '10-20%'); null stays null."""
    out = col
    for bad, good in IMD_REPAIRS.items():
        out = F.when(col == bad, F.lit(good)).otherwise(out)
    return out


def ordinal(col: Column, order: Sequence[str]) -> Column:
    """1-based position of a label in its ordered domain, 0 when unknown, null for null."""
    return F.array_position(F.array(*[F.lit(v) for v in order]), col)


def domain_offenders(df: DataFrame, domains: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per column and distinct non-null label outside its domain, with its row count."""
    domains = domains or {**ORDERED_DOMAINS, **FLAG_DOMAINS}
    cols = [c for c in domains if c in df.columns]
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label"),
                 (~F.col(c).isin(*domains[c])).alias("bad"))
        for c in cols])).alias("e")).select("e.*")
    return (stacked.where(F.col("label").isNotNull() & F.col("bad"))
            .groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows")))


def duplicate_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """rows, exact_surplus (rows - distinct whole rows) and key_surplus (rows - distinct keys).

    Nulls compare equal (the struct form of count distinct keeps rows holding nulls).
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    keys = F.struct(*[F.col(c) for c in key])
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole).alias("_distinct_rows"),
        F.count_distinct(keys).alias("_distinct_keys"),
    ).select("rows",
             (F.col("rows") - F.col("_distinct_rows")).alias("exact_surplus"),
             (F.col("rows") - F.col("_distinct_keys")).alias("key_surplus"))


WITHDRAWN_NO_DATE = "withdrawn_without_unregistration_date"
DATE_NOT_WITHDRAWN = "unregistration_date_but_not_withdrawn"


def label_conflicts(info: DataFrame, registration: DataFrame,
                    keys: Sequence[str] = REGISTRATION_KEY) -> DataFrame:
    """Registrations whose outcome contradicts their exit date, with a reason code."""
    withdrawn = F.col("final_result") == "Withdrawn"
    has_exit = F.col("date_unregistration").isNotNull()
    reason = (F.when(withdrawn & ~has_exit, F.lit(WITHDRAWN_NO_DATE))
              .when(~withdrawn & has_exit, F.lit(DATE_NOT_WITHDRAWN)))
    return (registration.select(*keys, "date_unregistration")
            .join(info.select(*keys, "final_result"), list(keys), "inner")
            .select(*keys, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
