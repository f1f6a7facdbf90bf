"""Data-quality expectations compiled into a single aggregation.

A suite is a list of rules; ``evaluate`` turns all of them into one ``agg`` over
the table (one pass, partial aggregation on every partition) and returns one row
per rule with the rows it checked, the unexpected count and success.  Value rules
skip nulls.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    evaluated: Column
    unexpected: Column
    success: Column | None = None  # default: unexpected == 0


def between(col: str, lo: float | None = None, hi: float | None = None) -> Rule:
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < lo)
    if hi is not None:
        bad = bad | (c > hi)
    return Rule(f"{col}:between", F.count(c), F.count_if(c.isNotNull() & bad))


def not_null(col: str, mostly: float = 1.0) -> Rule:
    c = F.col(col)
    rows = F.count(F.lit(1))
    return Rule(f"{col}:not_null", rows, F.count_if(c.isNull()), F.count(c) / rows >= mostly)


def in_set(col: str, values: Sequence) -> Rule:
    c = F.col(col)
    return Rule(f"{col}:in_set", F.count(c), F.count_if(c.isNotNull() & ~c.isin(*values)))


def not_match_regex(col: str, pattern: str, kind: str = "not_match_regex") -> Rule:
    c = F.col(col)
    return Rule(f"{col}:{kind}", F.count(c), F.count_if(c.isNotNull() & c.rlike(pattern)))


def match_regex(col: str, pattern: str) -> Rule:
    c = F.col(col)
    return Rule(f"{col}:match_regex", F.count(c), F.count_if(c.isNotNull() & ~c.rlike(pattern)))


def unique_key(cols: Sequence[str], name: str = "key:unique") -> Rule:
    rows = F.count(F.lit(1))
    return Rule(name, rows, rows - F.count_distinct(F.struct(*[F.col(c) for c in cols])))


def row_count_between(lo: int | None, hi: int | None, name: str = "table:row_count") -> Rule:
    rows = F.count(F.lit(1))
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (rows < lo)
    if hi is not None:
        bad = bad | (rows > hi)
    return Rule(name, F.lit(1).cast("long"), F.when(bad, 1).otherwise(0).cast("long"))


def mean_between(col: str, lo: float, hi: float) -> Rule:
    m = F.avg(F.col(col))
    return Rule(f"{col}:mean_between", F.count(F.col(col)),
                F.when((m < lo) | (m > hi), 1).otherwise(0).cast("long"))


def sum_between(col: str, lo: float, hi: float) -> Rule:
    s = F.sum(F.col(col))
    return Rule(f"{col}:sum_between", F.count(F.col(col)),
                F.when((s < lo) | (s > hi), 1).otherwise(0).cast("long"))


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, evaluated, unexpected, success; computed in one aggregation."""
    aggs = []
    for i, r in enumerate(rules):
        ok = r.success if r.success is not None else (r.unexpected == 0)
        aggs.append(F.struct(F.lit(r.name).alias("rule"), r.evaluated.cast("long").alias("evaluated"),
                             r.unexpected.cast("long").alias("unexpected"),
                             F.coalesce(ok, F.lit(False)).alias("success")).alias(f"r{i}"))
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(f"r{i}") for i in range(len(rules))])).alias("r")) \
        .select("r.*")


def column_list_rule(df: DataFrame, expected: Sequence[str], name: str = "table:columns") -> Rule:
    """Ordered column list check, decided on the schema."""
    ok = list(df.columns) == list(expected)
    return Rule(name, F.lit(1).cast("long"), F.lit(0 if ok else 1).cast("long"))


class ExpectationFailure(RuntimeError):
    """Raised after a suite summary is written when any rule failed."""
