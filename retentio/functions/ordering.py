"""Distributed ordered statistics: running sums, row numbers and exact quantiles.

A window with no PARTITION BY, or one whose partition holds a large group, runs in
a single task.  These helpers never do that.  ``prefix_sums`` range-partitions the
rows on (group, order) so every task holds a contiguous slice, computes running
sums inside each slice, and adds the totals of the preceding slices of the same
group from a small table with one row per (slice, group).  A hot group is spread
over many slices, so no task receives more than its range.

Exact quantiles and rank metrics are computed on value counts first (one row per
distinct value and group, combined map-side), then ranked with ``prefix_sums``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.session import scratch_dir

_RG = "_range_slice"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def prefix_sums(df: DataFrame, order_by: Sequence[Column], sums: Sequence[str],
                partition_by: Sequence[str] = (), row_number: str | None = None,
                with_totals: bool = False) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum of c in ``order_by`` order within each
    ``partition_by`` group) for every c in ``sums``.

    ``row_number`` names an optional 1-based position column (the running count).
    ``with_totals`` also adds ``tot_<c>`` (and ``tot_rows``), the group totals.
    The order must be total (break ties with a key) when row numbers matter.
    """
    by = list(partition_by)
    work = df.withColumn("_one", F.lit(1).cast("long"))
    cols = list(sums) + ["_one"]
    # The slice boundaries are sampled anew by every plan that range-partitions the rows.  Rows and
    # offsets must agree on them, so the sliced rows are written once and both are computed from that.
    path = scratch_dir(df.sparkSession, "ordered-slices")
    sliced = work.repartitionByRange(*[F.col(c).asc_nulls_first() for c in by], *order_by) \
        .withColumn(_RG, F.spark_partition_id())
    sliced.write.parquet(path)
    ranged = df.sparkSession.read.schema(sliced.schema).parquet(path)
    w_local = Window.partitionBy(_RG, *by).orderBy(*order_by) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(w_local).alias(f"_loc_{c}") for c in cols])
    slice_totals = local.groupBy(_RG, *by).agg(*[F.max(f"_loc_{c}").alias(f"_slice_{c}") for c in cols])
    w_before = Window.partitionBy(*by).orderBy(_RG).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by).orderBy(_RG).rowsBetween(Window.unboundedPreceding,
                                                             Window.unboundedFollowing)
    offsets = slice_totals.select(
        _RG, *by,
        *[F.coalesce(F.sum(f"_slice_{c}").over(w_before), F.lit(0)).alias(f"_off_{c}") for c in cols],
        *([F.sum(f"_slice_{c}").over(w_all).alias(f"_tot_{c}") for c in cols] if with_totals else []))
    joined = local.join(offsets.withColumnRenamed(_RG, "_o_rg").select(
        "_o_rg", *[F.col(c).alias(f"_o_{c}") for c in by],
        *[c for c in offsets.columns if c.startswith(("_off_", "_tot_"))]),
        on=[F.col(_RG) == F.col("_o_rg")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in by],
        how="inner")
    out = [F.col(c) for c in df.columns]
    out += [(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums]
    if row_number:
        out.append((F.col("_loc__one") + F.col("_off__one")).alias(row_number))
    if with_totals:
        out += [F.col(f"_tot_{c}").alias(f"tot_{c}") for c in sums]
        out.append(F.col("_tot__one").alias("tot_rows"))
    return joined.select(out)


def value_counts(df: DataFrame, value: str, partition_by: Sequence[str] = (),
                 sums: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per group and non-null distinct value with its row count ``n`` and any extra sums."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(expr).alias(name) for name, expr in (sums or {}).items()]
    return df.where(F.col(value).isNotNull()).groupBy(*partition_by, value).agg(*aggs)


def quantile_at(position: Column, cum: Column, n: Column, value: Column) -> Column:
    """Aggregate picking the value whose rows cover 0-based ``position``."""
    return F.max(F.when((cum - n <= position) & (position < cum), value))


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles (position p * (n - 1) in ascending order).

    Returns one row per group: the group columns, ``n`` and one column per entry of
    ``probs``.  Nulls are ignored.  Work is one count per distinct value plus a
    range-partitioned rank, so a group of any size never meets in one task.
    """
    return quantiles_from_counts(value_counts(df, value, partition_by), value, probs, partition_by)


def quantiles_from_counts(counts: DataFrame, value: str, probs: Mapping[str, float],
                          partition_by: Sequence[str] = (), weight: str = "n") -> DataFrame:
    """``exact_quantiles`` over a table of distinct values with their row counts ``weight``."""
    by = list(partition_by)
    ranked = prefix_sums(counts, [F.col(value).asc()], [weight], by, with_totals=True)
    total = F.col(f"tot_{weight}")
    cum, n = F.col(f"cum_{weight}"), F.col(weight)
    aggs = [F.first(total).alias("_total")]
    for name, p in probs.items():
        pos = (total - 1).cast("double") * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(quantile_at(lo, cum, n, F.col(value)).alias(f"_lo_{name}"))
        aggs.append(quantile_at(hi, cum, n, F.col(value)).alias(f"_hi_{name}"))
        aggs.append(F.first(pos - lo).alias(f"_fr_{name}"))
    agg = ranked.groupBy(*by).agg(*aggs)
    out = [F.col(c) for c in by] + [F.col("_total").alias("n")]
    for name in probs:
        out.append(interpolate(F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")).alias(name))
    return agg.select(out)


def interpolate(lo: Column, hi: Column, fraction: Column) -> Column:
    """lo + (hi - lo) * fraction, exactly lo when the fraction is 0."""
    return F.when(fraction == 0, lo).otherwise(lo + (hi - lo) * fraction)


def rank_counts(df: DataFrame, score: str, label: str, partition_by: Sequence[str] = (),
                descending: bool = True) -> DataFrame:
    """Positive and negative counts per distinct score with running totals.

    Output columns: groups, score, pos, neg, cum_pos, cum_neg (inclusive, in the
    requested score order), tot_pos, tot_neg.
    """
    by = list(partition_by)
    counts = value_counts(df, score, by, {
        "pos": F.when(F.col(label) == 1, 1).otherwise(0),
        "neg": F.when(F.col(label) == 1, 0).otherwise(1),
    }).drop("n")
    order = F.col(score).desc() if descending else F.col(score).asc()
    return prefix_sums(counts, [order], ["pos", "neg"], by, with_totals=True)
