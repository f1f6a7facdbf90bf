"""Metadata-only lineage: table profiles with order-independent fingerprints, and the audit log."""

from __future__ import annotations

import getpass
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.config import DIRECT_IDENTIFIERS, SENSITIVE_COLUMNS

AUDIT_SCHEMA = T.StructType([
    T.StructField("ts_utc", T.TimestampType()), T.StructField("run_id", T.StringType()),
    T.StructField("actor", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("fingerprint", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("n_columns", T.IntegerType()),
    T.StructField("sensitive_columns", T.ArrayType(T.StringType())),
    T.StructField("direct_identifiers", T.ArrayType(T.StringType())),
    T.StructField("note", T.StringType()),
])


def _hashable(df: DataFrame) -> list[Column]:
    """Columns rewritten so hash functions accept them (maps become sorted entry arrays), each with a
    null flag: hash functions skip nulls, so a value moved to another column would go unseen."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.MapType):
            c = F.array_sort(F.map_entries(c))
        out += [c.isNull(), c]
    return out


def fingerprint(df: DataFrame) -> Column:
    """Aggregate giving a text that depends only on the multiset of rows.

    Two independent 64-bit row hashes are summed as exact decimals (a commutative
    reduction, so row order and partitioning never change it) and joined with the
    row count.
    """
    cols = _hashable(df)
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("fingerprint-salt"), *cols).cast("decimal(38,0)")
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.sum(h1).cast("string"), F.sum(h2).cast("string"))


def table_profile(df: DataFrame, table_name: str, sensitive: Sequence[str] = SENSITIVE_COLUMNS,
                  identifiers: Sequence[str] = DIRECT_IDENTIFIERS) -> DataFrame:
    """One row: table_name, rows, n_columns, sensitive and identifying columns present, fingerprint."""
    sens = [c for c in df.columns if c in set(sensitive)]
    ids = [c for c in df.columns if c in set(identifiers)]

    def arr(xs: Sequence[str]) -> Column:
        return F.array(*[F.lit(x) for x in xs]).cast("array<string>")

    return df.agg(F.count(F.lit(1)).alias("rows"), fingerprint(df).alias("fingerprint")).select(
        F.lit(table_name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("n_columns"),
        arr(sens).alias("sensitive_columns"), arr(ids).alias("direct_identifiers"), "fingerprint")


def audit_records(spark: SparkSession, stage: str, entries: Sequence[dict], run_id: str | None = None,
                  actor: str | None = None) -> DataFrame:
    """Build audit-log rows (metadata only) from small per-table summaries."""
    run_id = run_id or uuid.uuid4().hex
    try:
        actor = actor or getpass.getuser()
    except (KeyError, OSError):
        actor = "unknown"
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [(now, run_id, actor, stage, e.get("action"), e.get("dataset"), e.get("path"),
             e.get("fingerprint"), e.get("rows"), e.get("n_columns"), list(e.get("sensitive_columns") or []),
             list(e.get("direct_identifiers") or []), e.get("note")) for e in entries]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def append_audit(records: DataFrame, log_path: str) -> None:
    """Append records to the audit log table (append-only)."""
    records.coalesce(1).write.mode("append").parquet(log_path)
