"""Exact duplicates by distributed radix partitioning from the first byte on.

Documents are split by their first bytes, each group of equal beginnings by the bytes that follow,
and so on, until a document is alone in its group (it has no copy) or its text has ended (the group's
members are equal).  Texts are compared byte by byte; no digest decides equality.  Every level is one
count per group, combined before the shuffle, and one join back, which Spark can split when a single
group holds much of the table.  Most documents leave at the first level, so later ones are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.common import ascii_lower, staged

FIRST_BYTES = 64
GROWTH = 8


def split_level(active: DataFrame, width: int) -> DataFrame:
    """Split every group in ``active`` by its next ``width`` bytes.

    Adds ``group`` (null for a document that is now alone), ``size``, ``largest`` and ``ended``.
    """
    cut = active.select("doc_id", "text_sha256", "path", F.expr(f"substring(rest, 1, {width})").alias("digit"),
                        (F.octet_length("rest") <= width).alias("ended"),
                        F.expr(f"substring(rest, {width + 1})").alias("rest"))
    groups = staged(cut.groupBy("path", "digit", "ended")
                    .agg(F.count(F.lit(1)).alias("size"), F.max("doc_id").alias("largest"))
                    .where("size > 1").withColumn("group", F.monotonically_increasing_id()), "radix-groups")
    groups = groups.hint("merge")                 # it grows with the corpus, so it is never broadcast
    return staged(cut.join(groups, ["path", "digit", "ended"], "left")
                  .select("doc_id", "text_sha256", "group", "size", "largest", "ended",
                          F.when(F.col("group").isNotNull() & ~F.col("ended"), F.col("rest")).alias("rest")),
                  "radix-level")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest ``doc_id`` stays.

    One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).  Null texts count as empty.  Of rows that repeat the
    staying ``doc_id``, one stays.  A null ``doc_id`` stays only where its group has no other.  Other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(ascii_lower(F.col("text").cast("string")), F.lit(""))
    active = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.lit(0).cast("long").alias("path"),
        F.col("text").cast("binary").alias("rest"))
    finished, width = [], FIRST_BYTES
    while True:
        level = split_level(active, width)
        finished.append(level.where("group is null or ended").drop("rest"))
        active = level.where("group is not null and not ended") \
            .select("doc_id", "text_sha256", F.col("group").alias("path"), "rest")
        if active.isEmpty():
            break
        width *= GROWTH
    alone = F.col("group").isNull()
    rows = reduce(DataFrame.unionByName, finished).select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("largest")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    single = rows.where((F.col("group_size") == 1) | ~stays).withColumn("kept", stays)
    first = Window.partitionBy("keep_id", "text_sha256").orderBy("doc_id")
    repeated = rows.where((F.col("group_size") > 1) & stays).withColumn("kept", F.row_number().over(first) == 1)
    return single.unionByName(repeated).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
