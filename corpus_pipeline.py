"""From raw documents to training sequences: quality rules, shared lines, near-duplicates, secrets, packing.

Each stage takes (spark, docs, data_dir) and returns a table; every stage but the last returns the
columns of ``documents``.  ``run`` applies them in order, storing what each stage keeps.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.common import staged
from retentio.llm.line_dedup import without_repeated_lines
from retentio.llm.near_dedup import near_duplicates
from retentio.llm.packing import pack
from retentio.llm.quality_rules import keep_good
from retentio.llm.secret_scan import mask_secrets


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def line_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that an earlier document has too go."""
    return without_repeated_lines(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays: the one with the smallest id.

    Rows are told apart by a number of their own, so those without an id, or with the same one, are
    judged by their texts like all others.
    """
    row = next(name for k in count() if (name := f"row_{k}") not in docs.columns)          # a name the table doesn't have
    rows = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_key"), row)
    stays = near_duplicates(rows.select(key.alias("doc_id"), "text")).where("doc_id = component_id").select(f"doc_id.{row}")
    return rows.join(stays, row, "left_semi").select(docs.columns)


def secret_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Live-looking secrets are masked; all documents stay."""
    return mask_secrets(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens, as pieces of documents with their token ids."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicates", near_duplicate_stage),
    ("secret scan", secret_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
