"""Ordered lists as CSV files that people download, one folder per list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_A_FILE = 100_000
# Every value is quoted, so that line breaks, quotes and spaces at the ends come back as they were.
CSV = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_lists(df: DataFrame, path: str, name: str, order: str, rows_a_file: int = ROWS_A_FILE) -> None:
    """Write the rows of each value of ``name`` in the order of the number ``order``, with a header.

    A list is the folder ``list=<name>``.  It has one file per ``rows_a_file`` numbers, or fewer files, and their names
    sort as their rows do; so long lists are written by many tasks and short ones are a single file.
    An existing ``path`` is an error.
    """
    # A list without a name gets one: Spark would sort nullable folder names anew and lose the order of the rows.
    named = df.withColumn("list", F.coalesce(F.col(name).cast("string"), F.lit("unnamed")))
    block = F.floor(F.col(order) / rows_a_file)
    named.repartitionByRange("list", block).sortWithinPartitions("list", order).write.mode("errorifexists") \
        .partitionBy("list").options(**CSV, quoteAll=True).csv(path)


def read_lists(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows that ``write_lists`` wrote; empty texts are read as null."""
    rows = spark.read.options(**CSV, multiLine=True).schema(schema).csv(path).drop("list")
    return rows.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                         for f in rows.schema])
