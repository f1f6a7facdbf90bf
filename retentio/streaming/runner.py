"""Run a streaming aggregate to a result table with idempotent complete updates."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_once(df: DataFrame, path: str) -> None:
    """Write a batch's output to its own folder; a re-run of the same batch finds the committed
    folder and leaves it as it is, so no output is doubled and nothing is deleted."""
    try:
        df.write.mode("errorifexists").parquet(path)
    except AnalysisException as e:
        if "PATH_ALREADY_EXISTS" not in str(e) and "already exists" not in str(e):
            raise


def run_complete(agg: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                 name: str | None = None):
    """Write each micro-batch's complete result as a snapshot ``batch_id=<id>`` under the table.

    Progress and aggregation state live under ``checkpoint``, so a stopped query resumes where
    it left off and no input row is counted twice or lost.  With ``available_now`` the query
    processes what has arrived and stops.  ``read_latest`` gives the current result.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{table_path.rstrip('/')}/batch_id={batch_id}")

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete snapshot of a table written by ``run_complete``."""
    snapshots = spark.read.parquet(table_path)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == newest).drop("batch_id")
