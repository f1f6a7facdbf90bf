"""Daily served counts and flag rates per model version over the prediction log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.timefmt import utc_day
from retentio.session import scratch_dir
from retentio.sources.tables import SCHEMAS
from retentio.streaming.runner import read_latest, run_complete


def daily_served(log: DataFrame) -> DataFrame:
    spark = log.sparkSession
    return log.groupBy(utc_day(spark, F.col("created_utc")).alias("day"),
                       F.col("model.version").alias("model_version")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("flagged")).alias("flagged"),
        F.avg("risk_score").alias("mean_risk"))


def maintain_daily_served(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(SCHEMAS["prediction_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return run_complete(daily_served(reader.parquet(source)), table_path, checkpoint)


def stream_prediction_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming monitor over the data folder's prediction log and return the daily table."""
    out = out_dir or scratch_dir(spark, "stream_prediction_monitor")
    maintain_daily_served(spark, f"{data_dir.rstrip('/')}/prediction_log*.parquet", f"{out}/table",
                          f"{out}/checkpoint")
    return read_latest(spark, f"{out}/table")


STREAM_PREDICTION_MONITOR_SQL = """
SELECT CAST(created_utc AS DATE) AS day, model.version AS model_version, count(*) AS requests,
       count(*) FILTER (WHERE flagged) AS flagged, avg(risk_score) AS mean_risk
FROM prediction_log GROUP BY 1, 2"""
