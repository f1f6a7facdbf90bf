"""Replay of arriving cohorts as a stream: score each micro-batch, log its predictions, and keep
additive fairness counts so running recall by group can be read at any time.

Each micro-batch writes to a folder named by its batch id; a batch re-run after a failure finds
its committed folder and keeps it, so output is never doubled; progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.streaming.runner import write_once

SCORED_SCHEMA = T.StructType([
    T.StructField("code_module", T.StringType()), T.StructField("code_presentation", T.StringType()),
    T.StructField("id_student", T.LongType()), T.StructField("y", T.IntegerType()),
    T.StructField("s", T.DoubleType()), T.StructField("gender", T.StringType()),
])


def replay(spark: SparkSession, source: str, out_dir: str, checkpoint: str, threshold: float = 0.5,
           files_per_batch: int = 1):
    """Process every scored-cohort file that has arrived in ``source`` (one file per batch)."""
    out = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("flagged", F.col("s") >= threshold).withColumn("batch_id", F.lit(batch_id))
        write_once(flagged.drop("batch_id"), f"{out}/predictions/batch_id={batch_id}")
        counts = flagged.groupBy("gender").agg(
            F.count_if(F.col("y") == 1).alias("positives"),
            F.count_if((F.col("y") == 1) & F.col("flagged")).alias("hits"),
            F.count(F.lit(1)).alias("rows"), F.count_if("flagged").alias("flags"))
        write_once(counts, f"{out}/counts/batch_id={batch_id}")

    query = (spark.readStream.schema(SCORED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(process).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def running_fairness(spark: SparkSession, out_dir: str, min_positives: int = 100) -> DataFrame:
    """Recall by gender over all batches so far, per batch in arrival order, with the gap when both
    groups have enough positives.  Reads only the small per-batch count tables."""
    counts = spark.read.parquet(f"{out_dir.rstrip('/')}/counts")
    # A batch without a gender adds nothing to its totals, but still has them.
    every = counts.select("batch_id").distinct().crossJoin(F.broadcast(spark.createDataFrame([("M",), ("F",)], "gender string")))
    counts = every.join(counts, ["batch_id", "gender"], "left").fillna(0, ["positives", "hits"])
    w = Window.partitionBy("gender").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("batch_id", "gender", F.sum("positives").over(w).alias("p"), F.sum("hits").over(w).alias("h"))
    wide = cum.groupBy("batch_id").pivot("gender", ["M", "F"]).agg(F.first("p").alias("p"), F.first("h").alias("h"))
    rm, rf = F.try_divide("M_h", "M_p"), F.try_divide("F_h", "F_p")
    ok = (F.col("M_p") >= min_positives) & (F.col("F_p") >= min_positives)
    return wide.select("batch_id", F.col("M_p").alias("positives_m"), F.col("F_p").alias("positives_f"),
                       rm.alias("recall_m"), rf.alias("recall_f"), F.when(ok, F.abs(rm - rf)).alias("recall_gap"))
