"""The day-30 click window maintained over a click log that arrives as files.

Same columns and semantics as the batch aggregate: late rows update their
registration, repeated rows all count.  Distinct days are kept as a 64-bit mask
and distinct sites as a per-registration set, both of which streaming
aggregation state supports; the state is keyed by registration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import CUTOFF_DAY, REGISTRATION_KEY
from retentio.functions.text import clean_text
from retentio.operators.features import distinct_days, week_bounds
from retentio.session import scratch_dir
from retentio.sources.tables import SCHEMAS
from retentio.streaming.runner import read_latest, run_complete


def click_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["student_vle"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    return raw.select(clean_text("code_module").alias("code_module"),
                      clean_text("code_presentation").alias("code_presentation"),
                      "id_student", "id_site", "date", "sum_click")


def streaming_click_window(clicks: DataFrame, cutoff: int = CUTOFF_DAY) -> DataFrame:
    day, c = F.col("date"), F.col("sum_click")
    inside = (day >= 0) & (day <= cutoff - 1)
    aggs = [F.sum(F.when(day < 0, c).otherwise(0)).cast("long").alias("clicks_pre_start"),
            F.sum(F.when(inside, c).otherwise(0)).cast("long").alias("clicks_0_29")]
    for i, (lo, hi) in enumerate(week_bounds(cutoff), start=1):
        aggs.append(F.sum(F.when((day >= lo) & (day <= hi), c).otherwise(0)).cast("long").alias(f"clicks_wk{i}"))
    aggs += [distinct_days(day, inside, cutoff).alias("active_days_0_29"),
             F.size(F.collect_set(F.when(inside, F.col("id_site")))).cast("long").alias("distinct_sites_0_29"),
             F.coalesce(F.min(F.when(inside, day)), F.lit(-1)).cast("int").alias("first_active_day")]
    return clicks.where(day < cutoff).groupBy(*REGISTRATION_KEY).agg(*aggs)


def maintain_click_window(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          cutoff: int = CUTOFF_DAY, max_files_per_trigger: int | None = None):
    """Process every click file that has arrived in ``source`` and update the window table."""
    agg = streaming_click_window(click_stream(spark, source, max_files_per_trigger), cutoff)
    return run_complete(agg, table_path, checkpoint, available_now=True, name=None)


def stream_click_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming click window over the data folder's click log and return the result table."""
    out = out_dir or scratch_dir(spark, "stream_click_window")
    source = f"{data_dir.rstrip('/')}/student_vle*.parquet"
    maintain_click_window(spark, source, f"{out}/table", f"{out}/checkpoint")
    return read_latest(spark, f"{out}/table")


def _window_sql() -> str:
    from retentio.plans.prep_jobs import CLICK_WINDOW_SQL
    return CLICK_WINDOW_SQL


STREAM_CLICK_WINDOW_SQL = _window_sql()
