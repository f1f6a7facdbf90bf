"""Raw-table ingestion: fixed column lists, text cleaning, strict types, typed Parquet out.

Counting happens in the same pass as the write (``DataFrame.observe``), so each
raw table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.text import MISSING_MARKER, clean_text, trimmed
from retentio.sources.tables import RAW_TABLES, SCHEMAS, table_path


class SchemaMismatch(ValueError):
    """A raw table does not carry exactly its documented columns in order."""


def check_columns(df: DataFrame, name: str) -> None:
    expected = [f.name for f in SCHEMAS[name].fields]
    if list(df.columns) != expected:
        raise SchemaMismatch(f"{name}: columns {df.columns} differ from the documented {expected}")


def typed(df: DataFrame, name: str) -> DataFrame:
    """Clean text and cast every column to its declared type (ANSI casts fail on bad values)."""
    out = []
    for f in SCHEMAS[name].fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = clean_text(c)
        out.append(c.cast(f.dataType).alias(f.name))
    return df.select(out)


def cleaning_metrics(df: DataFrame) -> list:
    """Aggregates: rows, values turned null from the marker, values changed by trimming."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    marker = sum((F.when(trimmed(c) == MISSING_MARKER, 1).otherwise(0) for c in strings), F.lit(0))
    padded = sum((F.when(F.col(c) != trimmed(c), 1).otherwise(0) for c in strings), F.lit(0))
    return [F.count(F.lit(1)).alias("rows"), F.sum(marker).cast("long").alias("nulls_from_marker"),
            F.sum(padded).cast("long").alias("padded_values")]


def ingest_table(spark: SparkSession, data_dir: str, name: str, out_dir: str) -> dict:
    """Read, check, clean and write one raw table; return its metrics."""
    raw = spark.read.parquet(table_path(data_dir, name))
    check_columns(raw, name)
    obs = Observation(f"ingest_{name}")
    observed = raw.observe(obs, *cleaning_metrics(raw))
    path = f"{out_dir.rstrip('/')}/{name}"
    typed(observed, name).write.mode("errorifexists").parquet(path)
    m = obs.get
    return {"table_name": name, "rows": int(m["rows"]), "n_columns": len(raw.columns),
            "nulls_from_marker": int(m["nulls_from_marker"] or 0), "padded_values": int(m["padded_values"] or 0),
            "path": path}


def ingest_all(spark: SparkSession, data_dir: str, out_dir: str, tables=RAW_TABLES) -> list[dict]:
    return [ingest_table(spark, data_dir, t, out_dir) for t in tables]


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw Latin-1 CSV export with a header.

    Only '?' marks a missing value ('NA' is data).  The header must be exactly the documented
    column list; every column is read as text and then cleaned and cast strictly to its type,
    so a malformed number fails the job instead of becoming null.  (Spark also reads an unquoted
    empty field as null.)
    """
    expected = [f.name for f in SCHEMAS[name].fields]
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in expected])
    header = spark.read.option("header", True).option("encoding", "ISO-8859-1").csv(path).columns
    if [h.strip() for h in header] != expected:
        raise SchemaMismatch(f"{name}: header {header} differs from the documented {expected}")
    raw = (spark.read.schema(text_schema).option("header", True).option("encoding", "ISO-8859-1")
           .option("nullValue", MISSING_MARKER).option("mode", "FAILFAST").csv(path))
    return typed(raw, name)


def ingest_csv_all(spark: SparkSession, raw_dir: str, out_dir: str, tables=RAW_TABLES,
                   file_names: dict[str, str] | None = None) -> list[dict]:
    """Ingest the raw CSV exports (``{raw_dir}/{file}.csv``) into typed Parquet tables."""
    file_names = file_names or {}
    out = []
    for t in tables:
        df = read_raw_csv(spark, f"{raw_dir.rstrip('/')}/{file_names.get(t, t)}.csv", t)
        obs = Observation(f"ingest_csv_{t}")
        path = f"{out_dir.rstrip('/')}/{t}"
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        out.append({"table_name": t, "rows": int(obs.get["rows"]), "n_columns": len(df.columns), "path": path})
    return out
