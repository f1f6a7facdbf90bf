"""Privacy operators: keyed pseudonyms, personal-data scans, k-anonymity and suppression."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.portable import pickle_by_value

MIN_SECRET_LENGTH = 16

# Column names that denote personal data when they form a whole '_'-separated
# part of the name (case-insensitive).
PII_NAME_PATTERN = (r"(?i)(^|_)(first_?name|last_?name|surname|full_?name|name|email|e_?mail|phone|mobile|"
                    r"address|street|postcode|post_?code|zip|dob|date_of_birth|birth_?date|ip_?address|ssn|nin)($|_)")
# A value containing an e-mail address.
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[A-Za-z]{2,}"
# A value that is entirely a phone number.
PHONE_PATTERN = r"^(\+?\d[\d\s().-]{8,}\d)\z"


class PrivacyError(RuntimeError):
    pass


def check_secret(secret: str | None) -> bytes:
    """Refuse a missing or short secret; return it as UTF-8 bytes."""
    if not secret or len(secret) < MIN_SECRET_LENGTH:
        raise PrivacyError(f"a pseudonymisation secret of at least {MIN_SECRET_LENGTH} characters is required")
    return secret.encode("utf-8")


def pseudonym_udf(secret: str):
    """Arrow-batched UDF: first 16 hex characters of HMAC-SHA256(secret, decimal id).

    The key travels inside the serialised function, never as a literal in the query
    plan, the SQL text or the event log.
    """
    key = check_secret(secret)

    @F.pandas_udf(T.StringType())
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda v: None if pd.isna(v) else
                       hmac.new(key, str(int(v)).encode("utf-8"), hashlib.sha256).hexdigest()[:16])

    return pseudonym


def pseudonymise(df: DataFrame, id_col: str, secret: str, out: str = "learner_key") -> DataFrame:
    return df.withColumn(out, pseudonym_udf(secret)(F.col(id_col)))


def name_hit(name: str) -> bool:
    import re
    return re.search(PII_NAME_PATTERN.replace("(?i)", ""), name, re.IGNORECASE) is not None


def pii_scan(df: DataFrame, table_name: str, allowed: Sequence[str] = ()) -> DataFrame:
    """One row per column: name_hit, value_hit (string columns only), flagged.

    Names are checked on the schema; all value tests run in one aggregation of
    ``bool_or`` over every string column.
    """
    spark = df.sparkSession
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in allowed]
    if strings:
        hits = df.agg(*[F.coalesce(F.bool_or(F.col(c).isNotNull() & (F.col(c).rlike(EMAIL_PATTERN)
                                                                       | F.col(c).rlike(PHONE_PATTERN))),
                                   F.lit(False)).alias(c) for c in strings])
        values = hits.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                          F.col(c).alias("value_hit")) for c in strings]))
                             .alias("v")).select("v.*")
    else:
        values = spark.createDataFrame([], "column_name string, value_hit boolean")
    names = spark.createDataFrame([(i, c, name_hit(c)) for i, c in enumerate(df.columns)],
                                  "position int, column_name string, name_hit boolean")
    out = names.join(values, "column_name", "left")
    vh = F.coalesce(F.col("value_hit"), F.lit(False))
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "name_hit", vh.alias("value_hit"),
                      (F.col("name_hit") | vh).alias("flagged"))


def k_anonymity(df: DataFrame, variants: dict[str, Sequence[str]], person: str, k: int = 5) -> DataFrame:
    """k-anonymity per variant (a named list of quasi-identifiers); null is a value of its own.

    All variants are computed in one pass with grouping sets; a class's size is the
    number of distinct people in it.
    """
    cols = sorted({c for v in variants.values() for c in v})
    sets = [[F.col(c) for c in variants[name]] for name in variants]
    gid = F.grouping_id(*[F.col(c) for c in cols])
    classes = df.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        gid.alias("_gid"), F.count_distinct(F.col(person)).alias("size"))
    # grouping_id bit i (from the left) is 1 when column cols[i] is not grouped.
    name_of = None
    for name, qs in variants.items():
        bits = 0
        for i, c in enumerate(cols):
            if c not in qs:
                bits |= 1 << (len(cols) - 1 - i)
        cond = F.col("_gid") == bits
        name_of = F.when(cond, F.lit(name)) if name_of is None else name_of.when(cond, F.lit(name))
    people = df.agg(F.count_distinct(F.col(person))).scalar()
    below = F.col("size") < k
    return classes.withColumn("variant", name_of).groupBy("variant").agg(
        F.min("size").cast("long").alias("min_k"), F.count(F.lit(1)).alias("classes"),
        F.count_if(below).alias("classes_below_k"),
        F.coalesce(F.sum(F.when(below, F.col("size"))), F.lit(0)).cast("long").alias("people_below_k")) \
        .withColumn("share_below_k", F.col("people_below_k") / people)


def suppress_small(n: Column, metric: Column, k: int = 10) -> Column:
    """Null a rate computed over fewer than k rows."""
    return F.when(n >= k, metric)


pickle_by_value(__name__)
