"""String cleaning expressions used on every raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed from both ends of every text value: space, tab, newline,
# vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
MISSING_MARKER = "?"


def trimmed(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def clean_text(col: Column | str) -> Column:
    """Trim white space; a value that is exactly the missing marker becomes null."""
    t = trimmed(col)
    return F.when(t == F.lit(MISSING_MARKER), F.lit(None).cast("string")).otherwise(t)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def clean_strings(df: DataFrame) -> DataFrame:
    """Apply clean_text to every string column, keeping column order and names."""
    strings = set(string_columns(df))
    return df.select([clean_text(c).alias(c) if c in strings else F.col(c) for c in df.columns])


def sql_clean_text(column: str) -> str:
    """The same cleaning as clean_text written for a SQL engine with two-argument trim."""
    chars = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    return f"nullif(trim({column}, {chars}), '?')"
