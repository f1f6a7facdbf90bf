"""Helpers shared by the text operators: staged tables, column checks and per-process caches."""

from __future__ import annotations

import sys
import types

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.portable import pickle_by_value
from retentio.session import scratch_dir

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage with a durable copy: tasks of a lost executor re-read files instead of
    recomputing, and values drawn once (row numbers, partition ids) stay the same.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def process_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker process, so later tasks reuse it."""
    module = sys.modules.setdefault("_retentio_process_cache", types.ModuleType("_retentio_process_cache"))
    return module.__dict__.setdefault(name, {})


def ascii_lower(text):
    """Lower-case A-Z only; pure ASCII text takes the faster built-in path."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)) \
        .otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """All of ``rows``, or about ``bound`` of them chosen by a hash of ``key`` where there are more."""
    share = min(1.0, bound / max(1, rows.count()))
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))


def word_bytes(symbols: str = "") -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and blanks out all ASCII but letters, digits and ``symbols``.

    ``split()`` then gives the words of a UTF-8 text; letters beyond ASCII belong to words.
    """
    kept = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100), *symbols.encode()}
    return bytes(b if b in kept else 0x20 for b in range(256)).lower()


def byte_runs(texts: list[bytes], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of many texts at once: the joined bytes, each word's start and end in them, and its text's index.

    ``inside`` marks for each of the 256 byte values whether it belongs to a word.
    """
    joined = np.frombuffer(b" ".join([*texts, b""]) + b" ", np.uint8)
    word = np.zeros(len(joined) + 1, bool)
    word[1:] = inside[joined]
    word[-1] = False
    edge = np.flatnonzero(word[1:] != word[:-1])
    start, end = edge[0::2], edge[1::2]
    text_end = np.cumsum([len(t) + 1 for t in texts] or [0])
    return joined, start, end, np.searchsorted(text_end, start, "right")


def by_size(texts: list[bytes], size: int):
    """Consecutive slices of ``texts`` of about ``size`` bytes each, as (first, last + 1)."""
    first, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield first, k + 1
            first, held = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


pickle_by_value(__name__)
