"""Draw documents so that the sample resembles a target text collection.

Texts become counts of hashed word runs.  The gain of a bucket is the log-ratio of its share in the target
and in the corpus, and a document's weight is the mean gain of its runs, looked up in one array.  A Gumbel
number per document turns the highest scores into a weighted draw without replacement.

The k-th best key is found by a distributed quickselect: random pivots split the candidates, exact counts of
what lies below, at and above each pivot tell where the k-th one is, and the search goes on in between.
Only the winners are ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.ordering import prefix_sums
from retentio.functions.portable import pickle_by_value
from retentio.llm.common import staged, word_bytes

BUCKETS = 10_000
MIN_WORDS = 20
SHARE = 10                    # percent of the documents to draw
SEED = 2024
PIVOTS = 16                   # pivots tried in one pass over the candidates
SLICE = 1 << 20               # bytes of a text split into words at once


def run_buckets(text: bytes, table: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of ``text`` and the bucket of each run of 1 to ``longest`` consecutive words."""
    out, n_words, before, at = [], 0, [], 0
    while at < len(text):
        end = min(len(text), at + SLICE)
        if end < len(text):                                   # go on to the end of the word
            end = next((k for k in range(end, len(text)) if table[text[k]] == 0x20), len(text))
        words = text[at:end].translate(table).split()
        n_words += len(words)
        out.append(np.fromiter(map(crc32, words), np.uint32, len(words)))
        held = before + words
        for n in range(2, longest + 1):
            first = max(0, len(before) - n + 1)
            runs = [b" ".join(held[k: k + n]) for k in range(first, len(held) - n + 1)]
            out.append(np.fromiter(map(crc32, runs), np.uint32, len(runs)))
        before = held[len(held) - longest + 1:] if longest > 1 else []
        at = end
    return n_words, np.concatenate(out) % np.uint32(buckets) if out else np.zeros(0, np.uint32)


def hashed_runs(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``row`` (a number for each row once the table is stored), ``doc_id``, ``n_words``, ``n_features`` and
    ``buckets`` (binary, one unsigned number a feature, of 16 or 32 bits)."""
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("n_features", T.LongType()),
                           T.StructField("buckets", T.BinaryType())])
    table, kind = word_bytes(), bucket_type(buckets)

    def run(batches):
        for batch in batches:
            n_words, n_features, found = [], [], []
            for text in batch.column(2):
                n, hashed = run_buckets(text.as_py() or b"", table, longest, buckets)
                n_words.append(n)
                n_features.append(len(hashed))
                found.append(hashed.astype(kind).tobytes())
            yield pa.record_batch([*batch.columns[:2], pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()),
                                   pa.array(found, pa.binary())], names=schema.names)

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, schema)


def bucket_type(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""
    kind = bucket_type(buckets)

    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column(0):
                counts += np.bincount(np.frombuffer(found.as_py(), kind), minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select("buckets").mapInArrow(run, "bucket long, n long") \
            .groupBy("bucket").agg(F.sum("n")).collect():                # at most ``buckets`` rows
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares in the target and in the corpus."""
    n, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([floor(1000 * log((t + 1) * (in_corpus + n) / ((s + 1) * (in_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``features`` with ``weight``, the mean gain of a document rounded down, instead of its buckets."""
    kind = bucket_type(len(gain))
    shared = features.sparkSession.sparkContext.broadcast(gain)           # one number a bucket
    schema = T.StructType([*features.drop("buckets").schema, T.StructField("weight", T.LongType())])

    def run(batches):
        for batch in batches:
            found = [np.frombuffer(x.as_py(), kind) for x in batch.column(4)]
            weight = [int(shared.value[x].sum()) // len(x) if len(x) else 0 for x in found]
            yield pa.record_batch([*batch.columns[:4], pa.array(weight, pa.int64())], names=schema.names)

    return features.select("row", "doc_id", "n_words", "n_features", "buckets").mapInArrow(run, schema)


def kth_key(rows: DataFrame, key: Sequence[str], k: int) -> Row:
    """The ``k``-th smallest ``key`` (from 1) of a stored table in which no two rows have the same one."""
    def packed(values) -> Column:
        return F.struct(*[F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(key, values)])

    this, active, below, turn = F.struct(*key), rows.select(*key), 0, 0
    while True:
        turn += 1
        pivots = active.orderBy(F.xxhash64(F.lit(turn), *key)).limit(PIVOTS).orderBy(*key).collect()
        counts = active.agg(*[F.count_if(f(packed(p))) for p in pivots for f in (this.__lt__, this.__eq__)]).first()
        low, high, passed = None, None, 0
        for pivot, less, equal in zip(pivots, counts[0::2], counts[1::2]):
            if below + less < k <= below + less + equal:
                return pivot
            if k <= below + less:
                high = pivot
                break
            low, passed = pivot, less + equal
        below += passed
        if low is not None:
            active = active.where(this > packed(low))
        if high is not None:
            active = active.where(this < packed(high))


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, min_words: int = MIN_WORDS,
             share: int = SHARE, seed: int = SEED) -> DataFrame:
    """Draw ``share`` percent of the documents with ``min_words`` or more words, the more like ``target`` the likelier.

    One row per row of ``docs``: ``doc_id``, ``n_features`` (runs of 1 to ``longest`` words), ``weight``, ``score``
    and ``rank`` (1, 2, 3... for the drawn ones, highest score first, ties to the smaller ``doc_id``; else null).

    Null and empty texts have no features and weight 0.  Rows that repeat an id get the same random number, and
    each counts; a null id counts as an empty one and loses ties.  Other columns are ignored.  An empty table gives
    an empty result, and an empty target draws at random but for the smoothing.
    """
    features = staged(hashed_runs(docs, longest, buckets), "hashed-runs")
    wanted = staged(hashed_runs(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest, buckets),
                    "hashed-target")
    gain = gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                      256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = staged(weighted(features, gain).withColumn("score", F.col("weight") + noise)
                    .withColumn("behind", -F.col("score")).withColumn("no_id", F.col("doc_id").isNull()), "scored")
    able = scored.where(F.col("n_words") >= min_words)
    k = able.count() * share // 100
    key = ["behind", "no_id", "doc_id", "row"]
    out = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"))
    last = kth_key(able, key, k)
    wins = (F.col("n_words") >= min_words) & (F.struct(*key) <= F.struct(
        *[F.lit(v).cast(scored.schema[c].dataType).alias(c) for c, v in zip(key, last)]))
    ranked = prefix_sums(scored.where(wins), [F.col(c) for c in key], [], row_number="rank")
    return ranked.select(*out, "rank").unionByName(
        scored.where(~wins).select(*out, F.lit(None).cast("long").alias("rank")))


pickle_by_value(__name__)
