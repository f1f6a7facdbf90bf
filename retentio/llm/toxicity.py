"""Toxicity of texts by a factorisation machine over hashed terms.

Terms are whole words and their beginnings, so inflected and compounded insults share a term.  A linear
model adds up terms one by one; the factorisation machine also learns what pairs of terms mean
together, such as an insult beside the name of a group.  The terms that tell the labels apart best are
chosen by counts made in Spark, and the machine is Spark's own, trained on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.portable import pickle_by_value
from retentio.llm.common import bounded_sample, by_size, byte_runs, staged

BUCKETS = 1 << 22
PREFIXES = (3, 4, 5, 6, 7)        # bytes of a word's beginning that make a term
ODD = np.uint64(0x9E3779B97F4A7C15)          # base of the word hash
TERMS = 2048                   # terms the machine works with
MIN_DOCUMENTS = 5              # labelled documents in which a term must occur
MIN_GAIN = 15.0                # chi-square from which on a term's link to the labels is no accident
TRAINING_ROWS = 20_000         # labelled documents to learn from, at most
FACTORS = 4
CUTOFF = 0.7
SLICE = 1 << 20


def text_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed term) of every word and word beginning, with repeats.

    Scripts without spaces, as Chinese, Japanese or Thai, give pairs of neighbouring characters as well.
    """
    inside = np.zeros(256, bool)
    inside[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    joined, start, end, text = byte_runs([t.lower() for t in texts], inside)
    # Running sums of byte x base^place give the hash of any stretch, however long, in one step.
    power = np.cumprod(np.full(len(joined), ODD))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * power)])
    shift = np.cumprod(np.full(len(joined), np.uint64(pow(int(ODD), -1, 1 << 64))))

    def hashed(first: np.ndarray, last: np.ndarray, kind: int) -> np.ndarray:
        value = ((sums[last] - sums[first]) * shift[first] + np.uint64(kind)) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))

    found_text, found = [text], [hashed(start, end, 0)]
    for k in PREFIXES:
        more = end - start >= k
        found_text.append(text[more])
        found.append(hashed(start[more], start[more] + k, k))
    after = np.concatenate([joined[1:], np.zeros(1, np.uint8)])
    unspaced = ((joined >= 0xE3) & (joined <= 0xED)) | ((joined == 0xE0) & (after >= 0xB8) & (after <= 0xBB))
    pair = np.flatnonzero(unspaced[:-3] & unspaced[3:])                  # two characters of three bytes each
    if len(pair):
        found_text.append(text[np.searchsorted(start, pair, "right") - 1])
        found.append(hashed(pair, pair + 6, 1))
    return np.concatenate(found_text), (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


def distinct_terms(texts: list[bytes], place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``text_terms`` without repeats; with ``place``, only terms that have a place there, as that place."""
    out = [np.zeros(0, np.int64)]
    for a, b in by_size(texts, SLICE):
        text, term = text_terms(texts[a:b])
        if place is not None:
            term = place[term]
            text, term = text[term >= 0], term[term >= 0]
        out.append(np.unique((text + a) * BUCKETS + term))
    both = np.concatenate(out)
    return both // BUCKETS, both % BUCKETS


@dataclass
class ToxicityModel:
    place: np.ndarray          # a hashed term's place among the chosen ones, or -1
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        text, term = distinct_terms(texts, self.place)
        n = len(texts)
        total = self.bias + np.bincount(text, self.linear[term], n)
        for f in self.factors.T:
            total += 0.5 * (np.bincount(text, f[term], n) ** 2 - np.bincount(text, f[term] ** 2, n))
        return 1.0 / (1.0 + np.exp(-np.clip(total, -500, 500)))


def choose_terms(rows: DataFrame, n_terms: int) -> np.ndarray:
    """The hashed terms whose presence tells the labels apart best, by chi-square over all of ``rows``."""
    def count(batches):
        for batch in batches:
            texts, label = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            text, term = distinct_terms(texts)
            toxic = label[text]
            terms, which = np.unique(term, return_inverse=True)
            yield pa.record_batch([pa.array(terms), pa.array(np.bincount(which, toxic, len(terms)).astype(np.int64)),
                                   pa.array(np.bincount(which, minlength=len(terms)))], names=["term", "toxic", "n"])

    total, toxic = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    expected = F.col("n") * (toxic / total)
    gain = (F.col("toxic") - expected) ** 2 / (expected * (1 - F.col("n") / (total + 1.0)))
    best = rows.mapInArrow(count, "term long, toxic long, n long").groupBy("term") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where((F.col("n") >= MIN_DOCUMENTS) & (gain >= MIN_GAIN)) \
        .orderBy(gain.desc(), "term").limit(n_terms)
    return np.array([r[0] for r in best.select("term").collect()], np.int64)


def train(labelled: DataFrame, max_rows: int = TRAINING_ROWS, n_terms: int = TERMS) -> ToxicityModel:
    """Learn from the ``text`` and ``label`` (1 toxic, 0 not) of at most about ``max_rows`` rows.

    Null labels are left out; null texts count as empty.  Without rows of both labels the model gives
    every text the share of toxic rows, or 0 without any.
    """
    rows = labelled.where("label is not null").select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
        F.col("label").cast("long").alias("label"))
    rows = staged(bounded_sample(rows, "text", max_rows), "toxicity-sample")
    n, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    place = np.full(BUCKETS, -1, np.int32)
    if toxic in (0, n):
        return ToxicityModel(place, 500.0 if toxic else -500.0, np.zeros(1), np.zeros((1, 1)))
    terms = choose_terms(rows, n_terms)
    place[terms] = np.arange(len(terms))
    size = max(1, len(terms))
    shared = rows.sparkSession.sparkContext.broadcast(place)

    def terms_present(batches):
        for batch in batches:
            text, term = distinct_terms(batch.column(0).to_pylist(), shared.value)
            cut = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([batch.column(1).cast(pa.float64()), pa.ListArray.from_arrays(
                pa.array(cut), pa.array(term).cast(pa.string()))], names=["label", "terms"])

    present = staged(rows.mapInArrow(terms_present, "label double, terms array<string>"), "toxicity-terms")
    vectors = CountVectorizerModel.from_vocabulary([str(k) for k in range(size)], "terms", "features")
    data = vectors.transform(present).coalesce(4)
    fitted = FMClassifier(factorSize=FACTORS, maxIter=150, stepSize=0.05, regParam=1e-4, seed=7).fit(data)
    return ToxicityModel(place, fitted.intercept, fitted.linear.toArray(), fitted.factors.toArray())


def score(docs: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``cutoff`` on) of every row.

    Whole texts are read.  Null and empty texts get the score of a text without any known term; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))      # of fixed size
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("score", T.DoubleType())])

    def run(batches):
        model = ToxicityModel(**shared.value)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(model.score(texts))], names=["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, schema) \
        .withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


pickle_by_value(__name__)
