"""Language of texts, and of the spans of mixed-language texts.

A word's score in a language is the sum of its letter-triple log-likelihoods, learned from labelled
documents.  The word's script first narrows the candidates to languages that use it.  A Viterbi pass
over each text's words, with a penalty for switching, then labels spans: single odd words stay with
their surroundings, while a passage in another language gets its own span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.portable import pickle_by_value
from retentio.llm.common import bounded_sample, by_size, byte_runs

UNKNOWN = "und"
BUCKETS = 1 << 16              # letter triples are hashed into so many
TRAINING_ROWS = 20_000         # labelled documents to learn from, at most
SWITCH = 12.0                  # log-likelihood that a change of language must gain
WRONG_SCRIPT = -30.0           # score of a word in a language that does not use its script
RARE_SCRIPT = 0.002            # share of a language's words below which it does not use a script
SLICE = 1 << 20                # bytes scored at once

# First bytes of UTF-8 letters by script: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic and Syriac,
# South and South-East Asian, Kana and Han, Hangul.
SCRIPTS = ((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)), ((0xCD, 0xCF),), ((0xD0, 0xD3),), ((0xD4, 0xD7),), \
    ((0xD8, 0xDD),), ((0xE0, 0xE1),), ((0xE3, 0xE9),), ((0xEA, 0xED),)


def byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte value: whether it is in a word, its lower case, and its script (0: none)."""
    inside, lower, script = np.ones(256, bool), np.arange(256, dtype=np.uint32), np.zeros(256, np.uint8)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    lower[0x41:0x5B] += 32
    lower[~inside] = 32
    for k, ranges in enumerate(SCRIPTS, 1):
        for a, b in ranges:
            script[a: b + 1] = k
    return inside, lower, script


def word_codes(texts: list[bytes]):
    """Hashed letter triple of every byte (``BUCKETS`` outside words), word starts, lengths, scripts and texts."""
    inside, lower, script = byte_tables()
    joined, start, end, text = byte_runs(texts, inside)
    low = np.concatenate([np.array([32, 32], np.uint32), lower[joined]])
    triple = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
    code = (triple * np.uint32(2654435761)) >> np.uint32(16)
    code[~inside[joined]] = BUCKETS
    scripts = np.maximum.reduceat(script[joined], start) if len(start) else script[:0]
    return code.astype(np.int64), start, end - start, scripts, text


@dataclass
class LanguageModel:
    languages: list[str]
    triples: np.ndarray        # log-likelihood by hashed triple and language; the last row is zero
    scripts: np.ndarray        # whether a language uses a script, by script and language


def train(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of at most about ``max_rows`` rows; nulls are left out.

    Counts are summed in Spark; the driver gets one number per hashed triple and language.
    """
    rows = labelled.where("text is not null and lang is not null").select(
        F.col("text").cast("string").cast("binary").alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = bounded_sample(rows, "text", max_rows)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in by_size(texts, SLICE):
                code, start, _, scripts, text = word_codes(texts[a:b])
                names, which = np.unique(langs[a:b], return_inverse=True)
                of_byte = np.repeat(which, [len(t) + 1 for t in texts[a:b]])
                for k, lang in enumerate(names.tolist()):
                    found = np.bincount(code[: len(of_byte)][of_byte == k], minlength=BUCKETS + 1)
                    used = np.bincount(scripts[which[text] == k], minlength=len(SCRIPTS) + 1)
                    sums[lang] = sums.get(lang, 0) + np.concatenate([found, used])
        for lang, n in sums.items():
            some = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(some)), pa.array(some), pa.array(n[some])],
                                  names=["lang", "code", "n"])

    counts = rows.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code") \
        .agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + 2 + len(SCRIPTS), len(languages)))
    table[counts["code"].to_numpy(int), np.searchsorted(languages, counts["lang"])] = counts["n"]
    triples, scripts = table[:BUCKETS] + 0.1, table[BUCKETS + 1:]
    triples = np.vstack([np.log(triples / triples.sum(0)), np.zeros(len(languages))])
    return LanguageModel(languages, triples.astype(np.float32), scripts > RARE_SCRIPT * scripts.sum(0))


def word_scores(texts: list[bytes], model: LanguageModel):
    """Score of every word in every language, word lengths in bytes, and words per text."""
    scores, lengths, per_text = [np.zeros((0, len(model.languages)), np.float32)], [np.zeros(0, np.int64)], []
    for a, b in by_size(texts, SLICE):
        code, start, length, scripts, text = word_codes(texts[a:b])
        if len(start):
            found = np.add.reduceat(model.triples[code], start, axis=0)
            uses = model.scripts[scripts] | ~model.scripts[scripts].any(1, keepdims=True)
            scores.append(np.where(uses, found, found + np.float32(WRONG_SCRIPT)))
            lengths.append(length)
        per_text.append(np.bincount(text, minlength=b - a))
    return np.concatenate(scores), np.concatenate(lengths), np.concatenate(per_text or [np.zeros(0, np.int64)])


def best_paths(scores: np.ndarray, per_text: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Viterbi over the words of all texts side by side: the language of every word."""
    order = np.argsort(-per_text, kind="stable")
    first = (np.cumsum(per_text) - per_text)[order]
    size = per_text[order]
    steps = int(size[0]) if len(size) else 0
    active = len(size) - np.searchsorted(size[::-1], np.arange(steps), "right")   # texts longer than t
    came_from = np.zeros(scores.shape, np.uint8 if scores.shape[1] < 256 else np.uint16)
    total = np.zeros((len(size), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1])
    for t in range(steps):
        now = total[: active[t]]
        best = now.argmax(1)[:, None]
        jump = np.take_along_axis(now, best, 1) - switch
        came_from[first[: active[t]] + t] = np.where(now >= jump, own, best)
        total[: active[t]] = np.maximum(now, jump) + scores[first[: active[t]] + t]
    path = np.zeros(len(scores), np.int64)
    state = total.argmax(1)
    for t in range(steps - 1, -1, -1):
        at = first[: active[t]] + t
        path[at] = state[: active[t]]
        state[: active[t]] = came_from[at, state[: active[t]]]
    return path


def identify(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """Language of every row's whole text.

    One row per row of ``docs``: ``doc_id``, ``lang_pred`` (the language of most of the text),
    ``score`` (its share of the text, 0 to 1) and ``spans``, an array of (first_word, n_words, lang)
    over words between white space.  A text that is null or has no letter is ``und`` with score 0 and no
    spans, as is every text if nothing could be learned.  Other columns are ignored.
    """
    span = T.StructType([T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType()),
                         T.StructField("lang", T.StringType())])
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("spans", T.ArrayType(span))])
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))     # one number per triple and language

    def run(batches):
        model = LanguageModel(**shared.value)
        k = len(model.languages)
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        ascii_letters = bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)])
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            letters = np.array([k > 0 and (len(t.translate(None, ascii_letters)) < len(t)
                                           or any(map(str.isalpha, t.decode()))) for t in texts], bool)
            texts = [t if has else b"" for t, has in zip(texts, letters)]
            scores, length, per_text = word_scores(texts, model)
            path = best_paths(scores, per_text, switch) if k else np.zeros(0, np.int64)
            text = np.repeat(np.arange(len(texts)), per_text)
            share = np.bincount(text * max(k, 1) + path, length, len(texts) * max(k, 1)).reshape(-1, max(k, 1))
            lang = np.where(letters, share.argmax(1), k)
            score = np.where(letters, share.max(1) / np.maximum(share.sum(1), 1), 0.0)
            new = np.ones(len(path), bool)
            new[1:] = (path[1:] != path[:-1]) | (text[1:] != text[:-1])
            at = np.flatnonzero(new)
            spans = pa.StructArray.from_arrays(
                [pa.array(at - (np.cumsum(per_text) - per_text)[text[at]]), pa.array(np.diff(np.append(at, len(path)))),
                 names.take(pa.array(path[at]))], names=["first_word", "n_words", "lang"])
            offsets = np.searchsorted(text[at], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.record_batch([batch.column(0), names.take(pa.array(lang)), pa.array(score),
                                   pa.ListArray.from_arrays(pa.array(offsets), spans)], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, schema)


pickle_by_value(__name__)
