"""Pack documents into fixed-length token sequences with almost no padding.

Documents are tokenised once and an end token is added.  Whole windows are cut off first; what is
left of each document is a remainder shorter than a window.  The histogram of remainder lengths
(at most ``window`` numbers, whatever the corpus) decides the plan: every combination of up to three
lengths that fills a window exactly is a column of a non-negative least-squares problem whose
right-hand side is the histogram, and its solution says how often to repeat each combination.
Tasks then apply the rounded plan to blocks of their own documents, so no token is shuffled, and
pour what no combination took into sequences filled to the brim, cutting the document at the edge.
Only the last sequence of a block can hold padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from struct import pack as pack_numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.portable import pickle_by_value
from retentio.llm.common import process_cache, staged

WINDOW = 1024
BLOCK_TOKENS = 1 << 21        # tokens that a task places together; bounds its memory
ROWS_AT_ONCE = 500            # documents tokenised before they are handed on
CACHE_WORDS = 800_000         # words whose ids a worker keeps
# The split rule of byte-level BPE vocabularies of this family: letters, digits, contractions, symbols, white space.
WORDS = r" ?{letter}+| ?{digit}+|'(?:s|t|re|ve|m|ll|d)| ?(?:{symbol})+|[{space}]+(?![^{space}])|[{space}]+"
ASCII_SPACE = r"\t-\r "
SPACE = ASCII_SPACE + "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
ascii_words = re.compile(WORDS.format(letter="[A-Za-z]", digit="[0-9]", symbol=f"[^{ASCII_SPACE}A-Za-z0-9]",
                                      space=ASCII_SPACE)).findall
# Words of Western European letters alone come first: a plain set of letters is matched faster than a general class.
unicode_words = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?!\w)|" + WORDS.format(
    letter=r"[^\W\d_]", digit=r"\d", symbol=rf"[^{SPACE}\w]|_", space=SPACE)).findall


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Unsplit(Exception):
    """A text that ``unicode_words`` does not cut as the tokenizer does."""


class Known(dict):
    """Token ids by word, worked out when a word is first asked for.

    Words not asked for again are forgotten: once half of ``limit`` is held, a new half begins and takes over
    what is still in use.
    """

    def __init__(self, ids_of, limit: int = CACHE_WORDS):
        super().__init__()
        self.ids_of, self.limit, self.older = ids_of, limit, {}

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.older.get(word) or self.ids_of(word)
        return ids

    def forget(self) -> None:
        if 2 * len(self) > self.limit:
            self.older = dict(self)
            self.clear()


class WordTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such a vocabulary never merges across the words of its split rule, so a text's ids are those of its words.
    Texts with special tokens or with numerals other than digits in them are encoded whole.
    """

    def __init__(self, spec: str):
        import json

        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.special = [t["content"] for t in json.loads(spec).get("added_tokens") or []]
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(visible)]
        self.byte_names = {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}
        self.words = Known(self._word)

    def _word(self, word: str) -> bytes:
        if word.isascii() and word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            named = self.byte_names[32] + word[1:] if word[0] == " " else word
        else:
            # Numerals such as fractions count as letters in Python's patterns and as digits in the split rule.
            if not word.isascii() and any(c.isnumeric() and not c.isalpha() and not c.isdecimal() for c in word):
                raise Unsplit
            named = word.encode().decode("latin-1").translate(self.byte_names)
        ids = [t.id for t in self.model.tokenize(named)]
        return pack_numbers(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return self.whole(text)
        self.words.forget()
        try:
            return b"".join(map(self.words.__getitem__, (ascii_words if text.isascii() else unicode_words)(text)))
        except Unsplit:
            return self.whole(text)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def encoded(batches, encode, end: bytes):
    """Token ids of ``doc_id`` and text batches, ``end`` added to each, as batches of at most ``ROWS_AT_ONCE`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            ids = [encode(text or "") + end for text in part.column(1).to_pylist()]
            yield pa.record_batch([part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])


def tokenise(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit) of every document,
    with ``end_id`` added at its end.  A null text counts as empty and keeps its end token."""
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())   # a vocabulary file, of fixed size
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches):
        cache = process_cache("word_tokenizer")
        key = hash(spec.value)
        if cache.get("key") != key:
            cache.update(key=key, tokenizer=WordTokenizer(spec.value))
        yield from encoded(batches, cache["tokenizer"].encode, end)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def combinations(window: int) -> np.ndarray:
    """Every combination of two or three lengths that fills ``window``; unused places are 0."""
    pairs = [(window - b, b, 0) for b in range(1, window // 2 + 1)]
    triples = [np.stack([window - c - b, b, np.full_like(b, c)], 1)
               for c in range(1, window // 3 + 1) if (b := np.arange(c, (window - c) // 2 + 1)).size]
    return np.concatenate([np.array(pairs, np.int64).reshape(-1, 3), *triples])


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, steps: int = 20_000) -> np.ndarray:
    """Non-negative least squares: repeats x >= 0 of each combination minimising |A x - histogram|.

    Coordinate descent that always moves the combination with the steepest slope; it keeps most
    repeats at exactly zero.  It ends once no move is worth half a document (or, in large corpora,
    a hundredth of the mean count per length).
    """
    x = np.zeros(len(combos))
    left = histogram.astype(float)
    left[0] = 0.0
    tolerance = max(0.5, 0.01 * histogram.sum() / len(histogram))
    a, b, c = combos.T
    norm = 1.0 + np.where(a == b, 3.0, 1.0) + np.where(c == 0, 0.0, np.where(b == c, 3.0, 1.0))
    norm = np.where((a == b) & (b == c), 9.0, norm)
    for _ in range(steps):
        slope = left[a] + left[b] + left[c]
        move = np.maximum(slope / norm, -x)
        best = int(np.argmax(np.abs(move)))
        if abs(move[best]) < tolerance:
            break
        x[best] += move[best]
        np.subtract.at(left, combos[best], move[best])
        left[0] = 0.0
    return x


def packing_plan(histogram: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The combinations worth using, most repeated first, and their repeats."""
    combos = combinations(window)
    if not histogram.sum():
        return combos[:0], np.zeros(0)
    x = repeat_counts(histogram, combos)
    order = np.argsort(-x, kind="stable")[: np.count_nonzero(x)]
    return combos[order], x[order]


def pack_block(lengths: np.ndarray, window: int, combos: np.ndarray, repeats: np.ndarray,
               share: float) -> tuple[np.ndarray, ...]:
    """Place documents of the given token counts: (document, start, length, sequence, offset) arrays.

    Sequences are numbered from 0.  ``share`` is this block's part of the corpus.
    """
    n = len(lengths)
    whole, rest = lengths // window, lengths % window
    doc = np.repeat(np.arange(n), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * window
    parts = [(doc, start, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), np.int64))]
    used = len(doc)

    by_length = np.argsort(rest, kind="stable")
    first = np.searchsorted(rest[by_length], np.arange(window + 1))
    taken, end = first[:-1].copy(), first[1:]
    for planned in (True, False):                 # the planned mix first, then whatever still fits
        for lens, repeat in zip(combos, repeats):
            lens = lens[lens > 0]
            kinds, times = np.unique(lens, return_counts=True)
            k = int(((end - taken)[kinds] // times).min())
            k = min(k, round(repeat * share)) if planned else k
            if k <= 0:
                continue
            offset = 0
            for length in lens:
                ids = by_length[taken[length]: taken[length] + k]
                taken[length] += k
                parts.append((ids, lengths[ids] - length, np.full(k, length), used + np.arange(k), np.full(k, offset)))
                offset += int(length)
            used += k

    left = np.concatenate([by_length[taken[k]: end[k]] for k in range(window - 1, 0, -1)] or [by_length[:0]])
    size = rest[left]                             # the residual, longest first, poured without gaps
    at = np.cumsum(size) - size
    head = np.minimum(size, window - at % window)
    tail = size - head
    parts.append((left, lengths[left] - size, head, used + at // window, at % window))
    cut = tail > 0
    parts.append((left[cut], (lengths[left] - tail)[cut], tail[cut], used + at[cut] // window + 1,
                  np.zeros(int(cut.sum()), np.int64)))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*parts))


def blocks(counts, limit: int):
    """Token counts of consecutive documents, regrouped from batches into blocks of about ``limit`` tokens."""
    held, size = [], 0
    for batch in counts:
        lengths, at = batch.to_numpy(zero_copy_only=False), 0
        sums = np.cumsum(lengths)
        while at < len(lengths):
            before = int(sums[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(sums, before + limit - size, "right")))
            held.append(lengths[at:stop])
            size += int(sums[stop - 1]) - before
            at = stop
            if size >= limit or at < len(lengths):
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def pack_tokens(tokens: DataFrame, window: int = WINDOW) -> DataFrame:
    """Pack a table of ``doc_id``, ``n_tokens`` and ``ids``; see ``pack``.

    The table is read twice, so it should be stored rather than computed.
    """
    rest = F.pmod("n_tokens", F.lit(window)).alias("rest")
    histogram = np.zeros(window, np.int64)
    for row in tokens.where("n_tokens > 0").groupBy(rest).count().collect():     # at most ``window`` rows
        histogram[row[0]] = row[1]
    total = max(1, int(histogram.sum()))
    histogram[0] = 0
    combos, repeats = packing_plan(histogram, window)
    limit = BLOCK_TOKENS

    def place(counts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from pyspark import TaskContext
        next_sequence = TaskContext.get().partitionId() << 33
        for lengths in blocks(counts, limit):
            doc, start, length, sequence, offset = pack_block(lengths, window, combos, repeats, len(lengths) / total)
            order = np.lexsort((start, doc))
            values = [pa.array(x[order]) for x in (start, length, sequence + next_sequence, offset)]
            ends = np.cumsum(np.bincount(doc, minlength=len(lengths)))
            yield pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                           pa.StructArray.from_arrays(values, ["start", "length", "sequence_id", "offset"]))
            next_sequence += int(sequence.max()) + 1

    # Only token counts go to Python; Spark cuts the ids.  A place depends on the documents before it, so filters on
    # the result must not move below the function: it counts as non-deterministic.
    pieces = F.arrow_udf(place, "array<struct<start: long, length: long, sequence_id: long, offset: long>>")
    return tokens.where("n_tokens > 0").withColumn("pieces", pieces.asNondeterministic()("n_tokens")) \
        .select("doc_id", "n_tokens", "ids", F.explode("pieces").alias("piece")) \
        .select("doc_id", "piece.start", "piece.length", F.col("n_tokens").alias("doc_tokens"), "piece.sequence_id",
                "piece.offset", F.expr("substring(ids, int(4 * piece.start + 1), int(4 * piece.length))").alias("ids")) \
        .sortWithinPartitions("sequence_id", "offset")


def pack(docs: DataFrame, window: int = WINDOW, tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence, without gaps) and ``ids``
    (binary, little-endian unsigned 32-bit).  Every token lies in exactly one piece.

    Null and empty texts are one end token; repeated rows are packed each; a null ``doc_id`` stays
    null; other columns are ignored; an empty table gives an empty result.
    """
    return pack_tokens(staged(tokenise(docs, tokenizer_path, end_id), "tokens"), window)


pickle_by_value(__name__)
