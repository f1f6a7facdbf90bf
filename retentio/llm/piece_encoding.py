"""SentencePiece encoding and decoding of whole tables, by matching all pieces at once.

The words of a batch that were not seen before are joined into one text and indexed by a suffix array.
Every piece of the vocabulary is then found by binary search, which yields all its occurrences as one
range; the occurrences, sorted by position, are the edges that may join neighbouring pieces.  Words are
relaxed side by side: in each round every word joins the pair with the best-scored edge, until none is
left.  That is the order in which byte-pair models join pieces, so the ids are those of the library.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.portable import pickle_by_value
from retentio.llm.common import by_size, process_cache

SPACE = "▁"                # stands for a space in pieces
CACHE_WORDS = 150_000          # entries of a worker's word cache before it starts afresh
SLICE = 2 << 20                # characters of text split into words at once
CHARS_AT_ONCE = 1 << 18        # characters indexed together


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)


def suffix_index(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``symbols`` in the order of the ``depth`` symbols that follow, by doubling."""
    n = len(symbols)
    rank, known = symbols + 1, 1
    order = np.argsort(rank)
    while known < depth:
        after = np.zeros(n, np.int64)
        after[:-known] = rank[known:]
        key = (rank << 32) | after
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        known *= 2
    return order


class PieceModel:
    """A byte-pair SentencePiece vocabulary with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_proto=model)
        ids = [k for k in range(sp.get_piece_size())
               if not (sp.is_control(k) or sp.is_unknown(k) or sp.is_byte(k) or sp.is_unused(k))]
        pieces = [sp.id_to_piece(k) for k in ids]
        self.byte_id = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self.text = {k: p.replace(SPACE, " ").encode() for k, p in zip(ids, pieces)}
        self.text |= {int(k): bytes([b]) for b, k in enumerate(self.byte_id)}
        self.ids = np.array(ids)
        self.score = np.array([sp.get_score(k) for k in ids])
        self.length = np.array([len(p) for p in pieces])
        self.longest = int(self.length.max())
        self.symbols = np.zeros((self.longest, len(ids)), np.int64)
        for k, piece in enumerate(pieces):
            self.symbols[: len(piece), k] = code_points(piece)
        known = np.unique(self.symbols)                       # characters of pieces, after the padding's zero
        self.number = np.zeros(sys.maxunicode + 1, np.int32)
        self.number[known] = np.arange(len(known))
        left, right = self.number[self.symbols[:-1]], self.number[self.symbols[1:]]
        self.neighbours = np.zeros((len(known), len(known)), bool)
        self.neighbours[left, right] = True
        self.neighbours[0], self.neighbours[:, 0] = False, False
        self.words: dict[str, bytes] = {}

    def edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every piece: place * (longest + 1) + length, ascending, and the piece."""
        order = suffix_index(symbols, self.longest)
        n = len(symbols)
        padded = np.append(symbols, np.zeros(self.longest, np.int64))
        group = np.zeros(n, np.int64)                         # where the range of equal beginnings starts
        piece, low = np.arange(len(self.ids)), np.zeros(len(self.ids), np.int64)
        found, which = [], []
        for k in range(self.longest):
            key = (group << 21) | padded[order + k]           # ascending, as suffixes are in order
            wanted = (low << 21) | self.symbols[k, piece]
            low, high = np.searchsorted(key, wanted), np.searchsorted(key, wanted, "right")
            piece, low, high = (x[low < high] for x in (piece, low, high))
            ends = self.length[piece] == k + 1
            size = (high - low)[ends]
            at = np.arange(size.sum()) + np.repeat(low[ends] - (np.cumsum(size) - size), size)
            found.append(order[at] * (self.longest + 1) + k + 1)
            which.append(np.repeat(piece[ends], size))
            piece, low = piece[~ends], low[~ends]
            group = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, np.arange(n), 0))
        found, which = np.concatenate(found), np.concatenate(which)
        by_place = np.argsort(found)
        return found[by_place], which[by_place]

    def split(self, text: str) -> list[str]:
        """The words of ``text``: cut between characters that are neighbours in no piece, so nothing joins across."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        number = self.number[code_points(text)]
        cuts = (np.flatnonzero(~self.neighbours[number[:-1], number[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids (little-endian unsigned 32-bit) of words as ``split`` gives them."""
        symbols = code_points("\0".join([*words, ""]))
        size = np.array([len(w) + 1 for w in words])
        place, piece = self.edges(symbols)
        score = np.append(self.score[piece], -np.inf)
        word = np.repeat(np.arange(len(words)), size)
        start = np.flatnonzero(np.arange(len(symbols)) != np.repeat(np.cumsum(size) - 1, size))
        word, end = word[start], start + 1

        def edge(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """The edge over each span, or the one past the last."""
            length = end - start
            key = np.where(length <= self.longest, start * (self.longest + 1) + length, -1)
            at = np.minimum(np.searchsorted(place, key), max(len(place) - 1, 0))
            return np.where(place[at] == key, at, len(place)) if len(place) else np.zeros(len(key), np.int64)

        done_start, done_end, done_word = [], [], []
        joined = edge(start, np.append(end[1:], 0))
        joined[np.append(word[1:] != word[:-1], True)] = len(place)      # nothing joins across words
        while len(start):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            gain = score[joined]
            best = np.maximum.reduceat(gain, first)
            count = np.diff(np.append(first, len(word)))
            ready = np.repeat(best == -np.inf, count)                     # words with no pair left
            done_start.append(start[ready])
            done_end.append(end[ready])
            done_word.append(word[ready])
            top = np.flatnonzero((gain == np.repeat(best, count)) & ~ready)
            top = top[np.diff(word[top], prepend=-1) != 0]                # the leftmost of each word
            end[top] = end[top + 1]
            keep = ~ready
            keep[top + 1] = False
            last = np.append(word[1:] != word[:-1], True)
            last[top] = last[top + 1]
            place_after = np.cumsum(keep) - 1
            start, end, word, joined, last = (x[keep] for x in (start, end, word, joined, last))
            at = place_after[top]
            changed = np.concatenate([at, at[at > 0] - 1])
            following = np.minimum(changed + 1, max(len(end) - 1, 0))
            joined[changed] = np.where(last[changed], len(place), edge(start[changed], end[following]))
        start, end, word = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (done_start, done_end, done_word))
        by_place = np.argsort(start)
        start, end, word = start[by_place], end[by_place], word[by_place]
        at = edge(start, end)
        known = at < len(place)
        ids = np.append(self.ids[piece], -1)[at]
        if not known.all():                                               # characters without a piece: their bytes
            raw = [self.byte_id[list(chr(c).encode("utf-8", "surrogatepass"))] for c in symbols[start[~known]]]
            parts = np.ones(len(ids), np.int64)
            parts[~known] = [len(r) for r in raw]
            word, spread = np.repeat(word, parts), np.repeat(known, parts)
            ids = np.repeat(ids, parts)
            ids[~spread] = np.concatenate(raw)
        flat = ids.astype("<u4").tobytes()
        cut = 4 * np.searchsorted(word, np.arange(len(words) + 1))
        return [flat[a:b] for a, b in zip(cut.tolist(), cut[1:].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as ``encode_words`` gives them.  An empty text has none."""
        split = [self.split(t) for t in texts]
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        new, size = [], 0
        for w in dict.fromkeys(w for t in split for w in t if w not in self.words):
            new.append(w)
            size += len(w) + 1
            if size >= CHARS_AT_ONCE:
                self.words.update(zip(new, self.encode_words(new)))
                new, size = [], 0
        if new:
            self.words.update(zip(new, self.encode_words(new)))
        return [b"".join(map(self.words.__getitem__, t)) for t in split]

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


def shared_model(docs: DataFrame, model_path: str | None):
    with open(model_path or default_model(), "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())        # a vocabulary file, of fixed size


def worker_model(model: bytes) -> PieceModel:
    cache = process_cache("piece_model")
    if cache.get("key") != hash(model):
        cache.update(key=hash(model), model=PieceModel(model))
    return cache["model"]


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_pieces`` and ``ids`` (binary, little-endian unsigned 32-bit) of every row's text.

    Null and empty texts have no pieces; other columns are ignored; repeated rows are encoded each.
    """
    shared = shared_model(docs, model_path)

    def run(batches):
        model = worker_model(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [x for a, b in by_size(texts, SLICE) for x in model.encode(texts[a:b])]
            yield pa.record_batch([batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   pa.array(ids, pa.binary())], names=["doc_id", "n_pieces", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, f"doc_id {id_type}, n_pieces long, ids binary")


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``n_pieces``, ``ids``) with the ``text`` that its ids stand for."""
    shared = shared_model(encoded, model_path)

    def run(batches):
        model = worker_model(shared.value)
        for batch in batches:
            text = [model.decode(ids or b"") for ids in batch.column(2).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(text, pa.string())],
                                  names=["doc_id", "n_pieces", "ids", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "n_pieces", "ids") \
        .mapInArrow(run, f"doc_id {id_type}, n_pieces long, ids binary, text string")


pickle_by_value(__name__)
