"""Remove every long string of bytes that also occurs elsewhere, by suffix arrays of candidate texts.

A string of 200 bytes is repeated if it starts at two places of the corpus.  Equal strings have equal
seeds (their 32-byte part with the smallest hash), so only places that share a seed need comparing.
Runs of places with one seed are regions.  Regions that are equal as a whole are settled by that; the
different contents around a shared seed are brought together, one copy each, and ordered by a suffix
array, in which equal strings are neighbours.  Seeds with very many contents are settled string by
string instead, so that no group has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.portable import pickle_by_value
from retentio.llm.common import by_size, staged
from retentio.llm.suffix_order import ranges, suffix_orders

LENGTH = 200                   # bytes of a string that counts as repeated
SEED_BYTES = 32                # bytes of the seed by which equal strings find each other
SLICE = 1 << 19               # bytes whose seeds are found at once, with about a hundred bytes of memory for each
SORTED_AT_ONCE = 1 << 19      # bytes whose suffixes are ordered side by side
STRINGS_AT_ONCE = 1 << 16     # strings of a text that are hashed and handed on together
CROWDED = 32                  # contents of one seed from which on strings are counted one by one


def regions(texts: list[bytes], length: int = LENGTH):
    """Runs of ``length``-byte windows that share a seed, over all texts.

    A window's seed is its ``SEED_BYTES``-byte part with the smallest hash, so equal windows have equal
    seeds at equal places.  Returns arrays (text, start in the text, windows in the run, seed hash, seed's
    place in the text).  The texts together must be shorter than 2^24 bytes.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts])
    n = len(joined) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 5
    h = (joined.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < SEED_BYTES:                            # hashes of 2, 4, ... bytes from those of half as many
        h = (h[:-step] ^ (h[:-step] >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + h[step:]
        step *= 2
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    low = (h & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(h), dtype=np.uint64)
    wide, step = length - SEED_BYTES + 1, 1
    while 2 * step <= wide:                             # smallest hash among 2, 4, ... neighbours
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[: n], low[wide - step: wide - step + n])
    seed = (low & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.cumsum(size) - size
    windows = np.maximum(size - length + 1, 0)          # starts of windows that stay inside their text
    text = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    seed = seed[first[text] + start]
    new = np.ones(len(text) + 1, bool)
    new[1:-1] = (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    run, at = np.diff(at), at[:-1]
    return text[at], start[at], run, h[seed[at]].view(np.int64), seed[at] - first[text[at]]


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text as UTF-8 ``body`` and a 96-bit key (``k1``, ``k2``) of both."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.cast("binary").alias("body"), F.xxhash64("doc_id", text).alias("k1"),
                       F.hash(text, "doc_id").alias("k2"))


def pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Texts in pieces of at most ``SLICE`` windows, as each piece's text, its start there and its bytes.

    Neighbouring pieces share ``length`` - 1 bytes, so every window lies in exactly one of them.
    """
    cut = [(k, at) for k, t in enumerate(texts) for at in range(0, max(len(t) - length + 1, 1), SLICE)]
    text, start = np.array(cut, np.int64).reshape(-1, 2).T
    return text, start, [texts[k][at: at + SLICE + length - 1] for k, at in cut]


def find_regions(rows: DataFrame, length: int) -> DataFrame:
    """The regions of every text, with hashes of their seed and content."""
    names = ["k1", "k2", "start", "windows", "seed", "content"]

    def run(batches):
        from xxhash import xxh64_intdigest
        for batch in batches:
            whole, offset, texts = pieces(batch.column(2).to_pylist(), length)
            for a, b in by_size(texts, SLICE):
                part = texts[a:b]
                text, start, windows, seed, place = regions(part, length)
                content = [xxh64_intdigest(part[t][s:e]) for t, s, e in
                           zip(text.tolist(), start.tolist(), (start + windows + length - 1).tolist())]
                row, start = pa.array(whole[text + a]), start + offset[text + a]
                yield pa.record_batch([batch.column(0).take(row), batch.column(1).take(row),
                                       pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                                       pa.array(seed), pa.array(np.array(content, np.uint64).view(np.int64))],
                                      names=names)

    return rows.select("k1", "k2", "body").mapInArrow(
        run, "k1 long, k2 int, start int, windows int, seed long, content long")


def repeated_windows(groups: list[list[bytes]], length: int) -> list[np.ndarray]:
    """For every text of every group: which of its ``length``-byte windows occur twice or more in the group."""
    texts = [t for group in groups for t in group]
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    size = np.array([len(t) + 1 for t in texts])
    first = np.cumsum(size) - size
    last = np.cumsum([len(g) for g in groups]) - 1
    head = last - np.array([len(g) for g in groups]) + 1
    symbols = joined.astype(np.int64) + 2
    symbols[first + size - 1] = 1                             # a text's end sorts below all bytes,
    symbols[(first + size - 1)[last]] = 0                     # and a group's end below all else
    order = suffix_orders(symbols, first[head], np.add.reduceat(size, head))
    windows = np.maximum(size - length, 0)
    starts = ranges(first, windows)
    found = np.zeros(len(joined), bool)
    found[starts] = True
    order = order[found[order]]
    word = np.append(joined, np.zeros(8, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):                                    # eight bytes from each place on
        word = (word[:-step] << np.uint64(8 * step)) | word[step:]
    a, b = order[:-1], order[1:]                              # equal windows are neighbours in suffix order
    for k in (*range(0, length - 8, 8), length - 8):
        same = word[a + k] == word[b + k]
        a, b = a[same], b[same]
    found[:] = False
    found[a] = found[b] = True
    return np.split(found[starts], np.cumsum(windows)[:-1])


def window_runs(flags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, last) of every run of marked windows."""
    size = np.array([len(f) + 1 for f in flags] or [0])
    marked = np.zeros(size.sum() + 1, bool)
    first = np.cumsum(size) - size + 1                        # an unmarked place before each text
    for at, f in zip(first.tolist(), flags):
        marked[at: at + len(f)] = f
    edge = np.flatnonzero(marked[1:] != marked[:-1]) + 1
    begin, end = edge[0::2], edge[1::2]
    text = np.searchsorted(first, begin, "right") - 1
    return text, begin - first[text], end - first[text] - 1


def order_contents(contents: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows in each seed's contents, found by suffix order."""
    names = ["seed", "content", "first", "last"]

    def found(rows: list[tuple]) -> pa.RecordBatch:
        groups: dict[int, list[bytes]] = {}
        for seed, _, text in rows:                            # sorted by seed, so rows keep their order
            groups.setdefault(seed, []).append(text)
        text, first, last = window_runs(repeated_windows(list(groups.values()), length))
        seeds, names_of = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        return pa.record_batch([pa.array(seeds[text]), pa.array(names_of[text]), pa.array(first.astype(np.int32)),
                                pa.array(last.astype(np.int32))], names=names)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORTED_AT_ONCE and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield found(held)

    return contents.select("seed", "content", "bytes").repartition("seed").sortWithinPartitions("seed") \
        .mapInArrow(run, "seed long, content long, first int, last int")


def string_hashes(text: bytes, length: int):
    """Places and hashes of all strings of a text, ``STRINGS_AT_ONCE`` at a time."""
    from xxhash import xxh64_intdigest
    n = len(text) - length + 1
    for first in range(0, n, STRINGS_AT_ONCE):
        places = range(first, min(first + STRINGS_AT_ONCE, n))
        hashes = np.fromiter((xxh64_intdigest(text[k: k + length]) for k in places), np.uint64, len(places))
        yield np.arange(places.start, places.stop, dtype=np.int32), hashes.view(np.int64)


def count_strings(contents: DataFrame, length: int) -> DataFrame:
    """The same for seeds with very many contents: their strings are counted across tasks."""
    def run(batches):
        for batch in batches:
            for seed, content, text in zip(*batch.columns):
                for first, strings in string_hashes(text.as_py(), length):
                    yield pa.record_batch([pa.array(np.full(len(first), seed.as_py())),
                                           pa.array(np.full(len(first), content.as_py())),
                                           pa.array(first), pa.array(strings)], names=["seed", "content", "first", "string"])

    strings = staged(contents.select("seed", "content", "bytes")
                     .mapInArrow(run, "seed long, content long, first int, string long"), "crowded-strings")
    twice = staged(strings.groupBy("seed", "string").count().where("count > 1").drop("count"), "repeated-strings")
    return strings.join(twice, ["seed", "string"]).select("seed", "content", "first", F.col("first").alias("last"))


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``k1``, ``k2`` and ``spans``, an array of (start, end) in bytes, of every text with repeated strings."""
    found = staged(find_regions(rows, length), "seed-regions")
    seeds = staged(found.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("content"),
                                             F.max("content").alias("other")).where("n > 1"), "shared-seeds")
    # Grouping by one value made of both columns shuffles anew, so that Spark can split the join of a hot seed.
    contents = found.join(seeds.where("content <> other").select("seed"), "seed") \
        .groupBy(F.struct("seed", "content").alias("g")) \
        .agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("k1", "k2", "start", "windows")])
    contents = staged(contents.select("g.*", "copies", "k1", "k2", "start", "windows"), "seed-contents")
    crowded = staged(contents.groupBy("seed").count().where(F.col("count") > CROWDED)
                     .select("seed", F.lit(True).alias("crowded")), "crowded-seeds")
    wanted = contents.join(crowded, "seed", "left").groupBy("k1", "k2").agg(F.collect_list(F.struct(
        "seed", "content", "start", "windows", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))
    texts = rows.join(wanted, ["k1", "k2"]).select("body", F.explode("wanted").alias("w")).select(
        "w.seed", "w.content", "w.crowded",
        F.expr(f"substring(body, w.start + 1, w.windows + {length - 1})").alias("bytes"))
    texts = staged(texts.dropDuplicates(["seed", "content"]), "content-texts")
    whole = seeds.where("content = other").select("seed", "content") \
        .unionByName(contents.where("copies > 1").select("seed", "content")) \
        .select("seed", "content", F.lit(0).alias("first"), F.lit(None).cast("int").alias("last"))
    runs = staged(whole.unionByName(order_contents(texts.where("not crowded"), length))
                  .unionByName(count_strings(texts.where("crowded"), length)), "repeated-windows")
    return found.join(runs, ["seed", "content"]).groupBy("k1", "k2").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.coalesce("last", F.col("windows") - 1) + length).alias("end"))).alias("spans"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that starts anywhere else too.

    One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes, which may
    cut a character) and ``removed``, an array of maximal (start, end) runs in bytes.  Strings never cross
    documents and are judged on the texts as given.  Null texts count as empty; repeated rows are copies of
    each other; other columns are ignored; an empty table gives an empty result.
    """
    if not 2 * SEED_BYTES <= length <= (1 << 24) - 2 * SLICE:
        raise ValueError(f"strings need {2 * SEED_BYTES} to {(1 << 24) - 2 * SLICE} bytes")
    rows = keyed(docs)
    spans = staged(repeated_spans(rows, length), "repeated-spans")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            kept, removed = [], []
            for body, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                runs = merged([(s["start"], s["end"]) for s in found or ()])
                edges = [0, *(x for r in runs for x in r), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in runs])
            yield pa.record_batch([batch.column(0), pa.array(map(len, batch.column(1).to_pylist()), pa.int64()),
                                   pa.array(kept, pa.binary()), pa.array(removed, span)],
                                  names=["doc_id", "n_bytes", "kept", "removed"])

    return rows.join(spans, ["k1", "k2"], "left").select("doc_id", "body", "spans").mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, kept binary, removed array<struct<start: int, end: int>>")


pickle_by_value(__name__)
