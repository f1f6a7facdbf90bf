"""Remove lines that a document shares with an earlier one, by aligning the two.

Documents that overlap are found through the hashes of their longer lines: each line that several
documents hold leads from every later holder to the first one, so a line in a million documents makes
a million candidate pairs and never their square.  Each pair is aligned with patience diff: lines that
occur once in both documents anchor the alignment, equal neighbours extend it to common blocks, and the
parts between blocks are aligned in the same way.  Longer lines that are still left, because they are
repeated or in another order, are paired one by one.  All those blocks are deleted from the later
document; the first copy of every line always stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.portable import pickle_by_value
from retentio.llm.common import staged

MIN_CHARS = 40                 # shorter lines are no evidence of overlap, but can belong to a common block


def anchors(a: list, b: list) -> list[tuple[int, int]]:
    """Lines that occur once in each of ``a`` and ``b``, as the longest run of pairs in the order of both."""
    once_a, once_b = ({x for x, n in Counter(side).items() if n == 1} for side in (a, b))
    where = {x: i for i, x in enumerate(a) if x in once_a & once_b}
    pairs = [(where[x], j) for j, x in enumerate(b) if x in where]
    tops, piles, before = [], [], []
    for k, (i, _) in enumerate(pairs):
        pile = bisect_left(tops, i)
        before.append(piles[pile - 1] if pile else None)
        if pile == len(tops):
            tops.append(i)
            piles.append(k)
        else:
            tops[pile], piles[pile] = i, k
    run, k = [], piles[-1] if piles else None
    while k is not None:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def common_lines(earlier: list, later: list, evidence: set) -> list[int]:
    """Places in ``later`` that lie in common blocks with at least one line of ``evidence``.

    The parts between two blocks are aligned again by the lines that occur once there.  Lines of
    ``evidence`` that no alignment reaches, since they are repeated or in another order, are paired by
    count, so that every one that ``earlier`` has is found.
    """
    found = bytearray(len(later))

    def block(i: int, j: int, low_i: int, low_j: int, high_i: int, high_j: int) -> tuple[int, int, int, int]:
        first_i, first_j = i, j
        while first_i > low_i and first_j > low_j and earlier[first_i - 1] == later[first_j - 1]:
            first_i, first_j = first_i - 1, first_j - 1
        while i < high_i and j < high_j and earlier[i] == later[j]:
            i, j = i + 1, j + 1
        return first_i, first_j, i, j

    parts = [(0, 0, len(earlier), len(later))]
    while parts:
        low_i, low_j, high_i, high_j = parts.pop()
        if low_i == high_i or evidence.isdisjoint(later[low_j:high_j]):
            continue
        next_i, next_j = low_i, low_j
        for i, j in anchors(earlier[low_i:high_i], later[low_j:high_j]):
            i, j = i + low_i, j + low_j
            if i < next_i or j < next_j:
                continue                                    # inside the block before
            first_i, first_j, i, j = block(i, j, next_i, next_j, high_i, high_j)
            parts.append((next_i, next_j, first_i, first_j))
            if not evidence.isdisjoint(later[first_j:j]):
                found[first_j:j] = b"\1" * (j - first_j)
            next_i, next_j = i, j
        if next_j > low_j:
            parts.append((next_i, next_j, high_i, high_j))

    left = {x for x, done in zip(later, found) if not done} & evidence
    where, seen = {x: [] for x in left}, Counter()
    for i, x in enumerate(earlier if left else ()):
        if x in left:
            where[x].append(i)
    for j, x in enumerate(later if left else ()):
        if x in left and where[x]:
            if not found[j]:
                low, high = found.rfind(1, 0, j) + 1, found.find(1, j)     # between the places found so far
                _, first, _, end = block(where[x][min(seen[x], len(where[x]) - 1)], j, 0, low, len(earlier),
                                         len(later) if high < 0 else high)
                found[first:end] = b"\1" * (end - first)
            seen[x] += 1
    return [j for j, done in enumerate(found) if done]


def overlaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """For each document with lines to delete: ``doc_id``, ``text_key`` and ``repeated``, a byte
    per line up to the last of them, 1 for those to delete."""
    text = F.col("text").cast("string")
    split = F.transform(F.split(text, "\n"), lambda x: F.trim(x))
    lines = staged(docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64(text).alias("text_key"), F.transform(split, lambda x: F.xxhash64(x)).alias("lines"),
        F.array_distinct(F.transform(F.filter(split, lambda x: F.length(x) >= min_chars), lambda x: F.xxhash64(x)))
        .alias("long_lines")).dropDuplicates(["doc_id", "text_key"]), "document-lines")
    single = lines.select("doc_id", "text_key", F.explode("long_lines").alias("line"))
    first = staged(single.groupBy("line").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), "first-holders")
    pairs = staged(single.join(first, "line").where(F.col("doc_id") > F.col("first_id"))
                   .groupBy("doc_id", "text_key", "first_id").agg(F.collect_set("line").alias("evidence")),
                   "overlapping-documents")
    earlier = lines.select(F.col("doc_id").alias("first_id"), F.col("lines").alias("earlier"))
    both = staged(pairs.join(earlier, "first_id"), "earlier-lines") \
        .join(lines.select("doc_id", "text_key", "lines"), ["doc_id", "text_key"])

    def align(batches):
        for batch in batches:
            rows = [common_lines(a, b, set(e)) for a, b, e in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.record_batch([*batch.columns[:2], pa.array(rows, pa.list_(pa.int32()))],
                                  names=["doc_id", "text_key", "repeated"])

    def marked(batches):
        for batch in batches:
            marks = []
            for places in batch.column(2).to_pylist():
                mark = bytearray(max(map(max, places)) + 1)
                for place in chain.from_iterable(places):
                    mark[place] = 1
                marks.append(bytes(mark))
            yield pa.record_batch([*batch.columns[:2], pa.array(marks, pa.binary())], names=["doc_id", "text_key", "repeated"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return both.select("doc_id", "text_key", "earlier", "lines", "evidence") \
        .mapInArrow(align, f"doc_id {id_type}, text_key long, repeated array<int>").where(F.size("repeated") > 0) \
        .groupBy("doc_id", "text_key").agg(F.collect_list("repeated").alias("repeated")) \
        .mapInArrow(marked, f"doc_id {id_type}, text_key long, repeated binary")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every block of lines deleted that an earlier document (smaller ``doc_id``) has too.

    Documents of which no word is left go; all others stay, with the same columns.  Rows that repeat an
    id and its text count as one document and are treated alike.  Rows with a null id or text are
    returned as they are; an empty table gives an empty result.
    """
    found = staged(overlaps(docs, min_chars).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                                                    F.col("repeated").alias("_repeated")), "repeated-lines")
    found = found.hint("merge")                   # it grows with the corpus, so it is never broadcast
    text, marks = docs["text"].cast("string"), found["_repeated"]
    left = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: F.substring(marks, i + 1, F.lit(1)) != F.lit(b"\1")), "\n")
    return docs.join(found, (docs["doc_id"] == found["_id"]) & (F.xxhash64(text) == found["_key"]), "left") \
        .select(F.when(marks.isNotNull(), left).alias("left"), F.struct(*[docs[c] for c in docs.columns]).alias("row")) \
        .where(F.col("left").isNull() | F.col("left").rlike(r"\S")) \
        .select(*[F.coalesce("left", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


pickle_by_value(__name__)
