"""Ranked search by words over an index of documents grouped by length.

A document's length enters its scores only through a whole number, its normaliser.  Documents with the same
normaliser form a stratum of the index, and within a stratum the postings of a term are grouped by how often it
occurs, so what a term adds to a score is computed once per stratum and count, not per document.  The largest
count of each term also bounds the score that a query can reach in a stratum: strata are visited from the highest
bound on, and left out once a query has enough better documents.

The index holds the terms that the queries ask for.  Queries come in blocks whose terms fit a worker's memory,
and each block is held against all documents.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.portable import pickle_by_value
from retentio.llm.common import staged, word_bytes

TOP = 10
LENGTH_SHARE = 75             # percent of the normaliser that grows with a document's length
SATURATION = 8                # thousandths of a term count that one point of the normaliser is worth
BLOCK_CHARS = 50_000_000      # characters of queries that are answered together
STRATUM_ROWS = 512            # larger strata are cut into parts of about this size
SCORED_ROWS = 4096            # documents of small strata that are scored together
CELLS = 1 << 21               # scores a worker holds at once
SLICE = 1 << 20               # bytes of a text split into words at once


def words_of(text: bytes, table: bytes):
    """The words of ``text``, a slice at a time."""
    at = 0
    while at < len(text):
        end = min(len(text), at + SLICE)
        if end < len(text):                                   # go on to the end of the word
            end = next((k for k in range(end, len(text)) if table[text[k]] == 0x20), len(text))
        yield text[at:end].translate(table).split()
        at = end


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_terms`` and, for those of ``terms`` that a row has, their places in the list and their counts."""
    place = docs.sparkSession.sparkContext.broadcast({t: k for k, t in enumerate(terms)})      # of one query block
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_terms", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))])
    table = word_bytes()

    def run(batches):
        known = place.value
        for batch in batches:
            length, terms, counts = [], [], []
            for text in batch.column(1):
                held, n = Counter(), 0
                for words in words_of(text.as_py() or b"", table):
                    n += len(words)
                    held.update(map(known.get, words))
                held.pop(None, None)
                length.append(n)
                terms.append(list(held))
                counts.append(list(held.values()))
            yield pa.record_batch([batch.column(0), pa.array(length, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int32()))], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, schema)


def build_index(counted: DataFrame, n_docs: int, n_terms: int, length_share: int = LENGTH_SHARE) -> DataFrame:
    """One row per stratum, or per part of a large one, from a stored table of ``term_counts``.

    ``normaliser``, ``ids``, and parallel arrays of postings, ordered by ``term`` and
    descending ``count``, with ``place`` pointing into ``ids``.
    """
    normaliser = F.expr(f"{100 - length_share} + ({length_share} * n_terms * {n_docs}L) div {max(1, n_terms)}L")
    held = counted.where(F.size("terms") > 0).withColumn("normaliser", normaliser)
    parts = held.groupBy("normaliser").agg(F.ceil(F.count(F.lit(1)) / STRATUM_ROWS).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.coalesce("parts", F.lit(1)))
    held = held.join(parts, "normaliser", "left").withColumn("part", part)         # one row per length at most
    id_type = counted.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("normaliser", T.LongType()), T.StructField("ids", T.ArrayType(id_type)),
                           T.StructField("term", T.ArrayType(T.IntegerType())),
                           T.StructField("count", T.ArrayType(T.IntegerType())),
                           T.StructField("place", T.ArrayType(T.IntegerType()))])

    def stratum(table: pa.Table) -> pa.Table:
        held = table.column("terms").combine_chunks()
        term = held.flatten().to_numpy(zero_copy_only=False)
        count = table.column("counts").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        place = np.repeat(np.arange(len(table)), np.diff(held.offsets.to_numpy()))
        order = np.lexsort((place, -count, term))
        return pa.table([pa.array(table.column("normaliser").to_pylist()[:1], pa.int64()),
                         pa.array([table.column("doc_id").to_pylist()], pa.list_(table.schema.field("doc_id").type)),
                         pa.array([term[order]], pa.list_(pa.int32())), pa.array([count[order]], pa.list_(pa.int32())),
                         pa.array([place[order]], pa.list_(pa.int32()))], names=schema.names)

    return held.groupBy("normaliser", "part").applyInArrow(stratum, schema)


class Queries:
    """A block of queries as arrays: what each term adds to each query's score per unit of impact."""

    def __init__(self, terms: list[list[int]], weight: np.ndarray):
        query = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        pair, times = np.unique(np.stack([np.array(list(chain.from_iterable(terms)), np.int64), query], 1), axis=0,
                                return_counts=True)
        self.n = len(terms)
        self.query, self.gain = pair[:, 1], weight[pair[:, 0]] * times
        self.first = np.searchsorted(pair[:, 0], np.arange(len(weight) + 1))           # of each term

    def bounds(self, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """The highest score each query can reach where ``term`` has at most ``impact``."""
        times = self.first[term + 1] - self.first[term]
        at = np.repeat(self.first[term] - np.cumsum(times) + times, times) + np.arange(times.sum())
        out = np.zeros(self.n, np.int64)
        np.add.at(out, self.query[at], self.gain[at] * np.repeat(impact, times))
        return out


def best_of(queries: Queries, asked: np.ndarray, first: np.ndarray, term: np.ndarray, place: np.ndarray,
            impact: np.ndarray, n_docs: int, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, place, score) of the ``top`` of ``n_docs`` documents for each query in ``asked``, ties to the lower place.

    Postings are ordered by term; ``first`` holds where each distinct term's begin, and their end.
    """
    row = np.full(queries.n, -1)
    row[asked] = np.arange(len(asked))
    score = np.zeros((len(asked), n_docs), np.int64)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        held = slice(queries.first[term[a]], queries.first[term[a] + 1])
        rows = row[queries.query[held]]
        some = rows >= 0
        if some.any():
            score[rows[some][:, None], place[None, a:b]] += queries.gain[held][some][:, None] * impact[None, a:b]
    if n_docs > top:                                               # only what reaches the ``top``-th score is ordered
        enough = np.partition(score, n_docs - top, axis=1)[:, n_docs - top]
        query, at = np.nonzero((score >= enough[:, None]) & (score > 0))
    else:
        query, at = np.nonzero(score > 0)
    value = score[query, at]
    order = np.lexsort((at, -value, query))
    query, at, value = query[order], at[order], value[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < top
    return asked[query[kept]], at[kept], value[kept]


def visit(index: DataFrame, rows: list[int], terms: list[list[int]], weight: np.ndarray, top: int) -> DataFrame:
    """Candidates (``row``, ``doc_id``, ``score``) for the ``top`` documents of each query, told apart by ``rows``."""
    shared = index.sparkSession.sparkContext.broadcast((np.array(rows, np.int64), terms, weight))                      # of one query block
    schema = T.StructType([T.StructField("row", T.LongType()),
                           T.StructField("doc_id", index.schema["ids"].dataType.elementType),
                           T.StructField("score", T.LongType())])

    def run(batches):
        row, *block = shared.value
        queries = Queries(*block)
        best = np.zeros((queries.n, top), np.int64)                      # the best scores of each query so far, ascending
        for batch in batches:
            strata = []
            for k, m in enumerate(batch.column(0).to_pylist()):
                term, count, place = (batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in (2, 3, 4))
                group = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (count[1:] != count[:-1])])
                times = count[group].astype(np.int64)
                once = 1_000_000_000 * times // (1000 * times + SATURATION * m)
                impact = np.repeat(once, np.diff(np.r_[group, len(term)]))
                head = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
                strata.append((queries.bounds(term[head], impact[head]), batch.column(1)[k].values, term, place, impact))
            strata.sort(key=lambda s: -int(s[0].max(initial=0)))
            sizes = np.cumsum([len(s[1]) for s in strata])
            while strata:                                                # small strata are scored together
                n = max(1, int(np.searchsorted(sizes, SCORED_ROWS, "right")))
                now, strata, sizes = strata[:n], strata[n:], sizes[n:] - sizes[n - 1]
                bound = np.max([s[0] for s in now], axis=0)
                asked = np.flatnonzero((bound > 0) & (bound >= best[:, 0]))
                ids = pa.concat_arrays([s[1] for s in now])
                by_id = pc.sort_indices(ids, null_placement="at_end").to_numpy()
                place_of = np.argsort(by_id)
                offset = np.cumsum([0] + [len(s[1]) for s in now])
                term = np.concatenate([s[2] for s in now])
                order = np.argsort(term, kind="stable")
                term, impact = term[order], np.concatenate([s[4] for s in now])[order]
                place = place_of[np.concatenate([s[3] + k for s, k in zip(now, offset)])[order]]
                first = np.flatnonzero(np.r_[True, term[1:] != term[:-1], True])
                step = max(1, CELLS // len(ids))
                for low in range(0, len(asked), step):
                    query, at, score = best_of(queries, asked[low: low + step], first, term, place, impact, len(ids), top)
                    column = np.arange(len(query)) - np.searchsorted(query, query)
                    fresh = np.concatenate([best, np.zeros_like(best)], axis=1)
                    fresh[query, top + column] = score
                    best = np.sort(fresh, axis=1)[:, top:]
                    good = score >= best[query, 0]
                    yield pa.record_batch([pa.array(row[query[good]]), ids.take(pa.array(by_id[at[good]])),
                                           pa.array(score[good])], names=schema.names)

    return index.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, length_share: int = LENGTH_SHARE,
           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` documents for the ``text`` of each row of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Equal scores are ranked by ascending ``doc_id``, a null one last; documents without a word of the item are
    left out.  Each repeated row of ``docs`` is a document of its own, and each row of ``items`` a query of its own.
    Null and empty texts have no words: such documents are never found, such items find nothing.  Other columns
    are ignored; an empty table on either side gives an empty result.
    """
    asked = staged(items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
                   .withColumn("row", F.monotonically_increasing_id()), "search-items")
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-size // block_chars) or 1
    table, found = word_bytes(), None
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("row"), F.lit(n_blocks)) == block).select("row", "text").collect()
        words = [list(chain.from_iterable(words_of(r["text"].encode(), table))) for r in rows]
        terms = sorted(set(chain.from_iterable(words)))
        counted = staged(term_counts(docs, terms), "term-counts")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weight = np.zeros(len(terms), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():   # of a block
            weight[term] = floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
        place = {t: k for k, t in enumerate(terms)}
        index = build_index(counted, n_docs, n_terms, length_share)
        best = staged(visit(index, [r["row"] for r in rows], [[place[w] for w in ws] for ws in words], weight, top),
                      "search-candidates")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .join(asked.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")


pickle_by_value(__name__)
