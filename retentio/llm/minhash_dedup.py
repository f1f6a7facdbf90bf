"""Near-duplicates by HyperMinHash: documents whose sets of word shingles are much the same.

The shingles of a document are dealt into buckets by their hash, and of the smallest hash in each bucket only its
number of leading zeros and a few bits after them are kept: 16 bits a bucket.  Four such registers make a band.
Different texts that share a band are compared by their registers, corrected for registers that agree by accident,
and a link counts only after the two full shingle sets were compared.

Copies are settled first, so a band holds different texts only.  Those in a band are linked step by step, never as
all their pairs: each text first tries its most similar partner.  Links join texts to groups, and in later rounds
only texts outside a band's largest group try further partners, in other groups and more of them each time, until all
that could be similar have been compared.  Crowded bands are cut into blocks for this, so that no task holds a whole one.
How many shingles two texts have in each bucket, without those that no other text has, bounds what they can share: edited
copies of one text that lie just below the limit are told apart by that, and their full sets need no comparison.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.portable import pickle_by_value
from retentio.llm.common import by_size, staged
from retentio.llm.near_dedup import components

SHINGLE = 4
SIMILAR = 80                  # percent of the union that two sets share at least
REGISTERS = 128               # a power of two
BUCKET_BITS = 64 - (REGISTERS.bit_length() - 1)      # bits of a hash after its bucket's number
BAND = 4                      # registers of 16 bits each: a band is one 64-bit number
MANTISSA = 10                 # bits kept after the leading zeros
BLOCK = 1024                  # members of a crowded band that a task compares with as many others
TRIES = (1, 32, BLOCK)        # partners that a text tries within a block, round by round
CELLS = 1 << 22               # registers compared at once
CACHE_WORDS = 300_000         # words whose hashes a worker holds
SLICE = 1 << 20               # bytes of text split into words at once
SPREAD = 4096                 # parts into which the pairs of one text can be split


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is held."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest
        self[word] = xxh64_intdigest(word)
        return self[word]


def run_hashes(word: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words, from the words' hashes."""
    out = np.full(len(word) - length + 1, length, np.uint64)
    for k in range(length):
        out ^= word[k: len(word) - length + 1 + k]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def shingle_sets(texts: list[list[bytes]], shingle: int, known: WordHashes) -> list[np.ndarray]:
    """For each text, given as its words, the sorted distinct hashes of all runs of ``shingle`` words.

    Fewer words make one run.
    """
    if len(known) > CACHE_WORDS:
        known.clear()
    word = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.uint64, sum(map(len, texts)))
    runs = run_hashes(word, shingle) if len(word) >= shingle else word[:0]
    out, at = [], 0
    for n in map(len, texts):
        found = np.sort(runs[at: at + n - shingle + 1]) if n >= shingle else \
            run_hashes(word[at: at + n], n) if n else word[:0]
        fresh = np.ones(len(found), bool)
        np.not_equal(found[1:], found[:-1], out=fresh[1:])
        out.append(found[fresh])
        at += n
    return out


def fallbacks(m: int = REGISTERS) -> np.ndarray:
    """For each bucket the order in which the others are asked when it is empty: the same for all documents."""
    return np.random.default_rng(42).permuted(np.tile(np.arange(m), (m, 1)), axis=1)


def registers(sets: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted, non-empty sets, one row each.

    An empty bucket takes the register of another one.
    """
    m = len(order)
    bits = 64 - (m.bit_length() - 1)
    number = np.arange(m, dtype=np.uint64)
    start = number << np.uint64(bits)
    lowest = np.array([x[np.minimum(np.searchsorted(x, start), len(x) - 1)] for x in sets], np.uint64).reshape(-1, m)
    filled = (lowest >> np.uint64(bits)) == number
    rest = (lowest & np.uint64((1 << bits) - 1)) >> np.uint64(bits - 53)            # exact as a double
    fraction, exponent = np.frexp(rest.astype(float))
    mantissa = np.where(rest > 0, (2 * fraction - 1) * (1 << MANTISSA), 0).astype(np.int64)
    out = ((53 - exponent) << MANTISSA | mantissa).astype("<u2")
    for row in np.flatnonzero(~filled.all(axis=1)):
        empty = np.flatnonzero(~filled[row])
        out[row, empty] = out[row, order[empty, np.argmax(filled[row][order[empty]], axis=1)]]
    return out


def accidents(m: int = REGISTERS) -> np.ndarray:
    """The share of registers in which unrelated sets of 2^k shingles agree, for each k from 0 on."""
    zeros, step = np.arange(53)[:, None], np.arange((1 << MANTISSA) + 1)[None, :]
    edge = 2.0 ** -(zeros + 1) * (1 + step / (1 << MANTISSA))
    return np.array([(np.diff(np.exp(-max(1.0, 2.0 ** k / m) * edge), axis=1) ** 2).sum() for k in range(48)])


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row: ``row``, ``doc_id``, ``words`` (lower-cased, joined by spaces), ``content`` (their digest),
    ``n_shingles``, ``bands`` and ``held`` (the number of shingles in each bucket)."""
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("words", T.BinaryType()), T.StructField("content", T.BinaryType()),
                           T.StructField("n_shingles", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType())),
                           T.StructField("held", T.ArrayType(T.IntegerType()))])

    def run(batches):
        order, known = fallbacks(), WordHashes()
        edges = np.arange(1, len(order), dtype=np.uint64) << np.uint64(BUCKET_BITS)
        for batch in batches:
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            for first, end in by_size(texts, SLICE):
                words = [t.lower().split() for t in texts[first:end]]          # for bytes both touch ASCII only
                joined = [b" ".join(w) for w in words]
                sets = shingle_sets(words, shingle, known)
                some = iter(registers([x for x in sets if len(x)], order).view("<i8"))
                yield pa.record_batch([
                    *(c.slice(first, end - first) for c in batch.columns[:2]), pa.array(joined, pa.binary()),
                    pa.array([blake2b(x, digest_size=16).digest() for x in joined], pa.binary()),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([next(some) if len(x) else None for x in sets], pa.list_(pa.int64())),
                    pa.array([np.diff(np.searchsorted(x, edges), prepend=0, append=len(x)) if len(x) else None for x in sets],
                             pa.list_(pa.int32()))], names=schema.names)

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, schema)


def partners(regs: np.ndarray, size: np.ndarray, common: np.ndarray, root: np.ndarray, asks: np.ndarray, earlier: int,
             tries: int | None, similar: int, accident: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of texts that ask and of the ``tries`` most similar others (None: all) that each may be linked to.

    Registers estimate the similarity with an error that depends on how many of them are independent; only pairs whose
    estimate lies five such errors below the limit are left out, and those that cannot be similar: in each bucket, two
    sets share at most the smaller number of ``common`` shingles, which other texts have too.  Pairs that agree in one
    of the ``earlier`` first bands are left to that band.
    """
    ask, other = np.flatnonzero(asks), np.flatnonzero(~asks)
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    before = np.ascontiguousarray(regs).view("<i8")[:, :earlier]
    limit, step = similar / 100, max(1, CELLS // (len(other) * regs.shape[1] + 1))
    for k in range(0, len(ask), step):
        a = ask[k: k + step]
        small, large = np.minimum(size[a][:, None], size[other]), np.maximum(size[a][:, None], size[other])
        able = (root[a][:, None] != root[other]) & (100 * small >= similar * large)
        rows, columns = np.nonzero(able)
        if not len(rows):
            continue
        agree = (regs[a[rows]] == regs[other[columns]]).mean(1)
        n = small[rows, columns]
        by_chance = np.interp(np.log2(n), np.arange(len(accident)), accident)
        estimate = (agree - by_chance) / (1 - by_chance)
        near = estimate >= limit - 5 * np.sqrt(limit * (1 - limit) / np.minimum(n, regs.shape[1]))
        rows, columns, estimate = rows[near], columns[near], estimate[near]
        shared = np.minimum(common[a[rows]], common[other[columns]]).sum(1, dtype=np.int64)
        able = ((100 + similar) * shared >= similar * (size[a[rows]] + size[other[columns]])) \
            & (before[a[rows]] != before[other[columns]]).all(1)
        rows, columns, estimate = rows[able], columns[able], estimate[able]
        order = np.lexsort((other[columns], -estimate, rows))
        rows, columns = rows[order], columns[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < (tries or len(other))
        found_a.append(a[rows[kept]])
        found_b.append(other[columns[kept]])
    return np.concatenate(found_a), np.concatenate(found_b)


def unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of bands that hold texts of several groups, with their group, the band's largest and how many are outside it."""
    band = ["band", "value"]
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = placed.groupBy(*band, "root").agg(F.count(F.lit(1)).alias("held")).groupBy(*band).agg(
        F.max_by("root", F.struct("held", "root")).alias("main"), (F.sum("held") - F.max("held")).alias("n_asking"))
    return placed.join(groups.where("n_asking > 0"), band)


def own_shingles(texts: DataFrame, shingle: int) -> DataFrame:
    """For each ``row`` the number of its distinct shingles that no other of the texts has, by bucket, as the map ``own``."""
    def run(batches):
        known = WordHashes()
        for batch in batches:
            sets = shingle_sets([w.as_py().split() for w in batch.column(1)], shingle, known)
            yield pa.record_batch([batch.column(0), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
                                  names=["row", "hashes"])

    return texts.select("row", "words").mapInArrow(run, "row long, hashes array<long>") \
        .select("row", F.explode("hashes").alias("hash")).groupBy("hash") \
        .agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row")).where("n = 1") \
        .groupBy("row", F.shiftrightunsigned("hash", BUCKET_BITS).cast("int").alias("bucket")) \
        .agg(F.count(F.lit(1)).cast("int").alias("n")) \
        .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("own"))


def candidates(members: DataFrame, texts: DataFrame, first: bool, tries: int | None, similar: int) -> DataFrame:
    """Pairs ``a``, ``b`` to compare in this round.

    In the ``first`` one every text is a group of its own, and later ones take the ``unsettled`` members.
    """
    band = ["band", "value"]
    placed = members.withColumn("root", F.col("node")).withColumn("main", F.lit(None).cast("long")) \
        .withColumn("n_asking", F.col("n")) if first else members
    placed = placed.join(texts.select(F.col("row").alias("node"), "n_shingles", "common", "bands"), "node")
    columns = [*band, "node", "root", "n_shingles", "common", "bands"]

    def block(count: str, salt: int):
        return F.pmod(F.xxhash64("node", F.lit(salt)), F.ceil(F.col(count) / BLOCK))

    def all_blocks(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count) / BLOCK) - 1))

    # Every block of asking texts meets every block of members; in the first round only the first one.
    asking = placed.where("main is null or root <> main").withColumn("mine", block("n_asking", 1)) \
        .withColumn("theirs", F.lit(0).cast("long") if first else all_blocks("n"))
    asked = placed.withColumn("theirs", block("n", 2))
    asked = (asked.where("theirs = 0") if first else asked).withColumn("mine", all_blocks("n_asking"))
    group = [*band, "mine", "theirs"]
    both = asking.select(*columns, "mine", "theirs", F.lit(True).alias("asks")) \
        .unionByName(asked.select(*columns, "mine", "theirs", F.lit(False).alias("asks")))
    accident = accidents()

    def compare(held: pa.Table, start: np.ndarray):
        number, node, root, size = (held.column(c).to_numpy() for c in ("band", "node", "root", "n_shingles"))
        asks = held.column("asks").to_numpy()
        regs, common = (np.concatenate([c.flatten().to_numpy() for c in held.column(name).chunks]).view(kind)
                        .reshape(len(node), -1) for name, kind in (("bands", "<u2"), ("common", "<i4")))
        pairs = [np.zeros((2, 0), np.int64)]
        for a, b in zip(start[:-1], start[1:]):
            x, y = partners(regs[a:b], size[a:b], common[a:b], root[a:b], asks[a:b], 0 if first else number[a], tries,
                            similar, accident)
            pairs.append(np.stack([node[a:b][x], node[a:b][y]]))
        a, b = np.concatenate(pairs, axis=1)
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches):
        rest = None
        for batch in batches:
            held = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            if not len(held):
                continue
            keys = np.stack([held.column(c).to_numpy() for c in group])
            start = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)])
            rest = held.slice(start[-1])                                # the last group may go on
            yield compare(held, start)
        if rest is not None:
            yield compare(rest, np.array([0, len(rest)]))

    return both.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, similar: int) -> DataFrame:
    """Those of the pairs whose full shingle sets are similar.

    Many texts can have the same partner ``b``: its pairs travel as lists in up to ``SPREAD`` parts.
    """
    words = texts.select("row", "words")
    listed = pairs.groupBy("b", F.pmod(F.xxhash64("a"), F.lit(SPREAD)).alias("part")).agg(F.collect_list("a").alias("a"))
    both = listed.join(words.select(F.col("row").alias("b"), F.col("words").alias("b_words")), "b") \
        .select(F.explode("a").alias("a"), "b", "b_words") \
        .join(words.select(F.col("row").alias("a"), F.col("words").alias("a_words")), "a")

    def run(batches):
        known = WordHashes()
        for batch in batches:
            a, b = (c.to_pylist() for c in batch.columns[:2])
            words = dict(zip(a, batch.column(2))) | dict(zip(b, batch.column(3)))
            sets = dict(zip(words, shingle_sets([w.as_py().split() for w in words.values()], shingle, known)))
            linked = []
            for x, y in ((sets[i], sets[j]) for i, j in zip(a, b)):
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * shared >= similar * (len(both) - shared))
            keep = pa.array(linked, pa.bool_())
            yield pa.record_batch([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])

    return both.select("a", "b", "a_words", "b_words").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """Link documents that share ``similar`` percent or more of their distinct word shingles, and group them.

    One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (whether that is the row's own).  Texts with fewer words than a shingle count as one shingle.
    Null texts and texts without words have none and are linked with nothing.  Repeated rows are repeated in the
    result.  A null ``doc_id`` never names a component that has another.  Other columns are ignored; an empty table
    gives an empty result.
    """
    texts = staged(sketches(docs, shingle), "sketches")
    contents = staged(texts.where("n_shingles > 0").groupBy("content")
                      .agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "contents")
    banded = texts.select(F.col("row").alias("node"), "bands").join(contents.select("node"), "node") \
        .select("node", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(banded.join(shared, ["band", "value"]), "band-members")
    shared_texts = staged(texts.select("row", "words", "n_shingles", "bands", "held").join(
        members.select(F.col("node").alias("row")).distinct(), "row", "left_semi"), "texts-in-bands")
    sizes = shared_texts.select("row", "n_shingles", F.col("held").alias("common"), "bands")
    tested, roots = None, None
    for tries in TRIES:
        first = roots is None
        if not first:
            members = staged(unsettled(members.select("band", "value", "node", "n"), roots), "unsettled-members")
            if members.isEmpty():
                break
            if tries == TRIES[1]:
                some = shared_texts.join(members.select(F.col("node").alias("row")).distinct(), "row", "left_semi")
                own = staged(own_shingles(some, shingle), "own-shingles")
                sizes = sizes.join(own, "row", "left").withColumn("common", F.transform(
                    "common", lambda n, bucket: n - F.coalesce(F.try_element_at("own", bucket), F.lit(0)))).drop("own")
        pairs = candidates(members, sizes, first, tries if tries != TRIES[-1] else None, similar)
        pairs = staged(pairs if first else pairs.join(tested, ["a", "b"], "left_anti"), "candidate-pairs")
        tested = pairs if first else tested.unionByName(pairs)
        if first:
            roots = components(staged(confirmed(pairs, shared_texts, shingle, similar), "confirmed-links"))
        elif not pairs.isEmpty():
            found = staged(confirmed(pairs, shared_texts, shingle, similar), "confirmed-links")
            if not found.isEmpty():                 # groups found so far stand for all their links
                roots = components(found.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    contents = contents.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = contents.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(contents.select("content", "root").join(names, "root").drop("root"), "named-contents")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return texts.select("doc_id", "n_shingles", "content").join(named, "content", "left") \
        .select("doc_id", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


pickle_by_value(__name__)
