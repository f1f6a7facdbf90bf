"""Near-duplicates by SimHash, found by hashing the ball around every fingerprint.

Two fingerprints at most three bits apart meet half-way: each is sent out under all variants within
one flipped bit, with one of four 16-bit blocks left out in turn.  Whatever the differing bits, some
choice of block leaves at most two of them outside it, so both sides emit a common variant: 196 rows
per distinct fingerprint, at any corpus size.  A bucket of colliding variants is linked as a star of
verified links, never as all its pairs, and the links' connected components are found by repeated
star contraction in Spark, so that neither links nor components pass through the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.portable import pickle_by_value
from retentio.llm.common import staged

SHINGLE = 3
SEED = 42
MAX_BITS = 3
BLOCK = 16                                   # bits left out at a time
LOW = (1 << (64 - BLOCK)) - 1
SUMMED_AT_ONCE = 1 << 17                     # shingles whose bits are counted together


def fingerprint_texts(texts: list[bytes | None], shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of each UTF-8 text over word shingles, repeats included: a bit is set when more than
    half of the shingles' XXH64 values have it.  A text without words gets 0."""
    from xxhash import xxh64_intdigest
    hashes, counts = [], []
    out = np.zeros(len(texts), np.uint64)

    def flush(first: int) -> None:
        n = np.array(counts)
        some = np.flatnonzero(n)
        if len(some):
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            starts = (np.cumsum(n) - n)[some]
            sums = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
            out[first + some] = np.packbits(2 * sums > n[some, None], axis=1, bitorder="little").view("<u8")[:, 0]
        hashes.clear()
        counts.clear()

    first = 0
    for k, text in enumerate(texts):
        words = (text or b"").lower().split()          # for bytes both touch ASCII only
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words[:]] or [0]) - 1
        if len(words) <= shingle:
            hashes += [xxh64_intdigest(joined, SEED)] if words else []
            counts.append(bool(words))
        else:
            starts = [0, *(ends[: len(words) - shingle] + 1).tolist()]
            hashes += [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())]
            counts.append(len(starts))
        if len(hashes) >= SUMMED_AT_ONCE:
            flush(first)
            first = k + 1
    flush(first)
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a long) of every row."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("fingerprint", T.LongType())])

    def run(batches):
        for batch in batches:
            found = fingerprint_texts(batch.column(1).to_pylist(), shingle)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, schema)


def variants(prints: DataFrame) -> DataFrame:
    """Every fingerprint under each ``variant`` within one flipped bit, one block left out in turn."""
    blocks, kinds = 64 // BLOCK, 64 - BLOCK + 1
    turned = F.expr(f"shiftleft(fingerprint, {BLOCK} * b) | shiftrightunsigned(fingerprint, 64 - {BLOCK} * b)")
    turned = F.when(F.col("b") == 0, F.col("fingerprint")).otherwise(turned)
    flip = F.expr(f"if(f = {kinds - 1}, 0L, shiftleft(1L, f))")
    return prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(blocks * kinds - 1))).alias("i")) \
        .select("fingerprint", F.expr(f"cast(i div {kinds} as int)").alias("b"), F.expr(f"i % {kinds}").alias("f")) \
        .select("fingerprint", (turned.bitwiseAND(F.lit(LOW)).bitwiseXOR(flip)
                                .bitwiseOR(F.expr(f"shiftleft(cast(b as long), {64 - BLOCK})"))).alias("variant"))


def bucket_links(variant: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Verified links that connect whatever in each bucket is ``max_bits`` or fewer bits apart.

    Members of a bucket agree outside the left-out block but for one flipped bit each.  Those that
    agree in the block too are linked to one of them; blocks one bit apart are linked through one
    member each.  Differences that lie wholly in the block are looked up among the members that
    needed no flip.  Both inputs are sorted by ``variant``.
    """
    same = np.zeros(len(variant) + 1, bool)
    same[1:-1] = variant[1:] == variant[:-1]
    shared = same[1:] | same[:-1]
    bucket = np.cumsum(~same[:-1])[shared].astype(np.int64)
    variant, prints = variant[shared], prints[shared].view(np.uint64)
    turn = (variant >> (64 - BLOCK)).astype(np.uint64) * np.uint64(BLOCK)
    turned = np.where(turn == 0, prints, (prints << turn) | (prints >> ((np.uint64(64) - turn) % np.uint64(64))))
    code = (bucket << BLOCK) | (turned >> np.uint64(64 - BLOCK)).astype(np.int64)
    unflipped = (turned & np.uint64(LOW)) == (variant.view(np.uint64) & np.uint64(LOW))
    left, right = [], []

    def look_up(code: np.ndarray, members: np.ndarray, masks: list[int]) -> None:
        for mask in masks:
            other = code ^ mask
            at = np.minimum(np.searchsorted(code, other), max(len(code) - 1, 0))
            hit = (code[at] == other) & (code < other)
            left.append(members[hit])
            right.append(members[at[hit]])

    order = np.lexsort((prints, code))
    code, prints, unflipped = code[order], prints[order], unflipped[order]
    distinct, first, inverse = np.unique(code, return_index=True, return_inverse=True)
    left.append(prints[first][inverse])
    right.append(prints)
    if len(distinct):
        look_up(distinct, prints[first], [1 << k for k in range(BLOCK)])
        plain, plain_prints = code[unflipped], prints[unflipped]
        group, count = np.unique(plain >> BLOCK, return_counts=True)
        crowded = np.isin(plain >> BLOCK, group[count > 1])
        if crowded.any():
            look_up(plain[crowded], plain_prints[crowded],
                    [sum(1 << k for k in c) for n in range(2, max_bits + 1) for c in combinations(range(BLOCK), n)])
    a, b = np.concatenate(left), np.concatenate(right)
    near = (a != b) & (np.bitwise_count(a ^ b) <= max_bits)
    pairs = np.unique(np.stack([a[near], b[near]], 1), axis=0)
    return pairs[:, 0].view(np.int64), pairs[:, 1].view(np.int64)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints, enough to connect all within ``max_bits``."""
    if max_bits > MAX_BITS:
        raise ValueError(f"variants meet for at most {MAX_BITS} differing bits")

    def run(batches):
        rest = None
        for batch in batches:
            variant, prints = (c.to_numpy() for c in batch.columns)
            if rest is not None:
                variant, prints = np.concatenate([rest[0], variant]), np.concatenate([rest[1], prints])
            if not len(variant):
                continue
            whole = np.searchsorted(variant, variant[-1])        # the last bucket may go on
            rest = variant[whole:], prints[whole:]
            a, b = bucket_links(variant[:whole], prints[:whole], max_bits)
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])
        if rest is not None:
            a, b = bucket_links(*rest, max_bits)
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return variants(prints).select("variant", "fingerprint").repartition("variant").sortWithinPartitions("variant") \
        .mapInArrow(run, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``a``-``b`` links: every node but a component's smallest, as ``node``,
    with that smallest one as ``root``.

    Alternates two contractions until nothing changes: every node points its larger neighbours, then
    its smaller ones, to the smallest it knows.  The number of rounds grows with the logarithm of a
    component's size.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node <> root").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("root", "node"))
        low = staged(both.groupBy("node").agg(F.min("root").alias("low")), "lowest")
        large = both.where("root > node").join(low, "node") \
            .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct()
        large = staged(large, "large-star")
        low = staged(large.groupBy("node").agg(F.min("root").alias("low")), "lowest")
        small = large.join(low, "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("low").alias("root"))
        edges = staged(small.where("node <> root").distinct(), "small-star")
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == seen:
            return edges
        seen = state


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Link documents whose SimHash fingerprints differ in ``max_bits`` bits or fewer, and group them.

    One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links.  A text without words, or null, has fingerprint zero and
    is linked like any other.  Repeated rows are repeated in the result.  A null ``doc_id`` never names
    a component that has another.  Other columns are ignored; an empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(distinct, max_bits))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    placed = staged(placed, "placed")
    names = staged(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-names")
    named = staged(placed.join(names, "root").select("fingerprint", "component_id"), "named")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


pickle_by_value(__name__)
