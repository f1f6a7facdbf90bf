"""Resampling, lexical search and near-duplicates by MinHash against plain versions over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations
from math import floor, log
from zlib import crc32

import numpy as np
import pytest

from retentio.llm import lexical_search, minhash_dedup, resampling
from tests.llm.conftest import ODD

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def words(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


def made_up(n: int, seed: int = 3) -> list[tuple[int, str]]:
    """Texts over a small vocabulary, some of them copies with a few words changed."""
    rng = random.Random(seed)
    vocabulary = [f"Wort{k}" if k % 5 else f"é{k}x" for k in range(400)]
    texts: list[str] = []
    for k in range(n):
        if texts and rng.random() < 0.6:
            held = rng.choice(texts).split(" ")
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                held[rng.randrange(len(held))] = rng.choice(vocabulary)
            texts.append(" ".join(held))
        else:
            texts.append(" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 9, 30, 60, 200]))))
    return [(100 + k, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_draws_the_highest_scores(spark, make_docs, monkeypatch, longest):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    rows = made_up(300) + [r for r in ODD if r[0] is not None]
    target = [(1, "Wort1 wort2 Wort3 wort4"), (2, None), (3, "é5x é10x Wort1 Wort2")]
    size = 1000

    def features(text):
        held = words(text)
        return [crc32(" ".join(held[k: k + n]).encode()) % size for n in range(1, longest + 1)
                for k in range(len(held) - n + 1)]

    s, t = Counter(x for _, text in rows for x in features(text)), Counter(x for _, text in target for x in features(text))
    gain = [floor(1000 * log((t[k] + 1) * (s.total() + size) / ((s[k] + 1) * (t.total() + size)))) for k in range(size)]
    expected = []
    for i, text in rows:
        found = features(text)
        weight = sum(gain[x] for x in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        expected.append([i, len(found), weight, score, None, len(words(text))])
    able = sorted((r for r in expected if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: 30 * len(able) // 100], 1):
        row[4] = rank
    got = resampling.resample(make_docs(rows, extra=True), make_docs(target), longest, size, share=30).collect()
    assert sorted(map(tuple, got), key=str) == sorted((tuple(r[:5]) for r in expected), key=str)


def test_resampling_of_odd_and_empty_tables(make_docs, odd_docs):
    got = resampling.resample(odd_docs, odd_docs, share=50, min_words=1).collect()
    assert len(got) == len(ODD) and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert resampling.resample(make_docs([]), odd_docs).count() == 0
    assert resampling.resample(odd_docs, make_docs([])).count() == len(ODD)


def test_words_cut_in_slices(monkeypatch):
    text = "eins ZWEI drei,vier  fünf " * 50
    whole = resampling.run_buckets(text.encode(), resampling.word_bytes(), 3, 997)
    monkeypatch.setattr(resampling, "SLICE", 7)
    cut = resampling.run_buckets(text.encode(), resampling.word_bytes(), 3, 997)
    assert whole[0] == cut[0] == 250
    assert np.array_equal(np.sort(whole[1]), np.sort(cut[1]))


def ranked(rows, items, top=10):
    """Every document scored for every item, from the definition."""
    held = [(i, Counter(words(t))) for i, t in rows]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        found = []
        for i, c in held:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in words(text) if w in c)
            if score > 0:
                found.append((-score, i is None, i or 0))
        out += [(item, k, None if no_id else i, -s) for k, (s, no_id, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("rows_in_part,block", [(4096, 50_000_000), (5, 60)])
def test_search_finds_the_highest_scores(make_docs, monkeypatch, rows_in_part, block):
    monkeypatch.setattr(lexical_search, "STRATUM_ROWS", rows_in_part)      # strata in parts and queries in blocks, too
    rows = made_up(250) + ODD
    items = [(1, "wort1 WORT2 wort3 wort3 unheard"), (2, None), (3, ""), (4, rows[7][1]), (5, rows[40][1]), (6, "same row"),
             (7, "ünïcode ÜNÏCODE one text")]
    got = lexical_search.search(make_docs(rows, extra=True), make_docs(items).withColumnRenamed("doc_id", "item_id"),
                                block_chars=block).collect()
    assert sorted(map(tuple, got), key=str) == ranked(rows, items)


def test_search_of_empty_tables(make_docs, odd_docs):
    none = make_docs([])
    assert lexical_search.search(none, odd_docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert lexical_search.search(odd_docs, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def grouped(rows, similar=80):
    """(size of the shingle set, smallest id reachable) by comparing all pairs of texts."""
    sets = []
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets.append((i, frozenset(tuple(w[k: k + 4]) for k in range(max(1, len(w) - 3))) if w else frozenset()))
    group = list(range(len(sets)))
    for (a, (_, x)), (b, (_, y)) in combinations(enumerate(sets), 2):
        if x and group[a] != group[b] and 100 * len(x & y) >= similar * len(x | y):
            group = [group[a] if g == group[b] else g for g in group]
    first = {g: min((sets[k][0] for k in range(len(sets)) if group[k] == g and sets[k][0] is not None), default=None)
             for g in set(group)}
    return [(i, len(s), first[g] if s else i) for (i, s), g in zip(sets, group)]


@pytest.mark.parametrize("block", [1024, 8])
def test_similar_documents_are_linked_whole(make_docs, monkeypatch, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK", block)                     # crowded bands in blocks, too
    monkeypatch.setattr(minhash_dedup, "TRIES", (1, 4, block))
    rows = made_up(400) + ODD
    got = minhash_dedup.similar_documents(make_docs(rows, extra=True)).collect()
    assert sorted([tuple(r)[:3] for r in got], key=str) == sorted(grouped(rows), key=str)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_edited_copies_below_the_limit_are_not_compared_in_full_one_by_one(make_docs, monkeypatch):
    rng, compared, confirmed = np.random.default_rng(9), [], minhash_dedup.confirmed
    page, rows = [f"w{k}" for k in range(200)], []
    for i in range(80):                      # made up: two copies differ in 12 words, so they share some 62 of 100 shingles
        words = page.copy()
        for k in rng.choice(200, 6, replace=False):
            words[k] = f"own{i}x{k}"
        rows.append((i, " ".join(words)))

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(minhash_dedup, "confirmed", counted)
    got = minhash_dedup.similar_documents(make_docs(rows)).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(grouped(rows))
    assert sum(compared) < 2 * len(rows)


def test_similar_documents_of_an_empty_table(make_docs):
    assert minhash_dedup.similar_documents(make_docs([])).count() == 0


def test_registers_estimate_the_similarity_of_large_and_small_sets():
    rng, order = np.random.default_rng(5), minhash_dedup.fallbacks()
    for size in (20, 5_000):
        agree = []
        for _ in range(60):
            union = rng.integers(0, 2 ** 64, size, np.uint64)
            a, b = (np.sort(x) for x in (union[: size * 9 // 10], union[size // 10:]))
            first, second = minhash_dedup.registers([a, b], order)
            agree.append((first == second).mean())
        assert abs(np.mean(agree) - 0.8) < 0.03
    assert minhash_dedup.accidents()[20] < 0.001
