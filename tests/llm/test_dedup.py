"""Exact, near, line and string de-duplication against plain versions on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from retentio.llm import exact_dedup, line_dedup, near_dedup, repeated_text, suffix_order


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(odd_docs, make_docs):
    got = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_duplicates(odd_docs).collect()}
    digest = {i: hashlib.sha256(ascii_lower(t).encode()).hexdigest() for i, t in [(1, ""), (7, "one"), (5, "same row")]}
    assert (got[1, digest[1]].keep_id, got[1, digest[1]].group_size, got[1, digest[1]].kept) == (2, 2, False)
    assert (got[7, digest[7]].keep_id, got[8, digest[7]].kept) == (8, True)
    rows = exact_dedup.exact_duplicates(odd_docs).where("doc_id = 5").collect()
    assert [r.group_size for r in rows] == [2, 2] and sum(r.kept for r in rows) == 1
    assert exact_dedup.exact_duplicates(make_docs([])).count() == 0


def test_exact_groups_match_plain_grouping(make_docs):
    rng = random.Random(1)
    start = sentence(rng, 30)
    pool = [start[:n] + tail for n in (0, 5, 63, 64, 65, 130) for tail in ("", "A", "a", "b", "bb" * 300)]
    rows = [(i, rng.choice(pool)) for i in range(200)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[ascii_lower(text)].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = exact_dedup.exact_duplicates(make_docs(rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs):
    from tests.llm.conftest import ODD
    got = Counter((r.doc_id, r.fingerprint % 2**64) for r in near_dedup.fingerprints(odd_docs).collect())
    assert got == Counter((i, plain_fingerprint(t)) for i, t in ODD)


def plain_components(values, bits=3):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(values):
        for j in range(i):
            if bin(a ^ values[j]).count("1") <= bits:
                a_root, b_root = find(i), find(j)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return [find(i) for i in range(len(values))]


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(2)
    values = []
    for _ in range(12):                                     # clusters, with differences inside one block too
        centre = rng.getrandbits(64)
        values.append(centre)
        for _ in range(12):
            block = rng.choice([None, 0, 16, 32, 48])
            places = rng.sample(range(64), 4) if block is None else [block + k for k in rng.sample(range(16), 4)]
            values.append(rng.choice(values[-3:]) ^ sum(1 << p for p in places[: rng.randint(1, 4)]))
    values = list(dict.fromkeys(values))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = near_dedup.near_links(prints).collect()
    assert all(bin((a ^ b) % 2**64).count("1") <= 3 for a, b in links)
    root = {r.node: r.root for r in near_dedup.components(near_dedup.near_links(prints)).collect()}
    groups, want = defaultdict(set), defaultdict(set)
    for v, plain in zip(signed, plain_components(values)):
        groups[root.get(v, v)].add(v)
        want[plain].add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_near_duplicates_of_odd_rows(odd_docs, make_docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(odd_docs).collect()}
    assert got[1].fingerprint == "0" * 16 and got[3].component_id == 1 and got[8].component_id == 7
    assert len(got) == 9 and near_dedup.near_duplicates(make_docs([])).count() == 0


def test_patience_alignment():
    a, b = list("abcdefg"), list("xbcdyfgz")
    assert line_dedup.common_lines(a, b, {"c"}) == [1, 2, 3]
    assert line_dedup.common_lines(a, b, {"c", "g"}) == [1, 2, 3, 5, 6]
    assert line_dedup.common_lines([], b, {"b"}) == [] and line_dedup.common_lines(a, list("gfedcba"), {"a"}) in ([6], [])


def test_alignment_leaves_no_shared_line():
    a = list("abcdefg")
    assert line_dedup.common_lines(a, list("xayaz"), {"a"}) == [1, 3]               # twice in the later document
    assert line_dedup.common_lines(list("abac"), list("xay"), {"a"}) == [1]         # twice in the earlier one
    assert line_dedup.common_lines(a, list("gxcya"), {"a", "c", "g"}) == [0, 2, 4]   # in another order
    assert line_dedup.common_lines(list("pqxmpr"), list("pzxkpy"), {"p"}) == [0, 4]  # once on each side of an anchor
    assert line_dedup.common_lines(["a"] * 20_000, ["a"] * 40_000, {"a"}) == list(range(40_000))
    rng = random.Random(7)
    for _ in range(500):
        a, b = (rng.choices("abcdefghij", k=rng.randint(0, 15)) for _ in range(2))
        evidence = set(a) & set(b) & set("abcde")
        found = line_dedup.common_lines(a, b, evidence)
        assert {j for j, x in enumerate(b) if x in evidence} <= set(found) and {b[j] for j in found} <= set(a)


def test_repeated_and_reordered_lines_leave_later_documents(make_docs):
    rng = random.Random(8)
    one, two, own = (sentence(rng, 12) for _ in range(3))
    docs = make_docs([(1, "\n".join([one, two, one])), (2, "\n".join([two, own, one, two]))])
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: "\n".join([one, two, one]), 2: own}


def test_shared_lines_leave_later_documents(make_docs, odd_docs):
    rng = random.Random(3)
    lines = [sentence(rng, 12) for _ in range(12)]
    docs = make_docs([(1, "\n".join(lines[:4])), (2, "\n".join([lines[5], *lines[1:3], "short", lines[6]])),
                      (3, "\n".join(lines[:4])), (4, lines[7]), (5, None), (6, "\n".join([lines[6], lines[8]]))])
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: "\n".join(lines[:4]), 2: "\n".join([lines[5], "short", lines[6]]), 4: lines[7], 5: None,
                   6: lines[8]}
    assert line_dedup.without_repeated_lines(odd_docs).columns == odd_docs.columns
    assert line_dedup.without_repeated_lines(odd_docs).count() == odd_docs.count()
    assert line_dedup.without_repeated_lines(make_docs([])).count() == 0


def test_suffix_orders_match_sorting():
    rng = np.random.default_rng(4)
    for _ in range(60):
        texts = [np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 50)), 0) for _ in range(5)]
        size = np.array([len(t) for t in texts])
        base = np.cumsum(size) - size
        order = suffix_order.suffix_orders(np.concatenate(texts), base, size)
        for text, b, n in zip(texts, base, size):
            assert (order[b: b + n] - b).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def plain_removal(rows, length):
    count = Counter(b[i:i + length] for _, b in rows for i in range(len(b) - length + 1))
    out = []
    for i, b in rows:
        covered = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if count[b[k:k + length]] > 1:
                covered[k:k + length] = b"\1" * length
        out.append((i, bytes(x for x, c in zip(b, covered) if not c)))
    return Counter(out)


@pytest.mark.parametrize("crowded, piece", [(1, 2 << 20), (32, 2 << 20), (32, 110)])
def test_repeated_strings(make_docs, odd_docs, monkeypatch, crowded, piece):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    monkeypatch.setattr(repeated_text, "SLICE", piece)
    rng = random.Random(5)
    passages = [sentence(rng, 40) for _ in range(4)]
    rows = [(i, sentence(rng, 10) + rng.choice(passages)[rng.randint(0, 60):] + sentence(rng, rng.randint(0, 20)))
            for i in range(30)]
    rows += [(40, "ab" * 150), (41, rows[0][1]), (42, None), (43, "é" * 120)]
    raw = [(i, (t or "").encode()) for i, t in rows]
    got = repeated_text.without_repeats(make_docs(rows), 100).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == plain_removal(raw, 100)
    assert repeated_text.without_repeats(odd_docs).count() == odd_docs.count()
    assert repeated_text.without_repeats(make_docs([])).count() == 0


def test_repeated_string_far_into_a_long_text(make_docs):
    passage = sentence(random.Random(10), 60)
    letters = np.random.default_rng(10).integers(97, 123, (1 << 24) + 5000, np.uint8).tobytes().decode()
    docs = make_docs([(1, letters + passage), (2, passage)])
    got = {r.doc_id: r for r in repeated_text.without_repeats(docs).collect()}
    assert bytes(got[2].kept) == b"" and got[1].removed == [(len(letters), len(letters) + len(passage))]


def test_strings_of_a_long_text_are_hashed_in_parts():
    text = np.random.default_rng(1).integers(0, 256, 200_000, np.uint8).tobytes()
    parts = list(repeated_text.string_hashes(text + text[:300], 200))
    assert max(len(first) for first, _ in parts) <= repeated_text.STRINGS_AT_ONCE < len(text)
    first, strings = (np.concatenate(x) for x in zip(*parts))
    assert first.tolist() == list(range(200_101))
    assert len(np.unique(strings)) == 200_000 and (strings[:101] == strings[200_000:]).all()
