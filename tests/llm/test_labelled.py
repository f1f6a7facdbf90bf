"""Operators that judge single documents: quality, language, toxicity, secrets and piece ids."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.llm import language_id, piece_encoding, quality_rules, secret_scan, toxicity


def words(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_binomial_tail_is_exact(spark):
    cases = [(1, 0), (50, 0), (400, 1), (1000, 3), (3000, 9), (30, 5)]
    got = spark.createDataFrame(cases, "n long, k long").select(
        "n", "k", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.005)).collect()
    for n, k, tail in got:
        exact = sum(math.comb(n, i) * 0.005**i * 0.995**(n - i) for i in range(k + 1))
        assert tail == (1.0 if k >= n * 0.005 else pytest.approx(exact, rel=1e-9))


def test_quality_measures(make_docs, odd_docs):
    labels = odd_docs.sparkSession.createDataFrame([], "doc_id long, quality int")
    text = "a b c d e x a b c d e\n# one | two\n# one | two\n\n\n" + "f g h i j k"
    row = quality_rules.judge(make_docs([(1, text)]), labels).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (25, 4, 1, 10)
    assert row.word_chars == len("".join(text.split())) and row.base_failed and not row.kept
    got = {r.doc_id: r for r in quality_rules.judge(odd_docs, labels).collect()}
    assert got[1].n_words == 0 and got[9].n_repeat_words == 20_000 and not got[6].kept
    assert quality_rules.judge(make_docs([]), labels).count() == 0


def test_cutoffs_need_proof(spark, make_docs):
    """Made-up labels: symbols mark bad documents in both languages, but only one has enough good ones."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(2600):
        bad = i % 10 == 0
        text = words(rng, "abcdefghijkl", 14)
        rows.append((i, text.replace(" ", " ### ") if bad else text, "en" if i < 2400 else "fr"))
        labels.append((i, int(not bad)))
    got = quality_rules.judge(make_docs(rows), spark.createDataFrame(labels, "doc_id long, quality int")) \
        .join(make_docs(rows).select("doc_id", "lang"), "doc_id").collect()
    kept = Counter((r.lang, r.doc_id % 10 == 0, r.kept) for r in got if not r.base_failed)
    assert kept[("en", True, True)] == 0 and kept[("en", False, False)] == 0 and kept[("fr", True, False)] == 0


def test_languages_and_mixed_text(make_docs, odd_docs):
    rng = random.Random(2)
    letters = {"aa": "abcdefg", "bb": "lmnopqé", "cc": "абвгде"}
    docs = make_docs([(i, words(rng, letters[k], 40), k) for i, k in enumerate(list(letters) * 30)])
    model = language_id.train(docs)
    mixed = words(rng, letters["aa"], 30) + " " + words(rng, letters["bb"], 50)
    new = make_docs([(1, words(rng, letters["cc"], 5)), (2, mixed), (3, "123 !!"), (4, None)])
    got = {r.doc_id: r for r in language_id.identify(new, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["cc", "bb", "und", "und"]
    assert [(s.first_word, s.n_words, s.lang) for s in got[2].spans] == [(0, 30, "aa"), (30, 50, "bb")]
    assert language_id.identify(odd_docs, model).count() == odd_docs.count()
    nothing = language_id.train(make_docs([]))
    assert {r.lang_pred for r in language_id.identify(odd_docs, nothing).collect()} == {"und"}


def test_best_paths_match_plain_search():
    rng = np.random.default_rng(3)
    per_text = np.array([3, 0, 5, 1])
    scores = rng.normal(size=(9, 3)).astype(np.float32) * 3
    path = language_id.best_paths(scores, per_text, 2.0)

    def value(s, p):
        return sum(s[k, x] for k, x in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
    at = 0
    for n in per_text:
        best = max(value(scores[at: at + n], p) for p in np.ndindex(*[3] * n)) if n else 0
        assert value(scores[at: at + n], path[at: at + n]) == pytest.approx(best, abs=1e-4)
        at += n


def test_toxicity_on_held_out_rows(make_docs, odd_docs):
    """Made-up stand-ins for insults; one is harmless alone and toxic beside a group's name."""
    rng = random.Random(4)

    def row(i):
        text, toxic = words(rng, "abcdefghijk", 30).split(), i % 4 == 0
        text[5:5] = ["zwurble"] if toxic else []
        return i, " ".join(text), toxic
    rows = [row(i) for i in range(600)]
    docs = make_docs([(i, t) for i, t, _ in rows[:400]]).withColumn("label", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.train(docs)
    got = {r.doc_id: r.predicted for r in toxicity.score(make_docs([(i, t) for i, t, _ in rows[400:]]), model).collect()}
    assert sum(got[i] == toxic for i, _, toxic in rows[400:]) >= 198
    scored = toxicity.score(odd_docs, model).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    one_sided = toxicity.train(docs.where("label = 0"))
    assert toxicity.score(odd_docs, one_sided).agg(F.max("score")).first()[0] < 1e-6


def test_secrets_and_their_owners(make_docs, odd_docs):
    """Made-up credentials: one value in three sources, the others in one."""
    copied, live, bare = "k3yk3yk3yEXAMPLE", "Zx81Qw72Er63", "Ab1Cd2Ef3Gh4Ij5Kl6Mn7Op8Qr9"
    docs = make_docs([(i, f"é token = '{copied}' end", None, f"s{i}") for i in range(3)]
                     + [(5, f"Password: {live}, then {bare} and AKIA{'A' * 12}", None, "s1"), (6, "secret = short", None, "s1")])
    got = {r.doc_id: r.findings for r in secret_scan.find_secrets(docs).collect()}
    assert [(s.kind, s.start, s.end, s.copied, s.n_owners) for s in got[0]] == [("assign", 2, 27, True, 3)]
    assert [(s.kind, s.copied) for s in got[5]] == [("assign", False), ("opaque", False), ("access", False)]
    assert got[6] == []
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[5] == "Password: [secret], then [secret] and [secret]" and copied in masked[0]
    assert secret_scan.mask_secrets(odd_docs).columns == odd_docs.columns
    assert secret_scan.mask_secrets(odd_docs).count() == odd_docs.count()
    assert secret_scan.find_secrets(make_docs([])).count() == 0


def test_random_keys_are_candidates_at_every_length():
    """Made-up keys, drawn at random, against long words, names and paths."""
    rng = random.Random(5)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for letters in (lower + lower.upper() + digits, lower + digits, lower.upper() + "234567", digits + "abcdef"):
        for n in (24, 28, 32, 40, 64):
            keys = ["".join(rng.choices(letters, k=n)) for _ in range(500)]
            assert sum(len(secret_scan.candidates(f"a {k} b")) == 1 for k in keys) >= 497
    names = ["getElementsByClassNameAndTagName", "Rechtsschutzversicherungsgesellschaften", "-" * 40, "ACGT" * 10,
             "articles/2019/12/05/some-long-title-of-an-article", "MAX_NUMBER_OF_RETRIES_PER_REQUEST"]
    assert not any(secret_scan.candidates(f"a {name} b") for name in names)


def test_piece_ids_are_those_of_the_library(odd_docs):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=piece_encoding.default_model())
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in piece_encoding.decode(piece_encoding.encode(odd_docs)).collect():
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode(texts[r.doc_id])
        assert r.text == texts[r.doc_id]
