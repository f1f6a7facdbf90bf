"""Packing keeps every token once, in order, and fills the sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retentio.llm import packing


def check_pieces(lengths, pieces, window):
    doc, start, length, sequence, offset = pieces
    assert length.sum() == lengths.sum() and (length > 0).all()
    order = np.lexsort((start, doc))
    for k in range(len(lengths)):
        own = order[doc[order] == k]
        assert (start[own] == np.cumsum(length[own]) - length[own]).all()
    order = np.lexsort((offset, sequence))
    for s in np.unique(sequence):
        own = order[sequence[order] == s]
        assert (offset[own] == np.cumsum(length[own]) - length[own]).all()
        assert length[own].sum() <= window


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_blocks_hold_each_token_once_and_pad_one_sequence(lengths):
    window = 32
    lengths = np.array(lengths, np.int64)
    combos, repeats = packing.packing_plan(np.bincount(lengths % window, minlength=window) * (np.arange(window) > 0), window)
    pieces = packing.pack_block(lengths, window, combos, repeats, 1.0)
    check_pieces(lengths, pieces, window)
    assert len(np.unique(pieces[3])) == -(-lengths.sum() // window)


def test_combinations_fill_the_window():
    combos = packing.combinations(12)
    assert (combos.sum(1) == 12).all() and len({tuple(sorted(c)) for c in combos.tolist()}) == len(combos) == 18


def test_repeats_solve_a_histogram_that_fits():
    histogram = np.zeros(16, np.int64)
    histogram[[3, 13]] = 40
    histogram[[5, 6]] = 10, 5
    combos, repeats = packing.packing_plan(histogram, 16)
    used = np.zeros(16)
    for combo, repeat in zip(combos, repeats):
        np.add.at(used, combo[combo > 0], repeat)
    assert (repeats >= 0).all() and np.abs(used - histogram).max() <= 1 and combos[0].tolist() == [13, 3, 0]


def test_word_cache_gives_the_tokenizer_ids():
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        ours = packing.WordTokenizer(f.read())
    texts = ["", " ", "  two  spaces ", "it's 5 o'clock\n\n now", "tab\t x \n y", "Été 中文 😀!!", "a <|endoftext|> b",
             "x y  z", "word123 _under_ ...", "end "]
    for text in texts * 2:                              # the second time from the cache
        ids = ours.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids


def test_words_that_mix_alphabets_are_cut_as_the_tokenizer_does():
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        ours = packing.WordTokenizer(f.read())
    for text in ["Étéжук naïve中文 ß", "été_x déjà2 ø×ø ª÷º", "l'été d'août's  où", "cafe\u0301 Ωmega œuvre"]:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ours.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_word_is_held_once_whatever_follows_it():
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        ours = packing.WordTokenizer(f.read())
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    ours.encode(" ".join(word + mark for mark in ".,;:!?" for word in words))
    held = sum(len(c) for c in vars(ours).values() if isinstance(c, packing.Known))
    assert held <= len(words) + 1 + 6                   # the first word also without a space


def test_whole_tables(odd_docs, make_docs):
    got = packing.pack(odd_docs, window=64).toPandas()
    tokens = packing.tokenise(odd_docs).toPandas()
    assert got["length"].sum() == tokens["n_tokens"].sum()
    text = {i: b"".join(g.sort_values("start")["ids"]) for i, g in got[got.doc_id.isin([6, 9])].groupby("doc_id")}
    assert text == {i: b for i, b in zip(tokens.doc_id, tokens.ids) if i in (6, 9)}
    assert got[got.doc_id == 1]["length"].tolist() == [1]
    assert packing.pack(make_docs([])).count() == 0


@pytest.mark.parametrize("block", [100, 5000])
def test_small_blocks_lose_nothing(odd_docs, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    got = packing.pack(odd_docs, window=64).toPandas()
    used = got.groupby("sequence_id").length.sum()
    assert got["length"].sum() == packing.tokenise(odd_docs).toPandas()["n_tokens"].sum() and used.max() <= 64


def test_token_ids_are_handed_on_in_small_batches():
    texts = pa.record_batch([pa.array(range(1200)), pa.array(["word"] * 1199 + [None])], names=["doc_id", "text"])
    out = list(packing.encoded([texts], str.encode, b"last"))
    assert max(b.num_rows for b in out) <= packing.ROWS_AT_ONCE < 1200
    rows = pa.Table.from_batches(out)
    assert rows["doc_id"].to_pylist() == list(range(1200))
    assert rows["ids"].to_pylist() == [b"wordlast"] * 1199 + [b"last"]


def test_python_workers_see_token_counts_but_no_ids(make_docs, capsys):
    tokens = packing.tokenise(make_docs([(1, "a few words"), (2, None)])).localCheckpoint()
    packing.pack_tokens(tokens).explain()
    in_python = [line for line in capsys.readouterr().out.splitlines() if "Python" in line or "InArrow" in line]
    assert in_python and all("n_tokens#" in line and "ids#" not in line for line in in_python)


def test_a_filter_on_the_result_leaves_places_as_they_are(make_docs):
    docs = make_docs([(k, "word " * (7 * k % 50)) for k in range(40)])
    packed = packing.pack(docs, window=64)
    rows = packed.orderBy("sequence_id", "offset").collect()
    assert packed.where("doc_id > 30").orderBy("sequence_id", "offset").collect() == [r for r in rows if r.doc_id > 30]


def test_blocks_regroup_documents_in_order():
    counts = [pa.array([4, 5, 3]), pa.array([], pa.int64()), pa.array([30, 1, 2, 6])]
    assert [b.tolist() for b in packing.blocks(counts, 10)] == [[4, 5], [3, 30], [1, 2, 6]]
