"""Small document tables made up for the tests of the text operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from (doc_id, text) or longer rows; ``extra`` adds columns with clashing names."""
    def make(rows, extra: bool = False):
        full = [(*r, *(None, None, None)[len(r) - 2:]) for r in rows]
        docs = spark.createDataFrame(full, SCHEMA)
        if extra:
            for name in ("start", "row", "path", "rest", "digit", "node", "seed", "n_words", "stratum", "body", "kept",
                         "score", "label", "ids", "fingerprint", "_id", "words", "lines", "value", "size"):
                docs = docs.selectExpr("*", f"'clash' as {name}")
        return docs
    return make


# Made-up odd rows: null, empty and blank texts, a null id, a repeated row, letters beyond ASCII.
ODD = [(1, None), (2, ""), (3, "  \n\t "), (None, "a text without id"), (5, "same row"), (5, "same row"),
       (6, "Ünïcode ÄÖ 中文 😀 text"), (7, "one"), (8, "ONE"), (9, "word " * 20_000)]


@pytest.fixture
def odd_docs(make_docs):
    return make_docs(ODD, extra=True)
