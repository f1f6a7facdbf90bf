"""The corpus pipeline keeps the columns of documents up to its last stage."""

from __future__ import annotations

import random


def test_stages(spark, make_docs, tmp_path):
    import corpus_pipeline
    rng = random.Random(6)

    def text(n):
        return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(n))
    body = text(6)
    # Made-up rows: a copy, a near copy, a secret, a text that is too short, and plain documents.
    rows = [(1, body), (2, body), (3, body + " end"), (4, text(4) + "\ntoken = 'Ab12Cd34Ef56'"), (5, "short"), (6, text(5)),
            (7, None)]
    docs = make_docs(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == docs.columns
    left = {r.doc_id: r.text for r in table.collect()}
    assert {1, 4, 6} <= set(left) and not {2, 5, 7} & set(left) and left[4].endswith("token = '[secret]'")
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == len(left)


def test_unrelated_rows_without_own_id_stay(make_docs):
    """Made-up rows: six texts without an id, one of them twice, three under one id, and a copy of one with an id."""
    import corpus_pipeline
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(10)]
    rows = [(None, t) for t in texts[:6]] + [(None, texts[0]), (3, texts[1])] + [(7, t) for t in texts[6:9]] + [(7, texts[8])]
    kept = corpus_pipeline.near_duplicate_stage(None, make_docs(rows), "").collect()
    want = [(None, t) for t in [texts[0], *texts[2:6]]] + [(3, texts[1])] + [(7, t) for t in texts[6:9]]
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted((str(i), t) for i, t in want)
