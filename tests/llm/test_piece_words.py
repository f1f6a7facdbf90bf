"""Words cut for piece encoding lose nothing, and their ids are those of the SentencePiece library."""

import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from retentio.llm.piece_encoding import SPACE, PieceModel, default_model


def test_cut_words_keep_ids():
    with open(default_model(), "rb") as f:
        model = PieceModel(f.read())
    library = SentencePieceProcessor(model_file=default_model())
    draw = random.Random(7)
    parts = ["the", "ing", "ción", "Ñ", ".", "...", " ", "   ", "\n", "\t", "12", "7", "é", "語", "🙂", "a" * 40, "'s", "(", "=="]
    texts = ["", " ", "\n", "x"] + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(300)]
    for text, ids in zip(texts, model.encode(texts)):
        assert "".join(model.split(text)) == (SPACE + text.replace(" ", SPACE) if text else "")
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), repr(text)
        assert model.decode(ids) == text
