"""SentencePiece ids from the table of last pieces, compared with the library's own encoder."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tablegate.llm import pieces
from tablegate.llm.jobs import vocabulary

# Made-up texts: unknown characters, control characters, names of special tokens, runs of spaces and odd line ends.
ODD_TEXTS = ["", " ", "   ", "a", " a  b ", "<s> </s> <0x41>", "x▁y", "漢字 かな　é é", "\x00\x1f\x85", "a\r\r\nb;\r\n", "😀" * 9, "ab" * 30_000, "word " * 20_000]


@pytest.fixture(scope="module")
def model():
    return vocabulary("piece_bpe_32k.model")


def test_ids_equal_the_library(model):
    encoder, library = pieces.encoder(model), SentencePieceProcessor(model_file=model)
    random.seed(5)
    parts = list("aabcde  \n\r\t;)}{'\"<>/*019.,é漢\x00😀ß") + ["▁", "    ", "ing", "\r\n"] + random.sample(encoder.piece, 500)
    texts = ODD_TEXTS + ["".join(random.choices(parts, k=random.randint(1, 16))) for _ in range(20_000)]
    for text, ids in zip(texts, library.encode(texts)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text[:50]


def test_neighbours_that_would_merge_are_not_compatible(model):
    encoder = pieces.encoder(model)
    a, b, ab = (encoder.model.piece_to_id(p) for p in ("t", "h", "th"))
    assert not encoder.compatible(a, b) and encoder.compatible(ab, ab)


def test_every_row_comes_back(spark, model):
    library = SentencePieceProcessor(model_file=model)
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(1, " ", "x"), (None, None, None), (None, "a", None)]
    found = pieces.encoded_pieces(spark.createDataFrame(rows, "doc_id int, text string, ids string"), model)
    assert found.columns == ["doc_id", "ids", "decoded"]
    want = [(i, [1, *library.encode(t or ""), 2]) for i, t, _ in rows]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found.collect()]
    assert sorted(got, key=str) == sorted([(i, ids, library.decode(ids)) for i, ids in want], key=str)
    assert pieces.encoded_pieces(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
