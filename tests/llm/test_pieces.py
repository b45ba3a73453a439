"""Piece encoding against the SentencePiece library's own search, and round trips."""

import os

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from skuflow.llm.pieces import Pieces, decode_pieces, encode_pieces, normalised

TEXTS = [
    "Hello world, the  quick brown fox",
    "ünknown 日本語 😀 \x00 tab\tand\nline",
    "",
    None,
    " ",
    "   three   spaces   ",
    "x" * 500,
    "unbrokenstringofletterswithoutanyspaces" * 20 + " end",
    "short words and " * 40,
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    """The library's search for the best sum of scores over the same vocabulary."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1
    return SentencePieceProcessor(model_proto=proto.SerializeToString())


def test_words_match_library(model_file, library):
    pieces = Pieces(model_file)
    for text in TEXTS:
        assert pieces.encode(normalised(text)) == library.encode(text or "")


@pytest.mark.parametrize("chunk_chars", [17, 50, 1 << 16])
def test_chunks_give_the_whole_text(spark, model_file, chunk_chars):
    pieces = Pieces(model_file)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = decode_pieces(encode_pieces(docs, model_file, chunk_chars), model_file).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.chunk)
        ids = [x for r in own for x in r.ids]
        score = sum(-x for x in ids)
        whole = pieces.encode(normalised(text))
        assert (score, len(ids)) == (sum(-x for x in whole), len(whole))
        assert "".join(r.text for r in own) == (text or "")


def test_no_rows(spark, model_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_pieces(docs, model_file).count() == 0
