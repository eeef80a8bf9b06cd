"""Encoding against the SentencePiece library, and an exact round trip."""

import os
import random

import pytest
import sentencepiece

from tracecraft.llm import sentencepiece_codec
from tracecraft.llm.queries import tokenizer_path
from tracecraft.llm.sentencepiece_codec import decode_ids, encode_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs public vocabulary files")


def texts():
    dice = random.Random(6)
    out = [None, "", " ", "  two  spaces ", "line\nbreak\r\n\ttab", "\x00\x01", "ｆｕｌｌ 梦的 \U0001f600\U0010ffff é e\u0301", "<s> <0x0A> </s> <unk>", "." * 70,
           "a" * 199, "ab" * 900, "https://example.com/a_b?c=d#e", "x,y.z! don't #tag 100% $5 **bold** snake_.case _, ², ".replace("²", "²."), " " * 40 + "end"]
    out += ["".join(dice.choices("aeinrsthou dlgm,.'_-ÀéXYZ12\n", k=dice.randint(1, 90))) for _ in range(1500)]
    return out + ["the same text"] * 300


def test_ids_equal_the_librarys_and_read_back(spark, monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "INDEX_CHARS", 4000)
    rows, path = texts(), tokenizer_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, ids string")
    found = {r["id"]: r for r in decode_ids(encode_texts(docs, path), path).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        assert found[i]["ids"] == library.encode(text or ""), repr(text)
        assert found[i]["text"] == (text or "")
    assert encode_texts(docs.limit(0), path).count() == 0
