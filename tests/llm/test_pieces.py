"""Marked words segmented once each, against the sentencepiece library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from placesync.llm import pieces

ODD = [None, "", " ", "  ", "a", " a", "a ", "▁", "▁▁a b", "a\n\nb  c   ", "<s>hi</s> <0x0A>", "日本 語\0x é", " " * 40 + "x" + "y" * 500, " 　"]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model)


@pytest.mark.parametrize("by_words", [True, False])
def test_ids_equal_the_library(model, library, monkeypatch, by_words):
    """Also with a table of words that is emptied all the time, and for models that can't be cut at words."""
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 3000)
    with open(model, "rb") as f:
        codec = pieces.PieceCodec(f.read())
    assert codec.by_words
    codec.by_words = by_words
    pick = random.Random(2)
    texts = ODD + ["".join(pick.choice("ab  ▁\n.,é日1the ") for _ in range(pick.randrange(60))) for _ in range(400)]
    for at in range(0, len(texts), 50):
        part = texts[at : at + 50]
        ids, starts = codec.encode(pa.array(part, pa.string()))
        want = library.encode([t or "" for t in part], add_bos=True, add_eos=True)
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == want


def test_columns(spark, model, library):
    """NULL, repeated rows, and other columns with the names of new ones."""
    rows = [(i % 7, t, "old") for i, t in enumerate(ODD + ODD)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").withColumnRenamed("ids", "decoded")
    out = pieces.decode(pieces.encode(df, model), model).collect()
    assert len(out) == len(rows)
    for r in out:
        want = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.decoded == library.decode(want)
    assert pieces.encode(df.limit(0), model).collect() == []


def test_digests_of_documents(spark, model, library, tmp_path):
    rows = list(enumerate(ODD))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in pieces.piece_documents(spark, str(tmp_path), model).collect():
        ids = library.encode(ODD[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
