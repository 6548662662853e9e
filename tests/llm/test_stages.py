"""The corpus pipeline and its filters on made-up documents, with odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from placesync.llm.language import known_language_documents

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the house and this with water over there people which make good time year".split(),
    "de": "das haus und dieses mit wasser über dort leute welche machen gute zeit jahr".split(),
}


def documents(n=120):
    pick = random.Random(4)
    rows = []
    for i in range(n):
        lang = pick.choice(sorted(WORDS))
        text = " ".join(pick.choice(WORDS[lang]) for _ in range(pick.randrange(30, 90)))
        rows.append((i, text, lang, "a", len(text)))
    return rows


ODD = [
    (1000, None, None, None, None), (1001, "", "en", None, 0), (1002, "12 34", "en", "a", 5), (1003, "xq zvkj qqwz kxv jjqx vvzk", None, "a", 1),
    (1004, "Привет как дела сегодня", None, "a", 1), (1005, "日本語の文章です", None, "a", 1),
]


def test_texts_in_no_known_language_go(spark):
    docs = spark.createDataFrame(documents() + ODD, DOCUMENTS).selectExpr("*", "1 AS score", "2 AS known")
    kept = known_language_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(120))
    assert known_language_documents(docs.where("lang IS NULL")).collect() == []


def test_pipeline_keeps_each_clean_text_once(spark, tmp_path):
    """Exact copies, a near copy, repeated and NULL ids, and a secret go in; tokens of every clean text come out once."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = documents()
    long_text = " ".join(f"{w}{i % 7}" for i, w in enumerate(WORDS["en"] * 8))
    rows += [(500, rows[3][1], "en", "b", 1), (501, long_text, "en", "b", 1), (502, long_text + " more", "en", "b", 1), (None, rows[5][1] + " house", "en", "b", 1)]
    rows += [(503, rows[7][1] + " password = abcdef0123456789 and " + " ".join(reversed(rows[7][1].split())), "en", "b", 1)]
    spark.createDataFrame(rows + ODD, DOCUMENTS).coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 > 0), 0) for i in range(0, 100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in pieces}
    assert not ids & {1000, 1001, 1002, 1003, 1004, 1005, 500, 502}
    assert len(ids) > 60 and all(sum(len(p.ids) for p in pieces if p.doc_id == i) == 4 * next(p.doc_tokens for p in pieces if p.doc_id == i) for i in ids if i is not None)
