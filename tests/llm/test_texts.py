"""Operators on whole texts, against plain versions and on odd rows."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placesync.llm import byte_pairs, fingerprints, jaccard, language, licenses, packing, quality, secrets
from placesync.llm.batches import Scratch

# Documents with clashing column names beside their own, some odd.
SCHEMA = "doc_id long, text string, lang string, ids string, row long, score double"
WORDS = "the of and river stone cloud running quick étude maße niño 12 x".split()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(7)
    line = lambda n: " ".join(pick.choices(WORDS, k=n))
    base = [line(n) for n in (1, 3, 5, 40, 60, 80, 300, 5000)]
    near = [" ".join([*t.split()[:-1], "changed"]) for t in base[3:7]]
    return [*base, *near, base[4], base[4], None, None, "", " \n\t", "??", "z" * 20_000, "🙂" * 50, "X  y z 　\n\n end "]


@pytest.fixture(scope="module")
def documents(spark, texts, tmp_path_factory):
    rows = [(i if i != 3 else None, t, "en" if i % 2 else None, "x", 5, 0.5) for i, t in enumerate(texts)]
    rows.append(rows[4])
    path = str(tmp_path_factory.mktemp("documents") / "t")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer(name: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(vocabulary(name))
    found.no_truncation()
    found.no_padding()
    return found


def test_byte_pairs_equal_the_library(documents):
    path = vocabulary("byte_bpe_50k.json")
    library = tokenizer("byte_bpe_50k.json")
    rows = byte_pairs.decode(byte_pairs.encode(documents, path), path).collect()
    assert len(rows) == documents.count()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_byte_pairs_know_special_tokens():
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    special = json.loads(spec)["added_tokens"][0]["content"]
    library = tokenizer("byte_bpe_50k.json")
    for text in (special, f"a {special}b", f"{special}{special} c"):
        assert byte_pairs.ByteCodec(spec).encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_encodes_as_the_library_does():
    from tokenizers import Tokenizer

    with open(vocabulary("word_bpe_49k.json")) as f:
        content = f.read()
    library, tokenizer = Tokenizer.from_str(content), packing.WordTokenizer(content)
    # So little is remembered that words are forgotten and encoded anew.
    tokenizer.table.most_bytes = 10_000
    # Made up for the test: every letter and mark next to others, and special tokens spelled out.
    texts = [f"a{chr(c)}A {chr(c)}{chr(c)}\u00e9{chr(c)}. l'{chr(c)}'s9 the end" for c in range(0x600)]
    texts += ["it ends<|endoftext|> here", "<|ENDOFTEXT|>\u4f60", "", None]
    for at in range(0, len(texts), 100):
        part = texts[at : at + 100]
        for text, ids in zip(part, tokenizer.encode(pa.array(part)), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, ascii(text)


def test_packing_holds_each_token_once(documents):
    library = tokenizer("word_bpe_49k.json")
    rows = packing.pack(documents, vocabulary("word_bpe_49k.json")).collect()
    want = sorted(tuple(library.encode(r.text or "", add_special_tokens=False).ids) + (1,) for r in documents.collect())
    found: dict = {}
    # Rows with one id, such as the repeated one, are told apart by where their pieces start.
    for r in sorted(rows, key=lambda r: r.start):
        open_ = found.setdefault(r.doc_id, [])
        part = next((p for p in open_ if len(p) == r.start and len(p) < r.doc_tokens), None)
        if part is None:
            open_.append(part := [])
        part += np.frombuffer(r.ids, "<u4").tolist()
    assert sorted(tuple(p) for parts in found.values() for p in parts) == want
    ends: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(ends.values()) <= 2048


def plain_shingles(text: str | None) -> set:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(documents, spark):
    found = jaccard.similar_documents(jaccard.numbered(documents.select("doc_id", "text")), Scratch(spark, "t")).collect()
    rows = [(r.doc_id, plain_shingles(r.text)) for r in documents.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = lambda i: min((k for g, (k, _) in zip(group, rows) if g == group[i] and k is not None), default=None)
    want = sorted((str(k), len(s), str(least(i))) for i, (k, s) in enumerate(rows))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == want
    kept = jaccard.distinct_documents(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({group[i] for i in range(len(rows))})


def test_language_of_held_out_texts(spark, documents):
    pick = random.Random(3)
    words = {"en": "the and of that with this river stone".split(), "de": "der die und nicht straße für über haus".split()}
    rows = [(i, " ".join(pick.choices(words[k], k=12)), k) for i in range(400) for k in [("en", "de")[i % 2]]]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(known.where("doc_id < 300"))
    found = language.predict(known.where("doc_id >= 300"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    odd = {r.text: r.lang_pred for r in language.predict(documents, model).collect()}
    assert {odd[t] for t in (None, "", "??", " \n\t")} == {"und"}
    assert language.predict(documents, language.fit(known.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_quality_of_held_out_texts(spark, documents):
    pick = random.Random(4)
    good = lambda: " ".join(pick.choices(WORDS, k=30)) + "."
    bad = lambda: " ".join([pick.choice(WORDS).upper() + "!!"] * 30)
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(600)]
    examples = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    scratch = Scratch(spark, "t")
    model = quality.fit(examples.where("doc_id < 400"), scratch)
    scored = quality.score_column(model, examples.where("doc_id >= 400"), "score").collect()
    assert all((r.score >= quality.THRESHOLD) == (r.label == 1) for r in scored)
    everything = quality.score_column(quality.fit(examples.limit(0), scratch), quality.with_statistics(documents), "score")
    assert {r.score for r in everything.collect()} == {0.5}


# Invented credentials, made up for these tests.
KEY = "AKIA" + "Q7" * 9
SECRET_TEXTS = {
    f"é use {KEY} now": ["access:6:28"],
    "Token='abc.def' password = 12345 secret:x1y2z3": ["assign:0:14", "assign:33:46"],
    "f" * 24 + " " + "e" * 23: ["hex:0:24"],
    "api_key=" + "0a" * 12: ["assign:0:32", "hex:8:32"],
    "plain": [],
}


def test_known_secrets_and_their_places():
    for text, want in SECRET_TEXTS.items():
        assert [f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in secrets.known_spans(text)] == want


def test_tagger_finds_what_the_patterns_miss(spark, documents):
    pick = random.Random(5)
    code = lambda n: "".join(pick.choices("abcdefghkmnpq0123456789XYZ", k=n)) + "7"
    rows = [(f"set password={code(24)} now",) for _ in range(300)] + [(f"see order 2024-{i:06d} of may",) for i in range(300)]
    tagger = secrets.learn(spark.createDataFrame(rows, "text string"))
    text = f"the password {code(24)} is old"
    assert [s[1] for s in secrets.find_spans(text, tagger)] == [3]
    assert secrets.find_spans("see order 2024-123456 of may", tagger) == []
    assert secrets.redacted(text, secrets.find_spans(text, tagger)) == "the password [secret] is old"
    same = secrets.redact(documents, tagger)
    assert same.columns == documents.columns and same.exceptAll(documents).count() == 0
    assert secrets.learn(documents.limit(0)) is None


def test_fingerprints_follow_an_edit(spark, documents):
    prints = {r.text: r.p for r in fingerprints.with_fingerprint(documents, "text", "p").collect()}
    long = next(t for t in prints if t and len(t.split()) == 300)
    near = " ".join([*long.split()[:-1], "changed"])
    pairs = spark.createDataFrame([(prints[long], prints[near]), (prints[""], prints["??"]), ([], [])], "a array<long>, b array<long>")
    close, none, empty = [r[0] for r in pairs.select(fingerprints.likeness("a", "b")).collect()]
    assert close > 0.8 and none == 0 and empty == 1


def test_short_texts_have_fingerprints(spark):
    rows = [(" ".join(f"w{i}x{j}" for j in range(5 + i % 2)),) for i in range(40)]
    prints = [tuple(r.p) for r in fingerprints.with_fingerprint(spark.createDataFrame(rows, "text string"), "text", "p").collect()]
    assert all(prints) and len(set(prints)) == 40


def test_short_passage_of_long_texts_is_found(spark):
    one, two = ([f"{side}{i}" for i in range(20_000)] for side in "ab")
    passage = [f"p{i}" for i in range(60)]
    rows = [(" ".join(one[:9000] + passage + one[9000:]), " ".join(two[:300] + passage + two[300:])), ("x y z", "q x y"), ("", "a b")]
    df = spark.createDataFrame(rows, "a string, b string")
    df = fingerprints.with_anchors(fingerprints.with_anchors(df, "a", "one"), "b", "two")
    long, short, none = [r[0] for r in df.select(fingerprints.shared_passages("one", "two")).collect()]
    assert len(long) == 1 and 9000 <= long[0].position < 9004 and long[0].position - long[0].other == 8700 and 54 <= long[0].words <= 60
    assert [tuple(p) for p in short] == [(0, 1, 2)] and none == []


def test_next_row_over_many_buckets(spark):
    rows = [(i * i, f"t{i}") for i in range(3000)]
    found = fingerprints.with_next(spark.createDataFrame(rows, "k long, v string"), Scratch(spark, "t"), "k", ["v"]).collect()
    assert {(r.v, r.next_v) for r in found} == {(f"t{i}", f"t{(i + 1) % 3000}") for i in range(3000)}


def test_far_off_key_leaves_buckets_even(spark, monkeypatch):
    sizes = []
    store = Scratch.store
    monkeypatch.setattr(Scratch, "store", lambda self, df: sizes.append(df.count()) or store(self, df))
    df = spark.createDataFrame([(i,) for i in [*range(5000), 10**15, None]], "k long")
    found = {r.k: r.next_k for r in fingerprints.with_next(df, Scratch(spark, "t"), "k", ["k"]).collect()}
    assert found == {**{i: i + 1 for i in range(4999)}, 4999: 10**15, 10**15: None, None: 0}
    assert sizes[0] >= 5


def test_licenses_from_notices_and_folders(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [("a/LICENSE", mit), ("a/b/c/x.py", "code"), ("a/b/y.py", f"Some words.\n{gpl}\nMore."), ("a/d/COPYING.txt", gpl)]
    files += [("a/d/z.py", None), ("q.py", "the license of birds is the sky"), (None, ""), ("a/LICENSE", mit)]
    df = spark.createDataFrame([(i, *f, "x") for i, f in enumerate(files)], "row long, path string, text string, license string")
    found = {r.row: (r.license, r.inherited_from) for r in licenses.scan_licenses(df, Scratch(spark, "t")).collect()}
    assert found == {
        0: ("MIT", None), 1: ("MIT", "a"), 2: ("GPL-3.0", None), 3: ("GPL-3.0", None), 4: ("GPL-3.0", "a/d"),
        5: (None, None), 6: (None, None), 7: ("MIT", None),
    }
    assert licenses.scan_licenses(df.limit(0), Scratch(spark, "t")).count() == 0


def test_licenses_of_usual_files(spark):
    full = licenses.standard_notices()
    owner = "Copyright (c) 2019, Jane Doe\nAll rights reserved.\n\n"
    gpl = (
        "# This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU General Public License\n"
        "# as published by the Free Software Foundation; either version 2\n# of the License, or (at your option) any later version.\n#\n"
        "# This program is distributed in the hope that it will be useful.\n\nprint(1)\n"
    )
    comment = "".join(f" * {line}\n" for line in (owner + full["BSD-3-Clause"][-1]).split("\n"))
    texts = [
        ("MIT", "MIT License\n\nCopyright (c) 2019 Jane Doe"),
        ("Apache-2.0", "                                 Apache License\n                           Version 2.0, January 2004\n"),
        ("GPL-2.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n"),
        ("GPL-2.0", gpl),
        ("GPL-3.0", gpl.replace("version 2", "version 3")),
        ("BSD-3-Clause", f"/*\n{comment} */\n" + "int count = next(count);\n" * 300),
        ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-4.0", "Licensed under CC BY 4.0."),
        ("Proprietary", owner),
        *[(name, owner + full[name][-1]) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "Apache-2.0")],
    ]
    plain = [(None, f"the river runs past stone {i} and this cloud is of no use") for i in range(300)]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts + plain)], "row long, text string")
    found = {r.row: r.license for r in licenses.noticed(df).collect()}
    assert [found.get(i) for i in range(len(df.collect()))] == [name for name, _ in texts + plain]


def test_edited_text_is_the_next_documents_start(spark, tmp_path):
    # Code points, not bytes, are counted.
    rows = [(1, "ééééüüüü"), (5, "🙂abc"), (9, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.edited_sha256 for r in fingerprints.fingerprinted_documents(spark, str(tmp_path)).collect()}
    want = {1: "ééééüü🙂a", 5: "🙂ab", 9: ""}
    assert found == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in want.items()}


def test_empty_table(spark, documents):
    none = documents.limit(0)
    assert jaccard.similar_documents(jaccard.numbered(none), Scratch(spark, "t")).count() == 0
    assert packing.pack(none, vocabulary("word_bpe_49k.json")).count() == 0
    assert fingerprints.with_next(none.select("doc_id", "text"), Scratch(spark, "t"), "doc_id", ["text"]).agg(F.count("*")).first()[0] == 0
