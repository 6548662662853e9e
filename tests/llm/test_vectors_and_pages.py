"""Vector groups and web archives, against plain versions and on odd rows."""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from placesync.llm import vectors, warc
from placesync.llm.batches import Scratch
from placesync.llm.components import components


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200), (300, 200), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(links, Scratch(spark, "t")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 200: 100, 300: 100}


def test_vector_links_equal_all_pairs(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(300, 16)).repeat(4, axis=0)
    x = (base + random.normal(size=base.shape) * 0.12).astype(np.float32)
    x[5] = x[4]
    rows = [(i, v.tolist(), int(i // 4 % 3), "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    rows += [(2000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(3000, x[0].tolist(), None, "x"), (7, x[7].tolist(), rows[7][2], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, links string")
    found = vectors.near_vectors(df.withColumn("row", F.monotonically_increasing_id()), Scratch(spark, "t")).collect()
    good = [r for r in rows if r[0] < 2000]
    u = np.array([r[1] for r in good], float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = (u @ u.T >= 0.93) & np.equal.outer([r[2] for r in good], [r[2] for r in good])
    counts = near.sum(axis=1) - 1
    assert sum(r.n_links for r in found) >= 0.99 * counts.sum() > 0
    assert sorted(r.vec_id for r in found) == sorted(r[0] for r in rows)
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in found if r.vec_id >= 2000)
    exact = dict(zip((r[0] for r in good), counts.tolist(), strict=True))
    assert all(r.n_links <= exact[r.vec_id] for r in found if r.vec_id < 2000)


def test_pages_survive_the_archives(spark):
    big = "<p>é</p>\r\n" * 5000
    pages = [(1, "u 1\n", big), (2, "u2", big), (2, "u2", big), (3, None, "short"), (4, "u4", "short"), (5, "u5", None), (None, "u6", big)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    records = warc.read_archives(warc.write_archives(df, Scratch(spark, "t"))).collect()
    assert len(records) == len(pages) and not any(r.error for r in records)
    digest = hashlib.sha1(big.encode()).hexdigest()
    stored = [r for r in records if r.payload_digest == f"sha1:{digest}"]
    assert sorted(r.record_type for r in stored) == ["response", "revisit", "revisit", "revisit"]
    original = next(r for r in stored if r.record_type == "response")
    assert original.payload.decode() == big and original.record_id.startswith("urn:page:2:")
    assert {r.refers_to for r in stored if r.record_type == "revisit"} == {original.record_id}
    assert all(r.payload_bytes == len(big.encode()) for r in stored)
    assert sorted(bytes(r.payload) for r in records if r not in stored) == [b"", b"short", b"short"]
    assert warc.read_archives(warc.write_archives(df.limit(0), Scratch(spark, "t"))).count() == 0


def test_revisits_keep_the_digest_of_the_full_payload(spark, tmp_path):
    """Pages of all lengths around the limit for revisits, with odd addresses; made up for the test."""
    long, limit, short = "é\r\n\r\n0\r\n" * 3000, "a" * 1000, "a" * 999
    pages = [(3, "http://a:1/ \r\nx", long), (-7, None, long), (9, "", long), (4, "\x85", limit), (5, "u", limit), (1, "u", short), (2, "u", short), (6, "u", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r[0]: tuple(r[1:]) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    original = {3: 9, -7: 9, 4: 5}
    for page, _, html in pages:
        payload = (html or "").encode()
        kind = "revisit" if page in original else "response"
        assert found.pop(page) == (len(payload), hashlib.sha1(payload).hexdigest(), kind, original.get(page), None)
    assert not found


def test_lost_segments_are_reported(spark):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + warc.chunked(b"0123456789", 4)
    parts = [("a", 2, len(block), "continuation", block[60:]), ("a", 1, None, "response", block[:60])]
    parts += [("b", 1, None, "response", block[:60]), ("c", 1, None, "response", block[:60]), ("c", 3, 99, "continuation", b"x")]
    rows = [(o, n, t, k, None, None, b) for o, n, t, k, b in parts]
    found = {r.record_id: r for r in warc.reassemble(spark.createDataFrame(rows, warc.SEGMENTS)).collect()}
    assert found["a"].payload == b"0123456789" and found["a"].error is None
    assert found["b"].payload is None and "of None" in found["b"].error
    assert "missing" in found["c"].error


def test_broken_archives_fail():
    with pytest.raises(ValueError, match="not a WARC record"):
        list(warc.records_of(io.BytesIO(b"<html>")))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.records_of(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")))
