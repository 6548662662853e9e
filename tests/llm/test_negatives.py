"""Hard negatives by falling thresholds, against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from placesync.llm import negatives
from placesync.llm.batches import Scratch


def plain(rows) -> set[tuple]:
    good = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])]
    vectors = {i: np.floor(256 * np.array(v)).astype(int) for i, _, v in good}
    out = set()
    for anchor, label, _ in good:
        if anchor % 3:
            continue
        scores = sorted((-int(vectors[i] @ vectors[anchor]), i, of) for i, of, v in good if len(v) == len(vectors[anchor]) and i != anchor)
        for positive, p, _ in [s for s in scores if s[2] == label][:5]:
            window = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            out |= {(anchor, p, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(window[:3], 1)}
    return out


def mined(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("positives", F.lit(1))
    return [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 3 == 0, Scratch(spark, "negatives")).collect()]


@pytest.mark.parametrize("blocks", [(8192, 2048), (40, 9)])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    """Close groups, equal vectors, a label of most rows and one with a single row, in one block and in many."""
    for name, size in zip(("BLOCK_ROWS", "BLOCK_ANCHORS"), blocks, strict=True):
        monkeypatch.setattr(negatives, name, size)
    random = np.random.default_rng(3)
    centers = random.normal(size=(6, 20)) / 4
    rows = [(i, int(random.choice([0, 0, 0, 1, 2])), [float(np.float32(x)) for x in centers[i % 6] + random.normal(size=20) / 10]) for i in range(150)]
    rows += [(200 + i, i % 2, rows[0][2]) for i in range(12)]
    rows += [(300, 9, rows[1][2])]
    got = mined(spark, rows)
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_odd_rows(spark):
    """NULL ids, labels, vectors and parts, infinite parts, no dimensions, other dimensions, zeros and opposite vectors."""
    rows = [
        (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.75, 0.0]), (3, 2, [-1.0, 0.0]), (4, None, [1.0, 1.0]), (None, 1, [1.0, 1.0]),
        (5, 1, None), (6, 1, [1.0, None]), (7, 2, [1.0, float("nan")]), (8, 2, [float("inf"), 0.0]), (9, 1, []), (10, 1, []),
        (11, 2, []), (12, 1, [1.0, 0.0, 0.0]), (13, 1, [1.0, 0.0, 0.0]), (14, 2, [0.9, 0.0, 0.0]), (15, 3, [0.0, 0.0]), (16, 3, [0.0, 0.0]),
    ]
    assert set(mined(spark, rows)) == plain(rows)
    assert mined(spark, []) == []


def test_index_leaves_out_what_cant_reach_the_limit():
    random = np.random.default_rng(4)
    rows = np.floor(random.normal(size=(300, 64)) * np.linspace(300, 1, 64))
    anchors = np.floor(random.normal(size=(20, 64)) * np.linspace(300, 1, 64))
    index, scores = negatives.SuffixNormIndex(rows), anchors @ rows.T
    for share in (0.99, 0.5):
        limits = np.quantile(scores, share, axis=1)
        a, r, score = index.join(anchors, limits)
        assert set(zip(a, r)) == set(zip(*np.nonzero(scores >= np.ceil(limits)[:, None]))) and (score == scores[a, r]).all()
    assert index.indexed(negatives.tails(anchors[:, index.order]), np.full(20, scores.max())).max() < 64
