"""Hard negatives: rows of another label that score just below an anchor's positives.

Anchors and rows are dealt into blocks, and each block of anchors meets each
block of rows in one task. A task joins them by a threshold on the score. Its
inverted index holds, dimension by dimension, only what can matter: a row's
last dimensions are left out from where their norm, times that of the anchor's,
stays below the threshold. Partial scores are added up over what is indexed,
rows are dropped when even the remaining norms can't lift them to the
threshold, and what is left is scored exactly. The threshold then falls for
those anchors whose windows aren't full yet, at last down to the window's end.

So a task's windows hold the best of its rows, and the best of all tasks are
the best of the table, whatever the blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from placesync.llm.batches import Scratch

POSITIVES, NEGATIVES = 5, 3
# A negative's score, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# Scores are inner products of components in steps of 1 / SCALE.
SCALE = 256
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 2048
# Dimensions that are added up before rows are dropped, and scores held at once.
STEP, SCORES = 16, 1 << 20
# Thresholds of the rounds, as parts of the highest score that is possible or allowed.
FALLING = (0.8, 0.6, 0.4, 0.2)
# Whole numbers up to here are exact in double precision.
EXACT = 1 << 53

FOUND = "anchor_id long, place int, found_id long, score long"


def tails(x: np.ndarray) -> np.ndarray:
    """Norm of each row from each dimension on; the last column is 0."""
    squares = np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(x), 1))]))


class SuffixNormIndex:
    """Rows by dimension, those that spread the scores most first."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(-(rows**2).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order]
        self.tails = tails(self.rows)

    def indexed(self, anchor_tails: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """How many leading dimensions of each row can't be left out, in full steps."""
        dimensions = self.rows.shape[1]
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = np.where(anchor_tails > 0, limits[:, None] / anchor_tails, np.where(limits[:, None] > 0, np.inf, -np.inf)).min(axis=0)
        covered = self.tails < reach
        first = np.where(covered.any(axis=1), covered.argmax(axis=1), dimensions)
        return np.minimum(dimensions, -(-first // STEP) * STEP)

    def join(self, anchors: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of all pairs whose score is at least the anchor's limit."""
        anchors, dimensions = anchors[:, self.order], self.rows.shape[1]
        anchor_tails = tails(anchors)
        limits = limits - 0.5
        depth = self.indexed(anchor_tails, limits)
        at = np.argsort(-depth, kind="stable")
        # A row without an indexed dimension can't reach any limit, but for scores of nothing at all.
        at = at[(depth[at] > 0) | (limits.min() < 0)]
        scores = np.zeros((len(anchors), len(at)))
        for start in range(0, dimensions, STEP):
            n = np.count_nonzero(depth[at] > start)
            if not n:
                break
            stop = min(dimensions, start + STEP)
            scores[:, :n] += anchors[:, start:stop] @ self.rows[at[:n], start:stop].T
            still = np.ones(len(at), bool)
            still[:n] = (scores[:, :n] + anchor_tails[:, [stop]] * self.tails[at[:n], stop] >= limits[:, None]).any(axis=0)
            if np.count_nonzero(still) < 0.7 * len(at):
                at, scores = at[still], scores[:, still]
        stop = depth[at]
        a, r = np.nonzero(scores + anchor_tails[:, stop] * self.tails[at, stop] >= limits[:, None])
        r = at[r]
        exact = np.einsum("ij,ij->i", anchors[a], self.rows[r])
        keep = exact >= limits[a]
        return a[keep], r[keep], exact[keep].astype(np.int64)


def best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of each group's first `most` entries, highest score first, ties by id."""
    order = np.lexsort((ids, -score, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < most]


def falling_join(
    index: SuffixNormIndex, anchors: np.ndarray, top: np.ndarray, floor: np.ndarray, pick: Callable
) -> list[tuple[np.ndarray, ...]]:
    """Join with limits that fall from near `top` to `floor`, until `pick` has filled the anchor's windows.

    `pick(anchors, pairs, limits)` gets the positions of some anchors and all
    their pairs above the limits, and returns which anchors are full, and what
    to keep, by anchor.
    """
    kept = []
    size = max(1, SCORES // max(1, len(index.rows)))
    for at in range(0, len(anchors), size):
        open_ = np.arange(at, min(at + size, len(anchors)))
        for part in (*FALLING, None):
            limits = floor[open_] if part is None else np.maximum(floor[open_], np.ceil(part * top[open_]))
            a, r, score = index.join(anchors[open_], limits)
            full, found = pick(open_, (open_[a], r, score), limits)
            full |= limits <= floor[open_]
            done = np.zeros(len(anchors), bool)
            done[open_[full]] = True
            kept.append(tuple(x[done[found[0]]] for x in found))
            open_ = open_[~full]
            if not len(open_):
                break
    return kept


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a block as whole numbers in double precision."""
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = np.floor(SCALE * flat).reshape(table.num_rows, -1)
    if x.size and (x**2).sum(axis=1).max() >= EXACT:
        raise ValueError("a vector's components are too large for exact scores")
    return x


def batch(found: list[tuple[np.ndarray, ...]], anchor_ids: np.ndarray) -> pa.Table:
    """Rows of FOUND from (anchor, window, id, score)."""
    anchor, place, ids, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
    columns = [anchor_ids[anchor], place.astype(np.int32), ids, score]
    return pa.table([pa.array(c) for c in columns], names=["anchor_id", "place", "found_id", "score"])


def best_positives(_key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best rows of each anchor's own label in one block."""
    ids, anchor_ids = (t.column("vec_id").to_numpy() for t in (rows, anchors))
    labels, anchor_labels = (np.asarray(t.column("label").to_pylist(), object) for t in (rows, anchors))
    x, queries, found = matrix(rows), matrix(anchors), []
    for label in set(anchor_labels) & set(labels):
        at, own = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
        index = SuffixNormIndex(x[at])
        norms = np.linalg.norm(queries[own], axis=1)

        def pick(open_, pairs, limits, at=at, own=own):
            a, r, score = pairs
            other = anchor_ids[own[a]] != ids[at[r]]
            a, r, score = a[other], r[other], score[other]
            chosen = best(a, score, ids[at[r]], POSITIVES)
            full = np.bincount(a, minlength=len(own))[open_] >= POSITIVES
            return full, (a[chosen], np.zeros(len(chosen), int), ids[at[r[chosen]]], score[chosen])

        top = norms * index.tails[:, 0].max()
        part = falling_join(index, queries[own], top, -np.ceil(top) - 1, pick)
        found += [(own[a], *rest) for a, *rest in part]
    return batch(found, anchor_ids)


def best_negatives(_key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best rows of other labels in one block, for each window below an anchor's positive."""
    ids, anchor_ids = (t.column("vec_id").to_numpy() for t in (rows, anchors))
    labels, anchor_labels = (np.asarray(t.column("label").to_pylist(), object) for t in (rows, anchors))
    positives = anchors.column("positives").to_pylist()
    # One row per anchor; a window that isn't there is empty, as that of a score below 0.
    scores = np.array([p + [-100] * (POSITIVES - len(p)) for p in positives], np.int64).reshape(len(positives), POSITIVES)
    low, high = -(-LEAST_PERCENT * scores // 100), MOST_PERCENT * scores // 100
    real = low <= high
    anchor = np.flatnonzero(real.any(axis=1))
    if not len(anchor) or not len(ids):
        return batch([], anchor_ids)
    low, high, real = low[anchor], high[anchor], real[anchor]
    index = SuffixNormIndex(matrix(rows))

    def pick(open_, pairs, limits):
        a, r, score = pairs
        other = labels[r] != anchor_labels[anchor[a]]
        a, r, score = a[other], r[other], score[other]
        full, found = np.ones(len(open_), bool), []
        for window in range(POSITIVES):
            inside = np.flatnonzero(real[a, window] & (score >= low[a, window]) & (score <= high[a, window]))
            counts = np.bincount(a[inside], minlength=len(anchor))[open_]
            full &= ~real[open_, window] | (counts >= NEGATIVES) | (limits <= low[open_, window])
            chosen = inside[best(a[inside], score[inside], ids[r[inside]], NEGATIVES)]
            found.append((a[chosen], np.full(len(chosen), window), ids[r[chosen]], score[chosen]))
        return full, tuple(np.concatenate(x) for x in zip(*found, strict=True))

    top = np.where(real, high, 0).max(axis=1)
    floor = np.where(real, low, np.iinfo(np.int64).max).min(axis=1)
    part = falling_join(index, matrix(anchors)[anchor], top, floor, pick)
    return batch([(anchor[a], *rest) for a, *rest in part], anchor_ids)


def in_blocks(rows: DataFrame, anchors: DataFrame, run: Callable) -> DataFrame:
    """Let every block of anchors meet every block of rows with as many dimensions."""
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n_rows, n_anchors = blocks(rows, BLOCK_ROWS), blocks(anchors, BLOCK_ANCHORS)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["row_block", "anchor_block", "size"]
    dealt = lambda df, row, anchor: df.withColumn("size", F.size("vector")).withColumn("row_block", row).withColumn("anchor_block", anchor)
    return (
        dealt(rows, own(n_rows), every(n_anchors))
        .groupBy(*key)
        .cogroup(dealt(anchors, every(n_rows), own(n_anchors)).groupBy(*key))
        .applyInArrow(run, FOUND)
    )


def first_of_all(found: DataFrame, most: int) -> DataFrame:
    """The best of what the blocks found, with rank from 1."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scratch: Scratch) -> DataFrame:
    """Up to NEGATIVES hard negatives for each anchor and each of its positives.

    `vectors` has vec_id (unique), label and embedding; other columns are
    ignored. A score is the inner product of two vectors whose components are
    rounded down to whole multiples of 1 / SCALE, in units of 1 / SCALE^2. An
    anchor's positives are the POSITIVES best other rows of its label; their
    negatives are the best rows of another label that score LEAST_PERCENT to
    MOST_PERCENT of the positive. Ties go to the smaller vec_id.

    Rows with a NULL id, label or vector, or with a NULL or non-finite
    component, take no part. Vectors are compared with those of as many
    dimensions only. An empty table, or an anchor without a positive or without
    a row in the window, gives no rows.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    named = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector")]
    anchors, rows = rows.where(is_anchor).select(*named), rows.select(*named)

    positives = scratch.store(first_of_all(in_blocks(rows, anchors, best_positives), POSITIVES))
    scores = positives.groupBy("anchor_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("positives")
    )
    anchors = anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "positives")
    negatives = first_of_all(in_blocks(rows, anchors, best_negatives), NEGATIVES)
    chosen = positives.select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return negatives.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
