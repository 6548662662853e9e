"""A quality score for documents, learned from labelled ones.

Statistics of a document go through random Fourier features, which stand for
a Gaussian kernel. Ridge regression on them gives a raw score, and isotonic
regression on labelled rows that the ridge step hasn't seen makes a
probability of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placesync.llm.batches import Scratch, add_columns
from placesync.llm.ridge import solve, vectors
from placesync.llm.words import SLICE_BYTES, utf8, word_hashes
from placesync.tables import read_table

# Documents that score less are rejected.
THRESHOLD = 0.3
FOURIER_FEATURES = 384
PENALTY = 1e-5
# Widths of raw scores that the calibration keeps apart.
SCORE_STEP = 1e-3

# Character classes whose shares are measured; all other characters are letters.
CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:'\"()-", "!?", "|", "#$%&*+/<=>@[\\]^_`{}~"]


def class_table() -> np.ndarray:
    """Class of each byte: letters 0, the others from 1 on, bytes inside a character last."""
    table = np.zeros(256, np.uint8)
    for i, characters in enumerate(CLASSES, 1):
        table[list(characters.encode())] = i
    table[128:192] = len(CLASSES) + 1
    return table


CLASS = class_table()


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: length, shares of character classes, word lengths, repetition."""
    data, starts = utf8(texts)
    n, kinds = len(texts), len(CLASSES) + 2
    size = np.diff(starts)
    owner = np.repeat(np.arange(n, dtype=np.int64) * kinds, size)
    counts = np.bincount(owner + CLASS[data], minlength=n * kinds).reshape(n, kinds)
    characters = np.maximum(1, counts[:, :-1].sum(axis=1))
    words, lengths, at = word_hashes(data, starts)
    number = np.diff(at)
    of = np.repeat(np.arange(n), number)
    mean = np.bincount(of, lengths, n) / np.maximum(1, number)
    spread = np.sqrt(np.bincount(of, (lengths - mean[of]) ** 2, n) / np.maximum(1, number))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    shares = np.sqrt(counts[:, :-1] / characters[:, None])
    repeated = np.sqrt(np.bincount(of, again, n) / np.maximum(1, number))
    return np.column_stack([np.log1p(characters), np.log1p(mean), np.log1p(spread), repeated, shares])


def with_statistics(df: DataFrame, text: str = "text", column: str = "statistics", keep: bool = True) -> DataFrame:
    """Add the statistics of each whole text; NULL counts as empty."""

    def make():
        def run(texts: pa.Array) -> list[pa.Array]:
            found = statistics(texts)
            ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
            return [pa.ListArray.from_arrays(ends, pa.array(found.ravel()))]

        return run

    return add_columns(df, text, [T.StructField(column, T.ArrayType(T.DoubleType()))], make, keep, SLICE_BYTES)


@dataclass
class QualityModel:
    """What scoring needs; its size is fixed."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    # Raw scores and their calibrated values, both ascending.
    raw: np.ndarray
    calibrated: np.ndarray

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of document statistics."""
        return np.sqrt(2 / len(self.shifts)) * np.cos((x - self.mean) / self.scale @ self.directions + self.shifts)

    def raw_score(self, x: np.ndarray) -> np.ndarray:
        return self.expand(x) @ self.weights[:-1] + self.weights[-1]

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(x), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to `values` in weighted squares."""
    blocks: list[list[float]] = []
    for v, w in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks[-1]
            blocks[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def score_column(model: QualityModel, df: DataFrame, column: str, calibrated: bool = True, statistics: str = "statistics") -> DataFrame:
    """Replace the statistics by their score."""

    def make():
        def run(x: pa.Array) -> list[pa.Array]:
            found = vectors(x)
            return [pa.array(model.score(found) if calibrated else model.raw_score(found))]

        return run

    return add_columns(df, statistics, [T.StructField(column, T.DoubleType())], make, keep=False)


def fit(examples: DataFrame, scratch: Scratch, seed: int = 5) -> QualityModel:
    """Learn from rows with `statistics` and `label` (1: good, 0: bad); other labels are left out.

    Every labelled row counts: three quarters go to the ridge step, the others
    to the calibration. Without labels, every document scores 0.5.
    """
    examples = scratch.store(
        examples.where(F.col("label").isin(0, 1)).select("statistics", F.array(F.col("label").cast("double")).alias("target"))
    )
    width = len(statistics(pa.array([""]))[0])
    moments = examples.select(
        *[F.avg(F.col("statistics")[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.col("statistics")[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    numbers = np.array([x or 0.0 for x in moments])
    random = np.random.default_rng(seed)
    model = QualityModel(
        mean=numbers[:width],
        scale=np.maximum(numbers[width:], 1e-3),
        directions=random.normal(size=(width, FOURIER_FEATURES)) / np.sqrt(width),
        shifts=random.uniform(0, 2 * np.pi, FOURIER_FEATURES),
        weights=np.zeros(FOURIER_FEATURES + 1),
        raw=np.zeros(1),
        calibrated=np.full(1, 0.5),
    )
    part = F.pmod(F.xxhash64("statistics"), F.lit(4))
    weights = solve(examples.where(part != 0), "statistics", "target", model.expand, PENALTY)
    if weights is None:
        return model
    model.weights = weights[:, 0]
    scored = score_column(model, examples.where(part == 0), "raw", calibrated=False)
    steps = (
        scored.groupBy(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")) / SCORE_STEP).cast("int").alias("step"))
        .agg(F.avg(F.col("target")[0]).alias("good"), F.count("*").alias("n"))
        .collect()
    )
    if steps:
        steps.sort(key=lambda r: r.step)
        model.raw = np.array([r.step * SCORE_STEP for r in steps])
        model.calibrated = isotonic(np.array([r.good for r in steps]), np.array([float(r.n) for r in steps]))
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(1)) % 5 == 0


def labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and label of the documents to learn from."""
    known = labels.where(~held_out()).select(F.col("doc_id").alias("__id"), F.col("quality").alias("label"))
    return documents.select("doc_id", "statistics").join(known, F.col("doc_id") == F.col("__id")).select("statistics", "label")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out from learning."""
    scratch = Scratch(spark, "quality")
    documents = with_statistics(read_table(spark, root, "documents").select("doc_id", "text"), keep=False)
    documents = scratch.store(documents)
    model = fit(labelled(documents, read_table(spark, root, "labels")), scratch)
    return score_column(model, documents, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def good_documents(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score THRESHOLD or more, with all their columns."""
    scratch = Scratch(spark, "good")
    examples = with_statistics(documents.select("doc_id", "text"), keep=False)
    model = fit(labelled(examples, labels), scratch)
    scored = score_column(model, with_statistics(documents, column="__statistics"), "__score", statistics="__statistics")
    return scored.where(F.col("__score") >= THRESHOLD).drop("__score")
