"""Language of a text, by kernels over the character n-grams that it contains.

Two texts are alike by the share of 1-, 2- and 3-grams (of UTF-8 bytes, in
lower case, with blanks for all that isn't a letter) that both contain. A
small set of texts per language serves as landmarks: likeness to them, in
Nyström coordinates, stands for the whole kernel. Kernel ridge regression of
each language against the rest turns into ridge regression there, and a batch
of texts is scored by a few matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placesync.llm.batches import Scratch, add_columns
from placesync.llm.ridge import solve, vectors
from placesync.llm.words import SLICE_BYTES, utf8
from placesync.tables import read_table

UNKNOWN = "und"
# Texts per language that serve as landmarks, and about how many it is learned from.
LANDMARKS, EXAMPLES = 24, 1000
# N-grams that are compared: those that most landmarks contain.
VOCABULARY = 6000
PENALTY = 1e-4
# Texts with a smaller part of their three-letter sequences known are taken for no known language.
LEAST_KNOWN = 0.5
ROWS = 256

# Letters a-z are 1 to 26, bytes of other characters follow, all else is 0.
LETTER = np.zeros(256, np.int32)
LETTER[97:123] = range(1, 27)
LETTER[128:] = range(27, 155)
BASE = 155
CODES = BASE**3 + BASE**2 + BASE


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of some texts, and the text that each is in; the letters' own blanks are left out."""
    data, starts = utf8(pc.utf8_lower(texts))
    letters = LETTER[data]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(starts))
    codes, owners = [letters + BASE**3 + BASE**2], [owner]
    two = letters[:-1] * BASE + letters[1:]
    codes.append(two + BASE**3)
    owners.append(np.where(owner[:-1] == owner[1:], owner[:-1], -1))
    codes.append(two[:-1] * BASE + letters[2:])
    owners.append(np.where(owner[:-2] == owner[2:], owner[:-2], -1))
    return np.concatenate(codes), np.concatenate(owners)


def presence(texts: pa.Array, place: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` n-grams each text contains; `place` has the column of each code or -1."""
    found = np.zeros((len(texts), size), np.float32)
    codes, owners = grams(texts)
    columns = place[codes]
    good = (columns >= 0) & (owners >= 0)
    found[owners[good], columns[good]] = 1
    return found


@dataclass
class LanguageModel:
    """What a prediction needs; its size depends on the number of languages only."""

    languages: list[str]
    codes: np.ndarray
    # From n-gram presence to Nyström coordinates, in two steps.
    landmarks: np.ndarray
    whiten: np.ndarray
    weights: np.ndarray

    def places(self) -> np.ndarray:
        place = np.full(CODES, -1, np.int16)
        place[self.codes] = range(len(self.codes))
        return place

    def coordinates(self, texts: pa.Array, place: np.ndarray) -> np.ndarray:
        x = presence(texts, place, len(self.codes))
        size = np.sqrt(np.maximum(1, x.sum(axis=1, keepdims=True)))
        return (x @ self.landmarks) / size @ self.whiten

    def known(self, texts: pa.Array, place: np.ndarray) -> np.ndarray:
        """The part of each text's three-letter sequences that the landmarks have; 1 for texts without any."""
        codes, owners = grams(texts)
        three = (codes > 0) & (codes < BASE**3) & (owners >= 0)
        total = np.bincount(owners[three], minlength=len(texts))
        found = np.bincount(owners[three & (place[codes] >= 0)], minlength=len(texts))
        return np.where(total > 0, found / np.maximum(1, total), 1.0)

    def scores(self, texts: pa.Array, place: np.ndarray) -> np.ndarray:
        return self.coordinates(texts, place) @ self.weights[:-1] + self.weights[-1]


def code_sets(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by the codes of its distinct n-grams."""

    def make():
        def run(texts: pa.Array) -> list[pa.Array]:
            codes, owners = grams(texts)
            return [pa.array([np.unique(codes[owners == i]) for i in range(len(texts))], pa.list_(pa.int32()))]

        return run

    return add_columns(df, text, [T.StructField("codes", T.ArrayType(T.IntegerType()))], make, keep=False, max_bytes=1 << 16)


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def fit(examples: DataFrame) -> LanguageModel | None:
    """Learn from columns `text` and `lang`; None if there is nothing to learn from.

    About EXAMPLES texts per language are used, chosen by a hash of the text,
    and LANDMARKS of them are landmarks. Languages of fewer texts use all.
    """
    examples = examples.where(F.col("lang").isNotNull() & has_letter()).select("text", "lang")
    counts = {r.lang: r.n for r in examples.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    languages = sorted(counts)

    def sample(most: int, salt: int) -> DataFrame:
        """About `most` rows of each language."""
        share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / n))])
        return examples.where(F.pmod(F.xxhash64("text", F.lit(salt)), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    chosen = code_sets(sample(LANDMARKS, 1)).collect() or code_sets(sample(1 << 62, 1).limit(LANDMARKS)).collect()
    found = np.bincount(np.concatenate([r.codes for r in chosen]), minlength=CODES)
    codes = np.sort(np.argsort(-found, kind="stable")[: min(VOCABULARY, int((found > 0).sum()))])
    marks = np.array([np.isin(codes, r.codes) for r in chosen], np.float32)
    marks /= np.sqrt(np.maximum(1, marks.sum(axis=1, keepdims=True)))
    values, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    model = LanguageModel(languages, codes, marks.T.copy(), (axes[:, good] / np.sqrt(values[good])).astype(np.float32), np.zeros(0))

    def make():
        place = model.places()

        def run(texts: pa.Array) -> list[pa.Array]:
            parts = [model.coordinates(texts.slice(i, ROWS), place) for i in range(0, len(texts), ROWS)]
            return [pa.array(list(np.concatenate(parts).astype(np.float64)), pa.list_(pa.float64()))]

        return run

    inputs = add_columns(
        sample(EXAMPLES, 2), "text", [T.StructField("inputs", T.ArrayType(T.DoubleType()))], make, keep=False, max_bytes=SLICE_BYTES
    )
    targets = inputs.select("inputs", F.array(*[(F.col("lang") == x).cast("double") for x in languages]).alias("targets"))
    weights = solve(targets, "inputs", "targets", lambda x: x, PENALTY)
    if weights is None:
        return None
    model.weights = weights
    return model


def predict(df: DataFrame, model: LanguageModel | None, text: str = "text", keep: bool = True) -> DataFrame:
    """Add `lang_pred`, `score` and `known` (0 to 1) for each whole text.

    The scores of all languages add up to 1, so one of them is always the best;
    `known` tells whether the text looks like any of them.

    NULL and texts without a letter get UNKNOWN, 0 and 0, and so does every text
    if there is no model.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("known", T.DoubleType())]
    if model is None:
        return df.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "known": F.lit(0.0)}).drop(*([] if keep else [text]))

    def make():
        place = model.places()
        names = np.array(model.languages, object)

        def run(texts: pa.Array) -> list[pa.Array]:
            parts = [model.scores(texts.slice(i, ROWS), place) for i in range(0, len(texts), ROWS)]
            scores = np.concatenate(parts)
            known = np.concatenate([model.known(texts.slice(i, ROWS), place) for i in range(0, len(texts), ROWS)])
            return [pa.array(names[scores.argmax(axis=1)], pa.string()), pa.array(np.clip(scores.max(axis=1), 0, 1)), pa.array(known)]

        return run

    marked = df.withColumn("__letter", has_letter(text))
    found = add_columns(marked, text, fields, make, keep, SLICE_BYTES)
    return found.withColumns(
        {
            "lang_pred": F.when(F.col("__letter"), F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(F.col("__letter"), F.col("score")).otherwise(0.0),
            "known": F.when(F.col("__letter"), F.col("known")).otherwise(0.0),
        }
    ).drop("__letter")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's language is kept for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % 4 == 2


def predicted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, and whether its given language was held out from learning."""
    documents = read_table(spark, root, "documents")
    model = fit(documents.where(~held_out()))
    found = predict(documents.select("doc_id", "text"), model, keep=False)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def known_language_documents(documents: DataFrame) -> DataFrame:
    """The documents whose text is in a language that `lang` names for others, with all their columns.

    Left out are NULL and empty texts, those without a letter, letter junk and
    texts in other languages: too few of their three-letter sequences are
    known. Without any `lang` there is no known language, and nothing stays.
    """
    names = documents.columns
    marked = documents.select(F.struct(*names).alias("row"), F.col("text").alias("__text"))
    found = predict(marked, fit(documents.where(~held_out())), "__text", keep=False)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("known") >= LEAST_KNOWN)).select("row.*")
