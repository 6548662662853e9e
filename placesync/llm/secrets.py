"""Finding credentials in texts: by known patterns, and by a tagger that has learned from them.

The tagger is a linear-chain conditional random field over tokens with the
tags outside, begin and inside. It looks at a token's shape, the words around
it and traits of the whole file. Only long tokens with a digit can be part of
a secret, so every other token is tagged outside, and the chain falls apart
into short runs that are decoded on their own with the same result.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placesync.llm.batches import add_columns
from placesync.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "tagged"]
MARK = "[secret]"

TOKEN = re.compile(r"[A-Za-z0-9+/_.-]+")
WORD = re.compile(r"[^\W\d_]+")
# Shortest token that can be part of a secret.
LEAST_TOKEN = 10
# Characters around a token where its neighbours are looked for.
NEAR = 40

# Runs of each class (with and without a secret) that the tagger learns from.
EXAMPLES = 4000
BUCKETS, EPOCHS, RATE, PENALTY = 1 << 12, 12, 0.3, 1e-4
OUTSIDE, BEGIN, INSIDE = range(3)

SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
)
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
Span = tuple[int, int, int]


def known_spans(text: str) -> list[Span]:
    """Matches of the known patterns as (start, kind, end), in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Tokens that can be part of a secret, as (start, end), in runs with nothing but blanks between."""
    found: list[list[tuple[int, int]]] = []
    for m in TOKEN.finditer(text):
        token = m[0].rstrip(".")
        if len(token) < LEAST_TOKEN or token.isalpha() or not any(map(str.isdigit, token)):
            continue
        start = m.start()
        if found and text[found[-1][-1][1] : start].isspace():
            found[-1].append((start, start + len(token)))
        else:
            found.append([(start, start + len(token))])
    return found


def traits(text: str) -> list[str]:
    """What the whole file is like."""
    marks = sum(text.count(c) for c in "=;{}")
    return ["code" if 100 * marks > len(text) else "prose"]


def features(text: str, start: int, end: int, file: list[str]) -> list[int]:
    """Buckets of a token's features."""
    token = text[start:end]
    size = len(token)
    shape = re.sub(r"(.)\1+", r"\1", re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", token))))
    counts = [token.count(c) for c in set(token)]
    entropy = -sum(n / size * math.log2(n / size) for n in counts)
    before, after = text[max(0, start - NEAR) : start], text[end : end + NEAR]
    words = WORD.findall(before.lower())[-2:]
    mixed = len(shape) / size
    found = [
        "bias",
        f"size {min(12, size // 4)}",
        f"entropy {round(entropy)}",
        f"mixed {round(4 * mixed)}",
        f"head {shape[:3]}",
        f"classes {''.join(sorted(set(shape)))}",
        f"hex {all(c in '0123456789abcdef' for c in token)}",
        f"joined {before[-1:].strip()}",
        f"quoted {after[:1].strip()}",
        *(f"word {i} {w}" for i, w in enumerate(reversed(words))),
        *(f"next {w}" for w in WORD.findall(after.lower())[:1]),
        *file,
    ]
    return [zlib.crc32(f.encode()) % BUCKETS for f in found]


class Tagger:
    """Weights of the random field; `steps` scores a tag after another one."""

    def __init__(self):
        self.weights = np.zeros((BUCKETS, 3))
        self.steps = np.zeros((3, 3))
        self.steps[OUTSIDE, INSIDE] = -1e9

    def states(self, run: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[f].sum(axis=0) for f in run])

    def decode(self, run: list[list[int]]) -> list[int]:
        """The best tags of a run (Viterbi); outside tokens stand at both ends."""
        states = self.states(run)
        best, back = states[0] + self.steps[OUTSIDE], []
        for s in states[1:]:
            total = best[:, None] + self.steps
            back.append(total.argmax(axis=0))
            best = total.max(axis=0) + s
        tags = [int((best + self.steps[:, OUTSIDE]).argmax())]
        for b in reversed(back):
            tags.append(int(b[tags[-1]]))
        return tags[::-1]

    def chances(self, run: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each tag at each token, and expected steps from tag to tag."""
        states, n = self.states(run), len(run)
        ahead, behind = np.zeros((n, 3)), np.zeros((n, 3))
        ahead[0] = states[0] + self.steps[OUTSIDE]
        for i in range(1, n):
            ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + self.steps, axis=0) + states[i]
        behind[-1] = self.steps[:, OUTSIDE]
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.steps + states[i + 1] + behind[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1] + behind[-1])
        tags = np.exp(ahead + behind - total)
        steps = np.zeros((3, 3))
        steps[OUTSIDE] += tags[0]
        steps[:, OUTSIDE] += tags[-1]
        for i in range(1, n):
            steps += np.exp(ahead[i - 1][:, None] + self.steps + states[i] + behind[i] - total)
        return tags, steps

    def learn(self, examples: list[tuple[list[list[int]], list[int]]], seed: int = 4) -> None:
        """Raise the likelihood of tagged runs by adaptive gradient steps."""
        order = np.random.default_rng(seed)
        sums, step_sums = np.full((BUCKETS, 3), 1e-2), np.full((3, 3), 1e-2)
        for _ in range(EPOCHS):
            for k in order.permutation(len(examples)):
                run, tags = examples[k]
                expected, steps = self.chances(run)
                for f, tag, e in zip(run, tags, expected, strict=True):
                    slope = -e - PENALTY * self.weights[f]
                    slope[:, tag] += 1
                    sums[f] += slope**2
                    self.weights[f] += RATE * slope / np.sqrt(sums[f])
                real = np.zeros((3, 3))
                np.add.at(real, ([OUTSIDE, *tags], [*tags, OUTSIDE]), 1)
                slope = real - steps
                slope[OUTSIDE, INSIDE] = 0
                step_sums += slope**2
                self.steps += RATE * slope / np.sqrt(step_sums)


def tags_of(run: list[tuple[int, int]], known: list[Span]) -> list[int]:
    """Tags of a run by the known patterns."""
    tags: list[int] = []
    last = None
    for start, end in run:
        hit = next((k for k, (a, _, b) in enumerate(known) if a < end and start < b), None)
        tags.append(OUTSIDE if hit is None else INSIDE if hit == last else BEGIN)
        last = hit
    return tags


def learn(df: DataFrame, text: str = "text") -> Tagger | None:
    """Train the tagger on what the known patterns find in the texts of `df`.

    At most EXAMPLES runs with a secret and as many without are used, chosen by
    hash among all texts. None if no text has a known secret.
    """
    fields = [T.StructField("run", T.ArrayType(T.ArrayType(T.IntegerType()))), T.StructField("tags", T.ArrayType(T.IntegerType()))]

    def make():
        def run(texts: pa.Array) -> list[pa.Array]:
            found, tags = [], []
            for value in texts.to_pylist():
                own, marks = [], []
                if value and (parts := runs(value)):
                    known, file = known_spans(value), traits(value)
                    own = [[features(value, a, b, file) for a, b in part] for part in parts]
                    marks = [tags_of(part, known) for part in parts]
                found.append(own)
                tags.append(marks)
            deep = pa.list_(pa.list_(pa.list_(pa.int32())))
            return [pa.array(found, deep), pa.array(tags, pa.list_(pa.list_(pa.int32())))]

        return run

    nested = [T.StructField(f.name, T.ArrayType(f.dataType)) for f in fields]
    found = add_columns(df.select(text), text, nested, make, keep=False).select(F.explode(F.arrays_zip("run", "tags")).alias("r"))
    found = found.select("r.*", F.xxhash64("r").alias("h"), (F.array_max("r.tags") > 0).alias("secret"))
    # Top rows by hash: each task sends no more than it may keep.
    chosen = [r for secret in (True, False) for r in found.where(F.col("secret") == secret).orderBy("h").limit(EXAMPLES).collect()]
    if not any(r.secret for r in chosen):
        return None
    tagger = Tagger()
    tagger.learn([(r.run, r.tags) for r in chosen])
    return tagger


def find_spans(text: str | None, tagger: Tagger | None) -> list[Span]:
    """All secrets of a text as (start, kind, end); tagged ones don't touch those of known patterns."""
    if not text:
        return []
    known = known_spans(text)
    if tagger is None:
        return known
    found, file = list(known), None
    for run in runs(text):
        if all(any(a < e and s < b for a, _, b in known) for s, e in run):
            continue
        file = file or traits(text)
        tags = tagger.decode([features(text, a, b, file) for a, b in run])
        at = 0
        while at < len(run):
            end = at + 1
            if tags[at] != OUTSIDE:
                while end < len(run) and tags[end] == INSIDE:
                    end += 1
                a, b = run[at][0], run[end - 1][1]
                if not any(x < b and a < y for x, _, y in known):
                    found.append((a, 3, b))
            at = end
    return sorted(found)


def with_secrets(df: DataFrame, tagger: Tagger | None, text: str = "text", spans: str = "secrets", keep: bool = True) -> DataFrame:
    """Add the secrets of each whole text: their kinds and places in code points, by start; none for NULL."""

    def make():
        def run(texts: pa.Array) -> list[pa.Array]:
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t, tagger)] for t in texts.to_pylist()]
            return [pa.array(rows, ARROW_SPANS)]

        return run

    return add_columns(df, text, [T.StructField(spans, T.ArrayType(SPAN))], make, keep)


def redacted(text: str, found: list[Span]) -> str:
    """The text with MARK in place of every secret."""
    parts, at = [], 0
    for start, _, end in found:
        if start >= at:
            parts += [text[at:start], MARK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(df: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """Replace every secret in the texts by MARK; all else stays."""
    names = df.columns

    def make():
        def run(texts: pa.Array) -> list[pa.Array]:
            return [pa.array([t and redacted(t, find_spans(t, tagger)) for t in texts.to_pylist()], pa.string())]

        return run

    return add_columns(df, text, [T.StructField(text, T.StringType())], make).select(*names)


def secret_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials: counts by pattern, and all places."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = with_secrets(documents, learn(documents), keep=False)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in KINDS if k != "tagged"],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        count("tagged"),
    )
