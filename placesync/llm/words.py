"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

# Text that one call should get: its arrays take some 60 times as much.
SLICE_BYTES = 1 << 20
# What an `IdTable` takes for a word, besides its letters.
WORD_BYTES = 150
# Odd multipliers of the two hash steps (from the splitmix64 generator) and of the polynomials.
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
STEP_BYTE, STEP_WORD = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def powers(step: int, n: int) -> np.ndarray:
    """The first `n` powers of `step` modulo 2^64."""
    factors = np.full(n, step, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts; the last number is the end."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    starts = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(starts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, its length in bytes, and where each text's words start.

    Words are runs without ASCII white space; A-Z count as a-z.
    """
    inside = ~BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = starts[:-1][starts[:-1] < len(data)]
    first[begins] = inside[begins]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    lengths = np.add.reduceat(inside, at, dtype=np.int64)
    place = np.arange(len(data), dtype=np.int32)
    place[at[0] :] -= np.repeat(at, np.diff(at, append=len(data))).astype(np.int32)
    place[: at[0]] = 0
    place[~inside] = 0
    terms = powers(STEP_BYTE, int(lengths.max()) + 1)[place] * (LOWER[data].astype(np.uint64) + np.uint64(1))
    terms[~inside] = 0
    return mix(np.add.reduceat(terms, at)), lengths, np.searchsorted(at, starts)


def shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word shingles, and where each text's hashes start.

    A text with fewer words has one shingle of all of them; without words, none.
    """
    words, _, starts = word_hashes(*utf8(texts))
    counts = np.diff(starts)
    step = powers(STEP_WORD, size)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size if len(rolled) else 0):
        rolled += words[j : j + len(rolled)] * step[j]
    rolled = mix(rolled)
    parts = []
    for a, n in zip(starts[:-1].tolist(), counts.tolist(), strict=True):
        if n >= size:
            found = np.sort(rolled[a : a + n - size + 1])
            parts.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            # The word count keeps short sequences apart from full shingles.
            parts.append(mix((words[a : a + n] * step[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)) if n else words[:0])
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate(parts) if parts else words, np.concatenate([[0], np.cumsum(sizes)])


class IdTable:
    """Token ids of distinct words: each word is encoded once, and texts are put together from the table's rows.

    What the table remembers takes about `most_bytes`; beyond that it keeps only
    words that came up again since the last time, or none if those are too many.
    The results are the same. The rows of `fixed` are always there.
    """

    def __init__(self, encode: Callable[[list], list[list[int]]], most_bytes: int, fixed: Sequence[int] = ()):
        self.encode, self.most_bytes, self.fixed = encode, most_bytes, fixed
        self.forget()

    def forget(self) -> None:
        self.known: dict = {}
        self.ids = np.array(self.fixed, "<u4")
        self.starts = np.arange(len(self.fixed) + 1)
        self.again = np.zeros(len(self.fixed), bool)
        self.remembered = 0

    def forget_rare(self) -> None:
        """Keep only the words that were looked up again."""
        again = self.again
        kept = [(w, row) for w, row in self.known.items() if again[row]]
        rows = np.array([*range(len(self.fixed)), *[row for _, row in kept]], np.int64)
        ids, starts = self.take(rows)
        self.forget()
        size = sum(WORD_BYTES + len(w) for w, _ in kept)
        if 2 * size <= self.most_bytes:
            self.known = {w: i for i, (w, _) in enumerate(kept, len(self.fixed))}
            self.ids, self.starts, self.remembered = ids, starts, size
            self.again = np.zeros(len(rows), bool)

    def rows(self, words: list) -> np.ndarray:
        """Each word's row in the table, after encoding the new ones."""
        if self.remembered > self.most_bytes:
            self.forget_rare()
        new = [w for w in words if w not in self.known]
        before = len(self.again)
        coded = self.encode(new)
        self.known.update(zip(new, range(len(self.starts) - 1, len(self.starts) - 1 + len(new)), strict=True))
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), "<u4", int(sizes.sum())))
        self.remembered += WORD_BYTES * len(new) + sum(map(len, new))
        rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.again = np.append(self.again, np.zeros(len(new), bool))
        self.again[rows[rows < before]] = True
        return rows

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some rows one after another, and where each row's ids start; the last number is the end."""
        counts = np.diff(self.starts)[rows]
        out = np.concatenate([[0], np.cumsum(counts)])
        source = np.repeat(self.starts[rows] - out[:-1], counts) + np.arange(out[-1])
        return self.ids[source], out
