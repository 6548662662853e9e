"""Byte-pair encoding and decoding with a byte-level vocabulary file.

Each word keeps a segment tree over the ranks of its adjacent pairs. The root
is the leftmost pair of the lowest rank; merging it changes at most three
leaves, which takes a logarithmic number of updates. Trees of many words are
rows of one array, so that one step merges a pair in each of them.

Words repeat, so a task encodes each distinct word once and then looks it up.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placesync.llm.batches import add_columns
from placesync.tables import read_table

# What the vocabulary's pre-tokeniser takes as one word.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Unicode white space.
SPACES = r"\t-\r \x85\xa0  -     　"
# Distinct words that a task remembers; beyond it starts anew, with the same results.
REMEMBERED_WORDS = 200_000
# Leaves of all trees that are merged together.
LEAVES = 1 << 17
NO_PAIR = np.int64(1) << 62


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {chr(b if b in visible else next(rest)): b for b in range(256)}


class PairRanks:
    """Rank and result of each mergeable pair of token ids."""

    def __init__(self, first: np.ndarray, second: np.ndarray, merged: np.ndarray):
        keys = (first.astype(np.int64) << 32) | second
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int64), merged.astype(np.int32)

    def rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it can't be merged; ids under 0 never can."""
        if not len(self.keys):
            return np.full(len(first), -1, np.int64)
        keys = (first.astype(np.int64) << 32) | second
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (first >= 0) & (second >= 0), self.ranks[at], -1)


def merge_pairs(words: list[np.ndarray], pairs: PairRanks) -> list[np.ndarray]:
    """Merge each word's pairs, leftmost of lowest rank first, until none is left."""
    out: list[np.ndarray] = list(words)
    by_leaves: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        if len(word) > 1:
            by_leaves.setdefault(1 << (len(word) - 1).bit_length(), []).append(i)
    for leaves, members in by_leaves.items():
        step = max(1, LEAVES // leaves)
        for at in range(0, len(members), step):
            part = members[at : at + step]
            for i, ids in zip(part, _merge_trees([words[i] for i in part], leaves, pairs), strict=True):
                out[i] = ids
    return out


def _merge_trees(words: list[np.ndarray], leaves: int, pairs: PairRanks) -> list[np.ndarray]:
    n, width = len(words), leaves + 1  # the last column stands for "no neighbour"
    lengths = np.fromiter(map(len, words), np.int64, n)
    ids = np.full((n, width), -1, np.int32)
    ids[np.arange(width) < lengths[:, None]] = np.concatenate(words)
    after = np.broadcast_to(np.arange(1, width + 1), (n, width)).copy()
    after[np.arange(width) >= lengths[:, None] - 1] = leaves
    before = np.broadcast_to(np.arange(-1, width - 1), (n, width)).copy()
    before[:, 0] = leaves

    tree = np.full((n, 2 * leaves), NO_PAIR)
    ranks = pairs.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, leaves)
    tree[:, leaves:] = np.where(ranks >= 0, ranks * leaves + np.arange(leaves), NO_PAIR)
    level = leaves
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2

    ids, after, before, tree = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
    merged_by_rank = pairs.merged
    rows = np.arange(n)
    while len(rows):
        best = tree[rows * 2 * leaves + 1]
        rows = rows[best < NO_PAIR]
        best = best[best < NO_PAIR]
        if not len(rows):
            break
        base, top = rows * width, rows * 2 * leaves
        left = best % leaves
        gone = after[base + left]
        right = after[base + gone]
        ahead = before[base + left]
        ids[base + left] = merged_by_rank[best // leaves]
        ids[base + gone] = -1
        after[base + left] = right
        before[base + right] = left
        new = pairs.rank(ids[base + left], np.where(right < leaves, ids[base + right], -1))
        old = pairs.rank(np.where(ahead < leaves, ids[base + ahead], -1), ids[base + left])
        tree[top + leaves + gone] = NO_PAIR
        tree[top + leaves + left] = np.where(new >= 0, new * leaves + left, NO_PAIR)
        has = ahead < leaves
        tree[(top + leaves + ahead)[has]] = np.where(old >= 0, old * leaves + ahead, NO_PAIR)[has]
        for leaf in (gone, left, np.where(has, ahead, left)):
            node = (leaf + leaves) // 2
            while node[0]:
                tree[top + node] = np.minimum(tree[top + 2 * node], tree[top + 2 * node + 1])
                node = node // 2
    ids = ids.reshape(n, width)
    return np.split(ids[ids >= 0], np.cumsum((ids >= 0).sum(axis=1))[:-1])


class ByteCodec:
    """Encodes and decodes texts by the vocabulary, merges and special tokens of a JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: bytes(symbols[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.id_of_byte = np.array([vocab[c] for c in sorted(symbols, key=symbols.get)], np.int32)
        columns = [np.array([vocab[x] for x in m], np.int64) for m in zip(*merges, strict=True)] if merges else [np.zeros(0, np.int64)] * 2
        self.pairs = PairRanks(*columns, np.array([vocab[a + b] for a, b in merges], np.int32))
        self.word = regex.compile(WORD)
        # A blank splits words unless it stands between white space, or at the end after it.
        self.mixed_spaces = regex.compile(f"[{SPACES}] (?:[{SPACES}]|\\Z)|\\A (?:[{SPACES}]|\\Z)")
        self.unit = regex.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")
        self.special_split = regex.compile("|".join(f"({regex.escape(t)})" for t in self.special)) if self.special else None
        self.known: dict[str, bytes] = {}

    def learn(self, units: set[str]) -> None:
        """Encode the units that aren't known yet; a unit is some words in a row."""
        if len(self.known) + len(units) > REMEMBERED_WORDS:
            self.known.clear()
        new = [u for u in units if u not in self.known]
        words = [self.word.findall(u) for u in new]
        place: dict[str, int] = {}
        for found in words:
            for w in found:
                place.setdefault(w, len(place))
        raw = [self.id_of_byte[np.frombuffer(w.encode(), np.uint8)] for w in place]
        coded = [ids.tobytes() for ids in merge_pairs(raw, self.pairs)]
        self.known.update(
            (u, coded[place[found[0]]] if len(found) == 1 else b"".join([coded[place[w]] for w in found]))
            for u, found in zip(new, words, strict=True)
        )

    def units(self, text: str) -> list[str]:
        """The text in parts that no word crosses."""
        if self.mixed_spaces.search(text):
            return self.unit.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + x for x in rest]] if first else [" " + x for x in rest]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a special token's string becomes its id."""
        parts: list[list[str | bytes]] = []
        for text in texts:
            text = text or ""
            found: list[str | bytes] = []
            if self.special_split and any(s in text for s in self.special):
                for x in self.special_split.split(text):
                    if x in self.special:
                        found.append(np.int32(self.special[x]).tobytes())
                    elif x:
                        found += self.units(x)
            else:
                found = self.units(text) if text else []
            parts.append(found)
        self.learn({x for found in parts for x in found if isinstance(x, str)})
        known = self.known
        return [
            np.frombuffer(b"".join([known[x] if isinstance(x, str) else x for x in found]), np.int32) for found in parts
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        bytes_of = self.bytes_of
        return b"".join([bytes_of[i] for i in ids.tolist()]).decode(errors="replace")


def read_vocabulary(spark: SparkSession, path: str):
    """Broadcast a vocabulary file (a few MB, whatever the data's size)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", keep: bool = True) -> DataFrame:
    """Add column `ids`: the token ids of `text`, an empty list for NULL or empty text.

    Without `keep`, `text` itself is left out.
    """
    shared = read_vocabulary(df.sparkSession, vocabulary)

    def make():
        codec = ByteCodec(shared.value)

        def run(texts: pa.Array) -> list[pa.Array]:
            coded = codec.encode(texts.to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in coded])]).astype(np.int32)
            return [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(coded), pa.int32()))]

        return run

    return add_columns(df, text, [T.StructField(ids, T.ArrayType(T.IntegerType()))], make, keep)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column `text`: the text of the token ids in `ids`, empty for NULL."""
    shared = read_vocabulary(df.sparkSession, vocabulary)

    def make():
        codec = ByteCodec(shared.value)

        def run(lists: pa.Array) -> list[pa.Array]:
            flat = np.asarray(lists.values, np.int32)
            ends = np.asarray(lists.offsets)
            return [pa.array([codec.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())]

        return run

    return add_columns(df, ids, [T.StructField(text, T.StringType())], make)


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digest of the token ids of every document, and of the text decoded from them.

    Comparing the digests between two runs, or with another encoder, shows
    whether any document is tokenised differently. `vocabulary` defaults to
    byte_bpe_50k.json in TOKENIZER_DIR.
    """
    import os

    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return decode(encode(documents, path, keep=False), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
