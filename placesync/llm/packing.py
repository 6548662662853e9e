"""Packing tokenised documents into training sequences of several lengths.

Documents go to tiers of context sizes. Full windows of the largest size are
cut from a document first; what is left goes to the smallest tier that holds
it. Each tier is packed from its own documents, longest tier first, and gaps
in a window are filled from the shorter tiers: by the longest document that
fits, and at last by the head of one that doesn't. Every sequence is then as
long as its tier, and short documents keep short contexts. Sequences are dealt
into step groups of about equal token counts.

Each task packs the documents of its own partition, so nothing is shuffled,
and a task that is run again gives the same sequences. Only what a task ends
with, less than one window, may need padding.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placesync.llm.batches import give_back_memory, slices
from placesync.llm.byte_pairs import read_vocabulary
from placesync.llm.words import BLANK, LOWER, IdTable, utf8
from placesync.tables import read_table

TIERS = (256, 512, 1024, 2048)
# Token id after each document.
END_OF_DOCUMENT = 1
# Tokens whose documents are packed together, and tokens of a step group.
POOL_TOKENS = 1 << 21
STEP_TOKENS = 1 << 16
# What the distinct words that a task remembers may take, and the text that is looked up at once.
REMEMBERED_BYTES, SLICE_BYTES = 32 << 20, 2 << 20

# A word that is one token and never part of another's. Words that hold it are encoded one by one.
SEPARATOR = "|"
JOINED_WORDS = 2000
# Up to here, each letter is one character in upper and lower case, whatever stands next to it.
PLAIN_CHARACTERS = 0x130
# Kinds of bytes, and between which of them a word of the vocabulary always ends. "'s" and the like stay together.
BETWEEN, LETTER, APOSTROPHE, OTHER, UNKNOWN = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[BLANK], KINDS[ord("'")], KINDS[128:] = BETWEEN, APOSTROPHE, UNKNOWN
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
# The letters from À to ÿ take two bytes: this one, and any other of their range but those of × and ÷.
LATIN = ord("À") >> 6 | 0xC0
NO_LETTERS = [ord(c) & 0x3F | 0x80 for c in "×÷"]
CUTS = np.zeros((5, 5), bool)
CUTS[LETTER, [APOSTROPHE, OTHER]] = CUTS[OTHER, LETTER] = True

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("sequence_length", T.LongType()),
        T.StructField("step_group", T.LongType()),
    ]
)


class WordTokenizer:
    """Token ids of texts under a vocabulary that never joins text across white space.

    Each distinct word is encoded once by the tokenizers library and looked up
    afterwards. The vocabulary must take A-Z as a-z, and runs of letters as
    words of their own.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.table = IdTable(self.encode_words, REMEMBERED_BYTES)
        if not json.loads(vocabulary)["model"].get("end_of_word_suffix"):
            raise ValueError("the vocabulary must mark word ends and drop white space")
        self.added = "|".join(re.escape(t.content) for t in self.library.get_added_tokens_decoder().values())
        self.spelling = self.letters()
        self.plain_word = re.compile(f"[{''.join(map(chr, self.spelling))}]+")

    def letters(self) -> dict[int, str]:
        """How the vocabulary spells each character that never ends a run of letters."""
        found = {}
        for c in range(PLAIN_CHARACTERS):
            pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(f"a{chr(c)}a"))
            if len(pieces) == 1:
                found[c] = pieces[0][0][1:-1]
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of single words.

        A run of plain letters goes straight to the library's model, as nothing
        cuts it. Of other words, many make one text, with separators in between.
        """
        tokenize, spelling = self.library.model.tokenize, self.spelling
        plain = [self.plain_word.fullmatch(w) is not None for w in words]
        others = iter(self.encode_joined([w for w, p in zip(words, plain) if not p]))
        return [[t.id for t in tokenize(w.translate(spelling))] if p else next(others) for w, p in zip(words, plain)]

    def encode_joined(self, words: list[str]) -> list[list[int]]:
        """Ids of words of any kind."""
        (separator,) = self.library.encode(SEPARATOR, add_special_tokens=False).ids
        plain = [w for w in words if SEPARATOR not in w]
        coded = []
        # The library's results take some hundred bytes per token, so they are read in small parts.
        for at in range(0, len(plain), JOINED_WORDS):
            joined = f" {SEPARATOR} ".join([*plain[at : at + JOINED_WORDS], ""])
            ids = self.library.encode_batch_fast([joined], add_special_tokens=False)[0].ids
            ends = np.flatnonzero(np.array(ids) == separator).tolist()
            coded += [ids[a:b] for a, b in zip([0, *[e + 1 for e in ends]], ends)]
        found = iter(coded)
        return [self.library.encode(w, add_special_tokens=False).ids if SEPARATOR in w else next(found) for w in words]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as unsigned little-endian 32-bit numbers; none for NULL."""
        data, starts = utf8(texts)
        data = LOWER[data]
        kind = KINDS[data]
        latin = np.flatnonzero(data == LATIN)
        latin = latin[~np.isin(data[latin + 1], NO_LETTERS)]
        kind[latin] = kind[latin + 1] = LETTER
        inside = kind != BETWEEN
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = starts[:-1][starts[:-1] < len(data)]
        first[begins] = inside[begins]
        at = np.flatnonzero(first)
        # Words of known characters alone are cut further, where letters meet something else.
        cut = np.zeros(len(data), bool)
        cut[1:] = CUTS.ravel()[5 * kind[:-1] + kind[1:]]
        inner = np.flatnonzero(cut & ~first)
        if len(at):
            known = np.maximum.reduceat(kind, at) < UNKNOWN
            first[inner[known[np.searchsorted(at, inner, "right") - 1]]] = True
            at = np.flatnonzero(first)
        # Where words end, what lies between them begins: it gets rows of its own, and is left out.
        first[1:] |= inside[:-1] & ~inside[1:]
        bounds = np.flatnonzero(first)
        offsets = pa.py_buffer(np.append(bounds, len(data)).astype(np.int64))
        parts = pa.LargeStringArray.from_buffers(len(bounds), offsets, pa.py_buffer(data))
        words = parts.filter(pa.array(inside[bounds])).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, word_starts = self.table.take(self.table.rows(distinct)[words.indices.to_numpy()])
        ends = 4 * word_starts[np.searchsorted(at, starts)]
        flat = ids.tobytes()
        coded = [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        # Tokens such as <|endoftext|> are found before anything else, so texts that spell one out are encoded whole.
        special = pc.match_substring_regex(texts, self.added, ignore_case=True) if self.added else pa.nulls(len(texts), pa.bool_())
        for i in pc.indices_nonzero(special.fill_null(False)).to_pylist():
            coded[i] = np.array(self.library.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
        return coded


class Packer:
    """Packs the documents of one pool; pieces are (document, start, length)."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = sorted(tiers)
        # Per tier, what waits for a window, by length.
        self.waiting: dict[int, list[tuple[int, int, int]]] = {t: [] for t in self.tiers}

    def add(self, document: int, length: int, start: int = 0) -> None:
        """Route what is left of a document after its full windows."""
        if length:
            tier = next(t for t in self.tiers if t >= length)
            insort(self.waiting[tier], (length, document, start))

    def longest(self, most: int, tiers: list[int]) -> tuple[int, int, int] | None:
        """Take the longest waiting piece of at most `most` tokens out of `tiers`."""
        for t in reversed(tiers):
            if at := bisect_right(self.waiting[t], (most, 1 << 62, 0)):
                return self.waiting[t].pop(at - 1)
        return None

    def pack(self) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Windows as (tier, pieces); all are full but the last one."""
        for k in range(len(self.tiers) - 1, -1, -1):
            tier, here = self.tiers[k], self.tiers[: k + 1]
            while self.waiting[tier]:
                window, room = [], tier
                while room and (found := self.longest(room, here)):
                    length, document, start = found
                    window.append((document, start, length))
                    room -= length
                # Nothing fits as a whole: the head of the shortest document closes the gap.
                if room and (t := next((t for t in here if self.waiting[t]), None)):
                    length, document, start = self.waiting[t].pop(0)
                    window.append((document, start, room))
                    self.add(document, length - room, start + room)
                yield tier, window


def step_groups(lengths: list[int], step_tokens: int) -> list[int]:
    """Deal sequences, longest first, each to the group with the fewest tokens."""
    groups = [(0, g) for g in range(max(1, -(-sum(lengths) // step_tokens)))]
    out = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        tokens, out[i] = groups[0]
        heapq.heapreplace(groups, (tokens + lengths[i], out[i]))
    return out


def pack(
    df: DataFrame,
    vocabulary: str,
    doc_id: str = "doc_id",
    text: str = "text",
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pack every document into sequences of the `tiers`' lengths.

    Returns one row per piece of a document: its ids (unsigned little-endian
    32-bit), where it starts in the document, the document's token count, and
    its sequence, offset there and step group. NULL or empty text has one
    token, the end of the document. Rows with equal or NULL ids are packed as
    documents of their own. Other columns are left out.
    """
    shared, largest = read_vocabulary(df.sparkSession, vocabulary), max(tiers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(shared.value)
        give_back_memory()
        names = [f.name for f in PIECES]
        first = TaskContext.get().partitionId() << 36
        sequences = steps = 0
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

        def packed(pool: list[tuple[int | None, bytes, int]]) -> Iterator[pa.RecordBatch]:
            """Pieces of a pool; a document is its id, its ids from some token on, and that token's place."""
            nonlocal sequences, steps
            packer, windows = Packer(tiers), []
            for i, (_, ids, _) in enumerate(pool):
                n = len(ids) // 4
                full = n - n % largest
                windows += [(largest, [(i, at, largest)]) for at in range(0, full, largest)]
                packer.add(i, n - full, full)
            windows += packer.pack()
            groups = step_groups([t for t, _ in windows], step_tokens)
            rows = []
            for k, ((_, pieces), group) in enumerate(zip(windows, groups, strict=True)):
                offset, total = 0, sum(p[2] for p in pieces)
                for i, start, length in pieces:
                    key, ids, n = pool[i]
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((key, start, piece, n, first + sequences + k, offset, total, first + steps + group))
                    offset += length
            sequences, steps = sequences + len(windows), steps + max(groups, default=-1) + 1
            for at in range(0, len(rows), 5000):
                columns = zip(*rows[at : at + 5000], strict=True)
                arrays = [pa.array(c, pa.binary() if f == "ids" else pa.int64()) for f, c in zip(names, columns, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

        pool: list[tuple[int | None, bytes, int]] = []
        waiting = 0
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                for key, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1)), strict=True):
                    pool.append((key, ids + end, len(ids) // 4 + 1))
                    waiting += len(ids) // 4 + 1
                if waiting >= POOL_TOKENS:
                    yield from packed(pool)
                    pool, waiting = [], 0
        if pool:
            yield from packed(pool)
        tokenizer = pool = None
        give_back_memory()

    return df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, PIECES)


def default_vocabulary() -> str:
    """Path of word_bpe_49k.json in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their count and CRC-32."""
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_length",
        "step_group",
    )


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences.

    `vocabulary` defaults to word_bpe_49k.json in TOKENIZER_DIR.
    """
    return with_checksums(pack(read_table(spark, root, "documents"), vocabulary or default_vocabulary()))
