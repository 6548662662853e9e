"""Encoding and decoding with a SentencePiece model whose pieces keep to words.

The model writes a marker for each blank. Where no piece goes on across the
markers before a word, a text's pieces are those of its marked words (a word
with the blanks before it) in a row. So each distinct marked word is segmented
once, and the ids are joined back by the words' positions in the texts.

Words are told apart and counted in Arrow and numpy; the sentencepiece library
only sees the distinct ones.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placesync.llm.batches import add_columns
from placesync.llm.words import IdTable, utf8
from placesync.tables import read_table

MARKER = "▁"
# What the marked words that a task remembers may take; beyond it starts anew, with the same results.
REMEMBERED_BYTES = 32 << 20
# Text of which a model must keep every character but the blanks.
PROBE = " a  b\tc\n ééﬁＡ①İ "


def first_bytes_of_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where marked words begin: at each text's start, and at blanks after something else."""
    blank = data == 32
    first = blank.copy()
    first[1:] &= ~blank[:-1]
    first[starts[:-1][starts[:-1] < starts[1:]]] = True
    return np.flatnonzero(first)


class PieceCodec:
    """Encodes and decodes texts by a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        plain = self.library.normalize(PROBE) == (" " + PROBE).replace(" ", MARKER)
        # Otherwise each text counts as one word: slower, with the library's result all the same.
        self.by_words = plain and not any(MARKER in p.lstrip(MARKER) for p in pieces)
        # The table's first two rows are the begin and end ids.
        self.table = IdTable(self.segment, REMEMBERED_BYTES, (self.library.bos_id(), self.library.eos_id()))

    def segment(self, words: list[str]) -> list[list[int]]:
        """The piece ids of marked words."""
        # The library marks the start of what it gets, which stands for a word's first blank.
        coded = self.library.encode([w[1:] for w in words] if self.by_words else words, num_threads=1)
        if self.by_words and " " in words:
            coded[words.index(" ")] = [self.library.piece_to_id(MARKER)]
        return coded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, with begin and end ids, and where each text's ids start."""
        texts = pc.fill_null(texts, "")
        if self.by_words:
            marked = pc.replace_substring(texts, MARKER, " ")
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", marked, ""))
            data, starts = utf8(texts)
            at = first_bytes_of_words(data, starts)
        else:
            data, starts = utf8(texts)
            at = starts[:-1][starts[:-1] < starts[1:]]
        ends = pa.py_buffer(np.append(at, len(data)).astype(np.int64))
        words = pa.LargeStringArray.from_buffers(len(at), ends, pa.py_buffer(data)).dictionary_encode()
        row = self.table.rows(words.dictionary.to_pylist())[words.indices.to_numpy()]

        # Begin and end ids are words of their own around each text.
        word_starts = np.searchsorted(at, starts)
        bounds = np.repeat(word_starts, 2)[1:-1]
        row = np.insert(row, bounds, np.arange(len(bounds)) % 2)
        word_starts += 2 * np.arange(len(starts))

        ids, starts_of_words = self.table.take(row)
        return ids, starts_of_words[word_starts]

    def decode(self, ids: list[bytes | None]) -> list[str]:
        """The text of each row of ids."""
        return self.library.decode([np.frombuffer(x or b"", "<u4").tolist() for x in ids], num_threads=1)


def _read_model(spark: SparkSession, path: str):
    """Broadcast a model file (under a MB, whatever the data's size)."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(df: DataFrame, model: str, text: str = "text", ids: str = "ids", keep: bool = True) -> DataFrame:
    """Add column `ids`: begin id, the ids of `text` and end id, each as 4 bytes, lowest first.

    The ids equal those of the sentencepiece library for the whole text. NULL
    and empty texts have the begin and end id only. Rows stay as they are,
    repeated ones too; a column that is named like `ids` is replaced. Without
    `keep`, `text` is left out.
    """
    shared = _read_model(df.sparkSession, model)

    def make():
        codec = PieceCodec(shared.value)

        def run(texts: pa.Array) -> list[pa.Array]:
            flat, starts = codec.encode(texts)
            offsets = pa.py_buffer((4 * starts).astype(np.int32))
            return [pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, pa.py_buffer(flat.astype("<u4"))])]

        return run

    return add_columns(df, text, [T.StructField(ids, T.BinaryType())], make, keep)


def decode(df: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column `text`: what the library decodes from `ids`, empty for NULL."""
    shared = _read_model(df.sparkSession, model)

    def make():
        codec = PieceCodec(shared.value)
        return lambda rows: [pa.array(codec.decode(rows.to_pylist()), pa.string())]

    return add_columns(df, ids, [T.StructField(text, T.StringType())], make)


def piece_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Digest of the piece ids of every document, and of the text decoded from them.

    Two runs, or another encoder's digests, show whether any document is cut
    differently. `model` defaults to piece_bpe_32k.model in TOKENIZER_DIR.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return decode(encode(documents, path, keep=False), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
