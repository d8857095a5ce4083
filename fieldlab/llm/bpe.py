"""Byte-level BPE: encode texts to token ids and decode them, in Arrow batches.

Token ids travel as binary columns of little-endian unsigned 32-bit integers, which
Spark can hash, measure and store without unpacking them. Beside the ids, encoding
keeps each token's byte offset in its text, so that decoding writes all tokens of a
batch to their places at once and any run of tokens can be traced to its bytes.

Nulls count as empty texts, which have no tokens. Special tokens are never produced:
their strings in a text are ordinary text.
"""

from __future__ import annotations

import base64
import functools
import os
import struct

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fieldlab.llm.pretokenize import piece_starts

#: Bytes of pieces and their ids that a worker remembers before it starts anew, with about
#: `ENTRY` bytes for each besides its characters and ids.
CACHED_BYTES = 48_000_000
ENTRY = 200
#: Characters that are split in one go.
CHARS_AT_ONCE = 1_000_000


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Pieces(dict):
    """The packed ids of pieces met so far; others are merged when first looked up."""

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        # Pieces come already split: the pattern takes each of them whole.
        self._merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary
        self._bytes = 0

    def __missing__(self, piece: str) -> bytes:
        if self._bytes >= CACHED_BYTES:
            self.clear()
            self._bytes = 0
        ids = self._merge(piece)
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        self._bytes += ENTRY + len(piece) + len(packed)
        return packed


class Encoder:
    """Encodes and decodes with the token ranks of one rank file."""

    def __init__(self, ranks: bytes) -> None:
        vocabulary = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
        self._ids = Pieces(vocabulary).__getitem__
        tokens = sorted(vocabulary, key=vocabulary.get)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[[vocabulary[t] for t in tokens]] = [len(t) for t in tokens]
        self._first = np.cumsum(self.sizes) - self.sizes
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        out, some, size = [], [], 0
        for i, text in enumerate(texts, 1):
            some.append(text)
            size += len(text)
            if size >= CHARS_AT_ONCE or i == len(texts):
                for t, cuts in zip(some, piece_starts(some)):
                    at = cuts.tolist()
                    out.append(b"".join([self._ids(t[a:b]) for a, b in zip(at, at[1:])]))
                some, size = [], 0
        return out

    def offsets(self, ids: bytes) -> bytes:
        """The byte offset of each token in its text, packed like the ids."""
        sizes = self.sizes[np.frombuffer(ids, "<u4")]
        return (np.cumsum(sizes) - sizes).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes of a run of tokens; ``offsets`` may start anywhere in a text."""
        tokens, at = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        if not len(tokens):
            return b""
        sizes = self.sizes[tokens]
        place = np.arange(sizes.sum()) + np.repeat(self._first[tokens] - (at - at[0]), sizes)
        return self._bytes[place].tobytes()


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """The worker's encoder for a rank file; it and its cache outlive a task."""
    return Encoder(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; it has a fixed size of about a megabyte."""
    with open(path or ranks_path(), "rb") as file:
        return file.read()


def encode_column(spark: SparkSession, text: Column | str, path: str | None = None) -> Column:
    """A struct of ``ids`` and ``offsets`` for each text."""
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.pandas_udf("ids binary, offsets binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        own = encoder(ranks.value)
        ids = own.encode(texts.fillna("").tolist())
        return pd.DataFrame({"ids": ids, "offsets": [own.offsets(x) for x in ids]}, dtype=object)

    return encode(text)


def decode_column(spark: SparkSession, ids: Column | str, offsets: Column | str, path: str | None = None) -> Column:
    """The bytes of the tokens in ``ids``; null where either is null."""
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.pandas_udf("binary")
    def decode(ids: pd.Series, offsets: pd.Series) -> pd.Series:
        own = encoder(ranks.value)
        return pd.Series([None if a is None or b is None else own.decode(a, b) for a, b in zip(ids, offsets)], dtype=object)

    return decode(ids, offsets)


def round_trip_column(spark: SparkSession, text: Column | str, path: str | None = None) -> Column:
    """A struct of ``ids`` and the ``decoded`` bytes for each text, by one pass of Python."""
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        own = encoder(ranks.value)
        ids = own.encode(texts.fillna("").tolist())
        return pd.DataFrame({"ids": ids, "decoded": [own.decode(x, own.offsets(x)) for x in ids]}, dtype=object)

    return both(text)
