"""Tokenising, decoding and packing."""

from __future__ import annotations

import base64
import random

import numpy as np
import tiktoken

from fieldlab.llm.bpe import decode_column, encode_column, encoder, read_ranks, round_trip_column
from fieldlab.llm.packing import pack, pack_documents

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Made-up texts: contractions, runs of white space, several scripts, nothing at all.
ODD = ["", None, "I'll we've 's''s  x\n\n y \t", "漢字 ٣½ \x85\x1c<|endoftext|>", " " * 5000, "a" * 3000, "it's fine", "it's fine"]


def test_encoding_equals_the_library_and_decodes():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choices("  \n\t'''stmdrevelaZé9½!?.#　漢😀", k=rng.randrange(40))) for _ in range(5000)]
    own = encoder(read_ranks())
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        offsets = own.offsets(ids)
        assert own.decode(ids, offsets) == text.encode()
        assert own.decode(ids[8:], offsets[8:]) == text.encode()[int.from_bytes(offsets[8:12], "little") :] * (len(ids) > 8)


def test_columns_round_trip_odd_texts(spark, documents):
    tokens = documents(ODD).select("doc_id", encode_column(spark, "text").alias("t")).select("doc_id", "t.*")
    rows = tokens.select("doc_id", decode_column(spark, "ids", "offsets").alias("back")).collect()
    assert [bytes(r.back).decode() for r in sorted(rows)] == [t or "" for t in ODD]
    rows = documents(ODD).select("doc_id", round_trip_column(spark, "text").alias("t")).collect()
    assert [bytes(r.t.decoded).decode() for r in sorted(rows)] == [t or "" for t in ODD]


def test_packing_holds_every_token_once_with_little_padding():
    rng = random.Random(3)
    lengths = [0, 1, 2048, 2049, 100_000, *(rng.randrange(1, 3000) for _ in range(500))]
    sequences = pack(lengths)
    pieces = sorted(p for s in sequences for p in s)
    ends = dict.fromkeys(range(len(lengths)), 0)
    for doc, start, length in pieces:
        assert start == ends[doc] and length > 0
        ends[doc] += length
    assert list(ends.values()) == lengths
    sizes = [sum(p[2] for p in s) for s in sequences]
    assert max(sizes) <= 2048 and sum(sizes) > 0.98 * 2048 * len(sizes)


def test_packed_pieces_of_odd_documents(spark, documents):
    rows = pack_documents(documents(ODD)).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD)))
    own = encoder(read_ranks())
    for doc, ids in enumerate(own.encode([t or "" for t in ODD])):
        mine = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc)
        assert b"".join(x for _, x in mine) == ids + b"\1\0\0\0"
    assert pack_documents(documents([]).limit(0)).count() == 0
