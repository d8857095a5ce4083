"""Pack tokenised documents into training sequences of one length.

Documents are dealt at random to partitions, which are cut into groups of bounded
size, and every group is packed on its own. A document's full sequences stand alone;
what is left of it goes first-fit decreasing into shared sequences, where a tournament
tree over the sequences' free room finds the first that fits. Room that remains is
filled with cuts from the group's emptiest sequences, so that padding comes down to a
few tokens a sequence and the last sequence of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlab.llm.bpe import encoder, read_ranks

SEQUENCE_TOKENS = 2048
#: Tokens of a group, which is held in memory while it is packed.
GROUP_TOKENS = 4_000_000
#: Free room that is left as padding rather than filled with a shorter cut.
LEAST_CUT = 16

PIECE_COLUMNS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class FreeRoom:
    """A tournament tree over bins: each node holds the most room below it."""

    def __init__(self, bins: int, size: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [size] * (2 * self.leaves)

    def take(self, amount: int) -> int:
        """Take room from the first bin that has ``amount`` free; its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < amount:
                node += 1
        found = node - self.leaves
        most[node] -= amount
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS, least_cut: int = LEAST_CUT) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (document, start, length) that hold every token
    of documents of the given lengths once."""
    full = [[(doc, start, size)] for doc, n in enumerate(lengths) for start in range(0, n - size + 1, size)]
    rests = sorted(((n % size, doc) for doc, n in enumerate(lengths) if n % size), key=lambda x: (-x[0], x[1]))
    room, shared = FreeRoom(len(rests), size), []
    for rest, doc in rests:
        at = room.take(rest)
        if at == len(shared):
            shared.append([])
        shared[at].append((doc, lengths[doc] - rest, rest))
    free = [size - sum(p[2] for p in pieces) for pieces in shared]
    order = sorted(range(len(shared)), key=free.__getitem__)
    low, high = 0, len(order) - 1
    while low < high:
        into, out = order[low], order[high]
        if free[into] < least_cut:
            low += 1
            continue
        doc, start, length = shared[out].pop()
        moved = min(length, free[into])
        if moved < length:
            shared[out].append((doc, start, length - moved))
        else:
            high -= not shared[out]
        shared[into].append((doc, start + length - moved, moved))
        free[into] -= moved
    return full + [pieces for pieces in shared if pieces]


def pack_documents(
    documents: DataFrame,
    end_id: int = 1,
    size: int = SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
    seed: int = 17,
    path: str | None = None,
) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and pack them into sequences of ``size``.

    Returns a row for each piece: the document's id and number of tokens, the piece's
    ``start`` in the document and ``length``, its sequence, its ``offset`` there, and
    its ids as packed unsigned 32-bit integers. Each document ends with ``end_id``; a
    null or empty text is that one token. Rows with equal or null doc_ids are separate
    documents. Other columns are ignored; an empty table gives no rows.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(path))
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, sequence = encoder(ranks.value), TaskContext.get().partitionId() << 40
        keys, ids, tokens = [], [], 0

        def group() -> pd.DataFrame:
            nonlocal sequence
            rows = []
            for pieces in pack([len(x) // 4 for x in ids], size):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((keys[doc], start, length, len(ids[doc]) // 4, sequence, offset, ids[doc][4 * start : 4 * (start + length)]))
                    offset += length
                sequence += 1
            keys.clear()
            ids.clear()
            return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE_COLUMNS.split(", ")]).astype({"doc_id": "Int64"})

        for batch in batches:
            for low in range(0, len(batch), 256):
                some = batch.iloc[low : low + 256]
                new = [x + end for x in own.encode(some["text"].fillna("").tolist())]
                keys += [None if pd.isna(k) else int(k) for k in some["doc_id"]]
                ids += new
                tokens += sum(map(len, new)) // 4
                if tokens >= group_tokens:
                    yield group()
                    tokens = 0
        if ids:
            yield group()

    dealt = F.xxhash64(F.lit(seed), "doc_id")
    return (
        documents.select("doc_id", "text")
        .repartition(dealt)
        .sortWithinPartitions(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
        .mapInPandas(packed, PIECE_COLUMNS)
    )
