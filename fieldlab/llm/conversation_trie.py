"""Build the trie of all beginnings that conversations share.

Conversations are sequences of turn ids, spread over tasks by ranges of their order. A
task pads its sequences to matrices, sorts them, and marks where a column or one before it
changes: there a node of the trie starts. Nodes at the edge of a range go on in the next
range; their parts are added up at the end. Every count is made so that parts add up:
what a range needs to know of its neighbours is only how many turns they share.

Turn ids are 63-bit hashes of role and text. Two different turns are taken for one only if
their ids are equal and they follow the same beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlab.llm.shingles import mixed
from fieldlab.session import materialize

#: Turns in the range of one task, about, and columns that are compared at once.
RANGE_TURNS = 250_000
COLUMNS = 64
#: Conversation ids in one row of a node that spans several ranges.
ENDS_TOGETHER = 1000

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PART = "shard long, depth long, node long, parent long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string"


def padded(values: np.ndarray, start: np.ndarray, length: np.ndarray, low: int) -> np.ndarray:
    """Columns ``low`` to ``low + COLUMNS`` of ragged rows, -1 where a row has ended."""
    size = np.clip(length - low, 0, COLUMNS)
    matrix = np.full((len(start), COLUMNS), -1, np.int64)
    matrix[np.arange(COLUMNS) < size[:, None]] = values[np.repeat(start + low - np.cumsum(size) + size, size) + np.arange(size.sum())]
    return matrix


def in_order(conv: np.ndarray, ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The order of the rows by their ids, then by conversation; shorter ones come first."""
    order = np.argsort(conv, kind="stable")
    for low in range((length.max() - 1) // COLUMNS * COLUMNS, -1, -COLUMNS):
        goes_on = length[order] > low
        some = order[goes_on]
        order = np.concatenate([order[~goes_on], some[np.lexsort(padded(ids, start[some], length[some], low).T[::-1])]])
    return order


def levels(rows: np.ndarray, conv: np.ndarray, ids: np.ndarray, sizes: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[dict]:
    """The nodes of each depth, for ``rows`` in order: number of the parent within its depth,
    members, the smallest of them, bytes of the last turn, and the members that end there."""
    ended = np.count_nonzero(length == 0)
    yield {"parent": np.zeros(1, int), "members": np.array([len(rows)]), "conv": conv.min(keepdims=True), "size": np.zeros(1, int), "ended": np.array([ended]), "ends": conv[rows[:ended]]}
    node, low = np.zeros(len(rows), int), 0
    while len(rows):
        node, rows = node[length[rows] > low], rows[length[rows] > low]
        turns, size = (padded(v, start[rows], length[rows], low) for v in (ids, sizes))
        change = np.ones((len(rows), COLUMNS + 1), bool)
        change[1:, 0] = node[1:] != node[:-1]
        change[1:, 1:] = turns[1:] != turns[:-1]
        np.logical_or.accumulate(change, 1, out=change)
        for column in range(COLUMNS):
            there = turns[:, column] >= 0
            if not there.any():
                return
            first = np.flatnonzero(change[:, column + 1])
            real = there[first]
            last = length[rows] == low + column + 1
            yield {
                "parent": node[first[real]], "members": np.diff(first, append=len(rows))[real], "conv": np.minimum.reduceat(conv[rows], first)[real],
                "size": size[first[real], column], "ended": np.add.reduceat(last.astype(int), first)[real], "ends": conv[rows[last]],
            }
            node = np.cumsum(change[:, column + 1] & there) - 1
        low += COLUMNS


def prefix_codes(ids: np.ndarray) -> np.ndarray:
    """A code for each beginning of a sequence, the empty one included."""
    return np.concatenate([[0], np.cumsum(mixed(ids.astype(np.uint64) * np.arange(1, 2 * len(ids), 2, dtype=np.uint64)))]).astype(np.uint64).view(np.int64)


def _joined(conversations: np.ndarray) -> str:
    return ",".join(map(str, conversations.tolist()))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def range_nodes(conv: np.ndarray, ids: np.ndarray, sizes: np.ndarray, length: np.ndarray, before: int, after: int) -> pd.DataFrame:
    """The nodes of one range, as rows of `PART` but for ``shard``.

    Its first conversation shares ``before`` turns with the last one of the range before
    it, and its last one ``after`` turns with the next range; -1 if there is none. A node
    that spans ranges has a code in ``node``, as has the ``parent`` of its children, and
    the ids of conversations that end there in ``ends``, in rows of their own.
    """
    start = np.cumsum(length) - length
    order = in_order(conv, ids, start, length)
    codes = [prefix_codes(ids[start[k] : start[k] + length[k]]) for k in order[[0, -1]]]
    depths = list(levels(order, conv, ids, sizes, start, length))
    for depth, at in enumerate(depths):
        n = len(at["members"])
        at |= {"starts": np.ones(n, bool), "stops": np.ones(n, bool), "spans": np.zeros(n, bool), "code": np.zeros(n, np.int64), "children": np.zeros(n, int)}
        for k, shared, edge in ((0, before, "starts"), (-1, after, "stops")):
            if depth <= shared:
                at[edge][k], at["spans"][k], at["code"][k] = False, True, codes[k][depth]
        at["leaves"] = (at["stops"] & (at["ended"] == at["members"])).astype(int)
        at["saved"] = (at["members"] - at["starts"]) * at["size"]
        above = depths[max(0, depth - 1)]
        at |= {f"above_{c}": above[c][at["parent"]] for c in ("spans", "code", "conv")}
        at["depth"] = np.full(n, depth)
    for at, above in zip(depths[:0:-1], depths[-2::-1]):
        for total, part in (("leaves", "leaves"), ("saved", "saved"), ("children", "starts")):
            np.add.at(above[total], at["parent"], at[part])

    nodes = {c: np.concatenate([at[c] for at in depths]) for c in depths[0]}
    ends = np.split(nodes["ends"], np.cumsum(nodes["ended"])[:-1])
    spans, root, nothing = nodes["spans"], nodes["depth"] == 0, _digest("")
    known = lambda column, missing: pd.arrays.IntegerArray(nodes[column], missing)
    rows = pd.DataFrame({
        "depth": nodes["depth"], "node": known("code", ~spans), "parent": known("above_code", ~nodes["above_spans"] | root), "conv_id": nodes["conv"],
        "parent_conv_id": known("above_conv", nodes["above_spans"] | root), "n_convs": nodes["members"], "n_children": nodes["children"], "n_leaves": nodes["leaves"],
        "saved_tokens": nodes["saved"], "ends_sha256": [None if s else _digest(_joined(e)) if len(e) else nothing for s, e in zip(spans, ends)], "ends": None,
    })
    lists = [(nodes["depth"][k], nodes["code"][k], ends[k][i], _joined(ends[k][i : i + ENDS_TOGETHER])) for k in np.flatnonzero(spans) for i in range(0, len(ends[k]), ENDS_TOGETHER)]
    more = pd.DataFrame(lists, columns=["depth", "node", "conv_id", "ends"]).reindex(columns=rows.columns)
    kinds = {c: object if c.startswith("ends") else "Int64" for c in rows}
    return pd.concat([rows.astype(kinds), more.astype(kinds)])


def _nodes_of_range(rows: pd.DataFrame) -> pd.DataFrame:
    first = rows.iloc[0]
    flat = [np.concatenate(rows[c].to_list()).astype(np.int64) for c in ("ids", "sizes")]
    nodes = range_nodes(rows["conv_id"].to_numpy(), *flat, rows["ids"].str.len().to_numpy(), first["before"], first["after"])
    return nodes.assign(shard=first["shard"])


def _ends_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each node's ends, which come in order; only one digest is held."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    found = []
    for node, ends in groupby(rows, key=lambda r: r[:2]):
        digest = hashlib.sha256()
        for i, row in enumerate(ends):
            digest.update(b"," * (i > 0) + row[2].encode())
        found.append((*node, digest.hexdigest()))
    yield pd.DataFrame(found, columns=["depth", "node", "ends_sha256"]).astype({"depth": "int64", "node": "int64"})


def prefix_trie(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row for each beginning that conversations of (conv_id, ids, sizes) have.

    ``ids`` are the turns' ids, not negative, and ``sizes`` the bytes of their texts. A
    node's ``conv_id`` is its smallest member, its ``depth`` the turns that it has;
    ``saved_tokens`` are the bytes that need not be stored twice in its subtree, and
    ``ends_sha256`` digests the ids of the conversations that end there. An empty table has
    no nodes. A conversation has to fit into a task's memory, at 16 bytes a turn.
    """
    spark = conversations.sparkSession
    turns = conversations.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-turns // range_turns))
    ranged = materialize(conversations.select("conv_id", "ids", "sizes").repartitionByRange(shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id().cast("long")), "ranges")

    # One row for each range, however many conversations there are.
    edges = ranged.groupBy("shard").agg(F.min(F.struct("ids", "conv_id")).alias("first"), F.max(F.struct("ids", "conv_id")).alias("last"))
    previous = edges.select("shard", F.col("first.ids").alias("ids"), F.lag("last.ids").over(Window.orderBy("shard")).alias("others"))
    same = F.array_position(F.zip_with("ids", "others", lambda a, b: a.eqNullSafe(b)), False)
    shared = previous.select("shard", F.when(F.col("others").isNull(), -1).when(same == 0, F.size("ids")).otherwise(same - 1).alias("before"))
    shared = materialize(shared.withColumn("after", F.lead("before", 1, -1).over(Window.orderBy("shard"))), "range-edges")

    parts = materialize(ranged.join(shared, "shard").groupBy("shard").applyInPandas(_nodes_of_range, PART), "trie-parts")
    ends = parts.where("ends is not null").select("depth", "node", "ends", "conv_id").repartition("depth", "node").sortWithinPartitions("depth", "node", "conv_id")
    digests = ends.select("depth", "node", "ends").mapInPandas(_ends_digests, "depth long, node long, ends_sha256 string")
    nodes, pieces = parts.where("node is null"), parts.where("node is not null and ends is null")
    spanning = pieces.groupBy("depth", "node").agg(F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS))
    spanning = materialize(spanning.join(digests, ["depth", "node"], "left"), "spanning-nodes")

    above = spanning.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # The children of a spanning node meet it range by range: the root may have any number.
    here = pieces.select("shard", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent")).distinct().join(above, ["depth", "parent"])
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    return (
        nodes.where("parent is null").select(columns)
        .unionByName(nodes.drop("parent_conv_id").join(here, ["shard", "depth", "parent"]).select(columns))
        .unionByName(spanning.join(above, ["depth", "parent"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_digest("")))).select(columns))
    )


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, ids, sizes) from rows of (conv_id, turn, role, text).

    Turns come in order, those without a number first and equal numbers by their ids.
    Null roles and texts count as empty, and every row is a turn, also a repeated one.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.shiftrightunsigned(F.xxhash64(role, text), 1).alias("id"), F.octet_length(text).alias("size"))
    ordered = conversations.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.col("t.id").alias("ids"), F.col("t.size").alias("sizes"))


def share_beginnings(sequences: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """Conversations as they branch off the first one of their family of ``family`` ids.

    The first turns of each, crc32 of its id modulo ``most`` + 1, are replaced by those of
    the family's first conversation: by all if it has fewer, by none if there is none.
    """
    parts = ["ids", "sizes"]
    first = sequences.where(F.pmod("conv_id", F.lit(family)) == 0).select(F.col("conv_id").alias("_first"), *(F.slice(c, 1, most).alias(f"_{c}") for c in parts))
    taken = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("int")
    joined = sequences.withColumn("_first", F.col("conv_id") - F.pmod("conv_id", F.lit(family))).join(first, "_first", "left")
    none = F.array().cast("array<long>")
    rebuilt = [F.concat(F.coalesce(F.slice(f"_{c}", F.lit(1), taken), none), F.slice(c, taken + 1, F.greatest(F.size(c), F.lit(1)))).alias(c) for c in parts]
    return joined.select("conv_id", *rebuilt)
