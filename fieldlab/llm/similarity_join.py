"""Link documents whose sets of word shingles have a high Jaccard similarity, exactly.

Documents with equal sets are joined first, and one of each goes on. Of its set, only
the rarest shingles need looking up: two sets that are similar enough share a few of them
under any fixed order. How common a shingle is comes from a count sketch over all
documents, so passages that many documents quote are looked up last.

Similar documents then form groups of bounded size, by a rare shingle that they share. A
matrix of shingles and groups bounds how much a document can have in common with any
member of a group, and groups are opened only to documents that pass. Where they meet,
each document's overlap with the other group's union of shingles bounds its similarity to
every member; members are compared, by one matrix product, only with documents that pass
the bound. A pair of groups passes on a spanning forest of its links, never all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlab.llm.components import connected_components
from fieldlab.llm.quality_rules import bound
from fieldlab.llm.shingles import mixed, shingle_sets
from fieldlab.session import discard, materialize, rows_per_batch, shuffles_deleted

#: Counters of the sketch are two to this power; the sketch has a byte for each.
SKETCH_BITS = 20
SLICE = 1 << 14
GROUP_DOCUMENTS = 400
#: Documents that are compared are marked in a table of this many slots, by their id's
#: hash, so that the others' shingles needn't be kept.
SLOTS = 1 << 22
#: Rare shingles that two similar documents must share to be compared.
SHARED = 5
#: Texts that a task holds at once to sign them.
TEXTS_AT_ONCE = 1000


def commonness(documents: DataFrame, width: int, bits: int = SKETCH_BITS) -> np.ndarray:
    """By a shingle code's highest ``bits``: how often such codes occur over all
    documents, as the power of two by which they exceed the mean."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            if sets := shingle_sets(batch["text"].dropna().tolist(), width):
                counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        parts = counts.astype("<u4").reshape(-1, SLICE)
        yield pd.DataFrame({"slice": range(len(parts)), "counts": [p.tobytes() for p in parts]})

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["slice"], batch["counts"]):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts, "<u4").astype("<i8")
        yield pd.DataFrame({"slice": list(sums), "counts": [s.tobytes() for s in sums.values()]})

    kind = "slice int, counts binary"
    with shuffles_deleted(documents.sparkSession):
        rows = documents.select("text").mapInPandas(count, kind).repartition("slice").mapInPandas(total, kind).collect()
    counts = np.zeros(1 << bits)
    for row in rows:
        counts[row["slice"] * SLICE :][:SLICE] = np.frombuffer(row["counts"], "<i8")
    return np.maximum(0, np.log2(np.maximum(counts / max(1.0, counts.mean()), 1))).astype(np.uint8)


def signatures(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """For each document its number of shingles, a 128-bit digest of its set, and the
    rare shingles of which any similar enough set shares `SHARED`, or all that it has to share if less."""
    ranks = documents.sparkSession.sparkContext.broadcast(commonness(documents, width))
    shift = np.uint64(65 - len(ranks.value).bit_length())

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for codes in shingle_sets(batch["text"].fillna("").tolist(), width):
                n, need = len(codes), -(-percent * len(codes) // 100)
                order = np.lexsort((codes, ranks.value[(codes >> shift).astype(np.int64)]))
                rare = codes[order[: n - need + min(SHARED, need)]].view(np.int64)
                digest = np.array([mixed(codes).sum(dtype=np.uint64), mixed(codes * np.uint64(3)).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((n, int(digest[0]), int(digest[1]), rare))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest_a", "digest_b", "rare"]).assign(doc_id=batch["doc_id"].to_numpy())

    return documents.select("doc_id", "text").mapInPandas(sign, "n_shingles long, digest_a long, digest_b long, rare array<long>, doc_id long")


def shared_lookups(looked_up: DataFrame) -> DataFrame:
    """The rows of (doc_id, n_shingles, shingle) whose shingle has several rows, and how ``often``."""
    dealt = looked_up.repartition("shingle")
    # The counts read all columns, so that Spark shuffles the rows once for both.
    counts = dealt.groupBy("shingle").agg(F.count("*").alias("often"), F.max("doc_id").alias("last"), F.max("n_shingles").alias("largest"))
    return dealt.join(counts.where("often > 1 and last is not null and largest > 0").select("shingle", "often"), "shingle")


def marked(slots: DataFrame) -> np.ndarray:
    """Which slots occur."""
    found = np.zeros(SLOTS, bool)
    found[slots.distinct().toPandas()["slot"].to_numpy()] = True
    return found


def packed(codes: np.ndarray) -> bytes:
    """The highest 48 bits of each code, which tell the shingles of two documents apart."""
    return np.unique(codes >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """What `packed` has packed."""
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").reshape(-1)


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are similar enough, as a matrix of booleans."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    found = np.zeros((len(left), len(right)), bool)
    # No member is more similar than the part of a set that lies in the group's union.
    union = np.unique(np.concatenate(left))
    inside = np.array([np.isin(s, union, assume_unique=True).sum() for s in right])
    opened = np.flatnonzero(100 * inside >= percent * sizes[1])
    if not len(opened):
        return found
    sets = left + [right[i] for i in opened]
    codes, at, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = (np.cumsum(often > 1) - 1)[at]
    shared = often[at] > 1
    row, column = row[shared], column[shared]
    common = np.zeros((len(left), len(opened)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int((often > 1).sum()), 8192):
        here = slice(*np.searchsorted(column, [low, low + 8192]))
        holds = np.zeros((len(sets), 8192), np.float32)
        holds[row[here], column[here] - low] = 1
        common += holds[: len(left)] @ holds[len(left) :].T
    found[:, opened] = 100 * common >= percent * (sizes[0][:, None] + sizes[1][opened] - common)
    return found


def forest(links: np.ndarray, left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Edges that connect what ``links`` connects, at most one for each document."""
    label = np.arange(len(left))
    other = np.full(len(right), len(left))
    while True:
        new_other = np.where(links, label[:, None], len(left)).min(0, initial=len(left))
        new = np.minimum(label, np.where(links, new_other, len(left)).min(1, initial=len(left)))
        if (new == label).all() and (new_other == other).all():
            break
        label, other = new, new_other
    return [(left[i], left[k]) for i, k in enumerate(label) if i != k] + [(right[i], left[k]) for i, k in enumerate(other) if k < len(left) and right[i] != left[k]]


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each document of (doc_id, text) its number of distinct shingles of ``width``
    words and its ``component_id``, the smallest doc_id that links lead to.

    Two documents are linked when ``percent`` of the union of their sets is common to
    both. Null and empty texts have no shingles and are alone. Rows with equal doc_ids
    are returned as often as they occur. Other columns are ignored.
    """
    spark = documents.sparkSession
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot")
    with rows_per_batch(spark, TEXTS_AT_ONCE):
        signed = materialize(signatures(documents, width, percent), "signatures")
    digest = ["n_shingles", "digest_a", "digest_b"]
    firsts = signed.where("n_shingles > 0").groupBy(digest).agg(F.min("doc_id").alias("first"))
    copies = materialize(signed.select("doc_id", *digest).join(firsts, digest, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "copies")

    looked_up = materialize(signed.join(copies.where("n_shingles > 0").select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").select("doc_id", "n_shingles", F.explode("rare").alias("shingle")), "lookups")
    discard(signed)
    shared = materialize(shared_lookups(looked_up), "shared")
    discard(looked_up)
    # Near copies share most of their rare shingles about equally often: the key is the
    # most shared one that isn't far more common than the usual one.
    held = F.sort_array(F.collect_list(F.struct("often", "shingle")))
    usual = lambda h: 2 * F.get(h, F.floor(F.size(h) / 2).cast("int"))["often"]
    key = lambda h: F.element_at(F.filter(h, lambda x: x["often"] <= usual(h)), -1)["shingle"]
    least = F.least(F.lit(SHARED), F.ceil(percent * F.col("size") / 100)).cast("int").alias("least")
    keys = shared.groupBy("doc_id").agg(held.alias("held"), F.min("n_shingles").alias("size")).select("doc_id", least, "size", bound(F.col("held"), key).alias("key"))
    keys = materialize(keys, "keys")
    members = keys.groupBy("key").agg(F.count("*").alias("members"))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / GROUP_DOCUMENTS))
    groups = materialize(keys.join(members, "key").select("doc_id", "least", "size", F.xxhash64("key", part).alias("group")), "groups")
    discard(keys)

    own = materialize(shared.select("doc_id", "shingle").join(groups, "doc_id"), "own")
    discard(shared, groups)
    matrix = own.groupBy("shingle", F.col("group").alias("other")).agg(F.count("*").alias("members"), F.min("least").alias("other_least"), F.min("size").alias("smallest"), F.max("size").alias("largest"))
    # Sets of too different sizes cannot be similar.
    alike = f"100 * size >= {percent} * smallest and 100 * largest >= {percent} * size"
    met = own.join(matrix, "shingle").where(alike).where("group != other or members > 1").groupBy("doc_id", "group", "other")
    met = met.agg(F.count("*").alias("common"), F.min(F.least("least", "other_least")).alias("least")).where("common >= least")
    visits = materialize(met.select("doc_id", F.least("group", "other").alias("group"), F.greatest("group", "other").alias("other"), (F.col("group") > F.col("other")).cast("int").alias("side")), "visits")
    discard(own)
    # A visit without a host, or the other way round, finds nothing.
    both = visits.groupBy("group", "other").agg(F.min("side").alias("low"), F.max("side").alias("high")).where("low < high or group = other")
    # Both the marks and the comparison read these.
    met = materialize(visits.join(both.select("group", "other"), ["group", "other"], "left_semi"), "met")
    discard(visits)
    wanted = spark.sparkContext.broadcast(marked(met.select(slot)))

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            some = batch[wanted.value[batch["slot"].to_numpy()]]
            yield pd.DataFrame({"doc_id": some["doc_id"], "codes": [packed(s) for s in shingle_sets(some["text"].tolist(), width)]})

    texts = documents.where("text is not null and doc_id is not null").select("doc_id", "text", slot)
    sets = texts.mapInPandas(codes, "doc_id long, codes binary")
    sides = met.join(sets, "doc_id").select("group", "other", "side", "doc_id", "codes")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            yield from batch.itertuples(index=False, name=None)

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = []
        for (group, other), members in groupby(rows(batches), key=lambda r: r[:2]):
            ids, held = ([], []), ([], [])
            for _, _, side, doc, data in members:
                ids[side].append(doc)
                held[side].append(unpacked(data))
            k = int(group != other)
            if not ids[0] or not ids[k]:
                continue
            edges += forest(linked(held[0], held[k], percent), ids[0], ids[k])
            if len(edges) > 10_000:
                yield pd.DataFrame(edges, columns=["a", "b"])
                edges = []
        yield pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    links = sides.repartition("group", "other").sortWithinPartitions("group", "other", "side", "doc_id").mapInPandas(opened, "a long, b long")
    components = connected_components(links)
    discard(met)
    return copies.join(components, copies["first"] == components["vertex"], "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
