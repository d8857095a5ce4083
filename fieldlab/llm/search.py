"""Exact top-k search by BM25 over sharded inverted indexes.

Each shard indexes a bounded number of documents: for every term its postings, and for
every block of similar documents the largest weight that each common term has there. A
query walks the postings of its rare terms; a block is opened for its common ones only if
their largest weights can lift one of its documents to the least score that still matters.
Weights use global document frequencies and lengths, so that the shards' results merge
exactly.

That least score is the query's k-th best so far. A query first meets very few shards, and
in each later round eight times as many as before, so that its hits grow with the logarithm
of the number of shards. Queries are taken in blocks of a bounded number of terms, which
are sent to all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlab.llm.shingles import word_codes
from fieldlab.session import discard, materialize, rows_per_batch

K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 4096
BLOCK_DOCUMENTS = 64
#: Terms of the queries that are sent to all shards at once, about.
TERMS_AT_ONCE = 1 << 21
#: How many times as many shards each round asks as all rounds before it.
GROWTH = 8
#: Terms that this share of a shard's documents have are common there.
COMMON_SHARE = 1 / 32
#: Terms of the queries that a shard answers together, about.
TERMS_TOGETHER = 20_000
#: Terms that a query counts as at least, because its scores take memory however short it is.
LEAST_TERMS = 64
#: Postings that are walked at once, about.
POSTINGS_TOGETHER = 1 << 18
#: Shards in a file: a reader may hold all those of one file.
SHARDS_PER_FILE = 4
#: Texts whose words are told apart at once, and hits whose exact scores are added up at once.
TEXTS_TOGETHER = 256
#: Sums of 32-bit weights are less than this share away from the exact score.
ROUNDING = 5e-4
#: Multiples of it, less their whole part, lie evenly between 0 and 1.
GOLDEN = 0.6180339887498949

INDEX = "place double, doc_ids binary, norms binary, terms binary, starts binary, documents binary, counts binary"


class Shard:
    """Postings of each term in ``terms``: ``documents`` and ``counts`` from its start on.
    ``norms`` is what BM25 adds to a document's counts for its length.

    Common terms also have a row of weights by document, and the largest one by block.
    """

    def __init__(self, doc_ids: np.ndarray, norms: np.ndarray, terms: np.ndarray, starts: np.ndarray, documents: np.ndarray, counts: np.ndarray) -> None:
        weights = counts * (K1 + 1) / (counts + norms[documents])
        self.doc_ids, self.terms, self.starts, self.documents, self.weights = doc_ids, terms, starts, documents, weights
        self.size = np.diff(starts)
        # The same postings by document.
        order = np.argsort(documents.astype(np.uint16), kind="stable")
        self.own_terms, self.own_weights = np.repeat(np.arange(len(terms), dtype=np.int32), self.size)[order], weights[order]
        self.own_starts = np.append(0, np.cumsum(np.bincount(documents, minlength=len(doc_ids))))
        common = np.flatnonzero(self.size >= max(1, COMMON_SHARE * len(doc_ids)))
        self.row = np.full(len(terms), -1)
        self.row[common] = np.arange(len(common))
        self.blocks = np.arange(0, len(doc_ids), BLOCK_DOCUMENTS)
        # By block, common term and document in the block.
        self.dense = np.zeros((len(self.blocks), len(common), BLOCK_DOCUMENTS), np.float32)
        spans = _ranges(starts[common], starts[common + 1])
        self.dense[documents[spans] // BLOCK_DOCUMENTS, np.repeat(np.arange(len(common)), self.size[common]), documents[spans] % BLOCK_DOCUMENTS] = weights[spans]
        self.most = self.dense.max(axis=2).T
        #: Blocks that queries opened, and all that they could have.
        self.opened = self.held = 0

    def top(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query of (terms, idf) its k best documents among those that score its
        ``least`` or more: the query's position, doc_id and score. Ties go to the lower id."""
        found = [np.minimum(np.searchsorted(self.terms, t), len(self.terms) - 1) for t, _ in queries]
        idf = [np.where(self.terms[at] == t, w, 0.0) for at, (t, w) in zip(found, queries)]
        own, at, weight = np.repeat(np.arange(len(found)), [len(t) for t in found]), np.concatenate(found), np.concatenate(idf)
        here = weight > 0
        own, at, weight, row = own[here], at[here], weight[here], self.row[at[here]]
        asked = np.zeros((len(queries), len(self.most)), np.float32)
        asked[own[row >= 0], row[row >= 0]] = weight[row >= 0]
        own, at, weight = own[row < 0], at[row < 0], weight[row < 0]
        # Rare terms are walked; blocks are opened if the common ones can lift a document enough.
        n, walked = len(self.doc_ids), np.cumsum(self.size[at])
        scores = np.zeros((len(queries), n), np.float32)
        for part in _groups(walked // POSTINGS_TOGETHER, np.arange(len(at)))[1]:
            low, high = own[part[0]], own[part[-1]] + 1
            spans, size = _ranges(self.starts[at[part]], self.starts[at[part] + 1]), self.size[at[part]]
            cells = np.repeat((own[part] - low) * n, size) + self.documents[spans]
            scores[low:high] += np.bincount(cells, np.repeat(weight[part], size) * self.weights[spans], (high - low) * n).reshape(-1, n)
        least = least * (1 - ROUNDING)
        bound = np.maximum.reduceat(scores, self.blocks, axis=1) + asked @ self.most
        reached = (bound >= least[:, None]) & (bound > 0)
        for block, low in enumerate(self.blocks):
            some = np.flatnonzero(reached[:, block])
            if len(some):
                scores[some, low : low + BLOCK_DOCUMENTS] += (asked[some] @ self.dense[block])[:, : n - low]
        self.opened, self.held = self.opened + reached.sum(), self.held + reached.size
        if n > k:
            first = np.flatnonzero(least == 0)
            least[first] = np.partition(scores[first], n - k, axis=1)[:, n - k] * (1 - ROUNDING)
        own, documents = np.nonzero((scores >= least[:, None]) & (scores > 0))
        hits, chosen = [], np.zeros(len(self.terms))
        for query, some in zip(*_groups(own, documents)):
            np.maximum.at(chosen, found[query], idf[query])
            exact = np.concatenate([self._exact(chosen, part) for part in np.array_split(some, 1 + len(some) // TEXTS_TOGETHER)])
            chosen[found[query]] = 0
            best = np.lexsort((self.doc_ids[some], -exact))[:k]
            hits.append((np.full(len(best), query), self.doc_ids[some[best]], exact[best]))
        return tuple(map(np.concatenate, zip(*hits))) if hits else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))

    def _exact(self, idf: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """The documents' scores. Every shard adds up a document's terms in the same order, so
        that equal texts score the same."""
        low, high = self.own_starts[documents], self.own_starts[documents + 1]
        spans = _ranges(low, high)
        return np.bincount(np.repeat(np.arange(len(documents)), high - low), idf[self.own_terms[spans]] * self.own_weights[spans], len(documents))


def _groups(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct sorted keys, and the values of each."""
    distinct, first = np.unique(keys, return_index=True)
    return distinct, np.split(values, first[1:]) if len(distinct) else []


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``low`` to ``high``, one after the other."""
    size = high - low
    return np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)


def _together(sizes: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """``queries`` in groups that a shard answers together, given all queries' numbers of terms."""
    return _groups(np.cumsum(np.maximum(sizes[queries], LEAST_TERMS)) // TERMS_TOGETHER, queries)[1]


def term_counts(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct term codes, and how often it has them."""
    parts = (texts[low : low + TEXTS_TOGETHER] for low in range(0, len(texts), TEXTS_TOGETHER))
    found = (np.unique(codes, return_counts=True) for part in parts for codes in word_codes(part))
    return [(terms, counts.astype(np.int32)) for terms, counts in found]


def search(documents: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best documents for the text of every document that ``is_query`` selects:
    ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Documents without a common word with the query are not returned, nor are queries
    without words. Equal scores are ordered by doc_id. Nulls count as empty texts. Rows that
    repeat a doc_id ask once, with the words of all of them, and are found one by one. An
    empty table gives no rows, other columns are ignored, and long texts count whole.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", is_query.alias("is_query"))

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Document frequencies by term; the row without a term sums all lengths."""
        for batch in batches:
            found = term_counts(batch["text"].tolist())
            terms, often = np.unique(np.concatenate([t for t, _ in found]), return_counts=True)
            codes = pd.arrays.IntegerArray(np.append(0, terms.view(np.int64)), np.arange(len(terms) + 1) == 0)
            yield pd.DataFrame({"term": codes, "n": np.append(sum(int(c.sum()) for _, c in found), often)})

    with rows_per_batch(spark, SHARD_DOCUMENTS):
        frequencies = materialize(documents.select("text").mapInPandas(lengths, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")), "frequencies")
    count = documents.count()
    total = (frequencies.where("term is null").first() or {"n": 0})["n"]
    mean = max(1.0, total / max(1, count))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = TaskContext.get().partitionId() * GOLDEN
        for batch in batches:
            for low in range(0, len(batch), SHARD_DOCUMENTS):
                some = batch.iloc[low : low + SHARD_DOCUMENTS]
                found = term_counts(some["text"].tolist())
                terms, counts = np.concatenate([t for t, _ in found]), np.concatenate([c for _, c in found])
                if not len(terms):
                    continue
                own = np.repeat(np.arange(len(found), dtype=np.int32), [len(t) for t, _ in found])
                size = np.array([c.sum() for _, c in found])
                del found
                distinct, at, often = np.unique(terms, return_inverse=True, return_counts=True)
                at = at.astype(np.int32)
                del terms
                # Documents with the same commonest term, mostly of one language, lie together.
                commonest = np.zeros(len(size), np.int64)
                np.maximum.at(commonest, own, often[at] * len(distinct) + at)
                together = np.lexsort((size, commonest))
                own = np.argsort(together).astype(np.int32)[own]
                order = np.lexsort((own, at))
                arrays = (
                    some["doc_id"].to_numpy(np.int64)[together],
                    K1 * (1 - B + B * size[together] / mean),
                    distinct,
                    np.append(0, np.cumsum(often)),
                    own[order],
                    counts[order],
                )
                place = (place + GOLDEN**2) % 1
                yield pd.DataFrame([[place, *(a.tobytes() for a in arrays)]], columns=[c.split()[0] for c in INDEX.split(", ")])

    with rows_per_batch(spark, SHARD_DOCUMENTS):
        shards = materialize(documents.select("doc_id", "text").mapInPandas(index, INDEX), "shards", SHARDS_PER_FILE)

    def terms_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = term_counts(batch["text"].tolist())
            yield pd.DataFrame({"query_id": np.repeat(batch["doc_id"].to_numpy(), [len(t) for t, _ in found]), "term": np.concatenate([t for t, _ in found]).view(np.int64)})

    idf = F.log(1 + (count - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = documents.where("is_query").select("doc_id", "text").mapInPandas(terms_of, "query_id long, term long").join(frequencies, "term")
    with rows_per_batch(spark, SHARD_DOCUMENTS):
        asked = materialize(asked.groupBy("query_id").agg(F.collect_set(F.struct("term", idf.alias("idf"))).alias("terms")), "queries")
    blocks = 1 + (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE
    answers = [_answers(shards, asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block), k) for block in range(blocks)]
    discard(frequencies, shards, asked)
    return reduce(DataFrame.union, answers)


def _answers(shards: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best documents of all shards for some queries of (query_id, terms)."""
    rows = asked.select("query_id", F.col("terms.term").alias("terms"), F.col("terms.idf").alias("idf")).toPandas()
    ids = rows["query_id"].to_numpy(np.int64)
    queries = shards.sparkSession.sparkContext.broadcast([(np.array(t, np.int64).view(np.uint64), np.array(w)) for t, w in zip(rows["terms"], rows["idf"])])
    sizes = rows["terms"].map(len).to_numpy(np.int64)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    found, least, low, high = None, np.zeros(len(ids)), 0.0, 2 / max(2, shards.count())
    while low < 1:

        def answer(batches: Iterator[pd.DataFrame], least=least, low=low, high=high) -> Iterator[pd.DataFrame]:
            kinds = np.int64, np.float64, np.uint64, np.int64, np.int32, np.int32
            for batch in batches:
                for place, *arrays in batch.itertuples(index=False, name=None):
                    # Each query begins at another place of the circle on which the shards lie.
                    distance = (place - np.arange(len(ids)) * GOLDEN) % 1
                    due = np.flatnonzero((distance >= low) & (distance < high))
                    shard = Shard(*(np.frombuffer(x, kind) for x, kind in zip(arrays, kinds))) if len(due) else None
                    for some in _together(sizes, due):
                        own, doc_ids, scores = shard.top([queries.value[i] for i in some], k, least[some])
                        yield pd.DataFrame({"query_id": ids[some[own]], "doc_id": doc_ids, "score": scores})

        hits, before = shards.mapInPandas(answer, "query_id long, doc_id long, score double"), found
        if before is not None:
            hits = hits.union(before.select("query_id", "doc_id", "score"))
        hits = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        with rows_per_batch(shards.sparkSession, 1):
            found = materialize(hits.select("query_id", "rank", "doc_id", "score"), "answers")
        if before is not None:
            discard(before)
        last = found.where(F.col("rank") == k).select("query_id", "score").toPandas()
        least = pd.Series(last["score"].to_numpy(), last["query_id"]).reindex(ids, fill_value=0.0).to_numpy()
        low, high = high, high * GROWTH if high * GROWTH < 1 else 1.0
    return found
