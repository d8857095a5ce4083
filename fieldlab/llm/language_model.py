"""Score texts with a hierarchical Pitman-Yor language model.

Words are dishes. Each word has a restaurant for the words that follow it, and all of
these share one parent, whose customers are the corpus's tokens. A new table there
draws its word from a spelling model: restaurants for three preceding bytes whose parents
are the restaurants for two, one and none, down to equal chances. How many tables
serve a dish is sampled by Gibbs sweeps of the Chinese restaurant process, and the
predictive probabilities of several sweeps are averaged.

Every word and every pair of words in the training texts has its customers and tables,
in tables that Spark counts and seats; only the spelling statistics, whose number the
256 byte values bound, pass through the driver. For scoring, the most frequent words and
pairs (a bounded number) are sent to all tasks, and the tokens that are left meet their
chances in a join.

The chance of a word after another is ``passed * parent + own``: what the first word's
restaurant passes to the parent, and what the pair's own customers add. Its logarithm is
summed in three parts: the parent's chance, what is passed, which depends on the first
word alone, and the gain of a pair that was seen.

A text's tokens are its words, runs of characters other than ASCII white space with A-Z
in lower case, and one end, which is the empty word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlab.llm.quality_rules import SPACE
from fieldlab.llm.shingles import codes_and_starts, mixed, token_codes
from fieldlab.session import discard, materialize

#: Words whose probabilities are sent to every task.
FREQUENT_WORDS = 100_000
DISCOUNT, STRENGTH = 0.6, 1.0
SWEEPS = 3
#: Pairs of words that make up this share of all tokens are sent to every task.
PAIR_SHARE = 1e-6
#: Tokens whose pairs are counted at once.
TOKENS_AT_ONCE = 1 << 21
#: Added to every count of the smoothed unigram base.
BASE_COUNT = 0.1


def seated(rng: np.random.Generator, customers: np.ndarray, opening: np.ndarray, discount: float = DISCOUNT) -> np.ndarray:
    """Tables of each dish after its customers were seated anew one after another.

    A customer opens a table in proportion to ``opening`` and joins one in proportion to
    its customers less the discounts. Late customers change these odds little and are
    seated in batches of an eighth of those before them.
    """
    tables, before = np.minimum(customers, 1).astype(float), 1
    left = np.flatnonzero(customers > 1)
    while len(left):
        batch = np.minimum(max(1, before // 8), customers[left] - before).astype(np.int64)
        new = opening[left] / (before - discount * tables[left] + opening[left])
        tables[left] += rng.binomial(batch, np.clip(new, 0, 1))
        before += max(1, before // 8)
        left = left[customers[left] > before]
    return tables


@dataclass
class Spelling:
    """log10 probability of a byte after two others; of the four bytes in ``codes``, that of
    the last after three; and what the three bytes in ``contexts`` pass to the two for other
    bytes. ``symbol`` numbers the bytes seen, and all others share the last number."""

    symbol: np.ndarray
    after_two: np.ndarray
    codes: np.ndarray
    after_three: np.ndarray
    contexts: np.ndarray
    passed: np.ndarray

    def log_chances(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's bytes and its end."""
        if not len(words):
            return np.zeros(0)
        codes, first = spelled(words)
        a, b, c = (self.symbol[(codes >> s) & 255] for s in (16, 8, 0))
        chances = self.after_two[a, b, c] + found(self.contexts, self.passed, codes >> 8)
        own = found(self.codes, self.after_three, codes)
        return np.add.reduceat(np.where(own < 0, own, chances), first)


def found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys, which are sorted; 0 for missing ones."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's bytes and the space that ends it, with the three bytes before them, as
    numbers; and where each word's begin."""
    data = np.frombuffer(b"   " + b"   ".join(words) + b" ", np.uint8).astype(np.int64)
    size = np.array([len(w) for w in words], np.int64)
    codes = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    between = (np.cumsum(size + 3) - 2)[:-1]
    return np.delete(codes, np.concatenate([between, between + 1])), np.cumsum(size + 1) - size - 1


def sampled_spelling(codes: np.ndarray, counts: np.ndarray, rng: np.random.Generator, sweeps: int = 6) -> Spelling:
    """The spelling restaurants' averaged predictions after Gibbs sweeps over all levels,
    from the sorted ``codes`` of four bytes and their ``counts``."""
    seen = np.unique(np.concatenate([*((codes >> s) & 255 for s in (0, 8, 16, 24)), [32]]))
    symbol = np.full(256, len(seen), np.int64)
    symbol[seen] = np.arange(len(seen))
    k = len(seen) + 1
    contexts, at = np.unique(codes >> 8, return_inverse=True)
    customers = np.bincount(at, counts, len(contexts))
    parent = (symbol[(codes >> 16) & 255] * k + symbol[(codes >> 8) & 255], symbol[codes & 255])
    # The restaurant above each one of a level, and the customers that each level has.
    above = [None, np.zeros(k, np.int64), np.tile(np.arange(k), k)]
    levels = [np.zeros((1, k)), np.zeros((k, k)), np.zeros((k * k, k))]
    tables, last = [np.zeros_like(x) for x in levels], np.minimum(counts, 1)
    two, three, passed, kept = np.zeros_like(levels[2]), np.zeros(len(codes)), np.zeros(len(contexts)), 0
    for sweep in range(sweeps):
        for level in (2, 1, 0):
            levels[level] = np.zeros_like(levels[level])
            np.add.at(levels[level], *((parent, last) if level == 2 else (above[level + 1], tables[level + 1])))
            tables[level] = np.clip(tables[level], levels[level] > 0, levels[level])
        chance = np.full((1, k), 1 / 256)
        for level in range(3):
            drawn = chance if level == 0 else chance[above[level]]
            opening = (STRENGTH + DISCOUNT * tables[level].sum(1, keepdims=True)) * drawn
            tables[level] = seated(rng, levels[level].ravel(), opening.ravel()).reshape(drawn.shape)
            opening = (STRENGTH + DISCOUNT * tables[level].sum(1, keepdims=True)) * drawn
            chance = (levels[level] - DISCOUNT * tables[level] + opening) / (STRENGTH + levels[level].sum(1, keepdims=True))
        last = seated(rng, counts, (STRENGTH + DISCOUNT * np.bincount(at, last, len(contexts)))[at] * chance[parent])
        if sweep >= sweeps // 2:
            share = (STRENGTH + DISCOUNT * np.bincount(at, last, len(contexts))) / (STRENGTH + customers)
            two += chance
            three += (counts - DISCOUNT * last) / (STRENGTH + customers)[at] + share[at] * chance[parent]
            passed += share
            kept += 1
    two, three, passed = (np.log10(x / kept).astype(np.float32) for x in (two, three, passed))
    return Spelling(symbol, two.reshape(k, k, k), codes, three, contexts, passed)


def codes_of(words: list[bytes]) -> np.ndarray:
    """The code of each word, as `token_codes` has it; the end's is 0."""
    codes = np.zeros(len(words), np.uint64)
    codes[[bool(w) for w in words]] = codes_and_starts(b" ".join(w for w in words if w))[0]
    return codes


def preceding(codes: np.ndarray) -> np.ndarray:
    """For each token the one before it, which is an end for a text's first."""
    return np.append(np.zeros(1, np.uint64), codes[:-1])


def pair_code(before: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A code for each two tokens."""
    return mixed(before * np.uint64(3) + codes * np.uint64(5) + np.uint64(1))


def count_pairs(texts: DataFrame) -> DataFrame:
    """How often (``n``) each token ``code`` follows the token ``before``."""

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        before, codes = np.concatenate(held, axis=1)
        _, first, n = np.unique(pair_code(before, codes), return_index=True, return_counts=True)
        return pd.DataFrame({"before": before[first].view(np.int64), "code": codes[first].view(np.int64), "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for codes, _ in token_codes(batch["text"].tolist()):
                held.append(np.stack([preceding(codes), codes]))
                size += len(codes)
                if size >= TOKENS_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return texts.mapInPandas(count, "before long, code long, n long").groupBy("before", "code").agg(F.sum("n").alias("n"))


def with_values(rows: DataFrame, key: str, values: DataFrame, frequent: DataFrame) -> DataFrame:
    """Join ``values`` (code, ...) to the code in ``key``. Those of ``frequent`` words are sent
    to all tasks, so that no task has to take all rows of one word."""
    values, frequent = values.withColumnRenamed("code", key), F.broadcast(frequent.select(F.col("code").alias(key)))
    often = rows.join(F.broadcast(values.join(frequent, key)), key)
    return often.unionByName(rows.join(frequent, key, "left_anti").join(values, key))


def fit_followers(texts: DataFrame, words: DataFrame, frequent: DataFrame, seed: int, sweeps: int = SWEEPS) -> tuple[DataFrame, DataFrame]:
    """Seat all pairs of tokens in their first words' restaurants, under the parent's
    chances in ``words`` (code, log_chance).

    Returns the ``tables`` of each restaurant by the first word's ``code``, and for each
    ``pair`` its count ``n`` and ``gain``."""
    pairs = materialize(count_pairs(texts), "pairs")
    chances = words.select("code", "log_chance")
    # A single customer always has one table.
    single = materialize(pairs.groupBy(F.col("before").alias("code")).agg(F.count_if(F.col("n") == 1).alias("single"), F.count("*").alias("tables")), "single")
    several = materialize(with_values(pairs.where("n > 1"), "code", chances, frequent), "several")
    tables = single.select("code", F.col("tables").cast("double"))

    def seatings(tables: DataFrame, sweep: int, draws: int) -> DataFrame:
        def seat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rng = np.random.default_rng([seed, sweep, TaskContext.get().partitionId()])
            for batch in batches:
                opening = ((STRENGTH + DISCOUNT * batch["tables"]) * 10.0 ** batch["log_chance"]).to_numpy()
                yield batch.assign(seated=np.mean([seated(rng, batch["n"].to_numpy(), opening) for _ in range(draws)], axis=0)).drop(columns="tables")

        return with_values(several, "before", tables, frequent).select("before", "code", "n", "log_chance", "tables").mapInPandas(seat, "before long, code long, n long, log_chance double, seated double")

    def totals(seats: DataFrame) -> DataFrame:
        sums = seats.groupBy(F.col("before").alias("code")).agg(F.sum("seated").alias("seated"))
        return materialize(single.join(sums, "code", "left").select("code", (F.col("single") + F.coalesce("seated", F.lit(0.0))).alias("tables")), "tables")

    for sweep in range(sweeps - 1):
        before, tables = tables, totals(seatings(tables, sweep, 1))
        discard(before)
    seats = materialize(seatings(tables, sweeps, sweeps), "seats")
    discard(several, tables)
    tables = totals(seats)

    def gain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            passed = (STRENGTH + DISCOUNT * batch["tables"]) * 10.0 ** batch["log_chance"]
            codes = pair_code(*(batch[c].to_numpy().view(np.uint64) for c in ("before", "code")))
            yield pd.DataFrame({"pair": codes.view(np.int64), "n": batch["n"], "gain": np.log10(1 + (batch["n"] - DISCOUNT * batch["seated"]) / passed)})

    alone = with_values(pairs.where("n = 1"), "code", chances, frequent).withColumn("seated", F.lit(1.0))
    gains = with_values(seats.unionByName(alone), "before", tables, frequent).mapInPandas(gain, "pair long, n long, gain float")
    gains = materialize(gains, "gains")
    discard(pairs, single, seats)
    return tables, gains


@dataclass
class Model:
    """``words`` (word, code, count, log_chance, and ``log_passed`` for the word after them),
    what unseen words need (the log10 share of new tables among customers and the spelling
    model), and the ``gains`` (pair, n, gain) of words that follow each other."""

    words: DataFrame
    tokens: int
    distinct: int
    log_new: float
    spelling: Spelling
    gains: DataFrame


def fit_language_model(texts: DataFrame, sweeps: int = SWEEPS, seed: int = 11) -> Model:
    """Seat the tokens of ``texts`` (text), where a null is an empty text."""
    raw = texts.select(F.explode(F.split("text", SPACE + "+")).alias("word")).where("word != ''").groupBy("word").agg(F.count("*").alias("n"))
    folded = F.translate("word", string.ascii_uppercase, string.ascii_lowercase).cast("binary").alias("word")
    ends = texts.agg(F.count("*").alias("n")).where("n > 0").select(F.lit(b"").alias("word"), "n")
    words = materialize(raw.select(folded, "n").union(ends).groupBy("word").agg(F.sum("n").alias("count")), "words")
    tokens, distinct, once, twice = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
    new = float(distinct)
    spelling = sampled_spelling(np.zeros(0, np.int64), np.zeros(0), np.random.default_rng(seed))

    def seat(counts: np.ndarray, chances: np.ndarray, rng: np.random.Generator, new: float) -> np.ndarray:
        return seated(rng, counts, (STRENGTH + discount * new) * 10.0**chances, discount)

    for sweep in range(sweeps if distinct else 0):

        def spell(batches: Iterator[pd.DataFrame], spelling=spelling, new=new, sweep=sweep) -> Iterator[pd.DataFrame]:
            rng = np.random.default_rng([seed, sweep, TaskContext.get().partitionId()])
            for batch in batches:
                held = batch["word"].tolist()
                tables = seat(batch["count"].to_numpy(), spelling.log_chances(held), rng, new)
                codes, first = spelled(held)
                found, at = np.unique(codes, return_inverse=True)
                times = np.bincount(at, np.repeat(tables, np.diff(np.append(first, len(codes)))))
                yield pd.DataFrame({"code": np.append(found, -1), "n": np.append(times, tables.sum())})

        spellings = words.mapInPandas(spell, "code long, n double").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
        new = float(spellings.loc[spellings["code"] < 0, "n"].sum())
        spellings = spellings[spellings["code"] >= 0].sort_values("code")
        spelling = sampled_spelling(spellings["code"].to_numpy(), spellings["n"].to_numpy(), np.random.default_rng([seed, sweep]))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng([seed, sweeps, TaskContext.get().partitionId()])
        for batch in batches:
            counts, chances = batch["count"].to_numpy(), spelling.log_chances(batch["word"].tolist())
            tables = np.mean([seat(counts, chances, rng, new) for _ in range(sweeps)], axis=0)
            chance = (counts - discount * tables + (STRENGTH + discount * new) * 10.0**chances) / (STRENGTH + tokens)
            yield batch.assign(log_chance=np.log10(chance), code=codes_of(batch["word"].tolist()).view(np.int64))

    known = materialize(words.mapInPandas(predict, "word binary, count long, log_chance double, code long"), "known")
    frequent = materialize(known.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).select("code"), "frequent")
    tables, gains = fit_followers(texts.select("text"), known, frequent, seed)
    passed = F.log10((STRENGTH + DISCOUNT * F.col("tables")) / (STRENGTH + F.col("count")))
    followed = materialize(known.join(tables, "code").withColumn("log_passed", passed).drop("tables"), "followed")
    discard(words, known, frequent, tables)
    return Model(followed, tokens, distinct, float(np.log10((STRENGTH + discount * new) / (STRENGTH + tokens))), spelling, gains)


def score_texts(documents: DataFrame, model: Model, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """For each document of (doc_id, text): ``n_tokens``, ``n_known`` tokens that training
    texts have, ``base_score`` by smoothed word counts and the model's ``score``, both
    log10 probabilities of the whole text. Rows with equal doc_ids are scored one by one."""
    top = model.words.orderBy(F.desc("count"), "word").limit(frequent).toPandas()
    log_all = float(np.log10(model.tokens + BASE_COUNT * (model.distinct + 1)))
    # There are at most 1 / PAIR_SHARE rows.
    often = model.gains.where(F.col("n") >= PAIR_SHARE * model.tokens).select("pair", "gain").toPandas()
    pairs, order = often["pair"].to_numpy().view(np.uint64), np.argsort(often["pair"].to_numpy().view(np.uint64))
    chances = (top["log_chance"] + top["log_passed"]).to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast((top["word"].tolist(), np.log10(top["count"].to_numpy() + BASE_COUNT) - log_all, chances, model.spelling, pairs[order], often["gain"].to_numpy()[order]))
    log_new = model.log_new

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, base, chance, spelling, pairs, gains = shared.value
        find = {w: i for i, w in enumerate(words)}.get
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.iloc[low : low + 500]
                texts = [(t or "").encode("utf-8", "surrogatepass").lower().split() + [b""] for t in some["text"]]
                sizes = np.array([len(t) for t in texts])
                tokens = [w for t in texts for w in t]
                at = np.fromiter(map(find, tokens, repeat(-1)), np.int64, len(tokens))
                own = np.repeat(np.arange(len(texts)), sizes)
                hit, rare = at >= 0, np.flatnonzero(at < 0)
                total = lambda x: np.bincount(own[hit], x[at[hit]], len(texts))
                left = [tokens[i] for i in rare]
                codes = np.concatenate([c for c, _ in token_codes(some["text"].tolist())])
                follows = pair_code(preceding(codes), codes)
                gain = found(pairs, gains, follows)
                other = np.flatnonzero(gain == 0)
                rows, none = row + np.arange(len(texts)), np.zeros(len(rare) + len(other), np.int64)
                yield pd.DataFrame({
                    "row": np.concatenate([rows, row + own[rare], row + own[other]]),
                    "doc_id": pd.array([*some["doc_id"], *repeat(None, len(none))], "Int64"),
                    # A pair's word is a space, which no word is; a text's own row has none.
                    "word": [None] * len(texts) + left + [b" "] * len(other),
                    "code": np.concatenate([rows, codes[rare].view(np.int64), follows[other].view(np.int64)]),
                    "n_tokens": np.concatenate([sizes, none]),
                    "n_known": np.concatenate([np.bincount(own[hit], minlength=len(texts)), none]),
                    "base": np.concatenate([total(base), np.full(len(rare), np.log10(BASE_COUNT) - log_all), np.zeros(len(other))]),
                    "score": np.concatenate([total(chance) + np.bincount(own, gain, len(texts)), log_new + spelling.log_chances(left), np.zeros(len(other))]),
                })
                row += len(texts)

    parts = documents.select("doc_id", "text").mapInPandas(score, "row long, doc_id long, word binary, code long, n_tokens long, n_known long, base double, score double")
    words = model.words.select("code", "word", "count", (F.col("log_chance") + F.col("log_passed")).alias("log_chance"))
    gains = model.gains.select(F.col("pair").alias("code"), F.lit(b" ").alias("word"), F.lit(None).cast("long").alias("count"), F.col("gain").cast("double").alias("log_chance"))
    joined = parts.join(words.unionByName(gains), ["code", "word"], "left")
    met = F.col("count").isNotNull()
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + met.cast("long")).alias("n_known"),
        F.sum(F.when(met, F.log10(F.col("count") + BASE_COUNT) - log_all).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.coalesce("log_chance", "score")).alias("score"),
    ).drop("row")


def score_corpus(documents: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all of them."""
    model = fit_language_model(documents.where(~held_out).select("text"))
    return score_texts(documents, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
