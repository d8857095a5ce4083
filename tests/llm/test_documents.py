"""Operators on documents against brute force, on small tables with odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlab.llm import language_model, quality_classifier, search, similarity_join
from fieldlab.llm.language_model import fit_language_model, pair_code, sampled_spelling, score_corpus, score_texts
from fieldlab.llm.personal_data import KINDS, Field, added_spans, base_spans, find_personal_data, fit_field, masked, shape, written
from fieldlab.llm.quality_classifier import classify_quality
from fieldlab.llm.quality_rules import apply_quality_rules
from fieldlab.llm.similarity_join import similar_documents
from fieldlab.llm.toxicity import score_toxicity
from fieldlab.llm.training import fold
from fieldlab.llm.url_filter import judge_urls
from fieldlab.session import ensure_checkpoint_dir, materialize

ODD = ["", None, " \n ", "one", "One", "two words", "#" * 4000]


def sentences(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 120))) for _ in range(n)]


def test_language_model_keeps_only_its_own_tables(spark, documents):
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    tables = lambda: {f.name for f in Path(folder).iterdir()}
    before = tables()
    fit_language_model(documents(sentences(5, 20)).select("text"))
    assert sorted(name.rsplit("-", 1)[0] for name in tables() - before) == ["followed", "gains"]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_equal_brute_force(documents, width, percent):
    texts = sentences(1, 40) + ODD
    rng = random.Random(2)
    for text in texts[:20]:
        for _ in range(4):  # copies with up to three words changed
            words = text.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[x] == x for x in least):
            break
    found = similar_documents(documents(texts), width, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), least[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("shard, terms", [(8192, 1 << 21), (16, 300)])
def test_search_equals_scoring_every_document(documents, monkeypatch, shard, terms):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(search, "TERMS_AT_ONCE", terms)
    texts = sentences(4, 150) + ODD
    texts += texts[:60] + texts[:20] * 3  # exact copies, which tie
    counts = [Counter((t or "").lower().split()) for t in texts]
    often, n = Counter(w for c in counts for w in c), len(texts)
    mean = sum(sum(c.values()) for c in counts) / n
    rows = search.search(documents(texts).withColumn("score", F.lit("x")), F.col("doc_id") % 10 == 0, k=5).collect()
    for query in range(0, n, 10):
        scores = [sum(math.log(1 + (n - often[w] + 0.5) / (often[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in counts[query] if w in c) for c in counts]
        best = sorted((-round(s, 9), i) for i, s in enumerate(scores) if s > 0)[:5]
        found = sorted((r.rank, r.doc_id, r.score) for r in rows if r.query_id == query)
        assert [(i, d) for i, d, _ in found] == [(i, d) for i, (_, d) in enumerate(best, 1)]
        assert [s for *_, s in found] == pytest.approx([-s for s, _ in best])
    assert search.search(documents(["a"]).where("false"), F.lit(True)).isEmpty()


def test_search_opens_only_blocks_that_can_matter():
    rng = np.random.default_rng(3)
    # Two halves of a shard that share no words.
    texts = [{*rng.choice(40, 12, replace=False) + 100 * (i >= 512)} for i in range(1024)]
    postings = sorted((t, i) for i, text in enumerate(texts) for t in text)
    terms, documents = np.array(postings).T
    distinct, starts = np.unique(terms, return_index=True)
    shard = search.Shard(np.arange(1024), np.ones(1024), distinct.astype(np.uint64), np.append(starts, len(terms)), documents, np.ones(len(terms), int))
    own, found, _ = shard.top([(np.array(sorted(texts[0]), np.uint64), np.ones(12))], 1, np.array([12.0]))
    assert found[0] == 0 and shard.opened <= shard.held / 2


def test_search_bounds_the_scores_of_short_queries():
    queries = np.arange(0, 100_000, 2)
    groups = search._together(np.ones(100_000, int), queries)
    assert np.concatenate(groups).tolist() == queries.tolist()
    assert max(map(len, groups)) * search.SHARD_DOCUMENTS * 4 <= 8 << 20


def test_quality_rules_count_and_clean(documents):
    good = "This line reads well and says something of its own.\nAnother one follows here."
    menu = "Home | News | Sport | About"
    rows = {r.doc_id: r for r in apply_quality_rules(documents([good + "\n" + menu, "a b c d e " * 4, "x\nx\n\nx #%", *ODD])).collect()}
    assert rows[0].kept and rows[0].cleaned == good
    assert rows[1].n_repeat_words == 20 and rows[1].base_failed and not rows[1].kept
    assert (rows[2].n_dup_lines, rows[2].n_symbols, rows[2].word_chars) == (1, 2, 5)
    assert all(not rows[i].kept for i in range(3, 3 + len(ODD)))


def test_personal_data_is_found_repeated_and_masked(documents):
    # Made-up addresses and numbers.
    text = "Call +1 (988) 555-2485, mail jo.b@mail8.example.com or jo.b@mail8; card 4041894974608795, host 10.0.0.256 or 10.0.0.25."
    base = base_spans(text)
    assert [text[a:b] for _, a, b in base] == ["jo.b@mail8.example.com", "10.0.0.25", "4041894974608795", "+1 (988) 555-2485"]
    assert masked(text, written(base)).startswith("Call [phone], mail [email] or")
    table = documents([text] * 5 + ODD)
    added = added_spans([text], [base], fit_field(table))[0]
    assert [text[a:b] for _, a, b in added] == ["jo.b@mail8"]
    assert find_personal_data(table).count() == 5 + len(ODD)


def test_long_numbers_are_no_addresses():
    assert base_spans("0" * 5000 + ".1.1.1 " + "9" * 5000 + ".1.1.1") == [(1, 0, 5006)]


def test_every_repeat_of_a_number_is_found():
    # A made-up number, given once as the pattern wants it and then many times without its plus sign.
    text = "Call +19885552485" + ", or 19885552485 again" * 40
    n = len(KINDS) + 1
    field = Field(np.zeros((n, len(shape("0")))), np.zeros(n), np.zeros((n, n)), 4.0 * np.eye(n))
    assert len(added_spans([text], [base_spans(text)], field)[0]) == 40


def test_language_model_counts_and_prefers_known_text(documents):
    texts = sentences(6, 60) + ODD
    rows = score_corpus(documents(texts), fold("doc_id", 10) == 0).collect()
    assert len(rows) == len(texts)
    tokens = {r.doc_id: (texts[r.doc_id] or "").lower().split() + [""] for r in rows}
    counts = Counter(w for r in rows if not r.held_out for w in tokens[r.doc_id])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens[r.doc_id]))
        assert r.score < 0


def test_language_model_knows_which_words_follow(documents):
    model = fit_language_model(documents(["red fox", "blue whale", None] * 20).select("text"))
    scores = {r.doc_id: r.score for r in score_texts(documents(["red fox", "red whale"]), model).collect()}
    assert scores[0] > scores[1] + 0.5
    words, gains = {bytes(r.word): r for r in model.words.collect()}, {r.pair: r.gain for r in model.gains.collect()}
    total = 0.0
    for row in words.values():
        pair = pair_code(*np.array([[words[b"red"].code], [row.code]], np.int64).view(np.uint64)).view(np.int64)[0]
        total += 10 ** (row.log_chance + words[b"red"].log_passed + gains.get(pair, 0.0))
    assert 0.9 < total <= 1.0001
    assert score_corpus(documents(["a"]).where("false"), fold("doc_id", 10) == 0).isEmpty()


def test_language_model_keeps_every_pair_and_spelling(documents, monkeypatch):
    # As in a large corpus, where a pair that occurs a few times is a tiny share of all tokens.
    monkeypatch.setattr(language_model, "PAIR_SHARE", 0.01)
    texts = sentences(7, 60)
    model = fit_language_model(documents(texts).select("text"))
    tokens = [["", *t.split(), ""] for t in texts]
    assert model.gains.count() == len({pair for t in tokens for pair in zip(t, t[1:])})
    scores = {r.doc_id: r.score for r in score_texts(documents([texts[0], " ".join(reversed(texts[0].split()))]), model).collect()}
    assert scores[0] > scores[1] + 10
    codes = (np.arange(6000) << 8) | 97
    assert len(sampled_spelling(codes, np.ones(len(codes)), np.random.default_rng(1)).contexts) == 6000


def test_classifiers_learn_and_survive_missing_labels(spark, documents):
    plain = sentences(8, 300)
    texts = [t + " you vilewort" if i % 5 == 0 else t.replace(" ", "## ") if i % 5 == 1 else t for i, t in enumerate(plain)] + ODD
    table = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r.score for r in score_toxicity(table, labels, fold("doc_id", 5)).collect()}
    assert len(toxic) == len(texts) and sum((toxic[i] >= 0.5) == (i % 5 == 0) for i in range(300)) > 290
    good = {r.doc_id: r.score for r in classify_quality(table, labels).collect()}
    assert sum((good[i] >= 0.5) == (i % 5 != 1) for i in range(300)) > 290
    assert {r.score for r in classify_quality(table, labels.limit(0)).collect()} == {1.0}
    assert {r.score for r in score_toxicity(table, labels.limit(0), fold("doc_id", 5)).collect()} == {0.5}


def test_quality_classifiers_learn_from_each_other_in_every_round(spark, documents):
    table = documents([t.replace(" ", "## ") if i % 5 == 1 else t for i, t in enumerate(sentences(9, 200))])
    labels = spark.createDataFrame([(i, int(i % 5 != 1)) for i in range(60)], "doc_id long, quality int")
    alone, taught = ({r.doc_id: r.page_score for r in classify_quality(table, labels, rounds=n).collect()} for n in (0, 1))
    assert max(abs(alone[i] - taught[i]) for i in alone) > 0.01


def test_tasks_hold_few_texts_at_once(spark, documents, monkeypatch):
    held = {}

    def noted(df, name):
        held[name] = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        return materialize(df, name)

    for module in (quality_classifier, similarity_join):
        monkeypatch.setattr(module, "materialize", noted)
    table = documents(sentences(4, 20))
    classify_quality(table, spark.createDataFrame([], "doc_id long, quality int"))
    similar_documents(table)
    assert held["views"] <= 1000 and held["signatures"] <= 1000


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.example.COM/en/1?x=/", "https://www.example.com/en/2", "http://m.x.net/fr/9#a", "http://x.com", "no url", None, "http://x.org/en/"]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[i].rule for i in range(7)] == ["example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, None]
    assert [rows[i].verdict for i in range(3)] == ["block", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[4].host, rows[5].path) == ("a.example.com", "/en/1", "", "")
