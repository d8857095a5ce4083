"""Find e-mail and IP addresses, card and phone numbers, and mask them.

Exact patterns give the base spans. A skip-chain conditional random field then reads
the tokens that could be personal data (those with a digit or an ``@``): adjacent
tokens are linked in a chain, and distant tokens that repeat each other, such as a
phone number written again without its plus sign, share a potential. Loopy message
passing over a whole batch of documents spreads the labels along these links, and what
is then labelled with confidence is added to the base spans.

Spans count code points, their ends are exclusive, and they are written as
``kind:start:end``, joined by commas and ordered by kind, then start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlab.llm.training import bounded_sample

KINDS = ["email", "ip", "card", "phone"]
#: Documents from whose base spans the field's weights are learnt.
TRAINING_DOCUMENTS = 20_000
#: Prior weight of "repeated tokens have one label", in observed pairs.
AGREEMENT_PRIOR = 20.0

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]+){3}")  # only from the start of a number
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CLUE = re.compile(r"[0-9@]")
TOKEN = re.compile(r"[^\x20\x09-\x0D,;<>\"']+")
BREAKS = frozenset(" \t\n\r\v\f,;<>\"'")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether a string of digits has a valid Luhn checksum."""
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(2 * n - 9 * (n > 4) for n in numbers[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the patterns find, in that order."""
    if not CLUE.search(text):
        return []
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            end = m.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or "0") < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def shape(token: str) -> list[float]:
    """Features of a token's form."""
    digits, n = _digits(token), len(token)
    d = len(digits)
    return [
        float("@" in token), float(token.count(".") == 3), float(token.startswith("+")), float("(" in token), float("-" in token),
        float(any(c.isalpha() for c in token)), float("=" in token), float(d < 4), float(4 <= d < 8), float(8 <= d < 16),
        float(16 <= d < 20), float(d >= 20), float(16 <= d < 20 and passes_luhn(digits)), d / n,
    ]


def candidates(text: str) -> Iterator[re.Match]:
    """The tokens of a text that hold a digit or an ``@``."""
    end = 0
    while clue := CLUE.search(text, end):
        start = clue.start()
        while start > end and text[start - 1] not in BREAKS:
            start -= 1
        token = TOKEN.match(text, start)
        yield token
        end = token.end()


def repeat_key(token: str) -> str | None:
    """Equal for tokens that repeat each other: an address's name, or a number's last digits."""
    if "@" in token:
        return token.partition("@")[0].lower() or None
    digits = _digits(token)
    return digits[-10:] if len(digits) >= 7 and not any(c.isalpha() for c in token) else None


@dataclass
class Graph:
    """Candidate tokens of several texts, their links and the labels that patterns give
    them (0: none, else 1 + kind)."""

    tokens: list[tuple[int, int, int]]
    labels: np.ndarray
    shapes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def graph(texts: list[str], bases: list[list[Span]]) -> Graph:
    """Build the field's graph.

    Tokens that repeat each other are linked to the first one that a pattern labels, of
    each label, or to the first of all if there is none. So what a pattern finds is one
    link away from every repeat, however many there are.
    """
    tokens, labels, shapes, chain, skip = [], [], [], [], []
    for i, (text, base) in enumerate(zip(texts, bases)):
        repeats, end = {}, -2
        by_start, k = sorted(base, key=lambda s: s[1]), 0
        for m in candidates(text):
            me, (start, stop) = len(tokens), m.span()
            while k < len(by_start) and by_start[k][2] <= start:
                k += 1
            labels.append(1 + by_start[k][0] if k < len(by_start) and by_start[k][1] < stop else 0)
            tokens.append((i, start, stop))
            shapes.append(shape(m[0]))
            if start - end == 1:
                chain.append((me - 1, me))
            if key := repeat_key(m[0]):
                repeats.setdefault(key, []).append(me)
            end = stop
        for same in repeats.values():
            firsts = {labels[k]: k for k in reversed(same) if labels[k]} or {0: same[0]}
            skip += [(first, k) for first in firsts.values() for k in same if k != first]
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Graph(tokens, np.array(labels, np.int64), np.array(shapes, float).reshape(len(tokens), len(shape("0"))), pairs(chain), pairs(skip))


@dataclass
class Field:
    """Log potentials: ``weights`` and ``bias`` of a token's form by label, and of the
    labels of linked tokens."""

    weights: np.ndarray
    bias: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def label_probabilities(self, g: Graph, still: float = 1e-3, rounds: int = 500) -> np.ndarray:
        """Each token's label probabilities after loopy message passing; tokens in base
        spans keep their label. Messages are passed until none changes by more than
        ``still``; ``rounds`` only ends those that would swing for ever."""
        own = g.shapes @ self.weights.T + self.bias
        fixed = np.flatnonzero(g.labels)
        own[fixed] = -30.0
        own[fixed, g.labels[fixed]] = 0.0
        own -= _log_sum(own)
        a = np.concatenate([g.chain[:, 0], g.skip[:, 0], g.chain[:, 1], g.skip[:, 1]])
        b = np.concatenate([g.chain[:, 1], g.skip[:, 1], g.chain[:, 0], g.skip[:, 0]])
        half = len(a) // 2
        together = np.concatenate([np.repeat(x[None], n, 0) for x, n in ((self.chain, len(g.chain)), (self.skip, len(g.skip)), (self.chain.T, len(g.chain)), (self.skip.T, len(g.skip)))])
        messages, belief = np.zeros((len(a), own.shape[1])), own
        for _ in range(rounds if len(a) else 0):
            back = np.concatenate([messages[half:], messages[:half]])
            sent = _log_sum((belief[a] - back)[:, :, None] + together, 1)[:, 0]
            change = sent - _log_sum(sent) - messages
            messages = messages + 0.5 * change
            belief = own.copy()
            np.add.at(belief, b, messages)
            if np.abs(change).max() <= still:
                break
        return np.exp(belief - _log_sum(belief))


def _log_sum(x: np.ndarray, axis: int = -1) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return top + np.log(np.exp(x - top).sum(axis, keepdims=True))


def fit_field(documents: DataFrame, most: int = TRAINING_DOCUMENTS) -> Field:
    """Learn the field piece by piece from the base spans of at most ``most`` documents:
    the weights by multinomial regression, the links' potentials by counting pairs."""
    n = 1 + len(KINDS)

    def observed(batches):
        for batch in batches:
            texts = batch["text"].dropna().tolist()
            g = graph(texts, [base_spans(t) for t in texts])
            # The patterns confirm a repeat but don't refute one that they miss.
            mixed = (g.labels[g.skip] > 0).sum(1) == 1
            known, unsure = g.skip[~mixed], set(g.skip[mixed].ravel()[g.labels[g.skip[mixed].ravel()] == 0].tolist())
            rows = [(None, float(y), x) for i, (y, x) in enumerate(zip(g.labels, g.shapes.tolist())) if i not in unsure]
            rows += [(link, float(n * g.labels[a] + g.labels[b]), None) for link, pairs in (("chain", g.chain), ("skip", known)) for a, b in pairs]
            yield pd.DataFrame(rows, columns=["link", "label", "shape"])

    seen = bounded_sample(documents.select("doc_id", "text"), "doc_id", most).mapInPandas(observed, "link string, label double, shape array<double>").persist()
    pairs = {"chain": np.ones((n, n)), "skip": np.ones((n, n)) + AGREEMENT_PRIOR * np.eye(n)}
    for row in seen.where("link is not null").groupBy("link", "label").count().collect():  # 50 rows at most
        pairs[row["link"]][divmod(int(row["label"]), n)] += row["count"]
    potentials = {k: np.log(x * x.sum() / (x.sum(1, keepdims=True) * x.sum(0, keepdims=True))) for k, x in pairs.items()}
    tokens = seen.where("link is null").select("label", array_to_vector("shape").alias("features"))
    weights, bias = np.zeros((n, len(shape("0")))), np.full(n, -10.0)
    bias[0] = 0.0
    if tokens.select("label").distinct().count() > 1:
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=50).fit(tokens)
        weights[: model.numClasses] = model.coefficientMatrix.toArray()
        bias[: model.numClasses] = model.interceptVector.toArray()
    seen.unpersist()
    return Field(weights, bias, potentials["chain"], potentials["skip"])


def added_spans(texts: list[str], bases: list[list[Span]], field: Field, sure: float = 0.9) -> list[list[Span]]:
    """Spans that the field adds to the base spans of each text."""
    out = [[] for _ in texts]
    g = graph(texts, bases)
    if len(g.skip):
        chances = field.label_probabilities(g)
        linked = np.zeros(len(g.tokens), bool)
        linked[g.skip.reshape(-1)] = True
        for k in np.flatnonzero(linked & (g.labels == 0) & (chances[:, 1:].max(1) >= sure)):
            i, start, end = g.tokens[k]
            while end > start + 1 and texts[i][end - 1] in ".:!?)":
                end -= 1
            out[i].append((int(chances[k, 1:].argmax()), start, end))
    return out


def written(spans: list[Span]) -> str:
    """Spans as text."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def masked(text: str | None, spans: str) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its kind."""
    if not spans:
        return text
    parts, at = [], 0
    found = [(kind, int(start), int(end)) for kind, start, end in (s.split(":") for s in spans.split(","))]
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data_column(field: Field, text: Column | str, mask: bool = False) -> Column:
    """A struct for each text: ``found``, the number of base spans by kind, and ``base``
    and all ``spans`` as text. A null text has none.

    With ``mask`` it also has the ``masked`` text, null for a null text. The same Python
    process finds and masks, so that a task holds its texts only once."""
    columns = {"found": "array<long>", "base": "string", "spans": "string"} | ({"masked": "string"} if mask else {})

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for low in range(0, len(texts), 500):
            given = texts.iloc[low : low + 500].tolist()
            some = [t or "" for t in given]
            bases = [base_spans(t) for t in some]
            for text, base, added in zip(given, bases, added_spans(some, bases, field)):
                counts = [sum(s[0] == k for s in base) for k in range(len(KINDS))]
                spans = written(base + added)
                rows.append((counts, written(base), spans, *([masked(text, spans)] if mask else [])))
        return pd.DataFrame(rows, columns=list(columns), dtype=object)

    return find(text)


def find_personal_data(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS, mask: bool = False) -> DataFrame:
    """``documents`` with a column ``personal`` as described for `personal_data_column`,
    which replaces one of that name.

    The field is learnt from the table itself. An empty table, or one without personal
    data, gives no more than the patterns find; repeated rows are read one by one.
    """
    return documents.withColumn("personal", personal_data_column(fit_field(documents, training_documents), "text", mask))
