"""Find credentials: by exact patterns, and by how hard a value is to guess.

Patterns for assigned secrets, access keys and long hexadecimal numbers give the base
spans. They miss short passwords, values with unusual signs and other names for a
credential. So every value that stands in the context of a credential is also priced as a
guesser would: dynamic programming finds its cheapest split into common words, dates,
repeats, walks on the keyboard and signs that must be tried one by one. Values that take
too many guesses are added. How common a word is comes from the texts themselves.

Spans count code points, their ends are exclusive, and they are written as
``kind:start:end``, joined by commas and ordered by start, then kind.
"""

from __future__ import annotations

import math
import re
from functools import cache, cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlab.llm.terms import term_counts

KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Names of credentials in English, German, French and Spanish, with what follows them.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[\x20_-]?key|passwort|kennwort|mot\x20de\x20passe|contraseña|clave)"""
    r"""["']?\x20*(?:=>|->|:=|[:=])\x20*["']?([^\s"'<>,;]+)""", re.I | re.A,
)

#: A word is common if it makes up this share of all words, so there are at most a million.
COMMON_SHARE = 1e-6
#: log10 of the guesses from which a value counts as a secret.
HARD = 10.0
DATE = re.compile(r"(?=((?:19|20)[0-9]{2}(?:([-/.]?)[01]?[0-9]\2[0-3]?[0-9])?|[0-3]?[0-9]([-/.])[01]?[0-9]\3(?:19|20)?[0-9]{2}))")
DATE_COST = math.log10(120 * 366)
#: Letters that digits and signs stand for, and rows of keys with their neighbours.
PLAIN = str.maketrans("013457@$", "oieastas")
KEY_ROWS = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
KEYS = {key: (row, column) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}
LONGEST_REPEAT, LONGEST_WALK, LONGEST_WORD = 8, 40, 40

Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the patterns find, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


@cache
def sign_cost(sign: str) -> float:
    """log10 of the signs that a guesser tries in this one's place."""
    return 1.0 if sign.isdigit() else math.log10(26) if sign.isalpha() else math.log10(33)


def _step(a: str, b: str) -> tuple[int, int] | None:
    """From key to neighbouring key."""
    if a in KEYS and b in KEYS:
        step = KEYS[b][0] - KEYS[a][0], KEYS[b][1] - KEYS[a][1]
        return step if max(map(abs, step)) == 1 else None
    return None


class Words(dict):
    """log10 of the guesses that each common word takes."""

    @cached_property
    def longest(self) -> int:
        return max(map(len, self), default=0)


def guess_cost(value: str, words: Words) -> float:
    """log10 of the guesses that the cheapest split of ``value`` takes; the work grows with
    the value's length times that of the longest word."""
    low = value.lower()
    if len(low) != len(value):  # some letters get longer in lower case
        low = value
    plain = low.translate(PLAIN)
    dates: dict[int, list[int]] = {}
    for m in DATE.finditer(value):
        dates.setdefault(m.end(1), []).append(m.start())
    best, repeated = [0.0], [0] * (LONGEST_REPEAT + 1)
    for end in range(1, len(value) + 1):
        cost = best[end - 1] + sign_cost(value[end - 1])
        for start in range(max(0, end - words.longest), end - 1):
            for spelling, disguise in ((low, 0.0), (plain, 1.0)):
                word = words.get(spelling[start:end])
                if word is not None:
                    capitals = 0.0 if value[start:end] == low[start:end] else 0.5
                    cost = min(cost, best[start] + word + capitals + disguise)
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + DATE_COST)
        for period in range(1, LONGEST_REPEAT + 1):
            repeated[period] = repeated[period] + 1 if end > period and value[end - 1] == value[end - 1 - period] else 0
            times, part = divmod(repeated[period], period)
            if times and not part:
                start = end - repeated[period] - period
                cost = min(cost, best[start + period] + math.log10(times + 1))
        start, turns, last = end - 1, 0, None
        while start > max(0, end - LONGEST_WALK) and (step := _step(low[start - 1], low[start])):
            turns, last, start = turns + (step != last), step, start - 1
            if end - start >= 3:
                cost = min(cost, best[start] + math.log10(len(KEYS) * (end - start)) + turns * math.log10(8))
        best.append(cost)
    return best[-1]


def added_spans(text: str, base: list[Span], words: Words, hard: float = HARD) -> list[Span]:
    """Values in a credential's context that are hard to guess and lie in no base span.

    A value of letters alone is never added: it is more likely a rare word.
    """
    out = []
    for m in CONTEXT.finditer(text):
        value, start = m[1].rstrip(".:!?)"), m.start(1)
        free = all(start >= end or start + len(value) <= first for first, _, end in base)
        if free and value and not value.isalpha() and guess_cost(value, words) >= hard:
            out.append((m.start(), 0, start + len(value)))
    return out


def written(spans: list[Span]) -> str:
    """Spans as text."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def common_words(documents: DataFrame) -> Words:
    """The common words of all texts; one over a word's share is its number of guesses."""
    counts = term_counts(documents.select("text"), []).select("term", "occurrences").persist()
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    common = counts.where(F.col("occurrences") >= COMMON_SHARE * total).where((F.col("occurrences") > 1) & (F.length("term") <= LONGEST_WORD)).collect()
    counts.unpersist()
    return Words({r["term"]: math.log10(total / r["occurrences"]) for r in common})


def credentials_column(documents: DataFrame, text: Column | str = "text") -> Column:
    """A struct for each text: ``found``, the number of base spans by kind, and ``base`` and
    all ``spans`` as text. A null text has none."""
    words = documents.sparkSession.sparkContext.broadcast(common_words(documents))

    @F.pandas_udf("found array<long>, base string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts.fillna(""):
            base = base_spans(t)
            rows.append(([sum(s[1] == k for s in base) for k in range(len(KINDS))], written(base), written(base + added_spans(t, base, words.value))))
        return pd.DataFrame(rows, columns=["found", "base", "spans"], dtype=object)

    return find(text)


def find_credentials(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``credentials``, as described for `credentials_column`, of every row.

    Repeated rows are read one by one, other columns are ignored, and an empty table gives
    an empty result.
    """
    return documents.select("doc_id", credentials_column(documents).alias("credentials"))
