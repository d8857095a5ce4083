"""Sets of word shingles as sorted arrays of 64-bit codes, computed for many texts at once.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A
text with fewer words than a shingle has its whole word sequence as its one shingle; a
text without words has none. Codes stand for shingles: two different ones among a
billion share a code with a chance of about one in forty.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

CHARS_AT_ONCE = 1_000_000
BASE = 0x9E3779B97F4A7C15
SPACES = bytes(chr(i) in " \t\n\v\f\r" for i in range(256))


@functools.cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    powers = [np.full(1 << bits, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return powers[0], powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def codes_and_starts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the words in ``data`` and where they start."""
    space = np.frombuffer(b"\1" + data.translate(SPACES) + b"\1", np.uint8)
    edge = np.flatnonzero(space[1:] != space[:-1])
    start, end = edge[::2], edge[1::2]
    up, down = _powers(max(10, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start]), start


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """The sorted, distinct shingle codes of each text."""
    out, some, size = [], [], 0
    for i, text in enumerate(texts, 1):
        some.append(text.encode("utf-8", "surrogatepass").lower())
        size += len(some[-1])
        if size >= CHARS_AT_ONCE or i == len(texts):
            codes, start = codes_and_starts(b" ".join(some))
            first = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in some)])).tolist()
            parts = np.zeros(max(0, len(codes) - width + 1), np.uint64)
            for k in range(width):
                parts += codes[k : k + len(parts)] * np.uint64(2 * k + 3)
            parts = mixed(parts)
            for low, high in zip(first, first[1:]):
                if high - low >= width:
                    out.append(np.unique(parts[low : high - width + 1]))
                else:
                    whole = sum(int(c) * (2 * k + 3) for k, c in enumerate(codes[low:high])) + high - low
                    out.append(mixed(np.array([whole % (1 << 64)][: high - low], np.uint64)))
            some, size = [], 0
    return out


def word_codes(texts: list[str | None]) -> list[np.ndarray]:
    """The codes of each text's words, in order."""
    out = []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        out.append(codes_and_starts(data)[0] if data else np.zeros(0, np.uint64))
    return out


def token_codes(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes of all texts' words in order, with a 0 at each text's end, and the
    number of codes of each text; some texts at a time."""
    some, size = [], 0
    for i, text in enumerate(texts, 1):
        some.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(some[-1])
        if size >= CHARS_AT_ONCE or i == len(texts):
            codes, start = codes_and_starts(b" ".join(some))
            first = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in some)]))
            yield np.insert(codes, first[1:], 0), np.diff(first) + 1
            some, size = [], 0
