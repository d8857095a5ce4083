"""Split text into the pieces of a byte-level BPE without running a regex.

The pieces are the successive matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every code point is mapped to a small class. What the pattern looks ahead for (the
character after a space, the letters after an apostrophe) is folded into the class
with shifted arrays, so that one left-to-right automaton with eight states decides
where pieces start. An automaton step is a function from state to state and such
functions compose associatively; the closure of the class functions is small enough
for a composition table, and a blocked prefix scan over that table gives the state
at every character with a handful of array operations.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

LETTER, NUMBER, OTHER, JOINING_SPACE, SPACE_RUN, LONE_SPACE, SHORT_SUFFIX, LONG_SUFFIX, TEXT_END = range(9)
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_SPACES, ONE_LEFT, TWO_LEFT = range(8)

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Stands between texts; no character has this code.
END_CODE = 0x110000


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether the character starts a piece."""
    if kind == TEXT_END:
        return FRESH, True
    if state in (ONE_LEFT, TWO_LEFT):  # only letters come here
        if kind == LETTER:
            return (FRESH if state == ONE_LEFT else ONE_LEFT), False
        state = FRESH
    if kind in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_LEFT if kind == SHORT_SUFFIX else TWO_LEFT), True
    if kind == JOINING_SPACE:
        return AFTER_SPACE, True
    if kind == LONE_SPACE:
        return FRESH, True
    if kind == SPACE_RUN:
        return IN_SPACES, state != IN_SPACES
    own = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}[kind]
    return own, state not in (own, AFTER_SPACE)


@functools.cache
def _automaton() -> tuple[bytes, bytes, bytes]:
    """Tables over pairs of small numbers, sixteen times the first plus the second:
    the composition of two transition functions (the first nine are the classes'
    own), a function's value for a state, and whether a class starts a piece in a state."""
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in range(9)]
    number = {f: functions.index(f) for f in functions}
    for f in functions:
        for g in functions[:9]:
            if (h := tuple(g[x] for x in f)) not in number:
                number[h] = len(functions)
                functions.append(h)

    def table(of, rows: int, columns: int) -> bytes:
        return bytes(of(i, j) if i < rows and j < columns else 0 for i in range(16) for j in range(16))

    n = len(functions)
    return (
        table(lambda i, j: number[tuple(functions[j][x] for x in functions[i])], n, n),
        table(lambda i, s: functions[i][s], n, 8),
        table(lambda s, k: _step(s, k)[1], 8, 9),
    )


def _look_up(table: bytes, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = (first << 4) | second
    return np.frombuffer(pairs.tobytes().translate(table), np.uint8).reshape(pairs.shape)


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point, before looking ahead."""
    category = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(END_CODE)), np.uint8, END_CODE)
    table = np.append(table, np.uint8(TEXT_END))
    table[WHITE_SPACE] = SPACE_RUN
    return table


def _states_after(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """The automaton's state after each of ``functions``, applied in turn to FRESH.

    Rows of ``width`` functions are composed side by side, column after column; the
    rows' totals are then scanned in the same way to get the state each row enters with.
    """
    then, value, _ = _automaton()
    rows = -(-len(functions) // width)
    grid = np.full(rows * width, TEXT_END, np.uint8)
    grid[: len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for i in range(1, width):
        grid[i] = _look_up(then, grid[i - 1], grid[i])
    entry = np.full(rows, FRESH, np.uint8)
    if rows > 1:
        entry[1:] = _states_after(grid[-1], width)[:-1]
    return _look_up(value, grid, entry[None, :]).T.reshape(-1)[: len(functions)]


def piece_starts(texts: list[str]) -> list[np.ndarray]:
    """For each text, the code-point positions where its pieces start, and its length."""
    end = END_CODE.to_bytes(4, "little")
    codes = np.frombuffer(end.join([*(t.encode("utf-32-le", "surrogatepass") for t in texts), b""]), np.uint32)
    kinds = _classes()[codes]
    space = kinds == SPACE_RUN
    last = np.flatnonzero(space[:-1] & ~space[1:] & (kinds[1:] != TEXT_END))
    kinds[last] = np.where(codes[last] == 0x20, JOINING_SPACE, LONE_SPACE)
    quotes = np.flatnonzero(codes == ord("'"))
    if len(quotes):
        padded = np.append(codes, [END_CODE, END_CODE]).astype(np.int64)
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256)
        kinds[quotes[short]] = SHORT_SUFFIX
        kinds[quotes[long]] = LONG_SUFFIX
    before = np.append(np.uint8(FRESH), _states_after(kinds)[:-1])
    starts = np.flatnonzero(_look_up(_automaton()[2], before, kinds))
    ends = np.flatnonzero(codes == END_CODE)
    cuts = np.searchsorted(starts, ends)
    out, first, low = [], 0, 0
    for high, stop in zip(cuts.tolist(), ends.tolist()):
        out.append(starts[low : high + 1] - first)
        first, low = stop + 1, high + 1
    return out
