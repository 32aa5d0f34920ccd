"""Cuts texts into the words that byte-level BPE encodes one by one.

The cuts follow the published pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

as a deterministic machine of eight states. Each character becomes a symbol that already knows
what follows it, so the machine decides at once whether a word starts there. Texts are cut into
chunks. Every chunk is reduced to a map from entry state to exit state, a parallel prefix scan
composes the maps into each chunk's true entry state, and all chunks then run side by side.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

LETTER, NUMBER, OTHER, SHORT, LONG, SPACE_INSIDE, SPACE_LAST, WHITE_INSIDE, WHITE_LAST, BREAK = range(10)
FRESH, LETTERS, NUMBERS, OTHERS, WHITE, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8
STARTS = 8  # added to a next state where a new word starts

CHUNK = 512


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For each code point: LETTER, NUMBER, WHITE_INSIDE (any white space) or OTHER."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE_INSIDE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            for char in run[0]:
                kinds[ord(char)] = kind
    return kinds


@lru_cache(maxsize=1)
def transitions() -> np.ndarray:
    """[symbol, state] -> next state, plus STARTS where the symbol's character starts a word."""
    after_start = {
        LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: ONE_LEFT, LONG: TWO_LEFT,
        SPACE_INSIDE: WHITE, WHITE_INSIDE: WHITE, SPACE_LAST: AFTER_SPACE, WHITE_LAST: FRESH, BREAK: FRESH,
    }
    table = np.array([[after_start[symbol] + STARTS] * STATES for symbol in range(10)], np.uint8)
    joins = {  # where the character continues the word instead
        LETTERS: {LETTER: LETTERS},
        NUMBERS: {NUMBER: NUMBERS},
        OTHERS: {OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS},
        WHITE: {SPACE_INSIDE: WHITE, WHITE_INSIDE: WHITE},
        AFTER_SPACE: {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS},
        ONE_LEFT: {LETTER: FRESH},
        TWO_LEFT: {LETTER: ONE_LEFT},
    }
    for state, next_states in joins.items():
        for symbol, next_state in next_states.items():
            table[symbol, state] = next_state
    return table


def symbols(chars: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """The machine's input for code points ``chars``; ``breaks`` are positions between texts."""
    found = character_kinds()[chars]
    found[breaks] = BREAK
    white = found == WHITE_INSIDE
    last_white = np.flatnonzero(white[:-1] & ~white[1:] & (found[1:] != BREAK))
    found[white & (chars == ord(" "))] = SPACE_INSIDE
    found[last_white] += 1  # SPACE_INSIDE to SPACE_LAST, WHITE_INSIDE to WHITE_LAST
    marks = np.flatnonzero((chars == ord("'")) & (found == OTHER))
    padded = np.concatenate([chars, np.zeros(2, chars.dtype)])
    one, two = padded[marks + 1], padded[marks + 2]
    found[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    found[marks[pairs[0] | pairs[1] | pairs[2]]] = LONG
    return found


def word_starts(chars: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Positions at which words start. Each break counts as a word of its own."""
    table = transitions()
    found = symbols(chars, breaks)
    n_chunks = -(-len(found) // CHUNK)
    padded = np.full(n_chunks * CHUNK, BREAK, np.uint8)
    padded[: len(found)] = found
    columns = np.ascontiguousarray(padded.reshape(n_chunks, CHUNK).T)
    flat = table.reshape(-1)
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (n_chunks, 1))  # [chunk, entry state] -> exit state
    for column in columns:
        maps = flat[(column * np.uint8(STATES))[:, None] + maps] & np.uint8(7)
    states = np.zeros(n_chunks, np.uint8)
    states[1:] = compose(maps)[:-1, FRESH]
    starts = np.empty((CHUNK, n_chunks), bool)
    for i, column in enumerate(columns):
        after = flat[column * np.uint8(STATES) + states]
        starts[i] = after >= STARTS
        states = after & np.uint8(7)
    return np.flatnonzero(starts.T.reshape(-1)[: len(found)])


def compose(maps: np.ndarray) -> np.ndarray:
    """Inclusive prefix scan: row i of the result applies the maps of rows 0 to i in turn."""
    maps, reach = maps.copy(), 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    return maps


class Words:
    """The words of several texts as slices of one byte array.

    ``data`` holds the texts' UTF-8 bytes, with one byte between texts. ``starts`` and
    ``lengths`` place each word in it, and ``owner`` is the index of the word's text.
    """

    def __init__(self, texts: list[str]):
        joined = "\n".join(texts)
        self.data = np.frombuffer(joined.encode(), np.uint8)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        breaks = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)[:-1] - 1
        at = word_starts(chars, breaks) if len(chars) else np.zeros(0, np.int64)
        first_bytes = np.flatnonzero((self.data & 0xC0) != 0x80)
        ends = np.append(first_bytes[at[1:]], len(self.data)) if len(at) else at
        owner = np.searchsorted(breaks, at, side="left")
        real = np.ones(len(at), bool)
        real[np.searchsorted(at, breaks)] = False
        self.starts = first_bytes[at][real]
        self.lengths = ends[real] - self.starts
        self.owner = owner[real]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """(words, inverse): positions of words that cover all texts, and for each word which of
        them equals it. Words of up to seven bytes occur once; longer ones are not compared."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        short = np.flatnonzero(self.lengths < 8)
        bits = self.lengths[short].astype(np.uint64) << np.uint64(3)
        keys = eight_bytes[self.starts[short]] & ((np.uint64(1) << bits) - np.uint64(1)) | bits << np.uint64(53)
        _, first, same = np.unique(keys, return_index=True, return_inverse=True)
        long = np.flatnonzero(self.lengths >= 8)
        inverse = np.empty(len(self.starts), np.int64)
        inverse[short], inverse[long] = same, len(first) + np.arange(len(long))
        return np.concatenate([short[first], long]), inverse


def in_groups(texts: list[str], max_chars: int = 1_000_000):
    """Yield (index of the first text, texts) in groups of about ``max_chars``; longer texts go alone."""
    first, chars = 0, 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > max_chars:
            yield first, texts[first:i]
            first, chars = i, 0
        chars += len(text)
    if first < len(texts):
        yield first, texts[first:]
