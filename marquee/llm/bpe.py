"""Byte-pair encoding as a finite-state machine over bytes.

A sequence of tokens is the encoding of its bytes exactly when every two neighbours in it are
compatible: encoding their joined bytes gives those two tokens back. So each byte prefix of a
word has one valid last token, the one token ending there that is compatible with the last
token of the prefix before it. ``PrefixMachine`` follows all open tokens at once and turns
that rule into a deterministic machine. Its states are made the first time a text needs them,
and its table is then run over many words in parallel with numpy.
"""

from __future__ import annotations

import base64
import json

import numpy as np

NEVER = 1 << 60


class Vocabulary:
    """Token bytes by id, and which pairs of tokens merge, at which rank, into which token."""

    def __init__(self, tokens: dict[int, bytes], merges: dict[tuple[int, int], tuple[int, int]] | None = None,
                 specials: dict[str, int] | None = None):
        self.tokens = tokens
        self.ids = {text: i for i, text in tokens.items()}
        self.specials = specials or {}
        self._merges = merges

    def merge(self, a: int, b: int) -> tuple[int, int] | None:
        """(rank, merged id) of two neighbouring tokens, or None if they never merge."""
        if self._merges is not None:
            return self._merges.get((a, b))
        merged = self.ids.get(self.tokens[a] + self.tokens[b])
        return None if merged is None else (merged, merged)

    def encode_word(self, word: bytes) -> list[int]:
        """The plain procedure: merge the lowest-ranked pair, leftmost first, until none is left."""
        return [node[0] for node in self.merge_tree(word)]

    def merge_tree(self, word: bytes) -> list[tuple]:
        """The merge procedure's result as nodes (token, rank at which it was made, left, right)."""
        parts = [(self.ids[word[i:i + 1]], -1, None, None) for i in range(len(word))]
        while len(parts) > 1:
            found = [(m[0], i, m[1]) for i in range(len(parts) - 1) if (m := self.merge(parts[i][0], parts[i + 1][0]))]
            if not found:
                break
            rank, i, merged = min(found)
            parts[i:i + 2] = [(merged, rank, parts[i], parts[i + 1])]
        return parts


def rank_file_vocabulary(content: bytes) -> Vocabulary:
    """Vocabulary of a rank file: lines of base64 token bytes and the token's rank, which is its id."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return Vocabulary({int(rank): base64.b64decode(token) for token, rank in pairs})


def tokenizer_json_vocabulary(content: bytes) -> Vocabulary:
    """Vocabulary of a byte-level BPE tokenizer file in JSON."""
    spec = json.loads(content)
    model = spec["model"]
    if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
    byte_of = {char: byte for byte, char in enumerate(printable_bytes())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {text: i for text, i in model["vocab"].items() if text not in special}
    tokens = {i: bytes(byte_of[c] for c in text) for text, i in vocab.items()}
    merges = {}
    for rank, pair in enumerate(model["merges"]):
        a, b = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
    return Vocabulary(tokens, merges, special)


def printable_bytes() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, all other bytes for the characters from U+0100 on."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in kept else next(others)) for b in range(256)]


class PrefixMachine:
    """Reads words byte by byte; its state after each prefix knows the prefix's last token and
    token count.

    A state is a set of open tokens: (position in the token trie, the token before it, tokens
    before it relative to the whole prefix). A transition leads to the next state and says how
    many tokens its byte adds, which is negative where the byte lets tokens merge. ``last`` holds
    each state's last token. Beyond ``max_states`` the table is emptied between texts and filled
    anew, which costs time but changes no result.
    """

    START = 0

    def __init__(self, vocab: Vocabulary, max_states: int = 400_000):
        self.vocab = vocab
        self.max_states = max_states
        size = max(vocab.tokens) + 1
        self.token_length = np.zeros(size, np.int32)
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        self.left: dict[int, list] = {}
        self.right: dict[int, list] = {}
        for token, text in vocab.tokens.items():
            self.token_length[token] = len(text)
            tree = vocab.merge_tree(text)
            if len(tree) != 1 or tree[0][0] != token:
                continue  # no text is ever encoded to this token
            self.left[token] = _edge(tree[0], 2)
            self.right[token] = _edge(tree[0], 3)
            node = 0
            for byte in text:
                node = self.children[node].setdefault(byte, len(self.children))
                if node == len(self.token_at):
                    self.children.append({})
                    self.token_at.append(-1)
            self.token_at[node] = token
        self._compatible: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((0, -1, 0),)
        self.states = [start]
        self.number = {start: 0}
        self.last = np.full(1024, -1, np.int32)
        self.transitions = 0
        self._keys = np.full(1 << 12, -1, np.int64)
        self._values = np.zeros(1 << 12, np.int64)

    def compatible(self, a: int, b: int) -> bool:
        """Whether token ``b`` can follow token ``a`` in an encoding.

        Replays both tokens' merges at their common border, in order of rank. The two are
        incompatible if the tokens that touch there would merge before either grows.
        """
        known = self._compatible.get((a, b))
        if known is not None:
            return known
        left, right, i, j = self.right[a], self.left[b], 0, 0
        while True:
            merge = self.vocab.merge(left[i][0], right[j][0])
            grows_left = left[i + 1][1] if i + 1 < len(left) else NEVER
            grows_right = right[j + 1][1] if j + 1 < len(right) else NEVER
            if merge and merge[0] < grows_left and merge[0] <= grows_right:
                answer = False
                break
            if grows_left == grows_right == NEVER:
                answer = True
                break
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1
        if len(self._compatible) > 2_000_000:
            self._compatible.clear()
        self._compatible[a, b] = answer
        return answer

    def _make(self, state: int, byte: int) -> int:
        """The transition of ``state`` on ``byte``: 256 * next state + 128 + tokens added."""
        still_open, last, count = [], -1, 0
        for node, before, tokens in self.states[state]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            token = self.token_at[child]
            if token >= 0 and last < 0 and (before < 0 or self.compatible(before, token)):
                last, count = token, tokens + 1
            if self.children[child]:
                still_open.append((child, before, tokens))
        key = tuple((node, before, tokens - count) for node, before, tokens in still_open) + ((0, last, 0),)
        number = self.number.get(key)
        if number is None:
            number = self.number[key] = len(self.states)
            self.states.append(key)
            if number == len(self.last):
                self.last = np.concatenate([self.last, np.full(number, -1, np.int32)])
            self.last[number] = last
        return number * 256 + 128 + count

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is in the hash table, or the free place where it would go."""
        mask = len(self._keys) - 1
        slots = (keys * 0x9E3779B1 >> 7) & mask
        held = self._keys[slots]
        wrong = np.flatnonzero((held != keys) & (held >= 0))
        while wrong.size:
            slots[wrong] = (slots[wrong] + 1) & mask
            held = self._keys[slots[wrong]]
            wrong = wrong[(held != keys[wrong]) & (held >= 0)]
        return slots

    def _store(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.transitions += len(keys)
        if 3 * self.transitions > len(self._keys):
            held = self._keys >= 0
            keys, values = np.append(keys, self._keys[held]), np.append(values, self._values[held])
            size = 1 << int(8 * self.transitions).bit_length()
            self._keys, self._values = np.full(size, -1, np.int64), np.zeros(size, np.int64)
        while keys.size:
            slots = self._slots(keys)
            _, first = np.unique(slots, return_index=True)  # two new keys may want one place
            self._keys[slots[first]], self._values[slots[first]] = keys[first], values[first]
            keys, values = np.delete(keys, first), np.delete(values, first)

    def step(self, states: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one more byte each, and how many tokens each byte adds."""
        keys = states * 256 + byte
        slots = self._slots(keys)
        new = self._keys[slots] != keys
        if new.any():
            made = np.unique(keys[new])
            self._store(made, np.array([self._make(key >> 8, key & 255) for key in made.tolist()]))
            slots = self._slots(keys)
        values = self._values[slots]
        return values >> 8, (values & 255) - 128

    def run(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
            last: np.ndarray | None = None) -> np.ndarray:
        """Token counts of many words at once, each a slice of the bytes in ``data``.

        With ``last``, also writes there the last token of every prefix, at its last byte.
        """
        order = np.argsort(-lengths, kind="stable")
        at, longest_first = starts[order], -lengths[order]
        states, counts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for i in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(longest_first, -i))  # the words longer than i bytes
            byte_at = at[:n] + i
            states[:n], added = self.step(states[:n], data[byte_at])
            counts[:n] += added
            if last is not None:
                last[byte_at] = self.last[states[:n]]
        out = np.empty_like(counts)
        out[order] = counts
        return out

    def trim(self) -> None:
        """Between texts: start the table anew if it has outgrown its limit."""
        if len(self.states) > self.max_states:
            self._reset()


def _edge(node: tuple, side: int) -> list[tuple[int, int]]:
    """(token, rank) from the outermost byte up to the whole token, on its left (2) or right (3)."""
    found = []
    while node is not None:
        found.append(node[:2])
        node = node[side]
    return found[::-1]
