"""Finds passages of benchmark items in documents with a generalised suffix automaton.

The automaton holds every run of words that occurs in any item. A document's words are streamed
through it once; after each word it knows the longest run ending there that some item contains.
Where that run reaches the window length (or a whole shorter item), the document's words are hit.
Documents that consist of items to a good part can be dropped, or only the hit passages cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import durable
from marquee.sources.tables import read_table

WINDOW = 13
LONGEST_LEFT = 25  # words of an item that may stay in an otherwise clean document
MAX_BLOCK_BYTES = 2_000_000  # of item texts in one automaton
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return WORD.findall(text.encode().lower())


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items in which each window occurs."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: dict[int, set[str]] = {}  # state -> items that have its window
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.whole: dict[int, list[tuple[int, str]]] = {}  # state -> items shorter than a window
        for name, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    while self.length[self.link[state]] >= window:
                        state = self.link[state]
                    self.items.setdefault(state, set()).add(name)
            if len(words) < window:
                self.whole.setdefault(state, []).append((len(words), name))
        self.nearest_whole = self._nearest_whole()

    def _extend(self, last: int, word: bytes) -> int:
        """Add ``word`` after the sequence that ends in state ``last``; returns the new end."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            follower = self.next[at][word]
            exact = self.length[follower] == self.length[at] + 1
            self.link[new] = follower if exact else self._split(at, word, follower)
        return new

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, state: int) -> int:
        """Give the shorter runs of ``state``, up to one word more than ``at`` has, a state of their own."""
        shorter = self._state(self.length[at] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = shorter
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def _nearest_whole(self) -> list[int]:
        """For each state, itself or its nearest suffix at which a short item ends, or -1."""
        nearest = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            nearest[state] = state if state in self.whole else nearest[self.link[state]] if state else -1
        return nearest

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words (start, end), and the items whose windows occur in ``words``."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = matched = 0
        following, link, length, window = self.next, self.link, self.length, self.window
        for i, word in enumerate(words):
            after = following[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = following[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            reach = 0
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                matched = min(matched, length[state])
                found |= self.items[state]
                reach = window
            short = self.nearest_whole[state]
            while short >= 0:
                for n, name in self.whole[short]:
                    if n <= matched:
                        found.add(name)
                        reach = max(reach, n)
                short = self.nearest_whole[link[short]] if short else -1
            if reach:
                start = i + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, found


def item_blocks(items: DataFrame, max_bytes: int = MAX_BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """The items (item_id, text) in blocks of about ``max_bytes``, one at a time.

    The blocks are fixed by a hash of the item's id, so the driver holds one block, whatever the
    size of the table.
    """
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // max_bytes)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).select(
            F.col("item_id").cast("string"), F.coalesce("text", F.lit("")))
        yield [tuple(row) for row in rows.collect()]


def scanner(shared: Broadcast):
    """A function of a text column that returns its words, hit spans and matched items."""

    @F.arrow_udf("n_words long, spans array<struct<start: long, end: long>>, items array<string>")
    def scan(texts: pa.Array) -> pa.Array:
        n_words, spans, items = [], [], []
        for text in texts:
            words = words_of(text.as_py())
            hits, found = shared.value.scan(words)
            n_words.append(len(words))
            spans.append([{"start": a, "end": b} for a, b in hits])
            items.append(sorted(found))
        return pa.StructArray.from_arrays([
            pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
            pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"])

    return scan


def scan_texts(docs: DataFrame, items: DataFrame, into: str) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, spans and items of each text.

    Items that need several automata are scanned block by block. Each block's matches are written
    before the next automaton is built, so the driver and the workers hold one at a time.
    """
    text = F.coalesce("text", F.lit(""))
    share = lambda block: docs.sparkSession.sparkContext.broadcast(
        ItemAutomaton((name, words_of(item)) for name, item in block))
    blocks = item_blocks(items)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return docs.withColumn(into, scanner(share(first))(text))

    row = f"{into}_row"
    docs = durable(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    parts = []
    for block in chain([first, second], blocks):
        automaton = share(block)
        scanned = docs.select(row, scanner(automaton)(text).alias(into)).select(row, f"{into}.*")
        parts.append(durable(scanned.where(F.size("items") > 0) if parts else scanned, "matches"))
        automaton.destroy()
    merged = reduce(DataFrame.union, parts).groupBy(row).agg(F.struct(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).alias(into))
    return docs.join(merged, row).drop(row)


def find_contamination(docs: DataFrame, items: DataFrame, into: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, items and spans of each text.

    A word is hit if any window of an item covers it. ``spans`` are runs of hit words (start, end)
    by their start; they may overlap. Null texts and items have no words.
    """
    found = F.col(into)
    covered = F.aggregate(
        found["spans"], F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("until")),
        lambda sums, span: F.struct(
            (sums["hit"] + F.greatest(span["end"] - F.greatest(span["start"], sums["until"]), F.lit(0))).alias("hit"),
            F.greatest(sums["until"], span["end"]).alias("until")), lambda sums: sums["hit"])
    return scan_texts(docs, items, into).withColumn(into, F.struct(
        found["n_words"].alias("n_words"), covered.alias("n_hit"), F.array_sort(found["items"]).alias("items"),
        found["spans"].alias("spans")))


def is_contaminated(found: Column) -> Column:
    """Whether at least a twentieth of a document's words are hit."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def drop_contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; columns stay as they are."""
    into = "contamination_of_" + "_".join(docs.columns)  # no column of docs has this name
    return find_contamination(docs, items, into).where(~is_contaminated(F.col(into))).drop(into)


def without_spans(text: str, spans: Iterable[tuple[int, int]], longest: int) -> str:
    """``text`` without its runs of more than ``longest`` hit words.

    Spans (start, end) count words and come in order of their start; those that overlap or touch
    form one run. What stands between two words of a run goes too.
    """
    runs: list[list[int]] = []
    for start, end in spans:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    data = text.encode()
    places = [word.span() for word in WORD.finditer(data.lower())]
    kept, at = [], 0
    for start, end in runs:
        if end - start > longest:
            kept.append(data[at:places[start][0]])
            at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def cut_contaminated_passages(docs: DataFrame, items: DataFrame, longest: int = LONGEST_LEFT) -> DataFrame:
    """``docs`` whose texts have lost their passages from items; rows and other columns stay.

    A run of more than ``longest`` hit words always goes. Where a document counts as contaminated,
    all its runs of hit words go, however short. Null texts stay null.
    """
    into = "contamination_of_" + "_".join(docs.columns)  # no column of docs has this name
    found = F.col(into)

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array, limits: pa.Array) -> pa.Array:
        rows = zip(texts, spans, limits.to_pylist())
        return pa.array([without_spans(text.as_py(), [(s["start"], s["end"]) for s in runs.as_py()], limit) if len(runs) else text.as_py()
                         for text, runs, limit in rows], pa.string())

    limit = F.when(is_contaminated(found), 0).otherwise(longest)
    return find_contamination(docs, items, into).withColumn("text", cut("text", found["spans"], limit)).drop(into)


def rate_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which.

    Repeated rows are rated each; an empty table gives no rows, and without items nothing is hit.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return find_contamination(documents, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"), F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"))
