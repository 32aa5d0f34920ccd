"""Removes byte strings of a given length that repeat anywhere in a corpus.

A window is ``WINDOW`` consecutive bytes. Every window is filed under the smallest hash of the
64-byte strings inside it. Neighbouring windows mostly share that hash, so a text falls into runs
of a few hundred windows, and equal windows always lie in runs with the same key. Runs with equal
bytes are merged. Different runs of one key are compared by a suffix array of their bytes: each
suffix's longest match with an earlier one (the longest previous factor) follows from the previous
and next smaller positions in suffix order. Only suffixes' first ``WINDOW`` bytes count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.filters import keep_possible
from marquee.session import durable
from marquee.sources.tables import read_table

WINDOW = 400
GRAM = 64
TILE = 600  # runs that one task compares with each other
MAX_RUN = 8192  # bytes; periodic text has longer runs, which are cut
SEGMENT = 1 << 20  # bytes of a text that are hashed at once
COMPARED_BYTES = 1 << 20  # of runs whose suffixes are sorted together, unless one tile has more
MULTIPLIER = 0x9E3779B97F4A7C15
RUNS = "doc_id long, text_key long, key long, digest binary, at long, length long, loops boolean"
SPANS = "array<struct<start: long, end: long>>"


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all ``size``-byte strings in ``data``; equal strings have equal hashes."""
    n = len(data)
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    powers, inverses = np.full(n + 1, MULTIPLIER, np.uint64), np.full(n + 1, inverse, np.uint64)
    powers[0] = inverses[0] = 1
    powers, inverses = np.cumprod(powers, dtype=np.uint64), np.cumprod(inverses, dtype=np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=sums[1:], dtype=np.uint64)
    hashes = (sums[size:] - sums[:n + 1 - size]) * inverses[:n + 1 - size]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach, found = 1, values
    while 2 * reach <= width:
        found = np.minimum(found[:-reach], found[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(found[:len(found) - rest], found[rest:]) if rest else found


def runs_of(text: bytes) -> Iterator[tuple[int, bytes, int, int, bool]]:
    """(key, digest, start, length, loops) of each run; ``loops`` if it may repeat within itself."""
    for first in range(0, len(text) - WINDOW + 1, SEGMENT):
        segment = text[first:first + SEGMENT + WINDOW - 1]
        grams = rolling_hashes(np.frombuffer(segment, np.uint8), GRAM)
        keys = sliding_minimum(grams, WINDOW - GRAM + 1)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *changes.tolist()], [*changes.tolist(), len(keys)]):
            key = keys[start]
            for at in range(start, end, MAX_RUN - WINDOW + 1):
                until = min(end - 1 + WINDOW, at + MAX_RUN)
                loops = np.count_nonzero(grams[at:until - GRAM + 1] == key) > 1
                yield int(key.view(np.int64)), xxhash.xxh3_128_digest(segment[at:until]), first + at, until - at, loops


def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    for batch in batches:
        rows = [(doc_id, text_key, *run) for doc_id, text_key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key")), batch["text"])
                for run in runs_of(text.as_py().encode())]
        columns = zip(*rows) if rows else [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["doc_id", "text_key", "key", "digest", "at", "length", "loops"])


def shared_with_smaller(positions: np.ndarray, common: np.ndarray) -> np.ndarray:
    """What each suffix shares with the nearest smaller position before it in suffix order.

    Every suffix points to the one before it and follows the others' pointers past larger positions,
    all at once, so the distance covered doubles from step to step.
    """
    before, shared = np.arange(len(positions)) - 1, common.copy()
    left = np.flatnonzero((before >= 0) & (positions[before] > positions))
    while left.size:
        via = before[left]
        shared[left] = np.minimum(shared[left], shared[via])
        before[left] = before[via]
        left = left[(before[left] >= 0) & (positions[before[left]] > positions[left])]
    return np.where(before >= 0, shared, 0)


def previous_factors(order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The longest previous factor of each suffix: its longest match with an earlier position.

    ``order`` lists suffixes by their text, numbered by position, and ``common[i]`` is the length
    that suffixes i - 1 and i of that order share. The best earlier match of a suffix is the
    nearest smaller position before or after it in that order.
    """
    order, common = np.asarray(order), np.asarray(common)
    before = shared_with_smaller(order, common)
    after = shared_with_smaller(order[::-1], np.append(0, common[:0:-1]))[::-1]
    longest = np.empty_like(common)
    longest[order] = np.maximum(before, after)
    return longest


def suffix_order(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, common) of the suffixes at ``starts``, as far as their first ``WINDOW`` bytes tell.

    Suffixes are ranked by 8 bytes, then by 16 and so on: two ranks side by side rank twice the length.
    What neighbours share is measured with the same ranks, in steps of 8 bytes.
    """
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    _, ranks = np.unique(np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64), return_inverse=True)
    levels, length = [(8, ranks.astype(np.int32))], 8
    while length < WINDOW:
        step = min(length, WINDOW - length)
        ranks = levels[-1][1]
        following = np.append(ranks[step:], np.zeros(step, np.int32))
        _, ranks = np.unique(ranks.astype(np.int64) << 32 | following, return_inverse=True)
        length += step
        levels.append((length, ranks.astype(np.int32)))
    order = np.argsort(levels[-1][1][starts], kind="stable")
    a, b = starts[order[:-1]], starts[order[1:]]
    common = np.where(levels[-1][1][a] == levels[-1][1][b], WINDOW, 0)
    left = np.flatnonzero(common == 0)
    a, b, shared = a[left], b[left], np.zeros(len(left), np.int64)
    for size, ranks in levels[-2::-1]:
        same = ranks[np.minimum(a + shared, len(data) - 1)] == ranks[np.minimum(b + shared, len(data) - 1)]
        shared[same] += size
    common[left] = np.minimum(shared, WINDOW - 1)
    return order, np.append(0, common)


def repeated_windows(runs: list[bytes], keep_first: bool) -> list[list[tuple[int, int]]]:
    """For each run, the merged spans of its windows that occur in an earlier place, or in any
    other place if ``keep_first`` is false. Runs are given in the order of their places."""
    lengths = np.array([len(run) for run in runs])
    ends = np.cumsum(lengths)
    first = np.repeat(ends - lengths, lengths - WINDOW + 1)
    owner = np.repeat(np.arange(len(runs)), lengths - WINDOW + 1)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(lengths - WINDOW + 1) - (lengths - WINDOW + 1), lengths - WINDOW + 1)
    order, common = suffix_order(np.frombuffer(b"".join(runs), np.uint8), first + offset)
    longest = previous_factors(order, common)
    if not keep_first:  # matches with later positions are those with earlier ones, counted from the end
        longest = np.maximum(longest, previous_factors(len(order) - 1 - order, common)[::-1])
    found = np.flatnonzero(longest >= WINDOW)
    spans: list[list[tuple[int, int]]] = [[] for _ in runs]
    if found.size:
        new = np.append(True, (np.diff(offset[found]) > WINDOW) | (np.diff(owner[found]) > 0))
        firsts, lasts = found[new], found[np.append(np.flatnonzero(new)[1:] - 1, len(found) - 1)]
        for run, start, end in zip(owner[firsts].tolist(), offset[firsts].tolist(), offset[lasts].tolist()):
            spans[run].append((start, end + WINDOW))
    return spans


def compare_runs(runs: DataFrame, docs: DataFrame, keep_first: bool) -> DataFrame:
    """(key, digest, spans) of different runs that share a key with another one.

    A key with more than ``TILE`` different runs is dealt into parts, and every two parts meet in
    one tile, so a task holds a bounded number of runs however common a passage is.
    """
    parts = runs.groupBy("key").agg(F.count("*").alias("n"), F.max("loops").alias("loops")) \
                .where("n > 1 or loops").select("key", F.ceil(F.col("n") / (TILE // 2)).cast("int").alias("parts"))
    chosen = runs.join(parts, "key")
    wanted = chosen.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("key", "digest", "at", "length", "parts")).alias("runs"))

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([[text[r["at"]:r["at"] + r["length"]] for r in found]
                         for text, found in zip((t.as_py().encode() for t in texts), lists.to_pylist())], pa.list_(pa.binary()))

    texts = (keep_possible(docs, wanted, "text_key").join(wanted, ["doc_id", "text_key"])
                 .select("doc_id", "text_key", "runs", cut("text", "runs").alias("bytes"))
                 .select("doc_id", "text_key", F.explode(F.arrays_zip("runs", "bytes")).alias("r"))
                 .select("doc_id", "text_key", "r.runs.*", "r.bytes"))
    part = F.when(F.col("parts") <= 2, 0).otherwise(F.pmod(F.xxhash64("digest"), F.col("parts"))).cast("int")
    others = F.when(F.col("parts") <= 2, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = (texts.withColumn("part", part).withColumn("other", F.explode(others))
                  .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_tiles(batches):
            rows.sort(key=lambda row: row[3:6])  # by document and position
            spans = repeated_windows([row[7] for row in rows], keep_first)
            found = [(row[0], row[6], [{"start": a, "end": b} for a, b in s]) for row, s in zip(rows, spans) if s]
            keys, digests, lists = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(lists, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))], ["key", "digest", "spans"])

    tile = ["key", "low", "high"]
    return (tiles.select(*tile, "doc_id", "text_key", "at", "digest", "bytes").repartition(*tile).sortWithinPartitions(*tile)
                 .mapInArrow(compare, f"key long, digest binary, spans {SPANS}"))


def whole_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows sorted by their first three columns (key, low, high), regrouped into lists of whole tiles.

    Windows of different keys never match, so tiles of different keys are compared together until
    their last column, the bytes, adds up to ``COMPARED_BYTES``. Tiles of one key share runs, which
    would match themselves, so each of them comes in a list of its own.
    """
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and row[:3] != held[-1][:3] and (size >= COMPARED_BYTES or row[0] == held[-1][0]):
                yield held
                held, size = [], 0
            held.append(row)
            size += len(row[-1])
    if held:
        yield held


def with_text_key(docs: DataFrame) -> DataFrame:
    """(doc_id, text, text_key) of ``docs``; the key tells rows with one doc_id and different texts apart."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def repeated_spans(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """(doc_id, text_key, spans) of the repeated byte ranges in ``docs`` (doc_id, text); they may overlap.

    With ``keep_first`` the first occurrence, by document id and position, is no repeat.
    """
    docs = with_text_key(docs.where("doc_id is not null and text is not null"))
    runs = durable(docs.mapInArrow(find_runs, RUNS), "runs")
    place = F.struct("doc_id", "text_key", "at", "length", "loops")
    different = durable(runs.groupBy("key", "digest").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                            .select("key", "digest", "n", "first.*"), "different-runs")
    compared = durable(compare_runs(different, docs, keep_first), "run-spans")
    partly = compared.groupBy("key", "digest").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    copied = different.where("n > 1").select("key", "digest", F.struct("doc_id", "text_key", "at").alias("first"))
    marked = copied.join(partly, ["key", "digest"], "full")
    is_copy = F.col("first").isNotNull()
    if keep_first:
        is_copy = is_copy & (F.struct("doc_id", "text_key", "at") != F.col("first"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("length").alias("end")))
    spans = F.transform(F.when(is_copy, whole).otherwise(F.col("spans")), lambda s: F.struct(
        (s["start"] + F.col("at")).alias("start"), (s["end"] + F.col("at")).alias("end")))
    return runs.join(marked, ["key", "digest"]).select("doc_id", "text_key", spans.alias("spans")).where("spans is not null") \
               .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def cut_spans(text: Column, spans: Column) -> Column:
    """(kept, n_spans): the UTF-8 bytes of ``text`` outside ``spans``, and the merged spans' number."""

    @F.arrow_udf("kept binary, n_spans long")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, found in zip(texts, lists):
            data, parts, until, n = (text.as_py() or "").encode(), [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in found.as_py() or []):
                if start > until or not n:
                    parts.append(data[until:start])
                    n += 1
                until = max(until, end)
            kept.append(b"".join(parts) + data[until:])
            counts.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64())], ["kept", "n_spans"])

    return cut(text, spans)


def remove_repeats(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """(doc_id, text, kept, n_spans): what is left of each text's bytes without repeated ones.

    Cuts may fall inside a character, so ``kept`` is binary. A null text has no bytes. Rows without
    a doc_id are left whole. Rows with equal doc_ids and texts repeat each other, but ``keep_first``
    treats them as one.
    """
    joined = with_text_key(docs).join(repeated_spans(docs, keep_first), ["doc_id", "text_key"], "left")
    return joined.withColumn("cut", cut_spans(F.col("text"), F.col("spans"))).select("doc_id", "text", "cut.*")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that also start anywhere else in the corpus."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"), keep_first=False)
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cleaned.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                          "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
