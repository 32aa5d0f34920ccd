"""Near-duplicate documents by MinHash, banding and connected components.

A document's set holds its runs of five words. Texts with equal sets are merged first. For the
rest, 256 universal hash functions give the set's minima, and sets that agree in all eight minima
of any of 32 bands become candidates. Bands only gather them into neighbourhoods: within one, sets
are compared in full, each only until its link to a group is known. So a family of thousands of
near copies never turns into millions of pairs, and no pair that shares a band is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.filters import keep_possible
from marquee.session import durable
from marquee.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 32, 8
MIN_PERCENT = 80  # in common; pairs with exactly this share a band in 99.7 % of cases
GROUP_PERCENT = 85  # for the groups that are reported
TILE = 2000  # sets that one task compares with each other
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingles(text: str, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, with A-Z in lower case.

    A shorter text is one run; a text without words has none.
    """
    words = WORD.findall(text.encode().lower())
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    combined = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):  # mixed after each word, so that the order of words counts
        combined = (combined ^ hashes[i:i + len(combined)]) * np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(29)
    return np.unique(combined)


def band_keys(found: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One key for each band: a hash of its eight minima under h(x) = high bits of a * x + b."""
    minima = np.full(len(a), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 256):
        block = found[at:at + 256, None] * a + b
        np.minimum(minima, block.min(axis=0), out=minima)
    keys = np.zeros(BANDS, np.uint64)
    for row in (minima >> np.uint64(16)).reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def hash_functions(n: int = BANDS * ROWS, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    return random.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1), random.integers(0, 1 << 63, n, np.uint64)


def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, n_shingles, set_key): a 128-bit key of the whole set, and its bands."""
    a, b = hash_functions()
    for batch in batches:
        sizes, keys, bands = [], [], []
        for text in batch["text"]:
            found = shingles(text.as_py() or "")
            sizes.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            bands.append(band_keys(found, a, b) if len(found) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"])


def link_sets(sets: list[np.ndarray], fresh: np.ndarray, min_percent: int) -> list[tuple[int, int]]:
    """Pairs of ``sets`` that join up everything with min_percent or more in common.

    Of each group of linked sets, enough pairs are returned to connect it. Sets are compared
    through the list of sets that hold each shingle. Two sets that are both not ``fresh`` have
    been compared elsewhere.
    """
    sizes = np.array([len(s) for s in sets])
    shingle, holder = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingle, kind="stable")
    _, number = np.unique(shingle, return_inverse=True)
    holder = holder[order]
    first = np.append(0, np.cumsum(np.bincount(number)))
    starts = np.append(0, np.cumsum(sizes))
    group, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        mine = number[starts[i]:starts[i + 1]]
        lengths = first[mine + 1] - first[mine]
        at = np.repeat(first[mine] - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        common = np.bincount(holder[at], minlength=len(sets))[:i]
        union = sizes[:i] + sizes[i] - common
        near = np.flatnonzero((100 * common >= min_percent * union) & (fresh[:i] | fresh[i]))
        groups, one_each = np.unique(group[near], return_index=True)
        links += [(int(near[k]), i) for k in one_each]
        if len(groups):
            group[np.isin(group, np.append(groups, group[i]))] = groups[0]
    return links


def compare_tile(rows: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """Links (a, b) among the documents (doc_id, text, side) of one tile.

    A tile with two sides only has to link documents of different sides.
    """
    sets = [shingles(text) for text in rows["text"]]
    side = rows["side"].to_numpy()
    doc_ids = rows["doc_id"].tolist()
    if side.min() == side.max():
        links = link_sets(sets, np.ones(len(sets), bool), min_percent)
    else:
        links = link_sets(sets, side == side.max(), min_percent)
    return pd.DataFrame([(doc_ids[a], doc_ids[b]) for a, b in links], columns=["a", "b"]).astype("int64")


def link_neighbourhoods(members: DataFrame, docs: DataFrame, min_percent: int, tile: int = TILE) -> DataFrame:
    """Links between documents of the same neighbourhood (doc_id, area) whose sets are alike.

    A neighbourhood of more than ``tile`` documents is dealt into parts, and every two parts meet
    in one tile, so a task holds a bounded number of documents whatever the neighbourhood's size.
    """
    parts = members.groupBy("area").agg(F.ceil(F.count("*") / (tile // 2)).cast("int").alias("parts"))
    dealt = (members.join(parts, "area")
                    .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
                    .withColumn("other", F.explode(F.when(F.col("parts") <= 2, F.array(F.lit(0)))
                                                    .otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))))
    whole = F.col("parts") <= 2
    tiles = dealt.select(
        "doc_id", "area",
        F.when(whole, 0).otherwise(F.least("part", "other")).alias("low"),
        F.when(whole, 0).otherwise(F.greatest("part", "other")).alias("high"),
        F.when(whole, 0).otherwise(F.col("part")).alias("side"))
    texts = tiles.join(keep_possible(docs.select("doc_id", "text"), members, "doc_id"), "doc_id")
    return texts.groupBy("area", "low", "high").applyInPandas(lambda rows: compare_tile(rows, min_percent), "a long, b long")


def group_documents(docs: DataFrame, min_percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Documents with ``min_percent`` of their sets in common are linked, and linked ones share the
    smallest doc_id among them. Rows with equal doc_ids should be
    merged beforehand; rows without one are returned with a null component.
    """
    docs = docs.select("doc_id", "text")
    signed = durable(docs.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    known = signed.where("doc_id is not null and set_key is not null")
    copies = known.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    copied = durable(known.select("doc_id", "set_key").join(copies, "set_key").select("doc_id", "first"), "copies")
    # Bands as nodes: a band that two different sets share puts them into one neighbourhood.
    banded = known.select("doc_id", "bands").join(copied.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    keyed = banded.select("doc_id", F.posexplode("bands").alias("band", "key"))
    hubs = keyed.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = keyed.join(hubs, ["band", "key"]).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    areas = durable(connected_components(near).toDF("doc_id", "area"), "areas")
    links = durable(link_neighbourhoods(areas, docs, min_percent), "links")
    groups = connected_components(links).toDF("first", "group")
    grouped = copied.join(groups, "first", "left").select("doc_id", F.coalesce("group", "first").alias("component_id"))
    return signed.select("doc_id", "n_shingles").join(grouped, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id.

    Columns stay as they are. Rows without a doc_id stay. Rows that share a doc_id stay or go together.
    """
    repeats = group_documents(docs, min_percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group, and whether it is the one to keep.

    A null or wordless text is linked with nothing. An empty table gives no rows.
    """
    grouped = group_documents(read_table(spark, tables_dir, "documents"), GROUP_PERCENT)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))
