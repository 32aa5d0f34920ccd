"""Groups documents whose texts are the same but for white space.

Texts are compared through 64-bit fingerprints, which are cheap to exchange. Each partition packs its
rows into parcels, sorts their fingerprints and sends each range of them to the range's owner, coded
as Golomb-coded gaps. The owner answers with one bit for each fingerprint: whether another parcel has
it too. Rows without such a twin are done. Only the texts of the others are shuffled, and their bytes
are compared before they form a group.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.filters import keep_possible
from marquee.session import discard, durable
from marquee.sources.tables import read_table

WHITE = b" \t\n\x0b\x0c\r"
PARCEL = 65_536  # rows
OWNED = 4_000_000  # fingerprints for one owner
SEEN_BYTES = 64_000_000  # of texts that a task remembers to skip their copies

PARCELS = "parcel long, doc_ids array<long>, n_chars array<long>, digests binary, messages array<struct<owner: int, coded: binary>>"
ROWS = "doc_id long, place long, n_chars long, digest binary, suspect boolean"


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending distinct 64-bit integers as gaps: a quotient in unary and a remainder of fixed length.

    The divisor is a power of two near the mean gap. Quotients and remainders lie in two rows of bits.
    """
    gaps = np.diff(values)
    bits = int(int(values[-1] - values[0]) // len(gaps)).bit_length() - 1 if len(gaps) else 0
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(gaps), bool)
    unary[np.cumsum(quotients + 1) - 1] = False
    shifts = np.arange(bits, dtype=np.uint64)
    rests = (gaps[:, None] >> shifts & np.uint64(1)).astype(bool)
    return struct.pack("<IBQ", len(values), bits, int(values[0])) + np.packbits(np.concatenate([unary, rests.ravel()])).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    n, bits, first = struct.unpack_from("<IBQ", coded)
    stream = np.unpackbits(np.frombuffer(coded, np.uint8, offset=13))
    ends = np.flatnonzero(stream == 0)[:n - 1]
    quotients = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    at = int(ends[-1]) + 1 if n > 1 else 0
    rests = stream[at:at + (n - 1) * bits].reshape(n - 1, bits).astype(np.uint64) << np.arange(bits, dtype=np.uint64)
    gaps = (quotients << np.uint64(bits)) + rests.sum(axis=1, dtype=np.uint64)
    return np.cumsum(np.concatenate([np.array([first], np.uint64), gaps]), dtype=np.uint64)


def fingerprints(digests: bytes) -> np.ndarray:
    """The first 64 bits of each 32-byte digest, which sort like the digests."""
    return np.frombuffer(digests, ">u8").reshape(-1, 4)[:, 0].astype(np.uint64)


def owner_bounds(prints: np.ndarray, owners: int) -> np.ndarray:
    """Where each owner's equal share of all possible fingerprints starts in sorted ``prints``."""
    starts = np.array([(i << 64) // owners for i in range(1, owners)], np.uint64)
    return np.concatenate([[0], np.searchsorted(prints, starts), [len(prints)]])


def packer(owners: int):
    """A function that packs rows (doc_id, text) into PARCELS."""
    def parcel(number: int, rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda row: row[0])
        digests = b"".join(row[0] for row in rows)
        prints = np.unique(fingerprints(digests))
        bounds = owner_bounds(prints, owners)
        messages = [{"owner": int(i), "coded": golomb_encode(prints[bounds[i]:bounds[i + 1]])} for i in np.flatnonzero(np.diff(bounds))]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([[row[1] for row in rows]], pa.list_(pa.int64())), pa.array([[row[2] for row in rows]], pa.list_(pa.int64())),
             pa.array([digests], pa.binary()), pa.array([messages], pa.list_(pa.struct({"owner": pa.int32(), "coded": pa.binary()})))],
            ["parcel", "doc_ids", "n_chars", "digests", "messages"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            lengths = pc.utf8_length(batch["text"]).to_pylist()
            for doc_id, text, n in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), lengths):
                rows.append((hashlib.sha256(text.as_py().translate(None, WHITE)).digest(), doc_id, n))
                if len(rows) == PARCEL:
                    yield parcel(number, rows)
                    number, rows = number + PARCEL, []
        if rows:
            yield parcel(number, rows)

    return pack


def find_repeats(messages: pa.Table) -> pa.Table:
    """An owner's answer to its messages (parcel, owner, coded): which fingerprints another parcel has too."""
    decoded = [golomb_decode(coded.as_py()) for coded in messages["coded"]]
    _, number, times = np.unique(np.concatenate(decoded), return_inverse=True, return_counts=True)
    repeated = np.split(times[number] > 1, np.cumsum([len(d) for d in decoded])[:-1])
    return pa.table({"parcel": messages["parcel"], "owner": messages["owner"],
                     "repeated": pa.array([np.packbits(r).tobytes() for r in repeated], pa.binary())})


def marker(owners: int):
    """A function that unpacks parcels, joined with their ``answers``, into ROWS."""
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parcel in range(batch.num_rows):
                number, doc_ids, n_chars, digests, answers = (column[parcel] for column in batch.columns)
                digests = digests.as_py()
                prints, own, times = np.unique(fingerprints(digests), return_inverse=True, return_counts=True)
                bounds, suspect = owner_bounds(prints, owners), times > 1
                for answer in answers.as_py():
                    a, b = bounds[answer["owner"]], bounds[answer["owner"] + 1]
                    suspect[a:b] |= np.unpackbits(np.frombuffer(answer["repeated"], np.uint8), count=b - a).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(number.as_py() + np.arange(len(own))), n_chars.values,
                     pa.array([digests[i:i + 32] for i in range(0, len(digests), 32)], pa.binary()), pa.array(suspect[own])],
                    ["doc_id", "place", "n_chars", "digest", "suspect"])

    return mark


def distinct_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digest, bytes) of texts without white space; copies that a task has just seen are compared and left out."""
    seen: dict[bytes, bytes] = {}
    size = 0
    for batch in batches:
        new = {}
        for text in batch["text"].cast(pa.binary()):
            content = text.as_py().translate(None, WHITE)
            digest = hashlib.sha256(content).digest()
            if seen.setdefault(digest, content) is content:
                new[digest] = content
                size += len(content)
            elif seen[digest] != content:
                raise ValueError("two different texts have the same SHA-256 digest")
        yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.binary()), pa.array(list(new.values()), pa.binary())], ["digest", "bytes"])
        if size > SEEN_BYTES:
            seen, size = {}, 0


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every row of ``docs`` (doc_id, text).

    Of equal texts the longest original stays, then the one with the smallest doc_id (null last). Rows
    that are equal in both are told apart, so exactly one row of each group is kept. Null counts as
    an empty text.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // OWNED))
    parcels = durable(docs.mapInArrow(packer(owners), PARCELS), "parcels")
    messages = parcels.select("parcel", F.explode("messages").alias("m")).select("parcel", "m.owner", "m.coded")
    answers = messages.groupBy("owner").applyInArrow(find_repeats, "parcel long, owner int, repeated binary")
    answers = answers.groupBy("parcel").agg(F.collect_list(F.struct("owner", "repeated")).alias("answers"))
    rows = durable(parcels.drop("messages").join(answers, "parcel").mapInArrow(marker(owners), ROWS), "rows")
    discard(parcels)
    suspects = rows.where("suspect")
    texts = keep_possible(docs, suspects, "doc_id").mapInArrow(distinct_texts, "digest binary, bytes binary")
    differ = F.min("bytes") != F.max("bytes")
    verified = texts.repartition("digest").groupBy("digest").agg(
        F.when(differ, F.raise_error(F.lit("two different texts have the same SHA-256 digest"))).otherwise(True).alias("verified"))
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    groups = suspects.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    groups = groups.join(verified.where("verified").select("digest"), "digest")
    grouped = suspects.join(groups, "digest").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("place") == F.col("first.place")).alias("kept"), "digest")
    return grouped.unionByName(rows.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns stay as they are.

    Rows that share a doc_id stay or go together.
    """
    dropped = group_equal_texts(docs).where("not kept and not doc_id <=> keep_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def group_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one that stays."""
    grouped = group_equal_texts(read_table(spark, tables_dir, "documents"))
    return grouped.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
