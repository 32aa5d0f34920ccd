"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For each byte prefix of a word the encoder stores the one token that can end there. Walking back
from the end of a word, token by token, gives its encoding. As a prefix's last token does not
depend on what follows, text can be appended or changed and only the bytes near the change are
read again (``EncodedText``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import PrefixMachine
from marquee.llm.tokenizer_files import prefix_machine, tokenizer_content, vocabulary
from marquee.llm.words import Words, in_groups
from marquee.sources.tables import read_table


def token_ends(machine: PrefixMachine, last: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ascending positions of the bytes at which tokens end, walking back from each word's end."""
    ends = np.zeros(len(last), bool)
    at = starts + lengths - 1
    while at.size:
        ends[at] = True
        at = at - machine.token_length[last[at]]
        inside = at >= starts
        at, starts = at[inside], starts[inside]
    return np.flatnonzero(ends)


def encode(texts: list[str], tokenizer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(token ids of all texts in a row, number of tokens of each text)."""
    machine = prefix_machine(tokenizer)
    found, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
    for first, group in in_groups(texts):
        words = Words(group)
        distinct, inverse = words.distinct()
        starts, lengths = words.starts[distinct], words.lengths[distinct]
        last = np.full(len(words.data), -1, np.int32)
        tokens = machine.run(words.data, starts, lengths, last)
        ends = token_ends(machine, last, starts, lengths)
        ids, offsets = last[ends], np.searchsorted(ends, starts)
        each = tokens[inverse]  # of every word in the group, in text order
        before = np.cumsum(each) - each
        found.append(ids[np.repeat(offsets[inverse] - before, each) + np.arange(each.sum())])
        counts[first:first + len(group)] = np.bincount(words.owner, each, len(group))
        machine.trim()
    return np.concatenate(found), counts


class EncodedText:
    """A text with the last token of each of its byte prefixes, which can grow or be edited."""

    def __init__(self, text: str, tokenizer: bytes):
        self.text, self.tokenizer = text, tokenizer
        self.last, self.is_start = self._read(text)

    def _read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        words, machine = Words([text]), prefix_machine(self.tokenizer)
        last = np.full(len(words.data), -1, np.int32)
        machine.run(words.data, words.starts, words.lengths, last)
        is_start = np.zeros(len(words.data), bool)
        is_start[words.starts] = True
        return last, is_start

    def ids(self) -> list[int]:
        starts = np.flatnonzero(self.is_start)
        lengths = np.diff(np.append(starts, len(self.last)))
        return self.last[token_ends(prefix_machine(self.tokenizer), self.last, starts, lengths)].tolist()

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in place of characters ``start`` to ``end``; returns how many were read again."""
        text = self.text[:start] + new + self.text[end:]
        low = self._cut_before(start)
        high = self._cut_after(end)
        middle = self.text[low:start] + new + self.text[end:high]
        last, is_start = self._read(middle)
        low_byte, high_byte = len(self.text[:low].encode()), len(self.text[:high].encode())
        self.last = np.concatenate([self.last[:low_byte], last, self.last[high_byte:]])
        self.is_start = np.concatenate([self.is_start[:low_byte], is_start, self.is_start[high_byte:]])
        self.text = text
        return len(middle)

    def _is_cut(self, i: int) -> bool:
        """A single space between two other characters always starts a word."""
        around = self.text[i - 1:i + 2]
        return i > 0 and len(around) == 3 and around[1] == " " and not (around[0].isspace() or around[2].isspace())

    def _cut_before(self, i: int) -> int:
        return next((k for k in range(i - 2, 0, -1) if self._is_cut(k)), 0)

    def _cut_after(self, i: int) -> int:
        return next((k for k in range(i + 1, len(self.text)) if self._is_cut(k)), len(self.text))


def encoder(text: Column, tokenizer: bytes, spark: SparkSession) -> Column:
    """Token ids of a text column; a null text has none."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        ids, counts = encode(texts.to_pylist(), shared.value)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids))

    return ids_of(F.coalesce(text, F.lit("")))


def decoder(ids: Column, tokenizer: bytes, spark: SparkSession) -> Column:
    """The bytes that a column of token ids stands for."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        tokens = vocabulary(shared.value).tokens
        flat, offsets = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        offsets = offsets - offsets[0]
        return pa.array([b"".join(map(tokens.__getitem__, flat[a:b].tolist()))
                         for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())

    return bytes_of(ids)


def encode_documents(docs: DataFrame, tokenizer: bytes, ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in a new column ``ids`` (an older one of that name goes)."""
    return docs.withColumn(ids, encoder(F.col("text"), tokenizer, docs.sparkSession))


def encode_and_decode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    A null text is encoded as an empty one. Repeated rows are encoded each; an empty table gives
    no rows.
    """
    tokenizer = tokenizer_content("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, tokenizer).drop("text")
    return encoded.withColumn("decoded", decoder(F.col("token_ids"), tokenizer, spark)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
