"""Counts the tokens of texts without encoding them.

The tokenizer is compiled into two deterministic transducers: one cuts text into words
(``words``), the other reads a word's bytes and adds up the tokens its transitions emit (``bpe``).
Long texts are cut into chunks whose state maps a prefix scan composes, so one very long
document runs as many lanes and never as one long loop.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tokenizer_files import prefix_machine, tokenizer_content
from marquee.llm.words import Words, in_groups
from marquee.sources.tables import read_table


def token_counts(texts: list[str], tokenizer: bytes) -> np.ndarray:
    """Tokens of each text. Special tokens' own strings count as one token each."""
    machine = prefix_machine(tokenizer)
    special = re.compile("|".join(map(re.escape, machine.vocab.specials)) or r"(?!)")
    counts = np.zeros(len(texts), np.int64)
    for first, group in in_groups(texts):
        pieces = [special.split(text) for text in group]
        owner = np.repeat(np.arange(len(group)), [len(p) for p in pieces])
        words = Words([piece for p in pieces for piece in p])
        distinct, inverse = words.distinct()
        tokens = machine.run(words.data, words.starts[distinct], words.lengths[distinct])[inverse]
        counts[first:first + len(group)] = np.bincount(owner[words.owner], tokens, len(group))
        counts[first:first + len(group)] += [len(p) - 1 for p in pieces]
        machine.trim()
    return counts


def token_count(text: Column, tokenizer: bytes, spark: SparkSession) -> Column:
    """The token count of a text column; a null text has no tokens."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(token_counts(texts.to_pylist(), shared.value))

    return count(F.coalesce(text, F.lit("")))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    A null text counts as empty. Repeated rows are counted each; an empty table gives no rows.
    """
    documents = read_table(spark, tables_dir, "documents")
    tokenizer = tokenizer_content("byte_bpe_50k.json", tokenizer_dir)
    return documents.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer, spark).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
