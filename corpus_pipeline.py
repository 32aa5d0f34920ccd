"""Cleans a document corpus for language-model training, step by step.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; the last one adds
their token ids. ``run`` writes each stage's result as Parquet and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.bpe_codec import encode_documents
from marquee.llm.decontamination import drop_contaminated_documents
from marquee.llm.line_dedup import drop_repeated_lines_and_empty_documents
from marquee.llm.near_dedup import drop_near_duplicates
from marquee.llm.quality import drop_poor_documents
from marquee.llm.tokenizer_files import tokenizer_content
from marquee.session import durable
from marquee.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_poor_documents(docs, read_table(spark, tables_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_repeated_lines_and_empty_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated_documents(docs, read_table(spark, tables_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return encode_documents(docs, tokenizer_content("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that pass every stage, with their token ids."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = durable(stage(spark, docs, tables_dir), name)
    return docs
