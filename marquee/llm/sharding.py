"""Assigns records to weighted shards by rendezvous hashing.

Each record draws a cost for every shard from a hash of its key and the shard number, and goes to
the cheapest. Nothing else decides, so a record keeps its shard wherever and whenever the job
runs, and one more shard only takes records into itself. A shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

SLOT_BLOCKS = 256


def shard_cost(key: Column, shard: Column, weight: Column) -> Column:
    """An exponential draw with rate ``weight``, fixed by ``key`` and ``shard``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard.cast("int")), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(uniform) / weight


def cheapest_shard(key: Column, weights: Sequence[float]) -> Column:
    """(cost, shard) of the shard that ``key`` belongs to among ``len(weights)`` shards."""
    costs = F.transform(F.array(*map(F.lit, map(float, weights))),
                        lambda weight, i: F.struct(shard_cost(key, i, weight).alias("cost"), i.alias("shard")))
    return F.array_min(costs)


def assign_shards(rows: DataFrame, key: Column, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """``rows`` with ``shard``, and ``grown_shard``: the shard if one of ``next_weight`` were added."""
    new_shard = len(weights)
    added_cost = shard_cost(key, F.lit(new_shard), F.lit(float(next_weight)))
    best = F.col("cheapest_shard")
    return (rows.withColumn("cheapest_shard", cheapest_shard(key, weights))
                .withColumn("shard", best["shard"])
                .withColumn("grown_shard", F.when(added_cost < best["cost"], new_shard).otherwise(best["shard"]))
                .drop("cheapest_shard"))


def number_slots(rows: DataFrame, order: Sequence[str], blocks: int = SLOT_BLOCKS) -> DataFrame:
    """``rows`` (with ``shard``) with ``slot``: 0, 1, 2, ... within each shard.

    Each shard is cut into blocks by a hash of the ``order`` columns, so that no task numbers a
    whole shard. A block starts where the counts of the blocks before it end. That table has at
    most shards times ``blocks`` rows, which is why it may be broadcast.
    """
    rows = rows.withColumn("slot_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = rows.groupBy("shard", "slot_block").count()
    before = Window.partitionBy("shard").orderBy("slot_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "slot_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    within = F.row_number().over(Window.partitionBy("shard", "slot_block").orderBy(*order))
    return (rows.withColumn("slot", within).join(F.broadcast(firsts), ["shard", "slot_block"])
                .withColumn("slot", (F.col("slot") + F.col("first_slot") - 1).cast("long"))
                .drop("slot_block", "first_slot"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard by its id, its place in the shard, and its shard after growing by one.

    A document without an id is placed by its text. A null text has no bytes. Repeated rows each
    get a slot of their own in the same shard; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")).alias("shard_key"),
    )
    placed = number_slots(assign_shards(rows, F.col("shard_key"), [1.0] * shards), ["doc_id", "shard_key"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
