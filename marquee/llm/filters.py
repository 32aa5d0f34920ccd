"""Picks rows by a long list of ids before they are shuffled, with a Bloom filter of fixed size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 19  # 64 bits each, so 4 MB whatever the number of ids
PROBES = 3


def _bits(key: str) -> Column:
    """The filter's bits for a key, as numbers from 0."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(i)), F.lit(64 * WORDS)) for i in range(PROBES)])


def keep_possible(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``; none that is there is lost.

    The filter is made of bit masks that Spark ORs together, and only its fixed number of words
    reaches the driver. With very many ids it lets more rows through, so a join must follow.
    """
    bits = wanted.select(F.explode(_bits(key)).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(F.lit(63)).cast("int"))).alias("mask"))
    found = words.toArrow()
    masks = np.zeros(WORDS, np.int64)
    masks[found["word"].to_numpy()] = found["mask"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(masks)

    @F.arrow_udf("boolean")
    def possible(bits: pa.Array) -> pa.Array:
        bits = bits.flatten().to_numpy(zero_copy_only=False).reshape(-1, PROBES)
        return pa.array(((shared.value[bits >> 6] >> (bits & 63)) & 1 == 1).all(axis=1))

    return rows.where(possible(_bits(key)))
