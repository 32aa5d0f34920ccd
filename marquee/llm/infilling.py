"""Rearranges documents so that a model learns to fill in their middle.

A document is cut at two places between code points, and the middle part is moved to the end, behind
markers. To find the cuts, UTF-8 text is read eight bytes at a time as 64-bit words: arithmetic on
a word marks every byte that ends a code point, and counting the marks of each word tells which
word holds the n-th code point. Texts of a whole batch are searched at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

ONE_IN_EACH_BYTE = np.uint64(0x0101010101010101)
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1
ARRANGED = "n long, form string, prefix_chars long, middle_chars long, output string"


class UnitIndex:
    """Finds code points in UTF-8 bytes by their number."""

    def __init__(self, data: np.ndarray):
        # A byte ends a code point if the next one does not continue it (continuing bytes are 10xxxxxx).
        following = np.full(len(data) // 8 * 8 + 8, 0x80, np.uint8)
        following[:max(len(data) - 1, 0)] = data[1:]
        following[max(len(data) - 1, 0):len(data)] = 0
        words = following.view("<u8")
        self.marks = ~(words >> np.uint64(7) & ~(words >> np.uint64(6))) & ONE_IN_EACH_BYTE
        self.counts = np.bitwise_count(self.marks).astype(np.int64)
        self.total = np.cumsum(self.counts)

    def units_before(self, at: np.ndarray) -> np.ndarray:
        """How many code points end before each byte position."""
        word, bits = at >> 3, (at & 7).astype(np.uint64) << np.uint64(3)
        inside = self.marks[word] & ((np.uint64(1) << bits) - np.uint64(1))
        return self.total[word] - self.counts[word] + np.bitwise_count(inside)

    def end_of(self, unit: np.ndarray) -> np.ndarray:
        """The byte position after each code point, which are numbered from 1; 0 for number 0."""
        word = np.searchsorted(self.total, np.maximum(unit, 1))
        word = np.minimum(word, len(self.total) - 1)
        rest = unit - (self.total[word] - self.counts[word])
        # Multiplied so, each byte holds the number of marks up to it.
        up_to = (self.marks[word] * ONE_IN_EACH_BYTE).astype("<u8").view(np.uint8).reshape(-1, 8)
        return np.where(unit > 0, 8 * word + (up_to < rest[:, None]).sum(axis=1) + 1, 0)


def arrange(texts: pa.Array, draws: np.ndarray) -> pa.StructArray:
    """``texts`` rearranged as ARRANGED says, each by its row of four random integers in ``draws``."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    units = UnitIndex(data)
    before = units.units_before(offsets)
    n = np.diff(before)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    first, second = (np.where(cut, units.end_of(before[:-1] + cut), offsets[:-1]) for cut in cuts.T)
    marked = pc.match_substring_regex(texts, "<[PSM]>").to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT, "spm", "psm"))
    content, output = data.tobytes(), []
    for kind, start, a, b, end in zip(form.tolist(), offsets[:-1].tolist(), first.tolist(), second.tolist(), offsets[1:].tolist()):
        if kind == "plain":
            output.append(content[start:end])
        elif kind == "psm":
            output.append(b"<P>%b<S>%b<M>%b" % (content[start:a], content[b:end], content[a:b]))
        else:
            output.append(b"<S>%b<P>%b<M>%b" % (content[b:end], content[start:a], content[a:b]))
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(cuts[:, 0], mask=plain),
         pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(output, pa.string())],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def draws_for(key: Column, seed: int = SEED) -> Column:
    """Four integers below 2**32 that follow from ``key`` and ``seed`` alone; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def arrange_for_infilling(docs: DataFrame, into: str = "infilling") -> DataFrame:
    """``docs`` with a struct column ``into``: the rearranged text as ``output``, its form and the cuts.

    A tenth of the texts stay plain, as do empty ones (null counts as empty) and those that hold a
    marker already. In a fifth of the others the suffix comes first. The cuts depend on doc_id alone,
    so a repeated run gives the same result.
    """

    @F.arrow_udf(ARRANGED)
    def arranged(texts: pa.Array, draws: pa.Array) -> pa.Array:
        return arrange(texts, draws.flatten().to_numpy().reshape(-1, 4))

    return docs.withColumn(into, arranged(F.coalesce("text", F.lit("")), draws_for(F.col("doc_id"))))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, "<[PSM]>")
    prefix, suffix = F.when(form == "psm", F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2))), \
        F.when(form == "psm", F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))


def prepare_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and rearranged for infilling, with digests of the result and of the
    text restored from it. Repeated rows are treated each; an empty table gives no rows."""
    found = F.col("infilling")
    arranged = arrange_for_infilling(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "infilling")
    return arranged.select(
        "doc_id", found["n"].alias("n"), found["form"].alias("form"), found["prefix_chars"].alias("prefix_chars"),
        found["middle_chars"].alias("middle_chars"), F.sha2(found["output"], 256).alias("output_sha256"),
        F.sha2(restored(found["output"], found["form"]), 256).alias("restored_sha256"))
