"""Row selection and reshaping: copies, newest batch, last row per key, slot unpivot, flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys``; rows sharing the keys are copies (a retried append), so any one will do."""
    return df.dropDuplicates(list(keys))


def newest_batch(staged: DataFrame, stamp: str = "created_at") -> DataFrame:
    """All rows stamped with the greatest ``stamp``; several runs may share that instant.

    The greatest stamp is an uncorrelated scalar subquery, evaluated once before the scan that
    uses it, so the filter still reaches the Parquet reader.
    """
    newest = staged.select(F.max(stamp)).scalar()
    return staged.where(F.col(stamp) == newest)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each ``keys`` group keep the row with the greatest ``order`` tuple.

    Written as a ``max`` over a struct led by the order columns, so the choice is made with
    map-side partial aggregation: a key repeated millions of times (one title pinned in every
    response) is reduced inside each task before anything is shuffled, unlike a window that
    would pull the whole group into one task. Rows tying on the whole order tuple must be copies.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_last"))
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in order + rest]).select(*df.columns)


def slot_array(cols: Sequence[str]) -> Column:
    """An array of (pos, value) for the non-null slots, dropping a value already seen in a lower slot."""
    values = F.array(*[F.col(c) for c in cols])
    entries = F.array(*[F.struct(F.lit(i).cast("bigint").alias("pos"), F.col(c).alias("value"))
                        for i, c in enumerate(cols)])
    return F.filter(entries, lambda e: e["value"].isNotNull()
                    & (F.array_position(values, e["value"]) == e["pos"] + 1))


def unpivot_slots(df: DataFrame, slot_cols: Sequence[str], pos_name: str, value_name: str,
                  keep: Sequence[str]) -> DataFrame:
    """One row per non-null slot of each input row, with its position; rows with none vanish.

    When one row repeats a value in several slots only the lowest slot counts. Works within a
    row, so it needs no shuffle.
    """
    exploded = df.select(*keep, F.explode(slot_array(slot_cols)).alias("_slot"))
    return exploded.select(*keep, F.col("_slot.pos").alias(pos_name), F.col("_slot.value").alias(value_name))


def differs(a: Column, b: Column) -> Column:
    """True when two values differ; null equals null."""
    return ~a.eqNullSafe(b)
