"""Member and range filters, and exact top-k rankings overall or per group.

Rankings use ``row_number() <= k`` over a window. Spark plans that as a partial per-partition
limit before the shuffle (``WindowGroupLimit``), so a group with billions of candidates sends
only ``k`` rows per partition to the final ranking task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.movie import exact_mean


def filter_members(df: DataFrame, column: str, members: Iterable | None) -> DataFrame:
    """Keep rows whose ``column`` is one of ``members``; ``None`` keeps everything."""
    if members is None:
        return df
    values = list(members)
    return df.where(F.col(column).isin(values)) if values else df.limit(0)


def filter_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Inclusive bounds on ``column``; an unset bound adds no predicate. Nulls fail any bound."""
    if lo is not None:
        df = df.where(F.col(column) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(column) <= F.lit(hi))
    return df


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank",
          partition_by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows in ``order`` (per ``partition_by`` group), numbered 1..k in ``rank_col``.

    ``order`` must be a total order on the rows (end it with a unique key) so that ties are
    broken the same way on every run.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
              .where(F.col(rank_col) <= k))


def mean_ranking(rows: DataFrame, k: int, by: str = "title", measure: str = "rating",
                 out: str = "avg_rating", partition_by: Sequence[str] = ()) -> DataFrame:
    """Top ``k`` values of ``by`` by the mean of non-null ``measure``, per optional group.

    Means are ranked in exact decimal arithmetic, descending with null means last, then by
    ``by`` ascending in code-point order. Output: group columns, rank, ``by``, ``out`` (double).
    """
    keys = [*partition_by, by]
    means = rows.groupBy(*keys).agg(exact_mean(measure).alias("_exact"))
    ranked = top_k(means, k, [F.col("_exact").desc_nulls_last(), F.col(by).asc()],
                   partition_by=partition_by)
    return ranked.select(*partition_by, "rank", by, F.col("_exact").cast("double").alias(out))
