"""Missing-value fills: per-group statistics and a forward fill that scales past one task.

Statistics are computed once per cleaning group (a run, or a batch of runs) and joined back on
the group key. Median and mode keep one counter per distinct value, so their memory grows with
the number of distinct runtimes or currencies, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per forward-fill block. Each block is filled in one task; the carry-in between blocks is
# computed over one summary row per block, so a group of N rows needs N / BLOCK_ROWS summary rows.
BLOCK_ROWS = 1 << 16


def group_statistics(df: DataFrame, by: Sequence[str], stats: Mapping[str, Column]) -> DataFrame:
    """One row per ``by`` group with the named aggregate columns."""
    return df.groupBy(*by).agg(*[expr.alias(name) for name, expr in stats.items()])


def mean_of(col: Column | str) -> Column:
    return F.avg(col)


def exact_median_of(col: Column | str) -> Column:
    """Exact median; the two middle values are averaged for an even count."""
    return F.median(col)


def mode_of(col: Column | str) -> Column:
    """Most frequent non-null value; ties go to the smallest value."""
    return F.mode(col, True)


def forward_fill(df: DataFrame, columns: Sequence[str], partition_by: Sequence[str],
                 coarse: Sequence[str], fine: Sequence[str], block_rows: int | None = None) -> DataFrame:
    """Replace each null in ``columns`` by the nearest earlier non-null value of its group.

    Rows are ordered by ``coarse + fine`` within each ``partition_by`` group; leading nulls stay
    null and each column fills on its own. The first ``fine`` column must be a non-negative
    integer position.

    A plain window over the whole group would put a whole group in one task. Instead, rows are
    cut into blocks of at most ``block_rows`` (default ``BLOCK_ROWS``) consecutive positions: (1) each block's last
    non-null value is aggregated, (2) a running "last non-null" over those small block summaries
    gives each block its carry-in, and (3) each block is filled by a bounded window and falls
    back on its carry-in.
    """
    partition_by, coarse, fine = list(partition_by), list(coarse), list(fine)
    block_rows = block_rows or BLOCK_ROWS
    block_key = [*partition_by, *coarse, "_blk"]
    rows = df.withColumn("_blk", F.expr(f"{fine[0]} div {int(block_rows)}"))
    order = F.col(fine[0]) if len(fine) == 1 else F.struct(*fine)

    summary = rows.groupBy(*block_key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_last_{c}") for c in columns])
    earlier = (Window.partitionBy(*partition_by).orderBy(*coarse, "_blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*block_key, *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}")
                                         for c in columns])

    within = (Window.partitionBy(*block_key).orderBy(*fine)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The summaries are few, one per block, so they go to the rows.
    joined = rows.join(F.broadcast(carry.withColumnsRenamed({k: f"_c{k}" for k in block_key})),
                       [rows[k].eqNullSafe(F.col(f"_c{k}")) for k in block_key], "left")
    filled = joined.select(
        *[F.coalesce(F.last(F.col(c), ignorenulls=True).over(within), F.col(f"_carry_{c}")).alias(c)
          if c in columns else F.col(c) for c in df.columns])
    return filled
