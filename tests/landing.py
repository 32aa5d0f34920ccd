"""Lay landed rows out as files, one write per landing, in landing order (test helper)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land(df: DataFrame, landing_dir: str, keys: list[str], order: str, only: slice = slice(None)) -> list[tuple]:
    """Write each landing (rows sharing ``keys``) as its own file, oldest ``order`` first."""
    landings = [tuple(r) for r in df.select(*keys, order).distinct().orderBy(order, *keys).collect()][only]
    for values in landings:
        cond = F.lit(True)
        for k, v in zip(keys + [order], values):
            cond = cond & (F.col(k) == F.lit(v))
        df.where(cond).coalesce(1).write.mode("append").parquet(landing_dir)
    return landings
