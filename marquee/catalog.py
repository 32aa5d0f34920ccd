"""Every query job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import audit, dashboard, ingest, load, modeling, staging, transform, warehouse
from marquee.streaming import incremental_refresh

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Name -> job taking (spark, tables_dir, **parameters)."""
    found: dict[str, Job] = {}
    for module in (dashboard, staging, transform, warehouse, audit, ingest, load, modeling):
        for name in module.__all__:
            fn = getattr(module, name)
            if callable(fn) and _takes_tables(fn):
                found[name] = fn
    found["incremental_refresh"] = incremental_refresh
    return found


def _takes_tables(fn: Callable) -> bool:
    code = getattr(fn, "__code__", None)
    return code is not None and code.co_varnames[:2] == ("spark", "tables_dir")


def run(spark: SparkSession, name: str, tables_dir: str, **params) -> DataFrame:
    return jobs()[name](spark, tables_dir, **params)
