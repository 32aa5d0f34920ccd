"""Loading cleaned batches into the warehouse: upserts, the full ETL run, run replays and their history."""

from marquee.plans.load.history import fact_history, kpi_history
from marquee.plans.load.jobs import (
    load_star,
    load_star_batch,
    rebuild_warehouse,
    run_etl,
    upsert_details,
    upsert_fact,
    upsert_lookup_dims,
)

__all__ = [
    "fact_history",
    "kpi_history",
    "load_star",
    "load_star_batch",
    "rebuild_warehouse",
    "run_etl",
    "upsert_details",
    "upsert_fact",
    "upsert_lookup_dims",
]
