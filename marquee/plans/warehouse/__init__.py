"""Warehouse health checks and repairs, and approximate statistics for very large facts."""

from marquee.plans.warehouse.checks import (
    approx_runtime_quantiles,
    approx_titles_per_genre,
    check_dim_ids,
    details_conflicts,
    duplicate_fact_keys,
    fact_dedupe,
    load_growth,
    orphan_fact_keys,
    title_code_collisions,
)
from marquee.plans.warehouse.current import currency_adjusted_budget_vs_gross, retire_stale_facts

__all__ = [
    "approx_runtime_quantiles",
    "approx_titles_per_genre",
    "check_dim_ids",
    "currency_adjusted_budget_vs_gross",
    "details_conflicts",
    "duplicate_fact_keys",
    "fact_dedupe",
    "load_growth",
    "orphan_fact_keys",
    "retire_stale_facts",
    "title_code_collisions",
]
