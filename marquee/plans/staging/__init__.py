"""Queries over the staging history: the newest batch, run summaries, data-quality profiles
and how titles change from run to run."""

from marquee.plans.staging.batches import (
    duplicate_staged_rows,
    feed_landing_lag,
    genre_spelling_variants,
    latest_batch,
    latest_run_id,
    non_usd_amounts,
    staging_null_profile,
    staging_run_summary,
)
from marquee.plans.staging.catalogue import current_catalogue
from marquee.plans.staging.forecast import forecast_votes
from marquee.plans.staging.history import batch_diff, details_history, rating_changes, vote_growth
from marquee.plans.staging.quality import runtime_outliers, title_text_issues

__all__ = [
    "batch_diff",
    "current_catalogue",
    "details_history",
    "duplicate_staged_rows",
    "feed_landing_lag",
    "forecast_votes",
    "genre_spelling_variants",
    "latest_batch",
    "latest_run_id",
    "non_usd_amounts",
    "rating_changes",
    "runtime_outliers",
    "staging_null_profile",
    "staging_run_summary",
    "title_text_issues",
    "vote_growth",
]
