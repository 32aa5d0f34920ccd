"""Staging, audit-log and warehouse-check queries against their SQL, run by DuckDB."""

import pytest

from marquee.plans import audit, load_sql, staging, warehouse
from tests.sql_check import assert_same

CASES = [
    (staging, "marquee.plans.staging", name) for name in [
        "latest_batch", "latest_run_id", "staging_run_summary", "duplicate_staged_rows",
        "staging_null_profile", "feed_landing_lag", "genre_spelling_variants", "non_usd_amounts",
        "vote_growth", "rating_changes", "batch_diff", "details_history",
        "runtime_outliers", "title_text_issues", "current_catalogue"]
] + [
    (audit, "marquee.plans.audit", name) for name in ["etl_run_report", "stage_duration_stats", "masked_failures"]
] + [
    (warehouse, "marquee.plans.warehouse", name) for name in [
        "orphan_fact_keys", "duplicate_fact_keys", "details_conflicts", "check_dim_ids", "fact_dedupe",
        "load_growth", "title_code_collisions", "currency_adjusted_budget_vs_gross", "retire_stale_facts"]
]


@pytest.mark.parametrize("module,package,name", CASES, ids=[c[2] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, module, package, name, which, request):
    tables_dir = request.getfixturevalue(which)
    df = getattr(module, name)(spark, tables_dir)
    assert_same(df, load_sql(package, name), tables_dir)
