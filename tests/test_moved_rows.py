"""Whole staged rows are moved to the other rows of their title once, and stay there."""

import pytest

from marquee.operators.merge import mark_runs
from marquee.plans import load
from marquee.plans.load.history import staged_fact_versions
from marquee.plans.transform.cleaning import RUN_GROUP, clean_rows
from marquee.sources.tables import read_table


def marked_runs(spark, tables_dir):
    return mark_runs(clean_rows(read_table(spark, tables_dir, "staged_titles"), RUN_GROUP))


def fact_versions(spark, tables_dir):
    return staged_fact_versions(read_table(spark, tables_dir, "staged_titles"))


@pytest.mark.parametrize("job", [load.fact_history, load.kpi_history, fact_versions, marked_runs])
def test_rows_of_a_title_are_moved_once(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "Exchange hashpartitioning(imdb_code" not in plan


def test_headline_numbers_move_no_dates_or_money(spark, sf0001):
    plan = load.kpi_history(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    moved = next(line for line in plan.split("RepartitionByExpression")[1].splitlines() if "Project" in line)
    assert "ratingsSummary_aggregateRating" in moved
    assert "releaseDate_year" not in moved and "amount" not in moved
    assert "collect_list" not in plan
