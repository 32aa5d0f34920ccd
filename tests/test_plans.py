"""Physical-plan checks: JVM-only expressions, partial top-k, pruned and filtered scans."""

import contextlib
import io
import re

import pytest

from marquee.plans import audit, dashboard, staging, transform, warehouse


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


READ_QUERIES = [
    (dashboard, n) for n in ["kpi_panel", "kpi_by_genre", "movies_per_year", "budget_vs_gross", "kpi_labels",
                             "duration_mix", "top_by_genre", "recommend_by_age", "top_per_genre_all",
                             "recommend_all_ages", "top_by_rating_sum", "top_directors", "movie_view"]
] + [
    (staging, n) for n in ["latest_batch", "staging_run_summary", "vote_growth", "rating_changes", "batch_diff",
                           "details_history", "staging_null_profile", "feed_landing_lag"]
] + [
    (transform, n) for n in ["unpivot_genres", "forward_fill_dates", "clean_batch", "transform_batch"]
] + [(warehouse, n) for n in ["orphan_fact_keys", "fact_dedupe", "approx_titles_per_genre"]] + [
    (audit, n) for n in ["etl_run_report", "masked_failures"]
]


@pytest.mark.parametrize("module,name", READ_QUERIES, ids=[n for _, n in READ_QUERIES])
def test_no_python_in_plan(spark, sf0001, module, name):
    text = plan_text(getattr(module, name)(spark, sf0001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text)


@pytest.mark.parametrize("name", ["top_by_genre", "recommend_by_age", "top_in_genres", "top_directors"])
def test_global_top_k_is_take_ordered(spark, sf0001, name):
    assert "TakeOrderedAndProject" in plan_text(getattr(dashboard, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["top_per_genre_all", "recommend_all_ages"])
def test_per_group_top_k_limits_before_shuffle(spark, sf0001, name):
    text = plan_text(getattr(dashboard, name)(spark, sf0001))
    tree = text.split("\n\n")[0]
    limits = [i for i, line in enumerate(tree.splitlines()) if "WindowGroupLimit" in line]
    assert len(limits) == 2, tree


def test_forward_fill_reads_only_needed_staging_columns(spark, sf0001):
    text = plan_text(transform.forward_fill_dates(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", text)
    assert schemas and all("titleText_text" not in s and "worldwideGross" not in s for s in schemas)


def test_genre_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(dashboard.kpi_panel(spark, sf0001, genre="Thriller"))
    assert "EqualTo(genre,Thriller)" in text
