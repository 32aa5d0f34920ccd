"""Dashboard queries against their SQL, run by DuckDB over the same tables."""

import pytest

from marquee.plans import dashboard

QUERIES = [
    "kpi_panel", "kpi_by_genre", "kpi_labels", "movies_per_year", "budget_vs_gross", "duration_mix",
    "genre_year_counts", "country_summary", "director_profile", "filter_domain", "top_by_genre",
    "top_in_genres", "recommend_by_age", "top_by_duration", "recommend_anniversary",
    "top_per_genre_all", "recommend_all_ages", "top_by_rating_sum", "top_directors",
    "top_directors_millions", "movies_of_year", "movie_view", "movie_view_related",
    "similar_titles",
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_all_ages_equals_each_age(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    together = dashboard.recommend_all_ages(spark, tables_dir).collect()
    for band, age in enumerate([5, 10, 16, 25, 35, 45, 70], start=1):
        alone = [(r["rank"], r.title, round(r.avg_rating, 9)) for r in dashboard.recommend_by_age(spark, tables_dir, age).collect()]
        mine = [(r["rank"], r.title, round(r.avg_rating, 9)) for r in together if r.band == band]
        assert sorted(mine) == sorted(alone), band


def test_age_35_equals_default_genre_list(spark, sf001):
    a = dashboard.recommend_by_age(spark, sf001, 35).collect()
    b = dashboard.top_in_genres(spark, sf001).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
