"""Approximate statistics against exact values computed by DuckDB."""

import pytest

from marquee.plans import warehouse
from tests.sql_check import duckdb_rows

EXACT_TITLES = """
SELECT g.genre, count(DISTINCT f.imdb_code) FROM fact_movie f JOIN dim_genre g ON f.genre_id = g.genre_id
GROUP BY g.genre
"""
RUNTIMES = """
SELECT g.genre, f.runtime FROM fact_movie f JOIN dim_genre g ON f.genre_id = g.genre_id
WHERE f.runtime IS NOT NULL
"""


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_titles_within_three_percent(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    exact = dict(duckdb_rows(EXACT_TITLES, tables_dir)[1])
    got = {r.genre: r.approx_titles for r in warehouse.approx_titles_per_genre(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for genre, n in exact.items():
        assert abs(got[genre] - n) <= 0.03 * n, genre


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_runtime_quantiles_meet_the_rank_bounds(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    values = {}
    for genre, runtime in duckdb_rows(RUNTIMES, tables_dir)[1]:
        values.setdefault(genre, []).append(runtime)
    got = {r.genre: (r.p50, r.p90) for r in warehouse.approx_runtime_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for genre, vs in values.items():
        n = len(vs)
        for q, v in zip((0.5, 0.9), got[genre]):
            assert v in vs
            assert sum(x < v for x in vs) / n <= q + 0.01
            assert sum(x <= v for x in vs) / n >= q - 0.01
