"""Similar titles, whichever way their genre sets find each other."""

import pytest

from marquee.plans import dashboard, load_sql
from marquee.plans.dashboard import similar
from tests.sql_check import assert_same


@pytest.mark.parametrize("subset_genres", [0, 2, 8])
@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_sets_of_any_size_are_compared(spark, request, monkeypatch, subset_genres, folder):
    monkeypatch.setattr(similar, "SUBSET_GENRES", subset_genres)
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(dashboard.similar_titles(spark, tables_dir), load_sql("marquee.plans.dashboard", "similar_titles"), tables_dir) > 0


def test_candidates_grow_with_the_sets_not_with_their_pairs(spark):
    # Every set has the genre "all", so all pairs of sets share one.
    best = spark.range(400).selectExpr("CAST(id AS string) AS set_key", "array('all', CAST(id AS string)) AS genres",
                                       "concat('t', id) AS imdb_code", "CAST(id AS double) AS score")
    assert similar.best_by_subsets(best, 3).count() <= 400 * 4
