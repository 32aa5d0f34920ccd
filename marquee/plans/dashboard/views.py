"""Readable views of the fact: every dimension text beside the measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.star import with_details, with_lookup
from marquee.schemas import FACT_COLUMNS
from marquee.sources.tables import Tables

VIEW_COLUMNS = [
    "row_id", "run_id", "imdb_code", "title", "type", "certificate_rating", "genre", "country", "director",
    "release_year", "release_month", "release_day", "runtime", "rating", "votecount",
    "productionBudget_amount", "worldwideGross_amount",
]

# Which dimension supplies each text column of the view.
_PROVIDER = {"genre": "genre", "country": "country", "director": "director",
             "title": "details", "type": "details", "certificate_rating": "details"}


def star_view(t: Tables, columns: Sequence[str] = tuple(VIEW_COLUMNS), how: str = "inner") -> DataFrame:
    """Fact rows with the requested columns, joining only the dimensions those columns need.

    ``how='inner'`` drops fact rows whose references do not resolve; ``how='left'`` keeps them
    with null texts, as a relationship-based dashboard does.
    """
    needed = {_PROVIDER[c] for c in columns if c in _PROVIDER}
    rows = t.fact_movie
    dims = {"genre": t.dim_genre, "country": t.dim_country, "director": t.dim_director}
    for name in ("genre", "country", "director"):
        if name in needed:
            rows = with_lookup(rows, dims[name], name, how=how)
    if "details" in needed:
        rows = with_details(rows, t.dim_details, how=how)
    return rows.select(*columns)


def movie_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable row per fact row and matching details row; unresolved rows drop out."""
    return star_view(Tables(spark, tables_dir))


def movie_view_related(spark: SparkSession, tables_dir: str,
                       columns: Sequence[str] = tuple(VIEW_COLUMNS)) -> DataFrame:
    """Like ``movie_view`` but with left joins to only the needed dimensions; every fact row stays."""
    return star_view(Tables(spark, tables_dir), columns, how="left")


def movies_of_year(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Every fact and details column for titles released in ``year``, one row per fact row."""
    t = Tables(spark, tables_dir)
    fact = t.fact_movie.where(F.col("release_year") == F.lit(year))
    return with_details(fact, t.dim_details).select(*FACT_COLUMNS, "title", "type", "certificate_rating")
