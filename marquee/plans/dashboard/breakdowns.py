"""Headline numbers and per-dimension breakdowns of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.movie import SHORT_MOVIE_MAX_MINUTES, format_fixed, scale_millions
from marquee.operators.ranking import filter_range
from marquee.operators.star import with_lookup
from marquee.sources.tables import Tables


def _kpi_aggs() -> list[Column]:
    return [
        F.count_distinct("imdb_code").alias("total_movies"),
        F.avg("rating").alias("average_rating"),
        F.avg("runtime").alias("average_runtime"),
        F.avg("runtime").cast("bigint").alias("average_runtime_whole"),
        F.sum("votecount").alias("total_votes"),
    ]


def genre_rows(fact: DataFrame, dim_genre: DataFrame, genre: str | None = None) -> DataFrame:
    """Fact rows with their genre text; one genre, or all when ``genre`` is None."""
    return with_lookup(fact, dim_genre, "genre", None if genre is None else [genre])


def compute_kpis(fact: DataFrame, dim_genre: DataFrame, genre: str | None = "Thriller") -> DataFrame:
    """One row: distinct titles, mean rating, mean runtime (exact and truncated), total votes."""
    return genre_rows(fact, dim_genre, genre).agg(*_kpi_aggs())


def kpi_panel(spark: SparkSession, tables_dir: str, genre: str | None = "Thriller") -> DataFrame:
    """Headline numbers for one genre (or all genres with ``genre=None``).

    A title counts once per genre row, so over all genres means and sums weigh it by its genre
    count. With no rows, total_movies is 0 and the rest null.
    """
    t = Tables(spark, tables_dir)
    return compute_kpis(t.fact_movie, t.dim_genre, genre)


def kpi_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline numbers of every genre text, in one pass over the fact."""
    t = Tables(spark, tables_dir)
    return genre_rows(t.fact_movie, t.dim_genre).groupBy("genre").agg(*_kpi_aggs())


def kpi_labels(spark: SparkSession, tables_dir: str, genre: str | None = "Thriller") -> DataFrame:
    """Display labels of the headline numbers, e.g. '7.1', '123 min', '125.65M'."""
    t = Tables(spark, tables_dir)
    k = compute_kpis(t.fact_movie, t.dim_genre, genre)
    return k.select(
        F.col("total_movies").cast("string").alias("movies_label"),
        format_fixed("average_rating", 1).alias("rating_label"),
        F.concat(F.round("average_runtime", 0).cast("bigint").cast("string"), F.lit(" min")).alias("runtime_label"),
        F.concat(format_fixed(F.col("total_votes") / F.lit(1_000_000.0), 2), F.lit("M")).alias("votes_label"),
    )


def movies_per_year(spark: SparkSession, tables_dir: str, lo: int | None = None,
                    hi: int | None = None) -> DataFrame:
    """Distinct titles per release year among rows whose director resolves.

    ``lo``/``hi`` are optional inclusive bounds; with a bound, unknown years drop out.
    """
    t = Tables(spark, tables_dir)
    rows = with_lookup(filter_range(t.fact_movie, "release_year", lo, hi), t.dim_director, "director")
    return (rows.groupBy("release_year").agg(F.count_distinct("imdb_code").alias("total_movie"))
                .orderBy(F.col("release_year").asc_nulls_first()))


def budget_vs_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean worldwide gross and production budget per genre, in millions to two decimals.

    Amounts are stored without currency conversion and unknown amounts as 0, which lowers means.
    """
    t = Tables(spark, tables_dir)
    return (genre_rows(t.fact_movie, t.dim_genre).groupBy("genre")
            .agg(scale_millions(F.avg("worldwideGross_amount")).alias("average_worldwideGross_million"),
                 scale_millions(F.avg("productionBudget_amount")).alias("average_productionBudget_million")))


def duration_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: distinct short titles (<= 100 minutes) and distinct long titles."""
    t = Tables(spark, tables_dir)
    short = F.col("runtime") <= SHORT_MOVIE_MAX_MINUTES
    long_ = F.col("runtime") > SHORT_MOVIE_MAX_MINUTES
    return (genre_rows(t.fact_movie, t.dim_genre).groupBy("genre")
            .agg(F.count_distinct(F.when(short, F.col("imdb_code"))).alias("short_titles"),
                 F.count_distinct(F.when(long_, F.col("imdb_code"))).alias("long_titles")))


def genre_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles for every (genre, release year) present; unknown years form a group."""
    t = Tables(spark, tables_dir)
    return (genre_rows(t.fact_movie, t.dim_genre).groupBy("genre", "release_year")
            .agg(F.count_distinct("imdb_code").alias("titles")))


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release country: distinct titles and mean rating (a title weighs once per row)."""
    t = Tables(spark, tables_dir)
    return (with_lookup(t.fact_movie, t.dim_country, "country").groupBy("country")
            .agg(F.count_distinct("imdb_code").alias("titles"), F.avg("rating").alias("average_rating")))


def director_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per director: distinct titles and genres, mean rating and total votes."""
    t = Tables(spark, tables_dir)
    return (with_lookup(t.fact_movie, t.dim_director, "director").groupBy("director")
            .agg(F.count_distinct("imdb_code").alias("titles"),
                 F.count_distinct("genre_id").alias("genres"),
                 F.avg("rating").alias("average_rating"),
                 F.sum("votecount").alias("total_votes")))


def filter_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values the dashboard filters offer: every genre text and every known release year."""
    t = Tables(spark, tables_dir)
    genres = t.dim_genre.select(F.lit("genre").alias("field"), F.col("genre").alias("value")).distinct()
    years = (t.fact_movie.where(F.col("release_year").isNotNull())
             .select(F.lit("release_year").alias("field"), F.col("release_year").cast("string").alias("value"))
             .distinct())
    return genres.unionByName(years)
