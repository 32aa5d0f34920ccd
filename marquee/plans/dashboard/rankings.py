"""Top-k rankings and recommendations by mean rating, summed rating and votes.

Titles are grouped by their text, so different codes with one title merge. Ties on the measure
go to the group key in ascending code-point order, and a null measure ranks last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.movie import (
    AGE_BANDS,
    SHORT_MOVIE_MAX_MINUTES,
    age_band,
    age_genres,
    anniversary_flag,
    duration_class,
    exact_sum,
    genre_match,
)
from marquee.operators.ranking import filter_members, mean_ranking, top_k
from marquee.operators.star import with_details, with_lookup
from marquee.sources.tables import Tables

DEFAULT_GENRE_LIST = ["Adventure", "Action", "Sport", "Drama", "History", "Biography", "Family", "Crime"]


def titled_rows(t: Tables, genres: Sequence[str] | None = None) -> DataFrame:
    """Fact rows that resolve a genre (optionally one of ``genres``) and a details row."""
    return with_details(with_lookup(t.fact_movie, t.dim_genre, "genre", genres), t.dim_details)


def top_by_genre(spark: SparkSession, tables_dir: str, genre: str = "Thriller", k: int = 5) -> DataFrame:
    """Top titles by mean rating within one genre."""
    return mean_ranking(titled_rows(Tables(spark, tables_dir), [genre]), k)


def top_in_genres(spark: SparkSession, tables_dir: str, genres: Sequence[str] = tuple(DEFAULT_GENRE_LIST),
                  k: int = 10) -> DataFrame:
    """Top titles by mean rating over rows in any of ``genres``."""
    return mean_ranking(titled_rows(Tables(spark, tables_dir), list(genres)), k)


def recommend_by_age(spark: SparkSession, tables_dir: str, age: int = 7, k: int = 10) -> DataFrame:
    """The best-rated titles in the genres suited to a viewer's age (1-80)."""
    if not 1 <= age <= 80:
        raise ValueError(f"age must be between 1 and 80, got {age}")
    genres = AGE_BANDS[age_band(age) - 1][1]
    return mean_ranking(titled_rows(Tables(spark, tables_dir), genres), k)


def recommend_all_ages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The age recommendation for all seven bands in one pass.

    Ratings are first summed per (genre, title), exactly, in decimal. Only those partial sums
    are routed to every band listing the genre (a join with the fixed band table of about
    fifty rows) and combined per (band, title), so fact rows are never copied per band.
    """
    t = Tables(spark, tables_dir)
    bands = spark.createDataFrame(
        [(i, g) for i, (_, genres) in enumerate(AGE_BANDS, start=1) for g in genres],
        "band bigint, genre string")
    rows = with_details(with_lookup(t.fact_movie, t.dim_genre, "genre"), t.dim_details)
    partial = rows.groupBy("genre", "title").agg(
        F.sum(F.col("rating").cast("decimal(38,18)")).alias("_sum"), F.count("rating").alias("_n"))
    per_band = (partial.join(F.broadcast(bands), "genre").groupBy("band", "title")
                .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
                .withColumn("_exact", F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))))
    ranked = top_k(per_band, k, [F.col("_exact").desc_nulls_last(), F.col("title").asc()], partition_by=["band"])
    return ranked.select("band", "rank", "title", F.col("_exact").cast("double").alias("avg_rating"))


def recommend_for_viewers(spark: SparkSession, tables_dir: str, viewers: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """For every viewer the best-rated titles of their age and preferred length that they haven't seen.

    ``viewers`` has (viewer_id, age, length), where length is a duration class, and ``seen`` has
    (viewer_id, title). Viewers of one taste, an age band and a length, share one ranking of titles.
    Whoever has seen n titles finds theirs among its first n + k places, so only those are looked up.
    """
    t = Tables(spark, tables_dir)
    taste = ["genres", "length"]
    viewers = viewers.select("viewer_id", "length", age_genres(F.col("age")).alias("genres"))
    tastes = F.broadcast(viewers.select(*taste).distinct())  # one row at most for each age band and length
    rows = titled_rows(t).select("title", "genre", "rating", duration_class("runtime").alias("length"))
    partial = rows.groupBy("length", "genre", "title").agg(
        F.sum(F.col("rating").cast("decimal(38,18)")).alias("total"), F.count("rating").alias("n"))
    means = partial.join(tastes, (partial["length"] == tastes["length"]) & genre_match(tastes["genres"], partial["genre"])).groupBy(
        tastes["genres"], tastes["length"], "title").agg(F.when(F.sum("n") > 0, F.round(F.sum("total") / F.sum("n"), 6)).alias("mean"))
    places = Window.partitionBy(*taste).orderBy(F.col("mean").desc_nulls_last(), "title")
    ranked = means.withColumn("place", F.row_number().over(places))
    seen = seen.select("viewer_id", "title").distinct()
    n_seen = seen.groupBy("viewer_id").agg(F.count("*").cast("int").alias("n_seen"))
    looked_up = viewers.join(n_seen, "viewer_id", "left").withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.coalesce("n_seen", F.lit(0)) + k)))
    found = looked_up.join(ranked, [*taste, "place"]).join(seen, ["viewer_id", "title"], "left_anti")
    picked = top_k(found, k, [F.col("place")], partition_by=["viewer_id"])
    return picked.select("viewer_id", "rank", "title", F.col("mean").cast("double").alias("avg_rating"))


def top_per_genre_all(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The best-rated titles of every genre text, ranked together per genre."""
    t = Tables(spark, tables_dir)
    rows = with_details(with_lookup(t.fact_movie, t.dim_genre, "genre"), t.dim_details)
    return mean_ranking(rows, k, partition_by=["genre"])


def top_by_duration(spark: SparkSession, tables_dir: str, length: str = "short", k: int = 5) -> DataFrame:
    """Top titles by mean rating among short rows (<= 100 minutes) or long ones (> 100)."""
    if length not in ("short", "long"):
        raise ValueError("length is 'short' or 'long'")
    t = Tables(spark, tables_dir)
    runtime = F.col("runtime")
    cond = runtime <= SHORT_MOVIE_MAX_MINUTES if length == "short" else runtime > SHORT_MOVIE_MAX_MINUTES
    rows = with_details(with_lookup(t.fact_movie.where(cond), t.dim_genre, "genre"), t.dim_details)
    return mean_ranking(rows, k)


def recommend_anniversary(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                          days: int = 15, members: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    """Best-rated titles whose release anniversary falls within ``days`` days of ``as_of``.

    The window stays inside the month of ``as_of`` (default today); each row uses its own
    stored date. ``members`` optionally limits the candidates to listed titles.
    """
    t = Tables(spark, tables_dir)
    fact = t.fact_movie.where(anniversary_flag("release_month", "release_day", as_of, days))
    rows = filter_members(with_details(with_lookup(fact, t.dim_genre, "genre"), t.dim_details), "title", members)
    return mean_ranking(rows, k)


def top_by_rating_sum(spark: SparkSession, tables_dir: str, genres: Sequence[str] | None = None,
                      years: Sequence[int] | None = None, k: int = 5) -> DataFrame:
    """Pick the ``k`` codes with the highest summed rating, then show them by title.

    The genre list limits the rows before picking. The year list applies after picking, so
    fewer than ``k`` titles may remain.
    """
    t = Tables(spark, tables_dir)
    rows = with_lookup(t.fact_movie, t.dim_genre, "genre", genres)
    scores = (rows.where(F.col("imdb_code").isNotNull())
              .groupBy("imdb_code").agg(exact_sum("rating").alias("score")))
    picked = top_k(scores, k, [F.col("score").desc_nulls_last(), F.col("imdb_code").asc()]).select("imdb_code")
    # At most k codes: a proven bound for the broadcast.
    chosen = rows.join(F.broadcast(picked), "imdb_code", "left_semi")
    chosen = filter_members(chosen, "release_year", years)
    sums = with_details(chosen, t.dim_details).groupBy("title").agg(exact_sum("rating").alias("rating_sum"))
    # At most k codes, so at most a few titles: one ordered window is cheap.
    order = Window.orderBy(F.col("rating_sum").desc_nulls_last(), F.col("title").asc())
    return sums.select(F.row_number().over(order).cast("bigint").alias("rank"), "title",
                       F.col("rating_sum").cast("double").alias("rating_sum"))


def _director_votes(t: Tables, members: Sequence[str] | None) -> DataFrame:
    rows = with_lookup(t.fact_movie, t.dim_director, "director", members)
    return rows.groupBy("director").agg(F.sum("votecount").alias("total_votes"))


def top_directors(spark: SparkSession, tables_dir: str, members: Sequence[str] | None = None,
                  k: int = 3) -> DataFrame:
    """Top directors by total votes, optionally among listed directors (applied before ranking)."""
    votes = _director_votes(Tables(spark, tables_dir), members)
    ranked = top_k(votes, k, [F.col("total_votes").desc_nulls_last(), F.col("director").asc()])
    return ranked.select("rank", "director", "total_votes")


def top_directors_millions(spark: SparkSession, tables_dir: str, members: Sequence[str] | None = None,
                           k: int = 3) -> DataFrame:
    """Top directors by total votes in whole millions, truncated before ranking."""
    votes = _director_votes(Tables(spark, tables_dir), members).withColumn(
        "total_vote_count", F.expr("total_votes div 1000000"))
    ranked = top_k(votes, k, [F.col("total_vote_count").desc_nulls_last(), F.col("director").asc()])
    return ranked.select("rank", "director", "total_vote_count")
