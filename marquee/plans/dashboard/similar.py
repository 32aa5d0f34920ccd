"""Titles alike by genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.movie import exact_mean
from marquee.operators.ranking import top_k
from marquee.session import durable
from marquee.sources.tables import Tables

# Sets of up to this many genres find each other by the subsets they share, larger ones pair by pair.
SUBSET_GENRES = 8


def subsets(genres: str) -> Column:
    """All subsets of an array but the empty one."""
    none = F.array(F.array().cast("array<string>"))
    grown = F.aggregate(genres, none, lambda found, g: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(g)))))
    return F.filter(grown, lambda s: F.size(s) > 0)


def best_by_subsets(best: DataFrame, k: int) -> DataFrame:
    """(set_key, imdb_code, score, similarity) with at least the ``k`` titles most like each genre set.

    ``best`` has the ``k`` best titles of each set (set_key, genres, imdb_code, score). Titles with
    equally many genres that contain a given subset of a set are at least as similar to it as
    those that share just this subset. So the ``k`` best of them are enough for each subset and
    number of genres, and work grows with the number of sets, not of pairs. A title's greatest
    similarity over the subsets is the true one for all titles among the ``k`` most similar.
    """
    holders = best.select(F.explode(subsets("genres")).alias("common"), F.size("genres").alias("other_size"), "imdb_code", "score")
    holders = top_k(holders, k, [F.desc_nulls_last("score"), F.asc("imdb_code")], partition_by=["common", "other_size"])
    offers = durable(holders.groupBy("common", "other_size").agg(F.collect_list(F.struct("imdb_code", "score")).alias("offered")), "similar")

    asked = best.select("set_key", "genres").distinct().select("set_key", F.size("genres").alias("size"), F.explode(subsets("genres")).alias("common"))
    both = F.size("common")
    # Merge joins, as Spark's estimate leaves out how many rows the subsets make, and would broadcast them all.
    met = asked.hint("merge").join(offers.select("common", "other_size", F.size("offered").alias("n")), "common").select(
        "set_key", "common", "other_size", "n", (both / (F.col("size") + F.col("other_size") - both)).alias("similarity"))
    # An offer of k titles makes all less similar ones needless.
    enough = F.max(F.when(F.col("n") >= k, F.col("similarity"))).over(Window.partitionBy("set_key"))
    near = met.withColumn("enough", enough).where("enough IS NULL OR similarity >= enough").drop("n", "enough")
    found = near.hint("merge").join(offers, ["common", "other_size"]).select("set_key", "similarity", F.inline("offered"))
    return found.groupBy("set_key", "imdb_code", "score").agg(F.max("similarity").alias("similarity"))


def genre_set_similarity(sets: DataFrame, others: DataFrame) -> DataFrame:
    """(set_key, other_key, similarity, n) of all pairs of genre sets (set_key, genres, n) that share a genre.

    ``n`` is the number of titles of the other set.
    """
    sides = lambda s: s.select("set_key", F.size("genres").alias("size"), F.explode("genres").alias("genre_id"), "n")
    other = sides(others).withColumnsRenamed({"set_key": "other_key", "size": "other_size"})
    common = (sides(sets).drop("n").join(other, "genre_id")
                         .groupBy("set_key", "other_key", "size", "other_size", "n").agg(F.count("*").alias("both")))
    either = F.col("size") + F.col("other_size") - F.col("both")
    return common.select("set_key", "other_key", (F.col("both") / either).alias("similarity"), "n")


def best_by_pairs(pairs: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Like ``best_by_subsets``, from ``pairs`` of sets. Only sets near enough supply titles."""
    # A set is near enough if fewer than k titles are more similar than its own.
    levels = pairs.groupBy("set_key", "similarity").agg(F.sum("n").alias("n"))
    closer = F.sum("n").over(Window.partitionBy("set_key").orderBy(F.desc("similarity"))) - F.col("n")
    near = levels.select("set_key", "similarity", closer.alias("closer")).where(F.col("closer") < k)
    near = pairs.drop("n").join(near.drop("closer"), ["set_key", "similarity"])
    found = near.join(best.select(F.col("set_key").alias("other_key"), "imdb_code", "score"), "other_key")
    return found.select("set_key", "imdb_code", "score", "similarity")


def similar_titles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every title the ``k`` others most like it by genre, better-rated ones first among equals.

    Titles with equal genre sets have the same neighbours but for themselves. So sets are served
    instead of titles, each with one title more than ``k``, and each supplies only its best titles.
    """
    fact = Tables(spark, tables_dir).fact_movie.where("imdb_code is not null")
    titles = fact.groupBy("imdb_code").agg(F.array_sort(F.collect_set("genre_id")).alias("genres"),
                                           F.round(exact_mean("rating"), 6).cast("double").alias("score"))
    titles = durable(titles.where(F.size("genres") > 0).withColumn("set_key", F.array_join("genres", ",")), "titles")
    by_score = [F.desc_nulls_last("score"), F.asc("imdb_code")]
    best = top_k(titles, k + 1, by_score, partition_by=["set_key"]).drop("rank")

    sets = titles.groupBy("set_key", "genres").agg(F.count("*").alias("n"))
    small = F.size("genres") <= SUBSET_GENRES
    pairs = genre_set_similarity(sets.where(~small), sets).unionByName(genre_set_similarity(sets.where(small), sets.where(~small)))
    found = best_by_subsets(best.where(small), k + 1).unionByName(best_by_pairs(pairs, best, k + 1))

    ranked = top_k(found, k + 1, [F.desc("similarity"), *by_score], partition_by=["set_key"])
    lists = ranked.groupBy("set_key").agg(F.array_sort(F.collect_list(F.struct("rank", "imdb_code", "similarity"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["imdb_code"] != F.col("imdb_code")), 1, k)
    served = titles.select("imdb_code", "set_key").join(lists, "set_key").select("imdb_code", F.posexplode(others).alias("at", "b"))
    return served.select("imdb_code", (F.col("at") + 1).cast("bigint").alias("rank"),
                         F.col("b.imdb_code").alias("similar_code"), F.col("b.similarity").alias("similarity"))
