"""How titles change across staged runs: votes, ratings, details and the newest run's diff.

Each title is first reduced to one sighting per run (its row with the greatest src_pos). The
per-title windows then hold one row per run the title appears in, so their size is bounded by
the number of runs, not by how many copies of a title a response carries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k
from marquee.operators.reshape import differs, keep_last
from marquee.schemas import STAGED_LEAF_NAMES, STAGING_COLUMNS
from marquee.sources.tables import Tables

RUN_ORDER = ["created_at", "run_id"]


def sightings(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (run, title): the title's row with the greatest src_pos in that run.

    Only ``columns`` (default all) are carried, so the scan reads just those.
    """
    wanted = STAGING_COLUMNS if columns is None else list(dict.fromkeys(["run_id", "id", "src_pos", *columns]))
    return keep_last(staged.select(*wanted), ["run_id", "id"], ["src_pos"])


def vote_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: runs seen, votes at the first and last sighting, and the change."""
    seen = sightings(Tables(spark, tables_dir).staged_titles, ["created_at", "ratingsSummary_voteCount"])
    visit = F.struct(*[F.col(c) for c in RUN_ORDER], F.col("ratingsSummary_voteCount").alias("votes"))
    per_title = seen.groupBy("id").agg(F.count("*").alias("runs_seen"),
                                       F.min(visit).alias("first"), F.max(visit).alias("last"))
    return per_title.select(
        F.col("id").alias("imdb_code"), "runs_seen",
        F.col("first.run_id").alias("first_run_id"), F.col("first.votes").alias("first_votes"),
        F.col("last.run_id").alias("last_run_id"), F.col("last.votes").alias("last_votes"),
        (F.col("last.votes") - F.col("first.votes")).alias("vote_change"))


def rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run in which a title's rating differs from its previous sighting (null vs value differs)."""
    seen = sightings(Tables(spark, tables_dir).staged_titles, ["created_at", "ratingsSummary_aggregateRating"]).select(
        "id", "run_id", "created_at", F.col("ratingsSummary_aggregateRating").alias("rating"))
    w = Window.partitionBy("id").orderBy(*RUN_ORDER)
    with_prev = (seen.withColumn("previous_rating", F.lag("rating").over(w))
                 .withColumn("_nth", F.row_number().over(w)))
    changed = with_prev.where((F.col("_nth") > 1) & differs(F.col("previous_rating"), F.col("rating")))
    return changed.select(F.col("id").alias("imdb_code"), "run_id", "created_at", "previous_rating", "rating")


def batch_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles added, removed or changed between the newest run and the run before it.

    'changed' means any staged leaf differs (null equals null, text compared exactly).
    """
    staged = Tables(spark, tables_dir).staged_titles.select(*STAGING_COLUMNS)
    runs = staged.select("run_id", "created_at").distinct()
    newest_two = top_k(runs, 2, [F.col("created_at").desc(), F.col("run_id").desc()], rank_col="_age")
    # Two rows at most: a proven bound for the broadcast.
    rows = sightings(staged.join(F.broadcast(newest_two.select("run_id", "_age")), "run_id", "left_semi"))
    rows = rows.join(F.broadcast(newest_two.select("run_id", "_age")), "run_id")
    leaves = [c for c in STAGED_LEAF_NAMES if c != "id"]
    new = rows.where(F.col("_age") == 1).select("id", *[F.col(c).alias(f"n_{c}") for c in leaves],
                                                 F.lit(True).alias("_in_new"))
    old = rows.where(F.col("_age") == 2).select("id", *[F.col(c).alias(f"o_{c}") for c in leaves],
                                                 F.lit(True).alias("_in_old"))
    both = new.join(old, "id", "full")
    any_diff = reduce(lambda a, b: a | b, [differs(F.col(f"n_{c}"), F.col(f"o_{c}")) for c in leaves])
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(any_diff, "changed"))
    return both.select(F.col("id").alias("imdb_code"), change.alias("change")).where(F.col("change").isNotNull())


def details_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each title's (name, type, certificate), each valid until the next version starts.

    A version is a maximal stretch of consecutive runs with equal values (nulls equal); a value
    that comes back later opens a new version.
    """
    seen = sightings(Tables(spark, tables_dir).staged_titles,
                     ["created_at", "titleText_text", "titleType_id", "certificate_rating"]).select(
        "id", "run_id", "created_at", F.col("titleText_text").alias("title"),
        F.col("titleType_id").alias("type"), "certificate_rating")
    w = Window.partitionBy("id").orderBy(*RUN_ORDER)
    values = ["title", "type", "certificate_rating"]
    changed = reduce(lambda a, b: a | b, [differs(F.lag(c).over(w), F.col(c)) for c in values])
    starts = (seen.withColumn("_nth", F.row_number().over(w)).withColumn("_changed", changed)
              .where((F.col("_nth") == 1) | F.col("_changed")))
    return starts.select(
        F.col("id").alias("imdb_code"), F.col("run_id").alias("first_run_id"), *values,
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(w).alias("valid_to"))
