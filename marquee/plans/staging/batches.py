"""The newest staged batch and per-run profiles of the staging table and landed feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.reshape import drop_copies, keep_last, newest_batch
from marquee.schemas import GENRE_SLOTS, STAGED_LEAF_NAMES, STAGING_COLUMNS, USED_GENRE_SLOTS, genre_slot
from marquee.sources.tables import Tables

RUN_COPY_KEY = ["run_id", "src_pos"]


def newest_staged(staged: DataFrame) -> DataFrame:
    """Rows of the newest batch (greatest created_at), each staged row once."""
    return drop_copies(newest_batch(staged.select(*STAGING_COLUMNS)), RUN_COPY_KEY)


def newest_titles(staged: DataFrame) -> DataFrame:
    """One row per title of the newest batch: its row with the greatest (src_pos, run_id)."""
    return keep_last(newest_batch(staged.select(*STAGING_COLUMNS)), ["id"], ["src_pos", "run_id"])


def latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging row of the newest batch, unchanged; runs sharing the newest instant all count."""
    return newest_staged(Tables(spark, tables_dir).staged_titles)


def latest_run_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run or runs that make up the newest batch, with their stamp."""
    staged = Tables(spark, tables_dir).staged_titles.select("run_id", "created_at")
    return newest_batch(staged).distinct()


def staging_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: stamp, rows, distinct titles, and titles with no genre (they vanish from the star)."""
    staged = drop_copies(Tables(spark, tables_dir).staged_titles, RUN_COPY_KEY)
    has_genre = F.greatest(*[F.col(genre_slot(i)).isNotNull() for i in range(USED_GENRE_SLOTS)])
    per_title = staged.groupBy("run_id", "id").agg(
        F.max("created_at").alias("created_at"), F.count("*").alias("n"), F.max(has_genre).alias("has_genre"))
    return per_title.groupBy("run_id").agg(
        F.max("created_at").alias("created_at"),
        F.sum("n").alias("row_count"),
        F.count("*").alias("title_count"),
        F.count(F.when(~F.col("has_genre"), 1)).alias("no_genre_titles"))


def duplicate_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_id, src_pos) pairs stored more than once, e.g. a batch appended twice by a retry."""
    staged = Tables(spark, tables_dir).staged_titles
    return (staged.groupBy("run_id", "src_pos").agg(F.count("*").alias("copies"))
                  .where(F.col("copies") > 1))


def staging_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and staging column: missing values and rows.

    One aggregation per run counts nulls of all columns at once; only the small per-run result
    is unpivoted into rows.
    """
    staged = drop_copies(Tables(spark, tables_dir).staged_titles, RUN_COPY_KEY)
    counts = staged.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in STAGED_LEAF_NAMES])
    stacked = counts.unpivot(["run_id", "row_count"], STAGED_LEAF_NAMES, "column_name", "null_count")
    return stacked.select("run_id", "column_name", "null_count", "row_count")


def _micros(column: str) -> Column:
    """Microseconds of a zone-free timestamp since 1970, the same in every session time zone."""
    return F.expr(f"CAST(CAST(CAST({column} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ'1970-01-01' AS INTERVAL SECOND)"
                  " AS DECIMAL(18,6)) * 1000000").cast("bigint")


def feed_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch: fetch and landing time, delay, size, repeated landings and lateness.

    A batch is late when another batch was fetched later but landed earlier. The check runs a
    running minimum over the one-row-per-batch summary, never pairing batches.
    """
    feed = Tables(spark, tables_dir).feed_records.select("batch_id", "fetched_at", "landed_at", "src_pos")
    per_pos = feed.groupBy("batch_id", "src_pos").agg(
        F.min("fetched_at").alias("fetched_at"), F.min("landed_at").alias("landed_at"), F.count("*").alias("n"))
    batches = per_pos.groupBy("batch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("row_count"),
        F.max("n").alias("landings"))
    # Batches ordered by fetch time, newest first: the earliest landing among strictly newer fetches.
    newer = Window.orderBy(F.col("_fetch_key")).rangeBetween(Window.unboundedPreceding, -1)
    flagged = (batches.withColumn("_fetch_key", -_micros("fetched_at"))
               .withColumn("_newer_landing", F.min("landed_at").over(newer)))
    return flagged.select(
        "batch_id", "fetched_at", "landed_at",
        ((_micros("landed_at") - _micros("fetched_at")) / F.lit(1e6)).alias("lag_seconds"),
        "row_count", "landings",
        F.coalesce(F.col("_newer_landing") < F.col("landed_at"), F.lit(False)).alias("late"))


def genre_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre texts that differ from another only by letter case or surrounding spaces."""
    t = Tables(spark, tables_dir)
    staged = drop_copies(t.staged_titles.select(*RUN_COPY_KEY, *[genre_slot(i) for i in range(GENRE_SLOTS)]),
                         RUN_COPY_KEY)
    slots = staged.select(F.explode(F.array(*[F.col(genre_slot(i)) for i in range(GENRE_SLOTS)])).alias("genre"))
    staged_counts = slots.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count("*").alias("staged_count"))
    in_dim = t.dim_genre.select("genre").distinct().withColumn("in_dim", F.lit(True))
    texts = (staged_counts.join(in_dim, "genre", "full")
             .select("genre", F.coalesce("staged_count", F.lit(0)).cast("bigint").alias("staged_count"),
                     F.coalesce("in_dim", F.lit(False)).alias("in_dim"))
             .withColumn("normalized", F.lower(F.trim(F.col("genre")))))
    shared = (texts.groupBy("normalized").agg(F.count("*").alias("_variants"))
              .where(F.col("_variants") > 1).select("normalized"))
    return texts.join(shared, "normalized", "left_semi").select("genre", "normalized", "staged_count", "in_dim")


def non_usd_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget and gross amounts of the newest batch not in US dollars (null currency included)."""
    titles = newest_titles(Tables(spark, tables_dir).staged_titles)
    kinds = [("budget", "productionBudget_budget_amount", "productionBudget_budget_currency"),
             ("gross", "worldwideGross_total_amount", "worldwideGross_total_currency")]
    entries = F.array(*[F.struct(F.lit(k).alias("amount_kind"), F.col(a).alias("amount"), F.col(c).alias("currency"))
                        for k, a, c in kinds])
    rows = titles.select(F.col("id").alias("imdb_code"), F.explode(entries).alias("e")).select("imdb_code", "e.*")
    return rows.where(F.col("amount").isNotNull() & ~F.col("currency").eqNullSafe(F.lit("USD")))
