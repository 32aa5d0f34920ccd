"""Transform queries over the staging table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.keys import sha256_hex
from marquee.operators.audit import AuditLog
from marquee.operators.build import build_dimension, details_dim, fact_rows, lookup_dim, lookup_dims_tagged
from marquee.operators.reshape import newest_batch
from marquee.plans.transform.cleaning import (
    BATCH_GROUP,
    RUN_GROUP,
    clean_rows,
    fill_dates,
    fill_statistics,
    genre_rows,
)
from marquee.session import durable, scratch_path
from marquee.sources.tables import Tables
from marquee.sources.warehouse import Warehouse


@dataclass
class StarBatch:
    """The star of one cleaned batch: four dimensions and the fact rows, plus the clean rows."""

    clean: DataFrame
    dim_genre: DataFrame
    dim_director: DataFrame
    dim_country: DataFrame
    dim_details: DataFrame
    fact_movie: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def build_star(clean: DataFrame) -> StarBatch:
    """Dimensions and fact rows of cleaned rows."""
    return StarBatch(clean=clean, dim_genre=lookup_dim(clean, "genre"), dim_director=lookup_dim(clean, "director"),
                     dim_country=lookup_dim(clean, "country"), dim_details=details_dim(clean),
                     fact_movie=fact_rows(clean))


def clean_newest(staged: DataFrame) -> DataFrame:
    """The newest batch cleaned as one group (runs sharing the newest instant together)."""
    return clean_rows(newest_batch(staged), BATCH_GROUP)


def unpivot_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's titles (last row per title) as one row per genre slot 0-6, keeping the slot."""
    rows = genre_rows(Tables(spark, tables_dir).staged_titles, RUN_GROUP, ["src_pos"])
    return rows.select("run_id", "src_pos", F.col("id").alias("imdb_code"), "genre_pos", "genre")


def batch_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the statistics that fill missing rating, runtime and currencies."""
    rows = genre_rows(Tables(spark, tables_dir).staged_titles, RUN_GROUP, [
        "created_at", "ratingsSummary_aggregateRating", "runtime_seconds", "productionBudget_budget_currency",
        "worldwideGross_total_currency"])
    stats = fill_statistics(rows, RUN_GROUP)
    stamps = rows.groupBy("run_id").agg(F.max("created_at").alias("created_at"))
    return stats.join(stamps, "run_id").select(
        "run_id", "created_at", "fill_rating", "fill_runtime", "fill_budget_currency", "fill_gross_currency")


def forward_fill_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release dates filled down each run's genre rows in (genre_pos, src_pos) order."""
    rows = genre_rows(Tables(spark, tables_dir).staged_titles, RUN_GROUP,
                      ["src_pos", "releaseDate_year", "releaseDate_month", "releaseDate_day"])
    return fill_dates(rows, RUN_GROUP).select(
        "run_id", F.col("id").alias("imdb_code"), "genre_pos", "genre", "release_year", "release_month", "release_day")


def clean_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest batch cleaned into title-by-genre rows with filled values and fixed types."""
    return clean_newest(Tables(spark, tables_dir).staged_titles)


def build_lookup_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre, country and director values of the newest batch with their MD5 ids."""
    return lookup_dims_tagged(clean_newest(Tables(spark, tables_dir).staged_titles))


def build_details_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct title details of the newest batch."""
    return details_dim(clean_newest(Tables(spark, tables_dir).staged_titles))


def build_director_dim_sha256(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest batch's director dimension keyed by a caller-chosen function, here SHA-256."""
    clean = clean_newest(Tables(spark, tables_dir).staged_titles)
    return build_dimension(clean, ["director"], "director_key", sha256_hex)


def transform_newest(wh: Warehouse, log: AuditLog) -> tuple[StarBatch, str]:
    """Clean the newest staged batch of ``wh`` once (materialized) and build its star.

    Logs a ``transform`` row with the number of cleaned rows (or a failed row, then raises).
    Returns the star and the run id it is logged under (the smallest run id of the batch).
    """
    batch = newest_batch(wh.read("staged_titles"))
    run_id = batch.select(F.min("run_id").alias("r")).first()["r"]
    log.assign_run(run_id)
    with log.stage(run_id, "transform") as st:
        clean = durable(clean_rows(batch, BATCH_GROUP))
        st.count_rows = clean.count()
    return build_star(clean), run_id


def transform_batch(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Fact rows of the newest batch keyed by dimension hashes (row ids are random UUIDs).

    The four dimensions are built alongside (``transform_newest``) and the stage is logged in
    the audit log of ``warehouse_dir`` (a scratch warehouse over ``tables_dir`` by default).
    """
    wh = Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"), seed=tables_dir)
    log = AuditLog(spark)
    try:
        star, _ = transform_newest(wh, log)
    finally:
        if log.entries:
            wh.append("etl_log", log.rows())
    return star.fact_movie
