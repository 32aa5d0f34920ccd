"""The current state of every title ever staged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import USED_GENRE_SLOTS, genre_slot
from marquee.sources.tables import Tables

SINGLE_VALUES = {
    "title": "titleText_text",
    "type": "titleType_id",
    "certificate_rating": "certificate_rating",
    "country": "releaseDate_country_text",
    "runtime_seconds": "runtime_seconds",
    "rating": "ratingsSummary_aggregateRating",
    "votecount": "ratingsSummary_voteCount",
    "director": "directors_0_credits_0_name_nameText_text",
}
CATALOGUE_COLUMNS = [
    "imdb_code", "title", "type", "certificate_rating", "release_year", "release_month", "release_day", "country",
    "runtime_seconds", "rating", "votecount", "director", "genres", "productionBudget_amount",
    "productionBudget_currency", "worldwideGross_amount", "worldwideGross_currency", "last_seen"]


def _newest(value: Column, known: Column) -> Column:
    """``value`` of the newest row in which ``known`` holds."""
    return F.max_by(value, F.when(known, F.struct("created_at", "run_id", "src_pos")))


def current_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per title ever staged, each gap filled from the title's own earlier sightings.

    Release date parts come from one row, and so do an amount and its currency, and the genres.
    """
    genres = F.array_distinct(F.filter(F.array(*map(genre_slot, range(USED_GENRE_SLOTS))), lambda g: g.isNotNull()))
    together = {
        "release": ("releaseDate_year", ["releaseDate_year", "releaseDate_month", "releaseDate_day"]),
        "budget": ("productionBudget_budget_amount", ["productionBudget_budget_amount", "productionBudget_budget_currency"]),
        "gross": ("worldwideGross_total_amount", ["worldwideGross_total_amount", "worldwideGross_total_currency"]),
    }
    newest = Tables(spark, tables_dir).staged_titles.groupBy(F.col("id").alias("imdb_code")).agg(
        *[_newest(F.col(c), F.col(c).isNotNull()).alias(name) for name, c in SINGLE_VALUES.items()],
        *[_newest(F.struct(*columns), F.col(c).isNotNull()).alias(name) for name, (c, columns) in together.items()],
        _newest(genres, F.size(genres) > 0).alias("genres"),
        F.max("created_at").alias("last_seen"))
    parts = {"release_year": "release.releaseDate_year", "release_month": "release.releaseDate_month",
             "release_day": "release.releaseDate_day",
             "productionBudget_amount": "budget.productionBudget_budget_amount",
             "productionBudget_currency": "budget.productionBudget_budget_currency",
             "worldwideGross_amount": "gross.worldwideGross_total_amount",
             "worldwideGross_currency": "gross.worldwideGross_total_currency"}
    return newest.select(*[F.col(parts.get(c, c)).alias(c) for c in CATALOGUE_COLUMNS])
