"""Cleaning staged titles into title-by-genre rows, as the warehouse load expects them.

A cleaning group is the unit whose statistics and forward fill are shared: the newest batch
(every run stamped with the newest instant) for the regular job, or a single run when runs are
replayed one by one. Within a group each title keeps one staged row, the one with the greatest
(src_pos, run_id); each of its first seven genre slots becomes a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.movie import runtime_minutes
from marquee.operators.impute import exact_median_of, forward_fill, group_statistics, mean_of, mode_of
from marquee.operators.reshape import keep_last, slot_array, unpivot_slots
from marquee.schemas import CLEAN_COLUMNS, STAGING_COLUMNS, USED_GENRE_SLOTS, genre_slot

DATE_PARTS = ["release_year", "release_month", "release_day"]
UNKNOWN = "Unknown"
NOT_RATED = "Not Rated"


GENRE_SLOT_COLUMNS = [genre_slot(i) for i in range(USED_GENRE_SLOTS)]
# Staging columns that cleaning reads (the rest are never used downstream).
CLEAN_INPUTS = ["id", "run_id", "created_at", "src_pos", "titleText_text", "titleType_id", "certificate_rating",
                "releaseDate_year", "releaseDate_month", "releaseDate_day", "releaseDate_country_text",
                "runtime_seconds", "ratingsSummary_aggregateRating", "ratingsSummary_voteCount",
                "directors_0_credits_0_name_nameText_text", "productionBudget_budget_amount",
                "productionBudget_budget_currency", "worldwideGross_total_amount", "worldwideGross_total_currency",
                *GENRE_SLOT_COLUMNS]


def title_rows(staged: DataFrame, group: Sequence[str], columns: Sequence[str] = tuple(STAGING_COLUMNS)) -> DataFrame:
    """One staged row per title and cleaning group: the greatest (src_pos, run_id).

    Only ``columns`` are carried, so the scan reads just those.
    """
    order = ["src_pos", "run_id"] if "run_id" not in group else ["src_pos"]
    wanted = list(dict.fromkeys([*group, "id", *order, *columns]))
    return keep_last(staged.select(*wanted), [*group, "id"], order)


def genre_rows(staged: DataFrame, group: Sequence[str], columns: Sequence[str] = tuple(CLEAN_INPUTS)) -> DataFrame:
    """Each kept title row turned into one row per genre slot 0-6 (genre, genre_pos)."""
    titles = title_rows(staged, group, list(dict.fromkeys([*columns, *GENRE_SLOT_COLUMNS])))
    keep = [c for c in titles.columns if not c.startswith("genres_genres_")]
    return unpivot_slots(titles, GENRE_SLOT_COLUMNS, "genre_pos", "genre", keep)


def fill_statistics(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: mean rating, exact median runtime in minutes, modal currencies.

    Taken over genre rows, so a title weighs once per genre.
    """
    return group_statistics(rows, group, {
        "fill_rating": mean_of("ratingsSummary_aggregateRating"),
        "fill_runtime": exact_median_of(runtime_minutes("runtime_seconds")),
        "fill_budget_currency": mode_of("productionBudget_budget_currency"),
        "fill_gross_currency": mode_of("worldwideGross_total_currency"),
    })


def fill_dates(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Forward-fill release year, month and day down each group in (genre_pos, src_pos, run_id) order."""
    named = rows.withColumnsRenamed({"releaseDate_year": "release_year", "releaseDate_month": "release_month",
                                     "releaseDate_day": "release_day"})
    fine = ["src_pos"] if "run_id" in group else ["src_pos", "run_id"]
    return forward_fill(named, DATE_PARTS, group, ["genre_pos"], fine)


def slot_rows(staged: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Like ``genre_rows``, without the genres' texts, which are long to move."""
    slots = F.transform(slot_array(GENRE_SLOT_COLUMNS), lambda e: e["pos"].cast("tinyint"))
    order = ["src_pos", "run_id"]
    titles = keep_last(staged.select(*dict.fromkeys([*group, "id", *order, *columns]), slots.alias("slots")),
                       [*group, "id"], [c for c in order if c not in group])
    return titles.select(*[c for c in titles.columns if c != "slots"], F.explode(F.col("slots").cast("array<bigint>")).alias("genre_pos"))


def missing_dates(staged: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group, id, dates) of the titles that lack a part of their date: its filled parts in each genre slot."""
    parts = ["releaseDate_year", "releaseDate_month", "releaseDate_day"]
    lacking = ~F.forall(F.array(*parts), lambda part: part.isNotNull())
    rows = slot_rows(staged, group, parts).withColumn("lacking", lacking)
    filled = fill_dates(rows.withColumn("id", F.when(F.col("lacking"), F.col("id"))), group).where("lacking")
    return filled.groupBy(*group, "id").agg(F.collect_list(F.struct("genre_pos", *DATE_PARTS)).alias("dates"))


def clean_rows(staged: DataFrame, group: Sequence[str]) -> DataFrame:
    """Cleaned title-by-genre rows of ``staged``, one cleaning group per distinct ``group`` value.

    Whole rows are moved once, to the other rows of their title. All rows of a title then lie
    together, whatever their group, so that later steps by title need not move them again.
    Statistics and missing dates are found from the few columns they need.
    """
    group = list(group)
    stats = fill_statistics(slot_rows(staged, group, [
        "ratingsSummary_aggregateRating", "runtime_seconds", "productionBudget_budget_currency", "worldwideGross_total_currency"]), group)
    # A title's filled dates travel as one more row of it, which its last staged row takes over.
    # They are only moved for callers that read dates, so nothing else may depend on them.
    rows = staged.select(*CLEAN_INPUTS, F.lit(True).alias("staged")).unionByName(
        missing_dates(staged, group), allowMissingColumns=True).repartition("id")
    title = Window.partitionBy(*group, "id")
    last = title.orderBy(F.col("staged").isNull(), *[F.desc_nulls_last(c) for c in ("src_pos", "run_id") if c not in group])
    everywhere = last.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({"at": F.row_number().over(last), "dates": F.max("dates").over(everywhere)}).where("at = 1")
    rows = unpivot_slots(rows, GENRE_SLOT_COLUMNS, "genre_pos", "genre", [c for c in rows.columns if c not in GENRE_SLOT_COLUMNS])
    date = F.filter("dates", lambda d: d["genre_pos"] == F.col("genre_pos"))[0]
    rows = rows.withColumn("date", date).withColumns({
        part: F.coalesce(staged_part, F.col(f"date.{part}"))
        for part, staged_part in zip(DATE_PARTS, (F.col("releaseDate_year"), F.col("releaseDate_month"), F.col("releaseDate_day")))})
    dated = rows.join(F.broadcast(stats), group, "left")  # one row per group
    c = F.col
    return dated.select(
        "run_id", "created_at",
        c("id").alias("imdb_code"),
        F.coalesce(c("titleText_text"), F.lit(UNKNOWN)).alias("title"),
        F.coalesce(c("titleType_id"), F.lit(UNKNOWN)).alias("type"),
        F.coalesce(c("certificate_rating"), F.lit(NOT_RATED)).alias("certificate_rating"),
        *DATE_PARTS,
        F.coalesce(c("releaseDate_country_text"), F.lit(UNKNOWN)).alias("country"),
        F.coalesce(runtime_minutes("runtime_seconds"), c("fill_runtime")).cast("bigint").alias("runtime"),
        F.coalesce(c("ratingsSummary_aggregateRating"), c("fill_rating")).alias("rating"),
        c("ratingsSummary_voteCount").alias("votecount"),
        F.coalesce(c("directors_0_credits_0_name_nameText_text"), F.lit(UNKNOWN)).alias("director"),
        F.coalesce(c("productionBudget_budget_amount"), F.lit(0.0)).alias("productionBudget_amount"),
        F.coalesce(c("productionBudget_budget_currency"), c("fill_budget_currency")).alias("productionBudget_currency"),
        F.coalesce(c("worldwideGross_total_amount"), F.lit(0.0)).alias("worldwideGross_amount"),
        F.coalesce(c("worldwideGross_total_currency"), c("fill_gross_currency")).alias("worldwideGross_currency"),
        "genre",
    ).select(*CLEAN_COLUMNS)


BATCH_GROUP = ["created_at"]  # runs sharing the newest instant form one batch
RUN_GROUP = ["run_id"]
