"""What the warehouse held after each staged run, found without loading the runs one by one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.transform.cleaning import RUN_GROUP, clean_rows
from marquee.plans.transform.jobs import build_star
from marquee.schemas import FACT_KEY, FACT_MEASURES, STAGING_COLUMNS
from marquee.sources.tables import read_table

RUN_ORDER = ["created_at", "run_id"]


def fact_versions(fact: DataFrame, measures: Sequence[str] = tuple(FACT_MEASURES)) -> DataFrame:
    """Fact rows of several runs, reduced to those that insert a row of the warehouse or change its ``measures``.

    ``measures`` holds the row's new values and ``previous`` those before, null for an insert. A key
    has at most one row per run, which bounds its window by the number of runs.
    """
    earlier = Window.partitionBy(*FACT_KEY).orderBy(*RUN_ORDER)
    rows = fact.select(*FACT_KEY, *RUN_ORDER, F.struct(*measures).alias("measures"))
    rows = rows.withColumn("previous", F.lag("measures").over(earlier))
    return rows.where(~F.col("measures").eqNullSafe(F.col("previous")))


def staged_fact_versions(staged: DataFrame, measures: Sequence[str] = tuple(FACT_MEASURES)) -> DataFrame:
    """The fact versions left by all staged runs, each cleaned on its own and merged in order."""
    return fact_versions(build_star(clean_rows(staged.select(*STAGING_COLUMNS), RUN_GROUP)).fact_movie, measures)


def fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each warehouse fact row, so that the fact can be read as of any time.

    The rows valid at a time t are those with ``valid_from <= t`` and ``valid_to`` null or after t.
    """
    later = Window.partitionBy(*FACT_KEY).orderBy(*RUN_ORDER)
    versions = staged_fact_versions(read_table(spark, tables_dir, "staged_titles"))
    return versions.select(
        "imdb_code", "genre_id", "country_id", "director_id", F.col("run_id").alias("first_run_id"),
        F.col("created_at").alias("valid_from"), F.lead("created_at").over(later).alias("valid_to"), "measures.*")


def _change(measure: str) -> tuple[Column, Column]:
    """By how much one version changes a measure's sum and its number of known values."""
    now, before = F.col(f"measures.{measure}"), F.col(f"previous.{measure}")
    value = lambda x: F.coalesce(x.cast("decimal(28,14)"), F.lit(0).cast("decimal(28,14)"))
    return value(now) - value(before), now.isNotNull().cast("long") - before.isNotNull().cast("long")


def kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline numbers of the whole warehouse after each staged run.

    Each run is reduced to what it adds to the sums and counts, and these are summed up over the
    runs. So the fact is never read again for a later run. The running sums see one row per run.
    A title is new in the run of its first version, which is found where its rows already lie.
    """
    staged = read_table(spark, tables_dir, "staged_titles")
    measures = ["rating", "runtime", "votecount"]
    first = F.row_number().over(Window.partitionBy("imdb_code").orderBy(*RUN_ORDER)) == 1
    versions = staged_fact_versions(staged, measures).withColumn("new_title", first.cast("long"))
    changes = versions.groupBy("run_id").agg(F.sum("new_title").alias("titles"), *[
        F.sum(part).alias(f"{measure}_{name}") for measure in measures for name, part in zip(("sum", "n"), _change(measure))])

    so_far = Window.orderBy(*RUN_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    runs = staged.select(*RUN_ORDER).distinct().join(changes, "run_id", "left")
    sums = runs.select(*RUN_ORDER, total("titles").alias("titles"),
                       *[total(f"{m}_{part}").alias(f"{m}_{part}") for m in measures for part in ("sum", "n")])
    mean = lambda m: F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_sum").cast("double") / F.col(f"{m}_n"))
    return sums.select(
        "run_id", "created_at", F.col("titles").cast("bigint").alias("total_movies"), mean("rating").alias("average_rating"),
        mean("runtime").alias("average_runtime"), F.when(F.col("votecount_n") > 0, F.col("votecount_sum").cast("bigint")).alias("total_votes"))
