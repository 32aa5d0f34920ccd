"""Data-quality findings in staging that would distort cleaning or rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.reshape import drop_copies
from marquee.plans.staging.batches import newest_titles
from marquee.sources.tables import Tables

LONG_TITLE_CHARS = 200


def runtime_outliers(spark: SparkSession, tables_dir: str, min_minutes: float = 1.0,
                     max_minutes: float = 600.0) -> DataFrame:
    """Staged rows whose runtime is below ``min_minutes`` or above ``max_minutes``.

    Implausible runtimes (0 seconds, ten hours) shift the median used to fill missing runtimes
    and the short/long split of the dashboard. Each stored row counts once.
    """
    staged = drop_copies(Tables(spark, tables_dir).staged_titles.select(
        "run_id", "src_pos", "id", "runtime_seconds"), ["run_id", "src_pos"])
    minutes = F.col("runtime_seconds") / F.lit(60.0)
    return (staged.where((minutes < min_minutes) | (minutes > max_minutes))
                  .select("run_id", "src_pos", F.col("id").alias("imdb_code"), "runtime_seconds"))


def title_text_issues(spark: SparkSession, tables_dir: str, max_chars: int = LONG_TITLE_CHARS) -> DataFrame:
    """Newest-batch titles whose text would split or merge titles in rankings grouped by text.

    Issues: 'surrounding_space' (leading or trailing spaces), 'empty', 'too_long' (more than
    ``max_chars`` characters). A title may report several issues.
    """
    titles = newest_titles(Tables(spark, tables_dir).staged_titles).select(
        F.col("id").alias("imdb_code"), F.col("titleText_text").alias("title"))
    checks = F.array(
        F.when(F.col("title") != F.trim(F.col("title")), F.lit("surrounding_space")),
        F.when(F.col("title") == "", F.lit("empty")),
        F.when(F.char_length("title") > max_chars, F.lit("too_long")))
    return (titles.select("imdb_code", "title", F.explode(checks).alias("issue"))
                  .where(F.col("issue").isNotNull()))
