"""Forecasts of each title's votes from its own staging history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.reshape import keep_last
from marquee.sources.tables import Tables

AHEAD_DAYS = 30


def votes_by_instant(staged: DataFrame) -> DataFrame:
    """(imdb_code, day, votes): the known votes of each title at each staged instant.

    ``day`` counts from the newest instant of the whole table, so it is 0 or negative.
    """
    votes = "ratingsSummary_voteCount"
    newest = staged.select(F.max("created_at")).scalar()
    rows = keep_last(staged.select("id", "created_at", "run_id", "src_pos", votes), ["id", "created_at"], ["run_id", "src_pos"])
    micros = lambda at: F.unix_micros(at.cast("timestamp"))
    return rows.where(F.col(votes).isNotNull()).select(
        F.col("id").alias("imdb_code"), ((micros(F.col("created_at")) - micros(newest)) / 86_400e6).alias("day"),
        F.col(votes).alias("votes"))


def line_through(day: Column, votes: Column) -> Column:
    """An aggregate with what a straight line through a title's votes needs; null votes are left out."""
    votes = votes.cast("double")
    return F.struct(F.regr_count(votes, day).alias("n"), F.regr_avgx(votes, day).alias("day"), F.regr_avgy(votes, day).alias("votes"),
                    F.regr_sxx(votes, day).alias("xx"), F.regr_sxy(votes, day).alias("xy"), F.regr_syy(votes, day).alias("yy"))


def extend(line: Column, day: Column) -> tuple[Column, Column, Column]:
    """(forecast, low, high) for ``day``; all null without any votes.

    The band holds about nine in ten outcomes if votes scatter evenly around the line. With one or
    two instants the scatter cannot be seen, and the root of the votes stands for it. One square day
    is added to the spread of the days, so two instants an hour apart say next to nothing of growth.
    """
    days = line["xx"] + 1
    slope = line["xy"] / days
    free = F.greatest(line["n"] - 2, F.lit(1))
    left = F.greatest(line["yy"] - line["xy"] * slope, F.lit(0.0)) / free
    scatter = F.when(line["n"] > 2, left).otherwise(F.greatest(line["votes"], F.lit(1.0)))
    away = day - line["day"]
    # 90 % points of Student's t: 6.3 with one degree of freedom, falling to 1.645.
    width = (1.645 + 1.5 / free + 3.2 / (free * free)) * F.sqrt(scatter * (1 + 1 / line["n"] + away * away / days))
    middle = line["votes"] + slope * away
    at_least_0 = lambda value: F.when(line["n"] > 0, F.greatest(value, F.lit(0.0)))
    return at_least_0(middle), at_least_0(middle - width), at_least_0(middle + width)


def forecast_votes(spark: SparkSession, tables_dir: str, ahead_days: int = AHEAD_DAYS) -> DataFrame:
    """Each title's votes ``ahead_days`` after the newest run, and its newest votes as forecast before them.

    Both come from a straight line through the title's own votes, so no other title's later votes
    slip into the look back. A title has one row per instant, which bounds its window.
    """
    seen = votes_by_instant(Tables(spark, tables_dir).staged_titles)
    seen = seen.withColumn("last_day", F.max("day").over(Window.partitionBy("imdb_code")))
    day, votes = F.col("day"), F.col("votes")
    lines = seen.groupBy("imdb_code", "last_day").agg(
        F.max(F.when(day == F.col("last_day"), votes)).alias("last_votes"),
        line_through(day, F.when(day < F.col("last_day"), votes)).alias("earlier"), line_through(day, votes).alias("whole"))
    back, ahead = extend(F.col("earlier"), F.col("last_day")), extend(F.col("whole"), F.lit(float(ahead_days)))
    named = lambda kind, values: [v.alias(f"{kind}_{part}") for v, part in zip(values, ("votes", "low", "high"))]
    return lines.select("imdb_code", "last_votes", *named("backtest", back), *named("forecast", ahead))
