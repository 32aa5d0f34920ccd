"""Jobs on each title's current rows: those of the newest run in which it was staged with a genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.keys import md5_hex
from marquee.functions.movie import scale_millions
from marquee.plans.transform.cleaning import RUN_GROUP, clean_rows
from marquee.schemas import FACT_KEY, LOOKUP_DIMS
from marquee.session import durable, scratch_path
from marquee.sources.tables import Tables
from marquee.sources.warehouse import Warehouse


def current_rows(staged: DataFrame) -> DataFrame:
    """Cleaned rows of each title's newest run; every run is cleaned alone.

    After cleaning, a title has at most seven rows in a run, so the window's groups stay small.
    """
    run = F.struct("created_at", "run_id")
    newest = F.max(run).over(Window.partitionBy("imdb_code"))
    return clean_rows(staged, RUN_GROUP).withColumn("newest", newest).where(F.col("newest") == run).drop("newest")


def rates_at(moments: DataFrame, rates: DataFrame) -> DataFrame:
    """``moments`` (currency, at) with ``rate``: the newest one published at or before ``at``, or null.

    Rates and moments are put in one order per currency and the last rate is carried forward, so
    the work grows with their number, not with the number of pairs.
    """
    published = rates.select("currency", F.col("published_at").alias("at"), F.col("usd_per_unit").alias("rate"), F.lit(0).alias("asked"))
    asked = moments.select("currency", "at", F.lit(None).cast("double").alias("rate"), F.lit(1).alias("asked"))
    order = Window.partitionBy("currency").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    known = published.unionByName(asked).withColumn("rate", F.last("rate", ignorenulls=True).over(order))
    return known.where("asked = 1").select("currency", "at", "rate")


def currency_adjusted_budget_vs_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean worldwide gross and production budget per genre in millions of US dollars.

    Amounts are converted at the newest rate published when their run was staged. An unknown
    amount counts as 0; an amount without a rate is left out.
    """
    t = Tables(spark, tables_dir)
    amounts = ["worldwideGross", "productionBudget"]
    rows = durable(current_rows(t.staged_titles).select(
        "genre", "created_at", *[f"{a}_{part}" for a in amounts for part in ("amount", "currency")]), "current-rows")
    currencies = F.explode(F.array(*[f"{a}_currency" for a in amounts])).alias("currency")
    moments = rows.select(currencies, F.col("created_at").alias("at")).where("currency <> 'USD'").distinct()
    rates = durable(rates_at(moments, t.read("exchange_rates")), "rates")  # one row per run and currency
    for a in amounts:
        rate = rates.select(F.col("currency").alias(f"{a}_currency"), F.col("at").alias("created_at"), F.col("rate").alias(f"{a}_rate"))
        rows = rows.join(rate, [f"{a}_currency", "created_at"], "left")

    def dollars(a: str) -> Column:
        amount, currency = F.col(f"{a}_amount"), F.col(f"{a}_currency")
        return F.when((amount == 0) | (currency == "USD"), amount).otherwise(amount * F.col(f"{a}_rate"))

    return rows.groupBy("genre").agg(*[scale_millions(F.avg(dollars(a))).alias(f"average_{a}_million_usd") for a in amounts])


def flag_stale(fact: DataFrame, current: DataFrame) -> DataFrame:
    """``fact`` with ``stale``: whether a row matches no key in ``current`` while another row of its title does."""
    matched = current.select(*FACT_KEY).distinct().withColumn("matches", F.lit(True))
    titles = fact.join(matched, FACT_KEY, "left_semi").select("imdb_code").distinct().withColumn("known", F.lit(True))
    flagged = fact.join(matched, FACT_KEY, "left").join(titles, "imdb_code", "left")
    return flagged.select(*fact.columns, (F.col("matches").isNull() & F.col("known").isNotNull()).alias("stale"))


def retire_stale_facts(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Remove fact rows left behind when a title's genre, country or director changed; returns those rows.

    No title loses all its rows, and titles that were never staged keep theirs. Only the buckets
    that hold a stale row are written again.
    """
    wh = Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"), seed=tables_dir)
    ids = [md5_hex(text).alias(ident) for text, ident in LOOKUP_DIMS.values()]
    current = durable(current_rows(wh.read("staged_titles")).select("imdb_code", *ids), "current-keys")
    stale = durable(flag_stale(wh.read("fact_movie"), current).where("stale").select(
        "row_id", "imdb_code", "genre_id", "country_id", "director_id"), "stale-facts")
    if not wh.written("fact_movie"):
        wh.replace("fact_movie", flag_stale(wh.read("fact_movie"), current).where("not stale"))
    elif buckets := wh.touched("fact_movie", stale):
        wh.rewrite_buckets("fact_movie", flag_stale(wh.read_buckets("fact_movie", buckets), current).where("not stale"))
    return stale
