"""Referential and key checks of the star, a key repair, and approximate statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.keys import md5_hex
from marquee.operators.star import with_lookup
from marquee.schemas import FACT_COLUMNS, FACT_KEY, LOOKUP_DIMS
from marquee.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch: 3% is six standard deviations.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: ranks within 1/10000 of the target.
QUANTILE_ACCURACY = 10000


def _dims(t: Tables) -> dict[str, DataFrame]:
    return {"genre": t.dim_genre, "country": t.dim_country, "director": t.dim_director}


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose genre, country, director or details reference resolves to nothing.

    One pass over the fact: each reference is left-joined to its dimension's distinct ids with
    a presence flag, and the unmatched references are emitted as rows.
    """
    t = Tables(spark, tables_dir)
    rows = t.fact_movie.select("row_id", "genre_id", "country_id", "director_id", "imdb_code")
    refs = [(name, ident, _dims(t)[name].select(ident)) for name, (_, ident) in LOOKUP_DIMS.items()]
    refs.append(("details", "imdb_code", t.dim_details.select("imdb_code")))
    found = []
    for name, ident, ids in refs:
        rows = rows.join(ids.distinct().withColumn(f"_has_{name}", F.lit(True)), ident, "left")
        found.append(F.when(F.col(f"_has_{name}").isNull(),
                            F.struct(F.lit(name).alias("reference"), F.col(ident).alias("value"))))
    missing = rows.select("row_id", F.explode(F.filter(F.array(*found), lambda m: m.isNotNull())).alias("m"))
    return missing.select("row_id", "m.reference", "m.value")


def duplicate_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-part fact keys held by more than one row (null parts group together)."""
    fact = Tables(spark, tables_dir).fact_movie
    return (fact.groupBy(*FACT_KEY).agg(F.count("*").alias("copies"))
                .where(F.col("copies") > 1)
                .select("imdb_code", "country_id", "director_id", "genre_id", "copies"))


def details_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with more than one details row, and their competing titles in code-point order."""
    details = Tables(spark, tables_dir).dim_details
    return (details.groupBy("imdb_code")
            .agg(F.count("*").alias("versions"), F.array_sort(F.collect_set("title")).alias("titles"))
            .where(F.col("versions") > 1))


def check_dim_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup-dimension rows whose id is not the MD5 of their text as stored."""
    t = Tables(spark, tables_dir)
    parts = []
    for name, (text, ident) in LOOKUP_DIMS.items():
        d = _dims(t)[name].select(F.lit(name).alias("dimension"), F.col(text).alias("value"),
                                  F.col(ident).alias("stored_id"), md5_hex(text).alias("expected_id"))
        parts.append(d.where(~F.col("stored_id").eqNullSafe(F.col("expected_id"))))
    return reduce(DataFrame.unionByName, parts)


def dedupe_fact(fact: DataFrame) -> DataFrame:
    """One row per four-part key: the first inserted (earliest created_at, then smallest row_id).

    Rows with a null key part are kept as they are. The choice is a ``min`` over a struct, so a
    key repeated many times is reduced map-side before the shuffle.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FACT_KEY])
    rest = [c for c in FACT_COLUMNS if c not in FACT_KEY and c not in ("created_at", "row_id")]
    first = (fact.where(complete).groupBy(*FACT_KEY)
             .agg(F.min(F.struct("created_at", "row_id", *rest)).alias("_first"))
             .select(*FACT_KEY, "_first.*"))
    return first.select(*FACT_COLUMNS).unionByName(fact.where(~complete).select(*FACT_COLUMNS))


def fact_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact repaired so that each complete four-part key has one row."""
    return dedupe_fact(Tables(spark, tables_dir).fact_movie)


def approx_titles_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct titles per genre from a HyperLogLog++ sketch per genre."""
    t = Tables(spark, tables_dir)
    return (with_lookup(t.fact_movie, t.dim_genre, "genre").groupBy("genre")
            .agg(F.approx_count_distinct("imdb_code", DISTINCT_RSD).alias("approx_titles")))


def approx_runtime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile runtime per genre from a mergeable quantile sketch."""
    t = Tables(spark, tables_dir)
    rows = with_lookup(t.fact_movie.where(F.col("runtime").isNotNull()), t.dim_genre, "genre")
    q = F.percentile_approx("runtime", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("genre").agg(q.alias("_q")).select(
        "genre", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def load_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load run: fact rows and distinct titles it first inserted, and when it was logged.

    A fact row keeps the run that inserted it, so grouping by that lineage shows how the
    warehouse grew run by run; the log's last timestamp of the run dates it.
    """
    t = Tables(spark, tables_dir)
    grown = t.fact_movie.groupBy("run_id").agg(
        F.min("created_at").alias("created_at"), F.count("*").alias("rows_inserted"),
        F.count_distinct("imdb_code").alias("titles_inserted"))
    logged = t.etl_log.groupBy("run_id").agg(F.max("timestamp").alias("logged_at"))
    return grown.join(logged, "run_id", "left").select(
        "run_id", "created_at", "logged_at", "rows_inserted", "titles_inserted")


def title_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title texts that several codes carry, with each code: rankings by text merge such titles."""
    carried = Tables(spark, tables_dir).dim_details.select("title", "imdb_code").distinct()
    shared = carried.groupBy("title").agg(F.count("*").alias("codes")).where("codes > 1")
    return carried.join(shared, "title").select("title", "imdb_code", "codes")
