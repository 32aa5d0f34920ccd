"""Named Parquet tables in one folder, as the catalogue jobs exchange them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.schemas import TABLE_SCHEMAS
from marquee.sources import fs


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


MARKER = "_marquee_table"


def stored_table(spark: SparkSession, folder: str) -> tuple[str | None, str]:
    """(bucket count, data folder) of a warehouse table, as its marker file tells; no count without one.

    A table that was written anew lies in a version folder of its own, which the marker names.
    """
    buckets, _, version = (fs.read_text(spark, f"{folder}/{MARKER}") or "").partition(" ")
    return buckets or None, f"{folder}/{version}" if version else folder


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base``: a ``<name>.parquet`` file or folder, or else a table
    folder ``<name>/`` as the warehouse writes it (partitioned by bucket or by run), returned
    in its declared columns."""
    path = table_path(base, name)
    folder = f"{base.rstrip('/')}/{name}"
    if not fs.exists(spark, path) and fs.exists(spark, folder):
        schema = TABLE_SCHEMAS.get(name)
        if schema is None:
            return spark.read.parquet(folder)
        # Staging and the log are stored as declared; the other tables add their bucket column.
        stored = schema if name in ("staged_titles", "etl_log") else T.StructType(
            [*schema.fields, T.StructField("key_bucket", T.IntegerType())])
        return spark.read.schema(stored).parquet(stored_table(spark, folder)[1]).select(*schema.fieldNames())
    return spark.read.parquet(path)


class Tables:
    """Lazy access to the catalogue tables of one folder, e.g. ``Tables(spark, d).fact_movie``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def fact_movie(self) -> DataFrame:
        return self.read("fact_movie")

    @cached_property
    def dim_genre(self) -> DataFrame:
        return self.read("dim_genre")

    @cached_property
    def dim_country(self) -> DataFrame:
        return self.read("dim_country")

    @cached_property
    def dim_director(self) -> DataFrame:
        return self.read("dim_director")

    @cached_property
    def dim_details(self) -> DataFrame:
        return self.read("dim_details")

    @cached_property
    def staged_titles(self) -> DataFrame:
        return self.read("staged_titles")

    @cached_property
    def etl_log(self) -> DataFrame:
        return self.read("etl_log")

    @cached_property
    def feed_records(self) -> DataFrame:
        return self.read("feed_records")

    @cached_property
    def feed_payloads(self) -> DataFrame:
        return self.read("feed_payloads")


def table_glob(base: str, name: str) -> str:
    """A one-file glob naming ``<base>/<name>.parquet``.

    A streaming file source reads folders or globs, not a single file; the glob lets a stream
    start from a table stored as one file.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"
