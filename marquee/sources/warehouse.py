"""The warehouse: Parquet tables under one root folder, bucketed by key for partial rewrites.

Each warehouse table lives in ``<root>/<table>/`` partitioned by ``key_bucket``, a hash of the
table's merge key modulo a fixed bucket count. An upsert reads only the buckets the batch
touches (partition pruning), merges them, and overwrites just those buckets (dynamic partition
overwrite, which moves the new files into place only after all old ones have been read). A
table's bucket count follows its size. The small fixed genre and country dimensions use one bucket.

Writing a whole table, for the first time, for a rebuild or because it has outgrown its buckets,
fills a new version folder inside the table's. Only then does the table's marker file, which holds
the bucket count too, name the new folder. An attempt that stops midway leaves the older version as
it was. Older versions are never deleted here, as other jobs may still read them.

A warehouse may start from a read-only folder of tables (``seed``): until a table is first
written under the root, reads fall back on ``<seed>/<table>.parquet``. Append-only tables
(staging and the audit log) read as the seed rows plus the rows appended under the root.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.keys import row_id
from marquee.schemas import FACT_KEY, TABLE_SCHEMAS
from marquee.sources import fs
from marquee.sources.tables import MARKER, stored_table, table_path

BUCKET = "key_bucket"
# Buckets of a table written before bucket counts were stored with the tables.
DEFAULT_BUCKETS = 64
ROWS_PER_BUCKET = 200_000
# A table is dealt into new buckets once they hold this many times their rows on average.
OUTGROWN = 2
# Rows per output file; a large bucket is split into several files of at most this many rows.
MAX_ROWS_PER_FILE = 5_000_000

# Column whose hash picks the bucket of each warehouse table. The fact is bucketed by title
# code, a part of its merge key, so every row a batch can match lies in the batch's buckets.
BUCKET_KEYS = {
    "dim_genre": "genre_id",
    "dim_country": "country_id",
    "dim_director": "director_id",
    "dim_details": "imdb_code",
    "fact_movie": FACT_KEY[0],
}
APPEND_ONLY = {"staged_titles": "run_id", "etl_log": None}
# Small dimensions of a fixed vocabulary (a few dozen genres and countries) stay in one bucket.
SINGLE_BUCKET = {"dim_genre", "dim_country"}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.buckets = buckets
        self._stored_buckets: dict[str, int] = {}

    # -- locations -------------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _seed_path(self, name: str) -> str | None:
        if self.seed is None:
            return None
        p = table_path(self.seed, name)
        return p if fs.exists(self.spark, p) else None

    def written(self, name: str) -> bool:
        """Whether a first write of the table under the root has finished."""
        return self._stored(name)[0] is not None or fs.committed(self.spark, self.path(name))

    def _stored(self, name: str) -> tuple[str | None, str]:
        """(bucket count, folder of the current version)."""
        return stored_table(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Whether the table exists, under the root or in the seed."""
        return self.written(name) or self._seed_path(name) is not None

    # -- reads -----------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The current rows of a table, in its declared column order (empty if it does not exist)."""
        schema = TABLE_SCHEMAS[name]
        parts = []
        if name in APPEND_ONLY or not self.written(name):
            seed = self._seed_path(name)
            if seed is not None:
                parts.append(self.spark.read.parquet(seed).select(*schema.fieldNames()))
        if self.written(name):
            parts.append(self.spark.read.schema(self._stored_schema(name)).parquet(self._stored(name)[1])
                         .select(*schema.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, parts)

    def _stored_schema(self, name: str) -> T.StructType:
        schema = TABLE_SCHEMAS[name]
        if name in APPEND_ONLY:
            return schema
        return T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType(), True)])

    def buckets_of(self, name: str) -> int:
        """Bucket count of a table: one for the small fixed dimensions, else as stored with it."""
        if name in SINGLE_BUCKET:
            return 1
        if name not in self._stored_buckets:
            stored = self._stored(name)[0]
            if stored is None:
                return self.buckets or DEFAULT_BUCKETS
            self._stored_buckets[name] = int(stored)
        return self._stored_buckets[name]

    def bucket_of(self, name: str, col: str | None = None, buckets: int | None = None) -> F.Column:
        key = F.col(col or BUCKET_KEYS[name])
        return F.pmod(F.xxhash64(key), F.lit(buckets or self.buckets_of(name))).cast("int")

    # -- writes ----------------------------------------------------------------------------
    def _bucketed(self, name: str, rows: DataFrame, buckets: int | None = None) -> DataFrame:
        """Rows with their bucket, shuffled so that a bucket is written by as few tasks as possible.

        Without the shuffle every task would write a file into every bucket it meets. The
        rebalance keeps a normal bucket in one task and lets adaptive execution split a bucket
        that holds an outsized share of the rows across several tasks.
        """
        with_bucket = rows.select(*TABLE_SCHEMAS[name].fieldNames()).withColumn(BUCKET, self.bucket_of(name, buckets=buckets))
        dealt = with_bucket.hint("rebalance", BUCKET)
        if "row_id" in dealt.columns:
            # After the shuffle, so that a task that is run again cannot repeat another task's ids.
            dealt = dealt.withColumn("row_id", F.coalesce("row_id", row_id()))
        return dealt

    def _write(self, rows: DataFrame, folder: str) -> None:
        """Write the buckets in ``rows``; others in ``folder`` stay."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(BUCKET).parquet(folder))

    def replace(self, name: str, rows: DataFrame, n_rows: int | None = None) -> None:
        """Write the whole table as a new version. ``rows`` may read the version before.

        ``n_rows`` is their number, roughly, where the caller knows it; otherwise they are counted.
        """
        buckets = 1 if name in SINGLE_BUCKET else self.buckets
        if buckets is None:
            buckets = max(1, -(-(rows.count() if n_rows is None else n_rows) // ROWS_PER_BUCKET))
        version = f"version-{uuid.uuid4().hex[:12]}"
        self._write(self._bucketed(name, rows, buckets), f"{self.path(name)}/{version}")
        fs.write_text(self.spark, f"{self.path(name)}/{MARKER}", f"{buckets} {version}")
        self._stored_buckets[name] = buckets

    def stored_rows(self, name: str) -> int:
        """Rows of a written table, added up from the files' footers."""
        return self.spark.read.schema(self._stored_schema(name)).parquet(self._stored(name)[1]).count()

    def outgrown(self, name: str) -> bool:
        """Whether a table has become too large for its bucket count (one set by hand is kept)."""
        return (name not in SINGLE_BUCKET and self.buckets is None
                and self.stored_rows(name) > OUTGROWN * ROWS_PER_BUCKET * self.buckets_of(name))

    def touched(self, name: str, source: DataFrame) -> list[int]:
        """Buckets holding the source's keys; at most ``buckets`` small integers."""
        rows = source.select(self.bucket_of(name).alias("b")).distinct().collect()
        return sorted(r.b for r in rows)

    def read_buckets(self, name: str, buckets: list[int]) -> DataFrame:
        """Rows of the given buckets only; the bucket filter prunes partitions at the scan."""
        schema = TABLE_SCHEMAS[name]
        return (self.spark.read.schema(self._stored_schema(name)).parquet(self._stored(name)[1])
                    .where(F.col(BUCKET).isin(buckets))
                    .select(*schema.fieldNames()))

    def rewrite_buckets(self, name: str, merged: DataFrame) -> None:
        """Overwrite only the buckets present in ``merged``, which may read the buckets it replaces."""
        self._write(self._bucketed(name, merged), self._stored(name)[1])

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to an append-only table (staging partitioned by run, or the audit log)."""
        schema = TABLE_SCHEMAS[name]
        rows, part = rows.select(*schema.fieldNames()), APPEND_ONLY[name]
        if part:  # gathered first, or every task would write a file into every run's folder
            writer = rows.hint("rebalance", part).write.mode("append").partitionBy(part)
        else:
            writer = rows.write.mode("append")
        writer.parquet(self.path(name))
        fs.write_text(self.spark, f"{self.path(name)}/{MARKER}", "0")
