"""Structured Streaming jobs over landed files and the staging table.

All use ``foreachBatch`` so that each micro-batch is merged into tables with the same code the
batch jobs use. ``foreachBatch`` is at-least-once: a micro-batch replayed after a failure must
change nothing, which the jobs guarantee by skipping rows (or runs) already applied. Sources
set no per-trigger file limit, so a landing is never split across micro-batches by the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.audit import AuditLog
from marquee.plans.ingest import stage_payloads, unstaged
from marquee.plans.load.jobs import loaded_runs, replay_runs
from marquee.schemas import RECORD_SCHEMA, STAGING_SCHEMA
from marquee.session import scratch_path
from marquee.sources.feed import stage_feed
from marquee.sources.tables import table_glob
from marquee.sources.warehouse import Warehouse

FEED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("src_pos", T.LongType()),
    *RECORD_SCHEMA.fields,
])
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("src_pos", T.LongType()),
    T.StructField("payload", T.StringType()),
])


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_ingest_feed(spark: SparkSession, landing_dir: str, warehouse_dir: str,
                       checkpoint: str | None = None) -> DataFrame:
    """Stage nested feed files from ``landing_dir`` into the warehouse staging table as they land.

    Rows already staged (same batch and position) are skipped, so a batch landing twice, a
    replayed micro-batch or a restart stages nothing twice. Returns the staging table.
    """
    wh = Warehouse(spark, warehouse_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = AuditLog(spark)
        with log.stage(None, "save_to_staging_area") as st:
            rows = stage_feed(unstaged(batch, wh))
            st.count_rows = rows.count()
            wh.append("staged_titles", rows)
        newest = batch.select(F.max_by("batch_id", "fetched_at").alias("b")).first()["b"]
        log.assign_run(newest)
        wh.append("etl_log", log.rows())

    stream = spark.readStream.schema(FEED_SCHEMA).parquet(landing_dir)
    _run(stream, handle, checkpoint or f"{wh.root}/_streams/ingest_feed")
    return wh.read("staged_titles")


def stream_ingest_payloads(spark: SparkSession, landing_dir: str, warehouse_dir: str,
                           checkpoint: str | None = None) -> DataFrame:
    """Parse and stage JSON payload files as they land, quarantining invalid records.

    Valid rows go to staging, invalid ones to ``<warehouse>/quarantine`` with their reason;
    rows already staged or quarantined are skipped on replay. Returns the staging table.
    """
    wh = Warehouse(spark, warehouse_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = AuditLog(spark)
        stage_payloads(wh, batch, log)
        wh.append("etl_log", log.rows())

    stream = spark.readStream.schema(PAYLOAD_SCHEMA).parquet(landing_dir)
    _run(stream, handle, checkpoint or f"{wh.root}/_streams/ingest_payloads")
    return wh.read("staged_titles")


def daily_fetch_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """(fetch_day, records): landed records per fetch day, without those that landed too late.

    A day closes one day after its end. A record is late if its day had closed by the newest fetch
    among records landed before it. The stream keeps one row for each landing and day, from which
    lateness is judged in landing order, so neither the number of files in a micro-batch nor a
    restart changes a count.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    feed = reader.parquet(landing_dir).select("landed_at", "fetched_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("landed_at", F.to_date("fetched_at").alias("fetch_day"))
              .agg(F.count("*").alias("records"), F.max("fetched_at").alias("newest"))
              .write.mode("overwrite").parquet(f"{out_dir}/micro_batch={batch_id}"))

    _run(feed, handle, checkpoint or f"{out_dir}_checkpoint")
    landings = spark.read.parquet(out_dir)
    by_landing = landings.groupBy("landed_at").agg(F.max("newest").alias("newest"))
    # One row for each landing, so a single ordered window is cheap.
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = by_landing.select("landed_at", F.max("newest").over(earlier).alias("seen"))
    closes = F.date_add("fetch_day", 2).cast("timestamp_ntz")
    in_time = landings.join(seen, "landed_at").where(F.col("seen").isNull() | (F.col("seen") < closes))
    return in_time.groupBy("fetch_day").agg(F.sum("records").alias("records")).orderBy("fetch_day")


def feed_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``daily_fetch_counts`` over the ``feed_records`` table, read as a stream."""
    return daily_fetch_counts(spark, table_glob(tables_dir, "feed_records"), scratch_path(spark, "fetch-counts"))


def stream_feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the ``feed_records`` table, read as a stream, into a fresh warehouse."""
    return stream_ingest_feed(spark, table_glob(tables_dir, "feed_records"), scratch_path(spark, "warehouse"))


def stream_payload_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the ``feed_payloads`` table, read as a stream, into a fresh warehouse."""
    return stream_ingest_payloads(spark, table_glob(tables_dir, "feed_payloads"), scratch_path(spark, "warehouse"))


def refresh_from_staging(spark: SparkSession, staging_path: str, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Keep the warehouse current with every staged run, oldest first, each cleaned on its own.

    Runs already loaded (per the audit log) are skipped, so replays and restarts change
    nothing. A run that lands after newer runs were loaded is folded again with them (read
    back from ``staging_path``), so the tables end as if every run had arrived in order.
    Returns the fact table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.join(F.broadcast(loaded_runs(wh)), "run_id", "left_anti")
        # Listed afresh for every micro-batch, so runs landed since the start are included.
        history = spark.read.schema(STAGING_SCHEMA).parquet(staging_path)
        log = AuditLog(spark)
        try:
            replay_runs(wh, fresh, log, history)
        finally:
            if log.entries:
                wh.append("etl_log", log.rows())

    stream = spark.readStream.schema(STAGING_SCHEMA).parquet(staging_path)
    _run(stream, handle, checkpoint)
    return wh.read("fact_movie")


def incremental_refresh(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream ``staged_titles`` of ``tables_dir`` into a warehouse that starts from its tables.

    Every run is cleaned alone and merged as the batch load would, oldest first; the final
    fact is returned.
    """
    wh = Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"), seed=tables_dir)
    return refresh_from_staging(spark, table_glob(tables_dir, "staged_titles"), wh,
                                checkpoint or f"{wh.root}/_streams/refresh")
