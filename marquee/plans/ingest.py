"""Staging landed batches: nested feed records and raw JSON payloads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.audit import FAILED, SUCCESS, AuditLog
from marquee.schemas import STAGING_SCHEMA
from marquee.session import durable, scratch_path
from marquee.sources import fs
from marquee.sources.feed import stage_feed
from marquee.sources.payloads import (
    checked_payloads,
    checked_records,
    parse_responses,
    response_records,
    split_checked,
    split_payloads,
)
from marquee.sources.tables import read_table
from marquee.sources.warehouse import Warehouse

__all__ = ["ingest_feed", "ingest_payloads", "quarantine_payloads", "stage_landed_feed", "stage_payloads",
           "stage_responses", "unstaged"]


def unstaged(landed: DataFrame, wh: Warehouse) -> DataFrame:
    """Landed rows whose (batch_id, src_pos) is not staged yet (a batch's id becomes its run id).

    Checking rows rather than whole batches means a batch that arrives in several pieces is
    still staged completely. Only staging rows of the batches at hand take part in the check.
    """
    batches = landed.select(F.col("batch_id").alias("run_id")).distinct()
    known = wh.read("staged_titles").select("run_id", "src_pos").join(batches, "run_id", "left_semi")
    return landed.join(known.withColumnRenamed("run_id", "batch_id"), ["batch_id", "src_pos"], "left_anti")


def newest_run_id(wh: Warehouse) -> str:
    """The newest staged run, or a new id while nothing is staged, so that every log row has one."""
    newest = wh.read("staged_titles").select(F.max_by("run_id", "created_at").alias("r")).first()["r"]
    return newest or str(uuid.uuid4())


def stage_landed_feed(wh: Warehouse, landed: DataFrame, log: AuditLog) -> DataFrame:
    """Stage landed nested batches not yet staged; log extract and staging. Returns the staged rows."""
    with log.stage(None, "extract") as st:
        fresh = unstaged(landed, wh)
        st.count_rows = fresh.count()
    with log.stage(None, "save_to_staging_area") as st:
        # Flattened once and materialized, so counting and appending do not repeat the work.
        rows = durable(stage_feed(fresh), "staging-batch")
        st.count_rows = rows.count()
        wh.append("staged_titles", rows)
    return rows


def _own_staging(wh: Warehouse) -> DataFrame:
    """Rows appended under the warehouse root (not the seed)."""
    return wh.spark.read.schema(STAGING_SCHEMA).parquet(wh.path("staged_titles")).select(*STAGING_SCHEMA.fieldNames())


def ingest_feed(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stage every landed nested batch of ``feed_records`` that is not staged yet.

    Each distinct (batch_id, src_pos) becomes one staging row; the run id is the batch id and
    the stamp the fetch time. Returns the rows appended to staging.
    """
    wh = Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"), seed=tables_dir)
    log = AuditLog(spark)
    try:
        stage_landed_feed(wh, read_table(spark, tables_dir, "feed_records"), log)
    finally:
        if log.entries:
            log.assign_run(newest_run_id(wh))
            wh.append("etl_log", log.rows())
    return _own_staging(wh)


def quarantine_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed JSON payloads that cannot be staged, with the first rule each breaks."""
    return split_payloads(read_table(spark, tables_dir, "feed_payloads"))[1]


def unseen(landed: DataFrame, wh: Warehouse) -> DataFrame:
    """Landed rows whose (batch_id, src_pos) is neither staged nor quarantined yet."""
    fresh = unstaged(landed, wh)
    if fs.exists(wh.spark, wh.path("quarantine")):
        seen = wh.spark.read.parquet(wh.path("quarantine")).select("batch_id", "src_pos")
        fresh = fresh.join(seen, ["batch_id", "src_pos"], "left_anti")
    return fresh


def append_checked(wh: Warehouse, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage valid records and quarantine the rest; returns both."""
    # Validated once and materialized: staging, quarantine and the counts all read it.
    valid, rejected = split_checked(durable(checked))
    wh.append("staged_titles", valid)
    rejected.write.mode("append").parquet(wh.path("quarantine"))
    return valid, rejected


def stage_payloads(wh: Warehouse, payloads: DataFrame, log: AuditLog) -> None:
    """Stage valid payloads and quarantine the rest, skipping those already in either; log per batch."""
    valid, rejected = append_checked(wh, checked_payloads(unseen(payloads, wh)))
    counts = valid.groupBy(F.col("run_id").alias("batch_id")).count()
    bad = rejected.groupBy("batch_id").count()
    for r in counts.collect():
        log.record(r.batch_id, "save_to_staging_area", "success", r["count"])
    for r in bad.collect():
        log.record(r.batch_id, "quarantine_payloads", "success", r["count"])


def ingest_payloads(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Parse landed JSON payloads, quarantine invalid ones and stage the valid ones.

    Returns the staged rows: one per valid distinct (batch_id, src_pos), stamped with the
    landing time.
    """
    wh = Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"), seed=tables_dir)
    log = AuditLog(spark)
    try:
        stage_payloads(wh, read_table(spark, tables_dir, "feed_payloads"), log)
    finally:
        if log.entries:
            wh.append("etl_log", log.rows())
    return _own_staging(wh)


def stage_responses(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stage whole landed responses of ``feed_responses``, each a JSON array of records, as one run each.

    A body that is not exactly one JSON array stages nothing and is logged as a failed extract.
    Invalid elements go to quarantine and the rest of their response is staged. Returns the
    staged rows; staging the same responses again adds none.
    """
    wh = Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"), seed=tables_dir)
    log = AuditLog(spark)
    responses = parse_responses(read_table(spark, tables_dir, "feed_responses"))
    valid, _ = append_checked(wh, checked_records(unseen(response_records(responses), wh)))
    staged = valid.groupBy(F.col("run_id").alias("batch_id")).agg(F.count("*").alias("staged"))
    sizes = responses.select("batch_id", F.when(F.col("records").isNotNull(), F.size("records")).alias("records"))
    for r in sizes.join(staged, "batch_id", "left").toLocalIterator():
        if r.records is None:
            log.record(r.batch_id, "extract", FAILED, error=ValueError("the response is not one JSON array"))
        else:
            log.record(r.batch_id, "extract", SUCCESS, r.records)
            log.record(r.batch_id, "save_to_staging_area", SUCCESS, r.staged or 0)
    if log.entries:
        wh.append("etl_log", log.rows())
    return _own_staging(wh)
