"""Audit-log reports. The log holds a handful of rows per run, so it grows with the number of
runs, not with the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.tables import Tables

FAILED = "failed"
SUCCESS = "success"


def etl_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: first and last log time, stages logged, stages failed, overall status, total time."""
    log = Tables(spark, tables_dir).etl_log
    report = log.groupBy("run_id").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count("*").alias("stages"),
        F.count_if(F.col("status") == FAILED).alias("failed_stages"),
        F.sum("duration_seconds").alias("total_duration"))
    status = F.when(F.col("failed_stages") > 0, FAILED).otherwise(SUCCESS)
    return report.select("run_id", "first_ts", "last_ts", "stages", "failed_stages",
                         status.alias("run_status"), "total_duration")


def stage_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage name: runs, failures, and mean, exact median and longest duration."""
    log = Tables(spark, tables_dir).etl_log
    return log.groupBy("stage").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == FAILED).alias("failures"),
        F.avg("duration_seconds").alias("mean_duration"),
        F.median("duration_seconds").alias("median_duration"),
        F.max("duration_seconds").alias("max_duration"))


def masked_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed stages followed, in the same run, by stages that still reported success.

    later_successes = successes in the run minus successes up to the failure's timestamp, from
    one running count per run; identical log rows count once.
    """
    log = Tables(spark, tables_dir).etl_log.distinct()
    ok = (F.col("status") == SUCCESS).cast("bigint")
    run = Window.partitionBy("run_id")
    upto = Window.partitionBy("run_id").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    counted = log.select("*", (F.sum(ok).over(run) - F.sum(ok).over(upto)).alias("later_successes"))
    return (counted.where((F.col("status") == FAILED) & (F.col("later_successes") > 0))
                   .select("run_id", "stage", "timestamp", "error_msg", "later_successes"))
