"""Streaming jobs: stop and restart midway, and compare the final tables with the batch jobs."""

from pyspark.sql import functions as F

from marquee.plans import ingest, load
from marquee.sources.tables import read_table
from marquee.sources.warehouse import Warehouse
from marquee.streaming import daily_fetch_counts, refresh_from_staging, stream_ingest_feed, stream_ingest_payloads
from tests.landing import land
from tests.sql_check import normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_feed_stream_restart_equals_batch_ingest(spark, sf001, workdir):
    feed = read_table(spark, sf001, "feed_records")
    landing, wh = f"{workdir}/landing", f"{workdir}/wh"
    land(feed, landing, ["batch_id"], "landed_at", slice(0, 3))
    stream_ingest_feed(spark, landing, wh)
    land(feed, landing, ["batch_id"], "landed_at", slice(3, None))
    staged = stream_ingest_feed(spark, landing, wh)
    # A replay over the same files stages nothing new.
    stream_ingest_feed(spark, landing, wh, checkpoint=f"{workdir}/fresh-checkpoint")
    expected = ingest.ingest_feed(spark, sf001, f"{workdir}/batch")
    assert _rows(Warehouse(spark, wh).read("staged_titles")) == _rows(expected)
    assert staged.count() == expected.count()


def test_payload_stream_restart_equals_batch_ingest(spark, sf001, workdir):
    payloads = read_table(spark, sf001, "feed_payloads")
    landing, wh = f"{workdir}/landing", f"{workdir}/wh"
    land(payloads, landing, ["batch_id"], "landed_at", slice(0, 1))
    stream_ingest_payloads(spark, landing, wh)
    land(payloads, landing, ["batch_id"], "landed_at", slice(1, None))
    stream_ingest_payloads(spark, landing, wh)
    stream_ingest_payloads(spark, landing, wh, checkpoint=f"{workdir}/fresh-checkpoint")
    expected = ingest.ingest_payloads(spark, sf001, f"{workdir}/batch")
    assert _rows(Warehouse(spark, wh).read("staged_titles")) == _rows(expected)
    quarantined = spark.read.parquet(f"{wh}/quarantine")
    assert _rows(quarantined) == _rows(ingest.quarantine_payloads(spark, sf001))


def test_refresh_restart_equals_one_pass(spark, sf0001, workdir):
    staged = read_table(spark, sf0001, "staged_titles")
    landing = f"{workdir}/staging"
    land(staged, landing, ["run_id"], "created_at", slice(0, 10))
    wh = Warehouse(spark, f"{workdir}/wh", seed=sf0001)
    refresh_from_staging(spark, landing, wh, f"{workdir}/ckpt")
    land(staged, landing, ["run_id"], "created_at", slice(10, None))
    resumed = refresh_from_staging(spark, landing, wh, f"{workdir}/ckpt")
    # Replaying every file from scratch (lost checkpoint) must leave the tables unchanged.
    replayed = refresh_from_staging(spark, landing, wh, f"{workdir}/ckpt2")
    assert _rows(resumed) == _rows(replayed)

    one_pass = refresh_from_staging(spark, landing, Warehouse(spark, f"{workdir}/wh1", seed=sf0001),
                                    f"{workdir}/ckpt1")
    assert _rows(resumed.drop("row_id")) == _rows(one_pass.drop("row_id"))
    for name in ["dim_genre", "dim_country", "dim_director", "dim_details"]:
        assert _rows(wh.read(name)) == _rows(Warehouse(spark, f"{workdir}/wh1", seed=sf0001).read(name))


def test_rebuild_equals_refresh_from_empty(spark, sf0001, workdir):
    staged = read_table(spark, sf0001, "staged_titles")
    landing = f"{workdir}/staging"
    land(staged, landing, ["run_id"], "created_at")
    streamed = refresh_from_staging(spark, landing, Warehouse(spark, f"{workdir}/wh"), f"{workdir}/ckpt")
    rebuilt = load.rebuild_warehouse(spark, sf0001, f"{workdir}/rebuilt")
    assert _rows(streamed.drop("row_id")) == _rows(rebuilt.drop("row_id"))


def test_daily_counts_drop_late_records(spark, sf001, workdir):
    feed = read_table(spark, sf001, "feed_records")
    landing = f"{workdir}/landing"
    land(feed, landing, ["batch_id"], "landed_at")
    counts = daily_fetch_counts(spark, landing, f"{workdir}/counts")
    days = {r.fetch_day: r.records for r in counts.collect()}
    per_day = {r.d: r.n for r in feed.groupBy(F.to_date("fetched_at").alias("d")).agg(F.count("*").alias("n")).collect()}
    # The batch fetched long before the others lands last: its day is past the watermark.
    late_day = feed.orderBy(F.col("landed_at").desc()).first().fetched_at.date()
    assert late_day not in days
    for day, n in days.items():
        assert n == per_day[day]


def test_refresh_with_a_late_run_equals_in_order(spark, sf0001, workdir):
    staged = read_table(spark, sf0001, "staged_titles")
    runs = [r.run_id for r in staged.select("run_id", "created_at").distinct().orderBy("created_at", "run_id").collect()]
    late = runs[2]
    landing = f"{workdir}/staging"
    for run in [r for r in runs if r != late][:8]:
        staged.where(F.col("run_id") == run).coalesce(1).write.mode("append").parquet(landing)
    wh = Warehouse(spark, f"{workdir}/wh")
    refresh_from_staging(spark, landing, wh, f"{workdir}/ckpt")
    # The run fetched third lands only now, after newer runs were loaded.
    staged.where(F.col("run_id") == late).coalesce(1).write.mode("append").parquet(landing)
    got = refresh_from_staging(spark, landing, wh, f"{workdir}/ckpt")

    in_order = f"{workdir}/in-order"
    for run in [r for r in runs if r == late or r in runs[:9]]:
        staged.where(F.col("run_id") == run).coalesce(1).write.mode("append").parquet(in_order)
    ref = Warehouse(spark, f"{workdir}/ref")
    want = refresh_from_staging(spark, in_order, ref, f"{workdir}/ckpt-ref")
    assert _rows(got.drop("row_id")) == _rows(want.drop("row_id"))
    for name in ["dim_genre", "dim_country", "dim_director", "dim_details"]:
        assert _rows(wh.read(name)) == _rows(ref.read(name))
