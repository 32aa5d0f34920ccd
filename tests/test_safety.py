"""Loads, payload rules and rankings in cases that ordinary tables rarely hold."""

import pytest
from pyspark.sql import functions as F

from marquee.plans import dashboard, ingest, load, staging
from marquee.plans.load.jobs import upsert_table
from marquee.session import require_shared
from marquee.sources.tables import read_table
from marquee.sources.warehouse import Warehouse
from marquee.streaming import daily_fetch_counts


def test_upsert_keeps_rows_without_success_files(spark, sf0001, workdir):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        first = load.load_star(spark, sf0001, workdir).count()
        assert load.load_star(spark, sf0001, workdir).count() == first
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_bucket_count_follows_size_and_is_kept(spark, sf0001, workdir, monkeypatch):
    fact = read_table(spark, sf0001, "fact_movie")
    monkeypatch.setattr("marquee.sources.warehouse.ROWS_PER_BUCKET", 50)
    Warehouse(spark, workdir).replace("fact_movie", fact)
    monkeypatch.setattr("marquee.sources.warehouse.ROWS_PER_BUCKET", 10**9)
    assert Warehouse(spark, workdir).buckets_of("fact_movie") == -(-fact.count() // 50)


def test_a_table_is_dealt_into_more_buckets_as_it_grows(spark, sf0001, workdir, monkeypatch):
    fact = read_table(spark, sf0001, "fact_movie").dropDuplicates(["imdb_code", "genre_id", "country_id", "director_id"])
    few, many = fact.where("hash(imdb_code) % 10 = 0"), fact.where("hash(imdb_code) % 10 <> 0")
    wh = Warehouse(spark, workdir)
    wh.replace("fact_movie", few)
    assert wh.buckets_of("fact_movie") == 1
    monkeypatch.setattr("marquee.sources.warehouse.ROWS_PER_BUCKET", 20)
    upsert_table(wh, "fact_movie", many)  # the table written before had outgrown its bucket
    grown = Warehouse(spark, workdir)
    assert grown.buckets_of("fact_movie") == -(-fact.count() // 20) > 3
    assert grown.read("fact_movie").select("imdb_code", "genre_id", "votecount").exceptAll(
        fact.select("imdb_code", "genre_id", "votecount")).isEmpty() and grown.read("fact_movie").count() == fact.count()
    upsert_table(grown, "fact_movie", few)  # touches a few buckets only and changes nothing
    assert read_table(spark, workdir, "fact_movie").count() == fact.count()


def test_a_stopped_write_leaves_the_older_table(spark, sf0001, workdir):
    fact = read_table(spark, sf0001, "fact_movie")
    Warehouse(spark, workdir).replace("fact_movie", fact)
    broken = fact.withColumn("votecount", F.when(F.col("votecount") > 0, F.raise_error(F.lit("stopped"))).otherwise(0).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        Warehouse(spark, workdir).replace("fact_movie", broken, n_rows=100)
    again = Warehouse(spark, workdir).read("fact_movie")
    assert again.count() == fact.count() and again.exceptAll(fact).isEmpty()


def test_rebuild_replaces_an_older_warehouse(spark, sf0001, workdir):
    load.load_star(spark, sf0001, f"{workdir}/used")
    again = load.rebuild_warehouse(spark, sf0001, f"{workdir}/used").drop("row_id")
    fresh = load.rebuild_warehouse(spark, sf0001, f"{workdir}/fresh").drop("row_id")
    assert again.count() == fresh.count() and again.exceptAll(fresh).isEmpty()


def test_payload_rules(spark, workdir):
    # Made-up payloads, some deliberately malformed.
    payloads = ['{"id":"a"}', '{"id":"a"}{"id":"b"}', '{"id":"a"} x', '{"id":"a"}}', '{"id":"a"},"x":{}', '[]', "", None,
                '{"id":"a","genres":{"genres":[{"id":5,"text":"Drama"}]}}', '{"id":"a","genres":{"genres":"Drama"}}', '{"id":""}']
    rows = [("b", i, text) for i, text in enumerate(payloads)]
    (spark.createDataFrame(rows, "batch_id string, src_pos long, payload string")
          .withColumn("landed_at", F.lit("2026-08-01 10:00:00").cast("timestamp_ntz")).write.parquet(f"{workdir}/in/feed_payloads.parquet"))
    reasons = {r.src_pos: r.reason for r in ingest.quarantine_payloads(spark, f"{workdir}/in").collect()}
    assert reasons == {**dict.fromkeys(range(1, 8), "malformed"), 9: "bad_type", 10: "missing_id"}
    for _ in range(2):  # the second run adds nothing
        assert ingest.ingest_payloads(spark, f"{workdir}/in", f"{workdir}/out").count() == 2
        assert spark.read.parquet(f"{workdir}/out/quarantine").count() == len(reasons)


def test_equal_rating_sums_tie(spark, workdir):
    fact = [("b", "g", r) for r in (5.0, 5.2, 5.4)] + [("a", "g", r) for r in (5.4, 5.2, 5.0)]
    spark.createDataFrame(fact, "imdb_code string, genre_id string, rating double").withColumn("release_year", F.lit(2020)) \
         .write.parquet(f"{workdir}/fact_movie.parquet")
    spark.createDataFrame([("Drama", "g")], "genre string, genre_id string").write.parquet(f"{workdir}/dim_genre.parquet")
    spark.createDataFrame([("a", "A", "t", "c"), ("b", "B", "t", "c")], "imdb_code string, title string, type string, "
                          "certificate_rating string").write.parquet(f"{workdir}/dim_details.parquet")
    assert [r.title for r in dashboard.top_by_rating_sum(spark, workdir, genres=["Drama"], k=1).collect()] == ["A"]


def test_landing_lag_is_the_same_in_every_time_zone(spark, sf0001):
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(sorted(staging.feed_landing_lag(spark, sf0001).select("batch_id", "lag_seconds", "late").collect()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_fetch_counts_do_not_depend_on_micro_batches(spark, sf0001, workdir):
    landing = f"{workdir}/landing"
    read_table(spark, sf0001, "feed_records").repartition(6, "batch_id").write.parquet(landing)
    counts = [daily_fetch_counts(spark, landing, f"{workdir}/{n}", files_per_trigger=n).collect() for n in (1, 3, None)]
    assert counts[0] == counts[1] == counts[2]
    assert daily_fetch_counts(spark, landing, f"{workdir}/1").collect() == counts[0]  # after a restart


def test_failed_extract_is_logged_with_a_run(spark, sf0001, workdir, monkeypatch):
    monkeypatch.setattr("marquee.plans.ingest.unstaged", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        load.run_etl(spark, sf0001, workdir)
    assert Warehouse(spark, workdir).read("etl_log").where("run_id is null or stage = 'extract'").select("run_id").first()[0]


def test_local_scratch_folders_are_refused_on_a_cluster():
    require_shared("/tmp/x", "local[4]")
    require_shared("hdfs://store/x", "yarn")
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError):
            require_shared("file:/tmp/x", master)
