"""Warehouse loads: upserts against SQL, idempotent reloads, logging, and the folded replay
against a run-by-run replay."""

import re

import pytest
from pyspark.sql import functions as F

from marquee.operators.audit import AuditLog
from marquee.plans import load, warehouse
from marquee.plans.load.jobs import load_star_batch, replay_runs
from marquee.plans.transform.cleaning import RUN_GROUP, clean_rows
from marquee.plans.transform.jobs import build_star
from marquee.sources.feed import stage_feed
from marquee.sources.tables import read_table
from marquee.sources.warehouse import Warehouse
from tests.sql_check import normalize

PKG = "marquee.plans.load"
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_load_star_twice_changes_nothing(spark, sf0001, workdir):
    first = load.load_star(spark, sf0001, workdir)
    rows1 = normalize(first.collect())
    again = load.load_star(spark, sf0001, workdir)
    assert normalize(again.collect()) == rows1
    log = Warehouse(spark, workdir).read("etl_log")
    stages = [r.stage for r in log.orderBy("timestamp").collect()]
    assert stages == ["upsert_dim_genre", "upsert_dim_director", "upsert_dim_country", "upsert_dim_details",
                      "upsert_fact_movie"] * 2
    assert log.where(F.col("status") != "success").count() == 0


def test_run_etl_logs_every_stage_under_newest_run(spark, sf0001, workdir):
    fact = load.run_etl(spark, sf0001, workdir)
    assert fact.count() > 0
    log = Warehouse(spark, workdir).read("etl_log").collect()
    assert [r.stage for r in sorted(log, key=lambda r: r.timestamp)][:3] == [
        "extract", "save_to_staging_area", "transform"]
    assert len({r.run_id for r in log}) == 1
    newest = (read_table(spark, sf0001, "feed_records").orderBy(F.col("fetched_at").desc()).first().batch_id)
    assert log[0].run_id == newest


def test_folded_replay_equals_run_by_run(spark, sf0001, workdir):
    staged = read_table(spark, sf0001, "staged_titles")
    runs = [r.run_id for r in staged.select("run_id", "created_at").distinct().orderBy("created_at", "run_id")
            .limit(4).collect()]
    subset = staged.where(F.col("run_id").isin(runs))

    folded = Warehouse(spark, f"{workdir}/folded")
    replay_runs(folded, subset, AuditLog(spark))

    stepwise = Warehouse(spark, f"{workdir}/stepwise")
    log = AuditLog(spark)
    for run in runs:
        clean = clean_rows(subset.where(F.col("run_id") == run).dropDuplicates(["run_id", "src_pos"]), RUN_GROUP)
        load_star_batch(stepwise, build_star(clean.checkpoint()), run, log)

    for name in ["dim_genre", "dim_country", "dim_director", "dim_details"]:
        assert normalize(folded.read(name).collect()) == normalize(stepwise.read(name).collect()), name
    assert normalize(folded.read("fact_movie").drop("row_id").collect()) == \
        normalize(stepwise.read("fact_movie").drop("row_id").collect())


def test_failed_table_is_logged_and_stops_the_load(spark, sf0001, workdir):
    from dataclasses import replace

    from marquee.operators.reshape import newest_batch
    from marquee.plans.transform.cleaning import BATCH_GROUP

    clean = clean_rows(newest_batch(read_table(spark, sf0001, "staged_titles")), BATCH_GROUP).checkpoint()
    star = build_star(clean)
    # Division by zero fails under ANSI mode when the details table is written.
    broken = replace(star, dim_details=star.dim_details.withColumn("title", (F.lit(1) / F.lit(0)).cast("string")))
    wh = Warehouse(spark, f"{workdir}/wh", seed=sf0001)
    log = AuditLog(spark)
    with pytest.raises(Exception):
        load_star_batch(wh, broken, "run-x", log)
    assert [(e[1], e[2]) for e in log.entries] == [
        ("upsert_dim_genre", "success"), ("upsert_dim_director", "success"), ("upsert_dim_country", "success"),
        ("upsert_dim_details", "failed")]
    failed = log.entries[-1]
    assert failed[4] and failed[3] is None and failed[6] is None
    assert not wh.written("fact_movie")


def test_dashboards_read_a_loaded_warehouse(spark, sf0001, workdir):
    from marquee.plans import dashboard

    root = f"{workdir}/wh"
    load.run_etl(spark, sf0001, root)
    wh = Warehouse(spark, root)
    for name in ["fact_movie", "dim_genre", "dim_country", "dim_director", "dim_details", "etl_log"]:
        wh.read(name).write.parquet(f"{workdir}/flat/{name}.parquet")
    for query in ["kpi_by_genre", "top_per_genre_all", "movie_view", "director_profile"]:
        got = normalize(getattr(dashboard, query)(spark, root).collect())
        want = normalize(getattr(dashboard, query)(spark, f"{workdir}/flat").collect())
        assert got == want, query


def test_retiring_stale_facts_removes_them_once(spark, sf001, workdir):
    fact = read_table(spark, sf001, "fact_movie")
    ids = {r.row_id for r in fact.select("row_id").collect()}
    Warehouse(spark, f"{workdir}/written", buckets=4).replace("fact_movie", fact)
    for root in (f"{workdir}/seeded", f"{workdir}/written"):
        stale = {r.row_id for r in warehouse.retire_stale_facts(spark, sf001, root).collect()}
        left = {r.row_id for r in Warehouse(spark, root).read("fact_movie").select("row_id").collect()}
        assert stale and left == ids - stale
        assert warehouse.retire_stale_facts(spark, sf001, root).count() == 0


def test_a_batch_staged_in_part_is_not_staged_again(spark, sf0001, workdir):
    landed = read_table(spark, sf0001, "feed_records")
    batch = landed.select(F.min("batch_id")).first()[0]
    wh = Warehouse(spark, workdir, seed=sf0001)
    wh.append("staged_titles", stage_feed(landed.where((F.col("batch_id") == batch) & (F.col("src_pos") == 0)).limit(1)))
    load.run_etl(spark, sf0001, workdir)
    runs = {r.run_id: r["count"] for r in wh.read("staged_titles").groupBy("run_id").count().collect()}
    assert runs[batch] == 1 and {r.batch_id for r in landed.select("batch_id").distinct().collect()} <= set(runs)
