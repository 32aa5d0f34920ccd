"""The command line and the job catalogue."""

from marquee import catalog
from marquee.__main__ import main


def test_catalogue_lists_the_jobs():
    names = set(catalog.jobs())
    assert {"kpi_panel", "recommend_by_age", "clean_batch", "run_etl", "incremental_refresh", "fact_dedupe"} <= names


def test_query_command_writes_parquet(spark, sf0001, workdir):
    main(["query", "recommend_by_age", "--tables", sf0001, "--out", f"{workdir}/out", "--param", "age=35"])
    rows = spark.read.parquet(f"{workdir}/out").orderBy("rank").collect()
    expected = catalog.run(spark, "recommend_by_age", sf0001, age=35).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in expected]


def test_etl_command_loads_a_warehouse(spark, sf0001, workdir, capsys):
    main(["etl", "--tables", sf0001, "--warehouse", f"{workdir}/wh"])
    assert "fact_movie rows:" in capsys.readouterr().out
    stages = {r.stage for r in spark.read.parquet(f"{workdir}/wh/etl_log").collect()}
    assert {"extract", "save_to_staging_area", "transform", "upsert_fact_movie"} <= stages
