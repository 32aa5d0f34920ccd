"""Properties: references resolve after a rebuild; results do not depend on partitioning."""

import pytest

from marquee.plans import dashboard, load, staging, transform, warehouse
from marquee.sources.warehouse import Warehouse
from tests.sql_check import normalize


def test_every_reference_resolves_after_rebuild(spark, sf0001, workdir):
    load.rebuild_warehouse(spark, sf0001, f"{workdir}/wh")
    wh = Warehouse(spark, f"{workdir}/wh")
    for name in ["fact_movie", "dim_genre", "dim_country", "dim_director", "dim_details"]:
        wh.read(name).write.parquet(f"{workdir}/tables/{name}.parquet")
    assert warehouse.orphan_fact_keys(spark, f"{workdir}/tables").count() == 0
    assert warehouse.duplicate_fact_keys(spark, f"{workdir}/tables").count() == 0
    assert warehouse.check_dim_ids(spark, f"{workdir}/tables").count() == 0


@pytest.mark.parametrize("module,name", [
    (transform, "clean_batch"), (transform, "forward_fill_dates"), (staging, "vote_growth"),
    (dashboard, "top_per_genre_all"), (dashboard, "recommend_all_ages"), (warehouse, "fact_dedupe"),
])
def test_results_do_not_depend_on_partitioning(spark, sf001, module, name):
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(normalize(getattr(module, name)(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]
