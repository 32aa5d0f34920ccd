"""Cleaning and star-building queries against SQL, and the block-wise forward fill against a plain window."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.impute import forward_fill
from marquee.plans import transform

PKG = "marquee.plans.transform"
NAMES = ["unpivot_genres", "batch_fill_values", "forward_fill_dates", "clean_batch", "build_lookup_dims",
         "build_details_dim", "build_director_dim_sha256"]
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_forward_fill_blocks_equal_one_window(spark):
    # Small made-up groups with leading nulls, gaps and several blocks per group.
    rows = []
    for g in ("a", "b"):
        for coarse in range(3):
            for pos in range(0, 40, 3):
                val = None if (pos * 7 + coarse) % 4 else pos + 100 * coarse
                other = None if pos % 5 else pos
                if g == "b" and coarse == 0:
                    val = None
                rows.append((g, coarse, pos, val, other))
    df = spark.createDataFrame(rows, "g string, c long, p long, v long, w long")
    got = forward_fill(df, ["v", "w"], ["g"], ["c"], ["p"], block_rows=4)
    w = Window.partitionBy("g").orderBy("c", "p").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "c", "p", F.last("v", True).over(w).alias("v"), F.last("w", True).over(w).alias("w"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_transform_batch_logs_its_stage(spark, sf0001, workdir):
    fact = transform.transform_batch(spark, sf0001, workdir).cache()
    # Only the rows this run appended under the warehouse root, not the starting log.
    own = spark.read.parquet(f"{workdir}/etl_log").where("stage = 'transform'").collect()
    assert len(own) == 1 and own[0].status == "success" and own[0].count_rows == fact.count()
    newest = transform.clean_batch(spark, sf0001).select("run_id").distinct().collect()
    assert own[0].run_id == min(r.run_id for r in newest)
