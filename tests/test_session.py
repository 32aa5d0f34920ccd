"""Session helpers: the shared checkpoint folder and durable materialization."""

import contextlib
import io

from pyspark.sql import functions as F

from marquee.session import checkpoint_root, durable, scratch_path


def test_checkpoint_root_is_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root + "/x-")


def test_durable_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(0, 5000, numPartitions=4).withColumn("sq", F.col("id") * F.col("id"))
    kept = durable(df.groupBy((F.col("id") % 7).alias("k")).agg(F.sum("sq").alias("s")))
    assert sorted(kept.collect()) == sorted(
        df.groupBy((F.col("id") % 7).alias("k")).agg(F.sum("sq").alias("s")).collect())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        kept.explain()
    assert "HashAggregate" not in out.getvalue()
