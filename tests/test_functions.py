"""Column functions at their edges, and reading landed JSON back into staging rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.functions import (
    age_band,
    age_genres,
    anniversary_flag,
    duration_class,
    format_fixed,
    genre_match,
    hash_key,
    md5_hex,
    scale_millions,
    sha256_hex,
)
from marquee.sources.feed import read_landed_json, stage_feed, stamp_batch, with_positions
from marquee.sources.tables import read_table


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first().x


def test_keys(spark):
    assert one(spark, md5_hex(F.lit("Thriller"))) == "41ce88c91e341fce1c4d961ef9244c32"
    assert one(spark, md5_hex(F.lit("Drama "))) != one(spark, md5_hex(F.lit("Drama")))
    assert one(spark, hash_key(F.lit("a"), F.lit(None).cast("string"))) == one(spark, F.md5(F.lit("a|None")))
    assert len(one(spark, sha256_hex(F.lit("Zoë")))) == 64


@pytest.mark.parametrize("young,old", [(7, 8), (12, 13), (20, 21), (30, 31), (40, 41), (50, 51)])
def test_age_band_changes_at_each_edge(spark, young, old):
    assert age_band(old) == age_band(young) + 1
    assert one(spark, age_genres(young)) != one(spark, age_genres(old))
    assert one(spark, age_genres(F.lit(young))) == one(spark, age_genres(young))


def test_genre_match_is_exact(spark):
    assert one(spark, genre_match(age_genres(35), F.lit("Drama"))) is True
    assert one(spark, genre_match(age_genres(35), F.lit("Drama "))) is False
    assert one(spark, genre_match(age_genres(7), F.lit("Music"))) is False


def test_anniversary_window(spark):
    as_of = dt.date(2026, 7, 5)
    got = [one(spark, anniversary_flag(F.lit(7), F.lit(d), as_of)) for d in (4, 5, 20, 21)]
    assert got == [False, True, True, False]
    assert one(spark, anniversary_flag(F.lit(8), F.lit(2), dt.date(2026, 7, 20))) is False
    assert one(spark, anniversary_flag(F.lit(None).cast("long"), F.lit(5), as_of)) is False


def test_duration_class(spark):
    assert [one(spark, duration_class(F.lit(v).cast("long"))) for v in (100, 101, None)] == [
        "Short Movie", "Long Movie", None]


def test_rounding_and_labels(spark):
    assert one(spark, scale_millions(F.lit(125_654_999.0))) == 125.65
    assert one(spark, scale_millions(F.lit(103_333_333.3))) == 103.33
    assert one(spark, format_fixed(F.lit(7.0), 1)) == "7.0"
    assert one(spark, format_fixed(F.lit(7.05), 1)) == "7.1"
    assert one(spark, format_fixed(F.lit(1234567.891), 2)) == "1234567.89"


def test_positions_are_dense_in_read_order(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    got = sorted((r.src_pos, r.v) for r in with_positions(df).collect())
    assert got == [(i, i) for i in range(1000)]


def test_landed_json_round_trip(spark, sf0001, workdir):
    feed = read_table(spark, sf0001, "feed_records")
    batch = feed.where(F.col("batch_id") == feed.first().batch_id).orderBy("src_pos")
    records = [json.loads(r) for r in batch.drop("batch_id", "fetched_at", "landed_at", "src_pos", "plot").toJSON().collect()]
    with open(f"{workdir}/response.json", "w", encoding="utf-8") as fh:
        json.dump(records, fh, ensure_ascii=False)
    read = read_landed_json(spark, f"{workdir}/response.json")
    first = batch.first()
    stamped = stamp_batch(read.coalesce(1), first.batch_id, first.fetched_at)
    expected = stage_feed(batch)
    got = stage_feed(stamped)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
