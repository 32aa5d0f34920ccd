"""Vote forecasts: a worked example, no look ahead, and accuracy on the staging history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.plans import staging
from marquee.sources.tables import read_table

SCHEMA = "id string, created_at timestamp_ntz, run_id string, src_pos long, ratingsSummary_voteCount long"


def stage(spark, folder, rows):
    start = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(code, start + dt.timedelta(days=day), run, at, votes) for code, day, run, at, votes in rows],
                          SCHEMA).write.parquet(f"{folder}/staged_titles.parquet")


def test_straight_lines_and_short_histories(spark, workdir):
    steady = [("steady", 20 * i, "r", 0, 1000 + 100 * i) for i in range(6)]
    falling = [("falling", 20 * i, "r", 0, 50 - 10 * i) for i in range(6)]
    others = [("once", 10, "r", 0, 7), ("never", 10, "r", 0, None),
              ("copies", 10, "a", 9, 1), ("copies", 10, "b", 0, 2), ("copies", 10, "b", 1, 3), ("copies", 10, "b", 1, 3)]
    stage(spark, workdir, steady + falling + others)
    got = {r.imdb_code: r for r in staging.forecast_votes(spark, workdir).collect()}
    assert set(got) == {"steady", "falling", "once", "copies"}
    assert got["steady"].backtest_votes == pytest.approx(1500, abs=1) and got["steady"].forecast_votes == pytest.approx(1650, abs=1)
    assert got["falling"].forecast_votes == got["falling"].forecast_low == 0
    assert got["copies"].last_votes == 3
    assert got["once"].backtest_votes is None and got["once"].backtest_high is None and got["once"].forecast_votes == 7


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_accuracy_on_newest_votes(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    seen = staging.forecast.votes_by_instant(read_table(spark, tables_dir, "staged_titles"))
    history = seen.groupBy("imdb_code").agg(F.array_sort(F.collect_list(F.struct("day", "votes"))).alias("seen"))
    rows = staging.forecast_votes(spark, tables_dir).join(history, "imdb_code").collect()
    assert len(rows) == history.count()
    for r in rows:
        assert 0 <= r.forecast_low <= r.forecast_votes <= r.forecast_high and r.last_votes == r.seen[-1].votes
        assert r.backtest_votes is None or 0 <= r.backtest_low <= r.backtest_votes <= r.backtest_high
    rows = [r for r in rows if len(r.seen) > 3]
    repeated = sum(abs(r.last_votes - r.seen[-2].votes) for r in rows)
    assert sum(abs(r.last_votes - r.backtest_votes) for r in rows) <= 0.5 * repeated
    assert sum(r.backtest_low <= r.last_votes <= r.backtest_high for r in rows) >= 0.8 * len(rows)
    assert sum(r.backtest_high - r.backtest_low for r in rows) <= repeated


def test_the_look_back_sees_no_later_row(spark, sf0001, workdir):
    staged = read_table(spark, sf0001, "staged_titles")
    newest = staged.agg(F.max("created_at")).first()[0]
    staged.where(F.col("created_at") < newest).write.parquet(f"{workdir}/staged_titles.parquet")
    ended = [r.id for r in staged.where(F.col("created_at") == newest).select("id").distinct().collect()]
    whole = {r.imdb_code: r for r in staging.forecast_votes(spark, sf0001).collect()}
    cut = {r.imdb_code: r for r in staging.forecast_votes(spark, workdir).collect()}
    others = set(cut) - set(ended)
    assert others and all(cut[i].backtest_votes == pytest.approx(whole[i].backtest_votes) for i in others if cut[i].backtest_votes is not None)
