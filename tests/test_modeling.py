"""Learned rating fill: held-out accuracy on made-up rows with signal, and on the real tables."""

import random

from pyspark.sql import functions as F

from marquee.plans.modeling import holdout_rmse, learned_rating_imputation, training_rows
from marquee.sources.tables import Tables


def test_model_beats_mean_when_ratings_depend_on_features(spark):
    # Made-up titles whose rating follows genre and runtime, plus noise.
    rnd = random.Random(3)
    rows = []
    for i in range(1500):
        genres = rnd.sample(["g1", "g2", "g3", "g4", "g5"], rnd.randint(1, 3))
        runtime = rnd.uniform(60, 180)
        rating = 5 + (1.5 if "g1" in genres else 0) - (1.0 if "g4" in genres else 0) + (runtime - 120) / 40
        rows.append((f"t{i}", genres, runtime, rnd.uniform(2, 10), float(rnd.randint(1990, 2025)),
                     rnd.choice(["a", "b"]), "movie", None if i % 7 == 0 else "PG", rating + rnd.gauss(0, 0.3)))
    df = spark.createDataFrame(rows, "imdb_code string, genre_keys array<string>, runtime_minutes double, "
                                     "log_votes double, release_year double, country_key string, type string, "
                                     "certificate string, rating double")
    model_err, mean_err, method = holdout_rmse(df)
    assert method != "mean"
    assert model_err < 0.6 * mean_err


def test_never_worse_than_mean_on_tables(spark, sf001):
    t = Tables(spark, sf001)
    rows = training_rows(t.staged_titles, t.fact_movie).cache()
    model_err, mean_err, _ = holdout_rmse(rows)
    assert model_err <= mean_err * 1.02


def test_output_covers_every_unrated_newest_title(spark, sf001):
    out = learned_rating_imputation(spark, sf001)
    staged = Tables(spark, sf001).staged_titles
    newest = staged.where(F.col("created_at") == staged.agg(F.max("created_at")).first()[0])
    latest = newest.groupBy("id").agg(F.max_by("ratingsSummary_aggregateRating", F.struct("src_pos", "run_id")).alias("r"))
    expected = {r.id for r in latest.where(F.col("r").isNull()).collect()}
    got = out.collect()
    assert {r.imdb_code for r in got} == expected
    assert all(1.0 <= r.predicted_rating <= 10.0 for r in got)
