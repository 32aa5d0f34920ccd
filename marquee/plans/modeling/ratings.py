"""Predicting missing ratings from a title's other attributes, instead of the batch mean.

Training rows are titles whose rating is known: each staged title's latest sighting with a
rating, plus warehouse titles never staged (their genres and country come as dimension ids,
so staged texts are hashed the same way to share one vocabulary). Features: genre set,
runtime, log votes, release year, country, type and certificate. Ridge regression and
boosted trees are trained with Spark ML (training and scoring run on the cluster) and compared
with the mean fill on held-out titles; the mean stays when no model beats it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.keys import md5_hex
from marquee.operators.reshape import keep_last, newest_batch
from marquee.plans.transform.cleaning import BATCH_GROUP, genre_rows
from marquee.schemas import GENRE_SLOTS, STAGING_COLUMNS, genre_slot
from marquee.session import durable
from marquee.sources.tables import Tables

CATEGORIES = ["country_key", "type", "certificate"]
NUMBERS = ["runtime_minutes", "log_votes", "release_year"]
UNSTAGED = "(not staged)"


def _staged_features(staged: DataFrame) -> DataFrame:
    genres = F.array_distinct(F.filter(F.array(*[md5_hex(genre_slot(i)) for i in range(GENRE_SLOTS)]),
                                       lambda g: g.isNotNull()))
    return staged.select(
        F.col("id").alias("imdb_code"),
        genres.alias("genre_keys"),
        (F.col("runtime_seconds") / 60.0).alias("runtime_minutes"),
        F.log1p(F.col("ratingsSummary_voteCount").cast("double")).alias("log_votes"),
        F.col("releaseDate_year").cast("double").alias("release_year"),
        F.coalesce(md5_hex("releaseDate_country_text"), F.lit("?")).alias("country_key"),
        F.coalesce("titleType_id", F.lit("?")).alias("type"),
        F.coalesce("certificate_rating", F.lit("?")).alias("certificate"),
        F.col("ratingsSummary_aggregateRating").alias("rating"))


def training_rows(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per title with a known rating, with its features."""
    latest = keep_last(staged.select(*STAGING_COLUMNS).where(F.col("ratingsSummary_aggregateRating").isNotNull()),
                       ["id"], ["created_at", "run_id", "src_pos"])
    from_staging = _staged_features(latest)
    warehouse_only = fact.join(staged.select(F.col("id").alias("imdb_code")).distinct(), "imdb_code", "left_anti")
    from_fact = warehouse_only.where(F.col("rating").isNotNull()).groupBy("imdb_code").agg(
        F.array_sort(F.collect_set("genre_id")).alias("genre_keys"),
        F.max("runtime").cast("double").alias("runtime_minutes"),
        F.log1p(F.max("votecount").cast("double")).alias("log_votes"),
        F.max("release_year").cast("double").alias("release_year"),
        F.min("country_id").alias("country_key"),
        F.lit(UNSTAGED).alias("type"),
        F.lit(UNSTAGED).alias("certificate"),
        F.avg("rating").alias("rating"))
    return from_staging.unionByName(from_fact)


def feature_pipeline() -> Pipeline:
    """Genre set multi-hot, categories one-hot, numbers median-filled, assembled into ``features``."""
    return Pipeline(stages=[
        CountVectorizer(inputCol="genre_keys", outputCol="genre_vec", binary=True),
        Imputer(inputCols=NUMBERS, outputCols=[f"{c}_f" for c in NUMBERS], strategy="median"),
        *[StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORIES],
        OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES], outputCols=[f"{c}_v" for c in CATEGORIES],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["genre_vec", *[f"{c}_f" for c in NUMBERS], *[f"{c}_v" for c in CATEGORIES]],
                        outputCol="features"),
    ])


def candidates(seed: int = 7) -> dict:
    """Regressors tried against the mean fill: ridge regression and shallow boosted trees."""
    return {
        "ridge": LinearRegression(labelCol="rating", regParam=1.0),
        "boosted_trees": GBTRegressor(labelCol="rating", maxDepth=3, maxIter=40, stepSize=0.1,
                                      subsamplingRate=0.8, seed=seed),
    }


def _rmse(scored: DataFrame, prediction) -> float:
    return scored.agg(F.sqrt(F.avg((prediction - F.col("rating")) ** 2))).first()[0]


@dataclass
class RatingModel:
    """The chosen method ('mean' or a regressor name), its fitted pipeline and the training mean."""

    method: str
    mean: float
    model: PipelineModel | None

    def predict(self, features: DataFrame) -> DataFrame:
        if self.model is None:
            return features.withColumn("prediction", F.lit(self.mean))
        return self.model.transform(features)


def fit_rating_model(rows: DataFrame, validation_share: float = 0.2, seed: int = 13) -> RatingModel:
    """Pick by validation error among the mean fill and the candidates, then refit on all rows.

    A regressor replaces the mean only when it predicts held-out ratings better.
    """
    train, valid = rows.randomSplit([1 - validation_share, validation_share], seed)
    features = feature_pipeline().fit(train)
    tr, va = features.transform(train).cache(), features.transform(valid).cache()
    mean = train.agg(F.avg("rating")).first()[0]
    best, best_err = "mean", _rmse(va, F.lit(mean))
    for name, reg in candidates().items():
        err = _rmse(reg.fit(tr).transform(va), F.col("prediction"))
        if err is not None and best_err is not None and err < best_err:
            best, best_err = name, err
    tr.unpersist()
    va.unpersist()
    full_mean = rows.agg(F.avg("rating")).first()[0]
    if best == "mean":
        return RatingModel("mean", full_mean, None)
    model = Pipeline(stages=[*feature_pipeline().getStages(), candidates()[best]]).fit(rows)
    return RatingModel(best, full_mean, model)


def holdout_rmse(rows: DataFrame, test_share: float = 0.2, seed: int = 11) -> tuple[float, float, str]:
    """(chosen method's RMSE, mean-fill RMSE, method) on a held-out share of the labelled rows."""
    train, test = rows.randomSplit([1 - test_share, test_share], seed)
    fitted = fit_rating_model(train)
    mean = train.agg(F.avg("rating")).first()[0]
    scored = fitted.predict(test)
    return _rmse(scored, F.col("prediction")), _rmse(test, F.lit(mean)), fitted.method


def learned_rating_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-batch titles without a rating: the learned rating, the mean fill it replaces, and
    which method produced it ('mean' when no model beat the mean on held-out titles)."""
    t = Tables(spark, tables_dir)
    staged = t.staged_titles
    fitted = fit_rating_model(durable(training_rows(staged, t.fact_movie), "training-rows"))
    batch = newest_batch(staged.select(*STAGING_COLUMNS))
    titles = keep_last(batch, ["id"], ["src_pos", "run_id"])
    missing = titles.where(F.col("ratingsSummary_aggregateRating").isNull())
    batch_mean = newest_mean_fill(batch)
    scored = fitted.predict(_staged_features(missing))
    return scored.select(
        "imdb_code",
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(10.0)).alias("predicted_rating"),
        F.lit(batch_mean).cast("double").alias("mean_fill_rating"),
        F.lit(fitted.method).alias("method"))


def newest_mean_fill(batch: DataFrame) -> float | None:
    """The mean fill the cleaning step would use: mean rating over the batch's genre rows."""
    return genre_rows(batch, BATCH_GROUP).agg(F.avg("ratingsSummary_aggregateRating")).first()[0]
