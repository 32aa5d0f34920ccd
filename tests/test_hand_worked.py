"""A five-title batch worked by hand: cleaning, dashboard numbers, and a second batch's upsert."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators.audit import AuditLog
from marquee.operators.reshape import newest_batch
from marquee.plans import dashboard
from marquee.plans.load.jobs import load_star_batch
from marquee.plans.transform.cleaning import BATCH_GROUP, clean_rows
from marquee.plans.transform.jobs import build_star
from marquee.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from marquee.sources.warehouse import Warehouse

T1 = dt.datetime(2026, 1, 1, 10, 0)
T2 = dt.datetime(2026, 2, 1, 10, 0)
M = 1_000_000.0


def title(run, stamp, pos, code, name, cert, date, country, seconds, rating, votes, genres, director,
          budget, gross):
    # Made-up catalogue records for the test.
    row = dict.fromkeys(STAGING_COLUMNS)
    y, m, d = date if date else (None, None, None)
    row.update(id=code, titleText_text=name, titleType_id="movie", certificate_rating=cert,
               releaseDate_year=y, releaseDate_month=m, releaseDate_day=d, releaseDate_country_text=country,
               runtime_seconds=seconds, ratingsSummary_aggregateRating=rating, ratingsSummary_voteCount=votes,
               directors_0_credits_0_name_nameText_text=director, run_id=run, created_at=stamp, src_pos=pos)
    for i, g in enumerate(genres):
        row[f"genres_genres_{i}_text"] = g
    if budget:
        row["productionBudget_budget_amount"], row["productionBudget_budget_currency"] = budget
    if gross:
        row["worldwideGross_total_amount"], row["worldwideGross_total_currency"] = gross
    return tuple(row[c] for c in STAGING_COLUMNS)


BATCH1 = [
    title("r1", T1, 0, "m1", "Alpha", "PG", (2020, 7, 20), "US", 6059, 8.0, 1400000, ["Action", "Thriller"], "Ann",
          (100 * M, "USD"), (300 * M, "USD")),
    title("r1", T1, 1, "m2", "Beta", None, (2016, 8, 2), "UK", 7200, 6.0, 2900000, ["Animation"], "Bob",
          (50 * M, "EUR"), None),
    title("r1", T1, 2, "m3", "Gamma", "R", None, None, None, None, 10, ["Thriller", "Drama"], None, None, None),
    title("r1", T1, 3, "m4", "Alpha", "R", (2025, 7, 31), "US", 9060, 5.0, 1000, ["Thriller"], "Cy",
          (20 * M, "EUR"), (10 * M, "USD")),
    title("r1", T1, 4, "m5", "Delta", "G", (2019, 1, 1), "FR", 3000, 9.9, 5, [], "Di", None, None),
]
BATCH2 = [
    title("r2", T2, 0, "m1", "Alpha II", "PG", (2020, 7, 20), "US", 6059, 8.5, 1500000, ["Action"], "Ann",
          (100 * M, "USD"), (300 * M, "USD")),
    title("r2", T2, 1, "m2", "Beta", None, (2016, 8, 2), "UK", 7200, 6.0, 2900000, ["Animation"], "Eve",
          (50 * M, "EUR"), None),
    title("r2", T2, 2, "m6", "Epsilon", "PG", (2024, 3, 3), "US", 5400, 7.0, 300, ["Comedy"], "Fay",
          (1 * M, "USD"), (2 * M, "USD")),
]


@pytest.fixture()
def batch1(spark):
    staged = spark.createDataFrame(BATCH1, STAGING_SCHEMA)
    return clean_rows(newest_batch(staged), BATCH_GROUP).cache()


def test_clean_rows(batch1):
    got = {(r.imdb_code, r.genre): (r.release_year, r.release_month, r.release_day, r.runtime, r.rating, r.director,
                                    r.productionBudget_currency)
           for r in batch1.collect()}
    assert got == {
        ("m1", "Action"): (2020, 7, 20, 100, 8.0, "Ann", "USD"),
        ("m2", "Animation"): (2016, 8, 2, 120, 6.0, "Bob", "EUR"),
        ("m3", "Thriller"): (2016, 8, 2, 110, 6.75, "Unknown", "EUR"),
        ("m4", "Thriller"): (2025, 7, 31, 151, 5.0, "Cy", "EUR"),
        ("m1", "Thriller"): (2020, 7, 20, 100, 8.0, "Ann", "USD"),
        ("m3", "Drama"): (2020, 7, 20, 110, 6.75, "Unknown", "EUR"),
    }
    m3 = batch1.where(F.col("imdb_code") == "m3").first()
    assert (m3.country, m3.certificate_rating, m3.productionBudget_amount) == ("Unknown", "R", 0.0)


@pytest.fixture()
def star_dir(spark, batch1, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    load_star_batch(wh, build_star(batch1), "r1", AuditLog(spark))
    for name in ["fact_movie", "dim_genre", "dim_country", "dim_director", "dim_details"]:
        wh.read(name).write.parquet(f"{workdir}/tables/{name}.parquet")
    return f"{workdir}/tables"


def _pairs(df, key, value):
    return [(r[key], round(r[value], 6) if isinstance(r[value], float) else r[value]) for r in df.orderBy("rank").collect()]


def test_dashboard_numbers(spark, star_dir):
    k = dashboard.kpi_panel(spark, star_dir).first()
    assert (k.total_movies, round(k.average_rating, 6), k.average_runtime_whole, round(k.average_runtime, 6),
            k.total_votes) == (3, 6.583333, 120, 120.333333, 1401010)
    assert dashboard.kpi_panel(spark, star_dir, genre=None).first().total_votes == 5701020
    years = {r.release_year: r.total_movie for r in dashboard.movies_per_year(spark, star_dir).collect()}
    assert years == {2016: 2, 2020: 2, 2025: 1}
    bg = {r.genre: (r.average_worldwideGross_million, r.average_productionBudget_million)
          for r in dashboard.budget_vs_gross(spark, star_dir).collect()}
    assert bg["Thriller"] == (103.33, 40.0)
    assert _pairs(dashboard.top_by_genre(spark, star_dir), "title", "avg_rating") == [("Gamma", 6.75), ("Alpha", 6.5)]
    assert _pairs(dashboard.top_by_rating_sum(spark, star_dir), "title", "rating_sum") == [
        ("Alpha", 21.0), ("Gamma", 13.5), ("Beta", 6.0)]
    assert _pairs(dashboard.top_by_rating_sum(spark, star_dir, years=[2016], k=2), "title", "rating_sum") == [
        ("Gamma", 6.75)]
    assert _pairs(dashboard.top_by_duration(spark, star_dir), "title", "avg_rating") == [("Alpha", 8.0)]
    assert _pairs(dashboard.top_directors(spark, star_dir), "director", "total_votes") == [
        ("Bob", 2900000), ("Ann", 2800000), ("Cy", 1000)]
    assert _pairs(dashboard.top_directors_millions(spark, star_dir), "director", "total_vote_count") == [
        ("Ann", 2), ("Bob", 2), ("Cy", 0)]
    assert _pairs(dashboard.top_directors(spark, star_dir, members=["Ann", "Cy"]), "director", "total_votes") == [
        ("Ann", 2800000), ("Cy", 1000)]
    assert _pairs(dashboard.recommend_by_age(spark, star_dir, age=7), "title", "avg_rating") == [("Beta", 6.0)]
    assert _pairs(dashboard.recommend_by_age(spark, star_dir, age=35), "title", "avg_rating") == [
        ("Alpha", 8.0), ("Gamma", 6.75)]
    assert _pairs(dashboard.recommend_anniversary(spark, star_dir, as_of=dt.date(2026, 7, 20)), "title",
                  "avg_rating") == [("Alpha", 7.0), ("Gamma", 6.75)]
    thriller = spark.read.parquet(f"{star_dir}/dim_genre.parquet").where("genre = 'Thriller'").first()
    assert thriller.genre_id == "41ce88c91e341fce1c4d961ef9244c32"


def test_second_batch_upsert(spark, batch1, workdir):
    wh = Warehouse(spark, f"{workdir}/wh2")
    log = AuditLog(spark)
    load_star_batch(wh, build_star(batch1), "r1", log)
    before = {(r.imdb_code, r.genre_id, r.director_id): r for r in wh.read("fact_movie").collect()}
    staged2 = spark.createDataFrame(BATCH2, STAGING_SCHEMA)
    load_star_batch(wh, build_star(clean_rows(newest_batch(staged2), BATCH_GROUP).checkpoint()), "r2", log)
    fact = wh.read("fact_movie").collect()
    assert len(fact) == 8
    genre_id = {r.genre: r.genre_id for r in wh.read("dim_genre").collect()}
    director_id = {r.director: r.director_id for r in wh.read("dim_director").collect()}
    by_key = {(r.imdb_code, r.genre_id, r.director_id): r for r in fact}
    action = by_key[("m1", genre_id["Action"], director_id["Ann"])]
    old = before[("m1", genre_id["Action"], director_id["Ann"])]
    assert action.rating == 8.5
    assert (action.run_id, action.created_at, action.row_id) == (old.run_id, old.created_at, old.row_id)
    assert by_key[("m1", genre_id["Thriller"], director_id["Ann"])].rating == 8.0
    assert ("m2", genre_id["Animation"], director_id["Bob"]) in by_key
    assert by_key[("m2", genre_id["Animation"], director_id["Eve"])].run_id == "r2"
    assert ("m6", genre_id["Comedy"], director_id["Fay"]) in by_key
    details = {r.imdb_code: r.title for r in wh.read("dim_details").collect()}
    assert details["m1"] == "Alpha II" and "m6" in details
    stages = [e[1] for e in log.entries]
    assert stages[:5] == ["load_dim_genre", "load_dim_director", "load_dim_country", "load_dim_details",
                          "load_fact_movie"]
    assert stages[5:] == ["upsert_dim_genre", "upsert_dim_director", "upsert_dim_country", "upsert_dim_details",
                          "upsert_fact_movie"]
