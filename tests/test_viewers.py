"""Recommendations for many viewers, worked out by hand."""

from marquee.plans import dashboard


def test_viewers_get_unseen_titles_of_their_age_and_length(spark, workdir):
    facts = [(str(i), "g1", 90 if i % 2 else 120, float(i)) for i in range(8)] + [("9", "g2", 90, 10.0), ("1", "g1", None, 10.0)]
    spark.createDataFrame(facts, "imdb_code string, genre_id string, runtime long, rating double").write.parquet(f"{workdir}/fact_movie.parquet")
    spark.createDataFrame([("Animation", "g1"), ("War", "g2")], "genre string, genre_id string").write.parquet(f"{workdir}/dim_genre.parquet")
    spark.createDataFrame([(str(i), f"T{i}", "t", "c") for i in range(10)],
                          "imdb_code string, title string, type string, certificate_rating string").write.parquet(f"{workdir}/dim_details.parquet")
    viewers = spark.createDataFrame([(1, 5, "Short Movie"), (2, 5, "Short Movie"), (3, 60, "Short Movie"), (4, 5, "Long Movie"), (5, 60, "Long Movie")],
                                    "viewer_id long, age int, length string")
    seen = spark.createDataFrame([(2, "T7"), (2, "T7"), (2, "T3"), (2, "elsewhere"), (3, "T9")], "viewer_id long, title string")
    got = {}
    for row in dashboard.recommend_for_viewers(spark, workdir, viewers, seen, k=2).orderBy("viewer_id", "rank").collect():
        got.setdefault(row.viewer_id, []).append((row.rank, row.title, row.avg_rating))
    assert got == {1: [(1, "T7", 7.0), (2, "T5", 5.0)], 2: [(1, "T5", 5.0), (2, "T1", 1.0)], 4: [(1, "T6", 6.0), (2, "T4", 4.0)]}
