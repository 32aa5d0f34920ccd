"""Edge cases: empty filters, duplicate merge keys, colliding leaf names."""

import pytest
from pyspark.sql import types as T

from marquee.operators.merge import DuplicateSourceKeys, check_unique
from marquee.plans import dashboard
from marquee.sources.feed import LeafNameCollision, flatten, leaf_paths


def test_genre_matching_nothing(spark, sf001):
    k = dashboard.kpi_panel(spark, sf001, genre="No Such Genre").collect()
    assert [tuple(r) for r in k] == [(0, None, None, None, None)]
    assert dashboard.top_by_genre(spark, sf001, genre="No Such Genre").count() == 0
    assert dashboard.kpi_labels(spark, sf001, genre="No Such Genre").first().rating_label is None


def test_duplicate_source_key_stops_a_merge(spark):
    # Made-up details rows: one code twice.
    source = spark.createDataFrame([("tt1", "A"), ("tt1", "B"), ("tt2", "C")], "imdb_code string, title string")
    with pytest.raises(DuplicateSourceKeys):
        check_unique(source, ["imdb_code"], "dim_details")
    check_unique(source.where("title != 'B'"), ["imdb_code"], "dim_details")


def test_colliding_leaf_names_raise(spark):
    schema = T.StructType([
        T.StructField("a_b", T.StringType()),
        T.StructField("a", T.StructType([T.StructField("b", T.StringType())])),
    ])
    with pytest.raises(LeafNameCollision):
        list(leaf_paths(schema, {}))
    df = spark.createDataFrame([("x", ("y",))], schema)
    with pytest.raises(LeafNameCollision):
        flatten(df, ["a_b", "a"], {})


def test_null_parent_and_empty_list_give_null_leaves(spark):
    schema = T.StructType([
        T.StructField("p", T.StructType([T.StructField("q", T.LongType())])),
        T.StructField("l", T.ArrayType(T.StructType([T.StructField("t", T.StringType())]))),
    ])
    df = spark.createDataFrame([(None, []), ((5,), [("a",), ("b",)])], schema)
    rows = flatten(df, ["p", "l"], {"l": 3}).collect()
    assert [tuple(r) for r in rows] == [(None, None, None, None), (5, "a", "b", None)]
    assert flatten(df, ["p", "l"], {"l": 3}).columns == ["p_q", "l_0_t", "l_1_t", "l_2_t"]
