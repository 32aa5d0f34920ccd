"""Star building from cleaned title-by-genre rows: lookup dimensions, details, fact rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.keys import md5_hex, row_id
from marquee.schemas import DETAILS_COLUMNS, FACT_COLUMNS, LOOKUP_DIMS


def build_dimension(clean: DataFrame, columns: list[str], id_column: str | None = None,
                    key: Callable[..., Column] | None = None) -> DataFrame:
    """Distinct ``columns`` tuples, plus ``id_column`` from ``key`` when both are given.

    Distinct values are taken before the key is computed, so each value is hashed once.
    """
    dim = clean.select(*columns).distinct()
    if id_column and key:
        dim = dim.withColumn(id_column, key(*[F.col(c) for c in columns]))
    return dim


def lookup_dim(clean: DataFrame, dimension: str) -> DataFrame:
    """The genre, country or director dimension: distinct text and its MD5 id."""
    text, ident = LOOKUP_DIMS[dimension]
    return build_dimension(clean, [text], ident, md5_hex)


def lookup_dims_tagged(clean: DataFrame) -> DataFrame:
    """All three lookup dimensions in one frame: (dimension, value, value_id)."""
    parts = [lookup_dim(clean, name).select(F.lit(name).alias("dimension"), F.col(text).alias("value"),
                                            F.col(ident).alias("value_id"))
             for name, (text, ident) in LOOKUP_DIMS.items()]
    return reduce(DataFrame.unionByName, parts)


def details_dim(clean: DataFrame) -> DataFrame:
    """Distinct (imdb_code, title, type, certificate_rating) tuples; no surrogate id."""
    return build_dimension(clean, DETAILS_COLUMNS)


def fact_rows(clean: DataFrame) -> DataFrame:
    """One fact row per cleaned row: measures, hashed references and a random row id.

    The ids are the dimension keys computed in place, which equals joining the freshly built
    dimensions on their text and saves three joins.
    """
    with_ids = clean.select(
        "*", *[md5_hex(text).alias(ident) for text, ident in LOOKUP_DIMS.values()], row_id().alias("row_id"))
    return with_ids.select(*FACT_COLUMNS)
