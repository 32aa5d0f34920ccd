"""Star-schema joins: fact rows with the dimension texts they reference."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.schemas import LOOKUP_DIMS


def with_lookup(fact: DataFrame, dim: DataFrame, dimension: str, members: Iterable[str] | None = None,
                how: str = "inner") -> DataFrame:
    """Join one lookup dimension ('genre', 'country' or 'director') to fact rows by its id.

    With ``members``, only rows whose text is listed survive. Dimension texts are unique, so the
    filtered dimension has at most ``len(members)`` rows and is broadcast; otherwise the join is
    left to the planner, which broadcasts only when the measured size is under its threshold.
    """
    text, ident = LOOKUP_DIMS[dimension]
    d = dim.select(text, ident)
    if members is not None:
        values = list(members)
        d = F.broadcast(d.where(F.col(text).isin(values)))
    return fact.join(d, ident, how)


def with_details(fact: DataFrame, details: DataFrame, how: str = "inner") -> DataFrame:
    """Join the title details by code; a code stored twice yields each fact row twice."""
    return fact.join(details.select("imdb_code", "title", "type", "certificate_rating"), "imdb_code", how)
