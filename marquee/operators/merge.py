"""Upserts composed from joins, for tables stored as plain Parquet (no MERGE statement).

Each function returns the merged rows of the part of the target it was given; the caller
writes them back. A matched source value always wins, nulls included, which is why presence
flags are used rather than ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.build import fact_rows
from marquee.schemas import DETAILS_COLUMNS, FACT_COLUMNS, FACT_KEY, FACT_MEASURES


class DuplicateSourceKeys(ValueError):
    """A merge source holds a key more than once, so one target row could match two rows."""


def check_unique(source: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail before any write when ``source`` repeats a key."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKeys(f"{what}: key {[dup[0][k] for k in keys]} occurs {dup[0]['count']} times")


def insert_absent(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows unchanged, plus source rows whose ``key`` the target lacks."""
    new = source.join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def overwrite_by_key(target: DataFrame, source: DataFrame, key: Sequence[str], update: Sequence[str],
                     columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(target rows with ``update`` columns taken from the matching source row, unmatched source rows).

    Every target row sharing a key is updated. Source keys must be unique.
    """
    key = list(key)
    src = source.select(*key, *[F.col(c).alias(f"_src_{c}") for c in update], F.lit(True).alias("_matched"))
    updated = target.join(src, key, "left").select(
        *[F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) if c in update else F.col(c)
          for c in columns])
    added = source.join(target.select(*key), key, "left_anti")
    return updated, added


def upsert_details(target: DataFrame, source: DataFrame) -> DataFrame:
    """Type-1 upsert on imdb_code: matched rows take the source's title, type and certificate."""
    cols = DETAILS_COLUMNS
    updated, added = overwrite_by_key(target, source, ["imdb_code"], cols[1:], cols)
    return updated.unionByName(added.select(*cols))


def upsert_fact(target: DataFrame, source: DataFrame, earliest_lineage: bool = False) -> DataFrame:
    """Upsert on the four-part key: matched rows take the source measures and keep their lineage
    (run_id, created_at, row_id); unmatched source rows are added without a row id, which the
    warehouse gives them when it writes. Nothing is deleted, so a changed director or country adds rows. Null key parts never match.

    With ``earliest_lineage``, a matched row whose source run is older than the run recorded in
    its lineage takes the source's run_id and created_at (its row_id stays): the older run
    would have inserted the row had runs arrived in order.
    """
    if not earliest_lineage:
        updated, added = overwrite_by_key(target, source, FACT_KEY, FACT_MEASURES, FACT_COLUMNS)
    else:
        src = source.select(*FACT_KEY, *[F.col(c).alias(f"_src_{c}") for c in [*FACT_MEASURES, "run_id", "created_at"]],
                            F.lit(True).alias("_matched"))
        joined = target.join(src, FACT_KEY, "left")
        older = F.col("_matched") & (F.struct(F.col("_src_created_at"), F.col("_src_run_id"))
                                     < F.struct(F.col("created_at"), F.col("run_id")))
        cols = []
        for c in FACT_COLUMNS:
            if c in FACT_MEASURES:
                cols.append(F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
            elif c in ("run_id", "created_at"):
                cols.append(F.when(older, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        updated = joined.select(*cols)
        added = source.join(target.select(*FACT_KEY), FACT_KEY, "left_anti")
    added = added.withColumn("row_id", F.lit(None).cast("string"))
    return updated.unionByName(added.select(*FACT_COLUMNS))


def mark_runs(clean: DataFrame) -> DataFrame:
    """Cleaned rows of several runs, marked with what applying the runs in order would leave of them.

    Upserting runs one after another leaves, per fact key, the lineage of the first run that
    inserted it (``first_run``) and the measures of the last run that touched it (``last_of_key``), and
    per code the details of its last run (one row is ``last_of_title``). ``first_of_title`` marks one
    row for each title and run. All windows are within a title, so rows that lie together by
    title are not moved, and a title has only a few rows per run.
    """
    run_order = ["created_at", "run_id"]
    newest_first = [F.desc(c) for c in run_order]
    key = Window.partitionBy("imdb_code", "country", "director", "genre")
    first = lambda window: F.row_number().over(window) == 1
    return clean.withColumns({
        "first_run": F.min(F.struct(*run_order)).over(key), "last_of_key": first(key.orderBy(*newest_first)),
        "last_of_title": first(Window.partitionBy("imdb_code").orderBy(*newest_first, "genre")),
        "first_of_title": first(Window.partitionBy("imdb_code", "run_id").orderBy("genre"))})


def collapse_runs(marked: DataFrame) -> DataFrame:
    """Rows of ``mark_runs`` folded into the one fact source that applying their runs in order would leave."""
    last = marked.where("last_of_key").withColumns({c: F.col(f"first_run.{c}") for c in ("run_id", "created_at")})
    # Row ids are given on writing.
    return fact_rows(last).withColumn("row_id", F.lit(None).cast("string"))


def collapse_details(marked: DataFrame) -> DataFrame:
    """Per code, the details of the last run that carried it (what sequential upserts leave)."""
    return marked.where("last_of_title").select(*DETAILS_COLUMNS)
