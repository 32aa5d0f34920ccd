"""Warehouse loads.

Tables load in the order genre, director, country, details, fact, so the fact never refers to
a dimension row that is not yet stored. Each table is created from the batch when absent and
upserted otherwise, with one audit row per table; a failure logs a failed row for that table's
stage and stops the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.keys import md5_hex
from marquee.operators import merge
from marquee.operators.audit import AuditLog
from marquee.operators.reshape import newest_batch
from marquee.plans.ingest import newest_run_id, stage_landed_feed
from marquee.plans.transform.cleaning import BATCH_GROUP, RUN_GROUP, clean_rows
from marquee.plans.transform.jobs import StarBatch, build_star, transform_newest
from marquee.schemas import FACT_KEY, LOOKUP_DIMS, STAGING_COLUMNS, WAREHOUSE_TABLES
from marquee.session import durable, scratch_path
from marquee.sources.tables import read_table
from marquee.sources.warehouse import Warehouse

MERGE_KEYS = {
    "dim_genre": ["genre_id"],
    "dim_country": ["country_id"],
    "dim_director": ["director_id"],
    "dim_details": ["imdb_code"],
    "fact_movie": FACT_KEY,
}


def _merge(name: str, target: DataFrame, source: DataFrame, earliest_lineage: bool = False) -> DataFrame:
    if name == "fact_movie":
        return merge.upsert_fact(target, source, earliest_lineage)
    if name == "dim_details":
        return merge.upsert_details(target, source)
    return merge.insert_absent(target, source, MERGE_KEYS[name][0])


def upsert_table(wh: Warehouse, name: str, source: DataFrame, buckets: list[int] | None = None,
                 trusted: bool = False, earliest_lineage: bool = False) -> None:
    """Merge ``source`` into table ``name``, rewriting only the buckets it touches.

    A table that has outgrown its buckets is written whole, dealt into more of them.
    ``buckets`` may be given when already known; ``trusted`` skips the duplicate-key check for
    sources unique by construction (a star built by the cleaning step).
    """
    if not trusted:
        merge.check_unique(source, MERGE_KEYS[name], name)
    if wh.written(name) and not wh.outgrown(name):
        buckets = wh.touched(name, source) if buckets is None else buckets
        if buckets:
            wh.rewrite_buckets(name, _merge(name, wh.read_buckets(name, buckets), source, earliest_lineage))
    else:  # in a first write under this root, the starting rows come from the seed folder
        wh.replace(name, _merge(name, wh.read(name), source, earliest_lineage))


def star_profile(wh: Warehouse, clean: DataFrame) -> dict[str, tuple[int, list[int]]]:
    """Row count and touched buckets of each star table of ``clean``, in one aggregation.

    Each bucket list holds at most the warehouse's bucket count, so it is safe to collect.
    """
    details = F.struct(*[F.col(c) for c in ("imdb_code", "title", "type", "certificate_rating")])
    code_bucket = wh.bucket_of("fact_movie", "imdb_code")
    aggs = [F.count("*").alias("fact_movie_n"), F.collect_set(code_bucket).alias("fact_movie_b"),
            F.count_distinct(details).alias("dim_details_n"), F.collect_set(code_bucket).alias("dim_details_b")]
    for dimension, (text, _) in LOOKUP_DIMS.items():
        bucket = F.pmod(F.xxhash64(md5_hex(text)), F.lit(wh.buckets_of(f"dim_{dimension}"))).cast("int")
        aggs += [F.count_distinct(text).alias(f"dim_{dimension}_n"), F.collect_set(bucket).alias(f"dim_{dimension}_b")]
    row = clean.agg(*aggs).first()
    return {name: (row[f"{name}_n"], sorted(row[f"{name}_b"])) for name in WAREHOUSE_TABLES}


def load_star_batch(wh: Warehouse, star: StarBatch, run_id: str, log: AuditLog,
                    tables: tuple[str, ...] = tuple(WAREHOUSE_TABLES)) -> None:
    """Create or upsert ``tables`` (default all five, in load order) from one batch's star,
    logging each under ``run_id``."""
    profile = star_profile(wh, star.clean)
    for name in tables:
        rows = star.table(name)
        count, buckets = profile[name]
        stage = f"upsert_{name}" if wh.has(name) else f"load_{name}"
        with log.stage(run_id, stage) as st:
            st.count_rows = count
            if stage.startswith("load_"):
                wh.replace(name, rows, count)
            else:
                upsert_table(wh, name, rows, buckets, trusted=True)


def _warehouse(spark: SparkSession, tables_dir: str, warehouse_dir: str | None, seeded: bool = True) -> Warehouse:
    root = warehouse_dir or scratch_path(spark, "warehouse")
    return Warehouse(spark, root, seed=tables_dir if seeded else None)


def _flush(wh: Warehouse, log: AuditLog) -> None:
    if log.entries:
        wh.append("etl_log", log.rows())


def _newest_star(wh: Warehouse) -> tuple[StarBatch, str]:
    """Clean the newest staged batch once (materialized), build its star, name its run."""
    batch = newest_batch(wh.read("staged_titles"))
    clean = durable(clean_rows(batch, BATCH_GROUP))
    run_id = clean.select(F.min("run_id").alias("r")).first()["r"]
    if run_id is None:  # no title of the batch has a genre, so no clean rows name the run
        run_id = batch.select(F.min("run_id").alias("r")).first()["r"]
    return build_star(clean), run_id


def _load_tables(spark: SparkSession, tables_dir: str, warehouse_dir: str | None,
                 tables: tuple[str, ...]) -> Warehouse:
    wh = _warehouse(spark, tables_dir, warehouse_dir)
    log = AuditLog(spark)
    try:
        star, run_id = _newest_star(wh)
        load_star_batch(wh, star, run_id, log, tables)
    finally:
        _flush(wh, log)
    return wh


def upsert_lookup_dims(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge the newest batch's genre, country and director values into the dimensions.

    Insert-if-absent on the id (a hash of the text). Returns the three resulting tables,
    tagged by dimension.
    """
    wh = _load_tables(spark, tables_dir, warehouse_dir, ("dim_genre", "dim_director", "dim_country"))
    parts = [wh.read(f"dim_{d}").select(F.lit(d).alias("dimension"), F.col(text).alias("value"),
                                        F.col(ident).alias("value_id"))
             for d, (text, ident) in LOOKUP_DIMS.items()]
    return reduce(DataFrame.unionByName, parts)


def upsert_details(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge the newest batch's title details into ``dim_details`` (overwrite matched codes, add new)."""
    return _load_tables(spark, tables_dir, warehouse_dir, ("dim_details",)).read("dim_details")


def upsert_fact(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge the newest batch's fact rows into ``fact_movie`` on the four-part key."""
    return _load_tables(spark, tables_dir, warehouse_dir, ("fact_movie",)).read("fact_movie")


def load_star(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the newest batch's star: dimensions first, then the fact; returns the resulting fact."""
    return _load_tables(spark, tables_dir, warehouse_dir, tuple(WAREHOUSE_TABLES)).read("fact_movie")


def run_etl(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """One full run: stage newly landed batches, clean the newest batch, load its star.

    A batch whose id is a staged run already is skipped whole, so a rerun stages nothing new.
    Every audit row of the run is written under the newest batch's run id. Returns the fact.
    """
    wh = _warehouse(spark, tables_dir, warehouse_dir)
    log = AuditLog(spark)
    run_id = None
    try:
        staged = wh.read("staged_titles").select(F.col("run_id").alias("batch_id")).distinct()
        landed = read_table(spark, tables_dir, "feed_records").join(staged, "batch_id", "left_anti")
        stage_landed_feed(wh, landed, log)
        star, run_id = transform_newest(wh, log)
        load_star_batch(wh, star, run_id, log)
    finally:
        log.assign_run(run_id or newest_run_id(wh))
        _flush(wh, log)
    return wh.read("fact_movie")


def loaded_runs(wh: Warehouse) -> DataFrame:
    """Runs whose fact load already succeeded, from the audit log (one row per run)."""
    log = wh.read("etl_log")
    done = log.where((F.col("status") == "success") & F.col("stage").isin("load_fact_movie", "upsert_fact_movie"))
    return done.select("run_id").distinct()


def _with_newer_loaded_runs(wh: Warehouse, rows: DataFrame, history: DataFrame) -> DataFrame:
    """Add, from ``history``, the rows of already-loaded runs newer than the oldest run in ``rows``.

    Runs applied out of order (a late run arriving after newer ones were loaded) are then folded
    again together with those newer runs, which gives the same tables as applying every run in
    (created_at, run_id) order. When no run arrives late, nothing is added.
    """
    oldest = rows.select(F.min(F.struct("created_at", "run_id"))).scalar()
    newer = (history.select("run_id", "created_at").distinct()
             .join(F.broadcast(loaded_runs(wh)), "run_id", "left_semi")
             .join(F.broadcast(rows.select("run_id").distinct()), "run_id", "left_anti")
             .where(F.struct("created_at", "run_id") > oldest))
    return rows.unionByName(history.join(F.broadcast(newer), "run_id", "left_semi").select(*STAGING_COLUMNS))


def replay_runs(wh: Warehouse, staged: DataFrame, log: AuditLog, history: DataFrame | None = None,
                from_scratch: bool = False) -> list[str]:
    """Apply staged runs to the warehouse as if loaded one by one, oldest first.

    Each run is cleaned on its own (its own statistics and forward fill). Applying upserts in
    run order leaves, per key, the first run's insert and the last run's values, so all runs
    fold into one merge per table: dimensions insert every new id, details take each code's
    latest run, and the fact takes each key's first lineage and latest measures. With
    ``history`` (the whole staging table), runs that arrive after newer runs were loaded are
    folded again with those runs, so arrival order does not change the result. With
    ``from_scratch``, tables that exist already are replaced. One audit row
    per new run and table is written, named as the sequential load would name it. Returns the
    new run ids, oldest first.
    """
    # Copies of a staged row (same run and position) need no separate pass: cleaning keeps one
    # row per title and run, and copies are identical.
    rows = staged.select(*STAGING_COLUMNS)
    new_runs = [r.run_id for r in rows.select("run_id", "created_at").distinct()
                .orderBy("created_at", "run_id").collect()]
    if not new_runs:
        return []
    if history is not None:
        rows = _with_newer_loaded_runs(wh, rows, history)
    clean = durable(merge.mark_runs(clean_rows(rows, RUN_GROUP)))
    star = build_star(clean)
    # One row per run: the per-run batch sizes are small driver-side metadata.
    sizes = clean.groupBy("run_id").agg(
        F.count("*").alias("fact_movie"), F.count_if("first_of_title").alias("dim_details"),
        *[F.count_distinct(text).alias(f"dim_{d}") for d, (text, _) in LOOKUP_DIMS.items()]).collect()
    counts = {name: {r.run_id: r[name] for r in sizes} for name in WAREHOUSE_TABLES}
    existed = {name: not from_scratch and wh.has(name) for name in WAREHOUSE_TABLES}
    folded = {
        "dim_genre": star.dim_genre,
        "dim_country": star.dim_country,
        "dim_director": star.dim_director,
        "dim_details": merge.collapse_details(clean),
        "fact_movie": merge.collapse_runs(clean),
    }
    for name in WAREHOUSE_TABLES:
        stage = f"upsert_{name}" if existed[name] else f"load_{name}"
        try:
            if existed[name]:
                upsert_table(wh, name, folded[name], trusted=True, earliest_lineage=True)
            else:
                wh.replace(name, folded[name])
        except Exception as exc:
            log.record(new_runs[-1], stage, "failed", error=exc)
            raise
    for i, run in enumerate(new_runs):
        for name in WAREHOUSE_TABLES:
            stage = f"load_{name}" if (i == 0 and not existed[name]) else f"upsert_{name}"
            log.record(run, stage, "success", counts[name].get(run, 0))
    return new_runs


def rebuild_warehouse(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the star from scratch by replaying every staged run in (created_at, run_id) order.

    Reads only the staging table and replaces any tables in ``warehouse_dir``. Returns the final fact.
    """
    wh = _warehouse(spark, tables_dir, warehouse_dir, seeded=False)
    staged = read_table(spark, tables_dir, "staged_titles")
    log = AuditLog(spark)
    try:
        replay_runs(wh, staged, log, from_scratch=True)
    finally:
        _flush(wh, log)
    return wh.read("fact_movie")
