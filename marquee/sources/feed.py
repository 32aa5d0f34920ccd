"""Landed feed records: flattening nested records into staging columns.

A staging column is a leaf of the record named by its path joined with ``_``; list positions
count from 0. Lists are read to fixed widths, so flattening is a single projection with no
shuffle, and a missing parent, empty list or absent position gives a null leaf.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import RECORD_LIST_WIDTHS, RECORD_SCHEMA, STAGED_LEAVES, STAGING_COLUMNS


class LeafNameCollision(ValueError):
    """Two different paths flatten to the same column name."""


def leaf_paths(schema: T.StructType, widths: Mapping[str, int]) -> Iterator[tuple[str, str, T.DataType]]:
    """(column name, JSON path, type) of every leaf, reading list ``p`` to ``widths[p]`` positions.

    List paths in ``widths`` are dotted field paths such as ``genres.genres``.
    """
    def walk(dtype, name, json_path, field_path):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from walk(f.dataType, f"{name}_{f.name}" if name else f.name, f"{json_path}.{f.name}",
                                f"{field_path}.{f.name}" if field_path else f.name)
        elif isinstance(dtype, T.ArrayType):
            for i in range(widths.get(field_path, 0)):
                yield from walk(dtype.elementType, f"{name}_{i}", f"{json_path}[{i}]", field_path)
        else:
            yield name, json_path, dtype

    seen = set()
    for name, path, dtype in walk(schema, "", "$", ""):
        if name in seen:
            raise LeafNameCollision(f"two leaves flatten to {name!r}")
        seen.add(name)
        yield name, path, dtype


def leaf_column(record: Column, json_path: str) -> Column:
    """The column expression reading one leaf of a struct column by its JSON path."""
    col = record
    for part in json_path[2:].replace("]", "").split("."):
        field, *positions = part.split("[")
        col = col.getField(field)
        for pos in positions:
            col = F.get(col, int(pos))
    return col


def flatten(df: DataFrame, record_fields: list[str], widths: Mapping[str, int], keep: list[str] | None = None,
            passthrough: list[str] | None = None) -> DataFrame:
    """Flatten struct/list columns ``record_fields`` of ``df`` into one column per leaf.

    ``keep`` selects (and orders) the leaf columns wanted; a wanted leaf the records lack is a
    typed null. ``passthrough`` columns are carried unchanged.
    """
    record_schema = T.StructType([df.schema[f] for f in record_fields])
    rec = F.struct(*[F.col(f) for f in record_fields])
    leaves = {name: (leaf_column(rec, path), dtype) for name, path, dtype in leaf_paths(record_schema, widths)}
    names = keep if keep is not None else list(leaves)
    cols = []
    for name in names:
        if name in leaves:
            cols.append(leaves[name][0].alias(name))
        else:
            cols.append(F.lit(None).alias(name))
    return df.select(*cols, *(passthrough or []))


def read_landed_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read landed API responses: JSON arrays of records (``multi_line``) or JSON Lines.

    The record schema is given, so nothing is inferred and fields the pipeline never uses are
    skipped by the parser. JSON Lines files split across tasks; a multi-line array is read by
    one task per file, so land large responses as several files or as JSON Lines.
    """
    return spark.read.schema(RECORD_SCHEMA).option("multiLine", multi_line).json(path)


def with_positions(df: DataFrame, name: str = "src_pos") -> DataFrame:
    """Number rows 0..n-1 in read order (partition by partition), without a global sort.

    ``monotonically_increasing_id`` holds the partition index in its upper bits and the row's
    index within the partition in its lower 33 bits. Rows are counted per partition (one small
    row per partition), the counts become offsets, and each row's position is its partition's
    offset plus its index within the partition. Only the offsets, one per input partition, are
    broadcast. The input must read the same rows in the same order when evaluated twice (a file
    scan does).
    """
    low_bits = (1 << 33) - 1
    tagged = df.withColumn("_mono", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mono"), 33))
    counts = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    positioned = tagged.join(F.broadcast(offset_df), "_part", "left")
    return positioned.withColumn(
        name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mono").bitwiseAND(F.lit(low_bits))
    ).drop("_mono", "_part", "_offset")


def stamp_batch(records: DataFrame, run_id: str | None = None, created_at: dt.datetime | None = None) -> DataFrame:
    """Give every record of one fetched batch the same batch id, fetch time and a position.

    Defaults: a fresh UUID and the current local time. Positions follow read order.
    """
    run = run_id or str(uuid.uuid4())
    stamp = created_at or dt.datetime.now()
    stamped = records.select(F.lit(run).alias("batch_id"),
                             F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz").alias("fetched_at"), "*")
    return with_positions(stamped)


def stage_feed(feed: DataFrame) -> DataFrame:
    """Staging rows of landed feed records: one per distinct (batch_id, src_pos).

    A batch that landed twice is staged once; repeated copies of one title at different
    positions are all kept. The run is the batch and its stamp the fetch time.
    """
    fields = [f.name for f in RECORD_SCHEMA.fields]
    distinct = feed.dropDuplicates(["batch_id", "src_pos"])
    flat = flatten(distinct, fields, RECORD_LIST_WIDTHS, keep=[n for n, _ in STAGED_LEAVES],
                   passthrough=[F.col("batch_id").alias("run_id"), F.col("fetched_at").alias("created_at"), "src_pos"])
    types = dict(STAGED_LEAVES)
    return flat.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in STAGING_COLUMNS])
