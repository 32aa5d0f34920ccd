"""Landed JSON text: validation against the record schema, quarantine reasons, flattening.

Each payload is parsed once into a VARIANT (JVM-side, no Python). Validity rules, checked in
order, give the first reason a payload cannot be staged:

1. ``malformed``: the text is not one JSON object (empty text, truncated JSON, an HTML page).
2. ``missing_id``: ``id`` is absent, null, not a string, or empty.
3. ``bad_type``: a used leaf holds the wrong JSON type: integers for year, month, day, seconds
   and voteCount; numbers for aggregateRating and amounts; strings for texts and currencies;
   ``genres.genres`` and ``directors`` must be arrays of objects.

Field names are case-sensitive; fields that staging does not keep are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import RECORD_LIST_WIDTHS, RECORD_SCHEMA, STAGED_LEAVES, STAGING_COLUMNS
from marquee.sources.feed import leaf_paths

MALFORMED = "malformed"
MISSING_ID = "missing_id"
BAD_TYPE = "bad_type"

_INTEGER = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_STRING = "^STRING$"
# Lists that must hold objects.
_OBJECT_LISTS = ["$.genres.genres", "$.directors"]

# Staged leaves with their JSON path and declared type, e.g. genres_genres_3_text -> $.genres.genres[3].text.
LEAF_PATHS = {name: (path, dtype) for name, path, dtype in leaf_paths(RECORD_SCHEMA, RECORD_LIST_WIDTHS)}


def _type_at(v: Column, path: str) -> Column:
    """JSON type name at ``path`` ('BIGINT', 'STRING', 'VOID' for null, ...); null when absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _leaf_ok(v: Column, path: str, dtype: T.DataType) -> Column:
    t = _type_at(v, path)
    pattern = _INTEGER if isinstance(dtype, T.LongType) else _NUMBER if isinstance(dtype, T.DoubleType) else _STRING
    return t.isNull() | (t == "VOID") | t.rlike(pattern)


def _list_of_objects(v: Column, path: str) -> Column:
    t = _type_at(v, path)
    elems = F.variant_get(v, path, "array<variant>")
    objects = F.forall(elems, lambda e: F.schema_of_variant(e).startswith("OBJECT") | (F.schema_of_variant(e) == "VOID"))
    return t.isNull() | (t == "VOID") | (t.startswith("ARRAY") & objects)


def parse_json(rows: DataFrame, text: str) -> DataFrame:
    """Add ``_v``, the value of a column of JSON text, or null unless the text is exactly one value."""
    # The parser stops after a first complete value. Wrapped as a field with another one after it,
    # a text that holds anything more than one value breaks the wrapper or adds to its fields.
    wrapped = F.try_parse_json(F.concat(F.lit('{"record":'), F.col(text), F.lit(',"rest":0}')))
    return rows.withColumn("_w", F.try_variant_get(wrapped, "$", "map<string,variant>")) \
               .withColumn("_v", F.when(F.size("_w") == 2, F.when(F.col("_w")["rest"].isNotNull(), F.col("_w")["record"]))) \
               .drop("_w")


def with_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` to parsed records ``_v``: null for a valid one."""
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    id_type = F.schema_of_variant(F.variant_get(v, "$.id", "variant"))
    id_text = F.try_variant_get(v, "$.id", "string")
    id_ok = F.coalesce((id_type == "STRING") & (id_text != ""), F.lit(False))
    staged = [LEAF_PATHS[name] for name, _ in STAGED_LEAVES if name in LEAF_PATHS and name != "id"]
    checks = [_leaf_ok(v, path, dtype) for path, dtype in staged] + [_list_of_objects(v, p) for p in _OBJECT_LISTS]
    types_ok = F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(False))
    reason = (F.when(~is_object, MALFORMED).when(~id_ok, MISSING_ID).when(~types_ok, BAD_TYPE))
    return parsed.withColumn("reason", reason)


def checked_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct (batch_id, src_pos), as ``checked_records`` gives it."""
    return checked_records(parse_json(payloads.dropDuplicates(["batch_id", "src_pos"]), "payload"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """(batch_id, landed_at, records) of each distinct response: the elements of its JSON array,
    or null if the body is anything but one array. The fetch time stands for the landing time."""
    parsed = parse_json(responses.dropDuplicates(["batch_id"]), "body")
    records = F.when(F.schema_of_variant("_v").startswith("ARRAY"), F.try_variant_get("_v", "$", "array<variant>"))
    return parsed.select("batch_id", F.col("fetched_at").alias("landed_at"), records.alias("records"))


def response_records(parsed: DataFrame) -> DataFrame:
    """One row per array element of parsed responses, numbered from 0, with its own JSON text."""
    elements = parsed.select("batch_id", "landed_at", F.posexplode("records").alias("src_pos", "_v"))
    return elements.withColumns({"src_pos": F.col("src_pos").cast("long"), "payload": F.to_json("_v")})


def checked_records(parsed: DataFrame) -> DataFrame:
    """Parsed records with their reason (null when valid), the original text, and the staging
    columns read from the record (null for an invalid one).

    Leaves are read with ``try_variant_get``; for a valid payload its types are already checked,
    so the reads are exact.
    """
    checked = with_reason(parsed)
    types = dict(STAGED_LEAVES)
    valid = F.col("reason").isNull()
    leaves = [F.when(valid, F.try_variant_get(F.col("_v"), LEAF_PATHS[name][0], types[name].simpleString()))
              .alias(name) if name in LEAF_PATHS else F.lit(None).cast(types[name]).alias(name)
              for name, _ in STAGED_LEAVES]
    return checked.select("batch_id", "src_pos", "landed_at", "payload", "reason", *leaves)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staging rows of the valid payloads, quarantine rows of the invalid ones)."""
    valid = (checked.where(F.col("reason").isNull())
             .withColumnsRenamed({"batch_id": "run_id", "landed_at": "created_at"}).select(*STAGING_COLUMNS))
    rejected = checked.where(F.col("reason").isNotNull()).select("batch_id", "src_pos", "reason", "payload")
    return valid, rejected


def split_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staging rows of valid payloads, quarantine rows of invalid ones), one per (batch_id, src_pos)."""
    return split_checked(checked_payloads(payloads))
