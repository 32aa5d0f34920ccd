"""Surrogate keys and row ids, computed JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_hex(col: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a string, exactly as stored (no trim, case kept)."""
    return F.md5(F.col(col) if isinstance(col, str) else col)


def sha256_hex(col: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(F.col(col) if isinstance(col, str) else col, 256)


def hash_key(*cols: Column | str, sep: str = "|") -> Column:
    """MD5 key of one value, or of several values joined by ``sep``.

    A single string column hashes its own bytes. For several columns, each value is written as
    text and nulls as ``None`` so that a missing part still changes the key.
    """
    if len(cols) == 1:
        return md5_hex(F.col(cols[0]).cast("string") if isinstance(cols[0], str) else cols[0].cast("string"))
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("None")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def row_id() -> Column:
    """A random version-4 UUID in canonical text form, one per row.

    The value changes each time the plan is evaluated, so write it out (or checkpoint) once and
    read it back rather than recomputing.
    """
    return F.expr("uuid()")
