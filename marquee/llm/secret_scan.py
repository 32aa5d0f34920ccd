"""Finds secrets in texts and tells copied examples from live-looking credentials.

Patterns find candidates. A value that turns up under many owners is an example that people have
copied; one that stays with a single owner looks live. Besides the spans of the base patterns,
which are always reported, long random-looking strings are reported if their owner is unique.
Only hashes of the values leave the scan, never the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import durable
from marquee.sources.tables import read_table

# Kinds in the order in which spans with equal starts are listed. The values of "assign" are the
# pattern's second group.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{32,}",
    "opaque": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}[0-9])[A-Za-z0-9_-]{24,}",
}
VALUE_GROUP = {"assign": 2}
MIN_VALUE = {"assign": 8, "access": 16, "hex": 32, "opaque": 24}
BASE_KINDS = ("assign", "access", "hex")


def find(text: Column, kind: str) -> Column:
    """Matches of one kind in order: the characters between it and the match before, its own
    length, and its value's hash, or null if the value is too short to count."""
    pattern = F.lit(PATTERNS[kind])
    values = F.regexp_extract_all(text, pattern, F.lit(VALUE_GROUP.get(kind, 0)))
    matches = F.arrays_zip(
        F.split(text, PATTERNS[kind], -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        values.alias("value"))
    found = F.transform(F.filter(matches, lambda m: m["match"].isNotNull()), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("length"),
        F.when(F.length(m["value"]) >= MIN_VALUE[kind], F.sha2(m["value"], 256)).alias("hash")))
    return F.when(text.rlike(PATTERNS[kind]), found)


def scan(docs: DataFrame, owner: str = "source") -> tuple[DataFrame, DataFrame]:
    """(documents, spans). Each document row gets a ``scan_id`` by which its spans name it.

    Spans are (scan_id, owner, kind_order, kind, start, end, hash), in code points, end exclusive.
    Positions are running sums over a document's matches, so texts with very many matches are
    sorted by Spark instead of being held in one row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.array(*[F.struct(F.lit(i).alias("kind_order"), F.lit(kind).alias("kind"), find(text, kind).alias("matches"))
                      for i, kind in enumerate(PATTERNS)])
    scanned = durable(docs.select("doc_id", F.col(owner).alias("owner"), F.monotonically_increasing_id().alias("scan_id"),
                                  found.alias("found")), "scan")
    matches = (scanned.select("scan_id", "owner", F.explode("found").alias("f"))
                      .select("scan_id", "owner", "f.kind_order", "f.kind", F.posexplode("f.matches").alias("at", "m")))
    until = Window.partitionBy("scan_id", "kind").orderBy("at")
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(until)
    spans = matches.select("scan_id", "owner", "kind_order", "kind", (end - F.col("m.length")).alias("start"),
                           end.alias("end"), F.col("m.hash").alias("hash")).where("hash is not null")
    return scanned.select("doc_id", "scan_id"), durable(spans, "spans")


def ownership(spans: DataFrame) -> DataFrame:
    """(hash, repositories, owners) over the whole corpus; each document counts as a repository.

    Rows are reduced to one for each value, owner and document before they are counted by value,
    so a value copied everywhere is summed up from partial counts.
    """
    return (spans.select("hash", "owner", "scan_id").distinct()
                 .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
                 .groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))


def scan_documents(spark: SparkSession, tables_dir: str, max_owners: int = 1) -> DataFrame:
    """Secrets in every document, with counts of live-looking and of widely copied ones.

    A value under at most ``max_owners`` owners looks live. A null text has no secrets; documents
    without a source share one owner. Repeated rows are scanned each and count as repositories of
    their own; an empty table gives no rows.
    """
    documents, spans = scan(read_table(spark, tables_dir, "documents"))
    rated = spans.join(ownership(spans), "hash").withColumn("live", F.col("owners") <= max_owners)
    is_base = F.col("kind").isin(*BASE_KINDS)
    written = F.struct("start", "kind_order", F.concat_ws(":", "kind", "start", "end").alias("span"))
    by_document = rated.where(is_base | F.col("live")).groupBy("scan_id").agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sort_array(F.collect_list(F.when(is_base, written))).alias("base"),
        F.sort_array(F.collect_list(written)).alias("all"),
        F.count(F.when(F.col("live"), 1)).alias("n_live"),
        F.count(F.when(~F.col("live"), 1)).alias("n_copied"))
    joined = {name: F.coalesce(F.array_join(F.transform(name, lambda s: s["span"]), ","), F.lit("")) for name in ("base", "all")}
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return documents.join(by_document, "scan_id", "left").select(
        "doc_id", *[count(f"n_{kind}") for kind in BASE_KINDS], F.sha2(joined["base"], 256).alias("base_sha256"),
        joined["all"].alias("spans"), count("n_live"), count("n_copied"))
