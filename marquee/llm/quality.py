"""Quality rules whose cutoffs come with a guarantee.

Every document gets a few signals, such as the share of symbols. For each signal there is a fixed
ladder of cutoffs, from lenient to strict. Documents labelled as good are the holdout: going down
a ladder, each cutoff is tested for rejecting more than the allowed share of good documents,
by the exact binomial tail, and the last one before the first failure is used. The error level
is divided among all ladders of all strata, so with the stated confidence no stratum loses more
than ``max_loss`` of its good documents. A stratum with too few labels to prove that keeps all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import durable
from marquee.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Signals, each with its cutoffs from lenient to strict. Higher values are worse.
LADDERS = {
    "symbol_share": [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03],
    "repeat_share": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
    "dup_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "word_length": [30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0],
}


def measure(docs: DataFrame, into: str = "signals") -> DataFrame:
    """``docs`` with a struct column ``into`` of counts over the whole ``text`` (null: empty).

    Three-word windows are compared by 64-bit hashes. Sorting them with their positions puts equal
    windows side by side, so long texts take n log n steps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words, windows, ordered, places = map(F.col, ("words", "windows", "ordered", "places"))
    rows = docs.select(F.struct("*").alias("row"), F.array_remove(F.split(text, WHITE + "+"), "").alias("words"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
                       (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"))
    window = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    rows = rows.select(
        "row", "n_symbols", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > 3, F.slice(window, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"))
    rows = rows.withColumn("ordered", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("at"))))))
    repeated = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"])
                        | (x["hash"] == F.get(ordered, i + 1)["hash"]))
    rows = rows.drop("windows").withColumn("places", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    covered = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
    counts = {"n_words": F.col("n_words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
              "n_lines": F.col("n_lines"), "n_dup_lines": F.col("n_dup_lines"),
              "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0))}
    return rows.select("row", F.struct(*[c.cast("long").alias(name) for name, c in counts.items()]).alias(into)) \
               .select("row.*", into)


def base_failed(counts: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated three-word windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def signal_values(counts: Column) -> dict[str, Column]:
    words, chars = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["word_chars"], F.lit(1))
    return {
        "symbol_share": counts["n_symbols"] / chars,
        "repeat_share": counts["n_repeat_words"] / words,
        "dup_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "word_length": counts["word_chars"] / words,
    }


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series from n + 9 on, carried back to n."""
    x = n.cast("double") + 9
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - sum((F.log(n.cast("double") + i) for i in range(2, 9)), F.log(n.cast("double") + 1))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of chance ``p``, summed down from k."""
    k, n = k.cast("double"), n.cast("double")
    at_k = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda sums, i: F.struct(
            (sums["term"] * (k - i + 1) / (n - k + i) * ((1 - p) / p)).alias("term"),
            (sums["total"] + sums["term"] * (k - i + 1) / (n - k + i) * ((1 - p) / p)).alias("total")),
        lambda sums: sums["total"])
    return F.least(at_k * terms, F.lit(1.0))


def choose_cutoffs(good: DataFrame, counts: str = "signals", stratum: str = "stratum",
                   max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, cutoffs): for each stratum a map from signal to its proven cutoff.

    ``good`` holds documents labelled as good that pass the base rules. Only counts for each
    stratum and step leave the first aggregation, whatever the number of labels.
    """
    values = signal_values(F.col(counts))
    steps = [F.struct(F.lit(name).alias("signal"), F.array_position(
        F.array(*[values[name] > cutoff for cutoff in ladder]), True).alias("step"))
        for name, ladder in LADDERS.items()]
    reached = (good.select(F.col(stratum).alias("stratum"), F.explode(F.array(*steps)).alias("s"))
                   .groupBy("stratum", "s.signal", "s.step").count())
    ladders = F.create_map(*[x for name, ladder in LADDERS.items() for x in (F.lit(name), F.array(*map(F.lit, ladder)))])
    by_signal = durable(reached.groupBy("stratum", "signal").agg(
        F.sum("count").alias("n"), F.collect_list(F.struct("step", "count")).alias("steps")), "steps")
    tests = max(1, by_signal.count())
    tested = by_signal.withColumn("ladder", ladders[F.col("signal")]).select(
        "stratum", "signal", "n", "steps", F.posexplode("ladder").alias("at", "cutoff"))
    lost = F.aggregate("steps", F.lit(0).cast("long"), lambda total, s: total + F.when(
        (s["step"] > 0) & (s["step"] <= F.col("at") + 1), s["count"]).otherwise(0))
    tested = tested.withColumn("lost", lost)
    proven = binomial_tail(F.col("lost"), F.col("n"), max_loss / len(LADDERS)) <= error / tests
    first_failure = tested.groupBy("stratum", "signal").agg(
        F.min(F.when(~proven, F.col("at"))).alias("failed_at"),
        F.sort_array(F.collect_list(F.struct("at", "cutoff"))).alias("ladder"))
    chosen = first_failure.select("stratum", "signal", F.get(
        "ladder", F.coalesce("failed_at", F.size("ladder")) - 1)["cutoff"].alias("cutoff")).where("cutoff is not null")
    return chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("signal", "cutoff"))).alias("cutoffs"))


def judge(measured: DataFrame, labels: DataFrame, counts: str = "signals", stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``labels`` (doc_id, quality) marks good documents with quality 1; a document labelled both
    ways counts as good. Documents of a null stratum form a stratum of their own.
    """
    rows = measured.withColumn("stratum", F.coalesce(F.col(stratum).cast("string"), F.lit(""))) \
                   .withColumn("base_failed", base_failed(F.col(counts)))
    good_ids = labels.where("quality = 1").select("doc_id").distinct()
    good = rows.where(~F.col("base_failed")).select("doc_id", "stratum", counts).join(good_ids, "doc_id", "left_semi")
    # Written out, the table's true size is known, and the planner broadcasts it only if it is small.
    cutoffs = durable(choose_cutoffs(good, counts), "cutoffs")
    beyond = [F.coalesce(value > F.col("cutoffs")[name], F.lit(False))
              for name, value in signal_values(F.col(counts)).items()]
    bad = beyond[0]
    for condition in beyond[1:]:
        bad = bad | condition
    return rows.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~bad).drop("stratum", "cutoffs")


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that fail the base rules or a proven cutoff; columns stay as they are."""
    columns = docs.columns
    counts = "signals_of_" + "_".join(columns)  # no column of docs has this name
    packed = durable(measure(docs.select("doc_id", "text", "lang", F.struct("*").alias("row")), counts).drop("text"), "measured")
    return judge(packed, labels, counts).where("kept").select("row.*")


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document.

    A null text has no words and fails the base rules. Repeated rows are each rated; an empty
    table gives no rows, and without labels only the base rules reject.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = durable(measure(documents).drop("text"), "measured")
    rated = judge(measured, read_table(spark, tables_dir, "labels"))
    return rated.select("doc_id", *[F.col("signals")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")
