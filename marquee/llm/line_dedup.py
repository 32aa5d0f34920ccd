"""Removes lines that repeat, exactly or with small changes, anywhere in a corpus.

Lines are normalised and compared by the edit similarity of their words. Each connected group of
similar lines keeps its first occurrence. Which lines are compared follows from their SimHash. It
has ten blocks of 64 bits, and lines that agree in any block are compared. As one changed word may
flip bits everywhere in a SimHash of the whole line, each block is the SimHash of five words
only: those that come next on a ring of word hashes after the block's own mark. A change then spoils
the blocks that hold the changed word, and the others stay equal.
Exact copies go however short they are; only lines without any word stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.session import discard, durable
from marquee.sources.tables import read_table

BLOCKS = 10
MIN_PERCENT = 90
SHORTEST = 9  # words; in shorter lines no word may differ
# Thai to Lao, Burmese, Khmer, kana and Chinese characters: scripts that put no spaces between words.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"
LATER_SCRIPTS = r"[\u0E00-\x{3FFFF}]"
# Every ASCII character but letters, digits and line breaks, listed one by one: ranges take longer to look up.
NO_WORD = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum() and chr(code) != "\n")
BETWEEN_WORDS = f"[{NO_WORD}](?:[{NO_WORD}]++|(?<! ))"  # all but single spaces


def normalised(text: Column) -> Column:
    """Each line's words in lower case with one space between them; line breaks stay.

    A word is a run of letters and digits, and characters beyond ASCII count as letters. In scripts
    without spaces between words, each character is a word.
    """
    # One range is much faster to look for than eight, and texts in ASCII need no look.
    has_unspaced = (F.octet_length(text) > F.length(text)) & text.rlike(LATER_SCRIPTS)
    spaced = F.when(has_unspaced, F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    return F.regexp_replace(F.lower(spaced), BETWEEN_WORDS, " ")


def changes_allowed(n_words: Column) -> Column:
    """How many words may differ between similar lines of which the longer one has ``n_words``."""
    return F.floor(n_words * (100 - MIN_PERCENT) / 100)


def majority(a: Column, b: Column, c: Column) -> Column:
    """Each bit as at least two of the three integers have it."""
    return a.bitwiseAND(b).bitwiseOR(a.bitwiseXOR(b).bitwiseAND(c))


def simhash_of_five(a: Column, b: Column, c: Column, d: Column, e: Column) -> Column:
    """Each bit as at least three of the five hashes have it: their bits are added up, all 64 at once."""
    ones, twos = a.bitwiseXOR(b).bitwiseXOR(c), majority(a, b, c)
    return majority(twos, majority(ones, d, e), ones.bitwiseXOR(d).bitwiseXOR(e))


def with_blocks(lines: DataFrame) -> DataFrame:
    """``lines`` (hash, line) as rows (hash, block), one for each block of the SimHash."""
    marks = [i * (1 << 64) // BLOCKS - (1 << 63) for i in range(BLOCKS)]
    hashes = F.array_distinct(F.transform(F.split("line", " "), lambda word: F.xxhash64(word)))
    codes = lines.where("hash is not null").select("hash", hashes.alias("codes"))
    # Sorted in among the hashes, each mark tells how many of them lie before it.
    ring = codes.select("hash", F.sort_array("codes").alias("ring"),
                        F.sort_array(F.concat("codes", F.array(*[F.lit(mark).cast("long") for mark in marks]))).alias("marked"))
    ring = ring.select("hash", "marked", F.concat("ring", F.slice("ring", 1, 5)).alias("ring"), F.size("ring").alias("n"))
    starts = [F.pmod(F.array_position("marked", F.lit(mark).cast("long")) - 1 - i, F.col("n")).cast("int") for i, mark in enumerate(marks)]
    nexts = ring.select("hash", "ring", F.posexplode(F.array(*starts)).alias("i", "start"))
    return nexts.select("hash", F.xxhash64("i", simhash_of_five(*[
        F.coalesce(F.get("ring", F.col("start") + k), F.lit(0)) for k in range(5)])).alias("block"))


def odd_words(codes: Column) -> list[Column]:
    """256 bits in four integers: words are dealt to the bits by their ``codes``, and those with an odd number are set."""
    def quarter(number: int) -> Column:
        return F.filter(codes, lambda code: code.bitwiseAND(F.lit(3)) == number)

    def flip(bits: Column, code: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(code, 2).bitwiseAND(F.lit(63)).cast("int")))

    return [F.aggregate(quarter(number), F.lit(0).cast("long"), flip) for number in range(4)]


def may_be_similar(a: Column, b: Column) -> Column:
    """False only for lines that have too many different words, whatever their order.

    A replaced word changes two of the bits at most, an added or missing one changes one.
    """
    allowed = changes_allowed(F.greatest(a["n_words"], b["n_words"]))
    differing = sum((F.bit_count(a[f"odd{i}"].bitwiseXOR(b[f"odd{i}"])) for i in range(1, 4)), F.bit_count(a["odd0"].bitwiseXOR(b["odd0"])))
    return (F.abs(a["n_words"] - b["n_words"]) <= allowed) & (differing <= 2 * allowed)


def spelled(codes: Column) -> Column:
    """One character for each word's code, so that an edit distance of such texts counts words.

    The characters are the 20,992 from U+4E00 on.
    """
    character = lambda code: F.hex(F.pmod(code, F.lit(20992)) + 0x4E00)
    return F.decode(F.unhex(F.array_join(F.transform(codes, character), "")), "UTF-16BE")


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of line hashes whose ``texts`` (hash, spelled, traits) are similar."""
    both = pairs.join(texts.toDF("a", "line_a", "traits_a"), "a").join(texts.toDF("b", "line_b", "traits_b"), "b")
    allowed = changes_allowed(F.greatest(F.length("line_a"), F.length("line_b"))).cast("int")
    # With the bound a comparison stops early, and -1 stands for more. A filter works out each mention of a distance anew.
    distance = F.call_function("levenshtein", "line_a", "line_b", allowed)
    return both.where(F.when(may_be_similar(F.col("traits_a"), F.col("traits_b")), distance >= 0)).select("a", "b")


def in_slots(shared: DataFrame) -> DataFrame:
    """``shared`` (hash, block, n_words) as rows (hash, slot, home): lines of one block and about one length.

    Lengths fall into classes a ninth apart, so similar lines are at most one class apart. Each line
    is at home in its own class and a guest in the next one, where it meets the longer lines.
    """
    size = F.floor(F.log("n_words") / F.log(F.lit(10 / 9)))
    rows = shared.select("hash", "block", F.explode(F.array(
        F.struct(size.alias("class"), F.lit(True).alias("home")), F.struct((size + 1).alias("class"), F.lit(False).alias("home")))).alias("s"))
    return rows.select("hash", F.xxhash64("block", "s.class").alias("slot"), "s.home")


def similar_groups(lines: DataFrame) -> DataFrame:
    """(hash, group) of ``lines`` (hash, line, n_words) that are similar to another line.

    First each line is compared with one line of each of its slots, the hub. Every slot draws its own,
    so a line of a large family meets several others, and nearly all of the family is joined up. Then
    only pairs between different groups are left to compare.
    """
    ends = F.min("hash").alias("low"), F.max("hash").alias("high")
    blocks = with_blocks(lines).repartition("block")  # dealt out once, for the common blocks and for the join
    common = blocks.groupBy("block").agg(*ends).where("low < high").select("block")
    met = in_slots(blocks.join(common.hint("shuffle_hash"), "block").join(lines.select("hash", "n_words"), "hash"))
    met = durable(met, "met")
    drawn = F.min(F.struct(F.xxhash64("slot", "hash"), "hash"))["hash"].alias("hub")
    hubs = met.groupBy("slot").agg(drawn, *ends, F.max("home").alias("used")).where("low < high and used")
    slots = durable(met.join(hubs.select("slot", "hub"), "slot"), "slots")
    discard(met)
    codes = F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    coded = lines.join(slots.select("hash").distinct(), "hash", "left_semi").select("hash", "n_words", codes.alias("codes"))
    texts = durable(coded.select("hash", spelled(F.col("codes")).alias("line"), F.struct(
        "n_words", *[bits.alias(f"odd{i}") for i, bits in enumerate(odd_words(F.col("codes")))]).alias("traits")), "texts")
    spokes = slots.where("hub <> hash").select(F.greatest("hub", "hash").alias("a"), F.least("hub", "hash").alias("b"))
    links = durable(similar(spokes.distinct(), texts), "links")
    groups = connected_components(links).toDF("hash", "group")
    grouped = durable(slots.drop("hub").join(groups, "hash", "left").withColumn("group", F.coalesce("group", "hash")), "grouped-slots")
    mixed = grouped.groupBy("slot").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    grouped = grouped.join(mixed, "slot", "left_semi").join(texts.select("hash", "traits"), "hash").select("slot", "hash", "home", "traits", "group")
    a = grouped.where("home").drop("home").toDF("slot", "a", "traits_a", "group_a")
    b = grouped.toDF("slot", "b", "home_b", "traits_b", "group_b")
    rest = a.join(b, (a["slot"] == b["slot"]) & (F.col("group_a") != F.col("group_b")) & (~F.col("home_b") | (F.col("a") < F.col("b")))
                  & may_be_similar(F.col("traits_a"), F.col("traits_b")))
    more = similar(rest.select("a", "b").distinct(), texts)
    return connected_components(links.unionByName(more)).toDF("hash", "group")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, at) of every line that repeats an earlier one, by document id and line number."""
    # The outer form of posexplode spares a filter for empty arrays, which would split every text twice.
    lines = docs.select("doc_id", F.posexplode_outer(F.split(normalised(F.col("text")), "\n")).alias("at", "line"))
    lines = lines.select("doc_id", "at", F.trim("line").alias("line"))
    lines = durable(lines.where("line <> ''").select("doc_id", "at", F.xxhash64("line").alias("hash"), "line"), "lines")
    first = F.min(F.struct("doc_id", "at", "line")).alias("first")
    n_words = F.length("first.line") - F.length(F.replace("first.line", F.lit(" "), F.lit(""))) + 1
    distinct = durable(lines.groupBy("hash").agg(first, F.count("*").alias("n"))
                             .select("hash", "n", "first.doc_id", "first.at", "first.line", n_words.alias("n_words")), "distinct-lines")
    places = durable(lines.select("doc_id", "at", "hash"), "places")
    discard(lines)
    grouped = distinct.join(similar_groups(distinct.where(F.col("n_words") >= SHORTEST).select("hash", "line", "n_words")), "hash", "left")
    grouped = grouped.select("hash", F.coalesce("group", "hash").alias("group"), "n", F.struct("doc_id", "at").alias("first"))
    keepers = grouped.groupBy("group").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1")
    repeats = grouped.select("hash", "group").join(keepers.select("group", "first"), "group").select("hash", "first")
    return places.join(repeats, "hash").where(F.struct("doc_id", "at") > F.col("first")).select("doc_id", "at")


def drop_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` without repeated lines in ``text``; ``removed`` names a new column for their number.

    Documents keep their other columns. A null text stays null, and a document whose lines all
    repeat keeps an empty text. Rows that share a doc_id lose the same line numbers only where
    each of them repeats; rows without a doc_id are left as they are.
    """
    gone = repeated_lines(docs.select("doc_id", "text").where("doc_id is not null")).groupBy("doc_id").agg(
        F.collect_set("at").alias("gone"))
    packed = docs.select("doc_id", F.struct("*").alias("row")).join(gone, "doc_id", "left")
    n_gone = F.coalesce(F.size("gone"), F.lit(0))
    lines = F.filter(F.split("row.text", "\n"), lambda line, at: ~F.array_contains("gone", at))
    text = F.when(n_gone > 0, F.array_join(lines, "\n")).otherwise(F.col("row.text"))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return packed.select(*columns, *([n_gone.alias(removed)] if removed else []))


def drop_repeated_lines_and_empty_documents(docs: DataFrame) -> DataFrame:
    """``drop_repeated_lines`` without the documents that had words and lost all their lines."""
    mark = "lines_removed_from_" + "_".join(docs.columns)  # no column of docs has this name
    cleaned = drop_repeated_lines(docs, mark)
    return cleaned.where((F.col(mark) == 0) | F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x00-\x20]")).drop(mark)


def dedupe_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones, and how many went."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents, removed="n_removed_lines")
