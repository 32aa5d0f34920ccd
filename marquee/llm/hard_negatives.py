"""Mines hard negatives: vectors of another label that are almost as close to an anchor as its positives.

Vectors are dealt into blocks, and every anchor is searched in every block by Fagin's threshold
algorithm. A block holds one list for each dimension, sorted by the vectors' value there. Lists are
read in step from the end that raises the anchor's score, and each vector met for the first time is
scored in full. No vector still unseen can score more than the values last read in all lists give
together. The search ends once that threshold is below the last score wanted in each window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import durable

BLOCK = 8192  # vectors
BATCH = 512  # anchors that one task row carries
DEPTH = 32  # entries read from each list at first; doubled from round to round
ANY = (-(1 << 62), 1 << 62)
FOUND = "anchor_id long, window long, vec_id long, score long"


class SortedLists:
    """A block of integer vectors with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.ascending = np.argsort(vectors, axis=0, kind="stable")
        self.largest = int(np.abs(vectors).max(initial=0))
        self.floats = vectors.astype(np.float64)

    def search(self, anchor: int, label: int, vector: np.ndarray, same_label: bool, windows: list[tuple[int, int]],
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest score), the positions of its k best vectors, and all scores taken.

        They have the anchor's label, or another one, as ``same_label`` says. The anchor itself is left out.
        """
        n = len(self.ids)
        # Below 2**53 floating-point sums of integers are exact, and much faster.
        vectors, query = self.vectors, vector
        if self.largest * int(np.abs(vector).sum()) < 1 << 53:
            vectors, query = self.floats, vector.astype(np.float64)
        scores, seen = np.zeros(n, np.int64), np.zeros(n, bool)
        allowed = ((self.labels == label) == same_label) & (self.ids != anchor)
        used = np.flatnonzero(vector)
        falling = vector[used] > 0
        read, depth = 0, DEPTH
        while True:
            until = min(n, read + depth) if len(used) else n
            steps = np.arange(read, until)[:, None]
            met = self.ascending[np.where(falling, n - 1 - steps, steps), used].ravel() if len(used) else np.arange(n)
            new = np.zeros(n, bool)
            new[met] = True
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            scores[new] = vectors[new] @ query
            read, depth = until, 2 * depth
            candidates = np.flatnonzero(seen & allowed)
            reached = scores[candidates]
            inside = [candidates[(reached >= low) & (reached <= high)] for low, high in windows]
            if seen.all():
                break
            last = self.ascending[np.where(falling, n - read, read - 1), used]
            threshold = int(self.vectors[last, used] @ vector[used])
            if all(threshold < low or len(found) >= k and threshold < np.partition(scores[found], -k)[-k]
                   for found, (low, _) in zip(inside, windows)):
                break
        return [(found[np.lexsort((self.ids[found], -scores[found]))[:k]], scores) for found in inside]


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def searcher(same_label: bool, k: int):
    """A function that searches the anchors of each row in its block of vectors."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, lists = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                number, members, anchors = (batch[name][i] for name in ("block", "members", "anchors"))
                members, anchors = members.values, anchors.values
                vectors = members.field("vector")
                width = max(np.diff(v.offsets.to_numpy()).max() for v in (vectors, anchors.field("vector")))
                if number.as_py() != block or lists.vectors.shape[1] < width:
                    block = number.as_py()
                    lists = SortedLists(members.field("vec_id").to_numpy(), members.field("label").to_numpy(), matrix(vectors, width))
                queries, rows = matrix(anchors.field("vector"), lists.vectors.shape[1]), []
                for anchor, vector in zip(anchors, queries):
                    anchor_id, windows = anchor["vec_id"].as_py(), anchor["windows"].as_py()
                    bounds = [(w["low"], w["high"]) for w in windows]
                    for w, (found, scores) in zip(windows, lists.search(anchor_id, anchor["label"].as_py(), vector, same_label, bounds, k)):
                        rows += [(anchor_id, w["id"], int(lists.ids[at]), int(scores[at])) for at in found]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)],
                                                 ["anchor_id", "window", "vec_id", "score"])

    return search


def best_in_windows(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, vec_id, score, rank) of the k best ``vectors`` in each window of ``anchors``.

    ``vectors`` has (vec_id, label, vector) and ``anchors`` also windows of (id, low, high). Blocks of
    both meet pairwise; only each block's k best leave it. Ties go to the smaller vec_id.
    """
    blocks, batches = (max(1, -(-rows.count() // size)) for rows, size in ((vectors, BLOCK), (anchors, BATCH)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    members = vectors.groupBy(dealt(blocks).alias("block")).agg(F.collect_list(F.struct("vec_id", "label", "vector")).alias("members"))
    queries = anchors.groupBy(dealt(batches).alias("batch")).agg(F.collect_list(F.struct("vec_id", "label", "vector", "windows")).alias("anchors"))
    # All blocks together get as many copies of the anchors as there are blocks. Spark's estimate leaves that
    # out, and it would broadcast them through the driver. A merge join deals them out instead.
    copies = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = copies.hint("merge").join(members, "block")
    found = met.select("block", "members", "anchors").mapInArrow(searcher(same_label, k), FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``anchors`` among ``vectors``.

    Both have (vec_id, label, vector of integers). A positive is one of the anchor's closest vectors
    of its label. Its negatives are the closest vectors of other labels whose score is between
    ``low_percent`` and ``high_percent`` of the positive's; closer ones are likely mislabelled.
    """
    everywhere = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(ANY[0]).alias("low"), F.lit(ANY[1]).alias("high")))
    positives = durable(best_in_windows(vectors, anchors.withColumn("windows", everywhere), True, n_positives), "positives")
    score = F.col("score")
    windows = positives.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("id"), F.ceil(score * low_percent / 100).alias("low"), F.floor(score * high_percent / 100).alias("high"))).alias("windows"))
    searched = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    negatives = best_in_windows(vectors, searched, False, n_negatives).select(
        "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(known, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of ``embeddings`` (vec_id, label, embedding), in units of 1/256, rounded down.

    Rows without an id, a label or a vector, or with a component that is null or not finite, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return usable.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))
