"""Exact duplicates, infilling and hard negatives against brute force."""

import hashlib
import math
import random

import numpy as np
import pytest

from marquee.llm import exact_dedup, hard_negatives, infilling

EMBEDDINGS = "vec_id long, embedding array<float>, label int"
DOCUMENTS = "doc_id long, text string, place string, digest string"


def odd_texts():
    choose = random.Random(2)
    made_up = ["".join(choose.choices("ab é漢🎉\n\t", k=n)) for n in (1, 2, 3, 9, 700) for _ in range(25)]
    return [None, "", " \n", "a b", "ab", "a  b", "ab", "x" * 200_000, "x" * 200_000 + "\r", "has <P> inside", "<S", "<", *made_up]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    texts = dict(enumerate(odd_texts()))
    spark.createDataFrame([(i, t, "clash", None) for i, t in texts.items()], DOCUMENTS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder, {i: t or "" for i, t in texts.items()}


@pytest.mark.parametrize("n", [1, 2, 3, 1000])
def test_golomb_codes_give_the_values_back(n):
    values = np.unique(np.random.default_rng(n).integers(0, 1 << 64, n, np.uint64))
    for some in (values, values >> np.uint64(44), np.array([0, (1 << 64) - 1], np.uint64)):
        some = np.unique(some)
        coded = exact_dedup.golomb_encode(some)
        assert np.array_equal(exact_dedup.golomb_decode(coded), some)
    assert len(exact_dedup.golomb_encode(np.unique(values >> np.uint64(44)))) < 13 + 3 * n


def test_exact_duplicates(spark, corpus):
    folder, texts = corpus
    plain = {i: "".join(c for c in t if c not in " \t\n\x0b\x0c\r") for i, t in texts.items()}
    groups = {}
    for i, t in plain.items():
        groups.setdefault(t, []).append(i)
    got = exact_dedup.group_exact_duplicates(spark, folder).collect()
    assert len(got) == len(texts)
    for row in got:
        group = groups[plain[row.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i]), i))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), row.doc_id == keep)
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_one_of_several_equal_rows_is_kept(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b c"), (None, "bc"), (1, "d")]
    got = exact_dedup.group_equal_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(got) == 6 and sorted(r.group_size for r in got if r.kept) == [1, 2, 3]


def test_infilling(spark, corpus):
    folder, texts = corpus
    forms = set()
    for row in infilling.prepare_infilling(spark, folder).collect():
        text, digest = texts[row.doc_id], hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        form = "spm" if h[3] % 100 < 20 else "psm"
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            form, output = "plain", text
        elif form == "psm":
            output = f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        else:
            output = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        forms.add(form)
        assert (row.n, row.form, row.output_sha256) == (len(text), form, hashlib.sha256(output.encode()).hexdigest())
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if form == "plain" else (a, b - a))
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert forms == {"plain", "psm", "spm"}


def best(rows, k):
    return sorted(rows, key=lambda r: (-r[0], r[1]))[:k]


@pytest.mark.parametrize("size", [8192, 40])
def test_hard_negatives(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK", size)
    random_numbers = np.random.default_rng(3)
    vectors = random_numbers.normal(0.02, 0.1, (400, 6)).round(2).tolist()
    rows = [(i, v, i % 4) for i, v in enumerate(vectors)]
    rows[50:57] = [(50, None, 1), (51, [0.1, None] + [0.0] * 4, 1), (52, [float("nan")] * 6, 2), (53, [float("inf")] * 6, 2),
                   (54, [0.1] * 6, None), (55, [0.0] * 6, 1), (56, [0.1] * 6, 3)]
    embeddings = spark.createDataFrame(rows, EMBEDDINGS)
    known = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label)
             for i, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for anchor in (i for i in known if i % 50 == 0):
        scored = [(sum(a * b for a, b in zip(known[anchor][0], v)), i, label == known[anchor][1]) for i, (v, label) in known.items() if i != anchor]
        for positive, positive_id, _ in best([s for s in scored if s[2]], 5):
            fitting = [s for s in scored if not s[2] and 50 * positive <= 100 * s[0] <= 95 * positive]
            want |= {(anchor, positive_id, rank, i, positive, score) for rank, (score, i, _) in enumerate(best(fitting, 3), 1)}
    vectors = hard_negatives.usable_vectors(embeddings)
    got = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert len(got) == len(want) > 50 and set(map(tuple, got)) == want


def test_threshold_search_reads_only_part_of_the_lists():
    random_numbers = np.random.default_rng(4)
    vectors = random_numbers.integers(-20, 20, (5000, 3))
    vectors[77] = 500
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000, int), vectors)
    (found, scores), = lists.search(1, 0, np.array([3, 2, 1]), True, [hard_negatives.ANY], 1)
    assert found.tolist() == [77] and np.count_nonzero(scores) < 200


def test_empty_tables(spark, workdir):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{workdir}/documents.parquet")
    for query in (exact_dedup.group_exact_duplicates, infilling.prepare_infilling):
        assert query(spark, workdir).collect() == []
    vectors = hard_negatives.usable_vectors(spark.createDataFrame([], EMBEDDINGS))
    assert hard_negatives.mine_hard_negatives(vectors, vectors).collect() == []


def test_anchors_are_not_broadcast_to_the_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 10)
    vectors = spark.range(100).selectExpr("id AS vec_id", "id % 3 AS label", "array(id, 100 - id) AS vector")
    anchors = vectors.where("vec_id % 50 = 0").selectExpr("*", "array(named_struct('id', 0L, 'low', -1L, 'high', 1000000L)) AS windows")
    found = hard_negatives.best_in_windows(vectors, anchors, True, 2)
    assert found.count() == 4
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
