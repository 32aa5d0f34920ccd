"""The whole cleaning of a corpus, on documents that the test makes up."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, `group` string, hash long, token_ids string"


def prose(seed, n):
    choose = random.Random(seed)
    return " ".join("".join(choose.choices("abcdefghij", k=choose.randint(2, 8))) for _ in range(n))


def write_tables(spark, folder, docs, items):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, 0) for i, *_ in docs if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_all_stages_on_odd_documents(spark, workdir):
    good, near, item = prose(1, 200), prose(2, 200), prose(3, 30)
    texts = {
        0: good,
        1: good,  # loses its only line
        2: near,
        3: " ".join([*near.split()[:185], *prose(4, 15).split()]),  # too different as a line, alike as a document
        4: item + " " + prose(5, 150),  # holds a benchmark item
        5: prose(6, 120) + "\n" + prose(7, 60),
        6: "too short",
        7: None,
        8: "",
    }
    rows = [(i, t, None, "s", None, "kept", 1, f"own {i}") for i, t in texts.items()]
    write_tables(spark, workdir, [*rows, rows[5]], [("a", item), ("b", None)])
    got = corpus_pipeline.run(spark, workdir).collect()
    assert sorted(r["doc_id"] for r in got if r["doc_id"] != 5) == [0, 2]
    assert [r["text"] for r in got if r["doc_id"] == 5] == [texts[5]] * 2  # rows that share an id stay together
    assert {r["group"] for r in got} == {"kept"}


def test_an_empty_corpus(spark, workdir):
    write_tables(spark, workdir, [], [])
    assert corpus_pipeline.run(spark, workdir).collect() == []
