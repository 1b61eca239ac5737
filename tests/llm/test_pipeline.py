"""Stages of the corpus pipeline on small rows that the tests build."""

import corpus_pipeline


def words(first: int, last: int) -> str:
    return " ".join(f"w{i}" for i in range(first, last))


def test_one_of_each_group_of_copies_stays(spark):
    rows = [(1, words(0, 50)), (2, words(0, 50)), (3, words(0, 50) + " x"), (4, words(100, 150)), (4, words(100, 150)), (5, None), (6, ""),
            (None, words(300, 340)), (7, words(500, 560)), (8, words(0, 50)), (8, words(0, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "5", "6", "7", "None"]
    assert corpus_pipeline.keep_one_of_copies(spark, docs.limit(0), "").count() == 0
