"""Stages of the corpus pipeline on rows that need care."""

from corpus_pipeline import keep_one_of_similar


def test_near_duplicates_keep_rows_without_id_and_one_of_repeated_rows(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words), (1, words), (2, words), (3, "something else"), (3, "something else"), (None, words), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, keep_one_of_similar(spark, docs, "").collect()), key=str)
    assert kept == sorted([(1, words), (3, "something else"), (None, words), (None, "no id")], key=str)
