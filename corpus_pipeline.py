"""Cleans a corpus for training: each stage works on what the one before kept.

A stage takes (spark, docs, tables_dir) and returns a DataFrame; ``docs`` has
the columns of the documents table. :func:`run` writes every stage's result to
the shared folder and reads it again, so that a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricebook.llm.byte_bpe import encode_texts, rank_file
from pricebook.llm.decontaminate import drop_contaminated
from pricebook.llm.line_chunks import without_repeated_chunks
from pricebook.llm.quality_rules import fit_line_labels, keep_documents
from pricebook.llm.shingle_join import similar_documents
from pricebook.llm.staging import staged
from pricebook.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return keep_documents(docs, fit_line_labels(docs, read_table(spark, tables_dir, "labels")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of several lines that occur earlier in the corpus out of the texts."""
    return without_repeated_chunks(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document of smallest id in each group of near duplicates.

    Of rows repeated whole one stays. Rows without a doc_id are not compared and all stay.
    """
    firsts = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    kept = docs.join(firsts, "doc_id", "left_semi").select(docs.columns).dropDuplicates()
    return kept.union(docs.where("doc_id is null"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat an item of the benchmark."""
    return drop_contaminated(spark, docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and the bytes they decode to."""
    return encode_texts(spark, docs, rank_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_quality),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark", drop_benchmark_copies),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
