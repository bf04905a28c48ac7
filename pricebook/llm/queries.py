"""One query per operator over the tables in a folder, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.byte_bpe import rank_file, read_ranks, token_digests
from pricebook.llm.cover_dedup import remove_repeated_words
from pricebook.llm.decontaminate import find_benchmark_passages
from pricebook.llm.license_lookup import known_licences, scan_licences
from pricebook.llm.line_chunks import remove_repeated_chunks
from pricebook.llm.page_text import extract_text, fit_page_model
from pricebook.llm.quality_rules import fit_line_labels, measure_documents
from pricebook.llm.secret_scan import example_findings, scan_secrets, train_forest
from pricebook.llm.shingle_join import similar_documents
from pricebook.llm.simhash_join import simhash_groups
from pricebook.llm.suffix_dedup import remove_repeated_bytes
from pricebook.sources.tables import read_table


def with_digest(table: DataFrame) -> DataFrame:
    """Replaces the kept bytes of each row by their SHA-256."""
    return table.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, with the place and similarity of each match."""
    return find_benchmark_passages(
        spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    return measure_documents(docs, fit_line_labels(docs, read_table(spark, tables_dir, "labels")))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes repeat earlier strings of 100 bytes, and the digest of the rest."""
    return with_digest(remove_repeated_bytes(read_table(spark, tables_dir, "documents")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_text(pages, fit_page_model(pages))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of what they decode to."""
    return token_digests(spark, read_table(spark, tables_dir, "documents"), rank_file())


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and tokens that documents give away, false positives removed; words come from the tokenizer's vocabulary."""
    tokens = (token.decode("ascii", "ignore").strip() for token in read_ranks(rank_file()))
    words = sorted({token.lower() for token in tokens if token.isalpha() and len(token) > 3})
    forest = train_forest(spark, example_findings(words), frozenset(words))
    return scan_secrets(read_table(spark, tables_dir, "documents"), forest, frozenset(words))


def repeated_line_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of several lines that occur earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that documents, or single lines of them, equal."""
    return scan_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))


def repeated_word_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier sequences of 20 words, and the digest of the rest."""
    return with_digest(remove_repeated_words(read_table(spark, tables_dir, "documents")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs have a Jaccard similarity of 0.9 or more."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word runs differ in four bits or fewer."""
    return simhash_groups(read_table(spark, tables_dir, "documents"), words=4, radius=4)
