"""Feed lines as ordered, decoded text.

Each line is decoded in its feed's declared character set (undecodable bytes
are dropped), a leading byte-order mark on line 1 is removed, and trailing CR
and LF characters are stripped. Empty lines are skipped but keep counting
towards line numbers. Feed order is (issued_at, feed_id, line_no) within a
supplier; it is carried as a column, never as row order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.text import charset_label, codec_name, computed_once, decode_texts, encoded
from pricebook.sources.tables import FeedTables

BOM = "\ufeff"


def decoded_lines(feeds: FeedTables, dedupe: bool = False) -> DataFrame:
    """All physical lines, decoded, with feed context; empty lines included.

    Columns: feed_id, line_no, supplier_id, issued_at, charset, lost_bytes,
    decoded (before stripping) and line (after stripping). With ``dedupe``
    repeated rows count once; merges do not need that, since a copy repeats
    identical values.
    """
    lines = feeds.feed_lines.select("feed_id", "line_no", "raw")
    register = feeds.feed_files.select(
        "feed_id",
        "supplier_id",
        "issued_at",
        F.coalesce(F.lower("encoding"), F.lit("latin-1")).alias("charset"),
        charset_label(F.col("encoding")).alias("label"),
    )
    decoded = decode_texts(lines.distinct() if dedupe else lines, register, "feed_id").drop("raw")
    without_bom = F.when(F.col("line_no") == 1, F.regexp_replace("decoded", f"^{BOM}", "")).otherwise(F.col("decoded"))
    return computed_once(decoded, "line", F.rtrim(without_bom, F.lit("\r\n")))


def feed_lines_text(feeds: FeedTables, dedupe: bool = False) -> DataFrame:
    """The non-empty lines in feed order columns: feed_id, line_no, supplier_id, issued_at, line."""
    return (
        decoded_lines(feeds, dedupe)
        .filter(F.col("line") != "")
        .select("feed_id", "line_no", "supplier_id", "issued_at", "line")
    )


def feed_scan(feeds: FeedTables) -> DataFrame:
    """One row per non-empty (feed_id, line_no): supplier, issue time and decoded text."""
    return feed_lines_text(feeds, dedupe=True)


def feed_decode(feeds: FeedTables) -> DataFrame:
    """Per feed: lines, lines that lost bytes in decoding, bytes dropped, characters kept."""
    lines = decoded_lines(feeds, dedupe=True)
    return lines.groupBy("feed_id", "supplier_id", "charset").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lost_bytes") > 0).alias("bad_lines"),
        F.sum("lost_bytes").cast("bigint").alias("dropped_bytes"),
        F.sum(F.char_length("decoded")).cast("bigint").alias("chars"),
    )


def with_charset_problem(feed_files: DataFrame) -> DataFrame:
    """The feed register with ``problem``: why a feed's charset label cannot be used, null for a good one."""

    def problem(label: str | None) -> str | None:
        try:
            codec_name(label)
        except LookupError as error:
            return str(error)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems = pa.array([problem(label) for label in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), problems], names=["feed_id", "problem"])

    problems = feed_files.select("feed_id", "encoding").mapInArrow(run, "feed_id long, problem string")
    return feed_files.join(problems, "feed_id")


def recode_lines(feeds: FeedTables, charset: str) -> DataFrame:
    """(feed_id, line_no, supplier_id, raw, problem): every line, empty ones too, as text in another charset.

    ``raw`` is null and ``problem`` says why where the charset lacks a character of the line.
    """
    codec = codec_name(charset)

    def recoded(line: str) -> tuple[bytes | None, str | None]:
        try:
            return encoded(line, codec), None
        except UnicodeError as error:
            return None, str(error)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [recoded(line) for line in batch.column(3).to_pylist()]
            columns = [pa.array([raw for raw, _ in lines], pa.binary()), pa.array([problem for _, problem in lines], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=["feed_id", "line_no", "supplier_id", "raw", "problem"])

    lines = decoded_lines(feeds, dedupe=True).select("feed_id", "line_no", "supplier_id", "line")
    return lines.mapInArrow(run, "feed_id long, line_no long, supplier_id long, raw binary, problem string")
