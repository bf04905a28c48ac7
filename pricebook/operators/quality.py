"""Feed quality reports: profiles, copies, late and re-sent feeds, strict-load checks."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.numbers import field
from pricebook.operators.records import (
    ARTICLE,
    STEP,
    is_malformed,
    rejected_records,
    route_records,
)
from pricebook.sources.feeds import decoded_lines, feed_lines_text
from pricebook.sources.tables import FeedTables


def feed_line_stats(feeds: FeedTables) -> DataFrame:
    """Per feed: physical, empty, article, step and other lines, rejects and distinct articles."""
    lines = decoded_lines(feeds, dedupe=True)
    record_type = F.when(F.col("line") == "", F.lit("")).otherwise(F.substring("line", 1, 1))
    fields = F.split(F.col("line"), ";", -1)
    n_fields = F.size(fields)
    typed = lines.select(
        "feed_id",
        "supplier_id",
        record_type.alias("record_type"),
        n_fields.alias("n_fields"),
        field(fields, 2).alias("article_no"),
    )
    is_record = F.col("record_type").isin(ARTICLE, STEP)
    malformed = is_record & is_malformed()
    return typed.groupBy("feed_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("physical_lines"),
        F.count_if(F.col("record_type") == "").alias("empty_lines"),
        F.count_if(F.col("record_type") == ARTICLE).alias("a_records"),
        F.count_if(F.col("record_type") == STEP).alias("z_records"),
        F.count_if((F.col("record_type") != "") & ~is_record).alias("other_lines"),
        F.count_if(malformed).alias("rejected"),
        F.count_distinct(F.when(is_record & ~malformed, F.col("article_no"))).alias("articles"),
    )


def duplicate_lines(feeds: FeedTables) -> DataFrame:
    """Per feed: repeated rows of a physical line and repeated record texts inside the feed."""
    row_copies = (
        feeds.feed_lines.groupBy("feed_id", "line_no")
        .count()
        .groupBy("feed_id")
        .agg(F.sum(F.col("count") - 1).cast("bigint").alias("row_copies"))
    )
    records = route_records(feed_lines_text(feeds, dedupe=True))
    repeated = (
        records.groupBy("feed_id", "line")
        .count()
        .groupBy("feed_id")
        .agg(F.sum(F.col("count") - 1).cast("bigint").alias("repeated_records"))
    )
    return (
        row_copies.join(repeated, "feed_id", "full")
        .select(
            "feed_id",
            F.coalesce("row_copies", F.lit(0)).cast("bigint").alias("row_copies"),
            F.coalesce("repeated_records", F.lit(0)).cast("bigint").alias("repeated_records"),
        )
        .filter((F.col("row_copies") > 0) | (F.col("repeated_records") > 0))
    )


SECONDS_PER_DAY = 86_400

# Plain SQL statements of two reports, used to test the jobs on DuckDB.
LATE_FEEDS_SQL = (Path(__file__).parent / "late_feeds.sql").read_text()
RESENT_FEEDS_SQL = (Path(__file__).parent / "resent_feeds.sql").read_text()


def day(ts):
    """Whole UTC days since the epoch."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("bigint")


def late_feeds(feed_files: DataFrame) -> DataFrame:
    """Feeds overtaken by a later-issued feed of the same supplier that arrived earlier.

    When g overtakes f, the spans between their issue and receipt overlap,
    whichever of the two comes first. Each feed is keyed by the days of its
    span, so the join pairs only feeds close in time instead of all feeds of a
    supplier.
    """

    def by_day(prefix: str) -> DataFrame:
        ends = day(F.col("issued_at")), day(F.col("received_at"))
        return feed_files.select(
            F.col("feed_id").alias(f"{prefix}_id"),
            "supplier_id",
            F.col("issued_at").alias(f"{prefix}_issued"),
            F.col("received_at").alias(f"{prefix}_received"),
            F.explode(F.sequence(F.least(*ends), F.greatest(*ends))).alias("day"),
        )

    f, g = by_day("f"), by_day("g")
    later_in_order = (F.col("g_issued") > F.col("f_issued")) | (
        (F.col("g_issued") == F.col("f_issued")) & (F.col("g_id") > F.col("f_id"))
    )
    pairs = f.join(g, ["supplier_id", "day"]).filter(
        later_in_order & (F.col("g_received") < F.col("f_received"))
    )
    delay = F.floor(
        (F.unix_micros(F.col("f_received")) - F.unix_micros(F.col("f_issued"))) / F.lit(1_000_000)
    ).cast("bigint")
    return pairs.groupBy("f_id", "supplier_id", "f_issued", "f_received").agg(
        F.count_distinct("g_id").alias("overtaken_by")
    ).select(
        F.col("f_id").alias("feed_id"),
        "supplier_id",
        F.col("overtaken_by").cast("bigint").alias("overtaken_by"),
        delay.alias("delay_seconds"),
    )


def resent_feeds(feeds: FeedTables) -> DataFrame:
    """Feeds whose (line_no, raw) content equals that of a feed with a smaller id.

    Each feed gets a content fingerprint: its distinct line count plus two
    independent sums of 64-bit and 32-bit line hashes, summed as decimals so
    line order does not matter and sums never overflow. Only the hashes are
    shuffled for that, not the lines. Feeds of a supplier with equal
    fingerprints are candidate copies; each candidate is then confirmed line
    by line against its first copy, shuffling the lines of such feeds once.
    """
    hashes = feeds.feed_lines.select(
        "feed_id",
        "line_no",
        F.xxhash64("line_no", "raw").alias("h1"),
        F.hash("raw", "line_no").alias("h2"),
        F.octet_length("raw").alias("bytes"),
    )
    prints = hashes.dropDuplicates(["feed_id", "line_no"]).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("h1").cast("decimal(20,0)")).alias("h1"),
        F.sum(F.col("h2").cast("decimal(20,0)")).alias("h2"),
        F.sum("bytes").alias("bytes"),
    )
    register = feeds.feed_files.select("feed_id", "supplier_id")
    alike = Window.partitionBy("supplier_id", "lines", "h1", "h2", "bytes")
    candidates = (
        prints.join(register, "feed_id")
        .withColumns({"first_feed_id": F.min("feed_id").over(alike), "feeds": F.count(F.lit(1)).over(alike)})
        .filter(F.col("feeds") > 1)
        .select("feed_id", "supplier_id", "first_feed_id", "lines")
    )
    # Candidates are a few rows of the feed register: sent to the lines, so that other feeds' lines are not shuffled.
    # Equal line numbers of a first feed and its copies meet in one partition, which serves both steps below.
    place = ["first_feed_id", "line_no"]
    lines = (
        feeds.feed_lines.join(F.broadcast(candidates), "feed_id")
        .repartition(*place)
        .dropDuplicates([*place, "feed_id"])
    )
    is_first = F.col("feed_id") == F.col("first_feed_id")
    first_raw = F.max(F.when(is_first, F.col("raw"))).over(Window.partitionBy(*place))
    return (
        lines.withColumn("first_raw", first_raw)
        .filter(~is_first & F.col("line_no").isNotNull() & (F.col("raw") == F.col("first_raw")))
        .groupBy("feed_id", "supplier_id", "first_feed_id", "lines")
        .agg(F.count(F.lit(1)).alias("matched"))
        .filter(F.col("matched") == F.col("lines"))
        .select("feed_id", "supplier_id", "first_feed_id", "lines")
    )


def strict_load_check(feeds: FeedTables) -> DataFrame:
    """Per feed with lines: ok, or the earliest malformed line and its error text."""
    records = route_records(feed_lines_text(feeds))
    rejects = rejected_records(records, feeds.feed_files)
    earliest = rejects.groupBy("feed_id").agg(
        F.min(F.struct("line_no", "raw_line")).alias("first")
    )
    with_lines = feeds.feed_files.select("feed_id").join(
        feeds.feed_lines.select("feed_id").distinct(), "feed_id", "left_semi"
    )
    first_bad = F.col("first.line_no")
    return with_lines.join(earliest, "feed_id", "left").select(
        "feed_id",
        F.col("first").isNull().alias("ok"),
        first_bad.alias("first_bad_line"),
        F.when(
            first_bad.isNotNull(),
            F.concat(
                F.lit("Error parsing line "),
                first_bad.cast("string"),
                F.lit("\n"),
                F.col("first.raw_line"),
            ),
        ).alias("error"),
    )
