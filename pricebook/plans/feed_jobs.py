"""Jobs over the delivered feeds: scans, parsing, validation and feed quality.

Each job takes a SparkSession and the folder holding the delivered tables,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.operators import approx, quality, records
from pricebook.plans.catalog import article_changes, routed_records, step_changes
from pricebook.sources import feeds as feed_source
from pricebook.sources.tables import FeedTables, read_feeds
from pricebook.sources.workspace import new_run_folder


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All non-empty feed lines, decoded, with supplier and feed order columns."""
    return feed_source.feed_scan(read_feeds(spark, tables_dir))


def feed_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: lines, lines that lost undecodable bytes, bytes dropped and characters kept."""
    return feed_source.feed_decode(read_feeds(spark, tables_dir))


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article and step records with their type and field count."""
    routed = routed_records(read_feeds(spark, tables_dir), dedupe=True)
    return routed.select("feed_id", "line_no", "supplier_id", "record_type", "n_fields")


EXTRACT_ARTICLE_COLUMNS = [
    "feed_id",
    "line_no",
    "supplier_id",
    "article_no",
    "name",
    "unit",
    "price_type",
    "price_value",
    "raw_line",
]


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed article record as a typed change."""
    return article_changes(read_feeds(spark, tables_dir), dedupe=True).select(
        *EXTRACT_ARTICLE_COLUMNS
    )


def extract_price_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed step record as a typed change."""
    return step_changes(read_feeds(spark, tables_dir), dedupe=True).drop("issued_at")


def classify_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article record's price as list price, purchase price or neither."""
    return article_changes(read_feeds(spark, tables_dir), dedupe=True).select(
        "feed_id", "line_no", "supplier_id", "article_no", "price_type", "list_price", "purchase_price"
    )


def validate_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the malformed records with feed, line number, file name and reason; return the written table.

    The table goes to ``target``, which must not exist yet (by default a fresh
    folder under the shared checkpoint root).
    """
    feeds = read_feeds(spark, tables_dir)
    path = target or new_run_folder(spark, "rejects")
    records.rejected_records(routed_records(feeds), feeds.feed_files).write.parquet(path)
    return spark.read.parquet(path)


def unparsed_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric fields present and non-blank that could not be read."""
    return records.unparsed_numbers(routed_records(read_feeds(spark, tables_dir), dedupe=True))


def strict_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: whether a strict load succeeds, else its earliest error."""
    return quality.strict_load_check(read_feeds(spark, tables_dir))


def feed_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed profile of lines by record type, rejects and distinct articles."""
    return quality.feed_line_stats(read_feeds(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: repeated line rows and repeated record texts."""
    return quality.duplicate_lines(read_feeds(spark, tables_dir))


def late_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds that arrived after a later-issued feed of the same supplier."""
    return quality.late_feeds(read_feeds(spark, tables_dir).feed_files)


def resent_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds delivered again with identical content under a new feed id."""
    return quality.resent_feeds(read_feeds(spark, tables_dir))


def _valid_record_keys(spark: SparkSession, tables_dir: str, dedupe: bool) -> DataFrame:
    routed = records.valid_records(routed_records(read_feeds(spark, tables_dir), dedupe=dedupe))
    return routed.select(
        "feed_id",
        "supplier_id",
        "record_type",
        F.get(F.col("fields"), 2).alias("article_no"),
    )


def most_updated_articles(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The articles with the most article and step records, ranked."""
    keys = _valid_record_keys(spark, tables_dir, dedupe=True)
    counted = keys.groupBy("supplier_id", "article_no").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("record_type") == records.ARTICLE).alias("a_records"),
        F.count_if(F.col("record_type") == records.STEP).alias("z_records"),
        F.count_distinct("feed_id").alias("feeds"),
    )
    ordering = [F.desc("records"), F.asc("supplier_id"), F.asc("article_no")]
    leaders = counted.orderBy(*ordering).limit(top)
    # The window ranks only the few rows the top-k kept.
    return leaders.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("bigint").alias("rank"),
        "supplier_id",
        "article_no",
        *[F.col(c).cast("bigint").alias(c) for c in ("records", "a_records", "z_records", "feeds")],
    )


def approx_distinct_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: estimated distinct article numbers among its valid records."""
    return approx.approx_distinct_articles(_valid_record_keys(spark, tables_dir, dedupe=False))


def approx_heavy_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles holding at least 1% of all valid records, counted in one pass."""
    return approx.approx_heavy_articles(_valid_record_keys(spark, tables_dir, dedupe=True))


def recode_feeds(spark: SparkSession, tables_dir: str, charset: str = "utf-8", target: str | None = None) -> DataFrame:
    """Write all feed lines in one charset, and return them.

    A feed is converted whole or not at all: where its own label names no charset, or ``charset`` lacks a character
    of one of its lines, it is listed in the table ``failures`` with the reason. Tables go under ``target``, a new folder.
    """
    feeds, root = read_feeds(spark, tables_dir), target or new_run_folder(spark, "recode_feeds")
    register = feed_source.with_charset_problem(feeds.feed_files)
    readable = FeedTables(register.where("problem is null").drop("problem"), feeds.feed_lines)
    feed_source.recode_lines(readable, charset).write.parquet(f"{root}/converted")
    converted = spark.read.parquet(f"{root}/converted")
    lacking = converted.where("problem is not null").groupBy("feed_id").agg(F.min_by("problem", "line_no").alias("reason"))
    unnamed = register.where("problem is not null").select("feed_id", F.col("problem").alias("reason"))
    unnamed.union(lacking).write.parquet(f"{root}/failures")
    failed = spark.read.parquet(f"{root}/failures").select("feed_id")
    converted.drop("problem").join(failed, "feed_id", "left_anti").write.parquet(f"{root}/lines")
    return spark.read.parquet(f"{root}/lines").select("feed_id", "line_no", "supplier_id", "raw")
