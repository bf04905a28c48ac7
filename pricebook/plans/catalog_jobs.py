"""Jobs that build, save, query and replay the merged catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.operators import consolidate, guard, history, ladder, lookup, records, tiers
from pricebook.operators.merge import ARTICLE_KEY, Catalog, Changes, article_registers, record_registers
from pricebook.operators.quality import strict_load_check
from pricebook.plans.catalog import article_changes, build_catalog, feed_changes, routed_records
from pricebook.sources.feed_files import read_feed_files
from pricebook.sources.store import read_articles, read_catalog, read_price_steps, write_catalog, write_registers
from pricebook.sources.tables import FeedTables, read_feeds, read_requests
from pricebook.sources.workspace import new_run_folder

UTC = dt.timezone.utc
DEFAULT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=UTC)
DEFAULT_AS_OF = dt.datetime(2026, 3, 1, tzinfo=UTC)
DEFAULT_DIFF_FROM = dt.datetime(2026, 3, 1, tzinfo=UTC)
DEFAULT_DIFF_TO = dt.datetime(2026, 5, 1, tzinfo=UTC)


def catalog_from(spark: SparkSession, tables_dir: str) -> Catalog:
    return build_catalog(read_feeds(spark, tables_dir))


def _save(feeds: FeedTables, target: str | None, job: str) -> str:
    """Write the catalog of some feeds under a new folder, and return the folder."""
    root = target or new_run_folder(feeds.feed_files.sparkSession, job)
    write_catalog(build_catalog(feeds), root)
    return root


def merge_articles(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current articles, one row per supplier and article number: written as a table, read back."""
    return read_articles(spark, _save(read_feeds(spark, tables_dir), target, "merge_articles"))


def merge_price_steps(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current price steps, orphans included: written as a table, read back."""
    return read_price_steps(spark, _save(read_feeds(spark, tables_dir), target, "merge_price_steps"))


def price_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's steps as one array in ladder order."""
    return ladder.price_ladder(catalog_from(spark, tables_dir).steps)


def entry_tier_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article and base: the first tier-price step, whatever the quantity."""
    return ladder.entry_tier_price(catalog_from(spark, tables_dir).steps)


def quantity_tier_price(spark: SparkSession, tables_dir: str, quantity: float = 1.0) -> DataFrame:
    """Per article and base: the first tier-price step whose range holds the quantity."""
    return ladder.quantity_tier_price(catalog_from(spark, tables_dir).steps, quantity)


def ingest_feeds(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load every feed: write articles, price steps and rejects under a new folder, return the written articles."""
    return load_feeds(read_feeds(spark, tables_dir), target or new_run_folder(spark, "ingest_feeds"))


def load_feeds(feeds: FeedTables, root: str) -> DataFrame:
    """Write the tables ``articles``, ``price_steps`` and ``rejects`` of some feeds, and return the articles."""
    records.rejected_records(routed_records(feeds), feeds.feed_files).write.parquet(f"{root}/rejects")
    return write_catalog(build_catalog(feeds), root).articles


def load_feed_files(spark: SparkSession, register: DataFrame, target: str | None = None) -> DataFrame:
    """Load feed files as delivered, and return the written articles.

    ``register`` has each file's path, feed_id, supplier_id, issued_at and encoding. Under ``target``, a new folder,
    the load writes articles, price_steps, and rejects with the file and line of every malformed record.
    """
    root = target or new_run_folder(spark, "load_feed_files")
    return load_feeds(read_feed_files(spark, register, f"{root}/lines"), root)


def strict_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the feeds without any malformed record under a new folder; return the written articles."""
    return load_feeds_strictly(read_feeds(spark, tables_dir), target or new_run_folder(spark, "strict_load"))


def load_feeds_strictly(feeds: FeedTables, root: str) -> DataFrame:
    """Write the catalog of the feeds without any malformed record, and return its articles.

    Every feed is a load of its own: one with a malformed record is refused
    whole and listed in the table ``failures`` (feed_id, first_bad_line, error).
    """
    spark = feeds.feed_files.sparkSession
    failures = strict_load_check(feeds).where("not ok").select("feed_id", "first_bad_line", "error")
    failures.write.parquet(f"{root}/failures")
    failed = spark.read.parquet(f"{root}/failures").select("feed_id")
    applied = FeedTables(*(table.join(failed, "feed_id", "left_anti") for table in (feeds.feed_files, feeds.feed_lines)))
    return write_catalog(build_catalog(applied), root).articles


def guarded_load(spark: SparkSession, tables_dir: str, limit: float = 25.0, target: str | None = None) -> DataFrame:
    """Load every feed except prices that jump by more than ``limit`` percent; return the written articles."""
    return load_feeds_guarded(read_feeds(spark, tables_dir), target or new_run_folder(spark, "guarded_load"), limit)


def load_feeds_guarded(feeds: FeedTables, root: str, limit: float) -> DataFrame:
    """Write the catalog of some feeds without implausible prices, and return its articles with ``held_prices``.

    The prices held back go to the table ``held_prices`` for review, with feed, line, current and refused price;
    malformed records go to ``rejects``.
    """
    spark = feeds.feed_files.sparkSession
    routed = routed_records(feeds)
    guard.held_prices(routed, limit).write.parquet(f"{root}/held_prices")
    held = spark.read.parquet(f"{root}/held_prices")
    records.rejected_records(routed, feeds.feed_files).write.parquet(f"{root}/rejects")
    catalog = write_catalog(Changes(record_registers(guard.without_held(routed, held))).merged(), root)
    return guard.with_held_counts(catalog.articles, held)


def consolidate_feeds(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write one full feed per supplier that loads to the current catalog, and return its numbered lines."""
    return write_full_feeds(catalog_from(spark, tables_dir), target or new_run_folder(spark, "consolidate_feeds"))


def write_full_feeds(catalog: Catalog, root: str) -> DataFrame:
    """Write a catalog as full feeds, one per supplier: the table ``feeds`` of (supplier_id, line_no, line)."""
    pieces = consolidate.write_in_pieces(consolidate.catalog_lines(catalog), f"{root}/pieces")
    consolidate.numbered_lines(pieces).write.parquet(f"{root}/feeds")
    return pieces.sparkSession.read.parquet(f"{root}/feeds")


def catalog_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None, version: int = 1) -> DataFrame:
    """Save both merged tables as a snapshot version, a folder of its own, and return the reopened articles."""
    root = f"{target or new_run_folder(spark, 'catalog_snapshot')}/version={version}"
    return read_articles(spark, _save(read_feeds(spark, tables_dir), root, "catalog_snapshot"))


def apply_feed(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF, target: str | None = None) -> DataFrame:
    """Save a catalog of feeds received by the cut-off, then merge the later feeds into it.

    Saved values keep their feed positions, so a late feed issued before
    saved ones lands where it belongs. The merged catalog is written beside the saved one.
    """
    feeds, root = read_feeds(spark, tables_dir), target or new_run_folder(spark, "apply_feed")
    limit = F.lit(cutoff).cast("timestamp")
    saved = write_catalog(build_catalog(feeds.where_feeds(F.col("received_at") <= limit)), f"{root}/before")
    later = feed_changes(feeds.where_feeds(F.col("received_at") > limit)).as_catalog_input()
    return write_catalog(saved.merge(later), f"{root}/after").articles


STAGED_LINES_SCHEMA = "feed_id bigint, line_no bigint, raw binary, round int"


def feed_rounds(feed_files: DataFrame, feeds_per_round: int) -> DataFrame:
    """(feed_id, round): feeds in feed order, cut into rounds of equal size.

    Feeds are ranked within their day; a running count over the days, one row
    each, gives the number of feeds before.
    """
    files = feed_files.select("feed_id", "issued_at", F.coalesce(F.unix_date(F.to_date("issued_at")), F.lit(-(2**31))).alias("day"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = files.groupBy("day").count().select("day", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("day").orderBy("issued_at", "feed_id")) - 1
    ranked = files.withColumn("within", within).join(before, "day")
    return ranked.select("feed_id", F.floor((F.col("before") + F.col("within")) / feeds_per_round).cast("int").alias("round"))


def replay_feeds_incrementally(
    spark: SparkSession, tables_dir: str, feeds_per_round: int = 25, target: str | None = None
) -> DataFrame:
    """Apply feeds in rounds of N in feed order, each round merging into the previous rounds' tables.

    A round reads what the rounds before it wrote and writes the articles and
    steps that its feeds changed, as whole rows, so all rounds together write
    no more rows than the feeds have records. After any round, the latest row
    of each key is the current one. The last round writes both tables in full.
    """
    if feeds_per_round < 1:
        raise ValueError("feeds_per_round must be at least 1")
    feeds = read_feeds(spark, tables_dir)
    ranked = feed_rounds(feeds.feed_files, feeds_per_round)
    last = ranked.agg(F.max("round").alias("r")).first()["r"]
    if last is None:
        return feed_changes(feeds).merged().articles
    root = target or new_run_folder(spark, "replay_feeds")
    # Lines are tagged with their round once and written partitioned by round,
    # so each round reads only its own partition instead of the whole table.
    staged = f"{root}/lines_by_round"
    tagged = feeds.feed_lines.join(ranked, "feed_id").hint("rebalance", "round")
    tagged.write.mode("overwrite").partitionBy("round").parquet(staged)
    lines = spark.read.schema(STAGED_LINES_SCHEMA).parquet(staged)
    folders = [f"{root}/round={number}" for number in range(last + 1)]
    for number, folder in enumerate(folders):
        of_round = lines.filter(F.col("round") == number).drop("round")
        merged = feed_changes(FeedTables(feeds.feed_files, of_round)).merged()
        if number:
            previous = read_catalog(spark, *folders[:number])
            if number < last:
                merged = write_registers(merged, f"{folder}/changes")
                previous = previous.touched_by(merged)
            merged = previous.merge(merged)
        written = write_catalog(merged, folder)
    return written.articles


def write_catalog_partitioned(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write articles and steps partitioned by supplier, sorted by article number; read back.

    Range partitioning on (supplier_id, article_no) spreads a large supplier
    over many tasks, each writing files of one article range, so file
    statistics prune key lookups and no single task writes a whole supplier.
    """
    root = target or new_run_folder(spark, "catalog_partitioned")
    # The merged registers are saved once, so both tables come from one scan of the lines.
    catalog = write_catalog(catalog_from(spark, tables_dir), f"{root}/merged")
    for name, df in (("articles", catalog.articles), ("steps", catalog.steps)):
        (
            df.repartitionByRange(*ARTICLE_KEY)
            .sortWithinPartitions(*ARTICLE_KEY)
            .write.mode("overwrite")
            .partitionBy("supplier_id")
            .parquet(f"{root}/{name}")
        )
    articles = spark.read.parquet(f"{root}/articles")
    return articles.select(
        F.col("supplier_id").cast("bigint").alias("supplier_id"),
        "article_no",
        "name",
        "unit",
        "list_price",
        "purchase_price",
        "raw_line",
    )


def _with_requests(spark: SparkSession, tables_dir: str):
    return catalog_from(spark, tables_dir), read_requests(spark, tables_dir)


def article_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested key with an article: the stored article with its steps nested."""
    catalog, requests = _with_requests(spark, tables_dir)
    return lookup.article_documents(catalog, lookup.request_keys(requests))


def article_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested key: whether the supplier's catalog has it."""
    catalog, requests = _with_requests(spark, tables_dir)
    return lookup.article_availability(catalog, lookup.request_keys(requests))


def first_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest article number per supplier."""
    return lookup.first_article(catalog_from(spark, tables_dir))


def list_articles(spark: SparkSession, tables_dir: str, n: int | None = 5, overhead=0.0, quantity=None) -> DataFrame:
    """First N articles of each supplier by article number, priced."""
    return lookup.list_articles(catalog_from(spark, tables_dir), n, overhead, quantity)


def article_overview(
    spark: SparkSession, tables_dir: str, article_no: str | None = None, overhead=0.0, quantity=None
) -> DataFrame:
    """Stored document and calculated prices of each supplier's first article, side by side."""
    return lookup.article_overview(catalog_from(spark, tables_dir), article_no, overhead, quantity)


def attach_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps of the requested articles only."""
    catalog, requests = _with_requests(spark, tables_dir)
    return lookup.attach_steps(catalog, lookup.request_keys(requests))


def unknown_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested keys that no catalog article matches exactly."""
    catalog, requests = _with_requests(spark, tables_dir)
    return lookup.unknown_requests(catalog, requests)


def request_key_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog articles matching unknown requested keys after trimming and lower-casing."""
    catalog, requests = _with_requests(spark, tables_dir)
    return lookup.request_key_mismatches(catalog, requests)


def condition_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored steps that never change a price."""
    return lookup.condition_steps(catalog_from(spark, tables_dir))


def orphan_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps whose article never arrived."""
    return lookup.orphan_steps(catalog_from(spark, tables_dir))


def tier_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping tier pairs; the first in ladder order wins."""
    return tiers.tier_overlaps(catalog_from(spark, tables_dir))


def tier_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity gaps between tiers."""
    return tiers.tier_gaps(catalog_from(spark, tables_dir))


def shadowed_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiers that earlier tiers hide completely."""
    return tiers.shadowed_tiers(catalog_from(spark, tables_dir))


def null_value_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible tiers with a null value."""
    return tiers.null_value_tiers(catalog_from(spark, tables_dir))


def article_registers_by_feed(feeds: FeedTables) -> DataFrame:
    """Article registers with the feed_id and issued_at of each record."""
    changes = article_changes(feeds)
    registers = article_registers(changes)
    feed_cols = F.col("raw_line.at")
    return registers.withColumn("feed_id", feed_cols["feed_id"]).withColumn(
        "issued_at", feed_cols["issued_at"]
    )


def article_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged state of each article after every feed that touched it, with validity interval."""
    return history.article_versions(article_registers_by_feed(read_feeds(spark, tables_dir)))


def catalog_as_of(spark: SparkSession, tables_dir: str, at=DEFAULT_AS_OF) -> DataFrame:
    """Articles as merged from the feeds issued by a given time."""
    feeds = read_feeds(spark, tables_dir)
    issued = feeds.where_feeds(F.col("issued_at") <= F.lit(at).cast("timestamp"))
    return build_catalog(issued).articles


def catalog_diff(spark: SparkSession, tables_dir: str, start=DEFAULT_DIFF_FROM, end=DEFAULT_DIFF_TO) -> DataFrame:
    """Articles added or changed between two times, from one pass over the records."""
    feeds = read_feeds(spark, tables_dir).where_feeds(F.col("issued_at") <= F.lit(end).cast("timestamp"))
    return history.catalog_diff(article_registers_by_feed(feeds), start, end)


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List and purchase price changes from version to version."""
    return history.price_changes(article_versions(spark, tables_dir))


def supplier_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly list-price index per supplier against its first month."""
    feeds = read_feeds(spark, tables_dir)
    versions = history.article_versions(article_registers_by_feed(feeds))
    return history.supplier_price_index(versions, feeds.feed_files)


def supplier_catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: feeds, articles by prices and tiers, steps, orphans and rejects."""
    feeds = read_feeds(spark, tables_dir)
    catalog = build_catalog(feeds)
    suppliers = feeds.feed_files.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("feeds"))
    tiered = (
        catalog.steps.filter(F.col("price_kind") == 1)
        .select(*ARTICLE_KEY)
        .distinct()
        .withColumn("tiered", F.lit(True))
    )
    articles = (
        catalog.articles.join(tiered, ARTICLE_KEY, "left")
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.count_if(F.col("list_price").isNotNull()).alias("with_list"),
            F.count_if(F.col("purchase_price").isNotNull()).alias("with_purchase"),
            F.count_if(F.col("list_price").isNotNull() & F.col("purchase_price").isNotNull()).alias("with_both"),
            F.count_if(F.col("tiered").isNotNull()).alias("with_tiers"),
        )
    )
    steps = catalog.steps.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("steps"))
    orphans = lookup.orphan_steps(catalog).groupBy("supplier_id").agg(F.count(F.lit(1)).alias("orphan_steps"))
    rejects = (
        records.rejected_records(routed_records(feeds), feeds.feed_files)
        .join(feeds.feed_files.select("feed_id", "supplier_id"), "feed_id")
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    summary = suppliers
    for part in (articles, steps, orphans, rejects):
        summary = summary.join(part, "supplier_id", "left")
    counts = ["feeds", "articles", "with_list", "with_purchase", "with_both", "with_tiers", "steps", "orphan_steps", "rejected"]
    return summary.select(
        "supplier_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
