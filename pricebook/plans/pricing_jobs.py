"""Jobs that price the catalog: price lists, quotes, measures, exports and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.functions.rounding import DEFAULT_DIGITS, validate_digits
from pricebook.operators import approx, lookup, pricing, purchasing, timeline
from pricebook.operators.details import article_details
from pricebook.operators.ladder import first_tier, matching_tier
from pricebook.operators.merge import ARTICLE_KEY, Catalog
from pricebook.plans.catalog import build_catalog, routed_records
from pricebook.plans.catalog_jobs import catalog_from
from pricebook.sources import export
from pricebook.sources.feeds import feed_lines_text
from pricebook.sources.store import write_catalog
from pricebook.sources.tables import read_feeds, read_requests
from pricebook.sources.workspace import new_run_folder

PRICE_LIST_SCHEMA = T.StructType(
    [T.StructField("supplier_id", T.LongType())]
    + [
        T.StructField(c, T.StringType() if c in ("article_no", "name", "unit") else T.DoubleType())
        for c in pricing.PRICE_COLUMNS + pricing.TOTAL_COLUMNS
    ]
)
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("order_ref", T.StringType()),
        T.StructField("found", T.BooleanType()),
    ]
    + PRICE_LIST_SCHEMA.fields
)
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("supplier_id", T.LongType()),
        T.StructField("article_no", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("purchase_price", T.DoubleType()),
        T.StructField("availability_status", T.StringType()),
        T.StructField("price_steps", lookup.LADDER_TYPE),
    ]
)


def _prices_from(spark: SparkSession, tables_dir: str) -> Catalog:
    """The current catalog as far as prices need it."""
    return build_catalog(read_feeds(spark, tables_dir), prices_only=True)


def price_list(
    spark: SparkSession,
    tables_dir: str,
    overhead=12.5,
    quantity=20.0,
    article_no: str = "",
    limit: int | None = None,
) -> DataFrame:
    """Priced catalog at an overhead and quantity; optionally one article or the first N."""
    return pricing.price_list(_prices_from(spark, tables_dir), overhead, quantity, article_no, limit)


def select_article(
    spark: SparkSession, tables_dir: str, article_no: str = "MZ-CU-0001", overhead=0.0, quantity=None
) -> DataFrame:
    """Price rows of one exact article number, one per supplier having it."""
    return pricing.price_list(_prices_from(spark, tables_dir), overhead, quantity, article_no)


def price_feed(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load all feeds into saved tables and price every article at zero overhead, no quantity."""
    saved = write_catalog(build_catalog(read_feeds(spark, tables_dir)), target or new_run_folder(spark, "price_feed"))
    return pricing.price_list(saved, 0.0, None)


def quote_requests(spark: SparkSession, tables_dir: str, overhead=12.5) -> DataFrame:
    """Every distinct request priced at its own quantity; unknown articles flagged."""
    return pricing.quote_requests(
        _prices_from(spark, tables_dir), read_requests(spark, tables_dir), overhead
    )


def quote_history(spark: SparkSession, tables_dir: str, overhead=12.5) -> DataFrame:
    """Every distinct request priced against the catalog as it stood when the request was made."""
    return timeline.quote_history(routed_records(read_feeds(spark, tables_dir)), read_requests(spark, tables_dir), overhead)


def order_margin_erosion(spark: SparkSession, tables_dir: str, overhead=12.5) -> DataFrame:
    """Per order: what it was quoted at the time, what its goods cost today, and whether that is a loss."""
    return timeline.order_margin_erosion(routed_records(read_feeds(spark, tables_dir)), read_requests(spark, tables_dir), overhead)


def late_feed_misquotes(spark: SparkSession, tables_dir: str, overhead=12.5) -> DataFrame:
    """Requests quoted wrongly because a feed was already issued but had not arrived yet."""
    feeds = read_feeds(spark, tables_dir)
    return timeline.late_feed_misquotes(routed_records(feeds), feeds.feed_files, read_requests(spark, tables_dir), overhead)


def price_list_by_feed(spark: SparkSession, tables_dir: str, overhead=12.5, quantity=20.0) -> DataFrame:
    """The price list as it stood after each feed."""
    return timeline.price_list_by_feed(routed_records(read_feeds(spark, tables_dir)), overhead, quantity)


def cheaper_order_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for which buying more, up to a later price step, costs less in total."""
    return pricing.cheaper_order_quantities(_prices_from(spark, tables_dir), read_requests(spark, tables_dir))


def weekly_bulk_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buying each week's requests for an article together saves."""
    return purchasing.weekly_bulk_purchases(_prices_from(spark, tables_dir), read_requests(spark, tables_dir))


def cheapest_suppliers(spark: SparkSession, tables_dir: str, quantity: float = 20.0) -> DataFrame:
    """Articles that other suppliers sell too, and the cheapest of their offers."""
    details = article_details(feed_lines_text(read_feeds(spark, tables_dir)))
    return purchasing.cheapest_suppliers(_prices_from(spark, tables_dir), details, quantity)


def shop_articles(spark: SparkSession, tables_dir: str, overhead=12.5) -> DataFrame:
    """Everything a web shop shows of an article: names, long text, groups, barcode, tax rate and sale price."""
    details = article_details(feed_lines_text(read_feeds(spark, tables_dir)))
    priced = pricing.price_list(_prices_from(spark, tables_dir), overhead, None).select(*ARTICLE_KEY, "name", "unit", "sale_price")
    groups = ["product_group", "group_short", "group_name", "ean", "vat_pct"]
    return priced.join(details, ARTICLE_KEY, "left").select(
        *ARTICLE_KEY, "name", "extra_description", "unit", *groups, "sale_price", "long_text"
    )


def _measures(catalog: Catalog, overhead, quantity, digits=DEFAULT_DIGITS) -> DataFrame:
    return pricing.price_rows(pricing.priced_base(catalog), overhead, quantity, digits)


def resolve_prices(spark: SparkSession, tables_dir: str, quantity=None) -> DataFrame:
    """Resolved list and purchase price of each article at a quantity."""
    base = pricing.priced_base(_prices_from(spark, tables_dir))
    return pricing.resolve_prices(base, pricing.as_column(quantity)).select(
        *ARTICLE_KEY, "list_price", "purchase_price"
    )


def supplier_discount(spark: SparkSession, tables_dir: str, quantity=None) -> DataFrame:
    """Supplier discount in percent between resolved list and purchase price."""
    return _measures(_prices_from(spark, tables_dir), 0.0, quantity).select(
        *ARTICLE_KEY, "list_price", "purchase_price", "supplier_discount_pct"
    )


def calculated_purchase(spark: SparkSession, tables_dir: str, overhead=0.0, quantity=None) -> DataFrame:
    """Purchase price with the overhead added."""
    return _measures(_prices_from(spark, tables_dir), overhead, quantity).select(
        *ARTICLE_KEY, "purchase_price", "overhead_pct", "calculated_purchase_price"
    )


def sale_price(spark: SparkSession, tables_dir: str, overhead=0.0, quantity=None) -> DataFrame:
    """Sale price: list price, else calculated purchase price."""
    return _measures(_prices_from(spark, tables_dir), overhead, quantity).select(
        *ARTICLE_KEY, "list_price", "calculated_purchase_price", "sale_price"
    )


def markup(spark: SparkSession, tables_dir: str, overhead=0.0, quantity=None) -> DataFrame:
    """Markup of the sale price over the rounded calculated purchase price."""
    return _measures(_prices_from(spark, tables_dir), overhead, quantity).select(
        *ARTICLE_KEY, "sale_price", "calculated_purchase_price", "markup_pct"
    )


def line_totals(spark: SparkSession, tables_dir: str, overhead=0.0, quantity=20.0) -> DataFrame:
    """Rounded totals of the four prices at a positive quantity."""
    return _measures(_prices_from(spark, tables_dir), overhead, quantity).select(
        *ARTICLE_KEY, *pricing.TOTAL_COLUMNS
    )


def round_prices(spark: SparkSession, tables_dir: str, digits=2, overhead=12.5, quantity=20.0) -> DataFrame:
    """The price list with every rounded column rounded to ``digits``; invalid digits give no rows."""
    catalog = _prices_from(spark, tables_dir)
    try:
        d = validate_digits(digits)
    except ValueError:
        return pricing.price_list(catalog, overhead, quantity).limit(0)
    return pricing.price_list(catalog, overhead, quantity, digits=d)


def negative_markup_articles(spark: SparkSession, tables_dir: str, overhead=12.5, quantity=20.0) -> DataFrame:
    """Articles selling below their calculated purchase price."""
    priced = pricing.price_list(_prices_from(spark, tables_dir), overhead, quantity)
    return priced.filter(F.col("markup_pct") < 0).select(
        *ARTICLE_KEY, "list_price", "calculated_purchase_price", "sale_price", "markup_pct"
    )


def price_resolution_source(spark: SparkSession, tables_dir: str, quantity=20.0) -> DataFrame:
    """Per article and side: which source gave the price (tier, article, entry, none)."""
    base = pricing.priced_base(_prices_from(spark, tables_dir))
    q = F.coalesce(pricing.as_column(quantity), F.lit(1.0))

    def side(name: str, tiers: str, price: str) -> Column:
        tier = matching_tier(F.col(tiers), q)["value"]
        entry = first_tier(F.col(tiers))["value"]
        source = (
            F.when(tier.isNotNull(), F.lit("tier"))
            .when(F.col(price).isNotNull(), F.lit("article"))
            .when(entry.isNotNull(), F.lit("entry"))
            .otherwise(F.lit("none"))
        )
        return F.struct(
            F.lit(name).alias("side"),
            source.alias("source"),
            F.coalesce(tier, F.col(price), entry).alias("price"),
        )

    sides = F.array(
        side("list", "list_tiers", "list_price"), side("purchase", "purchase_tiers", "purchase_price")
    )
    return base.select(*ARTICLE_KEY, F.inline(sides))


DEFAULT_QUANTITY_BREAKS = (1.0, 10.0, 50.0, 250.0, 1000.0)


def price_list_quantity_grid(
    spark: SparkSession, tables_dir: str, quantities=DEFAULT_QUANTITY_BREAKS, overhead=0.0
) -> DataFrame:
    """Every article priced at each quantity break; rows = articles x distinct breaks."""
    breaks = sorted({float(q) for q in quantities})
    base = pricing.priced_base(_prices_from(spark, tables_dir))
    grid = base.withColumn("grid_quantity", F.explode(F.array(*[F.lit(q) for q in breaks])))
    priced = pricing.price_rows(grid, overhead, F.col("grid_quantity"))
    return priced.select(*pricing.PRICE_LIST_COLUMNS)


def order_totals(spark: SparkSession, tables_dir: str, overhead=12.5) -> DataFrame:
    """Per order: line counts and sums of the rounded sale and calculated line totals."""
    quotes = quote_requests(spark, tables_dir, overhead)
    sums = quotes.groupBy("order_ref").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("found")).alias("unknown_lines"),
        F.count("total_sale_price").alias("priced_lines"),
        F.sum("total_sale_price").alias("total_sale"),
        F.sum("total_calculated_purchase_price").alias("total_calculated"),
    )
    return sums.select(
        "order_ref",
        F.col("lines").cast("bigint"),
        F.col("unknown_lines").cast("bigint"),
        F.col("priced_lines").cast("bigint"),
        "total_sale",
        "total_calculated",
        (F.col("total_sale") - F.col("total_calculated")).alias("margin"),
    )


def sample_price_list(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42, overhead=0.0, quantity=None
) -> DataFrame:
    """A reproducible sample of priced articles per supplier for manual review.

    An article is drawn when a seeded hash of its key falls below the
    fraction, so the same articles are drawn whatever the partitioning, and
    every supplier is sampled at the same rate. sample_key orders the draw.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    priced = pricing.price_list(_prices_from(spark, tables_dir), overhead, quantity)
    key = F.xxhash64(F.lit(seed), F.col("supplier_id"), F.col("article_no"))
    unit_value = F.pmod(key, F.lit(1_000_000)).cast("double") / F.lit(1_000_000.0)
    return priced.withColumn("sample_key", unit_value).filter(F.col("sample_key") < F.lit(fraction))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: approximate quartiles and 99th percentile of sale prices."""
    prices = pricing.price_list(_prices_from(spark, tables_dir), 0.0, None)
    return approx.approx_price_quantiles(prices)


def export_price_list_csv(
    spark: SparkSession,
    tables_dir: str,
    overhead=12.5,
    quantity=20.0,
    article_no: str = "",
    limit: int | None = None,
    encoding: str = "utf-8",
    target: str | None = None,
    one_file: bool = False,
) -> DataFrame:
    """Write the price list as CSV in a chosen charset, as one file if asked, and return the rows read back.

    The ten price columns are written, plus quantity and totals when the
    quantity is positive. Rows are written in (supplier_id, article_no) order.
    """
    path = target or new_run_folder(spark, "price_list_csv")
    priced = pricing.price_list(_prices_from(spark, tables_dir), overhead, quantity, article_no, limit)
    with_totals = quantity is not None and float(quantity) > 0
    columns = ["supplier_id"] + pricing.PRICE_COLUMNS + (pricing.TOTAL_COLUMNS if with_totals else [])
    export.write_csv(priced.select(*columns).orderBy(*ARTICLE_KEY), path, encoding, one_file)
    written = T.StructType([f for f in PRICE_LIST_SCHEMA.fields if f.name in columns])
    return _price_list_read_back(export.read_csv(spark, path, written, encoding))


def _price_list_read_back(back: DataFrame, *others: str) -> DataFrame:
    """All price list columns from those in a file: numbers and names that are empty texts come back as such."""
    return back.select(
        *others,
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
            if f.name in ("article_no", "name")
            else (F.col(f.name) if f.name in back.columns else F.lit(None).cast(f.dataType).alias(f.name))
            for f in PRICE_LIST_SCHEMA.fields
        ],
    )


def export_price_list_file(
    spark: SparkSession,
    tables_dir: str,
    overhead=12.5,
    quantity=20.0,
    article_no: str = "",
    limit: int | None = None,
    encoding: str = "utf-8",
    path: str | None = None,
) -> DataFrame:
    """Write the price list as one CSV file at ``path``, in any charset, and return the file read back.

    Columns and format are those of :func:`export_price_list_csv`; row_no is the place of a record in the file.
    """
    path = path or f"{new_run_folder(spark, 'price_list_file')}/price_list.csv"
    priced = pricing.price_list(_prices_from(spark, tables_dir), overhead, quantity, article_no, limit)
    with_totals = quantity is not None and float(quantity) > 0
    columns = ["supplier_id"] + pricing.PRICE_COLUMNS + (pricing.TOTAL_COLUMNS if with_totals else [])
    export.write_csv_file(priced.select(*columns), ARTICLE_KEY, path, encoding)
    written = T.StructType([f for f in PRICE_LIST_SCHEMA.fields if f.name in columns])
    return _price_list_read_back(export.read_csv_file(spark, path, written, encoding), "row_no")


def export_quotes_csv(spark: SparkSession, tables_dir: str, overhead=12.5, target: str | None = None) -> DataFrame:
    """Write every priced request as CSV (all 19 columns, UTF-8) and return the rows read back."""
    path = target or new_run_folder(spark, "quotes_csv")
    quotes = quote_requests(spark, tables_dir, overhead)
    export.write_csv(quotes.orderBy("request_id"), path, "utf-8")
    back = export.read_csv(spark, path, QUOTE_SCHEMA, "utf-8")
    return back.withColumn(
        "article_no", F.coalesce(F.col("article_no"), F.lit(""))
    ).withColumn("name", F.when(F.col("found"), F.coalesce(F.col("name"), F.lit(""))))


def export_article_documents_json(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write each article with its ordered steps as JSON lines; return them read back."""
    path = target or new_run_folder(spark, "article_documents_json")
    documents = lookup.article_documents(catalog_from(spark, tables_dir))
    export.write_json_lines(documents, path)
    return export.read_json_lines(spark, path, DOCUMENT_SCHEMA)
