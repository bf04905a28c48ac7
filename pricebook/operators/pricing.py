"""Price resolution and derived measures.

For each side separately (list: base 1 and the article's list price;
purchase: base 2 and the article's purchase price) the price at a quantity is
the first matching tier's value if non-null, else the article's own price,
else the entry tier's value. A missing quantity matches at 1.

Derived measures, in doubles and in this order (``rnd`` is Python rounding):

* supplier_discount_pct = rnd((1 - purchase / list) * 100) when list > 0 and
  purchase is non-null and non-zero;
* calculated_purchase_price = rnd(purchase * (1 + overhead / 100));
* sale_price = list price (even 0), else the calculated purchase price;
* markup_pct = rnd((sale / calculated - 1) * 100) unless calculated is null or 0;
* with quantity q > 0: quantity = q and total_X = rnd(X * q) for list,
  purchase, calculated and sale price; otherwise those five are null.

List and purchase prices pass through unrounded. The same expressions price a
whole catalog at one quantity and a table of requests, each at its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.rounding import DEFAULT_DIGITS, python_round
from pricebook.operators.ladder import (
    INFINITY,
    LIST_BASE,
    PURCHASE_BASE,
    first_tier,
    is_eligible,
    matching_tier,
    sorted_collect,
    tier_struct,
)
from pricebook.operators.merge import ARTICLE_KEY, ARTICLE_VALUES, TIER_INPUTS, Catalog, articles_view

PRICE_COLUMNS = [
    "article_no",
    "name",
    "unit",
    "list_price",
    "supplier_discount_pct",
    "purchase_price",
    "overhead_pct",
    "calculated_purchase_price",
    "markup_pct",
    "sale_price",
]
TOTAL_COLUMNS = [
    "quantity",
    "total_list_price",
    "total_purchase_price",
    "total_calculated_purchase_price",
    "total_sale_price",
]
PRICE_LIST_COLUMNS = ["supplier_id"] + PRICE_COLUMNS + TOTAL_COLUMNS


def as_column(value, dtype: str = "double") -> Column:
    if isinstance(value, Column):
        return value.cast(dtype)
    return F.lit(value).cast(dtype)


def priced_base(catalog: Catalog, articles: DataFrame | None = None) -> DataFrame:
    """Catalog articles with their eligible tiers, one row per article.

    The merged registers are rolled up once more by (supplier_id, article_no):
    the article's values and its tier arrays come out of the same
    aggregation, so pricing needs no join between articles and ladders and
    the lines are scanned once. Orphan steps have no article values and drop
    out. ``articles`` optionally restricts the roll-up to selected keys.
    """
    state = catalog.state
    if articles is not None:
        state = state.join(articles.select(*ARTICLE_KEY), ARTICLE_KEY, "left_semi")
    flat = state.select(
        *ARTICLE_KEY,
        "step_code",
        *ARTICLE_VALUES,
        *[F.col(f"row.v.{c}").alias(c) for c in TIER_INPUTS],
    )
    is_step = F.col("step_code").isNotNull()
    rolled = flat.groupBy(*ARTICLE_KEY).agg(
        *[F.max(c).alias(c) for c in ARTICLE_VALUES],
        sorted_collect(tier_struct(), is_step & is_eligible(LIST_BASE)).alias("list_tiers"),
        sorted_collect(tier_struct(), is_step & is_eligible(PURCHASE_BASE)).alias("purchase_tiers"),
    )
    return articles_view(rolled.filter(F.col("raw_line").isNotNull()), "list_tiers", "purchase_tiers")


def resolved_price(tiers: Column, article_price: Column, quantity: Column) -> Column:
    match_at = F.coalesce(quantity, F.lit(1.0))
    return F.coalesce(
        matching_tier(tiers, match_at)["value"], article_price, first_tier(tiers)["value"]
    )


def resolve_prices(df: DataFrame, quantity: Column) -> DataFrame:
    """Replaces list_price and purchase_price by the resolved prices at a quantity."""
    return df.withColumns(
        {
            "list_price": resolved_price(F.col("list_tiers"), F.col("list_price"), quantity),
            "purchase_price": resolved_price(
                F.col("purchase_tiers"), F.col("purchase_price"), quantity
            ),
        }
    )


def calculated_purchase(purchase: Column, overhead: Column, digits=DEFAULT_DIGITS) -> Column:
    """rnd(purchase * (1 + overhead / 100)); null when there is no purchase price."""
    return python_round(purchase * (F.lit(1.0) + overhead / F.lit(100.0)), digits)


def measure_columns(
    lst: Column, pur: Column, calc: Column, overhead: Column, quantity: Column, digits=DEFAULT_DIGITS
) -> dict[str, Column]:
    """Discount, overhead, sale price, markup and totals, given the rounded calculated price."""

    def rnd(x: Column) -> Column:
        return python_round(x, digits)

    sale = F.coalesce(lst, calc)
    positive = quantity > 0
    columns = {
        "supplier_discount_pct": F.when(
            (lst > 0) & pur.isNotNull() & (pur != 0),
            rnd((F.lit(1.0) - pur / lst) * F.lit(100.0)),
        ),
        "overhead_pct": overhead,
        "sale_price": sale,
        "markup_pct": F.when(
            calc.isNotNull() & (calc != 0) & sale.isNotNull(),
            rnd((sale / calc - F.lit(1.0)) * F.lit(100.0)),
        ),
        "quantity": F.when(positive, quantity),
    }
    for name, price in (
        ("list_price", lst),
        ("purchase_price", pur),
        ("calculated_purchase_price", calc),
        ("sale_price", sale),
    ):
        columns[f"total_{name}"] = F.when(positive, rnd(price * quantity))
    return columns


def derived_measures(
    df: DataFrame, overhead: Column, quantity: Column, digits=DEFAULT_DIGITS
) -> DataFrame:
    """Adds discount, overhead, calculated price, markup, sale price and totals.

    The rounded calculated price is computed in its own projection first, so
    the measures built on it read a column instead of repeating its expression.
    """
    with_calc = df.withColumn(
        "calculated_purchase_price", calculated_purchase(F.col("purchase_price"), overhead, digits)
    )
    columns = measure_columns(
        F.col("list_price"),
        F.col("purchase_price"),
        F.col("calculated_purchase_price"),
        overhead,
        quantity,
        digits,
    )
    return with_calc.withColumns(columns)


def price_rows(df: DataFrame, overhead, quantity, digits=DEFAULT_DIGITS) -> DataFrame:
    """Prices rows holding article columns and tier arrays; keeps other columns."""
    o = as_column(overhead)
    q = as_column(quantity)
    return derived_measures(resolve_prices(df, q), o, q, digits)


def price_list(
    catalog: Catalog,
    overhead=12.5,
    quantity=20.0,
    article_no: str = "",
    limit: int | None = None,
    digits=DEFAULT_DIGITS,
) -> DataFrame:
    """The priced catalog: every article, one exact article number, or the first N.

    The article filter applies first (it reaches the record scan, since
    article_no is a grouping key), then the order by (supplier_id,
    article_no) and the limit, before any price is computed. Without a limit
    no global sort is made.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    base = priced_base(catalog)
    if article_no:
        base = base.filter(F.col("article_no") == F.lit(article_no))
    if limit is not None:
        base = base.orderBy(*ARTICLE_KEY).limit(int(limit))
    priced = price_rows(base, overhead, quantity, digits).select(*PRICE_LIST_COLUMNS)
    if limit is not None:
        priced = priced.orderBy(*ARTICLE_KEY)
    return priced


QUOTE_COLUMNS = ["request_id", "order_ref", "found", "supplier_id"] + PRICE_COLUMNS + TOTAL_COLUMNS


def quote_requests(
    catalog: Catalog, requests: DataFrame, overhead=12.5, digits=DEFAULT_DIGITS
) -> DataFrame:
    """Prices each distinct request at its own quantity; unknown articles get found = false.

    Matching is exact on (supplier_id, article_no). A hot article is split
    across tasks by adaptive skew-join handling, since the catalog side holds
    one row per key.
    """
    return quotes_from_base(priced_base(catalog), requests, overhead, digits)


def quotes_from_base(base: DataFrame, requests: DataFrame, overhead=12.5, digits=DEFAULT_DIGITS) -> DataFrame:
    """Quotes as in :func:`quote_requests`, from the articles and tiers of a catalog as :func:`priced_base` gives them."""
    distinct = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        "order_ref",
        "supplier_id",
        "article_no",
        F.col("quantity").cast("double").alias("request_quantity"),
    )
    joined = distinct.join(base.withColumn("found", F.lit(True)), ARTICLE_KEY, "left").withColumn(
        "found", F.coalesce(F.col("found"), F.lit(False))
    )
    return priced_quotes(joined, overhead, digits=digits)


def priced_quotes(requests: DataFrame, overhead, *others: str, digits=DEFAULT_DIGITS) -> DataFrame:
    """Quote columns of requests that carry their article's values and tiers, and ``found``; ``others`` are kept too."""
    priced = price_rows(requests, overhead, F.col("request_quantity"), digits)
    return priced.withColumn("quantity", F.when(F.col("found"), F.col("quantity"))).select(*QUOTE_COLUMNS[:2], *others, *QUOTE_COLUMNS[2:])


def total_at(quantity: Column) -> Column:
    """What an article's quantity costs in purchase, rounded as in a price list."""
    return python_round(resolved_price(F.col("purchase_tiers"), F.col("purchase_price"), quantity) * quantity)


def cheaper_order_quantities(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Requests for which a larger quantity, at which a purchase price step begins, costs less in total.

    Each article keeps, for every quantity at which a step begins, the cheapest total from there on; on ties the
    smallest quantity. A request then only looks up the first such quantity above its own.
    """
    starts = F.array_sort(F.array_distinct(F.transform("purchase_tiers", lambda tier: tier["lo"])))
    totals = F.filter(
        F.transform(starts, lambda start: F.struct(total_at(start).alias("total"), start.alias("quantity"))),
        lambda offer: offer["total"].isNotNull(),
    )
    best = F.transform(
        "totals",
        lambda offer, i: F.struct(offer["quantity"].alias("start"), F.array_min(F.slice("totals", i + 1, F.size("totals"))).alias("offer")),
    )
    articles = priced_base(catalog).where(F.size("purchase_tiers") > 0).withColumn("totals", totals)
    articles = articles.select(*ARTICLE_KEY, "purchase_price", "purchase_tiers", best.alias("best"))
    quantity = F.col("quantity").cast("double")
    asked = requests.dropDuplicates(["request_id"]).where((quantity > 0) & (quantity < INFINITY))
    offered = asked.join(articles, ARTICLE_KEY).select(
        "request_id",
        "order_ref",
        *ARTICLE_KEY,
        quantity.alias("quantity"),
        total_at(quantity).alias("total_purchase_price"),
        F.get(F.filter("best", lambda b: b["start"] > quantity), F.lit(0))["offer"].alias("offer"),
    )
    return offered.where(F.col("offer.total") < F.col("total_purchase_price")).select(
        *offered.columns[:-1],
        F.col("offer.quantity").alias("better_quantity"),
        F.col("offer.total").alias("better_total"),
        python_round(F.col("total_purchase_price") - F.col("offer.total")).alias("saving"),
    )
