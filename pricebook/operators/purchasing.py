"""Buying well: one purchase for a week's requests, and the cheapest supplier of an article."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.rounding import python_round
from pricebook.operators.ladder import INFINITY
from pricebook.operators.merge import ARTICLE_KEY, Catalog
from pricebook.operators.pricing import priced_base, resolved_price, total_at


def monday(instant: Column) -> Column:
    """The Monday, in UTC, of an instant's week."""
    day = F.floor(F.unix_seconds(instant) / 86_400)
    # Day 0, the first of January 1970, was a Thursday.
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_bulk_purchases(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Per article and week: what its requests cost in one purchase, one by one, and the difference.

    Requests for the same quantity are counted together before they meet the catalog, so an article that is asked for
    very often brings a row per week and quantity.
    """
    quantity = F.col("quantity").cast("double")
    asked = requests.dropDuplicates(["request_id"]).where((quantity > 0) & (quantity < INFINITY))
    week = [*ARTICLE_KEY, "week_start"]
    alike = asked.select(*ARTICLE_KEY, monday(F.col("requested_at")).alias("week_start"), quantity.alias("asked")).groupBy(*week, "asked").agg(F.count("*").alias("n"))
    articles = priced_base(catalog).select(*ARTICLE_KEY, "purchase_price", "purchase_tiers")
    single = alike.join(articles, ARTICLE_KEY).withColumn("total", total_at(F.col("asked")))
    weeks = single.groupBy(*week).agg(
        F.sum("n").alias("requests"),
        F.sum(F.col("n") * F.col("asked")).alias("quantity"),
        F.when(F.count("total") == F.count("*"), python_round(F.sum(F.col("n") * F.col("total")))).alias("single_total"),
        F.first("purchase_price").alias("purchase_price"),
        F.first("purchase_tiers").alias("purchase_tiers"),
    )
    bulk = weeks.withColumn("bulk_total", total_at(F.col("quantity")))
    return bulk.select(
        *week,
        "requests",
        "quantity",
        resolved_price(F.col("purchase_tiers"), F.col("purchase_price"), F.col("quantity")).alias("purchase_price"),
        "bulk_total",
        "single_total",
        python_round(F.col("single_total") - F.col("bulk_total")).alias("saving"),
    )


def name_words(name: Column) -> Column:
    """The distinct lower-case words of a name in order, null if it has none."""
    words = F.array_remove(F.array_sort(F.array_distinct(F.split(F.lower(name), r"\p{IsWhite_Space}+"))), "")
    return F.when(F.size(words) > 0, words)


# Articles are the same if all of these are equal; what a kind of likeness doesn't compare is left empty.
LIKENESS = ["kind", "unit", "ean", "words"]


def by_likeness(articles: DataFrame) -> DataFrame:
    """Each article once by barcode, once by name and once by both, as far as it has them."""
    no_words = F.array().cast("array<string>")
    ways = F.array(
        F.struct(F.lit("ean").alias("kind"), F.col("ean"), no_words.alias("words")),
        F.struct(F.lit("name").alias("kind"), F.lit("").alias("ean"), F.col("words")),
        F.struct(F.lit("both").alias("kind"), F.col("ean"), F.col("words")),
    )
    return articles.select(*ARTICLE_KEY, "unit", "price", F.inline(ways)).dropna(subset=LIKENESS)


def offers_of_others(alike: DataFrame) -> DataFrame:
    """Per group of like articles and supplier: number and cheapest of the offers that other suppliers make.

    Groups are summed up per supplier first, and the two suppliers with the cheapest offers are enough to know the best
    one for every supplier. So no two articles are ever paired, and a group gathers one entry per supplier.
    """
    offer = F.when(F.col("price") > 0, F.struct("price", "supplier_id", "article_no"))
    suppliers = alike.groupBy(*LIKENESS, "supplier_id").agg(F.count(offer).alias("own"), F.min(offer).alias("best"))
    groups = suppliers.groupBy(*LIKENESS).agg(
        F.sum("own").alias("total"),
        F.slice(F.array_sort(F.collect_list("best")), 1, 2).alias("cheapest"),
        F.collect_list(F.struct("supplier_id", "own")).alias("suppliers"),
    )
    each = groups.select(*LIKENESS, "total", "cheapest", F.inline("suppliers"))
    others = F.filter("cheapest", lambda best: best["supplier_id"] != F.col("supplier_id"))
    return each.select(*LIKENESS, "supplier_id", (F.col("total") - F.col("own")).alias("offers"), F.get(others, F.lit(0)).alias("best"))


def cheapest_suppliers(catalog: Catalog, details: DataFrame, quantity: float = 20.0) -> DataFrame:
    """Articles that other suppliers sell too, with the cheapest of their offers at a quantity.

    Two articles are the same when their units are equal and so are their barcodes or the sets of words in their names.
    """
    price = resolved_price(F.col("purchase_tiers"), F.col("purchase_price"), F.lit(float(quantity)))
    priced = priced_base(catalog).select(*ARTICLE_KEY, "unit", name_words(F.col("name")).alias("words"), price.alias("price"))
    articles = priced.join(details.select(*ARTICLE_KEY, "ean"), ARTICLE_KEY, "left")
    alike = by_likeness(articles)
    is_both = F.col("kind") == "both"
    # Offers alike in both ways are counted by barcode and by name.
    best = alike.join(offers_of_others(alike), [*LIKENESS, "supplier_id"]).groupBy(*ARTICLE_KEY, "price").agg(
        F.sum(F.when(is_both, -F.col("offers")).otherwise(F.col("offers"))).alias("offers"), F.min("best").alias("best")
    ).where("offers > 0")
    return best.select(
        *ARTICLE_KEY,
        F.col("price").alias("purchase_price"),
        "offers",
        F.col("best.supplier_id").alias("best_supplier_id"),
        F.col("best.article_no").alias("best_article_no"),
        F.col("best.price").alias("best_price"),
        F.when(F.col("price") > 0, python_round((1 - F.col("best.price") / F.col("price")) * 100)).alias("saving_pct"),
    )
