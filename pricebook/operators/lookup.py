"""Keyed lookups against the catalog: documents, availability, selections.

Request keys are matched exactly on (supplier_id, article_no): no trimming,
case matters. Every lookup is a join or semi/anti join on that key; keys are
never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.operators.ladder import price_ladder
from pricebook.operators.merge import ARTICLE_KEY, STEP_COLUMNS, Catalog
from pricebook.operators.pricing import PRICE_LIST_COLUMNS, price_rows, priced_base

AVAILABLE = "Article found, stock level unknown"

STEP_STRUCT = T.StructType(
    [
        T.StructField("step_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price_kind", T.LongType()),
        T.StructField("sign", T.StringType()),
        T.StructField("base_price_type", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("min_quantity", T.DoubleType()),
        T.StructField("max_quantity", T.DoubleType()),
    ]
)
LADDER_TYPE = T.ArrayType(STEP_STRUCT)
DOCUMENT_COLUMNS = [
    "supplier_id",
    "article_no",
    "name",
    "unit",
    "list_price",
    "purchase_price",
    "availability_status",
    "price_steps",
]


def request_keys(requests: DataFrame) -> DataFrame:
    """Distinct (supplier_id, article_no) keys of a request table."""
    return requests.select(*ARTICLE_KEY).distinct()


def article_documents(catalog: Catalog, keys: DataFrame | None = None) -> DataFrame:
    """Stored articles with all their steps nested in ladder order ([] when none).

    With ``keys`` only those articles are built; both sides are reduced by a
    semi join before the ladder is collected. Orphan steps never appear.
    """
    articles, steps = catalog.articles, catalog.steps
    if keys is not None:
        articles = articles.join(keys, ARTICLE_KEY, "left_semi")
        steps = steps.join(keys, ARTICLE_KEY, "left_semi")
    ladders = price_ladder(steps).select(*ARTICLE_KEY, "steps")
    return articles.join(ladders, ARTICLE_KEY, "left").select(
        *ARTICLE_KEY,
        "name",
        "unit",
        "list_price",
        "purchase_price",
        F.lit(AVAILABLE).alias("availability_status"),
        F.coalesce(F.col("steps"), F.array().cast(LADDER_TYPE)).alias("price_steps"),
    )


def article_availability(catalog: Catalog, keys: DataFrame) -> DataFrame:
    """found and status for each key; orphan steps do not make a key found."""
    hits = catalog.articles.select(*ARTICLE_KEY, F.lit(True).alias("hit"))
    found = F.coalesce(F.col("hit"), F.lit(False))
    return keys.join(hits, ARTICLE_KEY, "left").select(
        *ARTICLE_KEY,
        found.alias("found"),
        F.when(found, F.lit(AVAILABLE)).alias("status"),
    )


def first_article(catalog: Catalog) -> DataFrame:
    """Smallest article number of each supplier in binary string order."""
    return catalog.articles.groupBy("supplier_id").agg(
        F.min("article_no").alias("first_article_no")
    )


def list_articles(catalog: Catalog, n: int | None = 5, overhead=0.0, quantity=None) -> DataFrame:
    """First N articles of each supplier by article number, priced, with a position.

    ``row_number() <= N`` plans as a per-task group limit before the shuffle,
    so a supplier with a huge catalog sends only N rows per task.
    """
    if n is not None and n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    by_number = Window.partitionBy("supplier_id").orderBy("article_no")
    ranked = priced_base(catalog).withColumn(
        "position", F.row_number().over(by_number).cast("bigint")
    )
    if n is not None:
        ranked = ranked.filter(F.col("position") <= F.lit(int(n)))
    return price_rows(ranked, overhead, quantity).select(*PRICE_LIST_COLUMNS, "position")


def attach_steps(catalog: Catalog, keys: DataFrame) -> DataFrame:
    """Selected articles with each of their steps' code and value; no step gives one null row."""
    selected = catalog.articles.select(*ARTICLE_KEY).join(keys, ARTICLE_KEY, "left_semi")
    steps = catalog.steps.join(keys, ARTICLE_KEY, "left_semi").select(
        *ARTICLE_KEY, "step_code", "value"
    )
    return selected.join(steps, ARTICLE_KEY, "left")


def unknown_requests(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Requested keys without an exact catalog article, with distinct request counts.

    Requests are counted per key first (map-side combined), then the much
    smaller key table is anti-joined with the catalog.
    """
    counted = requests.groupBy(*ARTICLE_KEY).agg(
        F.count_distinct("request_id").alias("requests")
    )
    unknown = counted.join(catalog.articles.select(*ARTICLE_KEY), ARTICLE_KEY, "left_anti")
    step_keys = catalog.steps.select(*ARTICLE_KEY).distinct().withColumn("orphan", F.lit(True))
    return unknown.join(step_keys, ARTICLE_KEY, "left").select(
        *ARTICLE_KEY,
        F.col("requests").cast("bigint").alias("requests"),
        F.coalesce(F.col("orphan"), F.lit(False)).alias("orphan"),
    )


def normal_form(article_no):
    """Article number with surrounding blanks removed, lower-cased."""
    return F.lower(F.trim(article_no))


def request_key_mismatches(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """For unknown requested keys, catalog articles of the same supplier equal after normalizing."""
    unknown = (
        requests.select(*ARTICLE_KEY)
        .distinct()
        .join(catalog.articles.select(*ARTICLE_KEY), ARTICLE_KEY, "left_anti")
        .withColumn("norm", normal_form(F.col("article_no")))
    )
    candidates = catalog.articles.select(
        "supplier_id",
        F.col("article_no").alias("candidate"),
        normal_form(F.col("article_no")).alias("norm"),
    )
    return (
        unknown.join(candidates, ["supplier_id", "norm"])
        .filter(F.col("candidate") != F.col("article_no"))
        .select(*ARTICLE_KEY, "candidate")
    )


def _with_article_flag(df: DataFrame, catalog: Catalog, name: str) -> DataFrame:
    flags = catalog.articles.select(*ARTICLE_KEY, F.lit(True).alias(name))
    return df.join(flags, ARTICLE_KEY, "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(False))
    )


def condition_steps(catalog: Catalog) -> DataFrame:
    """Stored steps that are not tier prices (kind 2, 3, other or null)."""
    kinds = catalog.steps.filter(F.col("price_kind").isNull() | (F.col("price_kind") != 1))
    columns = [c for c in STEP_COLUMNS if c != "raw_line"]
    return _with_article_flag(kinds.select(*columns), catalog, "has_article").select(
        *columns, "has_article"
    )


def orphan_steps(catalog: Catalog) -> DataFrame:
    """Steps whose exact (supplier_id, article_no) has no article."""
    return catalog.steps.join(
        catalog.articles.select(*ARTICLE_KEY), ARTICLE_KEY, "left_anti"
    ).select(*STEP_COLUMNS)


def article_overview(catalog: Catalog, article_no: str | None = None, overhead=0.0, quantity=None) -> DataFrame:
    """The stored document and the calculated price row of one article, side by side.

    By default the first article of each supplier (smallest number); with
    ``article_no`` that exact article. An empty catalog gives no row.
    """
    if article_no is None:
        keys = first_article(catalog).select(
            "supplier_id", F.col("first_article_no").alias("article_no")
        )
    else:
        keys = catalog.articles.filter(F.col("article_no") == F.lit(article_no)).select(*ARTICLE_KEY)
    document_fields = [c for c in DOCUMENT_COLUMNS if c != "supplier_id"]
    price_fields = [c for c in PRICE_LIST_COLUMNS if c != "supplier_id"]
    documents = article_documents(catalog, keys).select(
        *ARTICLE_KEY, F.struct(*document_fields).alias("article")
    )
    prices = price_rows(priced_base(catalog, keys), overhead, quantity).select(
        *ARTICLE_KEY, F.struct(*price_fields).alias("prices")
    )
    return documents.join(prices, ARTICLE_KEY)
