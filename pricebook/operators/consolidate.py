"""One full feed per supplier that loads to the same catalog as all its feeds.

A feed of this kind has each article once per price, then each price step, in
the record layout of :mod:`pricebook.operators.records`, ordered by article
number and step code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.operators.merge import ARTICLE_KEY, Catalog
from pricebook.sources.export import plain_number

LINE_ORDER = ["supplier_id", "is_step", "article_no", "step_code", "price_type"]


def record_line(*fields: Column | str) -> Column:
    """A record's text: missing fields are empty."""
    columns = [F.lit(f) if isinstance(f, str) else f.cast("string") for f in fields]
    return F.array_join(F.array(*columns), ";", "")


def number(name: str) -> Column:
    """The shortest plain decimal of a number, whole ones without a point."""
    return F.regexp_replace(plain_number(F.col(name)), r"\.0$", "")


def catalog_lines(catalog: Catalog) -> DataFrame:
    """The records of a full feed: the columns of LINE_ORDER and ``line``."""
    prices = F.array(
        F.when(F.col("list_price").isNotNull(), F.struct(F.lit(1).alias("price_type"), F.col("list_price").alias("price"))),
        F.when(F.col("purchase_price").isNotNull(), F.struct(F.lit(2).alias("price_type"), F.col("purchase_price").alias("price"))),
    )
    # An article without any price still has one record.
    known = F.explode_outer(F.filter(prices, lambda p: p.isNotNull()))
    articles = catalog.articles.withColumn("p", known).select("*", "p.price_type", "p.price").select(
        *ARTICLE_KEY,
        F.lit(False).alias("is_step"),
        F.lit("").alias("step_code"),
        "price_type",
        record_line("A", "N", F.col("article_no"), F.col("name"), "", F.col("unit"), "", F.col("price_type"), number("price")).alias("line"),
    )
    start = record_line("Z", "N", F.col("article_no"), F.col("step_code"), "", F.col("description"), "", F.col("price_kind"))
    end = record_line(F.col("sign"), F.col("base_price_type"), "", number("value"), "", "", number("min_quantity"), number("max_quantity"))
    steps = catalog.steps.select(
        *ARTICLE_KEY,
        F.lit(True).alias("is_step"),
        "step_code",
        F.lit(0).alias("price_type"),
        # A record that ends before the sign is the only kind without one.
        F.when(F.col("sign").isNull(), start).otherwise(F.concat(start, F.lit(";"), end)).alias("line"),
    )
    return articles.unionByName(steps)


def write_in_pieces(lines: DataFrame, path: str) -> DataFrame:
    """Lines written in ranges of their order, ``piece`` being the place of a range, and read back."""
    lines.repartitionByRange(*LINE_ORDER).withColumn("piece", F.spark_partition_id()).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def numbered_lines(pieces: DataFrame) -> DataFrame:
    """(supplier_id, line_no, line): lines numbered from 1 for each supplier.

    Lines are counted within a piece; those in earlier pieces are added from a count per piece. So a large supplier's
    lines are numbered by many tasks.
    """
    earlier = Window.partitionBy("supplier_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("supplier_id", "piece").count()
    before = counts.select("supplier_id", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("supplier_id", "piece").orderBy(*LINE_ORDER))
    numbered = pieces.withColumn("within", within).join(before, ["supplier_id", "piece"])
    return numbered.select("supplier_id", (F.col("before") + F.col("within")).alias("line_no"), "line")
