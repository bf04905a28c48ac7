"""Routing, parsing and validation of feed records.

The record type is the first character of a line: ``A`` is an article record,
``Z`` a quantity price step; every other line is ignored. Fields are split on
every ``;`` with no quoting. An ``A`` record needs at least 3 fields and a
``Z`` record at least 6; shorter ones are malformed and quarantined.

Article record fields (0-based): 2 article number, 3 name, 5 unit, 7 price
type (1 or 9 list, 2 purchase), 8 price. Step record fields: 2 article
number, 3 step code, 5 description, 7 price kind (1 tier price, 2 absolute,
3 percent), 8 sign, 9 price base (1 list, 2 purchase), 11 value, 14 minimum
and 15 maximum quantity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.numbers import field, parse_integer, parse_number
from pricebook.functions.text import computed_once

ARTICLE = "A"
STEP = "Z"
MIN_FIELDS = {ARTICLE: 3, STEP: 6}
REJECT_REASON = "too few fields"
ORDER_COLUMNS = ["issued_at", "feed_id", "line_no"]


def route_records(lines: DataFrame) -> DataFrame:
    """Article and step records of decoded lines, with their split fields.

    Adds record_type, fields (the split line) and n_fields; other lines drop out.
    """
    record_type = F.substring(F.col("line"), 1, 1)
    records = lines.withColumn("record_type", record_type).filter(F.col("record_type").isin(ARTICLE, STEP))
    split = computed_once(records, "fields", F.split(F.col("line"), ";", -1))
    return split.withColumn("n_fields", F.size("fields").cast("bigint"))


def is_malformed():
    """Condition for records with too few fields for their type."""
    return (
        (F.col("record_type") == ARTICLE) & (F.col("n_fields") < MIN_FIELDS[ARTICLE])
    ) | ((F.col("record_type") == STEP) & (F.col("n_fields") < MIN_FIELDS[STEP]))


def valid_records(records: DataFrame) -> DataFrame:
    return records.filter(~is_malformed())


def rejected_records(records: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Malformed records with feed, line number, file name, reason and text.

    Rejects are rare, so repeated copies are removed here, after the filter.
    """
    rejects = records.filter(is_malformed()).select("feed_id", "line_no", "line")
    return (
        rejects.dropDuplicates(["feed_id", "line_no"])
        .join(feed_files.select("feed_id", "file_name"), "feed_id")
        .select(
            "feed_id",
            "line_no",
            "file_name",
            F.lit(REJECT_REASON).alias("reason"),
            F.col("line").alias("raw_line"),
        )
    )


def article_fields(f: Column) -> dict[str, Column]:
    """Typed columns of an article record from its split fields."""
    unit = field(f, 5)
    return {
        "article_no": field(f, 2),
        "name": F.coalesce(field(f, 3), F.lit("")),
        "unit": F.when(unit != "", unit),
        "price_type": parse_integer(field(f, 7)),
        "price_value": parse_number(field(f, 8)),
    }


def step_fields(f: Column) -> dict[str, Column]:
    """Typed columns of a price-step record from its split fields."""
    return {
        "article_no": field(f, 2),
        "step_code": field(f, 3),
        "description": field(f, 5),
        "price_kind": parse_integer(field(f, 7)),
        "sign": field(f, 8),
        "base_price_type": parse_integer(field(f, 9)),
        "value": parse_number(field(f, 11)),
        "min_quantity": parse_number(field(f, 14)),
        "max_quantity": parse_number(field(f, 15)),
    }


def list_price(price_type: Column, price_value: Column) -> Column:
    """The record's price when its type is a list price (1 or 9)."""
    return F.when(price_type.isin(1, 9), price_value)


def purchase_price(price_type: Column, price_value: Column) -> Column:
    """The record's price when its type is a purchase price (2)."""
    return F.when(price_type == 2, price_value)


CONTEXT = ["feed_id", "line_no", "supplier_id", "issued_at"]


def extract_articles(records: DataFrame) -> DataFrame:
    """Typed article changes of valid ``A`` records, keeping feed context columns."""
    fields = article_fields(F.col("fields"))
    return records.filter(
        (F.col("record_type") == ARTICLE) & (F.col("n_fields") >= MIN_FIELDS[ARTICLE])
    ).select(
        *CONTEXT,
        *[c.alias(name) for name, c in fields.items()],
        F.col("line").alias("raw_line"),
    )


def classify_prices(articles: DataFrame) -> DataFrame:
    """Adds list_price (types 1 and 9) and purchase_price (type 2) of each article change."""
    price_type, value = F.col("price_type"), F.col("price_value")
    return articles.withColumns(
        {"list_price": list_price(price_type, value), "purchase_price": purchase_price(price_type, value)}
    )


def extract_price_steps(records: DataFrame) -> DataFrame:
    """Typed step changes of valid ``Z`` records, keeping feed context columns."""
    fields = step_fields(F.col("fields"))
    return records.filter(
        (F.col("record_type") == STEP) & (F.col("n_fields") >= MIN_FIELDS[STEP])
    ).select(
        *CONTEXT,
        *[c.alias(name) for name, c in fields.items()],
        F.col("line").alias("raw_line"),
    )


# Numeric fields checked for values that were present but could not be read:
# (record type, field index, reported name, rule).
NUMERIC_FIELDS = (
    (ARTICLE, 7, "price_type", parse_integer),
    (ARTICLE, 8, "price", parse_number),
    (STEP, 7, "price_kind", parse_integer),
    (STEP, 9, "base_price_type", parse_integer),
    (STEP, 11, "value", parse_number),
    (STEP, 14, "min_quantity", parse_number),
    (STEP, 15, "max_quantity", parse_number),
)


def unparsed_numbers(records: DataFrame) -> DataFrame:
    """One row per valid record and numeric field that is non-blank yet unreadable."""
    f = F.col("fields")
    checks = F.array(
        *[
            F.when(
                (F.col("record_type") == kind)
                & (F.trim(field(f, index)) != "")
                & rule(field(f, index)).isNull(),
                F.struct(F.lit(name).alias("field"), field(f, index).alias("text")),
            )
            for kind, index, name, rule in NUMERIC_FIELDS
        ]
    )
    return (
        valid_records(records)
        .select("feed_id", "line_no", field(f, 2).alias("article_no"), F.explode(checks).alias("c"))
        .filter(F.col("c").isNotNull())
        .select("feed_id", "line_no", "article_no", "c.field", "c.text")
    )
