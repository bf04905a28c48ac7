"""What feeds say about articles besides prices: groups, barcodes, tax rates and long texts.

Article records: field 4 extra description, 9 product group, 10 and 11 its
short and long name, 18 barcode (EAN), 20 tax rate in hundredths of a percent.
Each is the last non-empty value in feed order.

Long texts come line by line in ``T`` records: field 2 article number, 3 text
number, and the text after the fourth ``;``. The last record of a text number
counts, even if its text is empty. Records without a number or text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.numbers import field, parse_integer
from pricebook.functions.text import computed_once
from pricebook.operators.merge import ARTICLE_KEY, feed_position
from pricebook.operators.records import ARTICLE, MIN_FIELDS

LONG_TEXT = "T"
TEXT_FIELDS = {"extra_description": 4, "product_group": 9, "group_short": 10, "group_name": 11, "ean": 18}
TAX_FIELD = 20


def _last(value: Column, when: Column) -> Column:
    """The value set last in feed order, with its place."""
    return F.max(F.when(when, F.struct(feed_position().alias("at"), value.alias("v"))))


def article_details(lines: DataFrame) -> DataFrame:
    """Per article: the columns of TEXT_FIELDS, vat_pct and long_text, from decoded feed lines.

    Details are merged per article and text number first, so only texts that count are gathered per article.
    """
    kind = F.substring("line", 1, 1)
    told = lines.withColumn("kind", kind).where(F.col("kind").isin(ARTICLE, LONG_TEXT))
    # The text of a long text may itself hold semicolons.
    told = computed_once(told, "fields", F.when(F.col("kind") == ARTICLE, F.split("line", ";", -1)).otherwise(F.split("line", ";", 5)))
    f, is_article = F.col("fields"), F.col("kind") == ARTICLE
    told = told.withColumns({"article_no": field(f, 2), "text_no": F.when(~is_article, parse_integer(field(f, 3)))})
    told = told.where((is_article & (F.size(f) >= MIN_FIELDS[ARTICLE])) | (F.col("text_no").isNotNull() & (F.size(f) == 5)))
    tax = parse_integer(field(f, TAX_FIELD))
    merged = told.groupBy(*ARTICLE_KEY, "text_no").agg(
        *[_last(field(f, n), is_article & (field(f, n) != "")).alias(name) for name, n in TEXT_FIELDS.items()],
        _last(tax, is_article & tax.isNotNull()).alias("tax"),
        _last(field(f, 4), ~is_article).alias("text"),
    )
    text = F.when(F.col("text_no").isNotNull(), F.struct("text_no", F.col("text.v").alias("text")))
    rolled = merged.groupBy(*ARTICLE_KEY).agg(
        *[F.max(name)["v"].alias(name) for name in TEXT_FIELDS],
        (F.max("tax")["v"] / 100).alias("vat_pct"),
        F.array_sort(F.collect_list(text)).alias("texts"),
    )
    long_text = F.when(F.size("texts") > 0, F.array_join(F.transform("texts", lambda t: t["text"]), "\n"))
    return rolled.withColumn("long_text", long_text).drop("texts")
