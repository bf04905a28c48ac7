"""Holding back implausible price jumps.

A new price is held back when it differs from the current one by more than a
given percentage. The current price then stays, and later records are compared
with it. What happens to a record so depends on all records before it: the
prices of an article pass through one task, in feed order, as narrow rows of
which nothing but the current price is kept. Everything else is merged as in
:mod:`pricebook.operators.merge`, without the prices that were held back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.merge import ARTICLE_KEY, REGISTER_KEY
from pricebook.operators.records import ARTICLE, STEP, article_fields, list_price, purchase_price, step_fields, valid_records

# Place of the price among the fields of an article record.
PRICE_FIELD = 8
STEP_SIDE = "step"
PLACE = ["issued_at", "feed_id", "line_no"]
HELD_SCHEMA = (
    "supplier_id long, article_no string, step_code string, side string, issued_at timestamp, feed_id long, line_no long, "
    "current_price double, refused_price double"
)


def price_settings(records: DataFrame) -> DataFrame:
    """One narrow row per record that sets a price: key, side (list_price, purchase_price or step), place and price."""
    article, step = article_fields(F.col("fields")), step_fields(F.col("fields"))
    is_step, kind, value = F.col("record_type") == STEP, article["price_type"], article["price_value"]
    side = F.when(is_step, STEP_SIDE).when(list_price(kind, value).isNotNull(), "list_price").when(purchase_price(kind, value).isNotNull(), "purchase_price")
    settings = valid_records(records).select(
        "supplier_id",
        article["article_no"].alias("article_no"),
        F.when(is_step, step["step_code"]).alias("step_code"),
        side.alias("side"),
        *PLACE,
        F.when(is_step, step["value"]).otherwise(value).alias("price"),
    )
    return settings.where("side is not null")


def held_prices(records: DataFrame, limit: float = 25.0) -> DataFrame:
    """Prices more than ``limit`` percent off the current price of their article side or step, with both prices.

    A missing price, or a current one that is not above 0, holds nothing back. Copies of a line count once.
    """
    if not limit >= 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    group = [*REGISTER_KEY, "side"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        article = last_line = current = None
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in group))
            lines = zip(*(batch.column(c).to_pylist() for c in ("feed_id", "line_no")))
            held, before = [], []
            for i, (key, line, price) in enumerate(zip(keys, lines, batch.column("price").to_pylist())):
                if key != article:
                    article, last_line, current = key, None, None
                if line == last_line:
                    continue
                last_line = line
                if None not in (price, current) and current > 0 and abs(price - current) > current * limit / 100:
                    held.append(i)
                    before.append(current)
                else:
                    current = price
            rows = batch.take(pa.array(held, pa.int64()))
            columns = [*rows.columns[:-1], pa.array(before, pa.float64()), rows.columns[-1]]
            yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names[:-1], "current_price", "refused_price"])

    in_order = price_settings(records).repartition(*group).sortWithinPartitions(*group, *PLACE)
    return in_order.mapInArrow(run, HELD_SCHEMA)


def without_held(records: DataFrame, held: DataFrame) -> DataFrame:
    """Records without the prices held back: a step record goes whole, an article record loses its price only."""
    lines = held.select("feed_id", "line_no").withColumn("refused", F.lit(True))
    marked = records.join(lines, ["feed_id", "line_no"], "left").where((F.col("record_type") == ARTICLE) | F.col("refused").isNull())
    before_price = F.slice("fields", 1, PRICE_FIELD)
    return marked.withColumn("fields", F.when(F.col("refused"), before_price).otherwise(F.col("fields"))).drop("refused")


def with_held_counts(articles: DataFrame, held: DataFrame) -> DataFrame:
    """Articles with ``held_prices``: how many of their list and purchase prices were held back."""
    counts = held.where(F.col("side") != STEP_SIDE).groupBy(*ARTICLE_KEY).agg(F.count("*").alias("held_prices"))
    return articles.join(counts, ARTICLE_KEY, "left").fillna(0, ["held_prices"])
