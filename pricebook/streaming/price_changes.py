"""Streaming price changes: every article whose price row a batch of feed lines changed.

After each micro-batch the articles it touched are priced as they are now
(overhead 0, no quantity). Rows that differ from the article's row in the
current price list are written to the batch's own folder; the latest row of each
article is its current price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.merge import ARTICLE_KEY, Catalog, merge_registers, price_registers
from pricebook.operators.pricing import PRICE_LIST_COLUMNS, price_list
from pricebook.streaming.ingest import FeedIngest


PRICES = [c for c in PRICE_LIST_COLUMNS if c not in ARTICLE_KEY]


def latest_prices(changes: DataFrame) -> DataFrame:
    """(supplier_id, article_no, row): the latest of the changed price rows of each article."""
    return changes.groupBy(*ARTICLE_KEY).agg(F.max_by(F.struct(*PRICES), "batch").alias("row"))


class PriceChangeFeed(FeedIngest):
    """Keeps a catalog and its price changes from streamed feed lines."""

    def process_batch(self, changes: DataFrame, batch_id: int) -> None:
        super().process_batch(changes, batch_id)
        # Read in the session outside the stream, where Spark adapts plans to the size of what a batch touches.
        registers = self.feed_files.sparkSession.read.parquet(self.registers)
        touched = registers.where(F.col("batch") == batch_id).select(*ARTICLE_KEY).distinct()
        of_touched = price_registers(registers.where(F.col("batch") <= batch_id)).join(touched, ARTICLE_KEY, "left_semi")
        changed = price_list(Catalog(merge_registers(of_touched)), 0.0, None)
        if batch_id > 0:
            earlier = self.changes().where(F.col("batch") < batch_id).join(touched, ARTICLE_KEY, "left_semi")
            compared = changed.join(latest_prices(earlier), ARTICLE_KEY, "left")
            changed = compared.where(~F.struct(*PRICES).eqNullSafe(F.col("row"))).select(*PRICE_LIST_COLUMNS)
        changed.write.mode("overwrite").parquet(f"{self.root}/price_changes/batch={batch_id}")

    def changes(self) -> DataFrame:
        """All changed price rows, with the batch that changed them."""
        return self.feed_files.sparkSession.read.parquet(f"{self.root}/price_changes")

    def current_prices(self) -> DataFrame:
        """The current price list: the latest row of each article."""
        return latest_prices(self.changes()).select(*ARTICLE_KEY, "row.*").select(*PRICE_LIST_COLUMNS)
