"""Streaming quotes: price requests as they arrive against a fixed catalog.

The catalog comes as a saved price base (:func:`~pricebook.sources.store.save_price_base`),
so a batch neither merges nor shuffles it.

Repeated request ids are dropped across batches by streaming deduplication
(state kept in the checkpoint; an optional watermark on requested_at bounds
it when copies are known to arrive close together). Each micro-batch is
priced and written to its own batch folder with overwrite, so a replayed
batch replaces its own output instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricebook.operators.pricing import QUOTE_COLUMNS, quotes_from_base

REQUEST_SCHEMA = (
    "request_id bigint, order_ref string, supplier_id bigint, article_no string, "
    "quantity double, requested_at timestamp"
)


def read_request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


class QuoteStream:
    """Prices streamed requests and appends them to an output table."""

    def __init__(self, prices: DataFrame, output: str, overhead=12.5):
        self.prices = prices
        self.output = output.rstrip("/")
        self.overhead = overhead

    def process_batch(self, requests: DataFrame, batch_id: int) -> None:
        priced = quotes_from_base(self.prices, requests, self.overhead)
        priced.write.mode("overwrite").parquet(f"{self.output}/batch_id={batch_id}")

    def start(
        self, requests: DataFrame, checkpoint: str, watermark: str | None = None, available_now: bool = True
    ) -> StreamingQuery:
        if watermark:
            distinct = requests.withWatermark("requested_at", watermark).dropDuplicatesWithinWatermark(
                ["request_id"]
            )
        else:
            distinct = requests.dropDuplicates(["request_id"])
        writer = distinct.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def results(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.output).select(*QUOTE_COLUMNS)
