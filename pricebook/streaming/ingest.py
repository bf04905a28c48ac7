"""Streaming ingest of feed lines into the current catalog.

Feed lines arrive as a stream, in any order and split into any batches; the
feed register is a static table. Each micro-batch is merged into registers,
the latest value it has of every article and step, which are written to the
batch's own folder. The catalog is the merge of all of them, made when it is
read, so a stream keeps no state in memory and a batch costs what it holds,
however large the catalog is. Spark's checkpoint takes care of progress; a batch
that is run again after a restart replaces what it wrote.

Registers carry feed positions, so a late line of an earlier feed never
overrides a later feed's value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricebook.operators.merge import Catalog, merge_registers
from pricebook.plans.catalog import feed_changes
from pricebook.sources.tables import FeedTables

FEED_LINES_SCHEMA = "feed_id bigint, line_no bigint, raw binary"


def read_feed_line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed lines landing as Parquet files in a folder, as a stream."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


class FeedIngest:
    """Keeps a catalog under a folder up to date from streamed feed lines."""

    def __init__(self, feed_files: DataFrame, root: str):
        self.feed_files = feed_files
        self.root = root.rstrip("/")

    @property
    def registers(self) -> str:
        return f"{self.root}/registers"

    def process_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch's changes, a register row for each record, into the saved catalog."""
        merge_registers(changes).write.mode("overwrite").parquet(f"{self.registers}/batch={batch_id}")

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        changes = feed_changes(FeedTables(self.feed_files, lines)).registers
        writer = changes.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def current(self) -> Catalog:
        """The catalog after all batches so far; there must have been one."""
        return Catalog(merge_registers(self.feed_files.sparkSession.read.parquet(self.registers)))
