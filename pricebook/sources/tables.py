"""Reading the delivered tables.

A tables folder holds one Parquet table per name:

* ``feed_files``: the feed register, one row per delivered feed file
  (feed_id, supplier_id, file_name, encoding, issued_at, received_at).
* ``feed_lines``: one row per physical line of a feed (feed_id, line_no, raw
  bytes without the line feed). A row may be delivered twice.
* ``price_requests``: order lines to be quoted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class FeedTables:
    """The feed register and its raw lines."""

    feed_files: DataFrame
    feed_lines: DataFrame

    def where_feeds(self, condition: Column) -> "FeedTables":
        """Restrict the register to the feeds matching a condition.

        Lines are read through the register, so those of other feeds drop out there.
        """
        return FeedTables(self.feed_files.filter(condition), self.feed_lines)


def read_feeds(spark: SparkSession, tables_dir: str) -> FeedTables:
    return FeedTables(
        read_table(spark, tables_dir, "feed_files"),
        read_table(spark, tables_dir, "feed_lines"),
    )


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_requests")
