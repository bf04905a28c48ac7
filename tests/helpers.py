"""Building small feed tables inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricebook.sources.tables import FeedTables

FILES_SCHEMA = (
    "feed_id bigint, supplier_id bigint, file_name string, encoding string, "
    "issued_at timestamp, received_at timestamp"
)
LINES_SCHEMA = "feed_id bigint, line_no bigint, raw binary"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def feed_tables(spark: SparkSession, feeds: list[dict]) -> FeedTables:
    """Feed tables from a list of feeds.

    Each feed: feed_id, supplier_id, lines (text, or bytes taken as they are),
    and optional encoding, issued (hours after T0), received, file_name.
    """
    files, lines = [], []
    for f in feeds:
        encoding = f.get("encoding", "latin-1")
        issued = T0 + dt.timedelta(hours=f.get("issued", f["feed_id"]))
        received = T0 + dt.timedelta(hours=f.get("received", f.get("issued", f["feed_id"]) + 1))
        files.append((f["feed_id"], f.get("supplier_id", 1), f.get("file_name", "PRICES.001"), encoding, issued, received))
        codec = {"latin-1": "latin-1", None: "latin-1"}.get(encoding, encoding)
        for n, line in enumerate(f["lines"], start=1):
            raw = line if isinstance(line, bytes) else line.encode(codec)
            lines.append((f["feed_id"], n, bytearray(raw)))
    return FeedTables(
        spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)
    )


def by_key(df: DataFrame, *key: str) -> dict:
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r.asDict() for r in df.collect()}
