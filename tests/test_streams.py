"""Streams of feed lines, in batches that come in another order than their feeds."""

import os
import re

import pytest
from pyspark.errors import StreamingQueryException

from pricebook.plans.catalog import feed_changes
from pricebook.streaming.ingest import FeedIngest, read_feed_line_stream
from pricebook.streaming.price_changes import PriceChangeFeed
from tests.helpers import feed_tables

# Made up for these tests: feed 2 raises a price and adds an article; the first batch has it, before feed 1.
FEEDS = [
    {"feed_id": 1, "lines": ["A;N;R1;Part one;;PCS;1;1;5", "A;N;R2;Part two;;PCS;1;1;7"]},
    {"feed_id": 2, "lines": ["A;N;R1;;;;1;1;6", "A;N;R3;Part three;;PCS;1;1;8"]},
]


@pytest.fixture
def feeds(spark, tmp_path):
    tables = feed_tables(spark, FEEDS)
    for feed_id in (2, 1, 2):
        tables.feed_lines.where(f"feed_id = {feed_id}").coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    return tables


def run(ingest, spark, tmp_path):
    query = ingest.start(read_feed_line_stream(spark, str(tmp_path / "landing"), 1), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    return query


def articles(ingest):
    return sorted((r.article_no, r.name, r.list_price) for r in ingest.current().articles.collect())


CURRENT = [("R1", "Part one", 6.0), ("R2", "Part two", 7.0), ("R3", "Part three", 8.0)]


def test_ingest_keeps_no_state_in_memory(spark, feeds, tmp_path):
    ingest = FeedIngest(feeds.feed_files, str(tmp_path / "catalog"))
    query = run(ingest, spark, tmp_path)
    assert len(query.recentProgress) >= 3 and not any(p.stateOperators for p in query.recentProgress)
    assert articles(ingest) == CURRENT


def test_restarted_ingest_needs_no_saved_state(spark, feeds, tmp_path):
    class Stopped(FeedIngest):
        def process_batch(self, changes, batch_id):
            super().process_batch(changes, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped within a batch")

    with pytest.raises(StreamingQueryException):
        run(Stopped(feeds.feed_files, str(tmp_path / "catalog")), spark, tmp_path)
    ingest = FeedIngest(feeds.feed_files, str(tmp_path / "catalog"))
    run(ingest, spark, tmp_path)
    assert not os.path.exists(tmp_path / "checkpoint" / "state")
    assert articles(ingest) == CURRENT


def test_price_changes_are_those_to_the_current_price_list(spark, feeds, tmp_path):
    feed = PriceChangeFeed(feeds.feed_files, str(tmp_path / "catalog"))
    query = run(feed, spark, tmp_path)
    assert not any(p.stateOperators for p in query.recentProgress)
    changes = sorted((r.batch, r.article_no, r.name, r.list_price) for r in feed.changes().collect())
    first = [(0, "R1", "", 6.0), (0, "R3", "Part three", 8.0)]
    assert changes == first + [(1, "R1", "Part one", 6.0), (1, "R2", "Part two", 7.0)]
    assert sorted((r.article_no, r.name, r.list_price) for r in feed.current_prices().collect()) == CURRENT


def test_code_that_parses_records_is_compiled(feeds, capsys):
    state = feed_changes(feeds).merged().state
    assert len(state.collect()) == 3
    state.explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # bytes; the JVM interprets longer methods
