"""From delivered feeds to merged catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricebook.operators.merge import Catalog, Changes, record_registers
from pricebook.operators.records import (
    classify_prices,
    extract_articles,
    extract_price_steps,
    route_records,
    valid_records,
)
from pricebook.sources.feeds import feed_lines_text
from pricebook.sources.tables import FeedTables


def routed_records(feeds: FeedTables, dedupe: bool = False) -> DataFrame:
    """Article and step records of the feeds, with split fields."""
    return route_records(feed_lines_text(feeds, dedupe))


def article_changes(feeds: FeedTables, dedupe: bool = False) -> DataFrame:
    """Typed, classified article changes of all valid ``A`` records."""
    return classify_prices(extract_articles(valid_records(routed_records(feeds, dedupe))))


def step_changes(feeds: FeedTables, dedupe: bool = False) -> DataFrame:
    """Typed step changes of all valid ``Z`` records."""
    return extract_price_steps(valid_records(routed_records(feeds, dedupe)))


def feed_changes(feeds: FeedTables, prices_only: bool = False) -> Changes:
    """Mergeable registers of every valid record from one scan; copies of a line are harmless."""
    return Changes(record_registers(routed_records(feeds), prices_only))


def build_catalog(feeds: FeedTables, prices_only: bool = False) -> Catalog:
    """The current catalog: all feeds merged in feed order; with ``prices_only`` only what price lists need of it."""
    return feed_changes(feeds, prices_only).merged()
