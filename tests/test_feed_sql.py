"""The core jobs give what the plain SQL statements give on DuckDB."""

import datetime as dt

import duckdb
import pytest

from pricebook.plans import catalog_jobs, feed_jobs, pricing_jobs
from pricebook.sources import feed_sql as sql_text


def _plain(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    return value


def duckdb_rows(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("feed_files", "feed_lines", "price_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return sorted((tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def spark_rows(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (feed_jobs.feed_scan, sql_text.FEED_SCAN_SQL),
        (feed_jobs.route_records, sql_text.ROUTE_RECORDS_SQL),
        (feed_jobs.extract_articles, sql_text.EXTRACT_ARTICLES_SQL),
        (feed_jobs.extract_price_steps, sql_text.EXTRACT_PRICE_STEPS_SQL),
        (feed_jobs.classify_prices, sql_text.CLASSIFY_PRICES_SQL),
        (feed_jobs.validate_records, sql_text.VALIDATE_RECORDS_SQL),
        (catalog_jobs.merge_articles, sql_text.MERGE_ARTICLES_SQL),
        (catalog_jobs.merge_price_steps, sql_text.MERGE_PRICE_STEPS_SQL),
        (catalog_jobs.first_article, sql_text.FIRST_ARTICLE_SQL),
        (catalog_jobs.orphan_steps, sql_text.ORPHAN_STEPS_SQL),
        (catalog_jobs.article_availability, sql_text.ARTICLE_AVAILABILITY_SQL),
        (catalog_jobs.unknown_requests, sql_text.UNKNOWN_REQUESTS_SQL),
        (pricing_jobs.price_list, sql_text.PRICE_LIST_SQL),
        (pricing_jobs.price_feed, sql_text.PRICE_FEED_SQL),
        (pricing_jobs.select_article, sql_text.SELECT_ARTICLE_SQL),
        (pricing_jobs.quote_requests, sql_text.QUOTE_REQUESTS_SQL),
        (pricing_jobs.resolve_prices, sql_text.RESOLVE_PRICES_SQL),
        (pricing_jobs.supplier_discount, sql_text.SUPPLIER_DISCOUNT_SQL),
        (pricing_jobs.calculated_purchase, sql_text.CALCULATED_PURCHASE_SQL),
        (pricing_jobs.sale_price, sql_text.SALE_PRICE_SQL),
        (pricing_jobs.markup, sql_text.MARKUP_SQL),
        (pricing_jobs.line_totals, sql_text.LINE_TOTALS_SQL),
        (pricing_jobs.round_prices, sql_text.ROUND_PRICES_SQL),
        (pricing_jobs.negative_markup_articles, sql_text.NEGATIVE_MARKUP_ARTICLES_SQL),
        (pricing_jobs.price_list_quantity_grid, sql_text.PRICE_LIST_QUANTITY_GRID_SQL),
        (catalog_jobs.entry_tier_price, sql_text.ENTRY_TIER_PRICE_SQL),
        (catalog_jobs.quantity_tier_price, sql_text.QUANTITY_TIER_PRICE_SQL),
        (catalog_jobs.condition_steps, sql_text.CONDITION_STEPS_SQL),
        (catalog_jobs.attach_steps, sql_text.ATTACH_STEPS_SQL),
        (catalog_jobs.request_key_mismatches, sql_text.REQUEST_KEY_MISMATCHES_SQL),
        (catalog_jobs.supplier_catalog_summary, sql_text.SUPPLIER_CATALOG_SUMMARY_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_job_equals_sql(spark, data_dir, scale, job, sql):
    tables = f"{data_dir.rstrip('/')}/{scale}"
    assert spark_rows(job(spark, tables)) == duckdb_rows(tables, sql)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_order_totals_equal_sql(spark, data_dir, scale):
    tables = f"{data_dir.rstrip('/')}/{scale}"
    got = {r.order_ref: r for r in pricing_jobs.order_totals(spark, tables).collect()}
    expected = {r[0]: r for r in duckdb_rows(tables, sql_text.ORDER_TOTALS_SQL)}
    assert set(got) == set(expected)
    for ref, row in expected.items():
        g = got[ref]
        assert (g.lines, g.unknown_lines, g.priced_lines) == tuple(row[1:4])
        for mine, theirs in zip((g.total_sale, g.total_calculated, g.margin), row[4:7]):
            assert (mine is None and theirs is None) or abs(mine - theirs) <= 1e-6 * max(1.0, abs(theirs))
