"""Prices of the past and cheaper quantities, against the row-by-row model on whole tables."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricebook.operators.pricing import cheaper_order_quantities
from pricebook.operators.timeline import late_feed_misquotes, quote_history
from pricebook.plans import pricing_jobs
from pricebook.plans.catalog import build_catalog, routed_records
from pricebook.sources.tables import read_feeds, read_requests
from tests import plain_model
from tests.helpers import feed_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    tables = f"{data_dir.rstrip('/')}/{request.param}"
    files, lines = plain_model.load(tables)
    requests = {r["request_id"]: r for r in pq.read_table(f"{tables}/price_requests.parquet").to_pylist()}
    return spark, tables, files, lines, requests


def lines_by_feed(lines):
    found = {}
    for line in lines:
        found.setdefault(line["feed_id"], []).append(line)
    return found


def test_price_list_by_feed(case):
    spark, tables, files, lines, _ = case
    expected, by_feed = {}, lines_by_feed(lines)
    for supplier in {f["supplier_id"] for f in files}:
        seen, open_rows = [], {}
        feeds = sorted((f for f in files if f["supplier_id"] == supplier), key=lambda f: (f["issued_at"], f["feed_id"]))
        for n, feed in enumerate(feeds):
            seen += by_feed.get(feed["feed_id"], [])
            touched = [set(part) for part in plain_model.catalog([feed], by_feed.get(feed["feed_id"], []))]
            keys = touched[0] | {key[:2] for key in touched[1]}
            prices = plain_model.price_list(feeds[: n + 1], seen)
            for key in keys & prices.keys():
                if key in open_rows:
                    expected[open_rows[key]]["valid_to"] = feed["issued_at"]
                open_rows[key] = (*key, feed["feed_id"])
                expected[open_rows[key]] = prices[key] | {"valid_from": feed["issued_at"], "valid_to": None}
    rows = pricing_jobs.price_list_by_feed(spark, tables)
    instants = [f"unix_micros({c}) {c}" for c in ("valid_from", "valid_to")]
    found = {(r.supplier_id, r.article_no, r.feed_id): r.asDict() for r in rows.selectExpr("* except (valid_from, valid_to)", *instants).collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        for column, value in row.items():
            if column.startswith("valid") and value is not None:
                value = round(value.timestamp() * 1_000_000)
            assert found[key][column] == value, (key, column)


def quotes_from(files, lines, requests, known):
    """Each request priced from the feeds of its supplier for which ``known(feed, request)`` holds."""
    by_feed, catalogs, quotes = lines_by_feed(lines), {}, {}
    for r in requests.values():
        feeds = [f for f in files if f["supplier_id"] == r["supplier_id"] and known(f, r)]
        state = (r["supplier_id"], *[f["feed_id"] for f in feeds])
        if state not in catalogs:
            catalogs[state] = plain_model.catalog(feeds, [line for f in feeds for line in by_feed.get(f["feed_id"], [])])
        articles, steps = catalogs[state]
        article = articles.get((r["supplier_id"], r["article_no"]))
        ladder = plain_model.ladder(steps, r["supplier_id"], r["article_no"]) if article else []
        unknown = {"name": None, "sale_price": None, "overhead_pct": 12.5, "quantity": None, "total_sale_price": None, "total_calculated_purchase_price": None}
        row = plain_model.price(article, ladder, 12.5, r["quantity"]) if article else unknown
        quotes[r["request_id"]] = row | {"found": article is not None, "order_ref": r["order_ref"]}
    return quotes


def issued(feed, request):
    return feed["issued_at"] <= request["requested_at"]


@pytest.mark.parametrize("most", [100_000, 3])
def test_quote_history(case, most):
    spark, tables, files, lines, requests = case
    expected = quotes_from(files, lines, requests, issued)
    quotes = quote_history(routed_records(read_feeds(spark, tables)), read_requests(spark, tables), most=most)
    found = {r.request_id: r.asDict() for r in quotes.collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        for column, value in row.items():
            assert found[key][column] == value, (key, column)


def test_order_margin_erosion(case):
    spark, tables, files, lines, requests = case
    then, now = quotes_from(files, lines, requests, issued), quotes_from(files, lines, requests, lambda f, r: True)
    orders = {}
    for key, quote in then.items():
        orders.setdefault(quote["order_ref"], []).append((quote["total_sale_price"], now[key]["total_calculated_purchase_price"]))
    found = {r.order_ref: r for r in pricing_jobs.order_margin_erosion(spark, tables).collect()}
    assert found.keys() == orders.keys()
    for order, totals in orders.items():
        both = [t for t in totals if None not in t]
        sale, cost = (round(sum(t[n] for t in both), 2) if both else None for n in (0, 1))
        margin = round(sale - cost, 2) if both else None
        assert tuple(found[order])[1:] == (len(both), len(totals) - len(both), sale, cost, margin, margin < 0 if both else None)


@pytest.mark.parametrize("delay_days", [0, 20])
def test_late_feed_misquotes(case, delay_days):
    """Also with every third feed much later, so that feeds overtake each other."""
    spark, tables, files, lines, requests = case
    late = {f["feed_id"] for f in files if f["feed_id"] % 3 == 0}
    arrived = {f["feed_id"]: f["received_at"] + dt.timedelta(days=delay_days * (f["feed_id"] in late)) for f in files}
    right = quotes_from(files, lines, requests, issued)
    quoted = quotes_from(files, lines, requests, lambda f, r: issued(f, r) and arrived[f["feed_id"]] <= r["requested_at"])
    expected = {}
    for key, r in requests.items():
        missing = sum(f["supplier_id"] == r["supplier_id"] and issued(f, r) and arrived[f["feed_id"]] > r["requested_at"] for f in files)
        a, b = quoted[key], right[key]
        if (a["found"], a["sale_price"]) != (b["found"], b["sale_price"]):
            totals = a["total_sale_price"], b["total_sale_price"]
            difference = None if None in totals else round(totals[1] - totals[0], 2)
            expected[key] = (a["found"], b["found"], a["sale_price"], b["sale_price"], difference, missing)
    feeds = read_feeds(spark, tables)
    register = feeds.feed_files.withColumn("received_at", F.expr(f"received_at + make_dt_interval(if(feed_id % 3 = 0, {delay_days}, 0))"))
    rows = late_feed_misquotes(routed_records(feeds), register, read_requests(spark, tables))
    assert {r.request_id: tuple(r)[5:] for r in rows.collect()} == expected
    assert expected or not delay_days


# A made-up feed for the test: overlapping and open ranges, a step without a value, one for list prices.
STEPS = [("01", 2, "10", "1", "9"), ("02", 2, "8", "10", "99"), ("03", 2, "5", "100", ""), ("04", 2, "1", "60", "60"),
         ("05", 2, "", "200", "200"), ("06", 1, "0,1", "20", ""), ("07", 2, "3,333", "150,5", "170")]
FEED = ["A;N;P;Pipe;;M;1;2;9,5", "A;N;Q;No steps;;M;1;2;1"] + [f"Z;N;P;{code};1;t;;1;+;{base};1;{value};;1;{low};{high}" for code, base, value, low, high in STEPS]


def test_cheaper_order_quantities(spark):
    feeds = feed_tables(spark, [{"feed_id": 1, "lines": FEED}])
    rows = [(n, "o", 1, article, q) for n, (article, q) in enumerate([(a, q / 4) for a in "PQX" for q in range(-4, 900, 3)])]
    rows += [rows[70], (9001, "o", 1, "P", None), (9002, "o", 1, "P", math.inf), (9003, "o", 1, "P", math.nan)]
    requests = spark.createDataFrame(rows, "request_id long, order_ref string, supplier_id long, article_no string, quantity double")
    lines = [{"feed_id": r.feed_id, "line_no": r.line_no, "raw": bytes(r.raw)} for r in feeds.feed_lines.collect()]
    articles, steps = plain_model.catalog([r.asDict() for r in feeds.feed_files.collect()], lines)
    ladder = plain_model.ladder(steps, 1, "P")
    total = lambda x: plain_model.price(articles[1, "P"], ladder, 0.0, x)["total_purchase_price"]
    starts = [s["min_quantity"] for _, s in ladder if s["base_price_type"] == 2]
    expected = {}
    for request_id, _, _, article_no, quantity in rows:
        if article_no == "P" and quantity is not None and 0 < quantity < math.inf:
            cost, start = min(((total(m), m) for m in starts if m > quantity), default=(math.inf, 0))
            if cost < total(quantity):
                expected[request_id] = (quantity, total(quantity), start, cost, round(total(quantity) - cost, 2))
    found = cheaper_order_quantities(build_catalog(feeds), requests).collect()
    assert {r.request_id: tuple(r)[4:] for r in found} == expected and len(found) == len(expected) > 50


def test_cheaper_order_quantities_of_the_tables(case):
    spark, tables, *_ = case
    assert all(r.saving > 0 and r.better_quantity > r.quantity for r in pricing_jobs.cheaper_order_quantities(spark, tables).collect())
