"""Jobs for buying, selling and feed upkeep, against row-by-row versions on whole tables."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricebook.operators.guard import held_prices
from pricebook.operators.merge import ARTICLE_KEY, STEP_KEY
from pricebook.operators.purchasing import cheapest_suppliers
from pricebook.plans import catalog_jobs, pricing_jobs
from pricebook.plans.catalog import build_catalog, routed_records
from pricebook.sources.tables import FeedTables, read_feeds
from pricebook.sources.workspace import new_run_folder
from tests import plain_model
from tests.helpers import by_key, feed_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    tables = f"{data_dir.rstrip('/')}/{request.param}"
    return spark, tables, *plain_model.load(tables)


def resolved(files, lines, quantity):
    return {key: row["purchase_price"] for key, row in plain_model.price_list(files, lines, 0.0, quantity).items()}


def plain_details(files, lines):
    """Per article key: its last non-empty fields by index, its tax code and its long texts by number."""
    details = {}
    for supplier, *_, text in plain_model.decoded_lines(files, lines):
        f = text.split(";")
        if text[:1] == "A" and len(f) > 2:
            mine = details.setdefault((supplier, f[2]), {"texts": {}})
            mine |= {n: f[n] for n in (4, 9, 10, 11, 18) if len(f) > n and f[n]}
            if plain_model.parse_int(f, 20) is not None:
                mine[20] = plain_model.parse_int(f, 20)
        if text[:1] == "T" and len(f) > 4 and plain_model.parse_int(f, 3) is not None:
            details.setdefault((supplier, f[2]), {"texts": {}})["texts"][plain_model.parse_int(f, 3)] = text.split(";", 4)[4]
    return details


def test_shop_articles(case):
    spark, tables, files, lines = case
    details, expected = plain_details(files, lines), {}
    for key, row in plain_model.price_list(files, lines, 12.5, None).items():
        d = details[key]
        vat = d[20] / 100 if 20 in d else None
        text = "\n".join(d["texts"][n] for n in sorted(d["texts"])) if d["texts"] else None
        expected[key] = (row["name"], d.get(4), row["unit"], d.get(9), d.get(10), d.get(11), d.get(18), vat, row["sale_price"], text)
    rows = pricing_jobs.shop_articles(spark, tables).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_weekly_bulk_purchases(case):
    spark, tables, files, lines = case
    articles, steps = plain_model.catalog(files, lines)
    weeks = {}
    for r in {r["request_id"]: r for r in pq.read_table(f"{tables}/price_requests.parquet").to_pylist()}.values():
        key = (r["supplier_id"], r["article_no"])
        if r["quantity"] is not None and 0 < r["quantity"] < math.inf and key in articles:
            day = r["requested_at"].astimezone(dt.timezone.utc).date()
            weeks.setdefault((*key, day - dt.timedelta(days=day.weekday())), []).append(r["quantity"])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in pricing_jobs.weekly_bulk_purchases(spark, tables).collect()}
    assert found.keys() == weeks.keys()
    for key, quantities in weeks.items():
        priced = [plain_model.price(articles[key[:2]], plain_model.ladder(steps, *key[:2]), 0.0, q) for q in (sum(quantities), *quantities)]
        bulk, *single = (p["total_purchase_price"] for p in priced)
        together = None if None in single else round(sum(single), 2)
        saving = None if None in (bulk, together) else round(together - bulk, 2)
        assert found[key] == pytest.approx((len(quantities), sum(quantities), priced[0]["purchase_price"], bulk, together, saving)), key


def plain_offers(articles):
    """Best offers by comparing all pairs; ``articles``: key -> (unit, ean, name, price)."""
    best = {}
    for key, (unit, ean, name, price) in articles.items():
        offers = [
            (other[3], *k)
            for k, other in articles.items()
            if k[0] != key[0] and unit is not None and other[0] == unit and (other[3] or 0) > 0
            and (ean is not None and other[1] == ean or name.split() and set(other[2].lower().split()) == set(name.lower().split()))
        ]
        if offers:
            first = min(offers, key=lambda o: (o[0], o[1], o[2].encode()))
            best[key] = (price, len(offers), *first[1:], first[0], round((1 - first[0] / price) * 100, 2) if (price or 0) > 0 else None)
    return best


def test_cheapest_suppliers(case):
    spark, tables, files, lines = case
    details, names = plain_details(files, lines), plain_model.catalog(files, lines)[0]
    articles = {key: (names[key]["unit"], details[key].get(18), names[key]["name"], price) for key, price in resolved(files, lines, 20.0).items()}
    rows = pricing_jobs.cheapest_suppliers(spark, tables).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == plain_offers(articles)


def test_cheapest_suppliers_of_like_articles(spark):
    """Made-up articles that share barcodes, words, both or neither, within and across suppliers."""
    names = ["Pipe copper", "copper  PIPE pipe", "Valve", "", " ", "Valve DN 15"]
    articles = {
        (n % 4, f"N{n}"): (["M", None, "ST"][n % 7 % 3], [None, "111", "222"][n % 5 % 3], names[n % 6], [None, 0.0, 2.5, 2.5, 7.0, 1.0 + n][n * n % 11 % 6])
        for n in range(80)
    }
    feeds = [{"feed_id": s + 1, "supplier_id": s, "lines": []} for s in range(4)]
    for (s, number), (unit, ean, name, price) in articles.items():
        feeds[s]["lines"].append(f"A;N;{number};{name};;{unit or ''};;2;{'' if price is None else price};" + ";" * 9 + (ean or ""))
    tables = feed_tables(spark, feeds)
    details = pricing_jobs.article_details(pricing_jobs.feed_lines_text(tables))
    rows = cheapest_suppliers(build_catalog(tables), details).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == plain_offers(articles) and len(rows) > 20


def plain_guarded(files, lines, limit):
    """Articles, steps and prices held back, applying one record after the other."""
    articles, steps, held = {}, {}, []

    def jumps(price, current):
        return price is not None and current is not None and current > 0 and abs(price - current) > current * limit / 100

    for supplier, _, feed, line, text in plain_model.decoded_lines(files, lines):
        f = text.split(";")
        if text[:1] == "A" and len(f) > 2:
            a = articles.setdefault((supplier, f[2]), {"list_price": None, "purchase_price": None, "held": 0})
            side = {1: "list_price", 9: "list_price", 2: "purchase_price"}.get(plain_model.parse_int(f, 7))
            price = plain_model.parse_num(f, 8)
            if side and jumps(price, a[side]):
                a["held"] += 1
                held.append((feed, line, a[side], price))
            elif side and price is not None:
                a[side] = price
            a["raw_line"] = text
        if text[:1] == "Z" and len(f) > 5:
            key, value = (supplier, f[2], f[3]), plain_model.parse_num(f, 11)
            if key in steps and jumps(value, steps[key][0]):
                held.append((feed, line, steps[key][0], value))
            else:
                steps[key] = value, text
    return articles, steps, held


def test_guard_follows_the_price_that_stays(spark):
    """A made-up article: each price is compared with the last one let through."""
    prices = [100, 130, 120, 149, 151, 0, 110, "", 500]
    feeds = feed_tables(spark, [{"feed_id": 1, "lines": [f"A;N;P;Pipe;;M;;1;{p}" for p in prices]}])
    twice = FeedTables(feeds.feed_files, feeds.feed_lines.union(feeds.feed_lines))
    rows = held_prices(routed_records(twice)).orderBy("line_no").collect()
    assert [(r.line_no, r.current_price, r.refused_price) for r in rows] == [(2, 100, 130), (6, 151, 0), (7, 151, 110), (9, 151, 500)]
    with pytest.raises(ValueError):
        held_prices(routed_records(feeds), -1)


def test_consolidate_feeds(case):
    """The new feeds load to the same catalog, and consolidate to themselves."""
    spark, tables, *_ = case
    new = catalog_jobs.consolidate_feeds(spark, tables)
    register = new.groupBy("supplier_id").agg(F.count("*").alias("n"), F.max("line_no").alias("last"), F.count_distinct("line_no").alias("numbers"))
    assert all(r.n == r.last == r.numbers for r in register.collect())
    feed = register.selectExpr("supplier_id feed_id", "supplier_id", "'FULL.001' file_name", "'utf-8' encoding", "timestamp'2026-01-01' issued_at", "timestamp'2026-01-01' received_at")
    loaded = build_catalog(FeedTables(feed, new.selectExpr("supplier_id feed_id", "line_no", "encode(line, 'utf-8') raw")))
    current = build_catalog(read_feeds(spark, tables))
    for again, before, key in ((loaded.articles, current.articles, ARTICLE_KEY), (loaded.steps, current.steps, STEP_KEY)):
        assert by_key(again.drop("raw_line"), *key) == by_key(before.drop("raw_line"), *key)
    once_more = catalog_jobs.write_full_feeds(loaded, new_run_folder(spark, "test"))
    assert by_key(once_more, "supplier_id", "line_no") == by_key(new, "supplier_id", "line_no")
    in_order = [(r.supplier_id, r.line[0], r.line.split(";")[2].encode(), r.line.split(";")[3].encode() if r.line[0] == "Z" else b"") for r in new.orderBy("supplier_id", "line_no").collect()]
    assert in_order == sorted(in_order)
