"""The Spark jobs against a row-by-row Python model of the same rules, on whole tables."""

import pytest

from pricebook.operators.pricing import price_list
from pricebook.plans.catalog import build_catalog
from pricebook.sources.tables import read_feeds
from tests import plain_model

SCALES = ["sf0.001", "odd", "sf0.01"]


def _tables(data_dir, scale):
    return f"{data_dir.rstrip('/')}/{scale}"


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark, data_dir):
    tables = _tables(data_dir, request.param)
    files, lines = plain_model.load(tables)
    return spark, tables, files, lines


def test_merged_articles_match(case):
    spark, tables, files, lines = case
    expected, _ = plain_model.catalog(files, lines)
    got = {
        (r.supplier_id, r.article_no): r.asDict()
        for r in build_catalog(read_feeds(spark, tables)).articles.collect()
    }
    assert set(got) == set(expected)
    for key, row in expected.items():
        for col in ("name", "unit", "list_price", "purchase_price", "raw_line"):
            assert got[key][col] == row[col], (key, col)


def test_merged_steps_match(case):
    spark, tables, files, lines = case
    _, expected = plain_model.catalog(files, lines)
    got = {
        (r.supplier_id, r.article_no, r.step_code): r.asDict()
        for r in build_catalog(read_feeds(spark, tables)).steps.collect()
    }
    assert set(got) == set(expected)
    for key, row in expected.items():
        for col, value in row.items():
            assert got[key][col] == value, (key, col)


@pytest.mark.parametrize("overhead,quantity", [(12.5, 20.0), (0.0, None), (10.0, 0.5), (3.3, -1.0)])
def test_price_list_matches(case, overhead, quantity):
    spark, tables, files, lines = case
    expected = plain_model.price_list(files, lines, overhead, quantity)
    catalog = build_catalog(read_feeds(spark, tables))
    got = {(r.supplier_id, r.article_no): r.asDict() for r in price_list(catalog, overhead, quantity).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        for col, value in row.items():
            assert got[key][col] == value, (key, col, got[key][col], value)
