"""A feed written to reach every pricing branch, with its expected price rows."""

import pytest

from pricebook.operators.pricing import price_list
from pricebook.plans.catalog import build_catalog
from tests.helpers import feed_tables

EDGE_FEED = """V;N;header is ignored
A;N;E01;Both prices;;PCS;1;1;894
A;N;E01;;;;1;2;626,00
A;N;E02;Cost only;;PCS;1;2;80.0
Z;N;E03;02;1;mid;;1;+;1;1;90;;1;11;20
Z;N;E03;01;1;low;;1;+;1;1;100;;1;1;10
A;N;E03;Tiers only;;PCS;;;
A;N;E04;Price and tier;;PCS;1;9;100
Z;N;E04;01;1;bulk;;1;+;1;1;90;;1;10;100
Z;N;E04;02;1;percent;;3;-;1;1;50;;1;;
A;N;E05;Zero list;;PCS;1;1;0
A;N;E05;Zero list;;PCS;1;2;80
A;N;E06;Zero cost;;PCS;1;1;100
A;N;E06;Zero cost;;PCS;1;2;0
A;N;E07;Blanked tier;;PCS;1;1;100
Z;N;E07;01;1;old;;1;+;1;1;95;;1;1;10
Z;N;E07;02;1;overlap;;1;+;1;1;85;;1;5;
Z;N;E07;01;1;new;;1;+;1;1;;;1;1;10
A;N;E08;Field 7 says cost;;PCS;2;1;80
A;N;E09;Rounding;;PCS;1;2;2,675
A;N;E10;Bad number;;PCS;1;1;1.234,56
Abc;N;E11
A;N;E12;Cost from tier;;MTK;1;1;231
Z;N;E12;01;1;cost tier;;1;+;2;1;162;;1;45;899
A;N;E13;Tied tiers;;PCS;;;
Z;N;E13;02;1;second;;1;+;1;1;20;;1;;
Z;N;E13;01;1;first;;1;+;1;1;30;;1;;
Z;N;ORPHAN;01;1;no article;;1;+;1;1;5;;1;1;10""".split("\n")

N = None
# article, quantity, overhead -> list, discount, purchase, calculated, markup, sale, total sale
EXPECTED = [
    ("E01", N, 0, 894, 29.98, 626, 626, 42.81, 894, N),
    ("E01", 200, 10, 894, 29.98, 626, 688.6, 29.83, 894, 178800),
    ("E02", N, 10, N, N, 80, 88, 0, 88, N),
    ("E03", 0.5, 0, 100, N, N, N, N, 100, 50),
    ("E03", 10.5, 0, 100, N, N, N, N, 100, 1050),
    ("E03", 11, 0, 90, N, N, N, N, 90, 990),
    ("E03", 20, 0, 90, N, N, N, N, 90, 1800),
    ("E03", 25, 0, 100, N, N, N, N, 100, 2500),
    ("E04", 5, 0, 100, N, N, N, N, 100, 500),
    ("E04", 50, 0, 90, N, N, N, N, 90, 4500),
    ("E04", 101, 0, 100, N, N, N, N, 100, 10100),
    ("E05", N, 0, 0, N, 80, 80, -100, 0, N),
    ("E06", N, 0, 100, N, 0, 0, N, 100, N),
    ("E07", 7, 0, 100, N, N, N, N, 100, 700),
    ("E07", 11, 0, 85, N, N, N, N, 85, 935),
    ("E08", N, 0, 80, N, N, N, N, 80, N),
    ("E09", 100, 0, N, N, 2.675, 2.67, 0, 2.67, 267),
    ("E10", N, 0, N, N, N, N, N, N, N),
    ("E11", N, 0, N, N, N, N, N, N, N),
    ("E12", N, 0, 231, 29.87, 162, 162, 42.59, 231, N),
    ("E12", 200, 0, 231, 29.87, 162, 162, 42.59, 231, 46200),
    ("E13", 0, 0, 30, N, N, N, N, 30, N),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return build_catalog(feed_tables(spark, [{"feed_id": 1, "lines": EDGE_FEED}]))


def test_catalog_shape(catalog):
    articles = {r.article_no for r in catalog.articles.collect()}
    assert articles == {f"E{i:02d}" for i in range(1, 14)}
    assert catalog.steps.count() == 10


@pytest.mark.parametrize("row", EXPECTED, ids=[f"{r[0]}-{r[1]}-{r[2]}" for r in EXPECTED])
def test_expected_price_row(catalog, row):
    article, quantity, overhead, lst, disc, pur, calc, markup, sale, total = row
    got = price_list(catalog, float(overhead), None if quantity is None else float(quantity), article).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.list_price, r.supplier_discount_pct, r.purchase_price) == (lst, disc, pur)
    assert (r.calculated_purchase_price, r.markup_pct, r.sale_price) == (calc, markup, sale)
    assert r.total_sale_price == total
    if quantity is None or quantity <= 0:
        assert r.quantity is None and r.total_list_price is None


def test_orphan_gives_no_price_row(catalog):
    assert price_list(catalog, 0.0, None, "ORPHAN").count() == 0
