"""Tier diagnostics on a small feed with known answers; profiles and history against the model."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pricebook.operators import tiers
from pricebook.plans import catalog_jobs, feed_jobs, pricing_jobs
from pricebook.plans.catalog import build_catalog
from pricebook.sources.workspace import new_run_folder
from tests import plain_model
from tests.helpers import feed_tables

# List tiers of T1: [1,9], [10,49], [5,20] (overlaps both), [60, open]; T1 also has a
# purchase tier and a percent step. T2: [1,100] then [10,20], which it hides.
TIER_FEED = [
    "A;N;T1;Tiers;;PCS;1;1;10",
    "Z;N;T1;01;1;a;;1;+;1;1;9;;1;1;9",
    "Z;N;T1;02;1;b;;1;+;1;1;8;;1;10;49",
    "Z;N;T1;03;1;c;;1;+;1;1;;;1;5;20",
    "Z;N;T1;04;1;d;;1;+;1;1;6;;1;60;",
    "Z;N;T1;05;1;e;;1;+;2;1;5;;1;1;9",
    "Z;N;T1;06;1;f;;3;+;1;1;2;;1;;",
    "A;N;T2;Hidden;;PCS;1;1;10",
    "Z;N;T2;01;1;a;;1;+;1;1;9;;1;1;100",
    "Z;N;T2;02;1;b;;1;+;1;1;8;;1;10;20",
]


@pytest.fixture(scope="module")
def catalog(spark):
    return build_catalog(feed_tables(spark, [{"feed_id": 1, "lines": TIER_FEED}]))


def test_overlaps(catalog):
    got = sorted(
        (r.article_no, r.first_step, r.second_step, r.overlap_from, r.overlap_to)
        for r in tiers.tier_overlaps(catalog).collect()
    )
    assert got == [
        ("T1", "01", "03", 5.0, 9.0),
        ("T1", "03", "02", 10.0, 20.0),
        ("T2", "01", "02", 10.0, 20.0),
    ]


def test_gaps(catalog):
    got = sorted((r.article_no, r.base_price_type, r.gap_from, r.gap_to) for r in tiers.tier_gaps(catalog).collect())
    # [5, 20] covers the space between [1, 9] and [10, 49]; only 49 to 60 is open.
    assert got == [("T1", 1, 49.0, 60.0)]


def test_gap_up_to_a_tier_with_swapped_ends(spark):
    lines = ["A;N;T;Swapped;;PCS;1;1;10", "Z;N;T;01;1;a;;1;+;1;1;9;;1;1;9", "Z;N;T;02;1;b;;1;+;1;1;8;;1;50;10"]
    swapped = build_catalog(feed_tables(spark, [{"feed_id": 1, "lines": lines}]))
    assert [(r.gap_from, r.gap_to) for r in tiers.tier_gaps(swapped).collect()] == [(9.0, 50.0)]


def test_shadowed(catalog):
    got = sorted((r.article_no, r.step_code) for r in tiers.shadowed_tiers(catalog).collect())
    assert got == [("T2", "02")]


def test_null_value_tiers(catalog):
    got = [(r.article_no, r.step_code, r.lo, r.hi, r.has_article) for r in tiers.null_value_tiers(catalog).collect()]
    assert got == [("T1", "03", 5.0, 20.0, True)]


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir.rstrip('/')}/odd"


def test_feed_line_stats_match_the_model(spark, odd):
    files, lines = plain_model.load(odd)
    expected = {}
    for supplier, _issued, fid, _ln, text in plain_model.decoded_lines(files, lines):
        c = expected.setdefault(fid, Counter())
        c["physical_lines"] += 1
        kind = text[:1]
        if not text:
            c["empty_lines"] += 1
        elif kind == "A":
            c["a_records"] += 1
        elif kind == "Z":
            c["z_records"] += 1
        else:
            c["other_lines"] += 1
        fields = text.split(";")
        if kind in ("A", "Z") and len(fields) < (3 if kind == "A" else 6):
            c["rejected"] += 1
    got = {r.feed_id: r.asDict() for r in feed_jobs.feed_line_stats(spark, odd).collect()}
    assert set(got) == set(expected)
    for fid, counts in expected.items():
        for name in ("physical_lines", "empty_lines", "a_records", "z_records", "other_lines", "rejected"):
            assert got[fid][name] == counts[name], (fid, name)


def test_catalog_as_of_matches_the_model(spark, odd):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    files, lines = plain_model.load(odd)
    kept = [f for f in files if f["issued_at"] <= at]
    ids = {f["feed_id"] for f in kept}
    expected, _ = plain_model.catalog(kept, [l for l in lines if l["feed_id"] in ids])
    got = {(r.supplier_id, r.article_no): r.asDict() for r in catalog_jobs.catalog_as_of(spark, odd, at).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert (got[key]["name"], got[key]["list_price"], got[key]["purchase_price"]) == (
            row["name"], row["list_price"], row["purchase_price"],
        )


def test_current_versions_equal_the_merge(spark, odd):
    versions = catalog_jobs.article_versions(spark, odd).filter("valid_to is null")
    merged = catalog_jobs.merge_articles(spark, odd)
    cols = ["supplier_id", "article_no", "name", "unit", "list_price", "purchase_price"]
    assert sorted(tuple(r[c] for c in cols) for r in versions.collect()) == sorted(
        tuple(r[c] for c in cols) for r in merged.collect()
    )


def test_list_articles_first_five(spark, odd):
    files, lines = plain_model.load(odd)
    articles, _ = plain_model.catalog(files, lines)
    expected = {}
    for supplier in {k[0] for k in articles}:
        numbers = sorted((k[1] for k in articles if k[0] == supplier), key=lambda s: s.encode("utf-8"))
        for position, number in enumerate(numbers[:5], start=1):
            expected[(supplier, number)] = position
    got = {(r.supplier_id, r.article_no): r.position for r in catalog_jobs.list_articles(spark, odd).collect()}
    assert got == expected


def test_price_resolution_source(spark, odd):
    files, lines = plain_model.load(odd)
    articles, steps = plain_model.catalog(files, lines)
    expected = {}
    for key, a in articles.items():
        lad = plain_model.ladder(steps, *key)
        for side, base, own in (("list", 1, a["list_price"]), ("purchase", 2, a["purchase_price"])):
            band, entry = plain_model._band(lad, base, 20.0), plain_model._entry(lad, base)
            if band is not None:
                expected[key + (side,)] = ("tier", band)
            elif own is not None:
                expected[key + (side,)] = ("article", own)
            elif entry is not None:
                expected[key + (side,)] = ("entry", entry)
            else:
                expected[key + (side,)] = ("none", None)
    got = {
        (r.supplier_id, r.article_no, r.side): (r.source, r.price)
        for r in pricing_jobs.price_resolution_source(spark, odd).collect()
    }
    assert got == expected


def test_sample_is_reproducible_and_per_supplier(spark, odd):
    first = {(r.supplier_id, r.article_no) for r in pricing_jobs.sample_price_list(spark, odd).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {(r.supplier_id, r.article_no) for r in pricing_jobs.sample_price_list(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second and first
    everything = {(r.supplier_id, r.article_no) for r in catalog_jobs.merge_articles(spark, odd).collect()}
    assert first <= everything and len(first) < len(everything)


def test_resent_feeds_on_built_feeds(spark):
    from pricebook.operators.quality import resent_feeds

    same = ["A;N;R1;One;;PCS;1;1;5", "Z;N;R1;01;1;t;;1;+;1;1;4;;1;1;9"]
    feeds = feed_tables(
        spark,
        [
            {"feed_id": 30, "lines": same},
            {"feed_id": 31, "lines": same},
            {"feed_id": 32, "lines": same[:1] + ["Z;N;R1;01;1;t;;1;+;1;1;3;;1;1;9"]},
            {"feed_id": 33, "lines": same, "supplier_id": 2},
            {"feed_id": 34, "lines": same},
        ],
    )
    got = sorted(tuple(r) for r in resent_feeds(feeds).collect())
    assert got == [(31, 1, 30, 2), (34, 1, 30, 2)]


def test_resent_feeds_reads_the_lines_twice(spark, odd):
    """Once for the fingerprints, whose shuffle has no line texts, and once to compare lines."""
    plan = feed_jobs.resent_feeds(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "raw#" in line for line in plan.splitlines()) == 2


def test_article_overview(spark, odd):
    overview = {r.supplier_id: r for r in catalog_jobs.article_overview(spark, odd).collect()}
    firsts = {r.supplier_id: r.first_article_no for r in catalog_jobs.first_article(spark, odd).collect()}
    assert {k: r.article_no for k, r in overview.items()} == firsts
    prices = {
        (r.supplier_id, r.article_no): r for r in pricing_jobs.price_list(spark, odd, 0.0, None).collect()
    }
    for supplier, row in overview.items():
        assert row.article.availability_status == "Article found, stock level unknown"
        assert row.prices.asDict() == {k: v for k, v in prices[(supplier, row.article_no)].asDict().items() if k != "supplier_id"}


def test_article_overview_of_empty_catalog(spark):
    from pricebook.operators.lookup import article_overview

    empty = build_catalog(feed_tables(spark, [{"feed_id": 40, "lines": ["V;N;header only"]}]))
    assert article_overview(empty).count() == 0


STEP_FIELDS = ["step_code", "description", "price_kind", "sign", "base_price_type", "value", "min_quantity", "max_quantity"]


def _model_ladders(odd):
    files, lines = plain_model.load(odd)
    articles, steps = plain_model.catalog(files, lines)
    keys = {(s, a) for s, a, _c in steps}
    ladders = {}
    for key in keys:
        ladders[key] = [
            tuple([code] + [s[c] for c in STEP_FIELDS[1:]]) for code, s in plain_model.ladder(steps, *key)
        ]
    return articles, ladders


def test_price_ladder(spark, odd):
    _articles, expected = _model_ladders(odd)
    got = {
        (r.supplier_id, r.article_no): (r.n_steps, [tuple(s) for s in r.steps])
        for r in catalog_jobs.price_ladder(spark, odd).collect()
    }
    assert got == {k: (len(v), v) for k, v in expected.items()}


def test_article_lookup(spark, odd):
    articles, ladders = _model_ladders(odd)
    requested = {(r["supplier_id"], r["article_no"]) for r in pq.read_table(f"{odd}/price_requests.parquet").to_pylist()}
    got = {(r.supplier_id, r.article_no): r for r in catalog_jobs.article_lookup(spark, odd).collect()}
    assert set(got) == requested & set(articles)
    for key, row in got.items():
        assert (row.name, row.unit, row.list_price, row.purchase_price) == tuple(
            articles[key][c] for c in ("name", "unit", "list_price", "purchase_price")
        )
        assert [tuple(s) for s in row.price_steps] == ladders.get(key, [])


def test_partitioned_catalog_reads_one_supplier(spark, odd):
    target = new_run_folder(spark, "test_partitioned")
    catalog_jobs.write_catalog_partitioned(spark, odd, target)
    one = spark.read.parquet(f"{target}/articles/supplier_id=1")
    expected = catalog_jobs.merge_articles(spark, odd).filter("supplier_id = 1").drop("supplier_id")
    assert sorted(map(tuple, one.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
