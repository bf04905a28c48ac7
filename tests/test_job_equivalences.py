"""Jobs that save, reload, replay or export must give what the direct jobs give."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pricebook.plans import catalog_jobs, pricing_jobs
from pricebook.plans.catalog import build_catalog
from tests import plain_model
from tests.helpers import feed_tables


@pytest.fixture(scope="module", params=["odd"])
def tables(request, data_dir):
    return f"{data_dir.rstrip('/')}/{request.param}"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def rows_by_name(df, columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


@pytest.mark.parametrize(
    "job",
    [
        catalog_jobs.ingest_feeds,
        catalog_jobs.catalog_snapshot,
        catalog_jobs.apply_feed,
        catalog_jobs.replay_feeds_incrementally,
        catalog_jobs.write_catalog_partitioned,
    ],
    ids=lambda f: f.__name__,
)
def test_saved_catalogs_equal_the_merge(spark, tables, job):
    expected = catalog_jobs.merge_articles(spark, tables)
    got = job(spark, tables)
    assert rows_by_name(got, expected.columns) == rows(expected)


@pytest.mark.parametrize("per_round", [7])
def test_replay_round_size_does_not_matter(spark, tables, per_round):
    expected = rows(catalog_jobs.merge_articles(spark, tables))
    assert rows(catalog_jobs.replay_feeds_incrementally(spark, tables, per_round)) == expected


def test_replay_rounds_write_only_what_they_change(spark, tmp_path):
    full = [f"A;N;R{n};Part {n};;PCS;1;1;5" for n in range(20)] + ["Z;N;R1;01;1;t;;1;+;1;1;4;;1;1;9"]
    feeds = feed_tables(
        spark,
        [
            {"feed_id": 1, "lines": full},
            {"feed_id": 2, "lines": ["A;N;R1;;;;1;2;3"]},
            {"feed_id": 3, "lines": ["A;N;R2;Renamed;;;1;1;"]},
            {"feed_id": 4, "lines": ["A;N;R1;;;;1;1;6"]},
        ],
    )
    feeds.feed_files.write.parquet(str(tmp_path / "feed_files.parquet"))
    feeds.feed_lines.write.parquet(str(tmp_path / "feed_lines.parquet"))
    got = catalog_jobs.replay_feeds_incrementally(spark, str(tmp_path), 1, str(tmp_path / "replayed"))
    assert rows(got) == rows(build_catalog(feeds).articles)

    def written(number, table):
        return rows(spark.read.parquet(str(tmp_path / f"replayed/round={number}/{table}")))

    assert written(1, "articles") == [(1, "R1", "Part 1", "PCS", 5.0, 3.0, "A;N;R1;;;;1;2;3")]
    assert written(2, "articles") == [(1, "R2", "Renamed", "PCS", 5.0, None, "A;N;R2;Renamed;;;1;1;")]
    assert written(1, "price_steps") == [] and len(written(3, "price_steps")) == 1


@pytest.mark.parametrize("cutoff", ["2026-01-20T00:00:00Z", "2030-01-01T00:00:00Z"])
def test_apply_feed_cutoff_does_not_matter(spark, tables, cutoff):
    at = dt.datetime.fromisoformat(cutoff.replace("Z", "+00:00"))
    assert rows(catalog_jobs.apply_feed(spark, tables, at)) == rows(catalog_jobs.merge_articles(spark, tables))


def test_saved_steps_and_rejects(spark, tables, tmp_path):
    steps = rows(catalog_jobs.merge_price_steps(spark, tables))
    catalog_jobs.apply_feed(spark, tables, target=str(tmp_path / "applied"))
    catalog_jobs.replay_feeds_incrementally(spark, tables, 40, str(tmp_path / "replayed"))
    catalog_jobs.ingest_feeds(spark, tables, str(tmp_path / "loaded"))
    last = max(int(folder.name[6:]) for folder in (tmp_path / "replayed").glob("round=*"))
    for folder in ("applied/after", f"replayed/round={last}", "loaded"):
        assert rows(spark.read.parquet(str(tmp_path / folder / "price_steps"))) == steps
    files, lines = plain_model.load(tables)
    short = {(f, n) for _, _, f, n, text in plain_model.decoded_lines(files, lines) if len(text.split(";")) < {"A": 3, "Z": 6}.get(text[:1], 0)}
    rejects = spark.read.parquet(str(tmp_path / "loaded/rejects")).collect()
    assert {(r.feed_id, r.line_no) for r in rejects} == short and len(rejects) == len(short)


def test_price_feed_equals_price_list_at_zero(spark, tables):
    expected = pricing_jobs.price_list(spark, tables, 0.0, None)
    assert rows(pricing_jobs.price_feed(spark, tables)) == rows(expected)


def test_csv_export_reads_back_the_price_list(spark, tables):
    expected = pricing_jobs.price_list(spark, tables)
    got = pricing_jobs.export_price_list_csv(spark, tables)
    assert rows_by_name(got, expected.columns) == rows(expected)


def test_quotes_csv_reads_back_the_quotes(spark, tables):
    expected = pricing_jobs.quote_requests(spark, tables)
    got = pricing_jobs.export_quotes_csv(spark, tables)
    assert rows_by_name(got, expected.columns) == rows(expected)


def test_json_documents_read_back(spark, tables):
    got = pricing_jobs.export_article_documents_json(spark, tables)
    articles = catalog_jobs.merge_articles(spark, tables)
    assert got.count() == articles.count()
    assert rows(got.select("supplier_id", "article_no", "name")) == rows(articles.select("supplier_id", "article_no", "name"))


def test_quotes_match_the_model(spark, tables):
    files, lines = plain_model.load(tables)
    articles, steps = plain_model.catalog(files, lines)
    requests = {r["request_id"]: r for r in pq.read_table(f"{tables}/price_requests.parquet").to_pylist()}
    got = {r.request_id: r.asDict() for r in pricing_jobs.quote_requests(spark, tables).collect()}
    assert set(got) == set(requests)
    for rid, req in requests.items():
        key = (req["supplier_id"], req["article_no"])
        row = got[rid]
        assert row["found"] == (key in articles)
        if key in articles:
            expected = plain_model.price(articles[key], plain_model.ladder(steps, *key), 12.5, req["quantity"])
            for col, value in expected.items():
                assert row[col] == value, (rid, col)
        else:
            assert row["sale_price"] is None and row["overhead_pct"] == 12.5
