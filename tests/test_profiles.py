"""Feed profiles against the Python model; sketches within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricebook.operators import quality
from pricebook.operators.approx import approx_distinct_articles
from pricebook.plans import catalog_jobs, feed_jobs, pricing_jobs
from pricebook.sources.export import plain_number
from tests import plain_model
from tests.helpers import feed_tables


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir.rstrip('/')}/odd"


@pytest.fixture(scope="module")
def model(odd):
    files, lines = plain_model.load(odd)
    return files, lines, plain_model.decoded_lines(files, lines)


def _valid_records(decoded):
    for supplier, _issued, fid, ln, text in decoded:
        if text[:1] in ("A", "Z"):
            f = text.split(";")
            if len(f) >= (3 if text[0] == "A" else 6):
                yield supplier, fid, ln, text[0], f


def test_feed_decode(spark, odd, model):
    files, lines, _ = model
    reg = {f["feed_id"]: f for f in files}
    seen = {(r["feed_id"], r["line_no"]): r["raw"] for r in lines}
    expected = defaultdict(Counter)
    for (fid, _ln), raw in seen.items():
        label = reg[fid]["encoding"].lower() if reg[fid]["encoding"] else None
        codec = plain_model.CODECS[label]
        text = raw.decode(codec, errors="ignore")
        kept = len(text.encode(codec))
        c = expected[fid]
        c["lines"] += 1
        c["bad_lines"] += kept < len(raw)
        c["dropped_bytes"] += len(raw) - kept
        c["chars"] += len(text)
    got = {r.feed_id: r for r in feed_jobs.feed_decode(spark, odd).collect()}
    assert set(got) == set(expected)
    for fid, c in expected.items():
        assert (got[fid].lines, got[fid].bad_lines, got[fid].dropped_bytes, got[fid].chars) == (
            c["lines"], c["bad_lines"], c["dropped_bytes"], c["chars"],
        )
        assert got[fid].charset == (reg[fid]["encoding"] or "latin-1").lower()


def test_duplicate_lines(spark, odd, model):
    _files, lines, decoded = model
    rows = Counter(r["feed_id"] for r in lines)
    distinct = Counter(fid for fid, _ln in {(r["feed_id"], r["line_no"]) for r in lines})
    texts = defaultdict(Counter)
    for _s, _i, fid, _ln, text in decoded:
        if text[:1] in ("A", "Z"):
            texts[fid][text] += 1
    expected = {}
    for fid in rows:
        copies = rows[fid] - distinct[fid]
        repeated = sum(k - 1 for k in texts[fid].values())
        if copies or repeated:
            expected[fid] = (copies, repeated)
    got = {r.feed_id: (r.row_copies, r.repeated_records) for r in feed_jobs.duplicate_lines(spark, odd).collect()}
    assert got == expected


def test_most_updated_articles(spark, odd, model):
    counts = defaultdict(lambda: [0, 0, 0, set()])
    for supplier, fid, _ln, kind, f in _valid_records(model[2]):
        c = counts[(supplier, f[2])]
        c[0] += 1
        c[1 if kind == "A" else 2] += 1
        c[3].add(fid)
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1][0], kv[0][0], kv[0][1]))[:10]
    expected = [(i + 1, k[0], k[1], v[0], v[1], v[2], len(v[3])) for i, (k, v) in enumerate(ordered)]
    got = sorted(tuple(r) for r in feed_jobs.most_updated_articles(spark, odd).collect())
    assert got == expected


def test_unparsed_numbers(spark, odd, model):
    checks = {"A": [(7, "price_type", "int"), (8, "price", "num")],
              "Z": [(7, "price_kind", "int"), (9, "base_price_type", "int"), (11, "value", "num"),
                    (14, "min_quantity", "num"), (15, "max_quantity", "num")]}
    expected = set()
    for _s, fid, ln, kind, f in _valid_records(model[2]):
        for index, name, rule in checks[kind]:
            if len(f) > index and f[index].strip(" "):
                parse = plain_model.parse_int if rule == "int" else plain_model.parse_num
                if parse(f, index) is None:
                    expected.add((fid, ln, f[2], name, f[index]))
    got = {tuple(r) for r in feed_jobs.unparsed_numbers(spark, odd).collect()}
    assert got == expected


def test_strict_load_check(spark, odd, model):
    files, _lines, decoded = model
    first_bad = {}
    has_lines = set()
    for _s, _i, fid, ln, text in decoded:
        has_lines.add(fid)
        f = text.split(";")
        if (text[:1] == "A" and len(f) < 3) or (text[:1] == "Z" and len(f) < 6):
            if fid not in first_bad or ln < first_bad[fid][0]:
                first_bad[fid] = (ln, text)
    got = {r.feed_id: r for r in feed_jobs.strict_load_check(spark, odd).collect()}
    assert set(got) == has_lines
    for fid, r in got.items():
        if fid in first_bad:
            ln, text = first_bad[fid]
            assert (r.ok, r.first_bad_line, r.error) == (False, ln, f"Error parsing line {ln}\n{text}")
        else:
            assert (r.ok, r.first_bad_line, r.error) == (True, None, None)


def test_approx_distinct_articles_within_bounds(spark, odd, model):
    exact = defaultdict(set)
    for _s, fid, _ln, _kind, f in _valid_records(model[2]):
        exact[fid].add(f[2])
    got = {r.feed_id: r.approx_articles for r in feed_jobs.approx_distinct_articles(spark, odd).collect()}
    assert set(got) == set(exact)
    within_5 = 0
    for fid, values in exact.items():
        n = len(values)
        if n < 100:
            assert got[fid] == n
        assert abs(got[fid] - n) <= 0.10 * n
        within_5 += abs(got[fid] - n) <= 0.05 * n
    assert within_5 >= 0.95 * len(exact)


def test_approx_heavy_articles_within_bounds(spark, odd, model):
    counts = Counter((s, f[2]) for s, _fid, _ln, _k, f in _valid_records(model[2]))
    n = sum(counts.values())
    got = {(r.supplier_id, r.article_no): r.approx_records for r in feed_jobs.approx_heavy_articles(spark, odd).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, estimate in got.items():
        assert estimate == counts[key]


def test_few_articles_are_counted_exactly(spark):
    records = spark.range(99 * 3000).selectExpr("id % 3000 as feed_id", "1L as supplier_id", "cast(id as string) as article_no")
    assert approx_distinct_articles(records).where("approx_articles <> 99").isEmpty()


def test_rejects_are_written_and_refuse_a_strict_load(spark, tmp_path):
    bad = {"feed_id": 1, "lines": ["A;N;X1;Kept out;;PCS;1;1;10", "A;N"]}
    good = {"feed_id": 2, "lines": ["A;N;X2;Loaded;;PCS;1;1;10"]}
    feeds = feed_tables(spark, [bad, good])
    feeds.feed_files.write.parquet(str(tmp_path / "feed_files.parquet"))
    feeds.feed_lines.write.parquet(str(tmp_path / "feed_lines.parquet"))
    feed_jobs.validate_records(spark, str(tmp_path), str(tmp_path / "rejects"))
    assert [(r.feed_id, r.line_no) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == [(1, 2)]
    loaded = catalog_jobs.strict_load(spark, str(tmp_path), str(tmp_path / "load"))
    assert [r.article_no for r in loaded.collect()] == ["X2"]
    assert [r.first_bad_line for r in spark.read.parquet(str(tmp_path / "load/failures")).collect()] == [2]


def test_plain_numbers_lose_no_digit(spark):
    values = [0.00012345678901234567, 1e-20, -2.5e-7, 1e7, 12345678.25, -1.5e300, 5e-324, 0.5, 0.0, 1234.5]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_number(F.col("v")).alias("t")).collect()
    assert all(float(r.t) == r.v and "E" not in r.t for r in rows)


def test_approx_price_quantiles_within_rank_bounds(spark, odd):
    prices = defaultdict(list)
    for r in pricing_jobs.price_list(spark, odd, 0.0, None).collect():
        if r.sale_price is not None:
            prices[r.supplier_id].append(r.sale_price)
    got = {r.supplier_id: r for r in pricing_jobs.approx_price_quantiles(spark, odd).collect()}
    assert set(got) == set(prices)
    for supplier, values in prices.items():
        values.sort()
        n = len(values)
        assert got[supplier].n == n
        for p, v in zip((0.25, 0.5, 0.75, 0.99), (got[supplier].p25, got[supplier].p50, got[supplier].p75, got[supplier].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_late_feeds_received_before_issue(spark):
    # Hours after the start; feed 2 is received days before it is issued.
    feeds = [
        {"feed_id": 1, "lines": ["A"], "issued": 100, "received": 101},
        {"feed_id": 2, "lines": ["A"], "issued": 300, "received": 10},
        {"feed_id": 3, "lines": ["A"], "issued": 400, "received": 401},
    ]
    got = quality.late_feeds(feed_tables(spark, feeds).feed_files).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 3600)]
