"""History reports against brute force: the Python model re-run at every cut."""

import datetime as dt

import pytest

from pricebook.plans import catalog_jobs
from tests import plain_model

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir.rstrip('/')}/odd"


def _month_start(ts):
    return dt.datetime(ts.year, ts.month, 1, tzinfo=UTC)


def _next_month(m):
    return dt.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1, tzinfo=UTC)


def _catalog_before(files, lines, limit):
    kept = [f for f in files if f["issued_at"] < limit]
    ids = {f["feed_id"] for f in kept}
    return plain_model.catalog(kept, [l for l in lines if l["feed_id"] in ids])[0]


def test_supplier_price_index(spark, odd):
    files, lines = plain_model.load(odd)
    expected = {}
    for supplier in sorted({f["supplier_id"] for f in files}):
        mine = [f for f in files if f["supplier_id"] == supplier]
        ids = {f["feed_id"] for f in mine}
        own_lines = [l for l in lines if l["feed_id"] in ids]
        last = _month_start(max(f["issued_at"] for f in mine))
        month = _month_start(min(f["issued_at"] for f in mine))
        base = None
        while month <= last:
            state = _catalog_before(mine, own_lines, _next_month(month))
            if base is None and state:
                base = state
            if base is not None:
                both = [k for k, a in state.items() if a["list_price"] is not None and k in base and base[k]["list_price"] is not None]
                index = 100.0 * sum(state[k]["list_price"] for k in both) / sum(base[k]["list_price"] for k in both) if both else None
                expected[(supplier, month.date())] = (len(both), index)
            month = _next_month(month)
    got = {(r.supplier_id, r.month): (r.articles, r["index"]) for r in catalog_jobs.supplier_price_index(spark, odd).collect()}
    assert set(got) == set(expected)
    for key, (count, index) in expected.items():
        assert got[key][0] == count, key
        assert (got[key][1] is None and index is None) or abs(got[key][1] - index) <= 1e-9 * abs(index), key


def test_price_changes(spark, odd):
    files, lines = plain_model.load(odd)
    order = sorted(files, key=lambda f: (f["issued_at"], f["feed_id"]))
    decoded = plain_model.decoded_lines(files, lines)
    touched = {}
    for supplier, _issued, fid, _ln, text in decoded:
        f = text.split(";")
        if text[:1] == "A" and len(f) >= 3:
            touched.setdefault(fid, set()).add((supplier, f[2]))
    expected = {}
    previous = {}
    for i, feed in enumerate(order):
        keys = touched.get(feed["feed_id"], set())
        if not keys:
            continue
        ids = {f["feed_id"] for f in order[: i + 1]}
        state = plain_model.catalog([f for f in order[: i + 1]], [l for l in lines if l["feed_id"] in ids])[0]
        for key in keys:
            new = (state[key]["list_price"], state[key]["purchase_price"])
            if key in previous and previous[key] != new:
                expected[(key[0], key[1], feed["feed_id"])] = (previous[key], new)
            previous[key] = new
    got = {
        (r.supplier_id, r.article_no, r.feed_id): ((r.old_list_price, r.old_purchase_price), (r.new_list_price, r.new_purchase_price))
        for r in catalog_jobs.price_changes(spark, odd).collect()
    }
    assert got == expected


def _catalog_upto(files, lines, limit):
    kept = [f for f in files if f["issued_at"] <= limit]
    ids = {f["feed_id"] for f in kept}
    return plain_model.catalog(kept, [l for l in lines if l["feed_id"] in ids])[0]


def test_catalog_diff(spark, odd):
    t1, t2 = dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 5, 1, tzinfo=UTC)
    files, lines = plain_model.load(odd)
    old, new = _catalog_upto(files, lines, t1), _catalog_upto(files, lines, t2)
    fields = ("name", "unit", "list_price", "purchase_price")
    expected = {}
    for key, a in new.items():
        if key not in old:
            expected[key] = "added"
        elif any(old[key][c] != a[c] for c in fields):
            expected[key] = "changed"
    got = {(r.supplier_id, r.article_no): r.change for r in catalog_jobs.catalog_diff(spark, odd, t1, t2).collect()}
    assert got == expected
