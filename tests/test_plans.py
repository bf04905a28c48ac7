"""Physical plans of the main jobs: no pair-producing joins, no Python on the default path."""

import contextlib
import io
import re

import pytest

from pricebook.plans import catalog_jobs, feed_jobs, pricing_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        pricing_jobs.price_list,
        pricing_jobs.quote_requests,
        catalog_jobs.merge_articles,
        catalog_jobs.article_lookup,
        catalog_jobs.tier_overlaps,
        catalog_jobs.catalog_diff,
        feed_jobs.late_feeds,
        feed_jobs.feed_line_stats,
    ],
    ids=lambda f: f.__name__,
)
def test_no_pair_joins_or_python(spark, data_dir, job):
    plan = physical_plan(job(spark, f"{data_dir}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_price_list_reads_only_needed_columns(spark, data_dir):
    plan = physical_plan(pricing_jobs.price_list(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas
    for schema in schemas:
        assert "received_at" not in schema and "file_name" not in schema


def simple_plan(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


def _ancestors(lines: list[str], index: int) -> list[str]:
    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :|+-"))

    found, level = [], depth(lines[index])
    for line in reversed(lines[:index]):
        if line.strip() and depth(line) < level:
            found.append(line.strip(" :|+-"))
            level = depth(line)
    return found


@pytest.mark.parametrize("job", [pricing_jobs.price_list, pricing_jobs.quote_requests, feed_jobs.feed_scan],
                         ids=lambda f: f.__name__)
def test_feed_lines_are_never_broadcast(spark, data_dir, job):
    lines = simple_plan(job(spark, f"{data_dir}/sf0.01"))
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "raw:binary" in line]
    assert scans
    for i in scans:
        assert not any(a.startswith("BroadcastExchange") for a in _ancestors(lines, i))
