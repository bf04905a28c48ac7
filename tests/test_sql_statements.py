"""Reports with a plain SQL statement give the statement's rows on DuckDB."""

import duckdb
import pytest

from pricebook.operators.quality import LATE_FEEDS_SQL, RESENT_FEEDS_SQL
from pricebook.plans import feed_jobs


def duckdb_rows(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("feed_files", "feed_lines", "price_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    "job,sql", [(feed_jobs.late_feeds, LATE_FEEDS_SQL), (feed_jobs.resent_feeds, RESENT_FEEDS_SQL)]
)
def test_report_equals_sql(spark, data_dir, scale, job, sql):
    tables = f"{data_dir.rstrip('/')}/{scale}"
    got = sorted(tuple(r) for r in job(spark, tables).collect())
    assert got == duckdb_rows(tables, sql)
