"""Feed files of all kinds of line ends and character sets, read whole and in small splits."""

import datetime as dt
import re

import pytest

from pyspark.sql import functions as F

from pricebook.plans.catalog_jobs import load_feed_files
from pricebook.plans.feed_jobs import recode_feeds
from pricebook.sources.workspace import new_run_folder
from tests.helpers import feed_tables

REGISTER = "path string, feed_id long, supplier_id long, issued_at timestamp, encoding string"
ISSUED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Made-up feeds for the test: name, character set, content.
FILES = [
    ("DATANORM.001", None, b"V;header\r\nA;N;1;One;;PCS;1;1;10\r\n\r\nA;N;2;Two \xe4;;PCS;1;2;20\rZ;N;2;01;1;t;;1;+;1;1;9;;1;5;9\n\nA;N"),
    ("a+b %20 ü#.txt", "UTF-8", "﻿A;N;3;Drei €;;PCS;1;1;30\r\r\nA;N;4;x\r".encode()),
    ("marked.txt", "latin-1", b"\xef\xbb\xbfA;N;5;hidden by its mark;;PCS;1;1;1\nA;N;6;seen;;PCS;1;1;1"),
    ("wide.txt", "utf-16", "A;N;7;Sieben ਍;;PCS;1;1;7\r\nA;N;8;Acht;;PCS;1;1;8\rA".encode("utf-16")),
    ("mainframe.txt", "cp1140", "A;N;9;Neun;;PCS;1;1;9\nA;N;10;Zehn;;PCS;1;1;10\n".encode("cp1140")),
    ("japanese.txt", "shift_jis", "A;N;11;ソ表;;PCS;1;1;11\n".encode("shift_jis")),
    ("only_returns.txt", "cp1251", "A;N;12;Ц;;PCS;1;1;12\rA;N;13;Ж;;PCS;1;1;13\r\r".encode("cp1251")),
    ("empty.txt", None, b""),
]


@pytest.fixture
def register(spark, tmp_path):
    rows = []
    for feed_id, (name, encoding, content) in enumerate(FILES):
        (tmp_path / name).write_bytes(content)
        prefix = ["", "file:", "file://"][feed_id % 3]
        rows.append((f"{prefix}{tmp_path / name}", feed_id, 1, ISSUED, encoding))
    return spark.createDataFrame(rows, REGISTER)


@pytest.fixture(params=["128m", "37"])
def split_size(spark, request):
    settings = {"spark.sql.files.maxPartitionBytes": request.param, "spark.sql.files.openCostInBytes": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name in settings:
        spark.conf.unset(name)


def test_load(spark, register):
    target = new_run_folder(spark, "test_load")
    names = {r.article_no: r.name for r in load_feed_files(spark, register, target).collect()}
    assert names == {"1": "One", "2": "Two ä", "3": "Drei €", "4": "x", "6": "seen", "7": "Sieben ਍", "8": "Acht",
                     "9": "Neun", "10": "Zehn", "11": "ソ表", "12": "Ц", "13": "Ж"}
    assert [r.step_code for r in spark.read.parquet(f"{target}/price_steps").collect()] == ["01"]
    rejects = {(r.file_name.rsplit("/", 1)[1], r.line_no, r.raw_line) for r in spark.read.parquet(f"{target}/rejects").collect()}
    assert rejects == {("DATANORM.001", 7, "A;N"), ("wide.txt", 3, "A")}


def test_missing_and_no_files(spark, register, tmp_path):
    missing = register.union(spark.createDataFrame([(str(tmp_path / "no such file"), 99, 1, ISSUED, None)], REGISTER))
    with pytest.raises(FileNotFoundError, match="no such file"):
        load_feed_files(spark, missing, new_run_folder(spark, "test_load"))
    assert load_feed_files(spark, register.limit(0), new_run_folder(spark, "test_load")).collect() == []


@pytest.mark.parametrize("charset, failed", [("UTF-8", {3}), ("cp1251", {0, 3}), ("utf-16", {3}), ("iso8859-1", {1, 2, 3})])
def test_recoding(spark, charset, failed, tmp_path):
    lines = [["A;ü", "", "V\r"], [b"\xef\xbb\xbfA;\xe2\x82\xac\xff;\xd0\x96"], ["Ж;" * 3], ["?"]]
    feeds = feed_tables(spark, [{"feed_id": n, "lines": text, "encoding": label} for n, (text, label) in enumerate(zip(lines, [None, "UTF-8", "windows-1251", "latin-1"]))])
    register = feeds.feed_files.withColumn("encoding", F.when(F.col("feed_id") == 3, "no such set").otherwise(F.col("encoding")))
    register.write.parquet(str(tmp_path / "feed_files.parquet"))
    feeds.feed_lines.union(feeds.feed_lines).write.parquet(str(tmp_path / "feed_lines.parquet"))
    found = recode_feeds(spark, str(tmp_path), charset, str(tmp_path / "out")).collect()
    codec = {"utf-16": "utf-16-le"}.get(charset, charset)
    texts = {(0, 1): "A;ü", (0, 2): "", (0, 3): "V", (1, 1): "A;€;Ж", (2, 1): "Ж;Ж;Ж;"}
    assert sorted((r.feed_id, r.line_no, bytes(r.raw)) for r in found) == [(*k, t.encode(codec)) for k, t in texts.items() if k[0] not in failed]
    reasons = {r.feed_id: r.reason for r in spark.read.parquet(str(tmp_path / "out/failures")).collect()}
    assert reasons.keys() == failed and "no such set" in reasons[3]
