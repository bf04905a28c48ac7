"""Sinks round-trip exactly; saved and incremental catalogs equal a single load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricebook.operators.pricing import price_list
from pricebook.plans.catalog import build_catalog, feed_changes
from pricebook.plans.catalog_jobs import load_feeds_strictly
from pricebook.sources import export
from pricebook.sources.workspace import new_run_folder
from tests.helpers import feed_tables

# Made-up feed text for the test, with a quote, a comma and Cyrillic letters.
NAMES_FEED = [
    'A;N;Q1;Says "hi", twice;;PCS;1;1;12345678',
    "A;N;Q2;Цена;;PCS;1;2;0,0001",
    "A;N;Q3;;;;1;1;0,00012345678901234567",
    "A;N;Q4;Cut\rhere;;PCS;1;1;1e-20",
]


@pytest.fixture(scope="module")
def names_catalog(spark):
    return build_catalog(feed_tables(spark, [{"feed_id": 1, "lines": NAMES_FEED, "encoding": "utf-8"}]))


def _sorted_rows(df):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: r["article_no"])


@pytest.mark.parametrize("encoding", ["utf-8", "windows-1251", "cp866", "utf-16-le"])
def test_csv_round_trip(spark, names_catalog, encoding):
    rows = price_list(names_catalog, 12.5, 3.0)
    path = new_run_folder(spark, "test_csv")
    export.write_csv(rows, path, encoding)
    back = export.read_csv(spark, path, rows.schema, encoding)
    expected = _sorted_rows(rows)
    got = _sorted_rows(back.withColumn("name", F.coalesce("name", F.lit(""))))
    assert got == expected
    text = b"".join(
        r.value for r in spark.read.format("binaryFile").load(path).select(F.col("content").alias("value")).collect()
    ).decode(encoding)
    assert "\r\n" in text and "E7" not in text and "12345678.0" in text
    assert '"Says ""hi"", twice"' in text


def test_csv_in_one_file_as_latin_1(spark):
    # Made-up rows for the test.
    rows = spark.range(0, 1000, 1, 7).select("id", F.concat(F.lit("Stück "), "id").alias("name"))
    path = new_run_folder(spark, "test_csv_one_file")
    export.write_csv(rows.orderBy("id"), path, "latin-1", one_file=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).collect()
    assert len(files) == 1
    lines = bytes(files[0].content).decode("latin-1").split("\r\n")
    assert lines == ["id,name", *(f"{i},Stück {i}" for i in range(1000)), ""]
    assert export.read_csv(spark, path, rows.schema, "latin-1").exceptAll(rows).isEmpty()


@pytest.mark.parametrize("encoding", ["UTF-8", "utf-8-sig", "windows-1251", "utf-16", "utf-32-be", "iso8859-5", "gb18030", "cp1140", "ascii", "hz"])
def test_one_regular_csv_file(spark, names_catalog, encoding, tmp_path):
    path = tmp_path / "prices of today.csv"
    path.write_text("an older file")
    rows = price_list(names_catalog, 12.5, 3.0)
    if encoding in ("cp1140", "ascii"):
        with pytest.raises(Exception, match="encode"):
            export.write_csv_file(rows, ["supplier_id", "article_no"], str(path), encoding)
        assert [f.name for f in tmp_path.iterdir()] == [path.name] and path.read_text() == "an older file"
        rows = rows.where("article_no <> 'Q2'")
    export.write_csv_file(rows, ["supplier_id", "article_no"], str(path), encoding)
    assert {f.name for f in tmp_path.iterdir()} <= {path.name, f".{path.name}.crc"} and path.is_file()
    folder = new_run_folder(spark, "test_csv")
    export.write_csv(rows.orderBy("supplier_id", "article_no"), folder, "utf-8", one_file=True)
    (part,) = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).collect()
    assert path.read_bytes().decode(encoding) == bytes(part.content).decode()
    back = export.read_csv_file(spark, str(path), rows.schema, encoding)
    assert [r.row_no for r in back.collect()] == list(range(1, rows.count() + 1))
    assert _sorted_rows(back.drop("row_no").withColumn("name", F.coalesce("name", F.lit("")))) == _sorted_rows(rows)


def test_records_over_several_lines(spark, tmp_path):
    # Made-up names for the test, with all kinds of line ends inside.
    rows = spark.createDataFrame([(i, f'a{end}"b"{end}') for i, end in enumerate(["\r\n", "\n", "\r", "\r\n\r\n", ","])], "id long, name string")
    export.write_csv_file(rows, ["id"], str(tmp_path / "names.csv"), "utf-16-le")
    back = export.read_csv_file(spark, str(tmp_path / "names.csv"), rows.schema, "utf-16-le")
    assert [tuple(r) for r in back.collect()] == [(r.id + 1, r.id, r.name) for r in rows.collect()]


def test_characters_that_a_charset_lacks_fail_the_export(spark, names_catalog):
    with pytest.raises(Exception, match="(?i)encod|charset|character"):
        export.write_csv(price_list(names_catalog), new_run_folder(spark, "test_csv"), "latin-1")


def test_csv_empty_selection_writes_header(spark, names_catalog):
    rows = price_list(names_catalog, 0.0, None, "NOPE")
    path = new_run_folder(spark, "test_csv_empty")
    export.write_csv(rows, path)
    text = b"".join(
        r.content for r in spark.read.format("binaryFile").load(path).collect()
    ).decode("utf-8")
    assert text.startswith("supplier_id,article_no,name")
    export.write_csv_file(rows, ["article_no"], f"{path}/file.csv")
    (one,) = spark.read.format("binaryFile").load(f"{path}/file.csv").collect()
    assert bytes(one.content).decode() == ",".join(rows.columns) + "\r\n"


def test_plain_numbers(spark):
    values = [12345678.0, 1e-4, -2.5e-7, 1e16, 0.1 + 0.2, 123.45, -0.0, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r.t for r in df.select(export.plain_number(F.col("x")).alias("t")).collect()]
    for v, t in zip(values, texts):
        assert "E" not in t and float(t) == v


def test_json_keeps_nulls(spark, names_catalog):
    from pricebook.operators.lookup import article_documents

    path = new_run_folder(spark, "test_json")
    export.write_json_lines(article_documents(names_catalog), path)
    text = b"".join(r.content for r in spark.read.format("binaryFile").load(path).collect()).decode("utf-8")
    assert '"unit":null' in text and "Цена" in text and '"price_steps":[]' in text


UTC = dt.timezone.utc
# Two feeds of one supplier; the second is issued earlier but applied in a later load.
SPLIT_FEEDS = [
    {"feed_id": 10, "issued": 50, "lines": ["A;N;K1;New name;;PCS;1;1;20", "Z;N;K1;01;1;t;;1;+;1;1;9;;1;5;9"]},
    {"feed_id": 11, "issued": 10, "lines": ["A;N;K1;Old name;;KG;1;1;10", "A;N;K1;;;;1;2;7", "Z;N;K1;01;1;t;;1;+;1;1;8;;1;1;4", "Z;N;K2;01;1;o;;1;+;1;1;1;;1;1;4"]},
]


def test_reapplying_changes_changes_nothing(spark):
    feeds = feed_tables(spark, SPLIT_FEEDS)
    whole = build_catalog(feeds)
    again = whole.merge(feed_changes(feeds).as_catalog_input())
    assert _sorted_rows(again.articles) == _sorted_rows(whole.articles)


def test_strict_load_leaves_failed_feeds_out(spark):
    # The second feed holds a too-short record, so a strict load applies none of its lines.
    feeds = feed_tables(
        spark,
        [
            {"feed_id": 50, "lines": ["A;N;S1;Kept;;PCS;1;1;10"]},
            {"feed_id": 51, "lines": ["A;N;S1;Changed;;PCS;1;1;99", "A;N", "A;N;S2;New;;PCS;1;1;5"]},
        ],
    )
    folder = new_run_folder(spark, "test_strict")
    strict = load_feeds_strictly(feeds, folder).collect()
    assert [(r.feed_id, r.first_bad_line) for r in spark.read.parquet(f"{folder}/failures").collect()] == [(51, 2)]
    assert [(r.article_no, r.name, r.list_price) for r in strict] == [("S1", "Kept", 10.0)]
    lenient = {r.article_no: r.name for r in build_catalog(feeds).articles.collect()}
    assert lenient == {"S1": "Changed", "S2": "New"}
