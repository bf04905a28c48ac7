"""CSV and JSON output of price lists, quotes and article documents.

CSV dialect: comma separator, CRLF line ends, a header line, fields quoted
only when needed with quotes doubled, null and empty values written as
nothing, and numbers in plain decimal notation (never ``1.2345678E7``).
JSON lines keep null fields and write text as Unicode. A character that the
chosen character set lacks is an error.

Tables go to a folder of part files, overwriting the target, or to one regular
file; every writer has a reader that returns what it wrote with the exact schema.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.functions.text import LATIN_1, UTF_8, charset_label, codec_name, computed_once, decode_texts, encoded

# The JVM's names of character sets that it does not know by Python's name.
JVM_CHARSETS = {
    LATIN_1: "ISO-8859-1",
    UTF_8: "UTF-8",
    "ascii": "US-ASCII",
    "big5hkscs": "Big5-HKSCS",
    "cp932": "windows-31j",
    "cp949": "x-windows-949",
    "cp950": "x-windows-950",
    "euc_jp": "EUC-JP",
    "euc_kr": "EUC-KR",
    "iso2022_jp": "ISO-2022-JP",
    "iso2022_kr": "ISO-2022-KR",
    "johab": "x-Johab",
    "shift_jis": "Shift_JIS",
    "utf-16": "UTF-16LE",
    "utf-16-be": "UTF-16BE",
    "utf-16-le": "UTF-16LE",
    "utf-32": "UTF-32LE",
    "utf-32-be": "UTF-32BE",
    "utf-32-le": "UTF-32LE",
}
UNICODE = ("UTF-8", "UTF-16LE", "UTF-16BE", "UTF-32LE", "UTF-32BE")
LINE_END = "\r\n"
# Charsets that Spark's own CSV reader decodes.
READER_CHARSETS = {"UTF-8", "US-ASCII", "ISO-8859-1", "UTF-16BE", "UTF-16LE"}


def jvm_charset(label: str | None) -> str:
    """The JVM's name of a charset label."""
    codec = codec_name(label)
    return JVM_CHARSETS.get(codec, codec)


@contextmanager
def every_jvm_charset(spark: SparkSession) -> Iterator[None]:
    """Lets expressions, reads and writes made inside use every charset of the JVM."""
    name = "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def plain_number(x: Column) -> Column:
    """Shortest round-trip text of a double in plain decimal notation.

    Java prints doubles outside [1e-3, 1e7) with an exponent; the point is
    then moved by hand, so that no digit is lost. Non-finite values keep
    their text.
    """
    text = x.cast("string")
    fraction = F.regexp_extract(text, r"\.([0-9]+)E", 1)
    digits = F.concat(F.regexp_extract(text, r"([0-9])\.", 1), F.when(fraction == "0", "").otherwise(fraction))
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), F.lit("0"))
    large = F.concat(F.substring(padded, F.lit(1), exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    sign = F.when(F.startswith(text, F.lit("-")), "-").otherwise("")
    plain = F.concat(sign, F.when(exponent < 0, small).otherwise(large))
    return F.when(F.contains(text, F.lit("E")), plain).otherwise(text)


def _as_text(df: DataFrame, *keep: str) -> DataFrame:
    """Columns as the texts that go into a CSV file; those to ``keep`` pass unchanged.

    Numbers are formatted by one function over an array of them, so that the code made for a row stays small.
    """
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    columns = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep:
            pass
        elif f.name in numbers:
            c = F.get("plain numbers", F.lit(numbers.index(f.name)))
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("true")).when(~c, F.lit("false"))
        else:
            c = c.cast("string")
        columns.append(c.alias(f.name))
    if numbers:
        df = computed_once(df, "plain numbers", F.transform(F.array(*[F.col(c).cast("double") for c in numbers]), plain_number))
    return df.select(*columns)


def _csv_options(encoding: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": "",
        "lineSep": "\r\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": encoding,
    }


def write_csv(df: DataFrame, path: str, encoding: str = "utf-8", one_file: bool = False) -> None:
    """Write rows as CSV part files with a header (also when empty), overwriting ``path``.

    ``encoding`` is a label of any charset of the JVM. With ``one_file`` a single task writes
    all rows into one part file, in their order.
    """
    rows = _as_text(df.coalesce(1) if one_file else df)
    charset = jvm_charset(encoding)
    with every_jvm_charset(df.sparkSession):
        if charset not in UNICODE:
            # The writer would put a question mark for what the charset lacks; encoding it first fails instead.
            rows = rows.select(*[F.decode(F.encode(F.col(c), charset), charset).alias(c) for c in rows.columns])
        rows.write.mode("overwrite").options(**_csv_options(charset)).csv(path)


def _typed(texts: DataFrame, schema: T.StructType, *others: str) -> DataFrame:
    """Columns of a schema from their texts."""
    typed = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        typed.append(c.alias(f.name))
    return texts.select(*others, *typed)


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "utf-8") -> DataFrame:
    """Read CSV written by ``write_csv`` back into typed columns; null and empty texts both come back as null."""
    charset = jvm_charset(encoding)
    options = _csv_options(charset)
    if charset in READER_CHARSETS:
        return _typed(spark.read.options(**options).schema(_text_schema(schema)).csv(path), schema)
    lines = spark.read.text(path, lineSep=LINE_END).select(F.lit(0).alias("source"), F.col("value").cast("binary").alias("raw"))
    source = spark.range(1).select(F.lit(0).alias("source"), charset_label(F.lit(encoding)).alias("label"))
    parse_options = {k: v for k, v in options.items() if k not in ("header", "encoding", "lineSep")}
    records = decode_texts(lines, source, "source").where(F.col("decoded") != ",".join(schema.names))
    return _typed(records.select(F.from_csv("decoded", _text_schema(schema).simpleString(), parse_options).alias("r")).select("r.*"), schema)


def write_csv_file(df: DataFrame, order: list[str], path: str, encoding: str = "utf-8") -> None:
    """Write rows as one regular CSV file at ``path``, in ascending order of some columns, replacing a file there.

    ``encoding`` is any charset that Python names; a character that it lacks fails the write and leaves ``path`` as it
    was. Lines are formatted, sorted and encoded in parallel; one task puts them into a file beside ``path``, which
    then takes its name.
    """
    spark, codec = df.sparkSession, codec_name(encoding)
    options = {k: v for k, v in _csv_options("UTF-8").items() if k not in ("header", "encoding", "lineSep")}
    texts = _as_text(df.select(F.struct(*order).alias("row key"), "*"), "row key")
    lines = texts.select("row key", F.to_csv(F.struct(*df.columns), options).alias("line"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [encoded(line, codec) for line in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["row key", "line"])

    schema = T.StructType([lines.schema["row key"], T.StructField("line", T.BinaryType())])
    header = spark.range(1).select(
        F.lit(None).cast(schema["row key"].dataType).alias("row key"), F.lit(bytearray(",".join(df.columns).encode(codec))).alias("line")
    )
    # A null key comes first.
    whole = header.union(lines.mapInArrow(encode, schema)).repartition(1).sortWithinPartitions("row key")
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    parts, target = hadoop.Path(f"{path}.{uuid.uuid4().hex}.parts"), hadoop.Path(path)
    files = parts.getFileSystem(conf)
    try:
        whole.select(F.col("line").cast("string")).write.option("lineSep", line_end(codec)).text(parts.toString())
        (written,) = files.globStatus(hadoop.Path(parts, "part-*"))
        replace = spark._sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
        replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(written.getPath(), files.makeQualified(target), replace)
    finally:
        files.delete(parts, True)


def line_end(codec: str) -> str:
    """The bytes that end a line in a charset, as the text option of Spark's reader and writer that stands for them."""
    return encoded(LINE_END, codec).decode("utf-8")


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "utf-8") -> DataFrame:
    """(row_no, ...): the records of a file from :func:`write_csv_file`, counted from 1; empty fields come back as null.

    A record may go over several lines, so one task reads the file from start to end, a batch at a time.
    """
    codec, names = codec_name(encoding), [f.name for f in schema.fields]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        lines = (raw.decode(codec) + LINE_END for batch in batches for raw in batch.column(0).to_pylist())
        records = csv.reader(lines)
        next(records, None)
        first = 1
        while some := list(islice(records, 10_000)):
            columns = [pa.array([value or None for value in column], pa.string()) for column in zip(*some)]
            yield pa.RecordBatch.from_arrays([pa.array(range(first, first + len(some)), pa.int64()), *columns], names=["row_no", *names])
            first += len(some)

    lines = spark.read.text(path, lineSep=line_end(codec)).select(
        F.col("value").cast("binary"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")
    )
    texts = T.StructType([T.StructField("row_no", T.LongType()), *_text_schema(schema).fields])
    return _typed(lines.repartition(1).sortWithinPartitions("block", "at").mapInArrow(parse, texts), schema, "row_no")


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines keeping null fields, overwriting ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
