"""Column functions against Python's own rounding, decoding and number reading."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pricebook.functions.numbers import parse_integer, parse_number
from pricebook.functions.rounding import python_round, validate_digits
from pricebook.functions.text import charset_label, codec_name, decode_texts


def _near_ties(n, seed):
    rng = random.Random(seed)
    values = []
    for _ in range(n):
        digits = rng.randint(0, 4)
        base = rng.randint(-10**6, 10**6) + 0.5
        x = base / 10**digits
        values.append(x)
        values.append(math.nextafter(x, math.inf))
        values.append(math.nextafter(x, -math.inf))
        values.append(rng.uniform(-1e4, 1e4))
    return values + [0.0, -0.0, 2.675, 0.5, 1.5, 2.5, -2.5, 0.005, 0.0005, 0.00005, 1e300, -1e-300]


@pytest.mark.parametrize("digits", [0, 1, 2, 3, 4])
def test_rounding_matches_python(spark, digits):
    values = _near_ties(3000, digits)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    got = df.select("i", python_round(F.col("x"), digits).alias("r")).collect()
    for row in got:
        expected = round(values[row.i], digits) + 0.0
        assert row.r == expected, (values[row.i], row.r, expected)
        assert math.copysign(1.0, row.r) == math.copysign(1.0, expected) or row.r == 0.0


def test_rounding_special_values(spark):
    df = spark.createDataFrame([(float("inf"),), (None,), (-0.0,)], "x double")
    got = [r.r for r in df.select(python_round(F.col("x"), 2).alias("r")).collect()]
    assert got[0] == float("inf") and got[1] is None and str(got[2]) == "0.0"


def test_digits_rules():
    assert validate_digits(None) == 0
    assert validate_digits(0.34) == 0
    assert validate_digits(3) == 3
    for bad in (-1, "x", float("nan")):
        with pytest.raises(ValueError):
            validate_digits(bad)


INTEGER_CASES = ["123", "01", "+1", " 1 ", "-7", "1.0", "x", "", "  ", "1_0", "١", "99999999999999999999"]
NUMBER_CASES = ["123.45", "123,45", "894", " 2,675 ", "1.234,56", "", "abc", "nan", "inf", "1e5", "1e999",
                ".5", "5.", "+3", "-0", "1_0", "0x10", "1.5d", "1,2,3"]


def _python_integer(text):
    t = text.strip(" ")
    body = t[1:] if t[:1] in ("+", "-") else t
    if body and body.isascii() and body.isdigit():
        value = int(t)
        return value if -(2**63) <= value < 2**63 else None
    return None


def _python_number(text):
    t = text.replace(",", ".").strip(" ")
    if not t or "_" in t or not t.isascii() or any(c.isalpha() and c not in "eE" for c in t):
        return None
    try:
        value = float(t)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def test_integer_rule(spark):
    df = spark.createDataFrame([(c,) for c in INTEGER_CASES], "t string")
    got = [r.v for r in df.select(parse_integer(F.col("t")).alias("v")).collect()]
    assert got == [_python_integer(c) for c in INTEGER_CASES]


def test_number_rule(spark):
    df = spark.createDataFrame([(c,) for c in NUMBER_CASES], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    assert got == [_python_number(c) for c in NUMBER_CASES]


PIECES = [b"a", b";", b"\xc3\xa4", b"\xe2\x82\xac", b"\xf0\x9f\x98\x80", b"\x80", b"\xc3", b"\xe2\x82",
          b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80\x80", b"\xff", b"\xef\xbb\xbf", b"\xe0\x80\x80",
          b"\xef\xbf\xbd", b"\x98", b"\xd0\xe0"]


CHARSETS = {"UTF-8": "utf-8", "windows-1251": "cp1251", "cp1251": "cp1251", "ISO-8859-1": "latin-1", None: "latin-1",
            "latin-1": "latin-1", "iso-8859-7": "iso8859-7", "cp866": "cp866", "windows-1254": "cp1254", "Mac-Cyrillic": "mac_cyrillic"}


def decoded(spark, rows):
    """Rows (i, raw, enc) with their texts; there is one source for each label."""
    labels = {enc: n for n, enc in enumerate({enc for _, _, enc in rows})}
    sources = spark.createDataFrame([(n, enc) for enc, n in labels.items()], "source int, enc string")
    texts = spark.createDataFrame([(i, raw, labels[enc]) for i, raw, enc in rows], "i long, raw binary, source int")
    return decode_texts(texts, sources.withColumn("label", charset_label(F.col("enc"))), "source")


def test_decoding_drops_bytes_like_python(spark):
    rng = random.Random(7)
    samples = [b"".join(rng.choice(PIECES) for _ in range(rng.randint(0, 9))) for _ in range(1000)]
    samples += [bytes(range(256)), "\uffff\x1a0\ufffd".encode() + b"\xff"]
    rows = [(i, bytearray(b), label) for i, b in enumerate(samples) for label in CHARSETS]
    got = decoded(spark, rows).collect()
    assert len(got) == len(rows)
    for row in got:
        codec = CHARSETS[row.enc]
        expected = samples[row.i].decode(codec, errors="ignore")
        assert row.decoded == expected, (row.enc, samples[row.i])
        assert row.lost_bytes == len(samples[row.i]) - len(expected.encode(codec)), (row.enc, samples[row.i])


WIDE = ["big5", "Big5-HKSCS", "cp932", "cp949", "euc-jp", "EUC_JISX0213", "euc-kr", "gb18030", "gbk", "hz", "iso-2022-jp", "johab",
        "shift_jis", "shift_jis_2004", "utf-7", "utf-16", "utf-16-le", "UTF-16BE", "utf-32"]


def test_decoding_of_wide_characters(spark):
    """Random bytes, random text and a genuine replacement character in every kind of multi-byte set."""
    rng = random.Random(11)
    rows, expected = [], {}
    for label in WIDE:
        good = "A;N;12;\u4e2d\u6587 \ufffd".encode(label, errors="ignore")
        for raw in [good, good[:-1], b"", *(rng.randbytes(rng.randrange(12)) for _ in range(60))]:
            expected[len(rows)] = raw.decode(label, errors="ignore")
            rows.append((len(rows), bytearray(raw), label))
    got = decoded(spark, rows).collect()
    assert {r.i: r.decoded for r in got} == expected
    lost = {r.i: r.lost_bytes for r in got}
    assert all(lost[i] == 0 for i, raw, label in rows if expected[i].encode(label, "ignore") == raw)
    assert all(0 <= lost[i] <= len(raw) for i, raw, _ in rows) and any(lost.values())


def test_unknown_charset_is_an_error(spark):
    with pytest.raises(Exception, match="Unknown character set: no_such_charset"):
        decoded(spark, [(1, bytearray(b"A"), "no_such_charset")]).collect()
    for label in ("no-such-charset", "rot13", "hex"):
        with pytest.raises(LookupError):
            codec_name(label)
