"""Decoding of raw bytes in any declared character set, exactly as Python decodes them.

Feeds declare a character set; undecodable bytes are dropped, as a reader
opened with ``errors="ignore"`` would do.

* UTF-8: valid lines are used as they are. Invalid ones are repaired with
  ``make_valid_utf8`` and the inserted replacement characters removed; genuine
  U+FFFD characters are protected during the repair.
* Single-byte character sets (Latin-1, Windows-1251, ...): the bytes are read
  as Latin-1, one character per byte, and ``translate`` maps each character to
  the charset's character, deleting bytes the charset leaves undefined. The
  tables come from Python's own codecs, so they are exactly Python's.
* Other character sets (UTF-16, Shift JIS, ...) are decoded by Python's codecs
  in Arrow batches. Only texts of sources that declare one take that way.

A label that names no character set is an error as soon as a line needs it.
"""

from __future__ import annotations

import codecs
import encodings
import pkgutil
import re
from collections.abc import Iterator
from encodings.aliases import aliases
from functools import cache
from importlib import import_module

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LATIN_1 = "latin_1"
UTF_8 = "utf_8"

REPLACEMENT = "\ufffd"
ESCAPE = "\u001a"


def _translation(codec: str) -> tuple[str, str]:
    """(from, to) strings for ``translate``: Latin-1 characters to codec characters.

    Characters of undefined bytes sit at the end of ``from`` with no partner in
    ``to``, so ``translate`` deletes them.
    """
    mapped_from, mapped_to, dropped = [], [], []
    for byte in range(256):
        latin = chr(byte)
        decoded = bytes([byte]).decode(codec, errors="ignore")
        if decoded == latin:
            continue
        if decoded:
            mapped_from.append(latin)
            mapped_to.append(decoded)
        else:
            dropped.append(latin)
    return "".join(mapped_from + dropped), "".join(mapped_to)


@cache
def single_byte_codecs() -> frozenset[str]:
    """Python's codecs that decode each byte on its own."""
    platform_only = {"mbcs", "oem"}  # cannot be imported outside Windows
    names = {m.name for m in pkgutil.iter_modules(encodings.__path__)} - platform_only
    tables = {name for name in names if hasattr(import_module(f"encodings.{name}"), "decoding_table")}
    return frozenset(tables | {LATIN_1, "ascii"})


@cache
def table_codecs() -> dict[str, str]:
    """Normalized label -> codec, for every name of the character sets that built-in expressions decode."""
    known = single_byte_codecs() | {UTF_8}
    table = {alias: codec for alias, codec in aliases.items() if codec in known}
    return table | {codec: codec for codec in known} | {"utf_8_sig": UTF_8}


@cache
def _charset_rows() -> pa.Table:
    translations = {codec: _translation(codec) for codec in single_byte_codecs()}
    rows = sorted(table_codecs().items())
    return pa.table(
        {
            "label": [label for label, _ in rows],
            "codec": [codec for _, codec in rows],
            "from_chars": [translations.get(codec, ("", ""))[0] for _, codec in rows],
            "to_chars": [translations.get(codec, ("", ""))[1] for _, codec in rows],
        }
    )


def normalized(label: str) -> str:
    return re.sub(r"[^a-z0-9.]+", "_", label.strip().lower())


def codec_name(label: str | None) -> str:
    """Codec for a charset label; a missing label means Latin-1, an unknown one is an error."""
    if label is None:
        return LATIN_1
    name = normalized(label)
    if name in table_codecs():
        return table_codecs()[name]
    try:
        codec = codecs.lookup(name)
        "".encode(codec.name)  # codecs that do not make text of bytes refuse
    except (LookupError, ValueError):
        raise LookupError(f"Unknown character set: {label}") from None
    return codec.name


def _decode_utf8(raw: Column) -> Column:
    text = raw.cast("string")
    repaired = text
    for old, new in (
        (ESCAPE, ESCAPE + "0"),
        (REPLACEMENT, ESCAPE + "1"),
        (None, None),
        (REPLACEMENT, ""),
        (ESCAPE + "1", REPLACEMENT),
        (ESCAPE + "0", ESCAPE),
    ):
        repaired = F.make_valid_utf8(repaired) if old is None else F.replace(repaired, F.lit(old), F.lit(new))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def computed_once(table: DataFrame, name: str, value: Column) -> DataFrame:
    """``table`` with a column that later filters and columns read but never compute again.

    The optimizer copies expressions into filters below; a generator stops it.
    """
    return table.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def charset_label(charset: Column) -> Column:
    """A declared charset label as :func:`decode_texts` looks it up; null means Latin-1."""
    return F.coalesce(F.regexp_replace(F.lower(F.trim(charset)), r"[^a-z0-9.]+", "_"), F.lit(LATIN_1))


def encoded(text: str, codec: str) -> bytes:
    """A text in a charset, without the byte-order mark that some put first; an error if the charset lacks a character."""
    return text.encode(codec)[len("".encode(codec)) :]


def decoded_with_loss(raw: bytes, codec: str) -> tuple[str, int]:
    """Text of some bytes, and how many of them were dropped because they cannot be decoded."""
    lost = 0

    def drop(error: UnicodeDecodeError) -> tuple[str, int]:
        nonlocal lost
        lost += error.end - error.start
        return "", error.end

    try:
        return raw.decode(codec), 0
    except UnicodeError:
        codecs.register_error("pricebook-drop", drop)
        raw.decode(codec, "pricebook-drop")
        return raw.decode(codec, "ignore"), lost


def _decode_by_codecs(table: DataFrame) -> DataFrame:
    """Adds decoded and lost_bytes to a table (raw, label, ...), with Python's codecs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws, labels = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("raw", "label"))
            found = [(None, None) if raw is None else decoded_with_loss(raw, codec_name(label)) for raw, label in zip(raws, labels)]
            columns = [pa.array([text for text, _ in found], pa.string()), pa.array([lost for _, lost in found], pa.int32())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "decoded", "lost_bytes"])

    added = [T.StructField("decoded", T.StringType()), T.StructField("lost_bytes", T.IntegerType())]
    return table.mapInArrow(run, T.StructType([*table.schema.fields, *added]))


def decode_texts(texts: DataFrame, sources: DataFrame, key: str) -> DataFrame:
    """``texts`` (key, raw, ...) joined with their ``sources`` (key, label, ...), and decoded.

    Adds decoded, ``raw`` as text, and lost_bytes, how many bytes that dropped. ``label`` comes from
    :func:`charset_label` and is dropped. Each value is decoded once: filters on the text run after the decoding
    and do not repeat it. When no source declares a character set that needs Python, its half of the plan joins with
    an empty table and is skipped at run time.
    """
    # One row for each name of a known character set: a few hundred, whatever the data.
    charsets = F.broadcast(texts.sparkSession.createDataFrame(_charset_rows()))
    value, codec = F.col("raw"), F.col("codec")
    latin = F.decode(value, "ISO-8859-1")
    text = (
        F.when(codec == LATIN_1, latin)
        .when(codec == UTF_8, _decode_utf8(value))
        .otherwise(F.call_function("translate", latin, F.col("from_chars"), F.col("to_chars")))
    )
    by_table = computed_once(texts.join(sources, key).join(charsets, "label"), "decoded", text)
    kept = F.when(codec == UTF_8, F.octet_length("decoded")).otherwise(F.char_length("decoded"))
    by_table = by_table.withColumn("lost_bytes", F.octet_length(value) - kept)
    by_codec = _decode_by_codecs(texts.join(sources.join(charsets, "label", "left_anti"), key))
    return by_table.drop("codec", "from_chars", "to_chars").unionByName(by_codec).drop("label")
