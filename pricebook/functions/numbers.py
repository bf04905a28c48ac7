"""Lenient field parsing as JVM-side Column expressions.

Feeds carry numbers in many shapes. A value that cannot be read becomes null;
it never rejects the record.

* Integer rule: the field, trimmed of blanks, must be an optional sign followed
  by ASCII digits only (``01``, ``+1`` and `` 1`` give 1; ``1.0`` gives null).
* Number rule: every ``,`` becomes ``.``, blanks are trimmed, and the text must
  be a finite decimal number with optional sign, point and exponent
  (``123,45`` gives 123.45; ``1.234,56``, ``nan`` and ``inf`` give null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, index)


def parse_integer(text: Column) -> Column:
    """Integer rule on a text column; null when absent or unreadable."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Number rule on a text column; null when absent, unreadable or not finite."""
    trimmed = F.trim(F.translate(text, ",", "."))
    value = trimmed.try_cast("double")
    return F.when(
        trimmed.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value
    )
