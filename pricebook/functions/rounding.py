"""Rounding that matches Python's ``round(x, digits)`` on doubles.

Python rounds to the decimal with ``digits`` places nearest to the exact binary
value of the double, true ties to even: ``round(2.675, 2)`` is 2.67 because
2.675 is stored as 2.67499999... Spark's ``round`` and ``bround`` first turn
the double into its shortest decimal text, so they give 2.68.

``format_number`` with a fixed pattern formats through Java's DecimalFormat,
which rounds the exact binary value half to even, as Python does.
"""

from __future__ import annotations

import math
import numbers

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DIGITS = 2


def validate_digits(digits) -> int:
    """Digits as the pricing rules accept them.

    ``None`` means 0, a fraction is truncated (0.34 is 0), and a negative or
    non-numeric value raises ``ValueError``.
    """
    if digits is None:
        return 0
    if isinstance(digits, bool) or not isinstance(digits, numbers.Real):
        raise ValueError(f"digits must be a non-negative number, got {digits!r}")
    if isinstance(digits, float) and not math.isfinite(digits):
        raise ValueError(f"digits must be finite, got {digits!r}")
    value = int(digits)
    if value < 0:
        raise ValueError(f"digits must not be negative, got {digits!r}")
    return value


def python_round(x: Column, digits=DEFAULT_DIGITS) -> Column:
    """Round a double column exactly as Python's ``round(x, digits)``.

    ``format_number`` with a fixed pattern rounds the exact binary value half
    to even; its text is read back as a double. The input is referenced once,
    so the generated code stays small however complex ``x`` is. Non-finite
    values pass through, and negative zero becomes 0.0. At three or more
    digits the formatter misses exactly half a unit of the last place, which
    is answered from Python's own result.
    """
    d = validate_digits(digits)
    pattern = "0" if d == 0 else "0." + "0" * d
    text = F.call_function("format_number", x, F.lit(pattern))
    rounded = F.coalesce(text.try_cast("double"), x)
    if d >= 3:
        half_unit = 0.5 / float(10**d)
        rounded = F.when(
            F.abs(x) == F.lit(half_unit), F.signum(x) * F.lit(round(half_unit, d))
        ).otherwise(rounded)
    return rounded + F.lit(0.0)
