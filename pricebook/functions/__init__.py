"""Column expressions shared by the jobs: decoding, lenient numbers, rounding."""

from pricebook.functions.numbers import parse_integer, parse_number, field
from pricebook.functions.rounding import python_round, validate_digits
from pricebook.functions.text import codec_name, decode_texts

__all__ = [
    "parse_integer",
    "parse_number",
    "field",
    "python_round",
    "validate_digits",
    "codec_name",
    "decode_texts",
]
