"""Column expressions used by the model: all built-in Spark functions, no UDFs."""

from starloom.functions.text import clean, or_default, trim_spaces
from starloom.functions.numbers import to_decimal, to_int, is_decimal_text, is_int_text
from starloom.functions.dates import date_key, date_parts, is_date_text, parse_date, parse_if_present
from starloom.functions.keys import hash_key, key_text

__all__ = [
    "clean", "or_default", "trim_spaces", "to_decimal", "to_int", "is_decimal_text",
    "is_int_text", "date_key", "date_parts", "is_date_text", "parse_date", "parse_if_present",
    "hash_key", "key_text",
]
