"""Column expressions for text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Splitting on a single character is faster than regex-matching each word."""
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def to_hex64(bits: Column | str) -> Column:
    """Format a bigint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
