"""Helpers for normalizing free text into column names and slugs, and for deriving display names."""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches runs of Unicode whitespace. Spelled out so that it behaves the same in Java and Python.
WHITESPACE_PATTERN = (
    r"[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)
# Column names only allow ASCII letters and digits; slugs allow those of any Unicode script.
INVALID_COLUMN_CHARS_PATTERN = r"[^A-Za-z0-9_]"
INVALID_SLUG_CHARS_PATTERN = r"[^\p{L}\p{N}_]"


def _normalize_text(text: Column | str, invalid_chars_pattern: str) -> Column:
    return F.lower(
        F.regexp_replace(
            F.regexp_replace(text, WHITESPACE_PATTERN, "_"), invalid_chars_pattern, ""
        )
    )


def slugify(name: Column | str) -> Column:
    """Return the folder slug of an event or session: ``São Vale (East)`` becomes ``são_vale_east``."""
    return _normalize_text(name, INVALID_SLUG_CHARS_PATTERN)


def normalize_column_name(source_name: Column | str) -> Column:
    """The stored name for a source's column name found in the data: ``Top Speed (kph)`` gives ``top_speed_kph``."""
    return _normalize_text(source_name, INVALID_COLUMN_CHARS_PATTERN)


def stored_name(source_name: str) -> str:
    """Normalize a schema field name. This is the plain Python equivalent of ``normalize_column_name``."""
    return re.sub(
        INVALID_COLUMN_CHARS_PATTERN, "", re.sub(WHITESPACE_PATTERN, "_", source_name)
    ).lower()


def slug_to_display_name(slug: Column | str) -> Column:
    """Convert a slug to a display name. Punctuation is not restored, so always match on the slug instead."""

    def capitalize(word: Column) -> Column:
        return F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(F.transform(F.split(slug, "[_ ]"), capitalize), " ")


def short_event_name(event_name: Column | str) -> Column:
    """A label for charts: ``São Vale Grand Prix`` gives ``são_vale``."""
    return F.replace(
        F.replace(F.lower(event_name), F.lit(" "), F.lit("_")), F.lit("_grand_prix")
    )


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def require_unique_column_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, ignoring case as Spark does."""
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"Column names occur more than once: {duplicates}")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising ``ValueError`` if any of them collide."""
    names = [stored_name(name) for name in df.columns]
    require_unique_column_names(names)
    return df.toDF(*names)
