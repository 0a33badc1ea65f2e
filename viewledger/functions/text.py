"""Text normalization for comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_enum(text: Column | str) -> Column:
    """Normalize an enum value to its stored form: uppercase, without trailing spaces."""
    return F.upper(F.rtrim(text))


def address(text: Column | str) -> Column:
    """Trim and lowercase a network address, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def collate_insensitive(text: Column | str) -> Column:
    """Apply a collation that ignores case, accents and trailing spaces, for grouping and join keys."""
    return F.collate(text, "UNICODE_CI_AI_RTRIM")
