"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def uniform(seed: Column | int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a uniform number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *columns), 11
    ) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it at every use in an array lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct into columns, preventing filter pushdown from re-evaluating it."""
    return F.inline(F.array(struct_col))
