"""Bulk validation. Invalid rows do not raise errors; their ``verdict`` column names the first violated rule."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.items import has_exactly_one_item
from viewledger.functions.text import normalize_enum
from viewledger.model import ITEM_COLUMNS, Field, Table
from viewledger.operators.changes import top_per_key
from viewledger.operators.joins import join_summary

ACCEPTED = "accepted"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def is_listed(column: str) -> Column:
    """Return whether the column appears in a statement's ``changed`` array."""
    return F.coalesce(F.array_contains("changed", column), F.lit(False))


def first_violated_rule(
    rules: Mapping[str, Column], otherwise: str | None = ACCEPTED
) -> Column:
    """Return the name of the first rule whose condition is true. As in SQL, a null result is not a violation."""
    verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, is_violated in rules.items():
        verdict = verdict.when(is_violated, name)
    return verdict.otherwise(otherwise)


def apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Apply further rules to the rows that are accepted so far, or to all rows if there is no verdict yet."""
    verdict = first_violated_rule(rules)
    if "verdict" in df.columns:
        verdict = F.when(is_accepted(), verdict).otherwise(F.col("verdict"))
    return df.withColumn("verdict", verdict)


def _field_rules(field: Field) -> Iterable[tuple[str, str]]:
    """Yield the rule name and SQL violation predicate for each constraint on a field."""
    if field.required:
        yield "not_null", f"{field.name} IS NULL"
    if field.values:
        yield "enum", f"upper(rtrim({field.name})) NOT IN ({', '.join(map(repr, field.values))})"
    if field.max_length is not None:
        yield "bounds", f"char_length({field.name}) > {field.max_length}"
    if field.bounds:
        yield "bounds", f"{field.name} NOT BETWEEN {field.bounds[0]} AND {field.bounds[1]}"
    if field.check:
        yield "check", f"NOT ({field.check})"


def row_rules(
    table: Table, columns: Iterable[str], listed_only: bool = False
) -> dict[str, Column]:
    """Return the table's row-level rules for the given columns, in evaluation order.

    For updates, ``listed_only`` checks a column only in the rows that list it in ``changed``.
    """
    columns = list(columns)
    conditions: dict[str, list[str]] = {
        "not_null": [],
        "enum": [],
        "bounds": [],
        "check": [],
    }
    for column in columns:
        for rule, predicate in _field_rules(table.fields[column]):
            conditions[rule].append(
                f"array_contains(changed, '{column}') AND {predicate}"
                if listed_only
                else predicate
            )
    rules = {
        rule: F.expr(" OR ".join(predicates))
        for rule, predicates in conditions.items()
        if predicates
    }
    return (
        rules | {"one_item": ~has_exactly_one_item()}
        if set(ITEM_COLUMNS) <= set(columns)
        else rules
    )


def normalize_enum_codes(df: DataFrame, table: Table) -> DataFrame:
    """Normalize the table's enum columns to their stored format."""
    enum_cols = {name for name, field in table.fields.items() if field.values}
    return df.withColumns(
        {name: normalize_enum(name) for name in df.columns if name in enum_cols}
    )


def flag_parent_exists(
    df: DataFrame, column: str, parent: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``column`` matches the ``id`` of a parent row."""
    joined = df.join(
        parent.select(F.col("id").alias(flag_col)),
        F.col(column) == F.col(flag_col),
        "left",
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def check_foreign_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], verdict: str = "foreign_key"
) -> DataFrame:
    """Reject rows with a non-null foreign key that has no match in its parent table."""
    flag_cols = {column: f"_found_{column}" for column in parents}
    for column, parent in parents.items():
        df = flag_parent_exists(df, column, parent, flag_cols[column])
    is_orphan = any_of(
        F.col(column).isNotNull() & ~F.col(flag_col)
        for column, flag_col in flag_cols.items()
    )
    return apply_rules(df, {verdict: is_orphan}).drop(*flag_cols.values())


def check_target(df: DataFrame, column: str, existing: DataFrame) -> DataFrame:
    """Reject statements as ``missing`` if their target id is null or not in ``existing``."""
    return apply_rules(
        flag_parent_exists(df, column, existing, "_found"),
        {"missing": ~F.col("_found")},
    ).drop("_found")


def _reject_except(df: DataFrame, retained_seqs: DataFrame, verdict: str) -> DataFrame:
    """Reject accepted rows that are not in ``retained_seqs``.

    The join key ``seq`` is unique, so the join stays balanced even if the deduplication key is skewed.
    """
    flagged = df.join(retained_seqs.withColumn("_won", F.lit(True)), "seq", "left")
    return apply_rules(flagged, {verdict: F.col("_won").isNull()}).drop("_won")


def check_unique(
    df: DataFrame, key: list[str], existing: DataFrame | None = None
) -> DataFrame:
    """Reject rows as ``duplicate`` if their key is in ``existing`` or in an accepted row with a lower ``seq``.

    For multiple unique constraints, or keys that can be released and reused, see ``claims``.
    """
    first_seqs = df.filter(is_accepted()).groupBy(*key).agg(F.min("seq").alias("seq"))
    if existing is not None:
        first_seqs = first_seqs.join(existing.select(*key), key, "left_anti")
    return _reject_except(df, first_seqs.select("seq"), "duplicate")


def keep_last(df: DataFrame, key: str) -> DataFrame:
    """Mark accepted requests as ``superseded``, except for the one with the highest ``seq`` per key."""
    latest_seqs = df.filter(is_accepted()).groupBy(key).agg(F.max("seq").alias("seq"))
    return _reject_except(df, latest_seqs.select("seq"), "superseded")


def check_quota(df: DataFrame, key: str, existing: DataFrame, limit: int) -> DataFrame:
    """Reject rows as ``quota`` once their key has reached ``limit`` rows. Rejected rows do not count towards it.

    Sets ``rows_before`` on the checked rows: the key's existing rows plus its accepted rows with a lower ``seq``.
    """
    counts = (
        existing.join(df.select(key).distinct(), key, "semi")
        .groupBy(key)
        .agg(F.count("*").alias("_stored"))
    )
    existing_count = F.coalesce("_stored", F.lit(0))
    ranked = top_per_key(
        df.filter(is_accepted()).select("seq", key), [key], ["seq"], limit, "_place"
    )
    joined = join_summary(df, counts, key, "left").join(ranked.drop(key), "seq", "left")
    rows_before = F.least(
        existing_count + F.col("_place") - 1, F.greatest(existing_count, F.lit(limit))
    )
    with_counts = joined.withColumn(
        "rows_before", F.when(is_accepted(), rows_before)
    ).drop("_stored", "_place")
    return apply_rules(with_counts, {"quota": F.col("rows_before") >= limit})
