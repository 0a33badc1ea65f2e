"""Set-based snapshot updates. Each function returns a new DataFrame without modifying its input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.times import wall_clock
from viewledger.model import Table
from viewledger.operators.joins import null_safe_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_counts(
    tables: Mapping[tuple[str, ...], DataFrame], labels: Sequence[str]
) -> DataFrame:
    """Return one row per table with its ``row_count`` and its key parts in the columns named by ``labels``."""
    # Count all tables in one aggregation. A placeholder row per table keeps empty tables in the result.
    placeholders_df = next(iter(tables.values())).sparkSession.range(
        len(tables), numPartitions=1
    )
    tagged_df = union_all(
        [
            placeholders_df,
            *(
                df.selectExpr(f"{index}L AS id")
                for index, df in enumerate(tables.values())
            ),
        ]
    )
    label_cols = [
        F.lit(list(key_parts))[F.col("id").cast("int")].alias(label)
        for label, key_parts in zip(labels, zip(*tables))
    ]
    return (
        tagged_df.groupBy("id")
        .count()
        .select(*label_cols, (F.col("count") - 1).alias("row_count"))
    )


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_col``.

    Spark applies a small constant limit within each task before the shuffle, so hot keys do not cause skew.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def latest_per_key(df: DataFrame, key: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values."""
    return top_per_key(
        df, key, [F.desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def with_defaults(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Add missing table columns with their default values, using ``now`` for ``created_at`` if given."""
    existing_cols = df.columns
    missing_fields = [
        field for field in table.fields.values() if field.name not in existing_cols
    ]
    defaults = {
        field.name: F.lit(field.default).cast(field.type) for field in missing_fields
    }
    if now and "created_at" in defaults:
        defaults["created_at"] = wall_clock(now)
    return df.withColumns(defaults)


def upsert(
    snapshot_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert rows, replacing existing rows with the same key. Key comparison is null-safe."""
    return null_safe_join(snapshot_df, updates_df.select(*key), key, "left_anti").union(
        updates_df.select(*snapshot_df.columns)
    )


def update_rows(
    snapshot_df: DataFrame, updates_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply partial updates by ``id``.

    Each column takes its value from the update with the highest ``seq`` that lists it in ``changed``.
    """
    latest_df = updates_df.groupBy("id").agg(
        *(
            F.max_by(
                F.struct(column),
                F.when(F.array_contains("changed", column), F.col("seq")),
            ).alias(f"_{column}")
            for column in columns
        )
    )
    merged_cols = {
        column: F.when(F.col(f"_{column}").isNull(), F.col(column)).otherwise(
            F.col(f"_{column}.{column}")
        )
        for column in columns
    }
    return (
        snapshot_df.join(latest_df, "id", "left")
        .withColumns(merged_cols)
        .select(*snapshot_df.columns)
    )


def remap_ids(df: DataFrame, column: str, id_map_df: DataFrame) -> DataFrame:
    """Replace each ``old_id`` in a column with its ``new_id`` in a single pass. Mappings are not transitive."""
    mapped_df = df.join(
        id_map_df.select("old_id", "new_id"), F.col(column) == F.col("old_id"), "left"
    )
    return mapped_df.withColumn(column, F.coalesce("new_id", column)).select(
        *df.columns
    )
