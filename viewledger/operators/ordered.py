"""Window functions that stay parallel when the partition key is heavily skewed or absent.

A plain window sends all rows of a key to one task. Here a hot key is split into ordered slices. Each slice is windowed
independently and also aggregated to one summary row; a second window over the summaries computes each slice's carry-in
from its neighbours. Both passes read the hot-key rows, so those are materialized to avoid recomputation. Other keys
are never split, so the data is shuffled once either way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewledger.operators.changes import top_per_key, union_all
from viewledger.operators.joins import null_safe_join
from viewledger.operators.lineage import materialize
from viewledger.operators.slicing import SLICE, Slicing, sample_for_skew


@dataclass(frozen=True)
class Step:
    """A window function decomposed for per-slice evaluation.

    Attributes:
        within: Computes the result within one slice.
        summary: Aggregates a slice to one value, given the sort key.
        inherited: Computes a slice's carry-in from the summaries of the other slices.
        combine: Merges the within-slice result with the carry-in.
        misled_by_copies: Whether duplicate rows affect the result, so that any deduplication must happen first.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    misled_by_copies: bool = False


def _running_frame(window: WindowSpec, inclusive: bool = False) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )


def _running_aggregate(
    aggregate: Callable, combine: Callable, value: Column | str, inclusive: bool
) -> Step:
    return Step(
        within=lambda window: aggregate(value).over(_running_frame(window, inclusive)),
        summary=lambda sort_key: aggregate(value),
        inherited=lambda summary, window: aggregate(summary).over(
            _running_frame(window)
        ),
        combine=combine,
    )


def running_sum(value: Column | str) -> Step:
    """Return a step for the cumulative sum, including the current row."""
    step = _running_aggregate(
        F.sum,
        lambda local, carry_in: F.coalesce(local + carry_in, local, carry_in),
        value,
        inclusive=True,
    )
    return replace(step, misled_by_copies=True)


def running_count(condition: Column | None = None) -> Step:
    """Return a step for the inclusive running count of rows matching ``condition``, or the row number if omitted."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def running_max(value: Column | str, inclusive: bool = True) -> Step:
    """Return a step for the cumulative maximum."""
    return _running_aggregate(F.max, F.greatest, value, inclusive)


def latest(value: Column | str, inclusive: bool = True) -> Step:
    """Return a step that forward-fills the last non-null value."""
    return Step(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window, inclusive)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        inherited=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _running_frame(window)
        ),
        combine=F.coalesce,
    )


def previous(value: Column | str) -> Step:
    """Return a step for the last non-null value before the current row."""
    return latest(value, inclusive=False)


def next_value(value: Column | str) -> Step:
    """Return a step for the next row's value. The column must not contain nulls."""
    return Step(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        inherited=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
        misled_by_copies=True,
    )


def scan(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    steps: Mapping[str, Step],
    sample: DataFrame | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add one column per step, computed per ``key`` in ascending ``order`` (non-null integer columns).

    Detecting hot keys takes a pass over ``df``. If it is expensive to compute, pass a ``sample`` made with
    ``sample_for_skew`` from an earlier stage that has the same key and order columns. If rows with equal key and order
    are duplicates, ``drop_copies`` removes them first, which saves the shuffle of a separate ``distinct``.
    """
    slicing = Slicing(sample_for_skew(df) if sample is None else sample, key, order)
    return scan_slices(df, slicing, steps, drop_copies).drop(SLICE)


def scan_slices(
    df: DataFrame,
    slicing: Slicing,
    steps: Mapping[str, Step],
    drop_copies: bool = False,
) -> DataFrame:
    """Run ``scan`` with precomputed slice boundaries.

    If any key is split, the result keeps the ``SLICE`` column so that a subsequent pass needs no shuffle.
    """
    partition_cols = [*slicing.key, SLICE] if slicing else slicing.key
    window = Window.partitionBy(*partition_cols).orderBy(*slicing.order)
    result_cols = {name: step.within(window) for name, step in steps.items()}
    if slicing:
        df = _with_slice_state(df, slicing, steps, drop_copies)
        result_cols = {
            name: step.combine(result_cols[name], F.col(f"_{name}"))
            for name, step in steps.items()
        }
    if partition_cols:
        # Repartition explicitly, or Spark would reuse a possibly skewed partitioning on a subset of the key.
        df = df.repartition(*partition_cols)
    if not drop_copies:
        result = df.withColumns(result_cols)
    elif any(step.misled_by_copies for step in steps.values()):
        result = (
            df.withColumns(_flag_first_copy(window))
            .filter("_first")
            .withColumns(result_cols)
        )
    else:
        result = df.withColumns(result_cols | _flag_first_copy(window)).filter("_first")
    return result.drop("_first", *(f"_{name}" for name in steps))


def _flag_first_copy(window: WindowSpec) -> dict[str, Column]:
    return {"_first": F.rank().over(window) == F.row_number().over(window)}


def _with_slice_state(
    df: DataFrame, slicing: Slicing, steps: Mapping[str, Step], drop_copies: bool
) -> DataFrame:
    """Add the slice number and carry-in values to every row. Already sliced input keeps its partitioning."""
    regular_rows, hot_rows = slicing.split(df)
    if SLICE in df.columns and not drop_copies:
        return _with_carry_in(df, hot_rows, slicing, steps)
    # Duplicates always land in the same slice, so remove them before the shuffle to avoid skew.
    hot_rows = materialize(
        slicing.label(hot_rows.distinct() if drop_copies else hot_rows)
    )
    hot_rows = _with_carry_in(hot_rows, hot_rows, slicing, steps)
    return (
        union_all([regular_rows.withColumn(SLICE, F.lit(0)), hot_rows])
        if slicing.key
        else hot_rows
    )


def _with_carry_in(
    df: DataFrame, hot_rows: DataFrame, slicing: Slicing, steps: Mapping[str, Step]
) -> DataFrame:
    """Add a ``_<step>`` column per step to sliced rows, holding the slice's carry-in computed from ``hot_rows``."""
    partition_cols = [*slicing.key, SLICE]
    cross_slice_window = Window.partitionBy(*slicing.key).orderBy(SLICE)
    carry_in = (
        hot_rows.groupBy(*partition_cols)
        .agg(*(step.summary(slicing.place).alias(name) for name, step in steps.items()))
        .select(
            *partition_cols,
            *(
                step.inherited(F.col(name), cross_slice_window).alias(f"_{name}")
                for name, step in steps.items()
            ),
        )
    )
    return null_safe_join(df, slicing.lookup(carry_in), partition_cols, "left")


def sort_and_number(df: DataFrame, sort_col: str, output_col: str) -> DataFrame:
    """Sort a stored table by a unique integer column and number its rows from 1, with a single shuffle."""
    slicing = Slicing(sample_for_skew(df), [], [sort_col])
    sliced = slicing.label(df)
    with_offsets = _with_carry_in(
        sliced, sliced, slicing, {output_col: running_count()}
    ).repartitionByRange(SLICE)
    row_number = F.row_number().over(
        Window.partitionBy(SLICE).orderBy(sort_col)
    ) + F.zeroifnull(f"_{output_col}")
    return (
        with_offsets.withColumn(output_col, row_number)
        .orderBy(SLICE, sort_col)
        .drop(SLICE, f"_{output_col}")
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with their ``rank``. Supports arbitrarily large limits."""
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_per_key(df, key, order, limit)
    return scan(df, key, order, {"rank": running_count()}).filter(
        F.col("rank") <= limit
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_cols`` from the latest event with the same key at or before each row's time, or null if none exists.

    Both sides need the integer columns ``at`` (time) and ``seq`` (tie-breaker). Join keys are null-safe, event values
    must not be null, and duplicates are dropped. The inputs are unioned rather than joined, so the cost is that of one
    sort. If given, ``sample`` is used instead of ``sample_for_skew(df)``.
    """

    def build_timeline(left: DataFrame, right: DataFrame) -> DataFrame:
        tagged_events = right.select(
            *key, "at", "seq", *value_cols, F.lit(0).alias("_asks")
        )
        return union_all([left.withColumn("_asks", F.lit(1)), tagged_events])

    sample = build_timeline(
        sample_for_skew(df) if sample is None else sample, sample_for_skew(events)
    )
    steps = {column: latest(column) for column in value_cols}
    filled = scan(
        build_timeline(df, events),
        key,
        ["at", "_asks", "seq"],
        steps,
        sample,
        drop_copies=True,
    )
    return filled.filter(F.col("_asks") == 1).drop("_asks")
