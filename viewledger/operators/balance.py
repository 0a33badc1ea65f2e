"""Bounded running balance: a delta that would take the balance out of bounds is rejected in full.

Each rejection affects all later balances, so a window function alone cannot compute this: from 0, the deltas +50, -80,
-30 end at 20, whereas a sum gives -60 and clamping gives 0. A cumulative sum is correct up to the first rejection, so
those rows are handled by a window in the JVM, and only the rest are folded sequentially in Arrow batches.

Hot accounts are split into slices that are processed in parallel, which requires each slice's opening balance. A slice
that stays within bounds simply carries its net change forward. The others must be replayed sequentially, a limited
number per iteration, using deltas that were sorted and packed into arrays in parallel beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewledger.functions.exact import integer_divide
from viewledger.operators.changes import union_all
from viewledger.operators.lineage import materialize
from viewledger.operators.slicing import SLICE, Slicing, sample_for_skew

AMOUNTS_PER_PACK = 512
SLICES_PER_RUN = 256


def apply_bounded_deltas(
    rows: DataFrame,
    account: str,
    ceiling: int,
    sample_df: DataFrame | None = None,
    floor: int = 0,
) -> DataFrame:
    """Apply each ``delta`` to the account's ``opening`` balance in ``seq`` order, rejecting any that breach a bound.

    The account column and those three columns must be non-null integers. Adds ``applied`` and the resulting
    ``balance``. The input is scanned more than once, so it should be materialized.
    """
    slicing = Slicing(
        sample_for_skew(rows) if sample_df is None else sample_df, [account], ["seq"]
    )
    sliced_df = rows.withColumn(SLICE, F.lit(0))
    if slicing:
        regular_df, hot_df = slicing.split(rows)
        hot_df = slicing.label(hot_df)
        openings_df = _compute_slice_openings(
            materialize(_pack_deltas(hot_df, account)), account, floor, ceiling
        )
        hot_slices_df = hot_df.drop("opening").join(
            slicing.lookup(openings_df), [account, SLICE]
        )
        sliced_df = regular_df.withColumn(SLICE, F.lit(0)).unionByName(hot_slices_df)
    cumulative_df = sliced_df.withColumn(
        "balance", F.col("opening") + F.sum("delta").over(_slice_window(account))
    )
    flagged_df = cumulative_df.withColumn(
        "applied",
        F.every(F.col("balance").between(floor, ceiling)).over(_slice_window(account)),
    )
    unresolved_df = flagged_df.filter(~F.col("applied")).withColumn(
        "opening", F.col("balance") - F.col("delta")
    )
    replayed_df = _fold(
        unresolved_df.drop("applied", "balance"), account, floor, ceiling
    )
    return flagged_df.filter("applied").unionByName(replayed_df).drop(SLICE, "opening")


def _slice_window(account: str) -> WindowSpec:
    return (
        Window.partitionBy(account, SLICE)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _fold(rows: DataFrame, account: str, floor: int, ceiling: int) -> DataFrame:
    """Replay each account slice from its first row's ``opening``. A slice must not span partitions."""
    input_cols = (account, SLICE, "opening", "delta")

    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_account = current_slice = balance = None
        for batch in batches:
            applied, balances = [], []
            for account_id, slice_id, opening, delta in zip(
                *(batch[name].to_numpy().tolist() for name in input_cols)
            ):
                if account_id != current_account or slice_id != current_slice:
                    current_account = account_id
                    current_slice = slice_id
                    balance = opening
                in_bounds = floor <= balance + delta <= ceiling
                if in_bounds:
                    balance += delta
                applied.append(in_bounds)
                balances.append(balance)
            batch = batch.append_column("applied", pa.array(applied, pa.bool_()))
            yield batch.append_column("balance", pa.array(balances, pa.int64()))

    schema = (
        StructType(list(rows.schema)).add("applied", "boolean").add("balance", "long")
    )
    return rows.sortWithinPartitions(account, SLICE, "seq").mapInArrow(
        fold_batches, schema
    )


def _pack_deltas(hot_df: DataFrame, account: str) -> DataFrame:
    """Pack each slice's deltas into ordered arrays, with net change and min/max running sum assuming no rejections."""
    window = _slice_window(account)
    running_cols = {
        "pack": integer_divide(F.row_number().over(window), AMOUNTS_PER_PACK),
        "moved": F.sum("delta").over(window),
    }
    return (
        hot_df.repartition(account, SLICE)
        .withColumns(running_cols)
        .groupBy(account, SLICE, "pack", "opening")
        .agg(
            F.sort_array(F.collect_list(F.struct("seq", "delta")))["delta"].alias(
                "deltas"
            ),
            F.sum("delta").alias("net"),
            F.min("moved").alias("trough"),
            F.max("moved").alias("peak"),
        )
    )


def _compute_slice_openings(
    packs_df: DataFrame, account: str, floor: int, ceiling: int
) -> DataFrame:
    """Compute the actual ``opening`` balance of each slice.

    Each iteration uses cumulative sums to skip to the next rejection, then replays up to ``SLICES_PER_RUN`` slices.
    """
    slice_aggs = [
        F.sum("net").alias("net"),
        F.min("trough").alias("trough"),
        F.max("peak").alias("peak"),
    ]
    pending_df = packs_df.groupBy(account, SLICE, "opening").agg(*slice_aggs)
    window = Window.partitionBy(account).orderBy(SLICE)
    out_of_bounds = (F.col("opening") + F.col("trough") < floor) | (
        F.col("opening") + F.col("peak") > ceiling
    )
    resolved_dfs = []
    while True:
        cumulative_df = materialize(
            pending_df.withColumn(
                "opening", F.col("opening") + F.sum("net").over(window) - F.col("net")
            )
            .withColumn("doubtful", F.bool_or(out_of_bounds).over(window))
            .withColumn("in_doubt", F.count_if("doubtful").over(window))
        )
        resolved_dfs.append(cumulative_df.filter("in_doubt = 0"))
        max_unresolved = cumulative_df.agg(F.max("in_doubt")).first()[0] or 0
        if max_unresolved:
            run_df = cumulative_df.filter(
                F.col("in_doubt").between(1, SLICES_PER_RUN)
            ).select(account, SLICE, "opening")
            resolved_dfs.append(
                materialize(
                    _replay_slices(
                        packs_df.drop("opening").join(run_df, [account, SLICE]),
                        account,
                        floor,
                        ceiling,
                    )
                )
            )
        if max_unresolved <= SLICES_PER_RUN:
            return union_all(
                df.select(account, SLICE, "opening") for df in resolved_dfs
            )
        next_openings_df = (
            resolved_dfs[-1]
            .groupBy(account)
            .agg(F.max_by("closing", SLICE).alias("opening"))
        )
        pending_df = (
            cumulative_df.filter(F.col("in_doubt") > SLICES_PER_RUN)
            .drop("opening")
            .join(next_openings_df, account)
        )


def _replay_slices(
    packs_df: DataFrame, account: str, floor: int, ceiling: int
) -> DataFrame:
    """Compute ``opening`` and ``closing`` for consecutive slices, starting from each account's first opening."""
    input_cols = (account, SLICE, "opening", "deltas")
    output_cols = [account, SLICE, "opening", "closing"]

    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balances, openings, closings = {}, {}, {}
        for batch in batches:
            for account_id, slice_id, opening, deltas in zip(
                *(batch[name].to_numpy(False) for name in input_cols)
            ):
                balance = balances.get(account_id, int(opening))
                openings.setdefault((account_id, slice_id), balance)
                running_balances = balance + deltas.cumsum()
                if (
                    running_balances.min() >= floor
                    and running_balances.max() <= ceiling
                ):
                    balance = int(running_balances[-1])
                else:
                    for delta in deltas.tolist():
                        if floor <= balance + delta <= ceiling:
                            balance += delta
                balances[account_id] = closings[account_id, slice_id] = balance
        if closings:
            yield pa.record_batch(
                [*zip(*closings), list(openings.values()), list(closings.values())],
                output_cols,
            )

    sorted_df = packs_df.repartition(account).sortWithinPartitions(SLICE, "pack")
    return sorted_df.mapInArrow(
        replay_batches, f"{account} bigint, {SLICE} int, opening bigint, closing bigint"
    )
