"""Range partitioning of hot keys into ordered slices that can be processed in parallel."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.lineage import materialize
from viewledger.session import task_rows

SLICE = "_slice"
SAMPLES_PER_TASK = 16
# Boundaries are random, so the average slice is a fraction of a task to keep the largest within one or two tasks' rows.
CUTS_PER_TASK = 6
# Maximum number of boundaries inlined in the query plan. Above this, they are materialized as a table and joined.
PLAN_CUTS = 4096


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample just enough rows to detect keys that are too large for one task."""
    return df.sample(min(1.0, SAMPLES_PER_TASK / task_rows(df.sparkSession)), seed=1)


class Slicing:
    """Slice boundaries for rows grouped by ``key`` and sorted by ``order``, a list of non-null integer columns.

    Boundaries (cuts) are sampled from the rows of hot keys, so slices are small for any distribution of the order
    columns. They affect only partitioning, never results. The ``sample`` (see ``sample_for_skew``) may therefore come
    from a cheaper stage of the input, or be None for an input that is known to be small.

    Every key with more than about one task's rows is split, with no limit on the number of such keys. Any other key
    forms a single slice. Without a key, the whole table is treated as one hot key. An instance is truthy if it has any
    boundaries.
    """

    def __init__(
        self,
        sample: DataFrame | None,
        key: Sequence[str],
        order: Sequence[Column | str],
    ):
        self.key = list(key)
        self.order = [
            F.col(column) if isinstance(column, str) else column for column in order
        ]
        # xxhash64 skips nulls, so also hash a null indicator for each key column.
        self._fingerprint = F.xxhash64(F.lit(0), *self.key, *map(F.isnull, self.key))
        self.place = F.array(self._fingerprint, *self.order)
        self._cuts: list[list[int]] = []
        self._table: DataFrame | None = None
        if sample is not None:
            hot_keys = self.cuts_per_key(sample)
            self._cuts = sorted(
                boundary
                for (boundary,) in hot_keys.select(F.explode("_cuts"))
                .limit(PLAN_CUTS + 1)
                .collect()
            )
            if len(self._cuts) > PLAN_CUTS:
                self._table = materialize(hot_keys)

    def __bool__(self) -> bool:
        return bool(self._cuts)

    def cuts_per_key(self, sample: DataFrame) -> DataFrame:
        """Return the hash and sorted slice boundaries of each hot key."""
        samples_per_task = min(SAMPLES_PER_TASK, task_rows(sample.sparkSession))
        boundary = F.when(
            F.rand(seed=1 << 40) * samples_per_task < CUTS_PER_TASK, self.place
        )
        return (
            sample.select(self._fingerprint.alias("_hot_key"), boundary.alias("cut"))
            .groupBy("_hot_key")
            .agg(
                F.sort_array(F.collect_list("cut")).alias("_cuts"),
                F.count("*").alias("seen"),
            )
            .filter(F.col("seen") >= (samples_per_task if self.key else 0))
            .drop("seen")
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into regular-key rows and hot-key rows, in that order."""
        if self._table is not None and self.key:
            join_condition = self._fingerprint == F.col("_hot_key")
            return df.join(self._table, join_condition, "anti"), df.join(
                self._table, join_condition, "semi"
            )
        is_hot = (
            self._fingerprint.isin(sorted({boundary[0] for boundary in self._cuts}))
            if self.key
            else F.lit(True)
        )
        return df.filter(~is_hot), df.filter(is_hot)

    def label(self, hot_rows: DataFrame) -> DataFrame:
        """Add the slice number to hot-key rows if it is missing. It is non-decreasing in each key's sort order."""
        if SLICE in hot_rows.columns:
            return hot_rows
        if self._table is None:
            return self._search(hot_rows, len(self._cuts), self._middle_in_plan)
        if self.key:
            hot_rows, boundaries = hot_rows.join(
                self._table, self._fingerprint == F.col("_hot_key")
            ), F.col("_cuts")
        else:
            boundaries = self._table.select("_cuts").scalar()
        max_boundaries = self._table.agg(F.max(F.size("_cuts"))).first()[0] or 0
        sliced = self._search(
            hot_rows,
            max_boundaries,
            lambda bit: F.get(boundaries, (F.col(SLICE) * 2 + 1) * 2**bit - 1),
        )
        return sliced.drop("_hot_key", "_cuts")

    def lookup(self, slice_summaries: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with one row per slice if the slice count is known to be small."""
        return F.broadcast(slice_summaries) if self._table is None else slice_summaries

    def _middle_in_plan(self, bit: int) -> Column:
        midpoints_json = json.dumps(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
        return F.get(
            F.from_json(F.lit(midpoints_json), "array<array<bigint>>"), F.col(SLICE)
        )

    def _search(
        self, df: DataFrame, num_boundaries: int, get_midpoint: Callable[[int], Column]
    ) -> DataFrame:
        """Assign slice numbers by binary search over the boundaries.

        Uses one projection per bit because Spark generates code for projections but not for loops in array functions.
        """
        df = df.withColumns({"_place": self.place, SLICE: F.lit(0)})
        for bit in reversed(range(num_boundaries.bit_length())):
            df = df.withColumn(
                SLICE,
                F.col(SLICE) * 2
                + F.when(F.col("_place") >= get_midpoint(bit), 1).otherwise(0),
            )
        return df.drop("_place")
