"""Point-in-time state lookups for ordered statements, without executing them sequentially."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.changes import union_all
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import Step, scan_slices
from viewledger.operators.slicing import Slicing, sample_for_skew

_START = -(2**63)


def cell(template: str, condition: str = "true") -> Column:
    """Build a state cell key from a template with column placeholders, such as ``titles/{row}/parent``.

    The key is null, and refers to no cell, if any of those columns is null or the SQL ``condition`` does not hold.
    """
    parts = [
        part
        for text, column, _, _ in Formatter().parse(template)
        for part in (f"'{text}'", column)
        if part
    ]
    return F.expr(f"CASE WHEN {condition} THEN concat({', '.join(parts)}) END")


class History:
    """Keyed state cells that statements read and write in ``seq`` order.

    ``initial`` contains the starting ``(cell, value)`` state. ``step`` defines how writes are aggregated: ``latest``
    for last-write-wins values, ``running_sum`` for counters. ``reads`` maps output columns to the cells to look up, and
    ``writes`` lists ``(cell, value)`` pairs. Set ``skip_skew_detection`` if there are too few statements for any cell
    to be a hot key.
    """

    def __init__(
        self,
        initial: DataFrame,
        step: Callable[[str], Step],
        reads: Mapping[str, Column],
        writes: Sequence[tuple[Column, Column]],
        skip_skew_detection: bool = False,
    ):
        # Each statement expands into entries for itself, its reads and its writes, in that order. Carrying the
        # statement under its own cell key avoids joining the read results back to it.
        self._first_write = 1 + len(reads)
        self._cells = F.array(
            cell("statement/{seq}"),
            *reads.values(),
            *(cell_key for cell_key, _ in writes),
        )
        self._payload = {
            "statement": F.when(F.col("entry") == 0, F.col("statement")),
            "value": F.get(
                F.array(*(value for _, value in writes)),
                F.col("entry") - self._first_write,
            ),
        }
        self._answers = {
            name: F.expr(f"max(CASE WHEN entry = {entry} THEN value END) AS {name}")
            for entry, name in enumerate(reads, start=1)
        }
        self._initial = initial.withColumns(
            {"seq": F.lit(_START), "entry": F.lit(self._first_write)}
        )
        self._steps = {"value": step("value")}
        self._slicing = (
            Slicing(None, ["cell"], ["seq", "entry"]) if skip_skew_detection else None
        )

    def consult(self, statements_df: DataFrame) -> DataFrame:
        """Add one column per read, containing the cell's value immediately before the statement."""
        if self._slicing is None:
            # Detect hot keys only once, since later calls differ only in which writes take effect.
            statements_df = materialize(statements_df)
            self._slicing = Slicing(
                self._entries(sample_for_skew(statements_df)),
                ["cell"],
                ["seq", "entry"],
            )
        timeline_df = union_all([self._entries(statements_df), self._initial])
        resolved_df = scan_slices(timeline_df, self._slicing, self._steps).filter(
            f"entry < {self._first_write}"
        )
        statement = F.first("statement", ignorenulls=True).alias("statement")
        return (
            resolved_df.groupBy("seq")
            .agg(statement, *self._answers.values())
            .select("statement.*", *self._answers)
        )

    def _entries(self, statements_df: DataFrame) -> DataFrame:
        statement_struct = F.struct("*").alias("statement")
        exploded_df = statements_df.select(
            "*", statement_struct, F.posexplode(self._cells).alias("entry", "cell")
        )
        keyed_df = exploded_df.filter("cell IS NOT NULL")
        return keyed_df.withColumns(self._payload).select(
            "cell", "seq", "entry", *self._payload
        )
