"""Journals that record the outcome of each feed row, making job reruns idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.changes import union_all
from viewledger.operators.joins import null_safe_join
from viewledger.operators.rules import is_accepted, apply_rules
from viewledger.sources.database import Database, Transaction

_REPLAY_JOB = "replay_change_feed"
# Jobs that accept or reject a whole statement. The others apply a single column from it, which is idempotent.
_WHOLE_STATEMENT_JOBS = (
    "register_subscribers",
    "update_subscribers",
    "create_profiles",
    "update_profiles",
    "register_studios",
    "add_titles",
    "add_title_subtypes",
    "add_episodes",
    "restrict_delete",
)


class Journal:
    """A pair of tables, ``applied/<name>`` and ``quarantine/<name>``, that together hold each ``seq`` exactly once.

    Both are committed atomically with the job's changes. A stored table that retains ``seq`` can serve as the
    ``applied`` table. Rows already processed by any of the ``peers`` are also excluded from the pending rows.
    """

    def __init__(
        self,
        db: Database,
        name: str,
        applied: str | None = None,
        peers: Sequence[str] = (),
    ):
        self.db = db
        self.peers = [Journal(db, peer) for peer in peers]
        self.applied_table = applied or f"applied/{name}"
        self.quarantine_table = f"quarantine/{name}"

    def __bool__(self) -> bool:
        """Return whether anything has been recorded yet."""
        return self.db.stored(self.applied_table) is not None

    def applied(self) -> DataFrame:
        return self.db.table(self.applied_table)

    def quarantined(self) -> DataFrame:
        return self.db.table(self.quarantine_table)

    def entries(self) -> DataFrame:
        """Return all processed rows with their validation results."""
        tables = (self.applied_table, self.quarantine_table)
        return union_all(self.db.table(name) for name in tables if self.db.stored(name))

    def pending(self, df: DataFrame) -> DataFrame:
        """Return the rows not yet recorded in this journal or its peers."""
        processed = [
            journal.entries().select("seq")
            for journal in (self, *self.peers)
            if journal
        ]
        return (
            df.join(_filter_from_min_seq(union_all(processed), df), "seq", "left_anti")
            if processed
            else df
        )

    def repeated(self, df: DataFrame) -> DataFrame:
        """Return the rows already recorded in this journal."""
        return df.join(
            _filter_from_min_seq(self.entries(), df).select("seq"), "seq", "left_semi"
        )

    def reject_stale(
        self, df: DataFrame, key: list[str], was_attempted: Column
    ) -> DataFrame:
        """Reject late rows at or below their key's highest attempted ``seq``, since history cannot be rewritten."""
        if not self:
            return df
        max_seqs = (
            _filter_from_min_seq(self.entries(), df)
            .filter(was_attempted)
            .groupBy(*key)
            .agg(F.max("seq").alias("_reached"))
        )
        joined = null_safe_join(df, max_seqs.hint("rebalance"), key, "left")
        return apply_rules(joined, {"stale": F.col("seq") <= F.col("_reached")}).drop(
            "_reached"
        )

    def record(
        self, txn: Transaction, validated: DataFrame, applied: Column | None = None
    ) -> DataFrame:
        """Write the validation results and return the applied rows, read back from storage to avoid recomputation."""
        is_applied = is_accepted() if applied is None else applied
        return txn.append_split(
            validated, is_applied, self.applied_table, self.quarantine_table
        )


def get_change_journal(db: Database, job: str) -> Journal:
    """Return a change-feed job's journal. The full replay and the narrower jobs skip each other's statements."""
    return Journal(
        db, job, peers=_WHOLE_STATEMENT_JOBS if job == _REPLAY_JOB else [_REPLAY_JOB]
    )


def _filter_from_min_seq(entries: DataFrame, df: DataFrame) -> DataFrame:
    """Keep entries at or above the minimum ``seq`` in ``df``. A literal bound lets the scan skip older files."""
    min_seq = df.agg(F.min("seq")).first()[0]
    return entries.filter(F.col("seq") >= F.lit(min_seq))
