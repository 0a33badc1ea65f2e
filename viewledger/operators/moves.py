"""Resolve ordered primary key changes, including chains, swaps and reversals.

A request affects only the two ids it references, so requests can be split into groups with disjoint ids. Each group is
replayed in order by a single task, one bounded block at a time. A chain that fits in one block takes a single pass.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.blocks import coalesce_groups, split_into_blocks
from viewledger.operators.changes import union_all, upsert
from viewledger.operators.components import connected_components
from viewledger.operators.lineage import materialize
from viewledger.operators.rules import ACCEPTED

_ID = ["table_name", "id"]


def resolve_id_moves(requests: DataFrame, existing_ids_df: DataFrame) -> DataFrame:
    """Resolve id change requests ``(seq, table_name, old_id, new_id)``, starting from ``existing_ids_df``.

    ``old_id`` must not be null; a null ``new_id`` deletes the row. Returns ``seq``, the ``outcome`` (accepted,
    ``missing`` or ``id_taken``) and ``row``, the original id of the affected row.
    """
    old_node, new_node = (
        F.xxhash64("table_name", F.coalesce(id_col, "old_id"))
        for id_col in ("old_id", "new_id")
    )
    components_df = connected_components(
        requests.select(old_node.alias("a"), new_node.alias("b"))
    ).toDF("node", "group")
    grouped_df = coalesce_groups(
        materialize(
            requests.withColumn("node", old_node)
            .join(components_df, "node")
            .drop("node")
        )
    )
    holders = existing_ids_df.withColumn("row", F.col("id"))
    resolved_dfs = []
    for block_df in split_into_blocks(grouped_df):
        if resolved_dfs:
            updated_holders_df = upsert(
                holders, resolved_dfs[-1].filter("seq IS NULL"), _ID
            )
            holders = materialize(
                updated_holders_df.join(_referenced_ids(grouped_df), _ID, "semi")
            )
        resolved_dfs.append(
            materialize(_play(block_df, holders.join(_referenced_ids(block_df), _ID)))
        )
    return (
        union_all(resolved_dfs)
        .filter("seq IS NOT NULL")
        .select("seq", "outcome", "row")
    )


def _referenced_ids(requests: DataFrame) -> DataFrame:
    return requests.select(
        "group", "table_name", F.explode(F.array("old_id", "new_id")).alias("id")
    ).distinct()


def _play(requests: DataFrame, holders: DataFrame) -> DataFrame:
    """Replay requests and return their outcomes, plus the resulting id-to-row mapping as rows with a null ``seq``."""
    int_type, string_type = pa.int64(), pa.string()
    schema = pa.schema(
        {
            "seq": int_type,
            "outcome": string_type,
            "table_name": string_type,
            "id": int_type,
            "row": int_type,
        }
    )

    def replay_group(group: pa.Table) -> pa.Table:
        row_by_id, results = {}, []
        for record in group.sort_by("seq", null_placement="at_start").to_pylist():
            table = record["table_name"]
            if record["seq"] is None:
                row_by_id[table, record["id"]] = record["row"]
                continue
            source_row = row_by_id.get((table, record["old_id"]))
            target_row = row_by_id.get((table, record["new_id"]))
            outcome = (
                "missing"
                if source_row is None
                else ACCEPTED if target_row in (None, source_row) else "id_taken"
            )
            if outcome == ACCEPTED:
                row_by_id[table, record["old_id"]] = None
                if record["new_id"] is not None:
                    row_by_id[table, record["new_id"]] = source_row
            results.append(
                {"seq": record["seq"], "outcome": outcome, "row": source_row}
            )
        results += [
            {"table_name": table, "id": key, "row": row}
            for (table, key), row in row_by_id.items()
        ]
        return pa.Table.from_pylist(results, schema)

    groups = union_all([requests, holders]).groupBy("group")
    return groups.applyInArrow(
        replay_group,
        "seq bigint, outcome string, table_name string, id bigint, row bigint",
    )
