"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.joins import join_summary
from viewledger.operators.lineage import materialize
from viewledger.session import task_rows


def build_star_edges(
    members_df: DataFrame, key: list[str], max_members: int | None = None
) -> DataFrame:
    """Build edges ``(a, b)`` connecting all ``node`` values that share the same ``key``.

    Each member is linked to its group's smallest node, so a group of n yields n - 1 edges instead of all pairs. If
    ``max_members`` is set, larger groups are skipped and ``members_df`` must not contain duplicates.
    """
    hubs_df = (
        members_df.groupBy(*key)
        .agg(F.min("node").alias("b"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    if max_members is not None:
        hubs_df = hubs_df.where(F.col("size") <= max_members)
    return (
        join_summary(members_df, hubs_df, key)
        .select(F.col("node").alias("a"), "b")
        .where(F.col("a") != F.col("b"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the edges ``(a, b)``. A component's id is one of its nodes.

    Each iteration merges every node into the node with the lowest random priority among itself and its neighbours.
    This shrinks any graph by a constant factor, so even long chains need only a logarithmic number of iterations. Once
    the remaining edges fit in a single task, they are resolved with union-find.
    """
    edges_df = materialize(edges_df)
    leader_dfs = []
    while not leader_dfs or edges_df.count() > task_rows(edges_df.sparkSession):
        leader_dfs.append(materialize(_choose_leaders(edges_df, seed=len(leader_dfs))))
        edges_df = materialize(_contract_edges(edges_df, leader_dfs[-1]))
    components_df = _run_union_find(edges_df)
    for leaders_df in reversed(leader_dfs):
        joined_df = leaders_df.join(
            components_df.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components_df


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def get_priority(node_col: str):
        return F.xxhash64(node_col, F.lit(seed))

    edge_leader = F.when(get_priority("a") <= get_priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), edge_leader.alias("leader")
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by("leader", get_priority("leader")).alias("leader")
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = (
            edges_df.join(leaders_df.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    non_loop_edges_df = edges_df.where(F.col("a") != F.col("b"))
    return non_loop_edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _run_union_find(edges_df: DataFrame) -> DataFrame:
    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for a, b in zip(edges_pdf.a.tolist(), edges_pdf.b.tolist()):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
        return pd.DataFrame(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )

    return edges_df.groupBy().applyInPandas(union_find, "node bigint, component bigint")
