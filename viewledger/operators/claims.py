"""Enforce unique constraints over ordered statements that claim and release values.

A statement ``seq`` claims a ``value`` for its ``owner`` in one or more unique columns (``slot``). A claim is blocked
if another owner holds the value at that point. A statement with a blocked claim is rejected and reserves nothing; an
accepted one releases the values its owner previously held in those slots. A null value only releases.

Outcomes are therefore interdependent: given (e1, t1), (e2, t1), (e2, t2), rejecting the second lets the third succeed.
Owners with no contended values are filtered out first. If the remaining claims do not fit in one task, ordered scans
resolve every claim that does not depend on an unresolved one, which handles hot values with any number of contenders.
The rest are split into independent groups and replayed in order, one task's worth of claims per group in each pass.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.blocks import coalesce_groups, split_into_blocks
from viewledger.operators.changes import latest_per_key, union_all, upsert
from viewledger.operators.components import connected_components, build_star_edges
from viewledger.operators.joins import join_summary
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import previous, running_max, scan
from viewledger.operators.slicing import sample_for_skew
from viewledger.session import task_rows

_START, _END = -(2**63), 2**63 - 1
_CLAIM = ["seq", "owner", "slot", "value"]
_VALUE = ["slot", "value"]
_HOLDING = ["group", "owner", *_VALUE]
# The first scan accepts the earliest claim on a contended value, and the second rejects the competing claims.
_SCANS = 2


def find_blocked_claims(claims: DataFrame, held_df: DataFrame) -> DataFrame:
    """Return ``(seq, slot)`` for each blocked claim. ``held_df`` contains the initial ``(owner, slot, value)`` state.

    Values are compared using their collation.
    """
    canonical_df = materialize(
        _canonicalize_values(
            union_all([claims.select(*_CLAIM), _as_initial_claims(held_df)])
        )
    )
    requested_df = canonical_df.where(F.isnull("accepted"))
    relevant_held_df = canonical_df.where("accepted").join(
        requested_df.select(*_VALUE).distinct(), _VALUE, "left_semi"
    )
    combined_df = materialize(union_all([requested_df, relevant_held_df]))
    pending_df = materialize(
        _filter_contending_owners(combined_df).withColumn("value", F.hex("value"))
    )
    resolved_dfs = []
    while (
        exceeds_task_size := pending_df.count() > task_rows(claims.sparkSession)
    ) and len(resolved_dfs) < _SCANS:
        resolved_dfs.append(materialize(_resolve_unambiguous_claims(pending_df)))
        pending_df = materialize(_prune_claims(resolved_dfs[-1]))
    if exceeds_task_size:
        resolved_dfs += _replay_in_blocks(
            coalesce_groups(materialize(_assign_independent_groups(pending_df)))
        )
    else:
        resolved_dfs.append(_play_through(pending_df.withColumn("group", F.lit(0))))
    return union_all(
        df.where("blocked").select("seq", "slot") for df in resolved_dfs
    ).distinct()


def _as_initial_claims(held_df: DataFrame) -> DataFrame:
    return held_df.withColumns(
        {"seq": F.lit(_START), "blocked": F.lit(False), "accepted": F.lit(True)}
    )


def _canonicalize_values(claims: DataFrame) -> DataFrame:
    """Normalize values that collate as equal to the same bytes, since hashing and Python are not collation-aware.

    Collated comparison is slow, so it is done only here, in a single shuffle of the distinct values.
    """
    collated = F.collate(
        F.col("value").cast("string"), claims.schema["value"].dataType.collation
    )
    binary_df = materialize(claims.withColumn("value", F.col("value").cast("binary")))
    variants_df = binary_df.select(*_VALUE).distinct().withColumn("collated", collated)
    mapping_df = variants_df.select(
        *_VALUE,
        F.min("value").over(Window.partitionBy("slot", "collated")).alias("spelling"),
    )
    mapped_df = binary_df.join(
        materialize(mapping_df.where(F.col("spelling") != F.col("value"))),
        _VALUE,
        "left",
    )
    return mapped_df.withColumn("value", F.coalesce("spelling", "value")).drop(
        "spelling"
    )


def _filter_contending_owners(claims: DataFrame) -> DataFrame:
    """Keep all claims of owners that hold or request a value also held or requested by another owner."""
    contended_df = (
        claims.groupBy(*_VALUE)
        .agg((F.min("owner") != F.max("owner")).alias("shared"))
        .where("shared")
    )
    owners_df = (
        join_summary(claims, contended_df, _VALUE, "left_semi")
        .select("owner")
        .distinct()
    )
    return join_summary(claims, owners_df, "owner", "left_semi")


def _is_not_rejected() -> Column:
    return F.coalesce("accepted", F.lit(True))


def _resolve_unambiguous_claims(claims: DataFrame) -> DataFrame:
    """Set ``blocked`` (per claim) and ``accepted`` (per statement) where the outcome is already determined."""
    sample_df = sample_for_skew(claims)
    next_claim_steps = {
        "next_accepted": previous(F.when(F.col("accepted"), F.col("seq"))),
        "next_possible": previous(F.when(_is_not_rejected(), F.struct("seq", "value"))),
    }
    claims = scan(
        claims, ["owner", "slot"], [F.bitwise_not("seq")], next_claim_steps, sample_df
    )

    # A claim lasts at least until its owner's next non-rejected claim, and at most until the next accepted one.
    # If the next claim is for the same value it supersedes this one, so owners never block themselves.
    min_end_seq = F.coalesce("next_possible.seq", F.lit(_END))
    is_renewed = F.col("next_possible.value") == F.col("value")
    max_end_seq = F.when(is_renewed, min_end_seq).otherwise(
        F.coalesce("next_accepted", F.lit(_END))
    )
    holder_steps = {
        "surely": running_max(
            F.when(F.col("accepted"), F.struct(min_end_seq.alias("until"), "owner")),
            inclusive=False,
        ),
        "maybe_until": running_max(
            F.when(_is_not_rejected(), max_end_seq), inclusive=False
        ),
    }
    claims = scan(claims, _VALUE, ["seq"], holder_steps, sample_df)

    is_available = F.col("value").isNull() | (
        F.coalesce("maybe_until", "seq") <= F.col("seq")
    )
    is_held = F.col("surely.until") > F.col("seq")
    is_blocked = F.when(is_available, False).when(
        is_held, F.col("surely.owner") != F.col("owner")
    )
    claims = claims.select(*_CLAIM, F.coalesce("blocked", is_blocked).alias("blocked"))

    statement_window = Window.partitionBy("seq", "owner")
    is_rejected = F.bool_or("blocked").over(statement_window)
    is_resolved = F.bool_and(F.col("blocked").isNotNull()).over(statement_window)
    return claims.withColumn(
        "accepted", F.when(is_rejected, False).when(is_resolved, True)
    )


def _prune_claims(claims: DataFrame) -> DataFrame:
    """Keep the claims of owners that hold or request a value with an unresolved claim.

    Rejected statements are dropped once all their claims are resolved.
    """
    is_unresolved = F.col("blocked").isNull()
    active_df = claims.withColumn(
        "_open", F.bool_or(is_unresolved).over(Window.partitionBy("seq", "owner"))
    )
    active_df = active_df.where(F.col("_open") | _is_not_rejected()).drop("_open")
    contended_df = claims.where(is_unresolved).select(*_VALUE).distinct()
    contenders_df = join_summary(
        claims.where(is_unresolved | _is_not_rejected()),
        contended_df,
        _VALUE,
        "left_semi",
    )
    return join_summary(
        active_df, contenders_df.select("owner").distinct(), "owner", "left_semi"
    )


def _assign_independent_groups(claims: DataFrame) -> DataFrame:
    """Add a ``group`` column such that claims in different groups share neither an owner nor a value."""
    edges_df = build_star_edges(
        claims.select(F.col("owner").alias("node"), *_VALUE), _VALUE
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "owner")
    grouped_df = claims.join(components_df, "owner", "left").withColumn(
        "group", F.coalesce("component", "owner")
    )
    return grouped_df.drop("component")


def _replay_in_blocks(claims: DataFrame) -> list[DataFrame]:
    """Replay each block, seeded with its owners' current values and one other holder of each requested value."""
    is_initial = F.col("seq") == _START
    held_df = claims.where(is_initial).select(*_HOLDING)
    replayed_dfs = []
    for block_df in split_into_blocks(claims.where(~is_initial)):
        if replayed_dfs:
            acquired_df = latest_per_key(
                replayed_dfs[-1].where("accepted"), ["owner", "slot"], "seq"
            )
            held_df = materialize(upsert(held_df, acquired_df, ["owner", "slot"]))
        owners_df = block_df.select("owner")
        requested_df = block_df.select(*_VALUE)
        other_holders_df = latest_per_key(
            held_df.join(owners_df, "owner", "anti").join(requested_df, _VALUE, "semi"),
            _VALUE,
            "owner",
        )
        initial_df = _as_initial_claims(
            held_df.join(owners_df, "owner", "semi").unionByName(other_holders_df)
        )
        replayed_dfs.append(
            materialize(_play_through(union_all([block_df, initial_df])))
        )
    return replayed_dfs


def _play_through(claims: DataFrame) -> DataFrame:
    def replay_group(group_pdf: pd.DataFrame) -> pd.DataFrame:
        held_values = {}
        holder_counts = Counter()
        outcomes = []

        def is_blocked(claim) -> bool:
            if claim.blocked is not None or claim.value is None:
                return bool(claim.blocked)
            return holder_counts[claim.slot, claim.value] > (
                held_values.get((claim.owner, claim.slot)) == claim.value
            )

        sorted_pdf = group_pdf.sort_values(["seq", "owner"])
        for _, statement in groupby(
            sorted_pdf.itertuples(), lambda claim: (claim.seq, claim.owner)
        ):
            checked_claims = [(claim, is_blocked(claim)) for claim in statement]
            accepted = not any(blocked for _, blocked in checked_claims)
            outcomes += [(blocked, accepted) for _, blocked in checked_claims]
            if accepted:
                for claim, _ in checked_claims:
                    holder_counts[
                        claim.slot, held_values.get((claim.owner, claim.slot))
                    ] -= 1
                    holder_counts[claim.slot, claim.value] += 1
                    held_values[claim.owner, claim.slot] = claim.value
        return sorted_pdf.assign(**dict(zip(("blocked", "accepted"), zip(*outcomes))))

    groups = claims.select("group", *_CLAIM, "blocked").groupBy("group")
    claim_schema = "group bigint, seq bigint, owner bigint, slot string, value string"
    return groups.applyInPandas(
        replay_group, f"{claim_schema}, blocked boolean, accepted boolean"
    )
