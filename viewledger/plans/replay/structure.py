"""Validate constraints that depend on which rows exist when a statement runs: targets, foreign keys, deletes and quota.

A statement's outcome depends only on which earlier statements were accepted, so outcomes are computed by fixed-point
iteration. Each pass assumes a set of accepted statements and evaluates all statements against the implied state; the
result becomes the next assumption. At convergence, the outcomes match sequential execution. The number of passes is
the length of the longest chain of statements that change each other's outcome, not the length of the feed. Chains of
id changes do not count: once one is detected, all of them are fully resolved before the next pass. Non-structural
updates cannot affect other outcomes, so they skip the iteration and their targets are resolved once, at the end.

Ids can change, so a stored row is tracked by its *identity*, the id it had before the replay. Inserted rows get ids
that never appear in the feed, so no statement can reference one. State is held in keyed cells, and each pass looks up
three kinds in order:

- ``<table>/<id>``: the identity of the row that currently has this id.
- ``<table>/<identity>/<attribute>``: a row's parent, its position in a series, and its existing and allowed subtypes.
- ``<table>/<identity>/children`` and ``place/<series>/<season>/<number>``: row counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.model import PROFILE_QUOTA, SESSIONS, SUBTYPES, TABLES
from viewledger.operators.changes import union_all
from viewledger.operators.history import History, cell
from viewledger.operators.lineage import materialize
from viewledger.operators.moves import resolve_id_moves
from viewledger.operators.ordered import latest, running_sum
from viewledger.operators.rules import first_violated_rule
from viewledger.plans.integrity import child_counts, stored_ids
from viewledger.session import run_in_parallel, task_rows
from viewledger.sources.database import Database
from viewledger.sources.statements import (
    PAYLOAD_COLUMNS,
    NEW_ID_COLUMN,
    column_by_table,
)

# The foreign key column of each table whose parent can be set by a statement.
PARENT_COLUMN = {
    "viewer_profiles": "subscriber_id",
    "titles": "studio_id",
    "episodes": "series_id",
}

# The stored attributes that the rules need for each table, as nullable integer SQL expressions.
_ATTRIBUTES = {
    "subscribers": {},
    "studios": {},
    "viewer_profiles": {"parent": "subscriber_id"},
    "titles": {
        "parent": "studio_id",
        **{
            f"has_{name}": f"if({subtype.column} IS NULL, NULL, 1)"
            for name, subtype in SUBTYPES.items()
        },
        **{
            f"takes_{name}": f"if(kind = '{subtype.kind}', 1, NULL)"
            for name, subtype in SUBTYPES.items()
        },
    },
    "episodes": {
        "parent": "series_id",
        "season": "season",
        "episode_number": "episode_number",
    },
    "play_sessions": {column: column for column in SESSIONS.parents},
}

# Violation conditions, as SQL predicates over the state looked up for each statement.
_ID_RULES = {
    "missing": "row IS NULL AND (op != 'insert' OR on_subtype)",
    "foreign_key": "parent_id IS NOT NULL AND parent IS NULL",
    "duplicate": "occupant IS NOT NULL",
}
_EXISTENCE_RULES = {
    "missing": "on_subtype AND op != 'insert' AND has_subtype IS NULL",
    "duplicate": "op = 'insert' AND has_subtype IS NOT NULL",
}
_RELATIONSHIP_RULES = {
    "subtype": "on_subtype AND op = 'insert' AND takes_subtype IS NULL",
    "foreign_key": "table_name = 'episodes' AND parent_id IS NOT NULL AND parent_is_series IS NULL",
    "duplicate": "zeroifnull(rivals) > 0",
    "quota": f"zeroifnull(siblings) >= {PROFILE_QUOTA}",
    "restricted": "zeroifnull(children) > 0 OR payments IS NOT NULL",
}
_VERDICTS = ("subtype", "missing", "foreign_key", "duplicate", "quota", "restricted")
_IS_NON_STRUCTURAL_UPDATE = """
    op = 'update' AND NOT on_subtype AND kind IS NULL AND coalesce(new_id, parent_id, season, episode_number) IS NULL
"""


def _no_violations_sql(*rule_groups: dict[str, str]) -> str:
    return " AND ".join(
        f"NOT ({condition})" for rules in rule_groups for condition in rules.values()
    )


def check_structural_constraints(db: Database, statements: DataFrame) -> DataFrame:
    """Return each statement's ``seq``, ``outcome``, and the identities of its target ``row`` and new ``parent``."""
    statements = _extract_structure(statements)
    total_count, non_structural_count = statements.agg(
        F.count("*"), F.count_if(F.expr(_IS_NON_STRUCTURAL_UPDATE))
    ).first()
    evaluated = _evaluate_iteratively(
        db,
        statements.filter(f"NOT ({_IS_NON_STRUCTURAL_UPDATE})"),
        total_count - non_structural_count <= task_rows(db.spark),
    )
    outcomes = evaluated.selectExpr("seq", "verdict AS outcome", "row", "parent")
    if not non_structural_count:
        return outcomes
    return union_all(
        [
            outcomes,
            _resolve_update_targets(
                db,
                statements.filter(_IS_NON_STRUCTURAL_UPDATE),
                evaluated,
                total_count <= task_rows(db.spark),
            ),
        ]
    )


def _resolve_update_targets(
    db: Database, updates: DataFrame, evaluated: DataFrame, fits_one_task: bool
) -> DataFrame:
    """Resolve ``outcome`` and ``row`` for non-structural updates, given the id changes and deletes in ``evaluated``."""
    id_columns = ("seq", "space", "target_id", "new_id")
    targets = updates.selectExpr("space AS table_name", "target_id AS id").distinct()
    stored_targets = stored_ids(
        db, [name for name in _ATTRIBUTES if name in PAYLOAD_COLUMNS]
    ).join(targets, targets.columns, "semi")
    registers = stored_targets.select(
        cell("{table_name}/{id}").alias("cell"),
        _wrap_register_value("id").alias("value"),
    )
    id_changes = evaluated.filter("leaving IS NOT NULL").selectExpr(
        *id_columns, "leaving AS assumed_leaving"
    )
    resolved = _id_history(registers, fits_one_task, ["row"]).consult(
        union_all([updates.select(*id_columns), id_changes])
    )
    outcome = first_violated_rule({"missing": F.isnull("row")}).alias("outcome")
    return resolved.filter("assumed_leaving IS NULL").select("seq", outcome, "row")


def _evaluate_iteratively(
    db: Database, statements: DataFrame, fits_one_task: bool
) -> DataFrame:
    """Iterate to a fixed point, adding ``verdict``, ``row``, ``parent`` and ``leaving`` (the row releasing its id)."""
    registers, counters = _initial_state(db, statements)
    stages = [
        _id_history(registers, fits_one_task),
        _attribute_history(registers, fits_one_task),
        _counts(counters, fits_one_task),
    ]
    rule_groups = (_ID_RULES, _EXISTENCE_RULES, _RELATIONSHIP_RULES)
    verdict = first_violated_rule(
        {
            name: F.expr(
                " OR ".join(rules[name] for rules in rule_groups if name in rules)
            )
            for name in _VERDICTS
        }
    )
    outcome_exprs = [
        f"NOT ({_no_violations_sql(_ID_RULES)}) OR {_no_violations_sql(_RELATIONSHIP_RULES)} AS fits",
        "if(verdict = 'accepted' AND (new_id IS NOT NULL OR op = 'delete' AND NOT on_subtype), row, NULL) AS leaving",
    ]
    # Assume which statements pass the relationship rules and which rows release their id. Most deletes are rejected.
    assumptions = statements.selectExpr(
        "*", "op != 'delete' AS assumed", "bigint(NULL) AS assumed_leaving"
    )
    for iteration in count():
        enriched = assumptions
        for stage in stages:
            enriched = stage.consult(enriched)
        with_verdict = enriched.withColumn("verdict", verdict)
        evaluated = materialize(
            with_verdict.selectExpr(
                *assumptions.columns,
                "row",
                "occupant",
                "parent",
                "verdict",
                *outcome_exprs,
            )
        )
        id_release_differs = ~F.col("leaving").eqNullSafe(F.col("assumed_leaving"))
        mismatches = evaluated.filter(
            (F.col("fits") != F.col("assumed")) | id_release_differs
        )
        mismatch_count, id_mismatch_count = mismatches.agg(
            F.count("*"), F.count(F.when(id_release_differs, F.col("new_id")))
        ).first()
        if not mismatch_count:
            return evaluated
        if iteration and id_mismatch_count:
            evaluated = materialize(_resolve_id_chains(db, evaluated))
        assumptions = evaluated.selectExpr(
            *statements.columns, "fits AS assumed", "leaving AS assumed_leaving"
        )


def _resolve_id_chains(db: Database, evaluated: DataFrame) -> DataFrame:
    """Recompute ``leaving`` in order for accepted deletes and id changes that only a missing or taken id can block."""
    is_candidate = "leaving IS NOT NULL OR new_id IS NOT NULL AND (row IS NULL OR occupant IS NOT NULL)"
    candidates = evaluated.filter(
        F.col("table_name").isin(*NEW_ID_COLUMN) & F.isnotnull("target_id")
    ).filter(is_candidate)
    id_changes = candidates.selectExpr(
        "seq", "table_name", "target_id AS old_id", "new_id"
    )
    resolved = resolve_id_moves(
        id_changes, stored_ids(db, NEW_ID_COLUMN)
    ).withColumnRenamed("row", "mover")
    releasing_row = F.expr(
        "CASE WHEN outcome IS NULL THEN leaving WHEN outcome = 'accepted' THEN mover END"
    )
    return evaluated.join(resolved, "seq", "left").withColumn("leaving", releasing_row)


def _extract_structure(statements: DataFrame) -> DataFrame:
    """Select each statement's structural columns. ``space`` is the table that owns the id (``titles`` for subtypes)."""
    parent_tables = {
        name: TABLES[name].parents[column] for name, column in PARENT_COLUMN.items()
    }
    passthrough_columns = (
        "seq",
        "table_name",
        "op",
        "target_id",
        "kind",
        "season",
        "episode_number",
    )
    on_subtype = F.col("table_name").isin(*SUBTYPES)
    return statements.select(
        *passthrough_columns,
        F.nullif("new_id", "target_id").alias("new_id"),
        on_subtype.alias("on_subtype"),
        F.when(on_subtype, "titles").otherwise(F.col("table_name")).alias("space"),
        column_by_table(PARENT_COLUMN).alias("parent_id"),
        column_by_table(
            {name: F.lit(parent) for name, parent in parent_tables.items()}
        ).alias("parent_table"),
    ).withColumn(
        "parent_space", F.expr("if(parent_table = 'series', 'titles', parent_table)")
    )


class _Registers(History):
    """Last-write-wins cells holding a nullable integer. Each write is a (cell key, SQL value expression) pair."""

    def __init__(
        self,
        initial: DataFrame,
        reads: dict[str, Column],
        writes: list[tuple[Column, str]],
        fits_one_task: bool,
    ):
        super().__init__(
            initial,
            latest,
            reads,
            [(key, _wrap_register_value(value_sql)) for key, value_sql in writes],
            fits_one_task,
        )
        self._contents = {column: F.col(f"{column}.held") for column in reads}

    def consult(self, statements: DataFrame) -> DataFrame:
        return super().consult(statements).withColumns(self._contents)


def _wrap_register_value(value_sql: str) -> Column:
    """Wrap the value in a struct so that writing null clears the register."""
    return F.expr(f"named_struct('held', bigint({value_sql}))")


def _referenced_id_cells() -> dict[str, Column]:
    return {
        "row": cell("{space}/{target_id}"),
        "occupant": cell("{space}/{new_id}"),
        "parent": cell("{parent_space}/{parent_id}"),
    }


def _initial_state(db: Database, statements: DataFrame) -> list[DataFrame]:
    """Load the initial registers and counters that the statements can reference."""
    ids = statements.selectExpr(
        "stack(3, space, target_id, space, new_id, parent_space, parent_id) AS (space, id)"
    )
    tables_sharing_id = F.when(
        F.col("space") == "titles", F.lit(["titles", *SUBTYPES])
    ).otherwise(F.array("space"))
    referenced_ids = materialize(
        ids.dropna()
        .select(F.explode(tables_sharing_id).alias("table_name"), "id")
        .distinct()
    )

    states = []
    for table, attributes in _ATTRIBUTES.items():
        cell_exprs = {f"{table}/{{id}}": "id"} | {
            f"{table}/{{id}}/{name}": sql for name, sql in attributes.items()
        }
        state = F.create_map(
            *(
                part
                for template, sql in cell_exprs.items()
                for part in (cell(template), _wrap_register_value(sql))
            )
        )
        referenced_rows = db.table(table).join(
            referenced_ids.filter(F.col("table_name") == table), "id", "semi"
        )
        states.append(referenced_rows.select(state.alias("state")))
    registers = union_all(states).select(F.explode("state").alias("cell", "value"))

    # Count payments separately, since the quota applies only to a subscriber's other child rows.
    children = child_counts(
        db, referenced_ids, set(TABLES) - {"money_ledger"}
    ).withColumn("kind", F.lit("children"))
    reference_counts = children.union(
        child_counts(db, referenced_ids, {"money_ledger"}).withColumn(
            "kind", F.lit("payments")
        )
    )
    episode_positions = db.table("episodes").select(
        cell("place/{series_id}/{season}/{episode_number}"), F.lit(1)
    )
    counters = (
        reference_counts.select(cell("{table_name}/{id}/{kind}"), "child_rows")
        .union(episode_positions)
        .toDF("cell", "value")
    )
    return run_in_parallel(
        db.spark, [partial(materialize, registers), partial(materialize, counters)]
    )


def _id_history(
    registers: DataFrame,
    fits_one_task: bool,
    reads: Sequence[str] = ("row", "occupant", "parent"),
) -> History:
    """Build the history that resolves a statement's ids to row identities as of that statement."""
    releases_id = "assumed_leaving IS NOT NULL"
    writes = [
        (cell("{space}/{target_id}", releases_id), "NULL"),
        (cell("{space}/{new_id}", releases_id), "assumed_leaving"),
    ]
    return _Registers(
        registers,
        {name: _referenced_id_cells()[name] for name in reads},
        writes,
        fits_one_task,
    )


def _attribute_history(registers: DataFrame, fits_one_task: bool) -> History:
    """Build the history of each target's prior parents and position, and each title's existing and allowed subtypes."""

    def attribute_cell(attribute: str, condition: str = "true") -> Column:
        tables = ", ".join(
            f"'{table}'"
            for table, attributes in _ATTRIBUTES.items()
            if attribute in attributes
        )
        return cell(
            f"{{space}}/{{row}}/{attribute}",
            f"table_name IN ({tables}) AND {condition}",
        )

    mutable_attributes = ("parent", "season", "episode_number")
    reads = {
        **{
            f"old_{name}": attribute_cell(name)
            for name in (*mutable_attributes, *SESSIONS.parents)
        },
        "has_subtype": cell("titles/{row}/has_{table_name}", "on_subtype"),
        "takes_subtype": cell("titles/{row}/takes_{table_name}", "on_subtype"),
        "parent_is_series": cell(
            "titles/{parent}/has_series", "table_name = 'episodes'"
        ),
    }
    # No existence check is needed: inserting an existing subtype row or deleting a missing one is a no-op here.
    is_applied = f"assumed AND {_no_violations_sql(_ID_RULES)}"
    is_subtype_insert_or_delete = f"on_subtype AND op != 'update' AND {is_applied}"
    allowed_subtype_exprs = {
        name: sql
        for name, sql in _ATTRIBUTES["titles"].items()
        if name.startswith("takes_")
    }
    writes = [
        *(
            (attribute_cell(name, f"{name} IS NOT NULL AND {is_applied}"), name)
            for name in mutable_attributes
        ),
        *(
            (attribute_cell(name, f"kind IS NOT NULL AND {is_applied}"), sql)
            for name, sql in allowed_subtype_exprs.items()
        ),
        (
            cell("titles/{row}/has_{table_name}", is_subtype_insert_or_delete),
            "if(op = 'insert', 1, NULL)",
        ),
    ]
    return _Registers(registers, reads, writes, fits_one_task)


def _counts(counters: DataFrame, fits_one_task: bool) -> History:
    """Build running counts of the target's children, its new parent's children, and episodes at its new position."""
    old_position = cell("place/{old_parent}/{old_season}/{old_episode_number}")
    new_position = cell(
        "place/{nvl(parent, old_parent)}/{nvl(season, old_season)}/{nvl(episode_number, old_episode_number)}",
        "op != 'delete'",
    )
    reads = {
        "children": cell("{table_name}/{row}/children", "op = 'delete'"),
        "payments": cell(
            "subscribers/{row}/payments", "op = 'delete' AND table_name = 'subscribers'"
        ),
        "siblings": cell(
            "subscribers/{parent}/children",
            "op = 'insert' AND table_name = 'viewer_profiles'",
        ),
        "rivals": F.nullif(new_position, old_position),
    }
    increment_keys = [
        new_position,
        cell("{parent_table}/{parent}/children"),
        cell("titles/{row}/children", "on_subtype AND op = 'insert'"),
    ]
    decrement_keys = [
        old_position,
        cell(
            "{parent_table}/{old_parent}/children",
            "op = 'delete' OR parent IS NOT NULL",
        ),
        cell("titles/{row}/children", "on_subtype AND op = 'delete'"),
        *(
            cell(f"{parent}/{{old_{column}}}/children")
            for column, parent in SESSIONS.parents.items()
        ),
    ]
    is_applied = F.expr(
        f"assumed AND {_no_violations_sql(_ID_RULES, _EXISTENCE_RULES)}"
    )
    writes = [
        (F.when(is_applied, key), F.lit(delta))
        for delta, keys in ((1, increment_keys), (-1, decrement_keys))
        for key in keys
    ]
    return History(counters, running_sum, reads, writes, fits_one_task)
