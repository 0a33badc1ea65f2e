"""Constraint audit of stored tables. Parquet enforces no constraints, so other tools can write invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.text import collate_insensitive
from viewledger.model import PROFILE_QUOTA, PROFILES, SUBTYPES, TABLES, Table
from viewledger.operators.changes import union_all
from viewledger.operators.rules import flag_parent_exists, row_rules
from viewledger.sources.database import Database


def stored_constraint_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count, per stored table and declared constraint, the rows that would have to be deleted to satisfy it.

    Covers value constraints, foreign keys, subtypes, primary and unique keys, and the profile quota.
    """
    db = Database(spark, source)
    findings = []
    for name, table in TABLES.items():
        if db.stored(name) or name in SUBTYPES:
            df = db.table(name)
            violations = [_row_violations(db, table, df)]
            for key in (["id"], *table.unique):
                key_cols = [
                    (
                        collate_insensitive(column)
                        if table.fields[column].type == "string"
                        else column
                    )
                    for column in key
                ]
                violations.append(
                    _count_excess_rows(
                        df.dropna(subset=key), key_cols, 1, f"unique({', '.join(key)})"
                    )
                )
            if table is PROFILES:
                violations.append(
                    _count_excess_rows(df, ["subscriber_id"], PROFILE_QUOTA, "quota")
                )
            findings.append(
                union_all(violations).select(
                    F.lit(name).alias("table_name"), "rule_name", "violations"
                )
            )
    return union_all(findings)


def _row_violations(db: Database, table: Table, df: DataFrame) -> DataFrame:
    rules = row_rules(table, table.fields)
    for column, parent in db.parents(table).items():
        df = flag_parent_exists(
            df, column, parent.select("id").distinct(), f"found_{column}"
        )
        rules[f"foreign_key({column})"] = F.col(column).isNotNull() & ~F.col(
            f"found_{column}"
        )
    if table.name in SUBTYPES:
        matching_titles = db.table("titles").filter(
            F.col("kind") == SUBTYPES[table.name].kind
        )
        df = flag_parent_exists(
            df, "id", matching_titles.select("id").distinct(), "found"
        )
        rules["subtype"] = ~F.col("found")
    counts = F.create_map(
        *(
            expr
            for rule, violated in rules.items()
            for expr in (F.lit(rule), F.count_if(violated))
        )
    )
    return df.agg(counts.alias("counts")).select(
        F.explode("counts").alias("rule_name", "violations")
    )


def _count_excess_rows(
    df: DataFrame, key_cols: list[Column | str], max_per_key: int, rule: str
) -> DataFrame:
    excess = F.sum(F.greatest(F.col("count") - max_per_key, F.lit(0)))
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(F.lit(rule).alias("rule_name"), F.zeroifnull(excess).alias("violations"))
    )
