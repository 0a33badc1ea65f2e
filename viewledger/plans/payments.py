"""Prepaid account payments. Balances are updated atomically with the money ledger and are never overdrawn."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.defaults import RUN_TIME
from viewledger.functions.exact import from_cents, to_cents
from viewledger.functions.times import (
    SECOND,
    to_micros,
    month_start,
    calendar_months_between,
    wall_clock,
)
from viewledger.functions.totals import row_count
from viewledger.model import CREDIT, DEBIT, MAX_MONEY, MONEY_LEDGER
from viewledger.operators.balance import apply_bounded_deltas
from viewledger.operators.changes import union_all
from viewledger.operators.ids import ids_from_seq
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import previous, scan
from viewledger.operators.rules import (
    is_accepted,
    apply_rules,
    row_rules,
    normalize_enum_codes,
)
from viewledger.sources.database import Database, Transaction
from viewledger.sources.journal import Journal

REQUESTED_COLUMNS = ("subscriber_id", "kind", "amount", "description")
MONEY_TOTAL_TYPE = "decimal(20,2)"
MAX_CENTS = int(MAX_MONEY * 100)


def payment_journal(db: Database) -> Journal:
    return Journal(db, "payment_requests")


def reached_balance_check() -> Column:
    """Return whether a request passed validation and was checked against its account's balance."""
    return F.col("balance_after").isNotNull()


def _signed_amount() -> Column:
    return F.when(F.col("kind") == CREDIT, F.col("amount")).otherwise(-F.col("amount"))


def _accounts(db: Database, balance_alias: str) -> DataFrame:
    return db.lookup("subscribers", F.col("balance").alias(balance_alias))


def evaluate_feed_requests(db: Database, requests: DataFrame) -> DataFrame:
    """Run ``evaluate_requests`` on rows from the payment feed."""
    return evaluate_requests(payment_journal(db), requests)


def evaluate_requests(journal: Journal, requests: DataFrame) -> DataFrame:
    """Assign a verdict to each new request, plus ``balance_after`` for those that reach the balance check."""
    db = journal.db
    pending = normalize_enum_codes(journal.pending(requests).distinct(), MONEY_LEDGER)
    rules = row_rules(MONEY_LEDGER, REQUESTED_COLUMNS) | {
        "foreign_key": F.col("opening").isNull()
    }
    # An incremental batch affects few accounts, so filter out the rest to avoid shuffling them.
    affected_ids = (
        requests.select(F.col("subscriber_id").alias("id")) if journal else None
    )
    accounts = db.table("subscribers", matching=affected_ids).selectExpr(
        "id AS subscriber_id", "balance AS opening"
    )
    validated = apply_rules(pending.join(accounts, "subscriber_id", "left"), rules)
    validated = materialize(
        journal.reject_stale(validated, ["subscriber_id"], reached_balance_check())
    )
    cents_columns = {
        "opening": to_cents(F.col("opening")),
        "delta": to_cents(_signed_amount()),
    }
    valid_requests = validated.filter(is_accepted()).withColumns(cents_columns)
    balances = apply_bounded_deltas(valid_requests, "subscriber_id", MAX_CENTS)
    rejected = ~F.col("applied")
    checked = apply_rules(
        balances,
        {
            "overdraft": rejected & (F.col("balance") + F.col("delta") < 0),
            "overflow": rejected,
        },
    )
    checked = checked.withColumn("balance_after", from_cents(F.col("balance")))
    evaluated = union_all([checked, validated.filter(~is_accepted())])
    return evaluated.select(*requests.columns, "verdict", "balance_after")


def request_totals(evaluated: DataFrame) -> DataFrame:
    """Aggregate balance-checked requests per account: latest balance and ``seq``, and accepted and rejected counts."""
    return (
        evaluated.filter(reached_balance_check())
        .groupBy("subscriber_id")
        .agg(
            F.max_by("balance_after", "seq").alias("balance"),
            F.count_if(is_accepted()).alias("accepted_requests"),
            F.count_if(~is_accepted()).alias("refused_requests"),
            F.max("seq").alias("last_seq"),
        )
    )


def post_requests(changes: Transaction, requests: DataFrame) -> None:
    """Evaluate new requests and update the ledger and balances in the same transaction."""
    accepted = payment_journal(changes.db).record(
        changes, evaluate_feed_requests(changes.db, requests)
    )
    post_entries(changes, accepted.withColumnRenamed("requested_at", "recorded_at"))


def post_entries(changes: Transaction, entries: DataFrame) -> None:
    """Append accepted payments to the ledger and upsert each account with its latest ``balance_after``."""
    db = changes.db
    changes.append(
        "money_ledger", ids_from_seq(entries, changes.highest_id("money_ledger"))
    )
    balances = (
        entries.groupBy("subscriber_id")
        .agg(F.max_by("balance_after", "seq"))
        .toDF("id", "balance")
    )
    accounts = db.table(
        "subscribers", matching=balances.select("id") if db.number else None
    )
    changes.upsert("subscribers", accounts.drop("balance").join(balances, "id"), ["id"])


def apply_transactions(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Post credits and debits in order. Any that would overdraw or overflow its account is rejected in full."""
    db = Database.for_job(spark, source, target)
    with db.transaction(strict) as changes:
        post_requests(changes, db.feed("payment_requests"))
    return (
        payment_journal(db)
        .entries()
        .select("seq", "subscriber_id", "verdict", "balance_after")
    )


def closing_balances(
    spark: SparkSession, source: str, subscriber_id: int | None = None
) -> DataFrame:
    """Return projected balances after pending requests are posted, optionally for a single subscriber."""
    db = Database(spark, source)
    accounts = db.lookup(
        "subscribers", "full_name", F.col("balance").alias("opening_balance")
    )
    requests = db.feed("payment_requests")
    if subscriber_id is not None:
        accounts, requests = (
            df.filter(F.col("subscriber_id") == subscriber_id)
            for df in (accounts, requests)
        )
    return accounts.join(
        request_totals(evaluate_feed_requests(db, requests)), "subscriber_id", "left"
    ).select(
        *accounts.columns,
        F.coalesce("balance", "opening_balance").alias("balance"),
        F.zeroifnull("accepted_requests").alias("accepted_requests"),
        F.zeroifnull("refused_requests").alias("refused_requests"),
    )


def balance_lookup(
    spark: SparkSession, source: str, subscriber_id: int | None = None
) -> DataFrame:
    """Return subscriber names and balances including pending requests, optionally for a single subscriber."""
    return closing_balances(spark, source, subscriber_id).select(
        "subscriber_id", "full_name", "balance"
    )


def reconcile_balances(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts whose cached balance differs from the sum of their ledger entries."""
    db = Database(spark, source)
    totals = (
        db.table("money_ledger")
        .groupBy("subscriber_id")
        .agg(F.sum(_signed_amount()).alias("net"), row_count("rows"))
    )
    ledger_balance = F.zeroifnull("net")
    return (
        _accounts(db, "cached_balance")
        .join(totals, "subscriber_id", "left")
        .select(
            "subscriber_id",
            "cached_balance",
            ledger_balance.cast(MONEY_TOTAL_TYPE).alias("ledger_balance"),
            (F.col("cached_balance") - ledger_balance)
            .cast(MONEY_TOTAL_TYPE)
            .alias("difference"),
            F.zeroifnull("rows").alias("ledger_rows"),
        )
        .filter(F.col("difference") != 0)
    )


def account_statements(spark: SparkSession, source: str) -> DataFrame:
    """Build monthly statements from each account's first entry to the ledger's last month, including empty months."""
    ledger = (
        Database(spark, source)
        .table("money_ledger")
        .withColumn("month", month_start("recorded_at"))
    )
    is_credit = F.col("kind") == CREDIT
    active_months = ledger.groupBy("subscriber_id", "month").agg(
        row_count("entries"),
        F.sum(F.when(is_credit, F.col("amount"))).alias("credits"),
        F.sum(F.when(~is_credit, F.col("amount"))).alias("debits"),
    )
    # Each window partition has at most one row per month. Balances are then forward-filled into inactive months.
    window = Window.partitionBy("subscriber_id").orderBy("month")
    net = F.zeroifnull("credits") - F.zeroifnull("debits")
    end_month = F.coalesce(
        "next_month", F.add_months(ledger.agg(F.max("month")).scalar(), 1)
    )
    statements = (
        active_months.withColumns(
            {
                "closing": F.sum(net).over(window),
                "next_month": F.lead("month").over(window),
            }
        )
        .withColumn(
            "quiet_months", calendar_months_between(F.col("month"), end_month) - 1
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .withColumns(
            {
                name: F.when(F.col("later") == 0, F.col(name))
                for name in ("entries", "credits", "debits")
            }
        )
    )
    return statements.select(
        "subscriber_id",
        F.add_months("month", "later").alias("month_start"),
        F.zeroifnull("entries").alias("entries"),
        (F.col("closing") - net).cast(MONEY_TOTAL_TYPE).alias("opening_balance"),
        F.zeroifnull("credits").cast(MONEY_TOTAL_TYPE).alias("credits"),
        F.zeroifnull("debits").cast(MONEY_TOTAL_TYPE).alias("debits"),
        F.col("closing").cast(MONEY_TOTAL_TYPE).alias("closing_balance"),
    )


def double_charges(ledger: DataFrame, window_seconds: int) -> DataFrame:
    """Find debits that duplicate an earlier debit's account, amount and description within ``window_seconds``."""
    charge_key = ["subscriber_id", "amount", "description"]
    debits = ledger.filter(F.col("kind") == DEBIT).select(
        "id", *charge_key, to_micros("recorded_at").alias("at")
    )
    lagged = scan(
        debits,
        charge_key,
        ["at", "id"],
        {"previous_id": previous("id"), "previous_at": previous("at")},
    )
    duplicates = lagged.filter(
        F.col("at") - F.col("previous_at") <= window_seconds * SECOND
    )
    return duplicates.select("id", "previous_id", "subscriber_id", "amount")


def reverse_double_charges(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window_seconds: int = 120,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Reverse each duplicate debit with a compensating credit, since the ledger is append-only.

    Credits are evaluated in debit order. Any that would overflow the balance is quarantined with ``posted`` false.
    """
    db = Database.for_job(spark, source, target)
    journal = Journal(db, "double_charges")
    duplicates = materialize(
        double_charges(db.table("money_ledger"), window_seconds).withColumnRenamed(
            "id", "seq"
        )
    )
    cents_columns = {
        "opening": to_cents(F.col("opening")),
        "delta": to_cents(F.col("amount")),
    }
    pending = (
        journal.pending(duplicates)
        .join(_accounts(db, "opening"), "subscriber_id")
        .withColumns(cents_columns)
    )
    reversals = apply_bounded_deltas(
        materialize(pending), "subscriber_id", MAX_CENTS, floor=-MAX_CENTS
    ).select(
        *duplicates.columns,
        F.col("applied").alias("posted"),
        from_cents(F.col("balance")).cast(MONEY_TOTAL_TYPE).alias("balance_after"),
    )
    with db.transaction() as changes:
        accepted = journal.record(
            changes, apply_rules(reversals, {"overflow": ~F.col("posted")})
        )
        description = F.concat(
            F.lit("Reversal of repeated debit "), F.col("seq").cast("string")
        )
        credit_columns = {
            "kind": F.lit(CREDIT),
            "description": description,
            "recorded_at": wall_clock(now),
        }
        post_entries(changes, accepted.withColumns(credit_columns))
    return journal.entries().drop("verdict").withColumnRenamed("seq", "debit_id")
