"""Entry point for the nightly batch pipeline."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewledger.defaults import AS_OF, BILLABLE_HOURS, RUN_TIME
from viewledger.operators.changes import row_counts
from viewledger.plans.access_log import append_plays
from viewledger.plans.billing import studio_billing
from viewledger.plans.engagement import profile_engagement, regional_engagement
from viewledger.plans.governance import publish_for_roles
from viewledger.plans.layouts import merge_patches
from viewledger.plans.loading import load, register_views
from viewledger.plans.payments import post_requests, reconcile_balances
from viewledger.plans.playback import apply_writes
from viewledger.plans.traffic import traffic_by_region_device
from viewledger.plans.viewing import continue_watching
from viewledger.policy import READ_GRANTS
from viewledger.sources.database import Database, Transaction


def nightly_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = RUN_TIME,
    year: int | None = None,
    month: int | None = None,
    min_hours: int = BILLABLE_HOURS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load the database if it is new, apply the three event feeds, refresh the reports and publish per role.

    Each stage commits a checkpoint marker with its results. A rerun with the same ``now`` resumes at the first
    incomplete stage; a run with a later ``now`` repeats all stages and applies only new feed rows. Returns the row
    count of every table, journal, quarantine table, report and published dataset. The billing month defaults to the
    month before ``now``.
    """
    last_month = now.replace(day=1) - timedelta(days=1)
    year, month = year or last_month.year, month or last_month.month
    db = load(Database(spark, source), target)
    publish_path = db.folder / "published"

    def refresh_reports(changes: Transaction) -> None:
        reports = {
            "continue_watching": continue_watching(spark, db.location),
            "studio_billing": studio_billing(
                spark, db.location, year, month, min_hours
            ),
            "traffic_by_region_device": traffic_by_region_device(spark, db.location),
            "profile_engagement": profile_engagement(spark, db.location, as_of),
            "regional_engagement": regional_engagement(spark, db.location, as_of),
            "reconcile_balances": reconcile_balances(spark, db.location),
        }
        for name, report in reports.items():
            changes.replace(f"reports/{name}", report)

    stages: dict[str, Callable[[Transaction], object]] = {
        "playback": lambda changes: apply_writes(changes, db.feed("progress")),
        "access_log": lambda changes: append_plays(
            changes, db.feed("access_logs"), now
        ),
        "payments": lambda changes: post_requests(changes, db.feed("payment_requests")),
        "compaction": merge_patches,
        "reports": refresh_reports,
        "publish": lambda changes: publish_for_roles(
            spark, db.location, publish_path, as_of
        ),
    }
    for stage, run_stage in stages.items():
        if db.version.marks.get(f"nightly/{stage}") != now.isoformat():
            with db.transaction() as changes:
                run_stage(changes)
                changes.mark(f"nightly/{stage}", now.isoformat())
    register_views(db, as_of)
    return _count_dataset_rows(db, publish_path)


def _count_dataset_rows(db: Database, publish_path: str) -> DataFrame:
    datasets = {}
    for name in db.version.tables:
        area, _, dataset = name.rpartition("/")
        datasets[area or "tables", dataset] = db.table(name)
    for role, names in READ_GRANTS.items():
        role_db = Database(db.spark, f"{publish_path}/{role}")
        datasets |= {(f"published/{role}", name): role_db.table(name) for name in names}
    return row_counts(datasets, ["area", "dataset"])
