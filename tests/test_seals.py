"""Test that seals (checksums) detect ledger changes made outside the jobs. Data is synthetic and deliberately corrupted."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from hashlib import sha256

from tests.support.tables import collect_sorted_tuples, write_source
from viewledger.plans.seals import seal_ledgers, verify_seals
from viewledger.sources.database import Database


def entry(entry_id: int, day: int, seconds: int = 60) -> dict:
    return {
        "id": entry_id,
        "movie_id": 1,
        "seconds": seconds,
        "recorded_at": datetime(2026, 6, day),
    }


def test_seal_matches_manually_computed_checksum(spark, tmp_path):
    payment = {
        "id": 3,
        "kind": "ação",
        "amount": Decimal("29.90"),
        "recorded_at": datetime(1970, 1, 2),
    }
    expected_checksum = int(
        sha256("3|1|6:ação|2990||86400000000".encode()).hexdigest()[:15], 16
    )
    seals_df = seal_ledgers(spark, write_source(tmp_path, money_ledger=[payment]))
    assert collect_sorted_tuples(seals_df) == [
        ("money_ledger", "1970-01-02", 1, 3, expected_checksum)
    ]


def test_appends_raise_no_alarms_and_tampering_invalidates_all_affected_seals(
    spark, tmp_path, target
):
    initial_entries = [entry(10, 1), entry(20, 2), entry(30, 3)]
    seal_ledgers(
        spark, write_source(tmp_path / "first", consumption=initial_entries), target
    )
    seal_ledgers(
        spark,
        write_source(
            tmp_path / "grown", consumption=[*initial_entries[::-1], entry(40, 3)]
        ),
        target,
    )
    assert Database(spark, target).table("alarms").isEmpty()

    tampered_source = write_source(
        tmp_path / "tampered",
        consumption=[entry(10, 1, 61), entry(25, 4), entry(30, 3)],
    )
    common_findings = [
        ("2026-06-01", "edited"),
        ("2026-06-02", "missing"),
        ("2026-06-04", "slipped_in"),
    ]
    expected = sorted(
        [(seal, *finding) for seal in (1, 2) for finding in common_findings]
        + [(2, "2026-06-03", "missing")]
    )
    assert (
        collect_sorted_tuples(
            verify_seals(spark, tampered_source, target), "seal", "period", "finding"
        )
        == expected
    )
    seal_ledgers(spark, tampered_source, target)
    seals_db = Database(spark, target)
    assert (
        collect_sorted_tuples(seals_db.table("alarms"), "seal", "period", "finding")
        == expected
    )
    assert collect_sorted_tuples(
        seals_db.table("seals").groupBy("seal").sum("entries")
    ) == [(1, 3), (2, 4), (3, 3)]
