"""Test that approximate aggregates and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.tables import (
    append_to_tables,
    read_source,
    records,
    run_duckdb,
    collect_sorted_tuples,
)
from viewledger.plans.audience import approx_studio_audience, studio_reach
from viewledger.plans.ledger_audits import ledger_audit_sample
from viewledger.plans.shared_sql import LEDGER
from viewledger.plans.sharing import approx_heavy_addresses
from viewledger.plans.viewing import approx_resume_quantiles

_CREDITED_CTE = f"WITH {LEDGER}, credited AS (SELECT l.*, studio_id FROM ledger l JOIN titles t ON t.id = title_id)"


@pytest.fixture(params=["medium", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def _run_exact_query(source: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb(source, query).to_pylist()]


def _is_close(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_studio_audience_within_error_bounds(spark, source, target):
    exact_rows = _run_exact_query(
        source,
        f"""{_CREDITED_CTE}
        SELECT studio_id, month_start, count(*), count(DISTINCT profile_id), (
            SELECT count(DISTINCT profile_id) FROM credited e
            WHERE e.studio_id = c.studio_id AND e.month_start <= c.month_start
        ) FROM credited c GROUP BY studio_id, month_start ORDER BY 1, 2""",
    )
    for approx_row, exact_row in zip(
        collect_sorted_tuples(approx_studio_audience(spark, source, target)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3] and all(
            map(_is_close, approx_row[3:], exact_row[3:])
        )

    march_to_may_sql = (
        "credited WHERE month_start BETWEEN '2026-03-01' AND '2026-05-01'"
    )
    exact_rows = _run_exact_query(
        source,
        f"{_CREDITED_CTE} SELECT studio_id, count(DISTINCT profile_id) FROM {march_to_may_sql} GROUP BY 1",
    )
    reach = dict(
        collect_sorted_tuples(
            studio_reach(spark, target, date(2026, 3, 1), date(2026, 5, 1))
        )
    )
    assert len(reach) == len(exact_rows) and all(
        _is_close(reach[studio_id], viewer_count)
        for studio_id, viewer_count in exact_rows
    )


def test_resume_quantiles_within_error_bounds(spark, source):
    query = """
        SELECT coalesce(movie_id, series_id), list(1000 * position_seconds // duration) FROM (
            SELECT s.*, series_id, if(movie_id IS NULL, e.duration_seconds, t.duration_seconds) AS duration
            FROM play_sessions s LEFT JOIN titles t ON t.id = movie_id LEFT JOIN episodes e ON e.id = episode_id
        ) WHERE NOT completed AND duration > 0 GROUP BY 1 ORDER BY 1"""
    approx_rows = collect_sorted_tuples(approx_resume_quantiles(spark, source))
    for row, (title_id, values) in zip(
        approx_rows, _run_exact_query(source, query), strict=True
    ):
        assert row[:2] == (title_id, len(values)) and row[2] <= row[3] <= row[4]
        for estimate, quantile in zip(row[2:], (0.25, 0.5, 0.9)):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)


def _assert_heavy_hitter_addresses(spark, source: str) -> None:
    plays_df = spark.read.parquet(f"{source}/access_logs.parquet").selectExpr(
        "seq", "lower(trim(ip_address)) AS address"
    )
    exact_counts = dict(
        collect_sorted_tuples(
            plays_df.filter("address != ''").distinct().groupBy("address").count()
        )
    )
    total = sum(exact_counts.values())
    heavy_hitters = collect_sorted_tuples(approx_heavy_addresses(spark, source))
    assert {
        address for address, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in heavy_hitters}
    for address, estimate, total_plays in heavy_hitters:
        assert total_plays == total and exact_counts[address] >= 0.004 * total
        assert abs(estimate - exact_counts[address]) <= math.ceil(0.001 * total)


def test_heavy_hitter_addresses_within_error_bounds(spark, source):
    _assert_heavy_hitter_addresses(spark, source)


def test_heavy_hitter_addresses_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    bucket = F.col("id") % 10_000
    address = (
        F.when(bucket < 50, "at-threshold")
        .when(bucket < 89, "just-too-rare")
        .when(bucket < 3400, "gateway")
    )
    plays_df = spark.range(400_000).select(
        F.col("id").alias("seq"), address.otherwise(F.hex("id")).alias("ip_address")
    )
    plays_df.write.parquet(str(tmp_path / "access_logs.parquet"))
    _assert_heavy_hitter_addresses(spark, str(tmp_path))


def test_audit_sample_is_correctly_sized_unbiased_and_deterministic(
    spark, source, tmp_path
):
    june_query = f"""{_CREDITED_CTE}
        SELECT studio_id, list(id ORDER BY id) FROM credited WHERE month_start = '2026-06-01' GROUP BY 1"""
    sampled_rows = records(ledger_audit_sample(spark, source))
    relative_ranks = []
    for studio_id, ids in _run_exact_query(source, june_query):
        sampled_ids = {
            row["id"]
            for row in sampled_rows
            if (row["studio_id"], row["studio_rows"]) == (studio_id, len(ids))
        }
        assert len(sampled_ids) == min(50, len(ids))
        relative_ranks += [
            (ids.index(row_id) + 0.5) / len(ids) for row_id in sampled_ids
        ]
    assert len(relative_ranks) == len(sampled_rows)
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )

    reversed_source = append_to_tables(
        tmp_path, **{name: rows[::-1] for name, rows in read_source(source).items()}
    )
    assert collect_sorted_tuples(
        ledger_audit_sample(spark, reversed_source), "id"
    ) == sorted((row["id"],) for row in sampled_rows)
