"""Test model accuracy on held-out months and check for data leakage from after the cutoff."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.support.sessions import in_background, get_selected_params
from tests.support.tables import (
    read_source,
    run_duckdb,
    collect_sorted_tuples,
    write_source,
)
from viewledger.jobs import JOBS
from viewledger.plans.engagement import MEASURES
from viewledger.plans.predictions import engagement_segments
from viewledger.plans.shared_sql import LEDGER

CUTOFF = datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def predicted(request, spark, medium, awkward, empty):
    sources = {"medium": medium, "awkward": awkward, "empty": empty}

    def run_job(job_name: str, dataset: str) -> tuple[str, pd.DataFrame]:
        return (
            sources[dataset],
            JOBS[job_name](spark, sources[dataset]).toArrow().to_pandas(),
        )

    with in_background(
        run_job, get_selected_params(request, "name", "tables")
    ) as futures:
        yield lambda *case: futures[case].result()


def _area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
@pytest.mark.parametrize("name", ["recommend_titles"])
def test_recommendations_are_complete_and_beat_popularity_baseline(
    predicted, name, tables
):
    source, result = predicted(name, tables)
    query = f"""WITH {LEDGER} SELECT DISTINCT profile_id, title_id, active, recorded_at < '{CUTOFF}' AS past
                FROM ledger JOIN titles t ON t.id = title_id"""
    watched = run_duckdb(source, query).to_pandas()
    train_titles, holdout_titles = (
        watched[watched.past == is_past].groupby("profile_id").title_id.agg(set)
        for is_past in (True, False)
    )
    viewer_counts = watched[watched.past & watched.active].groupby("title_id").size()
    popularity = viewer_counts.sort_values(ascending=False, kind="stable")
    recs_by_profile = dict(list(result.sort_values("list_rank").groupby("profile_id")))
    assert recs_by_profile.keys() <= set(train_titles.index)
    model_hits = baseline_hits = 0
    for profile_id, seen_titles in train_titles.items():
        candidates = [
            title_id for title_id in popularity.index if title_id not in seen_titles
        ]
        recs = recs_by_profile.get(profile_id, result[:0])
        assert recs.list_rank.tolist() == list(range(1, min(10, len(candidates)) + 1))
        assert recs.title_id.is_unique and set(recs.title_id) <= set(candidates)
        assert recs.score.is_monotonic_decreasing and np.isfinite(recs.score).all()
        model_hits += bool(holdout_titles.get(profile_id, set()) & set(recs.title_id))
        baseline_hits += bool(
            holdout_titles.get(profile_id, set()) & set(candidates[:10])
        )
    assert model_hits > 1.3 * baseline_hits or tables == "awkward"


@pytest.mark.parametrize("tables", ["medium"])
@pytest.mark.parametrize(
    ("name", "label", "bar"),
    [("predict_completion", "completed", 0.62), ("predict_lapse", "lapsed", 0.70)],
)
def test_probabilities_meet_auc_threshold_and_are_calibrated(
    predicted, name, tables, label, bar
):
    _, result = predicted(name, tables)
    assert _area_under_curve(result.probability, result[label]) >= bar
    assert abs(result.probability.mean() - result[label].mean()) <= 0.1


_CASES = {
    "predict_completion": f"SELECT id, completed FROM play_sessions WHERE started_at >= '{CUTOFF}' ORDER BY 1",
    "predict_lapse": f"""
        SELECT subscriber_id, NOT bool_or(date_trunc('month', recorded_at) = '{CUTOFF}')
        FROM consumption JOIN viewer_profiles p ON p.id = profile_id
        GROUP BY 1 HAVING min(recorded_at) < '{CUTOFF}' ORDER BY 1""",
}


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("name", _CASES)
def test_every_case_is_scored_without_label_leakage(
    spark, predicted, name, tables, tmp_path
):
    source, result = predicted(name, tables)
    predictions = sorted(result.itertuples(index=False))
    assert [row[:2] for row in predictions] == [
        tuple(row.values()) for row in run_duckdb(source, _CASES[name]).to_pylist()
    ]
    assert result.probability.between(0, 1).all()

    altered_tables = read_source(source)
    altered_tables["consumption"] = [
        row for row in altered_tables["consumption"] if row["recorded_at"] < CUTOFF
    ]
    for session in altered_tables["play_sessions"]:
        if session["started_at"] >= CUTOFF:
            session.update(
                completed=not session["completed"],
                position_seconds=1,
                updated_at=CUTOFF,
            )
    altered_predictions = collect_sorted_tuples(
        JOBS[name](spark, write_source(tmp_path, **altered_tables))
    )
    assert [row[2] for row in altered_predictions] == pytest.approx(
        [row[2] for row in predictions], abs=1e-9
    )


@pytest.mark.parametrize("tables", ["medium"])
@pytest.mark.parametrize("name", ["engagement_segments"])
def test_segments_are_compact_and_ordered_by_watch_time(predicted, name, tables):
    _, result = predicted(name, tables)
    features = np.log1p(result[list(MEASURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert result.groupby("segment").total_seconds.mean().is_monotonic_increasing
    assert (result.groupby(list(MEASURES)).segment.nunique() == 1).all()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.25 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("distinct_points", [1, 5])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, tmp_path, distinct_points
):
    ledger = [
        {"id": i, "profile_id": i, "movie_id": 1, "seconds": 100 + i}
        for i in range(1, distinct_points)
    ]
    source = write_source(
        tmp_path,
        viewer_profiles=[{"id": profile_id} for profile_id in range(1, 200)],
        consumption=ledger,
    )
    segments = sorted(
        set(
            collect_sorted_tuples(
                engagement_segments(spark, source), "total_seconds", "segment"
            )
        )
    )
    assert [segment for _, segment in segments] == list(range(1, distinct_points + 1))


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", ["recommend_titles", "engagement_segments", *_CASES])
def test_empty_input_returns_no_predictions(predicted, name, tables):
    assert predicted(name, tables)[1].empty
