"""Test that sessions and the ledger match a sequential replay of the feed, regardless of batch boundaries."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from tests.support.tables import (
    NOON,
    append_to_tables,
    collect_sorted_tuples,
    write_source,
)
from viewledger.plans.playback import ingest_playback
from viewledger.sources.database import Database

MOVIE, EPISODE = (1, None), (None, 1)
WRITE_STRATEGY = st.tuples(
    st.sampled_from([MOVIE, EPISODE]),
    st.sampled_from([-1, 0, 40, 100, 250]),
    st.booleans(),
)


def _replay_sequentially(feed: list[dict]) -> tuple[list[tuple], list[tuple]]:
    sessions, ledger = {}, []
    for event in feed:
        seq, *item, position, completed, event_time = event.values()
        if position < 0:
            continue
        session_id, *previous_state, started_at, _ = sessions.get(
            tuple(item), (seq, 0, None, event_time, None)
        )
        if previous_state != [position, completed]:
            sessions[tuple(item)] = (
                session_id,
                position,
                completed,
                started_at,
                event_time,
            )
        if position > previous_state[0]:
            ledger.append((seq, 1, *item, position - previous_state[0], event_time))
    return (
        sorted(
            (session_id, 1, *item, *state)
            for item, (session_id, *state) in sessions.items()
        ),
        ledger,
    )


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
@example(
    runs=[
        [(MOVIE, 0, False), (MOVIE, 100, False), (MOVIE, 40, False)],
        [(MOVIE, 100, False)] * 2,
    ]
)
@given(
    runs=st.lists(
        st.lists(WRITE_STRATEGY, min_size=10, max_size=80), min_size=2, max_size=2
    )
)
def test_batched_playback_matches_sequential_replay(sliced, tmp_path_factory, runs):
    root = tmp_path_factory.mktemp("cuts")
    catalog = {
        "titles": [{"id": 1, "duration_seconds": 900}],
        "episodes": [{"id": 1, "series_id": 2}],
    }
    source = write_source(root / "source", viewer_profiles=[{"id": 1}], **catalog)
    feed = []
    for batch in runs:
        for (movie_id, episode_id), position, completed in batch:
            seq = len(feed) + 1
            event = {
                "seq": seq,
                "movie_id": movie_id,
                "episode_id": episode_id,
                "position_seconds": position,
            }
            feed.append(
                event
                | {"completed": completed, "event_time": NOON - timedelta(minutes=seq)}
            )
        ingest_playback(
            sliced, append_to_tables(source, progress=feed[::-1]), str(root / "target")
        )
    db = Database(sliced, str(root / "target"))
    assert (
        collect_sorted_tuples(db.table("play_sessions")),
        collect_sorted_tuples(db.table("consumption")),
    ) == _replay_sequentially(feed)
