"""Replay the full change feed with the same result as executing its statements sequentially.

``screening`` applies stateless, per-statement rules. ``structure`` checks constraints that depend on which rows exist
at that point in the feed. ``job`` enforces unique names and builds new table versions from the accepted statements.
"""

from viewledger.plans.replay.job import replay_change_feed

__all__ = ["replay_change_feed"]
