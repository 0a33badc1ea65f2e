"""Item key expressions. Fact rows reference a movie id or an episode id, and the two id ranges can overlap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.model import EPISODE, MOVIE


def is_movie() -> Column:
    return F.col("movie_id").isNotNull()


def has_exactly_one_item() -> Column:
    return is_movie() != F.col("episode_id").isNotNull()


def item_key() -> list[Column]:
    """Return ``item_kind`` and ``item_id`` as a composite equi-join key. ``movie_id`` takes precedence."""
    return [
        F.when(is_movie(), MOVIE).otherwise(EPISODE).alias("item_kind"),
        F.coalesce("movie_id", "episode_id").alias("item_id"),
    ]
