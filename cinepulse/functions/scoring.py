"""Per-event preference score parts.

A preference score adds four parts per event.  Matching on ``event_type`` is
exact and case sensitive; every unmatched case scores 0.  The rating and
review parts keep a NULL payload as NULL so that a pair whose only events
carry no usable value stays unscored instead of scoring 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the four score parts."""

    click: int = 1
    like_up: int = 3
    like_down: int = -3


DEFAULT_WEIGHTS = ScoreWeights()


def click_score(weights: ScoreWeights = DEFAULT_WEIGHTS) -> Column:
    """``click`` on movie_click, else 0."""
    return F.when(F.col("event_type") == "movie_click", F.lit(weights.click)).otherwise(F.lit(0))


def like_score(weights: ScoreWeights = DEFAULT_WEIGHTS) -> Column:
    """+up for a like, +down for a dislike, 0 for anything else (liked NULL or 2 included)."""
    is_like = F.col("event_type") == "like_click"
    return (F.when(is_like & (F.col("liked") == 1), F.lit(weights.like_up))
            .when(is_like & (F.col("liked") == 0), F.lit(weights.like_down))
            .otherwise(F.lit(0)))


def rating_score() -> Column:
    """The rating on rating_submit (NULL stays NULL), else 0."""
    return F.when(F.col("event_type") == "rating_submit", F.col("rating")).otherwise(F.lit(0))


def review_score() -> Column:
    """The review flag on review_submit (NULL stays NULL), else 0."""
    return F.when(F.col("event_type") == "review_submit", F.col("review")).otherwise(F.lit(0))
