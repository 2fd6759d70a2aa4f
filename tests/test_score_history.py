"""Periods of scores, extended day by day, against the snapshot of every day."""

from __future__ import annotations

import random

import pytest

from cinepulse.operators.scores import user_item_scores
from cinepulse.plans.score_history import extend_score_history, read_score_history, scores_at
from cinepulse.sources.workspace import run_folder

DAYS = [f"2026-03-0{d}" for d in range(1, 6)]


@pytest.fixture(scope="module")
def log(spark):
    """Made-up interactions: likes and dislikes cancel out often, some keys and payloads are NULL."""
    rng = random.Random(5)
    rows = [(rng.choice([1, 2, None]), rng.choice(["m1", "m2", None]), rng.choice(["like_click", "like_click", "rating_submit"]),
             rng.choice([None, 0, 2]), None, rng.choice([0, 1]), f"{rng.choice(DAYS)}_01-00-00") for _ in range(40)]
    return spark.createDataFrame(rows, "user_id long, movie_id string, event_type string, rating int, review int, liked int, "
                                       "landed_at string").cache()


def rows(df) -> list:
    return sorted(map(str, df.collect()))


def test_history_holds_every_snapshot_and_does_not_depend_on_the_steps(spark, log):
    daily, at_once = run_folder(spark, "history"), run_folder(spark, "history")
    for day in DAYS:
        upto = log.where(log.landed_at < f"{day}_99")
        assert extend_score_history(spark, daily, upto) == day
        assert extend_score_history(spark, daily, upto) is None  # the same date again
    assert extend_score_history(spark, at_once, log) == DAYS[-1]
    history = read_score_history(spark, daily)
    assert rows(history) == rows(read_score_history(spark, at_once))
    assert history.count() == history.select("user_id", "movie_id", "valid_from").distinct().count()
    for day in DAYS:
        snapshot = user_item_scores(log.where(log.landed_at < f"{day}_99"))
        assert rows(scores_at(history, day)) == rows(snapshot)


def test_failed_extension_leaves_no_trace_and_empty_log_gives_no_rows(spark, log):
    root = run_folder(spark, "history")
    assert extend_score_history(spark, root, log.limit(0)) is None and read_score_history(spark, root).isEmpty()
    extend_score_history(spark, root, log.where(log.landed_at < DAYS[2]))
    before = rows(read_score_history(spark, root))
    spark.range(3).write.parquet(f"{root}/part=unfinished")  # written, but the run stopped before the ledger
    assert rows(read_score_history(spark, root)) == before
