"""Preference scores on hand-worked cases, including the NULL rules."""

from __future__ import annotations

import pytest

from cinepulse.operators import scores

SCHEMA = ("user_id bigint, movie_id string, timestamp string, event_type string, movie_category string, "
          "page string, rating int, review int, liked int, landed_at string")


def _events(spark, events, user=1, movie="M1"):
    rows = [(user, movie, "2026-03-01T00:00:00", et, "Drama", "main", r, v, lk, "2026-03-02_01-00-00")
            for et, r, v, lk in events]
    return spark.createDataFrame(rows, SCHEMA)


# Made-up event payloads per (user, movie) pair, with the totals worked out by hand.
CASES = [
    ([("movie_click", None, None, None), ("like_click", None, None, 1), ("rating_submit", 4, None, None),
      ("review_submit", None, 1, None)], 9),
    ([("like_click", None, None, 0), ("like_click", None, None, 0)], -6),
    ([("rating_submit", 5, None, None), ("rating_submit", 5, None, None)], 10),
    ([("like_click", None, None, None), ("like_click", None, None, 2)], 0),
    ([("movie_click", 5, 1, 1)], 1),
    ([("play_start", 5, None, None), (None, 5, None, None)], 0),
    ([("rating_submit", None, None, None)], None),
    ([("rating_submit", None, None, None), ("movie_click", None, None, None)], 1),
    ([("rating_submit", None, None, None), ("review_submit", None, None, None)], 0),
    ([("Movie_Click", None, None, None), ("rating_submit", 7, None, None)], 7),
]


@pytest.mark.parametrize("events,expected", CASES)
def test_total_score(spark, events, expected):
    got = scores.user_item_scores(_events(spark, events)).collect()
    assert len(got) == 1 and got[0].total_score == expected


def test_null_keys_form_groups_and_totals_equal_part_sums(spark):
    rows = [(None, "M1", "x", "movie_click", None, None, None, None, None, "2026-03-02_01-00-00"),
            (None, "M1", "x", "movie_click", None, None, None, None, None, "2026-03-02_01-00-00"),
            (7, None, "x", "like_click", None, None, None, None, 1, "2026-03-02_01-00-00")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.user_id, r.movie_id): r.total_score for r in scores.user_item_scores(df).collect()}
    assert got == {(None, "M1"): 2, (7, None): 3}
    parts = scores.score_components(df).collect()
    for p in parts:
        assert got[(p.user_id, p.movie_id)] == p.sum_click + p.sum_like + p.sum_rating + p.sum_review


def test_daily_scores_add_up_to_cumulative(spark, sf_small):
    from cinepulse.plans import preference
    daily = preference.daily_user_item_scores(spark, sf_small)
    total = scores.user_item_scores(preference.interaction_log(spark, sf_small))
    summed = daily.groupBy("user_id", "movie_id").agg({"total_score": "sum"}).withColumnRenamed(
        "sum(total_score)", "s")
    joined = summed.join(total, ["user_id", "movie_id"]).where("total_score IS NOT NULL AND s IS NOT NULL")
    assert joined.where("s <> total_score").count() == 0


def test_top_movies_keep_busy_users_to_three(spark, sf_small):
    from cinepulse.plans import preference
    top = preference.user_top_movies(spark, sf_small)
    assert top.groupBy("user_id").count().where("count > 3").count() == 0
