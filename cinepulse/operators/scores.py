"""Preference scores: one number per observed (user, movie).

The score of a pair is the sum of four sums (clicks, likes, ratings, review
flags).  Each part is summed on its own so that NULL payloads follow SQL sum
rules: a part is NULL only if every one of its values is NULL, and the total
is NULL if any part is.  Only observed pairs appear; repeats add up.

The grouping keys are hot (a handful of busy accounts, one popular title), so
every aggregate here relies on partial aggregation before the shuffle: each
map task sends one row per key, whatever the key's event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.functions.scoring import (DEFAULT_WEIGHTS, ScoreWeights, click_score, like_score,
                                         rating_score, review_score)
from cinepulse.functions.times import parse_event_time, snapshot_date

PAIR_KEYS = ("user_id", "movie_id")
PART_SUMS = ("sum_rating", "sum_review", "sum_click", "sum_like")


def event_scores(df: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Each event's four score parts; time, type, category and page are dropped.

    ``rating`` and ``review`` hold the rating and review parts; ``liked`` passes through.
    """
    return df.select(
        "user_id", "movie_id",
        rating_score().cast("int").alias("rating"),
        review_score().cast("int").alias("review"),
        F.col("liked").cast("int").alias("liked"),
        click_score(weights).cast("int").alias("click_score"),
        like_score(weights).cast("int").alias("like_score"),
    )


def score_components(df: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS,
                     keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Sum each score part per group of ``keys`` (NULL keys form groups)."""
    return df.groupBy(*keys).agg(
        F.sum(rating_score()).cast("bigint").alias("sum_rating"),
        F.sum(review_score()).cast("bigint").alias("sum_review"),
        F.sum(click_score(weights)).cast("bigint").alias("sum_click"),
        F.sum(like_score(weights)).cast("bigint").alias("sum_like"),
    )


def total_of_parts() -> F.Column:
    """The four part sums added; NULL if any of them is NULL."""
    return (F.col("sum_click") + F.col("sum_like") + F.col("sum_rating") + F.col("sum_review")).cast("bigint")


def user_item_scores(df: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS,
                     keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """One ``total_score`` per observed group of ``keys`` (by default user and movie)."""
    parts = score_components(df, weights, keys)
    return parts.select(*keys, total_of_parts().alias("total_score"))


def daily_user_item_scores(df: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS,
                           tz: str = "Asia/Seoul") -> DataFrame:
    """Scores per event date (in ``tz``), user and movie: each day's own slice."""
    dated = df.withColumn("event_date", snapshot_date(parse_event_time("timestamp"), tz))
    return user_item_scores(dated, weights, ("event_date",) + PAIR_KEYS)


def top_scores_preview(scores: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` score rows by user then movie, NULL first, numbered from 1."""
    order = [F.col("user_id").asc_nulls_first(), F.col("movie_id").asc_nulls_first()]
    top = scores.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_number"),
                      "user_id", "movie_id", "total_score")


def user_top_movies(scores: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` best-scored movies (score descending, then movie id).

    Filtering a row_number window by ``<= k`` lets Spark insert a partial group
    limit before the shuffle, so a busy user sends at most ``k`` rows per map task.
    """
    kept = scores.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                        & F.col("total_score").isNotNull())
    w = Window.partitionBy("user_id").orderBy(F.col("total_score").desc(), F.col("movie_id").asc())
    return (kept.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "total_score"))


def movie_score_summary(scores: DataFrame) -> DataFrame:
    """Per movie: scored pairs, and the count, sum, range, mean and positives of their scores."""
    return (scores.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count("total_score").alias("scored"),
                 F.sum("total_score").cast("bigint").alias("score_sum"),
                 F.min("total_score").alias("score_min"),
                 F.max("total_score").alias("score_max"),
                 F.count_if(F.col("total_score") > 0).alias("positive"))
            .select("movie_id", "pairs", "scored", "score_sum", "score_min", "score_max",
                    (F.col("score_sum") / F.nullif(F.col("scored"), F.lit(0))).cast("double").alias("score_mean"),
                    "positive"))


def movie_feedback_stats(df: DataFrame) -> DataFrame:
    """Per movie: likes, dislikes, like ratio, rating count and mean, positive reviews."""
    like = F.col("event_type") == "like_click"
    rated = (F.col("event_type") == "rating_submit") & F.col("rating").isNotNull()
    return (df.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count_if(like & (F.col("liked") == 1)).alias("likes"),
                 F.count_if(like & (F.col("liked") == 0)).alias("dislikes"),
                 F.count_if(rated).alias("ratings"),
                 F.avg(F.when(rated, F.col("rating"))).alias("rating_mean"),
                 F.count_if((F.col("event_type") == "review_submit") & (F.col("review") == 1))
                  .alias("positive_reviews"))
            .select("movie_id", "likes", "dislikes",
                    (F.col("likes") / F.nullif(F.col("likes") + F.col("dislikes"), F.lit(0)))
                    .cast("double").alias("like_ratio"),
                    "ratings", F.col("rating_mean").cast("double").alias("rating_mean"),
                    "positive_reviews"))


def score_change_between_dates(df: DataFrame, first_date: str | F.Column, second_date: str | F.Column,
                               weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Pairs whose cumulative score differs between two landing dates.

    Both snapshots come from one pass: each part is summed twice, once over
    rows landed by ``first_date`` and once over rows landed by ``second_date``.
    """
    day = F.substring("landed_at", 1, 10)
    upto1 = day <= F.lit(first_date)
    upto2 = day <= F.lit(second_date)

    def parts(cond):
        return [F.sum(F.when(cond, rating_score())),
                F.sum(F.when(cond, review_score())),
                F.sum(F.when(cond, click_score(weights))),
                F.sum(F.when(cond, like_score(weights)))]

    p1, p2 = parts(upto1), parts(upto2)
    # Per-part sums only count rows of the snapshot; a part whose rows are all
    # NULL sums to NULL, as in the snapshot itself.
    agg = (df.where(upto2).groupBy(*PAIR_KEYS)
           .agg(F.count_if(upto1).alias("n1"),
                *[c.cast("bigint").alias(f"a{i}") for i, c in enumerate(p1)],
                *[c.cast("bigint").alias(f"b{i}") for i, c in enumerate(p2)]))
    old = F.col("a0") + F.col("a1") + F.col("a2") + F.col("a3")
    new = F.col("b0") + F.col("b1") + F.col("b2") + F.col("b3")
    return (agg.select(*PAIR_KEYS, F.col("n1"), old.cast("bigint").alias("old_score"),
                       new.cast("bigint").alias("new_score"))
            .where((F.col("n1") == 0) | ~F.col("old_score").eqNullSafe(F.col("new_score")))
            .select(*PAIR_KEYS,
                    F.when(F.col("n1") == 0, F.lit("new")).otherwise(F.lit("changed")).alias("status"),
                    F.when(F.col("n1") > 0, F.col("old_score")).alias("old_score"),
                    "new_score"))


def movie_score_trend(daily: DataFrame) -> DataFrame:
    """Per movie and event date: scored pairs, the day's mean pair score, and its change from the
    movie's previous scored day.

    ``daily`` is the per-day score slice (``daily_user_item_scores``).  The window
    runs over one row per (movie, day), so its size follows the calendar, not
    the event volume.
    """
    kept = daily.where(F.col("movie_id").isNotNull() & F.col("event_date").isNotNull()
                       & F.col("total_score").isNotNull())
    per_day = kept.groupBy("movie_id", "event_date").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("total_score").cast("double").alias("mean_score"))
    w = Window.partitionBy("movie_id").orderBy("event_date")
    return per_day.withColumn("change", F.col("mean_score") - F.lag("mean_score").over(w))
