"""Preference-score reports over the landed interaction log (table ``interaction_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.functions.times import parse_event_time, snapshot_date
from cinepulse.operators import quality, recommend, reports, scores, similarity
from cinepulse.plans.oracle_sql import USER_ITEM_SCORES_SQL, parsed_time, score_parts, zone_wall
from cinepulse.schemas import INTERACTION_FIELDS
from cinepulse.sources.tables import load_table


def interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed interaction log table."""
    return load_table(spark, data_dir, "interaction_log")


def user_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One preference score per observed (user, movie) over all landed interactions."""
    return scores.user_item_scores(interaction_log(spark, data_dir))


def event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interaction event's four score parts."""
    return scores.event_scores(interaction_log(spark, data_dir))


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four score-part sums per observed (user, movie)."""
    return scores.score_components(interaction_log(spark, data_dir))


def top_scores_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 scores by user then movie, as the daily job prints them."""
    return scores.top_scores_preview(user_item_scores(spark, data_dir), 20)


def user_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three best-scored movies, for recommendation shelves."""
    return scores.user_top_movies(user_item_scores(spark, data_dir), 3)


def movie_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: scored pairs and the count, sum, range, mean and positives of their scores."""
    return scores.movie_score_summary(user_item_scores(spark, data_dir))


def daily_user_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per Seoul event date, the day's own slice instead of the running total."""
    return scores.daily_user_item_scores(interaction_log(spark, data_dir))


def score_change_between_dates(spark: SparkSession, data_dir: str,
                               first_date: str | None = None, second_date: str | None = None) -> DataFrame:
    """What the latest landing day changed, unless both dates are given.

    By default ``second_date`` is the latest landing date and ``first_date`` the
    one before it; both are scalar subqueries, so nothing is collected.
    """
    log = interaction_log(spark, data_dir)
    day = F.substring("landed_at", 1, 10)
    d2 = F.lit(second_date) if second_date else log.select(F.max(day)).scalar()
    d1 = F.lit(first_date) if first_date else log.where(day < d2).select(F.max(day)).scalar()
    return scores.score_change_between_dates(log, d1, d2)


def interaction_payload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction events whose payload breaks the event-type rules, with the first rule broken."""
    return quality.interaction_payload_violations(interaction_log(spark, data_dir))


def movie_feedback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: likes, dislikes, like ratio, rating count and mean, positive reviews."""
    return scores.movie_feedback_stats(interaction_log(spark, data_dir))


def interaction_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per interaction column, unparseable times counted as missing; one row."""
    return reports.null_profile(interaction_log(spark, data_dir), INTERACTION_FIELDS)


def interaction_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction events per (movie_category, event_type), counted as the activity reports count."""
    return reports.category_activity(interaction_log(spark, data_dir))


def movie_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and Seoul event date: the day's mean pair score and its change from the previous day."""
    return scores.movie_score_trend(daily_user_item_scores(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: scored pairs and approximate median and 90th percentile of scores."""
    return recommend.approx_score_quantiles(user_item_scores(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's ten most similar movies by cosine similarity of user score vectors."""
    return similarity.similar_movies(user_item_scores(spark, data_dir), 10)


def recommendation_backtest(spark: SparkSession, data_dir: str, test_date: str | None = None) -> DataFrame:
    """Recall of the recommender and of popular titles on rows landed from ``test_date`` on, by default the latest date."""
    log = interaction_log(spark, data_dir)
    test_date = test_date or log.agg(F.max(F.substring("landed_at", 1, 10))).first()[0] or ""
    return recommend.recommendation_backtest(log, test_date)


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen movies per user from a collaborative-filtering (ALS) model of the scores."""
    return recommend.movie_recommendations(user_item_scores(spark, data_dir), 10)


def interaction_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interaction row's time text, parsed instant and Seoul date."""
    ts = parse_event_time("timestamp")
    return interaction_log(spark, data_dir).select(
        "timestamp", ts.alias("event_ts"), snapshot_date(ts, "Asia/Seoul").alias("seoul_date"))


# DuckDB statements of what each preference report returns, used as its test.

EVENT_SCORES_SQL = """
SELECT user_id, movie_id,
       CAST(CASE WHEN event_type = 'rating_submit' THEN rating ELSE 0 END AS INTEGER) AS rating,
       CAST(CASE WHEN event_type = 'review_submit' THEN review ELSE 0 END AS INTEGER) AS review,
       liked,
       CASE WHEN event_type = 'movie_click' THEN 1 ELSE 0 END AS click_score,
       CASE WHEN event_type = 'like_click' AND liked = 1 THEN 3
            WHEN event_type = 'like_click' AND liked = 0 THEN -3 ELSE 0 END AS like_score
FROM interaction_log
"""

SCORE_COMPONENTS_SQL = f"""
SELECT user_id, movie_id, CAST(sum(r) AS BIGINT) AS sum_rating, CAST(sum(v) AS BIGINT) AS sum_review,
       CAST(sum(c) AS BIGINT) AS sum_click, CAST(sum(l) AS BIGINT) AS sum_like
FROM (SELECT user_id, movie_id, {score_parts()} FROM interaction_log) e
GROUP BY user_id, movie_id
"""

TOP_SCORES_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST) AS INTEGER) AS row_number,
       user_id, movie_id, total_score
FROM ({USER_ITEM_SCORES_SQL}) s
ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST
LIMIT 20
"""

USER_TOP_MOVIES_SQL = f"""
SELECT user_id, CAST(rnk AS INTEGER) AS rank, movie_id, total_score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_score DESC, movie_id) AS rnk
  FROM ({USER_ITEM_SCORES_SQL}) s
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND total_score IS NOT NULL) t
WHERE rnk <= 3
"""

MOVIE_SCORE_SUMMARY_SQL = f"""
SELECT movie_id, count(*) AS pairs, count(total_score) AS scored,
       CAST(sum(total_score) AS BIGINT) AS score_sum, min(total_score) AS score_min,
       max(total_score) AS score_max,
       CAST(sum(total_score) AS DOUBLE) / nullif(count(total_score), 0) AS score_mean,
       coalesce(count_if(total_score > 0), 0) AS positive
FROM ({USER_ITEM_SCORES_SQL}) s
WHERE movie_id IS NOT NULL
GROUP BY movie_id
"""

DAILY_USER_ITEM_SCORES_SQL = f"""
SELECT event_date, user_id, movie_id, CAST(sum(c) + sum(l) + sum(r) + sum(v) AS BIGINT) AS total_score
FROM (SELECT strftime({zone_wall(parsed_time(), 'Asia/Seoul')}, '%Y-%m-%d') AS event_date,
             user_id, movie_id, {score_parts()} FROM interaction_log) e
GROUP BY event_date, user_id, movie_id
"""

INTERACTION_PAYLOAD_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, event_type, rating, review, liked, page, landed_at,
    CASE
      WHEN event_type IS NULL OR event_type NOT IN ('movie_click', 'like_click', 'rating_submit', 'review_submit')
        THEN 'unknown_type'
      WHEN (event_type = 'like_click' AND liked IS NULL) OR (event_type = 'rating_submit' AND rating IS NULL)
        OR (event_type = 'review_submit' AND review IS NULL) THEN 'missing_payload'
      WHEN (event_type = 'like_click' AND liked NOT IN (0, 1)) OR (event_type = 'rating_submit' AND rating NOT BETWEEN 0 AND 5)
        OR (event_type = 'review_submit' AND review NOT IN (0, 1)) THEN 'out_of_range'
      WHEN (event_type = 'movie_click' AND (liked IS NOT NULL OR rating IS NOT NULL OR review IS NOT NULL))
        OR (event_type = 'like_click' AND (rating IS NOT NULL OR review IS NOT NULL))
        OR (event_type = 'rating_submit' AND (liked IS NOT NULL OR review IS NOT NULL))
        OR (event_type = 'review_submit' AND (liked IS NOT NULL OR rating IS NOT NULL)) THEN 'foreign_payload'
      WHEN page IS NULL OR page <> CASE WHEN event_type = 'movie_click' THEN 'main' ELSE 'movie_detail' END
        THEN 'page_mismatch'
    END AS reason
  FROM interaction_log) t
WHERE reason IS NOT NULL
"""

MOVIE_FEEDBACK_STATS_SQL = """
SELECT movie_id, likes, dislikes, CAST(likes AS DOUBLE) / nullif(likes + dislikes, 0) AS like_ratio,
       ratings, rating_mean, positive_reviews
FROM (SELECT movie_id,
             coalesce(count_if(event_type = 'like_click' AND liked = 1), 0) AS likes,
             coalesce(count_if(event_type = 'like_click' AND liked = 0), 0) AS dislikes,
             coalesce(count_if(event_type = 'rating_submit' AND rating IS NOT NULL), 0) AS ratings,
             avg(CASE WHEN event_type = 'rating_submit' THEN rating END) AS rating_mean,
             coalesce(count_if(event_type = 'review_submit' AND review = 1), 0) AS positive_reviews
      FROM interaction_log WHERE movie_id IS NOT NULL GROUP BY movie_id) t
"""

INTERACTION_NULL_PROFILE_SQL = f"""
SELECT coalesce(count_if(user_id IS NULL), 0) AS user_id, coalesce(count_if(movie_id IS NULL), 0) AS movie_id,
       coalesce(count_if({parsed_time()} IS NULL), 0) AS timestamp, coalesce(count_if(event_type IS NULL), 0) AS event_type,
       coalesce(count_if(movie_category IS NULL), 0) AS movie_category, coalesce(count_if(page IS NULL), 0) AS page,
       coalesce(count_if(rating IS NULL), 0) AS rating, coalesce(count_if(review IS NULL), 0) AS review, coalesce(count_if(liked IS NULL), 0) AS liked
FROM interaction_log
"""

INTERACTION_CATEGORY_ACTIVITY_SQL = """
SELECT movie_category, event_type, count(event_type) AS event_count
FROM interaction_log GROUP BY movie_category, event_type
"""

INTERACTION_TIME_PARSE_SQL = f"""
SELECT timestamp, timezone('UTC', {parsed_time()}) AS event_ts,
       strftime({zone_wall(parsed_time(), 'Asia/Seoul')}, '%Y-%m-%d') AS seoul_date
FROM interaction_log
"""

SCORE_CHANGE_BETWEEN_DATES_SQL = f"""
WITH d2 AS (SELECT max(left(landed_at, 10)) AS d2 FROM interaction_log),
     d1 AS (SELECT max(left(landed_at, 10)) AS d1 FROM interaction_log, d2 WHERE left(landed_at, 10) < d2),
     e AS (SELECT user_id, movie_id, left(landed_at, 10) AS day, {score_parts()} FROM interaction_log),
     s1 AS (SELECT user_id, movie_id, sum(c) + sum(l) + sum(r) + sum(v) AS score
            FROM e, d1 WHERE day <= d1 GROUP BY user_id, movie_id),
     s2 AS (SELECT user_id, movie_id, sum(c) + sum(l) + sum(r) + sum(v) AS score
            FROM e, d2 WHERE day <= d2 GROUP BY user_id, movie_id)
SELECT s2.user_id, s2.movie_id,
       CASE WHEN s1.present IS NULL THEN 'new' ELSE 'changed' END AS status,
       CAST(s1.score AS BIGINT) AS old_score, CAST(s2.score AS BIGINT) AS new_score
FROM s2 LEFT JOIN (SELECT *, 1 AS present FROM s1) s1
  ON s1.user_id IS NOT DISTINCT FROM s2.user_id AND s1.movie_id IS NOT DISTINCT FROM s2.movie_id
WHERE s1.present IS NULL OR s1.score IS DISTINCT FROM s2.score
"""

MOVIE_SCORE_TREND_SQL = f"""
SELECT movie_id, event_date, pairs, mean_score,
       mean_score - lag(mean_score) OVER (PARTITION BY movie_id ORDER BY event_date) AS change
FROM (SELECT movie_id, event_date, count(*) AS pairs, avg(total_score) AS mean_score
      FROM ({DAILY_USER_ITEM_SCORES_SQL}) d
      WHERE movie_id IS NOT NULL AND event_date IS NOT NULL AND total_score IS NOT NULL
      GROUP BY movie_id, event_date) t
"""
