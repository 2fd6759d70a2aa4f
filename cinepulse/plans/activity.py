"""Activity reports over the landed activity log (table ``activity_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinepulse.functions.times import event_hour, parse_event_time
from cinepulse.operators import audience, engagement, quality, reports, viewing
from cinepulse.plans.oracle_sql import parsed_time, utc_wall, zone_wall
from cinepulse.schemas import ACTIVITY_FIELDS
from cinepulse.sources.tables import load_table


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed activity log table."""
    return load_table(spark, data_dir, "activity_log")


def activity_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per activity column, unparseable times counted as missing; one row."""
    return reports.null_profile(activity_log(spark, data_dir), ACTIVITY_FIELDS)


def category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (movie_category, event_type), every pair present."""
    return reports.category_activity(activity_log(spark, data_dir))


def category_activity_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """category_activity with a gap-free position by count, then keys, for the dated report file."""
    return reports.category_activity_ranked(activity_log(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC hour of day and event type, pooled over all dates."""
    return reports.hourly_activity(activity_log(spark, data_dir), "UTC")


def hourly_activity_seoul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per Seoul hour of day and event type, pooled over all dates."""
    return reports.hourly_activity(activity_log(spark, data_dir), "Asia/Seoul")


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of every type per (utm_campaign, utm_source, utm_medium)."""
    return reports.campaign_performance(activity_log(spark, data_dir))


def campaign_performance_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest campaign groups in a total order, as the report preview shows them."""
    return reports.campaign_performance_top(activity_log(spark, data_dir), 20)


def page_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (page, event_type)."""
    return reports.page_activity(activity_log(spark, data_dir))


def campaign_content_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and ad clicks per campaign and creative (utm_content)."""
    return reports.campaign_content_performance(activity_log(spark, data_dir))


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign counts with subtotals per (campaign, source), per campaign and a grand total."""
    return reports.campaign_rollup(activity_log(spark, data_dir))


def category_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per category with one column per UTC hour of day, for a heat map."""
    return reports.category_hour_matrix(activity_log(spark, data_dir))


def play_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays credited to the campaign whose ad the user clicked last."""
    return viewing.play_attribution(activity_log(spark, data_dir))


def continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's started and unfinished movies, latest first, for the shelf that lets them resume."""
    return viewing.continue_watching(activity_log(spark, data_dir))


def watch_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, the ten that viewers most often start after finishing it."""
    return viewing.watch_next(activity_log(spark, data_dir))


def weekly_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most watched movies of each Seoul week with their place the week before."""
    return audience.weekly_movie_chart(activity_log(spark, data_dir))


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users per Seoul date."""
    return audience.active_users_daily(activity_log(spark, data_dir))


def source_medium_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the events and users of each utm_source split into mediums."""
    return audience.source_medium_mix(activity_log(spark, data_dir))


def hourly_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per calendar UTC hour of event time and event type, as a time series."""
    return reports.hourly_window_activity(activity_log(spark, data_dir))


def distinct_users_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and all events per campaign, source and medium."""
    return audience.distinct_users_per_campaign(activity_log(spark, data_dir))


def approx_distinct_users_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per campaign, source and medium (HyperLogLog++, within 5%)."""
    return audience.approx_distinct_users_per_campaign(activity_log(spark, data_dir))


def approx_hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per calendar UTC hour of event time."""
    return audience.approx_hourly_active_users(activity_log(spark, data_dir))


def activity_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: events, distinct movies, plays, first and last event time."""
    return audience.activity_user_summary(activity_log(spark, data_dir))


def movie_play_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: play starts, completions, clicks and completions per start."""
    return audience.movie_play_completion(activity_log(spark, data_dir))


def top_movies_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 movies with the most events and their share, which exposes the hot title."""
    return audience.top_movies_by_events(activity_log(spark, data_dir), 20)


def repeated_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events landed more than once with identical content, with copies and batches."""
    return quality.repeated_activity_rows(activity_log(spark, data_dir))


def activity_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values that match the vocabulary only after trimming and lower-casing."""
    return quality.activity_value_variants(activity_log(spark, data_dir))


def activity_batch_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed batch: rows, unparsed times, late and early events and the worst lateness."""
    return quality.activity_batch_lateness(activity_log(spark, data_dir), 3600)


def late_event_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracking source: timed events, events landed over an hour late, and their share."""
    return quality.late_event_share_by_source(activity_log(spark, data_dir), 3600)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly first-seen cohorts of activity users and the share active again in later weeks."""
    return engagement.retention_cohorts(activity_log(spark, data_dir))


def campaign_reach_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of campaigns: users reached by each, by both, and their Jaccard overlap."""
    return engagement.campaign_reach_overlap(activity_log(spark, data_dir))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: distinct users and how many clicked, started and completed a play."""
    return engagement.campaign_funnel(activity_log(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user split by 30 minutes without events, with start, end, events and length."""
    return engagement.user_sessions(activity_log(spark, data_dir))


def activity_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each activity row's time text, its parsed instant and its hour in UTC and in Seoul."""
    ts = parse_event_time("timestamp")
    return activity_log(spark, data_dir).select(
        "timestamp", ts.alias("event_ts"), event_hour(ts, "UTC").alias("hour_utc"),
        event_hour(ts, "Asia/Seoul").alias("hour_seoul"))


# DuckDB statements of what each activity report returns, used as its test.

ACTIVITY_NULL_PROFILE_SQL = f"""
SELECT coalesce(count_if(user_id IS NULL), 0) AS user_id, coalesce(count_if(movie_id IS NULL), 0) AS movie_id,
       coalesce(count_if({parsed_time()} IS NULL), 0) AS timestamp, coalesce(count_if(event_type IS NULL), 0) AS event_type,
       coalesce(count_if(page IS NULL), 0) AS page, coalesce(count_if(movie_category IS NULL), 0) AS movie_category,
       coalesce(count_if(utm_source IS NULL), 0) AS utm_source, coalesce(count_if(utm_medium IS NULL), 0) AS utm_medium,
       coalesce(count_if(utm_campaign IS NULL), 0) AS utm_campaign, coalesce(count_if(utm_content IS NULL), 0) AS utm_content
FROM activity_log
"""

CATEGORY_ACTIVITY_SQL = """
SELECT movie_category, event_type, count(event_type) AS event_count
FROM activity_log GROUP BY movie_category, event_type
"""

CATEGORY_ACTIVITY_RANKED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, movie_category NULLS FIRST, event_type NULLS FIRST)
            AS INTEGER) AS position, movie_category, event_type, event_count
FROM ({CATEGORY_ACTIVITY_SQL}) c
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT CAST(hour({utc_wall(parsed_time())}) AS INTEGER) AS hour, event_type, count(event_type) AS event_count
FROM activity_log GROUP BY 1, 2
"""

HOURLY_ACTIVITY_SEOUL_SQL = f"""
SELECT CAST(hour({zone_wall(parsed_time(), 'Asia/Seoul')}) AS INTEGER) AS hour, event_type,
       count(event_type) AS event_count
FROM activity_log GROUP BY 1, 2
"""

CAMPAIGN_PERFORMANCE_SQL = """
SELECT utm_campaign, utm_source, utm_medium, count(event_type) AS campaign_click_count
FROM activity_log GROUP BY utm_campaign, utm_source, utm_medium
"""

CAMPAIGN_PERFORMANCE_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY campaign_click_count DESC, utm_campaign NULLS FIRST,
            utm_source NULLS FIRST, utm_medium NULLS FIRST) AS INTEGER) AS rank,
       utm_campaign, utm_source, utm_medium, campaign_click_count
FROM ({CAMPAIGN_PERFORMANCE_SQL}) c
ORDER BY rank LIMIT 20
"""

PAGE_ACTIVITY_SQL = """
SELECT page, event_type, count(event_type) AS event_count FROM activity_log GROUP BY page, event_type
"""

CAMPAIGN_CONTENT_PERFORMANCE_SQL = """
SELECT utm_campaign, utm_content, count(event_type) AS event_count,
       coalesce(count_if(event_type = 'ad_click'), 0) AS ad_click_count
FROM activity_log GROUP BY utm_campaign, utm_content
"""

CAMPAIGN_ROLLUP_SQL = """
SELECT CAST(CASE grouping(utm_campaign, utm_source, utm_medium) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       utm_campaign, utm_source, utm_medium, count(event_type) AS event_count
FROM activity_log GROUP BY ROLLUP (utm_campaign, utm_source, utm_medium)
"""

CATEGORY_HOUR_MATRIX_SQL = f"""
SELECT movie_category, {", ".join(f"coalesce(count_if(h = {h} AND event_type IS NOT NULL), 0) AS h{h:02d}" for h in range(24))}
FROM (SELECT movie_category, event_type, hour({utc_wall(parsed_time())}) AS h FROM activity_log) t
WHERE h IS NOT NULL
GROUP BY movie_category
"""

HOURLY_WINDOW_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', {utc_wall(parsed_time())}) AS window_start, event_type, count(event_type) AS event_count
FROM activity_log WHERE {parsed_time()} IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_USERS_PER_CAMPAIGN_SQL = """
SELECT utm_campaign, utm_source, utm_medium, count(DISTINCT user_id) AS users, count(*) AS events
FROM activity_log GROUP BY utm_campaign, utm_source, utm_medium
"""

ACTIVITY_USER_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS events, count(DISTINCT movie_id) AS movies,
       coalesce(count_if(event_type = 'play_start'), 0) AS plays,
       min({utc_wall(parsed_time())}) AS first_seen, max({utc_wall(parsed_time())}) AS last_seen
FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id
"""

MOVIE_PLAY_COMPLETION_SQL = """
SELECT movie_id, starts, completes, clicks, CAST(completes AS DOUBLE) / nullif(starts, 0) AS completion_rate
FROM (SELECT movie_id, coalesce(count_if(event_type = 'play_start'), 0) AS starts,
             coalesce(count_if(event_type = 'play_complete'), 0) AS completes,
             coalesce(count_if(event_type = 'movie_click'), 0) AS clicks
      FROM activity_log WHERE movie_id IS NOT NULL GROUP BY movie_id) t
"""

TOP_MOVIES_BY_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, movie_id) AS INTEGER) AS rank, movie_id, event_count,
       CAST(event_count AS DOUBLE) / sum(event_count) OVER () AS share
FROM (SELECT movie_id, count(event_type) AS event_count FROM activity_log
      WHERE movie_id IS NOT NULL GROUP BY movie_id) t
ORDER BY rank LIMIT 20
"""

REPEATED_ACTIVITY_ROWS_SQL = """
SELECT user_id, movie_id, timestamp, event_type, page, movie_category, utm_source, utm_medium, utm_campaign,
       utm_content, count(*) AS copies, count(DISTINCT landed_at) AS batches
FROM activity_log
GROUP BY user_id, movie_id, timestamp, event_type, page, movie_category, utm_source, utm_medium, utm_campaign,
         utm_content
HAVING count(*) >= 2
"""

ACTIVITY_BATCH_LATENESS_SQL = f"""
SELECT landed_at, count(*) AS rows, coalesce(count_if(ts IS NULL), 0) AS unparsed,
       coalesce(count_if(late_us > 3600000000), 0) AS late_rows, coalesce(count_if(late_us < 0), 0) AS ahead_rows,
       CAST(max(floor(late_us / 1000000)) AS BIGINT) AS max_lateness_seconds
FROM (SELECT landed_at, ts, epoch_us(b) - epoch_us(ts) AS late_us
      FROM (SELECT landed_at, {parsed_time()} AS ts,
                   timezone('Asia/Seoul', TRY_STRPTIME(landed_at, '%Y-%m-%d_%H-%M-%S')) AS b
            FROM activity_log) s) t
GROUP BY landed_at
"""

ACTIVITY_TIME_PARSE_SQL = f"""
SELECT timestamp, {utc_wall(parsed_time())} AS event_ts,
       CAST(hour({utc_wall(parsed_time())}) AS INTEGER) AS hour_utc,
       CAST(hour({zone_wall(parsed_time(), 'Asia/Seoul')}) AS INTEGER) AS hour_seoul
FROM activity_log
"""

# The long form of the hourly job: the null profile unpivoted, then the three count reports.
ACTIVITY_REPORT_JOB_SQL = f"""
SELECT 'null_profile' AS report, column_name, NULL AS movie_category, NULL AS event_type,
       CAST(NULL AS INTEGER) AS hour, NULL AS utm_campaign, NULL AS utm_source, NULL AS utm_medium, event_count
FROM (UNPIVOT ({ACTIVITY_NULL_PROFILE_SQL}) ON COLUMNS(*) INTO NAME column_name VALUE event_count)
UNION ALL
SELECT 'category_activity', NULL, movie_category, event_type, NULL, NULL, NULL, NULL, event_count
FROM ({CATEGORY_ACTIVITY_SQL})
UNION ALL
SELECT 'hourly_activity', NULL, NULL, event_type, hour, NULL, NULL, NULL, event_count FROM ({HOURLY_ACTIVITY_SQL})
UNION ALL
SELECT 'campaign_performance', NULL, NULL, NULL, NULL, utm_campaign, utm_source, utm_medium, campaign_click_count
FROM ({CAMPAIGN_PERFORMANCE_SQL})
"""

CAMPAIGN_FUNNEL_SQL = """
SELECT utm_campaign, utm_source, utm_medium, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN event_type = 'movie_click' THEN user_id END) AS clicked,
       count(DISTINCT CASE WHEN event_type = 'play_start' THEN user_id END) AS started,
       count(DISTINCT CASE WHEN event_type = 'play_complete' THEN user_id END) AS completed
FROM activity_log WHERE user_id IS NOT NULL
GROUP BY utm_campaign, utm_source, utm_medium
"""

# Sessions the textbook way: a new session wherever the gap to the previous event exceeds 30
# minutes.  Events with the same user and time are collapsed first, so ties cannot be ordered
# differently by the two windows.
USER_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, epoch_us({parsed_time()}) AS t, count(*) AS n FROM activity_log
           WHERE user_id IS NOT NULL AND {parsed_time()} IS NOT NULL GROUP BY 1, 2),
     f AS (SELECT user_id, t, n, CASE WHEN lag(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
                                        OR t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800000000
                                      THEN 1 ELSE 0 END AS starts FROM e),
     s AS (SELECT user_id, t, n, sum(starts) OVER (PARTITION BY user_id ORDER BY t
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
           FROM f)
SELECT user_id, CAST(session AS INTEGER) AS session, make_timestamp(min(t)) AS session_start,
       make_timestamp(max(t)) AS session_end, CAST(sum(n) AS BIGINT) AS events,
       CAST((max(t) - min(t)) / 1000000 AS DOUBLE) AS duration_seconds
FROM s GROUP BY user_id, session
"""

LATE_EVENT_SHARE_BY_SOURCE_SQL = f"""
SELECT utm_source, count(*) AS events, count(*) FILTER (WHERE late) AS late_events,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM (SELECT utm_source, epoch_us(timezone('Asia/Seoul', TRY_STRPTIME(landed_at, '%Y-%m-%d_%H-%M-%S')))
                         - epoch_us({parsed_time()}) > 3600000000 AS late
      FROM activity_log WHERE {parsed_time()} IS NOT NULL) t
GROUP BY utm_source
"""

RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {utc_wall(parsed_time())}) AS DATE) AS week
           FROM activity_log WHERE user_id IS NOT NULL AND {parsed_time()} IS NOT NULL),
     f AS (SELECT user_id, min(week) AS cohort FROM a GROUP BY user_id),
     c AS (SELECT cohort, CAST((a.week - f.cohort) / 7 AS INTEGER) AS week_offset, count(*) AS users
           FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT strftime(c.cohort, '%Y-%m-%d') AS cohort_week, c.week_offset, c.users, s.users AS cohort_users,
       CAST(c.users AS DOUBLE) / s.users AS retention
FROM c JOIN c s ON s.cohort = c.cohort AND s.week_offset = 0
"""

CAMPAIGN_REACH_OVERLAP_SQL = """
WITH r AS (SELECT DISTINCT user_id, utm_campaign FROM activity_log
           WHERE user_id IS NOT NULL AND utm_campaign IS NOT NULL),
     n AS (SELECT utm_campaign, count(*) AS reached FROM r GROUP BY utm_campaign),
     p AS (SELECT x.utm_campaign AS campaign_a, y.utm_campaign AS campaign_b, count(*) AS users_both
           FROM r x JOIN r y ON x.user_id = y.user_id AND x.utm_campaign < y.utm_campaign GROUP BY 1, 2)
SELECT p.campaign_a, p.campaign_b, na.reached AS users_a, nb.reached AS users_b, p.users_both,
       CAST(p.users_both AS DOUBLE) / (na.reached + nb.reached - p.users_both) AS jaccard
FROM p JOIN n na ON na.utm_campaign = p.campaign_a JOIN n nb ON nb.utm_campaign = p.campaign_b
"""

PLAY_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT *, {parsed_time("timestamp")} AS t FROM activity_log),
     clicks AS (SELECT * FROM e WHERE event_type = 'ad_click' AND user_id IS NOT NULL AND t IS NOT NULL),
     firsts AS (SELECT user_id, t, utm_campaign, utm_source, utm_medium FROM clicks QUALIFY row_number() OVER (
                    PARTITION BY user_id, t ORDER BY utm_campaign NULLS FIRST, utm_source NULLS FIRST, utm_medium NULLS FIRST) = 1),
     plays AS (SELECT p.event_type, f.t IS NOT NULL AS credited, f.utm_campaign, f.utm_source, f.utm_medium
               FROM (SELECT * FROM e WHERE event_type IN ('play_start', 'play_complete')) p
               ASOF LEFT JOIN firsts f ON p.user_id = f.user_id AND p.t >= f.t),
     rows AS (SELECT true AS credited, utm_campaign, utm_source, utm_medium, event_type FROM clicks
              UNION ALL SELECT credited, utm_campaign, utm_source, utm_medium, event_type FROM plays)
SELECT credited, utm_campaign, utm_source, utm_medium, count(*) FILTER (event_type = 'ad_click') AS ad_clicks,
       count(*) FILTER (event_type = 'play_start') AS plays, count(*) FILTER (event_type = 'play_complete') AS completes
FROM rows GROUP BY ALL
"""

CONTINUE_WATCHING_SQL = f"""
WITH e AS (SELECT *, {parsed_time("timestamp")} AS t FROM activity_log),
     last AS (SELECT user_id, movie_id, max(t) FILTER (event_type = 'play_start') AS last_started,
                     max(t) FILTER (event_type = 'play_complete') AS last_completed
              FROM e WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY last_started DESC, movie_id) AS position, movie_id, last_started
FROM last WHERE last_started > coalesce(last_completed, TIMESTAMPTZ '0001-01-01 00:00:00+00')
"""

WATCH_NEXT_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, movie_id, event_type, {parsed_time()} AS t FROM activity_log
           WHERE event_type IN ('play_start', 'play_complete') AND user_id IS NOT NULL AND movie_id IS NOT NULL),
     steps AS (SELECT c.user_id, c.movie_id, arg_min(s.movie_id, (s.t, s.movie_id)) AS next_movie_id
               FROM e c JOIN e s ON s.user_id = c.user_id AND s.t > c.t AND s.movie_id <> c.movie_id
               WHERE c.event_type = 'play_complete' AND s.event_type = 'play_start' GROUP BY c.user_id, c.movie_id, c.t),
     n AS (SELECT movie_id, next_movie_id, count(DISTINCT user_id) AS viewers FROM steps GROUP BY ALL)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY viewers DESC, next_movie_id) AS position, next_movie_id, viewers
FROM n QUALIFY position <= 10
"""

WEEKLY_MOVIE_CHART_SQL = f"""
WITH v AS (SELECT CAST(date_trunc('week', {zone_wall(parsed_time(), "Asia/Seoul")}) AS DATE) AS week, movie_id,
                  count(DISTINCT user_id) AS viewers
           FROM activity_log WHERE event_type = 'play_start' AND user_id IS NOT NULL AND movie_id IS NOT NULL
                                   AND {parsed_time()} IS NOT NULL GROUP BY ALL),
     c AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY viewers DESC, movie_id) AS position FROM v QUALIFY position <= 10)
SELECT strftime(c.week, '%Y-%m-%d') AS week_start, c.position, c.movie_id, c.viewers, p.position AS previous_position,
       (SELECT count(*) FROM c AS o WHERE o.movie_id = c.movie_id AND o.week <= c.week) AS weeks_on_chart
FROM c LEFT JOIN c p ON p.movie_id = c.movie_id AND p.week = c.week - 7
"""

ACTIVE_USERS_DAILY_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST({zone_wall(parsed_time(), "Asia/Seoul")} AS DATE) AS day FROM activity_log
           WHERE user_id IS NOT NULL AND {parsed_time()} IS NOT NULL),
     d AS (SELECT DISTINCT day FROM a),
     n AS (SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS daily_users,
                  count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users
           FROM d JOIN a ON a.day <= d.day AND a.day > d.day - 30 GROUP BY d.day)
SELECT strftime(day, '%Y-%m-%d') AS event_date, daily_users, weekly_users, monthly_users,
       CAST(daily_users AS DOUBLE) / monthly_users AS stickiness
FROM n
"""

SOURCE_MEDIUM_MIX_SQL = """
WITH s AS (SELECT utm_source, count(*) AS events, count(DISTINCT user_id) AS users FROM activity_log GROUP BY utm_source)
SELECT a.utm_source, a.utm_medium, count(*) AS events, CAST(count(*) AS DOUBLE) / any_value(s.events) AS event_share,
       count(DISTINCT a.user_id) AS users, CAST(count(DISTINCT a.user_id) AS DOUBLE) / nullif(any_value(s.users), 0) AS user_share
FROM activity_log a JOIN s ON s.utm_source IS NOT DISTINCT FROM a.utm_source
GROUP BY a.utm_source, a.utm_medium
"""
