"""Fragments shared by the DuckDB statements that state what each report returns.

The statements run over the stored tables registered as views under their
names.  They restate each report independently of Spark and serve as its test.
"""

EVENT_TIME_REGEX = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"


def parsed_time(col: str = "timestamp") -> str:
    """DuckDB expression: event-time text -> UTC instant (TIMESTAMPTZ), NULL unless strictly ISO-8601."""
    return (f"(CASE WHEN regexp_full_match({col}, '{EVENT_TIME_REGEX}') THEN TRY_CAST("
            f"CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {col} ELSE {col} || 'Z' END"
            f" AS TIMESTAMPTZ) END)")


def utc_wall(expr: str) -> str:
    """DuckDB expression: instant -> naive UTC timestamp."""
    return f"timezone('UTC', {expr})"


def zone_wall(expr: str, tz: str) -> str:
    """DuckDB expression: instant -> naive wall time in ``tz``."""
    return f"timezone('{tz}', {expr})"


def score_parts(prefix: str = "") -> str:
    """DuckDB select list of the four per-event score parts."""
    return (f"CASE WHEN event_type = 'rating_submit' THEN rating ELSE 0 END AS {prefix}r, "
            f"CASE WHEN event_type = 'review_submit' THEN review ELSE 0 END AS {prefix}v, "
            f"CASE WHEN event_type = 'movie_click' THEN 1 ELSE 0 END AS {prefix}c, "
            f"CASE WHEN event_type = 'like_click' AND liked = 1 THEN 3 "
            f"WHEN event_type = 'like_click' AND liked = 0 THEN -3 ELSE 0 END AS {prefix}l")


USER_ITEM_SCORES_SQL = f"""
SELECT user_id, movie_id,
       CAST(sum(c) + sum(l) + sum(r) + sum(v) AS BIGINT) AS total_score
FROM (SELECT user_id, movie_id, {score_parts()} FROM interaction_log) e
GROUP BY user_id, movie_id
"""
