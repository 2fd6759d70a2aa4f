"""Engagement reports over activity events: campaign funnels and user sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.functions.times import parse_event_time, week_start

CAMPAIGN_KEYS = ("utm_campaign", "utm_source", "utm_medium")

# Inactivity that ends a session.
SESSION_GAP_SECONDS = 30 * 60


def campaign_funnel(df: DataFrame) -> DataFrame:
    """Per campaign, source and medium: distinct users, and how many clicked, started and finished a play.

    Users are first reduced to one row per (campaign keys, user) with a flag per
    step, so a hot campaign's users are spread by user id before the per-campaign
    counts, which aggregate partially.
    """
    et = F.col("event_type")
    per_user = (df.where(F.col("user_id").isNotNull())
                .groupBy(*CAMPAIGN_KEYS, "user_id")
                .agg(F.max((et == "movie_click").cast("int")).alias("clicked"),
                     F.max((et == "play_start").cast("int")).alias("started"),
                     F.max((et == "play_complete").cast("int")).alias("completed")))
    return per_user.groupBy(*CAMPAIGN_KEYS).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("clicked") == 1).alias("clicked"),
        F.count_if(F.col("started") == 1).alias("started"),
        F.count_if(F.col("completed") == 1).alias("completed"))


def user_sessions(df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per user: runs of events whose consecutive gaps are at most ``gap_seconds``.

    Events are first aggregated per (user, time bucket of the gap's length).
    All events of one bucket lie within one gap of each other, so a bucket
    holds at most one piece of one session, and only neighbouring buckets can
    join.  The window that chains the pieces therefore sees one row per active
    bucket of a user, however many events a busy user has, and the bucket
    aggregate itself combines partially before its shuffle.
    Events without a user or a parseable time are left out.
    """
    gap = gap_seconds * 1_000_000
    t = F.unix_micros(parse_event_time("timestamp"))
    events = df.select("user_id", t.alias("t")).where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
    pieces = (events.groupBy("user_id", F.floor(F.col("t") / gap).alias("bucket"))
              .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("user_id").orderBy("bucket")
    prev_last = F.lag("last_t").over(w)
    chained = pieces.withColumn("starts", (prev_last.isNull() | (F.col("first_t") - prev_last > gap)).cast("int"))
    numbered = chained.withColumn(
        "session", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first_t").alias("start_us"), F.max("last_t").alias("end_us"), F.sum("events").alias("events"))
    return sessions.select(
        "user_id", F.col("session").cast("int").alias("session"),
        F.timestamp_micros("start_us").alias("session_start"), F.timestamp_micros("end_us").alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        ((F.col("end_us") - F.col("start_us")) / 1_000_000).cast("double").alias("duration_seconds"))


def retention_cohorts(df: DataFrame) -> DataFrame:
    """Users grouped by the UTC week (starting Monday) they were first seen, and how many of
    each cohort were active again 0, 1, 2, ... weeks later, with the retained share.

    Events are reduced to distinct (user, week) pairs before anything is
    grouped by user, so a busy account contributes a few rows, not its events.
    """
    ts = parse_event_time("timestamp")
    week = week_start(ts, "UTC")
    active = (df.select("user_id", week.alias("week"))
              .where(F.col("user_id").isNotNull() & F.col("week").isNotNull()).distinct())
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort"))
    offsets = active.join(first, "user_id").select(
        "cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("week_offset"))
    counts = offsets.groupBy("cohort", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    sizes = counts.where(F.col("week_offset") == 0).select("cohort", F.col("users").alias("cohort_users"))
    return (counts.join(sizes, "cohort")
            .select(F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"), "week_offset", "users",
                    "cohort_users", (F.col("users") / F.col("cohort_users")).cast("double").alias("retention")))


def campaign_reach_overlap(df: DataFrame) -> DataFrame:
    """Per pair of campaigns (exact non-NULL utm_campaign values, a < b): users reached by each,
    users reached by both, and the Jaccard overlap.

    Each user is reduced to the set of campaigns that reached it (at most one
    entry per campaign value), users are counted per distinct set, and only
    that small table of sets is expanded into campaign pairs, weighted by its
    user counts.  No pair rows are produced per user.
    """
    reached = (df.where(F.col("user_id").isNotNull() & F.col("utm_campaign").isNotNull())
               .select("user_id", "utm_campaign").distinct())
    sets = (reached.groupBy("user_id").agg(F.array_sort(F.collect_set("utm_campaign")).alias("campaigns"))
            .groupBy("campaigns").agg(F.count(F.lit(1)).alias("users")))
    singles = (sets.select(F.explode("campaigns").alias("campaign"), "users")
               .groupBy("campaign").agg(F.sum("users").alias("reached")))
    pairs = (sets.select(F.posexplode("campaigns").alias("i", "campaign_a"), "campaigns", "users")
             .select("campaign_a", F.explode(F.slice("campaigns", F.col("i") + 2, F.size("campaigns")))
                     .alias("campaign_b"), "users")
             .groupBy("campaign_a", "campaign_b").agg(F.sum("users").alias("users_both")))
    a = singles.select(F.col("campaign").alias("campaign_a"), F.col("reached").alias("users_a"))
    b = singles.select(F.col("campaign").alias("campaign_b"), F.col("reached").alias("users_b"))
    return (pairs.join(a, "campaign_a").join(b, "campaign_b")
            .select("campaign_a", "campaign_b", F.col("users_a").cast("bigint"), F.col("users_b").cast("bigint"),
                    F.col("users_both").cast("bigint"),
                    (F.col("users_both") / (F.col("users_a") + F.col("users_b") - F.col("users_both")))
                    .cast("double").alias("jaccard")))
