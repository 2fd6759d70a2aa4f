"""What leads to viewing and what viewers left unfinished, from activity events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.functions.times import parse_event_time
from cinepulse.operators.engagement import CAMPAIGN_KEYS

#: Length of the pieces into which a user's events are cut, so that no task needs all events of a busy account.
PIECE_MICROS = 3_600_000_000


def play_attribution(df: DataFrame, piece_micros: int = PIECE_MICROS) -> DataFrame:
    """Plays and completions credited to the tags of the user's latest ad click at or before them.

    One row per tag combination among ad clicks with its clicks, and one for
    all plays without such a click (``credited`` false).  Of several clicks at
    the same instant the one with the least tags counts, NULL first.

    A user's events are combined per instant and cut into pieces of an hour.
    Inside a piece a window finds the latest click; what an hour starts with comes
    from a second window over one row per active hour, so a busy account's
    events are spread over many tasks.
    """
    kind, tags = F.col("event_type"), F.struct(*CAMPAIGN_KEYS)
    events = (df.where(kind.isin("ad_click", "play_start", "play_complete"))
              .select("user_id", F.unix_micros(parse_event_time("timestamp")).alias("t"), "event_type", *CAMPAIGN_KEYS))
    timed = F.col("user_id").isNotNull() & F.col("t").isNotNull()
    plays = [F.count_if(kind == "play_start").alias("plays"), F.count_if(kind == "play_complete").alias("completes")]

    instants = (events.where(timed).groupBy("user_id", F.floor(F.col("t") / piece_micros).alias("piece"), "t")
                .agg(F.min(F.when(kind == "ad_click", tags)).alias("click"), *plays))
    earlier = Window.partitionBy("user_id", "piece").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = instants.withColumn("click", F.last("click", ignorenulls=True).over(earlier))
    before = Window.partitionBy("user_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (instants.groupBy("user_id", "piece").agg(F.max_by("click", F.when(F.col("click").isNotNull(), F.col("t"))).alias("last"))
              .select("user_id", "piece", F.last("last", ignorenulls=True).over(before).alias("carried")))
    viewed = F.col("plays") + F.col("completes") > 0
    credited = (within.where(viewed).join(pieces, ["user_id", "piece"])
                .select(F.coalesce("click", "carried").alias("click"), F.lit(0).alias("ad_clicks"), "plays", "completes"))

    clicks = (events.where(timed & (kind == "ad_click")).groupBy(tags.alias("click")).agg(F.count(F.lit(1)).alias("ad_clicks"))
              .select("click", "ad_clicks", F.lit(0).alias("plays"), F.lit(0).alias("completes")))
    unknown = (events.where(~timed).agg(*plays).where(viewed)
               .select(F.lit(None).cast(credited.schema["click"].dataType).alias("click"), F.lit(0).alias("ad_clicks"), "plays", "completes"))
    return (credited.unionByName(clicks).unionByName(unknown)
            .groupBy(F.col("click").isNotNull().alias("credited"), *(F.col("click")[k].alias(k) for k in CAMPAIGN_KEYS))
            .agg(*(F.sum(c).cast("long").alias(c) for c in ("ad_clicks", "plays", "completes"))))


def continue_watching(df: DataFrame) -> DataFrame:
    """Each user's movies whose latest start has no completion at or after it, latest first.

    Events are reduced to the latest start and completion of each (user, movie)
    before the shuffle, so repeated and reordered rows change nothing, and a user
    has at most one row per title in the ranking.
    """
    started, completed = (F.max(F.when(F.col("event_type") == kind, F.col("t"))) for kind in ("play_start", "play_complete"))
    unfinished = F.col("last_started").isNotNull() & (
        F.col("last_completed").isNull() | (F.col("last_started") > F.col("last_completed")))
    latest_first = Window.partitionBy("user_id").orderBy(F.desc("last_started"), "movie_id")
    return (df.where(F.col("event_type").isin("play_start", "play_complete"))
            .select("user_id", "movie_id", "event_type", parse_event_time("timestamp").alias("t"))
            .where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("t").isNotNull())
            .groupBy("user_id", "movie_id").agg(started.alias("last_started"), completed.alias("last_completed"))
            .where(unfinished)
            .select("user_id", F.row_number().over(latest_first).alias("position"), "movie_id", "last_started"))


def _upcoming(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``df`` with ``next_one``, the first movie started after each row, and ``next_other``, the first unlike it.

    Each row lists the movies started at its own place: ``first`` and, if there
    is another, ``second``.  ``other`` is the first movie unlike ``first`` from the
    row itself on.
    """
    later = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    next_one = F.last("first", ignorenulls=True).over(later)
    here = F.when(F.col("first").isNotNull(),
                  F.coalesce("second", F.when(F.col("next_one") != F.col("first"), F.col("next_one"))))
    return (df.withColumn("next_one", next_one).withColumn("here", here)
            .withColumn("next_other", F.last("here", ignorenulls=True).over(later))
            .withColumn("other", F.coalesce("here", "next_other")).drop("here"))


def watch_next(df: DataFrame, places: int = 10, piece_micros: int = PIECE_MICROS) -> DataFrame:
    """For each finished movie, the movies that most viewers started next.

    The next movie is the user's earliest later start of any other movie, the
    least id of several at one instant.  It is one of two: the first movie started
    later, or the first unlike that one.  Both are found inside each hour of a user,
    and carried over from later hours through one row per active hour, so a busy
    account's events are spread over many tasks.
    """
    kind, movie = F.col("event_type"), F.col("movie_id")
    events = (df.where(kind.isin("play_start", "play_complete"))
              .select("user_id", "movie_id", "event_type", F.unix_micros(parse_event_time("timestamp")).alias("t"))
              .where(F.col("user_id").isNotNull() & movie.isNotNull() & F.col("t").isNotNull()))
    started = F.array_sort(F.collect_set(F.when(kind == "play_start", movie)))
    instants = (events.groupBy("user_id", F.floor(F.col("t") / piece_micros).alias("piece"), "t")
                .agg(started.alias("started"), F.collect_set(F.when(kind == "play_complete", movie)).alias("finished"))
                .select("user_id", "piece", "t", "finished", F.get("started", F.lit(0)).alias("first"),
                        F.get("started", F.lit(1)).alias("second")))
    within = _upcoming(instants, ["user_id", "piece"], "t")
    start = F.when(F.col("first").isNotNull(), F.col("t"))
    pieces = within.groupBy("user_id", "piece").agg(F.min_by("first", start).alias("first"), F.min_by("other", start).alias("second"))
    carried = (_upcoming(pieces, ["user_id"], "piece")
               .select("user_id", "piece", F.col("next_one").alias("later_one"), F.col("next_other").alias("later_other")))
    candidates = [F.when(F.col(c) != movie, F.col(c)) for c in ("next_one", "next_other", "later_one", "later_other")]
    steps = (within.where(F.size("finished") > 0).join(carried, ["user_id", "piece"])
             .withColumn("movie_id", F.explode("finished"))
             .select("user_id", "movie_id", F.coalesce(*candidates).alias("next_movie_id")).where("next_movie_id IS NOT NULL"))
    ranked = Window.partitionBy("movie_id").orderBy(F.desc("viewers"), "next_movie_id")
    return (steps.distinct().groupBy("movie_id", "next_movie_id").agg(F.count(F.lit(1)).alias("viewers"))
            .withColumn("position", F.row_number().over(ranked)).where(F.col("position") <= places)
            .select("movie_id", "position", "next_movie_id", "viewers"))
