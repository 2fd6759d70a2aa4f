"""Activity count reports.

Every report counts non-NULL ``event_type`` values per group, never rows, so a
group whose ``event_type`` is NULL shows 0.  Group keys are compared exactly as
stored (case, outer spaces and Unicode matter) and NULL forms its own group.
Each report is one hash aggregate: Spark computes partial counts before the
shuffle, so a hot key costs one row per map task, not one per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.functions.times import event_hour, parse_event_time
from cinepulse.schemas import ACTIVITY_FIELDS


def event_counts(df: DataFrame, keys: Sequence[str | Column], alias: str = "event_count",
                 counted: str = "event_type") -> DataFrame:
    """Count non-NULL ``counted`` values per group of ``keys``."""
    return df.groupBy(*keys).agg(F.count(counted).alias(alias))


def null_profile(df: DataFrame, columns: Sequence[str] = tuple(ACTIVITY_FIELDS),
                 time_column: str | None = "timestamp") -> DataFrame:
    """One row holding each column's NULL count; the time column counts unparseable text as NULL.

    An empty input gives one row of zeros.
    """
    def missing(c: str) -> Column:
        value = parse_event_time(c) if c == time_column else F.col(c)
        return F.count_if(value.isNull()).alias(c)

    return df.agg(*[missing(c) for c in columns])


def category_activity(df: DataFrame) -> DataFrame:
    """Events per (movie_category, event_type): every pair present, not a winner per category."""
    return event_counts(df, ["movie_category", "event_type"])


def hourly_activity(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events per (hour of day in ``tz``, event_type), pooled over all dates."""
    hour = event_hour(parse_event_time("timestamp"), tz).alias("hour")
    return event_counts(df, [hour, "event_type"])


def campaign_performance(df: DataFrame) -> DataFrame:
    """Events of every type per (utm_campaign, utm_source, utm_medium)."""
    return event_counts(df, ["utm_campaign", "utm_source", "utm_medium"], alias="campaign_click_count")


def page_activity(df: DataFrame) -> DataFrame:
    """Events per (page, event_type)."""
    return event_counts(df, ["page", "event_type"])


def campaign_content_performance(df: DataFrame) -> DataFrame:
    """Events and ad clicks per (utm_campaign, utm_content)."""
    return df.groupBy("utm_campaign", "utm_content").agg(
        F.count("event_type").alias("event_count"),
        F.count_if(F.col("event_type") == "ad_click").alias("ad_click_count"),
    )


def campaign_rollup(df: DataFrame) -> DataFrame:
    """Campaign counts with subtotals per (campaign, source), per campaign and a grand total.

    ``level`` tells a subtotal from a stored NULL: 0 is the full key, 3 the grand total.
    One ROLLUP aggregate: Spark expands rows four ways and still aggregates partially
    before the shuffle.
    """
    return (df.rollup("utm_campaign", "utm_source", "utm_medium")
            .agg(F.count("event_type").alias("event_count"),
                 F.grouping_id().alias("gid"))
            .select(
                F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
                 .when(F.col("gid") == 3, 2).otherwise(3).cast("int").alias("level"),
                "utm_campaign", "utm_source", "utm_medium", "event_count"))


def category_hour_matrix(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events per movie category with one column per hour of day (h00..h23), 0 when none.

    Rows whose time does not parse are left out.  The pivot values are fixed,
    so Spark needs no extra pass to find them.
    """
    hour = event_hour(parse_event_time("timestamp"), tz)
    counted = df.select("movie_category", "event_type", hour.alias("hour")).where(F.col("hour").isNotNull())
    return counted.groupBy("movie_category").agg(*[
        F.count_if((F.col("hour") == h) & F.col("event_type").isNotNull()).alias(f"h{h:02d}")
        for h in range(24)
    ])


def hourly_window_activity(df: DataFrame) -> DataFrame:
    """Events per calendar UTC hour of event time and event_type; unparseable times are left out."""
    ts = parse_event_time("timestamp")
    return (df.select(F.window(ts, "1 hour").start.alias("window_start"), "event_type")
            .where(F.col("window_start").isNotNull())
            .groupBy("window_start", "event_type")
            .agg(F.count("event_type").alias("event_count")))


def order_by_count(df: DataFrame, count_col: str, keys: Sequence[str]) -> DataFrame:
    """Largest count first; ties broken by the keys ascending, NULL first."""
    return df.orderBy(F.col(count_col).desc(), *[F.col(k).asc_nulls_first() for k in keys])


def order_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by the keys, NULL first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def top_rows(df: DataFrame, order: Sequence[Column], n: int = 20, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in a total ``order``, numbered 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject);
    only ``n`` rows reach the final numbering step.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *df.columns)


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row 1..n in a total ``order``.

    The global window runs in one task, so use it only on small aggregated
    results, such as report groups whose count is bounded by the vocabularies.
    """
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)


def category_activity_ranked(df: DataFrame) -> DataFrame:
    """category_activity with a gap-free position: count descending, then keys ascending, NULL first."""
    counts = category_activity(df)
    return positions(counts, [F.col("event_count").desc(),
                              F.col("movie_category").asc_nulls_first(),
                              F.col("event_type").asc_nulls_first()])


def campaign_performance_top(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` campaign groups with the most events, in a total order."""
    counts = campaign_performance(df)
    return top_rows(counts, [F.col("campaign_click_count").desc(),
                             F.col("utm_campaign").asc_nulls_first(),
                             F.col("utm_source").asc_nulls_first(),
                             F.col("utm_medium").asc_nulls_first()], n)
